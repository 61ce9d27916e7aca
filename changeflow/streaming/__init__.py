"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame and a checkpoint directory, and returns the
running query. With an ``interval``, it triggers a micro-batch at that interval until stopped;
without one, it processes all available data and terminates. Restarting from the same directory
resumes the query without losing or duplicating rows.
"""
