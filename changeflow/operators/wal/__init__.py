"""Decode PostgreSQL logical replication frames (``pgoutput``, version 1) into change events.

A *frame* has ``source``, ``seq`` (capture order), ``data_start``, ``send_time``, ``data_size``,
``wal_end`` and a binary ``payload``. A change frame is not self-contained: its transaction and
its table's schema are defined by earlier frames from the same source.

1. ``frames.materialize_headers`` stores the header fields that other frames depend on.
2. ``context.locate_changes`` processes those headers in order, without reading payloads.
3. ``context.check_frames`` joins the result to the payloads, distributing the work evenly across
   tasks regardless of source skew, and decodes their tuples.
4. ``context.usable_changes`` adds the table's columns, and ``events.change_events`` expands each
   frame into row images.
"""
