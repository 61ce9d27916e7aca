"""Readers and writers for versioned Parquet tables, change files, CSV and JDBC.

Stored files are never deleted or overwritten.
"""
