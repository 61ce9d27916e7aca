"""Predefined queries over a lending site's data, each a function of ``(spark, data_dir)``.

``data_dir`` holds the site's Parquet tables, described in ``tables``. Queries that write data use a
new path under ``spark.checkpoint.dir`` and return the data read back from it. The ``*_sql``
modules contain the equivalent DuckDB SQL, which the tests use as a reference.
"""
