"""Bulk load warehouse tables and bootstrap main tables from full snapshots."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from changeflow.model import LoadRefused, UnknownTable
from changeflow.sources.table import Layout, Table, Version
from changeflow.sources.warehouse import TableLookup, Warehouse


def check_schema_and_layout(target: Table, rows: DataFrame, layout: Layout) -> None:
    """Reject a load whose columns, types, partitioning or clustering differ from the target's."""
    current_version = target.current()
    if current_version is None:
        return
    comparisons = {
        "columns": (
            {
                field.name: field.dataType.simpleString()
                for field in current_version.schema
            },
            dict(rows.dtypes),
        ),
        "partition columns": (
            (current_version.layout.group_column, current_version.layout.day_column),
            (layout.group_column, layout.day_column),
        ),
        "cluster columns": (
            set(current_version.layout.cluster_columns),
            set(layout.cluster_columns),
        ),
    }
    for label, (expected, actual) in comparisons.items():
        if expected != actual:
            raise LoadRefused(f"{target.path} has the {label} {expected}, not {actual}")


def overwrite_rows(
    target: Table,
    rows: DataFrame,
    layout: Layout = Layout(),
    *,
    replace_table: bool = False,
) -> Version:
    """Overwrite all partitions. ``replace_table`` also allows a new schema and layout."""
    if not replace_table:
        check_schema_and_layout(target, rows, layout)
    return target.replace(rows, layout)


def append_rows(target: Table, rows: DataFrame, layout: Layout = Layout()) -> Version:
    """Check the schema and layout against the target, then append rows without deduplicating."""
    check_schema_and_layout(target, rows, layout)
    return target.append(rows, layout)


def require_source_table(sources: TableLookup, table_fqn: str) -> DataFrame:
    """Return a source table with its original schema, or raise ``UnknownTable``."""
    df = sources(table_fqn)
    if df is None:
        raise UnknownTable(f"the source has no table {table_fqn}")
    return df


def bootstrap(
    sources: TableLookup,
    warehouse: Warehouse,
    table_fqn: str,
    snapshot_time: datetime,
    layout: Layout | None = None,
    keys: Sequence[str] = (),
) -> Version:
    """Load a full source snapshot into the main table; merges resume from ``snapshot_time``.

    The replaced table stays readable as the previous version, and its layout is reused unless one
    is given. With ``keys``, even the first merge rewrites only the files that it changes.
    """
    snapshot = require_source_table(sources, table_fqn)
    target = warehouse.main(table_fqn)
    layout = layout or (target.current() or Version()).layout
    keyed_layout = replace(layout, key_columns=keys or layout.key_columns)
    return target.replace(snapshot, keyed_layout, cutoff=snapshot_time)
