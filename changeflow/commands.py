"""Job entry points that take plain paths and settings, callable from ``cli`` or any scheduler.

Streaming jobs process all available input and exit, unless ``every`` sets a trigger interval.
Batch size is capped, so a backlog is processed incrementally.
"""

import logging
import time
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from changeflow.functions.pg_types import parse_warehouse_schema
from changeflow.model import ENVELOPE_SCHEMA, LoadRefused
from changeflow.operators.catalog import audit_registry, default_specs, type_names
from changeflow.operators.sheets import GRID_DDL, CellRange
from changeflow.operators.wal.frames import FRAME_DDL
from changeflow.plans import loading, replication, sheet_loading
from changeflow.plans.daily import VALIDATIONS_TABLE, run_daily
from changeflow.plans.logs import compact_log, unmerged_changes
from changeflow.plans.merging import NO_LOOKBACK, merge_tables
from changeflow.plans.migrating import RETYPINGS, migrate_tables
from changeflow.plans.registry import TableSpec, active_specs, load_specs
from changeflow.plans.validating import (
    DEFAULT_SETTLING_TIME,
    require_match,
    validate_logs,
)
from changeflow.runtime import run_in_parallel
from changeflow.sources import csv_files
from changeflow.sources.change_files import read_lines, stream_lines
from changeflow.sources.jdbc import jdbc_tables
from changeflow.sources.table import Layout, Table, Version
from changeflow.sources.warehouse import TableLookup, Warehouse, parquet_copies
from changeflow.streaming import monitors
from changeflow.streaming.capture import start_capture
from changeflow.streaming.files import start_ingest, start_rolling_sink
from changeflow.streaming.live_table import LiveTable, start_merge_from_log, start_merge
from changeflow.streaming.runner import parquet_stream

logger = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 200
BATCH_BYTES = 4 << 30


def capture(
    spark: SparkSession,
    frames: str,
    catalog: str,
    output: str,
    progress: str,
    max_files: int | None = None,
    max_bytes: int = BATCH_BYTES,
    every: timedelta | None = None,
) -> None:
    """Decode replication frames into change files; invalid frames go to <output>/_rejected."""
    stream = parquet_stream(spark, frames, FRAME_DDL, max_files, max_bytes)
    types = type_names(spark.read.parquet(catalog))
    rejects = Table(spark, f"{output}/_rejected")
    start_capture(
        stream, types, output, rejects, progress, interval=every
    ).awaitTermination()


def ingest(
    spark: SparkSession,
    input_path: str,
    warehouse: str,
    progress: str,
    archive: str | None = None,
    max_bytes: int = BATCH_BYTES,
    every: timedelta | None = None,
) -> None:
    """Ingest new change files into typed change logs, creating tables and columns as needed."""
    dwh = Warehouse(spark, warehouse)
    start_ingest(
        input_path, dwh, progress, archive, max_bytes, every
    ).awaitTermination()


def roll(
    spark: SparkSession,
    input_path: str,
    output: str,
    progress: str,
    max_bytes: int = BATCH_BYTES,
    every: timedelta | None = None,
) -> None:
    """Split a multi-table change feed into per-table files, rolled by size and age."""
    lines = stream_lines(spark, input_path, max_bytes)
    start_rolling_sink(lines, output, progress, interval=every).awaitTermination()


def follow(
    spark: SparkSession,
    log: str,
    keys: Sequence[str],
    target: str,
    progress: str,
    schema: str | None = None,
    day_column: str | None = None,
    max_bytes: int = BATCH_BYTES,
    every: timedelta | None = None,
) -> None:
    """Merge a change stream into a table. A plain Parquet directory requires the table schema."""
    live_table = LiveTable(Table(spark, target), keys, Layout(day_column, keys))
    if schema:
        change_schema = StructType(
            ENVELOPE_SCHEMA.fields + StructType.fromDDL(schema).fields
        )
        changes = parquet_stream(spark, log, change_schema, max_bytes=max_bytes)
        start_merge(changes, live_table, progress, every).awaitTermination()
    else:
        start_merge_from_log(
            Table(spark, log), live_table, progress, every
        ).awaitTermination()


def monitor(
    spark: SparkSession,
    frames: str,
    warehouse: str,
    progress: str,
    input_path: str | None = None,
    frame_silence: timedelta = monitors.FRAME_SILENCE_THRESHOLD,
    file_silence: timedelta = monitors.FILE_SILENCE_THRESHOLD,
    now: datetime | None = None,
    max_bytes: int = BATCH_BYTES,
    every: timedelta | None = None,
) -> None:
    """Report each source's replication lag and its past and ongoing periods of inactivity.

    Results go to the ``lag``, ``silences`` (past) and ``warnings`` (ongoing) reports. Inactivity in
    an optional directory of change files goes to ``file_silences`` and ``file_warnings``.
    """
    dwh = Warehouse(spark, warehouse)
    stream = parquet_stream(spark, frames, FRAME_DDL, max_bytes=max_bytes)
    feeds = {"": (monitors.frame_activity(stream), frame_silence)}
    if input_path:
        lines = stream_lines(spark, input_path, max_bytes)
        feeds["file_"] = (monitors.file_activity(lines), file_silence)

    def monitor_feed(prefix: str) -> None:
        # Read the clock first, so input that arrives during the run is not reported as inactivity.
        (activity, threshold), as_of = feeds[prefix], now or datetime.now(UTC)
        gaps = dwh.report(f"{prefix}silences")
        checkpoint = f"{progress}/{prefix}silences"
        monitors.start_silence_monitor(
            activity, gaps, checkpoint, threshold
        ).awaitTermination()
        monitors.publish_warnings(
            gaps, checkpoint, dwh.report(f"{prefix}warnings"), threshold, as_of
        )

    # A stream triggers no micro-batch without input, so poll here to keep the warnings current.
    while True:
        lag_query = monitors.start_lag_monitor(
            stream, dwh.report("lag"), f"{progress}/lag"
        )
        run_in_parallel(spark, monitor_feed, feeds)
        lag_query.awaitTermination()
        if every is None:
            return
        time.sleep(every.total_seconds())


def merge(
    spark: SparkSession,
    warehouse: str,
    registry: str,
    catalog: str,
    database: str,
    cutoff: datetime,
    lookback: timedelta = NO_LOOKBACK,
) -> None:
    """Merge changes into each active table of a database, from its last cutoff to the new one."""
    dwh = Warehouse(spark, warehouse).of_database(database)
    specs = _load_table_specs(spark, registry, catalog, database)
    _show_report(
        merge_tables(
            specs, unmerged_changes(dwh, cutoff, lookback), dwh, cutoff, lookback
        )
    )


def validate(
    spark: SparkSession,
    warehouse: str,
    registry: str,
    catalog: str,
    database: str,
    source: str,
    as_of: datetime | None = None,
    settling_time: timedelta = DEFAULT_SETTLING_TIME,
    source_options: Mapping[str, str] | None = None,
) -> None:
    """Reconcile a database's change logs with its tables, then fail if any column differs."""
    dwh = Warehouse(spark, warehouse).of_database(database)
    specs = _load_table_specs(spark, registry, catalog, database)
    keys = {spec.name.fqn: spec.keys for spec in specs}
    report = dwh.report(VALIDATIONS_TABLE)
    source_lookup = _build_source_lookup(
        spark, source, source_options, keys, with_clock=as_of is None
    )
    validation_df = validate_logs(
        spark, specs, source_lookup, dwh.find_log, as_of, settling_time=settling_time
    )
    report.replace(validation_df)
    _show_report(report.read())
    require_match(report.read())


def daily(
    spark: SparkSession,
    warehouse: str,
    registry: str,
    catalog: str,
    databases: Sequence[str],
    source: str,
    run_time: datetime,
    lookback: timedelta = NO_LOOKBACK,
    settling_time: timedelta = DEFAULT_SETTLING_TIME,
    source_options: Mapping[str, str] | None = None,
) -> None:
    """Merge each database up to the UTC midnight before the run time, then validate its logs."""

    def process_database(database: str) -> None:
        dwh = Warehouse(spark, warehouse).of_database(database)
        specs = _load_table_specs(spark, registry, catalog, database)
        keys = {spec.name.fqn: spec.keys for spec in specs}
        result = run_daily(
            specs,
            _build_source_lookup(spark, source, source_options, keys, with_clock=True),
            dwh.find_log,
            dwh,
            run_time,
            lookback,
            slices=unmerged_changes(dwh, run_time, lookback),
            settling_time=settling_time,
        )
        _show_report(result.verdict)
        require_match(result.validation)

    run_in_parallel(spark, process_database, databases)


def bootstrap(
    spark: SparkSession,
    warehouse: str,
    source: str,
    table: str,
    copied_at: datetime,
    keys: Sequence[str] = (),
    day_column: str | None = None,
    cluster_by: Sequence[str] = (),
    source_options: Mapping[str, str] | None = None,
) -> None:
    """Initialize or replace a main table from a full source snapshot, keeping the old version."""
    source_lookup = _build_source_lookup(spark, source, source_options, {table: keys})
    layout = Layout(day_column, cluster_by) if day_column or cluster_by else None
    loading.bootstrap(
        source_lookup, Warehouse(spark, warehouse), table, copied_at, layout, keys
    )


def replicate_files(
    spark: SparkSession,
    input_path: str,
    warehouse: str,
    registry: str,
    catalog: str,
    cutoff: datetime,
) -> None:
    """Ingest new change files from a directory and merge all registered tables that have a log."""
    specs = load_specs(spark.read.parquet(registry), spark.read.parquet(catalog))
    dwh = Warehouse(spark, warehouse)
    lines = read_lines(spark, input_path)
    replication.replicate_lines(lines, specs, dwh, cutoff)
    _show_report(dwh.report(replication.REPLICATION_STATUS).read())


def replicate(
    spark: SparkSession,
    frames: str,
    warehouse: str,
    registry: str,
    catalog: str,
    cutoff: datetime,
) -> None:
    """Capture new frames to <warehouse>/change-files, ingest them, and merge the typed tables."""
    change_files_path = f"{warehouse}/change-files"
    capture(spark, frames, catalog, change_files_path, f"{warehouse}/progress/capture")
    replicate_files(spark, change_files_path, warehouse, registry, catalog, cutoff)


def migrate(
    spark: SparkSession, input_path: str, warehouse: str, cutoff: datetime | None = None
) -> None:
    """Merge change files, migrating each table to its source's latest column types and key."""
    dwh = Warehouse(spark, warehouse)
    migrate_tables(read_lines(spark, input_path), dwh, cutoff)
    _show_report(dwh.report(RETYPINGS).read())


def replicate_frames(
    spark: SparkSession, frames: str, warehouse: str, catalog: str
) -> None:
    """Rebuild the current rows of every keyed table, as text, from a complete frame capture."""
    frames_df = spark.read.schema(FRAME_DDL).parquet(frames)
    replication.replicate_frames(
        frames_df, spark.read.parquet(catalog), Warehouse(spark, warehouse)
    )


def load_sheets(
    spark: SparkSession,
    input_path: str,
    cell_range: CellRange,
    schema: str,
    target: str,
    sheets: Sequence[str] = (),
    day_column: str | None = None,
    file_format: str = "parquet",
) -> None:
    """Load each sheet's latest valid export; invalid cells are listed in <target>/_refused."""
    grid_df = spark.read.load(input_path, file_format, GRID_DDL)
    if sheets:
        grid_df = grid_df.where(col("sheet").isin(*sheets))
    table = Table(spark, target)
    rejects = Table(spark, f"{target}/_refused")
    target_schema = StructType.fromDDL(schema)
    sheet_loading.load_sheets(
        grid_df, cell_range, target_schema, table, rejects, day_column
    )
    if not rejects.read().isEmpty():
        _show_report(rejects.read())
        raise LoadRefused(f"some exports have bad cells, which {rejects.path} lists")


def load_csv(
    spark: SparkSession,
    input_path: str,
    target: str,
    schema: str | None = None,
    column_types: Mapping[str, str] | None = None,
    mode: str = "overwrite",
    day_column: str | None = None,
    cluster_by: Sequence[str] = (),
) -> None:
    """Load CSV files into a table by column position, rejecting schema or layout mismatches."""
    if (schema is None) == (column_types is None):
        raise LoadRefused("give either a schema or column types")
    target_schema = (
        StructType.fromDDL(schema) if schema else parse_warehouse_schema(column_types)
    )
    df = csv_files.read_csv(spark, input_path, target_schema)
    table = Table(spark, target)
    layout = Layout(day_column, cluster_by)
    if mode == "append":
        loading.append_rows(table, df, layout)
    else:
        loading.overwrite_rows(table, df, layout, replace_table=mode == "replace")


def export_csv(
    spark: SparkSession,
    source: str,
    table: str,
    output: str,
    keys: Sequence[str] = (),
    max_records: int = csv_files.DEFAULT_MAX_RECORDS,
    source_options: Mapping[str, str] | None = None,
) -> None:
    """Export a source table as gzip CSV with a per-file record limit, and print the output path."""
    df = loading.require_source_table(
        _build_source_lookup(spark, source, source_options, {table: keys}), table
    )
    print(csv_files.export_csv(df, output, max_records))


def compact(
    spark: SparkSession,
    warehouse: str,
    table: str,
    keys: Sequence[str],
    horizon: datetime,
) -> None:
    """Compact a table's change log, preserving every table state at or after the horizon."""
    dwh = Warehouse(spark, warehouse)
    last_cutoff = (dwh.main(table).current() or Version()).cutoff
    if last_cutoff and last_cutoff < horizon:
        raise LoadRefused(
            f"{table} is merged only up to {last_cutoff}, and would miss later deletes"
        )
    compact_log(dwh.log(table), keys, horizon)


def consolidate(spark: SparkSession, target: str) -> None:
    """Rewrite a table's day partitions that hold files from multiple writes, one at a time."""
    Table(spark, target).consolidate()


def unused(spark: SparkSession, target: str) -> None:
    """Print a table's directories and files that its two latest versions do not reference."""
    for path in Table(spark, target).unused_paths():
        print(path)


def check_registry(
    spark: SparkSession, warehouse: str, registry: str, catalog: str
) -> None:
    """Report gaps in the registry (registry_issues) and suggested settings (default_settings)."""
    dwh = Warehouse(spark, warehouse)
    catalog_df = spark.read.parquet(catalog)
    dwh.report("default_settings").replace(default_specs(catalog_df))
    issues = dwh.report("registry_issues")
    _show_report(
        issues.read(
            issues.replace(audit_registry(spark.read.parquet(registry), catalog_df))
        )
    )


def _load_table_specs(
    spark: SparkSession, registry: str, catalog: str, database: str
) -> list[TableSpec]:
    specs = active_specs(
        spark.read.parquet(registry), spark.read.parquet(catalog), database
    )
    if not specs:
        logger.warning("the registry has no active table of %s", database)
    return specs


def _build_source_lookup(
    spark: SparkSession,
    source: str,
    options: Mapping[str, str] | None,
    keys: Mapping[str, Sequence[str]],
    with_clock: bool = False,
) -> TableLookup:
    if source.startswith("jdbc:"):
        return jdbc_tables(spark, source, options or {}, keys, with_clock=with_clock)
    return parquet_copies(spark, source)


def _show_report(report_df: DataFrame) -> None:
    """Print the first rows of a report; the full report is already persisted."""
    report_df.show(MAX_DISPLAY_ROWS, truncate=False)
