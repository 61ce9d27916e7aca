"""Validate change logs against their source tables."""

import logging
import time
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.types import StructType

from changeflow.functions.columns import conform_to_schema
from changeflow.functions.times import format_utc_timestamp
from changeflow.model import EPOCH, MICROSECOND, READ_AT
from changeflow.operators.replay import rebuild_snapshot
from changeflow.operators.validation import compute_column_totals, compare_totals
from changeflow.plans.loading import require_source_table
from changeflow.plans.registry import TableSpec
from changeflow.runtime import (
    collect_metadata,
    run_in_parallel,
    materialize,
    apply_required_settings,
    create_report_df,
    union_all,
)
from changeflow.sources.warehouse import TableLookup

logger = logging.getLogger(__name__)

# Maximum expected lag between a change's commit and its arrival in the log.
DEFAULT_SETTLING_TIME = timedelta(seconds=600)

_REPORT_DDL = (
    "db_name string, schema_name string, table_name string, as_of timestamp, column_name string, "
    "data_type string, source_avg double, log_avg double, matched_scale int, is_match boolean, "
    "source_rows bigint, log_rows bigint, source_unmeasured bigint, log_unmeasured bigint"
)


class ValidationFailed(RuntimeError):
    """Raised when one or more columns of a log do not match the source."""


class _SourceTotals(NamedTuple):
    """Column totals of a source table at a point in time."""

    spec: TableSpec
    schema: StructType
    columns: list[str]
    totals: DataFrame
    instant: datetime


def sleep_until(instant: datetime) -> None:
    time.sleep(max(0.0, (instant - datetime.now(UTC)).total_seconds()))


def validate_logs(
    spark: SparkSession,
    specs: Sequence[TableSpec],
    sources: TableLookup,
    logs: TableLookup,
    as_of: datetime | None = None,
    *,
    settling_time: timedelta = DEFAULT_SETTLING_TIME,
    wait_until: Callable[[datetime], None] = sleep_until,
) -> DataFrame:
    """Compare each source with its log, replayed up to the source's snapshot time.

    A live source reports that time in the ``READ_AT`` column of the same read. Logs are then looked
    up only once ``settling_time`` has elapsed since. For a static snapshot, ``as_of`` is used.

    Returns one ``compare_totals`` row per registered column present in the source. Tables without a
    key and empty sources are skipped, and a missing log is treated as empty. A missing source
    raises an error.
    """

    def read_source_totals(spec: TableSpec) -> _SourceTotals | None:
        if not spec.keys or not spec.validate_columns:
            return None
        source = require_source_table(sources, spec.name.fqn)
        columns = [name for name in spec.validate_columns if name in source.columns]
        if not columns:
            return None
        totals = compute_column_totals(source, columns, spec.data_types)
        read_at = as_of
        if READ_AT in source.columns:
            totals = materialize(totals, "source-totals")
            micros = totals.select(unix_micros("read_at")).first()[0]
            read_at = None if micros is None else EPOCH + micros * MICROSECOND
        elif as_of is None:
            raise ValueError(
                f"the copy of {spec.name.fqn} does not say when it was made"
            )
        return read_at and _SourceTotals(spec, source.schema, columns, totals, read_at)

    def compare_with_log(summary: _SourceTotals) -> DataFrame | None:
        spec, schema, columns, totals, read_at = summary
        log = logs(spec.name.fqn)
        if not spec.has_key_in(log):
            return None
        snapshot = (
            spark.range(0) if log is None else rebuild_snapshot(log, spec.keys, read_at)
        )
        replica = conform_to_schema(snapshot, schema)
        labels = dict(
            zip(
                ("db_name", "schema_name", "table_name", "as_of"), (*spec.name, read_at)
            )
        )
        return (
            compare_totals(
                totals, compute_column_totals(replica, columns, spec.data_types)
            )
            .where("source_rows > 0")
            .withColumns({name: lit(value) for name, value in labels.items()})
        )

    summaries = list(
        filter(
            None,
            run_in_parallel(apply_required_settings(spark), read_source_totals, specs),
        )
    )
    if live_read_times := [
        summary.instant for summary in summaries if READ_AT in summary.schema.names
    ]:
        wait_until(max(live_read_times) + settling_time)
    reports = [
        report
        for report in run_in_parallel(spark, compare_with_log, summaries)
        if report is not None
    ]
    return union_all([create_report_df(spark, [], _REPORT_DDL), *reports])


def require_match(report: DataFrame) -> None:
    """Log every mismatch in a ``validate_logs`` report, then raise if there were any.

    A column also fails if the source and log have different counts of values with no numeric form.
    """
    failed = report.where("NOT is_match OR source_unmeasured != log_unmeasured")
    failed = failed.withColumn("as_of", format_utc_timestamp(col("as_of")))
    mismatches = collect_metadata(failed, "mismatched columns")
    for mismatch in mismatches:
        logger.error(
            "%(db_name)s.%(schema_name)s.%(table_name)s.%(column_name)s averages %(source_avg)s in "
            "the source but %(log_avg)s in the log as of %(as_of)s, apart from "
            "%(source_unmeasured)s and %(log_unmeasured)s values that have no numeric form",
            mismatch.asDict(),
        )
    if mismatches:
        raise ValidationFailed(
            f"{len(mismatches)} column(s) differ between source and log"
        )
