"""A database's daily job: merge up to midnight, then validate."""

from collections.abc import Sequence
from datetime import UTC, datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, collect_set, count, sort_array

from changeflow.functions.columns import empty_string_array
from changeflow.operators.catalog import REGISTRY_TABLE
from changeflow.plans.merging import NO_LOOKBACK, merge_table
from changeflow.plans.registry import TableSpec
from changeflow.plans.validating import DEFAULT_SETTLING_TIME, validate_logs
from changeflow.runtime import run_in_parallel, create_report_df
from changeflow.sources.warehouse import TableLookup, Warehouse

VALIDATIONS_TABLE = "validations"
_TABLES_DDL = "db_name string, schema_name string, table_name string, cutoff_ts timestamp, main_rows bigint"


class DailyRunResult(NamedTuple):
    """A per-table ``verdict`` and a ``validation`` report that ``require_match`` can enforce."""

    verdict: DataFrame
    validation: DataFrame


def run_daily(
    specs: Sequence[TableSpec],
    sources: TableLookup,
    logs: TableLookup,
    warehouse: Warehouse,
    run_time: datetime,
    lookback: timedelta = NO_LOOKBACK,
    *,
    slices: TableLookup | None = None,
    settling_time: timedelta = DEFAULT_SETTLING_TIME,
) -> DailyRunResult:
    """Merge tables up to the preceding UTC midnight, then validate their logs as of ``run_time``.

    A failed merge raises before validation starts, and a failed validation does not roll back any
    merge. Each run writes a new version of the ``VALIDATIONS_TABLE`` report. If given, ``slices``
    is merged instead of the full logs. A live source is validated as of its own read time.
    """
    spark = warehouse.spark
    report = warehouse.report(VALIDATIONS_TABLE)
    midnight = datetime.combine(run_time.astimezone(UTC).date(), time(), UTC)

    def merge(spec: TableSpec) -> tuple:
        target = warehouse.main(spec.name.fqn)
        result = merge_table(
            spec, (slices or logs)(spec.name.fqn), target, midnight, lookback
        )
        return (
            *spec.name,
            result.cutoff,
            target.read().count() if target.current() else None,
        )

    merge_results = create_report_df(
        spark, run_in_parallel(spark, merge, specs), _TABLES_DDL
    )
    comparisons = validate_logs(
        spark, specs, sources, logs, run_time, settling_time=settling_time
    )
    validation = report.read(report.replace(comparisons))
    return DailyRunResult(_build_run_summary(merge_results, validation), validation)


def _build_run_summary(merge_results: DataFrame, validation: DataFrame) -> DataFrame:
    mismatches = (
        validation.where("NOT is_match")
        .groupBy(*REGISTRY_TABLE)
        .agg(sort_array(collect_set("column_name")).alias("mismatched_columns"))
    )
    failed_table_count = count("mismatched_columns").over(Window.partitionBy("db_name"))
    return (
        merge_results.join(mismatches, list(REGISTRY_TABLE), "left")
        .withColumn("run_ok", failed_table_count == 0)
        .withColumn(
            "mismatched_columns", coalesce("mismatched_columns", empty_string_array())
        )
    )
