"""Queries that store, slice, replay and audit the lending change logs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from changeflow.model import CHANGE_ID, POSITION, SEND_TS
from changeflow.operators import audits, history, replay, workload
from changeflow.plans.logs import append_log, compact_log, read_slice
from changeflow.plans.merging import RUN_DELAY
from changeflow.queries.tables import (
    PRIMARY_KEY,
    create_scratch_table,
    read,
    read_logs,
    parse_utc,
)
from changeflow.runtime import run_in_parallel, union_all

# The column by which each log is joined to the others.
JOIN_KEYS = {"user_log": "id", "loan_log": "user_id", "repayment_log": "loan_id"}


def log_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append loan changes to a new date-partitioned log in two batches and read it back."""
    changes = read(spark, data_dir, "loan_log")
    log = create_scratch_table(spark, "loan-log")
    is_first_batch = col(SEND_TS) < parse_utc("2024-01-20")
    append_log(log, changes.where(is_first_batch))
    append_log(log, changes.where(~is_first_batch))
    return log.read(with_day=True)


def cutoff_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read three days of loan inserts, updates and deletes from a log partitioned by commit date."""
    log = create_scratch_table(spark, "loan-log")
    append_log(log, read(spark, data_dir, "loan_log"))
    return replay.select_change_payload(
        read_slice(log, parse_utc("2024-01-22"), parse_utc("2024-01-25"))
    )


def change_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the operation, commit time and payload of each repayment insert, update and delete."""
    return replay.select_change_payload(read(spark, data_dir, "repayment_log"))


def truncate_barrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log's changes after its last truncate, or all of them if it has none."""
    retained_changes = _run_per_log(
        spark, data_dir, lambda _, log: replay.filter_after_last_truncate(log)
    )
    return retained_changes.select("log_name", *POSITION, "id")


def latest_change_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest change for each user."""
    return replay.get_latest_changes(read(spark, data_dir, "user_log"), PRIMARY_KEY)


def snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the repayments snapshot as of 2024-01-24 from the change log alone."""
    return replay.rebuild_snapshot(
        read(spark, data_dir, "repayment_log"), PRIMARY_KEY, parse_utc("2024-01-24")
    )


def ordered_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number loan changes in commit order so a consumer can apply them sequentially."""
    return replay.with_replay_number(read(spark, data_dir, "loan_log"))


def log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the loan log, removing duplicates and changes superseded as of 2024-01-22."""
    log = create_scratch_table(spark, "loan-log")
    compact_log(
        log, PRIMARY_KEY, parse_utc("2024-01-22"), read(spark, data_dir, "loan_log")
    )
    return log.read()


def row_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 loan history: one row per version with its validity interval."""
    return history.build_row_versions(read(spark, data_dir, "loan_log"), PRIMARY_KEY)


def update_column_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns changed by each loan update."""
    return history.compute_update_diffs(read(spark, data_dir, "loan_log"), "id")


def key_change_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each primary key change to the loan's final id."""
    return history.trace_key_lineage(read(spark, data_dir, "loan_log"), "id")


def lost_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes in each log that indicate an earlier change is missing."""
    return _run_per_log(
        spark, data_dir, lambda _, log: audits.detect_missing_changes(log, PRIMARY_KEY)
    )


def late_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that arrived after their daily merge and the lookback needed to include them."""
    late_changes = audits.find_late_changes(
        _read_combined_logs(spark, data_dir), RUN_DELAY, ["log_name"]
    )
    return late_changes.select(
        "log_name", *CHANGE_ID, "id", SEND_TS, "cutoff_ts", "lookback_days"
    )


def orphans_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans and repayments that reference a missing user or loan as of 2024-01-28."""
    logs = read_logs(spark, data_dir)
    snapshots = {
        name: replay.rebuild_snapshot(log, PRIMARY_KEY, parse_utc("2024-01-28"))
        for name, log in logs.items()
    }

    def check_foreign_key(child: str, foreign_key: str, parent: str) -> DataFrame:
        children = snapshots[f"{child}_log"]
        parent_ids = snapshots[f"{parent}_log"].select("id")
        orphans = audits.find_orphans(
            children, PRIMARY_KEY, foreign_key, parent_ids, like=logs[f"{child}_log"]
        )
        return orphans.selectExpr(
            f"'{child}' AS child_table", "id", f"{foreign_key} AS missing_id"
        )

    return union_all(
        [
            check_foreign_key("loan", "user_id", "user"),
            check_foreign_key("repayment", "loan_id", "loan"),
        ]
    )


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize source transactions across all logs, with change counts and delivery time."""
    return workload.summarize_transactions(_read_combined_logs(spark, data_dir))


def lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily replication lag percentiles for each log."""
    return workload.estimate_lag_percentiles(_read_combined_logs(spark, data_dir))


def changed_keys_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct keys a daily or weekly merge of each log would affect."""
    return workload.estimate_changed_keys(_read_combined_logs(spark, data_dir), "id")


def hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skewed join keys that account for at least 1% of a log's rows."""
    return _run_per_log(
        spark,
        data_dir,
        lambda name, log: workload.find_frequent_keys(log, JOIN_KEYS[name]),
    )


def change_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one week of hourly loan change volume from the preceding four weeks."""
    period_bounds = (
        parse_utc("2024-01-01"),
        parse_utc("2024-01-29"),
        parse_utc("2024-02-05"),
    )
    return workload.forecast_volume(read(spark, data_dir, "loan_log"), *period_bounds)


def _read_combined_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return workload.union_logs(read_logs(spark, data_dir), PRIMARY_KEY)


def _run_per_log(
    spark: SparkSession, data_dir: str, query: Callable[[str, DataFrame], DataFrame]
) -> DataFrame:
    logs = read_logs(spark, data_dir)

    def run_and_label(name: str) -> DataFrame:
        return query(name, logs[name]).select(lit(name).alias("log_name"), "*")

    return union_all(run_in_parallel(spark, run_and_label, logs))
