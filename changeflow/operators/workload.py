"""Replication workload metrics: transactions, lag, merge sizes, skew and volume.

Most take a *combined log*: the union of several tables' logs, identified by a ``log_name`` column.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    floor,
    lit,
    median,
    percentile_approx,
    pmod,
    sort_array,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    unix_micros,
    unix_seconds,
    when,
)

from changeflow.functions.columns import quoted
from changeflow.functions.times import utc_date
from changeflow.model import (
    CHANGE_ID,
    COMMIT_TS,
    ENVELOPE_SCHEMA,
    EPOCH,
    OP,
    SEND_TS,
    TX_LSN,
)
from changeflow.operators.replay import deduplicate_changes, filter_keyed_changes
from changeflow.runtime import union_all

HOUR = timedelta(hours=1)
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000
# Sketches keep 2^14 hashes: exact up to that many keys, with a standard error of 0.8% beyond.
SKETCH_BITS = 14


def union_logs(logs: Mapping[str, DataFrame], columns: Sequence[str] = ()) -> DataFrame:
    """Union the envelope and selected payload columns of named batch or streaming logs."""
    projection = [quoted(name) for name in (*ENVELOPE_SCHEMA.names, *columns)]
    return union_all(
        log.selectExpr(*projection).withColumn("log_name", lit(name))
        for name, log in logs.items()
    )


def summarize_transactions(logs: DataFrame) -> DataFrame:
    """Summarize each source transaction: affected logs, change counts and final delivery time."""
    op_codes = {"inserts": "I", "updates": "U", "deletes": "D", "truncates": "T"}
    return (
        deduplicate_changes(logs, ["log_name"])
        .groupBy(TX_LSN)
        .agg(
            F.min(COMMIT_TS).alias("commit_ts"),
            sort_array(collect_set("log_name")).alias("log_names"),
            *(count_if(col(OP) == op).alias(name) for name, op in op_codes.items()),
            F.max(SEND_TS).alias("delivered_ts"),
        )
    )


def estimate_lag_percentiles(
    logs: DataFrame, percents: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate percentiles of commit-to-delivery lag in microseconds, per log and commit date."""
    lag = unix_micros(SEND_TS) - unix_micros(COMMIT_TS)
    quantiles = [percent / 100 for percent in percents]
    daily_stats = logs.groupBy(
        "log_name", utc_date(col(COMMIT_TS)).alias("commit_date")
    ).agg(
        count("*").alias("row_count"),
        percentile_approx(lag, quantiles, PERCENTILE_ACCURACY).alias("lags"),
        F.max(lag).alias("max_lag_us"),
    )
    lag_exprs = (
        f"lags[{index}] AS p{percent}_lag_us" for index, percent in enumerate(percents)
    )
    return daily_stats.selectExpr(
        "log_name", "commit_date", "row_count", *lag_exprs, "max_lag_us"
    )


def estimate_changed_keys(logs: DataFrame, key: str) -> DataFrame:
    """Estimate daily and trailing 7-day distinct key counts, per log and commit date.

    Weekly counts union the daily theta sketches, whose estimates depend only on the set of keys.
    """
    daily_sketches = (
        filter_keyed_changes(logs, [key])
        .groupBy("log_name", utc_date(col(COMMIT_TS)).alias("day"))
        .agg(
            count("*").alias("rows"),
            theta_sketch_agg(quoted(key), SKETCH_BITS).alias("keys"),
        )
    )
    is_same_day = col("age") == 0
    return (
        daily_sketches.selectExpr("*", "explode(sequence(0, 6)) AS age")
        .groupBy("log_name", date_add("day", "age").alias("commit_date"))
        .agg(
            F.max(when(is_same_day, col("rows"))).alias("row_count"),
            F.max(when(is_same_day, theta_sketch_estimate("keys"))).alias("day_keys"),
            theta_sketch_estimate(theta_union_agg("keys", SKETCH_BITS)).alias(
                "week_keys"
            ),
        )
        .where("row_count IS NOT NULL")
    )


def find_frequent_keys(log: DataFrame, key: str, min_percent: int = 1) -> DataFrame:
    """Return exact counts for keys in at least ``min_percent`` of the rows with a non-null key."""
    key_values = log.selectExpr(f"{quoted(key)} AS key_value").where(
        "key_value IS NOT NULL"
    )
    return (
        key_values.groupBy("key_value")
        .agg(count("*").alias("estimated_rows"))
        .withColumn("log_rows", key_values.agg(count("*")).scalar())
        .where(col("estimated_rows") * 100 >= col("log_rows") * min_percent)
    )


def forecast_volume(
    log: DataFrame,
    train_start: datetime,
    forecast_start: datetime,
    forecast_end: datetime,
) -> DataFrame:
    """Return actual and forecast hourly changes, trained on full weeks before ``forecast_start``.

    The forecast is the baseline volume for the hour of day, multiplied by a day-of-week seasonal
    factor. Both are medians, so one-off bulk transactions do not distort the baseline.
    """
    start_hour, split_hour, end_hour = (
        (timestamp - EPOCH) // HOUR
        for timestamp in (train_start, forecast_start, forecast_end)
    )
    in_period = (col(COMMIT_TS) >= train_start) & (col(COMMIT_TS) < forecast_end)
    hourly_counts = (
        log.where(col(OP).isin("I", "U", "D") & in_period)
        .groupBy(floor(unix_seconds(COMMIT_TS) / 3600).alias("hour"))
        .agg(count_distinct(*CHANGE_ID).alias("changes"))
    )
    hours = log.sparkSession.range(start_hour, end_hour, numPartitions=1).toDF("hour")
    return (
        hours.join(hourly_counts, "hour", "left")
        .selectExpr("hour", "coalesce(changes, 0) AS actual")
        .withColumn("known", when(col("hour") < split_hour, col("actual")))
        .withColumn("usual", median("known").over(Window.partitionBy(pmod("hour", 24))))
        .withColumn(
            "level",
            median(try_divide("known", "usual")).over(
                Window.partitionBy(pmod(floor(col("hour") / 24), 7))
            ),
        )
        .where(col("hour") >= split_hour)
        .selectExpr(
            "timestamp_seconds(hour * 3600) AS hour_start",
            "actual AS actual_changes",
            "coalesce(usual, 0) * coalesce(level, 1) AS forecast_changes",
        )
    )
