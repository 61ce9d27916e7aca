"""Monitors for per-source replication lag and inactivity."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    pmod,
    sequence,
    substring_index,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from changeflow.functions.naming import table_of_file
from changeflow.functions.times import periods_to_reach, seconds_between
from changeflow.model import EPOCH, MICROSECOND, DeliveryId
from changeflow.operators.replay import last_per_key
from changeflow.operators.wal.frames import begin_commit_ts
from changeflow.runtime import (
    collect_metadata,
    materialize,
    create_report_df,
    union_all,
)
from changeflow.sources.table import Layout, Table, Version
from changeflow.streaming.runner import start_batches

DEFAULT_LAG_WINDOW = timedelta(seconds=1)
FRAME_SILENCE_THRESHOLD = timedelta(seconds=60)
FILE_SILENCE_THRESHOLD = timedelta(seconds=600)
_SILENCE_DDL = "source string, silent_from timestamp, silent_until timestamp"


def start_lag_monitor(
    frames: DataFrame,
    target: Table,
    checkpoint_dir: str,
    window_duration: timedelta = DEFAULT_LAG_WINDOW,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Record the message count, maximum LSN and latest commit time per source and tumbling window.

    Each micro-batch appends partial aggregates, which ``read_lag`` combines. This needs no state or
    watermark, so a source is reported no matter how far it lags behind the others.
    """

    def append_metrics(batch_df: DataFrame, delivery: DeliveryId) -> None:
        window = F.window("send_time", f"{window_duration.total_seconds()} seconds")
        partial_metrics = batch_df.groupBy("source", window).agg(
            count("*").alias("message_count"),
            F.max("data_start").alias("max_lsn"),
            F.max(begin_commit_ts()).alias("newest_commit_ts"),
        )
        window_bounds = {
            "tick_start": col("window.start"),
            "tick_end": col("window.end"),
        }
        target.append(
            partial_metrics.withColumns(window_bounds).drop("window"),
            Layout("tick_start"),
            delivery,
        )

    return start_batches(frames, checkpoint_dir, append_metrics, interval)


def read_lag(target: Table) -> DataFrame:
    """Return lag metrics per source and window, with ``delay_seconds`` as of the window end."""
    return (
        target.read()
        .groupBy("source", "tick_start")
        .agg(
            F.sum("message_count").alias("message_count"),
            F.max("max_lsn").alias("max_lsn"),
            F.max("newest_commit_ts").alias("newest_commit_ts"),
            seconds_between(F.max("newest_commit_ts"), F.max("tick_end")).alias(
                "delay_seconds"
            ),
        )
    )


def frame_activity(frames: DataFrame) -> DataFrame:
    """Convert frames to activity records for the silence monitor."""
    return frames.selectExpr("source", "send_time AS time")


def file_activity(lines: DataFrame) -> DataFrame:
    """Convert change file lines to silence monitor input, using the database as the source."""
    database = substring_index(table_of_file(col("file_name")), ".", 1)
    arrivals = lines.withColumn("source", database).where("source IS NOT NULL")
    return arrivals.selectExpr("source", "arrived_at AS time", "file_name")


def start_silence_monitor(
    activity: DataFrame,
    target: Table,
    checkpoint_dir: str,
    threshold: timedelta,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Record each activity gap longer than ``threshold`` per ``source``. ``time`` must be ascending.

    If the stream has a ``file_name`` column, one row is written per file that ended a gap. The
    boundary timestamps of each source's latest period are kept as state, because the next
    micro-batch may contain more files that end the same gap.
    """
    state_table = _last_seen_table(target, checkpoint_dir)
    gap_micros = unix_micros("silent_until") - unix_micros("silent_from")

    def record_gaps(batch_df: DataFrame, delivery: DeliveryId) -> None:
        if state_table.has(delivery):
            return
        event_times = batch_df.selectExpr("source", "time", "time AS new_time")
        if state_table.current():
            event_times = union_all([event_times, state_table.read()])
        periods = materialize(
            _summarize_active_periods(event_times, threshold), "periods"
        )

        gaps = (
            periods.where(gap_micros > threshold // MICROSECOND)
            .where("silent_until = first_new")
            .select("source", "silent_from", "silent_until")
        )
        if "file_name" in batch_df.columns:
            files = batch_df.withColumnRenamed("time", "silent_until").distinct()
            gaps = gaps.join(files, ["source", "silent_until"])
        target.append(gaps, delivery=delivery)

        next_state = last_per_key(periods, ["source"], ["period"]).selectExpr(
            "source",
            "explode(array_compact(array(silent_from, silent_until, latest))) AS time",
        )
        state_table.replace(next_state, delivery=delivery)

    return start_batches(activity, checkpoint_dir, record_gaps, interval)


def read_silences(target: Table) -> DataFrame:
    """Return one row per gap, with its duration in ``gap_seconds``.

    For file activity, ``files_after`` is the number of files that ended the gap.
    """
    gaps = target.read()
    if "file_name" in gaps.columns:
        files_after = count_distinct("file_name").alias("files_after")
        gaps = gaps.groupBy("source", "silent_from", "silent_until").agg(files_after)
    gap_seconds = seconds_between(col("silent_from"), col("silent_until"))
    return gaps.withColumn("gap_seconds", gap_seconds)


def publish_warnings(
    gaps: Table,
    checkpoint_dir: str,
    warnings: Table,
    threshold: timedelta,
    now: datetime,
) -> None:
    """Append one warning per source for each ``threshold`` of inactivity, up to ``now``.

    This reads only what the silence monitor has already recorded, so it reports ongoing gaps even
    if all sources are down. Each source's last warning time is committed with the warnings, so
    none is lost or duplicated.
    """
    warnings_version = warnings.current() or Version()
    gaps_version = gaps.current() or Version()
    gaps_read = warnings_version.properties.get("gaps_read", 0)
    last_warned = warnings_version.properties.get("warned", {})
    silences = [create_report_df(gaps.spark, [], _SILENCE_DDL)]
    if unread_parts := gaps.version_files.appended(gaps_read, gaps_version.number):
        closed_gaps = (
            gaps.read(gaps_version, parts=unread_parts).drop("file_name").distinct()
        )
        silences.append(closed_gaps)
        # A gap that ends after `now` can still produce warnings, so it must be read again.
        if closed_gaps.where(col("silent_until") > now).isEmpty():
            gaps_read = gaps_version.number
    if (state_table := _last_seen_table(gaps, checkpoint_dir)).current():
        silences.append(
            state_table.read().groupBy("source").agg(F.max("time").alias("silent_from"))
        )

    last_warned_df = create_report_df(
        gaps.spark, last_warned.items(), "source string, warned bigint"
    )
    due_warnings = _get_due_warnings(
        union_all(silences).join(last_warned_df, "source", "left"), threshold, now
    )
    latest_warnings = due_warnings.groupBy("source").agg(
        unix_micros(F.max("warned_at"))
    )
    new_properties = {
        "gaps_read": gaps_read,
        "warned": last_warned | dict(collect_metadata(latest_warnings, "sources")),
    }
    if new_properties != warnings_version.properties:
        warnings.append(due_warnings, **new_properties)


def _get_due_warnings(
    silences: DataFrame, threshold: timedelta, now: datetime
) -> DataFrame:
    """Return a warning at each multiple of ``threshold`` from the start of each gap.

    Only times after ``warned`` and before both the end of the gap and ``now`` are included.
    """
    step = threshold // MICROSECOND
    start = unix_micros("silent_from")
    lower_bound = greatest(start, "warned")
    first = lower_bound + step - pmod(lower_bound - start, step)
    last = unix_micros(least("silent_until", lit(now))) - 1
    due_micros = explode(when(first <= last, sequence(first, last, lit(step))))
    return silences.withColumn("due", due_micros).select(
        "source",
        timestamp_micros("due").alias("warned_at"),
        col("silent_from").alias("last_seen"),
        expr("(due - unix_micros(silent_from)) div 1000000 AS silent_seconds"),
    )


def _last_seen_table(gaps: Table, checkpoint_dir: str) -> Table:
    return Table(gaps.spark, f"{checkpoint_dir}/last-seen")


def _summarize_active_periods(event_times: DataFrame, duration: timedelta) -> DataFrame:
    """Return the preceding gap, first new time and latest time per source and active period.

    A gap longer than a period can only occur between periods, so the window function needs just
    one row per period, regardless of message volume.
    """
    source_window = Window.partitionBy("source").orderBy("period")
    return (
        event_times.groupBy(
            "source", periods_to_reach(col("time"), EPOCH, duration).alias("period")
        )
        .agg(
            F.min("time").alias("silent_until"),
            F.min("new_time").alias("first_new"),
            F.max("time").alias("latest"),
        )
        .withColumn("silent_from", lag("latest").over(source_window))
    )
