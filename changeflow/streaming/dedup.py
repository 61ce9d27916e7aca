"""Streaming deduplication of redelivered changes."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, min_by
from pyspark.sql.streaming import StreamingQuery

from changeflow.functions.columns import struct_of
from changeflow.model import COMMIT_TS, POSITION, SEND_TS
from changeflow.plans.logs import LOG_LAYOUT
from changeflow.sources.table import Table
from changeflow.streaming.runner import start_updates

MAX_LATENESS = timedelta(days=7)


def deduplicate_stream(
    changes: DataFrame,
    scope_columns: Sequence[str] = (),
    max_lateness: timedelta = MAX_LATENESS,
) -> DataFrame:
    """Return an update-mode stream containing the first delivery of each change.

    ``scope_columns`` identify the table in a multi-table stream. A change stays in state until one
    committed more than ``max_lateness`` after it is seen. Duplicates that arrive after that are
    dropped by the watermark and counted by ``count_dropped_late_rows``.

    Unlike ``dropDuplicates``, the aggregation combines duplicates before the shuffle and keeps the
    earliest. Each change is emitted only by the micro-batch that first sees it.
    """
    # Add a second because a watermark also drops rows that are late by exactly its delay.
    watermark_delay = max_lateness + timedelta(seconds=1)
    return (
        changes.withWatermark(COMMIT_TS, f"{watermark_delay.total_seconds()} seconds")
        .withColumn("__cf_batch_ts", current_timestamp())
        .groupBy(*scope_columns, *POSITION)
        .agg(
            min_by(struct_of(changes.columns), SEND_TS).alias("first"),
            (F.min("__cf_batch_ts") == F.max("__cf_batch_ts")).alias("is_new"),
        )
        .where("is_new")
        .select("first.*")
    )


def start_dedup(
    changes: DataFrame,
    target: Table,
    checkpoint_dir: str,
    scope_columns: Sequence[str] = (),
    max_lateness: timedelta = MAX_LATENESS,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that appends the output of ``deduplicate_stream`` to a duplicate-free log."""
    deduplicated = deduplicate_stream(changes, scope_columns, max_lateness)
    return start_updates(deduplicated, target, LOG_LAYOUT, checkpoint_dir, interval)


def count_dropped_late_rows(query: StreamingQuery) -> int:
    """Count the late changes dropped by the watermark in the query's recent micro-batches."""
    operators = (
        op for progress in query.recentProgress for op in progress.stateOperators
    )
    return sum(op.numRowsDroppedByWatermark for op in operators)
