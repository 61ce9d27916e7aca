"""Filter and deduplicate change logs, handle truncates, and replay logs into table snapshots.

Replay applies changes in log order. I and U upsert the full row for their key, B and D delete it,
and T deletes every row. Only the latest change per key matters, so no sequential pass is needed.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr, when

from changeflow.functions.columns import all_not_null, quoted, struct_of
from changeflow.functions.times import utc_date
from changeflow.model import (
    CHANGE_ID,
    COMMIT_DATE,
    COMMIT_TS,
    LOG_ORDER,
    OP,
    ORDINAL,
    POSITION,
    TX_LSN,
    payload_columns,
)
from changeflow.operators.left_out import fill_unchanged_values
from changeflow.operators.skew import (
    OrderedScan,
    SortedValues,
    with_global_row_number,
    sort_key,
)
from changeflow.runtime import materialize

NEXT_TRUNCATE = "__cf_next_truncate"
MAX_LISTED_TRUNCATES = 10_000


class TruncatePosition(NamedTuple):
    """The log position of a truncate. Later positions compare greater."""

    commit_micros: int
    tx_lsn: int
    ordinal: int


def is_upsert() -> Column:
    return expr(f"{OP} IN ('I', 'U')")


def is_truncate() -> Column:
    return expr(f"{OP} = 'T'")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key. See ``last_per_key`` for why this tolerates key skew."""
    return _top_row_per_key(df, keys, [asc(quoted(name)) for name in order])


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key.

    Spark applies a ``row_number() = 1`` filter on both sides of the shuffle, like a partial
    aggregate, so even a hot key shuffles only one row per input partition.
    """
    return _top_row_per_key(df, keys, [desc(quoted(name)) for name in order])


def _top_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*map(quoted, keys)).orderBy(*order)
    )
    return (
        df.withColumn("__cf_rank", row_number).where("__cf_rank = 1").drop("__cf_rank")
    )


def slice_log(log_df: DataFrame, after: datetime | None, until: datetime) -> DataFrame:
    """Return rows with ``after < commit time <= until``, pruning date partitions if present."""
    if until is None:
        raise ValueError("reading a change log needs an upper cutoff")
    if any(bound.tzinfo is None for bound in (after, until) if bound):
        raise ValueError("cutoffs must carry a time zone")
    is_date_partitioned = COMMIT_DATE in log_df.columns
    in_range = col(COMMIT_TS) <= until
    if is_date_partitioned:
        in_range &= col(COMMIT_DATE) <= until.astimezone(UTC).date()
    if after:
        in_range &= col(COMMIT_TS) > after
    if after and is_date_partitioned:
        in_range &= col(COMMIT_DATE) >= after.astimezone(UTC).date()
    return log_df.where(in_range)


def select_change_payload(
    log_df: DataFrame, ops: Sequence[str] = ("I", "U", "D")
) -> DataFrame:
    """Select the operation, commit time and payload of changes whose operation is in ``ops``."""
    filtered_df = log_df.where(col(OP).isin(*ops))
    return filtered_df.selectExpr(OP, COMMIT_TS, *map(quoted, payload_columns(log_df)))


def deduplicate_changes(
    log_df: DataFrame, scope_columns: Sequence[str] = ()
) -> DataFrame:
    """Keep each change's first delivery. ``scope_columns`` identify the table in a multi-table log."""
    return first_per_key(log_df, [*CHANGE_ID, *scope_columns], LOG_ORDER)


def filter_keyed_changes(log_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return row-level changes, excluding truncates and rows with a null in any key column."""
    return log_df.where(~is_truncate() & all_not_null(keys))


def find_last_truncate(log_df: DataFrame) -> TruncatePosition | None:
    """Return the position of the latest truncate, if any, reading only envelope columns."""
    positions_df = log_df.where(is_truncate()).selectExpr(
        f"unix_micros({COMMIT_TS}) AS at", TX_LSN, ORDINAL
    )
    latest = positions_df.orderBy(positions_df.columns, ascending=False).first()
    return TruncatePosition(*latest) if latest else None


def filter_after_truncate(
    log_df: DataFrame, truncate: TruncatePosition | None
) -> DataFrame:
    """Return the rows after a truncate, including any reloaded in the same transaction.

    The commit time filter is pushed down to the scan, so earlier data in a stored log is skipped.
    """
    if truncate is None:
        return log_df
    truncated_at = f"timestamp_micros({truncate.commit_micros})"
    if COMMIT_DATE in log_df.columns:
        log_df = log_df.where(col(COMMIT_DATE) >= utc_date(expr(truncated_at)))
    is_later = (
        f"({TX_LSN}, {ORDINAL}, {OP}) > ({truncate.tx_lsn}L, {truncate.ordinal}L, 'T')"
    )
    return log_df.where(
        f"{COMMIT_TS} >= {truncated_at} AND ({COMMIT_TS} > {truncated_at} OR {is_later})"
    )


def filter_after_last_truncate(log_df: DataFrame) -> DataFrame:
    """Return the rows after the latest truncate, or all rows if there is none."""
    return filter_after_truncate(log_df, find_last_truncate(log_df))


def filter_after_last_truncate_per_table(
    log_df: DataFrame, table_column: str
) -> DataFrame:
    """Like ``filter_after_last_truncate``, but per ``table_column`` value in a multi-table log."""
    position = struct_of(POSITION)
    truncates_df = (
        log_df.where(is_truncate())
        .groupBy(table_column)
        .agg(F.max(position).alias("__cf_barrier"))
    )
    return (
        log_df.join(materialize(truncates_df, "truncates"), table_column, "left")
        .where(col("__cf_barrier").isNull() | (position > col("__cf_barrier")))
        .drop("__cf_barrier")
    )


def with_next_truncate(changes_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Add ``NEXT_TRUNCATE``, the position of the first truncate in ``log_df`` after each change.

    The position's timestamp is in microseconds. There are usually few enough truncates to embed in
    the query plan as a literal, which avoids sorting the changes.
    """
    position = sort_key(log_df, POSITION)
    truncates_df = log_df.where(is_truncate()).select(*POSITION).distinct()
    positions_df = truncates_df.select(position.alias("position"))
    positions = [row.position for row in positions_df.take(MAX_LISTED_TRUNCATES + 1)]
    if len(positions) <= MAX_LISTED_TRUNCATES:
        sorted_positions = SortedValues(
            positions, positions_df.schema["position"].dataType
        )
        return changes_df.withColumn(
            NEXT_TRUNCATE, sorted_positions.first_above(position)
        )
    markers_df = truncates_df.withColumn("__cf_mark", position)
    scan = OrderedScan.of(
        changes_df.unionByName(markers_df, allowMissingColumns=True), [], POSITION
    )
    scanned_df = scan.following(NEXT_TRUNCATE, col("__cf_mark")).result()
    return scanned_df.where("__cf_mark IS NULL").drop("__cf_mark")


def get_latest_changes(log_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest change per key, regardless of operation. Truncates are ignored."""
    return last_per_key(filter_keyed_changes(log_df, keys), keys, LOG_ORDER)


def get_live_rows(latest_df: DataFrame, lineage: Sequence[str] = ()) -> DataFrame:
    """Return the payload and ``lineage`` envelope columns of upserts from ``get_latest_changes``."""
    return latest_df.where(is_upsert()).selectExpr(
        *map(quoted, [*payload_columns(latest_df), *lineage])
    )


def rebuild_snapshot(
    log_df: DataFrame, keys: Sequence[str], as_of: datetime
) -> DataFrame:
    """Rebuild a point-in-time snapshot of a table using only its change log."""
    changes_df = filter_after_last_truncate(slice_log(log_df, None, as_of))
    return get_live_rows(
        fill_unchanged_values(get_latest_changes(changes_df, keys), changes_df, keys)
    )


def rebuild_keyless_snapshot(log_df: DataFrame) -> DataFrame:
    """Rebuild a keyless table as a multiset: each distinct row with its count in ``occurrences``."""
    return (
        deduplicate_changes(filter_after_last_truncate(log_df))
        .groupBy(*map(quoted, payload_columns(log_df)))
        .agg(F.sum(when(is_upsert(), 1).otherwise(-1)).alias("occurrences"))
        .where("occurrences > 0")
    )


def compact_log(log_df: DataFrame, keys: Sequence[str], cutoff: datetime) -> DataFrame:
    """Return the smallest log with the same state at ``cutoff`` and the same changes after it."""
    old_df = deduplicate_changes(
        filter_after_last_truncate(slice_log(log_df, None, cutoff))
    )
    recent_df = deduplicate_changes(log_df.where(col(COMMIT_TS) > cutoff))
    return (
        fill_unchanged_values(get_latest_changes(old_df, keys), old_df, keys)
        .where(is_upsert())
        .unionByName(recent_df)
    )


def with_replay_number(log_df: DataFrame) -> DataFrame:
    """Add ``replay_no``, a consecutive 1-based row number in log order."""
    return with_global_row_number(log_df, LOG_ORDER, "replay_no")
