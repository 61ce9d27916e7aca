"""Data quality checks for change logs that do not query the source database."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, timestamp_micros, when

from changeflow.functions.columns import all_not_null, quoted, struct_of
from changeflow.functions.times import MICROS_PER_DAY, periods_to_reach
from changeflow.model import (
    CHANGE_ID,
    COMMIT_TS,
    DAY,
    EPOCH,
    POSITION,
    SEND_TS,
    payload_columns,
)
from changeflow.operators.replay import (
    NEXT_TRUNCATE,
    deduplicate_changes,
    filter_keyed_changes,
    is_upsert,
    with_next_truncate,
)
from changeflow.operators.skew import OrderedScan, salted_join


def detect_missing_changes(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return changes inconsistent with the row's previous state, indicating a missing change.

    ``problem`` is 'missing_row' for a B or D of a row that does not exist, 'stale_image' for one
    that differs from the current row, and 'already_present' for an I or U of a row that still
    exists. The source must send full before-images.
    """
    image = struct_of(payload_columns(log))
    row_state = struct(when(is_upsert(), image).alias("row"), NEXT_TRUNCATE)
    changes = with_next_truncate(
        filter_keyed_changes(deduplicate_changes(log), keys), log
    )
    scan = OrderedScan.of(changes, keys, POSITION, like=log).previous(
        "__cf_before", row_state
    )

    prev_row = expr(
        f"if(__cf_before.{NEXT_TRUNCATE} <=> {NEXT_TRUNCATE}, __cf_before.row, NULL)"
    )
    problem = (
        when(is_upsert(), when(prev_row.isNotNull(), "already_present"))
        .when(prev_row.isNull(), "missing_row")
        .when(prev_row != image, "stale_image")
    )
    return (
        scan.result()
        .select(*CHANGE_ID, *map(quoted, keys), problem.alias("problem"))
        .where("problem IS NOT NULL")
    )


def merge_day() -> Column:
    """Return the first UTC midnight at or after a change's commit, in days since the epoch."""
    return periods_to_reach(col(COMMIT_TS), EPOCH, DAY)


def arrival_day(run_delay: timedelta) -> Column:
    """Return the first epoch day whose merge, run ``run_delay`` after midnight, sees the change."""
    return periods_to_reach(col(SEND_TS), EPOCH + run_delay, DAY)


def find_late_changes(
    log: DataFrame, run_delay: timedelta, scope: Sequence[str] = ()
) -> DataFrame:
    """Return changes that first arrived after the daily merge that should have applied them.

    Adds that merge's ``cutoff_ts`` and the ``lookback_days`` a later merge needs to include them.
    """
    lateness_columns = {
        "cutoff_ts": timestamp_micros(merge_day() * MICROS_PER_DAY),
        "lookback_days": (arrival_day(run_delay) - merge_day()).cast("int"),
    }
    return (
        deduplicate_changes(log, scope)
        .withColumns(lateness_columns)
        .where("lookback_days > 0")
    )


def find_orphans(
    children: DataFrame,
    keys: Sequence[str],
    foreign_key: str,
    parent_keys: DataFrame,
    like: DataFrame | None = None,
) -> DataFrame:
    """Return child rows whose non-null foreign key is not in the single-column ``parent_keys``.

    ``like`` is a proxy for skew detection: cheaper to read than ``children``, with the same hot keys.
    """
    fk_rows = children.where(all_not_null([foreign_key]))
    parents = parent_keys.toDF(foreign_key)
    return salted_join(
        fk_rows, parents, [foreign_key], "left_anti", spread_by=keys, like=like
    )
