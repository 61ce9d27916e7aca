"""Historical queries on a change log: row versions, update diffs, key lineage and as-of joins."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lead,
    least,
    lit,
    min_by,
    shiftrightunsigned,
    struct,
    when,
)

from changeflow.functions.columns import quoted_col, differing_fields, quoted, struct_of
from changeflow.functions.times import periods_to_reach
from changeflow.model import (
    COMMIT_TS,
    LOG_ORDER,
    OP,
    ORDINAL,
    POSITION,
    SEND_TS,
    TX_LSN,
    payload_columns,
)
from changeflow.operators.chains import fold_chains
from changeflow.operators.left_out import fill_unchanged_values
from changeflow.operators.replay import (
    NEXT_TRUNCATE,
    deduplicate_changes,
    filter_keyed_changes,
    last_per_key,
    is_upsert,
    slice_log,
    with_next_truncate,
)
from changeflow.operators.skew import OrderedScan
from changeflow.runtime import materialize, union_all


def build_row_versions(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build SCD Type 2 rows, each valid from its commit until the key's next change or a truncate."""
    changes = fill_unchanged_values(
        filter_keyed_changes(deduplicate_changes(log), keys), log, keys
    )
    changes = with_next_truncate(changes, log)
    versions = (
        OrderedScan.of(changes, keys, POSITION, like=log)
        .running_total("__cf_version_no", is_upsert().cast("bigint"))
        .following("__cf_next_change_ts", col(COMMIT_TS))
        .result()
    )
    valid_to = least("__cf_next_change_ts", _next_truncate_ts())
    return versions.where(is_upsert()).select(
        *map(quoted, payload_columns(log)),
        col("__cf_version_no").alias("version_no"),
        col(COMMIT_TS).alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def build_snapshot_ranges(
    log: DataFrame,
    keys: Sequence[str],
    start: datetime,
    end: datetime,
    period: timedelta,
) -> DataFrame:
    """Build table snapshots for a series of cutoffs in one pass over the log.

    Cutoffs are indexed from 0 at ``start``. Each row is valid from ``first_cutoff`` through
    ``last_cutoff``. Only the latest change per key and cutoff is kept before sorting, so the
    number of cutoffs bounds the window size even for a hot key.
    """

    def to_cutoff_index(timestamp: Column) -> Column:
        index = periods_to_reach(timestamp, start, period)
        return when(index < 0, 0).otherwise(index)

    log_slice = slice_log(log, None, end)
    changes = fill_unchanged_values(
        filter_keyed_changes(log_slice, keys), log_slice, keys
    )
    changes = changes.withColumn("first_cutoff", to_cutoff_index(col(COMMIT_TS)))
    next_change_cutoff = lead("first_cutoff").over(
        Window.partitionBy(*map(quoted, keys)).orderBy("first_cutoff")
    )
    expiry_cutoff = least(
        next_change_cutoff,
        to_cutoff_index(_next_truncate_ts()),
        lit((end - start) // period + 1),
    )
    return (
        with_next_truncate(
            last_per_key(changes, [*keys, "first_cutoff"], LOG_ORDER), log_slice
        )
        .withColumn("last_cutoff", expiry_cutoff - 1)
        .where(is_upsert() & expr("first_cutoff <= last_cutoff"))
        .selectExpr(*map(quoted, payload_columns(log)), "first_cutoff", "last_cutoff")
    )


def join_as_of(
    facts: DataFrame,
    log: DataFrame,
    *,
    key: str,
    foreign_key: str,
    time: str,
    name: str,
) -> DataFrame:
    """Add a struct column ``name`` with the row each fact references, as of the fact's timestamp.

    Changes committed exactly at that timestamp are included. The struct is null if the row did not
    exist then. Facts and changes share one timeline per key, so a fact matches at most one change.
    """

    def to_timeline(changes: DataFrame, *extra_columns: Column) -> DataFrame:
        sort_columns = (
            quoted_col(key).alias("key"),
            col(COMMIT_TS).alias("time"),
            lit(-1).alias("tie"),
        )
        return changes.select(*sort_columns, *extra_columns)

    fact = struct_of(facts.columns)
    fact_rows = facts.select(
        quoted_col(foreign_key).alias("key"),
        quoted_col(time).alias("time"),
        shiftrightunsigned(F.hash(fact), 1).alias("tie"),
        fact.alias("fact"),
    )
    version = struct(
        when(is_upsert(), struct_of(payload_columns(log))).alias("row"),
        _next_truncate_ts().alias("truncated_ts"),
    )
    per_commit = last_per_key(
        filter_keyed_changes(log, [key]), [key, COMMIT_TS], LOG_ORDER
    )
    versions = with_next_truncate(fill_unchanged_values(per_commit, log, [key]), log)
    timeline = union_all([fact_rows, to_timeline(versions, version.alias("version"))])
    return (
        OrderedScan.of(
            timeline, ["key"], ["time", "tie"], union_all([fact_rows, to_timeline(log)])
        )
        .previous("seen", col("version"))
        .result()
        .where("fact IS NOT NULL")
        .selectExpr(
            "fact.*", f"if(seen.truncated_ts <= time, NULL, seen.row) AS {quoted(name)}"
        )
    )


def compute_update_diffs(log: DataFrame, key: str) -> DataFrame:
    """Return each update's old key, new key and changed columns (null without a before-image)."""
    changed_columns = differing_fields("before", "after", payload_columns(log))
    return _pair_update_images(log, payload_columns(log)).select(
        TX_LSN,
        ORDINAL,
        col("before")[key].alias("old_id"),
        col("after")[key].alias("new_id"),
        when(col("before").isNotNull(), changed_columns).alias("changed_columns"),
    )


def trace_key_lineage(log: DataFrame, key: str) -> DataFrame:
    """For each key change, return the row's ``final_id`` and the number of hops to reach it.

    Each key change links to the first later one whose old key matches its new key.
    """
    order_by = [COMMIT_TS, TX_LSN, ORDINAL]
    key_changes = materialize(
        _pair_update_images(log, [key, COMMIT_TS])
        .selectExpr(
            f"after.{COMMIT_TS}",
            TX_LSN,
            ORDINAL,
            f"before.{quoted(key)} AS old_id",
            f"after.{quoted(key)} AS new_id",
        )
        .where("old_id != new_id"),
        "renumberings",
    )
    endpoints = key_changes.select(
        "*",
        struct_of(order_by).alias("node"),
        expr("explode(array(old_id, new_id)) AS id"),
    )
    links = (
        OrderedScan.of(endpoints, ["id"], order_by)
        .following("next", expr("if(id = old_id, node, NULL)"))
        .result()
        .where("id = new_id")
        .withColumn("value", expr("struct(new_id AS final_id, 1 AS hops)"))
    )
    chains = fold_chains(
        links,
        lambda acc, next_value: next_value.withField(
            "hops", acc["hops"] + next_value["hops"]
        ),
    )
    return chains.select(
        TX_LSN, ORDINAL, "old_id", "new_id", "value.final_id", "value.hops"
    )


def _pair_update_images(log: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per update, with ``before`` and ``after`` structs from its earliest B and U."""

    def first_image(op: str) -> Column:
        return min_by(
            struct_of(columns), when(col(OP) == op, struct_of([COMMIT_TS, SEND_TS]))
        )

    return (
        log.where(col(OP).isin("B", "U"))
        .groupBy(TX_LSN, ORDINAL)
        .agg(first_image("B").alias("before"), first_image("U").alias("after"))
        .where("after IS NOT NULL")
    )


def _next_truncate_ts() -> Column:
    return expr(f"timestamp_micros({NEXT_TRUNCATE}.{COMMIT_TS})")
