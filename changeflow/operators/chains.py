"""Pointer jumping to traverse chains of any length in a logarithmic number of joins."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from changeflow.operators.skew import salted_join, min_hot_rows
from changeflow.runtime import materialize


def fold_chains(
    links: DataFrame, combine: Callable[[Column, Column], Column]
) -> DataFrame:
    """Traverse from each row to the end of its chain, folding the values along the path.

    Each row has a unique ``node``, the ``next`` node (null at a chain's end) and a ``value``.
    Other columns pass through. ``combine(acc, next_value)`` merges the values of two adjacent
    segments; ``next_value`` is null if the next node has no row. In the result ``next`` is
    null, except on rows that lead into a cycle.

    Each iteration doubles the distance a row has covered and rewrites only unresolved rows. If an
    iteration resolves no rows, only cycles remain.
    """
    links = materialize(links, "links")
    resolved = links.where("next IS NULL")
    pending = links.where("next IS NOT NULL")
    pending_count = pending.count()
    previous_count = None
    while pending_count not in (0, previous_count):
        targets = resolved.unionByName(pending).selectExpr(
            "node AS next", "next AS onward", "value AS ahead"
        )
        if pending_count > min_hot_rows(links.sparkSession):
            joined = salted_join(pending, targets, ["next"], "left", spread_by=["node"])
        else:
            # Few rows remain, so broadcast their join keys to avoid shuffling all the targets.
            join_keys = broadcast(pending.select("next"))
            joined = pending.join(
                targets.join(join_keys, "next", "left_semi"), "next", "left"
            )
        updated = joined.withColumns(
            {"next": col("onward"), "value": combine(col("value"), col("ahead"))}
        )
        updated = materialize(updated.drop("onward", "ahead"), "links")
        resolved = resolved.unionByName(updated.where("next IS NULL"))
        pending = updated.where("next IS NOT NULL")
        pending_count, previous_count = pending.count(), pending_count
    return resolved.unionByName(pending)
