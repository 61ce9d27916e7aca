"""Rebuild the current rows of all tables from their change events, keeping values as text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    map_from_entries,
    struct,
    when,
)

from changeflow.model import CHANGE_ID, ENVELOPE_SCHEMA, MESSAGE_ORDER, OP, POSITION
from changeflow.operators.left_out import forward_fill_values
from changeflow.operators.replay import (
    filter_after_last_truncate_per_table,
    first_per_key,
    last_per_key,
    is_upsert,
)
from changeflow.operators.wal.context import places_of
from changeflow.operators.wal.frames import FRAME_KEY


def with_key_positions(relations: DataFrame, primary_keys: DataFrame) -> DataFrame:
    """Add ``key_places``, the positions of the primary key columns within each relation."""
    positions = places_of(col("key_columns"))
    return relations.join(primary_keys, "table_fqn", "left").withColumn(
        "key_places", positions
    )


def build_text_log(events: DataFrame) -> DataFrame:
    """Build one deduplicated log for all tables, deriving each event's ``key`` from ``key_places``.

    ``other_key`` is the key in an update's other row image: the new key for a B, the old key for a
    U. Keys are string arrays, and null for a table without a primary key.
    """
    other_image = (
        f"CASE {OP} WHEN 'B' THEN after WHEN 'U' THEN coalesce(before, after) END"
    )
    keyed_events = events.withColumn("other_side", expr(other_image)).selectExpr(
        *(
            "table_fqn",
            *FRAME_KEY,
            *ENVELOPE_SCHEMA.names,
            "names",
            "cells",
            "unchanged",
        ),
        "transform(key_places, place -> get(cells, place)) AS key",
        "transform(key_places, place -> get(other_side, place)) AS other_key",
    )
    return first_per_key(keyed_events, [*CHANGE_ID, "table_fqn"], ["seq"])


def replay_text_log(log: DataFrame) -> DataFrame:
    """Replay ``build_text_log`` output to one row per live key, forward-filling omitted values."""
    changes = filter_after_last_truncate_per_table(log, "table_fqn").where(
        "forall(key, part -> part IS NOT NULL)"
    )
    filled_cells = "transform(cells, (cell, n) -> coalesce(cell, recovered[n + 1]))"
    return (
        last_per_key(changes, ["table_fqn", "key"], POSITION)
        .where(is_upsert())
        .join(_recover_unchanged_cells(changes), ["table_fqn", *POSITION], "left")
        .selectExpr(
            "table_fqn",
            "key AS key_values",
            "names AS column_names",
            f"if(recovered IS NULL, cells, {filled_cells}) AS cell_values",
        )
    )


def _recover_unchanged_cells(changes: DataFrame) -> DataFrame:
    """Build ``recovered``, a map of column position to value, for each update that omits values."""
    # A before-image only deletes its key if the update changes the primary key.
    events = changes.where(f"NOT ({OP} = 'B' AND key = other_key)").withColumns(
        {
            "old_key": col("other_key"),
            "names": when(is_upsert(), col("names")),
            "unchanged": expr(f"if({OP} = 'U', unchanged, array())"),
        }
    )
    return (
        forward_fill_values(events, MESSAGE_ORDER)
        .groupBy("table_fqn", *POSITION)
        .agg(
            map_from_entries(collect_list(struct("position", "value"))).alias(
                "recovered"
            )
        )
    )
