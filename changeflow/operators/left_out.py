"""Recovery of the unchanged TOAST (large) values that PostgreSQL omits from updates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    lit,
    map_contains_key,
    map_from_entries,
    map_keys,
    min_by,
    size,
    struct,
    when,
)

from changeflow.functions.columns import quoted_col, all_not_null, quoted, struct_of
from changeflow.functions.pg_types import format_text, parse_text
from changeflow.model import (
    COMMIT_TS,
    MESSAGE_ORDER,
    OP,
    ORDINAL,
    POSITION,
    SEND_TS,
    TX_LSN,
    UNCHANGED,
)
from changeflow.operators.chains import fold_chains
from changeflow.operators.skew import OrderedScan
from changeflow.runtime import collect_metadata, materialize, union_all

# Sentinel log position that sorts the initial snapshot's rows before every change.
_MIN_POSITION_EXPRS = (
    f"timestamp_micros({-(2**62)}) AS {COMMIT_TS}",
    f"0 AS {TX_LSN}",
    f"0 AS {ORDINAL}",
)


def fill_unchanged_values(
    changes: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    snapshot: DataFrame | None = None,
    *,
    may_be_applied: bool = False,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Fill in the columns listed in ``UNCHANGED`` for the given changes from a typed log.

    Values come from the row's earlier changes in ``history``, following key changes, or from the
    initial ``snapshot``. Unresolved columns stay listed. Set ``may_be_applied`` if the snapshot may
    already include the history, so that a row whose key changed is also looked up by its new key.
    ``scope`` is the subset of ``keys`` that identifies the table in a multi-table log.
    """
    names = find_unchanged_columns(history)
    if not names:
        return changes
    types = {name: history.schema[name].dataType for name in names}
    key = struct_of(keys).alias("key")
    cells = array(
        *(format_text(quoted_col(name), types[name]) for name in names)
    ).alias("cells")
    snapshot_rows = union_all([history.limit(0), snapshot or history.limit(0)]).select(
        key, cells, *scope
    )
    valid_history = history.where(~col(OP).isin("I", "U") | all_not_null(keys))
    order_by = [*MESSAGE_ORDER, *scope]
    resolved = _resolve_unchanged_values(
        _group_by_message(valid_history, key, cells, order_by),
        snapshot_rows,
        names,
        order_by,
    )
    joined = changes.join(
        materialize(resolved, "left-out-values"), [*POSITION, *scope], "left"
    )

    values = map_from_entries(coalesce("__cf_found", array()))
    fallbacks = array().cast("array<string>")
    if may_be_applied:
        snapshot_lookup = snapshot_rows.selectExpr(
            "key AS __cf_row", "cells AS __cf_cells"
        )
        fallbacks = col("__cf_cells")
        joined = joined.join(snapshot_lookup, key == col("__cf_row"), "left")

    def fill_column(index: int, name: str) -> Column:
        is_found = map_contains_key(values, name)
        is_omitted = array_contains(UNCHANGED, name)
        text = when(is_found, values[name]).otherwise(get(fallbacks, index))
        return when(is_omitted, parse_text(text, types[name])).otherwise(
            quoted_col(name)
        )

    column_updates = {
        name: fill_column(index, name) for index, name in enumerate(names)
    }
    column_updates[UNCHANGED] = array_except(UNCHANGED, map_keys(values))
    return joined.withColumns(column_updates).selectExpr(*map(quoted, changes.columns))


def find_unchanged_columns(log: DataFrame) -> list[str]:
    """Return the columns omitted as unchanged by at least one change in a typed log."""
    if UNCHANGED not in log.columns:
        return []
    names = log.select(explode(UNCHANGED)).distinct()
    return sorted(name for (name,) in collect_metadata(names, "left-out columns"))


def forward_fill_values(events: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Forward-fill each omitted column with the value it had before the update.

    Each event upserts or deletes the row with its ``key``. It has ``table_fqn``, the ``order_by``
    columns, its op, ``names`` (null for a delete) and ``cells``, the ``unchanged`` column names, and
    the ``old_key`` those columns inherit from. The result has one row per event and unchanged
    ``column_name``, with its ``position``, the ``value`` and a ``found`` flag.

    Reads and writes share one timeline per column and key, where each read sees the latest earlier
    write. An update that keeps its key only reads. One that changes the key also writes a pointer
    to its own read under the new key; these pointers are resolved afterwards.
    """
    column_id = ("table_fqn", "column_name")
    node = f"struct({', '.join([*column_id, *order_by, OP])})"
    cells = _explode_unchanged_columns(events, order_by)
    # The empty step sorts before every op, so a message reads before it writes.
    reads = cells.where("is_left_out").selectExpr(
        *column_id,
        "old_key AS key",
        *order_by,
        "'' AS step",
        f"{node} AS node",
        "position",
    )
    value_expr = "struct(position > 0 AS found, text)"
    write_expr = f"struct(if(is_left_out, {node}, NULL) AS next, {value_expr} AS value)"
    writes = cells.where("NOT (is_left_out AND key <=> old_key)").selectExpr(
        *column_id, "key", *order_by, f"{OP} AS step", f"{write_expr} AS written"
    )
    links = (
        OrderedScan.of(
            union_all([reads, writes]), [*column_id, "key"], [*order_by, "step"]
        )
        .previous("seen", col("written"))
        .result()
        .where("step = ''")
        .select("node", "position", "seen.next", "seen.value")
    )
    return fold_chains(links, lambda _, next_value: next_value).selectExpr(
        "node.*", "position", "value.found <=> true AS found", "value.text AS value"
    )


def _group_by_message(
    history: DataFrame, key: Column, cells: Column, order_by: Sequence[str]
) -> DataFrame:
    """Return each message's removed key (``cleared``) and upserted ``row``, if any."""
    row = struct(OP, key, cells, coalesce(UNCHANGED, array()).alias("unchanged"))
    # Among duplicates of a change, prefer the one with the fewest omitted values.
    dedup_order = struct(size(row["unchanged"]), SEND_TS)
    messages = history.groupBy(*order_by).agg(
        min_by(key, when(col(OP).isin("B", "D"), col(SEND_TS))).alias("cleared"),
        min_by(row, when(col(OP).isin("I", "U"), dedup_order)).alias("row"),
        F.max(size(UNCHANGED)).alias("most_left_out"),
    )
    return materialize(messages, "messages")


def _resolve_unchanged_values(
    messages: DataFrame,
    snapshot_rows: DataFrame,
    names: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return ``__cf_found`` per update: (name, text value) pairs for its resolved columns."""
    upserts = messages.where("row IS NOT NULL").selectExpr(
        *order_by, "row.*", "coalesce(cleared, row.key) AS old_key", "most_left_out"
    )
    deletes = messages.where(
        "cleared IS NOT NULL AND NOT cleared <=> row.key"
    ).selectExpr(*order_by, f"'D' AS {OP}", "cleared AS key", "array() AS unchanged")
    initial_inserts = snapshot_rows.selectExpr(
        "*", *_MIN_POSITION_EXPRS, f"'I' AS {OP}", "array() AS unchanged"
    )
    upserts = union_all([upserts, initial_inserts]).withColumn("names", lit(names))
    events = union_all([upserts, deletes]).withColumn("table_fqn", lit(""))
    values_from_duplicates = (
        upserts.where("most_left_out > size(unchanged)")
        .selectExpr("*", "inline(arrays_zip(names, cells)) AS (column_name, value)")
        .where("NOT array_contains(unchanged, column_name)")
    )
    return (
        union_all(
            [
                forward_fill_values(events, order_by).where("found"),
                values_from_duplicates,
            ]
        )
        .groupBy(*order_by, OP)
        .agg(collect_list(struct("column_name", "value")).alias("__cf_found"))
    )


def _explode_unchanged_columns(events: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return one row per event and column, limited to columns omitted by any event of that table."""
    omitted_columns = events.selectExpr(
        "table_fqn", "explode(unchanged) AS column_name"
    ).distinct()
    cells = (
        events.join(materialize(omitted_columns, "left-out-columns"), "table_fqn")
        .withColumn("position", expr("int(array_position(names, column_name))"))
        .selectExpr(
            *("table_fqn", "column_name", "key", "old_key", *order_by, OP, "position"),
            "get(cells, position - 1) AS text",
            "array_contains(unchanged, column_name) AS is_left_out",
        )
    )
    return materialize(cells, "cells")
