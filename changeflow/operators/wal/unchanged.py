"""Recover the unchanged TOAST values omitted from update frames, one row per cell."""

from pyspark.sql import DataFrame

from changeflow.model import OP, ORDINAL, TX_LSN
from changeflow.operators.left_out import forward_fill_values
from changeflow.operators.replay import first_per_key, is_upsert
from changeflow.operators.wal.events import change_events
from changeflow.operators.wal.frames import FRAME_KEY
from changeflow.runtime import materialize


def fill_unchanged(changes: DataFrame) -> DataFrame:
    """Return one row per cell omitted from a usable update frame, with its recovered ``value``.

    Rows are identified by the columns that their relation flags as keys, so no catalog is needed.
    ``filled_from`` is 'old_tuple', 'earlier_change' or 'unknown'. Resent frames are deduplicated.
    """
    events = change_events(changes).where(f"{OP} != 'B'")
    keyed_events = events.selectExpr(
        *(
            *FRAME_KEY,
            "table_fqn",
            TX_LSN,
            ORDINAL,
            OP,
            "names",
            "cells",
            "unchanged",
            "new_kinds",
        ),
        "filter(new_cells, (_, n) -> key_flags[n]) AS key",
        "if(size(unchanged) = 0, NULL, filter(nvl(old_cells, new_cells), (_, n) -> key_flags[n])) "
        "AS old_key",
    )
    deduplicated = first_per_key(keyed_events, [TX_LSN, ORDINAL, "source"], ["seq"])
    upserts = materialize(deduplicated.where(is_upsert()), "writes")

    output_columns = (*FRAME_KEY, "position", "column_name", "table_fqn", "value")
    from_old_tuple = (
        upserts.where(f"{OP} = 'U' AND contains(new_kinds, 'u')")
        .selectExpr("*", "posexplode(names) AS (n, column_name)")
        .where("substring(new_kinds, n + 1, 1) = 'u'")
        .where("NOT array_contains(unchanged, column_name)")
        .selectExpr("*", "n + 1 AS position", "cells[n] AS value")
        .selectExpr(*output_columns, "'old_tuple' AS filled_from")
    )
    forward_filled = (
        forward_fill_values(upserts, FRAME_KEY)
        .where(f"{OP} = 'U'")
        .selectExpr(
            *output_columns, "if(found, 'earlier_change', 'unknown') AS filled_from"
        )
    )
    return from_old_tuple.unionByName(forward_filled)
