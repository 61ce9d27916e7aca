"""Load spreadsheet exports of the same kind into a single typed table."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from changeflow.operators.merge import replace_rows_by_key
from changeflow.operators.sheets import (
    EXPORT_KEY,
    CellRange,
    find_invalid_cells,
    coerce_to_schema,
    select_range,
    get_latest_exports,
)
from changeflow.operators.skew import salted_join
from changeflow.plans.loading import check_schema_and_layout
from changeflow.runtime import materialize
from changeflow.sources.table import Layout, Table, Version


def load_sheets(
    grid: DataFrame,
    cell_range: CellRange,
    schema: StructType,
    target: Table,
    rejects_table: Table,
    day_column: str | None = None,
) -> Version:
    """Overwrite each sheet's stored rows with ``cell_range`` from its latest valid export.

    An export with any invalid cell is rejected, and those cells are written to a new version of
    ``rejects_table``. Sheets without a valid export keep their existing rows.
    """
    in_range = select_range(grid, cell_range)
    layout = Layout(day_column, ["sheet", "row_no"])
    check_schema_and_layout(
        target, coerce_to_schema(in_range, schema).drop("bad_columns"), layout
    )

    rejects_table.replace(find_invalid_cells(in_range, schema).hint("rebalance"))
    rejected = rejects_table.read().select(*EXPORT_KEY).distinct()
    accepted = (
        grid.select(*EXPORT_KEY)
        .distinct()
        .join(rejected, list(EXPORT_KEY), "left_anti")
    )
    latest_exports = materialize(get_latest_exports(accepted), "exports")
    raw_rows = salted_join(
        in_range, latest_exports, EXPORT_KEY, "left_semi", spread_by=["row_no"]
    )
    typed_rows = coerce_to_schema(raw_rows, schema).drop("bad_columns")
    if target.current() is None:
        return target.replace(typed_rows, layout)
    sheets = latest_exports.select("sheet")
    return target.update(
        sheets, lambda existing: replace_rows_by_key(existing, sheets, typed_rows)
    )
