"""Parse and validate spreadsheet exports.

Each row has ``sheet``, ``exported_at``, ``row_no`` and a variable-length string array ``cells``.
"""

import re
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    expr,
    get,
    lit,
    lower,
    size,
    trim,
    try_add,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from changeflow.functions.columns import names_where
from changeflow.functions.pg_types import parse_finite, parse_text
from changeflow.functions.times import date_from_days
from changeflow.operators.skew import salted_join

GRID_DDL = "sheet string, exported_at timestamp, row_no int, cells array<string>"
EXPORT_KEY = ("sheet", "exported_at")
# Spreadsheets store dates as the number of days since this epoch.
SERIAL_EPOCH = date(1899, 12, 30)


@dataclass(frozen=True)
class CellRange:
    """A rectangular cell range. Rows and columns are 1-based; the row range may be open-ended."""

    first_column: int
    first_row: int
    last_column: int
    last_row: int | None

    @classmethod
    def parse(cls, text: str) -> "CellRange":
        """Parse A1 notation, such as ``A2:J1000``, or ``A2:J`` for row 2 onward."""
        range_match = re.fullmatch(r"([A-Z]+)(\d+):([A-Z]+)(\d*)", text)
        if not range_match or _column_number(range_match[1]) > _column_number(
            range_match[3]
        ):
            raise ValueError(f"expected a range like A2:J1000, got {text!r}")
        last_row = int(range_match[4]) if range_match[4] else None
        return cls(
            _column_number(range_match[1]),
            int(range_match[2]),
            _column_number(range_match[3]),
            last_row,
        )

    @property
    def width(self) -> int:
        return self.last_column - self.first_column + 1


def _column_number(letters: str) -> int:
    return reduce(lambda acc, letter: acc * 26 + ord(letter) - ord("A") + 1, letters, 0)


def select_range(grid_df: DataFrame, cell_range: CellRange) -> DataFrame:
    """Select the rows and cells within ``cell_range``."""
    in_range = col("row_no") >= cell_range.first_row
    if cell_range.last_row is not None:
        in_range &= col("row_no") <= cell_range.last_row
    return grid_df.where(in_range).withColumn(
        "cells", F.slice("cells", cell_range.first_column, cell_range.width)
    )


def pad_range(grid_df: DataFrame, cell_range: CellRange) -> DataFrame:
    """Expand a range into null-padded string columns ``col_0``, ``col_1``, etc.

    Also adds each export's ``width`` and each row's ``padded_cells`` count.
    """
    range_df = select_range(grid_df, cell_range)
    widths_df = range_df.groupBy(*EXPORT_KEY).agg(F.max(size("cells")).alias("width"))
    return salted_join(
        range_df, widths_df, EXPORT_KEY, "inner", spread_by=["row_no"]
    ).selectExpr(
        *EXPORT_KEY,
        "row_no",
        "width",
        "width - size(cells) AS padded_cells",
        *(f"get(cells, {index}) AS col_{index}" for index in range(cell_range.width)),
    )


def coerce_to_schema(grid_df: DataFrame, schema: StructType) -> DataFrame:
    """Map cells to schema fields by position and cast them to the field types.

    Blank cells become null. Cells that fail to cast also become null, and their column names are
    listed in ``bad_columns``.
    """
    values = (
        cell_value(index, f.dataType).alias(f.name) for index, f in enumerate(schema)
    )
    return grid_df.select(
        *EXPORT_KEY,
        "row_no",
        *values,
        _invalid_column_names(schema).alias("bad_columns"),
    )


def find_invalid_cells(grid_df: DataFrame, schema: StructType) -> DataFrame:
    """Return one row per cell that fails to cast, with its ``column_name`` and raw text."""
    index = array_position(lit(schema.names), col("column_name")).cast("int") - 1
    invalid_df = grid_df.withColumn(
        "column_name", explode(_invalid_column_names(schema))
    )
    return invalid_df.select(
        *EXPORT_KEY, "row_no", "column_name", get("cells", index).alias("cell")
    )


def cell_text(index: int) -> Column:
    """Return the text of the cell at a 0-based index, or null if it is missing or empty."""
    return expr(f"nullif(get(cells, {index}), '')")


def cell_value(index: int, data_type: DataType) -> Column:
    """Parse a cell as ``data_type``, returning null if it is blank or invalid.

    Leading and trailing spaces are trimmed for every type except string.
    """
    text = trim(cell_text(index))
    match data_type:
        case StringType():
            return cell_text(index)
        case DoubleType():
            return parse_finite(text)
        case BooleanType():
            return when(lower(text).isin("true", "false"), lower(text) == "true")
        case DateType():
            epoch_offset_days = (SERIAL_EPOCH - date(1970, 1, 1)).days
            return date_from_days(
                try_add(parse_text(text, LongType()), lit(epoch_offset_days))
            )
    return parse_text(text, data_type)


def get_latest_exports(exports_df: DataFrame) -> DataFrame:
    """Return the latest ``exported_at`` for each ``sheet``."""
    return exports_df.groupBy("sheet").agg(F.max("exported_at").alias("exported_at"))


def _invalid_column_names(schema: StructType) -> Column:
    return names_where(
        {
            field.name: cell_text(index).isNotNull()
            & cell_value(index, field.dataType).isNull()
            for index, field in enumerate(schema)
            if field.dataType != StringType()
        }
    )
