"""Queries over exports of expense spreadsheets."""

from pyspark.sql import DataFrame, SparkSession

from changeflow.operators import sheets
from changeflow.operators.expenses import (
    ENTRY_RANGE,
    EXPENSE_SCHEMA,
    aggregate_monthly_spending,
)
from changeflow.plans.sheet_loading import load_sheets
from changeflow.queries.tables import create_scratch_table, read


def sheet_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the entry range of each export without padding ragged rows."""
    return sheets.select_range(_read_grid(spark, data_dir), ENTRY_RANGE)


def ragged_pad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pad the rows in each export's entry range to a uniform number of string columns."""
    return sheets.pad_range(_read_grid(spark, data_dir), ENTRY_RANGE)


def sheet_coerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each row below the header to the schema by position and list its invalid columns."""
    rows = sheets.select_range(
        _read_grid(spark, data_dir), sheets.CellRange.parse("A2:J")
    )
    return sheets.coerce_to_schema(rows, EXPENSE_SCHEMA)


def refused_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells that would cause an export to be rejected, so the sheet's owner can fix them."""
    return sheets.find_invalid_cells(
        sheets.select_range(_read_grid(spark, data_dir), ENTRY_RANGE), EXPENSE_SCHEMA
    )


def sheet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each sheet's latest valid export into a date-partitioned expense table and read it back."""
    expenses = create_scratch_table(spark, "expenses")
    invalid_cells = create_scratch_table(spark, "bad-cells")
    load_sheets(
        _read_grid(spark, data_dir),
        ENTRY_RANGE,
        EXPENSE_SCHEMA,
        expenses,
        invalid_cells,
        day_column="date",
    )
    return expenses.read().select(
        "sheet", "row_no", "exported_at", *EXPENSE_SCHEMA.names
    )


def expense_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spending from each sheet's latest export by month, category and payment method."""
    return aggregate_monthly_spending(_read_grid(spark, data_dir))


def _read_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "sheet_rows")
