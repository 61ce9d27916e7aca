"""Schema and aggregations for expense sheets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    lower,
    nullif,
    posexplode,
    struct,
    trim,
    trunc,
    when,
)
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructType

from changeflow.functions.exact_sums import split_digit_groups, combine_digit_groups
from changeflow.operators import sheets

# The cell range of an expense sheet's entries, and the schema of its columns A to J.
ENTRY_RANGE = sheets.CellRange.parse("A2:J1000")
EXPENSE_SCHEMA = (
    StructType()
    .add("year", LongType())
    .add("month", LongType())
    .add("day", LongType())
    .add("date", DateType())
    .add("item", StringType())
    .add("category", StringType())
    .add("price", DoubleType())
    .add("payment_method", StringType())
    .add("notes", StringType())
    .add("billed_on", LongType())
)
_GROUP_COLUMNS = ("month", "category", "payment_method")


def aggregate_monthly_spending(grid: DataFrame) -> DataFrame:
    """Aggregate spending in each sheet's latest export by month, category and payment method.

    A row is included if its date and price parse, regardless of other errors in the export.
    Prices are summed exactly, at any magnitude or precision. All exports are aggregated before
    filtering to the latest, to avoid shuffling individual entries.
    """
    entries = sheets.select_range(grid, ENTRY_RANGE).select(
        *sheets.EXPORT_KEY,
        trunc(_cell_value("date"), "month").alias("month"),
        _normalize_label("category"),
        _normalize_label("payment_method"),
        when(_cell_value("price").isNotNull(), trim(_cell_text("price"))).alias(
            "price"
        ),
    )
    digit_groups = entries.select(
        "*", posexplode(split_digit_groups(col("price"))).alias("nth", "group")
    )
    # Filtering the entries first would make Spark parse each date and price twice.
    per_export = (
        digit_groups.groupBy(*sheets.EXPORT_KEY, *_GROUP_COLUMNS, "group.place")
        .agg(
            expr("count_if(nth = 0 AND month IS NOT NULL) AS entries"),
            F.sum("group.digits").alias("digits"),
        )
        .join(sheets.get_latest_exports(grid), list(sheets.EXPORT_KEY), "left_semi")
    )
    # Every price has a digit group at place 0, so that place counts each sheet exactly once.
    per_place = per_export.groupBy(*_GROUP_COLUMNS, "place").agg(
        F.sum("entries").alias("entries"),
        count("*").alias("sheets"),
        F.sum("digits").alias("digits"),
    )
    return (
        per_place.groupBy(*_GROUP_COLUMNS)
        .agg(
            F.sum("entries").alias("entries"),
            F.max("sheets").alias("sheets"),
            combine_digit_groups(collect_list(struct("place", "digits"))).alias(
                "total_price"
            ),
        )
        .where("entries > 0")
    )


def _cell_text(name: str) -> Column:
    return sheets.cell_text(EXPENSE_SCHEMA.names.index(name))


def _cell_value(name: str) -> Column:
    return sheets.cell_value(
        EXPENSE_SCHEMA.names.index(name), EXPENSE_SCHEMA[name].dataType
    )


def _normalize_label(name: str) -> Column:
    return nullif(lower(trim(_cell_text(name))), lit("")).alias(name)
