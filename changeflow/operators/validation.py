"""Validate a replica against its source by comparing column averages, without copying rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, struct, trim, when

from changeflow.functions.columns import quoted_col
from changeflow.functions.numeric_form import to_numeric_form
from changeflow.functions.pg_types import JSON_DTYPES
from changeflow.model import READ_AT

DEFAULT_PRECISION = 4


def compute_fingerprint(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the ``value_count`` and ``average`` of each column's numeric form in one scan."""
    totals = compute_column_totals(df, columns)
    return totals.select("column_name", "value_count", _average().alias("average"))


def compute_column_totals(
    df: DataFrame, columns: Sequence[str], dtypes: Mapping[str, str] | None = None
) -> DataFrame:
    """Compute the ``total`` and ``value_count`` of each column's numeric form in one scan.

    ``dtypes`` guides the numeric conversion. ``unmeasured`` counts the non-null values that have no
    numeric form. ``read_at`` is the latest ``READ_AT``.
    """

    def summarize_column(name: str) -> Column:
        value = quoted_col(name)
        dtype = (dtypes or {}).get(name)
        if dtype in JSON_DTYPES:
            # Serialized change records cannot distinguish JSON null from SQL NULL.
            value = when(trim(value) != "null", value)
        numeric_value = to_numeric_form(value, df.schema[name].dataType, dtype)
        return struct(
            lit(name).alias("column_name"),
            lit(dtype).cast("string").alias("data_type"),
            F.count(numeric_value).alias("value_count"),
            (F.count(value) - F.count(numeric_value)).alias("unmeasured"),
            F.sum(numeric_value).alias("total"),
        )

    summaries = array(*map(summarize_column, columns)).alias("summaries")
    read_at = F.max(READ_AT) if READ_AT in df.columns else lit(None).cast("timestamp")
    aggregated = df.agg(
        summaries, F.count("*").alias("row_count"), read_at.alias("read_at")
    )
    return aggregated.selectExpr("inline(summaries)", "row_count", "read_at")


def compare_totals(
    source_totals: DataFrame, log_totals: DataFrame, precision: int = DEFAULT_PRECISION
) -> DataFrame:
    """Compare two ``compute_column_totals`` results by column average.

    A column matches if its exact averages round, half to even, to the same value at any scale from
    ``precision`` down to 0, or if neither side has a value. The result includes both averages and
    the highest scale at which they match.
    """

    def select_metrics(totals: DataFrame, prefix: str) -> DataFrame:
        return totals.select(
            "column_name",
            "data_type",
            col("unmeasured").alias(f"{prefix}_unmeasured"),
            _average().alias(f"{prefix}_avg"),
            _roundable_average(precision).alias(f"{prefix}_exact"),
            col("row_count").alias(f"{prefix}_rows"),
        )

    when_clauses = " ".join(
        f"WHEN bround(source_exact, {scale}) = bround(log_exact, {scale}) THEN {scale}"
        for scale in range(precision, -1, -1)
    )
    return (
        select_metrics(source_totals, "source")
        .join(select_metrics(log_totals, "log").drop("data_type"), "column_name")
        .withColumn("matched_scale", expr(f"CASE {when_clauses} END"))
        .selectExpr(
            "column_name",
            "data_type",
            "source_avg",
            "log_avg",
            "matched_scale",
            "matched_scale IS NOT NULL OR (source_avg IS NULL AND log_avg IS NULL) AS is_match",
            "source_rows",
            "log_rows",
            "source_unmeasured",
            "log_unmeasured",
        )
    )


def _average() -> Column:
    return expr("try_divide(double(total), value_count)")


def _roundable_average(precision: int) -> Column:
    """Return a decimal that rounds like the exact average at every scale up to ``precision``.

    Decimal division rounds its result, which could create a false tie. Instead, the quotient is
    truncated one digit past ``precision``, and a sticky digit records any nonzero remainder.
    """
    count = "nullif(value_count, 0)"
    remainder = f"pmod(total, {count})"
    integer_part = f"CAST((total - {remainder}) / {count} AS decimal(25,0))"
    scaled = f"{remainder} * {10 ** (precision + 1)}"
    fraction_digits = f"({scaled} div {count}) * 10 + int({scaled} % {count} > 0)"
    return expr(f"{integer_part} + ({fraction_digits}) * 1E-{precision + 2}BD")
