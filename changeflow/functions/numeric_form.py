"""Numeric representations of values, used to compute column averages during validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    length,
    regexp_extract,
    substring,
    try_parse_json,
    unix_date,
    unix_seconds,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from changeflow.functions import pg_types
from changeflow.functions.json_values import canonical_json, parse_field
from changeflow.functions.times import SECONDS_PER_DAY, ntz_epoch_seconds

NUMERIC_FORM_TYPE = DecimalType(38, 9)


def to_numeric_form(
    value: Column, data_type: DataType, dtype: str | None = None
) -> Column:
    """Convert a value to a decimal that validation can average.

    Numbers keep their value, dates and timestamps map to epoch seconds, booleans to 0 or 1, and
    strings to their length. A string that stores another ``dtype`` is converted as that type: JSON
    to its canonical length, a time of day to hour + minute + second. NaN, infinities and
    magnitudes of 1e29 or more return null.
    """
    match data_type:
        case StringType() if dtype in pg_types.JSON_DTYPES:
            number = length(canonical_json(try_parse_json(value)))
        case StringType() if dtype in pg_types.TIME_DTYPES:
            number = _sum_time_components(value)
        case StringType() if dtype in ("real", "numeric"):
            number = pg_types.parse_text(value, NUMERIC_FORM_TYPE)
        case NumericType() | BooleanType():
            number = value
        case DateType():
            number = unix_date(value).cast("bigint") * SECONDS_PER_DAY
        case TimestampType():
            number = unix_seconds(value)
        case TimestampNTZType():
            number = ntz_epoch_seconds(value)
        case _:
            number = length(value.cast("string"))
    return number.try_cast(NUMERIC_FORM_TYPE.simpleString())


def field_to_numeric_form(text: Column, dtype: Column) -> Column:
    """Convert ``variant_to_text`` output like ``to_numeric_form``, with a per-row source type."""
    number = pg_types.parse_text(text, NUMERIC_FORM_TYPE)
    result = (
        when(dtype.isin(*pg_types.FLOAT_DTYPES), number)
        .when(
            dtype.startswith("numeric("),
            when(_fits_declared_precision(number, dtype), number),
        )
        .when(dtype.isin(*pg_types.TIME_DTYPES), _sum_time_components(text))
    )
    for dtypes in (
        pg_types.INTEGER_DTYPES,
        ("boolean",),
        ("date",),
        (pg_types.TIMESTAMP_TZ_DTYPE,),
        (pg_types.TIMESTAMP_NTZ_DTYPE,),
    ):
        data_type = pg_types.stored_type(dtypes[0])
        result = result.when(
            dtype.isin(*dtypes),
            to_numeric_form(parse_field(text, data_type), data_type),
        )
    return result.otherwise(length(text))


def _fits_declared_precision(number: Column, dtype: Column) -> Column:
    precision, scale = (
        regexp_extract(dtype, pg_types.DECIMAL_DTYPE_PATTERN, group).try_cast("int")
        for group in (1, 2)
    )
    integer_part = floor(F.abs(number))
    return (integer_part == 0) | (
        length(integer_part.cast("string")) <= precision - scale
    )


def _sum_time_components(text: Column) -> Column:
    hour, minute, second = (
        substring(text, start, 2).try_cast("int") for start in (1, 4, 7)
    )
    return when(
        pg_types.matches_pattern(text, pg_types.TIME_PATTERN), hour + minute + second
    )
