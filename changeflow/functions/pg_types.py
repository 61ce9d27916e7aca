"""PostgreSQL type mappings and conversion to and from its text format."""

import re
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    forall,
    format_string,
    lit,
    regexp_extract_all,
    regexp_replace,
    shiftright,
    struct,
    substring,
    transform,
    upper,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from changeflow.functions.columns import bind_once
from changeflow.functions.times import to_local_timestamp

INTEGER_DTYPES = ("smallint", "integer", "bigint")
FLOAT_DTYPES = ("double precision", "numeric")
JSON_DTYPES = ("json", "jsonb")
TIME_DTYPES = ("time with time zone", "time without time zone")
TIMESTAMP_TZ_DTYPE = "timestamp with time zone"
TIMESTAMP_NTZ_DTYPE = "timestamp without time zone"
DECIMAL_DTYPE_PATTERN = r"numeric\((\d+), ?(\d+)\)"

# Maps each source type to its Spark storage type. Any other type is stored as a string.
STORAGE_TYPES: dict[str, DataType] = {
    **dict.fromkeys(INTEGER_DTYPES, LongType()),
    **dict.fromkeys(FLOAT_DTYPES, DoubleType()),
    "boolean": BooleanType(),
    "date": DateType(),
    TIMESTAMP_TZ_DTYPE: TimestampType(),
    TIMESTAMP_NTZ_DTYPE: TimestampNTZType(),
}
MAX_DECIMAL_PRECISION = 38

# Maps each warehouse type name to the equivalent source type.
WAREHOUSE_DTYPES = {
    "INT64": "bigint",
    "INTEGER": "bigint",
    "FLOAT64": "double precision",
    "DECIMAL": "numeric(38,9)",
    "BOOL": "boolean",
    "STRING": "text",
    "JSON": "json",
    "DATE": "date",
    "DATETIME": TIMESTAMP_NTZ_DTYPE,
    "TIMESTAMP": TIMESTAMP_TZ_DTYPE,
}

# These patterns are stricter than Spark's casts, which accept "2024" as a date or "1d" as a double.
INTEGER_PATTERN = r"[+-]?\d+"
NUMBER_PATTERN = r"[+-]?(\d++\.?\d*+|\.\d+)([eE][+-]?\d+)?"
NON_FINITE_PATTERN = r"(?i)nan|[+-]?inf(inity)?"
DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d(:?\d\d(:\d\d)?)?)"
TIMESTAMP_NTZ_PATTERN = DATE_PATTERN + r"[ T]\d\d:\d\d:\d\d(\.\d{1,6})?"
TIMESTAMP_TZ_PATTERN = TIMESTAMP_NTZ_PATTERN + UTC_OFFSET_PATTERN
TIME_PATTERN = (
    rf"(([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?|24:00:00){UTC_OFFSET_PATTERN}?"
)
# Matches one quoted or unquoted element of an array literal like {1,"a \"b\"",NULL}.
_ARRAY_ELEMENT_PATTERN = r'"(?:[^"\\]++|\\[\s\S])*+"|[^,{}"\\]++'


def stored_type(dtype: str) -> DataType:
    """The Spark type that stores a source type such as ``integer`` or ``numeric(10,2)``."""
    if decimal_match := re.fullmatch(DECIMAL_DTYPE_PATTERN, dtype):
        precision, scale = map(int, decimal_match.groups())
        if max(scale, 1) <= precision <= MAX_DECIMAL_PRECISION:
            return DecimalType(precision, scale)
    return STORAGE_TYPES.get(dtype, StringType())


def to_source_dtype(data_type: DataType) -> str:
    """Return a source type whose storage type can represent every value of a Spark type."""
    match data_type:
        case DecimalType(precision=precision, scale=scale):
            return f"numeric({precision},{scale})"
        case IntegralType():
            return "bigint"
        case FloatType() | DoubleType():
            return "double precision"
    return next(
        (
            dtype
            for dtype, spark_type in STORAGE_TYPES.items()
            if spark_type == data_type
        ),
        "text",
    )


def to_source_dtypes(schema: StructType) -> dict[str, str]:
    return {field.name: to_source_dtype(field.dataType) for field in schema}


def to_storage_schema(schema: StructType) -> StructType:
    """Convert a source table's schema to the storage types used in its change log."""

    def get_storage_type(field: StructField) -> DataType:
        # Only real is read as FloatType. JDBC picks its own scale for an unconstrained numeric.
        if field.dataType == FloatType():
            return stored_type("real")
        if (
            field.dataType == DecimalType(38, 18)
            and field.metadata.get("scale", 0) != 18
        ):
            return stored_type("numeric")
        return stored_type(to_source_dtype(field.dataType))

    return StructType(
        [StructField(field.name, get_storage_type(field)) for field in schema]
    )


def parse_warehouse_schema(column_types: Mapping[str, str]) -> StructType:
    """Build a schema from types like ``DECIMAL`` or ``ARRAY<INT64>``, with ``dtype`` metadata."""
    schema = StructType()
    for name, type_name in column_types.items():
        array_match = re.fullmatch(r"ARRAY<(\w+)>", type_name.upper())
        dtype = WAREHOUSE_DTYPES.get(
            array_match[1] if array_match else type_name.upper()
        )
        if dtype is None:
            raise ValueError(f"column {name} has the unknown type {type_name}")
        data_type = ArrayType(stored_type(dtype)) if array_match else stored_type(dtype)
        schema.add(name, data_type, metadata={"dtype": dtype})
    return schema


def add_type_modifier(type_name: Column, modifier: Column) -> Column:
    """Append precision and scale to the type name if it is a numeric that declares them."""
    packed = modifier - 4
    decimal_dtype = format_string(
        "numeric(%d,%d)", shiftright(packed, 16), packed.bitwiseAND(0xFFFF)
    )
    return when((type_name == "numeric") & (modifier != -1), decimal_dtype).otherwise(
        type_name
    )


def strip_type_modifier(dtype: Column) -> Column:
    """Remove the precision and scale appended by ``add_type_modifier``."""
    return when(dtype.startswith("numeric("), "numeric").otherwise(dtype)


def matches_pattern(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches a regex."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_finite(text: Column) -> Column:
    """Parse a decimal number as a double; return null for non-numeric text or on overflow."""
    number = _cast_if_matches(text, NUMBER_PATTERN, "double")
    return when(F.abs(number) < float("inf"), number)


def parse_text(text: Column, data_type: DataType) -> Column:
    """Parse PostgreSQL text format as a Spark type; return null if invalid for that type."""
    target_type = data_type.simpleString()
    match data_type:
        case StringType():
            return text
        case BooleanType():
            return when(text.isin("t", "f"), text == "t")
        case DoubleType():
            return coalesce(
                parse_finite(text),
                _cast_if_matches(text, NON_FINITE_PATTERN, target_type),
            )
        case IntegralType():
            return _cast_if_matches(text, INTEGER_PATTERN, target_type)
        case DecimalType():
            return _cast_if_matches(text, NUMBER_PATTERN, target_type)
        case DateType():
            return _cast_if_matches(text, DATE_PATTERN, target_type)
        case TimestampType():
            return _cast_if_matches(text, TIMESTAMP_TZ_PATTERN, "timestamp_ltz")
        case TimestampNTZType():
            return _cast_if_matches(text, TIMESTAMP_NTZ_PATTERN, target_type)
        case ArrayType(elementType=element_type):
            return _parse_array(text, element_type)
    raise TypeError(f"{target_type} has no text form")


def format_text(value: Column, data_type: DataType, offset_hours: int = 0) -> Column:
    """Format a value as PostgreSQL text, rendering timestamps at the given UTC offset."""
    match data_type:
        case BooleanType():
            return substring(value.cast("string"), 1, 1)
        case TimestampType():
            local_ts = to_local_timestamp(value, timedelta(hours=offset_hours))
            return concat(local_ts.cast("string"), lit(f"{offset_hours:+03d}"))
        case ArrayType(elementType=element_type):

            def quote_element(element: Column) -> Column:
                text = format_text(element, element_type, offset_hours)
                return concat(
                    lit('"'), regexp_replace(text, r'["\\]', r"\\$0"), lit('"')
                )

            elements = array_join(
                transform(value, quote_element), ",", null_replacement="NULL"
            )
            return concat(lit("{"), elements, lit("}"))
    return value.cast("string")


def _parse_array(text: Column, element_type: DataType) -> Column:
    """Parse a one-dimensional array literal; return null if it or any element is invalid."""

    def parse_element(element: Column) -> Column:
        unquoted = regexp_replace(element, r'\\([\s\S])|"', "$1")
        is_null = upper(element) == "NULL"
        value = when(
            ~is_null, bind_once(unquoted, lambda text: parse_text(text, element_type))
        )
        return struct(is_null.alias("is_null"), value.alias("value"))

    def extract_values(parsed: Column) -> Column:
        all_valid = forall(
            parsed, lambda element: element.is_null | element.value.isNotNull()
        )
        return when(all_valid, parsed["value"])

    def validate_and_parse(elements: Column) -> Column:
        is_well_formed = concat(lit("{"), array_join(elements, ","), lit("}")) == text
        return when(
            is_well_formed,
            bind_once(transform(elements, parse_element), extract_values),
        )

    return bind_once(
        regexp_extract_all(text, lit(_ARRAY_ELEMENT_PATTERN), 0), validate_and_parse
    )


def _cast_if_matches(text: Column, pattern: str, target_type: str) -> Column:
    return when(matches_pattern(text, pattern), text.try_cast(target_type))
