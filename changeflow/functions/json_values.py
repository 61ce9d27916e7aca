"""JSON parsing, canonicalization and serialization of source text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    parse_json,
    regexp_extract,
    regexp_replace,
    size,
    to_json,
    when,
)
from pyspark.sql.types import BooleanType, DataType

from changeflow.functions.columns import bind_once
from changeflow.functions.pg_types import (
    FLOAT_DTYPES,
    INTEGER_DTYPES,
    JSON_DTYPES,
    parse_text,
    matches_pattern,
)

JSON_INTEGER = r"-?(0|[1-9]\d*)"
JSON_NUMBER = JSON_INTEGER + r"(\.\d+)?([eE][+-]?\d+)?"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

_NON_BMP_PATTERN = r"[\x{10000}-\x{10FFFF}]"
_MAX_BMP_CHAR = chr(0xFFFF)
_STRING, _INTEGER, _NUMBER, _BOOLEAN, _DOCUMENT = range(5)


def parse_json_strict(text: Column, ddl: str) -> Column:
    """Parse JSON text as a Spark type; return null unless it is exactly one value of that type.

    Spark stops parsing after the first value, so the text is wrapped to detect trailing content.
    """
    wrapped = concat(lit('{"documents":['), text, lit('],"closed":true}'))
    schema = f"documents array<{ddl}>, closed boolean, broken string"

    def extract_document(parsed: Column) -> Column:
        is_valid = (
            parsed["closed"]
            & parsed["broken"].isNull()
            & (size(parsed["documents"]) == 1)
        )
        return when(is_valid, get(parsed["documents"], 0))

    return bind_once(from_json(wrapped, schema, STRICT_JSON_OPTIONS), extract_document)


def variant_to_text(value: Column, dtype: Column) -> Column:
    """Convert a variant to text, using ``canonical_json`` for JSON types. JSON null yields null."""
    document = when(~is_variant_null(value), canonical_json(value))
    return when(dtype.isin(*JSON_DTYPES), document).otherwise(value.try_cast("string"))


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse ``variant_to_text`` output as a Spark type; return null if invalid for that type."""
    if data_type == BooleanType():
        return when(text.isin("true", "false"), text == "true")
    return parse_text(text, data_type)


def canonical_json(value: Column) -> Column:
    """Serialize a variant as canonical JSON, so that equal documents produce identical text.

    Variants already drop whitespace and trailing zeros and sort keys. Two edge cases need a second
    parse: a number in scientific notation prints as ``100.0``, and keys sort by UTF-16 code unit,
    which puts emoji before U+E000..U+FFFF. Prefixing emoji with U+FFFF restores code point order.
    """

    def normalize(compact: Column) -> Column:
        escaped = regexp_replace(compact, _MAX_BMP_CHAR, f"{_MAX_BMP_CHAR} ")
        prefixed = regexp_replace(escaped, _NON_BMP_PATTERN, f"{_MAX_BMP_CHAR}$0")
        escape_pattern = f"({_MAX_BMP_CHAR}) |{_MAX_BMP_CHAR}({_NON_BMP_PATTERN})"
        normalized = regexp_replace(
            to_json(parse_json(prefixed)), escape_pattern, "$1$2"
        )
        return when(compact.rlike(r"[\x{E000}-\x{FFFF}]|\.0\b"), normalized).otherwise(
            compact
        )

    return bind_once(to_json(value), normalize)


def json_string(text: Column) -> Column:
    """Encode text as a quoted JSON string."""
    escaped = regexp_extract(to_json(array(text)), r"(?s)\A\[(.*)\]\z", 1)
    quote = lit('"')
    needs_no_escaping = matches_pattern(text, r'[^"\\\x00-\x1f]*+')
    return when(needs_no_escaping, concat(quote, text, quote)).otherwise(escaped)


def json_kind(dtype: Column) -> Column:
    """Map a source type to the kind of JSON value that ``json_literal`` serializes it as."""
    return (
        when(dtype.isin(*INTEGER_DTYPES), _INTEGER)
        .when(dtype.isin(*FLOAT_DTYPES), _NUMBER)
        .when(dtype == "boolean", _BOOLEAN)
        .when(dtype.isin(*JSON_DTYPES), _DOCUMENT)
        .otherwise(_STRING)
    )


def json_literal(text: Column, kind: Column) -> Column:
    """Serialize source text as single-line JSON. Text invalid for its kind, like NaN, is quoted."""
    is_valid_json = parse_json_strict(text, "variant").isNotNull()
    return (
        when(text.isNull(), "null")
        .when((kind == _INTEGER) & matches_pattern(text, JSON_INTEGER), text)
        .when((kind == _NUMBER) & matches_pattern(text, JSON_NUMBER), text)
        .when((kind == _BOOLEAN) & text.isin("t", "f"), (text == "t").cast("string"))
        .when((kind == _DOCUMENT) & is_valid_json, regexp_replace(text, r"[\r\n]", " "))
        .otherwise(json_string(text))
    )
