"""Pure-Python reference parser for source text values, used to verify the Spark expressions."""

import math
import re
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal, InvalidOperation

NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
TIMESTAMP_NTZ_PATTERN = r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?"
INTEGER_TYPES = ("smallint", "integer", "bigint")


def parse_decimal(text: str, precision: int, scale: int) -> Decimal | None:
    if not re.fullmatch(NUMBER_PATTERN, text):
        return None
    try:
        return Decimal(text).quantize(
            Decimal(1).scaleb(-scale), ROUND_HALF_UP, Context(precision)
        )
    except InvalidOperation:
        return None


def try_cast(text: str | None, dtype: str):
    """Cast text to the storage type for a PostgreSQL dtype, returning None if the cast fails."""
    try:
        return None if text is None else _convert(text, dtype)
    except ValueError:
        return None


def _convert(text: str, dtype: str):
    if dtype in INTEGER_TYPES:
        is_valid = re.fullmatch(r"[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
        return int(text) if is_valid else None
    if dtype in ("double precision", "numeric"):
        is_finite = re.fullmatch(NUMBER_PATTERN, text) and math.isfinite(float(text))
        return (
            float(text)
            if is_finite or text in ("NaN", "Infinity", "-Infinity")
            else None
        )
    if numeric_match := re.fullmatch(r"numeric\((\d+),(\d+)\)", dtype):
        return (
            parse_decimal(text, *map(int, numeric_match.groups()))
            if int(numeric_match[1]) <= 38
            else text
        )
    if dtype == "boolean":
        return {"t": True, "f": False}.get(text)
    if dtype == "date":
        return (
            date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d", text) else None
        )
    if dtype == "timestamp with time zone":
        is_valid = re.fullmatch(TIMESTAMP_NTZ_PATTERN + r"(Z|[+-]\d\d(:\d\d)?)", text)
        return datetime.fromisoformat(text).astimezone(UTC) if is_valid else None
    if dtype == "timestamp without time zone":
        return (
            datetime.fromisoformat(text)
            if re.fullmatch(TIMESTAMP_NTZ_PATTERN, text)
            else None
        )
    return text
