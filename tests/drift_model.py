"""Line-by-line reference implementation of the value audit and schema migration."""

import re
from datetime import UTC, date, datetime
from decimal import Decimal

from pyspark.sql.types import StringType

from changeflow.functions.pg_types import stored_type
from tests.line_model import (
    ZONED,
    ZONELESS,
    ChangeFilesModel,
    ParsedLine,
    first_seen_dtypes,
    replay,
)
from tests.value_model import INTEGER_TYPES, try_cast

VALUE_COLUMNS = {
    int: "long_value",
    float: "double_value",
    Decimal: "decimal_value",
    bool: "bool_value",
    date: "date_value",
    ZONED: "ts_value",
    ZONELESS: "ntz_value",
    str: "text_value",
    "jsonb": "json_value",
}


def matches_dtype(raw_value, dtype: str) -> bool:
    if stored_type(dtype) == StringType():
        return True
    if dtype in INTEGER_TYPES:
        return type(raw_value) is int and -(2**63) <= raw_value < 2**63
    if dtype in ("double precision", "numeric"):
        return type(raw_value) in (int, Decimal) or raw_value in (
            "NaN",
            "Infinity",
            "-Infinity",
        )
    if dtype == "boolean":
        return type(raw_value) is bool
    value = try_cast(raw_value, dtype) if isinstance(raw_value, str) else None
    if isinstance(value, Decimal):
        return bool(re.fullmatch(r"-?\d+(\.\d+)?", raw_value)) and value == Decimal(
            raw_value
        )
    return value is not None


def find_invalid_values(files: ChangeFilesModel):
    """Yield the file, line, column and reason for each value that does not match its log type."""
    for lines, _ in files.landed().values():
        arrival_order = ("arrived_at", "file_name", "line_no")
        log_dtypes = first_seen_dtypes(
            sorted(lines, key=lambda line: [line.row[key] for key in arrival_order])
        )
        for line in lines:
            for name, dtype in line.dtypes.items():
                raw_value = line.fields.get(name)
                if raw_value is not None and not matches_dtype(
                    raw_value, log_dtypes[name]
                ):
                    yield *line.cell(name).values(), (
                        "retyped" if matches_dtype(raw_value, dtype) else "unfit"
                    )


def migrated_cells(files: ChangeFilesModel):
    for table, (lines, _) in files.landed().items():
        keys = [
            column["name"]
            for column in lines[-1].fields["__tb"]["columns"]
            if column["pk"]
        ]
        for key, line in (
            replay(lines, keys, lines[-1].committed).items() if keys else ()
        ):
            for name, dtype in lines[-1].dtypes.items():
                cell = dict.fromkeys(VALUE_COLUMNS.values())
                value = _convert_value(line, name, dtype)
                if value is not None:
                    cell[VALUE_COLUMNS.get(dtype) or VALUE_COLUMNS[type(value)]] = value
                yield {
                    "table_fqn": table,
                    "key_values": key,
                    "column_name": name,
                } | cell


def _convert_value(line: ParsedLine, name: str, target_dtype: str):
    """Convert a field to ``target_dtype``. Covers only the type changes in the test data."""
    raw_value = line.fields.get(name)
    source_dtype = line.dtypes.get(name)
    if (
        raw_value is None
        or source_dtype is None
        or not matches_dtype(raw_value, source_dtype)
    ):
        return None
    if (source_dtype, target_dtype) == (ZONELESS, ZONED):
        return datetime.fromisoformat(raw_value).replace(tzinfo=UTC)
    return line.value(name, target_dtype)
