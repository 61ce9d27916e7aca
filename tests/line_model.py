"""Pure-Python reference model that computes expected change-line query results line by line."""

import json
import math
import re
from collections import Counter, defaultdict
from datetime import UTC, date, datetime, time
from decimal import Decimal

from changeflow.model import ENVELOPE_SCHEMA, EPOCH, LOG_ORDER, MICROSECOND
from tests.value_model import parse_decimal, try_cast

ZONED = "timestamp with time zone"
ZONELESS = "timestamp without time zone"


def _reject_json_constant(constant: str):
    raise ValueError(f"{constant} is not JSON")


def canonical(value) -> str:
    match value:
        case dict():
            members = (
                f"{canonical(key)}:{canonical(value[key])}" for key in sorted(value)
            )
            return "{" + ",".join(members) + "}"
        case list():
            return "[" + ",".join(map(canonical, value)) + "]"
        case Decimal():
            return format(value.normalize() + 0, "f")
    return json.dumps(value, ensure_ascii=False)


class ParsedLine:
    """A parsed and validated change line. The constructor raises if the line is invalid."""

    def __init__(self, row: dict):
        self.row = row
        self.fields = json.loads(
            row["line"], parse_float=Decimal, parse_constant=_reject_json_constant
        )
        self.table = self.fields["__tb"]["fqn"]
        columns = self.fields["__tb"]["columns"]
        self.dtypes = {column["name"]: column["dtype"] for column in columns}
        self.envelope = {name: self.fields[name] for name in ENVELOPE_SCHEMA.names}
        self.op = self.envelope["__m_op"]
        for name in ("__m_send_ts", "__tx_commit_ts"):
            self.envelope[name] = try_cast(self.envelope[name], ZONED)
        type_counts = Counter(map(type, self.envelope.values()))
        schema_values = (self.table, *self.dtypes, *self.dtypes.values())
        if type_counts != {str: 1, int: 6, datetime: 2} or self.op not in tuple(
            "IBUDT"
        ):
            raise ValueError("unfit envelope")
        if any(
            type(n) is int and not -(2**63) <= n < 2**63 for n in self.envelope.values()
        ):
            raise ValueError("a number in the envelope exceeds 64 bits")
        if len(self.dtypes) < len(columns) or not all(
            isinstance(value, str) for value in schema_values
        ):
            raise ValueError("unfit schema")
        self.committed = self.envelope["__tx_commit_ts"]
        self.order = (
            *map(self.envelope.get, LOG_ORDER),
            row["file_name"],
            row["line_no"],
        )

    def value(self, name: str, dtype: str):
        field = self.fields.get(name) if name in self.dtypes else None
        if field is None:
            return None
        if dtype in ("json", "jsonb"):
            return canonical(field)
        if dtype == "boolean":
            return field if isinstance(field, bool) else None
        return try_cast(field if isinstance(field, str) else canonical(field), dtype)

    def values(self, dtypes: dict[str, str]) -> dict:
        return {name: self.value(name, dtype) for name, dtype in dtypes.items()}

    def filled(self, dtypes: dict[str, str]) -> list[str]:
        return sorted(
            name for name, value in self.values(dtypes).items() if value is not None
        )

    def cell(self, name: str) -> dict:
        return {key: self.row[key] for key in ("file_name", "line_no")} | {
            "column_name": name
        }


def first_seen_dtypes(lines) -> dict[str, str]:
    dtypes = {}
    for line in lines:
        dtypes |= {
            name: dtype for name, dtype in line.dtypes.items() if name not in dtypes
        }
    return dtypes


def replay(lines, keys, cutoff: datetime) -> dict[tuple, ParsedLine]:
    latest_by_key = {}
    for line in (line for line in lines if line.committed <= cutoff):
        key = tuple(line.value(name, "text") for name in keys)
        if line.op == "T":
            latest_by_key.clear()
        elif line.op in "BD":
            latest_by_key.pop(key, None)
        elif None not in key:
            latest_by_key[key] = line
    return latest_by_key


class ChangeFilesModel:
    def __init__(self, rows: list[dict]):
        self.lines, self.invalid = [], []
        for row in rows:
            try:
                self.lines.append(ParsedLine(row))
            except (ValueError, TypeError, KeyError):
                self.invalid.append(row)
        self.lines.sort(key=lambda line: line.order)

    def of(self, table: str) -> list[ParsedLine]:
        return [line for line in self.lines if line.table == table]

    def landed(self) -> dict[str, tuple[list[ParsedLine], dict[str, str]]]:
        """Return each table's lines from .json files and the final dtypes of its change log."""
        lines_by_table = defaultdict(list)
        for line in self.lines:
            if line.row["file_name"].endswith(".json"):
                lines_by_table[line.table].append(line)
        return {
            table: (
                lines,
                first_seen_dtypes(
                    sorted(lines, key=lambda line: line.row["arrived_at"])
                ),
            )
            for table, lines in lines_by_table.items()
        }

    def schema_history(self):
        for table in {line.table for line in self.lines}:
            lines = self.of(table)
            for name in first_seen_dtypes(lines):
                lines_with_column = [line for line in lines if name in line.dtypes]
                yield {
                    "table_fqn": table,
                    "column_name": name,
                    "first_seen_ts": lines_with_column[0].committed,
                    "last_seen_ts": lines_with_column[-1].committed,
                    "position": list(lines_with_column[-1].dtypes).index(name) + 1,
                    "dtype": lines_with_column[-1].dtypes[name],
                    "type_changed": len(
                        {line.dtypes[name] for line in lines_with_column}
                    )
                    > 1,
                    "was_added": name not in lines[0].dtypes,
                    "is_current": name in lines[-1].dtypes,
                }

    def timestamp_normalize(self):
        for line in self.lines:
            for name, dtype in line.dtypes.items():
                if dtype in (ZONED, ZONELESS) and line.fields.get(name) is not None:
                    value = line.value(name, dtype)
                    aware_ts, naive_ts = (
                        (value, None) if dtype == ZONED else (None, value)
                    )
                    yield line.cell(name) | {
                        "is_zoned": dtype == ZONED,
                        "epoch_micros": aware_ts and (aware_ts - EPOCH) // MICROSECOND,
                        "iso_text": value and value.isoformat(timespec="microseconds"),
                        "wall_text": naive_ts
                        and naive_ts.isoformat(" ", timespec="seconds"),
                    }

    def json_normalize(self):
        return [
            line.cell(name) | {"json_text": line.value(name, dtype)}
            for line in self.lines
            for name, dtype in line.dtypes.items()
            if dtype in ("json", "jsonb") and name in line.fields
        ]

    def numeric_repr(self):
        return [
            line.cell(name)
            | {"dtype": dtype, "numeric_value": self.number(line, name, dtype)}
            for line in self.lines
            if line.op in "IU"
            for name, dtype in line.dtypes.items()
        ]

    @staticmethod
    def number(line: ParsedLine, name: str, dtype: str):
        match value := line.value(name, dtype):
            case bool():
                return int(value)
            case float() | Decimal():
                return parse_decimal(line.value(name, "text"), 38, 9)
            case datetime():
                return math.floor(value.replace(tzinfo=UTC).timestamp())
            case date():
                return int(datetime.combine(value, time(), UTC).timestamp())
            case str() if dtype.startswith("time "):
                time_match = re.match(r"(\d\d):([0-5]\d):([0-5]\d)", value)
                return time_match and sum(map(int, time_match.groups()))
            case str():
                return len(value)
        return value

    def multiset(self, table: str, dtypes: dict[str, str]):
        counts, seen = Counter(), set()
        for line in self.of(table):
            if line.order[1:4] in seen:
                continue
            seen.add(line.order[1:4])
            if line.op == "T":
                counts.clear()
            else:
                counts[tuple(line.values(dtypes).items())] += (
                    1 if line.op in "IU" else -1
                )
        return [
            dict(row) | {"occurrences": count}
            for row, count in counts.items()
            if count > 0
        ]

    def change_files_to_replica(self, keys: dict[str, list[str]], cutoff: datetime):
        for table, (lines, _) in self.landed().items():
            for key, line in (
                replay(lines, keys[table], cutoff).items() if keys.get(table) else ()
            ):
                yield {
                    "main_table": "{}.{}__{}".format(*table.split(".")),
                    "key_values": key,
                    "__tx_lsn": line.envelope["__tx_lsn"],
                    "__m_ord": line.envelope["__m_ord"],
                    "filled_columns": line.filled(dict.fromkeys(line.dtypes, "text")),
                }

    def stream_ingest(self):
        return [
            {"table_fqn": table, **line.envelope, "commit_date": line.committed.date()}
            | {"log_width": len(dtypes), "filled_columns": line.filled(dtypes)}
            for table, (lines, dtypes) in self.landed().items()
            for line in lines
        ]
