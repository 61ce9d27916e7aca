"""Synthetic change lines for tests, including deliberately corrupted ones."""

import json
import random
from datetime import datetime

from tests.support import make_change, timestamp_at_hour

QUESTIONS_TABLE = "insights.public.saved_question"
# Serialized JSON values per dtype, both valid and invalid for that type.
SAMPLE_JSON_VALUES = {
    "text": ['""', '"a \\"b\\" \\\\ \\n"', '"\\u00e9 😀"', '"null"'],
    "integer": ["0", "-12", "1.5", "9223372036854775808", '"x"'],
    "numeric(10,2)": ['"12.50"', '"-0.01"', '"NaN"', '"123456789.00"'],
    "numeric": ["0.0000000005", "-2.50", "1e-3", '"NaN"', "1" + "0" * 30],
    "double precision": ["0.1", "7", '"-Infinity"', "true"],
    "boolean": ["true", "false", "1", '"t"'],
    "date": ['"1969-12-31"', '"2024-02-29"', '"2023-02-29"'],
    "time without time zone": ['"01:02:03.5"', '"noon"'],
    "timestamp with time zone": [
        *(
            '"1969-12-31 23:59:59.5+00"',
            '"2024-01-29T07:00:00.25+05:30"',
            '"2024-03-10 02:30:00Z"',
        ),
        *('"2024-01-29 07:00:00"', '"infinity"', "17"),
    ],
    "timestamp without time zone": [
        *(
            '"2024-03-10 02:30:00.999999"',
            '"1969-12-31T23:59:59"',
            '"2024-01-01 00:00:00+07"',
        ),
    ],
    "jsonb": [
        *(
            '{"b": 1, "a": [1, 2.50, null, {"z": 2.0, "Z": 1e2}]}',
            '{"a": 1, "a": 2}',
            '"auto"',
        ),
        *(
            '{"😀": 1, "\\uffff": 2, "\\uffff 😀": 3, "\\ufb01": "\\t\\/"}',
            "[]",
            "7",
            '"7"',
            "false",
        ),
    ],
}
SAMPLE_IDS = [*map(str, range(40)), "null"]
SCHEMAS = {
    QUESTIONS_TABLE: {
        "created_at": "timestamp with time zone",
        "name": "text",
        "definition": "jsonb",
        "avg_runtime": "double precision",
        "refresh_at": "time without time zone",
        "last_run": "timestamp without time zone",
        "archived": "boolean",
        "score": "numeric",
    },
    "lending_eu.public.loan": {
        "amount": "numeric(10,2)",
        "duration": "integer",
        "notes": "text",
    },
    "insights.audit.page_visit": {"visited_on": "date", "__origin": "text"},
    "insights.cache.odd-name 100%": {"a.b `c`": "text", "__size": "integer"},
}


def make_line(table: str, dtypes: dict[str, str], envelope: dict, **fields: str) -> str:
    """Build a change line whose payload fields are the given serialized JSON values."""
    columns = [
        {"pk": 0, "name": name, "dtype": dtype} for name, dtype in dtypes.items()
    ]
    metadata = envelope | {"__tb": {"fqn": table, "columns": columns}}
    payload = "".join(f", {json.dumps(name)}: {text}" for name, text in fields.items())
    return json.dumps(metadata, default=datetime.isoformat)[:-1] + payload + "}"


def file_name(table: str, number: int, extension: str = ".json") -> str:
    return f"{number:020d}-{number:020d}-{table}{extension}"


def make_invalid_lines() -> list[str | None]:
    valid = make_line(QUESTIONS_TABLE, {"id": "bigint"}, make_change("I", 1), id="1")
    replacements = [
        ('"I"', '"X"'),
        ('"__m_ord": 1', '"__m_ord": "1"'),
        ('"__m_ord": 1', '"__m_ord": 1.5'),
        ('"__m_size": 10', '"__m_size": null'),
        ("+00:00", ""),
        ('"fqn"', '"name"'),
        (f'"{QUESTIONS_TABLE}"', "5"),
        ('"columns"', '"cols"'),
        ('"dtype"', '"type"'),
        ('"name": "id"', '"name": null'),
        ('"bigint"}', '"bigint"}, {"name": "id", "dtype": "text"}'),
        ('"bigint"}', '"bigint"}, null'),
        ('"id": 1', '"id": NaN'),
        ('"id": 1', '"id": {"a": [1, }'),
        ('"', "'"),
    ]
    corrupted = [valid.replace(old, new) for old, new in replacements]
    invalid_top_level = [
        f"[{valid}]",
        valid[:-1],
        valid + "}",
        valid * 2,
        f"{valid},{valid}",
    ]
    return [None, "", " ", "7", *invalid_top_level, *corrupted]


def generate_edge_case_rows(seed: int = 0) -> list[dict]:
    """Generate change_lines rows for four tables with few keys and a last column added mid-stream."""
    rng = random.Random(seed)
    files = {file_name(QUESTIONS_TABLE, 99): make_invalid_lines()}
    for table, schema in SCHEMAS.items():
        for tx in range(160):
            dtypes = {"id": "bigint"} | dict(
                list(schema.items())[: None if tx > 60 else -1]
            )
            op = "T" if tx == 20 else rng.choice("IIUUBD")
            fields = {
                n: rng.choice([*SAMPLE_JSON_VALUES[dtypes[n]], "null"])
                for n in list(dtypes)[1:]
            }
            fields = {
                name: text for name, text in fields.items() if rng.random() < 0.95
            }
            fields = {} if op == "T" else fields | {"id": rng.choice(SAMPLE_IDS)}
            for delay in rng.choice([[0], [0], [0], [0, 0], [0, 30]]):
                envelope = make_change(
                    op, tx, at=672 + tx / 2, sent=672 + tx / 2 + delay
                )
                name = file_name(
                    table, tx // 10 + delay, rng.choice([".json"] * 9 + [".JSON"])
                )
                files.setdefault(name, []).append(
                    make_line(table, dtypes, envelope, **fields)
                )
    return [
        {
            "file_name": name,
            "line_no": n,
            "arrived_at": timestamp_at_hour(700 + int(name[:20])),
            "line": line,
        }
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]
