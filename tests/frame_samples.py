"""Synthetic replication frames for tests, including deliberately corrupted ones."""

import random
import struct
from datetime import timedelta

from tests.support import START_TIME

UNCHANGED = object()
BOOL = 16
INT8 = 20
TEXT = 25
JSON = 114
FLOAT8 = 701
DATE = 1082
TIMESTAMP = 1114
TIMESTAMPTZ = 1184
NUMERIC = 1700
TYPE_NAMES = {
    BOOL: "boolean",
    INT8: "bigint",
    JSON: "json",
    FLOAT8: "double precision",
    DATE: "date",
    TIMESTAMP: "timestamp without time zone",
    TIMESTAMPTZ: "timestamp with time zone",
    NUMERIC: "numeric",
}
NUMERIC_10_2_TYPMOD = (10 << 16) + 2 + 4
SAMPLE_TEXT_VALUES = {
    BOOL: ["t", "f", "true", ""],
    INT8: ["1", "2", "3", "4", "-7", "007", "1.5", "9223372036854775808"],
    TEXT: [
        "",
        "plain",
        'q"uote\\',
        "line\nbreak\r",
        "né 😀",
        "\x01\u2028",
        "}",
        "x" * 300,
    ],
    JSON: ['{"b": 1,\n "a": [2.50]}', "null", '"s"', "{broken", "1 2", ""],
    FLOAT8: ["1.5", "1e-7", "NaN", "-Infinity", "1e999", "1d", ".5"],
    DATE: ["2024-02-29", "2023-02-29", "infinity", "2024"],
    TIMESTAMP: [
        "2024-03-10 02:30:00.5",
        "1969-12-31 23:59:59",
        "2024-01-01 00:00:00+07",
    ],
    TIMESTAMPTZ: ["2024-01-29 07:00:00.25+05:30", "2024-01-29 07:00:00-05", "infinity"],
    NUMERIC: ["12.50", "-0.0000000005", "NaN", "123456789.005", "1e40"],
}
COMMIT = b"C" + bytes(25)
NEGATIVE_TRUNCATE = b"T\xff\xff\xff\xff\0"


def encode_begin(lsn: int, micros: int = 760_000_000_000_000, xid: int = 7) -> bytes:
    return b"B" + struct.pack(">qqI", lsn, micros, xid)


def encode_relation(oid: int, name: str, columns, schema: str = "public") -> bytes:
    """Encode a Relation message. Each of ``columns`` is (is_key, name, type OID, type modifier)."""
    header = struct.pack(">i", oid) + f"{schema}\0{name}\0d".encode()
    encoded_columns = (
        bytes([flag]) + f"{column}\0".encode() + struct.pack(">ii", type_oid, modifier)
        for flag, column, type_oid, modifier in columns
    )
    return b"R" + header + struct.pack(">h", len(columns)) + b"".join(encoded_columns)


def _encode_tuple(values) -> bytes:
    def encode_value(value) -> bytes:
        if value is None or value is UNCHANGED:
            return b"n" if value is None else b"u"
        text = value if isinstance(value, bytes) else value.encode()
        return b"t" + struct.pack(">i", len(text)) + text

    return struct.pack(">h", len(values)) + b"".join(map(encode_value, values))


def insert(oid: int, new) -> bytes:
    return b"I" + struct.pack(">i", oid) + b"N" + _encode_tuple(new)


def update(oid: int, new, old=None, kind: bytes = b"K") -> bytes:
    old_tuple = b"" if old is None else kind + _encode_tuple(old)
    return b"U" + struct.pack(">i", oid) + old_tuple + b"N" + _encode_tuple(new)


def delete(oid: int, old, kind: bytes = b"K") -> bytes:
    return b"D" + struct.pack(">i", oid) + kind + _encode_tuple(old)


def encode_truncate(*oids: int) -> bytes:
    return b"T" + struct.pack(f">ib{len(oids)}i", len(oids), 0, *oids)


def make_frames(payloads, source: str = "db", seed: int = 0) -> list[dict]:
    """Wrap payloads in frames, in order, with irregular gaps in sequence numbers and send times."""
    rng = random.Random(seed)
    seq = -5
    send_time = START_TIME
    frames = []
    for payload in payloads:
        seq += rng.choice([1, 1, 1, 2**45])
        send_time += timedelta(
            microseconds=rng.choice([0, 1, 400_000, 60_000_000, 60_000_001])
        )
        wal_fields = {
            "data_start": seq % 9973,
            "data_size": len(payload or b""),
            "wal_end": seq % 9967,
        }
        frames.append(
            dict(
                wal_fields, source=source, seq=seq, send_time=send_time, payload=payload
            )
        )
    return frames


def make_fuzz_payloads(seed: int, transactions: int = 120) -> list[bytes | None]:
    """Generate a stream with few distinct keys and dropped, truncated, corrupted and resent frames."""
    rng = random.Random(seed)
    optional_columns = [
        (0, "amount", NUMERIC, NUMERIC_10_2_TYPMOD),
        (0, "score", NUMERIC, -1),
        (0, "is_paid_off", BOOL, -1),
        (0, "created_at", TIMESTAMPTZ, -1),
        (0, "first_due_date", DATE, -1),
        (0, "wall", TIMESTAMP, -1),
        (0, 'dö"c.s', JSON, -1),
        (0, "ratio", FLOAT8, -1),
        (0, "channel", TEXT, 24),
    ]
    tables = {1: "loan", -2: "loan", 3: "pair", 4: "keyless"}
    schemas = {}

    def make_relation(oid: int) -> bytes:
        notes = [(0, "notes", TEXT, -1)] * (rng.random() < 0.9)
        columns = [*notes, (1, "id", INT8, -1), (2 * (oid == 3), "slot", INT8, -1)]
        columns += rng.sample(optional_columns, rng.randrange(len(optional_columns)))
        schemas[oid] = [(1, *column[1:]) for column in columns] if oid == 4 else columns
        return encode_relation(oid, tables[oid], schemas[oid])

    def make_value(name: str, type_oid: int):
        if name in ("id", "slot") and rng.random() < 0.9:
            return str(rng.randrange(12 if name == "id" else 2))
        if name in ("notes", "channel") and rng.random() < 0.6:
            return UNCHANGED
        return rng.choice([*SAMPLE_TEXT_VALUES[type_oid], None])

    def make_row(oid: int) -> list:
        values = [
            make_value(name, type_oid)
            for _, name, type_oid, _ in schemas.get(oid, optional_columns)
        ]
        return values[:-1] if rng.random() < 0.03 else values

    def make_message(allow_truncate: bool) -> bytes:
        oid = rng.choice([1, 1, 1, -2, 3, 3, 4, 9])
        kind = rng.choice([b"K", b"O"])
        draw = rng.random()
        if draw < 0.06 and oid in tables:
            return make_relation(oid)
        if draw < 0.14 and allow_truncate:
            return encode_truncate(
                *rng.choices([1, -2, 3, 4, 4, 9], k=rng.randrange(5))
            )
        if draw < 0.35:
            return insert(oid, make_row(oid))
        if draw < 0.4:
            return delete(oid, make_row(oid), kind)
        return update(oid, make_row(oid), rng.choice([None, make_row(oid)]), kind)

    def maybe_corrupt(payload: bytes) -> bytes | None:
        draw = rng.random()
        offset = rng.randrange(1, len(payload))
        if draw < 0.02:
            return payload[:offset]
        if draw < 0.05 and payload[:1] != b"B":
            return payload[:offset] + b"\xff" + payload[offset + 1 :]
        if draw < 0.07:
            return rng.choice(
                [
                    None,
                    b"",
                    b"M\x00",
                    b"\xc3",
                    encode_begin(1, 2**62),
                    NEGATIVE_TRUNCATE,
                ]
            )
        return payload + b"tail" if draw < 0.1 else payload

    payloads = [make_relation(1), make_relation(3)]
    for tx in range(transactions):
        commit_micros = 760_000_000_000_000 + tx // 2 * 10**10
        begin = encode_begin(1000 - tx, commit_micros, 2**32 - tx - 1)
        body = [
            make_message(tx < transactions / 2)
            for _ in range(rng.choice([0, 1, 2, 5, 30]))
        ]
        if rng.random() < 0.1:
            payloads += [begin, *body[: len(body) // 2]]
        payloads += map(maybe_corrupt, [begin, *body, COMMIT])
    return payloads


def make_fuzz_catalog(sources) -> list[dict]:
    keys = [("loan", "id", 1), ("pair", "id", 5), ("pair", "slot", 2)]
    common_fields = {"table_schema": "public", "table_type": "BASE TABLE"}
    key_columns = [
        {"table_catalog": source, "table_name": table, "column_name": name}
        | {"ordinal_position": position}
        | {"data_type": "bigint", "type_oid": INT8, "in_primary_key": True}
        for source in sources
        for table, name, position in keys
    ]
    typed_columns = [
        {"table_catalog": "other", "table_name": "types", "column_name": name}
        | {
            "ordinal_position": oid,
            "data_type": name,
            "type_oid": oid,
            "in_primary_key": False,
        }
        for oid, name in TYPE_NAMES.items()
    ]
    return [common_fields | column for column in key_columns + typed_columns]
