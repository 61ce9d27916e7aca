"""Parse individual frames. The first byte is the tag; integers are big-endian."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, coalesce, expr, struct, when

from changeflow.functions.times import postgres_timestamp
from changeflow.operators.wal.tuples import decode_tuples
from changeflow.runtime import materialize

FRAME_DDL = (
    "source string, seq bigint, data_start bigint, send_time timestamp, data_size bigint, "
    "wal_end bigint, payload binary"
)
FRAME_KEY = ("source", "seq")
ROW_TAGS = ("I", "U", "D")
CHANGE_TAGS = (*ROW_TAGS, "T")
MARKER_TAGS = ("B", "C")
KNOWN_TAGS = (*CHANGE_TAGS, *MARKER_TAGS, "R")

# These patterns match a payload decoded as Latin-1, where one character is one byte.
# Relation: tag, OID, schema, name, replica identity, column count, columns.
_RELATION_PATTERN = r"(?s)\AR.{4}([^\x00]*)\x00([^\x00]*)\x00.([\x00-\x7f].)(.*)"
# Column: key flag, name, type OID and modifier.
_RELATION_COLUMN_PATTERN = r"(?s)\G.[^\x00]*\x00.{8}"

_HEADER_ERROR_SQL = """CASE
    WHEN tag = 'B' AND begin IS NULL THEN 'Begin ends early or has an impossible time'
    WHEN tag = 'R' AND relation IS NULL THEN 'unreadable Relation'
    WHEN tag = 'T' AND oids IS NULL THEN 'Truncate ends early or has a negative count'
END"""


def frame_tag() -> Column:
    return expr("CAST(substring(payload, 1, 1) AS string)")


def begin_commit_ts() -> Column:
    """Return the commit timestamp of a well-formed Begin, or null for any other frame."""
    is_complete_begin = (
        "substring(payload, 1, 1) = binary('B') AND length(payload) >= 21"
    )
    return postgres_timestamp(
        expr(f"if({is_complete_begin}, {_int64_sql('payload', 10)}, NULL)")
    )


def parse_headers(frames: DataFrame) -> DataFrame:
    """Filter to frames with a known ``tag`` and parse their headers without decoding tuples.

    ``begin`` and ``relation`` are set for well-formed B and R frames. ``oids`` lists the tables
    that an R, I, U, D or T frame references. ``changes`` is 1 for a change frame and 0 otherwise.
    ``error`` holds the parse error for a malformed B, R or T frame.
    """
    commit_ts = begin_commit_ts()
    begin = struct(
        expr(_int64_sql("payload", 2)).alias("lsn"),
        commit_ts.alias("commit_ts"),
        expr(_unsigned_sql("payload", 18, 4)).alias("xid"),
    )
    headers = {
        "begin": when(commit_ts.isNotNull(), begin),
        "relation": expr(f"if(tag = 'R', {_relation_sql()}, NULL)"),
        "oids": expr(_oids_sql()),
        "changes": expr(f"bigint(tag IN {CHANGE_TAGS})"),
    }
    tagged = frames.withColumn("tag", frame_tag()).where(f"tag IN {KNOWN_TAGS}")
    return tagged.withColumns(headers).withColumn("error", expr(_HEADER_ERROR_SQL))


def materialize_headers(frames: DataFrame) -> DataFrame:
    """Materialize the ``parse_headers`` output without payloads, to avoid rescanning them."""
    header_columns = (
        *FRAME_KEY,
        "tag",
        "begin",
        "relation",
        "oids",
        "changes",
        "error",
    )
    return materialize(parse_headers(frames).selectExpr(*header_columns), "outline")


def with_decoded_tuples(frames: DataFrame) -> DataFrame:
    """Add the fields of ``decode_tuples`` to frames that have a ``tag`` and a header ``error``."""
    tuples = decode_tuples(expr(f"if(tag IN {ROW_TAGS}, payload, NULL)"))
    return (
        frames.withColumnRenamed("error", "header_error")
        .withColumn("tuples", tuples)
        .select("*", "tuples.*")
        .withColumn("error", coalesce("header_error", "error"))
        .drop("header_error", "tuples")
    )


def decode(frames: DataFrame) -> DataFrame:
    """Decode each frame with a known tag into a structured message, independently of the others."""

    def zip_cells(side: str) -> Column:
        kinds = expr(f"slice(split({side}_kinds, ''), 1, length({side}_kinds))")
        return arrays_zip(kinds, f"{side}_cells").cast(
            "array<struct<kind:string,value:string>>"
        )

    columns = arrays_zip(
        "relation.key_flags",
        "relation.names",
        "relation.type_oids",
        "relation.modifiers",
    ).cast("array<struct<is_key:boolean,name:string,type_oid:bigint,modifier:bigint>>")
    messages = with_decoded_tuples(parse_headers(frames)).withColumns(
        {
            "relation_columns": columns,
            "old_cells": zip_cells("old"),
            "new_cells": zip_cells("new"),
        }
    )
    return messages.selectExpr(
        *FRAME_KEY,
        "tag",
        "error IS NOT NULL AS is_malformed",
        "error",
        "begin.lsn AS tx_lsn",
        "begin.commit_ts",
        "begin.xid",
        "if(error IS NULL, oids, NULL) AS relation_oids",
        "relation.name AS relation_name",
        "relation_columns",
        "old_kind",
        "old_cells",
        "new_cells",
    )


def _unsigned_sql(data: str, start: int | str, size: int) -> str:
    return f"CAST(conv(hex(substring({data}, {start}, {size})), 16, 10) AS bigint)"


def _int32_sql(data: str, start: int | str) -> str:
    return f"shiftright(shiftleft({_unsigned_sql(data, start, 4)}, 32), 32)"


def _int64_sql(data: str, start: int) -> str:
    return f"CAST(conv(hex(substring({data}, {start}, 8)), 16, -10) AS bigint)"


def _oids_sql() -> str:
    """Build SQL to parse OIDs. The integer after the tag is the OID, or a Truncate's OID count."""
    first_int = _int32_sql("payload", 2)
    nth_oid = _int32_sql("payload", "7 + 4 * n")
    return f"""CASE
        WHEN tag IN {MARKER_TAGS} OR length(payload) < 5 THEN NULL
        WHEN tag != 'T' THEN array({first_int})
        WHEN {first_int} >= 0 AND length(payload) >= 6 + 4 * {first_int}
            THEN transform(array_repeat(0, int({first_int})), (_, n) -> {nth_oid})
    END"""


def _relation_sql() -> str:
    """Build SQL to parse ``schema.name`` and columns. Identical Relations share a ``version``."""

    def extract_group(index: int) -> str:
        return f"regexp_extract(decode(payload, 'ISO-8859-1'), r'{_RELATION_PATTERN}', {index})"

    def as_bytes(text: str) -> str:
        return f"encode({text}, 'ISO-8859-1')"

    count = _unsigned_sql(as_bytes(extract_group(3)), 1, 2)
    columns = f"slice(regexp_extract_all({extract_group(4)}, r'{_RELATION_COLUMN_PATTERN}', 0), 1, int({count}))"
    raw_relation = f"""struct(
        concat(string({as_bytes(extract_group(1))}), '.', string({as_bytes(extract_group(2))})) AS name,
        {count} AS width,
        transform({columns}, c -> {as_bytes("c")}) AS columns)"""
    column_name = "string(substring(c, 2, length(c) - 10))"
    is_well_formed = f"""size(r.columns) = r.width
        AND is_valid_utf8(r.name)
        AND forall(r.columns, c -> is_valid_utf8({column_name}))"""
    relation = f"""struct(
        r.name AS name,
        xxhash64(payload) AS version,
        transform(r.columns, c -> {column_name}) AS names,
        transform(r.columns, c -> substring(c, 1, 1) != X'00') AS key_flags,
        transform(r.columns, c -> {_int32_sql("c", -8)}) AS type_oids,
        transform(r.columns, c -> {_int32_sql("c", -4)}) AS modifiers)"""
    return f"transform(array({raw_relation}), r -> if({is_well_formed}, {relation}, NULL))[0]"
