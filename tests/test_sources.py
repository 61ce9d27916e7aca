"""Tests for the CSV, change file and JDBC sources."""

import gzip
import re
import uuid
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType
from changeflow.functions.pg_types import parse_warehouse_schema
from changeflow.model import DeliveryId, UnknownTable
from changeflow.operators.lines import serialize_change_log
from changeflow.plans.loading import bootstrap
from changeflow.queries import folders
from changeflow.sources.change_files import FileLimits, publish_lines, read_changes
from changeflow.sources.csv_files import export_csv, get_latest_export_path, read_csv
from changeflow.sources.table import Table
from tests.support import (
    assert_same_rows,
    make_change,
    fail_on_read,
    create_df,
    timestamp_at_hour,
    load,
    create_change_log_df,
    to_sorted_tuples,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " a ",
    "null",
    "\\N",
    '"',
    '""',
    "a,b",
    "\\",
    '\\"',
    "é😀",
]
EDGE_CASE_TEXTS += ["\r", "a\r\nb\n", "\0a\0"]
ALL_TYPES_SCHEMA = (
    "id bigint, `odd name` string, at timestamp, wall timestamp_ntz, day date, "
    "price decimal(10,2), ratio double, flag boolean"
)
# 02:30 on this date falls in the DST gap of the test session's time zone.
DST_GAP_TIMESTAMP = timestamp_at_hour(69 * 24 + 2.5) + timedelta(microseconds=120)
VALUES = (
    DST_GAP_TIMESTAMP,
    DST_GAP_TIMESTAMP.replace(tzinfo=None),
    date(1969, 12, 31),
    Decimal("-0.10"),
)
ROWS = [
    *(
        (row_id, text, *VALUES, 1e-7, row_id % 2 == 0)
        for row_id, text in enumerate(EDGE_CASE_TEXTS)
    ),
    (98, "#", *VALUES, float("nan"), None),
    (99, *[None] * 7),
]
TABLE = "db.public.t"


def to_local_path(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def test_csv_export_respects_max_records_and_round_trips(spark, tmp_path):
    source_df = create_df(spark, ROWS, ALL_TYPES_SCHEMA)
    path = export_csv(source_df, str(tmp_path), max_records=5, offset_hours=7)
    loaded_df = read_csv(spark, path, source_df.schema, file_column="file")
    assert_same_rows(loaded_df.drop("file"), source_df)
    rows_per_file = to_sorted_tuples(loaded_df.groupBy("file").count(), "count")
    assert len(rows_per_file) == 4 and max(rows_per_file) == (5,)
    for file in to_local_path(path).glob("part-*"):
        assert gzip.decompress(file.read_bytes()).startswith(b'"id","odd name","at",')


def test_folders_round_trip_through_csv(spark, data_dir):
    exported_df = folders.csv_gzip_export(spark, data_dir).drop("file_name")
    assert_same_rows(exported_df, load(data_dir, "bi_collections"))


def test_latest_export_path_ignores_incomplete_exports(spark, tmp_path):
    with pytest.raises(UnknownTable):
        get_latest_export_path(spark, str(tmp_path))
    export_csv(spark.range(1), str(tmp_path))
    completed_path = export_csv(spark.range(2), str(tmp_path))
    with pytest.raises(PySparkException):
        export_csv(fail_on_read(spark.range(3)), str(tmp_path))
    assert get_latest_export_path(spark, str(tmp_path)) == completed_path


@pytest.mark.parametrize(
    "record", ['"2"', '"2","t","more"', '"2.5","t"', '"2","yes"', '"2",""']
)
def test_malformed_csv_record_fails_read_despite_column_pruning(
    spark, tmp_path, record
):
    # Synthetic records; the last one is intentionally malformed.
    (tmp_path / "part.csv").write_text(f'any,names\n"1","t"\n{record}\n')
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="unfit value|MALFORMED"
    ):
        read_csv(
            spark, str(tmp_path), StructType.fromDDL("id bigint, ok boolean")
        ).count()


def test_read_csv_accepts_crlf_and_lf_line_endings(spark, tmp_path):
    (tmp_path / "a b.csv").write_bytes(b'id,text\r\n1,xyz\r\n2,"a\r\nb\n\r"\r\n3,\r\n')
    (tmp_path / "c.csv").write_bytes(b'id,text\n4,"c\r\n"\n')
    df = read_csv(spark, str(tmp_path), StructType.fromDDL("id bigint, text string"))
    assert to_sorted_tuples(df) == [
        (1, "xyz"),
        (2, "a\r\nb\n\r"),
        (3, None),
        (4, "c\r\n"),
    ]


def test_arrays_round_trip_through_csv(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "NULL", "{a}"]
    timestamps = [DST_GAP_TIMESTAMP, None]
    ddl = "id bigint, texts array<string>, times array<timestamp>"
    df = create_df(spark, [(1, texts, timestamps), (2, [], None), (3, [None], [])], ddl)
    column_types = {
        "id": "INT64",
        "texts": "ARRAY<STRING>",
        "times": "array<timestamp>",
    }
    schema = parse_warehouse_schema(column_types)
    assert_same_rows(read_csv(spark, export_csv(df, str(tmp_path)), schema), df)


@pytest.mark.parametrize(
    ("element", "field"),
    [("INT64", "{1,x}"), ("INT64", "{1,,2}"), ("JSON", "{1,[}"), ("BOOL", "t")],
)
def test_invalid_array_fails_read(spark, tmp_path, element, field):
    # Synthetic records, intentionally malformed.
    (tmp_path / "part.csv").write_text(f'items\n"{field}"\n')
    with pytest.raises(PySparkException, match="unfit value"):
        read_csv(
            spark, str(tmp_path), parse_warehouse_schema({"items": f"ARRAY<{element}>"})
        ).count()


def test_all_types_round_trip_through_change_files(spark, table, tmp_path):
    columns = StructType.fromDDL(ALL_TYPES_SCHEMA).names
    changes = [make_change("I", row[0]) | dict(zip(columns, row)) for row in ROWS] + [
        make_change("T", 100)
    ]
    log_df = create_change_log_df(spark, changes, ALL_TYPES_SCHEMA)
    output_dir = tmp_path / "files"
    publish_lines(serialize_change_log(log_df, TABLE, ["id"]), str(output_dir))
    publish_lines(
        serialize_change_log(log_df, "db.public.other", ["id"]), str(output_dir)
    )
    # Synthetic JSON line, intentionally truncated.
    (output_dir / f"0-0-{TABLE}.json").write_text('{"cut": \n')
    assert_same_rows(
        read_changes(spark, str(output_dir), TABLE, table).drop("file_name"), log_df
    )
    assert to_sorted_tuples(table.read(), "file_name", "line") == [
        (f"0-0-{TABLE}.json", '{"cut": ')
    ]


def test_retried_delivery_completes_publish_without_duplicates(spark, tmp_path):
    lines_df = serialize_change_log(
        create_change_log_df(spark, [make_change("I", tx) for tx in range(3)]),
        TABLE,
        ["id"],
    )
    publish_lines(lines_df, str(tmp_path), FileLimits(1), DeliveryId("test", 0))
    published_files = sorted(tmp_path.glob("*.json"))

    # Simulate an interrupted publish: one file not yet renamed, and an orphaned staging file.
    manifest_row = Table(spark, str(tmp_path / "_published")).read().first()
    (tmp_path / manifest_row.file_name).rename(tmp_path / manifest_row.draft)
    (tmp_path / "_unpublished" / "abandoned").write_text("half a li")
    publish_lines(lines_df, str(tmp_path), FileLimits(1), DeliveryId("test", 0))
    assert (
        len(published_files) == 3 and sorted(tmp_path.glob("*.json")) == published_files
    )
