"""Tests for stored tables and logs: layout, versioning, rejected loads and failed writes."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from changeflow.model import DeliveryId, LoadRefused
from changeflow.operators.merge import replace_rows_by_key
from changeflow.plans.loading import append_rows, bootstrap, overwrite_rows
from changeflow.runtime import run_in_parallel, materialize, scratch_scope
from changeflow.sources.files import Folder
from changeflow.sources.table import Layout, Table
from tests.support import fail_on_read, create_df, timestamp_at_hour, to_sorted_tuples

ROW_SCHEMA = "id bigint, at timestamp"
DAILY_LAYOUT = Layout("at", ["id"])
TABLE = "db.public.t"


def create_timestamped_df(spark, *ids_and_hours):
    return create_df(
        spark,
        [(key, hour and timestamp_at_hour(hour)) for key, hour in ids_and_hours],
        ROW_SCHEMA,
    )


def ids(df) -> list[int]:
    return [key for (key,) in to_sorted_tuples(df, "id")]


def test_rows_are_partitioned_by_utc_day_and_sorted_by_cluster_key(
    spark, table, tmp_path
):
    table.replace(
        create_timestamped_df(spark, (3, 1), (1, 23.99), (2, 5), (4, 24), (5, None)),
        DAILY_LAYOUT,
    )
    day_by_id = dict(
        to_sorted_tuples(table.read(with_day=True), "id", DAILY_LAYOUT.day_name)
    )
    assert day_by_id == dict.fromkeys([1, 2, 3], date(2024, 1, 1)) | {
        4: date(2024, 1, 2),
        5: None,
    }
    (first_day_file,) = Path(tmp_path).glob("**/*=2024-01-01/*.parquet")
    assert pq.ParquetFile(first_day_file).read()["id"].to_pylist() == [1, 2, 3]


def test_failed_write_leaves_table_unchanged(spark, table):
    first_version = table.replace(
        create_timestamped_df(spark, (1, 1)), cutoff=timestamp_at_hour(1)
    )
    with pytest.raises(SparkRuntimeException):
        table.replace(
            fail_on_read(create_timestamped_df(spark, (2, 2))),
            cutoff=timestamp_at_hour(2),
        )
    assert table.current() == first_version
    table.replace(create_timestamped_df(spark, (3, 3)), cutoff=timestamp_at_hour(3))
    assert [(v.cutoff, ids(table.read(v))) for v in table.versions()] == [
        (timestamp_at_hour(1), [1]),
        (timestamp_at_hour(3), [3]),
    ]
    unused = [
        [path.split("/")[-2] for path in table.unused_paths(num_retained)]
        for num_retained in (2, 1)
    ]
    assert unused == [["data"], ["data", "data"]]


def test_append_deduplicates_deliveries_per_sender(spark, table):
    for key, delivery in enumerate([("a", 0), ("a", 0), ("b", 0), ("a", 1), ("a", 0)]):
        table.append(
            create_timestamped_df(spark, (key, 1)), delivery=DeliveryId(*delivery)
        )
    assert ids(table.read()) == [0, 2, 3]


def test_update_rewrites_only_partitions_with_matching_keys(spark, table):
    before = table.replace(
        create_timestamped_df(spark, (1, 1), (2, 30), (3, 31), (4, None), (5, None)),
        DAILY_LAYOUT,
    )
    updates_df = create_timestamped_df(spark, (2, 2), (4, 60))
    after = table.update(
        updates_df.select("id"),
        lambda df: replace_rows_by_key(df, updates_df.select("id"), updates_df),
    )
    assert to_sorted_tuples(table.read()) == to_sorted_tuples(
        create_timestamped_df(spark, (1, 1), (2, 2), (3, 31), (4, 60), (5, None))
    )
    (unchanged_part,) = set(before.parts) & set(after.parts)
    assert unchanged_part.endswith("=2024-01-01")


def test_version_files_stay_small_and_old_ones_can_expire(spark, table, tmp_path):
    version = table.replace(create_timestamped_df(spark, (1, 1)))
    for number in range(2, 151):
        parts = version.parts | {f"part-{number}": None}
        version = table.version_files.store(
            replace(version, number=number, parts=parts)
        )
        assert number > 20 or table.current() == version
    files = list(tmp_path.glob("table/_versions/*.json"))
    assert sum(file.read_text().count('"part-') for file in files) < 5 * len(files)

    for path in table.unused_paths():
        Path(urlparse(path).path).unlink()
    assert sum(file.exists() for file in files) == 12 and table.current() == version
    min(files).unlink()
    reopened = Table(spark, table.path)
    assert (
        reopened.current() == version and len(reopened.previous(version).parts) == 149
    )
    assert [
        len(reopened.append(create_timestamped_df(spark, (2, 2))).parts)
        for _ in range(2)
    ] == [151, 152]


def test_compaction_commits_per_day_and_skips_compact_partitions(spark, table):
    table.append(create_timestamped_df(spark, (1, 1), (2, 30), (3, 60)), DAILY_LAYOUT)
    before = table.append(create_timestamped_df(spark, (4, 2), (5, 61)))
    after = table.consolidate()
    assert (after.number, len(after.parts), ids(table.read())) == (
        4,
        3,
        [1, 2, 3, 4, 5],
    )
    assert [part[-10:] for part in after.parts if part in before.parts] == [
        "2024-01-02"
    ]


def test_scratch_scope_removes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3), "kept")
    with scratch_scope(spark):
        (scoped_df,) = run_in_parallel(
            spark, lambda size: materialize(spark.range(size), "passing"), [3]
        )
        files = [Path(urlparse(uri).path) for uri in scoped_df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert ids(outer_df) == [0, 1, 2]


def test_conflicting_version_write_is_rejected(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("_versions/1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("_versions/1.json", "second")
    assert folder.read_text("_versions/1.json") == "first"


@pytest.mark.parametrize("load", [overwrite_rows, append_rows])
def test_load_rejects_schema_or_layout_mismatch(spark, table, load):
    df = create_timestamped_df(spark, (1, 1))
    initial_version = load(table, df, Layout("at", ["id", "at"]))
    for incoming_df, layout in [
        (df.selectExpr("string(id) AS id", "at"), initial_version.layout),
        (df.selectExpr("*", "1 AS more"), initial_version.layout),
        (df, Layout(None, ["id", "at"])),
        (df, DAILY_LAYOUT),
    ]:
        with pytest.raises(LoadRefused):
            load(table, incoming_df, layout)
    assert table.current() == initial_version
    assert load(table, df, Layout("at", ["at", "id"])).number == 2


def test_overwrite_clears_all_partitions_and_replace_accepts_new_schema(spark, table):
    overwrite_rows(table, create_timestamped_df(spark, (1, 1), (2, 30)), DAILY_LAYOUT)
    overwrite_rows(table, create_timestamped_df(spark, (3, 30)), DAILY_LAYOUT)
    assert ids(table.read()) == [3]
    overwrite_rows(table, create_df(spark, [("x",)], "name string"), replace_table=True)
    assert to_sorted_tuples(table.read()) == [("x",)]
