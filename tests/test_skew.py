"""Test that skew handling distributes hot keys across tasks without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, last

from changeflow.operators.chains import fold_chains
from changeflow.operators.hierarchy import repair_paths
from changeflow.operators.skew import MIN_HOT_ROWS_SETTING, OrderedScan, salted_join
from tests.support import assert_same_rows, create_df, to_sorted_tuples

ROW_COUNT = 30_000


@pytest.fixture(scope="module")
def shuffling_spark(spark):
    """Return a session that keeps 64 shuffle partitions for joins and windows to mimic large inputs."""
    session = spark.newSession()
    session.conf.set(MIN_HOT_ROWS_SETTING, "100")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def skewed_df(spark):
    """Create a DataFrame where keys null and 1 each hold a third of the rows and ``mark`` is mostly null."""
    return spark.range(ROW_COUNT, numPartitions=2).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 1 ELSE id % 1000 END AS key",
        "id * id AS place",
        "id % 2 AS lane",
        "if(id % 4001 = 0, id, NULL) AS mark",
    )


def get_max_partition_size(df) -> int:
    return max(
        df.rdd.mapPartitions(lambda partition: [sum(1 for _ in partition)]).collect()
    )


def test_sliced_scan_matches_native_window_functions(slicing_spark):
    df = skewed_df(slicing_spark)
    scan = (
        OrderedScan.of(df, ["key"], ["place"])
        .running_total("total", col("id"))
        .previous("before", col("mark"), within=["lane"])
        .following("after", col("mark"))
    )
    key_window = Window.partitionBy("key")
    preceding_window = Window.partitionBy("key", "lane").orderBy("place")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = key_window.orderBy(desc("place")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_columns = {
        "total": F.sum("id").over(key_window.orderBy("place")),
        "before": last("mark", ignorenulls=True).over(preceding_window),
        "after": last("mark", ignorenulls=True).over(following_window),
    }
    assert scan.is_sliced
    assert_same_rows(scan.result(), df.withColumns(expected_columns))


def test_uniform_keys_are_not_sliced(spark):
    assert not OrderedScan.of(spark.range(200_000), ["id"], ["id"]).is_sliced


def test_ordered_scan_distributes_hot_keys_across_partitions(shuffling_spark):
    scan = OrderedScan.of(skewed_df(shuffling_spark), ["key"], ["place"])
    assert (
        get_max_partition_size(scan.previous("before", col("mark")).result())
        < ROW_COUNT / 15
    )


def test_salted_join_distributes_hot_keys_across_partitions(shuffling_spark):
    lookup_df = shuffling_spark.range(500).selectExpr("id AS key", "-id AS name")
    joined_df = salted_join(
        skewed_df(shuffling_spark), lookup_df, ["key"], "left", spread_by=["id"]
    )
    assert get_max_partition_size(joined_df) < ROW_COUNT / 15


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(slicing_spark, how):
    facts_df = skewed_df(slicing_spark).where("id < 3000")
    lookup_df = slicing_spark.range(500).selectExpr("id AS key", "-id AS name")
    joined_df = salted_join(facts_df, lookup_df, ["key"], how, spread_by=["id"])
    assert_same_rows(joined_df, facts_df.join(lookup_df, "key", how))


def test_fold_chains_aggregates_to_end_of_long_chain(spark):
    links_df = spark.range(100).selectExpr(
        "id AS node", "nullif(id + 1, 100) AS next", "id AS value"
    )
    sums_df = fold_chains(links_df, lambda acc, next_value: acc + next_value)
    assert to_sorted_tuples(sums_df, "node", "value") == [
        (n, sum(range(n, 100))) for n in range(100)
    ]


def test_repair_paths_classifies_stale_orphaned_and_cyclic_folders(spark):
    locations = [
        "/",
        "/0/",
        "/9/1/",
        "/99/",
        "/3/",
        "/6/",
        "/5/",
        "/5/6/",
        "/8/",
        "/x/",
    ]
    folders_df = create_df(
        spark, list(enumerate(locations)), "id bigint, location string"
    )
    assert to_sorted_tuples(repair_paths(folders_df)) == [
        (0, "ok", "/", 0, 0),
        (1, "ok", "/0/", 0, 1),
        (2, "stale", "/0/1/", 0, 2),
        *((folder_id, "orphan", None, None, None) for folder_id in (3, 4)),
        *((folder_id, "cycle", None, None, None) for folder_id in (5, 6, 7, 8)),
        (9, "stale", "/", 9, 0),
    ]
