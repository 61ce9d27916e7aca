"""Folder trees where each row has an ``id`` and a materialized ancestor path like ``/1/5/``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    expr,
    lit,
    posexplode,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from changeflow.functions.pg_types import matches_pattern
from changeflow.operators.chains import fold_chains
from changeflow.operators.skew import salted_join
from changeflow.runtime import union_all

_SELF_POSITION = 2**31 - 1


def ancestor_ids(location: Column) -> Column:
    """Parse a location into ancestor ids, root first, with null for each invalid path segment."""
    segments = split(btrim(location, lit("/")), "/")
    return transform(
        segments,
        lambda segment: when(
            matches_pattern(segment, r"\d+"), segment.try_cast("bigint")
        ),
    )


def explode_paths(folders: DataFrame) -> DataFrame:
    """Return one row per folder and ``location`` segment, with ``position`` and ``ancestor_id``."""
    segments = folders.select("id", posexplode(ancestor_ids(col("location"))))
    return segments.selectExpr("id", "pos + 1 AS position", "col AS ancestor_id")


def resolve_path_names(folders: DataFrame) -> DataFrame:
    """Return ``parents``: each folder's ancestor names followed by its own, or null for a root."""
    names = folders.selectExpr("id AS ancestor_id", "name")
    segments = explode_paths(folders)
    ancestors = salted_join(segments, names, ["ancestor_id"], "left", spread_by=["id"])
    self_rows = folders.select("id", lit(_SELF_POSITION).alias("position"), "name")
    path = sort_array(collect_list(struct("position", "name")))["name"]
    return (
        union_all([ancestors, self_rows])
        .groupBy("id")
        .agg(when(count("ancestor_id") > 0, path).alias("parents"))
    )


def compute_subtree_sizes(folders: DataFrame) -> DataFrame:
    """Compute each folder's descendant count, child count and height from the stored locations."""
    reversed_paths = folders.select(
        "id", reverse(ancestor_ids(col("location"))).alias("ancestors")
    )
    subtree_stats = (
        reversed_paths.selectExpr(
            "*", "posexplode_outer(ancestors) AS (steps, ancestor)"
        )
        .where("ancestor != id AND array_position(ancestors, ancestor) = steps + 1")
        .groupBy(col("ancestor").alias("id"))
        .agg(
            count("*").alias("descendant_count"),
            count_if(col("steps") == 0).alias("child_count"),
            (F.max("steps") + 1).alias("height"),
        )
    )
    return folders.select("id").join(subtree_stats, "id", "left").fillna(0)


def repair_paths(folders: DataFrame) -> DataFrame:
    """Rebuild every location using only direct parent links.

    ``status`` is 'ok', 'stale' (the stored location differs), 'orphan' (an ancestor has no row) or
    'cycle'. ``true_location``, ``root_id`` and ``depth`` are set only for 'ok' and 'stale'.
    """
    parent_links = folders.select(
        col("id").alias("node"),
        "location",
        element_at(ancestor_ids(col("location")), -1).alias("next"),
    )
    initial_value = expr(
        "struct(concat(coalesce(string(next), ''), '/') AS path, node AS top, "
        "int(next IS NOT NULL) AS depth)"
    )

    def prepend_ancestor_path(acc: Column, ancestor: Column) -> Column:
        return ancestor.withField(
            "path", concat(ancestor["path"], acc["path"])
        ).withField("depth", ancestor["depth"] + acc["depth"])

    status = expr(
        "CASE WHEN next IS NOT NULL THEN 'cycle' WHEN value IS NULL THEN 'orphan' "
        "WHEN value.path = location THEN 'ok' ELSE 'stale' END"
    )
    return (
        fold_chains(
            parent_links.withColumn("value", initial_value), prepend_ancestor_path
        )
        .withColumns({"status": status, "walk": expr("if(next IS NULL, value, NULL)")})
        .selectExpr(
            "node AS id",
            "status",
            "walk.path AS true_location",
            "walk.top AS root_id",
            "walk.depth AS depth",
        )
    )
