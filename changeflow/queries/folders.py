"""Queries over the folder tree of a reporting tool."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import call_function, lit, now

from changeflow.functions.naming import register_slug_url
from changeflow.operators import hierarchy
from changeflow.queries.tables import PRIMARY_KEY, create_scratch_table, read
from changeflow.runtime import scratch_path
from changeflow.sources.csv_files import export_csv, get_latest_export_path, read_csv
from changeflow.sources.table import Layout

SITE_URL = "https://bi.example"


def path_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per folder and ancestor, numbered from the root."""
    return hierarchy.explode_paths(_read_folders(spark, data_dir))


def collection_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the table of names along each folder's path, stamped with ``data_ts``."""
    paths = hierarchy.resolve_path_names(_read_folders(spark, data_dir)).withColumn(
        "data_ts", now()
    )
    table = create_scratch_table(spark, "collection-paths")
    return table.read(table.replace(paths, Layout(cluster_columns=PRIMARY_KEY)))


def collection_subtree_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each folder's descendant count and subtree height."""
    return hierarchy.compute_subtree_sizes(_read_folders(spark, data_dir))


def collection_path_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild folder paths from direct parents, flagging stale paths, orphans and cycles."""
    return hierarchy.repair_paths(_read_folders(spark, data_dir))


def slug_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL of each folder."""
    register_slug_url(spark)
    url = call_function("slug_url", lit(SITE_URL), lit("collection"), "id", "name")
    return _read_folders(spark, data_dir).select("id", url.alias("url"))


def csv_gzip_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the folders as gzip CSV files of at most 10,000 records each, then read them back."""
    folders = _read_folders(spark, data_dir)
    export_dir = scratch_path(spark, "csv")
    export_csv(folders, export_dir, max_records=10_000)
    return read_csv(
        spark,
        get_latest_export_path(spark, export_dir),
        folders.schema,
        file_column="file_name",
    )


def _read_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "bi_collections")
