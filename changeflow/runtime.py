"""Session-level helpers: shared scratch space, caching, bounded collects and concurrent jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import reduce

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from changeflow.sources.files import Folder

MAX_METADATA_ROWS = 200_000
CONCURRENT_JOBS_SETTING = "spark.changeflow.concurrentJobs"
MIN_CONCURRENT_JOBS = 8
# Without this, a "rebalance" hint in a cached plan leaves all rows for a key in one task.
REBALANCE_CACHED_SETTING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"

# PostgreSQL's json type allows duplicate keys; the last value takes precedence.
REQUIRED_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}
# Performance tuning only; these settings do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    REBALANCE_CACHED_SETTING: "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Casting a wide table's columns can generate methods too large for the JVM to compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a builder with the library's settings. The master comes from ``spark-submit``."""
    settings = RECOMMENDED_SETTINGS | REQUIRED_SETTINGS
    return SparkSession.builder.appName(app_name).config(map=settings)


def apply_required_settings(spark: SparkSession) -> SparkSession:
    """Apply the required settings to a session not created with ``session_builder``."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared ``spark.checkpoint.dir`` directory."""
    return f"{_scratch_scope.get() or _scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a scratch directory that is deleted on exit, invalidating DataFrames that read it."""
    with Folder(spark, _scratch_root(spark)).temporary_subfolder() as path:
        token = _scratch_scope.set(path)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def materialize(
    rows: DataFrame, label: str, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to shared scratch space and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics, so a later join broadcasts the data only if it is small. Filters on
    ``partition_cols`` benefit from partition pruning.
    """
    path = scratch_path(rows.sparkSession, label)
    rows.write.partitionBy(*partition_cols).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits for the cluster, ahead of expensive per-row work.

    Change data compresses so well that a single split can take minutes to parse. Scans with enough
    partitions are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() <= cores else df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across jobs and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def collect_metadata(rows: DataFrame, description: str) -> list[Row]:
    """Collect settings or schemas to the driver, raising if they exceed ``MAX_METADATA_ROWS``."""
    collected = rows.take(MAX_METADATA_ROWS + 1)
    if len(collected) > MAX_METADATA_ROWS:
        raise ValueError(
            f"more than {MAX_METADATA_ROWS} {description}; split the run by database"
        )
    return collected


def create_report_df(
    spark: SparkSession, records: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Build a single-partition DataFrame of per-table job results.

    Uses Arrow to avoid starting Python workers.
    """
    schema = StructType.fromDDL(ddl)
    rows = [dict(zip(schema.names, record, strict=True)) for record in records]
    table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
    return spark.createDataFrame(table, schema).coalesce(1)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def run_in_parallel[T, R](
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run one Spark job per item concurrently. All jobs finish before any failure is raised.

    ``spark.changeflow.concurrentJobs`` sets the concurrency. It defaults to one job per eight
    cores, with a minimum of ``MIN_CONCURRENT_JOBS``.
    """
    default_workers = max(
        MIN_CONCURRENT_JOBS, spark.sparkContext.defaultParallelism // 8
    )
    with ThreadPoolExecutor(
        int(spark.conf.get(CONCURRENT_JOBS_SETTING, str(default_workers)))
    ) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]


def _scratch_root(spark: SparkSession) -> str:
    """Return the application's scratch root under the checkpoint directory.

    If none is configured, local sessions fall back to a temporary directory and others raise.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root is None:
        if context.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="changeflow-"))
        root = context.getCheckpointDir()
    return f"{root.rstrip('/')}/changeflow-{context.applicationId}"
