"""Read and write JSON Lines change files named ``<commit time>-<write time>-<table>.json``.

Spark's built-in writers cannot set a file's name or cap its size in bytes, so tasks write these
files directly through ``pyarrow.fs``. The directory must be on a shared mount or a store that Arrow
can access.
"""

import re
import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    format_string,
    lit,
    regexp_replace,
    row_number,
    timestamp_micros,
    unix_micros,
)

from changeflow.functions.times import iso_text, to_local_timestamp
from changeflow.model import COMMIT_TS, MICROSECOND, SEND_TS, DeliveryId
from changeflow.operators.lines import parse_lines, get_rejected_lines, to_typed_changes
from changeflow.operators.schemas import newest_schema
from changeflow.runtime import materialize, apply_required_settings
from changeflow.sources.files import Folder, escape_glob, file_stream_reader
from changeflow.sources.table import Table

_STAGED_FILES_DDL = "draft string, table_fqn string, commit_micros bigint, written_millis bigint, line_count bigint"


@dataclass(frozen=True)
class FileLimits:
    """File rollover thresholds. A file rolls over after the line that pushes it past ``max_bytes``,
    or before a line sent more than ``max_span`` after its first line."""

    max_bytes: int = 2_000_000
    max_span: timedelta | None = None


def read_lines(
    spark: SparkSession, folder: str, table_fqn: str | None = None
) -> DataFrame:
    """Read change files as ``file_name``, ``arrived_at`` and ``line``, optionally for one table."""
    return _load_lines(spark.read, folder, table_fqn)


def read_changes(
    spark: SparkSession, folder: str, table_fqn: str, rejects: Table
) -> DataFrame:
    """Read a table's change files as a change log cast to its latest schema, plus ``file_name``.

    Invalid lines are written as a new version of ``rejects``.
    """
    parsed_df = materialize(
        parse_lines(read_lines(apply_required_settings(spark), folder, table_fqn)),
        "lines",
    )
    rejects.replace(get_rejected_lines(parsed_df))
    valid_df = parsed_df.where("problem IS NULL")
    return to_typed_changes(valid_df, newest_schema(valid_df), keep=["file_name"])


def stream_lines(
    spark: SparkSession, folder: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream the same rows as ``read_lines``, oldest files first, about ``max_bytes`` per batch."""
    return _load_lines(file_stream_reader(spark, max_bytes=max_bytes), folder, None)


def move_files(renames_df: DataFrame, source: str, target: str) -> None:
    """Move each ``old_name`` in ``source`` to its ``new_name`` in ``target``, on the executors.

    Missing files are assumed to have been moved by an earlier attempt. The two directories may be
    the same and must be on the same file system.
    """
    spark = renames_df.sparkSession
    source, target = Folder(spark, source).path, Folder(spark, target).path

    def move_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, source_dir), (_, target_dir) = task_file_system(source), task_file_system(
            target
        )
        for batch in batches:
            fs.create_dir(target_dir)
            for file in batch.to_pylist():
                file_info = fs.get_file_info(f"{source_dir}/{file['old_name']}")
                if file_info.is_file:
                    fs.move(file_info.path, f"{target_dir}/{file['new_name']}")
            yield pa.RecordBatch.from_pydict({"moved": [len(batch)]})

    repartitioned_df = renames_df.repartition(
        spark.sparkContext.defaultParallelism, "old_name"
    )
    repartitioned_df.mapInArrow(move_partition, "moved bigint").count()


def publish_lines(
    lines_df: DataFrame,
    folder: str,
    limits: FileLimits = FileLimits(),
    delivery: DeliveryId | None = None,
    *,
    is_sorted: bool = False,
) -> None:
    """Write lines with ``table_fqn``, commit time and send time to bounded per-table files.

    Tasks stage files under ``_unpublished/``. Files from successful task attempts are recorded in
    the ``_published`` manifest table, and only those are renamed into ``folder``. Readers never see
    partial files or duplicated lines, and retrying a ``delivery`` only completes its renames.
    Set ``is_sorted`` if each partition is already sorted by table and send time.
    """
    spark = lines_df.sparkSession
    root = Folder(spark, folder).path
    if limits.max_span:
        # Co-locate lines that can share a file; otherwise each task would write its own.
        period = floor(unix_micros(SEND_TS) / (8 * limits.max_span // MICROSECOND))
        lines_df = lines_df.withColumn("period", period).hint(
            "rebalance", "table_fqn", "period"
        )
    lines_df = lines_df.select(
        "table_fqn",
        unix_micros(COMMIT_TS).alias("committed"),
        unix_micros(SEND_TS).alias("sent"),
        concat("line", lit("\n")).alias("line"),
    )
    if limits.max_span or not is_sorted:
        lines_df = lines_df.sortWithinPartitions("table_fqn", "sent")
    staged_df = lines_df.mapInArrow(
        partial(_write_staged_files, root, limits), _STAGED_FILES_DDL
    )
    manifest = Table(spark, f"{root}/_published")
    version = manifest.replace(
        staged_df.withColumn("file_name", _file_name()), delivery=delivery
    )
    renames_df = manifest.read(version).selectExpr(
        "draft AS old_name", "file_name AS new_name"
    )
    move_files(renames_df, root, root)


def task_file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path."""
    if path.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), path.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@")
    )


def _load_lines(reader, folder: str, table_fqn: str | None) -> DataFrame:
    pattern = f"*-{escape_glob(table_fqn)}.json" if table_fqn else "*.json"
    return reader.text(folder, lineSep="\n", pathGlobFilter=pattern).selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_modification_time AS arrived_at",
        "value AS line",
    )


def _file_name() -> Column:
    """Build the file name, using microseconds to disambiguate writes in the same millisecond."""

    def format_timestamp(micros: Column) -> Column:
        return regexp_replace(
            iso_text(to_local_timestamp(timestamp_micros(micros))), r"\D", ""
        )

    table = regexp_replace("table_fqn", r"[/:\x00]", "_")
    collision_window = Window.partitionBy(
        table, "commit_micros", "written_millis"
    ).orderBy("draft")
    written_micros = (
        col("written_millis") * 1000 + row_number().over(collision_window) - 1
    )
    return format_string(
        "%s-%s-%s.json",
        format_timestamp(col("commit_micros")),
        format_timestamp(written_micros),
        table,
    )


def _write_staged_files(
    root: str, limits: FileLimits, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = task_file_system(root)
    fs.create_dir(f"{path}/_unpublished")
    for batch in batches:
        staged_files = []
        for lines in _split_into_files(batch, limits):
            staged_name = f"_unpublished/{uuid.uuid4().hex}"
            content = pc.binary_join(
                pa.ListArray.from_arrays([0, len(lines)], lines["line"]), ""
            )
            with fs.open_output_stream(
                f"{path}/{staged_name}", compression=None
            ) as out:
                out.write(content[0].as_buffer())
            staged_files.append(
                {
                    "draft": staged_name,
                    "table_fqn": lines["table_fqn"][0].as_py(),
                    "commit_micros": lines["committed"][0].as_py(),
                    "written_millis": time.time_ns() // 1_000_000,
                    "line_count": len(lines),
                }
            )
        if staged_files:
            yield pa.RecordBatch.from_pylist(staged_files)


def _split_into_files(
    batch: pa.RecordBatch, limits: FileLimits
) -> Iterator[pa.RecordBatch]:
    """Split a batch sorted by table and send time into one slice per output file."""
    sent_micros = batch["sent"].to_numpy()
    byte_offsets = np.concatenate(
        [[0], pc.binary_length(batch["line"]).to_numpy().cumsum()]
    )
    start = 0
    for table_end in pc.run_end_encode(batch["table_fqn"]).run_ends.to_pylist():
        while start < table_end:
            max_offset = byte_offsets[start] + limits.max_bytes
            count = byte_offsets[start:table_end].searchsorted(max_offset, "right")
            if limits.max_span:
                cutoff_micros = sent_micros[start] + limits.max_span // MICROSECOND
                count = sent_micros[start : start + count].searchsorted(
                    cutoff_micros, "right"
                )
            yield batch.slice(start, count)
            start += count
