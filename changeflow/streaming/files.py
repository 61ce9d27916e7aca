"""Streaming queries that read and write directories of change files."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from changeflow.model import DeliveryId
from changeflow.operators.lines import parse_valid_lines
from changeflow.plans.landing import land_staged, stage_lines
from changeflow.runtime import ensure_parallelism
from changeflow.sources.change_files import (
    FileLimits,
    move_files,
    publish_lines,
    stream_lines,
)
from changeflow.sources.warehouse import Warehouse
from changeflow.streaming.runner import start_batches

ROLLING_LIMITS = FileLimits(max_span=timedelta(seconds=600))


def start_ingest(
    input_dir: str,
    warehouse: Warehouse,
    checkpoint_dir: str,
    archive_dir: str | None = None,
    max_bytes: int | None = None,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that ingests new change files from ``input_dir`` into the warehouse.

    If ``archive_dir`` is set, each micro-batch finishes by moving its files to a per-batch
    subdirectory there. A retry after the move is safe: every table has already committed the batch,
    so the files are no longer needed.
    """

    def ingest_batch(batch_df: DataFrame, delivery: DeliveryId) -> None:
        staged = stage_lines(batch_df)
        land_staged(staged, warehouse, delivery)
        if archive_dir:
            files = staged.selectExpr(
                "file_name AS old_name", "file_name AS new_name"
            ).distinct()
            move_files(
                files,
                input_dir,
                f"{archive_dir}/{delivery.sender}-{delivery.number:010d}",
            )

    return start_batches(
        stream_lines(warehouse.spark, input_dir, max_bytes),
        checkpoint_dir,
        ingest_batch,
        interval,
    )


def start_rolling_sink(
    lines: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    limits: FileLimits = ROLLING_LIMITS,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Write a multi-table stream's valid lines, unchanged, to per-table files within ``limits``.

    Each micro-batch closes all its files, so no data stays buffered when the stream goes idle.
    """

    def write_batch(batch_df: DataFrame, delivery: DeliveryId) -> None:
        publish_lines(
            parse_valid_lines(ensure_parallelism(batch_df.select("line"))),
            output_dir,
            limits,
            delivery,
        )

    return start_batches(lines, checkpoint_dir, write_batch, interval)
