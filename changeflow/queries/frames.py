"""Queries over captured replication frames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from changeflow.model import COMMIT_TS, OP, ORDINAL, TX_ID, TX_LSN
from changeflow.operators.catalog import type_names
from changeflow.operators.wal import context, events
from changeflow.operators.wal.frames import (
    FRAME_KEY,
    begin_commit_ts,
    decode,
    materialize_headers,
)
from changeflow.operators.wal.unchanged import fill_unchanged
from changeflow.plans.replication import ALL_TABLES, replicate_frames
from changeflow.queries.tables import WIDENED_LOAN_DDL, create_scratch_warehouse, read
from changeflow.runtime import ensure_parallelism


def wal_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode binary frames into structured messages, flagging malformed ones."""
    return decode(ensure_parallelism(_read_frames(spark, data_dir)))


def pg_epoch_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commit timestamp of each well-formed Begin, converted from PostgreSQL's epoch."""
    commits = _read_frames(spark, data_dir).select(
        *FRAME_KEY, begin_commit_ts().alias("commit_ts")
    )
    return commits.where("commit_ts IS NOT NULL")


def tx_context_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change frame with its ordinal and its transaction's LSN, commit time and ID."""
    return context.transaction_context(_read_frames(spark, data_dir))


def tx_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change frame's ordinal within its transaction, skipping frames without one."""
    tx_changes = tx_context_fill(spark, data_dir).where(f"{ORDINAL} IS NOT NULL")
    return tx_changes.select(*FRAME_KEY, TX_LSN, ORDINAL)


def tx_framing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction framing violations: nested Begins and changes outside a transaction."""
    return context.framing_problems(_read_frames(spark, data_dir))


def rejected_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frames that a capture would reject, each with the reason."""
    frames = _read_frames(spark, data_dir)
    checked = context.check_frames(
        frames, context.locate_changes(materialize_headers(frames))
    )
    return context.rejected_frames(checked).drop("payload")


def relation_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row change with the table name, columns and types in effect when it was sent."""
    changes = events.relations_in_force(
        _read_frames(spark, data_dir), _read_type_names(spark, data_dir)
    )
    relation_columns = (
        "relation_seq",
        "table_fqn",
        "column_names",
        "key_columns",
        "type_names",
    )
    return changes.selectExpr(
        *FRAME_KEY, "oid AS relation_oid", *relation_columns, "width_ok"
    )


def change_row_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inserts, updates and deletes as before and after images with named columns."""
    images = events.row_images(_read_frames(spark, data_dir))
    image_columns = ("key_only", "column_names", "cell_values", "unchanged_columns")
    return images.select(*FRAME_KEY, OP, ORDINAL, "table_fqn", *image_columns)


def truncate_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each truncate into one change per truncated table."""
    truncates = events.truncates(_read_frames(spark, data_dir))
    return truncates.select(
        *FRAME_KEY, "table_fqn", OP, ORDINAL, TX_LSN, COMMIT_TS, TX_ID
    )


def change_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan changes from all databases as one typed log."""
    schema = StructType.fromDDL(WIDENED_LOAN_DDL)
    return events.typed_log(_read_frames(spark, data_dir), "public.loan", schema)


def pg_text_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each inserted or updated text value to its column's declared type."""
    return events.typed_cells(
        _read_frames(spark, data_dir), _read_type_names(spark, data_dir)
    )


def unchanged_value_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the unchanged TOAST values omitted from updates, using earlier changes."""
    return fill_unchanged(events.read_changes(_read_frames(spark, data_dir)))


def wal_to_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the current rows of every keyed table in every database from raw frames."""
    warehouse = create_scratch_warehouse(spark)
    replicate_frames(
        _read_frames(spark, data_dir),
        read(spark, data_dir, "catalog_columns"),
        warehouse,
    )
    return warehouse.main(ALL_TABLES).read()


def _read_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "wal_frames")


def _read_type_names(spark: SparkSession, data_dir: str) -> dict[int, str]:
    return type_names(read(spark, data_dir, "catalog_columns"))
