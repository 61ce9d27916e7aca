"""Definitions shared by all jobs: the CDC envelope, log ordering, table names and exceptions.

A *change log* is a DataFrame with the nine envelope columns followed by the source table's columns,
the *payload*. Its ops are I (insert), B (update before-image), U (update after-image), D (delete)
and T (truncate). Rows with the same ``CHANGE_ID`` are redelivered *duplicates* of one change.
"""

from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructType, TimestampType

OP = "__m_op"
ORDINAL = "__m_ord"
MESSAGE_LSN = "__m_lsn"
SEND_TS = "__m_send_ts"
MESSAGE_SIZE = "__m_size"
WAL_END = "__m_wal_end"
TX_LSN = "__tx_lsn"
COMMIT_TS = "__tx_commit_ts"
TX_ID = "__tx_id"
COMMIT_DATE = "__tx_commit_date"

# Prefix for all internal columns that the library adds to a table.
INTERNAL_PREFIX = "__cf_"
# Optional columns of a landed log: the names of unchanged TOAST columns omitted from an update, and
# a map with the raw text of each value that does not round-trip through its typed column.
UNCHANGED = "__cf_unchanged"
RAW_VALUES = "__cf_as_written"
# Optional read timestamp for rows from a live source, taken from the source's clock.
READ_AT = "__cf_read_at"
# Index of each row's source table when tables with the same schema are processed together.
MEMBER = "__cf_member"

ENVELOPE_SCHEMA = (
    StructType()
    .add(OP, StringType())
    .add(ORDINAL, LongType())
    .add(MESSAGE_LSN, LongType())
    .add(SEND_TS, TimestampType())
    .add(MESSAGE_SIZE, LongType())
    .add(WAL_END, LongType())
    .add(TX_LSN, LongType())
    .add(COMMIT_TS, TimestampType())
    .add(TX_ID, LongType())
)

OPS = ("I", "B", "U", "D", "T")
CHANGE_ID = (TX_LSN, ORDINAL, OP)
MESSAGE_ORDER = (COMMIT_TS, TX_LSN, ORDINAL)
# "B" sorts before "U", so a before-image removes its key just before the update sets the new one.
POSITION = (COMMIT_TS, *CHANGE_ID)
LOG_ORDER = (*POSITION, SEND_TS)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
DAY = timedelta(days=1)


class TableName(NamedTuple):
    """Fully qualified name of a table in a source database."""

    database: str
    schema: str
    table: str

    @classmethod
    def parse(cls, fqn: str) -> "TableName":
        parts = fqn.split(".", 2)
        if len(parts) != 3 or not all(parts):
            raise ValueError(f"expected database.schema.table, got {fqn!r}")
        return cls(*parts)

    @property
    def fqn(self) -> str:
        return ".".join(self)


class DeliveryId(NamedTuple):
    """Idempotency key for a sender's batch. Each is applied once per table, so retries are safe."""

    sender: str
    number: int


class LoadRefused(ValueError):
    """Raised when the data or schema is incompatible with the target, which is left unchanged."""


class UnknownTable(LookupError):
    """Raised when the requested table does not exist."""


def is_payload(name: str) -> bool:
    """Return whether a change log column is a payload column, which may also start with ``__``."""
    return name not in (
        *ENVELOPE_SCHEMA.names,
        COMMIT_DATE,
        UNCHANGED,
        RAW_VALUES,
        MEMBER,
    )


def payload_columns(log: DataFrame) -> list[str]:
    return list(filter(is_payload, log.columns))
