"""Merge and validation settings for each registered table."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changeflow.model import EPOCH, MICROSECOND, TableName
from changeflow.runtime import collect_metadata
from changeflow.sources.table import DAY_TYPES, Layout

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableSpec:
    """One registry entry. ``keys`` is empty for a table without a primary key.

    ``data_types`` maps each column to validate to its catalog type, if known.
    """

    name: TableName
    keys: Sequence[str]
    is_active: bool = True
    partition_column: str | None = None
    cluster_columns: Sequence[str] = ()
    validate_columns: Sequence[str] = ()
    last_cutoff: datetime = EPOCH
    data_types: Mapping[str, str] = field(default_factory=dict)

    def has_key_in(self, log: DataFrame | None) -> bool:
        """Return whether the table has a primary key and its log, if any, has every key column."""
        return bool(self.keys) and (log is None or set(self.keys) <= set(log.columns))

    def layout_for(self, schema: StructType) -> Layout:
        """Return the registered layout without columns that are missing or of unsupported type."""
        can_partition = self.partition_column in (
            f.name for f in schema if f.dataType in DAY_TYPES
        )
        layout = Layout(
            day_column=self.partition_column if can_partition else None,
            cluster_columns=[
                name for name in self.cluster_columns if name in schema.names
            ],
        )
        if layout != Layout(self.partition_column, self.cluster_columns):
            logger.warning(
                "%s lacks some of its registered layout columns", self.name.fqn
            )
        return layout


def _distinct_names(names: Sequence[str | None] | None) -> tuple[str, ...]:
    return tuple(dict.fromkeys(name for name in names or () if name is not None))
