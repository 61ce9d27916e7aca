"""Current-state tables that tolerate out-of-order changes."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeflow.functions.columns import quoted
from changeflow.model import LOG_ORDER, UNCHANGED, DeliveryId, payload_columns
from changeflow.operators.left_out import fill_unchanged_values
from changeflow.operators.merge import (
    replace_rows_by_key,
    get_widening_casts,
    widen_keys_to_string,
)
from changeflow.operators.replay import (
    TruncatePosition,
    filter_after_truncate,
    find_last_truncate,
    get_latest_changes,
    get_live_rows,
)
from changeflow.runtime import materialize, union_all
from changeflow.sources.files import escape_glob, file_stream_reader
from changeflow.sources.table import Layout, Table, Version
from changeflow.streaming.runner import start_batches

VERSIONS_PER_BATCH = 16


@dataclass(frozen=True)
class LiveTable:
    """Stores the latest change per key, including tombstones, and the latest truncate position.

    This prevents a late or duplicate change from overwriting a newer one or restoring a deleted or
    truncated row. ``read`` hides the tombstones and metadata.
    """

    table: Table
    keys: Sequence[str]
    layout: Layout = Layout()

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``keys_df``."""
        return get_live_rows(
            self.table.read() if keys_df is None else self.table.read_keys(keys_df)
        )

    def read_previous(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows for the given keys as they were before the last ``apply``."""
        return get_live_rows(
            self.table.read_keys(keys_df, self.table.previous(self.table.existing()))
        )

    def was_reset(self) -> bool:
        """Return whether the last ``apply`` created the table or applied a newer truncate."""
        current = self.table.existing()
        previous = self.table.previous(current)
        return previous.number == 0 or _get_last_truncate(
            current
        ) != _get_last_truncate(previous)

    def apply(self, changes: DataFrame, delivery: DeliveryId | None = None) -> Version:
        """Merge the changes into the table and commit a new version.

        Files without a changed key are rewritten only for a newer truncate or type widening.
        """
        current = self.table.current() or Version(
            layout=replace(self.layout, key_columns=self.keys)
        )
        if current.has(delivery):
            return current
        truncate = max(
            filter(None, [_get_last_truncate(current), find_last_truncate(changes)]),
            default=None,
        )
        changes = widen_keys_to_string(changes, self.keys, current.schema)
        required_columns = [
            *payload_columns(changes),
            *LOG_ORDER,
            *{UNCHANGED} & {*changes.columns},
        ]
        changes = filter_after_truncate(
            changes.selectExpr(*map(quoted, required_columns)), truncate
        )
        latest_changes = get_latest_changes(changes, self.keys)
        if current.number == 0:
            latest_changes = fill_unchanged_values(latest_changes, changes, self.keys)
            return self.table.replace(
                latest_changes, current.layout, delivery, truncate=truncate
            )

        latest_changes = materialize(latest_changes, "latest-changes")
        changed_keys = latest_changes.select(*map(quoted, self.keys))

        def merge_changes(rows: DataFrame) -> DataFrame:
            matched = rows.join(changed_keys, list(self.keys), "left_semi")
            merged = get_latest_changes(union_all([matched, latest_changes]), self.keys)
            filled = fill_unchanged_values(
                merged, union_all([matched, changes]), self.keys
            )
            return replace_rows_by_key(rows, changed_keys, filled)

        casts = get_widening_casts(current.schema, changes.schema)
        if truncate == _get_last_truncate(current) and not casts:
            return self.table.update(changed_keys, merge_changes, delivery)
        rows = merge_changes(
            filter_after_truncate(self.table.read(current).withColumns(casts), truncate)
        )
        return self.table.replace(rows, current.layout, delivery, truncate=truncate)


def start_merge(
    changes: DataFrame,
    target: LiveTable,
    checkpoint_dir: str,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that merges a stream of typed changes into a live table."""
    return start_batches(changes, checkpoint_dir, target.apply, interval)


def start_merge_from_log(
    log: Table,
    target: LiveTable,
    checkpoint_dir: str,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Incrementally merge a stored log into a live table by streaming the log's version files.

    Following version files means that only committed changes are read, each micro-batch uses the
    log's schema as of its version, and log rewrites are skipped. The last applied log version is
    recorded in the live table itself.
    """

    def merge_batch(batch_df: DataFrame, _: DeliveryId) -> None:
        last_applied = (target.table.current() or Version()).deliveries.get(log.path)
        latest_version = batch_df.agg(F.max("number")).first()[0] or 0
        if last_applied is None:
            version = log.existing()
            target.apply(log.read(version), DeliveryId(log.path, version.number))
        elif latest_version > last_applied:
            parts = log.version_files.appended(last_applied, latest_version)
            changes = log.read(log.version_files.load(latest_version), parts=parts)
            target.apply(changes, DeliveryId(log.path, latest_version))

    log.existing()
    files = file_stream_reader(log.spark, VERSIONS_PER_BATCH).text(
        escape_glob(log.version_files.path)
    )
    versions = files.selectExpr(
        "bigint(substring_index(_metadata.file_name, '.', 1)) AS number"
    )
    return start_batches(versions, checkpoint_dir, merge_batch, interval)


def _get_last_truncate(version: Version) -> TruncatePosition | None:
    position = version.properties.get("truncate")
    return TruncatePosition(*position) if position else None
