"""Helpers for building small test inputs and comparing results."""

import math
import os
import random
from collections import Counter
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from itertools import batched
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from changeflow.model import ENVELOPE_SCHEMA, LOG_ORDER
from changeflow.queries.tables import SCHEMAS
from changeflow.runtime import create_report_df

START_TIME = datetime(2024, 1, 1, tzinfo=UTC)


def timestamp_at_hour(hours: float) -> datetime:
    return START_TIME + timedelta(hours=hours)


def collect_rows(source) -> list[dict]:
    table = source.toArrow() if isinstance(source, DataFrame) else source
    return table.to_pylist() if isinstance(table, pa.Table) else list(table)


def run_queries(request, spark, data_dir: str) -> dict[Callable, Future]:
    """Run the ``query`` parameter of every selected test that uses the calling fixture.

    Return a future holding each query's Arrow table. Queries run concurrently because a single
    query leaves most cores idle on inputs this small.
    """
    queries = {
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    }
    with ThreadPoolExecutor(6) as pool:
        return {
            q: pool.submit(lambda query: query(spark, data_dir).toArrow(), q)
            for q in queries
        }


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    tuples = [
        tuple(row[name] for name in columns or df.columns) for row in collect_rows(df)
    ]
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def load(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def _normalize_value(value):
    match value:
        case dict():
            return tuple(
                (name, _normalize_value(item)) for name, item in sorted(value.items())
            )
        case list() | tuple():
            return tuple(map(_normalize_value, value))
        case float():
            return "NaN" if math.isnan(value) else float(f"{value:.13g}")
        case Decimal():
            return value + 0 if abs(value.adjusted()) < 15 else value
    return value


def assert_same_rows(actual, expected) -> None:
    """Assert equal rows and duplicate counts, ignoring order. Compare floats to 13 significant digits."""
    actual_counts, expected_counts = (
        Counter(map(_normalize_value, collect_rows(rows)))
        for rows in (actual, expected)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    message = (
        f"{len(extra)} unexpected: {extra[:2]}\n{len(missing)} missing: {missing[:2]}"
    )
    if extra or missing:
        raise AssertionError(message[:4000])


def assert_matches_sql(actual: DataFrame | pa.Table, duckdb_conn, sql: str) -> None:
    expected = pa.table(duckdb_conn.sql(sql))
    assert actual.schema.names == expected.column_names
    assert_same_rows(actual, expected)


def make_change(
    op: str, tx: int, ordinal: int = 1, *, at=None, sent=None, xid=None, **payload
) -> dict:
    """Build a change log row committed at hour ``at``, which defaults to ``tx``."""
    commit_ts = timestamp_at_hour(tx if at is None else at)
    return {
        "__m_op": op,
        "__m_ord": ordinal,
        "__m_lsn": tx * 1000 + ordinal,
        "__m_send_ts": commit_ts if sent is None else timestamp_at_hour(sent),
        "__m_size": 10,
        "__m_wal_end": tx * 1000,
        "__tx_lsn": tx,
        "__tx_commit_ts": commit_ts,
        "__tx_id": tx if xid is None else xid,
        **payload,
    }


def generate_edge_case_changes(seed: int) -> list[dict]:
    """Generate changes to ``id``, ``value`` and ``created_at``, with 0 as a hot key.

    Covers key changes, null keys, mid-transaction truncates, tied commit timestamps, missing
    changes and late-arriving duplicates.
    """
    rng, changes = random.Random(seed), []

    def generate_row() -> dict:
        key = rng.choice([0, 0, 0, 0, None, *rng.sample(range(40), 7)])
        return {
            "id": key,
            "value": rng.choice("abc"),
            "created_at": timestamp_at_hour(rng.randrange(72)),
        }

    for tx in range(200):
        for ordinal in (1, 2, 3):
            ops = (
                "T"
                if (tx, ordinal) in ((40, 2), (90, 2))
                else rng.choice(["I", "BU", "U", "D"])
            )
            for op in ops:
                payload = dict.fromkeys(generate_row()) if op == "T" else generate_row()
                for sent in rng.choice(
                    [[None], [None], [None], [None, None], [None, 300]]
                ):
                    changes.append(
                        make_change(op, tx, ordinal, at=tx // 2, sent=sent, **payload)
                    )
    return rng.sample(changes, len(changes))


def fail_on_read(df: DataFrame) -> DataFrame:
    """Add a filter that fails any job that reads a row of ``df``."""
    return df.where(
        "assert_true(spark_partition_id() < 0, 'stopped on purpose') IS NULL"
    )


def create_df(spark, rows, ddl: str) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing dict keys with null."""
    columns = StructType.fromDDL(ddl).names
    records = [
        tuple(map(row.get, columns)) if isinstance(row, dict) else row for row in rows
    ]
    return create_report_df(spark, records, ddl)


def create_change_log_df(
    spark, changes, payload: str = "id bigint, value string"
) -> DataFrame:
    return create_df(spark, changes, f"{ENVELOPE_SCHEMA.toDDL()}, {payload}")


def sort_by_log_order(changes) -> list[dict]:
    return sorted(changes, key=lambda row: [row[name] for name in LOG_ORDER])


def replay_changes_reference(changes, keys=("id",)) -> dict[tuple, dict]:
    """Replay changes in log order and return the latest upsert for each key that still exists."""
    state = {}
    for row in sort_by_log_order(changes):
        key = tuple(row.get(name) for name in keys)
        if row["__m_op"] == "T":
            state.clear()
        elif row["__m_op"] in "BD":
            state.pop(key, None)
        elif None not in key:
            state[key] = row
    return state


def append_stream_file(directory: Path, rows: list[dict], ddl: str) -> None:
    """Write a Parquet file that a file stream will process after the directory's existing files."""
    directory.mkdir(parents=True, exist_ok=True)
    file_index = len(list(directory.iterdir()))
    path = directory / f"{file_index:04d}.parquet"
    _write_parquet(path, rows, ddl)
    os.utime(path, (1_700_000_000 + file_index, 1_700_000_000 + file_index))


def split(rows: list, num_batches: int) -> list[list]:
    return [list(batch) for batch in batched(rows, math.ceil(len(rows) / num_batches))]


def write_site_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write the given site tables as Parquet input for the built-in queries."""
    for name, rows in tables.items():
        _write_parquet(data_dir / f"{name}.parquet", rows, SCHEMAS[name])
    return str(data_dir)


def _write_parquet(path: Path, rows: list[dict], ddl: str) -> None:
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(ddl))), path
    )
