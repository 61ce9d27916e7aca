"""Exact deduplication using a butterfly merge of sorted runs of digests.

Each digest is assigned to one of ``2 ** bits`` target nodes. In every exchange, a node partitions
its run by the next few bits of the target and swaps partitions with the peers whose ids differ only
in those bits. Each target is thus the root of a binomial tree, all trees are merged in parallel,
and load stays balanced across nodes. Duplicates are combined at every merge, so even a text that
makes up most of the corpus is a single record in any run.
"""

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lower,
    lpad,
    sha2,
    substring,
    unhex,
    when,
    xxhash64,
)

from changeflow.llm.batches import Strings, run_start_mask, text_bytes
from changeflow.operators.skew import salted_join
from changeflow.runtime import materialize

# A key is a text's SHA-256 followed by two 8-byte collision checks: its length and its XXH64.
_KEY_BYTES = 48
_RECORD_DTYPE = np.dtype(
    [("key", f"S{_KEY_BYTES}"), ("rank", "<i8"), ("copies", "<i8")]
)
_RUN_SCHEMA = "node bigint, run binary"
_GROUP_SCHEMA = "key binary, rank bigint, group_size bigint"


def find_exact_duplicates(
    docs: DataFrame,
    *,
    keep_largest: bool = False,
    compare_texts: bool = True,
    max_levels: int = 3,
    run_rows: int = 250_000,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Among identical texts, the smallest id is kept, or the largest with ``keep_largest``. Each merge
    holds about ``run_rows`` records. The fan-in is four, or more if needed to keep the tree depth
    within ``max_levels``. At every level, records are combined only if their length and XXH64 match
    as well as their digest. ``compare_texts`` then verifies the groups byte for byte and raises on
    a collision; without it, texts are read once and never shuffled.

    Null texts are treated as empty. Duplicate rows each count towards ``group_size`` and get the
    same result. A row with a null id is kept as its own group.
    """
    texts = docs.select(col("doc_id").cast("bigint"), text_bytes().alias("text"))
    keyed = materialize(texts.select("doc_id", _key().alias("key")), "digests")

    # Flipping all bits reverses the order of ids, and flipping them again restores the id.
    xor_mask = -1 if keep_largest else 0
    ranked = keyed.dropna().select(
        "key", col("doc_id").bitwiseXOR(xor_mask).alias("rank")
    )
    min_nodes = max(
        -(-keyed.count() // run_rows),
        docs.sparkSession.sparkContext.defaultParallelism,
        2,
    )
    bits = (min_nodes - 1).bit_length()
    groups = _butterfly_merge(ranked, bits, fan_in_bits=max(2, -(-bits // max_levels)))

    has_duplicates = col("doc_id").isNotNull() & col("rank").isNotNull()
    keep_id = when(has_duplicates, col("rank").bitwiseXOR(xor_mask)).otherwise(
        col("doc_id")
    )
    results = salted_join(keyed, groups, ["key"], "left", spread_by=["doc_id"]).select(
        "doc_id",
        keep_id.alias("keep_id"),
        when(has_duplicates, col("group_size")).otherwise(1).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        lower(F.hex(substring("key", 1, 32))).alias("text_sha256"),
    )
    if compare_texts:
        results = materialize(results, "verdicts")
        duplicate_ids = materialize(
            results.where("group_size > 1").select("doc_id"), "copies"
        )
        distinct_texts = (
            texts.join(duplicate_ids, "doc_id", "left_semi").select("text").distinct()
        )
        if (
            collisions := distinct_texts.groupBy(_key())
            .count()
            .where("count > 1")
            .count()
        ):
            raise ValueError(f"{collisions} digest(s) stand for more than one text")
    return results


def merge_runs(records: np.ndarray) -> np.ndarray:
    """Merge concatenated sorted runs into one, with each key's minimum rank and total count.

    The stable sort detects the existing runs and merges them without re-sorting.
    """
    records = records[np.argsort(records["key"], kind="stable")]
    group_starts = np.flatnonzero(run_start_mask(records["key"]))
    merged = records[group_starts]
    merged["rank"] = np.minimum.reduceat(records["rank"], group_starts)
    merged["copies"] = np.add.reduceat(records["copies"], group_starts)
    return merged


def _key() -> Column:
    checks = (
        lpad(F.hex(value), 16, "0") for value in (length("text"), xxhash64("text"))
    )
    return unhex(concat(sha2("text", 256), *checks))


def _butterfly_merge(ranked: DataFrame, bits: int, fan_in_bits: int) -> DataFrame:
    """Return the duplicate keys. Each exchange routes on ``fan_in_bits`` bits of the node id."""
    first_mask, *remaining_masks = (
        ((1 << fan_in_bits) - 1 << shift) % (1 << bits)
        for shift in range(0, bits, fan_in_bits)
    )

    def build_initial_runs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = np.ones(len(batch), _RECORD_DTYPE)
            records["key"] = Strings.of(batch["key"]).data.view(_RECORD_DTYPE["key"])
            records["rank"] = batch["rank"]
            yield _partition_run(
                merge_runs(records), zlib.crc32(records) % (1 << bits), first_mask
            )

    def exchange(runs: DataFrame, mask: int) -> DataFrame:
        def merge_and_partition(received: pa.Table) -> pa.Table:
            return pa.table(
                _partition_run(
                    _merge_received_runs(received), received["node"][0].as_py(), mask
                )
            )

        return runs.groupBy("node").applyInArrow(merge_and_partition, _RUN_SCHEMA)

    runs = ranked.mapInArrow(build_initial_runs, _RUN_SCHEMA)
    for mask in remaining_masks:
        runs = exchange(runs, mask)
    return runs.groupBy("node").applyInArrow(_find_duplicate_keys, _GROUP_SCHEMA)


def _partition_run(run: np.ndarray, node: int, mask: int) -> pa.RecordBatch:
    """Partition a run by peer: ``node`` with its masked bits taken from each key's target node."""
    targets = run["key"].astype("S8").view("<i8")
    peers = node & ~mask | targets & mask
    nodes = np.unique(peers)
    partitions = pa.array([run[peers == peer].tobytes() for peer in nodes], pa.binary())
    return pa.record_batch({"node": nodes, "run": partitions})


def _merge_received_runs(received: pa.Table) -> np.ndarray:
    return merge_runs(
        np.frombuffer(b"".join(received["run"].to_pylist()), _RECORD_DTYPE)
    )


def _find_duplicate_keys(received: pa.Table) -> pa.Table:
    run = _merge_received_runs(received)
    run = run[run["copies"] > 1]
    keys = Strings(
        run["key"].copy().view(np.uint8), np.arange(len(run) + 1) * _KEY_BYTES
    )
    return pa.table(
        {
            "key": keys.to_arrow().cast(pa.binary()),
            "rank": run["rank"],
            "group_size": run["copies"],
        }
    )
