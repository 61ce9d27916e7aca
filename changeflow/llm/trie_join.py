"""Hamming distance self-join of 64-bit fingerprints by traversing pairs of binary trie nodes.

A node is a bit prefix. The distance of a node pair is the Hamming distance between its prefixes,
and the pair is pruned along with its subtrees once that exceeds the maximum distance.

Fingerprints within distance ``k`` match on at least one of ``k + 1`` bit blocks. Each block has
its own trie, over fingerprints rotated to start with that block, in which only identical nodes are
paired until the block ends. Spark partitions the data by node pair. Pairs too large for one task
are first split into child pairs, and each task then traverses its pairs down to the leaves.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    shiftleft,
    shiftrightunsigned,
    when,
)

from changeflow.llm.batches import run_start_mask
from changeflow.runtime import materialize, union_all

_PAIR_COLUMNS = ["block", "depth", "low", "high"]
_BITS_PER_DESCENT = 4
_MAX_FRONTIER = 1 << 17


def find_hamming_links(
    fingerprints: DataFrame, max_distance: int, max_pair_rows: int
) -> DataFrame:
    """Return edges (``node``, ``root``) connecting each ``id`` to those within ``max_distance``.

    The ``fingerprint`` values must be distinct. Each task reduces its matches to a spanning forest,
    so the number of edges for a dense cluster is linear in its size rather than quadratic.
    """
    if not 0 <= max_distance < 64 or max_pair_rows < 2:
        raise ValueError("max_distance must be 0 to 63, and max_pair_rows at least 2")
    depth = 64 // (max_distance + 1)
    shift = f"block * {depth}"
    rotated = expr(
        f"shiftleft(fingerprint, {shift}) | shiftrightunsigned(fingerprint, -{shift})"
    )
    members = fingerprints.withColumn(
        "block", explode(lit(list(range(max_distance + 1))))
    )
    members = _assign_node_pair(
        members.withColumn("bits", rotated), depth, _prefix(depth)
    )

    ready_dfs = []
    while not (oversized := _find_oversized_pairs(members, max_pair_rows)).isEmpty():
        ready_dfs.append(members.join(oversized, _PAIR_COLUMNS, "left_anti"))
        next_depth = min(depth + _BITS_PER_DESCENT, 64)
        members = members.join(
            oversized.where("has_both_nodes"), _PAIR_COLUMNS, "left_semi"
        )
        members = materialize(
            _descend(members, depth, next_depth, max_distance), "trie"
        )
        depth = next_depth

    def find_partition_links(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_pair(batches):
            yield _build_spanning_links(batch, max_distance)

    partitioned = union_all([*ready_dfs, members]).repartition(*_PAIR_COLUMNS)
    partitioned = partitioned.sortWithinPartitions(*_PAIR_COLUMNS, "in_high", "bits")
    return partitioned.mapInArrow(find_partition_links, "node bigint, root bigint")


def walk_node_pairs(
    bits: np.ndarray, pairs: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row index pairs of fingerprints within ``max_distance`` under the given node pairs.

    A node is a range of rows sorted by ``bits``. Each column of ``pairs`` holds the start and stop
    of two nodes, which may be the same, and their accumulated distance. Large frontiers are split
    in half and traversed depth-first to bound memory use.
    """
    bit_prefix_sums = np.zeros((64, len(bits) + 1), np.int32)
    for bit in range(64):
        np.cumsum((bits >> bit & 1).astype(np.int32), out=bit_prefix_sums[bit, 1:])
    stack = [(63, pairs)]
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > _MAX_FRONTIER:
            stack += [(bit, half) for half in np.array_split(pairs, 2, axis=1)]
            continue
        # Nodes with one fingerprint each cannot branch, so compute their full distance directly.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a = pairs[0, is_leaf_pair]
        b = pairs[2, is_leaf_pair]
        is_match = (a != b) & (np.bitwise_count(bits[a] ^ bits[b]) <= max_distance)
        yield a[is_match], b[is_match]
        if is_leaf_pair.all():
            continue
        (a, a_stop, b, b_stop, distance), ones = (
            pairs[:, ~is_leaf_pair],
            bit_prefix_sums[bit],
        )
        a_split = a_stop - ones[a_stop] + ones[a]
        b_split = b_stop - ones[b_stop] + ones[b]
        children = np.hstack(
            [
                (a, a_split, b, b_split, distance),
                (a_split, a_stop, b_split, b_stop, distance),
                (a, a_split, b_split, b_stop, distance + 1),
                (a_split, a_stop, b, b_split, distance + 1),
            ]
        )
        a, a_stop, b, b_stop, distance = children
        is_candidate = (
            (a < a_stop) & (b < b_stop) & (a <= b) & (distance <= max_distance)
        )
        stack.append((bit - 1, children[:, is_candidate]))


def _prefix(depth: int) -> Column:
    return shiftrightunsigned("bits", 64 - depth)


def _assign_node_pair(rows: DataFrame, depth: int, other_prefix: Column) -> DataFrame:
    """Key each fingerprint by the node pair formed by its own prefix and ``other_prefix``."""
    prefix = _prefix(depth)
    return rows.select(
        "block",
        lit(depth).alias("depth"),
        least(prefix, other_prefix).alias("low"),
        greatest(prefix, other_prefix).alias("high"),
        (prefix > other_prefix).cast("int").alias("in_high"),
        "bits",
        "id",
    )


def _find_oversized_pairs(members: DataFrame, max_rows: int) -> DataFrame:
    sizes = members.groupBy(*_PAIR_COLUMNS).agg(
        count("*").alias("rows"), F.sum("in_high").alias("above")
    )
    has_both_nodes = expr("low = high OR above BETWEEN 1 AND rows - 1").alias(
        "has_both_nodes"
    )
    return materialize(
        sizes.where(sizes.rows > max_rows).select(*_PAIR_COLUMNS, has_both_nodes),
        "crowded",
    )


def _descend(
    members: DataFrame, depth: int, next_depth: int, max_distance: int
) -> DataFrame:
    """Pair each row's child node with the other node's children within ``max_distance``."""
    other_prefix = when(col("in_high") == 1, col("low")).otherwise(col("high"))
    other_child = shiftleft(other_prefix, next_depth - depth).bitwiseOR(col("branch"))
    exploded = members.withColumn(
        "branch", explode(lit(list(range(1 << next_depth - depth))))
    )
    within_distance = (
        bit_count(_prefix(next_depth).bitwiseXOR(other_child)) <= max_distance
    )
    return _assign_node_pair(exploded.where(within_distance), next_depth, other_child)


def _pair_starts(batch: pa.RecordBatch) -> np.ndarray:
    return np.flatnonzero(
        run_start_mask(*(batch[name].to_numpy() for name in _PAIR_COLUMNS))
    )


def _rebatch_by_pair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no node pair is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        if last_pair_start := _pair_starts(batch)[-1]:
            yield batch[:last_pair_start]
        pending = [batch[last_pair_start:]]
    yield from pending


def _build_spanning_links(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    starts = _pair_starts(batch)
    stops = np.append(starts[1:], len(batch))
    splits = stops - np.add.reduceat(batch["in_high"].to_numpy(), starts)
    is_self_pair = (batch["low"].to_numpy() == batch["high"].to_numpy())[starts]
    pairs = np.array(
        [starts, splits, np.where(is_self_pair, starts, splits), stops, 0 * starts]
    )
    pairs = pairs[:, (pairs[0] < pairs[1]) & (pairs[2] < pairs[3])].astype(np.int32)

    ids, row_to_node = np.unique(batch["id"].to_numpy(), return_inverse=True)
    roots = np.arange(len(ids))
    for a, b in walk_node_pairs(
        batch["bits"].to_numpy().view(np.uint64), pairs, max_distance
    ):
        _union_sets(roots, row_to_node[a], row_to_node[b])
    has_parent = ids[roots] != ids
    return pa.record_batch({"node": ids[has_parent], "root": ids[roots[has_parent]]})


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge each pair's union-find sets in place, pointing every node at its set's minimum."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
