"""Exact substring deduplication using sharded suffix arrays.

Sharding by document would require merging every pair of shards. Text is partitioned by content
instead (see ``anchors``), so identical windows almost always end up in the same shard:

1. Split texts into passages. A passage with a unique anchor cannot contain duplicates.
2. Sort the remaining passages by anchor and split them into size-bounded shards, salting frequent
   anchors across as many shards as needed. Within each shard, a suffix array and its longest common
   prefixes identify every occurrence of a window after the first.
3. For anchors that span multiple shards, each shard emits its first occurrences as a sorted run.
   Merge the runs by binary search to find cross-shard duplicates.

Hashes are used only for partitioning. Window equality is always checked byte for byte.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_list, expr, struct

from changeflow.llm.anchors import MAX_WIDTH, MIN_WIDTH, PASSAGE_SCHEMA, split_passages
from changeflow.llm.batches import (
    BATCH_BYTES,
    Strings,
    find_marked_runs,
    lengths_to_offsets,
    run_start_mask,
    ranges,
    rebatch,
    slices,
    sum_segments,
    text_bytes,
)
from changeflow.llm.suffix_arrays import (
    MAX_SHARD_BYTES,
    SuffixArray,
    merge_windows,
    window_record_dtype,
)
from changeflow.runtime import materialize, ensure_parallelism

# Each row is either a duplicate span or a sorted run of windows for the cross-shard merge.
_SHARD_RESULT_SCHEMA = "doc_id bigint, start int, end int, run binary, run_bytes bigint"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SHARDS_PER_MERGE = 16

Batches = Iterable[pa.RecordBatch]


def remove_duplicate_substrings(
    docs: DataFrame, *, width: int = 100, shard_bytes: int = 1 << 19
) -> DataFrame:
    """Remove every byte covered by a ``width``-byte substring that has an earlier occurrence.

    Occurrences are ordered by ``doc_id``, then by offset within the document. Matches may overlap
    but never cross document boundaries. Returns one row per document with ``doc_id``, ``n_bytes``,
    the maximal ``removed`` spans (``start`` and ``end`` as UTF-8 byte offsets) and the ``kept``
    bytes. ``kept`` is binary because a span boundary may split a multi-byte character.

    Null text is treated as empty, and texts of any length are searched in full. Rows with the same
    id are deduplicated to the lexicographically greatest text. Rows with a null id are left intact.
    """
    if not MIN_WIDTH <= width <= MAX_WIDTH or shard_bytes > MAX_SHARD_BYTES:
        raise ValueError(
            f"width must be {MIN_WIDTH} to {MAX_WIDTH}, and shard_bytes at most {MAX_SHARD_BYTES}"
        )
    texts = _deduplicate_by_doc_id(docs)
    passages = _find_candidate_passages(
        texts.where("doc_id IS NOT NULL"), width, shard_bytes
    )

    def search_shards(batches: Batches) -> Iterator[pa.RecordBatch]:
        for shard in rebatch(batches, "passage", shard_bytes):
            yield _find_shard_duplicates(shard, width)

    partitioned = passages.repartition("anchor", "salt").sortWithinPartitions("anchor")
    results = _materialize_with_shuffle_cleanup(
        partitioned.mapInArrow(search_shards, _SHARD_RESULT_SCHEMA), "findings"
    )
    spans = results.select("doc_id", "start", "end").dropna()
    spans = spans.union(
        _find_cross_shard_duplicates(results, width, _SHARDS_PER_MERGE * shard_bytes)
    )
    doc_spans = spans.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("cuts")
    )
    return texts.join(doc_spans, "doc_id", "left").mapInArrow(
        lambda batches: map(_remove_spans, rebatch(batches, "text")),
        "doc_id bigint, n_bytes bigint, removed array<struct<start bigint, end bigint>>, "
        "kept binary",
    )


def _deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep the greatest text per non-null id, skipping the text shuffle if all ids are unique."""
    texts = docs.select(col("doc_id").cast("bigint"), text_bytes().alias("text"))
    texts_with_id = texts.where("doc_id IS NOT NULL")
    if texts_with_id.groupBy("doc_id").count().where("count > 1").count() == 0:
        return texts
    deduped = texts_with_id.groupBy("doc_id").agg(F.max("text").alias("text"))
    return _materialize_with_shuffle_cleanup(
        deduped.union(texts.where("doc_id IS NULL")), "texts"
    )


def _materialize_with_shuffle_cleanup(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` and have Spark delete its upstream shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _find_candidate_passages(
    texts: DataFrame, width: int, shard_bytes: int
) -> DataFrame:
    """Return the passages whose anchor occurs more than once, along with their bytes.

    ``salt`` is 0 unless the anchor's passages need more than one shard.
    """

    def split_texts(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, "text"):
            yield from split_passages(
                batch["doc_id"].to_numpy(), Strings.of(batch["text"]), width
            )

    # Computing passages twice is cheaper than materializing them all, since most are unique.
    passages = ensure_parallelism(texts).mapInArrow(split_texts, PASSAGE_SCHEMA)
    shared_anchors = (
        passages.groupBy("anchor")
        .agg(expr("sum(1 + int(recurs)) AS places"), F.sum("length").alias("bytes"))
        .where("places > 1")
        .select("anchor", ceil(col("bytes") / shard_bytes).alias("shards"))
    )
    salt = expr("if(shards > 1, 1 + pmod(xxhash64(doc_id, start), shards), 0)").alias(
        "salt"
    )
    # Materialize first: Spark can only split a skewed join if the other side is not an aggregate.
    candidates = passages.join(
        _materialize_with_shuffle_cleanup(shared_anchors, "anchors"), "anchor"
    ).groupBy("doc_id")
    candidates = candidates.agg(
        collect_list(struct("anchor", salt, "start", "length")).alias("wanted")
    )
    return texts.join(
        _materialize_with_shuffle_cleanup(candidates, "passages"), "doc_id"
    ).mapInArrow(
        _extract_passages,
        "anchor bigint, salt bigint, doc_id bigint, start int, passage binary",
    )


def _extract_passages(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, "text"):
        texts = Strings.of(batch["text"])
        row_idx, (anchors, salts, starts, lengths) = _unnest(batch["wanted"])
        for chunk in slices(lengths, BATCH_BYTES // 8):
            data = texts.data[
                ranges(texts.offsets[row_idx[chunk]] + starts[chunk], lengths[chunk])
            ]
            yield pa.record_batch(
                {
                    "anchor": anchors[chunk],
                    "salt": salts[chunk],
                    "doc_id": batch["doc_id"].take(row_idx[chunk]),
                    "start": starts[chunk],
                    "passage": Strings(data, lengths_to_offsets(lengths[chunk]))
                    .to_arrow()
                    .cast("binary"),
                }
            )


def _find_shard_duplicates(shard: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return the shard's duplicate spans, then a sorted run of windows other shards may contain."""
    edge_anchors = shard["anchor"].to_numpy()[[0, -1]]
    shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    anchors, salts, doc_ids, starts = (
        column.to_numpy() for column in shard.columns[:4]
    )
    suffix_array = SuffixArray.of(Strings.of(shard["passage"]))
    text = suffix_array.text
    first_positions = suffix_array.first_occurrences(width)
    doc_shifts = starts - text.offsets[:-1]

    may_span_shards = np.repeat(
        (salts > 0) | np.isin(anchors, edge_anchors), text.lengths
    )
    candidates = first_positions[may_span_shards[first_positions]]
    row_idx = text.owners(candidates)
    run = np.empty(len(candidates), window_record_dtype(width))
    run["window"] = (
        sliding_window_view(text.data, width)[candidates].view(f"S{width}").ravel()
    )
    run["doc_id"], run["start"] = doc_ids[row_idx], candidates + doc_shifts[row_idx]

    is_duplicate = suffix_array.room >= width
    is_duplicate[first_positions] = False
    dup_starts, dup_ends = find_marked_runs(is_duplicate, text.offsets)
    row_idx = text.owners(dup_starts)
    shift = doc_shifts[row_idx]
    spans = pa.table(
        _build_span_batch(
            doc_ids[row_idx], dup_starts + shift, dup_ends - 1 + width + shift
        )
    )
    runs = pa.table({"run": [run.tobytes()], "run_bytes": [run.nbytes]})
    results = pa.concat_tables([spans, runs], promote_options="default")
    return pa.concat_batches(results.to_batches())


def _find_cross_shard_duplicates(
    shard_results: DataFrame, width: int, merge_bytes: int
) -> DataFrame:
    """Find duplicate spans across shards by merging their sorted runs.

    Windows are hash-partitioned into size-bounded merge groups, preserving each run's sort order.
    """
    dtype = window_record_dtype(width)
    n_groups = (
        shard_results.agg(F.sum("run_bytes")).first()[0] or 0
    ) // merge_bytes + 1
    multipliers = np.random.default_rng(0).integers(
        1 << 32, size=width, dtype=np.uint32
    )

    def partition_runs(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, "run"):
            runs = Strings.of(batch["run"])
            rows = runs.data.reshape(-1, dtype.itemsize)
            group_ids = (rows[:, :width] @ multipliers).astype(
                np.int64
            ) * n_groups >> 32
            order = np.argsort(group_ids, kind="stable")
            starts = np.flatnonzero(
                run_start_mask(group_ids[order], runs.owners(order * dtype.itemsize))
            )
            parts = Strings(
                rows[order].ravel(), np.append(starts, len(rows)) * dtype.itemsize
            )
            yield pa.record_batch(
                {
                    "merge": group_ids[order[starts]],
                    "run": parts.to_arrow().cast("binary"),
                }
            )

    def merge_runs(batches: Batches) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in rebatch(batches, "run") for row in batch.to_pylist())
        for _, group in groupby(rows, itemgetter("merge")):
            for dups in _iter_duplicate_positions(
                np.frombuffer(row["run"], dtype) for row in group
            ):
                if len(dups):
                    yield _build_span_batch(
                        dups["doc_id"].copy(), dups["start"], dups["start"] + width
                    )

    runs = shard_results.where("run_bytes > 0").select("run")
    partitioned = runs.mapInArrow(partition_runs, "merge bigint, run binary")
    partitioned = partitioned.repartition("merge").sortWithinPartitions("merge")
    return partitioned.mapInArrow(merge_runs, "doc_id bigint, start int, end int")


def _iter_duplicate_positions(runs: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Incrementally merge pairs of similar-length runs, yielding the positions of duplicates."""
    stack: list[np.ndarray] = []

    def merge_top_runs() -> np.ndarray:
        merged, dups = merge_windows(stack.pop(), stack.pop())
        stack.append(merged)
        return dups

    for run in runs:
        stack.append(run)
        while len(stack) > 1 and len(stack[-2]) <= 2 * len(stack[-1]):
            yield merge_top_runs()
    while len(stack) > 1:
        yield merge_top_runs()


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = Strings.of(batch["text"])
    row_idx, (starts, ends) = _unnest(batch["cuts"])
    coverage_deltas = np.zeros(len(texts.data) + 1, np.int32)
    np.add.at(coverage_deltas, texts.offsets[row_idx] + starts, np.int32(1))
    np.add.at(coverage_deltas, texts.offsets[row_idx] + ends, np.int32(-1))
    is_removed = coverage_deltas[:-1].cumsum(dtype=np.int32) > 0

    starts, ends = find_marked_runs(is_removed, texts.offsets)
    bounds = np.searchsorted(starts, texts.offsets)
    offsets = texts.offsets[texts.owners(starts)]
    removed = pa.StructArray.from_arrays(
        [starts - offsets, ends - offsets], ["start", "end"]
    )
    kept_offsets = lengths_to_offsets(
        texts.lengths - sum_segments(ends - starts, bounds)
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": texts.lengths,
            "removed": pa.ListArray.from_arrays(bounds, removed),
            "kept": Strings(texts.data[~is_removed], kept_offsets)
            .to_arrow()
            .cast("binary"),
        }
    )


def _build_span_batch(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "start": starts.astype(np.int32),
            "end": ends.astype(np.int32),
        }
    )


def _unnest(list_array: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Flatten lists of structs into parent row indices and one array per struct field."""
    row_idx = np.repeat(
        np.arange(len(list_array)), list_array.value_lengths().fill_null(0)
    )
    return row_idx, [field.to_numpy() for field in list_array.flatten().flatten()]
