"""Mix sources to target weights on a low-discrepancy schedule, using only DataFrame operations.

Each source's documents are shuffled, concatenated once per epoch, and split into blocks with a
fixed word count. The schedule is a sequence of slots. Slot ``i`` samples the golden-ratio point
``i / phi mod 1``, the cumulative weights map that point to a source, and the source's ``k``-th slot
gets its ``k``-th block. Any contiguous range of slots therefore approximates the target shares.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, cycle

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    from_json,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from changeflow.llm.prefix_sums import with_prefix_sum
from changeflow.operators.skew import SortedValues
from changeflow.runtime import collect_metadata, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_STRIDE_CANDIDATES = 200
_PLAN_SCHEMA = (
    "array<struct<source string, source_no int, source_size bigint, target double, quota bigint, "
    "epochs int, buckets bigint>>"
)


@dataclass(frozen=True)
class DataMixture:
    """The sampling schedule and per-document usage of a data mixture.

    ``schedule`` fills each ``slot`` with ``n_words`` of a document, starting at ``first_word``.
    ``usage`` has one row per input row, with its ``doc_id``, ``source``, ``size``, ``source_size``,
    the source's ``target``, and the number of words sampled (``taken``), including repeats.
    """

    schedule: DataFrame
    usage: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    *,
    volume: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 2048,
    seed: int = 0,
) -> DataMixture:
    """Allocate ``volume`` times the corpus word count across ``source`` values by weight.

    ``weights`` is either a mapping by source (unlisted sources get weight 0) or a sequence cycled
    over the sources in code-point order, nulls last. Each source is read at most ``max_epochs``
    times, and any shortfall is redistributed to the others by weight. Each source's last block is
    truncated to meet its target to the nearest word. The result is deterministic for the same rows
    and seed, regardless of partitioning.

    Null is treated as a regular source. Null and blank texts have size 0 and are never sampled.
    Duplicate rows and rows with a null id count as separate documents. One row per source is
    collected and broadcast, subject to the ``collect_metadata`` limit.
    """
    spark = docs.sparkSession
    text = col("text").cast("string")
    sizes = docs.select(
        col("doc_id").cast("bigint"),
        col("source").cast("string"),
        zeroifnull(regexp_count(text, lit(WORD_PATTERN))).cast("bigint").alias("size"),
        monotonically_increasing_id().alias("row"),
    )
    sizes = materialize(sizes, "sizes")
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("size"), count("*").alias("rows")
    )
    plan = _plan_source_quotas(
        collect_metadata(totals, "sources"), weights, volume, max_epochs
    )
    sources = spark.range(1).select(
        inline(from_json(lit(json.dumps(plan)), _PLAN_SCHEMA))
    )
    sources = broadcast(sources.withColumnRenamed("source", "name"))
    docs_with_plan = sizes.join(sources, col("source").eqNullSafe(col("name")))

    slots = _assign_slots(
        spark, [-(-source["quota"] // block_words) for source in plan]
    )
    schedule = _build_blocks(docs_with_plan, block_words, seed).join(
        slots, ["source_no", "block"]
    )
    sampled = schedule.groupBy("row").agg(F.sum("n_words").alias("taken"))
    usage = docs_with_plan.join(sampled, "row", "left").withColumn(
        "taken", zeroifnull("taken")
    )
    return DataMixture(
        schedule.select(
            "slot", "place", "source", "doc_id", "epoch", "first_word", "n_words"
        ),
        usage.select("doc_id", "size", "source_size", "target", "taken", "source"),
    )


def resample_documents(docs: DataFrame, mix: DataMixture) -> DataFrame:
    """Repeat each row of ``docs`` as many times as the mixture samples it.

    Texts are never truncated: the document that straddles a source's target counts if at least half
    of it is sampled. Rows with the same id and source split their repeats evenly.
    """
    n_copies = F.round(try_divide(F.sum("taken"), F.sum("size"))).cast("int")
    repeats = (
        mix.usage.groupBy("doc_id", "source")
        .agg(n_copies.alias("times"))
        .where("times > 0")
    )
    join_cond = expr(
        "docs.doc_id <=> repeats.doc_id AND string(docs.source) <=> repeats.source"
    )
    joined = docs.alias("docs").join(repeats.alias("repeats"), join_cond)
    return joined.selectExpr("inline(array_repeat(struct(docs.*), repeats.times))")


def allocate_capped_shares(
    total: Fraction, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a cap to the other entries."""
    shares = [Fraction(0)] * len(caps)
    active_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight > 0
    }
    remaining_weight = sum(active_weights.values())
    for i in sorted(active_weights, key=lambda i: caps[i] / active_weights[i]):
        shares[i] = min(Fraction(caps[i]), total * active_weights[i] / remaining_weight)
        total = total - shares[i]
        remaining_weight = remaining_weight - active_weights[i]
    return shares


def find_golden_ratio_stride(n_slots: int) -> int:
    """Find a stride near ``n_slots / phi`` whose multiples visit every grid point exactly once.

    The sequence's discrepancy is bounded by the sum of the terms in the continued fraction of
    ``stride / n_slots``, so the candidate with the smallest sum is chosen.
    """

    def sum_partial_quotients(stride: int) -> int:
        total, dividend = 0, n_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal = (math.isqrt(5 * n_slots * n_slots) - n_slots) // 2
    candidates = range(max(1, ideal - _STRIDE_CANDIDATES), ideal + _STRIDE_CANDIDATES)
    strides = (stride for stride in candidates if math.gcd(stride, n_slots) == 1)
    return min(
        strides, key=lambda stride: (sum_partial_quotients(stride), abs(stride - ideal))
    )


def _plan_source_quotas(
    totals: Sequence[Row],
    weights: Mapping | Sequence[float],
    volume: float,
    max_epochs: int,
) -> list[dict]:
    totals = sorted(totals, key=lambda total: (total.source is None, total.source))
    if not isinstance(weights, Mapping):
        weights = dict(zip((total.source for total in totals), cycle(weights)))
    if min(volume, max_epochs, *weights.values()) < 0:
        raise ValueError("weights, volume and epochs must not be negative")
    targets = allocate_capped_shares(
        Fraction(volume) * sum(total.size for total in totals),
        [weights.get(total.source, 0) for total in totals],
        [max_epochs * total.size for total in totals],
    )
    return [
        {
            "source": total.source,
            "source_no": source_no,
            "source_size": total.size,
            "target": float(target),
            "quota": round(target),
            "epochs": -(-round(target) // max(total.size, 1)),
            "buckets": math.isqrt(total.rows),
        }
        for source_no, (total, target) in enumerate(zip(totals, targets))
    ]


def _assign_slots(spark: SparkSession, blocks_per_source: Sequence[int]) -> DataFrame:
    """Assign each ``slot`` a ``source_no`` and a ``block``, its rank among that source's slots.

    The sampling grid has one point per slot, so each source gets exactly one slot per block.
    """
    n_slots = sum(blocks_per_source)
    ends = [Row(end=end) for end in accumulate(blocks_per_source)]
    source_bounds = SortedValues(ends, StructType.fromDDL("end bigint"))
    offset = col("id").cast("decimal(19,0)") * find_golden_ratio_stride(n_slots)
    point = (offset % max(n_slots, 1)).cast("bigint")
    slots = spark.range(n_slots).select(
        col("id").alias("slot"),
        source_bounds.rank(struct(point.alias("end"))).alias("source_no"),
        expr(f"id div {math.isqrt(n_slots) + 1}").alias("bucket"),
    )
    return with_prefix_sum(
        slots, "block", lit(1), keys=["source_no"], bucket="bucket", order=["slot"]
    ).drop("bucket")


def _build_blocks(docs_with_plan: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return the document spans that make up each ``block`` of a source, up to its quota."""
    shuffled = (
        docs_with_plan.where("size > 0 AND quota > 0")
        .withColumn("epoch", explode(sequence(lit(0), col("epochs") - 1)))
        .withColumn("draw", xxhash64(lit(seed), "epoch", "doc_id", "size"))
        .withColumn("bucket", pmod("draw", "buckets"))
    )
    with_offsets = with_prefix_sum(
        shuffled,
        "start",
        col("size"),
        keys=["source_no", "epoch"],
        bucket="bucket",
        order=["draw", "doc_id", "size"],
    )
    block_start = col("block") * block_words
    start = greatest("start", block_start)
    stop = least("stop", block_start + block_words)
    blocks = expr(f"sequence(start div {block_words}, (stop - 1) div {block_words})")
    return (
        with_offsets.withColumn("start", expr("start + epoch * source_size"))
        .where("start < quota")
        .withColumn("stop", expr("least(start + size, quota)"))
        .withColumn("block", explode(blocks))
        .withColumns(
            {
                "place": start - block_start,
                "first_word": start - col("start"),
                "n_words": stop - start,
            }
        )
    )
