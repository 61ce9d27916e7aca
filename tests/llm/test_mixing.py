"""Tests for source mixing: target allocation, schedule balance and per-document usage."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from changeflow.llm import queries
from changeflow.llm.mixing import (
    allocate_capped_shares,
    find_golden_ratio_stride,
    mix_sources,
    resample_documents,
)
from tests.llm.samples import create_documents_df, get_physical_plan
from tests.support import load, collect_rows, to_sorted_tuples

BLOCK_SIZE = 16


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["Z", "é", None]
    rows = [
        (doc_id, "w " * rng.randrange(60), None, rng.choice(sources))
        for doc_id in range(300)
    ]
    rows += [
        (300, "long\n" * 3000, None, "hot"),
        (301, None, None, "silent"),
        (302, " \t"),
    ]
    return create_documents_df(
        spark, [*rows, *[(303, "listed\x0btwice", None, "Z")] * 2, (None, "no id")]
    )


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(
        docs, (3, 1, 2), volume=1.5, max_epochs=2, block_words=BLOCK_SIZE
    )


def test_excess_is_redistributed_until_no_cap_is_exceeded():
    assert allocate_capped_shares(Fraction(90), [3, 1, 2, 0], [10, 99, 40, 99]) == [
        10,
        40,
        40,
        0,
    ]
    assert allocate_capped_shares(Fraction(90), [1, 1], [10, 20]) == [10, 20]


@pytest.mark.parametrize("slots", [1, 2, 6, 1000, 30_030])
def test_stride_visits_every_slot_once(slots):
    stride = find_golden_ratio_stride(slots)
    assert sorted(slot * stride % slots for slot in range(slots)) == list(range(slots))


def test_sources_meet_targets_without_exceeding_max_epochs(docs, mix):
    usage = collect_rows(mix.usage)
    sampled_words = Counter()
    for row in usage:
        assert 0 <= row["taken"] <= 2 * row["size"]
        sampled_words[row["source"]] += row["taken"]
    sizes = {row["source"]: row["source_size"] for row in usage}
    assert len(usage) == docs.count() and sum(sizes.values()) == sum(
        row["size"] for row in usage
    )
    capped = {source: 2 * size for source, size in sizes.items() if source != "hot"}
    targets = capped | {"hot": 1.5 * sum(sizes.values()) - sum(capped.values())}
    assert {row["source"]: row["target"] for row in usage} == targets
    assert dict(sampled_words) == {
        source: round(target) for source, target in targets.items()
    }


def test_slots_hold_equal_blocks_and_every_prefix_approximates_target_shares(mix):
    slots, word_counts = defaultdict(list), Counter()
    for segment in collect_rows(mix.schedule):
        slots[segment["slot"]].append(segment)
        for word_index in range(
            segment["first_word"], segment["first_word"] + segment["n_words"]
        ):
            word_counts[segment["doc_id"], segment["epoch"], word_index] += 1
    assert {key[0] for key, count in word_counts.items() if count > 1} == {303}
    assert sorted(slots) == list(range(len(slots)))

    source_order, partial_blocks = [], Counter()
    for slot in sorted(slots):
        (source,) = {segment["source"] for segment in slots[slot]}
        offsets = [
            segment["place"] + n
            for segment in slots[slot]
            for n in range(segment["n_words"])
        ]
        assert (
            sorted(offsets) == list(range(len(offsets))) and len(offsets) <= BLOCK_SIZE
        )
        source_order.append(source)
        partial_blocks[source] += len(offsets) < BLOCK_SIZE
    assert max(partial_blocks.values()) <= 1
    totals, seen = Counter(source_order), Counter()
    for count, source in enumerate(source_order, 1):
        seen[source] += 1
        assert abs(seen[source] - count * totals[source] / len(source_order)) < 4


def test_mix_depends_on_the_seed_and_not_on_partitioning(docs):
    def collect_usage(df, seed: int) -> list[tuple]:
        usage_df = mix_sources(df, {"hot": 1, None: 1}, volume=0.1, seed=seed).usage
        return to_sorted_tuples(
            usage_df.where("taken > 0"), "source", "doc_id", "taken"
        )

    baseline = collect_usage(docs, 0)
    assert (
        baseline
        == collect_usage(docs.repartition(7, "text"), 0)
        != collect_usage(docs, 1)
    )
    assert {source for source, *_ in baseline} == {"hot", None}


def test_resampling_repeats_whole_documents_and_preserves_columns(docs, mix):
    resampled_df = resample_documents(docs, mix)
    assert resampled_df.dtypes == docs.dtypes and set(
        to_sorted_tuples(resampled_df)
    ) <= set(to_sorted_tuples(docs))
    expected = Counter()
    for row in collect_rows(mix.usage.where("size > 0")):
        expected[row["doc_id"]] += int(row["taken"] / row["size"] + 0.5)
    assert (
        Counter(doc_id for (doc_id,) in to_sorted_tuples(resampled_df, "doc_id"))
        == expected
    )


def test_query_weights_sources_in_code_point_order_without_python_udfs(
    spark, data_root, capsys
):
    dataset_dir = f"{data_root}/sf0.001"
    sizes = Counter()
    for doc in load(dataset_dir, "documents"):
        sizes[doc["source"]] += len(doc["text"].encode().split())
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted(sizes))
    }
    usage_df = queries.source_mix(spark, dataset_dir)
    assert not any(
        keyword in get_physical_plan(usage_df, capsys)
        for keyword in ("Python", "Arrow", "RDD")
    )
    targets = dict(to_sorted_tuples(usage_df, "source", "target"))
    scale = max(targets[source] / weights[source] for source in sizes)
    assert targets == pytest.approx(
        {s: min(2 * sizes[s], scale * weights[s]) for s in sizes}
    )
    assert sum(targets.values()) == pytest.approx(1.5 * sizes.total())
