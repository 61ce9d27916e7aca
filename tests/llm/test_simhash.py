"""Tests for SimHash fingerprints, the trie join and connected components against brute force."""

import random
import re

import numpy as np
import pytest
import xxhash

from changeflow.llm import queries, trie_join
from changeflow.llm.components import connected_components
from changeflow.llm.simhash import drop_near_duplicates, find_near_duplicates
from changeflow.llm.trie_join import find_hamming_links, walk_node_pairs
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_physical_plan,
    generate_text,
)
from tests.support import create_df, load, to_sorted_tuples


def fingerprint_slowly(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_components_reference(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    components = {}
    for root in sorted(fingerprints):
        stack = [root] if components.setdefault(root, root) == root else []
        while stack:
            current = fingerprints[stack.pop()]
            for node, other in fingerprints.items():
                if (
                    node not in components
                    and (current ^ other).bit_count() <= max_distance
                ):
                    components[node] = root
                    stack.append(node)
    return components


def generate_clustered_fingerprints(count: int) -> list[int]:
    """Generate fingerprints by random walks from boundary and random values, flipping 1-5 bits per step."""
    rng = random.Random(count)
    fingerprints = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(5))]
    while len(set(fingerprints)) < count:
        start, flipped_bits = rng.choice(fingerprints), rng.sample(
            range(64), rng.randint(1, 5)
        )
        fingerprints.append(start ^ sum(1 << bit for bit in flipped_bits))
    return sorted(set(fingerprints))


@pytest.mark.parametrize("distance", [0, 1, 3, 6])
def test_trie_walk_finds_each_pair_within_hamming_distance_once(monkeypatch, distance):
    monkeypatch.setattr(trie_join, "_MAX_FRONTIER", 200)
    fingerprints = np.array(generate_clustered_fingerprints(300), np.uint64)
    root = np.array([[0], [len(fingerprints)], [0], [len(fingerprints)], [0]])
    pairs = [
        pair
        for a, b in walk_node_pairs(fingerprints, root, distance)
        for pair in zip(a, b)
    ]
    within_distance = np.triu(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= distance, 1
    )
    assert sorted(pairs) == list(zip(*np.nonzero(within_distance)))


@pytest.mark.parametrize(("distance", "max_pair_rows"), [(3, 1000), (3, 30), (4, 1000)])
def test_splitting_oversized_trie_nodes_preserves_components(
    spark, distance, max_pair_rows
):
    fingerprints = dict(
        zip(
            random.Random(0).sample(range(400), 400),
            generate_clustered_fingerprints(400),
        )
    )
    signed_rows = [
        (node, value - (value >> 63 << 64)) for node, value in fingerprints.items()
    ]
    df = create_df(spark, signed_rows, "id bigint, fingerprint bigint")
    roots = dict(
        to_sorted_tuples(
            connected_components(find_hamming_links(df, distance, max_pair_rows))
        )
    )
    assert {
        node: roots.get(node, node) for node in fingerprints
    } == find_components_reference(fingerprints, distance)


def test_long_chain_and_high_degree_node_resolve_to_min_id(slicing_spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] * 2
    edges += [
        (max(150, other), min(150, other)) for other in range(100, 200) if other != 150
    ]
    roots_df = connected_components(
        create_df(slicing_spark, edges, "node bigint, root bigint")
    )
    assert to_sorted_tuples(roots_df) == [
        (n, n // 100 * 100) for n in [*range(1, 40), *range(101, 200)]
    ]


def test_handles_edge_case_texts_long_texts_and_duplicate_rows(spark):
    long_text = generate_text(0, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.upper() + " more",
        "one two",
        "ONE\ttwo ",
        "a b c d",
    ]
    fingerprints = dict(enumerate(map(fingerprint_slowly, texts)))
    components = find_components_reference(fingerprints, 3)
    docs = create_documents_df(
        spark,
        [*enumerate(texts), (0, None), (None, long_text), (None, "all alone here")],
    )

    result_df = find_near_duplicates(docs)
    rows_with_id = {
        (doc_id, value % 2**64, root)
        for doc_id, value, root in to_sorted_tuples(result_df.dropna())
    }
    assert rows_with_id == {
        (doc_id, fingerprints[doc_id], components[doc_id]) for doc_id in fingerprints
    }
    assert to_sorted_tuples(result_df.where("doc_id IS NULL"), "component_id") == [
        (None,),
        (len(EDGE_CASE_TEXTS),),
    ]
    deduped_df = drop_near_duplicates(docs, result_df)
    assert deduped_df.columns == docs.columns
    assert [doc_id for (doc_id,) in to_sorted_tuples(deduped_df, "doc_id")] == [
        None,
        None,
        *{*components.values()},
    ]


def test_duplicate_rows_do_not_trigger_full_text_shuffle(spark, capsys):
    rows = [(doc_id, generate_text(doc_id, 50)) for doc_id in range(5)]
    null_id_rows = [(None, "one"), (None, "one"), (None, "two")]
    docs = create_documents_df(
        spark, [*rows, rows[3], *[(9, rows[0][1])] * 2, *null_id_rows]
    ).repartition(2)
    deduped_df = drop_near_duplicates(docs, find_near_duplicates(docs))
    plan = get_physical_plan(deduped_df, capsys)
    assert (
        plan.index("LeftAnti")
        < plan.index("Exchange hashpartitioning")
        < plan.index("LeftSemi")
    )
    assert to_sorted_tuples(deduped_df, "doc_id", "text") == [*null_id_rows[1:], *rows]


def test_query_matches_brute_force_reference(spark, data_root):
    dataset_dir = f"{data_root}/sf0.001"
    fingerprints = {
        doc["doc_id"]: fingerprint_slowly(doc["text"])
        for doc in load(dataset_dir, "documents")
    }
    roots = find_components_reference(fingerprints, 3)
    expected = [
        (doc_id, f"{value:016x}", roots[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert to_sorted_tuples(queries.near_copies(spark, dataset_dir)) == sorted(expected)
