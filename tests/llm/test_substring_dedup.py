"""Test suffix arrays and substring deduplication against brute-force reference implementations."""

import hashlib
import random
import re
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changeflow.llm import queries
from changeflow.llm.anchors import split_passages
from changeflow.llm.batches import Strings
from changeflow.llm.substring_dedup import remove_duplicate_substrings
from changeflow.llm.suffix_arrays import SuffixArray, merge_windows, window_record_dtype
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import assert_same_rows, load, to_sorted_tuples

FRAGMENT_STRATEGY = st.sampled_from([b"\0", b"\xff", b"abababab"])
TEXTS_STRATEGY = st.lists(st.lists(FRAGMENT_STRATEGY, max_size=25).map(b"".join))


def remove_duplicate_substrings_reference(rows, width: int) -> list[dict]:
    seen, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                duplicate_mask[start : start + width] = b"x" * width
            seen.add(data[start : start + width])
        removed_spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", duplicate_mask)
        ]
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            {
                "doc_id": doc_id,
                "n_bytes": len(data),
                "removed": removed_spans,
                "kept": deduplicated,
            }
        )
    return results


@given(TEXTS_STRATEGY.filter(bool), st.sampled_from([1, 9, 20]))
@settings(deadline=None)
def test_suffix_array_order_and_lcp_match_brute_force(texts, width):
    suffixes = [text[start:] for text in texts for start in range(len(text) + 1)]
    suffix_array = SuffixArray.of(Strings.of(pa.array(texts, pa.binary())))
    assert suffix_array.order.tolist() == sorted(
        range(len(suffixes)), key=suffixes.__getitem__
    )
    lcp = suffix_array.common_prefixes(width)
    for prev_pos, pos in zip(suffix_array.order, suffix_array.order[1:]):
        if len(suffixes[pos]) >= width:
            assert lcp[pos] == len(
                commonprefix([suffixes[prev_pos], suffixes[pos][:width]])
            )


@given(TEXTS_STRATEGY, st.sampled_from([8, 9, 50]))
@settings(deadline=None)
def test_every_window_is_in_one_passage_and_equal_windows_share_an_anchor(texts, width):
    batches = split_passages(
        np.arange(len(texts)), Strings.of(pa.array(texts, pa.binary())), width
    )
    anchors, positions = {}, []
    for passage in (row for batch in batches for row in batch.to_pylist()):
        starts = range(
            passage["start"], passage["start"] + passage["length"] - width + 1
        )
        windows = [texts[passage["doc_id"]][start : start + width] for start in starts]
        assert {anchors.setdefault(w, passage["anchor"]) for w in windows} == {
            passage["anchor"]
        }
        assert passage["recurs"] or len(set(windows)) == len(windows)
        positions += [(passage["doc_id"], start) for start in starts]
    window_counts = [len(text) - width + 1 for text in texts]
    assert positions == [
        (doc_id, start)
        for doc_id, count in enumerate(window_counts)
        for start in range(count)
    ]


def test_merge_windows_keeps_first_occurrence():
    left = np.array(
        [(b"a\0", 5, 0), (b"bb", 1, 7), (b"dd", 2, 2)], window_record_dtype(2)
    )
    right = np.array(
        [(b"a\0", 4, 9), (b"bb", 1, 8), (b"cc", 3, 0), (b"ee", 3, 1)], left.dtype
    )
    merged, duplicates = merge_windows(left, right)
    assert merged[["doc_id", "start"]].tolist() == [
        (4, 9),
        (1, 7),
        (3, 0),
        (2, 2),
        (3, 1),
    ]
    assert sorted(duplicates[["doc_id", "start"]].tolist()) == [(1, 8), (5, 0)]


@pytest.mark.parametrize(
    ("width", "shard_bytes"), [(100, 1 << 19), (100, 3000), (12, 6000)]
)
def test_removes_duplicate_substrings_regardless_of_shard_size(
    spark, width, shard_bytes
):
    rng = random.Random(1)
    passage = generate_text(1, 60)
    long_text = generate_text(2, 12_000 if width > 12 else 600)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 40_000,
        "é" * 300,
        "ab\0" * 99,
        long_text,
        long_text[1000:1400] + long_text[-150:],
    ]
    texts += [
        f"{generate_text(n, 20)}{passage[rng.randrange(99) :]}{generate_text(-n, 9)}"
        for n in range(9, 90)
    ]
    texts += [generate_text(100, 70)] * 30
    # Boundary cases: one byte short of a window, exactly one window, and split across two documents.
    texts += [
        "x" * (width - 1),
        "x" * (width - 1),
        "y" * width,
        "y" * width,
        "z" * (width + 1),
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result_df = remove_duplicate_substrings(
        create_documents_df(spark, rows), width=width, shard_bytes=shard_bytes
    )
    assert_same_rows(result_df, remove_duplicate_substrings_reference(rows, width))


def test_deduplicates_by_doc_id_and_preserves_text_with_null_id(spark):
    text = generate_text(0, 40)
    docs_df = create_documents_df(
        spark, [(1, text), (1, text), (1, None), (2, text), (None, text)]
    )
    assert to_sorted_tuples(remove_duplicate_substrings(docs_df), "doc_id", "kept") == [
        (None, text.encode()),
        (1, text.encode()),
        (2, b""),
    ]


def test_query_hashes_deduplicated_text(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = [(doc["doc_id"], doc["text"]) for doc in load(data_dir, "documents")]
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(removed_spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, removed_spans, deduplicated in map(
            dict.values, remove_duplicate_substrings_reference(rows, 100)
        )
    ]
    assert to_sorted_tuples(queries.repeated_substrings(spark, data_dir)) == expected
