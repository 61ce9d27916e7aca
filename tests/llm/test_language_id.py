"""Tests for lattice sums against brute-force enumeration and language ID against held-out labels."""

import math

import numpy as np
import pyarrow as pa
import pytest

from changeflow.llm import queries
from changeflow.llm.batches import Strings
from changeflow.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from changeflow.llm.lattice import Lattice, PieceTrie
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import load, to_sorted_tuples

PIECES = [b"ab", b"ba", b"aba", b"abab", b"\xff\0"]
# Syllables for two synthetic languages.
SYLLABLES = {"north": "sk ø ng tt fj or", "south": "ci ón lla ue ez mo"}


def enumerate_segmentations(word: bytes) -> list[list[bytes]]:
    prefixes = [
        word[:n] for n in range(1, len(word) + 1) if n == 1 or word[:n] in PIECES
    ]
    return [
        [prefix, *rest]
        for prefix in prefixes
        for rest in enumerate_segmentations(word[len(prefix) :])
    ] or [[]]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 80, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(9)
    ]
    return fit_language_model(
        create_documents_df(spark, [*rows, (1, "unlabelled"), (None, None, "south")])
    )


def test_lattice_sums_over_every_segmentation():
    trie = PieceTrie.of(PIECES)
    words = [b"a", b"ababab", b"b\xff\0a", b"zaba"]
    vocab = [*(bytes([byte]) for byte in range(256)), *sorted(sorted(PIECES), key=len)]
    weights = np.random.default_rng(0).dirichlet(np.ones(trie.size))
    likelihoods, counts = [], np.zeros(trie.size)
    for frequency, word in enumerate(words, 1):
        segmentations = [
            [vocab.index(piece) for piece in pieces]
            for pieces in enumerate_segmentations(word)
        ]
        likelihoods.append(
            sum(math.prod(weights[piece_ids]) for piece_ids in segmentations)
        )
        for piece_ids in segmentations:
            np.add.at(
                counts,
                piece_ids,
                frequency * math.prod(weights[piece_ids]) / likelihoods[-1],
            )
    lattice = Lattice(Strings.of(pa.array(words)), trie)
    assert lattice.log_likelihoods(np.log(weights)) == pytest.approx(
        np.log(likelihoods)
    )
    assert lattice.expected_counts(np.log(weights), np.arange(1, 5)) == pytest.approx(
        counts
    )


def test_prediction_uses_full_text_regardless_of_case_length_or_label(spark, model):
    north, south = SYLLABLES.values()
    cases = {
        generate_text(20, 5, north).upper(): "north",
        f"{generate_text(21, 2000, north)} {generate_text(22, 60_000, south)}": "south",
        generate_text(23, 3000, north).replace(" ", ""): "north",
    }
    docs = create_documents_df(spark, [(None, text, "south") for text in cases] * 2)
    predictions = to_sorted_tuples(
        identify_languages(docs, model), "text", "lang_pred", "score"
    )
    assert len(predictions) == 6 and all(
        cases[text] == lang and p > 0.99 for text, lang, p in predictions
    )


def test_texts_without_a_letter_are_undetermined_and_dropped(spark, model):
    docs = create_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    predictions = to_sorted_tuples(
        identify_languages(docs, model), "text", "lang_pred", "score"
    )
    for text, lang, score in predictions:
        if any(map(str.isalpha, text or "")):
            assert lang in SYLLABLES and 0.5 <= score <= 1
        else:
            assert (lang, score) == ("und", 0)
    assert to_sorted_tuples(filter_by_language_score(docs, model)) == to_sorted_tuples(
        docs.where(r"text RLIKE '\\pL'")
    )


def test_predicts_undetermined_without_training_labels(spark):
    docs = create_documents_df(spark, [(1, "some words")])
    predictions_df = identify_languages(docs, fit_language_model(docs))
    assert to_sorted_tuples(predictions_df, "lang_pred", "score") == [("und", 0)]


def test_breaks_ties_by_language_sort_order(spark):
    docs = create_documents_df(spark, [(1, "same words", "b"), (2, "same words", "a")])
    predictions_df = identify_languages(docs, fit_language_model(docs, iterations=1))
    assert to_sorted_tuples(predictions_df, "lang_pred", "score") == [("a", 0.5)] * 2


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    labels = {
        d["doc_id"]: d["lang"]
        for d in load(data_dir, "documents")
        if d["lang"] and d["text"]
    }
    predictions_df = queries.languages(spark, data_dir)
    held_out = to_sorted_tuples(predictions_df.where("held_out"), "doc_id", "lang_pred")
    is_correct = [
        labels[doc_id] == lang for doc_id, lang in held_out if doc_id in labels
    ]
    assert len(is_correct) > 150 and np.mean(is_correct) > 0.98
