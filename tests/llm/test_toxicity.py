"""Test CRF marginals against brute-force enumeration and toxicity scores against held-out labels.

The insults in these texts are made up for the tests.
"""

import random
from itertools import product

import numpy as np
import pytest

from changeflow.llm import crf, queries
from changeflow.llm.toxicity import SPANS_SCHEMA, fit_toxicity_model, score_toxicity
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import create_df, load, collect_rows, to_sorted_tuples

INSULTS = ["grobnik", "zärgel", "fluxbat"]


def generate_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 100).split()
    for index in rng.sample(range(100), 3):
        words[index] = rng.choice(INSULTS)
    return " ".join(words)


def get_scores_and_spans(spark, model, texts) -> list[tuple[float, list[str]]]:
    scored = collect_rows(
        score_toxicity(
            create_documents_df(spark, [(None, text) for text in texts]), model
        )
    )
    return [
        (r["score"], [r["text"][s["start"] : s["end"]] for s in r["spans"]])
        for r in scored
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_toxic_text(n) if n < 40 else generate_text(n, 100) for n in range(300)
    ]
    # Near-duplicates of one toxic text. The model must not learn their benign words as toxic.
    texts += [
        f"{generate_text(n, 2)} my lovely petunias bloom {generate_toxic_text(0)}"
        for n in range(60)
    ]
    labels = [(n, int(not 40 <= n < 300)) for n in range(len(texts))]
    labels += [(0, 0), (0, 1), (400, None), (401, 0), (None, 1), (999, 1)]
    edge_case_rows = [(1, texts[1]), (400, "x"), (401, None), (None, "y")]
    docs_df = create_documents_df(spark, [*enumerate(texts), *edge_case_rows])
    labels = create_df(spark, labels, "doc_id bigint, toxic int")
    return fit_toxicity_model(
        docs_df, labels.selectExpr("*", "'mine' AS spans", "'mine' AS text")
    )


@pytest.mark.parametrize("lane", [1, 4, 128])
def test_marginals_match_brute_force_enumeration(monkeypatch, lane):
    monkeypatch.setattr(crf, "_LANE", lane)
    scores = np.random.default_rng(0).normal(0, 3, 10)
    transition_scores = 2.5 * np.array([0, 1, 1, 1, 1, 1, 0, 0, 1, 1])
    tag_sequences = np.array(list(product([0, 1], repeat=10)))
    pairs = tag_sequences[:, 1:] * tag_sequences[:, :-1]
    weights = np.exp(tag_sequences @ scores + pairs @ transition_scores[1:])
    unary_marginals, pairwise_marginals = crf.forward_backward(
        scores, transition_scores
    )
    assert unary_marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert pairwise_marginals == pytest.approx(weights @ pairs / weights.sum())


def test_detects_toxic_spans_including_at_end_of_long_text(spark, model):
    texts = [
        "é😀 ka Grobnik, ZÄRGEL! lo fluxbat",
        f"{generate_text(1, 100_000)} {'grobnik ka ' * 300}",
    ]
    (short_score, short_spans), (long_score, long_spans) = get_scores_and_spans(
        spark, model, texts
    )
    assert (
        short_spans == ["Grobnik, ZÄRGEL", "fluxbat"]
        and long_spans == ["grobnik"] * 300
    )
    assert min(short_score, long_score) > 0.9


def test_benign_edge_case_and_duplicate_rows_score_low(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        *["my lovely petunias bloom"] * 2,
        generate_text(999, 100_000),
    ]
    results = get_scores_and_spans(spark, model, texts)
    assert len(results) == len(texts)
    assert all(0 <= score < 0.5 and not spans for score, spans in results)


def test_annotated_spans_are_used_as_token_labels(spark):
    docs_df = create_documents_df(
        spark,
        [(n, f"é {n} you utter turnip, {generate_text(n, 30)}") for n in range(20)],
    )
    annotations = [
        (n, 1, [{"start": 8 + (n > 9), "end": 20 + (n > 9)}]) for n in range(20)
    ]
    labels_df = create_df(
        spark, annotations, f"doc_id bigint, toxic int, spans {SPANS_SCHEMA}"
    )
    model = fit_toxicity_model(docs_df, labels_df, has_spans=True)
    ((_, predicted_spans),) = get_scores_and_spans(
        spark, model, ["ka you utter turnip lo"]
    )
    assert predicted_spans == ["utter turnip"]


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_model_trained_without_toxic_examples_flags_nothing(spark, labels):
    labels = create_df(spark, labels, "doc_id bigint, toxic int")
    model = fit_toxicity_model(create_documents_df(spark, [(1, "ka lo")]), labels)
    assert all(
        score <= 0.5 and not spans
        for score, spans in get_scores_and_spans(spark, model, ["ka lo", None])
    )


def test_query_is_accurate_on_held_out_labels(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    labels = {label["doc_id"]: label["toxic"] for label in load(data_dir, "labels")}
    held_out_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    pairs = [
        (labels[doc_id], pred)
        for doc_id, pred in to_sorted_tuples(held_out_df, "doc_id", "predicted")
        if doc_id in labels
    ]
    true_positives, false_negatives, false_positives = map(
        pairs.count, [(1, 1), (1, 0), (0, 1)]
    )
    # Allow two false negatives: two texts labelled toxic only repeat one benign line.
    assert true_positives >= 16 and false_negatives <= 2 and false_positives == 0
