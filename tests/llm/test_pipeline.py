"""Tests for the end-to-end pipeline and for every query on empty tables."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import corpus_pipeline
from changeflow.llm import queries
from changeflow.runtime import materialize
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    create_documents_df,
    get_reference_token_ids,
    generate_text,
)
from tests.support import create_df, to_sorted_tuples

TABLE_SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string",
}
QUERIES = [
    *(
        corpus_pipeline.run,
        queries.toxicity_scores,
        queries.exact_copies,
        queries.token_ids,
    ),
    *(
        queries.repeated_substrings,
        queries.near_copies,
        queries.url_verdicts,
        queries.source_mix,
    ),
    *(queries.benchmark_leaks, queries.token_counts, queries.languages),
]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    benchmark_text = generate_text(100, 30)
    long_text = generate_text(101, 30_000)
    create_df(spark, [(1, benchmark_text)], TABLE_SCHEMAS["benchmark"]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    clean_texts = {n: generate_text(n, 100) for n in range(10)} | {
        10: long_text,
        None: generate_text(11, 50),
    }
    rows = [
        (doc_id, text, "xx" if doc_id else None, "a" if doc_id else None)
        for doc_id, text in clean_texts.items()
    ]
    rows += [
        rows[1],
        (20, None),
        (21, ""),
        (22, "12 345"),
        (30, long_text + " ka"),
        (31, clean_texts[2]),
    ]
    docs = create_documents_df(
        spark, [*rows, (40, f"{generate_text(12, 200)} {benchmark_text.upper()}")]
    )

    ids = {}
    for name, stage in corpus_pipeline.STAGES:
        input_docs, docs = docs, materialize(stage(spark, docs, str(tmp_path)), name)
        ids[name] = Counter(doc_id for (doc_id,) in to_sorted_tuples(docs, "doc_id"))
        assert name == "token_ids" or docs.dtypes == input_docs.dtypes
    assert ids["language_id"] == Counter([*clean_texts, 1, 30, 31, 40])
    assert ids["simhash_near_dedup"] == Counter([*clean_texts, 40])
    assert ids["decontamination"] == Counter(list(clean_texts))
    assert (
        ids["source_mix"].keys() == clean_texts.keys()
        and max(ids["source_mix"].values()) == 2
    )
    assert ids["token_ids"] == ids["source_mix"]
    token_counts = dict(to_sorted_tuples(docs, "doc_id", "n_tokens"))
    assert token_counts == {
        doc_id: len(get_reference_token_ids(text)) + 1
        for doc_id, text in clean_texts.items()
    }


def test_empty_tables_give_empty_results(spark, tmp_path):
    for name, ddl in TABLE_SCHEMAS.items():
        create_df(spark, [], ddl).write.parquet(f"{tmp_path}/{name}.parquet")
    with ThreadPoolExecutor(6) as pool:
        results = list(
            pool.map(lambda query: query(spark, str(tmp_path)).collect(), QUERIES)
        )
    assert results == [[]] * len(QUERIES)
