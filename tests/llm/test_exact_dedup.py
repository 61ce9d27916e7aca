"""Tests for exact deduplication against Python and SQL reference implementations."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from changeflow.llm import exact_dedup, queries, queries_sql
from changeflow.llm.exact_dedup import find_exact_duplicates
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import assert_matches_sql, assert_same_rows, to_sorted_tuples


@pytest.mark.parametrize(("keep", "max_levels"), [(min, 1), (max, 3)])
def test_duplicate_groups_are_independent_of_tree_depth(
    slicing_spark, keep, max_levels
):
    rng = random.Random(0)
    long_text = generate_text(0, 100_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        long_text,
        long_text,
        long_text + "!",
        *["hot"] * 200,
        "Hot",
        "hot ",
    ]
    texts += [str(rng.randrange(150)) for _ in range(300)]
    rows = [
        *zip(rng.sample(range(-999, 999), len(texts)), texts),
        *[(5000, "listed twice")] * 2,
    ]
    rows += [(2**63 - 1, "extreme"), (-(2**63), "extreme")]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[hashlib.sha256((text or "").encode()).hexdigest()].append(doc_id)
    expected = [
        (doc_id, keep(ids), len(ids), doc_id == keep(ids), digest)
        for digest, ids in groups.items()
        for doc_id in ids
    ]
    expected.append((None, None, 1, True, hashlib.sha256(b"hot").hexdigest()))

    docs = create_documents_df(slicing_spark, [*rows, (None, "hot")]).repartition(5)
    result_df = find_exact_duplicates(
        docs, keep_largest=keep is max, max_levels=max_levels, run_rows=20
    )
    assert_same_rows(to_sorted_tuples(result_df), expected)


def test_raises_on_hash_collision(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_key", lambda: lit(bytes(48)))
    with pytest.raises(ValueError, match="more than one text"):
        find_exact_duplicates(create_documents_df(spark, [(1, "one"), (2, "another")]))


def test_query_matches_reference_sql(spark, data_dir, duck):
    duck.execute(
        f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
    )
    assert_matches_sql(
        queries.exact_copies(spark, data_dir), duck, queries_sql.EXACT_DUPLICATES_SQL
    )
