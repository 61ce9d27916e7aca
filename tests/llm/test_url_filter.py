"""Test URL filter rules against hand-written cases and reference SQL. All URLs are synthetic."""

import pytest

from changeflow.llm import queries, queries_sql, url_filter
from changeflow.llm.url_filter import build_trie, classify_urls
from tests.llm.samples import with_conflicting_columns
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    to_sorted_tuples,
)

ALLOWLIST = ["org/", "example.org/en/12/keep", "tied.test/", "Bare.test", "b.c.test/"]
BLOCKLIST = [
    "example.org/es/",
    "example.org/en/1",
    "tied.test/",
    "c.test/xy",
    "test/a/very/long/path",
]
# Maps each URL to its expected (host, path, matched rule).
CASES = {
    None: ("", "", None),
    "": ("", "", None),
    "example.org/es/": ("", "", None),
    "http://example.org": ("example.org", "", None),
    "http://example.org?/es/": ("example.org", "", None),
    "http://WWW.Example.ORG/es/1?a=/b#c": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
    ),
    "http://example.org/es": ("example.org", "/es", "org/"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/"),
    "http://example.org/en/1": ("example.org", "/en/1", "example.org/en/1"),
    "http://example.org/en/19/x": ("example.org", "/en/19/x", "example.org/en/1"),
    "http://example.org/en/12/keeps": (
        "example.org",
        "/en/12/keeps",
        "example.org/en/12/keep",
    ),
    "http://example.org//es/": ("example.org", "//es/", "org/"),
    "http://example.org:80/es/": ("example.org:80", "/es/", None),
    "a://É.org/b://c\n": ("É.org", "/b://c\n", "org/"),
    "://tied.test/": ("tied.test", "/", "tied.test/"),
    "http://x.bare.test": ("x.bare.test", "", "Bare.test"),
    "http://b.c.test/xyz": ("b.c.test", "/xyz", "b.c.test/"),
    "://bare.test/a/very/long/path": (
        "bare.test",
        "/a/very/long/path",
        "test/a/very/long/path",
    ),
    "http://" + "a." * 50_000 + "org/": ("a." * 50_000 + "org", "/", "org/"),
}


@pytest.mark.parametrize("block_unlisted", [False, True])
def test_longest_matching_rule_takes_precedence(spark, block_unlisted):
    pages_df = with_conflicting_columns(
        create_df(spark, [(url,) for url in CASES] * 2, "url string")
    )
    classified_df = classify_urls(
        pages_df, ALLOWLIST, BLOCKLIST, block_unlisted=block_unlisted
    )
    expected = [
        (
            url,
            host,
            path,
            rule,
            "block" if (rule in BLOCKLIST if rule else block_unlisted) else "allow",
        )
        for url, (host, path, rule) in CASES.items()
    ]
    assert_same_rows(
        to_sorted_tuples(classified_df, "url", "host", "path", "rule", "verdict"),
        expected * 2,
    )


def test_rejects_rules_without_host_or_over_broadcast_limit(monkeypatch):
    with pytest.raises(ValueError, match="no host"):
        build_trie(["/path"], [])
    monkeypatch.setattr(url_filter, "MAX_RULE_CHARACTERS", 20)
    with pytest.raises(ValueError, match="more than 20"):
        build_trie(ALLOWLIST, BLOCKLIST)


def test_query_matches_reference_sql(spark, data_dir, duck):
    duck.execute(f"CREATE VIEW pages AS SELECT * FROM '{data_dir}/pages.parquet'")
    assert_matches_sql(
        queries.url_verdicts(spark, data_dir), duck, queries_sql.URL_VERDICTS_SQL
    )
