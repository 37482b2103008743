"""Tests for URL filter rules and their propagation through aliases. All URLs and pages are synthetic."""

from __future__ import annotations

import re

import pytest

from clipyard.llm import queries
from clipyard.llm.url_filter import extract_aliases, apply_url_rules
from tests.llm.support import with_conflicting_columns, write_corpus
from tests.support import read_raw_rows, collect_sorted_tuples

RULES_SCHEMA = "host string, path string, action string"


def canonical(target: str) -> str:
    return f'<link rel="canonical" href="{target}">'


def test_query_applies_longest_matching_rule_to_every_page(spark, sample_dir):
    def build_expected_row(page: dict) -> tuple:
        host, path = re.match(r".*?://([^/?#]*)([^?#]*)", page["url"]).groups()
        matching_rules = [
            (suffix + prefix, action)
            for suffix, prefix, action in queries.URL_RULES
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        return (
            page["page_id"],
            host,
            path,
            *max(
                matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")
            ),
        )

    rows = collect_sorted_tuples(
        queries.url_verdicts(spark, sample_dir),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert rows == sorted(map(build_expected_row, read_raw_rows(sample_dir, "pages")))


def test_handles_edge_case_urls_and_aliases(spark, tmp_path):
    long_host = "a." * 50_000 + "net"
    cases = [
        (None, canonical("http://a.net/"), "", "", None, "allow"),
        ("a.net/x", None, "", "", None, "allow"),
        ("http://b.net", "", "b.net", "", None, "allow"),
        (
            "HTTP://WWW.Example.NET/en/A?b#c",
            None,
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", None, "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", None, "notexample.net", "/en/", "net/", "block"),
        ("http://É.net:80/?to=http://x.net/", None, "É.net:80", "/", None, "allow"),
        (f"http://{long_host}/", None, long_host, "/", "net/", "block"),
        # An alias chain that ends at a blocked URL not present in the pages table.
        ("http://one.io/a#top", canonical("/b"), "one.io", "/a", None, "block"),
        (
            "http://one.io/b",
            "<META content='0; URL=//two.io' HTTP-EQUIV=Refresh>",
            "one.io",
            "/b",
            None,
            "block",
        ),
        ("http://TWO.io/", canonical("http://bad.net/x"), "two.io", "/", None, "block"),
        # An alias's allow verdict propagates to a page with no matching rule, but does not override a page's own rule.
        (
            "http://three.io/",
            canonical("http://ok.org/fr/"),
            "three.io",
            "/",
            None,
            "allow",
        ),
        (
            "http://bad.net/y",
            canonical("http://three.io/"),
            "bad.net",
            "/y",
            "net/",
            "block",
        ),
    ]
    pages = [
        dict(page_id=page_id, url=url, html=html)
        for page_id, (url, html, *_) in enumerate(cases)
    ]
    rows = collect_sorted_tuples(
        queries.url_verdicts(spark, write_corpus(tmp_path, pages=pages + pages[-1:]))
    )
    assert [row[1:5] for row in rows] == [case[2:] for case in cases + cases[-1:]]
    assert [row[5] for row in rows[8:13]] == ["net/", "net/", "net/", "org/fr/", None]


def test_alias_extraction_ignores_comments_scripts_and_malformed_tags(spark):
    comment_and_script = (
        f"<!-- {canonical('/comment')} --><script>'{canonical('/script')}'</script>"
    )
    malformed_tags = (
        canonical("http://[")
        + '<link rel=canonical><meta http-equiv="refresh" content="30">'
    )
    html = f'<base href="/d/">{comment_and_script}{malformed_tags}<link href="p?a=1&amp;b=2" rel="Alternate CANONICAL"><![x'
    pages_df = spark.createDataFrame(
        [("http://a.io/", html)], "url string, html string"
    )
    assert collect_sorted_tuples(extract_aliases(pages_df), "target") == [
        ("http://a.io/d/p?a=1&b=2",)
    ]


def test_allow_rule_wins_ties_and_other_columns_are_preserved(spark):
    pages_df = with_conflicting_columns(
        spark.createDataFrame([("http://a.io/x",), ("http://b.io/",)], "url string"),
        "verdict",
    )
    rules_df = spark.createDataFrame(
        [("A.io", "/", "block"), ("a.io", "/", "allow"), (None, "/", "allow")],
        RULES_SCHEMA,
    )
    verdicts_df = apply_url_rules(
        pages_df, rules_df, pages_df.select("url", "url"), default="block"
    )
    assert collect_sorted_tuples(verdicts_df, "host", "verdict", "own") == [
        ("a.io", "allow", "own"),
        ("b.io", "block", "own"),
    ]
    with pytest.raises(Exception, match="unknown action"):
        apply_url_rules(
            pages_df,
            spark.createDataFrame([("a.io", "/", "deny")], RULES_SCHEMA),
            pages_df.select("url", "url"),
        )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert queries.url_verdicts(spark, write_corpus(tmp_path)).count() == 0
