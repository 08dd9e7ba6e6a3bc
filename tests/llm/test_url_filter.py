"""Tests for URL rule matching and precedence."""

from __future__ import annotations

import pytest

from clickloom.llm.url_filter import apply_url_rules, build_rule_table
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

ALLOWED = ["example.net/en/", "org/fr/", "Docs.example.net/v", "tie.io/", "b.cc/", None]
BLOCKED = [
    "net/",
    "example.com/de/",
    "net/en/private/drafts/",
    "tie.io/",
    "bare.io",
    "cc/ab",
    "net/",
]
CASES = {
    None: ("", "", None, "allow"),
    "example.net/en/": ("", "", None, "allow"),
    "http://example.net": ("example.net", "", None, "allow"),
    "http://example.net?to=/en/": ("example.net", "", None, "allow"),
    "http://example.net/en": ("example.net", "/en", "net/", "block"),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "HTTPS://WWW.Example.NET/en/1?x=/y#z": (
        "www.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "http://example.net:80/en/": ("example.net:80", "/en/", None, "allow"),
    "x://example.net/en/private/drafts/": (
        "example.net",
        "/en/private/drafts/",
        "net/en/private/drafts/",
        "block",
    ),
    "http://docs.example.net/v2/a": (
        "docs.example.net",
        "/v2/a",
        "Docs.example.net/v",
        "allow",
    ),
    "http://É.org/fr/a\nb://c": ("É.org", "/fr/a\nb://c", "org/fr/", "allow"),
    "http://tie.io/": ("tie.io", "/", "tie.io/", "block"),
    "http://b.cc/ab": ("b.cc", "/ab", "b.cc/", "allow"),
    "http://bare.io": ("bare.io", "", "bare.io", "block"),
    f"://{'a.' * 50_000}net{'/b' * 50_000}": (
        f"{'a.' * 50_000}net",
        "/b" * 50_000,
        "net/",
        "block",
    ),
}


@pytest.mark.parametrize("max_trie_rules", [100, 0])
def test_trie_and_join_both_apply_longest_matching_rule(spark, max_trie_rules):
    pages = with_conflicting_columns(
        make_df(spark, [(url,) for url in CASES] * 2, "url string"),
        "host",
        "best",
        "domain",
    )
    verdicts_df = apply_url_rules(
        pages, build_rule_table(spark, ALLOWED, BLOCKED), max_trie_rules=max_trie_rules
    )
    expected = [(url, *result, "best") for url, result in CASES.items()] * 2
    assert collect_sorted_rows(
        verdicts_df, "url", "host", "path", "rule", "verdict", "best"
    ) == collect_sorted_rows(expected)


def test_handles_empty_inputs_and_rejects_unknown_verdict(spark):
    pages = make_df(spark, [("http://example.net/",)], "url string")
    assert collect_sorted_rows(
        apply_url_rules(pages, build_rule_table(spark), default="block"),
        "rule",
        "verdict",
    ) == [(None, "block")]
    assert (
        apply_url_rules(pages.limit(0), build_rule_table(spark, block=["net/"])).count()
        == 0
    )
    with pytest.raises(Exception, match="unknown verdict: maybe"):
        apply_url_rules(
            pages, make_df(spark, [("net/", "maybe")], "rule string, verdict string")
        )
