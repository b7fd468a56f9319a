"""Tests for trie-based URL matching against a brute-force check of every rule on every URL."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from eventweir.llm import queries
from eventweir.llm.urls import TRIE_CHARS, Rule, drop_blocked, classify_urls
from tests.llm.texts import run_reference_sql
from tests.support import create_arrow_table, assert_same_rows, create_df, collect_rows

PAGES_SCHEMA = "page_id bigint, url string"
EDGE_CASE_URLS = {
    None: ("", "", None, "allow"),
    "example.net/en/": ("", "", None, "allow"),
    "://": ("", "", None, "allow"),
    "http://net": ("net", "", None, "allow"),
    "http://internet/": ("internet", "/", None, "allow"),
    "HTTP://A.Example.NET/en/?q=/x": (
        "a.example.net",
        "/en/",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://example.net/en#/": ("example.net", "/en", "net/", "block"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "x?y://É.example.com/de/\n://z": (
        "É.example.com",
        "/de/\n://z",
        "example.com/de/",
        "block",
    ),
    "http://example.com?/de/": ("example.com", "", None, "allow"),
}


def test_parses_and_classifies_edge_case_urls(spark):
    pages = [
        *enumerate(EDGE_CASE_URLS),
        (None, "ftp://org/fr/"),
        (None, "ftp://org/fr/"),
    ]
    expected = [
        (page_id, *EDGE_CASE_URLS.get(url, ("org", "/fr/", "org/fr/", "allow")))
        for page_id, url in pages
    ]
    assert_same_rows(
        collect_rows(
            classify_urls(create_df(spark, PAGES_SCHEMA, pages), queries.URL_RULES)
        ),
        expected,
    )
    assert_same_rows(
        run_reference_sql(
            "url_verdicts", pages=create_arrow_table(PAGES_SCHEMA, pages)
        ),
        expected,
    )


@pytest.mark.parametrize(
    "trie_chars", [TRIE_CHARS, 200], ids=["one_trie", "several_tries"]
)
def test_longest_matching_rule_takes_precedence(spark, trie_chars):
    rng = random.Random(13)

    def generate_address(max_segments: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_segments)))
        return host, "".join(
            rng.choices(["/", "/x", "/xy", "/.a"], k=rng.randrange(max_segments + 1))
        )

    rules = [
        Rule(rng.choice(["allow", "block"]), *generate_address(3)) for _ in range(90)
    ]
    addresses = [generate_address(4) for _ in range(2_000)]
    expected = []
    for page_id, (host, path) in enumerate(addresses):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule.host), len(rule.path), rule.verdict == "block"),
            default=None,
        )
        expected.append(
            (
                page_id,
                host,
                path,
                best_rule and best_rule.host + best_rule.path,
                best_rule.verdict if best_rule else "block",
            )
        )
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(n, f"https://{host}{path}") for n, (host, path) in enumerate(addresses)],
    )
    assert_same_rows(
        collect_rows(classify_urls(pages_df, rules, "block", trie_chars)), expected
    )


def test_filter_preserves_columns_with_conflicting_names(spark):
    rows = [
        (1, "http://a.net/", "x", "y", "z"),
        (2, "http://a.com/", "x", None, "z"),
        (2, None, None, "y", "z"),
    ]
    pages_df = create_df(
        spark, f"{PAGES_SCHEMA}, host string, best string, row string", rows
    )
    assert_same_rows(collect_rows(drop_blocked(pages_df, queries.URL_RULES)), rows[1:])
    assert_same_rows(collect_rows(drop_blocked(pages_df, [])), rows)
    assert collect_rows(classify_urls(pages_df.limit(0), queries.URL_RULES)) == []


def test_non_canonical_urls_do_not_bypass_filter(spark):
    urls = [
        "http://a.net:80/",
        "http://a.net./",
        "http://a.net",
        "http://a.com@a.net.:/",
        "http://a.net@a.com/",
    ]
    assert collect_rows(
        drop_blocked(create_df(spark, PAGES_SCHEMA, enumerate(urls)), queries.URL_RULES)
    ) == [(4, urls[4])]


def test_classifies_very_long_url(spark):
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(1, f"http://{'a.' * 100_000}example.com/de/{'b/' * 100_000}")],
    )
    assert collect_rows(
        classify_urls(pages_df, queries.URL_RULES).select("rule", "verdict")
    ) == [("example.com/de/", "block")]


@pytest.mark.parametrize(
    "parts", [("deny", "a", "/"), ("block", "", "/"), ("block", "a", "x")]
)
def test_invalid_rule_raises_on_construction(parts):
    with pytest.raises(ValueError):
        Rule(*parts)


def test_job_matches_reference_sql(spark, larger_dir):
    expected = run_reference_sql(
        "url_verdicts", pages=pq.read_table(f"{larger_dir}/pages.parquet")
    )
    assert_same_rows(collect_rows(queries.url_verdicts(spark, larger_dir)), expected)
