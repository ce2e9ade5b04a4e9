"""Test URL rules and blocklist filtering. All URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from clerkwork.llm.url_filter import (
    UrlRule,
    build_bloom_filter,
    canonical_url,
    filter_urls,
    probe_bloom_filter,
)
from tests.llm.support import get_query_plan, with_conflicting_columns
from tests.support import assert_rows, evaluate_expression

RULES = [
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "com", "/de/"),
]


def addresses(spark, urls):
    return spark.createDataFrame(list(zip(urls)), "url string")


def test_canonicalizes_url_variants(spark):
    expected = {
        "HTTPS://user@WWW.A.example:443/Path/?b=2&utm_source=x&a=1#top": "a.example/Path?a=1&b=2",
        "http://a.example.?ref=x": "a.example",
        "http://m.a.example:8080//": "m.a.example:8080",
        "http://a.example/x#?not=query": "a.example/x",
        "file:///etc": None,
        "a.example/x": None,
        None: None,
    }
    assert evaluate_expression(
        spark, canonical_url(F.col("value")), list(expected)
    ) == list(expected.values())


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    long_path = "/" + "x" * 300_000
    expected = {
        "https://M.Example.ORG/es/1?q=/#f": (
            "m.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "https://example.org/ES/1": ("example.org", "/ES/1", "org/", "allow"),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "https://listed.org/a": ("listed.org", "/a", "org/", "allow"),
        "https://example.org?/es/": ("example.org", "", None, "allow"),
        "x://com/de/://y": ("com", "/de/://y", "com/de/", "block"),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
        "http://www.listed.net/a/#b": ("www.listed.net", "/a/", None, "block"),
        f"http://listed.net{long_path}": ("listed.net", long_path, None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocklist_urls = [
        "https://listed.org/a",
        "https://listed.net/a",
        "http://listed.net/a/",
        "no scheme",
        None,
    ]
    blocklist_df = addresses(spark, blocklist_urls)
    pages_df = with_conflicting_columns(
        addresses(spark, [*expected] * 2), "host", "canonical", "block", "possible"
    )
    result_df = filter_urls(pages_df, blocklist_df, RULES).select(
        "url", "host", "path", "rule", "verdict", "block"
    )
    assert_rows(
        result_df, [(url, *outcome, "mine") for url, outcome in expected.items()] * 2
    )


@pytest.mark.parametrize("max_filter_bytes", [64, 1 << 20])
def test_join_removes_false_positives_at_any_bloom_filter_saturation(
    spark, as_if_large, capsys, max_filter_bytes
):
    pages_df = spark.range(9_000).selectExpr(
        "if(id % 3 = 0, 0, id) as n", "'http://a.example/' || n as url"
    )
    result_df = filter_urls(
        pages_df, pages_df.filter("n % 5 = 0"), max_filter_bytes=max_filter_bytes
    )
    verdict_counts_df = result_df.groupBy(F.expr("n % 5 = 0"), "verdict").count()
    assert_rows(verdict_counts_df, [(True, "block", 4_200), (False, "allow", 4_800)])
    plan = get_query_plan(result_df, capsys)
    assert "ShuffledHashJoin" in plan and "Python" not in plan


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    urls_df = spark.range(200_000).selectExpr(
        "id < 32000 as listed", "'a.example/' || id as canonical"
    )
    probed_df = probe_bloom_filter(
        urls_df, build_bloom_filter(urls_df.filter("listed"), 1_000), 1_000
    )
    hit_rates = dict(
        probed_df.groupBy("listed").agg(F.expr("avg(int(possible))")).collect()
    )
    assert hit_rates[True] == 1 and hit_rates[False] < 0.002


def test_empty_blocklist_blocks_nothing(spark):
    result_df = filter_urls(
        addresses(spark, ["http://a.example/"]), addresses(spark, [])
    )
    assert_rows(result_df.select("rule", "verdict", "listed"), [(None, "allow", False)])
