"""Test URL rule matching against a brute-force reference. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from claimlake.llm import url_filter
from claimlake.llm.prefix_sweep import with_prefix_stack
from claimlake.llm.url_filter import CRAWL_RULES, apply_url_rules, build_rule_table
from claimlake.sources.scratch import materialize
from tests.llm.support import lower_ascii, table, with_conflicting_columns
from tests.support import assert_matches_sql, collect_sorted_rows, collect_sorted_values


def create_pages_df(spark, rows):
    return with_conflicting_columns(table(spark, "page_id bigint, url string", rows))


def judge(url, rules):
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    host, matches = lower_ascii(host), []
    for rule, verdict in rules.items():
        rule_host = rule.partition("/")[0]
        if f".{host}".endswith(f".{rule_host}") and path.startswith(
            rule[len(rule_host) :]
        ):
            matches.append((len(rule), len(rule_host), rule, verdict))
    return host, path, *max(matches, default=(None, "allow"))[-2:]


def test_edge_case_urls_get_expected_verdicts(spark, no_python):
    cases = [
        (
            "http://a.example.net/en/1?x=/de/",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://EXAMPLE.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        (
            "https://example.com/de/#top",
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        ("https://example.com/de", "example.com", "/de", None, "allow"),
        ("https://net?q=/", "net", "", None, "allow"),
        ("https://planet/", "planet", "/", None, "allow"),
        ("https://x.net:80/", "x.net:80", "/", None, "allow"),
        ("ftp://Ä.org/fr/\né?u=http://x.net/", "Ä.org", "/fr/\né", "org/fr/", "allow"),
        ("http://" + "a." * 5000 + "net/", "a." * 5000 + "net", "/", "net/", "block"),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = create_pages_df(
        spark, [(page_id, case[0]) for page_id, case in enumerate(cases)]
    )
    verdicts_df = materialize(
        apply_url_rules(pages_df, build_rule_table(spark, CRAWL_RULES))
    )
    assert collect_sorted_rows(verdicts_df) == [
        (page_id, *case[1:]) for page_id, case in enumerate(cases)
    ]


def test_nested_rules_apply_across_partitions(spark, as_if_large):
    rng = random.Random(3)

    def generate_host_path():
        host = ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 4)))
        return host + "/" + "".join(rng.choices("xy/", k=rng.randint(0, 5)))

    rules = {
        generate_host_path(): rng.choice(["allow", "block"]) for _ in range(300)
    } | {"a.b": "block"}
    urls = [f"http://{generate_host_path()}" for _ in range(1000)] + [
        "http://b.a.b/xy"
    ] * 500
    verdicts_df = apply_url_rules(
        create_pages_df(spark, enumerate(urls)), build_rule_table(spark, rules)
    )
    assert collect_sorted_rows(verdicts_df) == [
        (page_id, *judge(url, rules)) for page_id, url in enumerate(urls)
    ]


def test_prefix_sweep_spreads_skewed_key_across_partitions(spark, as_if_large):
    keys_df = spark.range(8000).selectExpr("id", "'hot' AS key")
    prefixes_df = table(
        spark, "key string, entry int", [("h", 1), ("hot", 2), ("hotter", 3)]
    )
    result_df = with_prefix_stack(keys_df, prefixes_df).withColumn(
        "task", F.spark_partition_id()
    )
    partition_counts = collect_sorted_rows(
        result_df.groupBy("task", "stack").count(), "stack", "count"
    )
    assert all(stack == [1, 2] and count < 2000 for stack, count in partition_counts)


def test_handles_duplicates_nulls_and_empty_tables(spark):
    rules = [("X.org/", "allow"), ("x.org/", "block"), (None, "block"), ("org/", None)]
    rules = table(spark, "rule string, verdict string", rules)
    pages_df = create_pages_df(
        spark, [(1, "a://x.org/"), (1, "a://x.org/"), (None, "a://y.org/")]
    )
    verdicts_df = apply_url_rules(pages_df, rules)
    assert collect_sorted_rows(verdicts_df, "page_id", "verdict") == [
        (None, "allow"),
        (1, "block"),
        (1, "block"),
    ]
    assert (
        collect_sorted_values(
            apply_url_rules(pages_df, build_rule_table(spark, {}), "block"), "verdict"
        )
        == ["block"] * 3
    )
    assert collect_sorted_rows(apply_url_rules(create_pages_df(spark, []), rules)) == []


def test_rejects_unknown_verdict(spark):
    with pytest.raises(Exception, match="Neither allow nor block: maybe"):
        apply_url_rules(
            create_pages_df(spark, []), build_rule_table(spark, {"org/": "maybe"})
        )


def test_sample_page_verdicts_match_sql(spark, small_data):
    verdicts_df = url_filter.page_verdicts(spark, small_data)
    assert_matches_sql(verdicts_df, small_data, url_filter.PAGE_VERDICTS_SQL)
