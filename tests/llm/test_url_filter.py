"""Tests for URL rules, URL canonicalization and Bloom filter accuracy against exact membership."""

import pytest
from pyspark.sql import functions as F

from cabinreel.llm.bloom import BlockedBloomFilter
from cabinreel.llm.url_filter import classify_urls
from cabinreel.llm.urls import canonical_url
from tests.llm.corpus import uses_python_udf, with_conflicting_columns
from tests.support import assert_rows, executed_plan, create_df


def create_urls_df(spark, urls):
    return create_df(spark, "url string", [(url,) for url in urls])


def test_longest_matching_rule_applies_with_blocklist_as_fallback(spark):
    host = "www.example.com"
    long_path = "/a" * 100_000
    expected = [
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("http://COM/", "com", "/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        (
            "https://É.Example.com/en/1#x",
            "É.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        ("https://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        (f"x://m.{host}/en/\n", f"m.{host}", "/en/\n", f"{host}/en/", "allow"),
        ("http://a.net/fr/?to=http://a.com/", "a.net", "/fr/", "net/fr/", "block"),
        ("http://a.net:80/fr/", "a.net:80", "/fr/", None, "allow"),
        ("http://a.org/bad/?ref=x", "a.org", "/bad/", None, "block"),
        ("http://a.com/bad", "a.com", "/bad", "com/", "allow"),
        (f"http://a.org{long_path}", "a.org", long_path, None, "allow"),
    ]
    pages_df = with_conflicting_columns(
        create_urls_df(spark, [row[0] for row in expected])
    ).withColumn("listed", F.lit(7))
    blocklist = [
        "https://www.a.org/bad",
        "http://a.org/bad",
        "http://a.com/bad",
        None,
        "",
    ]
    classified_df = classify_urls(pages_df, create_urls_df(spark, blocklist))
    assert_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )


def test_canonicalizes_urls(spark):
    expected = {
        "HTTP://ann@WWW.Example.org.:80": "example.org/",
        "https://example.org:8080//a/./b/../c/": "example.org:8080/a/c",
        "https://example.org/../%7e%41%2f%zz%": "example.org/~A%2F%zz%",
        "https://example.org/p?b=2&utm_source=x&&a=1&refs=1#top": "example.org/p?a=1&b=2&refs=1",
        "https://example.org/p#top?a=1": "example.org/p",
        "https:///p": None,
        None: None,
    }
    assert_rows(
        create_urls_df(spark, expected).select("url", canonical_url(F.col("url"))),
        expected.items(),
    )


@pytest.mark.parametrize("bits_per_key", [0.5, 12])
def test_bloom_false_positives_do_not_affect_classification(
    strained_spark, bits_per_key
):
    pages_df = strained_spark.range(6000).selectExpr(
        "id", "'http://a.org/' || least(id, 4000) AS url"
    )
    classified_df = classify_urls(
        pages_df, pages_df.filter("id % 4 = 0"), {}, bits_per_key
    )
    assert "ShuffledHashJoin" in executed_plan(classified_df) and not uses_python_udf(
        classified_df
    )
    assert_rows(
        classified_df.select("id", "listed"),
        [(n, n % 4 == 0 or n > 4000) for n in range(6000)],
    )


def test_bloom_filter_has_no_false_negatives_few_false_positives_and_bounded_size(
    spark,
):
    keys_df = spark.range(50_000).selectExpr("string(id) AS key")
    queries_df = spark.range(250_000).selectExpr(
        "id < 50000 AS is_key", "string(id) AS key"
    )
    probed_df = BlockedBloomFilter(keys_df).probe(queries_df, "key", "passes")
    pass_rates = dict(
        probed_df.groupBy("is_key").agg(F.expr("avg(int(passes))")).collect()
    )
    assert pass_rates[True] == 1 and pass_rates[False] < 0.01
    assert BlockedBloomFilter(keys_df, most_bytes=640).blocks == 10


def test_handles_empty_input_and_empty_blocklist(spark):
    urls_df = create_urls_df(spark, ["http://a.org/"])
    empty_df = create_urls_df(spark, [])
    assert classify_urls(empty_df, urls_df).isEmpty()
    assert_rows(
        classify_urls(urls_df, empty_df).select("listed", "verdict"), [(False, "allow")]
    )
