"""Tests for the Bloom filter cascade and URL rules against a brute-force reference. All hosts are synthetic."""

import itertools
import re

import pytest
from pyspark.sql.functions import array, col

from tests.llm import corpus
from tickloom.llm import queries
from tickloom.llm.bloom_cascade import BloomCascade, CascadeTooLarge
from tickloom.llm.url_filter import classify_urls

RULE_COLUMNS = "host string, path string, verdict string"


def expected_rule_match(url, rules, default="allow"):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matches = [
        (len(domain + (prefix or "")), verdict, len(domain), domain + (prefix or ""))
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix or "")
    ]
    _, verdict, _, rule = max(matches, default=(0, default, 0, None))
    return host, path, rule, verdict


def make_pages_df(spark, urls):
    return corpus.with_conflicting_columns(
        spark.createDataFrame(list(enumerate(urls)), "row long, url string")
    )


def test_undersized_cascade_is_exact_over_key_universe(spark):
    universe_df = spark.range(20_000).select(col("id").cast("string").alias("key"))
    cascade = BloomCascade.build(
        universe_df.where("key % 7 = 0"), universe_df, universe_size=1
    )
    assert len(cascade.levels) >= 3
    actual = universe_df.select("key", cascade.contains_each(array("key"))[0]).collect()
    assert all(is_member == (int(key) % 7 == 0) for key, is_member in actual)


@pytest.mark.parametrize("settings, joins", [({}, False), ({"max_bytes": 0}, True)])
def test_classification_matches_brute_force_and_joins_only_if_cascade_is_too_large(
    spark, settings, joins
):
    rules = [
        *queries.URL_RULES * 2,
        ("test", None, "allow"),
        ("a.test", "/", "allow"),
        ("test", "/en", "block"),
    ]
    hosts = [
        "",
        *"example.org A.B.Example.ORG badexample.org org org. x.com x.com:80 a.test É.org".split(),
    ]
    paths = [
        "",
        "/de\n/",
        *"/ /es/ /ES/ /en/1 /en/2 /en/12?q=/de/ ?/es/ #/fr/ /fr/é /de/a://b".split(),
    ]
    urls = [f"https://{host}{path}" for host, path in itertools.product(hosts, paths)]
    urls += [
        None,
        "",
        "example.org/es/",
        "://",
        urls[2],
        f"http://{'a.' * 50_000}example.org/es/{'b' * 100_000}",
    ]
    classified_df = classify_urls(
        make_pages_df(spark, urls),
        spark.createDataFrame(rules, RULE_COLUMNS),
        default="block",
        **settings,
    )
    actual = [
        (row["host"], row["path"], row["rule"], row["verdict"])
        for row in corpus.collect_in_row_order(classified_df)
    ]
    assert actual == [expected_rule_match(url, rules, "block") for url in urls]
    assert (
        bool(
            re.search(
                "Join|Exchange",
                classified_df._jdf.queryExecution().executedPlan().toString(),
            )
        )
        == joins
    )


def test_rules_with_varied_host_depths_and_path_lengths_match_brute_force(spark):
    url_shapes = list(itertools.product(range(5), range(120)))
    rules = [
        ("a." * depth + "test", "/" + "é" * length, "block")
        for depth, length in url_shapes
        if length % 3 == depth % 3
    ]
    urls = [
        f"https://{'a.' * depth}test/{'é' * length}" for depth, length in url_shapes
    ]
    classified_df = classify_urls(
        make_pages_df(spark, urls), spark.createDataFrame(rules, RULE_COLUMNS)
    )
    actual = [
        (row["host"], row["path"], row["rule"], row["verdict"])
        for row in corpus.collect_in_row_order(classified_df)
    ]
    assert actual == [expected_rule_match(url, rules) for url in urls]


@pytest.mark.parametrize(
    "urls, rules", [([], queries.URL_RULES), (["http://example.org/es/"], [])]
)
def test_empty_tables(spark, urls, rules):
    classified_df = classify_urls(
        make_pages_df(spark, urls), spark.createDataFrame(rules, RULE_COLUMNS)
    )
    assert [
        tuple(row) for row in classified_df.select("rule", "verdict").collect()
    ] == [(None, "allow")] * len(urls)


@pytest.mark.parametrize(
    "rule",
    [
        (None, "/", "allow"),
        ("org", "es", "block"),
        ("org", "/", "maybe"),
        ("a/b", "", "allow"),
    ],
)
def test_rejects_malformed_rules(spark, rule):
    with pytest.raises(ValueError, match="Each rule needs"):
        classify_urls(
            make_pages_df(spark, []), spark.createDataFrame([rule], RULE_COLUMNS)
        )


def test_rejects_oversized_cascade(spark):
    keys_df = spark.range(1000).select(col("id").cast("string"))
    with pytest.raises(CascadeTooLarge, match="more than 100 bytes"):
        BloomCascade.build(keys_df, keys_df, universe_size=1000, max_bytes=100)


def test_empty_input_returns_no_rows_with_oversized_rule_list(spark):
    rules_df = spark.createDataFrame(queries.URL_RULES, RULE_COLUMNS)
    assert (
        classify_urls(make_pages_df(spark, []), rules_df, max_bytes=0)
        .select("rule", "verdict")
        .collect()
        == []
    )


def test_report_matches_brute_force(spark, sample):
    assert [
        tuple(row.values())
        for row in corpus.collect_sorted_by_id(queries.url_verdicts(spark, sample))
    ] == [
        (page["page_id"], *expected_rule_match(page["url"], queries.URL_RULES))
        for page in corpus.read_sorted_rows(sample, "pages")
    ]
