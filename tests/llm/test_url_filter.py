"""Tests for URL filtering. All URLs are synthetic."""

import random
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from hireledger.llm import bloom_cascade
from hireledger.llm.bloom_cascade import BloomCascade
from hireledger.llm.queries import URL_RULES, url_verdicts
from hireledger.llm.sql import URL_VERDICTS
from hireledger.llm.url_filter import apply_url_rules, create_rule_table
from tests.comparison import assert_same_rows, to_sorted_rows
from tests.llm.corpus import table, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string"
URL_EDGE_CASES = {
    "https://A.Example.NET/en/X?q=/de/#f": (
        "a.example.net",
        "/en/X",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://example.net": ("example.net", "", None, "allow"),
    "http://example.net?/en/": ("example.net", "", None, "allow"),
    "http://internet/": ("internet", "/", None, "allow"),
    "http://example.net:80/": ("example.net:80", "/", None, "allow"),
    "http://example.com/de": ("example.com", "/de", None, "allow"),
    "x://..example.com/de/\nb://c": (
        "..example.com",
        "/de/\nb://c",
        "example.com/de/",
        "block",
    ),
    "://É.org/fr/"
    + "a" * 100_000: ("É.org", "/fr/" + "a" * 100_000, "org/fr/", "allow"),
    "http:///net/": ("", "/net/", None, "allow"),
    "example.net/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


@pytest.fixture(params=["filters", "joins"])
def either_route(request, monkeypatch):
    """Run with Bloom filters, then with the join fallback for rule lists too large for the filters or a broadcast."""
    if request.param == "joins":
        monkeypatch.setattr(bloom_cascade, "MAX_FILTER_BYTES", 0)
        request.getfixturevalue("as_if_huge")


def test_handles_edge_case_urls_duplicates_and_conflicting_columns(spark, either_route):
    pages = with_conflicting_columns(
        table(spark, [(None, url) for url in URL_EDGE_CASES] * 2, PAGE_SCHEMA)
    )
    result_df = apply_url_rules(
        pages.withColumn("rule", F.lit(1)), create_rule_table(spark, URL_RULES)
    )
    assert result_df.columns == [*pages.columns, "rule", "host", "path", "verdict"]
    expected = [(url, *outcome) for url, outcome in URL_EDGE_CASES.items()]
    assert_same_rows(
        result_df.select("url", "host", "path", "rule", "verdict"), expected * 2
    )


def test_bloom_cascade_is_exact_with_few_bits_per_key(spark):
    universe = spark.range(3_000).selectExpr(
        "string(id) AS key", "id % 7 = 0 AS listed"
    )
    cascade = BloomCascade.build(universe.filter("listed"), universe, bits_per_key=4)
    assert len(cascade.filters) >= 4
    assert universe.filter(cascade.contains(F.col("key")) != F.col("listed")).isEmpty()


def test_random_rules_match_brute_force(spark, either_route):
    rng = random.Random(3)

    def generate_host_and_path(num_labels, num_segments):
        return ".".join(rng.choices("abcd", k=num_labels)), "/" + "/".join(
            rng.choices("xyz", k=num_segments)
        )

    rules = {
        generate_host_and_path(rng.randint(1, 3), rng.randint(0, 2)): rng.choice(
            ["allow", "block"]
        )
        for _ in range(60)
    }
    pages = [
        generate_host_and_path(rng.randint(1, 4), rng.randint(0, 3)) for _ in range(400)
    ]
    expected = []
    for page_id, (host, path) in enumerate(pages):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        expected.append(
            (
                page_id,
                longest_match and "".join(longest_match),
                rules.get(longest_match, "block"),
            )
        )
    urls = table(
        spark,
        [
            (page_id, f"http://{host}{path}")
            for page_id, (host, path) in enumerate(pages)
        ],
        PAGE_SCHEMA,
    )
    rules_df = create_rule_table(
        spark, [(*rule, verdict) for rule, verdict in rules.items()]
    )
    result_df = apply_url_rules(urls, rules_df, default="block", bits_per_key=6)
    assert_same_rows(result_df.select("page_id", "rule", "verdict"), expected)


def test_handles_edge_case_rules_and_empty_inputs(spark, either_route):
    pages = table(
        spark,
        [(1, "http://a.com"), (2, "http://b.com/x/1"), (3, "http://c.com/")],
        PAGE_SCHEMA,
    )
    rules = [
        ("A.com", None, "block"),
        ("b.com", "x", "allow"),
        ("b.com", "/x", "block"),
    ]
    rules += [(None, "/", "block"), ("", "/", "block"), ("c.com", "/", None)]
    verdicts = to_sorted_rows(
        apply_url_rules(pages, create_rule_table(spark, rules)).select(
            "page_id", "rule", "verdict"
        )
    )
    assert verdicts == [
        (1, "a.com", "block"),
        (2, "b.com/x", "block"),
        (3, None, "allow"),
    ]
    assert (
        to_sorted_rows(
            apply_url_rules(pages, create_rule_table(spark, [])).select(
                "rule", "verdict"
            )
        )
        == [(None, "allow")] * 3
    )
    assert (
        apply_url_rules(
            table(spark, [], PAGE_SCHEMA), create_rule_table(spark, rules)
        ).collect()
        == []
    )


def test_rejects_list_exceeding_max_filter_size(spark, monkeypatch):
    monkeypatch.setattr(bloom_cascade, "MAX_FILTER_BYTES", 100)
    with pytest.raises(ValueError, match="divide the list"):
        BloomCascade.build(spark.range(100).toDF("key"), spark.range(1).toDF("key"))


def test_sample_matches_sql_without_joins_shuffles_or_python_udfs(
    spark, sample_dir, capsys
):
    verdicts = url_verdicts(spark, sample_dir)
    verdicts.explain()
    assert not re.search("Join|Exchange|Python|Arrow|html", capsys.readouterr().out)
    expected = duckdb.read_parquet(f"{sample_dir}/pages.parquet").query(
        "pages", URL_VERDICTS
    )
    assert_same_rows(verdicts, expected.fetchall())
