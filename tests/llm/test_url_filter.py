"""Tests for URL filtering. All hosts and rules are synthetic."""

import random
import re

from pyspark.sql.functions import lit

from lakemirror.llm import jobs, jobs_sql
from lakemirror.llm.url_filter import RULES_SCHEMA, apply_url_rules
from tests.support.rows import assert_matches_sql, assert_rows


def judge(spark, pages, rules, **options):
    conflicting_columns = dict.fromkeys(
        ["host", "path", "rule", "verdict", "key"], lit("extra")
    )
    pages_df = spark.createDataFrame(pages, "page_id long, url string").withColumns(
        conflicting_columns
    )
    return apply_url_rules(
        pages_df, spark.createDataFrame(rules, RULES_SCHEMA), **options
    )


def brute_force(page_id, url, rules):
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return page_id, host, path, *max(matching_rules, default=(0, 0, None, "block"))[2:]


def test_job_matches_reference_sql(spark, sample_lake):
    assert_matches_sql(
        jobs.url_verdicts(spark, sample_lake), sample_lake, jobs_sql.URL_VERDICTS
    )


def test_edge_case_urls(spark):
    long_path = "/es/" + "x" * 100_000
    cases = {
        "https://WWW.Example.com/en/1?x=/fr/#y": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "https://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://example.com?to=http://a.net/es/": ("example.com", "", None, "allow"),
        "://net/fr/\n": ("net", "/fr/\n", "net/fr/", "block"),
        "http://É.planet/es/": ("É.planet", "/es/", None, "allow"),
        f"http://a.net{long_path}": ("a.net", long_path, "net/es/", "block"),
        "a.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [*enumerate(cases), *enumerate(cases), (None, "")]
    rules = [
        *jobs.URL_RULES,
        (None, "/", "block"),
        ("", "", "block"),
        ("planet", "/", None),
    ]
    assert_rows(
        judge(spark, pages, rules), [(page_id, *cases[url]) for page_id, url in pages]
    )


def test_nested_rules_match_brute_force_across_partitions_with_skewed_url(
    spark, as_if_large
):
    rng = random.Random(5)

    def random_host(max_labels):
        return ".".join(
            rng.choices(
                ["a", "ab", "a-b", "b", "é", "🙂"], k=rng.randint(1, max_labels)
            )
        )

    def random_path(max_segments):
        return "".join(
            rng.choices(
                ["/", "/a", "/b", "/\U0010ffff"], k=rng.randint(0, max_segments)
            )
        )

    rules = [
        (random_host(3), random_path(3), rng.choice(["allow", "block"]))
        for _ in range(400)
    ]
    pages = list(
        enumerate(
            [f"http://{random_host(4)}{random_path(5)}" for _ in range(2000)]
            + ["http://a.b/a"] * 1000
        )
    )
    assert_rows(
        judge(spark, pages, rules, default="block"),
        [brute_force(*page, rules) for page in pages],
    )


def test_handles_empty_rules_and_empty_pages(spark):
    assert_rows(judge(spark, [(1, "http://a/b")], []), [(1, "a", "/b", None, "allow")])
    assert judge(spark, [], jobs.URL_RULES).isEmpty()
