"""Test URL canonicalization and filtering. All URLs are synthetic."""

import random

from pyspark.sql import functions as F

from inktrail.llm.expected import URL_VERDICTS_SQL
from inktrail.llm.prefix_join import join_prefixes
from inktrail.llm.queries import URL_RULES, url_verdicts
from inktrail.llm.urls import (
    ALLOW,
    BLOCK,
    canonical_url,
    drop_blocked_pages,
    evaluate_url_rules,
)
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import assert_equals_sql, with_conflicting_columns

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"

EXTRA_RULES = [
    ("A.test", None, ALLOW),
    ("a.test", "", BLOCK),
    ("a.test", "/x", BLOCK),
    ("b.a.test", "", ALLOW),
    ("test", "/a/long/path", ALLOW),
    (None, "/", BLOCK),
    ("example.org", "/", None),
]

# URLs mapped to their expected (host, path, matched rule, verdict).
CASES = {
    None: ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    "example.net/x": ("", "", None, ALLOW),
    "file:///etc": ("", "/etc", None, ALLOW),
    "http://example.net": ("example.net", "", None, ALLOW),
    "http://net/": ("net", "/", "net/", BLOCK),
    "HTTP://É.Example.NET/en/A?b#c": (
        "É.example.net",
        "/en/A",
        "example.net/en/",
        ALLOW,
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
    "http://example.network/": ("example.network", "/", None, ALLOW),
    "http://example.org?u=http://a.net/": ("example.org", "", None, ALLOW),
    "http://example.org/fr/"
    + "é" * 9000: ("example.org", "/fr/" + "é" * 9000, "org/fr/", ALLOW),
    "http://a.test#/x": ("a.test", "", "a.test", BLOCK),
    "http://b.a.test/x": ("b.a.test", "/x", "b.a.test", ALLOW),
    "http://a.test/a/long/path": ("a.test", "/a/long/path", "test/a/long/path", ALLOW),
}

# URLs mapped to their canonical form and the expected verdict for that form.
URL_VARIANTS = {
    None: ("", ALLOW),
    "example.net/": ("", ALLOW),
    "http://example.net": ("://example.net/", BLOCK),
    "https://a.org@b@Example.NET.:8080?q": ("://example.net/", BLOCK),
    "http://example.net@example.org/": ("://example.org/", ALLOW),
    "http://example%2Ecom/%64%65/x": ("://example.com/de/x", BLOCK),
    "http://example.com/../en/.././de/x/..": ("://example.com/de/", BLOCK),
    "http://example.net/en/%2e%2e/x": ("://example.net/x", BLOCK),
    "http://example.net:80/en/.a/...": ("://example.net/en/.a/...", ALLOW),
    "http://example.com/de%2Fé+%2564%zz%": ("://example.com/de%2Fé+%2564%zz%", ALLOW),
    "http://[::1]:80/a//b": ("://[::1]/a//b", ALLOW),
    "http://example.com" + "/a/.." * 5000 + "/de/": ("://example.com/de/", BLOCK),
}


def test_prefix_join_finds_all_prefixes_and_splits_hot_key(spark):
    rng = random.Random(11)
    keys = [
        "".join(rng.choices("ab\x00\uffff🖊", k=rng.randrange(5))) for _ in range(500)
    ]
    prefixes, keys = sorted({"", "a", "ab", "abb", *keys[:150]}), keys + ["abb"] * 1500
    joined = join_prefixes(
        make_df(spark, "item int, key string", enumerate(keys)),
        make_df(spark, "key string, value string", zip(prefixes, prefixes)),
    )
    expected = [
        (n, list(filter(key.startswith, prefixes))) for n, key in enumerate(keys)
    ]
    assert collect_sorted(joined) == expected
    assert (
        joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 900
    )


def test_longest_matching_rule_takes_precedence(spark):
    rows = [*enumerate(CASES), (0, None), (None, None)]
    pages = with_conflicting_columns(make_df(spark, PAGES, rows))
    verdicts = evaluate_url_rules(
        pages, make_df(spark, RULES, [*URL_RULES, *EXTRA_RULES])
    )
    expected = [(n, *result) for n, result in enumerate(CASES.values())]
    assert collect_sorted(verdicts) == [(None, *CASES[None]), *expected]


def test_handles_empty_pages_or_rules(spark):
    pages = make_df(spark, PAGES, [(1, "http://a.net/")])
    rules = make_df(spark, RULES, URL_RULES)
    assert collect_sorted(evaluate_url_rules(pages, rules.limit(0), BLOCK)) == [
        (1, "a.net", "/", None, BLOCK)
    ]
    assert evaluate_url_rules(pages.limit(0), rules).isEmpty()


def test_canonicalizes_url_variants(spark):
    pages = make_df(spark, PAGES, enumerate(URL_VARIANTS))
    expected = [
        (n, canonical) for n, (canonical, _) in enumerate(URL_VARIANTS.values())
    ]
    assert (
        collect_sorted(pages.withColumn("url", canonical_url(F.col("url")))) == expected
    )


def test_url_variants_cannot_bypass_block_rules(spark):
    rows = [(0, None), *enumerate(URL_VARIANTS)]
    rules = make_df(spark, RULES, URL_RULES)
    pages = with_conflicting_columns(make_df(spark, PAGES, rows)).withColumn(
        "address", F.lit(1)
    )
    allowed = drop_blocked_pages(pages, rules)
    assert allowed.columns == pages.columns
    assert collect_sorted(allowed, "page_id", "url") == [
        row for row in rows if URL_VARIANTS[row[1]][1] == ALLOW
    ]
    assert drop_blocked_pages(pages, rules.limit(0), BLOCK).isEmpty()
    assert drop_blocked_pages(pages.limit(0), rules).isEmpty()


def test_sample_pages_match_reference_sql(spark, data_dir):
    assert_equals_sql(
        url_verdicts(spark, data_dir), data_dir, "pages", URL_VERDICTS_SQL
    )
