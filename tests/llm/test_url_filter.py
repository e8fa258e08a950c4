"""Test URL parsing, rule matching and the n-gram classifier. All URLs are synthetic."""

from __future__ import annotations

import random

from claimloom.llm.jobs import URL_RULES
from claimloom.llm.url_filter import (
    UrlRule,
    apply_rules,
    classify_urls,
    train_url_model,
)
from tests.compare import rows

CASES = [
    (
        "https://WWW.Example.NET/en/A?x=/de/",
        "www.example.net",
        "/en/A",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("ftp://net/", "net", "/", "net/", "block"),
    ("http://a.org/fr/x#y://z", "a.org", "/fr/x", "org/fr/", "allow"),
    ("http://example.com/de", "example.com", "/de", None, None),
    ("http://example.net", "example.net", "", None, None),
    ("http://example.net:80/", "example.net:80", "/", None, None),
    ("x?u=://ÉX.com?/de/", "Éx.com", "", None, None),
    ("http://a\nb/c\nd" + "e" * 300_000, "a\nb", "/c\nd" + "e" * 300_000, None, None),
    ("example.net/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def make_labelled_urls(seed: int) -> list[tuple[str, str]]:
    """Generate (url, verdict) pairs, blocking only `casino` in the host or `warez` in the path."""
    rng, urls = random.Random(seed), []
    for _ in range(400):
        host, path = (
            rng.choice(["casino", "warez", "news", "shop", "wiki"]) for _ in range(2)
        )
        url = (
            f"https://{host}{rng.randrange(9999)}.example/{path}/{rng.randrange(9999)}"
        )
        urls.append((url, "block" if host == "casino" or path == "warez" else "allow"))
    return urls


def test_parses_urls_and_applies_longest_matching_rule(spark):
    pages_df = spark.createDataFrame(
        [(url, "old") for url, *_ in CASES * 2], "url string, host string"
    )
    result_df = apply_rules(pages_df, URL_RULES).select(
        "url", "host", "path", "rule", "verdict"
    )
    assert [tuple(row) for row in result_df.collect()] == CASES * 2


def test_model_classifies_unseen_urls_and_rules_take_precedence(spark):
    schema = "url string, verdict string"
    model = train_url_model(
        spark.createDataFrame([*make_labelled_urls(1), (None, None)], schema)
    )
    expected = dict(make_labelled_urls(2)) | {"https://casino1.example/help/": "allow"}
    pages_df = spark.createDataFrame([(url, None) for url in expected], schema)
    classified_df = classify_urls(
        pages_df, [UrlRule("allow", "casino1.example", "/help/")], model
    )
    assert dict(rows(classified_df, "url", "verdict")) == expected


def test_only_rules_block_urls_without_training_labels(spark):
    empty_df = spark.createDataFrame([], "url string, verdict string")
    model = train_url_model(empty_df)
    pages_df = spark.createDataFrame([case[:1] for case in CASES], "url string")
    actual = [
        (row.verdict, row.score)
        for row in classify_urls(pages_df, URL_RULES, model).collect()
    ]
    assert actual == [(case[4] or "allow", 0.5) for case in CASES]
    assert classify_urls(empty_df, [], model).collect() == []
