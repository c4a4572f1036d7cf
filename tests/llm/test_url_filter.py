"""All URLs in these tests are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, struct

from ordertide.llm.boosting import fit_boosted_trees
from ordertide.llm.url_filter import _entropy, classify_urls, train_url_model
from tests.llm.corpus import uses_python_udf, with_conflicting_columns
from tests.support import to_multiset, collect_dicts, make_df

LABELLED_SCHEMA = "url string, blocked boolean"
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/de/": "block",
}


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "https://WWW.Example.ORG/es/a?x=/en/#y": (
            "www.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/19": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/19": ("example.org", "/EN/19", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "a://É.com/de/\n://b/c": ("É.com", "/de/\n://b/c", "com/de/", "block"),
        "://com/de/"
        + "long/" * 50_000: ("com", "/de/" + "long/" * 50_000, "com/de/", "block"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = with_conflicting_columns(
        make_df(spark, [(url,) for url in cases] * 2, "url string"),
        "host",
        "rule",
        "_suffix",
    )
    untrained_model = train_url_model(
        make_df(spark, [(None, True), ("http://a.b/", None)], LABELLED_SCHEMA)
    )
    classified_df = classify_urls(pages_df, untrained_model, RULES).select(
        "url", "host", "path", "rule", "verdict", "_suffix"
    )
    assert to_multiset(classified_df) == to_multiset(
        [(url, *expected, "extra") for url, expected in cases.items()] * 2
    )
    assert classify_urls(pages_df.limit(0), untrained_model, {}).count() == 0


def test_model_learns_lexical_and_suffix_features_and_rules_take_precedence(
    spark, either_scale
):
    rng = random.Random(0)

    def make_labelled_url() -> tuple[str, bool]:
        domain = "".join(rng.choices("aeinrst", k=rng.randint(4, 12)))
        page_id = rng.randrange(10**4)
        return rng.choice(
            [
                *[
                    (f"https://{domain}.{suffix}/news/{page_id}", False)
                    for suffix in ("org", "net", "com")
                ],
                (f"https://{domain}.bad/news/{page_id}", True),
                (f"https://{rng.getrandbits(40)}.org/news/{page_id}", True),
                (f"https://{domain}.net/news/{page_id}?a=1&b=2&c=3&d=4", True),
            ]
        )

    train_df, held_out_df = (
        make_df(spark, [make_labelled_url() for _ in range(600)], LABELLED_SCHEMA)
        for _ in range(2)
    )
    model = train_url_model(train_df, max_urls=400)
    classified_df = classify_urls(held_out_df, model, {"org/": "allow"})
    rows = collect_dicts(classified_df)
    assert (
        np.mean([(row["block_score"] >= 0.5) == row["blocked"] for row in rows]) > 0.98
    )
    assert all(
        (row["verdict"] == "block") == (row["block_score"] >= 0.5 and not row["rule"])
        for row in rows
    )
    assert not uses_python_udf(classified_df)


def test_boosting_learns_feature_interaction(spark):
    a, b = np.random.default_rng(0).random((2, 2_000))
    model = fit_boosted_trees(
        {"a": a, "b": b}, (a > 0.4) ^ (b > 0.6), trees=30, depth=2, rate=0.5
    )
    corners_df = make_df(
        spark, [(0.1, 0.1), (0.1, 0.9), (0.9, 0.1), (0.9, 0.9)], "a double, b double"
    )
    probabilities = [
        row[0]
        for row in corners_df.select(model.probability(struct("a", "b"))).collect()
    ]
    assert probabilities == pytest.approx([0, 1, 1, 0], abs=0.05)


def test_entropy_and_malformed_rule(spark):
    urls_df = make_df(spark, [("",), ("aaa",), ("abab",), ("ab😀d",)], "url string")
    assert [
        row[0] for row in urls_df.select(_entropy(col("url"))).collect()
    ] == pytest.approx([0, 0, 1, 2])
    with pytest.raises(ValueError, match="host/path"):
        classify_urls(urls_df, None, {"org": "allow"})
