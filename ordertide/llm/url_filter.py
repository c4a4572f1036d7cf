"""URL filtering with native Spark expressions: explicit rules first, then boosted trees on lexical features."""

import string
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    count,
    get,
    greatest,
    length,
    lit,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    try_divide,
    when,
    zeroifnull,
)

from ordertide.functions.expressions import let, map_lookup
from ordertide.llm.boosting import BoostedTrees, fit_boosted_trees
from ordertide.llm.frames import (
    deterministic_sample,
    unique_column_name,
    with_struct_fields,
)
from ordertide.operators.skew import lookup_join
from ordertide.session import materialize

ALLOW, BLOCK = "allow", "block"

# Pseudo-count for smoothing each suffix's block rate towards the global rate.
_PRIOR_URLS = 20
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlModel:
    trees: BoostedTrees
    suffixes: DataFrame  # `suffix`, and `counts` of its labelled and blocked URLs
    block_rate: float


def extract_host(url: Column) -> Column:
    """Extract the text from the first `://` to `/`, `?` or `#`, lower-casing A-Z; empty if null or without `://`."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to `?` or `#`; empty if null or without `://`."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def train_url_model(
    labelled_df: DataFrame,
    url: str = "url",
    label: str = "blocked",
    *,
    max_urls: int = 50_000,
    num_trees: int = 40,
    depth: int = 3,
    learning_rate: float = 0.3,
) -> UrlModel:
    """Count suffixes over all distinct labelled URLs, and fit boosted trees on at most `max_urls` of them.

    Rows with a null URL or label are ignored. A model trained on no examples allows every URL.
    """
    train_df = labelled_df.select(
        col(url).alias("url"), col(label).cast("boolean").cast("long").alias("blocked")
    )
    train_df = materialize(train_df.dropna().distinct())
    counts = struct(count("*").alias("labelled"), F.sum("blocked").alias("blocked"))
    suffixes = materialize(
        train_df.groupBy(_extract_tld(col("url")).alias("suffix")).agg(
            counts.alias("counts")
        )
    )
    block_rate = train_df.agg(avg("blocked")).first()[0] or 0.0

    # Avoid target leakage: each of the two folds uses suffix counts computed from the other.
    join_keys = {"suffix": _extract_tld(col("url")), "half": pmod(F.hash("url"), 2)}
    other_fold = train_df.withColumns(join_keys).groupBy(
        "suffix", (1 - col("half")).alias("half")
    )
    sample = deterministic_sample(train_df, max_urls).withColumns(join_keys)
    sample = sample.join(
        other_fold.agg(counts.alias("counts")), list(join_keys), "left"
    )
    features = _url_features(col("url"), col("counts"), block_rate)
    rows = sorted(sample.select("blocked", *features.values()).collect())
    y, *values = np.array(rows, float).reshape(-1, len(features) + 1).T
    trees = fit_boosted_trees(
        dict(zip(features, values)),
        y == 1,
        trees=num_trees,
        depth=depth,
        rate=learning_rate,
    )
    return UrlModel(trees, suffixes, block_rate)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Mapping[str, str],
    url: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `rule`, the model's `block_score`, and `verdict` (allow or block).

    `rules` maps patterns like `example.org/en/` to verdicts. A rule matches its host and all subdomains by path prefix.
    The longest match applies, with ties going to the lexicographically last rule. If no rule matches, `rule` is null
    and the URL is blocked when its score is at least `threshold`. A null URL is treated as empty.

    Duplicate rows get identical results, empty input gives empty output, and existing output columns are overwritten.
    """
    if any(
        "/" not in rule or verdict not in (ALLOW, BLOCK)
        for rule, verdict in rules.items()
    ):
        raise ValueError(f"Each rule must read host/path and map to {ALLOW} or {BLOCK}")
    suffix_col, counts_col, features_col = (
        unique_column_name(pages, stem) for stem in ("suffix", "counts", "features")
    )
    url_expr = coalesce(col(url), lit(""))
    keyed_df = pages.withColumn(suffix_col, _extract_tld(url_expr))
    joined_df = lookup_join(
        keyed_df,
        model.suffixes.toDF(suffix_col, counts_col),
        [suffix_col],
        stored_table=True,
    )
    features = (
        expr.alias(name)
        for name, expr in _url_features(
            url_expr, col(counts_col), model.block_rate
        ).items()
    )
    fields = struct(
        extract_host(url_expr).alias("host"),
        extract_path(url_expr).alias("path"),
        struct(*features).alias(features_col),
    )
    scored_df = with_struct_fields(joined_df, fields).withColumns(
        {
            "rule": _match_longest_rule(rules),
            "block_score": model.trees.probability(col(features_col)),
        }
    )
    model_verdict = when(col("block_score") >= threshold, BLOCK).otherwise(ALLOW)
    verdict = coalesce(map_lookup(col("rule"), rules), model_verdict)
    return scored_df.withColumn("verdict", verdict).drop(
        suffix_col, counts_col, features_col
    )


def _match_longest_rule(rules: Mapping[str, str]) -> Column:
    def matches_url(rule: Column) -> Column:
        host = substring_index(rule, "/", 1)
        host_matches = concat(lit("."), "host").endswith(concat(lit("."), host))
        return host_matches & col("path").startswith(substr(rule, length(host) + 1))

    longest_first = sorted(rules, key=lambda rule: (len(rule), rule), reverse=True)
    return get(F.filter(lit(longest_first).cast("array<string>"), matches_url), 0)


def _extract_tld(url: Column) -> Column:
    """Extract the last label of the host, excluding any port."""
    return substring_index(
        regexp_replace(extract_host(url), r"\.?(:[0-9]*)?\z", ""), ".", -1
    )


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy in bits per character."""

    def compute_entropy(value: Column) -> Column:
        def char_probability(character: Column) -> Column:
            return try_divide(
                length(value) - length(replace(value, character)), length(value)
            )

        probs = transform(array_distinct(split(value, "")), char_probability)
        return aggregate(
            probs, lit(0.0), lambda acc, p: acc - coalesce(p * log2(p), lit(0.0))
        )

    return let(text, compute_entropy)


def _url_features(
    url: Column, suffix_counts: Column, block_rate: float
) -> dict[str, Column]:
    host, path, query = (
        extract_host(url),
        extract_path(url),
        regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1),
    )
    num_labelled = zeroifnull(suffix_counts["labelled"])
    num_blocked = zeroifnull(suffix_counts["blocked"])

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / greatest(length(text), lit(1))

    return {
        "length": length(url),
        "host_length": length(host),
        "host_labels": count_matches(host, "[^.]+"),
        "host_hyphens": count_matches(host, "-"),
        "host_digit_ratio": digit_ratio(host),
        "host_entropy": _entropy(host),
        "path_length": length(path),
        "depth": count_matches(path, "[^/]+"),
        "digit_ratio": digit_ratio(url),
        "entropy": _entropy(url),
        "escapes": count_matches(url, "%[0-9A-Fa-f]{2}"),
        "parameters": count_matches(query, "[^&]+"),
        "query_length": length(query),
        "suffix_length": length(_extract_tld(url)),
        "suffix_is_known": (num_labelled > 0).cast("int"),
        "suffix_block_rate": (num_blocked + _PRIOR_URLS * block_rate)
        / (num_labelled + _PRIOR_URLS),
    }
