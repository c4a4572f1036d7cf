import random
from collections import Counter

import numpy as np
from pyspark.sql.functions import avg, col

from ordertide.llm import queries
from ordertide.llm.decision_lists import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from ordertide.llm.quality import apply_quality_rules, learn_quality_rules
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    uses_python_udf,
    store,
    with_conflicting_columns,
    words,
)
from tests.support import to_multiset, collect_dicts, make_df, read_table_rows

LABEL_SCHEMA = "doc_id long, quality int"


def reference_statistics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(tokens) < 10 or 100 * n_repeated > 20 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
        not failed,
    )


def test_statistics_match_reference_and_empty_labels_yield_no_rules(
    spark, small_data, tmp_path
):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "b\n", "\n", "#\t", "😀\r"]
    fuzzed_texts = [
        "".join(rng.choices(fragments, k=rng.randint(3, 60))) for _ in range(500)
    ]
    long_texts = ["again " * 100_000, " ".join(map(str, [*range(100_000), *range(5)]))]
    boundary_texts = [
        " ".join(map(str, [*range(count), *range(5)])) for count in (44, 45)
    ]
    texts = EDGE_CASE_TEXTS + fuzzed_texts + long_texts + boundary_texts
    texts += [row["text"] for row in read_table_rows(small_data, "documents")]
    data_dir = store(
        tmp_path,
        documents=make_docs_df(spark, texts),
        labels=make_df(spark, [], LABEL_SCHEMA),
    )
    result_df = queries.quality_verdicts(spark, data_dir)
    assert to_multiset(result_df.drop("quality_rule")) == to_multiset(
        (doc_id, *reference_statistics(text)) for doc_id, text in enumerate(texts)
    )
    assert not uses_python_udf(result_df)


def test_rules_generalize_to_held_out_documents(spark, medium_data):
    docs_df, labels_df = (
        queries.read_table(spark, medium_data, name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs_df, labels_df.filter("doc_id % 3 > 0"))
    held_out_df = apply_quality_rules(
        docs_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id"), rules
    ).filter("NOT base_failed")
    pass_rate_by_label = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rate_by_label[1] >= 0.97
    assert pass_rate_by_label[0] <= 0.15


def test_keeps_high_quality_document_longer_than_training_examples(spark, data_root):
    result_df = queries.quality_verdicts(spark, str(data_root / "sf0.1"))
    assert [
        row["kept"] for row in collect_dicts(result_df.filter("n_words > 20000"))
    ] == [True]


def test_sequential_covering_learns_conjunctions_and_prunes_noise():
    rng = np.random.default_rng(0)
    features = {name: rng.random(3_000) for name in ("a", "b", "c", "noise")}
    is_low_quality = ((features["a"] > 0.7) & (features["b"] <= 0.4)) | (
        features["c"] > 0.9
    )
    model = learn_decision_list(
        features, ~is_low_quality ^ (rng.random(3_000) < 0.02), default=True
    )
    assert (
        np.any([rule.covers(features) for rule in model.rules], axis=0)
        == is_low_quality
    ).mean() > 0.98
    assert {
        frozenset(condition.feature for condition in rule.conditions)
        for rule in model.rules[:2]
    } == {
        frozenset("ab"),
        frozenset("c"),
    }


def test_applies_first_matching_rule_with_conflicting_columns(spark):
    over_15_words, over_11_words = (
        Condition("words", True, threshold) for threshold in (15, 11)
    )
    rules = DecisionList(
        [Rule((over_15_words,), True), Rule((over_11_words,), False)], default=True
    )
    texts = [" ".join(map(str, range(count))) for count in (11, 12, 12, 16)]
    rows = collect_dicts(
        apply_quality_rules(
            with_conflicting_columns(
                make_docs_df(spark, texts), "n_words", "kept", "words"
            ),
            rules,
        )
    )
    expected = [
        (True, None),
        (False, "words > 11"),
        (False, "words > 11"),
        (True, "words > 15"),
    ]
    assert [(row["kept"], row["quality_rule"]) for row in rows] == expected


def test_edge_case_labels_and_empty_input(spark):
    labels_df = make_df(
        spark, [(0, 0), (1, None), (None, 0), (2, 1), (2, 1), (99, 0)], LABEL_SCHEMA
    )
    rules = learn_quality_rules(make_docs_df(spark, [None, "a", "b"]), labels_df)
    assert not rules.rules
    assert collect_dicts(apply_quality_rules(make_docs_df(spark, []), rules)) == []
