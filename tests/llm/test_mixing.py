import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from ordertide.llm import queries
from ordertide.llm.mixing import plan_mix, apply_mix_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, store, with_conflicting_columns, words
from tests.support import to_multiset, collect_dicts, make_df

SOURCED_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def reference_capped_targets(source_sizes: Counter) -> dict:
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([5, 2, 1]),
        )
    )
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_budget = sum(source_sizes.values()) - sum(capped_targets.values())
        targets = {
            source: Fraction(remaining_budget * weight, sum(uncapped_weights.values()))
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 3 * source_sizes[source]
            for source in uncapped_weights
            if targets[source] > 3 * source_sizes[source]
        }
        if not newly_capped:
            return targets | capped_targets
        capped_targets |= newly_capped


def make_skewed_corpus() -> list[tuple]:
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "B", "a", "", "é", "😀", "\uffff", None],
        [60, 12, 9, 1, 1, 3, 6, 8],
        k=600,
    )
    rows = [
        (doc_id, "word " * rng.randint(0, 50), source)
        for doc_id, source in enumerate(sources)
    ]
    edge_case_rows = [(-1 - i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *rows,
        *edge_case_rows,
        (1_000, None, "void"),
        (1_001, "long " * 9_000, "hot"),
    ]


def test_sampled_size_matches_target_for_each_source(spark, tmp_path, either_scale):
    rows = make_skewed_corpus()
    source_by_doc_id = {doc_id: source for doc_id, _, source in rows}
    source_sizes = Counter()
    sampled_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(words(text))
    targets = reference_capped_targets(source_sizes)
    plan_rows = collect_dicts(
        queries.source_mix(
            spark,
            store(tmp_path, documents=make_df(spark, rows, SOURCED_DOCUMENT_SCHEMA)),
        )
    )
    assert to_multiset(
        (row["doc_id"], row["size"]) for row in plan_rows
    ) == to_multiset((doc_id, len(words(text))) for doc_id, text, _ in rows)
    for row in plan_rows:
        source = source_by_doc_id[row["doc_id"]]
        sampled_sizes[source] += row["taken"]
        assert (row["source_size"], row["target"]) == (
            source_sizes[source],
            pytest.approx(float(targets[source])),
        )
        epochs = targets[source] // max(source_sizes[source], 1)
        assert epochs * row["size"] <= row["taken"] <= min(epochs + 1, 3) * row["size"]
    assert all(
        abs(sampled_sizes[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert sum(row["taken"] % max(row["size"], 1) > 0 for row in plan_rows) <= len(
        source_sizes
    )


def test_sampling_depends_on_seed_not_partitioning(spark):
    docs_df = make_df(spark, make_skewed_corpus(), SOURCED_DOCUMENT_SCHEMA)

    def sample(df, seed):
        return to_multiset(
            plan_mix(df, [1], budget=3_000, seed=seed).select("doc_id", "taken")
        )

    assert (
        sample(docs_df.repartition(7), 1)
        == sample(docs_df.coalesce(1), 1)
        != sample(docs_df, 2)
    )


def test_mix_repeats_epochs_and_truncates_last_text(spark):
    rows = [
        (1, " a  b\nc ", "small"),
        (2, "x y z", "unnamed"),
        (3, "n " * 100_000, None),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, rows, SOURCED_DOCUMENT_SCHEMA),
        "size",
        "taken",
        "epoch",
        "_plan",
        "origin",
    )
    mixed_df = apply_mix_plan(
        plan_mix(docs_df, {"small": 1, None: 2}, budget=24)
    ).select("doc_id", "epoch", "text", "_plan")
    expected = [
        (1, 0, " a  b\nc "),
        (1, 1, " a  b\nc "),
        (1, 2, " a  b"),
        (3, 0, " ".join("n" * 16)),
    ]
    assert to_multiset(mixed_df) == to_multiset((*row, "extra") for row in expected)


def test_duplicate_keys_split_remainder_and_empty_input_returns_no_rows(spark):
    docs_df = make_df(
        spark,
        [(1, "a b c d", "s")] * 2 + [(None, "a b c d", "t")] * 2,
        SOURCED_DOCUMENT_SCHEMA,
    )
    assert [
        row["taken"] for row in collect_dicts(plan_mix(docs_df, [1], budget=12))
    ] == [3] * 4
    assert (
        apply_mix_plan(
            plan_mix(make_df(spark, [], SOURCED_DOCUMENT_SCHEMA), [1])
        ).count()
        == 0
    )
