import random
from fractions import Fraction

import pytest

from ordertide.llm import line_dedup, queries
from ordertide.llm.line_dedup import deduplicate_lines
from ordertide.session import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    apply_random_edits,
    random_words,
    uses_python_udf,
    with_conflicting_columns,
    words,
)
from tests.support import to_multiset, collect_dicts, make_df, read_table_rows


def brute_force_line_dedup(texts: list[str | None], threshold: str) -> list[tuple]:
    min_similarity = Fraction(threshold)
    seen = set()
    rows = []
    for doc_id, text in enumerate(texts):
        lines = [] if text is None else text.split("\n")
        retained_lines = []
        for line in lines:
            tokens = frozenset(words(line))
            matches = (
                len(tokens & other) * min_similarity.denominator
                >= len(tokens | other) * min_similarity.numerator
                for other in seen
            )
            if not (tokens and any(matches)):
                retained_lines.append(line)
            seen.add(tokens)
        rows.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                None if text is None else "\n".join(retained_lines),
            )
        )
    return rows


@pytest.mark.parametrize(
    ("threshold", "vocabulary"), [("0.8", 5_000), ("0.5", 30), ("1", 200)]
)
def test_deduplication_matches_brute_force(spark, threshold, vocabulary):
    rng = random.Random(vocabulary)
    lines = [
        random_words(rng, rng.choice([0, 1, 3, 5, 10, 40, 300]), vocabulary)
        for _ in range(150)
    ]
    for _ in range(700):
        lines.append(
            apply_random_edits(rng, rng.choice(lines), rng.choice([0, 1, 1, 2, 6, 30]))
        )
    rng.shuffle(lines)
    line_texts = [
        rng.choice([" ", " ", "\t", "  "]).join(line) + rng.choice(["", "", "\r"])
        for line in lines
    ]
    texts = [
        "\n".join(line_texts[start : start + 5])
        for start in range(0, len(line_texts), 5)
    ] + EDGE_CASE_TEXTS * 2
    result_df = deduplicate_lines(
        make_docs_df(spark, texts), threshold=float(threshold)
    )
    assert to_multiset(
        result_df.select("doc_id", "n_lines", "n_removed", "text")
    ) == to_multiset(brute_force_line_dedup(texts, threshold))


def test_query_matches_brute_force(spark, small_data, as_if_huge):
    texts = [
        row["text"]
        for row in sorted(
            read_table_rows(small_data, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    assert to_multiset(
        queries.deduplicated_lines(spark, str(small_data))
    ) == to_multiset(brute_force_line_dedup(texts, "0.8"))


def test_large_near_duplicate_cluster_avoids_pair_explosion_and_python_udfs(
    spark, monkeypatch
):
    row_counts = []

    def spy_materialize(df):
        assert not uses_python_udf(df)
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(line_dedup, "materialize", spy_materialize)
    prefix = " ".join(f"w{i}" for i in range(40))
    result_df = deduplicate_lines(
        make_docs_df(spark, [f"{prefix} own{i}" for i in range(3_000)])
    )
    assert [
        row["doc_id"] for row in collect_dicts(result_df.filter("n_removed = 0"))
    ] == [0]
    assert max(row_counts) < 4 * 3_000
    assert not uses_python_udf(result_df)


def test_edge_case_keys_conflicting_columns_and_long_text(spark):
    rows = [
        (-1, "a\nb\na"),
        (-1, "a\nb\na"),
        (None, "a\na"),
        (2, "b\n\nc"),
        (2, "d\nb"),
        (3, "e\n" * 100_000 + "f"),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string"),
        "doc",
        "line",
        "_marks",
        "n_removed",
    )
    result_df = deduplicate_lines(docs_df)
    expected = [
        (-1, "a\nb", 1),
        (-1, "a\nb", 1),
        (None, "a\na", 0),
        (2, "\nc", 1),
        (2, "d", 1),
        (3, "e\nf", 99_999),
    ]
    assert to_multiset(
        result_df.select("doc_id", "text", "n_removed", "_marks")
    ) == to_multiset((*row, "extra") for row in expected)


def test_empty_input(spark):
    assert deduplicate_lines(make_docs_df(spark, [])).count() == 0
