import random
from fractions import Fraction

import numpy as np
import pytest

from ordertide.llm import jaccard_join, queries, statements
from ordertide.llm.jaccard_join import drop_near_duplicates, link_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    apply_random_edits,
    random_words,
    run_sql,
    with_conflicting_columns,
    words,
)
from tests.support import to_multiset, make_df


def brute_force_clusters(
    texts: list[str | None], width: int, threshold: str
) -> list[tuple]:
    def get_shingles(text):
        tokens = [word.encode().lower() for word in words(text)]
        return {
            tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))
        } - {()}

    shingle_sets = list(map(get_shingles, texts))
    min_similarity = Fraction(threshold)
    neighbors = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if j != i and a and len(a & b) >= min_similarity * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    component_ids = {}
    for root in range(len(texts)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbors[node]
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            len(neighbors[doc_id]),
        )
        for doc_id in range(len(texts))
    ]


def make_near_duplicate_corpus(rng: random.Random) -> list[str | None]:
    """Generate edit chains, a large near-duplicate cluster, exact duplicates, and texts sharing only a passage."""
    passage = random_words(rng, 60)
    base_words = random_words(rng, 120)
    texts = [apply_random_edits(rng, base_words, rng.randint(0, 3)) for _ in range(150)]
    texts += [passage + random_words(rng, rng.randint(0, 25)) for _ in range(80)]
    for _ in range(40):
        texts.append(random_words(rng, rng.choice([1, 2, 3, 4, 12, 40, 200])))
        for _ in range(rng.randint(0, 8)):
            texts.append(apply_random_edits(rng, texts[-1], rng.randint(0, 2)))
    texts = (
        [" ".join(text) for text in texts]
        + EDGE_CASE_TEXTS * 2
        + ["Ab\tCD", "ab cd", "É", "é"]
    )
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("width", "threshold", "group_sets"),
    [(3, "0.9", 128), (5, "0.8", 4), (1, "0.5", 16)],
)
def test_links_match_brute_force_across_group_sizes(
    spark, monkeypatch, width, threshold, group_sets
):
    monkeypatch.setattr(jaccard_join, "GROUP_SETS", group_sets)
    monkeypatch.setattr(jaccard_join, "_COLUMN_PIECE", group_sets)
    texts = make_near_duplicate_corpus(random.Random(width))
    result_df = link_near_duplicates(
        make_docs_df(spark, texts), width=width, threshold=float(threshold)
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_clusters(texts, width, threshold)
    )


def test_query_matches_reference_sql(spark, small_data):
    expected = run_sql(statements.NEAR_DUPLICATE_CLASSES, small_data, "documents")
    assert to_multiset(
        queries.near_duplicate_classes(spark, str(small_data))
    ) == to_multiset(expected)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark, as_if_huge):
    def make_text(start, end):
        return " ".join(f"n{i}" for i in range(start, end))

    prefix = make_text(100, 200_000)
    texts = [
        make_text(0, 10),
        make_text(0, 9),
        make_text(20, 29),
        make_text(20, 28),
        prefix,
        f"{prefix} {make_text(10**6, 10**6 + 30_000)}",
    ]
    texts.append(f"{prefix} end")
    result_df = link_near_duplicates(
        make_docs_df(spark, texts), width=1, threshold=0.9
    ).select("doc_id", "component_id")
    assert dict(result_df.collect()) == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4, 5: 5, 6: 4}


def test_skips_group_when_token_union_cannot_meet_threshold():
    def make_group(first_id: int, tokens: range, members) -> jaccard_join._Group:
        ones = np.ones(1, np.int64)
        return jaccard_join._Group(
            ones * first_id, ones, np.array(tokens), ones * len(tokens), members
        )

    invalid_members = None
    query_group = make_group(1, range(10), np.arange(10))
    dissimilar_group = make_group(2, range(5, 15), invalid_members)
    assert not jaccard_join._compare_groups(
        query_group, dissimilar_group, Fraction(4, 5)
    ).any()


def test_shared_passage_below_threshold_yields_no_candidate_pairs(spark, monkeypatch):
    original_open_groups = jaccard_join._open_groups
    calls = []

    def spy_open_groups(groups_df, pairs_df, min_similarity):
        calls.append((groups_df.count() > 10, pairs_df.count()))
        return original_open_groups(groups_df, pairs_df, min_similarity)

    monkeypatch.setattr(jaccard_join, "GROUP_SETS", 16)
    monkeypatch.setattr(jaccard_join, "_open_groups", spy_open_groups)
    passage = " ".join(f"p{i}" for i in range(100))
    texts = [
        passage + "".join(f" d{doc_id}w{i}" for i in range(15)) for doc_id in range(500)
    ]
    assert (
        link_near_duplicates(make_docs_df(spark, texts)).filter("n_links > 0").isEmpty()
    )
    assert calls == [(True, 0)]


def test_keeps_one_row_per_cluster_with_edge_case_keys_and_conflicting_columns(spark):
    rows = [
        (-5, "a b"),
        (-5, "a b"),
        (2, "A B"),
        (3, None),
        (4, None),
        (None, "a b"),
        (7, "one"),
        (7, "other"),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string"),
        "id",
        "size",
        "component_id",
        "_version",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id", "_version")) == to_multiset(
        (doc_id, "extra") for doc_id in (-5, 3, 4, None, 7)
    )


def test_empty_input_and_invalid_threshold(spark):
    assert link_near_duplicates(make_docs_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="threshold"):
        link_near_duplicates(make_docs_df(spark, []), threshold=0)
