import math

import numpy as np
import pytest

from ordertide.llm import pivot_search, queries, statements
from ordertide.llm.pivot_search import build_pivot_index, search_top_k
from tests.llm.corpus import run_sql, store, with_conflicting_columns
from tests.support import to_multiset, make_df

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(vectors: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = (vectors @ vectors[query_id]).tolist()
        top_k_ids = sorted(
            set(range(len(vectors))) - {query_id},
            key=lambda vec_id: (-scores[vec_id], vec_id),
        )[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k_ids, 1)
        ]
    return rows


def clustered(chance: np.random.Generator) -> np.ndarray:
    return 1_000 * np.eye(8, dtype=np.int64)[
        chance.integers(8, size=4_000)
    ] + chance.integers(-9, 10, (4_000, 8))


VECTOR_GENERATORS = {
    "clusters": clustered,
    "uneven lengths": lambda chance: (
        chance.normal(size=(4_000, 3)) * chance.lognormal(3, 1, (4_000, 1))
    ).astype(int),
    "ties and zeros": lambda chance: chance.integers(-1, 2, (4_000, 2)),
    "beyond doubles": lambda chance: 2**29 + chance.integers(0, 3, (600, 4)),
}


@pytest.mark.parametrize(
    ("shape", "pivots"),
    [*((shape, 1_024) for shape in VECTOR_GENERATORS), ("uneven lengths", 1)],
)
def test_search_matches_brute_force(spark, shape, pivots):
    vectors = VECTOR_GENERATORS[shape](np.random.default_rng(0))
    vectors_df = make_df(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    result_df = search_top_k(
        build_pivot_index(vectors_df, max_pivots=pivots, sample=300),
        vectors_df.filter("vec_id % 37 = 0"),
        7,
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_knn(vectors, range(0, len(vectors), 37), 7)
    )


def test_bounds_prune_distant_clusters(spark, monkeypatch):
    vectors_df = make_df(
        spark,
        list(enumerate(clustered(np.random.default_rng(0)).tolist())),
        VECTOR_SCHEMA,
    )
    index = build_pivot_index(vectors_df)
    original_visit = pivot_search._visit
    query_dfs = []
    monkeypatch.setattr(
        pivot_search,
        "_visit",
        lambda *args, home: query_dfs.append(args[1])
        or original_visit(*args, home=home),
    )
    search_top_k(index, vectors_df.filter("vec_id < 100"), 5)
    blocks = pivot_search._route_queries(
        query_dfs[-1].toArrow().to_batches(), index.space.value, home=False
    )
    assert (
        sum(len(block["query_ids"][0]) for block in blocks)
        < 100 * len(index.space.value.pivots) / 3
    )


def test_top_inner_products_matches_reference_sql(spark, small_data, as_if_huge):
    expected = run_sql(statements.TOP_INNER_PRODUCTS, small_data, "embeddings")
    assert to_multiset(
        queries.top_inner_products(spark, str(small_data))
    ) == to_multiset(expected)


def test_handles_malformed_vectors_and_fewer_than_k_candidates(spark, tmp_path):
    valid_rows = [
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (1, [0.5]),
        (-2, []),
        (3, [0.0, 1.0, 9.0]),
    ]
    invalid_rows = [
        (50, None),
        (100, [1.0, None]),
        (4, [math.nan, 1.0]),
        (5, [math.inf, 1.0]),
        (6, [1e30]),
        (None, [1.0]),
    ]
    embeddings_df = with_conflicting_columns(
        make_df(
            spark, valid_rows + invalid_rows, "vec_id long, embedding array<float>"
        ),
        "vector",
        "id",
    )
    result_df = queries.top_inner_products(
        spark, store(tmp_path, embeddings=embeddings_df)
    )
    assert to_multiset(result_df) == to_multiset(
        [(0, 1, 1, 256 * 128), (0, 2, -2, 0), (0, 3, 3, -256)]
    )


def test_empty_index_or_no_queries(spark):
    empty_df = make_df(spark, [], VECTOR_SCHEMA)
    single_row_df = make_df(spark, [(1, [2, 3])], VECTOR_SCHEMA)
    assert search_top_k(build_pivot_index(empty_df), single_row_df, 5).count() == 0
    index = build_pivot_index(single_row_df)
    assert search_top_k(index, empty_df, 5).count() == 0
    assert to_multiset(
        search_top_k(index, single_row_df, 5, skip_own=False)
    ) == to_multiset([(1, 1, 1, 13)])
