"""Exact top-k inner-product search over integer vectors, using a pivot-distance index.

The index is iDistance (Jagadish et al., 2005): vectors are assigned to their nearest pivot and sorted by distance to
it. An extra coordinate gives all vectors the same norm, which reduces maximum inner-product search to nearest
neighbour search (Bachrach et al., 2014). By the triangle inequality, a query at distance r from its k-th best match
and distance d from a pivot only needs to scan that pivot's vectors with a radius between d - r and d + r.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    desc,
    floor,
    lit,
    row_number,
    size,
    transform,
    when,
    xxhash64,
)

from ordertide.llm.tasks import equal_value_slices, prepare_workers
from ordertide.session import materialize

VECTORS_PER_SEGMENT = 4_096
VECTORS_PER_ANNULUS = 256
QUERIES_PER_BLOCK = 1_024

# The inner product of two vectors below this squared norm cannot overflow a long.
_MAX_SQUARED_NORM = 2.0**62
_NO_LOWER_BOUND = np.iinfo(np.int64).min
_SEGMENT_SCHEMA = "pivot int, segment long, inner double, outer double, ids array<long>, radii array<double>, vectors binary"
_QUERY_BLOCK_SCHEMA = "pivot int, near double, far double, query_ids array<long>, floors array<long>, queries binary"


@dataclass(frozen=True)
class _PivotSpace:
    """Pivots in the augmented space, where indexed vectors lie on a sphere with the given `squared_radius`."""

    dimensions: int
    squared_radius: float
    pivots: np.ndarray | None = None

    def matrix(self, vectors: pa.ListArray) -> np.ndarray:
        """Stack vectors as rows, truncated or zero-padded to the index dimensions. Inner products are unchanged."""
        lengths = vectors.value_lengths().to_numpy()
        padded = np.zeros(
            (len(vectors), lengths.max(initial=self.dimensions)), np.int64
        )
        padded[np.arange(padded.shape[1]) < lengths[:, None]] = (
            vectors.flatten().to_numpy()
        )
        return padded[:, : self.dimensions]

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [vectors, np.sqrt((self.squared_radius - _squared_norms(vectors)).clip(0))]
        )

    def query_distances(self, queries: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        return _pairwise_distances(
            np.column_stack([queries, np.zeros(len(queries))]), pivots
        )

    def reach(self, squared_norms: np.ndarray, floors: np.ndarray) -> np.ndarray:
        """Return each query's search radius for its minimum score in `floors`, with a tolerance for rounding error."""
        squared_norm_sum = squared_norms + self.squared_radius
        return np.sqrt((squared_norm_sum - 2.0 * floors).clip(0)) + 1e-5 * np.sqrt(
            squared_norm_sum
        )


@dataclass(frozen=True)
class PivotIndex:
    """An iDistance index. `segments` is materialized; each row holds up to VECTORS_PER_SEGMENT vectors of one pivot."""

    space: Broadcast
    segments: DataFrame


def quantize_vector(vector: Column, scale: int) -> Column:
    """Return floor(scale * x) for each component, or null where it is null, not finite, or would overflow a long."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


def build_pivot_index(
    df: DataFrame,
    key: str = "vec_id",
    vector: str = "vector",
    *,
    max_pivots: int = 1_024,
    sample: int = 10_000,
) -> PivotIndex:
    """Index the vectors in `df`. Up to `max_pivots` pivots are fitted on at most `sample` rows; they only affect speed.

    Rows are skipped if the key is null, or if the vector is null, contains a null or has a norm of 2^31 or more. Rows
    are deduplicated by key, keeping the lexicographically greatest vector. Shorter vectors are zero-padded.
    """
    spark = df.sparkSession
    prepare_workers(spark)
    vectors = materialize(_select_valid_vectors(df, key, vector))
    count, dimensions, max_squared_norm = vectors.agg(
        F.count("*"), F.max(size("vector")), F.max(_squared_norm())
    ).first()
    space = _PivotSpace(dimensions or 1, max_squared_norm or 0.0)
    sampled_vectors = (
        vectors.orderBy(xxhash64("id"))
        .limit(sample)
        .toArrow()
        .sort_by("id")["vector"]
        .combine_chunks()
    )
    pivots = _fit_kmeans(
        space.lift(space.matrix(sampled_vectors)),
        min(max_pivots, math.isqrt(count) // 4 + 1),
    )
    space_bc = spark.sparkContext.broadcast(
        _PivotSpace(space.dimensions, space.squared_radius, pivots)
    )

    @arrow_udf("struct<pivot: int, radius: double>")
    def assign_pivot(batch: pa.Array) -> pa.Array:
        distances = _pairwise_distances(
            space_bc.value.lift(space_bc.value.matrix(batch)), space_bc.value.pivots
        )
        nearest = [distances.argmin(axis=1).astype(np.int32), distances.min(axis=1)]
        return pa.StructArray.from_arrays(nearest, ["pivot", "radius"])

    assigned = materialize(
        vectors.withColumn("key", assign_pivot("vector")).select(
            "key.*", "id", "vector"
        )
    )
    # Include the id in the range partitioning key so that many identical vectors do not cause skew.
    sorted_vectors = assigned.repartitionByRange(
        "pivot", "radius", "id"
    ).sortWithinPartitions("pivot", "radius", "id")
    segments = sorted_vectors.mapInArrow(
        lambda batches: _segments(batches, space_bc.value), _SEGMENT_SCHEMA
    )
    return PivotIndex(space_bc, materialize(segments))


def search_top_k(
    index: PivotIndex,
    queries: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "vector",
    *,
    skip_own: bool = True,
) -> DataFrame:
    """Return up to `k` highest inner products per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Ties are broken by ascending `vec_id`. With `skip_own`, the vector with the same key as the query is excluded.
    Queries are filtered and deduplicated like indexed rows. They are processed in blocks, so there is no limit on
    their number. Other columns are ignored. The result is empty if the index or `queries` is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    space_bc = index.space

    @arrow_udf("long")
    def find_nearest_pivot(batch: pa.Array) -> pa.Array:
        return pa.array(
            space_bc.value.query_distances(
                space_bc.value.matrix(batch), space_bc.value.pivots
            ).argmin(axis=1)
        )

    valid_queries = materialize(
        _select_valid_vectors(queries, key, vector).withColumn(
            "home", find_nearest_pivot("vector")
        )
    )
    initial_hits = materialize(
        _select_top_k(
            _visit(
                index,
                valid_queries.withColumn("floor", lit(_NO_LOWER_BOUND)),
                k,
                skip_own,
                home=True,
            ),
            k,
        )
    )
    min_scores = initial_hits.filter(col("rank") == k).selectExpr(
        "query_id AS id", "score AS floor"
    )
    bounded_queries = valid_queries.join(min_scores, "id", "left").withColumn(
        "floor", coalesce("floor", lit(_NO_LOWER_BOUND))
    )
    return _select_top_k(
        initial_hits.drop("rank").unionByName(
            _visit(index, bounded_queries, k, skip_own, home=False)
        ),
        k,
    )


def _squared_norm() -> Column:
    return aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _select_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    vectors = df.select(
        col(key).cast("long").alias("id"),
        col(vector).cast("array<long>").alias("vector"),
    )
    valid_vectors = vectors.filter(
        col("id").isNotNull() & (_squared_norm() < _MAX_SQUARED_NORM)
    )
    return valid_vectors.groupBy("id").agg(F.max("vector").alias("vector"))


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _visit(
    index: PivotIndex, queries: DataFrame, k: int, skip_own: bool, home: bool
) -> DataFrame:
    """Return each query's top hits per segment in range, searching its nearest pivot if `home`, else all others."""
    space_bc = index.space
    query_blocks = queries.mapInArrow(
        lambda batches: _route_queries(batches, space_bc.value, home),
        _QUERY_BLOCK_SCHEMA,
    )
    segment_bounds = index.segments.select("pivot", "segment", "inner", "outer")
    probes = query_blocks.join(segment_bounds, "pivot").filter(
        (col("near") <= col("outer")) & (col("far") >= col("inner"))
    )
    probes_with_vectors = probes.join(
        index.segments.select("segment", "ids", "radii", "vectors"), "segment"
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for probe in batch.to_struct_array():
                yield _search_segment(probe, space_bc.value, k, skip_own)

    return probes_with_vectors.mapInArrow(
        search_partition, "query_id long, vec_id long, score long"
    )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=float).sum(axis=1)


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(
        (
            _squared_norms(points)[:, None]
            + _squared_norms(pivots)
            - 2 * points @ pivots.T
        ).clip(0)
    )


def _fit_kmeans(points: np.ndarray, count: int, iterations: int = 8) -> np.ndarray:
    """Run Lloyd's k-means on the distinct `points` and return the centroids, or the origin if there are no points."""
    points = np.unique(points, axis=0)
    if not len(points):
        return np.zeros((1, points.shape[1]))
    centroids = np.random.default_rng(0).permutation(points)[:count]
    for _ in range(iterations):
        assignments = _pairwise_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [
                points[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    return centroids


def _single_row_batch(pivot: int, **values) -> pa.RecordBatch:
    return pa.record_batch(
        {"pivot": pa.array([pivot], pa.int32())}
        | {name: [value] for name, value in values.items()}
    )


def _segments(
    batches: Iterator[pa.RecordBatch], space: _PivotSpace
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pivot_slice in equal_value_slices(batch["pivot"].to_numpy()):
            for start in range(
                pivot_slice.start, pivot_slice.stop, VECTORS_PER_SEGMENT
            ):
                segment_rows = batch[
                    start : min(start + VECTORS_PER_SEGMENT, pivot_slice.stop)
                ]
                ids = segment_rows["id"].to_numpy()
                radii = segment_rows["radius"].to_numpy()
                yield _single_row_batch(
                    segment_rows["pivot"][0].as_py(),
                    segment=ids[0],
                    inner=radii[0],
                    outer=radii[-1],
                    ids=ids,
                    radii=radii,
                    vectors=space.matrix(segment_rows["vector"]).tobytes(),
                )


def _route_queries(
    batches: Iterator[pa.RecordBatch], space: _PivotSpace, home: bool
) -> Iterator[pa.RecordBatch]:
    """Yield query blocks for each pivot, grouped by distance to the pivot, with the radius range to search."""
    for batch in batches:
        ids = batch["id"].to_numpy()
        min_scores = batch["floor"].to_numpy()
        queries = space.matrix(batch["vector"])
        distances = space.query_distances(queries, space.pivots)
        search_radius = space.reach(_squared_norms(queries), min_scores)
        nearest_pivots = batch["home"].to_numpy()
        for pivot, pivot_distance in enumerate(distances.T):
            # A vector is at least as close to its own pivot as to the query's, which bounds its distance to the query.
            min_distance = (
                pivot_distance - distances[np.arange(len(ids)), nearest_pivots]
            ) / 2
            query_indices = np.flatnonzero(
                ((nearest_pivots == pivot) == home) & (min_distance <= search_radius)
            )
            query_indices = query_indices[np.argsort(pivot_distance[query_indices])]
            for start in range(0, len(query_indices), QUERIES_PER_BLOCK):
                block = query_indices[start : start + QUERIES_PER_BLOCK]
                yield _single_row_batch(
                    pivot,
                    near=(pivot_distance - search_radius)[block].min(),
                    far=(pivot_distance + search_radius)[block].max(),
                    query_ids=ids[block],
                    floors=min_scores[block],
                    queries=queries[block].tobytes(),
                )


def _search_segment(
    probe: pa.StructScalar, space: _PivotSpace, k: int, skip_own: bool
) -> pa.RecordBatch:
    """Find each query's top hits, scanning annuli in its search radius outwards, then inwards, from its own annulus."""
    ids, radii, query_ids, min_scores = (
        probe[name].values.to_numpy()
        for name in ("ids", "radii", "query_ids", "floors")
    )
    vectors, queries = (
        np.frombuffer(probe[name].as_buffer(), np.int64).reshape(-1, space.dimensions)
        for name in ("vectors", "queries")
    )
    squared_norms = _squared_norms(queries)
    pivot_distance = space.query_distances(
        queries, space.pivots[[probe["pivot"].as_py()]]
    )[:, 0]
    if squared_norms.max() * space.squared_radius < 2.0**104:
        # Sums below 2^52 are exact in floating point, where matrix multiplication is much faster.
        vectors = vectors.astype(float)
        queries = queries.astype(float)

    annulus_starts = range(0, len(ids), VECTORS_PER_ANNULUS)
    initial_start = (
        np.searchsorted(radii, pivot_distance).clip(max=len(ids) - 1)
        // VECTORS_PER_ANNULUS
        * VECTORS_PER_ANNULUS
    )
    outward_scan = [(start, initial_start <= start) for start in annulus_starts]
    inward_scan = [(start, initial_start > start) for start in reversed(annulus_starts)]
    top_scores = np.repeat(
        min_scores[:, None], k, axis=1
    )  # running top-k scores, with the lowest in column 0
    hits = [np.zeros((3, 0), np.int64)]
    for start, query_mask in outward_scan + inward_scan:
        annulus = slice(start, start + VECTORS_PER_ANNULUS)
        min_distance = np.maximum(
            radii[annulus][0] - pivot_distance, pivot_distance - radii[annulus][-1]
        )
        active = np.flatnonzero(
            query_mask & (min_distance <= space.reach(squared_norms, top_scores[:, 0]))
        )
        scores = (queries[active] @ vectors[annulus].T).astype(np.int64)
        if skip_own:
            scores[query_ids[active, None] == ids[annulus]] = _NO_LOWER_BOUND
        top_scores[active] = np.partition(
            np.hstack([top_scores[active], scores]), -k, axis=1
        )[:, -k:]
        rows, columns = np.nonzero(
            scores >= top_scores[active, :1].clip(_NO_LOWER_BOUND + 1)
        )
        hits.append(
            np.array(
                [query_ids[active[rows]], ids[annulus][columns], scores[rows, columns]]
            )
        )

    candidates = np.hstack(hits)
    candidates = candidates[
        :, np.lexsort((candidates[1], -candidates[2], candidates[0]))
    ]
    ranks = np.arange(candidates.shape[1]) - np.searchsorted(
        candidates[0], candidates[0]
    )
    return pa.record_batch(
        list(candidates[:, ranks < k]), names=["query_id", "vec_id", "score"]
    )
