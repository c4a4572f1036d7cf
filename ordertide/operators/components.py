"""Connected components by alternating large-star and small-star steps.

From Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never increases, and
the number of iterations is logarithmic rather than linear in the length of a chain.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from ordertide.operators.skew import lookup_join
from ordertide.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Return each `node` that is linked to another with its `component`, the minimum node connected to it.

    `links` must have two columns of the same orderable type, and no nulls.
    """
    src, dst = links.columns
    edges = _materialize_edges(
        links.select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
    )
    while not _is_star_forest(edges):
        edges = _materialize_edges(_small_star(_materialize_edges(_large_star(edges))))
    roots = edges.select("low").distinct().select(col("low").alias("high"), "low")
    return edges.unionByName(roots).toDF("node", "component")


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter(col("high") != col("low")).distinct())


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = lookup_join(edges, _min_neighbours(edges, "low"), ["low"])
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges, "high"), ["high"])
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("lowest").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has either no smaller neighbour or exactly one neighbour."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.filter((col("is_high") == 1) & (col("degree") > 1)).isEmpty()
