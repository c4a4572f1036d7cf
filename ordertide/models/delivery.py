"""Delivery time prediction.

Delivery times are long-tailed, and the median minimises absolute error. The model is a tree of medians, split by
tier, then by weekend or weekday, then by amount bucket. An order's prediction is the median of the most specific
group that has enough samples.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expm1,
    floor,
    greatest,
    lit,
    log1p,
    log2,
    percentile,
    size,
    weekday,
    when,
)

from ordertide.domain import DELIVERED
from ordertide.functions.times import micros_between, timestamp_literal
from ordertide.operators.skew import lookup_join
from ordertide.session import materialize

_MICROS_PER_HOUR = 3.6e9
_SATURDAY = 5

# Minimum samples per node at each depth: root, tier, weekday or weekend, amount bucket.
_MIN_SAMPLES_BY_DEPTH = (1, 1, 200, 400)


def _with_label_and_path(orders: DataFrame) -> DataFrame:
    created = col("order_created_at")
    updated = col("order_updated_at")
    is_delivered = (col("status") == DELIVERED) & (updated >= created)
    amount_bucket = floor(log2(greatest("amount", lit(1))))
    path = array(
        "customer_tier",
        (weekday(created) >= _SATURDAY).cast("string"),
        amount_bucket.cast("string"),
    )
    hours = when(is_delivered, micros_between(created, updated) / _MICROS_PER_HOUR)
    return orders.select("order_id", hours.alias("actual_hours"), path.alias("path"))


def fit_delivery_times(orders: DataFrame) -> DataFrame:
    """Compute the median `hours` for each `node`, a prefix of an order's path through the tree."""
    nodes = array(
        *(F.slice("path", 1, depth) for depth in range(len(_MIN_SAMPLES_BY_DEPTH)))
    )
    # Round to about three significant digits to keep each node's histogram small regardless of order count.
    rounded_hours = expm1(F.round(log1p("actual_hours"), 3))
    return (
        _with_label_and_path(orders)
        .dropna(subset=["actual_hours"])
        .groupBy("path", rounded_hours.alias("hours"))
        .count()
        .select(explode(nodes).alias("node"), "hours", "count")
        .groupBy("node")
        .agg(
            percentile("hours", 0.5, col("count")).alias("hours"),
            F.sum("count").alias("examples"),
        )
        .filter(col("examples") >= lit(list(_MIN_SAMPLES_BY_DEPTH))[size("node")])
    )


def predict_delivery_times(orders: DataFrame, model: DataFrame) -> DataFrame:
    """Return each order's `predicted_hours`, with its `actual_hours` if it has been delivered."""
    scored = _with_label_and_path(orders).withColumn(
        "predicted_hours", lit(None).cast("double")
    )
    for depth in range(len(_MIN_SAMPLES_BY_DEPTH)):
        keyed_df = scored.withColumn("node", F.slice("path", 1, depth))
        scored = lookup_join(
            keyed_df, model.select("node", "hours"), ["node"], stored_table=True
        )
        scored = scored.withColumn(
            "predicted_hours", coalesce("hours", "predicted_hours")
        ).drop("node", "hours")
    return scored.drop("path")


def backtest_delivery_times(orders: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on orders created before `cutoff` and predict those created at or after it."""
    created = col("order_created_at")
    model = materialize(
        fit_delivery_times(orders.filter(created < timestamp_literal(cutoff)))
    )
    return predict_delivery_times(
        orders.filter(created >= timestamp_literal(cutoff)), model
    )
