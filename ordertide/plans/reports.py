"""Business reports on the warehouse and the orders collection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    max_by,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ordertide.domain import DELIVERED
from ordertide.functions.times import month_start
from ordertide.functions.values import money_sum
from ordertide.plans.shop import is_open

# A HyperLogLog sketch with 2^14 buckets has a standard error of about 0.8%.
_SKETCH_SIZE_LOG2 = 14


def build_revenue_cube(orders: DataFrame) -> DataFrame:
    """Aggregate orders, customers and revenue by month and tier, with subtotals.

    Orders are pre-aggregated per customer, so the cube expands customer rows rather than individual orders.
    """
    customer_totals = orders.groupBy(
        month_start(col("order_created_at")).alias("month"),
        "customer_tier",
        "customer_id",
    ).agg(
        count("*").alias("orders"),
        F.sum("amount").alias("revenue"),
        F.sum(when(col("status") == DELIVERED, col("amount"))).alias(
            "delivered_revenue"
        ),
    )
    month = col("month")
    tier = col("customer_tier")
    null = lit(None)
    grouping_sets = {
        "month_tier": (month, tier),
        "month": (month, null),
        "tier": (null, tier),
        "total": (null, null),
    }
    grouping_keys = [
        struct(
            lit(level).alias("level"),
            month_key.alias("month"),
            tier_key.alias("customer_tier"),
        )
        for level, (month_key, tier_key) in grouping_sets.items()
    ]
    exploded = customer_totals.select(
        inline(array(*grouping_keys)),
        "customer_id",
        "orders",
        "revenue",
        "delivered_revenue",
    )
    return (
        _ensure_grand_total(exploded, "total")
        .groupBy("level", "month", "customer_tier")
        .agg(
            zeroifnull(F.sum("orders")).alias("orders"),
            count_distinct("customer_id").alias("customers"),
            money_sum("revenue").alias("revenue"),
            money_sum("delivered_revenue").alias("delivered_revenue"),
        )
    )


def _ensure_grand_total(df: DataFrame, level: str) -> DataFrame:
    """Add a null placeholder row for the grand total. Spark's cube and rollup return no total for empty input."""
    placeholder = df.sparkSession.range(1, numPartitions=1).select(
        lit(level).alias("level")
    )
    return df.unionByName(placeholder, allowMissingColumns=True)


def summarise_customers(orders: DataFrame) -> DataFrame:
    """Summarise orders and spend per customer, taking name and tier from the most recently loaded row."""
    latest_attributes = max_by(
        struct("customer_name", "customer_tier"), struct("processed_at", "order_id")
    )
    summary = orders.groupBy("customer_id").agg(
        latest_attributes.alias("latest"),
        count("*").alias("orders"),
        count_if(is_open()).alias("open_orders"),
        money_sum("amount").alias("total_amount"),
        F.min("order_created_at").alias("first_order_at"),
        F.max("order_created_at").alias("last_order_at"),
    )
    return summary.select(
        *("latest.*" if name == "latest" else name for name in summary.columns)
    )


def get_top_customers(orders: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` customers by delivered revenue in each tier.

    Spark applies the rank limit before the shuffle, so a tier's task gets at most `top_n` rows per input task.
    """
    revenue_window = Window.partitionBy("customer_tier").orderBy(
        desc("revenue"), "customer_id"
    )
    return (
        orders.filter((col("status") == DELIVERED) & col("customer_tier").isNotNull())
        .groupBy("customer_tier", "customer_id")
        .agg(money_sum("amount").alias("revenue"), count("*").alias("orders"))
        .withColumn("place", row_number().over(revenue_window))
        .filter(col("place") <= top_n)
        .select("customer_tier", "place", "customer_id", "revenue", "orders")
    )


def estimate_active_customers(orders: DataFrame) -> DataFrame:
    """Count orders and estimate distinct customers per day, per month and overall.

    Orders are scanned once to build daily HyperLogLog sketches, which are merged for the monthly and overall counts.
    """
    sketch = hll_sketch_agg(xxhash64("customer_id"), _SKETCH_SIZE_LOG2)
    daily_sketches = (
        orders.dropna(subset=["created_at", "customer_id"])
        .groupBy(col("created_at").cast("date").alias("day"))
        .agg(count("*").alias("orders"), sketch.alias("sketch"))
    )
    period_starts = {
        "day": col("day"),
        "month": month_start(col("day")),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(level).alias("level"), start.alias("period_start"))
        for level, start in period_starts.items()
    ]
    return (
        _ensure_grand_total(
            daily_sketches.select(inline(array(*periods)), "orders", "sketch"), "all"
        )
        .groupBy("level", "period_start")
        .agg(
            zeroifnull(F.sum("orders")).alias("orders"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
        )
    )
