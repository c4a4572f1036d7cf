"""Analytics reports and models built on the enriched warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ordertide.domain import DELIVERED
from ordertide.models.anomalies import score_orders
from ordertide.models.delivery import backtest_delivery_times
from ordertide.models.segments import compute_rfm_features, segment_customers
from ordertide.models.volume import forecast_volume
from ordertide.operators.markov import reach_probabilities
from ordertide.plans import reports
from ordertide.plans.history import count_status_transitions
from ordertide.queries.workspace import SEED
from ordertide.sources.dataset import Dataset


def revenue_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, customers and revenue by month and customer tier, with subtotals."""
    return reports.build_revenue_cube(Dataset(spark, data_dir).read("warehouse_orders"))


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each customer's orders, spend and latest tier."""
    return reports.summarise_customers(
        Dataset(spark, data_dir).read("warehouse_orders")
    )


def top_customers_per_tier(
    spark: SparkSession, data_dir: str, *, places: int = 10
) -> DataFrame:
    """Return the top customers in each tier by delivered revenue."""
    return reports.get_top_customers(
        Dataset(spark, data_dir).read("warehouse_orders"), places
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers who ordered per day, per month and overall."""
    return reports.estimate_active_customers(
        Dataset(spark, data_dir).read("order_docs")
    )


def delivery_odds_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of eventual delivery from each status, based on observed transitions."""
    transitions = count_status_transitions(Dataset(spark, data_dir).read("order_topic"))
    probabilities = reach_probabilities(
        transitions.select("from_status", "to_status", "transitions"), DELIVERED
    )
    return probabilities.withColumnsRenamed(
        {"state": "status", "probability": "delivery_probability"}
    )


def delivery_time_model(
    spark: SparkSession, data_dir: str, *, split: datetime = datetime(2024, 4, 15)
) -> DataFrame:
    """Train on orders created before `split` and predict delivery times for newer orders."""
    return backtest_delivery_times(
        Dataset(spark, data_dir).read("warehouse_orders"), split
    )


def customer_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 4, seed: int = SEED
) -> DataFrame:
    """Cluster customers by recency, frequency and monetary value (RFM), as an alternative to tiers."""
    return segment_customers(
        compute_rfm_features(Dataset(spark, data_dir).read("warehouse_orders")),
        segments,
        seed,
    )


def order_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = datetime(2024, 6, 17),
    days: int = 14
) -> DataFrame:
    """Forecast new orders per hour from `start`, for capacity planning of the capture and load jobs."""
    return forecast_volume(Dataset(spark, data_dir).read("order_docs"), start, days)


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each order for anomalies in its amounts, status transitions and change timing."""
    dataset = Dataset(spark, data_dir)
    return score_orders(dataset.read("order_topic"), dataset.read("customer_docs"))
