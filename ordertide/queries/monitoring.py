"""Health metrics for the topics and the warehouse load."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from ordertide.plans import monitoring
from ordertide.sources.dataset import Dataset


def load_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted, filtered and rejected records in the orders topic per day and partition."""
    dataset = Dataset(spark, data_dir)
    return monitoring.count_record_outcomes(
        dataset.read("order_topic"), dataset.read("customer_docs")
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types of the schemaless payloads to detect new fields and type changes."""
    return monitoring.profile_payloads(Dataset(spark, data_dir).both_topics())


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag per topic partition."""
    dataset = Dataset(spark, data_dir)
    return monitoring.compute_partition_lag(
        dataset.both_topics(), dataset.read("offset_commits")
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offsets missing from the retained topics. Check these before relying on a replay."""
    return monitoring.find_offset_gaps(Dataset(spark, data_dir).both_topics())


def approx_publish_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the latency between capturing a change and appending it to the topic."""
    return monitoring.estimate_publish_latency(Dataset(spark, data_dir).both_topics())


def warehouse_freshness(
    spark: SparkSession, data_dir: str, *, target: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Report the daily latency from source change to warehouse load, and the rows that exceed `target`."""
    return monitoring.compute_load_latency(
        Dataset(spark, data_dir).read("warehouse_orders"), target
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, *, share: float = 0.005
) -> DataFrame:
    """Find customer and order ids with at least `share` of the change traffic, which skew lookups and upserts."""
    return monitoring.find_hot_keys(
        Dataset(spark, data_dir).read("order_topic"), ["customer_id", "order_id"], share
    )
