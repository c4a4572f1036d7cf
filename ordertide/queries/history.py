"""Order and customer history derived from change events."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordertide.functions.times import timestamp_literal
from ordertide.plans import history
from ordertide.queries.workspace import Workspace
from ordertide.sources.dataset import Dataset


def order_status_history(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write each order's status history as versioned rows with validity intervals."""
    workspace = Workspace(spark, data_dir, out)
    return workspace.store(
        "order_status_history",
        history.build_status_versions(workspace.read("order_topic")),
    )


def customer_history(
    spark: SparkSession,
    data_dir: str,
    *,
    first_load_until: datetime = datetime(2024, 6, 3),
    out: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 customer dimension in two loads, the second of which includes late-arriving changes."""
    workspace = Workspace(spark, data_dir, out)
    dimension = history.CustomerHistory(spark, workspace.output("customer_history"))
    in_first_load = col("appended_at") < timestamp_literal(first_load_until)
    dimension.apply(workspace.read("customer_topic").filter(in_first_load))
    dimension.apply(workspace.read("customer_topic").filter(~in_first_load))
    return dimension.read()


def enrich_as_of_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order event to its customer's tier as of capture time, so that replays don't pick up later tiers."""
    dataset = Dataset(spark, data_dir)
    return history.join_tiers_as_of_capture(
        dataset.read("order_topic"),
        dataset.read("customer_topic"),
        dataset.read("customer_docs"),
    )


def order_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a field-level audit trail, since the change feed contains only full documents."""
    return history.diff_document_fields(Dataset(spark, data_dir).read("change_feed"))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order status transitions and flag those that the status flow doesn't allow."""
    return history.count_status_transitions(
        Dataset(spark, data_dir).read("order_topic")
    )


def order_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute when each order reached each status, and its time to delivery."""
    return history.compute_milestones(Dataset(spark, data_dir).read("order_topic"))


def status_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long orders stay in each open status, per week."""
    return history.compute_dwell_times(
        history.build_status_versions(Dataset(spark, data_dir).read("order_topic"))
    )


def tier_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer tier upgrades and downgrades per week."""
    return history.count_tier_transitions(
        Dataset(spark, data_dir).read("customer_topic")
    )
