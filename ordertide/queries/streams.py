"""Streaming jobs that complement the main load. Each processes the available data and returns its output table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ordertide.plans.replicas import Replica
from ordertide.queries.workspace import RUN_CLOCK, Workspace
from ordertide.schemas import POSITION_COLUMNS
from ordertide.streaming import relay
from ordertide.streaming.alerts import StuckOrderMonitor
from ordertide.streaming.dimension import (
    CustomerChangelog,
    stream_both_topics,
    stream_replica,
)
from ordertide.streaming.load import stream_orders_with_totals
from ordertide.streaming.monitors import (
    ChangeBurstMonitor,
    ChangeRateMonitor,
    DeliveryMatcher,
)


def customer_dimension_stream(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Maintain a table of current customers from the customers topic."""
    workspace = Workspace(spark, data_dir, out)
    customers = Replica.of_customers(spark, workspace.output("customers"))
    stream_replica(
        workspace.stream("customer_topic"), customers, workspace.output("state")
    )
    return customers.read()


def two_topic_warehouse_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    dumped_at: datetime = datetime(2024, 5, 20),
    out: str | None = None,
    clock: datetime = RUN_CLOCK,
) -> DataFrame:
    """Load the warehouse from both topics, enriching each order event with a point-in-time customer lookup.

    The customer table is bootstrapped from the customer dump taken at `dumped_at`.
    """
    workspace = Workspace(spark, data_dir, out)
    warehouse = workspace.warehouse_copy()
    customers = CustomerChangelog(
        spark, workspace.output("customers"), workspace.read("customer_dump"), dumped_at
    )
    topic_streams = workspace.stream("order_topic"), workspace.stream("customer_topic")
    stream_both_topics(
        *topic_streams,
        customers,
        workspace.load_into(warehouse, clock),
        workspace.output("state"),
    )
    return warehouse.read()


def stream_dedupe_messages(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Deduplicate messages that were resent by the publisher or redelivered by the broker."""
    workspace = Workspace(spark, data_dir, out)
    relay.deduplicate_messages(
        workspace.stream("order_topic"),
        workspace.output("unique_messages"),
        workspace.output("state"),
    )
    unique_messages = relay.read_unique_messages(
        spark, workspace.output("unique_messages")
    )
    return unique_messages.select(
        "value_sha256", "operation", "document_id", "captured_at", *POSITION_COLUMNS
    )


def stream_topic_archive(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Archive both topics to date-partitioned directories and return the archive manifest."""
    workspace = Workspace(spark, data_dir, out)
    relay.archive_topics(
        workspace.both_topics(streaming=True),
        workspace.output("archive"),
        workspace.output("state"),
    )
    return relay.build_archive_manifest(
        relay.read_archive(spark, workspace.output("archive"))
    )


def stream_change_rates(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Compute the change rate per collection and operation over a one-hour sliding window."""
    workspace = Workspace(spark, data_dir, out)
    monitor = ChangeRateMonitor(spark, workspace.output("change_rates"))
    monitor.run(workspace.stream("change_feed"))
    return monitor.read()


def stream_status_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    clock: datetime = RUN_CLOCK,
) -> DataFrame:
    """Maintain running order counts and amounts per status and tier, in sync with the warehouse load."""
    workspace = Workspace(spark, data_dir, out)
    loader = workspace.load_into(workspace.warehouse_copy(), clock)
    totals = workspace.table("status_totals")
    stream_orders_with_totals(
        workspace.stream("order_topic"), loader, totals, workspace.output("state")
    )
    return totals.read()


def stream_stuck_orders(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Return active alerts for open orders that have not changed for three days."""
    workspace = Workspace(spark, data_dir, out)
    monitor = StuckOrderMonitor(spark, workspace.output("stuck_orders"))
    monitor.run(workspace.stream("order_topic"))
    return monitor.read()


def stream_delivery_match(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Match each new order to its delivery event, if one occurred within five days."""
    workspace = Workspace(spark, data_dir, out)
    matcher = DeliveryMatcher(spark, workspace.output("delivery_matches"))
    matcher.run(workspace.stream("change_feed"))
    return matcher.read()


def stream_change_bursts(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Detect documents rewritten in quick succession, for example by a client stuck in a loop."""
    workspace = Workspace(spark, data_dir, out)
    monitor = ChangeBurstMonitor(spark, workspace.output("change_bursts"))
    monitor.run(workspace.stream("change_feed"))
    return monitor.read()
