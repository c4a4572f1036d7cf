"""Maintain a customer dimension from the customers topic, so enrichment does not query the source store."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from ordertide.domain import DEFAULT_NAME, DEFAULT_TIER
from ordertide.functions.times import timestamp_literal
from ordertide.functions.values import column_or_default
from ordertide.operators.customers import fill_unknown_customers
from ordertide.operators.holders import key_holders
from ordertide.operators.messages import extract_document_changes
from ordertide.operators.ordered import as_of_join
from ordertide.operators.skew import prefilter
from ordertide.operators.validation import prune_raw_bytes
from ordertide.plans.load import OrderLoad
from ordertide.plans.replicas import Replica, customer_values
from ordertide.schemas import CAPTURE_ORDER, CUSTOMER_FIELDS, TOPIC_RECORD_SCHEMA
from ordertide.session import materialize
from ordertide.sources.tables import Batch, Table
from ordertide.streaming.load import stream_orders
from ordertide.streaming.progress import follow


def stream_replica(
    records: DataFrame, replica: Replica, state: str, every: str | None = None
) -> StreamingQuery:
    """Apply a topic's document images and deletes to `replica`. Skip other records, including invalid ones."""
    return follow(records, state, replica.apply, every)


class CustomerChangelog:
    """Version history of customer documents: the snapshot `dump` plus the changes captured since `dumped_at`."""

    def __init__(
        self, spark: SparkSession, location: str, dump: DataFrame, dumped_at: datetime
    ):
        self._dumped_at = dumped_at
        self.table = Table(spark, location).create(
            self._changes(spark.range(0).to(TOPIC_RECORD_SCHEMA)).schema
        )
        if self.table.is_unwritten():
            sentinel_timestamps = dict.fromkeys(
                ["captured_at", "appended_at"], timestamp_literal(datetime(1900, 1, 1))
            )
            defaults = {
                "name": column_or_default("name", DEFAULT_NAME),
                "tier": column_or_default("tier", DEFAULT_TIER),
            }
            self.table.replace(
                dump.withColumns(
                    {**sentinel_timestamps, **defaults, "deleted": lit(False)}
                )
            )

    def apply(self, records: DataFrame, batch: Batch | None = None) -> None:
        self.table.append(self._changes(records), batch)

    def _changes(self, records: DataFrame) -> DataFrame:
        changes = extract_document_changes(
            records, CUSTOMER_FIELDS, **customer_values()
        )
        return changes.filter(col("captured_at") >= timestamp_literal(self._dumped_at))


def stream_both_topics(
    order_records: DataFrame,
    customer_records: DataFrame,
    changelog: CustomerChangelog,
    loader: OrderLoad,
    state: str,
    every: str | None = None,
) -> StreamingQuery:
    """Consume the orders and customers topics, enriching each order event with its customer as of arrival time.

    Once an order batch's offsets are fixed, all available customer records are consumed before it is enriched. Orders
    therefore never get ahead of the customers topic, and the result is independent of either stream's batch boundaries.
    """

    def refresh_customers() -> DataFrame:
        follow(customer_records, f"{state}/customers", changelog.apply)
        return changelog.table.read()

    as_of_loader = replace(
        loader, customers=refresh_customers, enrich=with_customer_at_arrival
    )
    return stream_orders(order_records, as_of_loader, f"{state}/orders", every)


def with_customer_at_arrival(events: DataFrame, states: DataFrame) -> DataFrame:
    """Enrich each event from the document that was active for its customer id when the event arrived.

    If several documents match, use the lowest document id. Its state is the latest captured version that arrived
    at or before the event's arrival time.
    """
    events = materialize(prune_raw_bytes(events, states))
    states = materialize(
        prefilter(states, prefilter(states, events, ["customer_id"]), ["document_id"])
    )
    key_owners = key_holders(states, "customer_id")
    events_with_owner = as_of_join(
        events,
        key_owners,
        key="customer_id",
        time="appended_at",
        since="since",
        rank=["since"],
        name="by",
    )
    joined_df = as_of_join(
        events_with_owner.withColumn("document_id", col("by.document_id")),
        states,
        key="document_id",
        time="appended_at",
        since="appended_at",
        rank=CAPTURE_ORDER,
        name="customer",
    )
    customer_columns = {
        "customer_document_id": col("document_id"),
        "customer_name": col("customer.name"),
        "customer_tier": col("customer.tier"),
    }
    return fill_unknown_customers(joined_df.withColumns(customer_columns)).drop(
        "by", "customer", "document_id"
    )
