"""Change data capture (CDC) jobs that publish document store changes and snapshots to topics."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, map_keys, size, sort_array, when

from ordertide.domain import ORDER_TOPIC, ORDERS, TOPIC_BY_COLLECTION
from ordertide.operators.envelopes import document_messages, snapshot_messages
from ordertide.operators.messages import decode_records, message_text, payload
from ordertide.plans.history import attach_current_documents
from ordertide.plans.replicas import compute_corrections
from ordertide.queries.workspace import RUN_CLOCK, Workspace
from ordertide.session import materialize
from ordertide.sources.dataset import Dataset
from ordertide.sources.topics import FileTopics
from ordertide.streaming.capture import ChangeCapture, capture_and_load


def _payload_field_count() -> Column:
    return when(col("data").isNotNull(), size("data"))


def order_change_capture(
    spark: SparkSession,
    data_dir: str,
    *,
    collection: str = ORDERS,
    topic: str = ORDER_TOPIC,
    out: str | None = None,
    clock: datetime = RUN_CLOCK,
) -> DataFrame:
    """Wrap each change to one collection in a JSON envelope, publish it, and read the topic back."""
    workspace = Workspace(spark, data_dir, out)
    topics = workspace.topics()
    ChangeCapture(
        workspace.stream("change_feed"),
        topics,
        {collection: topic},
        workspace.output("state"),
        clock,
    ).run()
    return decode_records(topics.read(topic), fields=None).select(
        "change_id",
        "topic",
        "operation",
        "document_id",
        "collection",
        col("data_type").alias("data_state"),
        _payload_field_count().alias("field_count"),
        payload("order_id").alias("order_id"),
        payload("status").alias("status"),
        message_text().alias("message"),
    )


def routed_change_capture(
    spark: SparkSession,
    data_dir: str,
    *,
    stop_at: datetime = datetime(2024, 6, 23),
    out: str | None = None,
    clock: datetime = RUN_CLOCK,
    restart_clock: datetime = RUN_CLOCK + timedelta(hours=1, milliseconds=250),
) -> DataFrame:
    """Capture each collection to its own topic, stopping at `stop_at` and restarting, then read both topics back."""
    workspace = Workspace(spark, data_dir, out)
    state_dir = workspace.output("state")
    ChangeCapture(
        workspace.stream("change_feed"),
        workspace.topics(),
        TOPIC_BY_COLLECTION,
        state_dir,
        clock,
    ).run_until(stop_at)
    ChangeCapture(
        workspace.stream("change_feed"),
        workspace.topics(),
        TOPIC_BY_COLLECTION,
        state_dir,
        restart_clock,
    ).run()
    return decode_records(workspace.topics().read_all(), ["customer_id"]).select(
        "change_id",
        "topic",
        "operation",
        col("timestamp").alias("captured_at"),
        "document_id",
        col("data_type").alias("data_state"),
        payload("customer_id").alias("customer_id"),
    )


def capture_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    clock: datetime = RUN_CLOCK,
) -> DataFrame:
    """Run the pipeline end to end: create a warehouse, capture order changes to a topic, and load that topic."""
    workspace = Workspace(spark, data_dir, out)
    warehouse = workspace.empty_warehouse()
    capture_and_load(
        workspace.stream("change_feed"),
        workspace.topics(),
        workspace.load_into(warehouse, clock),
        workspace.output("state"),
    )
    return warehouse.read()


def snapshot_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    clock: datetime = RUN_CLOCK,
) -> DataFrame:
    """Publish every stored order as an insert, giving new consumers the initial snapshot that CDC does not provide."""
    workspace = Workspace(spark, data_dir, out)
    topics = workspace.topics()
    topics.publish(
        snapshot_messages(workspace.read("order_docs"), ORDERS, ORDER_TOPIC, clock),
        clock,
    )
    return decode_records(topics.read(ORDER_TOPIC), fields=None).select(
        "document_id",
        "topic",
        sort_array(map_keys("data")).alias("data_fields"),
        payload("amount").cast("double").alias("amount"),
        payload("created_at").alias("created_text"),
        payload("updated_at").alias("updated_text"),
        message_text().alias("message"),
    )


def topic_resync(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    clock: datetime = RUN_CLOCK,
) -> DataFrame:
    """Publish only the inserts, updates and deletes needed to sync the topic's consumers with the collection.

    Corrections continue from the end offsets of the retained topic's partitions. Earlier corrections are included
    in the comparison, so reruns are idempotent. Returns all corrections published so far.
    """
    workspace = Workspace(spark, data_dir, out)
    retained_records = workspace.read("order_topic")
    end_offsets = dict(
        retained_records.groupBy("partition_id")
        .agg(F.max("record_offset") + 1)
        .collect()
    )
    topics = FileTopics(spark, workspace.output("topics"), end_offsets=end_offsets)
    corrections = compute_corrections(
        workspace.read("order_docs"),
        retained_records.unionByName(topics.read(ORDER_TOPIC).drop("change_id")),
    )
    topics.publish(
        document_messages(materialize(corrections), ORDERS, ORDER_TOPIC, clock), clock
    )
    return decode_records(topics.read(ORDER_TOPIC)).select(
        "document_id",
        "operation",
        payload("order_id").alias("order_id"),
        payload("status").alias("status"),
    )


def post_image_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order update in the change feed to the current version of its document."""
    dataset = Dataset(spark, data_dir)
    return attach_current_documents(
        dataset.read("change_feed"), dataset.read("order_docs")
    ).select(
        "change_id",
        "document_id",
        "found",
        "order_id",
        "customer_id",
        "amount",
        "status",
        "created_at",
        "updated_at",
    )
