"""Audits for missing, stale or inconsistent data between the document store and the warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ordertide.operators.messages import extract_document_images, payload
from ordertide.operators.sampling import stratified_sample
from ordertide.plans import audits
from ordertide.plans.load import get_accepted_events
from ordertide.queries.workspace import SEED
from ordertide.sources.dataset import Dataset


def source_warehouse_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the warehouse with the source collection and return missing, extra and mismatched orders."""
    dataset = Dataset(spark, data_dir)
    return audits.reconcile(
        dataset.read("order_docs"), dataset.read("warehouse_orders")
    )


def lost_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = datetime(2024, 5, 20),
    end: datetime = datetime(2024, 6, 17),
) -> DataFrame:
    """Find writes to the orders collection from `start` up to `end` that never reached the topic."""
    dataset = Dataset(spark, data_dir)
    return audits.find_unpublished_writes(
        dataset.read("order_docs"), dataset.read("order_topic"), start, end
    )


def deleted_orders_in_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve deleted document ids to order ids and check whether they remain in the warehouse after the load."""
    dataset = Dataset(spark, data_dir)
    records = dataset.read("order_topic")
    events = get_accepted_events(records, dataset.read("customer_docs"))
    return audits.trace_deletions(
        records, events, dataset.read("warehouse_orders"), dataset.read("order_docs")
    )


def late_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order events that arrived after a newer event and therefore overwrite more recent data."""
    return audits.find_late_events(Dataset(spark, data_dir).read("order_topic"))


def orders_blocked_by_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rejected events that have not been superseded by a later accepted event for the same order."""
    dataset = Dataset(spark, data_dir)
    return audits.find_blocked_orders(
        dataset.read("order_topic"), dataset.read("customer_docs")
    )


def mixed_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that the load leaves with one customer's id but another customer's name and tier."""
    dataset = Dataset(spark, data_dir)
    events = get_accepted_events(
        dataset.read("order_topic"), dataset.read("customer_docs")
    )
    return audits.find_customer_mismatches(events, dataset.read("warehouse_orders"))


def business_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order and customer ids, whose documents are silently merged by upserts and lookups."""
    dataset = Dataset(spark, data_dir)
    return audits.find_duplicate_keys(
        dataset.read("order_docs"), dataset.read("customer_docs")
    )


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer ids in orders that match no customer and therefore get the default name and tier."""
    dataset = Dataset(spark, data_dir)
    return audits.find_orphan_customer_ids(
        dataset.read("order_docs"), dataset.read("customer_docs")
    )


def order_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order number ranges missing from the warehouse. Numbers are consecutive, so each gap means data loss."""
    return audits.find_order_number_gaps(
        Dataset(spark, data_dir).read("warehouse_orders")
    )


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers linked by reassigned or reused order ids so that they can be repaired together."""
    dataset = Dataset(spark, data_dir)
    key_columns = ["order_id", "customer_id"]
    published = extract_document_images(
        dataset.read("order_topic"), **{name: payload(name) for name in key_columns}
    )
    stored = (
        dataset.read("warehouse_orders")
        .select(*key_columns)
        .union(dataset.read("order_docs").select(*key_columns))
    )
    return audits.group_linked_customers(stored.union(published.select(*key_columns)))


def warehouse_audit_sample(
    spark: SparkSession, data_dir: str, *, one_in: int = 100, seed: int = SEED
) -> DataFrame:
    """Return a reproducible sample, stratified by status and tier, for manual checks against the source."""
    orders = Dataset(spark, data_dir).read("warehouse_orders")
    audit_rows = orders.select(
        "order_id", "customer_id", "customer_tier", "status", "amount"
    )
    return stratified_sample(
        audit_rows, ["status", "customer_tier"], "order_id", one_in, seed
    )
