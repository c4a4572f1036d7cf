"""Lookup, repair and maintenance jobs for the warehouse and the retained topic."""

from collections.abc import Iterator, Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ordertide.functions.times import timestamp_literal
from ordertide.plans import exports, repairs
from ordertide.plans.erasure import erase_deleted_customers
from ordertide.plans.load import get_accepted_events
from ordertide.plans.rekeying import (
    SOURCE_POSITION_COLUMNS,
    rekey_topic,
    with_key_positions,
)
from ordertide.plans.replicas import Replica, compact_topic
from ordertide.plans.shop import shorten_customers
from ordertide.queries.workspace import RUN_CLOCK, Workspace
from ordertide.schemas import POSITION_COLUMNS
from ordertide.session import scratch_scope
from ordertide.sources.dataset import Dataset
from ordertide.sources.files import export_parquet
from ordertide.sources.warehouse import Warehouse

_EARLIER_LOAD_CUTOFFS = (datetime(2024, 5, 30), datetime(2024, 6, 9))


def orders_by_customer(
    spark: SparkSession, data_dir: str, *, customer_id: str = "CUSTOMER-1"
) -> DataFrame:
    """Return all warehouse rows for one customer."""
    return (
        Dataset(spark, data_dir)
        .read("warehouse_orders")
        .filter(col("customer_id") == customer_id)
    )


def orders_processed_between(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = datetime(2024, 4, 1),
    end: datetime = datetime(2024, 5, 1),
    out: str | None = None,
) -> DataFrame:
    """Export the warehouse rows loaded from `start` up to `end`, overwriting any earlier export of that range."""
    workspace = Workspace(spark, data_dir, out)
    return exports.export_processed_between(
        workspace.read("warehouse_orders"), start, end, workspace.output("extracts")
    )


def snapshot_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    clock: datetime = RUN_CLOCK,
) -> DataFrame:
    """Backfill orders missed by change capture from a collection snapshot and return the inserted rows."""
    workspace = Workspace(spark, data_dir, out)
    return repairs.backfill_from_snapshot(
        workspace.read("order_docs"),
        workspace.read("customer_docs"),
        workspace.warehouse_copy(),
        workspace.table("refused"),
        clock,
    )


def refresh_customer_columns(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    clock: datetime = RUN_CLOCK,
) -> DataFrame:
    """Update stale customer names and tiers, which the load never refreshes, and return the changes."""
    workspace = Workspace(spark, data_dir, out)
    return repairs.refresh_customers(
        workspace.warehouse_copy(), workspace.read("customer_docs"), clock
    )


def warehouse_compaction(
    spark: SparkSession,
    data_dir: str,
    *,
    earlier_loads: Sequence[datetime] = _EARLIER_LOAD_CUTOFFS,
    out: str | None = None,
    clock: datetime = RUN_CLOCK,
) -> DataFrame:
    """Load records up to each cutoff in `earlier_loads`, then the remainder, and compact into a single snapshot."""
    workspace = Workspace(spark, data_dir, out)
    *_, warehouse = _load_incrementally(workspace, earlier_loads, clock)
    warehouse.compact(cluster=True)
    return warehouse.read()


def live_warehouse_lookups(
    spark: SparkSession,
    data_dir: str,
    *,
    customer_id: str = "CUSTOMER-1",
    start: datetime = datetime(2024, 5, 15),
    end: datetime = datetime(2024, 6, 9),
    earlier_loads: Sequence[datetime] = _EARLIER_LOAD_CUTOFFS,
    out: str | None = None,
    clock: datetime = RUN_CLOCK,
) -> DataFrame:
    """After each incremental load, look up one customer's rows and all rows loaded from `start` up to `end`."""
    lookup_results = [
        df.select(
            lit(load_number).alias("after_load"), lit(lookup_name).alias("lookup"), "*"
        )
        for load_number, warehouse in enumerate(
            _load_incrementally(Workspace(spark, data_dir, out), earlier_loads, clock),
            1,
        )
        for lookup_name, df in (
            ("customer", warehouse.of_customer(customer_id)),
            ("processed", warehouse.processed_between(start, end)),
        )
    ]
    return reduce(lambda acc, df: acc.union(df), lookup_results)


def _load_incrementally(
    workspace: Workspace, cutoffs: Sequence[datetime], clock: datetime
) -> Iterator[Warehouse]:
    """Load the records appended before each cutoff, then the remainder, yielding the warehouse after each load."""
    warehouse = workspace.warehouse_copy()
    pending_records = workspace.read("order_topic")
    for cutoff in cutoffs:
        before_cutoff = col("appended_at") < timestamp_literal(cutoff)
        workspace.load_into(warehouse, cutoff).apply(
            pending_records.filter(before_cutoff)
        )
        pending_records = pending_records.filter(~before_cutoff)
        yield warehouse
    workspace.load_into(warehouse, clock).apply(pending_records)
    yield warehouse


def dead_letter_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    clock: datetime = RUN_CLOCK,
) -> DataFrame:
    """Load, truncate oversized customer names and tiers, replay the quarantine, and return the recovered orders."""
    workspace = Workspace(spark, data_dir, out)
    warehouse = workspace.empty_warehouse()
    customers = workspace.collection_copy("customer_docs")
    loader = workspace.load_into(warehouse, clock, customers.read)
    loader.rebuild(workspace.read("order_topic"))
    shorten_customers(customers)
    recovered = repairs.replay_quarantine(loader)
    return warehouse.rows_for(recovered).join(recovered, "order_id")


def warehouse_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    until: datetime = datetime(2024, 6, 3),
    out: str | None = None,
) -> DataFrame:
    """Restore the warehouse as of `until` to a new location, using its earlier snapshot and the topic."""
    workspace = Workspace(spark, data_dir, out)
    warehouse = workspace.warehouse_copy()
    repairs.restore_as_of(
        workspace.read("order_topic"), workspace.read("customer_docs"), warehouse, until
    )
    return warehouse.read()


def upsert_newest_wins(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    clock: datetime = RUN_CLOCK,
) -> DataFrame:
    """Upsert the topic's events with a version check so that a late or resent event never overwrites newer data."""
    workspace = Workspace(spark, data_dir, out)
    warehouse = workspace.warehouse_copy()
    repairs.upsert_by_event_time(
        get_accepted_events(
            workspace.read("order_topic"), workspace.read("customer_docs"), clock
        ),
        warehouse,
    )
    warehouse.compact()
    return warehouse.read()


def warehouse_add_column(
    spark: SparkSession,
    data_dir: str,
    *,
    field: str = "channel",
    out: str | None = None,
    clock: datetime = RUN_CLOCK,
) -> DataFrame:
    """Add a previously dropped payload field to the warehouse schema and backfill it by replaying the topic."""
    workspace = Workspace(spark, data_dir, out)
    warehouse = workspace.warehouse_copy()
    warehouse.add_payload_field(field)
    workspace.load_into(warehouse, clock).apply(workspace.read("order_topic"))
    return warehouse.read()


def warehouse_daily_changes(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Export the warehouse's net changes per day, overwriting each day for which the topic has records."""
    workspace = Workspace(spark, data_dir, out)
    records = workspace.read("order_topic")
    days = [
        row[0]
        for row in records.select(col("appended_at").cast("date")).distinct().collect()
    ]
    changes = exports.daily_changes(
        get_accepted_events(records, workspace.read("customer_docs")),
        workspace.read("warehouse_orders"),
    )
    return exports.export_daily_changes(
        changes, days, workspace.output("daily_changes")
    )


def daily_open_backlog(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2024, 5, 20),
    last_day: date = date(2024, 6, 16),
) -> DataFrame:
    """Compute the count and value of open orders in the warehouse at the end of each day."""
    dataset = Dataset(spark, data_dir)
    events = get_accepted_events(
        dataset.read("order_topic"), dataset.read("customer_docs")
    )
    return exports.compute_open_backlog(
        events, dataset.read("warehouse_orders"), first_day, last_day
    )


def orders_mirror(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Build a replica of the orders collection, applying the replace and delete events that the warehouse ignores."""
    workspace = Workspace(spark, data_dir, out)
    replica = Replica.of_orders(spark, workspace.output("orders_mirror"))
    replica.apply(workspace.read("order_topic"))
    return replica.read()


def topic_compaction(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Store the latest record per document so that new consumers don't have to read the whole topic."""
    workspace = Workspace(spark, data_dir, out)
    compacted = workspace.store(
        "compacted_topic", compact_topic(workspace.read("order_topic"))
    )
    return compacted.select(
        "document_id",
        *POSITION_COLUMNS,
        "appended_at",
        "operation",
        "msg_value",
        "superseded",
    )


def topic_rekey(
    spark: SparkSession, data_dir: str, *, partitions: int = 32, out: str | None = None
) -> DataFrame:
    """Rekey the orders topic by document into a new topic with `partitions` partitions, and read it back."""
    workspace = Workspace(spark, data_dir, out)
    rekeyed = with_key_positions(
        rekey_topic(
            workspace.read("order_topic"), workspace.output("rekeyed_topic"), partitions
        )
    )
    return rekeyed.select(
        *SOURCE_POSITION_COLUMNS,
        "msg_key",
        "key_position",
        *POSITION_COLUMNS,
        "msg_value",
    )


def customer_erasure(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Export the customers topic, dump and warehouse with deleted customers erased, and return the stored receipt.

    No version of the copies ever contains the erased data. Each is named after the table it is meant to replace.
    Staged customer names are removed, and the erasure receipt is written last.
    """
    workspace = Workspace(spark, data_dir, out)
    tables = ["customer_topic", "customer_dump", "warehouse_orders"]
    with scratch_scope():
        *redacted_copies, receipt = erase_deleted_customers(
            *map(workspace.read, tables)
        )
        for table, df in zip(tables, redacted_copies):
            export_parquet(df, workspace.output(f"{table}.parquet"))
        return export_parquet(receipt, workspace.output("erasure_receipt.parquet"))
