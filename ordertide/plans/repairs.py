"""Warehouse merge, backfill and repair jobs that run outside the regular load."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, greatest, struct, when

from ordertide.functions.expressions import any_of
from ordertide.functions.times import timestamp_literal, now
from ordertide.functions.values import truncate_text, exceeds_varchar_width
from ordertide.operators.customers import with_customer
from ordertide.operators.events import snapshot_events
from ordertide.operators.merge import collapse_upserts
from ordertide.operators.sequence import (
    FIRST_EVENT_COLUMNS,
    by_arrival,
    aggregate_net_changes,
)
from ordertide.operators.validation import check_constraints, is_accepted
from ordertide.plans.load import OrderLoad, get_accepted_events
from ordertide.schemas import INSERT_ONLY_COLUMNS, WAREHOUSE_COLUMNS, MAX_LENGTHS
from ordertide.session import cached, materialize
from ordertide.sources.tables import Table
from ordertide.sources.warehouse import Warehouse


def upsert_with_report(records: DataFrame, loader: OrderLoad) -> DataFrame:
    """Load `records` into a Parquet warehouse as one batch; return upserted rows with their old status and amount."""
    warehouse: Warehouse = loader.warehouse
    previous_version = warehouse.version()
    result = loader.settle(records, _count_distinct_events("events"))
    loader.store(result)

    previous_rows = warehouse.table.rows_for(result.changes, previous_version)
    old_values = previous_rows.select(
        "order_id", struct("status", "amount").alias("old")
    )
    upserted = warehouse.rows_for(result.changes).join(
        result.changes.select("order_id", "events"), "order_id"
    )
    return upserted.join(old_values, "order_id", "left").select(
        *WAREHOUSE_COLUMNS,
        when(col("old").isNull(), "inserted").otherwise("updated").alias("action"),
        "events",
        col("old.status").alias("old_status"),
        col("old.amount").alias("old_amount"),
    )


def _count_distinct_events(alias: str) -> Column:
    """Count an order's distinct events by sequence, since duplicate records have the same sequence."""
    return count_distinct("last_sequence").alias(alias)


def upsert_by_event_time(events: DataFrame, warehouse: Warehouse) -> None:
    """Upsert accepted events by event time instead of arrival order, so late events can't overwrite newer data.

    An event's version is its update time, falling back to its creation time. Ties go to the later arrival.
    """
    version = coalesce("order_updated_at", "order_created_at")
    sequence = by_arrival(warehouse.generation())
    latest_events = collapse_upserts(
        events.select(
            *WAREHOUSE_COLUMNS,
            version.alias("version"),
            sequence.alias("first_sequence"),
        ),
        ["order_id"],
        FIRST_EVENT_COLUMNS,
        ["first_sequence"],
        ["version", "first_sequence"],
        F.max("first_sequence").alias("last_arrival"),
    ).transform(materialize)
    existing = warehouse.table.rows_for(latest_events).select(
        "order_id", "last_sequence", version.alias("stored_version")
    )
    upserts = latest_events.join(existing, "order_id", "left").filter(
        col("stored_version").isNull() | (col("version") >= col("stored_version"))
    )
    warehouse.revise(
        upserts.withColumn("last_sequence", greatest("last_sequence", "last_arrival"))
    )


def restore_as_of(
    records: DataFrame, customers: DataFrame, warehouse: Warehouse, until: datetime
) -> None:
    """Roll a warehouse backup forward to `until` (exclusive), as if each record had been loaded on arrival."""
    events = get_accepted_events(
        records.filter(col("appended_at") < timestamp_literal(until)), customers
    )
    arrival_columns = {
        "processed_at": col("appended_at"),
        "sequence": by_arrival(warehouse.generation()),
    }
    warehouse.upsert(aggregate_net_changes(events.withColumns(arrival_columns)))
    warehouse.compact()


def backfill_from_snapshot(
    orders: DataFrame,
    customers: DataFrame,
    warehouse: Warehouse,
    rejects_table: Table,
    clock: datetime | None = None,
) -> DataFrame:
    """Insert orders from a collection snapshot that are missing from the warehouse, and return the inserted rows.

    Documents that violate a constraint are listed in `rejects_table` with the reason.
    """
    previous_version = warehouse.version()
    events = with_customer(snapshot_events(orders), customers).withColumn(
        "processed_at", now(clock)
    )
    with cached(
        check_constraints(events).select("document_id", "outcome", *WAREHOUSE_COLUMNS)
    ) as validated:
        rejected = validated.filter(~is_accepted()).select(
            "document_id", col("outcome").alias("reason")
        )
        rejects_table.create(rejected.schema).replace(rejected)
        deduplicated = collapse_upserts(
            validated.filter(is_accepted()),
            ["order_id"],
            INSERT_ONLY_COLUMNS,
            ["document_id"],
            ["document_id"],
        )
        warehouse.insert(deduplicated.join(warehouse.read(), "order_id", "left_anti"))
    return warehouse.table.appended(previous_version, warehouse.version()).select(
        *WAREHOUSE_COLUMNS
    )


def refresh_customers(
    warehouse: Warehouse, customers: DataFrame, clock: datetime | None = None
) -> DataFrame:
    """Update rows with the current customer name and tier if both fit their column widths, and return the changes."""
    column_renames = {"customer_name": "old_name", "customer_tier": "old_tier"}
    changed = (
        with_customer(
            warehouse.table.read().withColumnsRenamed(column_renames), customers
        )
        .filter(
            ~any_of(
                exceeds_varchar_width(col(name), MAX_LENGTHS[name])
                for name in column_renames
            )
        )
        .withColumns(
            {
                name: truncate_text(col(name), MAX_LENGTHS[name])
                for name in column_renames
            }
        )
        .filter(
            any_of(
                ~col(name).eqNullSafe(col(old_column))
                for name, old_column in column_renames.items()
            )
        )
        .withColumn("processed_at", now(clock))
    )
    changed = materialize(changed)
    warehouse.revise(changed)
    return changed.select(
        "order_id",
        "customer_id",
        "old_name",
        "customer_name",
        "old_tier",
        "customer_tier",
        "processed_at",
    )


def replay_quarantine(loader: OrderLoad) -> DataFrame:
    """Retry the quarantined records, and return the number of `recovered_events` per order.

    Events retain their sequence, so they are applied in their original order and never overwrite newer events.
    """
    result = loader.settle(
        loader.quarantine.read().drop("stage", "reason"),
        _count_distinct_events("recovered_events"),
    )
    loader.warehouse.upsert(result.changes)
    loader.quarantine.replace(result.rejects)
    return result.changes.select("order_id", "recovered_events")
