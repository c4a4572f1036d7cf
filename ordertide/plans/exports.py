"""Warehouse exports for downstream tables: extracts, totals, daily net changes and the daily backlog."""

from collections.abc import Iterable
from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    explode,
    greatest,
    inline,
    lag,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DateType

from ordertide.domain import OPEN_STATUSES
from ordertide.functions.times import in_time_range
from ordertide.functions.values import money_sum
from ordertide.operators.merge import latest
from ordertide.plans.shop import is_open
from ordertide.schemas import LONG, MONEY, MONEY_TOTAL, STRING, struct_of
from ordertide.sources.files import Folder, export_parquet
from ordertide.sources.tables import Table
from ordertide.sources.warehouse import Warehouse

STATUS_TOTAL_SCHEMA = struct_of(
    status=STRING, customer_tier=STRING, orders=LONG, amount=MONEY_TOTAL
)
DAILY_CHANGE_SCHEMA = struct_of(
    day=DateType(),
    order_id=STRING,
    action=STRING,
    old_status=STRING,
    status=STRING,
    old_amount=MONEY,
    amount=MONEY,
    old_tier=STRING,
    customer_tier=STRING,
    events=LONG,
)


def export_processed_between(
    orders: DataFrame, start: datetime, end: datetime, location: str
) -> DataFrame:
    """Overwrite the plain Parquet extract of the rows loaded from `start` up to `end`, and read it back."""
    output_path = f"{location}/{start:%Y%m%dT%H%M%S%f}-{end:%Y%m%dT%H%M%S%f}"
    return export_parquet(
        orders.filter(in_time_range(col("processed_at"), start, end)), output_path
    )


def update_status_totals(totals: Table, warehouse: Warehouse) -> None:
    """Incrementally update the order count and amount per status and tier to the current warehouse version.

    The totals record the warehouse version they reflect, and only orders written since then are applied as deltas.
    This prevents double counting, regardless of when this runs or which job wrote those orders.
    """
    current_version = warehouse.table.version()
    applied_version = (
        totals.create(STATUS_TOTAL_SCHEMA)
        .version()
        .properties.get("warehouse_version", 0)
    )
    if applied_version == current_version.number:
        return

    def to_deltas(orders: DataFrame, sign: int) -> DataFrame:
        return orders.select(
            "status", "customer_tier", lit(sign), col("amount") * sign
        ).toDF(*STATUS_TOTAL_SCHEMA.names)

    if applied_version < current_version.replaced_at:
        partial_totals = to_deltas(warehouse.read(current_version.number), 1)
    else:
        before, after = warehouse.table.before_and_after(
            applied_version, current_version.number
        )
        partial_totals = (
            totals.read().union(to_deltas(before, -1)).union(to_deltas(after, 1))
        )
    aggregates = F.sum("orders").alias("orders"), money_sum("amount").alias("amount")
    updated_totals = (
        partial_totals.groupBy("status", "customer_tier")
        .agg(*aggregates)
        .filter(col("orders") > 0)
    )
    totals.replace(updated_totals, warehouse_version=current_version.number)


def _with_previous_state(
    daily_states: DataFrame, initial_states: DataFrame
) -> DataFrame:
    """Add each order's start-of-day state `old` alongside its end-of-day state `new`.

    There is at most one row per order and day, so a plain window is safe from skew.
    """
    previous_state = lag("new").over(Window.partitionBy("order_id").orderBy("day"))
    return (
        daily_states.withColumn("old", previous_state)
        .join(initial_states, "order_id", "left")
        .withColumn("old", coalesce("old", "stored"))
    )


def daily_changes(events: DataFrame, warehouse_orders: DataFrame) -> DataFrame:
    """Compute the net changes that accepted `events` make to `warehouse_orders`, per order and arrival date."""
    state = struct("status", "amount", "customer_tier")
    dated_events = events.select(
        "order_id",
        col("appended_at").cast("date").alias("day"),
        "sequence",
        state.alias("new"),
    )
    daily_states = latest(
        dated_events.distinct(),
        ["order_id", "day"],
        ["sequence"],
        count("*").alias("events"),
    )
    old, new = col("old"), col("new")
    return (
        _with_previous_state(
            daily_states, warehouse_orders.select("order_id", state.alias("stored"))
        )
        .filter(~new.eqNullSafe(old))
        .select(
            "day",
            "order_id",
            "events",
            "new.*",
            when(old.isNull(), "inserted").otherwise("updated").alias("action"),
            old["status"].alias("old_status"),
            old["amount"].alias("old_amount"),
            old["customer_tier"].alias("old_tier"),
        )
        .select(*DAILY_CHANGE_SCHEMA.names)
    )


def export_daily_changes(
    changes: DataFrame, days: Iterable[date], location: str
) -> DataFrame:
    """Overwrite the plain Parquet partition `day=<date>` for each of `days`, leaving it empty if it has no `changes`.

    Other partitions are preserved. Read back and return all partitions.
    """
    folder = Folder(changes.sparkSession, location)
    staging_dir = f"_drafts/{uuid4().hex}"
    changes.hint("rebalance", "day").write.partitionBy("day").parquet(
        folder.locate(staging_dir)
    )
    for partition_dir in (f"day={day}" for day in days):
        folder.create(f"{staging_dir}/{partition_dir}")
        folder.supersede(f"{staging_dir}/{partition_dir}", partition_dir)
    return (
        changes.sparkSession.read.schema(DAILY_CHANGE_SCHEMA)
        .parquet(location)
        .select(*DAILY_CHANGE_SCHEMA.names)
    )


def compute_open_backlog(
    events: DataFrame, warehouse_orders: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute the order count and amount in each open status at the end of each day.

    Each change produces a negative delta for the old status and a positive delta for the new one. The backlog is
    the running total of these deltas, which avoids expanding orders across days on which they do not change.
    """
    state = struct("status", "amount")
    day = greatest(col("appended_at").cast("date"), lit(first_day))
    dated_events = events.select(
        "order_id", day.alias("day"), "sequence", state.alias("new")
    ).filter(col("day") <= last_day)
    initial_backlog = warehouse_orders.filter(is_open())
    transitions = _with_previous_state(
        latest(dated_events, ["order_id", "day"], ["sequence"]),
        initial_backlog.select("order_id", state.alias("stored")),
    )

    def build_delta(state_column: str, sign: int):
        return struct(
            f"{state_column}.status",
            lit(sign).alias("orders"),
            (col(f"{state_column}.amount") * sign).alias("amount"),
        )

    date_spine = events.sparkSession.range(
        (last_day - first_day).days + 1, numPartitions=1
    ).select(
        date_add(lit(first_day), col("id").cast("int")).alias("day"),
        explode(lit(list(OPEN_STATUSES))).alias("status"),
        lit(0).alias("orders"),
    )
    daily_deltas = (
        transitions.select(
            "day", inline(array(build_delta("old", -1), build_delta("new", 1)))
        )
        .filter(is_open())
        .unionByName(
            initial_backlog.select(
                lit(first_day).alias("day"), "status", lit(1).alias("orders"), "amount"
            )
        )
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("day", "status")
        .agg(F.sum("orders").alias("orders"), money_sum("amount").alias("amount"))
    )
    running_window = Window.partitionBy("status").orderBy("day")
    return daily_deltas.withColumns(
        {
            "orders": F.sum("orders").over(running_window),
            "amount": F.sum("amount").over(running_window).cast(MONEY_TOTAL),
        }
    )
