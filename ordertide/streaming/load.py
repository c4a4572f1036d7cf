"""Stream the orders topic into the warehouse."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from ordertide.functions.expressions import map_lookup
from ordertide.plans.exports import update_status_totals
from ordertide.plans.load import OrderLoad
from ordertide.sources.commits import ConsumerGroup
from ordertide.sources.tables import Batch, Table
from ordertide.streaming.progress import BatchHandler, LogReader


def stream_orders(
    records: DataFrame, loader: OrderLoad, state: str, every: str | None = None
) -> StreamingQuery:
    """Load a stream of topic records. Restarting with the same `state` causes no data loss or duplicates."""
    return LogReader(records, state).follow(loader.apply, every)


def stream_orders_until(
    records: DataFrame, loader: OrderLoad, state: str, stop_offsets: Mapping[int, int]
) -> None:
    """Load the records below each partition's stop offset and defer the rest to the next run with this `state`.

    Partitions without a stop offset are deferred entirely. Subsequent loads take precedence over this run's rows.
    """
    below_stop_offset = col("record_offset") < map_lookup(
        col("partition_id"), stop_offsets
    )
    LogReader(records, state).follow_while(below_stop_offset, loader.apply)
    loader.warehouse.next_generation()


def make_load_and_commit_handler(
    loader: OrderLoad, group: ConsumerGroup
) -> BatchHandler:
    """Return a handler that commits a batch's offsets for `group` only after loading the batch.

    Committed offsets are for monitoring. Restarts resume from the checkpoint, so a record that appears below a
    committed offset is still loaded.
    """

    def process_batch(records: DataFrame, batch: Batch | None) -> None:
        loader.apply(records, batch)
        group.commit(records, loader.clock)

    return process_batch


def stream_orders_with_totals(
    records: DataFrame,
    loader: OrderLoad,
    totals: Table,
    state: str,
    every: str | None = None,
) -> StreamingQuery:
    """Load into a Parquet warehouse and update `totals` by status and tier after each batch."""

    def process_batch(batch_df: DataFrame, batch: Batch | None) -> None:
        loader.apply(batch_df, batch)
        update_status_totals(totals, loader.warehouse)

    update_status_totals(totals, loader.warehouse)
    return LogReader(records, state).follow(process_batch, every)
