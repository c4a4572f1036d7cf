"""Load the warehouse: parse, filter, enrich and validate topic records, then upsert or quarantine them."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from ordertide.functions.expressions import map_lookup
from ordertide.functions.times import timestamp_literal, now
from ordertide.operators.sequence import (
    SequenceBuilder,
    by_arrival,
    aggregate_net_changes,
)
from ordertide.operators.validation import (
    REJECT_STAGES,
    Enrichment,
    validate_records,
    is_accepted,
    is_rejected,
    look_up_customers,
)
from ordertide.schemas import (
    ARRIVAL_ORDER,
    POSITION_COLUMNS,
    TOPIC_RECORD_SCHEMA,
    WAREHOUSE_COLUMNS,
)
from ordertide.session import materialize, scratch_scope
from ordertide.sources.files import CommitLog
from ordertide.sources.tables import Batch, KeyedTable
from ordertide.sources.warehouse import OrderSink

log = logging.getLogger(__name__)

_MAX_TOP_K = 1_000_000


def get_accepted_events(
    records: DataFrame, customers: DataFrame, clock: datetime | None = None
) -> DataFrame:
    """Return the events a load would apply, with arrival columns and `sequence`. Duplicates are not removed."""
    accepted = validate_records(records, customers, keep_bytes=False).filter(
        is_accepted()
    )
    timestamped = accepted.withColumn("processed_at", now(clock))
    return timestamped.select(
        *WAREHOUSE_COLUMNS, *ARRIVAL_ORDER, by_arrival(0).alias("sequence")
    )


def _quarantine_struct() -> Column:
    outcome = col("outcome")
    stage = map_lookup(outcome, REJECT_STAGES)
    return struct(
        *TOPIC_RECORD_SCHEMA.names,
        "sequence",
        stage.alias("stage"),
        outcome.alias("reason"),
    )


def find_rejects(records: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the deduplicated records a load would quarantine, with the rejection stage and reason."""
    rejected = (
        validate_records(records, customers)
        .filter(is_rejected())
        .withColumn("sequence", by_arrival(0))
    )
    return (
        rejected.select(_quarantine_struct().alias("reject"))
        .select("reject.*")
        .dropDuplicates(POSITION_COLUMNS)
    )


def report_rejects(quarantined: DataFrame) -> dict[str, int]:
    """Log and return the number of quarantined records per reason."""
    counts = dict(sorted(quarantined.groupBy("reason").count().collect()))
    log.log(
        logging.WARNING if counts else logging.INFO,
        "Quarantined records by reason: %s",
        counts,
    )
    return counts


class BatchResult(NamedTuple):
    """The result of processing a batch: one net change per order, and the deduplicated rejected records."""

    changes: DataFrame
    rejects: DataFrame


@dataclass(frozen=True)
class OrderLoad:
    """The pipeline from topic records to warehouse rows, shared by batch and streaming jobs.

    `customers` is called for every batch, so each batch sees the current collection. Without a `clock`,
    `processed_at` is the batch start time.
    """

    warehouse: OrderSink
    quarantine: KeyedTable
    customers: Callable[[], DataFrame]
    clock: datetime | None = None
    sequencing: SequenceBuilder = by_arrival
    enrich: Enrichment = look_up_customers

    def settle(self, records: DataFrame, *extra_aggs: Column) -> BatchResult:
        """Compute a batch's net changes and rejects, with `extra_aggs` per order. An existing `sequence` is preserved.

        Both outputs share one scan and one shuffle: a single aggregation groups accepted events by order and
        rejects by partition and offset. Only the much smaller aggregated result is materialized.
        """
        extra_fields = self.warehouse.extra_fields()
        validated = validate_records(
            records, self.customers(), enrich=self.enrich, extra_fields=extra_fields
        )
        sequence = (
            col("sequence")
            if "sequence" in records.columns
            else self.sequencing(self.warehouse.generation())
        )
        events = (
            validated.withColumns(
                {"sequence": sequence, "processed_at": now(self.clock)}
            )
            .withColumns(
                {
                    "order_id": when(is_accepted(), col("order_id")),
                    "position": when(is_rejected(), struct(*POSITION_COLUMNS)),
                    "reject": when(is_rejected(), _quarantine_struct()),
                }
            )
            .select(
                *WAREHOUSE_COLUMNS, "extra_values", "sequence", "position", "reject"
            )
        )
        aggregated = materialize(
            aggregate_net_changes(events, *extra_aggs, keys=["order_id", "position"])
        )
        return BatchResult(
            changes=aggregated.filter(col("order_id").isNotNull()).drop(
                "position", "reject"
            ),
            rejects=aggregated.filter(col("reject.reason").isNotNull()).select(
                "reject.*"
            ),
        )

    def store(self, result: BatchResult, batch: Batch | None = None) -> None:
        # Always write rejects: a retry may see different customers and reject other records. They merge by position.
        self.quarantine.append(result.rejects)
        self.warehouse.upsert(result.changes, batch)

    def apply(self, records: DataFrame, batch: Batch | None = None) -> None:
        """Upsert valid records and quarantine invalid ones."""
        with scratch_scope():
            self.store(self.settle(records), batch)

    def rebuild(self, records: DataFrame) -> None:
        """Rebuild the warehouse and quarantine from `records`, overwriting existing data."""
        with scratch_scope():
            result = self.settle(records)
            self.quarantine.replace(result.rejects)
            self.warehouse.replace(result.changes)


def load_next_records(
    records: DataFrame, loader: OrderLoad, limit: int, checkpoint_dir: str
) -> None:
    """Load the next `limit` records in arrival order, valid or not, and save a checkpoint for the next call."""
    commit_log = CommitLog(records.sparkSession, f"{checkpoint_dir}/last_arrival")
    if start := commit_log.latest({}):
        records = records.filter(_arrived_after(start))
    if end := _find_nth_arrival(records, limit):
        loader.apply(records.filter(~_arrived_after(end)))
        commit_log.append(end)


def _arrived_after(arrival: dict) -> Column:
    appended_at, partition, offset = map(col, ARRIVAL_ORDER)
    cutoff = timestamp_literal(datetime.fromisoformat(arrival["appended_at"]))
    is_later_offset = (partition == arrival["partition_id"]) & (
        offset > arrival["record_offset"]
    )
    return (appended_at > cutoff) | (
        (appended_at == cutoff)
        & ((partition > arrival["partition_id"]) | is_later_offset)
    )


def _find_nth_arrival(records: DataFrame, n: int) -> dict | None:
    """Return the arrival time and position of the n-th distinct record, or of the last if there are fewer.

    Takes the top 2n rows to avoid deduplicating the whole topic. The top-k query is repeated if more than half
    of those rows are duplicates, or if n exceeds what a single task should collect.
    """
    cursor = None
    while n > 0:
        remaining = records.filter(_arrived_after(cursor)) if cursor else records
        candidates = (
            remaining.select(*ARRIVAL_ORDER)
            .orderBy(*ARRIVAL_ORDER)
            .limit(min(2 * n, _MAX_TOP_K))
        )
        page = candidates.distinct().orderBy(*ARRIVAL_ORDER).limit(min(n, _MAX_TOP_K))
        count, last_arrival = page.agg(
            F.count("*"), F.max(struct(*ARRIVAL_ORDER))
        ).first()
        if not count:
            break
        cursor = last_arrival.asDict() | {
            "appended_at": last_arrival.appended_at.isoformat()
        }
        n -= count
    return cursor
