"""Change feed monitors for change rates, update bursts and on-time delivery."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    lag,
    lit,
    octet_length,
    when,
    window,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from ordertide.domain import DELIVERED, ORDERS
from ordertide.functions.times import epoch_seconds, timestamp_literal
from ordertide.operators.envelopes import changed_document
from ordertide.operators.ordered import min_after, scan
from ordertide.operators.skew import lookup_join
from ordertide.schemas import LONG, STRING, TIMESTAMP, struct_of
from ordertide.session import materialize
from ordertide.sources.tables import Batch, KeyedTable, Table
from ordertide.streaming.progress import BatchHandler, follow


def stream_distinct_changes(
    changes: DataFrame, state: str, handler: BatchHandler, every: str | None
) -> StreamingQuery:
    """Like `follow`, but deduplicate by `change_id` within and across batches before calling `handler`."""
    seen_ids = Table(changes.sparkSession, f"{state}/seen").create(
        struct_of(change_id=LONG)
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        new_changes = batch_df.dropDuplicates(["change_id"])
        if not seen_ids.is_unwritten():
            # Ids increase over time, so file statistics let the scan skip history outside the batch's id range.
            in_range = col("change_id").between(
                *batch_df.agg(F.min("change_id"), F.max("change_id")).first()
            )
            new_changes = new_changes.join(
                seen_ids.read().filter(in_range), "change_id", "left_anti"
            )
        new_changes = materialize(new_changes)
        handler(new_changes, batch)
        # Record the ids last, so a retried batch treats the same changes as new.
        seen_ids.append(new_changes, batch)

    return follow(changes, state, process_batch, every)


def _format_interval(length: timedelta) -> str:
    return f"{int(length.total_seconds())} seconds"


class ChangeRateMonitor:
    """Counts changes and document bytes per collection and operation over sliding windows.

    Windows last `length` and start every `slide`. Totals are stored per slide and rolled up into windows at read time.
    """

    _KEYS = ("slide_start", "collection", "operation")
    _SCHEMA = struct_of(
        slide_start=TIMESTAMP,
        collection=STRING,
        operation=STRING,
        changes=LONG,
        document_bytes=LONG,
    )

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        length: timedelta = timedelta(hours=1),
        slide: timedelta = timedelta(minutes=15),
    ):
        if length % slide:
            raise ValueError("A window's length must be a whole number of slides")
        self._location = location
        self._length = _format_interval(length)
        self._slide = _format_interval(slide)
        self._slides = KeyedTable(
            spark, f"{location}/slides", self._KEYS, self._add_up_by(*self._KEYS)
        )
        self._slides.create(self._SCHEMA)

    def run(self, feed: DataFrame, every: str | None = None) -> StreamingQuery:
        changes = feed.select(
            "change_id",
            window("wall_time", self._slide)["start"].alias("slide_start"),
            coalesce("ns.coll", lit("")).alias("collection"),
            col("operation_type").alias("operation"),
            lit(1).alias("changes"),
            zeroifnull(octet_length("full_document")).alias("document_bytes"),
        )
        return stream_distinct_changes(
            changes, f"{self._location}/state", self._handle, every
        )

    def read(self) -> DataFrame:
        windows = window("slide_start", self._length, self._slide)
        windowed_df = self._slides.read().withColumn("window_start", windows["start"])
        return windowed_df.transform(
            self._add_up_by("window_start", "collection", "operation")
        )

    def _handle(self, changes: DataFrame, batch: Batch) -> None:
        self._slides.append(changes.transform(self._add_up_by(*self._KEYS)), batch)

    @staticmethod
    def _add_up_by(*keys: str) -> Callable[[DataFrame], DataFrame]:
        return lambda df: df.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in ("changes", "document_bytes"))
        )


class ChangeBurstMonitor:
    """Sessionizes each document's changes into bursts, with at most `gap` between consecutive changes.

    Changes in the same tumbling window of length `gap` always belong to one burst. Only one time span is stored per
    document and window, so a client stuck in a loop adds just a few rows a day. Adjacent spans are merged at read
    time, which allows a late change to connect two bursts.
    """

    _DOCUMENT = ("collection", "document_id")
    _SCHEMA = struct_of(
        collection=STRING,
        document_id=STRING,
        slot=LONG,
        started_at=TIMESTAMP,
        ended_at=TIMESTAMP,
        changes=LONG,
    )

    def __init__(
        self, spark: SparkSession, location: str, gap: timedelta = timedelta(minutes=30)
    ):
        self._location, self._gap = location, gap
        self._spans = KeyedTable(
            spark, f"{location}/spans", [*self._DOCUMENT, "slot"], self._join_spans
        )
        self._spans.create(self._SCHEMA)

    def run(self, feed: DataFrame, every: str | None = None) -> StreamingQuery:
        changes = feed.select(
            "change_id",
            col("ns.coll").alias("collection"),
            col("document_key._id").alias("document_id"),
            floor(
                epoch_seconds(col("wall_time")) / int(self._gap.total_seconds())
            ).alias("slot"),
            col("wall_time").alias("started_at"),
            col("wall_time").alias("ended_at"),
            lit(1).alias("changes"),
        ).dropna(subset=list(self._DOCUMENT))
        return stream_distinct_changes(
            changes, f"{self._location}/state", self._handle, every
        )

    def read(self, min_changes: int = 2) -> DataFrame:
        document_window = Window.partitionBy(*self._DOCUMENT).orderBy("slot")
        is_new_burst = (
            col("started_at") > lag("ended_at").over(document_window) + self._gap
        )
        spans = self._spans.read().withColumn("after_pause", is_new_burst)
        bursts = self._join_spans(
            spans.withColumn("burst", count_if("after_pause").over(document_window)),
            by="burst",
        )
        return bursts.filter(col("changes") >= min_changes).drop("burst")

    def _handle(self, changes: DataFrame, batch: Batch) -> None:
        self._spans.append(self._join_spans(changes), batch)

    def _join_spans(self, spans: DataFrame, by: str = "slot") -> DataFrame:
        return spans.groupBy(*self._DOCUMENT, by).agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("changes").alias("changes"),
        )


class DeliveryMatcher:
    """Matches each new order to its first delivery within `deadline`, regardless of which event arrives first.

    Each batch is matched against stored events for the same documents within `deadline` of the batch's time range.
    A matched delivery time can only decrease, so results are merged by taking the minimum.
    """

    _STEP = struct_of(
        change_id=LONG,
        document_id=STRING,
        wall_time=TIMESTAMP,
        is_delivery=BooleanType(),
    )
    _MATCH = struct_of(
        change_id=LONG, document_id=STRING, placed_at=TIMESTAMP, delivered_at=TIMESTAMP
    )

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        deadline: timedelta = timedelta(hours=120),
    ):
        self._location = location
        self._deadline = deadline
        self._steps = Table(spark, f"{location}/steps").create(self._STEP)
        self._matches = KeyedTable(
            spark, f"{location}/matches", ["change_id"], self._earliest
        ).create(self._MATCH)

    def run(self, feed: DataFrame, every: str | None = None) -> StreamingQuery:
        operation = col("operation_type")
        is_delivery = operation.isin("update", "replace") & (
            changed_document()["status"] == DELIVERED
        )
        events = (
            feed.withColumns(
                {
                    "document_id": col("document_key._id"),
                    "is_delivery": operation != "insert",
                }
            )
            .filter((col("ns.coll") == ORDERS) & col("document_id").isNotNull())
            .filter((operation == "insert") | is_delivery)
            .select(*self._STEP.names)
        )
        return follow(events, f"{self._location}/state", self._handle, every)

    def read(self) -> DataFrame:
        return self._matches.read().withColumn(
            "on_time", col("delivered_at").isNotNull()
        )

    def _handle(self, batch_df: DataFrame, batch: Batch) -> None:
        new_events = materialize(batch_df.distinct())
        events = (
            new_events
            if self._steps.is_unwritten()
            else new_events.unionByName(self._steps_near(new_events)).distinct()
        )
        event_time = col("wall_time")
        delivery_time = col("delivery")
        sort_columns = ["wall_time", "is_delivery", "change_id"]
        scanned_df = scan(
            events,
            ["document_id"],
            sort_columns,
            delivery=min_after(when(col("is_delivery"), event_time)),
        )
        match_columns = {
            "placed_at": event_time,
            "delivered_at": when(
                delivery_time <= event_time + self._deadline, delivery_time
            ),
        }
        self._matches.append(
            scanned_df.filter(~col("is_delivery")).withColumns(match_columns), batch
        )
        self._steps.append(new_events, batch)

    def _steps_near(self, new_events: DataFrame) -> DataFrame:
        min_time, max_time = new_events.agg(
            F.min("wall_time"), F.max("wall_time")
        ).first()
        if min_time is None:
            return new_events
        in_range = col("wall_time").between(
            timestamp_literal(min_time) - self._deadline,
            timestamp_literal(max_time) + self._deadline,
        )
        document_ids = new_events.select("document_id").distinct()
        return lookup_join(
            self._steps.read().filter(in_range),
            document_ids,
            ["document_id"],
            "left_semi",
        )

    @staticmethod
    def _earliest(matches: DataFrame) -> DataFrame:
        return matches.groupBy("change_id", "document_id", "placed_at").agg(
            F.min("delivered_at").alias("delivered_at")
        )
