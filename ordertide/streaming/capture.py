"""Change data capture from the source store's change feed to topics and the warehouse."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from ordertide.domain import ORDER_TOPIC, ORDERS
from ordertide.functions.times import timestamp_literal
from ordertide.operators.envelopes import change_messages, route_changes
from ordertide.operators.sequence import by_change_id
from ordertide.plans.load import OrderLoad
from ordertide.sources.tables import Batch
from ordertide.sources.topics import Topics
from ordertide.streaming.load import stream_orders
from ordertide.streaming.progress import LogReader


class ChangeCapture:
    """Publishes changes from each collection in `routes` to that collection's topic, in feed order.

    The feed position is checkpointed under `state`. Changes already in a topic are skipped, so duplicate
    feed rows and retried batches do not produce duplicate messages.
    """

    def __init__(
        self,
        feed: DataFrame,
        topics: Topics,
        routes: Mapping[str, str],
        state: str,
        clock: datetime | None = None,
    ):
        self._topics, self._clock = topics, clock
        self._reader = LogReader(route_changes(feed, routes), state)

    def run(self, every: str | None = None) -> StreamingQuery:
        return self._reader.follow(self._publish, every)

    def run_until(self, end: datetime) -> None:
        """Publish the changes made before `end` and stop. The next run publishes the rest."""
        self._reader.follow_while(
            col("wall_time") < timestamp_literal(end), self._publish
        )

    def _publish(self, changes: DataFrame, batch: Batch | None) -> None:
        self._topics.publish(
            change_messages(self._topics.unpublished(changes), self._clock), self._clock
        )


def capture_and_load(
    feed: DataFrame,
    topics: Topics,
    loader: OrderLoad,
    state: str,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Run the capture and load queries for the orders collection, each from its own checkpoint.

    Documents that share an order id may be in different partitions, so events are applied in feed order.
    """
    capture_query = ChangeCapture(
        feed, topics, {ORDERS: ORDER_TOPIC}, f"{state}/capture", loader.clock
    ).run(every)
    feed_order_loader = replace(loader, sequencing=by_change_id)
    return [
        capture_query,
        stream_orders(
            topics.stream(ORDER_TOPIC), feed_order_loader, f"{state}/load", every
        ),
    ]
