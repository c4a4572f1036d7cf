"""Alerts on open orders that have stopped changing."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DateType

from ordertide.domain import OPEN_STATUSES
from ordertide.functions.times import timestamp_literal, in_time_range
from ordertide.operators.messages import payload
from ordertide.plans.replicas import Replica, last_captured
from ordertide.schemas import STRING, TIMESTAMP, struct_of
from ordertide.session import materialize
from ordertide.sources.tables import Batch, KeyedTable
from ordertide.streaming.progress import follow

_ALERT_SCHEMA = struct_of(
    document_id=STRING,
    order_id=STRING,
    customer_id=STRING,
    status=STRING,
    last_change_at=TIMESTAMP,
    due_at=TIMESTAMP,
    raised=BooleanType(),
)
_TIMER_SCHEMA = struct_of(document_id=STRING, due_at=TIMESTAMP, day=DateType())


class StuckOrderMonitor:
    """Flags open orders whose last change was captured more than `timeout` before the latest record arrived.

    Each change that leaves an order open registers a timer, partitioned by due date. A batch evaluates only the
    documents it changes and those whose timers expire as the high-water mark (the latest arrival time) advances.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        timeout: timedelta = timedelta(hours=72),
    ):
        self._location, self._patience = location, timeout
        fields = ("order_id", "customer_id", "status")
        self._documents = Replica(
            spark,
            f"{location}/documents",
            fields,
            {name: payload(name) for name in fields},
        )
        self._alerts = KeyedTable(spark, f"{location}/alerts", ["document_id"]).create(
            _ALERT_SCHEMA
        )

    def run(self, records: DataFrame, every: str | None = None) -> StreamingQuery:
        return follow(records, f"{self._location}/state", self._handle, every)

    def read(self) -> DataFrame:
        return self._alerts.read().filter("raised").drop("raised")

    def _handle(self, records: DataFrame, batch: Batch) -> None:
        prev_high_water_mark = datetime.fromisoformat(
            self._alerts.version().properties.get("horizon", datetime.min.isoformat())
        )
        high_water_mark = max(
            prev_high_water_mark,
            records.agg(F.max("appended_at")).first()[0] or prev_high_water_mark,
        )
        due_at = col("captured_at") + self._patience
        is_open = (~col("deleted") & col("status").isin(*OPEN_STATUSES)).eqNullSafe(
            True
        )
        is_overdue = due_at < timestamp_literal(high_water_mark)

        latest_changes = materialize(last_captured(self._documents.changes(records)))
        self._documents.table.append(latest_changes, batch)
        timers = latest_changes.filter(is_open & ~is_overdue).withColumns(
            {"due_at": due_at, "day": due_at.cast("date")}
        )
        affected_ids = latest_changes.select("document_id").union(
            self._file_and_recall(timers, prev_high_water_mark, high_water_mark)
        )

        states = self._documents.table.rows_for(affected_ids).withColumns(
            {
                "last_change_at": col("captured_at"),
                "due_at": due_at,
                "raised": is_open & is_overdue,
            }
        )
        existing_alerts = self._alerts.rows_for(latest_changes).selectExpr(
            "document_id", "raised AS was_raised"
        )
        self._alerts.append(
            states.join(existing_alerts, "document_id", "left").filter(
                "raised OR was_raised"
            ),
            batch,
        )
        # Advance the high-water mark last, so a retried batch fires the same timers.
        self._alerts.set_properties(horizon=high_water_mark.isoformat())

    def _file_and_recall(
        self, timers: DataFrame, start: datetime, end: datetime
    ) -> DataFrame:
        """Append `timers` and return the ids of documents due in [`start`, `end`). Duplicate timers are harmless."""
        timers_path = f"{self._location}/reminders"
        timers.to(_TIMER_SCHEMA).write.mode("append").partitionBy("day").parquet(
            timers_path
        )
        stored_timers = timers.sparkSession.read.schema(_TIMER_SCHEMA).parquet(
            timers_path
        )
        is_due = col("day").between(str(start.date()), str(end.date())) & in_time_range(
            col("due_at"), start, end
        )
        return stored_timers.filter(is_due).select("document_id")
