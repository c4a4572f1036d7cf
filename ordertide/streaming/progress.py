"""Process streams in micro-batches and checkpoint their progress."""

import logging
import time
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from ordertide.session import scratch_scope
from ordertide.sources.files import CommitLog
from ordertide.sources.tables import Batch, Table

log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, Batch | None], None]


def follow(
    stream: DataFrame, state: str, handler: BatchHandler, every: str | None = None
) -> StreamingQuery:
    """Pass each micro-batch of `stream` to `handler`, resuming from the checkpoint under `state`.

    If `every` specifies a trigger interval, such as "1 minute", return the running query. Otherwise, block until
    all currently available data has been processed. After a failure, the last batch is replayed.
    """
    # Store the job id inside the checkpoint, so batch 0 of a new checkpoint is never mistaken for a retry.
    identity_log = CommitLog(stream.sparkSession, f"{state}/checkpoint/identity")
    if not len(identity_log):
        identity_log.append({"job": uuid4().hex}, after=0)
    job_id = identity_log.entry(1)["job"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        with scratch_scope():
            handler(batch_df, Batch(job_id, batch_id))
        log.info(
            "Batch %d of %s took %.1f s", batch_id, state, time.monotonic() - start_time
        )

    writer = stream.writeStream.option(
        "checkpointLocation", f"{state}/checkpoint"
    ).foreachBatch(process_batch)
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


class LogReader:
    """Consumes a log stream, optionally deferring some rows to a later run.

    All runs share one checkpoint, so each file or fetch is read once regardless of its arrival time or offsets.
    Deferred rows are stored next to the checkpoint, and the next run processes them first, without a batch id.
    Rows may be redelivered after a failure, so handlers must be idempotent.
    """

    def __init__(self, stream: DataFrame, state: str):
        self._log, self._state = stream, state
        self._held = Table(stream.sparkSession, f"{state}/held")

    def follow(self, handler: BatchHandler, every: str | None = None) -> StreamingQuery:
        """Process all remaining rows, including those deferred by earlier runs."""
        self._release(lit(True), handler, more_to_hold=False)
        return follow(self._log, self._state, handler, every)

    def follow_while(self, predicate: Column, handler: BatchHandler) -> None:
        """Process the available rows that match `predicate`, defer the rest to the next run, and stop."""
        predicate = predicate.eqNullSafe(True)

        def process_or_defer(batch_df: DataFrame, batch: Batch) -> None:
            self._held.append(batch_df.filter(~predicate))
            handler(batch_df.filter(predicate), batch)

        self._release(predicate, handler, more_to_hold=True)
        self._held.create(self._log.schema).set_properties(holding=True)
        follow(self._log, self._state, process_or_defer)

    def _release(
        self, predicate: Column, handler: BatchHandler, more_to_hold: bool
    ) -> None:
        if self._held.exists() and self._held.version().properties.get("holding"):
            deferred_df = self._held.read()
            with scratch_scope():
                handler(deferred_df.filter(predicate), None)
            self._held.replace(deferred_df.filter(~predicate), holding=more_to_hold)
