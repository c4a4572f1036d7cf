"""Point-in-time mapping of business keys to documents, allowing for duplicate keys, key changes and deletes."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from ordertide.functions.times import micros_between, timestamp_literal
from ordertide.operators.ordered import Scan, lead_struct, max_before, multi_step_scan
from ordertide.operators.skew import lookup_join
from ordertide.schemas import ARRIVAL_ORDER, CAPTURE_ORDER
from ordertide.session import keeps_only_result, materialize

# Every timestamp, in microseconds since year 1, is below 2^_TIME_BITS.
_TIME_BITS = 62


@keeps_only_result
def key_holders(changes: DataFrame, key: str) -> DataFrame:
    """Return the minimum active `document_id` for each value of `key`, effective from `since`; null if none.

    `changes` are images and deletions. Each takes effect on arrival, unless one captured later has already arrived.
    """
    intervals = materialize(_build_validity_intervals(changes, key))
    points = intervals.select(
        key, explode(array("since", "until")).alias("since")
    ).dropna()
    duplicate_keys = materialize(
        intervals.groupBy(key).count().filter(col("count") > 1).select(key)
    )
    unique = lookup_join(
        intervals, duplicate_keys, [key], "left_anti", stored_table=True
    )
    tombstones = unique.filter(col("until").isNotNull()).select(key, "until", lit(None))
    duplicates = (
        lookup_join(df, duplicate_keys, [key], "left_semi", stored_table=True)
        for df in (intervals, points)
    )
    return (
        unique.select(key, "since", "document_id")
        .union(tombstones)
        .union(_min_document_as_of(*duplicates, key))
    )


def _build_validity_intervals(changes: DataFrame, key: str) -> DataFrame:
    """Return the [`since`, `until`) intervals in which a document is active with one value of `key`.

    `until` is null for an open-ended interval.
    """
    history = changes.select(
        "document_id", *CAPTURE_ORDER, when(~col("deleted"), col(key)).alias(key)
    ).distinct()
    state = struct(*CAPTURE_ORDER, key)
    is_newer = col("known").isNull() | (state > col("known"))

    def find_key_changes(df: DataFrame, scan_fn: Scan) -> DataFrame:
        changed = scan_fn(df, known=max_before(state)).filter(
            is_newer & ~col(key).eqNullSafe(col("known")[key])
        )
        return scan_fn(changed.drop("known"), next=lead_struct("appended_at"))

    intervals = multi_step_scan(
        history, ["document_id"], ARRIVAL_ORDER, find_key_changes
    ).select(
        key,
        "document_id",
        col("appended_at").alias("since"),
        col("next.appended_at").alias("until"),
    )
    return intervals.filter(
        col(key).isNotNull() & ~col("since").eqNullSafe(col("until"))
    )


def _min_document_as_of(intervals: DataFrame, points: DataFrame, key: str) -> DataFrame:
    """Return the minimum document id whose validity interval covers each of `points`.

    As in a segment tree, an interval is split into aligned power-of-two spans, at most two per length, and a point
    falls in one span of each length. Joining on span is linear, however many documents share a key.
    """

    def to_micros(time_col: str) -> Column:
        return coalesce(
            micros_between(timestamp_literal(datetime.min), col(time_col)),
            lit(2**_TIME_BITS),
        )

    def span_index(micros: Column) -> Column:
        return call_function("shiftright", micros, col("level"))

    levels = explode(sequence(lit(0), lit(_TIME_BITS)))
    start = -span_index(-to_micros("since"))
    end = span_index(to_micros("until"))
    boundary_spans = array_compact(
        array(when(start % 2 == 1, start), when(end % 2 == 1, end - 1))
    )
    spans = (
        intervals.withColumn("level", levels)
        .filter(start < end)
        .withColumn("span", explode(boundary_spans))
    )
    min_per_span = spans.groupBy(key, "level", "span").agg(
        F.min("document_id").alias("document_id")
    )
    probes = (
        points.distinct()
        .withColumn("level", levels)
        .withColumn("span", span_index(to_micros("since")))
    )
    return (
        lookup_join(probes, min_per_span, [key, "level", "span"])
        .groupBy(key, "since")
        .agg(F.min("document_id"))
    )
