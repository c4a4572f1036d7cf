"""Topic and load health metrics: record counts, schema drift, consumer lag, offset gaps, latency and hot keys."""

from collections.abc import Sequence
from datetime import timedelta
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc_nulls_last,
    inline,
    inline_outer,
    lit,
    map_entries,
    max_by,
    percentile_approx,
    when,
    zeroifnull,
)

from ordertide.domain import CUSTOMER_TOPIC, ORDER_TOPIC
from ordertide.functions.expressions import any_of
from ordertide.functions.times import micros_between
from ordertide.functions.values import money_sum
from ordertide.operators.gaps import find_gaps
from ordertide.operators.messages import (
    parse_messages,
    payload,
    payload_types,
    sent_at,
    repartition_small_input,
)
from ordertide.operators.skew import lookup_join
from ordertide.operators.validation import (
    FILTERED_OUTCOMES,
    validate_records,
    is_accepted,
    is_rejected,
)
from ordertide.schemas import CUSTOMER_FIELDS, ORDER_FIELDS, POSITION_COLUMNS
from ordertide.session import materialize
from ordertide.sources.commits import ConsumerGroup

_PARTITION_KEYS = ["topic", "partition_id"]
_FIELDS_BY_TOPIC = {ORDER_TOPIC: ORDER_FIELDS, CUSTOMER_TOPIC: CUSTOMER_FIELDS}


def _arrival_day() -> Column:
    return col("appended_at").cast("date").alias("day")


def count_record_outcomes(records: DataFrame, customers: DataFrame) -> DataFrame:
    """Count accepted, rejected and filtered records per day and partition. These sum to the distinct record count."""
    validated = validate_records(records, customers, keep_bytes=False)
    deduplicated = validated.groupBy(
        _arrival_day(), *POSITION_COLUMNS, "outcome", "amount"
    ).count()
    return deduplicated.groupBy("day", "partition_id").agg(
        count("*").alias("records"),
        F.sum(col("count") - 1).alias("repeated_rows"),
        count_if(is_accepted()).alias("accepted"),
        count_if(is_rejected()).alias("rejected"),
        *(
            count_if(col("outcome") == outcome).alias(outcome)
            for outcome in FILTERED_OUTCOMES
        ),
        money_sum(when(is_accepted(), col("amount"))).alias("accepted_amount"),
    )


def profile_payloads(records: DataFrame) -> DataFrame:
    """Profile each topic's top-level payload fields and JSON types, with counts and first and last seen times."""
    field_types = map_entries(payload_types()).alias("shape")
    payload_schemas = (
        repartition_small_input(records, POSITION_COLUMNS)
        .select("topic", *POSITION_COLUMNS, "appended_at", field_types)
        .distinct()
    )
    is_expected = any_of(
        (col("topic") == topic) & col("field").isin("_id", *fields)
        for topic, fields in _FIELDS_BY_TOPIC.items()
    )
    return (
        payload_schemas.select(
            "topic", "appended_at", inline_outer("shape").alias("field", "json_type")
        )
        .filter(col("field").isNotNull())
        .groupBy("topic", "field", "json_type")
        .agg(
            count("*").alias("messages"),
            F.min("appended_at").alias("first_seen"),
            F.max("appended_at").alias("last_seen"),
        )
        .withColumn("expected", is_expected)
    )


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return each consumer group's latest committed offset per partition, even if that commit was a rewind."""
    return commits.groupBy("group_id", *_PARTITION_KEYS).agg(
        max_by("next_offset", "commit_id").alias("committed_offset")
    )


def compute_partition_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute each consumer group's lag, in unread records, for every partition of its topics.

    Committed offsets split a partition into offset ranges. Records are counted once per range, and a group's
    lag is the sum of the ranges from its offset onward, so the cost doesn't grow with the number of groups.
    """
    committed_offsets = get_committed_offsets(commits)
    boundaries = committed_offsets.groupBy(*_PARTITION_KEYS).agg(
        collect_set("committed_offset").alias("cuts")
    )
    deduplicated = records.select("topic", *POSITION_COLUMNS, "appended_at").distinct()
    range_start = array_max(
        F.filter("cuts", lambda boundary: boundary <= col("record_offset"))
    )
    offset_ranges = (
        lookup_join(deduplicated, boundaries, _PARTITION_KEYS)
        .groupBy(*_PARTITION_KEYS, range_start.alias("committed_offset"))
        .agg(
            count("*").alias("records"),
            F.max("record_offset").alias("last"),
            F.min("appended_at").alias("oldest"),
        )
        .transform(materialize)
    )
    group_partitions = (
        offset_ranges.select(*_PARTITION_KEYS)
        .distinct()
        .join(committed_offsets.select("group_id", "topic").distinct(), "topic")
        .join(committed_offsets, ["group_id", *_PARTITION_KEYS], "left")
    )
    partition_window = Window.partitionBy(*_PARTITION_KEYS)
    pending_window = partition_window.orderBy(desc_nulls_last("committed_offset"))
    return (
        group_partitions.unionByName(offset_ranges, allowMissingColumns=True)
        .select(
            "group_id",
            *_PARTITION_KEYS,
            "committed_offset",
            (F.max("last").over(partition_window) + 1).alias("end_offset"),
            zeroifnull(F.sum("records").over(pending_window)).alias("pending_records"),
            F.min("oldest").over(pending_window).alias("oldest_pending_at"),
        )
        .dropna(subset=["group_id"])
    )


def compute_group_lag(records: DataFrame, group: ConsumerGroup) -> DataFrame:
    """Compute a group's lag and last commit time per partition of its topic, even if it has no commits yet."""
    commits = group.commits()
    group_columns = {"group_id": lit(group.group_id), "topic": lit(group.topic)}
    subscription = records.sparkSession.range(1).withColumns(group_columns).drop("id")
    lag = compute_partition_lag(
        records.withColumns(group_columns),
        commits.unionByName(subscription, allowMissingColumns=True),
    )
    commit_times = commits.groupBy("partition_id").agg(
        max_by("committed_at", "commit_id").alias("committed_at")
    )
    return lag.join(commit_times, "partition_id", "left").select(
        *lag.columns[:4], "committed_at", *lag.columns[4:]
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Find ranges of missing offsets in each partition, with the arrival times before and after each gap."""
    return find_gaps(records, _PARTITION_KEYS, "record_offset", "appended_at").select(
        *_PARTITION_KEYS,
        "gap_start",
        "gap_end",
        "missing",
        col("below.appended_at").alias("before_at"),
        col("above.appended_at").alias("after_at"),
    )


def estimate_publish_latency(records: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate daily capture-to-arrival latency percentiles, with a relative rank error of at most 1/`accuracy`."""
    percentiles = {"p50_micros": 0.5, "p95_micros": 0.95, "p99_micros": 0.99}
    latency_micros = micros_between(sent_at(), col("appended_at"))
    return (
        parse_messages(records, ["_id"])
        .select(
            "topic", *POSITION_COLUMNS, _arrival_day(), latency_micros.alias("delay")
        )
        .distinct()
        .groupBy("topic", "day")
        .agg(
            count("delay").alias("messages"),
            F.max("delay").alias("max_micros"),
            percentile_approx("delay", list(percentiles.values()), accuracy).alias(
                "estimates"
            ),
        )
        .filter(col("messages") > 0)
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(percentiles)}
        )
        .drop("estimates")
    )


def compute_load_latency(orders: DataFrame, target_latency: timedelta) -> DataFrame:
    """Summarise the latency from each order's last change to its warehouse load, per load date."""
    latency_seconds = (
        micros_between(
            coalesce("order_updated_at", "order_created_at"), col("processed_at")
        )
        / 1e6
    )
    return orders.groupBy(col("processed_at").cast("date").alias("day")).agg(
        count("*").alias("orders"),
        count(latency_seconds).alias("timed_orders"),
        count_if(latency_seconds > target_latency.total_seconds()).alias("late_orders"),
        avg(latency_seconds).alias("mean_seconds"),
        F.max(latency_seconds).alias("max_seconds"),
    )


def find_hot_keys(
    records: DataFrame, fields: Sequence[str], min_share: float
) -> DataFrame:
    """Find values that account for at least `min_share` of a payload field, using a fixed-size sketch.

    The count error is below 0.25 * `min_share` of the total. A threshold of 0.75 * `min_share` therefore
    includes every hot key and excludes values below 0.5 * `min_share`.
    """
    k = ceil(2 / min_share)
    max_items_tracked = ceil(16 / min_share)
    values = parse_messages(records, fields).select(
        *POSITION_COLUMNS, *(payload(name).alias(name) for name in fields)
    )
    top_k = call_function(
        "approx_top_k", col("key_value"), lit(k), lit(max_items_tracked)
    )
    return (
        values.distinct()
        .unpivot([], list(fields), "field", "key_value")
        .dropna()
        .groupBy("field")
        .agg(top_k.alias("frequent"), count("*").alias("total"))
        .select("field", inline("frequent").alias("key_value", "messages"), "total")
        .filter(col("messages") >= col("total") * min_share * 0.75)
    )
