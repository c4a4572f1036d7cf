"""Change history reconstructed from the topics and change feed, since the warehouse keeps only the latest state."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    max_by,
    size,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import BooleanType

from ordertide.domain import (
    DEFAULT_TIER,
    IMAGE_OPERATIONS,
    NEXT_STATUS,
    ORDERS,
    STATUS_FLOW,
    TIERS,
)
from ordertide.functions.expressions import first_true_name, map_lookup
from ordertide.functions.times import micros_between, week_start
from ordertide.functions.values import readable_amount
from ordertide.operators.customers import build_customer_lookup
from ordertide.operators.envelopes import changed_document
from ordertide.operators.events import is_event
from ordertide.operators.messages import (
    capture_time,
    decode_records,
    extract_document_changes,
    extract_document_images,
    payload,
    payload_or_default,
    repartition_small_input,
)
from ordertide.operators.ordered import (
    Scan,
    as_of_join,
    exact_quantiles,
    lead_struct,
    previous,
    scan,
    multi_step_scan,
    sum_before,
)
from ordertide.operators.skew import lookup_join
from ordertide.plans.replicas import customer_values
from ordertide.plans.shop import is_open
from ordertide.schemas import (
    CAPTURE_ORDER,
    CUSTOMER_FIELDS,
    LONG,
    POSITION_COLUMNS,
    STRING,
    TIMESTAMP,
    struct_of,
)
from ordertide.session import materialize
from ordertide.sources.tables import Batch, KeyedTable, Table

CUSTOMER_VERSION_SCHEMA = struct_of(
    document_id=STRING,
    version=LONG,
    customer_id=STRING,
    name=STRING,
    tier=STRING,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    is_current=BooleanType(),
)


def build_scd2_versions(
    changes: DataFrame, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build numbered SCD Type 2 versions from images and deletions, each valid until the next version or deletion.

    An image starts a version if it is a document's first, follows a deletion, or changes any of `tracked_columns`.
    """
    value_columns = [
        name
        for name in changes.columns
        if name not in ("document_id", "deleted", *CAPTURE_ORDER)
    ]
    # A deletion's state is null, so consecutive deletions are deduplicated just like unchanged images.
    states = changes.distinct().withColumn(
        "state", when(~col("deleted"), struct(*tracked_columns))
    )

    def find_version_boundaries(df: DataFrame, apply_scan: Scan) -> DataFrame:
        changed = apply_scan(df, before=previous("state")).filter(
            ~col("state").eqNullSafe(col("before.state"))
        )
        prior_version_count = sum_before((~col("deleted")).cast("long"))
        return apply_scan(
            changed.drop("state", "before"),
            earlier_versions=prior_version_count,
            end=lead_struct("captured_at"),
        )

    boundaries = multi_step_scan(
        states, ["document_id"], CAPTURE_ORDER, find_version_boundaries
    )
    return boundaries.filter(~col("deleted")).select(
        "document_id",
        (zeroifnull("earlier_versions") + 1).alias("version"),
        *value_columns,
        col("captured_at").alias("valid_from"),
        col("end.captured_at").alias("valid_to"),
        col("end").isNull().alias("is_current"),
    )


def build_status_versions(records: DataFrame) -> DataFrame:
    changes = extract_document_changes(
        records, order_id=payload("order_id"), status=payload("status")
    )
    return build_scd2_versions(
        changes.filter(col("deleted") | col("status").isNotNull()), ["status"]
    )


class CustomerHistory:
    """An incrementally loaded SCD Type 2 customer dimension.

    A late-arriving change can split a version or turn a previously redundant image into a new version. Changes are
    therefore stored alongside the versions, and each load recomputes versions only for the affected documents.
    Adding changes never reduces the version count, so upserting by version number leaves no stale rows.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._changes = Table(spark, f"{location}/changes")
        self._versions = KeyedTable(
            spark, f"{location}/versions", ["document_id", "version"]
        ).create(CUSTOMER_VERSION_SCHEMA)

    def apply(self, records: DataFrame, batch: Batch | None = None) -> None:
        values = customer_values()
        new_changes = extract_document_changes(records, CUSTOMER_FIELDS, **values)
        is_initial_load = self._changes.create(new_changes.schema).is_unwritten()
        if not is_initial_load:
            new_changes = materialize(new_changes)
        self._changes.append(new_changes, batch)

        changes = self._changes.read()
        if not is_initial_load:
            changes = lookup_join(
                changes,
                new_changes.select("document_id").distinct(),
                ["document_id"],
                "left_semi",
            )
        self._versions.append(build_scd2_versions(changes, list(values)), batch)

    def read(self) -> DataFrame:
        return self._versions.read()


def join_tiers_as_of_capture(
    order_records: DataFrame, customer_records: DataFrame, customers: DataFrame
) -> DataFrame:
    """Enrich each order event with its customer's tier as of the event's capture time.

    Fall back to the collection's current tier if the topic has none as of that time. The fallback is included in
    the as-of join as a version with no start time, which avoids a second join.
    """
    id_columns = {name: payload(name) for name in ("order_id", "customer_id")}
    events = (
        decode_records(order_records)
        .filter(is_event())
        .withColumns({**id_columns, "captured_at": capture_time()})
    )
    tier_history = extract_document_images(
        customer_records,
        CUSTOMER_FIELDS,
        customer_id=payload("customer_id"),
        customer_tier=payload_or_default("tier"),
    )
    current_tiers = build_customer_lookup(customers).select(
        "customer_id", "customer_tier"
    )
    joined = as_of_join(
        events.select(*POSITION_COLUMNS, *id_columns, "captured_at").distinct(),
        tier_history.drop("document_id").unionByName(
            current_tiers, allowMissingColumns=True
        ),
        key="customer_id",
        time="captured_at",
        since="captured_at",
        rank=CAPTURE_ORDER,
        name="known",
    )
    tier_match = col("known")
    tier_source = first_true_name(
        default=tier_match.isNull(),
        current=tier_match["captured_at"].isNull(),
        history=lit(True),
    )
    return joined.withColumns(
        {
            "customer_tier": when(tier_match.isNull(), DEFAULT_TIER).otherwise(
                tier_match["customer_tier"]
            ),
            "tier_source": tier_source,
            "tier_since": tier_match["captured_at"],
        }
    ).drop("known")


def _filter_order_changes(feed: DataFrame, *operations: str) -> DataFrame:
    changes = feed.filter(
        (col("ns.coll") == ORDERS) & col("operation_type").isin(*operations)
    )
    return changes.withColumn("document_id", col("document_key._id"))


def attach_current_documents(feed: DataFrame, orders: DataFrame) -> DataFrame:
    """Join each order update to its current document, for change feeds that contain only keys."""
    updates = (
        _filter_order_changes(feed, "update")
        .select("change_id", "document_id")
        .distinct()
    )
    documents = orders.drop("absent_fields").withColumn("found", lit(True))
    joined = lookup_join(
        updates, documents, ["document_id"], costly_rows=True, stored_table=True
    )
    return joined.withColumn("found", col("found").isNotNull())


def diff_document_fields(feed: DataFrame) -> DataFrame:
    """Return one row per change and field whose value differs from the document's previous image."""
    values = {name: payload(name) for name in ("order_id", "customer_id", "status")}
    values["amount"] = readable_amount(payload("amount")).cast("string")
    images = (
        repartition_small_input(
            _filter_order_changes(feed, *IMAGE_OPERATIONS).dropna(
                subset=["document_id"]
            ),
            ["change_id"],
        )
        .withColumn("data", explode(array(changed_document())))
        .filter(size("data") > 0)
        .select(
            "change_id",
            "document_id",
            "wall_time",
            *(value.alias(name) for name, value in values.items()),
        )
        .distinct()
    )
    comparisons = [
        struct(
            lit(name).alias("field"),
            col("before")[name].alias("old_value"),
            col(name).alias("new_value"),
        )
        for name in values
    ]
    return (
        scan(images, ["document_id"], ["change_id"], before=previous(*values))
        .filter(col("before").isNotNull())
        .select(
            "change_id",
            "document_id",
            col("wall_time").alias("changed_at"),
            inline(array(*comparisons)),
        )
        .filter(~col("old_value").eqNullSafe(col("new_value")))
        .select(
            "change_id", "field", "document_id", "changed_at", "old_value", "new_value"
        )
    )


def _count_transitions(
    records: DataFrame, field: str, *group_columns: Column
) -> DataFrame:
    """Count transitions of a payload field between consecutive images in which it is not null."""
    from_column = f"from_{field}"
    to_column = f"to_{field}"
    images = (
        extract_document_images(records, [field], **{to_column: payload(field)})
        .dropna(subset=[to_column])
        .distinct()
    )
    return (
        scan(images, ["document_id"], CAPTURE_ORDER, before=previous(to_column))
        .withColumn(from_column, col("before")[to_column])
        .filter(col(from_column) != col(to_column))
        .groupBy(*group_columns, from_column, to_column)
        .agg(
            count("*").alias("moves"), count_distinct("document_id").alias("documents")
        )
    )


def count_status_transitions(records: DataFrame) -> DataFrame:
    """Count order status transitions and flag whether the status flow allows each one."""
    is_allowed = map_lookup(col("from_status"), NEXT_STATUS).eqNullSafe(
        col("to_status")
    )
    return (
        _count_transitions(records, "status")
        .withColumnRenamed("moves", "transitions")
        .withColumn("allowed", is_allowed)
    )


def count_tier_transitions(records: DataFrame) -> DataFrame:
    """Count customer tier transitions per week and label their direction."""
    ranks = {tier: rank for rank, tier in enumerate(TIERS)}
    rank_delta = map_lookup(col("to_tier"), ranks) - map_lookup(col("from_tier"), ranks)
    transitions = _count_transitions(
        records, "tier", week_start(col("captured_at")).alias("week_start")
    )
    return transitions.withColumn(
        "direction",
        first_true_name(up=rank_delta > 0, down=rank_delta < 0, other=lit(True)),
    )


def compute_milestones(records: DataFrame) -> DataFrame:
    """Return one row per order document with the time it first reached each status."""
    changes = extract_document_changes(
        records, order_id=payload("order_id"), last_status=payload("status")
    )
    is_image = ~col("deleted")
    milestone_times = {
        f"{status}_at": F.min(
            when(is_image & (col("last_status") == status), col("captured_at"))
        )
        for status in STATUS_FLOW
    }
    return (
        changes.groupBy("document_id")
        .agg(
            *(time.alias(name) for name, time in milestone_times.items()),
            max_by(
                struct("order_id", "last_status"),
                when(is_image, struct(*CAPTURE_ORDER)),
            ).alias("last"),
            bool_or("deleted").alias("deleted"),
        )
        .filter(col("last").isNotNull())
        .select(
            "document_id",
            "last.order_id",
            *milestone_times,
            micros_between(col("pending_at"), col("delivered_at")).alias("lead_micros"),
            "last.last_status",
            "deleted",
        )
    )


def compute_dwell_times(versions: DataFrame) -> DataFrame:
    """Compute weekly statistics for the time orders spent in each open status."""
    group_columns = ["week_start", "status"]
    durations = materialize(
        versions.filter(is_open()).select(
            week_start(col("valid_from")).alias("week_start"),
            "status",
            (micros_between(col("valid_from"), col("valid_to")) / 1e6).alias("seconds"),
        )
    )
    stats = durations.groupBy(*group_columns).agg(
        count("seconds").alias("stays"),
        count_if(col("seconds").isNull()).alias("unfinished"),
        avg("seconds").alias("mean_seconds"),
        F.max("seconds").alias("max_seconds"),
    )
    quantiles = exact_quantiles(
        durations, group_columns, "seconds", p50_seconds=0.5, p90_seconds=0.9
    )
    return stats.join(quantiles, group_columns, "left").select(
        *group_columns,
        "stays",
        "unfinished",
        "mean_seconds",
        "p50_seconds",
        "p90_seconds",
        "max_seconds",
    )
