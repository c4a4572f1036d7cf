"""Data quality audits for discrepancies between collection, topic and warehouse, and data the load silently merges."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from ordertide.domain import CUSTOMERS, DEFAULT_STATUS, ORDERS
from ordertide.functions.expressions import all_true_names, first_true_name, map_lookup
from ordertide.functions.times import micros_between, in_time_range
from ordertide.functions.values import column_or_default, order_number
from ordertide.operators.components import connected_components
from ordertide.operators.events import document_amount, extract_order_events
from ordertide.operators.gaps import find_gaps
from ordertide.operators.merge import latest, collapse_upserts
from ordertide.operators.messages import (
    extract_document_changes,
    extract_document_images,
    payload,
)
from ordertide.operators.ordered import lead_struct, max_before, scan
from ordertide.operators.skew import lookup_join, prefilter
from ordertide.operators.validation import (
    REJECT_STAGES,
    validate_records,
    is_accepted,
    is_rejected,
)
from ordertide.plans.replicas import order_values
from ordertide.plans.shop import is_open
from ordertide.schemas import ARRIVAL_ORDER, CAPTURE_ORDER, POSITION_COLUMNS
from ordertide.session import materialize


def reconcile(orders: DataFrame, warehouse_orders: DataFrame) -> DataFrame:
    """Return orders that are missing, extra or different in the warehouse compared with the source collection."""
    compare_columns = ["customer_id", "amount", "status", "updated_at"]
    documents = orders.filter(col("order_id").isNotNull()).withColumns(
        {
            "amount": document_amount(),
            "status": column_or_default("status", DEFAULT_STATUS),
        }
    )
    source_rows = documents.select(
        "order_id", "document_id", struct(*compare_columns).alias("source")
    )
    target_rows = warehouse_orders.withColumnRenamed(
        "order_updated_at", "updated_at"
    ).select("order_id", struct(*compare_columns).alias("copy"))
    joined = latest(source_rows, ["order_id"], ["document_id"]).join(
        target_rows, "order_id", "full"
    )

    source, target = col("source"), col("copy")
    finding = first_true_name(
        missing=target.isNull(), extra=source.isNull(), different=source != target
    )
    mismatch_checks = {
        name: (source != target) & ~source[name].eqNullSafe(target[name])
        for name in compare_columns
    }
    return joined.filter(~source.eqNullSafe(target)).select(
        "order_id",
        finding.alias("finding"),
        all_true_names(**mismatch_checks).alias("differing"),
        source["status"].alias("source_status"),
        target["status"].alias("warehouse_status"),
        source["amount"].alias("source_amount"),
        target["amount"].alias("warehouse_amount"),
    )


def find_unpublished_writes(
    orders: DataFrame, records: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return inserts and latest updates from `start` up to `end` that have no document image in the topic."""
    images = extract_document_images(records, **order_values())
    # Join on update times instead of collecting them into an array, since their number per document is unbounded.
    per_update = materialize(
        images.groupBy("document_id", "updated_at").agg(
            count_distinct(*POSITION_COLUMNS).alias("images"),
            bool_or(col("operation") == "insert").alias("inserted"),
        )
    )
    per_document = per_update.groupBy("document_id").agg(
        F.sum("images").alias("images"), bool_or("inserted").alias("inserted")
    )
    published_updates = per_update.select(
        "document_id", "updated_at", lit(True).alias("updated")
    )

    created_in_range = in_time_range(col("created_at"), start, end)
    updated_in_range = in_time_range(col("updated_at"), start, end)
    unpublished_operations = all_true_names(
        insert=created_in_range & ~col("inserted").eqNullSafe(True),
        update=updated_in_range & col("updated").isNull(),
    )
    return (
        orders.filter(created_in_range | updated_in_range)
        .join(published_updates, ["document_id", "updated_at"], "left")
        .join(per_document, "document_id", "left")
        .withColumn("kind", explode(unpublished_operations))
        .select(
            "document_id",
            "kind",
            "order_id",
            when(col("kind") == "insert", col("created_at"))
            .otherwise(col("updated_at"))
            .alias("changed_at"),
            zeroifnull("images").alias("images"),
        )
    )


def trace_deletions(
    records: DataFrame,
    events: DataFrame,
    warehouse_orders: DataFrame,
    orders: DataFrame,
) -> DataFrame:
    """Return each deleted document with its order id and that order's warehouse state after applying `events`."""
    is_image_with_order_id = ~col("deleted") & col("order_id").isNotNull()
    deletions = materialize(
        extract_document_changes(records, order_id=payload("order_id"))
        .groupBy("document_id")
        .agg(
            F.min(when(col("deleted"), col("captured_at"))).alias("deleted_at"),
            max_by(
                "order_id", when(is_image_with_order_id, struct(*CAPTURE_ORDER))
            ).alias("order_id"),
        )
        .filter(col("deleted_at").isNotNull())
    )
    state = struct("sequence", "status", "amount").alias("row")
    warehouse_states = warehouse_orders.unionByName(
        events, allowMissingColumns=True
    ).select("order_id", state)
    ids_in_use = orders.select("order_id", lit(True).alias("id_in_use"))
    latest_states = (
        prefilter(
            warehouse_states.unionByName(ids_in_use, allowMissingColumns=True),
            deletions,
            ["order_id"],
        )
        .groupBy("order_id")
        .agg(F.max("row").alias("row"), F.max("id_in_use").alias("id_in_use"))
    )
    return lookup_join(deletions, latest_states, ["order_id"]).select(
        "document_id",
        "deleted_at",
        "order_id",
        col("row").isNotNull().alias("in_warehouse"),
        "row.status",
        "row.amount",
        col("id_in_use").isNotNull().alias("id_in_use"),
    )


def find_late_events(records: DataFrame) -> DataFrame:
    """Return events that arrived after an event with a later event time for the same order."""
    event_time = col("version_at")
    events = extract_order_events(records).select(
        *ARRIVAL_ORDER,
        "order_id",
        coalesce("order_updated_at", "order_created_at").alias("version_at"),
    )
    scanned = scan(
        events.dropna().distinct(),
        ["order_id"],
        ARRIVAL_ORDER,
        newest_at=max_before(event_time),
        successor=lead_struct("record_offset"),
    )
    return scanned.filter(event_time < col("newest_at")).select(
        *POSITION_COLUMNS,
        "order_id",
        "version_at",
        "newest_at",
        micros_between(event_time, col("newest_at")).alias("behind_micros"),
        col("successor").isNull().alias("is_last"),
    )


def find_blocked_orders(records: DataFrame, customers: DataFrame) -> DataFrame:
    """Return orders whose latest event is rejected by the load, leaving their warehouse row stale or missing."""
    violates_constraint = map_lookup(col("outcome"), REJECT_STAGES) == "write"
    validated = validate_records(records, customers, keep_bytes=False).filter(
        is_accepted() | violates_constraint
    )
    events = validated.select("order_id", "outcome", "status", *ARRIVAL_ORDER).dropna(
        subset=["order_id"]
    )
    last_accepted_at = F.max(when(is_accepted(), col("appended_at"))).alias(
        "last_accepted_at"
    )
    return (
        latest(events, ["order_id"], ARRIVAL_ORDER, last_accepted_at)
        .filter(is_rejected())
        .select(
            "order_id",
            col("outcome").alias("reason"),
            col("status").alias("missed_status"),
            *POSITION_COLUMNS,
            col("appended_at").alias("rejected_at"),
            "last_accepted_at",
        )
    )


def find_customer_mismatches(
    events: DataFrame, warehouse_orders: DataFrame
) -> DataFrame:
    """Return orders that keep their original customer id but get another customer's name and tier from a later event."""
    changes = events.select(
        "order_id",
        "sequence",
        col("customer_id").alias("first_customer_id"),
        col("customer_id").alias("latest_customer_id"),
        "customer_name",
        "customer_tier",
        "amount",
    )
    return (
        collapse_upserts(
            changes, ["order_id"], ["first_customer_id"], ["sequence"], ["sequence"]
        )
        .join(warehouse_orders.select("order_id", "customer_id"), "order_id", "left")
        .withColumn("stored_customer_id", coalesce("customer_id", "first_customer_id"))
        .filter(col("stored_customer_id") != col("latest_customer_id"))
        .select(
            "order_id",
            "stored_customer_id",
            "latest_customer_id",
            "customer_name",
            "customer_tier",
            "amount",
        )
    )


def find_duplicate_keys(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return business keys shared by multiple documents, with the number of distinct content variants."""

    def select_key_and_content(
        documents: DataFrame, collection: str, key: str, *content_columns: str
    ) -> DataFrame:
        return documents.filter(col(key).isNotNull()).select(
            lit(collection).alias("collection"),
            col(key).alias("business_key"),
            "document_id",
            array(*content_columns).alias("content"),
        )

    return (
        select_key_and_content(orders, ORDERS, "order_id", "customer_id", "status")
        .unionByName(
            select_key_and_content(customers, CUSTOMERS, "customer_id", "name", "tier")
        )
        .groupBy("collection", "business_key")
        .agg(
            count("*").alias("documents"),
            F.min("document_id").alias("first_document_id"),
            F.max("document_id").alias("last_document_id"),
            count_distinct("content").alias("variants"),
        )
        .filter(col("documents") > 1)
    )


def find_orphan_customer_ids(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return customer ids in orders that match no customer. Orders are pre-aggregated to avoid a skewed join."""
    per_customer = orders.groupBy("customer_id").agg(
        count("*").alias("orders"),
        count_if(is_open()).alias("open_orders"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
    )
    return per_customer.join(
        customers.select("customer_id").distinct(), "customer_id", "left_anti"
    )


def find_order_number_gaps(warehouse_orders: DataFrame) -> DataFrame:
    """Return ranges of missing order numbers between the lowest and highest in the warehouse."""
    numbers = warehouse_orders.select(
        order_number(col("order_id")).alias("number")
    ).dropna()
    return find_gaps(numbers, [], "number").select("gap_start", "gap_end", "missing")


def group_linked_customers(pairs: DataFrame) -> DataFrame:
    """Group customers into connected components by shared order ids. `pairs` has order_id and customer_id.

    Each customer is linked only to the order's lowest customer id, so there are never more edges than pairs.
    """
    pairs = materialize(pairs.select("order_id", "customer_id").dropna().distinct())
    per_order = pairs.groupBy("order_id").agg(
        F.min("customer_id").alias("lowest"), count("*").alias("customers")
    )
    edges = lookup_join(
        pairs, per_order.filter(col("customers") > 1), ["order_id"], "inner"
    )
    components = connected_components(edges.select("customer_id", "lowest")).toDF(
        "customer_id", "group_id"
    )
    group_sizes = components.groupBy("group_id").agg(count("*").alias("group_size"))
    return (
        pairs.select("customer_id")
        .distinct()
        .join(lookup_join(components, group_sizes, ["group_id"]), "customer_id", "left")
        .select(
            "customer_id",
            coalesce("group_id", "customer_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
