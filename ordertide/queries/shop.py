"""Jobs that seed, read and update the shop's collections."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from ordertide.domain import CUSTOMERS, ORDERS
from ordertide.plans import seeding, shop
from ordertide.queries.workspace import RUN_CLOCK, SEED, Workspace
from ordertide.sources.collections import read_dump
from ordertide.sources.dataset import TABLE_SCHEMAS, Dataset

_ORDER_HEADER_COLUMNS = [
    "document_id",
    "order_id",
    "customer_id",
    "status",
    "created_at",
]


def collections_reload(
    spark: SparkSession,
    data_dir: str,
    *,
    dump_format: str = "parquet",
    out: str | None = None,
) -> DataFrame:
    """Overwrite both collections from their `<table>.<dump_format>` dumps and return all their documents."""
    workspace = Workspace(spark, data_dir, out)

    def reload_collection(collection_name: str, table: str) -> DataFrame:
        collection = workspace.empty_collection(table)
        collection.replace(
            read_dump(
                spark,
                f"{workspace.folder}/{table}.{dump_format}",
                TABLE_SCHEMAS[table],
                dump_format,
            )
        )
        return collection.read().withColumn("collection", lit(collection_name))

    documents = reload_collection(CUSTOMERS, "customer_docs").unionByName(
        reload_collection(ORDERS, "order_docs"), allowMissingColumns=True
    )
    return documents.select(
        "collection",
        "document_id",
        "customer_id",
        "name",
        "tier",
        "order_id",
        "amount",
        "status",
        "created_at",
        "updated_at",
        "absent_fields",
    )


def next_order_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next order number and the count of documents whose order id has no number."""
    return shop.summarise_order_numbers(Dataset(spark, data_dir).read("order_docs"))


def order_intake(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    clock: datetime = RUN_CLOCK,
) -> DataFrame:
    """Assign new orders consecutive ids after the highest in use and append them to the orders collection."""
    workspace = Workspace(spark, data_dir, out)
    new_orders = shop.place_orders(
        workspace.read("order_requests"), workspace.collection_copy("order_docs"), clock
    )
    return new_orders.select(
        "request_id",
        "order_id",
        "customer_id",
        "amount",
        "status",
        "created_at",
        "document_id",
    )


def customer_intake(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = SEED,
    out: str | None = None,
    clock: datetime = RUN_CLOCK,
) -> DataFrame:
    """Append signups to the customers collection with a creation time, assigning a random tier where it is missing."""
    workspace = Workspace(spark, data_dir, out)
    new_customers = shop.register_customers(
        workspace.read("customer_signups"),
        workspace.collection_copy("customer_docs"),
        seed,
        clock,
    )
    return new_customers.select(
        "signup_id", "customer_id", "name", "tier", "tier_drawn", "created_at"
    )


def advance_order_status(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    clock: datetime = RUN_CLOCK,
) -> DataFrame:
    """Advance every open order to its next status and return the updated documents."""
    updated_orders = shop.advance_orders(
        Workspace(spark, data_dir, out).collection_copy("order_docs"), clock
    )
    return updated_orders.select(
        "document_id",
        "order_id",
        "customer_id",
        "old_status",
        "status",
        "created_at",
        "updated_at",
    )


def apply_tier_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    clock: datetime = RUN_CLOCK,
) -> DataFrame:
    """Apply the proposed tiers and return only the documents whose tier changed."""
    workspace = Workspace(spark, data_dir, out)
    updated_customers = shop.change_tiers(
        workspace.read("tier_proposals"),
        workspace.collection_copy("customer_docs"),
        clock,
    )
    return updated_customers.select(
        "document_id", "customer_id", "old_tier", "tier", "updated_at"
    )


def generate_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int | None = None,
    seed: int = SEED,
    out: str | None = None,
    clock: datetime = RUN_CLOCK,
) -> DataFrame:
    """Seed a customers collection for load tests. `count` defaults to the size of the source collection."""
    workspace = Workspace(spark, data_dir, out)
    customers = workspace.empty_collection("customer_docs")
    seeding.seed_customers(
        customers,
        workspace.read("customer_docs").count() if count is None else count,
        seed,
        clock,
    )
    return customers.read().select("customer_id", "name", "tier", "created_at")


def generate_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    orders_per_customer: int = 3,
    seed: int = SEED,
    out: str | None = None,
    clock: datetime = RUN_CLOCK,
) -> DataFrame:
    """Seed an orders collection for load tests, using the shop's existing customers."""
    workspace = Workspace(spark, data_dir, out)
    orders = workspace.empty_collection("order_docs")
    seeding.seed_orders(
        orders, workspace.read("customer_docs"), orders_per_customer, seed, clock
    )
    return orders.read().select(
        "order_id", "customer_id", "amount", "status", "created_at"
    )


def open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order documents that are still awaiting delivery."""
    return (
        Dataset(spark, data_dir)
        .read("order_docs")
        .filter(shop.is_open())
        .drop("absent_fields")
    )


def first_open_order(
    spark: SparkSession, data_dir: str, *, condition: Column | str | None = None
) -> DataFrame:
    """Return the first order in storage order that matches `condition`, or the first open order by default."""
    orders = Dataset(spark, data_dir).read("order_docs")
    return shop.find_first_match(
        orders, shop.is_open() if condition is None else condition
    ).select(*_ORDER_HEADER_COLUMNS)


def last_order_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order with the lexicographically greatest id."""
    return shop.find_last_by_key(
        Dataset(spark, data_dir).read("order_docs").select(*_ORDER_HEADER_COLUMNS),
        "order_id",
    )
