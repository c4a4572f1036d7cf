"""The shop's collection reads and writes, each implemented as a batch job over a whole table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, length, lit, when

from ordertide.domain import (
    FIRST_ORDER_NUMBER,
    NEXT_STATUS,
    OPEN_STATUSES,
    ORDER_PREFIX,
    STATUS_FLOW,
    TIERS,
)
from ordertide.functions import draws
from ordertide.functions.expressions import any_of, map_lookup
from ordertide.functions.times import now
from ordertide.functions.values import (
    business_key,
    truncate_text,
    order_number,
    generate_document_id,
)
from ordertide.operators.merge import latest
from ordertide.operators.ordered import add_row_numbers
from ordertide.schemas import MAX_LENGTHS
from ordertide.sources.collections import set_fields
from ordertide.sources.tables import Table


def is_open() -> Column:
    return col("status").isin(*OPEN_STATUSES)


def find_first_match(documents: DataFrame, condition: Column | str) -> DataFrame:
    """Return the first document in storage order that matches `condition`."""
    return documents.filter(condition).orderBy("document_id").limit(1)


def find_last_by_key(documents: DataFrame, key: str) -> DataFrame:
    """Return the document with the lexicographically greatest `key` (ORDER-99 sorts after ORDER-150)."""
    return (
        documents.filter(col(key).isNotNull())
        .orderBy(desc(key), "document_id")
        .limit(1)
    )


def summarise_order_numbers(orders: DataFrame) -> DataFrame:
    """Return one row with the highest order number in use, the next number and the count of ids without a number."""
    numbers = orders.select(order_number(col("order_id")).alias("number"))
    return numbers.agg(
        F.max("number").alias("highest_number"),
        coalesce(F.max("number") + 1, lit(FIRST_ORDER_NUMBER)).alias("next_number"),
        count_if(col("number").isNull()).alias("unnumbered_documents"),
    )


def as_new_documents(
    df: DataFrame, serial_column: str, collection: Table, clock: datetime | None
) -> DataFrame:
    """Set `created_at` to the current time and generate document ids from the unique `serial_column`."""
    created_at = now(clock)
    return df.withColumns(
        {
            "document_id": generate_document_id(
                created_at, collection.version().number, col(serial_column)
            ),
            "created_at": created_at,
            "absent_fields": lit(["updated_at"]),
        }
    )


def place_orders(
    requests: DataFrame, orders: Table, clock: datetime | None = None
) -> DataFrame:
    """Assign requests sequential order numbers after the highest in use, then append and return the documents."""
    next_number = summarise_order_numbers(orders.read()).first().next_number
    numbered_requests = add_row_numbers(
        requests.dropDuplicates(["request_id"]), ["request_id"], "index"
    ).withColumns(
        {
            "order_id": business_key(ORDER_PREFIX, col("index") + next_number),
            "status": coalesce("status", lit(STATUS_FLOW[0])),
        }
    )
    new_orders = as_new_documents(numbered_requests, "index", orders, clock).drop(
        "index"
    )
    orders.append(new_orders)
    return new_orders


def register_customers(
    signups: DataFrame, customers: Table, seed: int, clock: datetime | None = None
) -> DataFrame:
    """Append signups as customer documents, assigning a random tier where it is missing, and return them."""
    is_tier_missing = coalesce("tier", lit("")) == ""
    tier = when(
        is_tier_missing, draws.choice(draws.uniform(seed, "tier", "signup_id"), TIERS)
    ).otherwise(col("tier"))
    signups_with_tier = signups.dropDuplicates(["signup_id"]).withColumns(
        {"tier": tier, "tier_drawn": is_tier_missing}
    )
    new_customers = as_new_documents(signups_with_tier, "signup_id", customers, clock)
    customers.append(new_customers)
    return new_customers


def advance_orders(
    orders: Table, clock: datetime | None = None, condition: Column | None = None
) -> DataFrame:
    """Advance open orders to their next status, optionally filtered by `condition`.

    Returns the updated documents with their `old_status`.
    """
    eligible_orders = orders.read().filter(
        is_open() if condition is None else is_open() & condition
    )
    updated_orders = set_fields(
        eligible_orders.withColumn("old_status", col("status")),
        status=map_lookup(col("status"), NEXT_STATUS),
        updated_at=now(clock),
    )
    orders.append(updated_orders)
    return updated_orders


def change_tiers(
    proposals: DataFrame, customers: Table, clock: datetime | None = None
) -> DataFrame:
    """Apply each document's latest proposed tier if it differs. Return the updated documents with their `old_tier`."""
    valid_proposals = proposals.dropna(subset=["document_id", "new_tier"])
    latest_proposals = latest(
        valid_proposals, ["document_id"], ["proposed_at", "proposal_id"]
    ).select("document_id", "new_tier")
    tier_changes = (
        customers.read()
        .join(latest_proposals, "document_id")
        .filter(~col("new_tier").eqNullSafe(col("tier")))
    )
    updated_customers = set_fields(
        tier_changes.withColumn("old_tier", col("tier")),
        tier=col("new_tier"),
        updated_at=now(clock),
    )
    customers.append(updated_customers)
    return updated_customers.drop("new_tier")


def shorten_customers(customers: Table) -> None:
    """Truncate names and tiers to the warehouse column limits so that those customers' orders can be loaded."""
    max_lengths = {
        "name": MAX_LENGTHS["customer_name"],
        "tier": MAX_LENGTHS["customer_tier"],
    }
    oversized = customers.read().filter(
        any_of(length(name) > limit for name, limit in max_lengths.items())
    )
    customers.append(
        oversized.withColumns(
            {
                name: truncate_text(col(name), limit)
                for name, limit in max_lengths.items()
            }
        )
    )
