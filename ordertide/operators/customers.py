"""Customer lookup for enriching orders with the customer's name and tier."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, when

from ordertide.domain import DEFAULT_NAME, DEFAULT_TIER
from ordertide.functions.values import column_or_default
from ordertide.operators.merge import earliest
from ordertide.operators.skew import (
    estimate_bytes,
    fits_broadcast,
    estimate_input_bytes,
    lookup_join,
    prefilter,
)
from ordertide.session import materialize


def build_customer_lookup(customers: DataFrame) -> DataFrame:
    """Deduplicate customers by customer id, keeping the first document in storage order."""
    entries = customers.filter(col("customer_id").isNotNull()).select(
        "customer_id",
        col("document_id").alias("customer_document_id"),
        column_or_default("name", DEFAULT_NAME).alias("customer_name"),
        column_or_default("tier", DEFAULT_TIER).alias("customer_tier"),
    )
    return earliest(entries, ["customer_id"], ["customer_document_id"])


def with_customer(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add `customer_document_id`, `customer_name` and `customer_tier` without dropping or duplicating rows.

    `df` is computed once, and only the smaller side of the join is ever materialized.
    """
    lookup = build_customer_lookup(customers)
    if fits_broadcast(lookup):
        joined = df.join(broadcast(lookup), "customer_id", "left")
    elif estimate_input_bytes(df) < estimate_bytes(lookup):
        # Small batch, large customer table: deduplicate only the customers that the batch references.
        df = materialize(df)
        batch_lookup = build_customer_lookup(prefilter(customers, df, ["customer_id"]))
        joined = lookup_join(df, batch_lookup, ["customer_id"], stored_table=True)
    else:
        # With a plain scan on the other side, adaptive execution splits a hot customer's rows over many tasks.
        joined = df.join(materialize(lookup), "customer_id", "left")
    return fill_unknown_customers(joined)


def fill_unknown_customers(df: DataFrame) -> DataFrame:
    """Apply the default name and tier to unmatched rows. Nulls from a matched customer are preserved."""
    is_unmatched = col("customer_document_id").isNull()
    return df.withColumns(
        {
            "customer_name": when(is_unmatched, DEFAULT_NAME).otherwise(
                col("customer_name")
            ),
            "customer_tier": when(is_unmatched, DEFAULT_TIER).otherwise(
                col("customer_tier")
            ),
        }
    )
