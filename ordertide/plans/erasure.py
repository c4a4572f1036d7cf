"""PII erasure for tables that still contain the names of customers deleted from the source store."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, when

from ordertide.domain import DEFAULT_NAME, DEFAULT_TIER
from ordertide.functions.values import column_or_default, truncate_text
from ordertide.operators.messages import (
    extract_document_changes,
    is_deletion,
    parse_messages,
    payload,
)
from ordertide.operators.skew import lookup_join
from ordertide.plans.replicas import last_captured
from ordertide.schemas import POSITION_COLUMNS, MAX_LENGTHS
from ordertide.session import materialize

_PII_COLUMNS = ["customer_id", "customer_name"]


class ErasureResult(NamedTuple):
    """The three tables after erasure, and an audit `receipt` with one row per erased document."""

    records: DataFrame
    dump: DataFrame
    orders: DataFrame
    receipt: DataFrame


def erase_deleted_customers(
    records: DataFrame, dump: DataFrame, orders: DataFrame
) -> ErasureResult:
    """Erase each document whose latest captured change in the customer `records` is a deletion.

    Its `dump` row and all its messages except deletions are removed; other records keep their positions and bytes.
    Warehouse `orders` that match one of its historical (id, name) pairs are masked with the default name and tier,
    so another customer with the same id is unaffected. The operation is idempotent.
    """
    deletions = last_captured(extract_document_changes(records, ["_id"])).filter(
        "deleted"
    )
    erased_ids = materialize(
        deletions.select("document_id", col("captured_at").alias("deleted_at"))
    )

    def join_erased_ids(df: DataFrame, how: str = "left_semi") -> DataFrame:
        return lookup_join(df, erased_ids, ["document_id"], how, stored_table=True)

    name_width = MAX_LENGTHS["customer_name"]
    messages = parse_messages(records, ["_id", "customer_id", "name"]).filter(
        ~is_deletion().eqNullSafe(True)
    )
    document_refs = messages.select(
        explode(array("document_id", payload("_id"))).alias("document_id"),
        payload("customer_id").alias("customer_id"),
        truncate_text(payload("name"), name_width).alias("customer_name"),
        *POSITION_COLUMNS,
    )
    removed_records = materialize(join_erased_ids(document_refs).distinct())
    removed_dump_rows = join_erased_ids(dump).select(
        "document_id",
        column_or_default("customer_id", None),
        truncate_text(column_or_default("name", None), name_width),
    )
    identities = materialize(
        removed_records.drop(*POSITION_COLUMNS)
        .union(removed_dump_rows)
        .dropna()
        .distinct()
    )

    flagged_orders = lookup_join(
        orders,
        identities.select(*_PII_COLUMNS, lit(True).alias("_erase")).distinct(),
        _PII_COLUMNS,
    )
    defaults = {"customer_name": DEFAULT_NAME, "customer_tier": DEFAULT_TIER}
    masked_columns = {
        name: when(col("_erase"), default).otherwise(col(name))
        for name, default in defaults.items()
    }

    masked_counts = lookup_join(
        identities, orders.groupBy(*_PII_COLUMNS).count(), _PII_COLUMNS, "inner"
    )
    receipt = (
        erased_ids.join(
            removed_dump_rows.select("document_id", lit(True).alias("in_dump")),
            "document_id",
            "left",
        )
        .join(
            removed_records.groupBy("document_id").agg(
                count("*").alias("records_removed")
            ),
            "document_id",
            "left",
        )
        .join(
            masked_counts.groupBy("document_id").agg(
                F.sum("count").alias("orders_masked")
            ),
            "document_id",
            "left",
        )
        .fillna({"in_dump": False, "records_removed": 0, "orders_masked": 0})
    )
    return ErasureResult(
        records=lookup_join(
            records,
            removed_records.select(*POSITION_COLUMNS).distinct(),
            POSITION_COLUMNS,
            "left_anti",
        ).select(records.columns),
        dump=join_erased_ids(dump, "left_anti"),
        orders=flagged_orders.withColumns(masked_columns).select(orders.columns),
        receipt=receipt,
    )
