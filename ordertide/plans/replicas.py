"""Collection replicas built from CDC topics. Unlike the warehouse, they apply replace and delete operations."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, struct, when

from ordertide.functions.expressions import first_true_name
from ordertide.functions.times import readable_time
from ordertide.functions.values import readable_amount
from ordertide.operators.merge import latest
from ordertide.operators.messages import (
    extract_document_changes,
    is_image,
    payload,
    payload_or_default,
)
from ordertide.schemas import (
    ARRIVAL_ORDER,
    CAPTURE_ORDER,
    CUSTOMER_FIELDS,
    ORDER_FIELDS,
    POSITION_COLUMNS,
    TOPIC_RECORD_SCHEMA,
)
from ordertide.sources.tables import Batch, KeyedTable


def order_values() -> dict[str, Column]:
    return {
        "order_id": payload("order_id"),
        "customer_id": payload("customer_id"),
        "amount": readable_amount(payload("amount")),
        "status": payload("status"),
        "created_at": readable_time(payload("created_at")),
        "updated_at": readable_time(payload("updated_at")),
        "operation": col("operation"),
    }


def customer_values() -> dict[str, Column]:
    return {
        "customer_id": payload("customer_id"),
        **{name: payload_or_default(name) for name in ("name", "tier")},
    }


def last_captured(changes: DataFrame) -> DataFrame:
    return latest(changes, ["document_id"], CAPTURE_ORDER)


class Replica:
    """The latest captured state of each document, with `columns` computed from the payload's `fields`.

    Deletes are retained as tombstones, so a late-arriving document image can't restore a deleted document.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        fields: Sequence[str],
        columns: Mapping[str, Column],
    ):
        self._fields, self._values = fields, columns
        self.table = KeyedTable(spark, location, ["document_id"], last_captured)
        if not self.table.exists():
            self.table.create(
                self.changes(spark.range(0).to(TOPIC_RECORD_SCHEMA)).schema
            )

    @classmethod
    def of_orders(cls, spark: SparkSession, location: str) -> Self:
        return cls(spark, location, ORDER_FIELDS, order_values())

    @classmethod
    def of_customers(cls, spark: SparkSession, location: str) -> Self:
        return cls(spark, location, CUSTOMER_FIELDS, customer_values())

    def changes(self, records: DataFrame) -> DataFrame:
        return extract_document_changes(records, self._fields, **self._values)

    def apply(self, records: DataFrame, batch: Batch | None = None) -> None:
        self.table.append(last_captured(self.changes(records)), batch)

    def read(self) -> DataFrame:
        return (
            self.table.read()
            .filter(~col("deleted"))
            .select("document_id", *self._values, "captured_at")
        )


def compute_corrections(orders: DataFrame, records: DataFrame) -> DataFrame:
    """Return the documents to publish, each with its `operation`, to reconcile a replica of the topic with `orders`.

    `not_before` is the earliest capture time at which a correction supersedes the document's latest change.
    """
    columns = order_values()
    published = struct(*(columns[name].alias(name) for name in ORDER_FIELDS))
    replica = last_captured(
        extract_document_changes(records, published=when(is_image(), published))
    )
    amount = readable_amount(col("amount").cast("string")).alias("amount")
    source = orders.withColumn(
        "stored",
        struct(*(amount if name == "amount" else name for name in ORDER_FIELDS)),
    )
    operation = first_true_name(
        insert=col("published").isNull() & col("stored").isNotNull(),
        delete=col("published").isNotNull() & col("stored").isNull(),
        update=col("published") != col("stored"),
    )
    not_before = (col("captured_at") + timedelta(microseconds=1)).alias("not_before")
    joined = source.join(
        replica.select("document_id", "published", not_before), "document_id", "full"
    )
    return joined.select(
        *orders.columns, operation.alias("operation"), "not_before"
    ).dropna(subset=["operation"])


def compact_topic(records: DataFrame) -> DataFrame:
    """Return each document's latest image or delete by arrival, with its original bytes and a `superseded` count.

    Superseded message bytes are dropped map-side, before the shuffle. Records are counted by partition and offset only.
    """
    passthrough_columns = {
        name: col(name)
        for name in (*records.columns, "operation")
        if name not in ARRIVAL_ORDER
    }
    changes = extract_document_changes(records, ["_id"], **passthrough_columns).drop(
        "captured_at", "deleted"
    )
    superseded_counts = changes.groupBy("document_id").agg(
        (count_distinct(*POSITION_COLUMNS) - 1).alias("superseded")
    )
    return latest(changes, ["document_id"], ARRIVAL_ORDER).join(
        superseded_counts, "document_id"
    )
