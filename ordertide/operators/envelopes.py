"""Serialize change events and documents as JSON messages for publishing."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, greatest, lit, when
from pyspark.sql.types import StructField, StructType

from ordertide.domain import IMAGE_OPERATIONS
from ordertide.functions import json
from ordertide.functions.expressions import map_lookup
from ordertide.functions.times import now, time_text
from ordertide.functions.values import is_absent
from ordertide.schemas import LONG, STRING, TIMESTAMP, document_fields


class Messages(NamedTuple):
    """Messages to publish, one per row of `rows`, which has `topic`, `document_id` and `change_id` columns.

    `value` serializes a row to bytes. It is an expression so that it is evaluated once, after partitioning.
    A document's messages go to the same partition and are sorted by `order` within it.
    """

    rows: DataFrame
    value: Column
    order: Sequence[str]


def _json_timestamp(timestamp: Column, separator: str) -> Column:
    return coalesce(
        concat(lit('"'), time_text(timestamp, separator), lit('"')), lit("null")
    )


def encode_envelope(
    operation: Column, captured_at: Column, collection: Column, data: Column
) -> Column:
    """Encode the envelope as UTF-8 JSON. `data` is JSON text embedded verbatim; if null, its key is omitted."""
    envelope = {
        "operation": json.json_string(operation),
        "timestamp": _json_timestamp(captured_at, "T"),
        "document_id": json.json_string(col("document_id")),
        "collection": json.json_string(collection),
        "data": data,
    }
    return json.json_object(envelope).cast("binary")


@cache
def changed_document() -> Column:
    """Parse a change event's document into a map of string values; null if it is not a JSON object."""
    return json.document_texts(col("full_document"))


def route_changes(changes: DataFrame, routes: Mapping[str, str]) -> DataFrame:
    """Filter changes to the collections in `routes` and add each collection's `topic`."""
    collection = col("ns.coll")
    return changes.filter(collection.isin(*routes)).withColumn(
        "topic", map_lookup(collection, routes)
    )


def change_messages(
    routed_changes: DataFrame, clock: datetime | None = None
) -> Messages:
    """Build one message per routed change.

    An insert, update or replace carries its document: {} if the event had none, null if it was already deleted.
    A delete carries null, and other operations omit data. A document nested too deeply to parse is passed
    through unchanged, so that a load quarantines it rather than treating it as deleted.
    """
    operation = col("operation_type")
    document = col("full_document")
    is_object = changed_document().isNotNull() | json.exceeds_max_depth(document)
    image = when(document.isNull(), "{}").when(is_object, document).otherwise("null")
    data = when(operation.isin(*IMAGE_OPERATIONS), image).when(
        operation == "delete", "null"
    )
    rows = routed_changes.select(
        "topic",
        "change_id",
        operation,
        document,
        coalesce("document_key._id", lit("")).alias("document_id"),
        coalesce("ns.coll", lit("")).alias("collection"),
    )
    return Messages(
        rows,
        encode_envelope(operation, now(clock), col("collection"), data),
        ["change_id"],
    )


def document_json(schema: StructType) -> Column:
    """Serialize a stored document as a JSON object, omitting absent fields and keeping explicit nulls."""

    def encode_field(field: StructField) -> Column:
        value = col(field.name)
        if field.dataType == TIMESTAMP:
            return _json_timestamp(value, " ")
        if field.dataType == STRING:
            return json.json_string(value)
        return coalesce(value.cast("string"), lit("null"))

    fields = {
        field.name: when(~is_absent(field.name), encode_field(field))
        for field in document_fields(schema)
    }
    return json.json_object({"_id": json.json_string(col("document_id")), **fields})


def document_messages(
    documents: DataFrame, collection: str, topic: str, clock: datetime | None = None
) -> Messages:
    """Build one message per document, in storage order, using the extra columns `operation` and `not_before`.

    The message timestamp is the later of the clock and `not_before`.
    """
    operation = col("operation")
    captured_at = greatest(now(clock), "not_before")
    schema = documents.drop("operation", "not_before").schema
    data = when(operation == "delete", "null").otherwise(document_json(schema))
    rows = documents.withColumns(
        {"topic": lit(topic), "change_id": lit(None).cast(LONG)}
    )
    return Messages(
        rows,
        encode_envelope(operation, captured_at, lit(collection), data),
        ["document_id"],
    )


def snapshot_messages(
    documents: DataFrame, collection: str, topic: str, clock: datetime | None = None
) -> Messages:
    """Build one insert message per stored document."""
    inserts = documents.withColumns(
        {"operation": lit("insert"), "not_before": lit(None).cast(TIMESTAMP)}
    )
    return document_messages(inserts, collection, topic, clock)
