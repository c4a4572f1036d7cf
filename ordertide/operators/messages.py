"""Decode raw topic records into typed envelopes.

A *message* is a record whose value is UTF-8 text of exactly one JSON object with the key `operation`. Its
*payload* is its `data`, if that is an object with at least one key. An *image* is an insert, update or replace
message with a payload and a document id; a *deletion* is a delete message with a document id.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    inline,
    lit,
    map_contains_key,
    map_keys,
    regexp_extract,
    size,
    sort_array,
    struct,
    transform_values,
    try_validate_utf8,
    try_variant_get,
    when,
)

from ordertide.domain import FIELD_DEFAULTS, IMAGE_OPERATIONS
from ordertide.functions import json
from ordertide.functions.expressions import any_of, first_true_name, let
from ordertide.functions.times import readable_time
from ordertide.functions.values import is_absent
from ordertide.operators.skew import estimate_bytes
from ordertide.schemas import ARRIVAL_ORDER, ORDER_FIELDS, POSITION_COLUMNS

_HEADER_FIELDS = ("operation", "timestamp", "document_id", "collection")
_BYTES_PER_DECODING_TASK = 256 * 1024
_MIN_FILE_SPLIT_BYTES = 4 * 1024 * 1024


def message_text() -> Column:
    """Return the record's value as a string; null if it is missing or not valid UTF-8."""
    return try_validate_utf8(col("msg_value").cast("string"))


def repartition_small_input(df: DataFrame, keys: list[str]) -> DataFrame:
    """Repartition a small input across the available cores before parsing.

    Spark doesn't split a few megabytes of files, although parsing them takes seconds. Larger inputs have
    enough splits already and are not shuffled.
    """
    if df.isStreaming:
        return df
    size_bytes = estimate_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    partitions = min(cores, size_bytes // _BYTES_PER_DECODING_TASK)
    return (
        df.repartition(partitions, *keys)
        if partitions > 2 * max(1, size_bytes // _MIN_FILE_SPLIT_BYTES)
        else df
    )


def decode_records(
    records: DataFrame, fields: Sequence[str] | None = ORDER_FIELDS
) -> DataFrame:
    """Add the envelope columns to every record. Malformed records neither raise errors nor get dropped.

    * `operation`, `timestamp`, `document_id`, `collection`: the field values as strings.
    * `data`: if it is an object, a struct of `fields` as strings, or a map of all fields if `fields` is None.
    * `data_type`: its JSON type, or "absent". `has_payload`: whether it is a non-empty object.
    * `absent_fields`: the `fields` that have a default and are missing from data.
    * `parse_fault`: null for a message, else "bad_encoding", "bad_json" or "no_operation".
    """
    envelope = _parse_envelope(fields and tuple(dict.fromkeys(fields)))
    # As a generator, the parser runs once per row. As a projection, it would be inlined into downstream filters.
    return repartition_small_input(records, POSITION_COLUMNS).select(
        "*", inline(array(envelope))
    )


@cache
def _parse_envelope(fields: tuple[str, ...] | None) -> Column:
    text = message_text()
    data_type = (
        f"struct<{_string_fields_ddl(fields)}>" if fields else "map<string, string>"
    )
    parsed_json = json.parse_plain(
        text, f"{_string_fields_ddl(_HEADER_FIELDS)}, data: {data_type}"
    )
    return coalesce(
        let(parsed_json, lambda parsed: _parse_envelope_fast(parsed, fields)),
        let(
            json.members(json.mark_scalars(text)),
            lambda members: _parse_envelope_fallback(members, text, fields),
        ),
    )


def _string_fields_ddl(names: Sequence[str]) -> str:
    return ", ".join(f"`{name}`: string" for name in names)


def _fields_with_defaults(fields: Sequence[str] | None) -> list[str]:
    return [name for name in FIELD_DEFAULTS if name in (fields or ())]


def _parse_envelope_fast(parsed: Column, fields: Sequence[str] | None) -> Column:
    """Build the envelope of a typical message; null if ambiguous, as a struct can't tell null from absent."""
    data = parsed["data"]
    if fields:
        required = [data[name] for name in _fields_with_defaults(fields)] or [
            coalesce(*(data[name] for name in fields))
        ]
        is_unambiguous = ~any_of(value.isNull() for value in required)
    else:
        is_unambiguous = json.has_unique_keys(data) & (size(data) > 0)
    is_unambiguous &= json.preserves_number_format(message_text())
    envelope = struct(
        *(parsed[name].alias(name) for name in (*_HEADER_FIELDS, "data")),
        lit("object").alias("data_type"),
        lit(True).alias("has_payload"),
        array().cast("array<string>").alias("absent_fields"),
        lit(None).cast("string").alias("parse_fault"),
    )
    return when(parsed["operation"].isNotNull() & is_unambiguous, envelope)


def _parse_envelope_fallback(
    members: Column, text: Column, fields: Sequence[str] | None
) -> Column:
    data_type = when(
        map_contains_key(members, "data"), json.value_type(members["data"])
    ).otherwise("absent")
    parse_error = first_true_name(
        bad_encoding=text.isNull(),
        bad_json=members.isNull(),
        no_operation=~map_contains_key(members, "operation"),
    )

    def build_envelope(values: Column) -> Column:
        data = (
            when(
                values.isNotNull(),
                struct(*(values[name].alias(name) for name in fields)),
            )
            if fields
            else values
        )
        return struct(
            *(json.value_text(members[name]).alias(name) for name in _HEADER_FIELDS),
            data.alias("data"),
            data_type.alias("data_type"),
            (size(values) > 0).eqNullSafe(True).alias("has_payload"),
            array_except(
                lit(_fields_with_defaults(fields)).cast("array<string>"),
                map_keys(values),
            ).alias("absent_fields"),
            parse_error.alias("parse_fault"),
        )

    return let(json.parse_marked_object(members["data"]), build_envelope)


def parse_messages(
    records: DataFrame, fields: Sequence[str] | None = ORDER_FIELDS
) -> DataFrame:
    """Decode records and keep only those that parse as messages."""
    return decode_records(records, fields).filter(col("parse_fault").isNull())


def data_json() -> Column:
    """Return the message's data object as JSON, preserving the original number formatting.

    Publishers write data last, so if a single complete object follows its key, that substring is returned as is.
    """
    text = message_text()
    tail = regexp_extract(text, r'(?s)^[^\\]*?"data":\s*(\{.*)\}\z', 1)
    raw_json = let(
        tail, lambda candidate: when(json.parse_plain(candidate).isNotNull(), candidate)
    )
    return coalesce(
        raw_json, let(json.members(json.mark_scalars(text))["data"], json.value_text)
    )


@cache
def payload_types() -> Column:
    """Return the JSON type of each field in a message's data, read from the raw record; null if no such object."""
    text = message_text()

    def from_variant(variant: Column) -> Column:
        fields = try_variant_get(variant, "$[0].data", "map<string, variant>")
        types = transform_values(fields, lambda _, value: json.variant_type(value))
        return when(
            try_variant_get(variant, "$[0].operation", "string").isNotNull(), types
        )

    def from_members(members: Column) -> Column:
        types = transform_values(
            json.members(members["data"]), lambda _, value: json.value_type(value)
        )
        return when(map_contains_key(members, "operation"), types)

    return coalesce(
        let(json.parse_variant(text), from_variant),
        let(json.members(json.mark_scalars(text)), from_members),
    )


def payload(name: str) -> Column:
    return col("data")[name]


def payload_or_default(name: str) -> Column:
    """Return a payload field as a string, or its default if it is absent. An explicit null stays null."""
    return when(is_absent(name), str(FIELD_DEFAULTS[name])).otherwise(payload(name))


def has_payload() -> Column:
    return col("has_payload")


def sent_at() -> Column:
    """Return the envelope's timestamp, or null if it can't be parsed."""
    return readable_time(col("timestamp"))


def capture_time() -> Column:
    return coalesce(sent_at(), col("appended_at"))


def is_image() -> Column:
    return (
        col("operation").isin(*IMAGE_OPERATIONS)
        & has_payload()
        & (col("document_id") != "")
    )


def is_deletion() -> Column:
    return (col("operation") == "delete") & (col("document_id") != "")


def extract_document_changes(
    records: DataFrame, fields: Sequence[str] = ORDER_FIELDS, /, **columns: Column
) -> DataFrame:
    """Return images and deletions with their capture order, a `deleted` flag and `columns` derived from `fields`.

    Records are not deduplicated: jobs that count call `distinct` on these narrow rows, while jobs that
    only select a first or last change don't need to.
    """
    return (
        decode_records(records, fields)
        .filter(is_image() | is_deletion())
        .select(
            "document_id",
            capture_time().alias("captured_at"),
            *ARRIVAL_ORDER,
            is_deletion().alias("deleted"),
            *(column.alias(name) for name, column in columns.items()),
        )
    )


def extract_document_images(
    records: DataFrame, fields: Sequence[str] = ORDER_FIELDS, /, **columns: Column
) -> DataFrame:
    return (
        extract_document_changes(records, fields, **columns)
        .filter(~col("deleted"))
        .drop("deleted")
    )


def build_envelope_table(records: DataFrame) -> DataFrame:
    """Return one row per message: its typed envelope, with data as JSON and a sorted list of data's keys."""
    return (
        parse_messages(records, fields=None)
        .select(
            *POSITION_COLUMNS,
            "appended_at",
            "operation",
            sent_at().alias("captured_at"),
            "document_id",
            "collection",
            sort_array(map_keys("data")).alias("data_fields"),
            when(col("data_type") == "object", data_json()).alias("data"),
        )
        .dropDuplicates(POSITION_COLUMNS)
    )
