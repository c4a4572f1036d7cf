"""Order events: the inserts and updates that the warehouse loads, flattened to typed columns."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, inline, lit, struct

from ordertide.domain import DEFAULT_AMOUNT, DEFAULT_STATUS, LOADED_OPERATIONS
from ordertide.functions.expressions import all_true_names
from ordertide.functions.times import readable_time
from ordertide.functions.values import column_or_default, readable_amount
from ordertide.operators.messages import (
    decode_records,
    has_payload,
    payload,
    payload_or_default,
)
from ordertide.schemas import MONEY, POSITION_COLUMNS

EVENT_COLUMNS = [
    "cdc_operation",
    "order_id",
    "customer_id",
    "amount",
    "status",
    "order_created_at",
    "order_updated_at",
]

# Maps each payload field that needs type conversion to its event column.
_CONVERTED_COLUMNS = {
    "amount": "amount",
    "created_at": "order_created_at",
    "updated_at": "order_updated_at",
}
PARSE_ERROR_COLUMNS = {field: f"unreadable_{field}" for field in _CONVERTED_COLUMNS}


def is_loaded_operation() -> Column:
    return col("operation").isin(*LOADED_OPERATIONS).eqNullSafe(True)


def is_event() -> Column:
    return is_loaded_operation() & has_payload()


def flatten_payload(decoded: DataFrame) -> DataFrame:
    """Add EVENT_COLUMNS to decoded records, plus PARSE_ERROR_COLUMNS to flag values that failed to parse."""
    # Use a generator so that the constraint checks reuse the parsed values instead of parsing again.
    return decoded.select("*", inline(array(_parse_typed_fields()))).withColumns(
        _text_and_error_columns()
    )


@cache
def _parse_typed_fields() -> Column:
    return struct(
        readable_amount(payload_or_default("amount")).alias("amount"),
        readable_time(payload("created_at")).alias("order_created_at"),
        readable_time(payload("updated_at")).alias("order_updated_at"),
    )


@cache
def _text_and_error_columns() -> dict[str, Column]:
    return {
        "cdc_operation": col("operation"),
        "order_id": payload("order_id"),
        "customer_id": payload("customer_id"),
        "status": payload_or_default("status"),
        **{
            PARSE_ERROR_COLUMNS[name]: col(column).isNull() & payload(name).isNotNull()
            for name, column in _CONVERTED_COLUMNS.items()
        },
    }


def extract_order_events(records: DataFrame) -> DataFrame:
    """Return the order events in `records`, decoded and flattened but not validated."""
    return flatten_payload(decode_records(records).filter(is_event()))


def build_event_table(records: DataFrame) -> DataFrame:
    """Return one row per order event, listing the fields that were defaulted and those that failed to parse."""
    error_fields = all_true_names(
        **{field: col(flag) for field, flag in PARSE_ERROR_COLUMNS.items()}
    )
    return (
        extract_order_events(records)
        .select(
            *POSITION_COLUMNS,
            *EVENT_COLUMNS,
            col("absent_fields").alias("defaulted"),
            error_fields.alias("unreadable"),
        )
        .dropDuplicates(POSITION_COLUMNS)
    )


def document_amount() -> Column:
    """Return a stored order's amount rounded to cents: 0 if absent, null if null, non-finite or out of range."""
    # Cast via string to round the digits as entered: 1.005 becomes 1.01, although its double is slightly lower.
    return column_or_default("amount", DEFAULT_AMOUNT).cast("string").try_cast(MONEY)


def snapshot_events(orders: DataFrame) -> DataFrame:
    """Convert stored order documents to insert events, with their `document_id` and PARSE_ERROR_COLUMNS."""
    converted = orders.withColumn("cents", explode(array(document_amount())))
    return converted.select(
        "document_id",
        lit("insert").alias("cdc_operation"),
        column_or_default("order_id", None).alias("order_id"),
        column_or_default("customer_id", None).alias("customer_id"),
        col("cents").alias("amount"),
        column_or_default("status", DEFAULT_STATUS).alias("status"),
        column_or_default("created_at", None).alias("order_created_at"),
        column_or_default("updated_at", None).alias("order_updated_at"),
        (col("amount").isNotNull() & col("cents").isNull()).alias(
            PARSE_ERROR_COLUMNS["amount"]
        ),
        lit(False).alias(PARSE_ERROR_COLUMNS["created_at"]),
        lit(False).alias(PARSE_ERROR_COLUMNS["updated_at"]),
    )
