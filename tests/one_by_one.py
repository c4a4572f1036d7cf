"""Row-by-row Python reference implementation of the warehouse load, used to verify the Spark output."""

import json
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

MAX_LENGTHS = {
    "order_id": 50,
    "customer_id": 50,
    "customer_name": 255,
    "customer_tier": 20,
    "status": 20,
}


class RawJsonNumber(str):
    """A JSON number preserved as its original text."""


class RejectedRecordError(Exception):
    pass


def read_json(text: str):
    return json.loads(
        text,
        parse_int=RawJsonNumber,
        parse_float=RawJsonNumber,
        parse_constant=RawJsonNumber,
    )


def parse_message(value: bytes | None) -> dict:
    try:
        text = value.decode()
    except (AttributeError, UnicodeDecodeError):
        raise RejectedRecordError("bad_encoding") from None
    try:
        envelope = read_json(text)
    except ValueError:
        raise RejectedRecordError("bad_json") from None
    if not isinstance(envelope, dict):
        raise RejectedRecordError("bad_json")
    if "operation" not in envelope:
        raise RejectedRecordError("no_operation")
    return envelope


def parse_amount(value) -> Decimal | None:
    if not isinstance(value, str) or not re.fullmatch(
        r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?", value
    ):
        return None
    with localcontext(prec=1000):
        rounded_amount = Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return rounded_amount if abs(rounded_amount) < 10**8 else None


def parse_timestamp(value) -> datetime | None:
    if not isinstance(value, str) or not re.fullmatch(
        r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?", value
    ):
        return None
    try:
        return datetime.fromisoformat(value)
    except ValueError:
        return None


def to_warehouse_row(
    value: bytes | None, customers: list[dict], processed_at: datetime
) -> dict | None:
    envelope = parse_message(value)
    data = envelope.get("data")
    if envelope["operation"] not in ("insert", "update") or data is None or data == {}:
        return None
    if not isinstance(data, dict):
        raise RejectedRecordError("bad_payload")

    matches = [
        c
        for c in customers
        if c.get("customer_id") is not None
        and c["customer_id"] == data.get("customer_id")
    ]
    customer = min(
        matches,
        key=lambda c: c["document_id"],
        default={"absent_fields": ["name", "tier"]},
    )
    raw_amount = data.get("amount", "0")
    row = {
        "order_id": data.get("order_id"),
        "customer_id": data.get("customer_id"),
        "customer_name": (
            "Unknown" if "name" in customer["absent_fields"] else customer["name"]
        ),
        "customer_tier": (
            "Bronze" if "tier" in customer["absent_fields"] else customer["tier"]
        ),
        "amount": parse_amount(raw_amount),
        "status": data.get("status", "unknown"),
        "order_created_at": parse_timestamp(data.get("created_at")),
        "order_updated_at": parse_timestamp(data.get("updated_at")),
        "processed_at": processed_at,
        "cdc_operation": envelope["operation"],
    }
    if None in (row["order_id"], row["customer_id"], raw_amount, row["status"]):
        raise RejectedRecordError("missing_value")
    if any(
        len((row[column] or "").rstrip(" ")) > max_length
        for column, max_length in MAX_LENGTHS.items()
    ):
        raise RejectedRecordError("too_long")
    if row["amount"] is None:
        raise RejectedRecordError("bad_amount")
    if any(
        data.get(field) is not None and row[f"order_{field}"] is None
        for field in ("created_at", "updated_at")
    ):
        raise RejectedRecordError("bad_time")
    return row | {
        column: row[column] and str(row[column][:max_length])
        for column, max_length in MAX_LENGTHS.items()
    }


def load(
    records: list[dict], customers: list[dict], processed_at: datetime
) -> tuple[dict, dict]:
    """Return upserted warehouse rows keyed by order ID and rejection reasons keyed by (partition, offset)."""
    warehouse, rejects = {}, {}
    messages = {
        (r["appended_at"], r["partition_id"], r["record_offset"]): r["msg_value"]
        for r in records
    }
    for sort_key in sorted(messages):
        try:
            row = to_warehouse_row(messages[sort_key], customers, processed_at)
        except RejectedRecordError as error:
            rejects[sort_key[1:]] = str(error)
            continue
        if row:
            existing_row = warehouse.get(row["order_id"], row)
            warehouse[row["order_id"]] = row | {
                column: existing_row[column]
                for column in ("customer_id", "order_created_at")
            }
    return warehouse, rejects
