"""Build a fuzzed copy of a dataset for testing.

Injects out-of-order and tied timestamps, negative partitions and offsets, nulls, and a hot key for a third of the IDs.
"""

import random
import re
from pathlib import Path

from ordertide.sources.dataset import TABLE_SCHEMAS
from tests.support import make_dataset, read_table_rows

# Deduplication keys for tables that may contain duplicate rows.
PRIMARY_KEYS = {
    "order_topic": ("partition_id", "record_offset"),
    "customer_topic": ("partition_id", "record_offset"),
    "change_feed": ("change_id",),
    "order_requests": ("request_id",),
    "customer_signups": ("signup_id",),
}
NULLABLE_COLUMNS = {
    "order_topic": ("msg_value",),
    "customer_topic": ("msg_value",),
    "change_feed": ("ns", "document_key", "full_document"),
    "order_docs": (
        "order_id",
        "customer_id",
        "amount",
        "status",
        "created_at",
        "updated_at",
    ),
    "customer_docs": ("customer_id", "name", "tier"),
    "warehouse_orders": (
        "customer_name",
        "customer_tier",
        "order_created_at",
        "order_updated_at",
        "processed_at",
    ),
    "tier_proposals": ("document_id", "new_tier"),
}
TIMESTAMP_COLUMNS = ("appended_at", "wall_time", "proposed_at")
SHARED_ID_COLUMNS = ("order_id", "customer_id", "document_id", "document_key")
MESSAGE_ID_REPLACEMENTS = {
    rb"[0-9a-f]{24}": b"f" * 24,
    rb"ORDER-\d+": b"ORDER-2",
    rb"CUSTOMER-\d+": b"CUSTOMER-1",
}


def make_fuzzed_dataset(source_dir: Path, output_dir: Path, seed: int = 0) -> Path:
    rng = random.Random(seed)
    return make_dataset(
        output_dir,
        **{
            table: _fuzz_rows(table, read_table_rows(source_dir, table), rng)
            for table in TABLE_SCHEMAS
        }
    )


def _fuzz_rows(table: str, rows: list[dict], rng: random.Random) -> list[dict]:
    if table in PRIMARY_KEYS:
        rows = list(
            {
                tuple(row[column] for column in PRIMARY_KEYS[table]): row
                for row in rows
            }.values()
        )
    hot_key_row = dict(rows[0])
    for row in rows:
        for column in row.keys() & TIMESTAMP_COLUMNS:
            if rng.random() < 0.3:
                row[column] = rng.choice(rows)[column].replace(
                    hour=0, minute=0, second=0, microsecond=0
                )
        for column in row.keys() & {"partition_id", "record_offset", "next_offset"}:
            row[column] -= 3000
        for column in NULLABLE_COLUMNS.get(table, ()):
            if rng.random() < 0.1:
                row[column] = None
            elif (
                column in SHARED_ID_COLUMNS
                and row[column] is not None
                and rng.random() < 1 / 3
            ):
                row[column] = hot_key_row[column]
        for pattern, hot_key in MESSAGE_ID_REPLACEMENTS.items():
            if row.get("msg_value") and rng.random() < 1 / 3:
                row["msg_value"] = re.sub(pattern, hot_key, row["msg_value"])
    duplicates = (
        [rng.choice(rows)] * (len(rows) // 2) + rows[::9]
        if table in PRIMARY_KEYS
        else []
    )
    return rng.sample(rows + duplicates, len(rows) + len(duplicates))
