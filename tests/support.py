"""Test data builders and result comparison helpers. All customers, orders and messages are synthetic."""

import json
import math
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordertide.queries import sql
from ordertide.sources.dataset import TABLE_SCHEMAS

START = datetime(2024, 5, 20)
CLOCK = datetime(2024, 7, 2)
ABSENT = object()


def at_minute(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def drop_absent(fields: dict) -> dict:
    return {name: value for name, value in fields.items() if value is not ABSENT}


def order(number: int = 1, **fields) -> dict:
    defaults = {
        "order_id": f"ORDER-{number}",
        "customer_id": "CUSTOMER-1",
        "amount": 10.5,
        "status": "pending",
    }
    return drop_absent(defaults | fields)


def make_message(
    data=ABSENT, operation="update", document_id="d1", minute: float | None = None
) -> bytes:
    timestamp = ABSENT if minute is None else at_minute(minute).isoformat()
    envelope = {
        "operation": operation,
        "timestamp": timestamp,
        "document_id": document_id,
        "data": data,
    }
    return json.dumps(drop_absent(envelope)).encode()


def topic(
    *values: bytes | None, first_offset: int = 0, partition: int = 0
) -> list[dict]:
    """Build topic records with consecutive offsets and append times one minute apart."""
    return [
        {
            "record_offset": n,
            "partition_id": partition,
            "topic": "orders-cdc",
            "appended_at": at_minute(n),
            "msg_value": value,
        }
        for n, value in enumerate(values, first_offset)
    ]


def make_document(document_id: str, **fields) -> dict:
    absent_fields = [name for name, value in fields.items() if value is ABSENT]
    return {
        "document_id": document_id,
        **drop_absent(fields),
        "absent_fields": absent_fields,
    }


def make_customer(number: int, **fields) -> dict:
    defaults = {
        "document_id": f"c{number}",
        "customer_id": f"CUSTOMER-{number}",
        "name": f"Name {number}",
        "tier": "Gold",
    }
    return make_document(**defaults | fields)


def make_stored_order(number: int, amount: int = 1, **fields) -> dict:
    return order(number, amount=Decimal(amount), **fields)


def make_change(
    change_id: int,
    operation="update",
    document_id="d1",
    full_document=None,
    collection="orders",
    minute=0,
):
    return {
        "change_id": change_id,
        "operation_type": operation,
        "wall_time": at_minute(minute),
        "ns": {"db": "shop", "coll": collection},
        "document_key": document_id and {"_id": document_id},
        "full_document": (
            json.dumps(full_document)
            if isinstance(full_document, dict)
            else full_document
        ),
    }


def make_df(spark: SparkSession, rows: list, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Missing dict keys become nulls."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def add_rows(data_dir: Path, table: str, rows: list[dict]) -> None:
    """Append `rows` to a dataset table as a new Parquet part file."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table])),
        table_dir / file_name,
    )


def make_dataset(base_dir: Path, **tables: list[dict]) -> Path:
    """Write a dataset with the given rows and return its path. Unspecified tables are empty."""
    for table in TABLE_SCHEMAS:
        add_rows(base_dir / "data", table, tables.get(table, []))
    return base_dir / "data"


def read_table_rows(data_dir: Path, table: str) -> list[dict]:
    return pq.read_table(data_dir / f"{table}.parquet").to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str) -> dict:
    rows = collect_dicts(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def _to_comparable(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.10g}")
    return (
        tuple(map(_to_comparable, value)) if isinstance(value, list | tuple) else value
    )


def to_multiset(rows) -> Counter:
    """Convert a DataFrame, dicts or tuples to a multiset of normalized rows for order-independent comparison."""
    rows = collect_dicts(rows) if isinstance(rows, DataFrame) else rows
    return Counter(
        _to_comparable(tuple(row.values()) if isinstance(row, dict) else row)
        for row in rows
    )


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    conn = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = data_dir / f"{table}.parquet"
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return conn


def assert_matches_sql(actual_df: DataFrame, query_name: str, data_dir: Path) -> None:
    conn = connect_duckdb(data_dir)
    expected = conn.sql(sql.build_statement(query_name))
    assert actual_df.columns == expected.columns
    assert to_multiset(actual_df) == to_multiset(expected.fetchall())
