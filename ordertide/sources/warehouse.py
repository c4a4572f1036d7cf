"""The Parquet-backed warehouse `orders` table and the quarantine table for rejected records."""

from datetime import datetime
from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct, zeroifnull
from pyspark.sql.types import DateType, StructField, StructType

from ordertide.functions.times import timestamp_literal, month_start, in_time_range
from ordertide.operators.merge import earliest, collapse_upserts
from ordertide.operators.sequence import FIRST_EVENT_COLUMNS, SEQUENCE, next_revision
from ordertide.schemas import (
    POSITION_COLUMNS,
    STRING,
    TOPIC_RECORD_SCHEMA,
    WAREHOUSE_ORDER_SCHEMA,
    struct_of,
)
from ordertide.sources.tables import WRITE_NUMBER_COLUMN, Batch, KeyedTable

_TRACKING_SCHEMA = struct_of(
    first_sequence=SEQUENCE, last_sequence=SEQUENCE, processed_on=DateType()
)

QUARANTINED_RECORD_SCHEMA = StructType(
    [*TOPIC_RECORD_SCHEMA, *struct_of(sequence=SEQUENCE, stage=STRING, reason=STRING)]
)


class OrderSink(Protocol):
    """The loader's interface to a file or database warehouse. `changes` come from `aggregate_net_changes`."""

    def generation(self) -> int: ...

    def next_generation(self) -> None: ...

    def extra_fields(self) -> list[str]: ...

    def upsert(self, changes: DataFrame, batch: Batch | None = None) -> None: ...

    def replace(self, changes: DataFrame) -> None: ...


def merge_orders(rows: DataFrame) -> DataFrame:
    """Merge the stored versions of each order. If an event was written twice, keep the earlier write."""
    write_number = zeroifnull(WRITE_NUMBER_COLUMN)
    return collapse_upserts(
        rows,
        ["order_id"],
        FIRST_EVENT_COLUMNS,
        ["first_sequence", write_number],
        ["last_sequence", -write_number],
    )


class Warehouse:
    """A table with one row per order. Upserts are atomic and idempotent, and write only the changed rows."""

    def __init__(self, spark: SparkSession, location: str):
        # Sort instead of indexing: Parquet statistics let lookups by customer or load time skip most data.
        sort_columns = [month_start(col("processed_at")), "customer_id", "order_id"]
        self.table = KeyedTable(
            spark, location, ["order_id"], merge_orders, sort_columns
        )
        # Spark pushes date predicates down to Parquet, but not TIMESTAMP_NTZ predicates.
        self.table.derived = {"processed_on": col("processed_at").cast("date")}

    def create(self, start_from: str | None = None) -> Self:
        """Create the table if it does not exist, optionally seeding it from the Parquet data at `start_from`."""
        self.table.create(
            StructType([*WAREHOUSE_ORDER_SCHEMA, *_TRACKING_SCHEMA]), start_from
        )
        return self

    def version(self) -> int:
        return self.table.version().number

    def read(self, version: int | None = None) -> DataFrame:
        return self.table.read(version).drop(*_TRACKING_SCHEMA.names)

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose order ids appear in `keys_df`."""
        return self.table.rows_for(keys_df).drop(*_TRACKING_SCHEMA.names)

    def of_customer(self, customer_id: str) -> DataFrame:
        """Return the current rows for `customer_id`."""
        return self.table.find(col("customer_id") == customer_id).drop(
            *_TRACKING_SCHEMA.names
        )

    def processed_between(self, start: datetime, end: datetime) -> DataFrame:
        """Return the current rows last loaded in the range [`start`, `end`)."""
        date_filter = col("processed_on").between(
            timestamp_literal(start).cast("date"), timestamp_literal(end).cast("date")
        )
        return self.table.find(
            date_filter & in_time_range(col("processed_at"), start, end)
        ).drop(*_TRACKING_SCHEMA.names)

    def written_since(self, version: int) -> DataFrame:
        """Return the current state of the rows inserted or updated after `version`."""
        return self.table.written_since(version).drop(*_TRACKING_SCHEMA.names)

    def upsert(self, changes: DataFrame, batch: Batch | None = None) -> None:
        """Upsert net changes: insert new orders and update existing ones, preserving their INSERT_ONLY_COLUMNS."""
        self.table.append(self._with_extra_columns(changes), batch)

    def replace(self, changes: DataFrame) -> None:
        self.table.replace(self._with_extra_columns(changes))

    def insert(self, rows: DataFrame) -> None:
        """Insert complete rows for orders missing from the table. Any change event takes precedence over them."""
        self.table.append(rows.drop(*_TRACKING_SCHEMA.names))

    def revise(self, rows: DataFrame) -> None:
        """Write corrected rows back to `table`. Events newer than a row's last event will still overwrite it."""
        self.table.append(
            rows.withColumn("last_sequence", next_revision(col("last_sequence")))
        )

    def generation(self) -> int:
        return self.table.version().properties.get("generation", 0)

    def next_generation(self) -> None:
        """Increment the generation so that events loaded from now on sort after all previously loaded events."""
        self.table.set_properties(generation=self.generation() + 1)

    def add_payload_field(self, name: str) -> None:
        """Add a string column for the payload field `name`. Replay old records to backfill it."""
        if name in self.extra_fields():
            return
        reserved_names = {
            column.lower()
            for column in (*self.table.version().columns.names, WRITE_NUMBER_COLUMN)
        }
        if name.lower() in reserved_names or not name.isidentifier():
            raise ValueError(f"{name!r} can't be the name of a new warehouse column")
        self.next_generation()
        self.table.add_column(
            StructField(name, STRING, metadata={"from_payload": True})
        )

    def extra_fields(self) -> list[str]:
        return [
            column.name
            for column in self.table.version().columns
            if column.metadata.get("from_payload")
        ]

    def compact(self, *, cluster: bool = False) -> None:
        """Compact all writes into one snapshot, sorted by load month and customer.

        Rows are sorted within each file and bucket. For tables too small to be bucketed, `cluster` range-partitions
        the rows so they are also sorted across files, at the cost of a shuffle.
        """
        self.table.compact(
            lambda rows: (
                rows.repartitionByRange(*self.table.layout) if cluster else rows
            )
        )

    def describe(self) -> DataFrame:
        """Return one row per column with its data type, constraints and non-null count."""
        columns = [
            column
            for column in self.table.version().columns
            if column.name not in _TRACKING_SCHEMA.names
        ]
        profiles = [
            struct(
                lit(column.name).alias("column_name"),
                lit(position).alias("position"),
                lit(column.dataType.simpleString()).alias("data_type"),
                lit(column.metadata.get("width")).cast("int").alias("width"),
                lit(column.metadata.get("required", False)).alias("required"),
                lit(column.metadata.get("key", False)).alias("is_key"),
                count(column.name).alias("filled_rows"),
            )
            for position, column in enumerate(columns, start=1)
        ]
        return (
            self.read()
            .agg(array(*profiles).alias("profiles"))
            .select(inline("profiles"))
        )

    def _with_extra_columns(self, changes: DataFrame) -> DataFrame:
        values = col("extra_values")
        return changes.withColumns(
            {name: values[index] for index, name in enumerate(self.extra_fields())}
        )


def open_quarantine(spark: SparkSession, location: str) -> KeyedTable:
    """Open or create the quarantine table of deduplicated rejected records, with raw bytes, position and reason."""
    table = KeyedTable(
        spark,
        location,
        POSITION_COLUMNS,
        lambda rows: earliest(rows, POSITION_COLUMNS, [WRITE_NUMBER_COLUMN]),
    )
    return table.create(QUARANTINED_RECORD_SCHEMA)
