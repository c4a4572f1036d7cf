"""Import change events and collection exports from Extended JSON for the capture and load jobs to read."""

from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    inline,
    lit,
    make_valid_utf8,
    map_keys,
    struct,
    trim,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from ordertide.domain import CUSTOMERS, ORDERS
from ordertide.functions import json
from ordertide.functions.expressions import first_true_name
from ordertide.functions.wrappers import unwrap_extended_json, parse_date_wrapper
from ordertide.operators.merge import get_latest_sparse_duplicates
from ordertide.operators.ordered import add_row_numbers
from ordertide.schemas import (
    CHANGE_SCHEMA,
    CUSTOMER_DOCUMENT_SCHEMA,
    ORDER_DOCUMENT_SCHEMA,
    STRING,
    TIMESTAMP,
    struct_of,
)
from ordertide.session import materialize, scratch_scope, setting
from ordertide.sources.collections import documents_from_json, open_collection
from ordertide.sources.feed import change_columns
from ordertide.sources.files import Folder
from ordertide.sources.tables import KeyedTable

FEED = "feed"
DOCUMENT_SCHEMAS = {ORDERS: ORDER_DOCUMENT_SCHEMA, CUSTOMERS: CUSTOMER_DOCUMENT_SCHEMA}
SOURCES = (FEED, *DOCUMENT_SCHEMAS)

IMPORTED_LINE_SCHEMA = struct_of(
    source=STRING,
    line_key=STRING,
    document_id=STRING,
    operation=STRING,
    collection=STRING,
    wall_time=TIMESTAMP,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
    field_count=IntegerType(),
    document=STRING,
)
REJECTED_LINE_SCHEMA = struct_of(source=STRING, line=STRING, reason=STRING)

_CHANGE_WITH_TOKEN_SCHEMA = StructType([*CHANGE_SCHEMA, StructField("token", STRING)])


class ImportedLines:
    """One keyed table per source. Sources share no keys, so each is merged and compacted independently."""

    def __init__(self, spark: SparkSession, location: str):
        self._tables = {
            source: KeyedTable(spark, f"{location}/{source}", ["line_key"]).create(
                IMPORTED_LINE_SCHEMA
            )
            for source in SOURCES
        }
        # One-time migration from the legacy layout, which stored all sources in a single table.
        legacy_table = KeyedTable(spark, location, ["source", "line_key"])
        for source, table in self._tables.items():
            if legacy_table.exists() and table.is_unwritten():
                table.replace(legacy_table.read().filter(col("source") == source))

    def append(self, source: str, lines: DataFrame) -> None:
        self._tables[source].append(lines)

    def read(self) -> DataFrame:
        return reduce(
            DataFrame.unionByName, (table.read() for table in self._tables.values())
        )


class StoreImport:
    """An import directory holding the `feed`, the `orders` and `customers` collections, and each line's outcome.

    `lines` has one row per change or document, keyed by resume token or `_id`. `rejects` holds lines rejected as
    bad_json, bad_wrapper, no_key, or incomplete (a change missing its operation or time). Imports are idempotent.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark, self._location = spark, location
        self.lines = ImportedLines(spark, f"{location}/lines")
        self.rejects = KeyedTable(
            spark, f"{location}/rejects", ["source", "line"]
        ).create(REJECTED_LINE_SCHEMA)

    def add(self, source: str, input_path: str) -> None:
        """Import the JSON Lines files at `input_path`. `source` is FEED or a collection name."""
        if source not in SOURCES:
            raise ValueError(f"Unknown source {source!r}")
        # The output is mostly JSON text, which zstd compresses far better than Spark's default codec.
        with scratch_scope(), setting(
            self._spark, "spark.sql.parquet.compression.codec", "zstd"
        ):
            parsed = materialize(_parse(self._spark.read.text(input_path), source))
            self.rejects.append(
                parsed.select(*REJECTED_LINE_SCHEMA.names).dropna().distinct()
            )
            valid = parsed.filter(col("reason").isNull()).drop("line")
            deduplicated = get_latest_sparse_duplicates(valid, ["line_key"], ["plain"])
            if source == FEED:
                self._extend_feed(
                    deduplicated.select(col("line_key").alias("token"), "change.*")
                )
            else:
                schema = DOCUMENT_SCHEMAS[source]
                documents = documents_from_json(
                    deduplicated.select(col("plain").alias("value")), schema
                )
                open_collection(
                    self._spark, f"{self._location}/{source}", schema
                ).append(documents)
            self.lines.append(
                source, deduplicated.withColumns(_copied_columns(source == FEED))
            )

    def _extend_feed(self, changes: DataFrame) -> None:
        """Append changes with unseen tokens, assigning IDs in token order after the feed's highest `change_id`."""
        folder = Folder(self._spark, f"{self._location}/{FEED}")
        folder.create()
        existing = self._spark.read.schema(_CHANGE_WITH_TOKEN_SCHEMA).parquet(
            folder.locate()
        )
        max_change_id = existing.agg(F.max("change_id")).first()[0]
        min_token = changes.agg(F.min("token")).first()[0]
        new_changes = changes.join(
            existing.filter(col("token") >= min_token).select("token"),
            "token",
            "left_anti",
        )
        numbered = add_row_numbers(new_changes, ["token"], "index").withColumn(
            "change_id", col("index") + (max_change_id or 0) + 1
        )
        numbered.to(_CHANGE_WITH_TOKEN_SCHEMA).write.mode("append").parquet(
            folder.locate()
        )


def _copied_columns(is_feed: bool) -> dict[str, Column]:
    """Return the IMPORTED_LINE_SCHEMA columns that copy a parsed value, added last to avoid materializing it twice."""
    if not is_feed:
        return {"document_id": col("line_key"), "document": col("plain")}
    return {
        "document_id": col("change.document_key._id"),
        "operation": col("change.operation_type"),
        "collection": col("change.ns.coll"),
        "wall_time": col("change.wall_time"),
        "document": when(col("field_count").isNotNull(), col("change.full_document")),
    }


def _parse(lines: DataFrame, source: str) -> DataFrame:
    """Parse lines into the IMPORTED_LINE_SCHEMA columns, except those from `_copied_columns`.

    The result also includes the `plain` JSON, `change` for feed lines, and `line` and `reason` for rejected lines.
    """
    df = lines.filter(trim("value") != "").withColumn("source", lit(source))
    # Wrap each step in a generator (inline) so later steps reuse its output instead of reparsing.
    for step in _parsing_steps(source == FEED):
        df = df.select(
            "*",
            inline(array(struct(*(expr.alias(name) for name, expr in step.items())))),
        )
    rejected_line = when(col("reason").isNotNull(), make_valid_utf8("value"))
    return df.withColumn("line", rejected_line).drop(
        "value", "wrapped", "members", "fields"
    )


@cache
def _parsing_steps(is_feed: bool) -> list[dict[str, Column]]:
    text = try_validate_utf8("value")
    plain_json, wrapped_members, members, fields = map(
        col, ("plain", "wrapped", "members", "fields")
    )
    steps = [
        {
            "wrapped": json.members(json.mark_scalars(text)),
            "plain": unwrap_extended_json(text),
        },
        {"members": json.members(json.mark_scalars(plain_json))},
    ]
    if is_feed:
        key = when(
            json.value_type(members["_id"]) == "object",
            json.parse_marked_object(members["_id"])["_data"],
        )
        steps.append(
            {
                "fields": json.members(wrapped_members["fullDocument"]),
                "change": struct(*change_columns(members)),
            }
        )
        is_incomplete = (
            col("change.operation_type").isNull() | col("change.wall_time").isNull()
        )
    else:
        key = json.value_text(members["_id"])
        is_incomplete = lit(False)
        steps.append({"fields": wrapped_members})
    timestamps = {
        name: when(
            json.value_type(fields[name]) == "object",
            parse_date_wrapper(json.value_text(fields[name])),
        )
        for name in ("created_at", "updated_at")
    }
    reason = first_true_name(
        bad_json=wrapped_members.isNull(),
        bad_wrapper=plain_json.isNull(),
        no_key=key.isNull(),
        incomplete=is_incomplete,
    )
    field_count = array_size(map_keys(fields))
    return [
        *steps,
        {"line_key": key, **timestamps, "field_count": field_count, "reason": reason},
    ]
