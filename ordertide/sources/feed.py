"""Read and parse the document store's change feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    map_contains_key,
    raise_error,
    struct,
    trim,
    when,
)

from ordertide.functions import json
from ordertide.functions.wrappers import unwrap_extended_json
from ordertide.schemas import CHANGE_SCHEMA, STRING, TIMESTAMP, struct_of
from ordertide.sources.files import stream_files

# JSON Lines of raw change stream events, each with its feed position added as `changeId`.
RAW_EVENTS_FORMAT = "events"


def stream_feed(
    spark: SparkSession, location: str, feed_format: str = "parquet"
) -> DataFrame:
    """Stream the change feed from files in RAW_EVENTS_FORMAT or files matching CHANGE_SCHEMA."""
    if feed_format == RAW_EVENTS_FORMAT:
        return changes_from_json(
            stream_files(spark, location, struct_of(value=STRING), "text")
        )
    return stream_files(spark, location, CHANGE_SCHEMA, feed_format)


def changes_from_json(lines_df: DataFrame) -> DataFrame:
    """Parse change events from the JSON in the `value` column. IDs and dates may use Extended JSON.

    A malformed line or missing `changeId` fails the job, because capture could neither publish the event exactly once
    nor report it as lost. Events with a resume token instead of a `changeId` must go through `plans.imports` first.
    """
    members = json.members(json.mark_scalars(unwrap_extended_json(col("value"))))
    parsed_df = lines_df.filter(trim("value") != "").select(
        "value", explode(array(members)).alias("event")
    )
    missing_id_error = raise_error(
        concat(lit("Not a change event with a changeId: "), "value")
    )
    change_id = coalesce(
        json.value_text(col("event")["changeId"]).try_cast("long"), missing_id_error
    )
    return parsed_df.select(change_id.alias("change_id"), *change_columns(col("event")))


def change_columns(event: Column) -> list[Column]:
    """Extract all CHANGE_SCHEMA columns except `change_id` from an unwrapped event's map of marked JSON values."""
    namespace = json.parse_marked_object(event["ns"])
    document = event["fullDocument"]
    object_or_null = when(
        json.value_type(document) == "object", json.value_text(document)
    ).otherwise("null")
    return [
        json.value_text(event["operationType"]).alias("operation_type"),
        json.value_text(event["wallTime"]).try_cast(TIMESTAMP).alias("wall_time"),
        struct(namespace["db"].alias("db"), namespace["coll"].alias("coll")).alias(
            "ns"
        ),
        struct(
            json.parse_marked_object(event["documentKey"])["_id"].alias("_id")
        ).alias("document_key"),
        when(map_contains_key(event, "fullDocument"), object_or_null).alias(
            "full_document"
        ),
    ]
