"""Rekey an unkeyed topic by document ID so that parallel consumers see each document's changes in order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, when, xxhash64

from ordertide.operators.messages import capture_time, decode_records
from ordertide.operators.ordered import add_row_numbers
from ordertide.operators.skew import lookup_join
from ordertide.schemas import TOPIC_RECORD_SCHEMA
from ordertide.session import materialize, scratch_scope
from ordertide.sources.files import export_parquet

SOURCE_POSITION_COLUMNS = ["source_partition", "source_offset"]


def rekey_topic(records: DataFrame, target_path: str, num_partitions: int) -> DataFrame:
    """Write deduplicated records with their source partition and offset to `target_path`, and return the new topic.

    Records are keyed by document ID, and each key's records get consecutive offsets in capture order. Records without
    a key are hash partitioned by source position. Message bytes and broker timestamps are preserved. The output
    directory is replaced only once fully written, so a rerun or interrupted run creates no duplicates.
    """
    has_key = col("parse_fault").isNull() & (col("document_id") != "")
    keyed = decode_records(records, ["_id"]).select(
        col("partition_id").alias("source_partition"),
        col("record_offset").alias("source_offset"),
        when(has_key, col("document_id").cast("binary")).alias("msg_key"),
        capture_time().alias("captured_at"),
        "topic",
        "appended_at",
        "msg_value",
    )
    partition_hash = when(
        col("msg_key").isNull(), xxhash64(*SOURCE_POSITION_COLUMNS)
    ).otherwise(xxhash64("msg_key"))
    partitioned = keyed.withColumn("partition_id", pmod(partition_hash, num_partitions))
    sort_columns = ["msg_key", "captured_at", "appended_at", *SOURCE_POSITION_COLUMNS]
    with scratch_scope():
        numbered = add_row_numbers(
            materialize(partitioned),
            sort_columns,
            "record_offset",
            ["partition_id"],
            drop_copies=True,
        )
        return export_parquet(
            numbered.select(*TOPIC_RECORD_SCHEMA.names, *SOURCE_POSITION_COLUMNS),
            target_path,
        )


def with_key_positions(rekeyed: DataFrame) -> DataFrame:
    """Add `key_position`, a 1-based row number per key. Each key's offsets are consecutive, so no sort is needed."""
    first_offsets = rekeyed.groupBy("msg_key").agg(
        F.min("record_offset").alias("first_offset")
    )
    position = col("record_offset") - col("first_offset") + 1
    return (
        lookup_join(rekeyed, first_offsets, ["msg_key"])
        .withColumn("key_position", position)
        .drop("first_offset")
    )
