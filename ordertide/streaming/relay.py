"""Jobs that forward topic records unchanged to an archive or a deduplicated topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, sha2, zeroifnull
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructType

from ordertide.operators.merge import earliest, find_new_records
from ordertide.operators.messages import parse_messages, sent_at
from ordertide.schemas import (
    ARRIVAL_ORDER,
    POSITION_COLUMNS,
    STRING,
    TIMESTAMP,
    TOPIC_RECORD_SCHEMA,
    struct_of,
)
from ordertide.session import materialize
from ordertide.sources.files import Folder
from ordertide.sources.tables import Batch
from ordertide.streaming.progress import follow

ARCHIVED_RECORD_SCHEMA = StructType([*TOPIC_RECORD_SCHEMA, *struct_of(day=DateType())])
UNIQUE_RECORD_SCHEMA = StructType(
    [
        *TOPIC_RECORD_SCHEMA,
        *struct_of(
            value_sha256=STRING,
            operation=STRING,
            document_id=STRING,
            captured_at=TIMESTAMP,
            day=DateType(),
        ),
    ]
)


def read_archive(spark: SparkSession, location: str) -> DataFrame:
    """Read archived records. Filter to one topic to use them as loader input, and on `day` to prune partitions."""
    return spark.read.schema(ARCHIVED_RECORD_SCHEMA).parquet(location)


def archive_topics(
    records: DataFrame, location: str, state: str, every: str | None = None
) -> StreamingQuery:
    """Store every record once under `<location>/topic=<name>/day=<date>/`, whether or not it can be parsed.

    Each batch is deduplicated against the day partitions it writes to, so a retry also completes a partial write.
    """
    folder = Folder(records.sparkSession, location)
    folder.create()

    def process_batch(batch_df: DataFrame, _: Batch) -> None:
        dated_records = batch_df.withColumn("day", col("appended_at").cast("date")).to(
            ARCHIVED_RECORD_SCHEMA
        )
        existing_records = (
            read_archive(dated_records.sparkSession, location)
            if folder.count("topic=*")
            else None
        )
        new_records = find_new_records(
            dated_records, existing_records, ["topic", *POSITION_COLUMNS]
        )
        # Rebalance to write few files per partition and to split days that are too large for one task.
        sorted_records = new_records.hint(
            "rebalance", "topic", "day"
        ).sortWithinPartitions("topic", "day", *POSITION_COLUMNS)
        sorted_records.write.mode("append").partitionBy("topic", "day").parquet(
            location
        )

    return follow(records, state, process_batch, every)


def build_archive_manifest(archive: DataFrame) -> DataFrame:
    """Summarize record counts, offset ranges and value sizes by topic, day and partition."""
    return archive.groupBy("topic", "day", "partition_id").agg(
        count("*").alias("records"),
        F.min("record_offset").alias("first_offset"),
        F.max("record_offset").alias("last_offset"),
        F.sum(zeroifnull(octet_length("msg_value"))).alias("value_bytes"),
    )


def read_unique_messages(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(UNIQUE_RECORD_SCHEMA).parquet(location)


def deduplicate_messages(
    records: DataFrame, location: str, state: str, every: str | None = None
) -> StreamingQuery:
    """Append each distinct message to the topic directory `location` once, however late its duplicates arrive.

    Duplicates have identical bytes and therefore the same capture date. Output is partitioned by that date, so
    each batch reads only the partitions for its own dates.
    """
    folder = Folder(records.sparkSession, location)
    folder.create()

    def process_batch(batch_df: DataFrame, _: Batch) -> None:
        derived_columns = {
            "value_sha256": sha2("msg_value", 256),
            "captured_at": sent_at(),
            "day": sent_at().cast("date"),
        }
        messages = (
            parse_messages(batch_df, ["_id"])
            .withColumns(derived_columns)
            .to(UNIQUE_RECORD_SCHEMA)
        )
        unique_messages = earliest(messages, ["value_sha256"], ARRIVAL_ORDER)
        if folder.count("day=*"):
            existing_messages = read_unique_messages(messages.sparkSession, location)
            unique_messages = find_new_records(
                materialize(unique_messages), existing_messages, ["value_sha256"]
            )
        unique_messages.hint("rebalance", "day").write.mode("append").partitionBy(
            "day"
        ).parquet(location)

    return follow(records, state, process_batch, every)
