"""Topics backed by Kafka or Parquet folders, with a common record schema.

Records are keyed by document ID and include the `change_id` of their change event, if any.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from itertools import takewhile
from typing import Protocol
from uuid import uuid4

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    make_dt_interval,
    pmod,
    struct,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from ordertide.functions.expressions import map_lookup
from ordertide.functions.times import now
from ordertide.operators.envelopes import Messages
from ordertide.operators.ordered import add_row_numbers
from ordertide.schemas import LONG, TIMESTAMP, TOPIC_RECORD_SCHEMA
from ordertide.sources.files import Folder, stream_files

PUBLISHED_RECORD_SCHEMA = StructType(
    [*TOPIC_RECORD_SCHEMA, StructField("change_id", LONG)]
)

_SUMMARY_FILE = "_summary.json"


class Topics(Protocol):
    def publish(self, messages: Messages, clock: datetime | None = None) -> None:
        """Deduplicate and publish `messages`."""

    def unpublished(self, changes_df: DataFrame) -> DataFrame:
        """Filter out rows whose `change_id` is known to have been published."""

    def read(self, topic: str) -> DataFrame: ...

    def stream(self, topic: str) -> DataFrame: ...


class FileTopics:
    """File-backed topics stored in `<location>/segment=<n>/topic=<name>/`. Supports one publisher at a time.

    Each `publish` call atomically commits one segment. Offsets are contiguous within a partition. Pass per-partition
    `end_offsets` to continue an externally stored topic with the same partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partitions: int = 32,
        end_offsets: Mapping[int, int] | None = None,
    ):
        self.spark = spark
        self._first_offsets = dict(
            sorted((end_offsets or dict.fromkeys(range(partitions), 0)).items())
        )
        self._folder = Folder(spark, location)
        self._folder.create()
        self._known_segments = self._folder.count("segment=*")

    def publish(self, messages: Messages, clock: datetime | None = None) -> None:
        last_segment = self._segments()
        summary = self._summary(last_segment)
        topic_partition = concat_ws("/", "topic", "partition_id")
        partition_index = pmod(xxhash64("document_id"), len(self._first_offsets)).cast(
            "int"
        )
        partition_ids, first_offsets = map(
            lit, np.array(list(self._first_offsets.items()), np.int64).T
        )

        partitioned_df = messages.rows.withColumn(
            "partition_id", partition_ids[partition_index]
        )
        records_df = add_row_numbers(
            partitioned_df,
            messages.order,
            "index",
            ["topic", "partition_id"],
            drop_copies=True,
        ).withColumns(
            {
                "record_offset": col("index")
                + coalesce(
                    map_lookup(topic_partition, summary["ends"]),
                    first_offsets[partition_index],
                ),
                "appended_at": now(clock),
                "msg_key": col("document_id").cast("binary"),
                "msg_value": messages.value,
            }
        )
        staging_path = f"_drafts/{uuid4().hex}"
        records_df.to(PUBLISHED_RECORD_SCHEMA).write.partitionBy("topic").parquet(
            self._folder.locate(staging_path)
        )

        # Collects only one row per topic partition.
        staged_df = self.spark.read.schema(PUBLISHED_RECORD_SCHEMA).parquet(
            self._folder.locate(staging_path)
        )
        partition_stats = (
            staged_df.groupBy(topic_partition)
            .agg(F.max("record_offset") + 1, F.max("change_id"))
            .collect()
        )
        change_ids = {
            summary["highest_change"],
            *(max_id for _, _, max_id in partition_stats),
        } - {None}
        end_offsets = summary["ends"] | {
            name: end_offset for name, end_offset, _ in partition_stats
        }
        self._folder.write_json(
            f"{staging_path}/{_SUMMARY_FILE}",
            {"ends": end_offsets, "highest_change": max(change_ids, default=None)},
        )
        self._folder.publish(staging_path, f"segment={last_segment + 1}")

    def unpublished(self, changes_df: DataFrame) -> DataFrame:
        """Filter out changes that have already been published.

        Scans only segments whose high-water mark is at least the minimum input `change_id`, so an in-order feed
        scans none.
        """
        if not (last_segment := self._segments()):
            return changes_df
        min_id = changes_df.agg(F.min("change_id")).first()[0]

        def may_overlap(segment: int) -> bool:
            max_id = self._summary(segment)["highest_change"]
            return None not in (min_id, max_id) and max_id >= min_id

        folders = [
            self._folder.locate(f"segment={n}")
            for n in takewhile(may_overlap, range(last_segment, 0, -1))
        ]
        if not folders:
            return changes_df
        reader = self.spark.read.schema("change_id long").option(
            "recursiveFileLookup", "true"
        )
        return changes_df.join(
            reader.parquet(*folders).filter(col("change_id") >= min_id),
            "change_id",
            "left_anti",
        )

    def read_all(self) -> DataFrame:
        return (
            self.spark.read.schema(PUBLISHED_RECORD_SCHEMA)
            .parquet(self._folder.locate())
            .to(PUBLISHED_RECORD_SCHEMA)
        )

    def read(self, topic: str) -> DataFrame:
        return self.read_all().filter(col("topic") == topic)

    def stream(self, topic: str) -> DataFrame:
        file_schema = StructType(
            [column for column in PUBLISHED_RECORD_SCHEMA if column.name != "topic"]
        )
        path_glob = f"{self._folder.locate()}/segment=*/topic={topic}/*.parquet"
        records_df = stream_files(self.spark, path_glob, file_schema)
        return records_df.withColumn("topic", lit(topic)).select(
            *PUBLISHED_RECORD_SCHEMA.names
        )

    def _segments(self) -> int:
        while self._folder.has(f"segment={self._known_segments + 1}"):
            self._known_segments += 1
        return self._known_segments

    def _summary(self, segment: int) -> dict:
        """Return the end offsets and maximum `change_id` across all segments up to and including `segment`."""
        if not segment:
            return {"ends": {}, "highest_change": None}
        return self._folder.read_json(f"segment={segment}/{_SUMMARY_FILE}")


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka-backed topics. Requires the spark-sql-kafka connector, which receives `options`.

    Delivery is at-least-once, so each record includes a `change_id` header that downstream loads can use to
    order and deduplicate events.
    """

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages: Messages, clock: datetime | None = None) -> None:
        to_kafka_rows(messages).write.format("kafka").options(
            **self._connection()
        ).save()

    def unpublished(self, changes_df: DataFrame) -> DataFrame:
        return changes_df

    def read(self, topic: str) -> DataFrame:
        return from_kafka_rows(
            self.spark.read.format("kafka").options(**self.subscription(topic)).load()
        )

    def stream(self, topic: str) -> DataFrame:
        return from_kafka_rows(
            self.spark.readStream.format("kafka")
            .options(**self.subscription(topic))
            .load()
        )

    def subscription(self, topic: str) -> dict[str, str]:
        return {
            "subscribe": topic,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            **self._connection(),
        }

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def to_kafka_rows(messages: Messages) -> DataFrame:
    """Deduplicate messages and convert them to Kafka sink rows.

    Kafka guarantees ordering only per producer, so each document's messages are sorted and sent from a single task.
    """
    change_id = col("change_id").cast("string").cast("binary")
    sort_keys = list(dict.fromkeys(["topic", "document_id", *messages.order]))
    deduplicated_df = messages.rows.dropDuplicates(sort_keys)
    return (
        deduplicated_df.repartition("topic", "document_id")
        .sortWithinPartitions(*sort_keys)
        .select(
            "topic",
            col("document_id").cast("binary").alias("key"),
            messages.value.alias("value"),
            array(
                struct(lit("change_id").alias("key"), change_id.alias("value"))
            ).alias("headers"),
        )
    )


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    change_id = get(
        F.filter("headers", lambda header: header["key"] == "change_id"), 0
    )["value"]
    since_epoch = make_dt_interval(
        secs=unix_micros("timestamp").cast("decimal(19, 0)") / 1_000_000
    )
    return kafka_df.select(
        col("offset").alias("record_offset"),
        col("partition").cast(LONG).alias("partition_id"),
        "topic",
        (lit("1970-01-01").cast(TIMESTAMP) + since_epoch).alias("appended_at"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        change_id.cast("string").try_cast(LONG).alias("change_id"),
    )
