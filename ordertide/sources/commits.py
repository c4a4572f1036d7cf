"""Consumer group offset commits, logged with the schema that lag monitoring expects."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from ordertide.functions.times import now
from ordertide.schemas import OFFSET_COMMIT_SCHEMA
from ordertide.sources.tables import Table


class ConsumerGroup:
    """Tracks a group's offsets for one topic. Groups may share the log at `location`, with one writer at a time."""

    def __init__(self, spark: SparkSession, location: str, group_id: str, topic: str):
        self.group_id, self.topic = group_id, topic
        self.log = Table(spark, location).create(OFFSET_COMMIT_SCHEMA)

    def commits(self) -> DataFrame:
        return self.log.read().filter(
            (col("group_id") == self.group_id) & (col("topic") == self.topic)
        )

    def commit(self, records_df: DataFrame, clock: datetime | None = None) -> None:
        """Commit the next offset for each partition in `records_df`, skipping those that have not advanced."""
        offsets_df = records_df.groupBy("partition_id").agg(
            (F.max("record_offset") + 1).alias("next_offset")
        )
        prior_df = (
            self.commits()
            .groupBy("partition_id")
            .agg(F.max("next_offset").alias("before"))
        )
        advanced_df = offsets_df.join(prior_df, "partition_id", "left").filter(
            "before IS NULL OR next_offset > before"
        )
        columns = {
            "commit_id": monotonically_increasing_id()
            + (self.log.version().number << 32),
            "group_id": lit(self.group_id),
            "topic": lit(self.topic),
            "committed_at": now(clock),
        }
        self.log.append(advanced_df.repartition(1).withColumns(columns))
