"""Read the shop's tables from a dataset folder, where each is a file or folder named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ordertide import schemas
from ordertide.domain import CUSTOMER_TOPIC, ORDER_TOPIC
from ordertide.sources.files import stream_files

TABLE_SCHEMAS = {
    "change_feed": schemas.CHANGE_SCHEMA,
    "order_topic": schemas.TOPIC_RECORD_SCHEMA,
    "customer_topic": schemas.TOPIC_RECORD_SCHEMA,
    "order_docs": schemas.ORDER_DOCUMENT_SCHEMA,
    "customer_docs": schemas.CUSTOMER_DOCUMENT_SCHEMA,
    "customer_dump": schemas.CUSTOMER_DOCUMENT_SCHEMA,
    "warehouse_orders": schemas.WAREHOUSE_ORDER_SCHEMA,
    "offset_commits": schemas.OFFSET_COMMIT_SCHEMA,
    "order_requests": schemas.ORDER_REQUEST_SCHEMA,
    "customer_signups": schemas.CUSTOMER_SIGNUP_SCHEMA,
    "tier_proposals": schemas.TIER_PROPOSAL_SCHEMA,
}


class Dataset:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def locate(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.locate(table))

    def stream(self, table: str) -> DataFrame:
        return stream_files(self.spark, self.locate(table), TABLE_SCHEMAS[table])

    def both_topics(self, *, streaming: bool = False) -> DataFrame:
        """Union the order and customer topics, setting `topic` according to each record's source table."""
        read_table = self.stream if streaming else self.read
        orders_df = read_table("order_topic").withColumn("topic", lit(ORDER_TOPIC))
        return orders_df.unionByName(
            read_table("customer_topic").withColumn("topic", lit(CUSTOMER_TOPIC))
        )
