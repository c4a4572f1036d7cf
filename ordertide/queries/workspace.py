"""Input tables and output locations for queries."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ordertide.plans.load import OrderLoad
from ordertide.session import scratch_folder
from ordertide.sources.collections import open_collection
from ordertide.sources.dataset import TABLE_SCHEMAS, Dataset
from ordertide.sources.tables import KeyedTable, Table
from ordertide.sources.topics import FileTopics
from ordertide.sources.warehouse import OrderSink, Warehouse, open_quarantine

RUN_CLOCK = datetime(2024, 7, 2)
SEED = 42


class Workspace(Dataset):
    """A dataset with an output directory where jobs work on their own copies of its tables."""

    def __init__(self, spark: SparkSession, data_dir: str, out: str | None = None):
        super().__init__(spark, data_dir)
        self._out = str(out) if out else scratch_folder(spark, "job").locate()

    def output(self, name: str) -> str:
        return f"{self._out}/{name}"

    def table(self, name: str) -> Table:
        return Table(self.spark, self.output(name))

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the output table `name` with `df` and read it back."""
        table = self.table(name).create(df.schema)
        table.replace(df)
        return table.read()

    def empty_warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.output("warehouse")).create()

    def warehouse_copy(self) -> Warehouse:
        return Warehouse(self.spark, self.output("warehouse")).create(
            start_from=self.locate("warehouse_orders")
        )

    def empty_collection(self, table: str) -> KeyedTable:
        return open_collection(self.spark, self.output(table), TABLE_SCHEMAS[table])

    def collection_copy(self, table: str) -> KeyedTable:
        return open_collection(
            self.spark,
            self.output(table),
            TABLE_SCHEMAS[table],
            start_from=self.locate(table),
        )

    def topics(self) -> FileTopics:
        return FileTopics(self.spark, self.output("topics"))

    def load_into(
        self,
        warehouse: OrderSink,
        clock: datetime | None,
        read_customers: Callable[[], DataFrame] | None = None,
    ) -> OrderLoad:
        quarantine = open_quarantine(self.spark, self.output("quarantine"))
        return OrderLoad(
            warehouse,
            quarantine,
            read_customers or (lambda: self.read("customer_docs")),
            clock,
        )
