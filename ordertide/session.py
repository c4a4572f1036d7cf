"""Helpers for the Spark session and for staging intermediate results on shared storage."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from ordertide.sources.files import TemporaryFolder

_scoped_tables: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scoped_tables", default=None
)


def build_session(name: str = "ordertide") -> SparkSession:
    """Get or create the CLI's Spark session. Master, memory and shuffle partitions come from spark-submit."""
    builder = SparkSession.builder.appName(name).config(
        "spark.sql.session.timeZone", "UTC"
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Return a unique temporary folder under `spark.checkpoint.dir`, which all executors can access."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local_mode(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="ordertide-")
        spark.sparkContext.setCheckpointDir(root)
    return TemporaryFolder(spark, root, f"ordertide-{label}")


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared scratch space and read them back.

    The result is computed once, survives executor loss, and gives the planner size statistics. Upstream shuffle
    files are cleaned up immediately because they are no longer needed.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark, "stage")
    with setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        rows.write.parquet(folder.locate())
    if (staged_tables := _scoped_tables.get()) is not None:
        staged_tables.append(folder)
    return spark.read.schema(rows.schema).parquet(folder.locate())


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete tables materialized in this scope on exit, so long-running jobs do not leak storage."""
    staged_tables: list[TemporaryFolder] = []
    token = _scoped_tables.set(staged_tables)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for table in staged_tables:
            table.remove()


def keeps_only_result(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-step job to materialize its result and delete its intermediate tables."""

    @wraps(build)
    def wrapper(*args, **kwargs) -> DataFrame:
        with scratch_scope():
            result_df = materialize(build(*args, **kwargs))
            result_folder = _scoped_tables.get().pop()
        if (outer_tables := _scoped_tables.get()) is not None:
            outer_tables.append(result_folder)
        return result_df

    return wrapper


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across writes and unpersist on exit. Blocks lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
