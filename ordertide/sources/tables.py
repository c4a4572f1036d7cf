"""Parquet tables with atomic writes.

Plain Parquet has no MERGE, and readers can see partial overwrites. Each write therefore goes to a new folder,
then a small commit log entry lists the folders that make up the table: a snapshot and subsequent increments.
Write cost depends only on the rows written, failed writes are invisible, and files are never modified or deleted.
A keyed table's snapshot is partitioned by a hash bucket of the key, so that a small batch reads only a few buckets.
"""

import dataclasses
import math
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from datetime import timedelta
from types import MappingProxyType
from typing import NamedTuple, Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructField, StructType

from ordertide.operators.merge import latest
from ordertide.operators.skew import (
    estimate_bytes,
    fits_broadcast,
    estimate_input_bytes,
    prefilter,
)
from ordertide.schemas import LONG
from ordertide.session import materialize
from ordertide.sources.files import ConcurrentWriteError, Folder, CommitLog

# Write sequence number that merge functions use to order row versions. Null for snapshot rows.
WRITE_NUMBER_COLUMN = "_write"

# Session config: target size in bytes of each bucket in a keyed table's snapshot.
BUCKET_BYTES_CONF = "spark.ordertide.bucketBytes"
_DEFAULT_BUCKET_BYTES = str(2**28)
_MAX_BUCKETS = 2**14
_BUCKET_COLUMN = "key_bucket"
# Spark's estimate for a source of unknown size exceeds this threshold.
_UNKNOWN_BYTES = 2**56

Transform = Callable[[DataFrame], DataFrame]


class Batch(NamedTuple):
    """Identifies a streaming job's micro-batch. Tables commit each batch only once, so retries are idempotent."""

    job: str
    number: int


@dataclass(frozen=True)
class TableVersion:
    """A commit log entry.

    `replaced_at` is the version of the last full overwrite. `claimed` counts the increments reserved for compaction.
    """

    number: int
    schema: dict
    snapshot: str | None = None
    increments: list[str] = field(default_factory=list)
    snapshot_bytes: int = 0
    buckets: int = 1
    replaced_at: int = 1
    claimed: int = 0
    last_batches: dict[str, int] = field(default_factory=dict)
    properties: dict = field(default_factory=dict)

    @property
    def folders(self) -> list[str]:
        return [self.snapshot, *self.increments] if self.snapshot else self.increments

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)

    def but(self, **changes) -> Self:
        return dataclasses.replace(self, **changes)


class Table:
    """A table supporting appends and overwrites by one writer at a time. Compaction may run concurrently."""

    # Tiered compaction fan-in: this many increments of one tier are merged into one of the next. This keeps both
    # the folder count and write amplification low for long-running streams.
    fold_width = 32
    # Derived columns, computed from the other columns on every write.
    derived: Mapping[str, Column] = MappingProxyType({})

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._folder = Folder(spark, location)
        self._journal = CommitLog(spark, f"{location}/_journal")

    def exists(self) -> bool:
        return len(self._journal) > 0

    def create(self, schema: StructType, start_from: str | None = None) -> Self:
        """Create the table if it does not exist, optionally seeded with a copy of the Parquet data at `start_from`."""
        if not self.exists():
            initial = TableVersion(1, schema.toNullable().jsonValue())
            if start_from:
                seed_df = self.spark.read.schema(initial.columns).parquet(start_from)
                initial = initial.but(
                    **self._write_snapshot(initial, seed_df, estimate_bytes(seed_df))
                )
            self._journal.append(asdict(initial), after=0)
        return self

    def version(self, number: int | None = None) -> TableVersion:
        number = number or len(self._journal)
        if not number:
            raise FileNotFoundError(f"There is no table at {self.location}")
        return TableVersion(**self._journal.entry(number))

    def is_unwritten(self) -> bool:
        return not self.version().folders

    def has_batch(self, batch: Batch | None) -> bool:
        return batch is not None and batch.number <= self.version().last_batches.get(
            batch.job, -1
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version`, or the latest by default. The result is isolated from later writes."""
        return self._rows(self.version(version)).drop(WRITE_NUMBER_COLUMN)

    def appended(self, start_version: int, end_version: int) -> DataFrame:
        """Return the unmerged rows appended between `start_version` (exclusive) and `end_version` (inclusive)."""
        return self._appended(start_version, end_version).drop(WRITE_NUMBER_COLUMN)

    def _appended(self, start_version: int, end_version: int) -> DataFrame:
        states = [
            self.version(number) for number in range(start_version, end_version + 1)
        ]
        folders = {
            folder
            for state in states
            for folder in state.increments
            if folder.startswith("increment")
        }
        return self._scan(states[-1], sorted(folders - set(states[0].increments)))

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        if not self.has_batch(batch):
            folder = self._write("increment", df, self.version().number + 1)
            self._commit(
                lambda old: old.but(increments=[*old.increments, folder]), batch
            )
            self._tidy()

    def replace(self, df: DataFrame, batch: Batch | None = None, **properties) -> None:
        if not self.has_batch(batch):
            size_bytes = min(estimate_bytes(df), estimate_input_bytes(df))
            snapshot = self._write_snapshot(
                self.version(), df, size_bytes if size_bytes < _UNKNOWN_BYTES else 0
            )
            updates = snapshot | {"increments": [], "claimed": 0}
            self._commit(
                lambda old: old.but(
                    **updates,
                    replaced_at=old.number + 1,
                    properties=old.properties | properties,
                ),
                batch,
            )

    def add_column(self, column: StructField) -> None:
        """Add `column` to the schema if it is missing. The new column is null for existing rows."""
        if column.name not in self.version().columns.fieldNames():
            self._commit(
                lambda old: old.but(schema=old.columns.add(column).jsonValue())
            )

    def set_properties(self, **properties) -> None:
        self._commit(lambda old: old.but(properties=old.properties | properties))

    def compact(self, apply_layout: Transform = lambda df: df) -> None:
        """Compact the increments into a new snapshot without changing the data. Concurrent writes are preserved."""
        base = self._commit(lambda old: old.but(claimed=len(old.increments)))
        size_bytes = base.snapshot_bytes + self._size(base.increments)
        snapshot = self._write_snapshot(
            base, apply_layout(self._rows(base)), size_bytes
        )

        def replace_snapshot(current: TableVersion) -> TableVersion:
            if current.folders[: len(base.folders)] != base.folders:
                raise ConcurrentWriteError(
                    f"{self.location} was rewritten during compaction"
                )
            return current.but(
                **snapshot, increments=current.increments[base.claimed :], claimed=0
            )

        self._commit(replace_snapshot)

    def unused_folders(self, older_than: timedelta = timedelta(days=1)) -> list[str]:
        """List folders from superseded or failed writes for cleanup by a storage lifecycle policy.

        Folders newer than `older_than` are excluded because they may belong to in-progress writes.
        """
        candidates = self._folder.names("{snapshot,increment,folded}*", older_than)
        return [
            self._folder.locate(name)
            for name in sorted(set(candidates) - set(self.version().folders))
        ]

    def _size(self, folders: Sequence[str]) -> int:
        return sum(map(self._folder.size, folders))

    def _tidy(self) -> None:
        """Compact the latest `fold_width` unclaimed increments if they all belong to the same tier."""
        version = self.version()
        recent = version.increments[version.claimed :][-self.fold_width :]
        tiers = {folder.split("-")[0] for folder in recent}
        if len(recent) < self.fold_width or len(tiers) > 1:
            return
        merged_df = self._merged(version, self._scan(version, recent))
        folder = self._write(f"folded_{tiers.pop()}", merged_df, version.number)

        def replace_increments(current: TableVersion) -> TableVersion:
            # The replacement is redundant if a concurrent compaction has claimed any of these increments.
            older = current.increments[: -len(recent)]
            tail = current.increments[-len(recent) :]
            can_replace = tail == recent and len(older) >= current.claimed
            return current.but(increments=[*older, folder]) if can_replace else current

        self._commit(replace_increments)
        self._tidy()

    def _rows(self, version: TableVersion) -> DataFrame:
        return self._scan(version, version.folders)

    def _merged(self, version: TableVersion, df: DataFrame) -> DataFrame:
        return df

    def _scan(self, version: TableVersion, folders: Sequence[str]) -> DataFrame:
        schema = version.columns.add(WRITE_NUMBER_COLUMN, LONG)
        if not folders:
            return self.spark.range(0).select().to(schema.toNullable())
        return self.spark.read.schema(schema).parquet(
            *map(self._folder.locate, folders)
        )

    def _write(self, prefix: str, df: DataFrame, write_number: int) -> str:
        folder = f"{prefix}-{uuid4().hex}"
        output_df = self._conformed(self.version(), df).withColumn(
            WRITE_NUMBER_COLUMN, lit(write_number).cast(LONG)
        )
        output_df.write.parquet(self._folder.locate(folder))
        return folder

    def _conformed(self, version: TableVersion, df: DataFrame) -> DataFrame:
        return df.to(version.columns).withColumns(dict(self.derived))

    def _write_snapshot(
        self, version: TableVersion, df: DataFrame, size_bytes: int
    ) -> dict:
        """Write `df` (estimated at `size_bytes`) as a snapshot and return the TableVersion fields that describe it."""
        folder = f"snapshot-{uuid4().hex}"
        self._conformed(version, df).write.parquet(self._folder.locate(folder))
        return {"snapshot": folder, "snapshot_bytes": self._size([folder])}

    def _commit(
        self, update: Callable[[TableVersion], TableVersion], batch: Batch | None = None
    ) -> TableVersion:
        """Commit `update` with optimistic concurrency control, retrying against the latest version on conflict."""
        while True:
            old = self.version()
            batches = old.last_batches | ({batch.job: batch.number} if batch else {})
            new = update(old).but(number=old.number + 1, last_batches=batches)
            with suppress(ConcurrentWriteError):
                self._journal.append(asdict(new), after=old.number)
                return new


class KeyedTable(Table):
    """A merge-on-read table whose increments are merged by key.

    `merge` reduces the rows for each key, and its result must not depend on how they were split across writes. The
    default is last-write-wins. Rows passed to `append` or `replace` must already be reduced. Compacted snapshot files
    are sorted by `layout`. Compaction runs automatically once the increments exceed both the target bucket size and
    a fifth of the total table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str],
        merge: Transform | None = None,
        layout: Sequence[Column | str] = (),
    ):
        super().__init__(spark, location)
        self.keys, self.layout = list(keys), list(layout)
        self._merge = merge or (lambda df: latest(df, self.keys, [WRITE_NUMBER_COLUMN]))

    def rows_for(self, keys_df: DataFrame, version: int | None = None) -> DataFrame:
        """Look up the keys in `keys_df`, reading only their snapshot buckets and merging only matching rows."""
        state = self.version(version)
        stored_df = self._snapshot(state, near=keys_df).unionByName(
            self._scan(state, state.increments)
        )
        matched_df = self._with_keys(stored_df, keys_df)
        return (
            self._merged(state, matched_df)
            if len(state.folders) > 1
            else matched_df.drop(WRITE_NUMBER_COLUMN)
        )

    def find(self, condition: Column) -> DataFrame:
        """Return the current rows that match `condition`, using predicate pushdown.

        Only keys with a matching row version are merged, so `condition` may reference only columns that `merge` takes
        from a single row version.
        """
        state = self.version()
        snapshot_df = self._snapshot(state).filter(condition)
        increments_df = self._scan(state, state.increments)
        keys_df = materialize(increments_df.filter(condition).select(*self.keys))
        versions_df = snapshot_df.unionByName(
            self._with_keys(increments_df, keys_df.union(snapshot_df[self.keys]))
        )
        if not keys_df.isEmpty():
            versions_df = versions_df.unionByName(
                self._with_keys(self._snapshot(state, near=keys_df), keys_df)
            )
        return self._merged(state, versions_df).filter(condition)

    def written_since(self, version: int) -> DataFrame:
        """Return the current rows for keys upserted after `version`."""
        current_version = self.version().number
        return self.rows_for(self.appended(version, current_version), current_version)

    def before_and_after(self, start: int, end: int) -> tuple[DataFrame, DataFrame]:
        """Return before and after images of the rows upserted between two versions, reading stored rows only once."""
        appended_df = self._appended(start, end)
        before_df = materialize(self.rows_for(appended_df, start))
        return before_df, self._merged(
            self.version(end),
            before_df.unionByName(appended_df, allowMissingColumns=True),
        )

    def _rows(self, version: TableVersion) -> DataFrame:
        snapshot = self._snapshot(version)
        increments = self._scan(version, version.increments)
        if len(version.folders) <= 1:
            return snapshot if version.snapshot else increments
        if version.snapshot is None:
            return self._merged(version, increments)
        # Snapshot rows that cannot match any increment bypass the merge to avoid a shuffle.
        to_merge, unchanged = (
            prefilter(snapshot, increments, self.keys, how)
            for how in ("left_semi", "left_anti")
        )
        return unchanged.drop(WRITE_NUMBER_COLUMN).unionByName(
            self._merged(version, to_merge.unionByName(increments))
        )

    def _snapshot(
        self, version: TableVersion, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the snapshot, optionally pruned to the buckets of the keys in `near`."""
        df = self._scan(version, [version.snapshot] if version.snapshot else [])
        if near is not None and _BUCKET_COLUMN in df.columns:
            buckets = near.select(self._bucket(version.buckets)).distinct().collect()
            df = df.filter(col(_BUCKET_COLUMN).isin([row[0] for row in buckets]))
        return df.drop(_BUCKET_COLUMN)

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(*self.keys), num_buckets).cast("int")

    def _bucket_bytes(self) -> int:
        return int(self.spark.conf.get(BUCKET_BYTES_CONF, _DEFAULT_BUCKET_BYTES))

    def _write_snapshot(
        self, version: TableVersion, df: DataFrame, size_bytes: int
    ) -> dict:
        folder = f"snapshot-{uuid4().hex}"
        df = self._conformed(version, df)
        num_buckets = min(math.ceil(size_bytes / self._bucket_bytes()), _MAX_BUCKETS)
        if num_buckets > 1:
            bucketed_df = df.withColumn(_BUCKET_COLUMN, self._bucket(num_buckets)).hint(
                "rebalance", _BUCKET_COLUMN
            )
            writer = bucketed_df.sortWithinPartitions(
                _BUCKET_COLUMN, *self.layout
            ).write.partitionBy(_BUCKET_COLUMN)
        else:
            writer = (
                df.sortWithinPartitions(*self.layout) if self.layout else df
            ).write
        writer.parquet(self._folder.locate(folder))
        return {
            "snapshot": folder,
            "snapshot_bytes": self._size([folder]),
            "buckets": num_buckets,
        }

    def _tidy(self) -> None:
        version = self.version()
        increment_bytes = self._size(version.increments)
        if len(version.folders) > 1 and increment_bytes > max(
            self._bucket_bytes(), version.snapshot_bytes / 4
        ):
            # If a concurrent compaction commits first, this one is redundant.
            with suppress(ConcurrentWriteError):
                self.compact()
        super()._tidy()

    def _merged(self, version: TableVersion, df: DataFrame) -> DataFrame:
        return self._merge(df).to(version.columns)

    def _with_keys(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        join_keys_df = keys_df.select(
            *(col(key).alias(f"_other_{key}") for key in self.keys)
        )
        join_condition = [
            col(key).eqNullSafe(col(f"_other_{key}")) for key in self.keys
        ]
        candidates_df = (
            df if fits_broadcast(join_keys_df) else prefilter(df, keys_df, self.keys)
        )
        return candidates_df.join(join_keys_df, join_condition, "left_semi")
