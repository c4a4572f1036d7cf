from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import assert_true, col, lit
from pyspark.sql.types import StructField

from ordertide.schemas import LONG, STRING, struct_of
from ordertide.session import materialize, scratch_scope
from ordertide.sources.files import ConcurrentWriteError, CommitLog
from ordertide.sources.tables import Batch, KeyedTable, Table
from tests.support import to_multiset, make_df

SCHEMA = struct_of(key=STRING, value=LONG)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "a table"), ["key"]).create(SCHEMA)


def rows(spark, *pairs):
    return make_df(spark, list(pairs), SCHEMA)


def test_latest_write_wins_and_earlier_versions_stay_readable(
    spark, table, either_scale
):
    assert table.read().isEmpty()
    table.replace(rows(spark, ("a", 1), ("b", 1), (None, 1)))
    base_version = table.version().number
    base_df = table.read()
    table.append(rows(spark, ("a", 2), (None, 2)))
    table.append(rows(spark, ("a", 3), ("c", 3)))

    assert to_multiset(table.read()) == to_multiset(
        [("a", 3), ("b", 1), ("c", 3), (None, 2)]
    )
    assert to_multiset(table.written_since(base_version)) == to_multiset(
        [("a", 3), ("c", 3), (None, 2)]
    )
    assert (
        to_multiset(base_df)
        == to_multiset(table.read(base_version))
        == to_multiset([("a", 1), ("b", 1), (None, 1)])
    )


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(rows(spark, ("a", 1)))
    failing_df = spark.range(8).select(
        lit("b").alias("key"), assert_true(col("id") < 7).cast("long").alias("value")
    )
    with pytest.raises(Exception, match="is not true"):
        table.replace(failing_df)
    assert to_multiset(table.read()) == to_multiset([("a", 1)])


def test_append_is_idempotent_per_job_and_batch_id(spark, tmp_path):
    log_table = Table(spark, str(tmp_path)).create(SCHEMA)
    for batch in (Batch("job", 0), Batch("job", 0), Batch("other job", 0)):
        log_table.append(rows(spark, (batch.job, 1)), batch)
    assert to_multiset(Table(spark, str(tmp_path)).read()) == to_multiset(
        [("job", 1), ("other job", 1)]
    )


def test_compaction_preserves_concurrent_writes_and_survives_interruption(spark, table):
    def raise_interrupt(_):
        raise KeyboardInterrupt

    def write_concurrently(merged_df):
        concurrent_writer = KeyedTable(spark, table.location, ["key"])
        concurrent_writer.fold_width = 3
        for value in (7, 8, 9, 3):
            concurrent_writer.append(rows(spark, ("a", value)))
        return merged_df

    table.append(rows(spark, ("a", 1), ("b", 1)))
    table.append(rows(spark, ("a", 2), ("b", 2)))
    with pytest.raises(KeyboardInterrupt):
        table.compact(raise_interrupt)
    table.compact(write_concurrently)
    assert to_multiset(table.read()) == to_multiset([("a", 3), ("b", 2)])

    table.compact()
    (snapshot,) = table.version().folders
    assert spark.read.parquet(f"{table.location}/{snapshot}").count() == 2


def test_increments_are_merged_without_rewriting_snapshot(spark, table):
    table.fold_width = 3
    table.replace(rows(spark, ("base", 0)))
    snapshot = table.version().snapshot
    for number in range(13):
        table.append(rows(spark, ("hot", number), (f"k{number}", number)))
    assert table.version().snapshot == snapshot
    assert len(table.version().increments) <= 3
    assert to_multiset(table.read()) == to_multiset(
        [("base", 0), ("hot", 12), *((f"k{n}", n) for n in range(13))]
    )


def test_table_created_from_parquet_is_isolated_from_source(spark, tmp_path):
    source_dir = tmp_path / "source"
    rows(spark, ("a", 1)).write.parquet(str(source_dir))
    table = KeyedTable(spark, str(tmp_path / "copy"), ["key"]).create(
        SCHEMA, str(source_dir)
    )
    rows(spark, ("added to the source later", 0)).write.mode("append").parquet(
        str(source_dir)
    )
    source_files = {path: path.read_bytes() for path in source_dir.iterdir()}
    table.add_column(StructField("note", STRING))
    table.append(rows(spark, ("b", 2)).withColumn("note", lit("new")))
    table.compact()
    assert to_multiset(table.read()) == to_multiset([("a", 1, None), ("b", 2, "new")])
    assert {path: path.read_bytes() for path in source_dir.iterdir()} == source_files
    assert table.unused_folders() == []
    unused = [
        Path(folder).name.split("-")[0] for folder in table.unused_folders(timedelta(0))
    ]
    assert unused == ["increment", "snapshot"]


def test_conflicting_commit_raises_concurrent_write_error(spark, tmp_path):
    CommitLog(spark, str(tmp_path)).append({"writer": 1}, after=0)
    with pytest.raises(ConcurrentWriteError):
        CommitLog(spark, str(tmp_path)).append({"writer": 2}, after=0)
    assert CommitLog(spark, str(tmp_path)).latest({}) == {"writer": 1}


def test_append_retries_commit_after_concurrent_compaction(spark, table, monkeypatch):
    original_append = CommitLog.append

    def compact_then_append(commit_log, entry, after):
        monkeypatch.undo()
        KeyedTable(spark, table.location, ["key"]).compact()
        original_append(commit_log, entry, after)

    table.append(rows(spark, ("a", 1), ("b", 1)))
    monkeypatch.setattr(CommitLog, "append", compact_then_append)
    table.append(rows(spark, ("a", 2)))
    assert table.version().snapshot is not None
    assert to_multiset(table.read()) == to_multiset([("a", 2), ("b", 1)])


def test_scratch_scope_removes_only_tables_created_in_scope(spark):
    def get_first_file(staged_df) -> Path:
        return Path(urlparse(staged_df.inputFiles()[0]).path)

    unscoped_file = get_first_file(materialize(spark.range(1)))
    with scratch_scope():
        scoped_file = get_first_file(materialize(spark.range(1)))
        assert scoped_file.exists()
    assert unscoped_file.exists()
    assert not scoped_file.exists()
