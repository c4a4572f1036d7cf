"""Tests for the physical plan properties that determine how the jobs scale."""

import re
from datetime import datetime

import pytest

from ordertide import queries, session
from ordertide.domain import TOPIC_BY_COLLECTION
from ordertide.operators import ordered
from ordertide.operators.envelopes import change_messages, route_changes
from ordertide.operators.events import extract_order_events
from ordertide.operators.skew import HOT_KEY_ROWS_CONF, fits_one_task
from ordertide.plans.load import get_accepted_events
from ordertide.queries.workspace import Workspace
from ordertide.schemas import CHANGE_SCHEMA
from ordertide.sources.dataset import Dataset
from ordertide.streaming.relay import read_unique_messages
from tests.support import CLOCK, make_change, make_df


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_scanned_rows(df) -> int:
    """Execute the query and return the number of rows output by its Parquet scans."""

    def sum_scan_rows(node) -> int:
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_scan_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        return sum(
            sum_scan_rows(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


def test_load_parses_each_record_once_in_the_jvm(spark, small_data, plan_of):
    dataset = Dataset(spark, small_data)
    plan = plan_of(
        get_accepted_events(dataset.read("order_topic"), dataset.read("customer_docs"))
    )
    assert sum("from_json" in node for node in re.split(r"\n\(\d+\) ", plan)) == 1
    assert not re.search("Python|Cartesian|NestedLoop|Window", plan)


def test_narrow_projection_of_large_topic_does_not_fit_one_task(spark, medium_data):
    order_ids_df = extract_order_events(
        Dataset(spark, medium_data).read("order_topic")
    ).select("order_id")
    spark.conf.set(HOT_KEY_ROWS_CONF, str(order_ids_df.count() // 4))
    try:
        assert not fits_one_task(order_ids_df)
    finally:
        spark.conf.unset(HOT_KEY_ROWS_CONF)


def test_read_after_upsert_does_not_shuffle_snapshot(
    spark, small_data, plan_of, either_scale
):
    workspace = Workspace(spark, str(small_data))
    warehouse = workspace.warehouse_copy()
    warehouse.revise(warehouse.table.read().filter("order_id = 'ORDER-2'"))
    assert "BroadcastHashJoin LeftAnti" in plan_of(warehouse.read())
    warehouse.compact()
    assert "Exchange" not in plan_of(warehouse.read())


def test_small_batch_prunes_buckets_and_large_batch_triggers_compaction(
    spark, medium_data, as_if_huge
):
    warehouse = Workspace(spark, str(medium_data)).warehouse_copy()
    total_rows = warehouse.read().count()
    single_order_df = make_df(
        spark, warehouse.read().select("order_id").take(1), "order_id string"
    )
    assert 0 < count_scanned_rows(warehouse.rows_for(single_order_df)) < total_rows / 10
    warehouse.revise(warehouse.table.read())
    assert not warehouse.table.version().increments
    assert warehouse.read().count() == total_rows


def test_selective_lookups_skip_most_rows_after_upsert(spark, medium_data):
    with session.setting(spark, "spark.sql.files.maxRecordsPerFile", "100"):
        warehouse = Workspace(spark, str(medium_data)).warehouse_copy()
    warehouse.revise(warehouse.table.read().filter("customer_id = 'CUSTOMER-2'"))
    day_range = datetime(2024, 2, 1), datetime(2024, 2, 2)
    for result_df in (
        warehouse.of_customer("CUSTOMER-77"),
        warehouse.processed_between(*day_range),
    ):
        assert 0 < count_scanned_rows(result_df) < warehouse.read().count() / 2


def test_load_of_large_data_stages_two_tables(
    spark, small_data, tmp_path, as_if_huge, monkeypatch
):
    workspace = Workspace(spark, str(small_data), str(tmp_path))
    staging_calls = []
    original_scratch_folder = session.scratch_folder
    monkeypatch.setattr(
        session,
        "scratch_folder",
        lambda *args: staging_calls.append(1) or original_scratch_folder(*args),
    )
    workspace.load_into(workspace.empty_warehouse(), CLOCK).apply(
        workspace.read("order_topic")
    )
    assert len(staging_calls) == 2


def test_capture_shuffles_documents_once_and_skips_old_segments(
    spark, small_data, plan_of, as_if_huge, monkeypatch
):
    workspace = Workspace(spark, str(small_data))
    plans = []
    monkeypatch.setattr(
        ordered,
        "materialize",
        lambda df: plans.append(plan_of(df)) or session.materialize(df),
    )
    workspace.topics().publish(
        change_messages(
            route_changes(workspace.read("change_feed"), TOPIC_BY_COLLECTION)
        )
    )
    assert len(re.findall(r"\(\d+\) Exchange", "".join(plans))) == 1
    assert (
        not workspace.topics()
        .unpublished(make_df(spark, [make_change(10**12)], CHANGE_SCHEMA))
        .inputFiles()
    )
