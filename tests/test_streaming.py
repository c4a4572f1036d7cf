"""Tests for streaming jobs under restarts, late and duplicate deliveries, and mid-batch failures."""

import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from ordertide import queries
from ordertide.domain import TOPIC_BY_COLLECTION
from ordertide.plans.shop import change_tiers
from ordertide.queries import streams
from ordertide.queries.workspace import Workspace
from ordertide.schemas import TIER_PROPOSAL_SCHEMA
from ordertide.sources.files import BATCH_BYTES_CONF, Folder
from ordertide.streaming.capture import ChangeCapture
from ordertide.streaming.load import stream_orders, stream_orders_until
from ordertide.streaming.relay import read_archive
from tests.support import (
    CLOCK,
    add_rows,
    at_minute,
    to_multiset,
    make_change,
    make_customer,
    make_dataset,
    make_df,
    collect_by_key,
    make_message,
    order,
    topic,
)

SOURCE_BY_JOB = {
    "stream_status_totals": "order_topic",
    "stream_stuck_orders": "order_topic",
    "stream_topic_archive": "order_topic",
    "customer_dimension_stream": "customer_topic",
    "order_change_capture": "change_feed",
    "capture_to_warehouse": "change_feed",
    "stream_change_rates": "change_feed",
    "stream_change_bursts": "change_feed",
    "stream_delivery_match": "change_feed",
}


def fail_after_next_commit(monkeypatch) -> None:
    """Inject a failure immediately after the job's next write is committed."""
    original_publish = Folder.publish

    def publish_then_fail(folder, draft, name):
        original_publish(folder, draft, name)
        monkeypatch.undo()
        raise OSError("made-up outage")

    monkeypatch.setattr(Folder, "publish", publish_then_fail)


def test_redelivered_messages_are_deduplicated_after_restart(spark, tmp_path):
    with_timestamp = make_message(order(), minute=1)
    without_timestamp = make_message(order())
    with_whitespace = make_message(order()) + b" "
    data_dir = make_dataset(
        tmp_path,
        order_topic=topic(with_timestamp, with_timestamp, without_timestamp, b"junk"),
    )
    output_dir = str(tmp_path / "out")
    streams.stream_dedupe_messages(spark, str(data_dir), out=output_dir)
    add_rows(
        data_dir,
        "order_topic",
        topic(without_timestamp, with_timestamp, with_whitespace, first_offset=10**6),
    )
    assert set(
        collect_by_key(
            streams.stream_dedupe_messages(spark, str(data_dir), out=output_dir),
            "record_offset",
        )
    ) == {0, 2, 10**6 + 2}


def test_streaming_load_applies_new_tier_only_on_next_order_event(spark, tmp_path):
    data_dir = make_dataset(
        tmp_path,
        order_topic=topic(make_message(order(1)), make_message(order(2))),
        customer_docs=[make_customer(1)],
    )
    workspace = Workspace(spark, str(data_dir), str(tmp_path / "out"))
    warehouse = workspace.empty_warehouse()
    customers = workspace.collection_copy("customer_docs")
    loader = workspace.load_into(warehouse, None, customers.read)

    query = stream_orders(
        workspace.stream("order_topic"),
        loader,
        workspace.output("state"),
        every="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        change_tiers(
            make_df(spark, [(1, "c1", "Diamond", at_minute(0))], TIER_PROPOSAL_SCHEMA),
            customers,
        )
        add_rows(data_dir, "order_topic", topic(make_message(order(2)), first_offset=2))
        query.processAllAvailable()
    finally:
        query.stop()
    first, second = warehouse.read().orderBy("order_id").collect()
    assert (first.customer_tier, second.customer_tier) == ("Gold", "Diamond")
    assert first.processed_at < second.processed_at


@pytest.mark.parametrize("first_run_fails", [False, True])
def test_resumed_load_processes_all_remaining_records(
    spark, tmp_path, monkeypatch, first_run_fails
):
    committed = topic(
        make_message(order(1)),
        make_message(order(2, status="shipped")),
        make_message(order(3)),
        first_offset=10,
    )
    uncommitted = topic(make_message(order(2, status="processing")), partition=1)
    workspace = Workspace(
        spark,
        str(make_dataset(tmp_path, order_topic=committed + uncommitted)),
        str(tmp_path / "out"),
    )
    warehouse = workspace.empty_warehouse()
    state_dir = workspace.output("state")
    resumed_at = CLOCK + timedelta(hours=1)

    def run_initial_load():
        stream_orders_until(
            workspace.stream("order_topic"),
            workspace.load_into(warehouse, CLOCK),
            state_dir,
            {0: 12},
        )

    if first_run_fails:
        # Fail the job after the batch is written but before it is checkpointed.
        monkeypatch.setattr("ordertide.streaming.progress.log", None)
        with pytest.raises(StreamingQueryException):
            run_initial_load()
        monkeypatch.undo()
    else:
        run_initial_load()
    assert set(collect_by_key(warehouse.read(), "order_id")) == {"ORDER-1", "ORDER-2"}

    stream_orders(
        workspace.stream("order_topic"),
        workspace.load_into(warehouse, resumed_at),
        state_dir,
    )
    # A run that did not stop cleanly is not treated as a prior run, so arrival order alone resolves the conflict.
    conflict_winner = (
        ("ORDER-2", "shipped", CLOCK)
        if first_run_fails
        else ("ORDER-2", "processing", resumed_at)
    )
    expected = [
        ("ORDER-1", "pending", CLOCK),
        conflict_winner,
        ("ORDER-3", "pending", resumed_at),
    ]
    assert to_multiset(
        warehouse.read().select("order_id", "status", "processed_at")
    ) == to_multiset(expected)


def test_order_events_join_customer_as_of_arrival_time(spark, tmp_path):
    def make_tier_message(tier: str, capture_minute: int) -> bytes:
        return make_message(
            {"customer_id": "CUSTOMER-1", "tier": tier},
            document_id="c1",
            minute=capture_minute,
        )

    changes = topic(
        make_tier_message("Silver", 1),
        make_tier_message("Stale", 0),
        make_message(None, "delete", "c1", minute=3),
        first_offset=1,
    )
    orders = topic(*(make_message(order(n)) for n in range(4)))
    data_dir = make_dataset(
        tmp_path,
        order_topic=orders,
        customer_topic=changes,
        customer_dump=[make_customer(1)],
    )
    rows = (
        streams.two_topic_warehouse_stream(spark, str(data_dir))
        .orderBy("order_id")
        .collect()
    )
    assert [row.customer_tier for row in rows] == ["Gold", "Silver", "Silver", "Bronze"]


def test_burst_and_delivery_limits_are_inclusive(spark, tmp_path):
    one_microsecond = 1 / 6e7
    delivered = {"status": "delivered"}
    feed = [
        *(
            make_change(n, document_id="busy", minute=minute)
            for n, minute in enumerate([0, 30, 60, 90 + one_microsecond])
        ),
        *(
            make_change(10 + n, "insert", name)
            for n, name in enumerate(["in time", "too late", "at once"])
        ),
        make_change(20, "update", "in time", delivered, minute=7200),
        make_change(21, "update", "too late", delivered, minute=7200 + one_microsecond),
        make_change(9, "replace", "at once", delivered),
    ]
    data_dir = str(make_dataset(tmp_path, change_feed=feed))
    bursts_df = streams.stream_change_bursts(spark, data_dir).filter(
        col("document_id") == "busy"
    )
    assert to_multiset(bursts_df) == to_multiset(
        [("orders", "busy", at_minute(0), at_minute(60), 3)]
    )
    matches_df = streams.stream_delivery_match(spark, data_dir).select(
        "document_id", "on_time"
    )
    assert dict(matches_df.collect()) == {
        "in time": True,
        "too late": False,
        "at once": True,
    }


def test_late_records_below_stop_offset_are_loaded_on_resume(spark, tmp_path):
    def make_records(*offsets: int) -> list[dict]:
        return [
            topic(b"junk" if n == 13 else make_message(order(n)), first_offset=n)[0]
            for n in offsets
        ]

    data_dir = make_dataset(tmp_path, order_topic=make_records(10, 11, 14))
    workspace = Workspace(spark, str(data_dir), str(tmp_path / "out"))
    loader = workspace.load_into(workspace.empty_warehouse(), CLOCK)
    stream_orders_until(
        workspace.stream("order_topic"), loader, workspace.output("state"), {0: 12}
    )
    add_rows(data_dir, "order_topic", make_records(9, 12, 13))
    stream_orders(workspace.stream("order_topic"), loader, workspace.output("state"))
    assert set(collect_by_key(loader.warehouse.read(), "order_id")) == {
        f"ORDER-{n}" for n in (9, 10, 11, 12, 14)
    }
    assert set(collect_by_key(loader.quarantine.read(), "record_offset")) == {13}


def test_changes_arriving_between_capture_runs_are_published_once(spark, tmp_path):
    data_dir = make_dataset(
        tmp_path,
        change_feed=[make_change(1), make_change(5), make_change(6, minute=99)],
    )
    workspace = Workspace(spark, str(data_dir), str(tmp_path / "out"))
    ChangeCapture(
        workspace.stream("change_feed"),
        workspace.topics(),
        TOPIC_BY_COLLECTION,
        workspace.output("state"),
    ).run_until(at_minute(10))
    add_rows(data_dir, "change_feed", [make_change(3), make_change(5), make_change(7)])
    ChangeCapture(
        workspace.stream("change_feed"),
        workspace.topics(),
        TOPIC_BY_COLLECTION,
        workspace.output("state"),
    ).run()
    assert set(collect_by_key(workspace.topics().read_all(), "change_id")) == {
        1,
        3,
        5,
        6,
        7,
    }


@pytest.mark.parametrize("batch_bytes", ["1", str(2**40)])
def test_two_topic_stream_matches_sequential_replay_regardless_of_batch_size(
    spark, tmp_path, batch_bytes
):
    rng = random.Random(3)
    dump = [make_customer(n, customer_id="CUSTOMER-1") for n in (3, 5)]
    latest_by_key = {row["document_id"]: (-1, row) for row in dump}
    changes, orders, expected = [], [], {}
    for minute in range(150):
        key = f"c{rng.randrange(7)}"
        capture_minute = minute - rng.choice([0, 0, 0, 30])
        post_image = rng.choice(
            [
                None,
                *(
                    {"customer_id": f"CUSTOMER-{n}", "name": f"At {minute}"}
                    for n in (1, 1, 2)
                ),
            ]
        )
        changes.append(
            make_message(
                post_image,
                "update" if post_image else "delete",
                key,
                minute=capture_minute,
            )
        )
        if capture_minute >= max(latest_by_key.get(key, (0,))[0], 0):
            latest_by_key[key] = (capture_minute, post_image)
        customer_id = f"CUSTOMER-{rng.randint(1, 2)}"
        orders.append(make_message(order(minute, customer_id=customer_id)))
        matches = (
            state
            for _, (_, state) in sorted(latest_by_key.items())
            if state and state["customer_id"] == customer_id
        )
        expected[f"ORDER-{minute}"] = next(matches, {"name": "Unknown"})["name"]

    data_dir = make_dataset(
        tmp_path,
        customer_dump=dump,
        customer_topic=topic(*changes)[75:],
        order_topic=topic(*orders)[::2],
    )
    add_rows(data_dir, "customer_topic", topic(*changes)[:80])
    add_rows(data_dir, "order_topic", topic(*orders)[1::2])
    spark.conf.set(BATCH_BYTES_CONF, batch_bytes)
    try:
        result_df = streams.two_topic_warehouse_stream(spark, str(data_dir))
    finally:
        spark.conf.unset(BATCH_BYTES_CONF)
    assert dict(result_df.select("order_id", "customer_name").collect()) == expected


def test_stuck_order_alert_fires_after_timeout_and_clears_on_next_change(
    spark, tmp_path
):
    data_dir = make_dataset(tmp_path)
    timeout_minutes = 72 * 60

    def send_and_get_alerts(minute: int, value: bytes) -> set[str]:
        add_rows(data_dir, "order_topic", topic(value, first_offset=minute))
        return set(
            collect_by_key(
                streams.stream_stuck_orders(
                    spark, str(data_dir), out=str(tmp_path / "out")
                ),
                "document_id",
            )
        )

    assert (
        send_and_get_alerts(0, make_message(order()))
        == send_and_get_alerts(timeout_minutes, b"junk")
        == set()
    )
    assert send_and_get_alerts(timeout_minutes + 1, b"junk") == {"d1"}
    assert (
        send_and_get_alerts(timeout_minutes + 2, make_message(order(status="shipped")))
        == set()
    )
