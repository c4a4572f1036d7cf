"""Test the load rules on handcrafted records and against a record-at-a-time reference implementation."""

import random
from dataclasses import replace
from datetime import timedelta
from decimal import Decimal

import pytest

from ordertide.plans import repairs
from ordertide.plans.exports import update_status_totals
from ordertide.plans.load import (
    OrderLoad,
    get_accepted_events,
    load_next_records,
    report_rejects,
)
from ordertide.schemas import (
    CUSTOMER_DOCUMENT_SCHEMA,
    ORDER_DOCUMENT_SCHEMA,
    POSITION_COLUMNS,
    TOPIC_RECORD_SCHEMA,
)
from ordertide.sources.tables import Batch, Table
from ordertide.sources.warehouse import Warehouse, open_quarantine
from tests import one_by_one
from tests.support import (
    ABSENT,
    CLOCK,
    at_minute,
    to_multiset,
    make_customer,
    make_document,
    make_df,
    collect_by_key,
    make_message,
    order,
    read_table_rows,
    topic,
)

CUSTOMERS = [
    make_customer(1),
    make_customer(1, document_id="c9", name="Later Namesake"),
    make_customer(2, tier="Silver"),
    make_customer(3, name=None, tier=ABSENT),
    make_customer(4, name="n" * 256),
    make_customer(5, customer_id=None),
]


@pytest.fixture
def load(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse")).create()
    quarantine = open_quarantine(spark, str(tmp_path / "quarantine"))
    return OrderLoad(
        warehouse,
        quarantine,
        lambda: make_df(spark, CUSTOMERS, CUSTOMER_DOCUMENT_SCHEMA),
        CLOCK,
    )


def records(spark, *values, **topic_kwargs):
    return make_df(spark, topic(*values, **topic_kwargs), TOPIC_RECORD_SCHEMA)


def table(loader) -> dict:
    return collect_by_key(loader.warehouse.read(), "order_id")


def get_reject_reasons(loader) -> dict:
    return {
        tuple(row[:2]): row[2]
        for row in loader.quarantine.read()
        .select(*POSITION_COLUMNS, "reason")
        .collect()
    }


def test_defaults_apply_to_absent_fields_but_not_to_nulls(spark, load):
    load.apply(
        records(
            spark,
            make_message(order(1, amount=ABSENT, status=ABSENT)),
            make_message(order(2, amount=None)),
            make_message(order(3, customer_id="CUSTOMER-3")),
            make_message(order(4, customer_id="nobody")),
        )
    )
    rows = table(load)
    assert (rows["ORDER-1"]["amount"], rows["ORDER-1"]["status"]) == (0, "unknown")
    assert rows["ORDER-1"]["customer_name"] == "Name 1"
    assert (rows["ORDER-3"]["customer_name"], rows["ORDER-3"]["customer_tier"]) == (
        None,
        "Bronze",
    )
    assert (rows["ORDER-4"]["customer_name"], rows["ORDER-4"]["customer_tier"]) == (
        "Unknown",
        "Bronze",
    )
    assert get_reject_reasons(load) == {(0, 1): "missing_value"}


def test_upsert_preserves_insert_only_columns_and_updates_others_from_last_arrival(
    spark, load
):
    load.apply(
        records(
            spark,
            make_message(order(status="shipped", updated_at=str(at_minute(9)))),
            make_message(
                order(customer_id="CUSTOMER-2", created_at=str(at_minute(0))), "insert"
            ),
            make_message(order(status="delivered"), "replace"),
            make_message(order(status="x" * 21)),
            make_message(None, "delete"),
        )
    )
    expected = (
        "ORDER-1",
        "CUSTOMER-1",
        "Name 2",
        "Silver",
        Decimal("10.50"),
        "pending",
        None,
        None,
        CLOCK,
        "insert",
    )
    assert to_multiset(load.warehouse.read()) == to_multiset([expected])


def test_quarantine_stores_raw_bytes_and_first_matching_reason(
    spark, load, either_scale
):
    expected_reasons = {
        b"\xff": "bad_encoding",
        b"{": "bad_json",
        b"{}": "no_operation",
        make_message([]): "bad_payload",
        make_message(order(status=None, order_id="x" * 51)): "missing_value",
        make_message(order(customer_id="CUSTOMER-4", amount="12,50")): "too_long",
        make_message(order(customer_id="CUSTOMER-4")): "too_long",
        make_message(order(amount=float("nan"), created_at="soon")): "bad_amount",
        make_message(order(updated_at=17)): "bad_time",
    }
    load.apply(
        records(
            spark,
            *expected_reasons,
            make_message([], "drop"),
            make_message({}),
            make_message(order()),
        )
    )
    assert (
        dict(load.quarantine.read().select("msg_value", "reason").collect())
        == expected_reasons
    )
    assert report_rejects(load.quarantine.read())["too_long"] == 2
    assert list(table(load)) == ["ORDER-1"]


def random_records(seed: int) -> list[dict]:
    rng = random.Random(seed)

    def sample_value(default, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.15 else default

    def generate_message() -> bytes:
        data = order(
            order_id=sample_value(
                f"ORDER-{rng.randrange(40)}",
                None,
                ABSENT,
                7,
                "ORDER-1 ",
                "ORDER-2" + " " * 50,
            ),
            customer_id=sample_value(
                f"CUSTOMER-{rng.randrange(1, 7)}", None, "CUSTOMER-1" + " " * 45
            ),
            amount=sample_value(
                rng.randrange(10**5) / 1000,
                None,
                ABSENT,
                "12.50",
                1e9,
                {"units": 1},
                -2.675,
            ),
            status=sample_value(
                rng.choice(["pending", "shipped"]),
                None,
                ABSENT,
                "",
                "📦" * 20,
                "done" + " " * 30,
            ),
            created_at=sample_value(
                str(at_minute(rng.randrange(99))), None, ABSENT, "soon"
            ),
            updated_at=sample_value(at_minute(rng.random()).isoformat(), None, ABSENT),
        )
        return make_message(
            sample_value(data, None, {}, "text"),
            sample_value("update", "insert", "INSERT", "replace", None),
        )

    partitions = [
        topic(*(generate_message() for _ in range(150)), partition=partition)
        for partition in range(3)
    ]
    return [
        record | {"appended_at": at_minute(rng.randrange(50))}
        for partition in partitions
        for record in partition
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_out_of_order_batches_with_duplicates_match_reference_load(spark, load, seed):
    topic_rows = random_records(seed)
    shuffled_rows = random.Random(seed).sample(topic_rows * 2, 2 * len(topic_rows))
    for batch_index in range(3):
        load.apply(make_df(spark, shuffled_rows[batch_index::3], TOPIC_RECORD_SCHEMA))
        if batch_index == seed:
            load.warehouse.compact()
    assert (table(load), get_reject_reasons(load)) == one_by_one.load(
        topic_rows, CUSTOMERS, CLOCK
    )


def test_rebuild_from_sample_topic_matches_reference_load(spark, load, medium_data):
    topic_rows = read_table_rows(medium_data, "order_topic")
    customers = read_table_rows(medium_data, "customer_docs")
    load.apply(
        records(
            spark, b"stale reject", make_message(order(order_id="STALE")), partition=99
        )
    )
    load = replace(
        load, customers=lambda: make_df(spark, customers, CUSTOMER_DOCUMENT_SCHEMA)
    )
    load.rebuild(make_df(spark, topic_rows, TOPIC_RECORD_SCHEMA))
    assert (table(load), get_reject_reasons(load)) == one_by_one.load(
        topic_rows, customers, CLOCK
    )


def test_redelivered_record_is_ignored(spark, load):
    load.apply(records(spark, make_message(order())))
    replace(load, clock=CLOCK + timedelta(hours=1)).apply(
        records(spark, make_message(order()))
    )
    assert table(load)["ORDER-1"]["processed_at"] == CLOCK


def test_retry_with_changed_customer_data_loses_no_records(spark, load, monkeypatch):
    source_df = records(spark, make_message(order()))
    batch = Batch("job", 0)
    monkeypatch.setattr(Warehouse, "upsert", None)
    with pytest.raises(TypeError):
        load.apply(source_df, batch)
    monkeypatch.undo()

    invalid_customers_df = make_df(
        spark, [make_customer(1, tier="t" * 21)], CUSTOMER_DOCUMENT_SCHEMA
    )
    replace(load, customers=lambda: invalid_customers_df).apply(source_df, batch)
    assert (table(load), get_reject_reasons(load)) == ({}, {(0, 0): "too_long"})


def test_status_totals_reflect_loads_repairs_and_rebuilds(spark, load, tmp_path):
    def refresh_totals():
        totals_table = Table(spark, str(tmp_path / "totals"))
        update_status_totals(totals_table, load.warehouse)
        return to_multiset(totals_table.read())

    load.apply(records(spark, make_message(order(1)), make_message(order(2))))
    assert (
        refresh_totals()
        == refresh_totals()
        == to_multiset([("pending", "Gold", 2, 21)])
    )

    repairs.refresh_customers(
        load.warehouse,
        make_df(spark, [make_customer(1, tier=None)], CUSTOMER_DOCUMENT_SCHEMA),
    )
    load.warehouse.compact()
    load.apply(
        records(
            spark, make_message(order(2, status="shipped", amount=1)), first_offset=2
        )
    )
    assert refresh_totals() == to_multiset(
        [("pending", None, 1, Decimal("10.5")), ("shipped", "Gold", 1, 1)]
    )

    load.rebuild(records(spark, make_message(order(3, amount=3))))
    assert refresh_totals() == to_multiset([("pending", "Gold", 1, 3)])


def test_record_limit_counts_distinct_records_including_rejects_and_next_run_resumes(
    spark, load, tmp_path
):
    rows = topic(
        b"junk",
        make_message(order(1)),
        make_message(None, "delete"),
        make_message(order(2)),
        make_message(order(3)),
    )
    source_df = make_df(spark, rows[::-1] + rows[:1] * 20, TOPIC_RECORD_SCHEMA)
    load_next_records(source_df, load, 3, str(tmp_path))
    assert set(table(load)) == {"ORDER-1"}
    load_next_records(source_df, load, 1, str(tmp_path))
    assert set(table(load)) == {"ORDER-1", "ORDER-2"}


def test_replaying_loaded_records_backfills_new_column(spark, load):
    source_df = records(
        spark,
        make_message(order(1, topic="web")),
        make_message(order(2, topic="app")),
        make_message(order(2)),
    )
    load.apply(source_df)
    load.warehouse.add_payload_field("topic")
    assert {row["topic"] for row in table(load).values()} == {None}
    load.apply(source_df)
    assert {key: row["topic"] for key, row in table(load).items()} == {
        "ORDER-1": "web",
        "ORDER-2": None,
    }
    with pytest.raises(ValueError, match="new warehouse column"):
        load.warehouse.add_payload_field("Status")


def test_quarantine_replay_preserves_arrival_order_and_is_idempotent(spark, load):
    rejected_message = make_message(order(customer_id="CUSTOMER-4"))
    load.apply(
        records(spark, rejected_message, make_message(order(status="shipped")), b"junk")
    )
    replay_loader = replace(
        load,
        customers=lambda: make_df(
            spark, [make_customer(1), make_customer(4)], CUSTOMER_DOCUMENT_SCHEMA
        ),
    )

    assert to_multiset(repairs.replay_quarantine(replay_loader)) == to_multiset(
        [("ORDER-1", 1)]
    )
    row = table(load)["ORDER-1"]
    assert (row["customer_id"], row["status"]) == ("CUSTOMER-4", "shipped")
    assert repairs.replay_quarantine(replay_loader).isEmpty()
    assert get_reject_reasons(load) == {(0, 2): "bad_json"}


def test_upsert_by_event_time_ignores_stale_events_across_batches(spark, load):
    def upsert_status(offset: int, status: str, minute: int):
        source_df = records(
            spark,
            make_message(order(status=status, updated_at=str(at_minute(minute)))),
            first_offset=offset,
        )
        repairs.upsert_by_event_time(
            get_accepted_events(source_df, load.customers(), CLOCK), load.warehouse
        )
        return table(load)["ORDER-1"]["status"]

    assert [
        upsert_status(5, "processing", 2),
        upsert_status(6, "pending", 1),
        upsert_status(4, "shipped", 3),
    ] == [
        "processing",
        "processing",
        "shipped",
    ]


def test_backfill_and_refresh_are_idempotent_and_overridden_by_events(
    spark, load, tmp_path
):
    documents = [
        make_document("a", **order(1, amount=1.005)),
        make_document("b", **order(2, amount=1e9)),
    ]
    orders_df = make_df(spark, documents, ORDER_DOCUMENT_SCHEMA)
    customers_df = load.customers()
    rejects_table = Table(spark, str(tmp_path / "refused"))
    insert_counts = [
        repairs.backfill_from_snapshot(
            orders_df, customers_df, load.warehouse, rejects_table
        ).count()
        for _ in range(2)
    ]
    assert insert_counts == [1, 0]
    assert to_multiset(rejects_table.read()) == to_multiset([("b", "bad_amount")])

    updated_customers_df = make_df(
        spark, [make_customer(1, name="New Name")], CUSTOMER_DOCUMENT_SCHEMA
    )
    assert [
        repairs.refresh_customers(load.warehouse, updated_customers_df).count()
        for _ in range(2)
    ] == [1, 0]
    row = table(load)["ORDER-1"]
    assert (row["customer_name"], row["amount"]) == ("New Name", Decimal("1.01"))

    load.apply(records(spark, make_message(order(status="shipped"))))
    assert table(load)["ORDER-1"]["status"] == "shipped"
