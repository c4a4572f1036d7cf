import json
import math
import re
from collections import Counter
from datetime import datetime

import pytest

from ordertide.plans import shop
from ordertide.queries import shop as queries
from ordertide.queries import upkeep
from ordertide.queries.workspace import Workspace
from ordertide.schemas import ORDER_DOCUMENT_SCHEMA
from ordertide.sources.collections import RAW_DOCUMENTS_FORMAT, read_dump
from tests.support import (
    ABSENT,
    CLOCK,
    assert_matches_sql,
    at_minute,
    to_multiset,
    make_customer,
    make_dataset,
    collect_dicts,
    make_document,
    collect_by_key,
    read_table_rows,
)

TIERS = {"Bronze", "Silver", "Gold", "Diamond"}


def assert_proportions(values: list, proportions: dict) -> None:
    counts, n = Counter(values), len(values)
    assert set(counts) == set(proportions)
    for value, proportion in proportions.items():
        assert abs(counts[value] - n * proportion) <= 5 * math.sqrt(
            n * proportion * (1 - proportion)
        )


@pytest.mark.parametrize(
    ("order_ids", "start"),
    [(["ORDER-99", "ORDER-150", "LEGACY999", None], 151), (["LEGACY1"], 100_000)],
)
def test_new_order_ids_continue_from_highest_existing_id(
    spark, tmp_path, order_ids, start
):
    existing = [
        make_document(f"d{n}", order_id=order_id)
        for n, order_id in enumerate(order_ids)
    ]
    requests = [
        {"request_id": 7 * n, "status": [None, "", "shipped"][n % 3]} for n in range(60)
    ]
    data_dir = str(
        make_dataset(tmp_path, order_docs=existing, order_requests=requests[::-1] * 2)
    )
    output_dir = str(tmp_path / "out")

    for first_number in (start, start + 60):
        new_orders = collect_dicts(
            queries.order_intake(spark, data_dir, out=output_dir).orderBy("request_id")
        )
        assert [row["order_id"] for row in new_orders] == [
            f"ORDER-{first_number + n}" for n in range(60)
        ]
        assert [row["status"] for row in new_orders[:3]] == ["pending", "", "shipped"]
        assert all(
            re.fullmatch("[0-9a-f]{24}", row["document_id"])
            and row["created_at"] == CLOCK
            for row in new_orders
        )
    stored = collect_by_key(
        Workspace(spark, data_dir, output_dir).collection_copy("order_docs").read(),
        "document_id",
    )
    assert len(stored) == len(existing) + 120


def test_missing_signup_tiers_are_assigned_uniformly_and_deterministically(
    spark, medium_data, tmp_path
):
    signups = read_table_rows(medium_data, "customer_signups")
    new_customers = collect_by_key(
        queries.customer_intake(spark, str(medium_data), out=str(tmp_path)), "signup_id"
    )
    for signup in signups:
        row = new_customers[signup["signup_id"]]
        derived_fields = {
            "tier": signup["tier"] or row["tier"],
            "tier_drawn": not signup["tier"],
            "created_at": CLOCK,
        }
        assert row == signup | derived_fields
    assert_proportions(
        [row["tier"] for row in new_customers.values() if row["tier_drawn"]],
        dict.fromkeys(TIERS, 0.25),
    )

    reordered_dir = make_dataset(tmp_path, customer_signups=signups[::-1])
    assert (
        collect_by_key(queries.customer_intake(spark, str(reordered_dir)), "signup_id")
        == new_customers
    )
    stored_df = (
        Workspace(spark, str(medium_data), str(tmp_path))
        .collection_copy("customer_docs")
        .read()
    )
    assert stored_df.count() == len(
        read_table_rows(medium_data, "customer_docs")
    ) + len(new_customers)


def test_generated_customers(spark, small_data):
    customers = collect_by_key(
        queries.generate_customers(spark, str(small_data), count=5000), "customer_id"
    )
    assert set(customers) == {f"CUSTOMER-{n}" for n in range(1, 5001)}
    assert len({row["name"] for row in customers.values()}) == 11 * 10
    assert_proportions(
        [row["tier"] for row in customers.values()], dict.fromkeys(TIERS, 0.25)
    )
    default_customers = collect_dicts(
        queries.generate_customers(spark, str(small_data))
    )
    assert len(default_customers) == len(read_table_rows(small_data, "customer_docs"))
    assert all(row == customers[row["customer_id"]] for row in default_customers)


def test_generated_orders(spark, medium_data, tmp_path):
    customers = read_table_rows(medium_data, "customer_docs")
    orders = collect_by_key(
        queries.generate_orders(spark, str(medium_data)), "order_id"
    )
    rows = [orders[f"ORDER-{n}"] for n in range(1, len(orders) + 1)]
    customer_ids = [row["customer_id"] for row in rows]
    amounts = [row["amount"] for row in rows]

    assert customer_ids == sorted(customer_ids)
    assert set(customer_ids) == {row["customer_id"] for row in customers} - {None}
    assert_proportions(
        list(Counter(customer_ids).values()), dict.fromkeys(range(1, 6), 0.2)
    )
    status_proportions = {
        "delivered": 0.6,
        "shipped": 0.2,
        "processing": 0.15,
        "pending": 0.05,
    }
    assert_proportions([row["status"] for row in rows], status_proportions)
    assert all(10 <= amount <= 500 and amount == round(amount, 2) for amount in amounts)
    assert abs(sum(amounts) / len(rows) - 255) <= 5 * 490 / math.sqrt(12 * len(rows))
    reordered_dir = make_dataset(tmp_path, customer_docs=customers[::-1])
    assert (
        collect_by_key(queries.generate_orders(spark, str(reordered_dir)), "order_id")
        == orders
    )


def test_tier_change_updates_only_changed_documents_and_is_idempotent(spark, tmp_path):
    customers = [
        make_customer(1, updated_at=at_minute(0)),
        make_customer(2, tier=ABSENT, name=ABSENT, updated_at=ABSENT),
    ]
    gold_proposal = {"new_tier": "Gold", "proposed_at": at_minute(0)}
    proposals = [
        {"proposal_id": n, "document_id": f"c{n}", **gold_proposal} for n in (1, 2, 3)
    ]
    workspace = Workspace(
        spark,
        str(make_dataset(tmp_path, customer_docs=customers, tier_proposals=proposals)),
    )
    collection = workspace.collection_copy("customer_docs")

    assert [
        shop.change_tiers(workspace.read("tier_proposals"), collection, CLOCK).count()
        for _ in range(2)
    ] == [1, 0]
    stored_df = collection.read().select(
        "document_id", "tier", "updated_at", "absent_fields"
    )
    assert to_multiset(stored_df) == to_multiset(
        [("c1", "Gold", at_minute(0), []), ("c2", "Gold", CLOCK, ["name"])]
    )


def test_advance_orders_moves_open_orders_to_next_status(spark, tmp_path):
    statuses = ["pending", "shipped", "Pending", "cancelled", None]
    data_dir = make_dataset(
        tmp_path,
        order_docs=[
            make_document(str(n), status=status) for n, status in enumerate(statuses)
        ],
    )
    orders = Workspace(spark, str(data_dir)).collection_copy("order_docs")
    assert [shop.advance_orders(orders, CLOCK).count() for _ in range(2)] == [2, 1]
    stored = orders.read().orderBy("document_id").collect()
    assert [row.status for row in stored] == ["shipped", "delivered", *statuses[2:]]


def test_raw_dump_distinguishes_absent_from_null_and_raises_on_malformed_json(
    spark, tmp_path
):
    dump_path = tmp_path / "orders.jsonl"
    document = {
        "_id": "a",
        "order_id": "ORDER-1",
        "amount": 1.5,
        "status": None,
        "created_at": str(at_minute(0)),
    }
    dump_path.write_text(json.dumps(document))
    documents_df = read_dump(
        spark, str(dump_path), ORDER_DOCUMENT_SCHEMA, RAW_DOCUMENTS_FORMAT
    )
    assert to_multiset(documents_df) == to_multiset(
        [
            (
                "a",
                "ORDER-1",
                None,
                1.5,
                None,
                at_minute(0),
                None,
                ["customer_id", "updated_at"],
            )
        ]
    )

    dump_path.write_text('{"_id": "cut off')
    with pytest.raises(Exception, match="Not a JSON document"):
        read_dump(
            spark, str(dump_path), ORDER_DOCUMENT_SCHEMA, RAW_DOCUMENTS_FORMAT
        ).collect()


@pytest.mark.parametrize(
    "job", [queries.collections_reload, upkeep.warehouse_daily_changes]
)
def test_rerun_overwrites_previous_output(spark, small_data, tmp_path, job):
    job(spark, str(small_data), out=str(tmp_path))
    assert_matches_sql(
        job(spark, str(small_data), out=str(tmp_path)), job.__name__, small_data
    )


def test_extracts_of_adjacent_ranges_are_additive_and_idempotent(
    spark, small_data, tmp_path
):
    def extract(start_month: int, end_month: int) -> Counter:
        start = datetime(2024, start_month, 1)
        end = datetime(2024, end_month, 1)
        return to_multiset(
            upkeep.orders_processed_between(
                spark, str(small_data), start=start, end=end, out=str(tmp_path)
            )
        )

    assert extract(2, 3) + extract(3, 4) == extract(2, 4) == extract(2, 4)
