"""Tests for jobs that rewrite whole tables: topic rekeying, customer erasure, and document store JSON imports."""

import json
from collections import defaultdict
from datetime import datetime

from ordertide.cli import main
from ordertide.operators import merge
from ordertide.plans.erasure import erase_deleted_customers
from ordertide.plans.imports import FEED, IMPORTED_LINE_SCHEMA, StoreImport
from ordertide.queries import upkeep
from ordertide.schemas import ORDER_DOCUMENT_SCHEMA
from ordertide.sources.collections import read_collection
from ordertide.sources.dataset import Dataset
from ordertide.sources.tables import KeyedTable
from ordertide.sources.warehouse import Warehouse
from tests.one_by_one import RejectedRecordError, parse_message, parse_timestamp
from tests.support import (
    at_minute,
    to_multiset,
    make_customer,
    make_dataset,
    collect_dicts,
    collect_by_key,
    make_message,
    order,
    make_stored_order,
    read_table_rows,
    topic,
)


def test_rekey_deduplicates_records_and_orders_each_key_by_capture_time(
    spark, rough_data, tmp_path, either_scale
):
    records_by_key = defaultdict(set)
    for record in read_table_rows(rough_data, "order_topic"):
        try:
            envelope = parse_message(record["msg_value"])
        except RejectedRecordError:
            envelope = {}
        arrival = record["appended_at"], record["partition_id"], record["record_offset"]
        key = (envelope.get("document_id") or "").encode() or None
        records_by_key[key].add(
            (
                parse_timestamp(envelope.get("timestamp")) or arrival[0],
                *arrival,
                record["msg_value"],
            )
        )
    expected = [
        (partition, offset, key, key and position, value)
        for key, records in records_by_key.items()
        for position, (_, _, partition, offset, value) in enumerate(sorted(records), 1)
    ]

    upkeep.topic_rekey(spark, str(rough_data), partitions=3, out=str(tmp_path))
    rekeyed_df = upkeep.topic_rekey(
        spark, str(rough_data), partitions=5, out=str(tmp_path)
    )
    assert to_multiset(rekeyed_df.drop("partition_id", "record_offset")) == to_multiset(
        expected
    )
    offsets, partition_by_key = defaultdict(list), {}
    for row in collect_dicts(rekeyed_df.orderBy("record_offset")):
        offsets[row["partition_id"]].append(row["record_offset"])
        assert (
            not row["msg_key"]
            or partition_by_key.setdefault(row["msg_key"], row["partition_id"])
            == row["partition_id"]
        )
    assert offsets == {
        partition: list(range(len(offsets[partition]))) for partition in range(5)
    }


def test_erasure_removes_only_deleted_customers_and_is_idempotent(spark, tmp_path):
    renamed = {"_id": "c1", "customer_id": "CUSTOMER-1", "name": "Secret " + "x" * 300}
    messages = [
        make_message(renamed, document_id="c1"),
        make_message(renamed, "odd", "other"),
        make_message(None, "delete", "c1"),
        b"?",
    ]
    messages += [
        make_message(None, "delete", "c2"),
        make_message({"name": "Back again"}, document_id="c2"),
    ]
    names = ["Name 1", renamed["name"][:255], "Somebody else"]
    data_dir = make_dataset(
        tmp_path,
        customer_topic=topic(*messages) * 2,
        customer_dump=[make_customer(1), make_customer(2)],
        warehouse_orders=[
            make_stored_order(n, customer_name=name, customer_tier="Gold")
            for n, name in enumerate(names)
        ],
    )
    receipt_df = upkeep.customer_erasure(
        spark, str(data_dir), out=str(tmp_path / "clean")
    )
    assert to_multiset(receipt_df) == to_multiset([("c1", at_minute(2), True, 2, 2)])

    redacted = Dataset(spark, str(tmp_path / "clean"))
    records_df, dump_df, orders_df = map(
        redacted.read, ("customer_topic", "customer_dump", "warehouse_orders")
    )
    assert to_multiset(records_df.select("record_offset", "msg_value")) == to_multiset(
        list(enumerate(messages))[2:] * 2
    )
    assert set(collect_by_key(dump_df, "document_id")) == {"c2"}
    masked = [("Unknown", "Bronze"), ("Unknown", "Bronze"), ("Somebody else", "Gold")]
    assert to_multiset(
        orders_df.select("customer_name", "customer_tier")
    ) == to_multiset(masked)
    assert to_multiset(
        erase_deleted_customers(records_df, dump_df, orders_df).receipt
    ) == to_multiset([("c1", at_minute(2), False, 0, 0)])


def test_import_feeds_capture_and_load_and_rejects_invalid_lines(spark, tmp_path):
    object_id = "0123456789abcdef01234567"
    before_epoch = {"$date": {"$numberLong": "-1"}}

    def make_event(token: str, **fields) -> str:
        document = order(
            _id={"$oid": object_id},
            created_at=before_epoch,
            updated_at=str(at_minute(1)),
            **fields,
        )
        header = {
            "_id": {"_data": token},
            "operationType": "update",
            "wallTime": {"$date": "2024-05-20T00:00:00.000Z"},
        }
        document_ref = {
            "ns": {"coll": "orders"},
            "documentKey": {"_id": {"$oid": object_id}},
        }
        return json.dumps(header | document_ref | {"fullDocument": document})

    def ingest(source: str, *lines: str) -> None:
        (tmp_path / "lines.json").write_text("\n".join(lines))
        main(
            [
                "ingest",
                "--source",
                source,
                "--lines",
                str(tmp_path / "lines.json"),
                "--target",
                str(tmp_path),
            ]
        )

    # These lines are deliberately malformed.
    wrappers = [{"$oid": "12"}, {"$date": "today"}, {"a": 1, "$oid": object_id}]
    expected_rejects = {
        make_event("C", note=wrapper): "bad_wrapper" for wrapper in wrappers
    }
    expected_rejects |= {
        make_event("C")[:-1]: "bad_json",
        "{}": "no_key",
        '{"_id": {"_data": "D"}}': "incomplete",
    }
    nested_event = make_event(
        "B",
        status="shipped",
        lines=[{"at": before_epoch}],
        note='{"$oid": 1}',
        gift=None,
    )
    ingest(
        "customers",
        json.dumps(
            {
                "_id": {"$oid": object_id},
                "customer_id": "CUSTOMER-1",
                "name": "Imported",
            }
        ),
    )
    ingest(FEED, nested_event, make_event("AZZ"), *expected_rejects)
    ingest(FEED, nested_event, make_event("B0", status="delivered"))

    target = StoreImport(spark, str(tmp_path))
    assert (
        dict(target.rejects.read().select("line", "reason").collect())
        == expected_rejects
    )
    row = collect_by_key(target.lines.read(), "line_key")["B"]
    unwrapped = json.loads(row.pop("document"))
    created_at = datetime(1969, 12, 31, 23, 59, 59, 999_000)
    assert tuple(row.values()) == (
        FEED,
        "B",
        object_id,
        "update",
        "orders",
        at_minute(0),
        created_at,
        None,
        10,
    )
    assert (unwrapped["_id"], unwrapped["lines"], unwrapped["note"]) == (
        object_id,
        [{"at": str(created_at)}],
        '{"$oid": 1}',
    )
    positions_df = spark.read.parquet(str(tmp_path / FEED)).select("token", "change_id")
    assert to_multiset(positions_df) == to_multiset([("AZZ", 1), ("B", 2), ("B0", 3)])

    main(
        [
            "run",
            *(
                f"--{name}={tmp_path / name}"
                for name in ("feed", "topics", "warehouse", "customers", "state")
            ),
        ]
    )
    loaded_df = (
        Warehouse(spark, str(tmp_path / "warehouse"))
        .read()
        .select("status", "customer_name", "order_created_at")
    )
    assert to_multiset(loaded_df) == to_multiset(
        [("delivered", "Imported", created_at)]
    )


def import_lines(spark, base_dir, source: str, records: list[dict]) -> StoreImport:
    (base_dir / "export.json").write_text("\n".join(map(json.dumps, records)))
    target = StoreImport(spark, str(base_dir))
    target.add(source, str(base_dir / "export.json"))
    return target


def make_change_event(token: str, operation: str = "insert", **fields) -> dict:
    return {
        "_id": {"_data": token},
        "operationType": operation,
        "wallTime": {"$date": {"$numberLong": "0"}},
        **fields,
    }


def test_import_does_not_rewrite_or_shuffle_other_sources(
    spark, tmp_path, as_if_huge, capsys
):
    import_lines(spark, tmp_path, FEED, [make_change_event(str(n)) for n in range(500)])
    for source in ("orders", "customers"):
        target = import_lines(
            spark, tmp_path, source, [{"_id": str(n)} for n in range(500)]
        )

    lines_df = target.lines.read()
    assert to_multiset(lines_df.groupBy("source").count()) == to_multiset(
        [(FEED, 500), ("orders", 500), ("customers", 500)]
    )
    assert not list((tmp_path / "lines").rglob("snapshot-*"))
    lines_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_import_runs_deduplication_only_on_duplicate_keys(spark, tmp_path, monkeypatch):
    input_counts, original_latest = [], merge.latest

    def spy_latest(df, *args):
        input_counts.append(df.count())
        return original_latest(df, *args)

    monkeypatch.setattr(merge, "latest", spy_latest)
    documents = [{"_id": str(n), "status": "pending"} for n in range(100)]
    import_lines(
        spark,
        tmp_path,
        "orders",
        [{"_id": "7", "status": "shipped"}, *documents, documents[3]],
    )
    events = [make_change_event(f"{n:03}", fullDocument=None) for n in range(100)]
    target = import_lines(
        spark,
        tmp_path,
        FEED,
        [make_change_event("007", "update", fullDocument={}), *events],
    )
    assert input_counts == [4, 2]

    orders_df = read_collection(
        spark, str(tmp_path / "orders"), ORDER_DOCUMENT_SCHEMA
    ).select("document_id", "status")
    assert to_multiset(orders_df) == to_multiset(
        [(str(n), "shipped" if n == 7 else "pending") for n in range(100)]
    )
    feed_df = spark.read.parquet(str(tmp_path / FEED)).select(
        "change_id", "operation_type"
    )
    assert to_multiset(feed_df) == to_multiset(
        [(n + 1, "update" if n == 7 else "insert") for n in range(100)]
    )
    changes_df = (
        target.lines.read().filter(f"source = '{FEED}'").select("line_key", "document")
    )
    assert to_multiset(changes_df) == to_multiset(
        [(f"{n:03}", "{}" if n == 7 else None) for n in range(100)]
    )


def test_import_preserves_lines_from_combined_table_layout(spark, tmp_path):
    existing_rows = [("orders", "a", 9), ("orders", "b", 9), ("customers", "a", 9)]
    combined_table = KeyedTable(
        spark, str(tmp_path / "lines"), ["source", "line_key"]
    ).create(IMPORTED_LINE_SCHEMA)
    combined_table.append(
        spark.createDataFrame(
            existing_rows, "source string, line_key string, field_count int"
        )
    )
    import_lines(spark, tmp_path, "orders", [{"_id": "a"}])

    lines_df = StoreImport(spark, str(tmp_path)).lines.read()
    assert to_multiset(
        lines_df.select("source", "line_key", "field_count")
    ) == to_multiset([("orders", "a", 1), *existing_rows[1:]])
