import json
from collections import defaultdict
from datetime import UTC, datetime

from pyspark.sql.functions import col, lit, spark_partition_id

from ordertide.domain import TOPIC_BY_COLLECTION
from ordertide.operators.envelopes import change_messages, route_changes
from ordertide.queries.capturing import (
    capture_to_warehouse,
    routed_change_capture,
    snapshot_publish,
    topic_resync,
)
from ordertide.schemas import CHANGE_SCHEMA
from ordertide.sources.feed import changes_from_json
from ordertide.sources.topics import (
    FileTopics,
    KafkaTopics,
    from_kafka_rows,
    to_kafka_rows,
)
from ordertide.sources.warehouse import open_quarantine
from tests.support import (
    ABSENT,
    CLOCK,
    at_minute,
    make_change,
    make_dataset,
    collect_dicts,
    make_document,
    make_df,
    collect_by_key,
    make_message,
    order,
    read_table_rows,
    topic,
)

SENT_AT = "2024-07-02T00:00:00"


def make_messages_df(spark, *changes):
    return change_messages(
        route_changes(
            make_df(spark, list(changes), CHANGE_SCHEMA), TOPIC_BY_COLLECTION
        ),
        CLOCK,
    )


def test_envelope_data_depends_on_the_operation(spark):
    nested_doc = {"amount": float("inf"), "status": None, "lines": [{"note": 'a "b"'}]}
    cases = [
        (make_change(0, "insert", full_document=nested_doc), nested_doc),
        (make_change(1, "update"), {}),
        (make_change(2, "update", full_document="null"), None),
        (
            make_change(3, "replace", full_document='{"a": 1}, "operation": "delete"'),
            None,
        ),
        (make_change(4, "delete", full_document={"a": 1}), None),
        (make_change(5, "drop", document_id=None), ABSENT),
    ]
    messages_df, value_col, _ = make_messages_df(
        spark, *(change for change, _ in cases), make_change(6, collection="carts")
    )
    published = [
        json.loads(row[0])
        for row in messages_df.orderBy("change_id").select(value_col).collect()
    ]
    assert [envelope.get("data", ABSENT) for envelope in published] == [
        data for _, data in cases
    ]
    assert published[5] == {
        "operation": "drop",
        "timestamp": SENT_AT,
        "document_id": "",
        "collection": "orders",
    }


def test_offsets_are_contiguous_and_each_key_is_ordered_within_one_partition(
    spark, small_data, tmp_path
):
    routed_change_capture(spark, str(small_data), out=str(tmp_path))
    offsets_by_partition = defaultdict(list)
    partitions_by_key = defaultdict(set)
    for record in collect_dicts(
        FileTopics(spark, str(tmp_path / "topics")).read_all().orderBy("change_id")
    ):
        offsets_by_partition[record["topic"], record["partition_id"]].append(
            record["record_offset"]
        )
        partitions_by_key[record["topic"], record["msg_key"]].add(
            record["partition_id"]
        )
    assert all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )
    assert {len(partitions) for partitions in partitions_by_key.values()} == {1}


def test_published_snapshot_matches_source_documents(spark, small_data, tmp_path):
    edge_cases = [
        make_document(
            "x1",
            order_id='"\\\n📦',
            amount=float("nan"),
            status=ABSENT,
            created_at=datetime(2024, 3, 10, 2, 30),
        ),
        make_document("x2", amount=float("-inf"), updated_at=at_minute(0.001)),
        make_document("x3", amount=0.1 + 0.2),
        make_document("x4", amount=2e23),
    ]
    documents = read_table_rows(small_data, "order_docs") + edge_cases
    published = collect_by_key(
        snapshot_publish(spark, str(make_dataset(tmp_path, order_docs=documents))),
        "document_id",
    )

    assert len(published) == len(documents)
    for source in documents:
        row = published[source["document_id"]]
        fields = [
            "order_id",
            "customer_id",
            "amount",
            "status",
            "created_at",
            "updated_at",
        ]
        data = {"_id": source["document_id"]} | {
            f: source.get(f) for f in fields if f not in source["absent_fields"]
        }
        header = {
            "operation": "insert",
            "timestamp": SENT_AT,
            "document_id": data["_id"],
            "collection": "orders",
        }
        assert json.dumps(json.loads(row["message"])) == json.dumps(
            header | {"data": data}, default=str
        )
        assert row["data_fields"] == sorted(data)
        assert repr(row["amount"]) == repr(data.get("amount"))
        assert row["created_text"] == (
            data.get("created_at") and str(data["created_at"])
        )


def test_resync_appends_from_end_offsets_and_is_idempotent(spark, small_data, tmp_path):
    orphan_records = topic(
        make_message(order(), document_id="gone", minute=10**7), partition=99
    )
    records = read_table_rows(small_data, "order_topic") + orphan_records
    orders = read_table_rows(small_data, "order_docs")
    data_dir = str(make_dataset(tmp_path, order_topic=records, order_docs=orders))
    published = collect_dicts(topic_resync(spark, data_dir, out=str(tmp_path)))
    assert {row["operation"] for row in published} == {"insert", "update", "delete"}
    assert topic_resync(spark, data_dir, out=str(tmp_path)).count() == len(published)

    end_offsets = defaultdict(int)
    for record in records:
        end_offsets[record["partition_id"]] = max(
            end_offsets[record["partition_id"]], record["record_offset"] + 1
        )
    for record in collect_dicts(
        FileTopics(spark, str(tmp_path / "topics")).read_all().orderBy("record_offset")
    ):
        assert 0 < end_offsets[record["partition_id"]] == record["record_offset"]
        end_offsets[record["partition_id"]] += 1


def test_document_exceeding_nesting_limit_is_published_intact_then_quarantined(
    spark, tmp_path
):
    nested_json = '{"note": "}", "lines": %s}' % ("[" * 1_200 + "]" * 1_200)
    feed = [
        make_change(n, full_document=text)
        for n, text in enumerate(
            [nested_json, nested_json + ', "x": {}', nested_json[1:]]
        )
    ]
    capture_to_warehouse(
        spark, str(make_dataset(tmp_path, change_feed=feed)), out=str(tmp_path)
    )
    published = collect_by_key(
        FileTopics(spark, str(tmp_path / "topics")).read_all(), "change_id"
    )
    assert [
        published[n]["msg_value"].decode().partition('"data":')[2][:-1]
        for n in range(3)
    ] == [nested_json, "null", "null"]
    assert [
        row["reason"]
        for row in collect_dicts(
            open_quarantine(spark, str(tmp_path / "quarantine")).read()
        )
    ] == ["bad_json"]


def test_kafka_rows_for_a_document_are_deduplicated_and_ordered_in_one_task(
    spark, as_if_huge
):
    producer_df = to_kafka_rows(
        make_messages_df(spark, *(make_change(n * 37 % 200) for n in range(400)))
    )
    rows = producer_df.select(
        spark_partition_id(), col("headers")[0]["value"].cast("string")
    ).collect()
    assert len({partition_id for partition_id, _ in rows}) == 1
    assert [int(change_id) for _, change_id in rows] == list(range(200))


def test_changes_from_json_distinguishes_absent_from_null_document(spark):
    event = {
        "operationType": "update",
        "ns": {"db": "shop", "coll": "orders"},
        "documentKey": {"_id": "d1"},
    }
    event["wallTime"] = {"$date": f"{at_minute(0).isoformat()}Z"}
    variants = [{"fullDocument": order()}, {"fullDocument": None}, {}]
    lines = [
        (json.dumps(event | variant | {"changeId": n}),)
        for n, variant in enumerate(variants)
    ]
    changes = collect_dicts(
        changes_from_json(make_df(spark, [*lines, ("",)], "value string")).orderBy(
            "change_id"
        )
    )
    compact_json = json.dumps(order(), separators=(",", ":"))
    assert changes == [
        make_change(0, full_document=compact_json),
        make_change(1, full_document="null"),
        make_change(2),
    ]


def test_kafka_row_conversion_round_trips(spark):
    producer_df = to_kafka_rows(
        make_messages_df(spark, make_change(7, full_document=order()))
    )
    broker_time = datetime(2024, 3, 10, 7, 30, 0, 123_000, tzinfo=UTC)
    consumer_df = producer_df.withColumns(
        {"partition": lit(3), "offset": lit(5), "timestamp": lit(broker_time)}
    )
    (record,) = collect_dicts(from_kafka_rows(consumer_df))
    assert json.loads(record.pop("msg_value"))["data"] == order()
    assert tuple(record.values()) == (
        5,
        3,
        "orders-cdc",
        broker_time.replace(tzinfo=None),
        b"d1",
        7,
    )


def test_kafka_starting_offsets_default_to_earliest_and_can_be_overridden(spark):
    assert (
        KafkaTopics(spark, "broker:9092").subscription("t")["startingOffsets"]
        == "earliest"
    )
    topics_from_latest = KafkaTopics(
        spark, "broker:9092", {"startingOffsets": "latest"}
    )
    assert topics_from_latest.subscription("t")["startingOffsets"] == "latest"
