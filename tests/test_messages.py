"""Compare the JVM-side JSON parser with Python's. The malformed and adversarial inputs below are synthetic."""

import json
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ordertide.domain import FIELD_DEFAULTS
from ordertide.operators.messages import (
    decode_records,
    build_envelope_table,
    payload_types,
)
from ordertide.plans.monitoring import profile_payloads
from ordertide.schemas import TOPIC_RECORD_SCHEMA
from tests.one_by_one import (
    RawJsonNumber,
    RejectedRecordError,
    read_json,
    parse_message,
    parse_timestamp,
)
from tests.support import collect_dicts, make_df, collect_by_key, topic

EDGE_CASE_MESSAGES = [
    None,
    b"",
    b"   ",
    b"\xff",
    b'{"operation": "\xed\xa0\x80"}',
    b"null",
    b"12",
    b'"text"',
    b'[{"operation": "insert"}]',
    b"{}",
    b'{"Operation": "insert"}',
    b'{"data": {"operation": "insert"}}',
    b"{'operation': 'insert'}",
    b'{operation: "insert"}',
    b'{"operation": "insert",}',
    b'{"operation": "insert"} tail',
    b'{"operation": "insert", "data": {"a": 1}}{"operation": "update"}',
    b'{"operation": "insert", "data": {"a": 1}},{"operation": "update"}',
    b'{"operation": "insert", "data": {"a": 1}}]}',
    b'{"operation": "insert", "data": {"a": "cut',
    b'{"operation": "insert", "data": {"a": "cut\\',
    b'{"operation": "insert", "data": {"a": 01}}',
    b'{"operation": "insert", "data": {"a": 1.}}',
    b'{"operation": "insert", "data": {1: 2}}',
    b'{"operation": "insert", "data": {"a": +INF}}',
    b'{"operation": "insert", "data": {"a": -NaN}}',
    b'{"operation": "insert", "data": {"a": "line\nbreak"}}',
    b'\xef\xbb\xbf{"operation": "insert"}',
    b' \n{"operation": null}\t',
    b'{"operation": 7, "document_id": true, "data": "{\\"a\\": 1}"}',
    b'{"operation": "delete", "operation": "insert", "data": {"a": 1, "b": 2, "a": null}}',
    b'{"operation": "insert", "data": {"a": 1}, "data": 3}',
    b'{"operation": "insert", "data": [], "data": {"a": 1}}',
    b'{"meta": {"data": {"x": 1}}, "data": {"y": "NaN", "z": [NaN, "a|", "|b"]}, "operation": "insert"}',
    b'{"operation": "insert", "data": {"amount": -Infinity, "": "", "|": "1|"}}',
    b'{"operation": "insert", "data": {"amount": 1.00499999999999999999}}',
    *(
        b'{"operation": "insert", "document_id": %s, "data": {"amount": 1, "status": %s, "a": [%s]}}'
        % ((number,) * 3)
        for number in (
            b"1.50",
            b"1e2",
            b"-0",
            b"-0.0",
            b"0.0001",
            b"12345678.5",
            b"9999999.99",
            b"0.12345678901234567",
        )
    ),
    b'{"\\u006fperation": "insert", "data": {"note": "\\ud83d\\udce6 \\" \\\\"}}',
]

JSON_SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats()
    | st.text('a"\\|{}[]:,1 \né📦', max_size=6)
)
JSON_KEYS = st.sampled_from(["amount", "status", "data", "", "|", 'a"b'])
JSON_VALUES = st.recursive(
    JSON_SCALARS,
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(JSON_KEYS, inner),
    max_leaves=6,
)


def generate_messages() -> list[bytes]:
    """Generate random envelopes, each followed by a copy with one byte replaced or deleted."""
    messages, rng = [], random.Random(1)

    @settings(
        max_examples=400,
        derandomize=True,
        database=None,
        suppress_health_check=list(HealthCheck),
    )
    @given(st.dictionaries(JSON_KEYS, JSON_VALUES) | JSON_VALUES, st.booleans())
    def collect_examples(data, ensure_ascii):
        message = json.dumps(
            {"operation": "update", "data": data}, ensure_ascii=ensure_ascii
        ).encode()
        index = rng.randrange(len(message))
        replacement = rng.choice([b"", b'"', b"\\", b"}", b"{", b",", b"1", b" ", b"]"])
        messages.extend([message, message[:index] + replacement + message[index + 1 :]])

    collect_examples()
    return messages


def canonicalize_json(value):
    """Tag numbers in a parsed JSON value so they compare by their original text and never equal a string."""
    if isinstance(value, RawJsonNumber):
        return ("number", str(value))
    if isinstance(value, dict):
        return {key: canonicalize_json(item) for key, item in value.items()}
    return (
        [canonicalize_json(item) for item in value]
        if isinstance(value, list)
        else value
    )


def is_json_encoding_of(text, value) -> bool:
    if value is None or type(value) is str:
        return text == (value and value.encode(errors="replace").decode())
    return canonicalize_json(read_json(text)) == canonicalize_json(value)


@pytest.mark.parametrize(
    "fields",
    [None, ["amount", "status"], ["a", "data"]],
    ids=["all", "defaulted", "optional"],
)
@pytest.mark.parametrize(
    "values", [EDGE_CASE_MESSAGES, generate_messages()], ids=["awkward", "generated"]
)
def test_decoding_matches_python_parser(spark, values, fields):
    decoded = collect_by_key(
        decode_records(make_df(spark, topic(*values), TOPIC_RECORD_SCHEMA), fields),
        "record_offset",
    )
    for offset, value in enumerate(values):
        row = decoded[offset]
        try:
            envelope = parse_message(value)
        except RejectedRecordError as error:
            assert row["parse_fault"] == str(error), value
            continue
        data = envelope.get("data")
        assert row["parse_fault"] is None, value
        assert all(
            is_json_encoding_of(row[name], envelope.get(name))
            for name in ("operation", "document_id")
        ), value
        assert (row["data_type"] == "absent") == ("data" not in envelope), value
        assert row["has_payload"] == (isinstance(data, dict) and data != {}), value
        if isinstance(data, dict):
            payload_items = row["data"].items() if fields else row["data"]
            assert sorted(key for key, _ in payload_items) == sorted(
                fields or data
            ), value
            assert all(
                is_json_encoding_of(text, data.get(key)) for key, text in payload_items
            ), value
            defaulted_fields = [
                name
                for name in fields or []
                if name in FIELD_DEFAULTS and name not in data
            ]
            assert row["absent_fields"] == defaulted_fields, value
        else:
            assert row["data"] is None, value


def assert_envelopes_match(actual_df, records):
    expected = {}
    for record in records:
        try:
            expected[record["partition_id"], record["record_offset"]] = parse_message(
                record["msg_value"]
            )
        except RejectedRecordError:
            continue
    rows = collect_dicts(actual_df)
    assert sorted(
        (row["partition_id"], row["record_offset"]) for row in rows
    ) == sorted(expected)
    for row in rows:
        envelope = expected[row["partition_id"], row["record_offset"]]
        data = envelope.get("data") if isinstance(envelope.get("data"), dict) else None
        assert row["captured_at"] == parse_timestamp(envelope.get("timestamp"))
        assert all(
            is_json_encoding_of(row[name], envelope.get(name))
            for name in ("operation", "document_id", "collection")
        )
        assert row["data_fields"] == (None if data is None else sorted(data))
        assert (row["data"] and read_json(row["data"])) == data
        assert canonicalize_json(
            row["data"] and read_json(row["data"])
        ) == canonicalize_json(data)


def test_envelope_table_preserves_edge_case_payloads(spark):
    records = topic(*EDGE_CASE_MESSAGES) * 2
    assert_envelopes_match(
        build_envelope_table(make_df(spark, records, TOPIC_RECORD_SCHEMA)), records
    )


def test_large_and_deeply_nested_values_do_not_fail_the_job(spark):
    large_message = json.dumps(
        {"operation": "insert", "data": {"note": 'a"📦\\' * 100_000, "amount": 1.005}},
        ensure_ascii=False,
    )
    nested_messages = [
        '{"operation": "insert", "data": {"a": %s}}' % ("[" * depth + "]" * depth)
        for depth in (900, 100_000)
    ]
    records_df = make_df(
        spark,
        topic(
            *(
                text.encode()
                for text in [large_message, large_message[:-99], *nested_messages]
            )
        ),
        TOPIC_RECORD_SCHEMA,
    )

    rows = (
        decode_records(records_df)
        .orderBy("record_offset")
        .select("parse_fault", payload_types())
        .collect()
    )
    assert [parse_error for parse_error, _ in rows] == [
        None,
        "bad_json",
        None,
        "bad_json",
    ]
    assert (
        json.loads(
            collect_by_key(build_envelope_table(records_df), "record_offset")[0]["data"]
        )
        == json.loads(large_message)["data"]
    )


def test_payload_types_match_python_parser(spark):
    type_names = {
        str: "string",
        RawJsonNumber: "number",
        bool: "boolean",
        type(None): "null",
        list: "array",
        dict: "object",
    }
    records_df = make_df(
        spark, topic(*EDGE_CASE_MESSAGES, *generate_messages()), TOPIC_RECORD_SCHEMA
    )
    for value, actual_types in records_df.select(
        "msg_value", payload_types()
    ).collect():
        try:
            data = parse_message(value).get("data")
        except RejectedRecordError:
            data = None
        expected_types = (
            {key: type_names[type(item)] for key, item in data.items()}
            if isinstance(data, dict)
            else None
        )
        assert actual_types == expected_types, value


def test_profile_distinguishes_json_types(spark):
    value = b'{"operation": "x", "data": {"a": "1", "b": 1, "c": NaN, "d": null, "e": [], "f": {"g": 1}, "a": true}}'
    profile = collect_by_key(
        profile_payloads(make_df(spark, topic(value) * 2, TOPIC_RECORD_SCHEMA)), "field"
    )
    expected_types = {
        "a": "boolean",
        "b": "number",
        "c": "number",
        "d": "null",
        "e": "array",
        "f": "object",
    }
    assert {field: row["json_type"] for field, row in profile.items()} == expected_types
    assert {row["messages"] for row in profile.values()} == {1}
