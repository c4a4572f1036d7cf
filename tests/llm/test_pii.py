"""All addresses, numbers and keys in these tests are synthetic or published test values."""

import hashlib
import random
import re

import pytest

from ordertide.llm import queries
from ordertide.llm.pii import detect_pii, redact_pii
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    store,
    with_conflicting_columns,
)
from tests.support import collect_dicts, collect_by_key, read_table_rows

CARD_NUMBER = "4111111111111111"


def passes_luhn(digits: str) -> bool:
    weighted_digits = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
    )
    return sum(map(int, weighted_digits)) % 10 == 0


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda _, __: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda address, _: max(map(int, address.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, digits: 14 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda _, digits: 10 <= len(digits) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_regex_reference(spark, small_data, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"@@..+-_ ()é😀\n",
        "a",
        "b.c",
        "1",
        "255",
        "256",
        "0001",
        "1.2.",
        "+49 ",
        "555-0100",
        CARD_NUMBER,
        "x@y.z",
    ]
    fuzzed_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(3_000)
    ]
    texts = (
        EDGE_CASE_TEXTS
        + fuzzed_texts
        + [row["text"] for row in read_table_rows(small_data, "documents")]
    )
    results = collect_by_key(
        queries.personal_data_spans(
            spark, store(tmp_path, documents=make_docs_df(spark, texts))
        ),
        "doc_id",
    )
    for doc_id, text in enumerate(texts):
        expected_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in reference_spans(text or "")
        ]
        assert (
            results[doc_id]["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        ), text
        assert set(expected_spans) <= set(results[doc_id]["spans"].split(","))
        for kind in ("email", "ip", "card", "phone"):
            assert results[doc_id][f"n_{kind}"] == sum(
                span.startswith(kind) for span in expected_spans
            )


def test_detects_extended_pii_types_using_validators_and_context(spark):
    cases = {
        "pay to DE89 3704 0044 0532 0130 00 today": [
            ("iban", "DE89 3704 0044 0532 0130 00")
        ],
        "BE68 5390 0754 7034 EUR": [("iban", "BE68 5390 0754 7034")],
        "pay to GB82WEST12345698765433": [],
        "my SSN is 219-09-9999": [("ssn", "219-09-9999")],
        "item 219-09-9999": [],
        "SSN 666-09-9999": [],
        "call (202) 555-0143": [("national_phone", "(202) 555-0143")],
        "call +1 (202) 555-0143": [("phone", "+1 (202) 555-0143")],
        "it weighs 202 555 0143": [],
        f"{CARD_NUMBER} {CARD_NUMBER}": [("embedded_card", CARD_NUMBER)] * 2,
        "from 2001:db8::8a2e:7334 at 10:30:15": [("ipv6", "2001:db8::8a2e:7334")],
        'token = "0123456789abcdef0123456789"': [
            ("secret", "0123456789abcdef0123456789")
        ],
        "commit 0123456789abcdef0123456789": [],
    }
    for row in collect_dicts(detect_pii(make_docs_df(spark, list(cases)))):
        assert [
            (span["kind"], row["text"][span["start"] : span["end"]])
            for span in row["pii"]
        ] == cases[row["text"]]


def test_context_adjusts_score_without_dropping_base_span(spark):
    rows = collect_dicts(
        detect_pii(
            make_docs_df(spark, ["server 10.0.0.1", "10.0.0.1", "version 10.0.0.1"])
        )
    )
    assert [row["pii"][0]["score"] for row in rows] == pytest.approx([1.0, 0.7, 0.5])


def test_long_repetitive_texts_are_fully_scanned_in_linear_time(spark):
    texts = [
        f"{fragment * 300_000} and a@b.co"
        for fragment in ("a", "7", "1 ", "+1", "0.", "a@")
    ]
    texts.append("0" * 9_000 + "1.2.3.4")
    kinds = [
        row["pii"][-1]["kind"]
        for row in collect_dicts(detect_pii(make_docs_df(spark, texts)))
    ]
    assert kinds == ["email"] * 6 + ["ip"]


def test_redaction_merges_overlaps_and_preserves_nulls_and_duplicates(spark):
    docs_df = make_docs_df(
        spark, ["é a@10.0.0.1 and 10.0.0.2.", None, "plain", "plain"]
    )
    assert [row["text"] for row in collect_dicts(redact_pii(docs_df))] == [
        "é <EMAIL> and <IP>.",
        None,
        "plain",
        "plain",
    ]


def test_conflicting_columns_and_empty_input(spark):
    [row] = collect_dicts(
        detect_pii(
            with_conflicting_columns(make_docs_df(spark, ["a@b.co"]), "pii", "kind")
        )
    )
    assert (row["pii"][0]["kind"], row["kind"], row["a.b"]) == (
        "email",
        "extra",
        "extra",
    )
    assert collect_dicts(detect_pii(make_docs_df(spark, []))) == []
