import hashlib
import struct
import sys

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ordertide.llm import queries
from ordertide.llm.bpe import Vocabulary, decode_tokens, encode_texts
from ordertide.llm.pretokenizer import split_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    store,
    with_conflicting_columns,
)
from tests.support import collect_dicts, make_df, collect_by_key, read_table_rows

PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TRICKY_TEXTS = st.lists(
    st.sampled_from([*"''  stmdrvelSx1½!\n\t\u00a0\x1cé😀", "'ll", "'re"])
).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return queries.read_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding(
        "own",
        pat_str=PRETOKENIZE_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@settings(max_examples=1_000, deadline=None)
@given(st.lists(TRICKY_TEXTS, max_size=4))
def test_pretokenizer_matches_reference_regex(texts):
    expected = [
        [piece.encode() for piece in regex.findall(PRETOKENIZE_PATTERN, text)]
        for text in texts
    ]
    assert split_pieces(pa.array(texts, pa.string())).to_pylist() == expected


def test_encoding_matches_tiktoken_across_unicode_code_points(vocabulary, library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0xE0000, 0xE0200),
        sys.maxunicode,
    ]
    text = "".join(f"{chr(code)}'s\n\n{chr(code)}" for code in code_points)
    assert vocabulary.encode(pa.array([text]))[0][
        "token_ids"
    ].as_py() == library.encode_ordinary(text)


def test_query_matches_tiktoken_and_round_trips(spark, small_data, tmp_path, library):
    long_texts = [
        "a" * 30_001,
        " " * 5_000 + "x",
        "漢字" * 5_000,
        "word " * 600_000,
        "<|endoftext|> I'll",
    ]
    texts = (
        EDGE_CASE_TEXTS
        + long_texts
        + [row["text"] for row in read_table_rows(small_data, "documents")]
    )
    actual = collect_by_key(
        queries.token_round_trip(
            spark, store(tmp_path, documents=make_docs_df(spark, texts))
        ),
        "doc_id",
    )
    for doc_id, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        assert actual[doc_id] == {
            "doc_id": doc_id,
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(
                struct.pack(f"<{len(ids)}I", *ids)
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256((text or "").encode()).hexdigest(),
        }


def test_offsets_match_token_bytes_with_conflicting_columns(spark, vocabulary):
    docs = with_conflicting_columns(
        make_docs_df(spark, ["", "naïve 😀 tokens", None, "twice", "twice"]),
        "token_ids",
        "_tokens",
    )
    rows = collect_dicts(encode_texts(docs, vocabulary))
    assert [row["_tokens"] for row in rows] == ["extra"] * 5
    for row in rows:
        utf8, offsets = (row["text"] or "").encode(), row["token_offsets"]
        token_bytes = [
            utf8[start:end] for start, end in zip(offsets, [*offsets[1:], None])
        ]
        assert [vocabulary.ranks[token] for token in token_bytes] == row["token_ids"]


def test_unknown_ids_decode_to_null(spark, vocabulary):
    token_ids_df = make_df(
        spark,
        [([64],), ([],), (None,), ([64, None],), ([-1],), ([10**6],)],
        "token_ids array<int>",
    )
    assert [
        row["decoded"] for row in collect_dicts(decode_tokens(token_ids_df, vocabulary))
    ] == [b"a", b"", None, None, None, None]


def test_handles_empty_table_and_rejects_incomplete_vocabulary(spark, vocabulary):
    assert (
        collect_dicts(
            decode_tokens(encode_texts(make_docs_df(spark, []), vocabulary), vocabulary)
        )
        == []
    )
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})
