"""Byte-level BPE encoding and decoding using a given table of merge ranks."""

import base64
import heapq
from collections.abc import Callable, Mapping
from functools import lru_cache, partial
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from ordertide.llm.frames import unique_column_name, flatten_struct
from ordertide.llm.pretokenizer import split_pieces
from ordertide.llm.tasks import (
    bounded_slices,
    list_array,
    map_texts,
    lengths_to_offsets,
    prepare_workers,
)

# The vocabulary file size is capped because the vocabulary is broadcast.
MAX_VOCABULARY_BYTES = 2**26
PIECE_CACHE_SIZE = 2**18
MAX_CACHED_PIECE_BYTES = 64

_TOKEN_ID_DTYPE = np.dtype("<i4")
_TOKEN_FIELDS = "token_ids: array<int>, token_offsets: array<int>"


class Vocabulary:
    """Mapping between byte tokens and ranks. A token's rank is its id, and lower-ranked pairs merge first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = dict(ranks)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
        # The cache holds no reference to self, which avoids a reference cycle and frees it with this object.
        self._cached = lru_cache(PIECE_CACHE_SIZE)(
            partial(_encode_piece_packed, self.ranks)
        )

    @classmethod
    def read(cls, path: str | Path) -> "Vocabulary":
        """Read a `.tiktoken` file with one base64 token and its rank per line. Only the driver needs access to it."""
        if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
        fields = Path(path).read_bytes().split()
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in zip(fields[::2], fields[1::2], strict=True)
            }
        )

    def __reduce__(self):
        """Serialize only the ranks for executors; each worker builds its own cache."""
        return Vocabulary, (self.ranks,)

    def encode(self, texts: pa.Array) -> pa.StructArray:
        """Encode each text into `token_ids` and `token_offsets`. Pieces cached in this process skip BPE merging."""
        pieces = split_pieces(texts)
        dict_encoded = pieces.values.dictionary_encode()
        packed = pa.array(
            map(
                self._packed_ids, dict_encoded.dictionary.to_numpy(zero_copy_only=False)
            ),
            pa.binary(),
        )
        packed_per_text = pc.binary_join(
            pa.ListArray.from_arrays(pieces.offsets, packed.take(dict_encoded.indices)),
            b"",
        )
        token_counts = (
            pc.binary_length(packed_per_text).to_numpy() // _TOKEN_ID_DTYPE.itemsize
        )
        ids = np.frombuffer(b"".join(packed_per_text.to_pylist()), _TOKEN_ID_DTYPE)

        batch_offsets = lengths_to_offsets(
            pc.binary_length(self.tokens).take(ids).to_numpy()
        )
        offsets = batch_offsets[:-1] - np.repeat(
            batch_offsets[lengths_to_offsets(token_counts)[:-1]], token_counts
        )
        columns = [
            list_array(ids, token_counts),
            list_array(offsets.astype(np.int32), token_counts),
        ]
        return pa.StructArray.from_arrays(columns, ["token_ids", "token_offsets"])

    def _packed_ids(self, piece: bytes) -> bytes:
        return (
            self._cached(piece)
            if len(piece) <= MAX_CACHED_PIECE_BYTES
            else _encode_piece_packed(self.ranks, piece)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.tokens))
        )
        return _concat_per_list(
            ids, self.tokens.take(pc.if_else(in_range, flat_ids, None))
        )


def _merge_pairs(ranks: Mapping[bytes, int], piece: bytes) -> list[int]:
    """Apply BPE merges to one piece and return its token ids. A heap of pairs keeps this O(n log n) for long pieces."""
    get_rank, size = ranks.get, len(piece)
    if (piece_rank := get_rank(piece)) is not None:
        return [piece_rank]
    # The token starting at i ends at token_end[i], and the token ending at j starts at token_start[j].
    token_end = list(range(1, size + 2))
    token_start = list(range(-1, size))
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if token_end[start] != middle or token_end[middle] != end:
            continue
        token_end[start], token_end[middle], token_start[end] = end, 0, start
        if (
            start > 0
            and (rank := get_rank(piece[token_start[start] : end])) is not None
        ):
            heapq.heappush(heap, (rank, token_start[start], start, end))
        if end < size and (rank := get_rank(piece[start : token_end[end]])) is not None:
            heapq.heappush(heap, (rank, start, end, token_end[end]))
    return [
        get_rank(piece[start:end]) for start, end in enumerate(token_end[:size]) if end
    ]


def _encode_piece_packed(ranks: Mapping[bytes, int], piece: bytes) -> bytes:
    ids = _merge_pairs(ranks, piece)
    return pack(f"<{len(ids)}i", *ids)


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add `token_ids` and `token_offsets`, the UTF-8 byte offset of each token in the text.

    Special tokens are not recognized and are encoded as ordinary text. Null or empty text yields no tokens. Rows
    of any length are encoded independently, without a shuffle.

    Duplicate rows get identical results, empty input yields empty output, and existing output columns are overwritten.
    """
    return _apply_tokenizer(
        docs, vocabulary, text_col, Vocabulary.encode, _TOKEN_FIELDS
    )


def round_trip_texts(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Combine `encode_texts` and `decode_tokens` in a single pass through one Python worker.

    Also adds `packed_ids`: the ids as little-endian 32-bit integers, the format that training jobs memory-map.
    """
    return _apply_tokenizer(
        docs,
        vocabulary,
        text_col,
        _round_trip,
        f"{_TOKEN_FIELDS}, packed_ids: binary, decoded: binary",
    )


def decode_tokens(
    docs: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode `ids_col` into a `decoded` column, which is null if the array is null or contains a null or unknown id.

    The result is binary because a token sequence may end in the middle of a multi-byte character.
    """
    prepare_workers(docs.sparkSession)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        chunks = bounded_slices(_list_lengths(id_lists) * _TOKEN_ID_DTYPE.itemsize)
        return pa.concat_arrays(
            [broadcast_vocab.value.decode(id_lists[chunk]) for chunk in chunks]
        )

    return docs.withColumn("decoded", decode_udf(ids_col))


def _apply_tokenizer(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str,
    tokenize_fn: Callable[[Vocabulary, pa.Array], pa.Array],
    fields_ddl: str,
) -> DataFrame:
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    temp_col = unique_column_name(docs, "tokens")
    results = map_texts(
        docs.sparkSession,
        text_col,
        lambda texts: tokenize_fn(broadcast_vocab.value, texts),
        f"struct<{fields_ddl}>",
    )
    return flatten_struct(docs.withColumn(temp_col, results), temp_col)


def _round_trip(vocabulary: Vocabulary, texts: pa.Array) -> pa.StructArray:
    ids, offsets = vocabulary.encode(texts).flatten()
    packed = _concat_per_list(
        ids, ids.flatten().view(pa.binary(_TOKEN_ID_DTYPE.itemsize)).cast(pa.binary())
    )
    field_names = ["token_ids", "token_offsets", "packed_ids", "decoded"]
    return pa.StructArray.from_arrays(
        [ids, offsets, packed, vocabulary.decode(ids)], field_names
    )


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


def _concat_per_list(lists: pa.ListArray, values: pa.Array) -> pa.Array:
    """Concatenate `values` into one byte string per list. `values` has one entry per flattened element of `lists`."""
    return pc.if_else(
        lists.is_valid(),
        pc.binary_join(list_array(values, _list_lengths(lists)), b""),
        None,
    )
