"""Word tokenization, as Spark expressions and as flat arrays inside tasks."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    lit,
    regexp_replace,
    split,
    when,
)

from ordertide.functions.expressions import any_of


def split_words(text: Column) -> Column:
    """Split `text` into words on ASCII whitespace. Null gives an empty array."""
    # Single-character searches and splits are much faster than a regex.
    has_controls = any_of(text.contains(char) for char in "\n\t\x0b\x0c\r")
    cleaned = when(has_controls, regexp_replace(text, r"[\x09-\x0D]", " ")).otherwise(
        coalesce(text, lit(""))
    )
    return array_remove(split(cleaned, " "), "")


def has_word(text: Column) -> Column:
    return text.rlike(r"[^\x20\x09-\x0D]")


class Words(NamedTuple):
    """Dictionary-encoded words of several texts: entry i means text `owners[i]` contains `vocabulary[indexes[i]]`."""

    vocabulary: pa.Array
    owners: np.ndarray
    indexes: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each entry's word."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.indexes]


def tokenize_words(texts: pa.Array) -> Words:
    """Split `texts` on ASCII whitespace, preserving word order and lower-casing A-Z."""
    return _flatten_word_lists(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def distinct_terms(texts: pa.Array) -> Words:
    """Return each text's distinct lower-cased terms, where a term is a run of letters and combining marks."""
    vocabulary, text_idx, word_idx = _flatten_word_lists(
        pc.split_pattern_regex(pc.utf8_lower(texts), r"[^\pL\pM]+")
    )
    vocab_size = max(len(vocabulary), 1)
    pair_keys = np.sort(text_idx * vocab_size + word_idx)
    return Words(
        vocabulary,
        *np.divmod(pair_keys[np.diff(pair_keys, prepend=-1) > 0], vocab_size)
    )


def _flatten_word_lists(lists: pa.ListArray) -> Words:
    words = lists.flatten()
    is_word = pc.not_equal(words, "")
    encoded = words.filter(is_word).dictionary_encode()
    return Words(
        encoded.dictionary,
        pc.list_parent_indices(lists).filter(is_word).to_numpy(),
        encoded.indices.to_numpy(),
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of `texts` and the code point count per text."""
    joined = "".join(texts.to_numpy(zero_copy_only=False))
    return (
        np.frombuffer(joined.encode("utf-32-le"), np.uint32),
        pc.utf8_length(texts).to_numpy(),
    )
