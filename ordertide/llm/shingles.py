"""Word shingling and corpus-wide counts of the shingles unique to each document."""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordertide.llm.tasks import (
    list_array,
    lengths_to_offsets,
    prepare_workers,
    text_slices,
)
from ordertide.llm.words import tokenize_words

# Approximate number of shingles processed per task.
SHINGLES_PER_BUCKET = 2**21


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct 64-bit shingle hashes, and the shingle count per text.

    A shingle is `width` consecutive words, with A-Z lower-cased. A text with fewer words forms a single shingle.
    """
    words = tokenize_words(texts)
    word_counts = np.bincount(words.owners, minlength=len(texts))
    counts = np.where(word_counts > 0, np.maximum(word_counts - width + 1, 1), 0)
    text_idx = np.repeat(np.arange(len(texts)), counts)
    # Zero-pad each text so that one shorter than `width` still fills a shingle.
    padded_hashes = np.zeros(len(words.owners) + width * len(texts), np.uint64)
    padded_hashes[np.arange(len(words.owners)) + width * words.owners] = words.hashes()
    starts = (
        np.arange(len(text_idx))
        + (lengths_to_offsets(word_counts + width) - lengths_to_offsets(counts))[
            text_idx
        ]
    )
    shingles = np.zeros(len(text_idx), np.uint64)
    for offset in range(width):
        shingles = splitmix64_finalize(shingles + padded_hashes[offset:][starts])

    for start, end in pairwise(lengths_to_offsets(counts).tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(text_idx), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (text_idx[1:] != text_idx[:-1])
    return shingles[is_first], np.bincount(text_idx[is_first], minlength=len(texts))


def count_private_shingles(
    docs: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """Count the shingles unique to each row of `docs` (`id`, `text`), omitting rows that have none.

    Shingles are shuffled as a bucket id plus 32 hash bits, packed into arrays at about five bytes each. Collisions can
    only make `private` an undercount. Shingles repeated within a batch are deduplicated to avoid bucket skew.
    """
    prepare_workers(docs.sparkSession)
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(
        shuffle_partitions, math.ceil(total_shingles / SHINGLES_PER_BUCKET)
    )

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"], 2**22):
                shingles, sizes = compute_shingle_sets(batch["text"][chunk], width)
                is_unique = _occurs_once(shingles)
                doc_ids = np.repeat(batch["id"][chunk].to_numpy(), sizes)[is_unique]
                unique = shingles[is_unique]
                repeated = pa.array(shingles[~is_unique]).unique().to_numpy()
                yield _build_bucket_batch(
                    _partition_by_bucket(
                        unique >> 32,
                        num_buckets,
                        single=unique.astype(np.int32),
                        owners=doc_ids,
                    )
                    | _partition_by_bucket(
                        repeated >> 32, num_buckets, repeated=repeated.astype(np.int32)
                    )
                )

    def count_in_bucket(table: pa.Table) -> pa.Table:
        unique, doc_ids, repeated = (
            _flatten_column(table, name) for name in ("single", "owners", "repeated")
        )
        is_private = _occurs_once(np.concatenate([unique, repeated]))[: len(unique)]
        ids, counts = np.unique(doc_ids[is_private], return_counts=True)
        return pa.table(
            _build_bucket_batch(
                _partition_by_bucket(
                    splitmix64_finalize(ids.view(np.uint64)),
                    num_buckets,
                    ids=ids,
                    counts=counts,
                )
            )
        )

    def sum_partial_counts(table: pa.Table) -> pa.Table:
        ids, inverse = np.unique(_flatten_column(table, "ids"), return_inverse=True)
        return pa.table(
            {
                "id": ids,
                "private": np.bincount(
                    inverse, _flatten_column(table, "counts")
                ).astype(np.int64),
            }
        )

    return (
        docs.select("id", "text")
        .mapInArrow(
            bucket_shingles,
            "bucket int, single array<int>, owners array<long>, repeated array<int>",
        )
        .repartitionById(num_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            count_in_bucket, "bucket int, ids array<long>, counts array<long>"
        )
        .repartitionById(num_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(sum_partial_counts, "id long, private long")
    )


def _occurs_once(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    sorted_values = values[order]
    duplicate_idx = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    is_unique = np.ones(len(values), bool)
    is_unique[order[duplicate_idx]] = is_unique[order[duplicate_idx + 1]] = False
    return is_unique


def _partition_by_bucket(
    hashes: np.ndarray, num_buckets: int, **columns: np.ndarray
) -> dict[str, pa.ListArray]:
    """Hash-partition each of `columns` into one list per bucket, preserving order within each bucket."""
    bucket_ids = (hashes % num_buckets).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    lengths = np.bincount(bucket_ids, minlength=num_buckets)
    return {
        name: list_array(values[order], lengths) for name, values in columns.items()
    }


def _build_bucket_batch(columns: dict[str, pa.ListArray]) -> pa.RecordBatch:
    non_empty = np.flatnonzero(
        sum(lists.value_lengths().to_numpy() for lists in columns.values())
    ).astype(np.int32)
    return pa.record_batch(
        {"bucket": non_empty}
        | {name: lists.take(non_empty) for name, lists in columns.items()}
    )


def _flatten_column(table: pa.Table, name: str) -> np.ndarray:
    return table[name].combine_chunks().flatten().to_numpy()
