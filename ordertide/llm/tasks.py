"""Helpers for running this package's Arrow and NumPy code inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

import ordertide
from ordertide.session import scratch_folder

SLICE_BYTES = 2**20

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_prepared_contexts: WeakSet = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to all current and future executors so they can import it without installing it.

    Also cap the Arrow batch size unless the session already sets it, since a worker holds several copies of a batch.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, str(4 * SLICE_BYTES))
    if spark.sparkContext in _prepared_contexts:
        return
    package_dir = Path(ordertide.__file__).parent
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in package_dir.rglob("*.py"):
            zip_file.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = scratch_folder(spark, "code")
    name = f"ordertide-{uuid4().hex}.zip"
    folder.write_bytes(name, archive.getvalue())
    spark.sparkContext.addPyFile(folder.locate(name))
    _prepared_contexts.add(spark.sparkContext)


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def bounded_slices(sizes: np.ndarray, target_size: int = SLICE_BYTES) -> list[slice]:
    """Group rows into slices whose `sizes` sum to about `target_size`, to bound task memory. Rows are never split."""
    return equal_value_slices(lengths_to_offsets(sizes)[:-1] // target_size)


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    return bounded_slices(pc.binary_length(texts).to_numpy(), target_bytes)


def equal_value_slices(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal values."""
    boundaries = [
        0,
        *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(),
        len(values),
    ]
    return [slice(start, end) for start, end in pairwise(boundaries) if start < end]


def map_texts(
    spark: SparkSession,
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
) -> Column:
    """Apply `func` as an Arrow UDF over size-bounded arrays of complete, non-null texts."""
    prepare_workers(spark)

    @arrow_udf(result_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in text_slices(texts):
                yield func(texts[chunk])
        # Workers are reused and would otherwise retain their peak memory while other stages run.
        pa.default_memory_pool().release_unused()

    return map_batches(sanitize_text(text))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given `lengths`, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given `lengths`."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
