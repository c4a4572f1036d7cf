"""Deduplication and upsert operators that reduce a key's changes to their net effect.

These use aggregates rather than windows, so a hot key is reduced to one row per task before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, min_by, struct, xxhash64

from ordertide.operators.skew import prefilter
from ordertide.session import materialize

SortOrder = Sequence[Column | str]


def earliest(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, *aggregates: Column
) -> DataFrame:
    """Return each key's first row by `order`, with any additional `aggregates` over all its rows."""
    value_cols = [name for name in rows.columns if name not in keys]
    return _select_rows_per_key(
        rows, keys, [min_by(struct(*value_cols), struct(*order))], aggregates
    )


def latest(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, *aggregates: Column
) -> DataFrame:
    """Return each key's last row by `order`, with any additional `aggregates` over all its rows."""
    value_cols = [name for name in rows.columns if name not in keys]
    return _select_rows_per_key(
        rows, keys, [max_by(struct(*value_cols), struct(*order))], aggregates
    )


def get_latest_sparse_duplicates(
    rows: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Compute `latest` for stored `rows` with few duplicate keys. For unique keys, only the key hash is shuffled.

    Hash collisions are harmless: a unique key that is aggregated with the duplicates keeps its row unchanged.
    """
    hashed = rows.withColumn("_key_hash", xxhash64(*keys))
    duplicate_hashes = materialize(
        hashed.groupBy("_key_hash").count().filter(col("count") > 1).drop("count")
    )
    if duplicate_hashes.isEmpty():
        return rows
    duplicates, unique = (
        prefilter(hashed, duplicate_hashes, ["_key_hash"], how).drop("_key_hash")
        for how in ("left_semi", "left_anti")
    )
    return unique.unionByName(materialize(latest(duplicates, keys, order)))


def collapse_upserts(
    rows: DataFrame,
    keys: Sequence[str],
    insert_only_cols: Sequence[str],
    first_by: SortOrder,
    last_by: SortOrder,
    *aggregates: Column,
) -> DataFrame:
    """Collapse sequential upserts to one row per key: `insert_only_cols` from the first, the rest from the last.

    Whole rows are selected, so a null is kept or written like any other value.
    """
    update_cols = [
        name for name in rows.columns if name not in (*keys, *insert_only_cols)
    ]
    first = min_by(struct(*insert_only_cols), struct(*first_by))
    last = max_by(struct(*update_cols), struct(*last_by))
    return _select_rows_per_key(rows, keys, [first, last], aggregates)


def _select_rows_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    selectors: Sequence[Column],
    aggregates: Sequence[Column],
) -> DataFrame:
    aliases = [f"_pick_{index}" for index in range(len(selectors))]
    grouped = rows.groupBy(*keys).agg(
        *(expr.alias(name) for expr, name in zip(selectors, aliases)), *aggregates
    )
    return grouped.select(
        *(f"{name}.*" if name in aliases else name for name in grouped.columns)
    )


def find_new_records(
    rows: DataFrame, existing: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    """Return one row for each key in `rows` that is not in `existing`.

    Duplicates share the date column `day`, by which `existing` is partitioned, so only the days in `rows` are read.
    """
    deduplicated = rows.dropDuplicates(list(keys))
    if existing is None:
        return deduplicated
    day = col("day")
    days = {row.day for row in rows.select("day").distinct().collect()}
    pruned = existing.filter(
        day.isin(list(days - {None})) | (day.isNull() & lit(None in days))
    )
    return deduplicated.join(pruned.select(*keys), list(keys), "left_anti")
