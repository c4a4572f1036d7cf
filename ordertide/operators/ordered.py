"""Ordered computations that stay parallel under key skew.

A window function puts all rows of a key into one task. Here a hot key is split into blocks of consecutive
rows. The window runs within each block, and the result is merged with one summary row from each other block.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    lag,
    lead,
    least,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from ordertide.operators.skew import (
    fits_one_task,
    get_hot_key_threshold,
    build_hot_key_predicate,
    lookup_join,
)
from ordertide.session import materialize

_BLOCK_COLUMN = "_block"

Scan = Callable[..., DataFrame]


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` over a key's preceding or following rows, excluding the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    after: bool = False

    def over(self, value: Column, keys: Sequence[str], order: Sequence[str]) -> Column:
        window = Window.partitionBy(*keys).orderBy(
            *(map(desc, order) if self.after else order)
        )
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def of_block(self, order: Sequence[str]) -> Column:
        return self.aggregate(self.value)


@dataclass(frozen=True)
class AdjacentValue:
    """The one-row lag or lead of `value`, which must not be null."""

    value: Column
    after: bool = False

    merge = staticmethod(coalesce)

    def over(self, value: Column, keys: Sequence[str], order: Sequence[str]) -> Column:
        return (lead if self.after else lag)(value).over(
            Window.partitionBy(*keys).orderBy(*order)
        )

    def of_block(self, order: Sequence[str]) -> Column:
        return (min_by if self.after else max_by)(self.value, struct(*order))


def previous(*columns: str) -> AdjacentValue:
    """Return the previous row's `columns` as a struct; null in a key's first row."""
    return AdjacentValue(struct(*columns))


def lead_struct(*columns: str) -> AdjacentValue:
    """Return the next row's `columns` as a struct; null in a key's last row."""
    return AdjacentValue(struct(*columns), after=True)


def max_before(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def min_after(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, least, after=True)


def sum_before(value: Column) -> RunningAggregate:
    """Return the running sum of `value` over the preceding rows; null in a key's first row."""
    return RunningAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate | AdjacentValue,
) -> DataFrame:
    """Add window `columns`, partitioned by `keys` and sorted by `order`, which must be unique within a key."""
    return multi_step_scan(
        df, keys, order, lambda subset, scan_fn: scan_fn(subset, **columns)
    )


def multi_step_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    steps: Callable[[DataFrame, Scan], DataFrame],
) -> DataFrame:
    """Apply `steps(df, scan_fn)`, where `scan_fn(df, **columns)` runs a scan.

    Non-skewed keys are shuffled only once for all steps.
    """

    def window_scan(
        subset: DataFrame, **columns: RunningAggregate | AdjacentValue
    ) -> DataFrame:
        return subset.withColumns(
            {name: spec.over(spec.value, keys, order) for name, spec in columns.items()}
        )

    def block_scan(
        subset: DataFrame, **columns: RunningAggregate | AdjacentValue
    ) -> DataFrame:
        return _scan_in_blocks(subset, keys, order, columns)

    if fits_one_task(df):
        return steps(df, window_scan)
    df = materialize(df)
    is_hot_key = build_hot_key_predicate(df, keys)
    if is_hot_key is None:
        return steps(df, window_scan)
    return steps(df.filter(~is_hot_key), window_scan).unionByName(
        steps(df.filter(is_hot_key), block_scan)
    )


def _sort_with_ids(
    df: DataFrame, order: Sequence[str], drop_copies: bool = False
) -> DataFrame:
    """Sort by `order` and add an increasing `_id` that is consecutive within each partition (`_task`).

    Range partition boundaries come from a sample, so the result is materialized rather than recomputed.
    """
    partitioned = df.repartitionByRange(*order)
    sorted_df = (
        partitioned.dropDuplicates(list(order)) if drop_copies else partitioned
    ).sortWithinPartitions(*order)
    return materialize(
        sorted_df.withColumns(
            {"_task": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )


def _scan_in_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, RunningAggregate | AdjacentValue],
) -> DataFrame:
    # Wrap the key and block in one struct to make the join null-safe.
    join_key = struct(*keys, _BLOCK_COLUMN).alias("_part")
    block_id = expr(f"_id div {get_hot_key_threshold(df)}")
    blocks = (
        _sort_with_ids(df, [*keys, *order])
        .withColumn(_BLOCK_COLUMN, block_id)
        .drop("_task", "_id")
    )
    summaries = blocks.groupBy(*keys, _BLOCK_COLUMN).agg(
        *(spec.of_block(order).alias(name) for name, spec in columns.items())
    )
    cross_block_cols = [
        spec.over(col(name), keys, [_BLOCK_COLUMN]).alias(name)
        for name, spec in columns.items()
    ]
    # Fix the partition count: rows of one key compress so well that Spark would otherwise coalesce their blocks.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        blocks.select("*", join_key)
        .repartition(num_partitions, "_part")
        .withColumns(
            {
                name: spec.over(spec.value, ["_part"], order)
                for name, spec in columns.items()
            }
        )
        .join(
            summaries.select(join_key, struct(*cross_block_cols).alias("_far")), "_part"
        )
        .withColumns(
            {
                name: spec.merge(col(name), col("_far")[name])
                for name, spec in columns.items()
            }
        )
        .drop("_part", "_far", _BLOCK_COLUMN)
    )


def add_row_numbers(
    df: DataFrame,
    order: Sequence[str],
    name: str,
    keys: Sequence[str] = (),
    *,
    drop_copies: bool = False,
) -> DataFrame:
    """Add zero-based row numbers sorted by `order`, restarting for each value of `keys`.

    After one sort, each partition's ids only need an offset: the row count of the preceding partitions. With
    `drop_copies`, the same shuffle also deduplicates on `keys` and `order`.
    """
    sort_cols = [*keys, *order]
    if keys and fits_one_task(df):
        df = df.repartition(*keys).dropDuplicates(sort_cols) if drop_copies else df
        return df.withColumn(
            name,
            row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")
            - 1,
        )
    if (
        drop_copies
        and (is_hot_key := build_hot_key_predicate(df, sort_cols)) is not None
    ):
        df = df.filter(~is_hot_key).unionByName(
            df.filter(is_hot_key).dropDuplicates(sort_cols)
        )
    sorted_df = _sort_with_ids(df, sort_cols, drop_copies)
    join_key = struct(*keys, "_task").alias("_part")
    prior_partitions = (
        Window.partitionBy(*keys)
        .orderBy("_task")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sorted_df.groupBy(*keys, "_task")
        .agg(count("*").alias("rows"), F.min("_id").alias("first_id"))
        .select(
            join_key,
            (zeroifnull(F.sum("rows").over(prior_partitions)) - col("first_id")).alias(
                "_shift"
            ),
        )
    )
    joined = lookup_join(sorted_df.select("*", join_key), offsets, ["_part"], "inner")
    return joined.select(*df.columns, (col("_id") + col("_shift")).alias(name))


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    *,
    key: str,
    time: str,
    since: str,
    rank: Sequence[str],
    name: str,
) -> DataFrame:
    """Join each row to a version of its `key`, as the struct `name`; null if there is no match or the key is null.

    The match is the highest version by `rank` whose `since` is null, or at or before the row's `time`. Rows
    and versions are sorted together rather than joined pairwise, so the cost is linear in both.
    """
    value_cols = [column for column in versions.columns if column not in (key, *rank)]
    version_rows = versions.filter(col(key).isNotNull()).select(
        key, col(since).alias(time), struct(*rank, *value_cols).alias("_version")
    )
    timeline = df.unionByName(version_rows, allowMissingColumns=True).withColumns(
        {"_is_row": col("_version").isNull(), "_tie": monotonically_increasing_id()}
    )
    matched = scan(
        timeline,
        [key],
        [time, "_is_row", "_tie"],
        **{name: max_before(col("_version"))},
    )
    return matched.filter("_is_row").select(*df.columns, name)


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, **quantiles: float
) -> DataFrame:
    """Return nearest-rank quantiles per group: position ceil(quantile * n) of its n non-null values, ascending."""
    counts = df.filter(col(value).isNotNull()).groupBy(*keys, value).count()
    weight = col("count")
    ranked = scan(counts, keys, [value], lower=sum_before(weight))
    ranked = lookup_join(
        ranked, ranked.groupBy(*keys).agg(F.sum(weight).alias("total")), keys
    )
    cumulative_count = zeroifnull("lower") + weight
    return ranked.groupBy(*keys).agg(
        *(
            F.min(
                when(
                    cumulative_count >= col("total") * Decimal(str(quantile)),
                    col(value),
                )
            ).alias(name)
            for name, quantile in quantiles.items()
        )
    )
