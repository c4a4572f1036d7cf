"""Size estimates and skew-aware joins that stay parallel in the presence of hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, lit, pmod, xxhash64

from ordertide.session import materialize

# Session config: a key with more rows than this is considered hot, meaning too large for a single task.
HOT_KEY_ROWS_CONF = "spark.ordertide.heavyKeyRows"
_DEFAULT_HOT_KEY_ROWS = 50_000
_TYPICAL_ROW_BYTES = 64

# Only the most frequent keys are split. Any other key has under 1/10,000 of the rows and takes the regular path.
_MAX_HOT_KEYS = 10_000
_MAX_HOT_KEY_BROADCAST_BYTES = 2**26
# Hot keys are detected by sampling. This is the expected number of sampled rows for a key at the threshold.
_SAMPLED_ROWS_PER_HOT_KEY = 100

# A key set is broadcast as at most this many integers, regardless of key cardinality or length.
_HASH_SLOTS = 2**22


def estimate_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by `explain("cost")`, without triggering a job."""
    return _get_plan_bytes(df._jdf.queryExecution().optimizedPlan())


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total estimated size of the leaf nodes in the query plan of `df`."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(_get_plan_bytes(leaves.apply(index)) for index in range(leaves.size()))


def _get_plan_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `rows` is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    return estimate_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def get_hot_key_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS)))


def fits_one_task(df: DataFrame) -> bool:
    """Return whether `df` is small enough for a single task, so that hot key detection can be skipped.

    Input size is also checked, because Spark greatly underestimates a few columns parsed from wide rows.
    """
    return (
        max(estimate_bytes(df), estimate_input_bytes(df))
        <= get_hot_key_threshold(df) * _TYPICAL_ROW_BYTES
    )


def build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate that matches the hot keys of `df`, or None if there are none.

    Keys are sampled and counted by hash, which bounds the data shuffled and collected. Misclassifying a key near
    the threshold only changes its execution path and does not affect correctness.
    """
    key_hash = xxhash64(*keys) if keys else lit(0)
    sample_fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / get_hot_key_threshold(df))
    counts = (
        df.select(key_hash.alias("key_hash"))
        .sample(sample_fraction, seed=0)
        .groupBy("key_hash")
        .count()
    )
    counts = counts.filter(col("count") > sample_fraction * get_hot_key_threshold(df))
    hot_keys = counts.orderBy(desc("count")).limit(_MAX_HOT_KEYS).collect()
    return key_hash.isin([row.key_hash for row in hot_keys]) if hot_keys else None


def prefilter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Return the rows whose keys may be in `keys_df`, with possible false positives but no false negatives.

    Keys are compared by hash slot, so `df` is not shuffled and the broadcast size is bounded. With left_anti,
    return the complement. With left, return all rows and set `_wanted` to true on possible matches.
    """
    slot = pmod(xxhash64(*keys), _HASH_SLOTS).alias("_slot")
    slots = keys_df.select(slot).distinct().withColumn("_wanted", lit(True))
    return df.select("*", slot).join(broadcast(slots), "_slot", how).drop("_slot")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    costly_rows: bool = False,
    stored_table: bool = False,
) -> DataFrame:
    """Join `df` to `lookup_df`, which must have one row per key. `how` is left, inner, left_semi or left_anti.

    A small lookup table is broadcast. With a large one, regular keys use a shuffle join, while hot keys use a
    broadcast join against only their matching lookup rows. This reads `df` three times; set `costly_rows` to
    materialize it once. Set `stored_table` if `lookup_df` is a plain table scan.
    """
    keys = list(keys)
    can_broadcast = fits_broadcast(lookup_df)
    if not can_broadcast and not stored_table:
        # Estimates ignore how much filters and aggregates shrink a table, so measure it before ruling out a broadcast.
        lookup_df = materialize(lookup_df)
        can_broadcast = fits_broadcast(lookup_df)
    if can_broadcast:
        return df.join(broadcast(lookup_df), keys, how)

    if costly_rows:
        df = materialize(df)
    is_hot_key = build_hot_key_predicate(df, keys)
    if is_hot_key is None:
        return df.join(lookup_df, keys, how)
    regular_joined = df.filter(~is_hot_key).join(lookup_df, keys, how)
    hot_lookup = lookup_df.filter(is_hot_key)
    if estimate_bytes(hot_lookup) > _MAX_HOT_KEY_BROADCAST_BYTES:
        hot_lookup = materialize(hot_lookup)
    # If even the hot keys' lookup rows are too large to broadcast, rely on AQE to split the skewed join.
    hot_lookup = (
        broadcast(hot_lookup)
        if estimate_bytes(hot_lookup) <= _MAX_HOT_KEY_BROADCAST_BYTES
        else hot_lookup
    )
    return regular_joined.unionByName(df.filter(is_hot_key).join(hot_lookup, keys, how))
