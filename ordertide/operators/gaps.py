"""Gap detection in integer sequences without a global sort."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_set,
    element_at,
    inline,
    shiftrightunsigned,
    sort_array,
    struct,
)

# How many of a value's 64 bits each bucketing level consumes, least significant first.
_LEVEL_BITS = (11, 11, 14, 14, 14)
_SIGN_BIT = -(2**63)


def find_gaps(
    df: DataFrame, keys: Sequence[str], sequence_col: str, *detail_cols: str
) -> DataFrame:
    """Return one row per range of missing integers within a key, with the bounding rows as `below` and `above`.

    Values are bucketed hierarchically. Each level finds the gaps between a bucket's members and passes only its
    first and last row to the next level, so groups stay small regardless of how the values are distributed.
    Duplicate rows count once.
    """
    row = struct(sequence_col, *detail_cols)
    spans = df.select(
        *keys,
        col(sequence_col).bitwiseXOR(_SIGN_BIT).alias("range"),
        struct(row.alias("first"), row.alias("last")).alias("span"),
    )
    members, pairs_by_level = col("members"), []
    for bits in _LEVEL_BITS:
        grouped = spans.groupBy(*keys, shiftrightunsigned("range", bits).alias("range"))
        buckets = grouped.agg(sort_array(collect_set("span")).alias("members"))
        pairs = arrays_zip(
            members["last"].alias("below"),
            F.slice(members["first"], 2, 2**bits).alias("above"),
        )
        pairs_by_level.append(buckets.select(*keys, inline(pairs)))
        merged_span = struct(
            members[0]["first"].alias("first"),
            element_at(members, -1)["last"].alias("last"),
        )
        spans = buckets.select(*keys, "range", merged_span.alias("span"))

    low = col("below")[sequence_col]
    high = col("above")[sequence_col]
    gaps = reduce(DataFrame.union, pairs_by_level).filter(high > low + 1)
    return gaps.withColumns(
        {"gap_start": low + 1, "gap_end": high - 1, "missing": high - low - 1}
    )
