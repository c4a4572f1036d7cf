"""Stratified sampling with exact sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, row_number, struct

from ordertide.functions.draws import uniform
from ordertide.operators.skew import lookup_join

_BUCKETS = 65_536


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, downsample_factor: int, seed: int
) -> DataFrame:
    """Sample ceil(n / `downsample_factor`) of each stratum's n rows, adding n as `stratum_rows`.

    `key` must be unique. The rows with the lowest random values are selected. A histogram of those values identifies
    the buckets that contain them, so only these are shuffled and ranked, each separately. No stratum is fully sorted.
    """
    randomized = df.withColumns(
        {"_stratum": struct(*strata), "_draw": uniform(seed, "sample", key)}
    )
    randomized = randomized.withColumn("_bucket", floor(col("_draw") * _BUCKETS))
    bucket_keys = ["_stratum", "_bucket"]

    stratum_window = Window.partitionBy("_stratum")
    preceding_count = F.sum("count").over(stratum_window.orderBy("_bucket")) - col(
        "count"
    )
    quotas = (
        randomized.groupBy(*bucket_keys)
        .count()
        .withColumn("stratum_rows", F.sum("count").over(stratum_window))
        .withColumn(
            "_quota", ceil(col("stratum_rows") / downsample_factor) - preceding_count
        )
        .filter(col("_quota") > 0)
        .drop("count")
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("_draw", key)
    )
    ranked = lookup_join(randomized, quotas, bucket_keys, "inner").withColumn(
        "_place", rank_in_bucket
    )
    return ranked.filter(col("_place") <= col("_quota")).select(
        *df.columns, "stratum_rows"
    )
