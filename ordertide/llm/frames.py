"""DataFrame helpers shared by several operators."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode_outer, xxhash64


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of `struct_col` as a column, replacing any column with the same name.

    The struct passes through a generator, so Spark evaluates it once instead of inlining it into downstream filters.
    """
    temp_col = unique_column_name(df, "record")
    struct_df = df.withColumn(temp_col, explode_outer(array(struct_col)))
    return flatten_struct(struct_df, temp_col)


def flatten_struct(df: DataFrame, column_name: str) -> DataFrame:
    """Replace the struct `column_name` with its fields, overwriting any columns with the same names."""
    fields = df.schema[column_name].dataType.names
    return df.withColumns({field: col(column_name)[field] for field in fields}).drop(
        column_name
    )


def deterministic_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample up to `limit` distinct rows by row hash, so the result is reproducible across runs."""
    return df.distinct().orderBy(xxhash64(*df.columns)).limit(limit)


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_cols: Sequence[str],
    limit: int,
    key: str,
    text: str,
) -> DataFrame:
    """Sample up to `limit` documents with no nulls in `label_cols`, returning `text` and a 0/1 `labels` array.

    Duplicate keys are resolved by taking the maximum text and the maximum label array.
    """
    label_array = array(*(col(name).cast("boolean").cast("int") for name in label_cols))
    valid_labels = labels.dropna(subset=[key, *label_cols]).select(
        col(key).alias("key"), label_array.alias("labels")
    )
    texts = docs.select(col(key).alias("key"), col(text).alias("text")).dropna()
    sampled = texts.join(broadcast(deterministic_sample(valid_labels, limit)), "key")
    return (
        sampled.groupBy("key")
        .agg(F.max("text").alias("text"), F.max("labels").alias("labels"))
        .drop("key")
    )


def threshold_as_fraction(value: float) -> Fraction:
    """Convert `value` to a fraction, so a similarity exactly at the threshold isn't lost to rounding."""
    if not 0 < value <= 1:
        raise ValueError(
            f"A similarity threshold must be above 0 and at most 1, not {value}"
        )
    return Fraction(value).limit_denominator(10_000)


def meets_jaccard_threshold(overlap, size_sum, least: Fraction):
    """Check whether two sets have a Jaccard similarity >= `least`, given their `overlap` and the sum of their sizes.

    Accepts either NumPy arrays or Spark columns of 64-bit integers.
    """
    return overlap * (least.denominator + least.numerator) >= size_sum * least.numerator
