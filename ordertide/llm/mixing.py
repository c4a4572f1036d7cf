"""Mix sources according to target weights, with exact word counts.

Each document gets a sampling key from a hash of its id. A source is repeated for as many full epochs as its budget
allows. The remaining budget is filled in key order, up to the document where the cumulative word count reaches it.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    spark_partition_id,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ordertide.llm.frames import unique_column_name, with_struct_fields
from ordertide.llm.words import split_words
from ordertide.operators.ordered import add_row_numbers, scan, sum_before
from ordertide.operators.skew import lookup_join
from ordertide.session import keeps_only_result, materialize

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    *,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add `size` (word count), `source_size`, the source's `target`, and `taken` (words sampled across all epochs).

    `weights` maps sources to weights; unlisted sources get 0. A sequence is instead assigned round-robin to the
    sources, sorted by name with nulls last. `budget` is the total number of words to sample and defaults to the corpus
    size. Each target is capped at `max_epochs` times the source size, and the excess is redistributed by weight.
    Each source's `taken` sums to its rounded target, regardless of row order or partitioning.

    A null source is treated as its own source, and null or empty text has size 0. Rows of a source with duplicate
    keys, including null, are sampled together: if the cutoff falls on them, the remaining budget is split in
    proportion to size, rounded down. Only keys and sizes are sorted; one cutoff per source is joined to the documents.

    Empty input gives empty output. Existing columns with the same names as the output columns are overwritten.
    """
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct(
        col(source).isNull().alias("is_null"), col(source).cast("string").alias("name")
    )
    sampling_key = struct(xxhash64(lit(seed), key).alias("hash"), col(key).alias("key"))
    word_count = F.size(split_words(col(text))).cast("long")
    units = docs.select(
        source_key.alias("origin"), sampling_key.alias("draw"), word_count.alias("size")
    )
    plans = _build_source_plans(units, weights, budget, max_epochs)

    source_key_col = unique_column_name(docs, "origin")
    plan_col = unique_column_name(docs, "plan")
    plans = plans.select(
        col("origin").alias(source_key_col), struct("*").alias(plan_col)
    )
    planned_docs = lookup_join(
        docs.withColumn(source_key_col, source_key),
        plans,
        [source_key_col],
        stored_table=True,
    )
    plan, size = col(plan_col), col("size")
    prorated_words = call_function(
        "div", size.cast("decimal(19)") * plan["cut_words"], plan["cut_size"]
    )
    partial_words = (
        when(sampling_key < plan["cut"], size)
        .when(sampling_key == plan["cut"], prorated_words)
        .otherwise(0)
    )
    columns = {
        "source_size": plan["source_size"],
        "target": plan["target"],
        "taken": plan["epochs"] * size + partial_words,
    }
    return (
        with_struct_fields(planned_docs, struct(word_count.alias("size")))
        .withColumns(columns)
        .drop(source_key_col, plan_col)
    )


def apply_mix_plan(planned_docs: DataFrame, text: str = "text") -> DataFrame:
    """Explode the output of `plan_mix` into one row per document and sampled `epoch` (0-based).

    The document at the budget cutoff is truncated after its last sampled word. Documents without words are dropped.
    """
    size, taken = col("size"), col("taken")
    epochs = sequence(lit(0), call_function("div", taken - 1, size).cast("int"))
    exploded = planned_docs.filter(taken > 0).withColumn("epoch", explode(epochs))
    word_limit = least(size, taken - col("epoch") * size).cast("int")
    word_end_pattern = lit(r"(?<=\S)(?=\s)")
    truncated_text = array_join(
        F.slice(split(col(text), word_end_pattern, word_limit + 1), 1, word_limit), ""
    )
    return exploded.withColumn(
        text, when(word_limit < size, truncated_text).otherwise(col(text))
    )


@keeps_only_result
def _build_source_plans(
    units: DataFrame, weights: Weights, budget: int | None, max_epochs: int
) -> DataFrame:
    """Return one row per `origin` in `units` with its target, number of full epochs and partial-epoch cutoff."""
    units = materialize(units)
    source_totals = materialize(
        units.groupBy("origin").agg(F.sum("size").alias("source_size"))
    )
    quotas = materialize(
        _with_quotas(
            materialize(_with_weights(source_totals, weights)), budget, max_epochs
        )
    )
    return quotas.join(_find_epoch_cutoffs(units, quotas), "origin", "left")


def _with_weights(source_totals: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and none below 0")
    if isinstance(weights, Mapping):
        cases = (
            when(col("origin.name").eqNullSafe(name), weight)
            for name, weight in zip(weights, values)
        )
        return source_totals.withColumn("weight", coalesce(*cases, lit(0.0)))
    round_robin_weight = lit(values)[(col("turn") % len(values)).cast("int")]
    return (
        add_row_numbers(source_totals, ["origin"], "turn")
        .withColumn("weight", round_robin_weight)
        .drop("turn")
    )


def _with_quotas(sources: DataFrame, budget: int | None, max_epochs: int) -> DataFrame:
    """Add each source's `target` and split it into full `epochs` and a remainder, `rest`.

    Uses water-filling: each target is min(cap, level * weight), with the level chosen so that the targets sum to the
    budget. Sources reach their caps in order of cap / weight. Assuming that a prefix of this order is capped never
    overestimates the level, and the correct prefix gives it exactly. The level is therefore the maximum over all
    prefixes, and no iteration is needed.
    """
    size = col("source_size")
    weight = col("weight")
    cap = max_epochs * size
    if budget is None:
        budget = sources.agg(F.sum(size)).first()[0] or 0
    active_sources = sources.filter(weight > 0).withColumn("fills_at", cap / weight)
    weight_after = replace(sum_before(weight), after=True)
    running_totals = scan(
        active_sources,
        [],
        ["fills_at", "origin"],
        capped=sum_before(cap),
        weight_after=weight_after,
    )
    candidate_level = (budget - zeroifnull("capped")) / (
        weight + zeroifnull("weight_after")
    )
    level = running_totals.agg(F.max(candidate_level)).first()[0] or 0.0

    target = least(cap.cast("double"), level * weight)
    target_words = F.round(target).cast("long")
    epoch_size = greatest(size, lit(1))
    return sources.withColumns(
        {
            "target": target,
            "epochs": call_function("div", target_words, epoch_size),
            "rest": target_words % epoch_size,
        }
    )


def _find_epoch_cutoffs(units: DataFrame, quotas: DataFrame) -> DataFrame:
    """Return the cutoff sampling key, its size and its remaining word budget for each source with a partial epoch.

    Range partitioning spreads every source, however large, over blocks of consecutive sampling keys. The block totals
    identify the block that contains the cutoff, and a running total within that block finds the key.
    """
    key_totals = units.groupBy("origin", "draw").agg(F.sum("size").alias("size"))
    # Range boundaries come from a sample, so materialize the blocks rather than computing them twice.
    blocks = materialize(
        key_totals.repartitionByRange("origin", "draw").withColumn(
            "block", spark_partition_id()
        )
    )
    block_totals = blocks.groupBy("origin", "block").agg(F.sum("size").alias("size"))
    cutoff_blocks = _find_cutoff_rows(
        block_totals.join(quotas.select("origin", "rest"), "origin"), "block"
    ).drop("size")
    cutoff_keys = _find_cutoff_rows(
        lookup_join(blocks, cutoff_blocks, ["origin", "block"], "inner"), "draw"
    )
    return cutoff_keys.selectExpr(
        "origin", "draw AS cut", "size AS cut_size", "rest AS cut_words"
    )


def _find_cutoff_rows(df: DataFrame, order_by: str) -> DataFrame:
    """Return each source's row where cumulative `size` reaches `rest`, with preceding rows deducted from `rest`."""
    preceding_window = (
        Window.partitionBy("origin")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining = col("rest") - zeroifnull(F.sum("size").over(preceding_window))
    return df.withColumn("rest", remaining).filter(col("rest").between(1, col("size")))
