"""Tests that compare the generic operators with brute-force results on data with a hot key and null keys."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from ordertide.operators import ordered
from ordertide.operators import markov
from ordertide.operators.components import connected_components
from ordertide.operators.gaps import find_gaps
from ordertide.operators.markov import reach_probabilities
from ordertide.operators.sampling import stratified_sample
from ordertide.operators.skew import HOT_KEY_ROWS_CONF, lookup_join
from tests.support import to_multiset, collect_dicts, make_df, collect_by_key

SCHEMA = "key string, time long, value long"


def generate_skewed_rows(count: int = 300, seed: int = 0) -> list[tuple]:
    rng = random.Random(seed)
    keys = [rng.choice(["hot", None, f"k{rng.randrange(40)}"]) for _ in range(count)]
    times = rng.sample(range(3 * count), count)
    return [
        (key, time, rng.choice([None, *range(20)])) for key, time in zip(keys, times)
    ]


def group_by_key(rows: list[tuple]) -> dict[str, list[tuple]]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1]):
        groups[row[0]].append(row)
    return groups


def test_scan_matches_sequential_scan_per_key(spark, either_scale):
    rows = generate_skewed_rows()
    value_col = col("value")
    expected = []
    for group in group_by_key(rows).values():
        times = [None, *(row[1] for row in group), None]
        for index, row in enumerate(group):
            before, after = (
                [r[2] for r in frame if r[2] is not None]
                for frame in (group[:index], group[index + 1 :])
            )
            aggregates = (
                max(before, default=None),
                min(after, default=None),
                sum(before) if before else None,
            )
            expected.append((*row, times[index], times[index + 2], *aggregates))

    scanned_df = ordered.scan(
        make_df(spark, rows, SCHEMA),
        ["key"],
        ["time"],
        before=ordered.previous("time"),
        after=ordered.lead_struct("time"),
        highest=ordered.max_before(value_col),
        lowest=ordered.min_after(value_col),
        total=ordered.sum_before(value_col),
    )
    assert to_multiset(
        scanned_df.withColumns(
            {name: col(f"{name}.time") for name in ("before", "after")}
        )
    ) == to_multiset(expected)


@pytest.mark.parametrize("operator", ["scan", "lookup"])
def test_hot_key_is_distributed_across_partitions(spark, as_if_huge, operator):
    spark.conf.set(HOT_KEY_ROWS_CONF, "1000")
    df = spark.range(40_000, numPartitions=8).withColumn(
        "key", col("id") * (col("id") % 2)
    )
    lookup_df = spark.range(40_000).select(
        col("id").alias("key"), lit(1).alias("before")
    )
    if operator == "scan":
        result_df = ordered.scan(df, ["key"], ["id"], before=ordered.previous("id"))
    else:
        result_df = lookup_join(df, lookup_df, ["key"])
    rows = result_df.select(
        "key", "before", spark_partition_id().alias("task")
    ).collect()
    assert (
        max(Counter(row.task for row in rows if row.key == 0).values()) <= 20_000 * 0.35
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, as_if_huge, how):
    df = make_df(spark, generate_skewed_rows(), SCHEMA)
    lookup_df = make_df(
        spark,
        [("hot", 1), (None, 2), ("k1", 3), ("unused", 4)],
        "key string, found long",
    )
    assert to_multiset(lookup_join(df, lookup_df, ["key"], how)) == to_multiset(
        df.join(lookup_df, "key", how)
    )


def test_rows_are_numbered_without_gaps(spark, either_scale):
    rows = generate_skewed_rows()
    expected_per_key = [
        (*row, number)
        for group in group_by_key(rows).values()
        for number, row in enumerate(group)
    ]
    expected_global = [
        (*row, number)
        for number, row in enumerate(sorted(rows, key=lambda row: row[1]))
    ]
    assert to_multiset(
        ordered.add_row_numbers(
            make_df(spark, rows, SCHEMA), ["time"], "n", keys=["key"]
        )
    ) == to_multiset(expected_per_key)
    assert to_multiset(
        ordered.add_row_numbers(make_df(spark, rows, SCHEMA), ["time"], "n")
    ) == to_multiset(expected_global)


def test_as_of_join_selects_latest_version_at_or_before_event_time(spark, either_scale):
    rows = generate_skewed_rows()
    versions = generate_skewed_rows(seed=1)
    join_inputs = make_df(spark, rows, SCHEMA), make_df(spark, versions, SCHEMA)
    joined_df = ordered.as_of_join(
        *join_inputs, key="key", time="time", since="time", rank=["time"], name="v"
    )
    expected = [
        (
            time,
            max(
                (
                    v[1]
                    for v in versions
                    if key is not None and v[0] == key and v[1] <= time
                ),
                default=None,
            ),
        )
        for key, time, _ in rows
    ]
    assert to_multiset(
        joined_df.select("time", col("v.time").alias("since"))
    ) == to_multiset(expected)


def test_finds_gaps_within_and_between_ranges(spark):
    numbers = sorted(
        {
            *range(4090, 4100),
            8191,
            8193,
            12287,
            12288,
            -5,
            10**17,
            *range(20_000, 90_000, 1_001),
        }
    )
    gaps_df = find_gaps(make_df(spark, [(n,) for n in numbers * 2], "n long"), [], "n")
    expected = [
        (low + 1, high - 1, high - low - 1)
        for low, high in pairwise(numbers)
        if high > low + 1
    ]
    assert to_multiset(
        gaps_df.select("gap_start", "gap_end", "missing")
    ) == to_multiset(expected)


def test_quantiles_are_exact(spark, either_scale):
    rows = [row for row in generate_skewed_rows() if row[0]] + [
        ("ten", n, n) for n in range(1, 11)
    ]
    expected = []
    for key, group in group_by_key(rows).items():
        if values := sorted(row[2] for row in group if row[2] is not None):
            expected.append(
                (
                    key,
                    *(
                        values[math.ceil(Fraction(q, 10) * len(values)) - 1]
                        for q in (5, 7)
                    ),
                )
            )
    assert to_multiset(
        ordered.exact_quantiles(
            make_df(spark, rows, SCHEMA), ["key"], "value", a=0.5, b=0.7
        )
    ) == to_multiset(expected)


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(0).sample(range(100, 164), 64)
    edges = [
        *pairwise(chain),
        *((50, n) for n in range(20, 40)),
        (1, 2),
        (2, 3),
        (3, 1),
        (2, 1),
        (7, 7),
    ]
    expected = {
        **dict.fromkeys(chain, 100),
        **dict.fromkeys([50, *range(20, 40)], 20),
        1: 1,
        2: 1,
        3: 1,
    }
    assert to_multiset(
        connected_components(make_df(spark, edges, "a long, b long"))
    ) == to_multiset(expected.items())


def test_long_markov_chain_with_high_weight_cycles_is_solved_in_few_iterations(
    spark, monkeypatch
):
    length = 1_500
    bypass_calls = []
    original_bypass = markov._bypass
    symmetric_walk = [
        (f"s{n}", f"s{n + step}", 7) for n in range(1, length) for step in (-1, 1)
    ]
    cycle = [
        ("a", "b", 10**9),
        ("b", "a", 10**9),
        ("a", "a", 10**12),
        ("a", "lost", 1),
        ("a", f"s{length}", 3),
    ]
    monkeypatch.setattr(
        markov,
        "_bypass",
        lambda *args: bypass_calls.append(1) or original_bypass(*args),
    )
    transitions_df = make_df(
        spark, symmetric_walk + cycle, "s string, t string, w long"
    )
    probabilities = dict(
        reach_probabilities(transitions_df, f"s{length}")
        .select("state", "probability")
        .collect()
    )
    assert probabilities == pytest.approx(
        {f"s{n}": n / length for n in range(length + 1)}
        | {"a": 0.75, "b": 0.75, "lost": 0}
    )
    assert len(bypass_calls) <= 25


def test_reach_probabilities_match_transition_matrix_power(spark, either_scale):
    transitions = [
        *[
            ("a", "b", 9000),
            ("a", "lost", 1000),
            ("b", "a", 1),
            ("b", "goal", 8999),
            ("b", "x", 1000),
        ],
        *[("x", "y", 1), ("y", "x", 1), ("goal", "a", 5)],
    ]
    states = ["a", "b", "x", "y", "lost", "goal"]
    weights = np.diag([0, 0, 0, 0, 1.0, 1.0])
    for source, target, weight in transitions[:-1]:
        weights[states.index(source), states.index(target)] = weight
    expected = np.linalg.matrix_power(
        weights / weights.sum(axis=1, keepdims=True), 1000
    )[:, -1]

    transitions_df = make_df(spark, transitions, "s string, t string, w long")
    result = collect_by_key(reach_probabilities(transitions_df, "goal"), "state")
    assert [result[state]["probability"] for state in states] == pytest.approx(
        expected, rel=1e-12, abs=0
    )
    assert [result[state]["moves_out"] for state in states] == [
        10_000,
        10_000,
        1,
        1,
        0,
        5,
    ]


def test_stratified_sample_has_exact_sizes_and_is_uniform_and_partition_independent(
    spark, either_scale
):
    id_col = col("id")
    stratum = when(id_col <= 40_000, "large").when(id_col == 40_001, "single")
    df = spark.range(40_102).select(
        stratum.alias("s"), id_col.cast("string").alias("id"), id_col.alias("n")
    )
    sample = collect_dicts(stratified_sample(df, ["s"], "id", 100, seed=1))

    sample_sizes = Counter((row["s"], row["stratum_rows"]) for row in sample)
    assert sample_sizes == {("large", 40_001): 401, (None, 100): 1, ("single", 1): 1}
    assert abs(
        sum(row["n"] < 20_000 for row in sample if row["s"] == "large") - 200
    ) <= 2.5 * math.sqrt(401)
    assert to_multiset(
        stratified_sample(df.repartition(5), ["s"], "id", 100, seed=1)
    ) == to_multiset(sample)
    assert to_multiset(stratified_sample(df, ["s"], "id", 100, seed=2)) != to_multiset(
        sample
    )
