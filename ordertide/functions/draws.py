"""Deterministic random values derived from a seed and the row's key.

Unlike `rand(seed)`, these are stable across repartitioning and task retries.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    element_at,
    floor,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

_MANTISSA_BITS = 53


def uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniform random value in [0, 1). Different salts give independent draws."""
    hashed = xxhash64(lit(seed).cast("long"), lit(salt), *key_cols)
    return shiftrightunsigned(hashed, 64 - _MANTISSA_BITS) / float(2**_MANTISSA_BITS)


def uniform_int(draw: Column, low: int, high: int) -> Column:
    """Map a uniform draw to an integer between `low` and `high`, inclusive."""
    return (low + floor(draw * (high - low + 1))).cast("int")


def choice(draw: Column, options: Sequence[str]) -> Column:
    return element_at(lit(list(options)), uniform_int(draw, 1, len(options)))


def weighted_choice(draw: Column, weights: Mapping[str, float]) -> Column:
    *others, last = weights
    scaled_draw = draw * sum(weights.values())
    cases = [
        when(scaled_draw < bound, option)
        for option, bound in zip(others, accumulate(weights.values()))
    ]
    return coalesce(*cases, lit(last))
