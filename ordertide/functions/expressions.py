"""Small combinators for building column expressions."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    lit,
    map_from_arrays,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    # Aggregating an empty array passes the initial value to the finish function without duplicating the expression.
    return aggregate(array(), value, lambda acc, _: acc, body)


def map_lookup(key: Column, mapping: Mapping) -> Column:
    """Look up `key` in a small constant `mapping`, returning null if it is missing."""
    if not mapping:
        return lit(None)
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))[key]


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def first_true_name(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    return coalesce(*(when(cond, name) for name, cond in conditions.items()))


def all_true_names(**conditions: Column) -> Column:
    """Return the names of all true conditions as an array, in argument order."""
    empty_array = array().cast("array<string>")
    return concat(
        *(
            when(cond, lit([name])).otherwise(empty_array)
            for name, cond in conditions.items()
        )
    )
