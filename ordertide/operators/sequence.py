"""Event sequences, which define the order in which the warehouse applies events.

Each warehouse row stores the sequences of its first and last event. Merging by sequence is idempotent and
produces the same table regardless of how events are batched or the order in which batches arrive.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, zeroifnull

from ordertide.operators.merge import collapse_upserts
from ordertide.schemas import (
    ARRIVAL_ORDER,
    LONG,
    INSERT_ONLY_COLUMNS,
    TIMESTAMP,
    struct_of,
)

# Sequences sort by generation first. A revision identifies a repair to the row written by an event.
# Null sequences, such as those of the table's initial rows, sort before all others.
SEQUENCE = struct_of(
    generation=LONG,
    appended_at=TIMESTAMP,
    partition_id=LONG,
    record_offset=LONG,
    revision=LONG,
)

FIRST_EVENT_COLUMNS = [*INSERT_ONLY_COLUMNS, "first_sequence"]

SequenceBuilder = Callable[[int], Column]


def _build_sequence(**values: Column) -> Column:
    return struct(
        *(
            values.get(field.name, lit(None)).cast(field.dataType).alias(field.name)
            for field in SEQUENCE
        )
    )


def by_arrival(generation: int) -> Column:
    """Build a sequence that orders topic records by arrival at the broker."""
    return _build_sequence(
        generation=lit(generation), **{name: col(name) for name in ARRIVAL_ORDER}
    )


def by_change_id(generation: int) -> Column:
    """Build a sequence that orders CDC records by change feed position, even across topic partitions."""
    return _build_sequence(generation=lit(generation), record_offset=col("change_id"))


def next_revision(sequence: Column) -> Column:
    """Increment the revision of `sequence`, so that it sorts after its event but before the next event."""
    values = {name: sequence[name] for name in SEQUENCE.fieldNames()}
    return _build_sequence(
        **values | {"revision": zeroifnull(sequence["revision"]) + 1}
    )


def aggregate_net_changes(
    events: DataFrame, *aggregates: Column, keys: Sequence[str] = ("order_id",)
) -> DataFrame:
    """Collapse events into one row per order, including their `first_sequence` and `last_sequence`."""
    sequenced = events.withColumn("first_sequence", col("sequence")).withColumnRenamed(
        "sequence", "last_sequence"
    )
    return collapse_upserts(
        sequenced,
        keys,
        FIRST_EVENT_COLUMNS,
        ["first_sequence"],
        ["last_sequence"],
        *aggregates
    )
