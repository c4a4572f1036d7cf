"""Validation that classifies each topic record as accepted, filtered, or rejected with a reason.

Events are validated individually before merging, so an invalid event never overrides a valid one for the same order.
"""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, when

from ordertide.functions.expressions import any_of, first_true_name
from ordertide.functions.values import truncate_text, exceeds_varchar_width
from ordertide.operators.customers import with_customer
from ordertide.operators.events import (
    EVENT_COLUMNS,
    PARSE_ERROR_COLUMNS,
    flatten_payload,
    is_loaded_operation,
)
from ordertide.operators.messages import decode_records, has_payload, payload
from ordertide.operators.skew import fits_broadcast, prefilter
from ordertide.schemas import ORDER_FIELDS, REQUIRED_COLUMNS, MAX_LENGTHS

ACCEPTED = "accepted"
FILTERED_OUTCOMES = ("other_operation", "empty_payload")

# Maps each rejection reason to the stage that detects it, in the order the checks run.
REJECT_STAGES = {
    "bad_encoding": "parse",
    "bad_json": "parse",
    "no_operation": "parse",
    "bad_payload": "enrich",
    "missing_value": "write",
    "too_long": "write",
    "bad_amount": "write",
    "bad_time": "write",
}

# Adds customer_name and customer_tier to events, from a table with customer_id, name and tier.
Enrichment = Callable[[DataFrame, DataFrame], DataFrame]


def look_up_customers(events: DataFrame, customers: DataFrame) -> DataFrame:
    will_shuffle = not fits_broadcast(
        customers.select("document_id", "customer_id", "name", "tier")
    )
    if will_shuffle and "msg_value" in events.columns:
        events = prune_raw_bytes(events, customers)
    return with_customer(events, customers)


def is_accepted() -> Column:
    return col("outcome") == ACCEPTED


def is_rejected() -> Column:
    return col("outcome").isin(*REJECT_STAGES)


def check_constraints(
    events: DataFrame, prior_outcome: Column | None = None
) -> DataFrame:
    """Check enriched events against the warehouse constraints, set their `outcome`, and truncate excess spaces.

    A non-null `prior_outcome` takes precedence. Strings that fail the length check are not truncated.
    """
    outcome = (
        _constraint_outcome()
        if prior_outcome is None
        else coalesce(prior_outcome, _constraint_outcome())
    )
    truncated_columns = {
        name: when(exceeds_varchar_width(col(name), width), col(name)).otherwise(
            truncate_text(col(name), width)
        )
        for name, width in MAX_LENGTHS.items()
    }
    return events.withColumns({"outcome": outcome, **truncated_columns})


@cache
def _constraint_outcome() -> Column:
    missing_checks = {name: col(name).isNull() for name in REQUIRED_COLUMNS}
    missing_checks["amount"] &= ~col(PARSE_ERROR_COLUMNS["amount"])
    return first_true_name(
        missing_value=any_of(missing_checks.values()),
        too_long=any_of(
            exceeds_varchar_width(col(name), width)
            for name, width in MAX_LENGTHS.items()
        ),
        bad_amount=col(PARSE_ERROR_COLUMNS["amount"]),
        bad_time=col(PARSE_ERROR_COLUMNS["created_at"])
        | col(PARSE_ERROR_COLUMNS["updated_at"]),
        accepted=lit(True),
    )


def validate_records(
    records: DataFrame,
    customers: DataFrame,
    *,
    enrich: Enrichment = look_up_customers,
    extra_fields: Sequence[str] = (),
    keep_bytes: bool = True,
) -> DataFrame:
    """Return every row of `records` with its `outcome` and, for events, the values the warehouse would store.

    The outcome is ACCEPTED, one of FILTERED_OUTCOMES, or a key of REJECT_STAGES. The payload's `extra_fields` are
    returned as strings in the `extra_values` array. With `keep_bytes`, rejected rows retain their `msg_value`.
    """
    precheck_outcome = coalesce(
        col("parse_fault"),
        first_true_name(
            other_operation=~is_loaded_operation(),
            bad_payload=~col("data_type").isin("object", "null", "absent"),
            empty_payload=~has_payload(),
        ),
    )
    events = flatten_payload(
        decode_records(records, [*ORDER_FIELDS, *extra_fields])
    ).select(
        *records.columns,
        *EVENT_COLUMNS,
        *PARSE_ERROR_COLUMNS.values(),
        array(*map(payload, extra_fields)).cast("array<string>").alias("extra_values"),
        precheck_outcome.alias("outcome"),
    )
    if not keep_bytes:
        events = events.drop("msg_value")
    return check_constraints(enrich(events, customers), col("outcome")).drop(
        *PARSE_ERROR_COLUMNS.values()
    )


def prune_raw_bytes(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Null out the raw bytes of events that cannot be rejected, before a shuffle join with customers.

    An otherwise valid event fails only if its customer's name or tier is too long, which is rare.
    """
    is_too_long = exceeds_varchar_width(
        col("name"), MAX_LENGTHS["customer_name"]
    ) | exceeds_varchar_width(col("tier"), MAX_LENGTHS["customer_tier"])
    flagged = prefilter(events, customers.filter(is_too_long), ["customer_id"], "left")

    customer_placeholders = dict.fromkeys(["customer_name", "customer_tier"], lit(""))
    may_fail = col("_wanted") | coalesce("outcome", _constraint_outcome()).isin(
        *REJECT_STAGES
    )
    pruned = flagged.withColumns(customer_placeholders).withColumn(
        "msg_value", when(may_fail, col("msg_value"))
    )
    return pruned.select(*events.columns)
