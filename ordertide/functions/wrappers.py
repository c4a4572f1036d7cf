"""Helpers for the store's Extended JSON, which wraps ids as `{"$oid": ...}` and dates as `{"$date": ...}`."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    exists,
    isnull,
    lit,
    make_dt_interval,
    regexp_extract,
    regexp_replace,
    split,
    transform,
    when,
)

from ordertide.functions.expressions import let
from ordertide.functions.times import timestamp_literal, readable_time, time_text

# In valid JSON these can't match inside a string, where quotes are escaped.
_WRAPPER_KEY_PATTERN = r'\s*"\$(?:oid|date)"\s*:'
_OID_PATTERN = r'\{\s*"\$oid"\s*:\s*"([0-9a-fA-F]{24})"\s*\}'
_ISO_DATE_PATTERN = r'\{\s*"\$date"\s*:\s*"([-0-9T:.]+)Z"\s*\}'
_EPOCH_DATE_PATTERN = (
    r'\{\s*"\$date"\s*:\s*\{\s*"\$numberLong"\s*:\s*"(-?[0-9]{1,15})"\s*\}\s*\}'
)


def parse_date_wrapper(text: Column) -> Column:
    """Parse the `$date` wrapper (ISO UTC or epoch milliseconds) at the start of `text`; null if there is none."""
    millis = regexp_extract(text, rf"\A{_EPOCH_DATE_PATTERN}", 1).try_cast(
        "decimal(15, 0)"
    )
    epoch_timestamp = timestamp_literal(datetime(1970, 1, 1)) + make_dt_interval(
        secs=millis / 1_000
    )
    return coalesce(
        readable_time(regexp_extract(text, rf"\A{_ISO_DATE_PATTERN}", 1)),
        epoch_timestamp,
    )


def unwrap_extended_json(text: Column) -> Column:
    """Replace each wrapper in `text`, at any depth, with its message-format string; null if any is malformed."""

    def unwrap_segment(segment: Column) -> Column:
        oid = regexp_extract(segment, rf"\A{_OID_PATTERN}", 1)
        value = when(oid != "", oid).otherwise(
            let(parse_date_wrapper(segment), lambda time: time_text(time))
        )
        rest = regexp_replace(
            segment,
            rf"\A(?:{_OID_PATTERN}|{_ISO_DATE_PATTERN}|{_EPOCH_DATE_PATTERN})",
            "",
        )
        return when(
            segment.rlike(rf"\A[{{,]{_WRAPPER_KEY_PATTERN}"),
            concat(lit('"'), value, lit('"'), rest),
        ).otherwise(segment)

    segments = transform(
        split(text, rf"(?=[{{,]{_WRAPPER_KEY_PATTERN})"), unwrap_segment
    )
    return let(
        segments,
        lambda unwrapped: when(~exists(unwrapped, isnull), array_join(unwrapped, "")),
    )
