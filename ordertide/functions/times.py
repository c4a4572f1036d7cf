"""Timestamp helpers. All timestamps are timezone-naive UTC, independent of the session and system time zones."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, replace, rpad, trunc, when

from ordertide.schemas import TIMESTAMP

_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?\z"
_LENGTH_WITH_FRACTION = len("2024-01-31 23:59:59.000001")


def timestamp_literal(dt: datetime) -> Column:
    """Convert `dt` to a timestamp literal. Naive datetimes are assumed to be UTC."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return lit(dt.isoformat()).cast(TIMESTAMP)


def now(clock: datetime | None) -> Column:
    """Return the processing timestamp: a fixed `clock` for reproducible runs, otherwise the current time."""
    return timestamp_literal(clock or datetime.now(UTC))


def in_time_range(time: Column, start: datetime, end: datetime) -> Column:
    """Check whether `time` is between `start` (inclusive) and `end` (exclusive)."""
    return (time >= timestamp_literal(start)) & (time < timestamp_literal(end))


def readable_time(text: Column) -> Column:
    """Parse a `YYYY-MM-DD hh:mm:ss[.ffffff]` timestamp with a space or T separator. Return null if invalid."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast(TIMESTAMP))


def time_text(time: Column, separator: str = " ") -> Column:
    """Format `time` for messages, with six fractional digits, or none if the fraction is zero."""
    text = replace(time.cast("string"), lit(" "), lit(separator))
    return when(text.contains("."), rpad(text, _LENGTH_WITH_FRACTION, "0")).otherwise(
        text
    )


def micros_between(start: Column, end: Column) -> Column:
    return ((end - start).cast("decimal(19, 6)") * 1_000_000).cast("long")


def epoch_seconds(time: Column) -> Column:
    return floor(
        (time - timestamp_literal(datetime(1970, 1, 1))).cast("decimal(19, 6)")
    ).cast("long")


def week_start(time: Column) -> Column:
    """Return the Monday of the week containing `time`."""
    return trunc(time.cast("date"), "week")


def month_start(time: Column) -> Column:
    return trunc(time.cast("date"), "month")
