"""Column expressions for amounts, business keys, document ids, defaults and string length limits."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    format_string,
    length,
    lit,
    regexp_extract,
    rtrim,
    substring,
    when,
)

from ordertide.functions.json import FINITE_NUMBER
from ordertide.functions.times import epoch_seconds
from ordertide.schemas import MONEY, MONEY_TOTAL


def readable_amount(text: Column) -> Column:
    """Parse `text` as an amount, rounded half away from zero to cents. Return null if invalid or out of range."""
    # Check the magnitude first, because decimal rounding of a number like 1e-999999999 would hang.
    magnitude = F.abs(text.try_cast("double"))
    amount = when(magnitude < 0.001, lit(0).cast(MONEY)).when(
        magnitude < 1e9, text.try_cast(MONEY)
    )
    return when(text.rlike(rf"^{FINITE_NUMBER}\z"), amount)


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of an amount column, or 0 if it has no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def order_number(order_id: Column) -> Column:
    """Extract the second hyphen-delimited segment of an order id as a number. Return null if missing or invalid."""
    return regexp_extract(order_id, r"^[^-]*- *([0-9]{1,18}) *(?:-|\z)", 1).try_cast(
        "long"
    )


def business_key(prefix: str, number: Column) -> Column:
    return concat(lit(prefix), number.cast("string"))


def generate_document_id(
    created_at: Column, write_number: int, serial: Column
) -> Column:
    """Generate a 24-digit hex document id that sorts by creation time.

    `serial` distinguishes documents within a write, and `write_number` distinguishes writes within a second.
    """
    return format_string(
        "%08x%016x", epoch_seconds(created_at), serial.bitwiseXOR(write_number << 40)
    )


def is_absent(field_name: str) -> Column:
    """Check whether `field_name` is missing from a stored document or decoded payload."""
    return array_contains("absent_fields", field_name).eqNullSafe(True)


def column_or_default(field_name: str, default: str | int | None) -> Column:
    """Return a stored document's field, or `default` if it is missing. Explicit nulls are preserved."""
    return when(is_absent(field_name), lit(default)).otherwise(col(field_name))


def exceeds_varchar_width(text: Column, width: int) -> Column:
    """Check whether `text` is too long for a SQL VARCHAR of `width`, ignoring trailing spaces as SQL does."""
    return (length(rtrim(text)) > width).eqNullSafe(True)


def truncate_text(text: Column, width: int) -> Column:
    return substring(text, 1, width)
