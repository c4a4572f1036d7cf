from datetime import datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql.functions import col

from ordertide.functions.times import (
    micros_between,
    timestamp_literal,
    readable_time,
    time_text,
    week_start,
)
from ordertide.functions.values import (
    exceeds_varchar_width,
    order_number,
    readable_amount,
)
from ordertide.operators.events import snapshot_events
from ordertide.schemas import ORDER_DOCUMENT_SCHEMA
from tests.support import make_df

# This timestamp falls in the daylight saving gap of the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)


def evaluate_column_function(
    spark, column_function, inputs, data_type="string"
) -> dict:
    input_df = make_df(spark, [(value,) for value in inputs], f"value {data_type}")
    return dict(input_df.select("value", column_function(col("value"))).collect())


def test_amount_parsing_rounds_half_away_from_zero_within_ten_digit_precision(spark):
    valid_cases = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.00499999999999999999": "1.00",
        "99999999.994": "99999999.99",
        "1.5E+3": "1500.00",
        "0e50": "0.00",
        "1e-999999999": "0.00",
        "-0.004": "0.00",
    }
    invalid_inputs = [
        "99999999.995",
        "1e999999999",
        "12,50",
        " 1",
        "1\n",
        "+1",
        "01",
        ".5",
        "1d",
        "NaN",
        "",
        "true",
        None,
    ]
    expected = {
        text: Decimal(amount) for text, amount in valid_cases.items()
    } | dict.fromkeys(invalid_inputs)
    assert evaluate_column_function(spark, readable_amount, expected) == expected


def test_snapshot_doubles_round_using_shortest_decimal_representation(spark):
    cents = (col("id") * 49_999 % 9_999_999_999).alias("cents")
    amount_plus_half_cent = (
        (col("cents").cast("decimal(12, 0)") * 10 + 5) / 1000
    ).cast("double")
    orders_df = (
        spark.range(200_000)
        .select(cents)
        .withColumns({"document_id": col("cents"), "amount": amount_plus_half_cent})
    )
    events_df = snapshot_events(orders_df.to(ORDER_DOCUMENT_SCHEMA))
    assert events_df.filter(
        ~(col("amount") * 100).eqNullSafe(col("document_id").cast("long") + 1)
    ).isEmpty()


def test_timestamp_parsing_requires_strict_format(spark):
    valid_cases = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-10T02:30:00.25": DST_GAP_TIMESTAMP + timedelta(milliseconds=250),
    }
    invalid_inputs = [
        "2023-02-29 00:00:00",
        "2024-01-01",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:60",
        "2024-01-01 00:00:00Z",
        "2024-01-01 00:00:00.1234567",
        "0000-01-01 00:00:00",
        "1717200000",
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert evaluate_column_function(spark, readable_time, expected) == expected


def test_timestamp_formatting_uses_zero_or_six_fractional_digits(spark):
    timestamps = [
        DST_GAP_TIMESTAMP + timedelta(microseconds=micros) for micros in (0, 1, 250_000)
    ]
    assert evaluate_column_function(spark, time_text, timestamps, "timestamp_ntz") == {
        ts: str(ts) for ts in timestamps
    }


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    start = datetime(2024, 3, 10, 1, tzinfo=timezone(timedelta(hours=1)))
    row = (
        spark.range(1)
        .select(
            micros_between(
                timestamp_literal(start), timestamp_literal(DST_GAP_TIMESTAMP)
            ),
            week_start(timestamp_literal(start)),
        )
        .first()
    )
    assert tuple(row) == (9_000_000_000, datetime(2024, 3, 4).date())


def test_order_number_parsing(spark):
    valid_cases = {
        "ORDER-7": 7,
        "order-007-R": 7,
        "X- 12 ": 12,
        "-5": 5,
        "A-" + "9" * 18: 10**18 - 1,
    }
    expected = valid_cases | dict.fromkeys(
        ["LEGACY9", "A--5", "A-1x", "A-1\n", "A-٣", "A-" + "9" * 19, None]
    )
    assert evaluate_column_function(spark, order_number, expected) == expected


def test_varchar_width_counts_code_points_and_ignores_only_trailing_spaces(spark):
    expected = {
        "📦📦📦": False,
        "abc    ": False,
        "abcd": True,
        "abc\t": True,
        " abc": True,
        None: False,
    }
    assert (
        evaluate_column_function(
            spark, lambda column: exceeds_varchar_width(column, 3), expected
        )
        == expected
    )
