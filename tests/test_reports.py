"""Tests that compare reports and exports with hand-computed expected rows."""

from datetime import date

from ordertide.queries import upkeep
from tests.support import (
    at_minute,
    to_multiset,
    make_customer,
    make_dataset,
    make_message,
    order,
    make_stored_order,
    topic,
)

MINUTES_PER_DAY = 24 * 60
MAY = date(2024, 5, 1)


def test_daily_changes_are_plain_parquet_and_rerun_clears_day_with_no_net_change(
    spark, tmp_path
):
    def run_export(name: str, *statuses: str):
        records = topic(
            *(make_message(order(status=status)) for status in statuses),
            first_offset=MINUTES_PER_DAY - 1
        )
        data_dir = make_dataset(
            tmp_path / name, order_topic=records * 2, customer_docs=[make_customer(1)]
        )
        result_df = upkeep.warehouse_daily_changes(
            spark, str(data_dir), out=str(tmp_path)
        )
        assert to_multiset(
            spark.read.parquet(str(tmp_path / "daily_changes")).select(
                result_df.columns
            )
        ) == to_multiset(result_df)
        return to_multiset(result_df)

    inserted = (
        date(2024, 5, 20),
        "ORDER-1",
        "inserted",
        None,
        "pending",
        None,
        10.5,
        None,
        "Gold",
        1,
    )
    updated = (
        date(2024, 5, 21),
        "ORDER-1",
        "updated",
        "pending",
        "shipped",
        10.5,
        10.5,
        "Gold",
        "Gold",
        1,
    )
    assert run_export("first", "pending", "shipped") == to_multiset([inserted, updated])
    assert run_export("second", "pending", "shipped", "pending") == to_multiset(
        [inserted]
    )


def test_extract_is_plain_parquet_and_overwritten_on_rerun(spark, tmp_path):
    for number in (1, 2):
        rows = [
            make_stored_order(number, processed_at=at_minute(0)),
            make_stored_order(8, processed_at=at_minute(1)),
            make_stored_order(9),
        ]
        data_dir = make_dataset(tmp_path / str(number), warehouse_orders=rows)
        upkeep.orders_processed_between(
            spark,
            str(data_dir),
            start=at_minute(0),
            end=at_minute(1),
            out=str(tmp_path),
        )
    (extract_dir,) = (tmp_path / "extracts").glob("2024*")
    all_extracts_df = spark.read.option("recursiveFileLookup", "true").parquet(
        str(extract_dir.parent)
    )
    assert (
        to_multiset(spark.read.parquet(str(extract_dir))[["order_id"]])
        == to_multiset(all_extracts_df[["order_id"]])
        == to_multiset([("ORDER-2",)])
    )
