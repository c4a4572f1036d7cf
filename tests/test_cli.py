import json

import pytest

from ordertide.cli import main
from ordertide.sources.warehouse import Warehouse
from tests.support import assert_matches_sql, at_minute, collect_by_key, order


def command(name: str, /, **options) -> None:
    main(
        [
            name,
            *(
                arg
                for option, value in options.items()
                for arg in (f"--{option.replace('_', '-')}", str(value))
            ),
        ]
    )


def test_seed_backfill_run_and_compact_end_to_end(spark, tmp_path):
    collections_dir = tmp_path / "shop"
    warehouse_dir = tmp_path / "warehouse"
    feed_dir = tmp_path / "feed"
    load_options = {
        "warehouse": warehouse_dir,
        "customers": collections_dir / "customers",
        "state": tmp_path / "state",
    }
    event = {
        "changeId": 1,
        "operationType": "update",
        "wallTime": str(at_minute(0)),
        "ns": {"coll": "orders"},
    }
    feed_dir.mkdir()
    (feed_dir / "1.json").write_text(
        json.dumps(event | {"fullDocument": order(1, status="returned")})
    )

    command("setup", warehouse=warehouse_dir)
    command("seed", collections=collections_dir, count=20)
    command("backfill", orders=collections_dir / "orders", **load_options)
    command(
        "run",
        feed=feed_dir,
        feed_format="events",
        topics=tmp_path / "topics",
        **load_options,
    )
    command("compact", warehouse=warehouse_dir)

    rows = collect_by_key(Warehouse(spark, str(warehouse_dir)).read(), "order_id")
    assert len({row["customer_id"] for row in rows.values()}) == 20
    assert (rows["ORDER-1"]["status"], rows["ORDER-1"]["cdc_operation"]) == (
        "returned",
        "update",
    )
    assert "Unknown" not in {row["customer_name"] for row in rows.values()}


def test_query_saves_its_result(spark, small_data, tmp_path):
    command("query", name="open_orders", data=small_data, save=tmp_path / "result")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")), "open_orders", small_data
    )


def test_maintenance_commands_reject_jdbc_warehouse(spark):
    with pytest.raises(SystemExit, match="Parquet warehouse only"):
        command("compact", warehouse="jdbc:postgresql://example.invalid/warehouse")
