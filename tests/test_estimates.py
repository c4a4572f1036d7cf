"""Validate sketches against exact counts, and models against held-out data or brute-force baselines."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from statistics import mean, median

import numpy as np
import pytest

from ordertide.models.volume import forecast_volume
from ordertide.queries import analytics, monitoring, sql
from tests.one_by_one import RejectedRecordError, parse_message, parse_timestamp
from tests.support import (
    at_minute,
    make_customer,
    make_dataset,
    collect_dicts,
    connect_duckdb,
    make_df,
    collect_by_key,
    make_message,
    order,
    read_table_rows,
    topic,
)


def read_messages(data_dir, table) -> list[tuple[dict, dict]]:
    messages_by_position = {}
    for record in read_table_rows(data_dir, table):
        try:
            messages_by_position[record["partition_id"], record["record_offset"]] = (
                record,
                parse_message(record["msg_value"]),
            )
        except RejectedRecordError:
            continue
    return list(messages_by_position.values())


def test_publish_delay_percentiles_are_within_rank_tolerance(spark, medium_data):
    delays = defaultdict(list)
    for record, envelope in read_messages(medium_data, "order_topic") + read_messages(
        medium_data, "customer_topic"
    ):
        if sent_at := parse_timestamp(envelope.get("timestamp")):
            delay_micros = (record["appended_at"] - sent_at) // timedelta(
                microseconds=1
            )
            delays[record["topic"], record["appended_at"].date()].append(delay_micros)

    rows = collect_dicts(monitoring.approx_publish_delay(spark, str(medium_data)))
    assert len(rows) == len(delays)
    for row in rows:
        exact_delays = sorted(delays[row["topic"], row["day"]])
        assert (row["messages"], row["max_micros"]) == (
            len(exact_delays),
            exact_delays[-1],
        )
        for percentile in (50, 95, 99):
            estimate = row[f"p{percentile}_micros"]
            tolerance = 0.002 * len(exact_delays) + 1
            assert estimate in exact_delays
            min_rank = bisect_left(exact_delays, estimate) + 1
            max_rank = bisect_right(exact_delays, estimate)
            assert (
                min_rank - tolerance
                <= percentile * len(exact_delays) / 100
                <= max_rank + tolerance
            )


def test_approx_hot_keys_includes_all_frequent_keys_and_excludes_rare_keys(
    spark, medium_data
):
    payloads = [
        e["data"]
        for _, e in read_messages(medium_data, "order_topic")
        if isinstance(e.get("data"), dict)
    ]
    rows = collect_dicts(monitoring.approx_hot_keys(spark, str(medium_data)))
    for field in ("customer_id", "order_id"):
        exact_counts = Counter(
            payload[field] for payload in payloads if payload.get(field) is not None
        )
        hot_keys, total = {
            row["key_value"]: row for row in rows if row["field"] == field
        }, exact_counts.total()
        assert {
            key for key, count in exact_counts.items() if count >= 0.005 * total
        } <= set(hot_keys)
        for key, row in hot_keys.items():
            assert row["total"] == total
            assert (
                exact_counts[key]
                >= 0.0025 * total
                >= abs(row["messages"] - exact_counts[key])
            )


def test_active_customers_are_within_five_percent(spark, medium_data):
    customers_by_period = defaultdict(list)
    for row in read_table_rows(medium_data, "order_docs"):
        if row["created_at"] and row["customer_id"] is not None:
            day = row["created_at"].date()
            for period in (("day", day), ("month", day.replace(day=1)), ("all", None)):
                customers_by_period[period].append(row["customer_id"])

    rows = collect_dicts(analytics.approx_active_customers(spark, str(medium_data)))
    assert len(rows) == len(customers_by_period)
    for row in rows:
        customers = customers_by_period[row["level"], row["period_start"]]
        assert row["orders"] == len(customers)
        assert row["customers"] == pytest.approx(len(set(customers)), rel=0.05, abs=2)


def test_delivery_probabilities_match_iterative_markov_chain_solution(
    spark, small_data
):
    transitions = defaultdict(dict)
    for source, target, count, *_ in (
        connect_duckdb(small_data)
        .execute(sql.build_statement("status_transitions"))
        .fetchall()
    ):
        transitions[source][target] = count
    probs = {"delivered": 1.0}
    for _ in range(500):
        probs = {
            s: sum(n * probs.get(t, 0) for t, n in counts.items())
            / sum(counts.values())
            for s, counts in transitions.items()
        }
        probs["delivered"] = 1.0

    rows = collect_by_key(
        analytics.delivery_odds_by_status(spark, str(small_data)), "status"
    )
    assert set(rows) == set(transitions).union(*transitions.values())
    for status, row in rows.items():
        assert row["delivery_probability"] == pytest.approx(
            probs.get(status, 0), abs=1e-12
        )
        assert row["moves_out"] == sum(transitions.get(status, {}).values())


def test_delivery_model_is_on_par_with_tier_median_baseline_on_holdout(
    spark, medium_data
):
    orders = {
        row["order_id"]: row
        for row in read_table_rows(medium_data, "warehouse_orders")
        if row["order_created_at"]
    }
    delivery_hours = {
        key: (row["order_updated_at"] - row["order_created_at"]) / timedelta(hours=1)
        for key, row in orders.items()
        if row["status"] == "delivered"
        and (row["order_updated_at"] or datetime.min) >= row["order_created_at"]
    }
    holdout_ids = {
        key
        for key, row in orders.items()
        if row["order_created_at"] >= datetime(2024, 4, 15)
    }
    hours_by_tier = defaultdict(list)
    for key in delivery_hours.keys() - holdout_ids:
        hours_by_tier[orders[key]["customer_tier"]].append(delivery_hours[key])
    global_median = median(
        delivery_hours[key] for key in delivery_hours.keys() - holdout_ids
    )
    tier_medians = {
        tier: median(values)
        for tier, values in hours_by_tier.items()
        if tier is not None
    }

    rows = collect_by_key(
        analytics.delivery_time_model(spark, str(medium_data)), "order_id"
    )
    eval_ids = holdout_ids & delivery_hours.keys()
    labels = {key: row["actual_hours"] for key, row in rows.items()}
    assert labels == pytest.approx(
        {key: delivery_hours.get(key) for key in holdout_ids}
    )
    assert all(0 <= row["predicted_hours"] < math.inf for row in rows.values())
    baseline_mae = mean(
        abs(
            delivery_hours[key]
            - tier_medians.get(orders[key]["customer_tier"], global_median)
        )
        for key in eval_ids
    )
    assert (
        mean(
            abs(delivery_hours[key] - rows[key]["predicted_hours"]) for key in eval_ids
        )
        <= 1.02 * baseline_mae
    )


def make_warehouse_rows(*customers_and_amounts) -> list[dict]:
    common_fields = {"status": "pending", "order_created_at": at_minute(0)}
    return [
        {
            "order_id": str(n),
            "customer_id": customer_id,
            "amount": Decimal(amount),
            **common_fields,
        }
        for n, (customer_id, amount) in enumerate(customers_and_amounts)
    ]


def test_delivery_model_predicts_null_without_training_data(spark, tmp_path):
    data_dir = make_dataset(tmp_path, warehouse_orders=make_warehouse_rows(("a", "-5")))
    assert [
        tuple(row)
        for row in analytics.delivery_time_model(spark, str(data_dir)).collect()
    ] == [("0", None, None)]


def test_segment_inertia_is_close_to_best_k_means_restart(spark, medium_data):
    rows = collect_dicts(analytics.customer_segments(spark, str(medium_data)))
    rfm_features = connect_duckdb(medium_data).execute(
        "SELECT customer_id, count(*), avg(amount),"
        " max(max(order_created_at)::DATE) OVER () - max(order_created_at)::DATE"
        " FROM warehouse_orders WHERE amount > 0 AND order_created_at IS NOT NULL GROUP BY customer_id"
    )
    expected = {
        customer_id: pytest.approx(values)
        for customer_id, *values in rfm_features.fetchall()
    }
    assert {
        row["customer_id"]: [row["orders"], row["mean_amount"], row["idle_days"]]
        for row in rows
    } == expected

    points = np.log(
        [[row["orders"], row["mean_amount"], 1 + row["idle_days"]] for row in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_inertia(labels) -> float:
        return sum(
            ((points[labels == k] - points[labels == k].mean(axis=0)) ** 2).sum()
            for k in set(labels)
        )

    def run_k_means(seed: int):
        centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
        for _ in range(50):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == k].mean(axis=0) for k in set(labels)]
            )
        return labels

    segments = np.array([row["segment"] for row in rows])
    assert set(segments) == {0, 1, 2, 3}
    assert compute_inertia(segments) <= 1.1 * min(
        compute_inertia(run_k_means(seed)) for seed in range(20)
    )


@pytest.mark.parametrize("amounts", [["5"], ["5", "90"], ["5", "5.01", "90", "9000"]])
def test_low_cardinality_input_gets_one_segment_per_distinct_feature_vector(
    spark, tmp_path, amounts
):
    rows = make_warehouse_rows(
        *((f"{amount}/{i}", amount) for amount in amounts for i in range(30))
    )
    result = collect_dicts(
        analytics.customer_segments(
            spark, str(make_dataset(tmp_path, warehouse_orders=rows))
        )
    )
    assert len({(row["mean_amount"], row["segment"]) for row in result}) == len(amounts)
    assert len({row["segment"] for row in result}) == len(amounts)


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(
    spark, medium_data, tmp_path
):
    cutoff = datetime(2024, 6, 17)
    orders = [
        row for row in read_table_rows(medium_data, "order_docs") if row["created_at"]
    ]
    hourly_counts = Counter(
        (row["created_at"] - cutoff) // timedelta(hours=1) for row in orders
    )
    rows = collect_dicts(
        analytics.order_volume_forecast(spark, str(medium_data)).orderBy("hour_start")
    )

    expected = [
        (cutoff + timedelta(hours=hour), hourly_counts[hour]) for hour in range(336)
    ]
    assert [(row["hour_start"], row["actual"]) for row in rows] == expected
    baseline_mae = mean(
        abs(hourly_counts[hour] - hourly_counts[hour % 168 - 168])
        for hour in range(336)
    )
    assert (
        mean(abs(row["forecast"] - row["actual"]) for row in rows) <= 0.9 * baseline_mae
    )

    train_dir = make_dataset(
        tmp_path, order_docs=[row for row in orders if row["created_at"] < cutoff]
    )
    train_only_forecast = collect_dicts(
        analytics.order_volume_forecast(spark, str(train_dir)).orderBy("hour_start")
    )
    assert [row["forecast"] for row in train_only_forecast] == [
        row["forecast"] for row in rows
    ]


@pytest.mark.parametrize("weeks_ago", [0, 40])
def test_forecast_uses_old_history_and_is_robust_to_volume_and_date_outliers(
    spark, weeks_ago
):
    history_end = at_minute(0) - timedelta(weeks=weeks_ago)
    timestamps = [
        history_end - timedelta(minutes=3 * n) for n in range(1, 10 * 168 * 20 + 1)
    ]
    timestamps += [history_end - timedelta(days=12)] * 50_000 + [datetime(1970, 1, 1)]
    forecast_df = forecast_volume(
        make_df(spark, [(ts,) for ts in timestamps], "created_at timestamp_ntz"),
        at_minute(0),
        7,
    )
    assert [row["forecast"] for row in collect_dicts(forecast_df)] == pytest.approx(
        [20] * 168, rel=0.1
    )


def test_injected_anomalies_score_highest_with_expected_reason(spark, tmp_path):
    status_flow = ["pending", "processing", "shipped", "delivered"]
    lifecycles = {f"usual {n}": (status_flow, 100 + n % 20, 600) for n in range(60)}
    lifecycles |= {
        "amount": (status_flow, 5e6, 600),
        "path": (status_flow[::-1], 100, 600),
        "rhythm": (status_flow, 100, 0.01),
    }
    messages = [
        make_message(
            order(status=status, amount=amount),
            document_id=document_id,
            minute=step * interval_minutes,
        )
        for document_id, (statuses, amount, interval_minutes) in lifecycles.items()
        for step, status in enumerate(statuses)
    ]
    data_dir = make_dataset(
        tmp_path,
        order_topic=topic(*messages, b"junk", None) * 2,
        customer_docs=[make_customer(1)],
    )
    scores = collect_by_key(
        analytics.order_anomaly_scores(spark, str(data_dir)), "document_id"
    )

    assert set(scores) == set(lifecycles)
    for anomaly_type in ("amount", "path", "rhythm"):
        assert (
            scores[anomaly_type][f"{anomaly_type}_score"]
            >= math.log2(len(lifecycles)) - 1e-9
        )
    assert (scores["amount"]["main_reason"], scores["path"]["main_reason"]) == (
        "largest_amount",
        "wrong_moves",
    )
    assert (
        max(
            row["score"]
            for document_id, row in scores.items()
            if document_id.startswith("usual")
        )
        < 1
    )
