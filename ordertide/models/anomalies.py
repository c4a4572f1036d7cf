"""Order anomaly detection with a histogram-based outlier score (HBOS; Goldstein and Dengel, 2012).

Each order has a few features, each discretised into a few bins. A bin with relative frequency p in the order's
peer group contributes a surprisal of -log2(p) bits, and the score is the sum over all features. The method is
unsupervised and deterministic, and identifies the most anomalous feature.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    floor,
    inline,
    length,
    lit,
    log2,
    max_by,
    signum,
    struct,
    when,
)

from ordertide.domain import NEXT_STATUS, STATUS_FLOW, TIERS
from ordertide.functions.expressions import map_lookup
from ordertide.functions.times import micros_between
from ordertide.operators.customers import with_customer
from ordertide.operators.messages import extract_document_images
from ordertide.operators.ordered import previous, scan
from ordertide.operators.skew import lookup_join
from ordertide.plans.replicas import order_values
from ordertide.schemas import CAPTURE_ORDER
from ordertide.session import materialize

_ASPECTS = ("amount", "path", "rhythm")
_ORDER_COLUMNS = ["document_id", "order_id", "customer_id", "customer_tier", "changes"]


def score_orders(records: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row per order document with its `score`, per-aspect subscores and most anomalous feature.

    Fulfilment speed varies by tier, so each order is compared with others in the same customer tier.
    Unknown customers and unrecognised tiers form one additional peer group.
    """
    orders = materialize(with_customer(_compute_order_metrics(records), customers))
    has_known_tier = col("customer_document_id").isNotNull() & col(
        "customer_tier"
    ).isin(*TIERS)
    peer_group = when(has_known_tier, col("customer_tier")).otherwise("other")
    features = orders.select(
        *_ORDER_COLUMNS, peer_group.alias("peers"), inline(_binned_features())
    )

    # Peer groups, features and bins all have low cardinality, so this table stays small at any input size.
    bin_keys = ["peers", "trait", "value"]
    total = F.sum("count").over(Window.partitionBy("peers", "trait"))
    bin_scores = (
        features.groupBy(*bin_keys)
        .count()
        .select(*bin_keys, log2(total / col("count")).alias("bits"))
    )

    bits = col("bits")
    return (
        lookup_join(features, bin_scores, bin_keys)
        .groupBy(*_ORDER_COLUMNS)
        .agg(
            *(
                F.sum(when(col("aspect") == aspect, bits)).alias(f"{aspect}_score")
                for aspect in _ASPECTS
            ),
            F.sum(bits).alias("score"),
            max_by("trait", struct(bits, "trait")).alias("main_reason"),
        )
    )


def _compute_order_metrics(records: DataFrame) -> DataFrame:
    values = order_values()
    images = extract_document_images(
        records,
        **{n: values[n] for n in ("order_id", "customer_id", "amount", "status")},
    )
    events = scan(
        images.distinct(),
        ["document_id"],
        CAPTURE_ORDER,
        before=previous("captured_at", "amount", "status"),
    )

    prev = col("before")
    amount = col("amount")
    status = col("status")
    is_invalid_transition = (prev["status"] != status) & ~map_lookup(
        prev["status"], NEXT_STATUS
    ).eqNullSafe(status)
    gap_minutes = micros_between(prev["captured_at"], col("captured_at")) / 6e7
    return events.groupBy("document_id").agg(
        *(
            max_by(name, struct(*CAPTURE_ORDER)).alias(name)
            for name in ("order_id", "customer_id")
        ),
        count("*").alias("changes"),
        max_by(amount, struct(F.abs(amount), amount)).alias("largest_amount"),
        count_if(amount.isNull() | (amount <= 0)).alias("bad_amounts"),
        count_if(prev["amount"] != amount).alias("amount_changes"),
        count_if(is_invalid_transition).alias("wrong_moves"),
        count_if(status.isNull() | ~status.isin(*STATUS_FLOW)).alias(
            "unlisted_statuses"
        ),
        F.min(gap_minutes).alias("shortest_pause"),
        F.max(gap_minutes).alias("longest_pause"),
    )


def _binned_features() -> Column:
    metrics_by_aspect = {
        "amount": ("largest_amount", "bad_amounts", "amount_changes"),
        "path": ("wrong_moves", "unlisted_statuses"),
        "rhythm": ("changes", "shortest_pause", "longest_pause"),
    }
    return array(
        *(
            struct(
                lit(aspect).alias("aspect"),
                lit(name).alias("trait"),
                _log2_bucket(col(name)).alias("value"),
            )
            for aspect, names in metrics_by_aspect.items()
            for name in names
        )
    )


def _log2_bucket(metric: Column) -> Column:
    """Bucket `metric` by its sign and the bit length of its integer part. Null maps to "none"."""
    magnitude = floor(F.abs(metric)).cast("long")
    bit_length = when(magnitude == 0, 0).otherwise(length(F.bin(magnitude)))
    return coalesce(
        (signum(metric).cast("int") * bit_length).cast("string"), lit("none")
    )
