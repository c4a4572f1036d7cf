"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
)

from ordertide.session import cached, materialize

# k-means|| initialisation steps: the default, and a higher count that can find rare distinct points.
_DEFAULT_INIT_STEPS = 2
_EXTENDED_INIT_STEPS = 12


def compute_rfm_features(orders: DataFrame) -> DataFrame:
    """Compute each customer's `orders` count, `mean_amount`, and `idle_days` as of the latest order overall."""
    created = col("order_created_at")
    rfm_df = materialize(
        orders.filter((col("amount") > 0) & created.isNotNull())
        .groupBy("customer_id")
        .agg(
            count("*").alias("orders"),
            (F.sum("amount") / count("*")).cast("double").alias("mean_amount"),
            F.max(created).cast("date").alias("last_day"),
        )
    )
    as_of_date = lit(rfm_df.agg(F.max("last_day")).first()[0]).cast("date")
    return rfm_df.withColumn("idle_days", datediff(as_of_date, "last_day")).drop(
        "last_day"
    )


def segment_customers(
    rfm_df: DataFrame, num_segments: int, seed: int, restarts: int = 4
) -> DataFrame:
    """Assign each customer a `segment` using k-means on log-transformed, standardised RFM features."""
    log_features = [log("orders"), log("mean_amount"), log1p("idle_days")]
    stats = rfm_df.agg(
        *(struct(avg(c), stddev_pop(c), F.max(c) > F.min(c)) for c in log_features)
    ).first()
    if not any(has_variance for _, _, has_variance in stats):
        return rfm_df.withColumn("segment", lit(0))

    scaled = [
        (c - mean) / stddev
        for c, (mean, stddev, has_variance) in zip(log_features, stats)
        if has_variance
    ]
    assembled_df = rfm_df.withColumn("features", array_to_vector(array(*scaled)))
    with cached(assembled_df.select("features")) as features:
        model = _fit_best_kmeans(features, num_segments, seed, restarts)
    return model.transform(assembled_df).drop("features")


def _fit_best_kmeans(
    features: DataFrame, k: int, seed: int, restarts: int
) -> KMeansModel:
    """Run restarts in parallel and return the model with the most non-empty clusters, then the lowest cost."""

    def count_clusters(model: KMeansModel) -> int:
        return sum(size > 0 for size in model.summary.clusterSizes)

    def fit_with_restarts(init_steps: int) -> KMeansModel:
        @inheritable_thread_target(features.sparkSession)
        def fit(run_seed: int) -> KMeansModel:
            return KMeans(
                k=k,
                seed=run_seed,
                initSteps=init_steps,
                tol=0.02,
                predictionCol="segment",
            ).fit(features)

        with ThreadPoolExecutor(restarts) as pool:
            models = pool.map(fit, range(seed, seed + restarts))
            return max(
                models,
                key=lambda model: (count_clusters(model), -model.summary.trainingCost),
            )

    best_model = fit_with_restarts(_DEFAULT_INIT_STEPS)
    if (
        count_clusters(best_model) < k
        and count_clusters(best_model) < features.distinct().count()
    ):
        best_model = fit_with_restarts(_EXTENDED_INIT_STEPS)
    return best_model
