"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillhouse.analytics.customers import compute_rfm_metrics

_RFM_COLUMNS = ("recency_days", "total_orders", "total_spend")


def segment_buyers(
    orders: DataFrame, lines: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each buyer's RFM metrics and k-means `segment`. Segments are numbered from 1 by descending spend.

    The metrics are log-transformed so that a few very large accounts do not form their own segments,
    and standardized so that each has equal weight.
    """
    buyers = compute_rfm_metrics(orders, lines)
    log_metrics = [log1p(greatest(metric, lit(0))) for metric in _RFM_COLUMNS]
    count, *stats = buyers.agg(
        F.count("*"), *(array(avg(x), stddev_pop(x)) for x in log_metrics)
    ).first()
    if count == 0:
        return buyers.withColumn("segment", lit(1))
    features = [
        (x - mean) / stddev if stddev > 1e-9 else lit(0.0)
        for x, (mean, stddev) in zip(log_metrics, stats)
    ]

    training = buyers.select(array_to_vector(array(*features)).alias("features"))
    model = KMeans(k=num_segments, seed=seed, tol=0.01).fit(training)
    centroids = sorted(
        (centroid.tolist() for centroid in model.clusterCenters()),
        key=lambda centroid: -centroid[-1],
    )
    distances = (
        struct(
            sum((x - c) ** 2 for x, c in zip(features, centroid)).alias("distance"),
            lit(segment).alias("number"),
        )
        for segment, centroid in enumerate(centroids, start=1)
    )
    return buyers.withColumn("segment", array_min(array(*distances))["number"])
