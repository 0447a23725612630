"""Investor segmentation by transaction frequency, amount and type."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.functions.finance import REDEMPTION, SIP
from fundloom.functions.numeric import array_sum
from fundloom.operators.common import filter_identified_transactions
from fundloom.session import cached, materialize, run_concurrently

Point = Sequence[float]

# A feature with a smaller standard deviation is treated as constant, since the variation is floating-point noise.
_DISTANCE_EPSILON = 1e-12


def investor_segments(
    transactions: DataFrame, k: int = 5, seeds: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Return each investor's features and ``segment``, numbered 1 to ``k`` from least to most active.

    Runs k-means on standardised features: log transaction count, log mean amount, SIP share and redemption share.
    One model is fitted per seed, and the one with the lowest training cost is used.
    """
    investors = materialize(
        filter_identified_transactions(transactions)
        .groupBy("investor_id")
        .agg(
            F.count("*").alias("transaction_count"),
            F.avg("amount_inr").alias("avg_amount_inr"),
            F.avg((F.col("transaction_type") == SIP).cast("int")).alias("sip_share"),
            F.avg((F.col("transaction_type") == REDEMPTION).cast("int")).alias(
                "redemption_share"
            ),
        )
    )
    features = [
        F.log("transaction_count"),
        F.log("avg_amount_inr"),
        F.col("sip_share"),
        F.col("redemption_share"),
    ]
    count, *stats = investors.agg(
        F.count("*"), *(F.struct(F.avg(f), F.stddev_pop(f)) for f in features)
    ).first()
    if not count:
        return investors.withColumn("segment", F.lit(1))
    scaled = [
        (f - mean) / stddev if stddev > _DISTANCE_EPSILON else F.lit(0.0)
        for f, (mean, stddev) in zip(features, stats)
    ]
    points = investors.withColumn("point", F.array(*scaled))
    centroids = _fill_empty_clusters(points, _fit_best_centroids(points, k, seeds), k)
    return points.select(
        *investors.columns,
        _nearest_centroid(sorted(centroids))["segment"].alias("segment")
    )


def _fit_best_centroids(points: DataFrame, k: int, seeds: Sequence[int]) -> list[Point]:
    vectors = points.select(array_to_vector("point").alias("features"))

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=k, seed=seed, maxIter=40, tol=0.01).fit(vectors)

    with cached(vectors):
        best_model = min(
            run_concurrently(points.sparkSession, fit_kmeans, seeds),
            key=lambda model: model.summary.trainingCost,
        )
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    """Return the squared ``distance`` from ``point`` to its nearest centroid, and its 1-based index as ``segment``."""

    def distance_to_centroid(centroid: Column, index: Column) -> Column:
        distance = array_sum(
            F.zip_with("point", centroid, lambda a, b: (a - b) * (a - b))
        )
        return F.struct(distance.alias("distance"), (index + 1).alias("segment"))

    return F.array_min(
        F.transform(
            F.lit([list(centroid) for centroid in centroids]), distance_to_centroid
        )
    )


def _fill_empty_clusters(
    points: DataFrame, centroids: list[Point], k: int
) -> list[Point]:
    """Reseed each empty cluster with the farthest point. K-means can leave clusters empty if few points are distinct."""
    while True:
        assignments = points.select(
            "point", _nearest_centroid(centroids).alias("nearest")
        ).select("point", "nearest.*")
        clusters = (
            assignments.groupBy("segment")
            .agg(F.max(F.struct("distance", "point")).alias("worst"))
            .collect()
        )
        centroids = [centroids[row.segment - 1] for row in clusters]
        max_distance, farthest_point = max(row.worst for row in clusters)
        if len(centroids) == k or max_distance < _DISTANCE_EPSILON**2:
            return centroids
        centroids.append(farthest_point)
