"""Segment buyers by purchasing behaviour."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import cents
from tallyhouse.learning.linear import plausible, with_feature_vector
from tallyhouse.session import materialize
from tallyhouse.sources.raw import read_raw

_SEED = 7


def user_segments(spark: SparkSession, data_dir: str, segments: int = 5) -> DataFrame:
    """Cluster buyers by purchase count and average revenue, quantity and discount."""
    measures = [
        plausible(name).alias(name)
        for name in ("revenue", "quantity", "discount_amount")
    ]
    purchases = read_raw(spark, data_dir, "subscription_details").select(
        "user_id", *measures
    )
    buyers = materialize(
        purchases.dropna()
        .groupBy("user_id")
        .agg(
            F.count("*").alias("purchases"),
            (F.avg(cents(F.col("revenue"))) / 100).alias("avg_revenue"),
            F.avg("quantity").alias("avg_quantity"),
            (F.avg(cents(F.col("discount_amount"))) / 100).alias("avg_discount_amount"),
        )
    )
    features = [F.log("purchases"), *map(F.col, buyers.columns[2:])]
    return with_segment(buyers, features, segments)


def with_segment(df: DataFrame, features: Sequence[Column], segments: int) -> DataFrame:
    """Add a ``segment`` column by running k-means on the standardised features.

    No segment is empty if the input has at least ``segments`` distinct feature vectors.
    """
    feature_stats = [
        F.struct(F.min(f) < F.max(f), F.avg(f), F.stddev_pop(f)) for f in features
    ]
    scaled = {
        f"_z{index}": (feature - mean) / stddev
        for index, (feature, (has_variance, mean, stddev)) in enumerate(
            zip(features, df.agg(*feature_stats).first(), strict=True)
        )
        if has_variance and stddev
    }
    if not scaled:
        return df.withColumn("segment", F.lit(0).cast("bigint"))

    feature_cols = list(scaled)
    points = df.withColumns(scaled)
    model = KMeans(k=segments, seed=_SEED, maxIter=100, tol=0.01).fit(
        with_feature_vector(points, feature_cols)
    )
    clusters = zip(model.clusterCenters(), model.summary.clusterSizes)
    centroids = [list(centroid) for centroid, size in clusters if size]
    # K-means may return too few centroids when most rows are similar.
    while len(centroids) < segments:
        farthest = F.max(
            F.struct(
                _nearest_centroid(feature_cols, centroids)["distance"], *feature_cols
            )
        )
        distance, *point = points.agg(farthest).first()[0]
        if distance < 1e-18:
            break
        centroids.append(point)
    return points.select(
        *df.columns,
        _nearest_centroid(feature_cols, centroids)["segment"].alias("segment"),
    )


def _nearest_centroid(
    feature_cols: Sequence[str], centroids: Sequence[Sequence[float]]
) -> Column:
    """Return the squared ``distance`` to the nearest centroid and its index as ``segment``."""

    def build_candidate(index: int, centroid: Sequence[float]) -> Column:
        distance = sum(
            (F.col(name) - float(value)) ** 2
            for name, value in zip(feature_cols, centroid)
        )
        return F.struct(
            distance.alias("distance"), F.lit(index).cast("bigint").alias("segment")
        )

    return F.array_min(
        F.array(*[build_candidate(*entry) for entry in enumerate(centroids)])
    )
