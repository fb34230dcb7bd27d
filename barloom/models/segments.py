"""Cluster symbols with similar behaviour into segments using MLlib k-means."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    sqrt,
    stddev_pop,
    stddev_samp,
    struct,
)

from barloom.defaults import SEED
from barloom.models.geometry import NotConverged
from barloom.operators.features import INDICATORS, all_not_null, with_indicators
from barloom.sources.folders import checkpoint_to_shared_folder

PROFILE_FEATURES = ("volatility", "mean_rsi", "uptrend_share")

_MIN_TASKS = 4
_POINTS_PER_TASK = 100_000
_MAX_ITERATIONS = 300
_MAX_ATTEMPTS = 10


def build_symbol_profiles(bars: DataFrame) -> DataFrame:
    """Compute the `PROFILE_FEATURES` for each symbol that has at least two bars with all indicators."""
    return (
        with_indicators(bars)
        .filter(all_not_null(*INDICATORS))
        .groupBy("symbol")
        .agg(
            stddev_samp("returns").alias("volatility"),
            avg("rsi").alias("mean_rsi"),
            avg("sma20_uptrend").alias("uptrend_share"),
        )
        .filter(col("volatility").isNotNull())
    )


def segment_profiles(profiles: DataFrame, n_segments: int) -> DataFrame:
    """Add `segment`, numbered by minimum symbol, and the standardised `distance` to its centroid."""
    profiles = checkpoint_to_shared_folder(profiles)
    points = profiles.withColumn("point", _standardise_features(profiles))
    k = points.select("point").distinct().limit(n_segments).count()
    clustered_df = (
        _assign_kmeans_clusters(points, k)
        if k > 1
        else points.withColumn("cluster", lit(0))
    )

    centroid = array(
        *[avg(col("point")[axis]) for axis in range(len(PROFILE_FEATURES))]
    )
    segments = (
        clustered_df.groupBy("cluster")
        .agg(F.min("symbol").alias("least_symbol"), centroid.alias("centre"))
        .agg(
            sort_array(collect_list(struct("least_symbol", "cluster", "centre"))).alias(
                "all"
            )
        )
        .select(posexplode("all"))
        .select("col.cluster", "col.centre", (col("pos") + 1).alias("segment"))
    )
    squared_diffs = [
        (col("point")[axis] - col("centre")[axis]) ** 2
        for axis in range(len(PROFILE_FEATURES))
    ]
    return clustered_df.join(broadcast(segments.limit(n_segments)), "cluster").select(
        *profiles.columns, "segment", sqrt(sum(squared_diffs)).alias("distance")
    )


def _standardise_features(profiles: DataFrame) -> Column:
    stats = profiles.agg(
        *[struct(avg(name), stddev_pop(name)) for name in PROFILE_FEATURES]
    ).first()
    return array(
        *[
            (col(feature) - mean) / stddev if stddev else lit(0.0)
            for feature, (mean, stddev) in zip(PROFILE_FEATURES, stats)
        ]
    )


def _assign_kmeans_clusters(points: DataFrame, k: int) -> DataFrame:
    """Add `cluster`, retrying with a new seed and more iterations on empty clusters or non-convergence."""
    # MLlib picks initial centroids by row position, so partitioning and order must depend only on the data.
    n_partitions = max(_MIN_TASKS, math.ceil(points.count() / _POINTS_PER_TASK))
    sorted_df = points.repartition(n_partitions, "symbol").sortWithinPartitions(
        "symbol"
    )
    features_df = sorted_df.withColumn("features", array_to_vector("point"))
    for attempt in range(_MAX_ATTEMPTS):
        max_iter = _MAX_ITERATIONS * (attempt + 1)
        params = {"seed": SEED + attempt, "initSteps": 2 + attempt, "maxIter": max_iter}
        model = KMeans(k=k, predictionCol="cluster", **params).fit(features_df)
        if (
            sum(size > 0 for size in model.summary.clusterSizes) == k
            and model.summary.numIter < max_iter
        ):
            return model.transform(features_df)
    raise NotConverged(
        f"k-means found no {k} settled segments in {_MAX_ATTEMPTS} attempts."
    )
