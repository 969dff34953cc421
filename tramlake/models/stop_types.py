"""Cluster stops into types by approach speed, dwell time and occupancy."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tramlake.functions.transit import FULL, STOPPED_AT, MAX_PLAUSIBLE_SPEED
from tramlake.models.features import feature_vector
from tramlake.runtime import materialize_and_count, run_concurrently

NUM_STOP_TYPES = 5
MIN_REPORTS = 10
PROFILE_COLUMNS = ["speed_level", "stopped_share", "load_level"]

_SPEED_SCALE = 10
_KMEANS_RESTARTS = 6


def stop_profiles(positions: DataFrame) -> DataFrame:
    """Compute three similarly scaled features for each stop with enough valid reports."""
    is_valid = (
        "stop_id IS NOT NULL AND current_status IS NOT NULL"
        f" AND speed_mph BETWEEN 0 AND {MAX_PLAUSIBLE_SPEED} AND occupancy BETWEEN 0 AND {FULL}"
    )
    return (
        positions.filter(is_valid)
        .groupBy("stop_id")
        .agg(
            expr("count(*) AS reports"),
            expr(f"avg(speed_mph) / {_SPEED_SCALE} AS speed_level"),
            expr(
                f"count_if(current_status = {STOPPED_AT}) / count(*) AS stopped_share"
            ),
            expr(f"avg(occupancy) / {FULL} AS load_level"),
        )
        .filter(f"reports >= {MIN_REPORTS}")
        .drop("reports")
    )


def cluster_stop_profiles(
    positions: DataFrame, n_clusters: int = NUM_STOP_TYPES
) -> DataFrame:
    """Cluster stops with k-means and return each stop's profile and ``cluster_id``.

    K-means can converge to a poor local optimum, so several seeded fits run concurrently and the
    model with the lowest training cost is used.
    """
    profiles, stop_count = materialize_and_count(
        stop_profiles(positions), "true", "stop-profiles"
    )
    if not stop_count:
        return profiles.selectExpr("*", "0 AS cluster_id")
    points = profiles.withColumn("features", feature_vector(PROFILE_COLUMNS)).persist()
    try:
        estimators = (
            KMeans(
                k=n_clusters,
                seed=seed,
                initSteps=3,
                maxIter=50,
                predictionCol="cluster_id",
            )
            for seed in range(_KMEANS_RESTARTS)
        )
        models = run_concurrently(
            points.sparkSession, [partial(kmeans.fit, points) for kmeans in estimators]
        )
    finally:
        points.unpersist()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("features")
