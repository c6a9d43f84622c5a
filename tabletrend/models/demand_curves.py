"""Cluster units by application timing, from last-minute to early."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    least,
    lit,
    var_pop,
)

from tabletrend.analysis.deadline import build_count_curves
from tabletrend.schemas import UNIT
from tabletrend.session import materialize

CURVE_HOURS = (48, 24, 6)
SHARE_COLUMNS = tuple(f"share_{hours}h" for hours in CURVE_HOURS)
# Curves with fewer applicants than this are mostly noise.
MIN_FINAL_COUNT = 20
# k-means can converge to a local optimum, so restart it until at most this fraction of the variance is unexplained.
_GOOD_FIT_THRESHOLD = 0.5
_MAX_INITIALIZATIONS = 6


def build_demand_curves(history: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute the share of each unit's final applicant count reached 48, 24 and 6 hours before closing."""
    counts = build_count_curves(history, sites, CURVE_HOURS).filter(
        col("final_count") >= MIN_FINAL_COUNT
    )
    shares = [
        least(col(f"count_{hours}h") / col("final_count"), lit(1.0)).alias(name)
        for hours, name in zip(CURVE_HOURS, SHARE_COLUMNS)
    ]
    return counts.dropna(subset=[f"count_{max(CURVE_HOURS)}h"]).select(*UNIT, *shares)


def _assign_clusters(curves: DataFrame, num_clusters: int) -> DataFrame:
    """Add a ``prediction`` column of arbitrarily ordered cluster ids."""
    point = array(*SHARE_COLUMNS)
    distinct_points = [
        row["point"]
        for row in curves.select(point.alias("point")).distinct().take(num_clusters + 1)
    ]
    if len(distinct_points) <= num_clusters:
        return curves.withColumn(
            "prediction",
            array_position(lit(distinct_points).cast("array<array<double>>"), point),
        )

    features_df = curves.withColumn("features", array_to_vector(point))
    total_sum_of_squares = curves.agg(
        sum(var_pop(share) for share in SHARE_COLUMNS) * count("*")
    ).first()[0]
    models = []
    for seed in range(_MAX_INITIALIZATIONS):
        models.append(KMeans(k=num_clusters, seed=seed, tol=2e-3).fit(features_df))
        if (
            _count_nonempty_clusters(models[-1]) == num_clusters
            and models[-1].summary.trainingCost
            <= _GOOD_FIT_THRESHOLD * total_sum_of_squares
        ):
            break
    best_model = max(
        models,
        key=lambda model: (
            _count_nonempty_clusters(model),
            -model.summary.trainingCost,
        ),
    )
    return best_model.transform(features_df)


def _count_nonempty_clusters(model: KMeansModel) -> int:
    return sum(size > 0 for size in model.summary.clusterSizes)


def cluster_demand_curves(curves: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add a k-means ``cluster`` to :func:`build_demand_curves` output, numbered from 0 by ascending mean ``share_24h``."""
    assignments = _assign_clusters(materialize(curves), num_clusters)
    centroids = summarize_clusters(
        assignments.withColumnRenamed("prediction", "cluster")
    )
    cluster_order = [
        row["cluster"]
        for row in centroids.orderBy("share_24h", *SHARE_COLUMNS).take(num_clusters)
    ]
    cluster = (
        array_position(lit(cluster_order).cast("array<bigint>"), col("prediction")) - 1
    )
    return assignments.select(
        *UNIT, *SHARE_COLUMNS, cluster.cast("int").alias("cluster")
    )


def summarize_clusters(clustered: DataFrame) -> DataFrame:
    """Return the number of ``units`` and the mean curve for each cluster."""
    means = [avg(share).alias(share) for share in SHARE_COLUMNS]
    return clustered.groupBy("cluster").agg(count("*").alias("units"), *means)
