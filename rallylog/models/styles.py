"""Serving styles: k-means clustering on each player's ace, double fault and fault rates."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylog.functions.play import is_ace, is_type
from rallylog.plans.events import read_match_events
from rallylog.plans.players import SERVER_FIELDS, with_server_ids
from rallylog.schema import DOUBLE_FAULT, POINT_FAULT, POINT_SCORED
from rallylog.scratch import stage
from rallylog.sources.inputs import Source

RATE_COLUMNS = ("ace_rate", "double_fault_rate", "fault_rate")

# K-means is sensitive to initialization, so this many runs execute in parallel over all players.
_NUM_INITIALIZATIONS = 48
# A run has converged when an iteration lowers its cost by less than this fraction.
_CONVERGENCE_TOLERANCE = 1e-6


def player_style_clusters(
    spark: SparkSession, source: Source, styles: int = 3, min_points: int = 50
) -> DataFrame:
    """Cluster players with at least ``min_points`` service points into serving styles.

    Each rate is scaled to unit variance, and constant rates are ignored. The result is
    deterministic and does not depend on how the input is partitioned.
    """
    return with_styles(
        serving_rates(spark, source).where(F.col("points") >= min_points), styles
    )


def with_styles(rates_df: DataFrame, styles: int) -> DataFrame:
    """Add ``cluster_id`` to a DataFrame containing ``player_id`` and :data:`RATE_COLUMNS`."""
    players_df = stage(rates_df)
    scaled_rates = _standardize_rates(players_df)
    if not scaled_rates:
        return players_df.withColumn("cluster_id", F.lit(0))

    features_df = players_df.select("player_id", F.array(*scaled_rates).alias("point"))
    centroids, costs = _run_kmeans(features_df, _init_centroids(features_df, styles))
    # Runs with the same clustering differ only by rounding error, which must not break the tie.
    best_centroids = centroids[np.isclose(costs, costs.min(), rtol=1e-9).argmax()]
    distances = _squared_distances(
        F.array(*scaled_rates), _array_literal(best_centroids), best_centroids.shape
    )
    return players_df.withColumn("cluster_id", _nearest_centroid(distances))


def serving_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each player's service point count and per-point ace, double fault and fault rates."""
    is_scored = is_type(POINT_SCORED)
    conditions = (
        is_scored & is_ace(),
        is_scored & (F.col("point_type") == DOUBLE_FAULT),
        is_type(POINT_FAULT),
    )
    rates = [
        F.try_divide(F.count_if(condition), F.count_if(is_scored)).alias(name)
        for name, condition in zip(RATE_COLUMNS, conditions)
    ]
    events_df = with_server_ids(
        read_match_events(spark, source, *SERVER_FIELDS, "point_type")
    ).rows()
    return events_df.groupBy("player_id").agg(
        F.count_if(is_scored).alias("points"), *rates
    )


def _standardize_rates(players_df: DataFrame) -> list[Column]:
    """Return a z-score expression for each non-constant rate."""

    def rate_stats(rate: str) -> Column:
        mean_and_stddev = F.struct(
            F.avg(rate).alias("mean"), F.stddev_pop(rate).alias("spread")
        )
        return F.when(F.max(rate) > F.min(rate), mean_and_stddev)

    stats_by_rate = zip(
        RATE_COLUMNS, players_df.agg(*map(rate_stats, RATE_COLUMNS)).first()
    )
    return [
        (F.col(rate) - stats.mean) / stats.spread
        for rate, stats in stats_by_rate
        if stats
    ]


def _init_centroids(features_df: DataFrame, styles: int) -> np.ndarray:
    """Sample players by id hash as initial centroids, indexed by run, style and rate.

    A few outliers may warrant their own cluster, so the sampling weight grows with the squared
    distance from the mean.
    """
    weight = F.aggregate("point", F.lit(1.0), lambda acc, x: acc + x**2)
    sampling_key = -F.log(F.xxhash64("player_id", "draw") / 2.0**64 + 0.5) / F.col(
        "importance"
    )
    candidates_df = features_df.withColumn("importance", weight).withColumn(
        "draw", F.explode(F.sequence(F.lit(1), F.lit(_NUM_INITIALIZATIONS * styles)))
    )
    samples = sorted(
        candidates_df.groupBy("draw").agg(F.min_by("point", sampling_key)).collect()
    )
    return np.array([point for _, point in samples]).reshape(
        _NUM_INITIALIZATIONS, styles, -1
    )


def _run_kmeans(
    features_df: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run each k-means initialization to convergence. Active runs share one job per iteration."""
    costs = np.full(len(centroids), np.inf)
    active_runs = np.arange(len(centroids))
    point = F.col("point")
    distances = F.col("distances")
    means = F.array(*[F.avg(point[dim]) for dim in range(centroids.shape[2])])
    total_cost = F.sum(F.array_min(distances))
    while len(active_runs):
        runs_df = features_df.select(
            point,
            F.posexplode(_array_literal(centroids[active_runs])).alias("start", "own"),
        )
        distances_df = runs_df.withColumn(
            "distances", _squared_distances(point, F.col("own"), centroids.shape[1:])
        )
        clusters_df = distances_df.groupBy("start", _nearest_centroid(distances)).agg(
            means, total_cost
        )
        previous_costs, costs[active_runs] = costs[active_runs], 0
        for run, cluster, mean, cost in clusters_df.collect():
            centroids[active_runs[run], cluster] = mean
            costs[active_runs[run]] += cost
        active_runs = active_runs[
            costs[active_runs] < previous_costs * (1 - _CONVERGENCE_TOLERANCE)
        ]
    return centroids, costs


def _squared_distances(
    point: Column, centroids: Column, shape: tuple[int, int]
) -> Column:
    def squared_distance(centroid: Column) -> Column:
        return sum((point[dim] - centroid[dim]) ** 2 for dim in range(shape[1]))

    return F.array(
        *[squared_distance(centroids[cluster]) for cluster in range(shape[0])]
    )


def _nearest_centroid(distances: Column) -> Column:
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _array_literal(values: np.ndarray) -> Column:
    """Encode a nested array as a single literal so every iteration can reuse the generated code."""
    ddl_type = "array<" * values.ndim + "double" + ">" * values.ndim
    return F.from_json(F.lit(json.dumps(values.tolist())), ddl_type)
