"""Cluster symbols by their intraday volume profile over the regular session.

A single k-means run often converges to a poor local optimum when a few thinly traded symbols are outliers,
and each restart costs several passes over the data. Instead, Spark computes many micro-clusters once; their
weighted centroids, a fixed number of points, are clustered on the driver with many random restarts; and
Lloyd's algorithm refines the best result on all symbols.
"""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import QUARTER_HOUR, time_bucket
from tickloom.functions.numbers import sum_or_zero
from tickloom.operators.returns import SLOTS_PER_DAY
from tickloom.sources.workspace import checkpointed

# Quarter-hour slots from 14:30 (inclusive) to 21:00 (exclusive) UTC.
SESSION_SLOTS = range(58, 84)
SMALL_CLUSTERS = 100
_NUM_RESTARTS = 100
_MAX_STEPS = 1000
_CONVERGENCE_TOLERANCE = 1e-3


def volume_shapes(bars: DataFrame) -> DataFrame:
    """Compute each symbol's session ``total_volume`` and ``shape``, the fraction traded in each quarter-hour."""
    day_slot = F.pmod(time_bucket("bar_time", QUARTER_HOUR), F.lit(SLOTS_PER_DAY))
    volumes = (
        bars.filter(
            (F.col("volume") > 0)
            & day_slot.between(SESSION_SLOTS[0], SESSION_SLOTS[-1])
        )
        .groupBy("symbol", day_slot.alias("clock"))
        .agg(F.sum("volume").alias("volume"))
        .groupBy("symbol")
        .agg(
            sum_or_zero("volume").alias("total_volume"),
            F.map_from_entries(F.collect_list(F.struct("clock", "volume"))).alias(
                "by_clock"
            ),
        )
    )
    session_slots = F.sequence(F.lit(SESSION_SLOTS[0]), F.lit(SESSION_SLOTS[-1]))
    shape = F.transform(
        session_slots,
        lambda slot: F.zeroifnull(F.col("by_clock")[slot]) / F.col("total_volume"),
    )
    return volumes.select("symbol", "total_volume", shape.alias("shape"))


def _fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, count: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ on a small set of points and return the cost and at most ``count`` centroids."""

    def squared_distances_to(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    centroids, sampling_weights = points[:0], weights
    while len(centroids) < count and sampling_weights.any():
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances_to(centroids).min(axis=1)
    for _ in range(_MAX_STEPS):
        labels = squared_distances_to(centroids).argmin(axis=1)
        member_weights = (labels == np.unique(labels)[:, None]) * weights
        centroids, prev_centroids = (
            member_weights @ points / member_weights.sum(axis=1, keepdims=True),
            centroids,
        )
        if np.array_equal(centroids, prev_centroids):
            return weights @ squared_distances_to(centroids).min(axis=1), centroids
    raise RuntimeError(f"the starting centres did not settle in {_MAX_STEPS} steps")


def _initial_centroids(shapes: DataFrame, count: int, seed: int) -> np.ndarray:
    features = shapes.select(array_to_vector(F.col("shape")).alias("features"))
    # Unlike the block solver, the row solver handles fewer distinct points than clusters.
    model = KMeans(
        k=max(SMALL_CLUSTERS, count), maxIter=3, solver="row", seed=seed
    ).fit(features)
    points = np.array(model.clusterCenters())
    weights = np.array(model.summary.clusterSizes[: len(points)], dtype=float)
    points, weights = points[weights > 0], weights[weights > 0]
    rng = np.random.default_rng(seed)
    results = (
        _fit_weighted_kmeans(points, weights, count, rng) for _ in range(_NUM_RESTARTS)
    )
    return min(results, key=lambda result: result[0])[1]


def _squared_distances(centroids: np.ndarray) -> Column:
    """Return an array column with the squared distance from ``shape`` to each centroid."""

    def squared_distance_to(centroid: np.ndarray) -> Column:
        diffs = F.zip_with("shape", F.lit(centroid), lambda share, mean: share - mean)
        return F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)

    return F.array(*map(squared_distance_to, centroids))


def cluster_means(members: DataFrame) -> DataFrame:
    """Compute each cluster's size (``symbols``) and centroid (``mean_shape``)."""
    mean_shape = F.array(*[F.avg(F.col("shape")[i]) for i in range(len(SESSION_SLOTS))])
    return members.groupBy("cluster_no").agg(
        F.count("*").alias("symbols"), mean_shape.alias("mean_shape")
    )


def cluster_shapes(shapes: DataFrame, count: int, seed: int = 0) -> DataFrame:
    """Add ``cluster_no``, in ``[0, count)``, and the ``squared_distance`` to that cluster's centroid."""
    shapes = checkpointed(shapes)
    if shapes.isEmpty():
        return shapes.withColumns(
            {"cluster_no": F.lit(0), "squared_distance": F.lit(0.0)}
        )
    centroids = _initial_centroids(shapes, count, seed)
    for _ in range(_MAX_STEPS):
        nearest = (
            F.array_position("distances", F.array_min("distances")).cast("int") - 1
        )
        members = shapes.withColumn(
            "distances", _squared_distances(centroids)
        ).withColumn("cluster_no", nearest)
        means = sorted(cluster_means(members).collect())
        centroids, prev_centroids = (
            np.array([cluster.mean_shape for cluster in means]),
            centroids,
        )
        if (
            centroids.shape == prev_centroids.shape
            and np.abs(centroids - prev_centroids).max() < _CONVERGENCE_TOLERANCE
        ):
            break
    else:
        raise RuntimeError(f"the clusters did not settle in {_MAX_STEPS} steps")
    # Renumber the clusters in case the last iteration left one empty.
    cluster_no = (
        F.array_position(
            F.lit([cluster.cluster_no for cluster in means]), F.col("cluster_no")
        )
        - 1
    )
    return (
        members.withColumn("cluster_no", cluster_no.cast("int"))
        .withColumn(
            "squared_distance", F.get(_squared_distances(centroids), "cluster_no")
        )
        .drop("distances")
    )
