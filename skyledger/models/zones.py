"""Cluster a region's traffic into compact zones using spherical k-means."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import Point, Vector
from skyledger.functions.reports import MONITORED_REGION, BoundingBox
from skyledger.workspace import stage

_SEED_CELL_DEGREES = 0.25

# A squared chord length below this is rounding error; stored positions are a thousand times farther apart.
_DISTANCE_EPSILON = 1e-18


def cluster_traffic_zones(
    history: DataFrame,
    num_zones: int = 12,
    region: BoundingBox = MONITORED_REGION,
    min_gain: float = 0.005,
) -> DataFrame:
    """Return the zone and zone centroid for every report in ``region``.

    Centroids are initialised on a grid of weighted cells, whose size does not grow with the history.
    They are then refined on the individual reports until the relative cost reduction would be less
    than ``min_gain``, which usually takes a single pass.
    """
    points = history.filter(region.holds_position()).select(
        "id", "latitude", "longitude", *Point.of().vector().named()
    )
    centroids = _refine_centroids(
        points, _init_centroids(points, num_zones), num_zones, min_gain
    )
    coordinates = {
        "centre_lat": np.degrees(np.arcsin(centroids[:, 2])),
        "centre_lon": np.degrees(np.arctan2(centroids[:, 1], centroids[:, 0])),
    }
    return _with_nearest_zone(points, centroids).select(
        "id",
        "zone",
        *(
            F.get(F.lit(values.tolist()), "zone").alias(name)
            for name, values in coordinates.items()
        ),
    )


def _init_centroids(points: DataFrame, num_zones: int) -> np.ndarray:
    cell_keys = [F.floor(degrees / _SEED_CELL_DEGREES) for degrees in Point.of()]
    means = (F.round(F.avg(axis), 9).alias(axis) for axis in Vector._fields)
    cells = (
        points.groupBy(*cell_keys)
        .agg(F.count("*").alias("weight"), *means)
        .select("weight", *Vector._fields)
    )
    cells = stage(cells.sortWithinPartitions(*Vector._fields), "zone-cells")
    if len(cells.take(2)) < 2:
        return np.array([[1.0, 0.0, 0.0]])
    kmeans = KMeans(k=num_zones, weightCol="weight", maxIter=40, tol=2e-3, seed=0)
    model = kmeans.fit(
        cells.withColumn("features", array_to_vector(F.array(*Vector._fields)))
    )
    return _normalize_vectors(np.array(model.clusterCenters()))


def _refine_centroids(
    points: DataFrame, centroids: np.ndarray, num_zones: int, min_gain: float
) -> np.ndarray:
    """Run Lloyd's algorithm on all reports, seeding each missing zone at the report farthest from its centroid."""
    while True:
        stats = (
            _with_nearest_zone(points, centroids)
            .groupBy("zone")
            .agg(
                F.array(*map(F.sum, Vector._fields)).alias("pull"),
                F.sum("cost").alias("cost"),
                F.max("cost").alias("worst"),
                F.array(*(F.max_by(axis, "cost") for axis in Vector._fields)).alias(
                    "farthest"
                ),
            )
            .collect()
        )
        if not stats:
            return centroids
        stats.sort(key=lambda row: row.zone)
        vector_sums = np.array([row.pull for row in stats])
        new_centroids = _normalize_vectors(vector_sums)
        widest_zone = max(stats, key=lambda row: row.worst)
        squared_shift = (
            (new_centroids - centroids[[row.zone for row in stats]]) ** 2
        ).sum(axis=1)
        gain = np.linalg.norm(vector_sums, axis=1) @ np.where(
            squared_shift > _DISTANCE_EPSILON**1.5, squared_shift, 0.0
        )
        if len(stats) < num_zones and widest_zone.worst > _DISTANCE_EPSILON:
            centroids = np.vstack(
                [new_centroids, _normalize_vectors(np.array([widest_zone.farthest]))]
            )
        elif gain > min_gain * sum(row.cost for row in stats):
            centroids = new_centroids
        else:
            return centroids


def _with_nearest_zone(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    offsets = (Vector.of().minus(Vector(*centroid)) for centroid in centroids.tolist())
    return (
        points.withColumn("costs", F.array(*(offset.dot(offset) for offset in offsets)))
        .withColumn("cost", F.array_min("costs"))
        .withColumn("zone", (F.array_position("costs", F.col("cost")) - 1).cast("int"))
    )


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
