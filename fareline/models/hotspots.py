"""Cluster pickups with k-means to find hotspots where cabs can wait."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.frames import literal_frame

LatLon = tuple[float, float]

_HOTSPOT_SCHEMA = {
    "hotspot_no": "int",
    "centre_lat": "double",
    "centre_lon": "double",
    "nb_events": "bigint",
}
_CELLS_PER_BAND = 32
_MAX_GRID_STEPS = 300


@dataclass(frozen=True)
class Area:
    """A bounding box in degrees, split into equal tiles. The tile count sets the cluster count."""

    south: float
    north: float
    west: float
    east: float
    lat_bands: int
    lon_bands: int


SERVICE_AREA = Area(
    south=40.70, north=40.85, west=-74.02, east=-73.90, lat_bands=4, lon_bands=3
)


def _fit_coarse_centroids(pickups: DataFrame, area: Area) -> list[LatLon]:
    """Run k-means on a fixed-size grid of pickup counts, initialised with the mean of each tile."""

    def get_cell_index(name: str, low: float, high: float, bands: int) -> Column:
        nb_cells = bands * _CELLS_PER_BAND
        return F.least(
            F.floor((F.col(name) - low) / (high - low) * nb_cells), F.lit(nb_cells - 1)
        )

    grid = pickups.groupBy(
        get_cell_index("lat", area.south, area.north, area.lat_bands),
        get_cell_index("lon", area.west, area.east, area.lon_bands),
    ).agg(F.count("*"), F.avg("lat"), F.avg("lon"))
    cells = np.array(sorted(grid.collect()), dtype=float)
    if not len(cells):
        return []
    weights, points = cells[:, 2], cells[:, 3:]
    labels = (
        cells[:, 0] // _CELLS_PER_BAND * area.lon_bands + cells[:, 1] // _CELLS_PER_BAND
    )
    for _ in range(_MAX_GRID_STEPS):
        cluster_masks = [labels == label for label in np.unique(labels)]
        centroids = np.array(
            [
                np.average(points[mask], axis=0, weights=weights[mask])
                for mask in cluster_masks
            ]
        )
        previous_labels, labels = labels, ((points[:, None] - centroids) ** 2).sum(
            axis=2
        ).argmin(axis=1)
        if (labels == previous_labels).all():
            break
    return sorted(map(tuple, centroids.tolist()))


def _with_nearest_centre(pickups: DataFrame, centroids: list[LatLon]) -> DataFrame:
    """Add the nearest centroid's 1-based ``number`` (lowest on ties) and squared distance ``gap``."""
    squared_distances = F.array(
        *(
            (F.col("lat") - lat) ** 2 + (F.col("lon") - lon) ** 2
            for lat, lon in centroids
        )
    )
    return (
        pickups.withColumn("gaps", squared_distances)
        .withColumn("gap", F.array_min("gaps"))
        .withColumn("number", F.array_position("gaps", F.col("gap")))
    )


def _compute_cluster_stats(
    pickups: DataFrame, centroids: list[LatLon]
) -> tuple[list[LatLon], list[int]]:
    """Return the mean and size of each non-empty cluster, in centroid order."""

    def clamped_mean(name: str) -> Column:
        # Clamp to the value range so the mean of identical points has no rounding error.
        return F.least(F.greatest(F.avg(name), F.min(name)), F.max(name))

    clusters = _with_nearest_centre(pickups, centroids).groupBy("number")
    rows = sorted(
        clusters.agg(clamped_mean("lat"), clamped_mean("lon"), F.count("*")).collect()
    )
    return [(lat, lon) for _, lat, lon, _ in rows], [size for *_, size in rows]


def _find_farthest_points(
    pickups: DataFrame, centroids: list[LatLon], count: int
) -> list[LatLon]:
    """Return up to ``count`` distinct non-centroid points, farthest from any centroid first."""
    if not count:
        return []
    candidates = _with_nearest_centre(pickups.distinct(), centroids).filter(
        F.col("gap") > 0
    )
    return [
        (row.lat, row.lon)
        for row in candidates.orderBy(F.desc("gap"), "lat", "lon").take(count)
    ]


def find_hotspots(
    events: DataFrame, area: Area = SERVICE_AREA, tolerance: float = 0.0005
) -> DataFrame:
    """Find as many centroids as the area has tiles, or one per distinct point if there are fewer.

    Centroids are numbered by latitude, then longitude. Each has at least one pickup and lies within
    ``tolerance`` degrees of its cluster mean. No iteration increases the k-means cost, so the
    clusters are at least as compact as the area's equal tiles.

    Most iterations run on a grid of counts. Final iterations over the raw pickups verify the
    centroids and compute exact counts, usually in a single pass.
    """
    points = events.select(
        F.col("pickup_lat").alias("lat"), F.col("pickup_lon").alias("lon")
    )
    pickups = points.filter(
        F.col("lat").between(area.south, area.north)
        & F.col("lon").between(area.west, area.east)
    )
    centroids = _fit_coarse_centroids(pickups, area)
    sizes = []
    while centroids:
        means, sizes = _compute_cluster_stats(pickups, centroids)
        new_seeds = _find_farthest_points(
            pickups, means, area.lat_bands * area.lon_bands - len(means)
        )
        converged = (
            len(means) == len(centroids)
            and max(map(math.dist, means, centroids)) <= tolerance
        )
        if converged and not new_seeds:
            break
        centroids = sorted({*means, *new_seeds})
    clusters = zip(centroids, sizes, strict=True)
    rows = [
        (number, *centroid, size)
        for number, (centroid, size) in enumerate(clusters, start=1)
    ]
    return literal_frame(events.sparkSession, rows, _HOTSPOT_SCHEMA)
