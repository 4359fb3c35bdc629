"""Brute-force reference implementations of the models, and clustering invariant checks."""

import numpy as np

from fareline.models.hotspots import SERVICE_AREA


def compute_stationary_scores(
    routes: list[tuple[int, int]], damping: float = 0.85
) -> dict[int, float]:
    """Solve directly for the PageRank stationary distribution, given one zone pair per trip."""
    zones = sorted({zone for route in routes for zone in route})
    transitions = np.zeros((len(zones), len(zones)))
    np.add.at(transitions, tuple(np.searchsorted(zones, routes).T), 1)
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(zones), (1 - damping) / len(zones))
    return dict(
        zip(
            zones,
            np.linalg.solve(np.eye(len(zones)) - damping * transitions.T, teleport),
            strict=True,
        )
    )


def compute_trimmed_fare_stats(fares: np.ndarray) -> list[float]:
    """Sigma-clip a zone's individual fares and return the statistics ``fare_limits`` reports."""
    inliers, passes = np.asarray(fares), 0
    while passes < 5:
        is_inlier = np.abs(inliers - inliers.mean()) <= 3 * inliers.std() + 0.000001
        if is_inlier.all():
            break
        inliers, passes = inliers[is_inlier], passes + 1
    return [
        len(fares),
        len(inliers),
        passes,
        inliers.min(),
        inliers.max(),
        inliers.mean(),
    ]


def assert_valid_hotspots(hotspots: list[tuple], pickups: list[tuple]) -> None:
    """Assert that centroids are sequentially numbered, distinct and converged.

    Their inertia must not exceed that of a 4x3 grid over the service area.
    """
    low = np.array([SERVICE_AREA.south, SERVICE_AREA.west])
    high = np.array([SERVICE_AREA.north, SERVICE_AREA.east])
    points = np.array(pickups, dtype=float)
    points = points[((points >= low) & (points <= high)).all(axis=1)]

    cluster_ids, latitudes, longitudes, sizes = zip(*sorted(hotspots), strict=True)
    centroids = list(zip(latitudes, longitudes, strict=True))
    assert cluster_ids == tuple(range(1, min(12, len(np.unique(points, axis=0))) + 1))
    assert centroids == sorted(set(centroids))

    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    for index, centroid in enumerate(centroids):
        members = points[sq_distances.argmin(axis=1) == index]
        assert len(members) == sizes[index] > 0
        assert np.linalg.norm(members.mean(axis=0) - centroid) <= 0.001

    cell_ids = np.minimum(
        ((points - low) / (high - low) * (4, 3)).astype(int), (3, 2)
    ) @ (3, 1)
    points_by_cell = [points[cell_ids == cell_id] for cell_id in set(cell_ids)]
    assert (
        sq_distances.min(axis=1).sum()
        <= sum(cell.var(axis=0).sum() * len(cell) for cell in points_by_cell) + 1e-15
    )
