"""Single-machine reference implementations of the library's distributed algorithms."""

import math

import numpy as np


def haversine_km(origin, destination) -> float:
    (lat1, lng1), (lat2, lng2) = map(math.radians, origin), map(
        math.radians, destination
    )
    sin_half_dlat = math.sin((lat2 - lat1) / 2)
    sin_half_dlng = math.sin((lng2 - lng1) / 2)
    return (
        2
        * 6371
        * math.asin(
            math.sqrt(
                sin_half_dlat**2 + math.cos(lat1) * math.cos(lat2) * sin_half_dlng**2
            )
        )
    )


def min_assignment_cost(cost: np.ndarray) -> float:
    """Return the minimum cost of a rectangular linear assignment problem, using shortest augmenting paths."""
    cost = cost if cost.shape[0] <= cost.shape[1] else cost.T
    assigned_row = np.full(cost.shape[1], -1)
    for row in range(len(cost)):
        distance = cost[row].copy()
        predecessor = np.full(len(assigned_row), -1)
        queue = list(np.flatnonzero(assigned_row >= 0))
        while queue:
            column = queue.pop(0)
            new_distance = (
                distance[column]
                + cost[assigned_row[column]]
                - cost[assigned_row[column], column]
            )
            is_shorter = new_distance < distance - 1e-9
            distance[is_shorter], predecessor[is_shorter] = (
                new_distance[is_shorter],
                column,
            )
            queue += [
                neighbor
                for neighbor in np.flatnonzero(is_shorter & (assigned_row >= 0))
                if neighbor not in queue
            ]
        column = np.where(assigned_row < 0, distance, np.inf).argmin()
        while column >= 0:
            assigned_row[column] = (
                assigned_row[predecessor[column]] if predecessor[column] >= 0 else row
            )
            column = predecessor[column]
    return float(
        sum(cost[row, column] for column, row in enumerate(assigned_row) if row >= 0)
    )


def exact_pagerank(routes: dict[tuple[str, str], int]) -> dict[str, float]:
    stations = sorted({station for route in routes for station in route})
    adjacency = np.array(
        [[routes.get((start, end), 0) for end in stations] for start in stations], float
    )
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transitions = adjacency / adjacency.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(stations)) - 0.85 * transitions.T,
        np.full(len(stations), 0.15 / len(stations)),
    )
    return dict(zip(stations, scores))


def modularity(
    routes: dict[tuple[str, str], int], communities: dict[str, str]
) -> float:
    total_weight, score = sum(routes.values()), 0.0
    for label in set(communities.values()):
        endpoint_counts = {
            route: [communities[station] for station in route].count(label)
            for route in routes
        }
        score += (
            sum(
                weight
                for route, weight in routes.items()
                if endpoint_counts[route] == 2
            )
            / total_weight
        )
        score -= (
            sum(weight * endpoint_counts[route] for route, weight in routes.items())
            / (2 * total_weight)
        ) ** 2
    return score


def min_kmeans_inertia(points: np.ndarray, num_clusters: int) -> float:
    """Return the lowest inertia (sum of squared distances to the nearest centroid) across 100 k-means runs."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(100):
        centroids = rng.choice(points, num_clusters, replace=False)
        for _ in range(20):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        inertias.append(squared_distances.min(axis=1).sum())
    return min(inertias)


def area_under_roc(positives: list[float], negatives: list[float]) -> float:
    return float((np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2)
