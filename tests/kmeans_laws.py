"""Brute-force reference clustering on per-customer points, and assertions for k-means invariants."""

import numpy as np

from patronage.schema import RANKED_LABELS


def standardized(features):
    values = np.asarray(features, dtype=float)
    stddevs = values.std(axis=0)
    return (values - values.mean(axis=0)) / np.where(stddevs > 0, stddevs, 1)


def pairwise_distances(points, other_points):
    return np.linalg.norm(points[:, None, :] - other_points[None, :, :], axis=2)


def run_lloyd(points, centroids):
    """Run Lloyd's algorithm and return the centroids. An empty cluster keeps its previous centroid."""
    for _ in range(300):
        labels = pairwise_distances(points, centroids).argmin(axis=1)
        updated = [
            points[labels == i].mean(axis=0) if i in labels else old
            for i, old in enumerate(centroids)
        ]
        if np.array_equal(updated, centroids):
            break
        centroids = np.array(updated)
    return centroids


def squared_error(points, centroids):
    return (pairwise_distances(points, centroids).min(axis=1) ** 2).sum()


def best_reference_inertia(points, k):
    """Return the lowest inertia across 20 independent k-means++ initializations."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(20):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            weights = pairwise_distances(points, centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [centroids, rng.choice(points, p=weights / weights.sum())]
            )
        inertias.append(squared_error(points, run_lloyd(points, centroids)))
    return min(inertias)


def silhouette_scores(points, labels):
    """Compute each customer's exact silhouette score from the distances to all other customers."""
    labels, scores = np.asarray(labels), []
    cluster_masks = {label: labels == label for label in set(labels)}
    for point, point_label in zip(points, labels):
        distances = np.linalg.norm(points - point, axis=1)
        n_other_members = cluster_masks[point_label].sum() - 1
        intra_dist = distances[cluster_masks[point_label]].sum() / max(
            n_other_members, 1
        )
        inter_dist = min(
            distances[mask].mean()
            for label, mask in cluster_masks.items()
            if label != point_label
        )
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if n_other_members
            else 0.0
        )
    return np.array(scores)


def assert_converged(points, centroids):
    """Assert that each centroid is the mean of its assigned points, and return the cluster labels."""
    labels = pairwise_distances(points, centroids).argmin(axis=1)
    assert set(labels) == set(range(len(centroids)))
    np.testing.assert_allclose(
        centroids,
        [points[labels == i].mean(axis=0) for i in range(len(centroids))],
        atol=1e-9,
    )
    return labels


def assert_good_segments(points, segments, slack=0.05, settled=1.0):
    """Assert that the five segments have converged, are labelled by rank and have inertia close to a reference fit."""
    labels = np.array([RANKED_LABELS.index(segment) for segment in segments])
    means = np.array(
        [points[labels == i].mean(axis=0) for i in range(len(RANKED_LABELS))]
    )
    assert (np.diff(means.sum(axis=1)) <= 1e-12).all()
    assert (
        pairwise_distances(points, means).argmin(axis=1) == labels
    ).mean() >= settled
    assert ((points - means[labels]) ** 2).sum() <= (
        1 + slack
    ) * best_reference_inertia(points, len(means)) + 1e-9
