"""The NumPy steps that run inside tasks, on weighted cells.

This module imports nothing from the package and travels to the executors by value, so they need
NumPy but no copy of the library.
"""

import math
import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_DISTANCES_PER_BLOCK = 1_000_000


def to_matrix(rows: pa.Table | pa.RecordBatch, names: Sequence[str]) -> np.ndarray:
    """The named columns side by side."""
    return np.column_stack([rows[name].to_numpy() for name in names])


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """A row per point and a column per other point."""
    return sum(
        (points[:, [axis]] - others[:, axis]) ** 2 for axis in range(points.shape[1])
    )


def fit(
    points: np.ndarray,
    weights: np.ndarray,
    k: int,
    seed: Sequence[int],
    iterations: int,
) -> tuple[float, np.ndarray, np.ndarray]:
    """One start's squared error, its centres from best to worst, and each point's cluster.

    Renumbering can move a point that is equally far from two centres, so the fit settles once more after it.
    """
    centres = init_centroids(points, weights, k, np.random.default_rng(seed))
    centres = run_lloyd(points, weights, centres, iterations, refill=True)
    best_first = centres[np.argsort(-centres.sum(axis=1), kind="stable")]
    centres = run_lloyd(points, weights, best_first, iterations, refill=True)
    distances = squared_distances(points, centres)
    return math.fsum(weights * distances.min(axis=1)), centres, distances.argmin(axis=1)


def init_centroids(
    points: np.ndarray, weights: np.ndarray, k: int, random: np.random.Generator
) -> np.ndarray:
    """Greedy k-means++ (Arthur and Vassilvitskii, 2007): of a few far-flung draws, keep the most useful."""
    chosen = [random.choice(len(points), p=weights / weights.sum())]
    gaps = squared_distances(points, points[chosen])[:, 0]
    while len(chosen) < k:
        pull = weights * gaps
        draws = random.choice(len(points), size=2 + int(np.log(k)), p=pull / pull.sum())
        outcomes = np.minimum(gaps[:, None], squared_distances(points, points[draws]))
        best = (weights @ outcomes).argmin()
        chosen.append(draws[best])
        gaps = outcomes[:, best]
    return points[chosen]


def run_lloyd(
    points: np.ndarray,
    weights: np.ndarray,
    centres: np.ndarray,
    iterations: int,
    refill: bool,
) -> np.ndarray:
    """Lloyd's iterations until no point changes cluster.

    A centre without points stays where it is or, with `refill`, jumps to the worst-served point.
    """
    centres, previous = centres.copy(), None
    for _ in range(iterations):
        distances = squared_distances(points, centres)
        nearest = distances.argmin(axis=1)
        if np.array_equal(nearest, previous):
            break
        previous = nearest
        sizes = np.bincount(nearest, weights, len(centres))
        totals = np.column_stack(
            [np.bincount(nearest, weights * axis, len(centres)) for axis in points.T]
        )
        centres[sizes > 0] = totals[sizes > 0] / sizes[sizes > 0, None]
        if refill and not sizes.all():
            centres[sizes.argmin()] = points[distances.min(axis=1).argmax()]
    return centres


def sum_cluster_distances(
    points: np.ndarray,
    cells: np.ndarray,
    weights: np.ndarray,
    labels: np.ndarray,
    spreads: np.ndarray | float = 0,
) -> np.ndarray:
    """Each point's summed distance from the customers of each cluster, in blocks of bounded size.

    `labels` number the cells' clusters from 0. `spreads` are added to the squared distances.
    """
    membership = np.zeros((len(cells), labels.max() + 1))
    membership[np.arange(len(cells)), labels] = weights
    blocks = np.array_split(
        points, 1 + len(points) * len(cells) // _MAX_DISTANCES_PER_BLOCK
    )
    distances = (np.sqrt(squared_distances(block, cells) + spreads) for block in blocks)
    return np.concatenate(
        [np.einsum("ij,jk->ik", block, membership) for block in distances]
    )


def silhouette_scores(
    own_totals: np.ndarray,
    other_totals: np.ndarray,
    labels: np.ndarray,
    sizes: np.ndarray,
) -> np.ndarray:
    """The silhouette (Rousseeuw, 1987) of points, from `distance_totals` for their own and for other clusters."""
    is_own = labels[:, None] == np.arange(len(sizes))
    companions = sizes[labels] - 1
    inside = own_totals[is_own] / np.maximum(companions, 1)
    outside = np.where(is_own, np.inf, other_totals / sizes).min(axis=1)
    widest = np.maximum(inside, outside)
    return np.divide(
        outside - inside,
        widest,
        out=np.zeros(len(labels)),
        where=(companions > 0) & (widest > 0),
    )
