"""Overlapping clusters of unit vectors, using an inverted multi-index (Babenko and Lempitsky, 2012).

Vectors are split into two subvectors, each with its own k-means centres, and a cluster is a pair of
centres. A few thousand centres thus define millions of clusters, which can stay small as the table
grows.
"""

import math

import numpy as np

from indicator_mart.models.batches import register_pickle_by_value

_ITERATIONS = 8
_ROWS_PER_BATCH = 2048
_SAMPLE_PER_CENTRE = 8


def fit_centres(
    sample: np.ndarray, num_clusters: int, min_cosine: float
) -> list[np.ndarray]:
    """Fit centres for each subspace, targeting about ``num_clusters`` pairs, capped by sample size."""
    k = min(
        math.ceil(math.sqrt(num_clusters)), math.ceil(len(sample) / _SAMPLE_PER_CENTRE)
    )
    return [
        _deduplicate_centres(_k_means(half, k), 1 - min_cosine)
        for half in _split_subvectors(sample)
    ]


def nearest_clusters(
    vectors: np.ndarray, centres: list[np.ndarray], overlap: int
) -> np.ndarray:
    """Return the ids of each vector's ``overlap`` nearest clusters, or all if there are fewer."""
    (first_ids, first_distances), (second_ids, second_distances) = (
        _nearest_centres(half, codebook, overlap)
        for half, codebook in zip(_split_subvectors(vectors), centres)
    )
    cluster_ids = (
        first_ids[:, :, None] * len(centres[1]) + second_ids[:, None, :]
    ).reshape(len(vectors), -1)
    distances = (first_distances[:, :, None] + second_distances[:, None, :]).reshape(
        len(vectors), -1
    )
    return np.take_along_axis(
        cluster_ids, distances.argsort(axis=1)[:, :overlap], axis=1
    )


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors.astype(np.float32), 2, axis=1)


def _nearest_centres(
    points: np.ndarray, centres: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's ``k`` nearest centres and its squared distances minus its squared norm."""
    k, results = min(k, len(centres)), []
    for batch in np.array_split(points, math.ceil(len(points) / _ROWS_PER_BATCH)):
        distances = np.square(centres).sum(axis=1) - 2 * batch @ centres.T
        nearest = np.argpartition(distances, k - 1, axis=1)[:, :k].copy()
        results.append((nearest, np.take_along_axis(distances, nearest, axis=1)))
    return tuple(map(np.vstack, zip(*results)))


def _k_means(points: np.ndarray, k: int) -> np.ndarray:
    """Run Lloyd's algorithm with k-means++ seeding, which picks at most one seed per duplicate group."""
    rng = np.random.default_rng(0)
    seeds = []
    squared_distances = np.full(len(points), 4.0)
    while len(seeds) < k and squared_distances.any():
        seeds.append(
            points[
                rng.choice(len(points), p=squared_distances / squared_distances.sum())
            ]
        )
        squared_distances = np.minimum(
            squared_distances, np.square(points - seeds[-1]).sum(axis=1)
        )
    centres = np.array(seeds)
    for _ in range(_ITERATIONS):
        assignments = _nearest_centres(points, centres, 1)[0][:, 0]
        sums = np.zeros_like(centres)
        np.add.at(sums, assignments, points)
        sizes = np.bincount(assignments, minlength=len(centres)).astype(np.float32)
        centres = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def _deduplicate_centres(centres: np.ndarray, squared_radius: float) -> np.ndarray:
    """Drop centres close to an earlier one, so that near-duplicates are not split across clusters."""
    squared_norms = np.square(centres).sum(axis=1)
    is_close = (
        squared_norms[:, None] + squared_norms - 2 * centres @ centres.T
        <= squared_radius
    )
    return centres[~np.tril(is_close, -1).any(axis=1)]


register_pickle_by_value(__name__)
