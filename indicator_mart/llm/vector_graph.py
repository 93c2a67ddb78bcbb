"""Build and search a flat proximity graph over one shard of unit vectors within a single task.

The graph and its pruning rule follow Subramanya et al., "DiskANN", 2019. A graph is a matrix with
a row of neighbours per vector, padded with ``NO_NODE``. Searches are vectorized over each batch.
"""

from dataclasses import dataclass

import numpy as np

from indicator_mart.llm.workers import distinct, enumerate_runs
from indicator_mart.models.batches import register_pickle_by_value

NO_NODE = -1

_BATCH_SIZE = 256


@dataclass(frozen=True)
class GraphConfig:
    """Maximum out-degree, search beam width and pruning relaxation factor."""

    degree: int = 20
    beam: int = 24
    alpha: float = 1.2


def medoid(vectors: np.ndarray) -> int:
    return int((vectors @ vectors.mean(axis=0)).argmax())


def build_graph(vectors: np.ndarray, config: GraphConfig) -> np.ndarray:
    """Insert the vectors in growing batches: search, prune the candidates and add reverse edges."""
    graph = np.full((len(vectors), config.degree), NO_NODE)
    entry_point = medoid(vectors)
    pending = np.random.default_rng(0).permutation(
        np.delete(np.arange(len(vectors)), entry_point)
    )
    while len(pending):
        points, pending = np.split(
            pending, [min(_BATCH_SIZE, len(vectors) - len(pending))]
        )
        nearest = _greedy_search(
            vectors, graph, entry_point, vectors[points], config.beam
        )
        graph[points] = robust_prune(vectors, points, nearest, config)

        rows, columns = np.nonzero(graph[points] != NO_NODE)
        targets = graph[points[rows], columns]
        incoming = build_adjacency(targets, points[rows], len(vectors))[
            :, : config.beam
        ]
        targets = distinct(targets)
        candidates = np.hstack([graph[targets], incoming[targets]])
        for batch in _batch_slices(len(targets)):
            graph[targets[batch]] = robust_prune(
                vectors, targets[batch], candidates[batch], config
            )
    return graph


def robust_prune(
    vectors: np.ndarray, points: np.ndarray, candidates: np.ndarray, config: GraphConfig
) -> np.ndarray:
    """Select each point's neighbours, nearest first, skipping those occluded by a selected one.

    A strict pass runs before the pass relaxed by ``alpha``, so edges leaving a dense cluster of
    duplicates are selected before the duplicates can fill every neighbour slot.
    """
    distances = 1 - np.einsum("pcd,pd->pc", vectors[candidates], vectors[points])
    distances[candidates == NO_NODE] = np.inf
    order = distances.argsort(axis=1)[:, : (candidates != NO_NODE).sum(axis=1).max()]
    candidates, distances = (
        np.take_along_axis(x, order, axis=1) for x in (candidates, distances)
    )
    candidate_vectors = vectors[candidates]
    pairwise_distances = 1 - candidate_vectors @ candidate_vectors.transpose(0, 2, 1)

    selected = np.zeros(candidates.shape, bool)
    free_slots = np.full(len(points), config.degree)
    for alpha in (1, config.alpha):
        # Cosine distance is half the squared Euclidean distance, so alpha is squared.
        occludes = np.triu(alpha**2 * pairwise_distances <= distances[:, None, :])
        is_eligible = (candidates != NO_NODE) & ~selected
        for column in range(candidates.shape[1]):
            accepted = is_eligible[:, column] & (free_slots > 0)
            free_slots -= accepted
            selected[:, column] |= accepted
            is_eligible &= ~(selected[:, [column]] & occludes[:, column])
    return build_adjacency(
        np.nonzero(selected)[0], candidates[selected], len(points), config.degree
    )


def range_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray | None,
    min_cosine: float,
    beam_width: int,
) -> np.ndarray:
    """Return a query-by-vector mask of the hits found in range. ``queries=None`` queries every vector.

    A greedy search from the medoid finds the initial hits. These are expanded along edges in both
    directions until no new hits are found, so the beam width does not limit the number of results.
    """
    if queries is None:
        queries = vectors
        hits = np.eye(len(vectors), dtype=bool)
    else:
        hits = np.zeros((len(queries), len(vectors)), bool)
    entry_point = medoid(vectors)
    for batch in _batch_slices(len(queries)):
        nearest = _greedy_search(
            vectors, graph, entry_point, queries[batch], beam_width
        )
        cosines = np.einsum("qbd,qd->qb", vectors[nearest], queries[batch])
        rows, columns = np.nonzero((cosines >= min_cosine) & (nearest != NO_NODE))
        hits[batch][rows, nearest[rows, columns]] = True

    adjacency = np.zeros((len(vectors), len(vectors)), np.float32)
    rows, columns = np.nonzero(graph != NO_NODE)
    adjacency[rows, graph[rows, columns]] = adjacency[graph[rows, columns], rows] = 1
    for batch in _batch_slices(len(queries)):
        _expand_hits(vectors, adjacency, queries[batch], hits[batch], min_cosine)
    return hits


def build_adjacency(
    sources: np.ndarray, targets: np.ndarray, num_nodes: int, min_width: int = 1
) -> np.ndarray:
    """Convert an edge list to padded adjacency lists with at least ``min_width`` columns."""
    degrees = np.bincount(sources, minlength=num_nodes)
    graph = np.full((num_nodes, max(min_width, degrees.max())), NO_NODE)
    graph[enumerate_runs(degrees)] = targets[np.argsort(sources, kind="stable")]
    return graph


def _greedy_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    entry_point: int,
    queries: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Find each query's nearest vectors by expanding its best unvisited candidate until none remain."""
    nodes = np.full((len(queries), beam_width), NO_NODE)
    cosines = np.full(nodes.shape, -np.inf, np.float32)
    nodes[:, 0], cosines[:, 0] = entry_point, queries @ vectors[entry_point]
    unvisited = nodes != NO_NODE
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    seen[:, [entry_point, NO_NODE]] = True
    while len(active := np.flatnonzero(unvisited.any(axis=1))):
        best = unvisited[active].argmax(axis=1)
        unvisited[active, best] = False
        neighbours = graph[nodes[active, best]]
        is_new = ~seen[active[:, None], neighbours]
        seen[active[:, None], neighbours] = True
        scores = (vectors[neighbours] @ queries[active, :, None])[:, :, 0]
        updates = (
            np.where(is_new, scores, -np.inf),
            np.where(is_new, neighbours, NO_NODE),
            is_new,
        )
        order = np.argsort(-np.hstack([cosines[active], updates[0]]), axis=1)[
            :, :beam_width
        ]
        for state, update in zip((cosines, nodes, unvisited), updates):
            state[active] = np.take_along_axis(
                np.hstack([state[active], update]), order, axis=1
            )
    return nodes


def _expand_hits(
    vectors: np.ndarray,
    adjacency: np.ndarray,
    queries: np.ndarray,
    hits: np.ndarray,
    min_cosine: float,
) -> None:
    active = np.arange(len(queries))
    frontier = hits.copy()
    while len(sources := np.flatnonzero(frontier.any(axis=0))):
        reached = (
            frontier[:, sources].astype(np.float32) @ adjacency[sources] > 0
        ) & ~hits[active]
        targets = np.flatnonzero(reached.any(axis=0))
        reached[:, targets] &= queries[active] @ vectors[targets].T >= min_cosine
        hits[active] |= reached
        has_new_hits = reached.any(axis=1)
        active = active[has_new_hits]
        frontier = reached[has_new_hits]


def _batch_slices(count: int) -> list[slice]:
    return [slice(start, start + _BATCH_SIZE) for start in range(0, count, _BATCH_SIZE)]


register_pickle_by_value(__name__)
