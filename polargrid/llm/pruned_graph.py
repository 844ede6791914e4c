"""A robust-pruned directed graph over the vectors of one shard (Subramanya et al., 2019).

The graph is stored as a matrix with one adjacency list per row, padded with ``NO_NODE``. Search and pruning are
vectorised over batches of a few hundred nodes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from polargrid.llm.batches import index_within_run

NO_NODE = -1
BATCH_SIZE = 256
# The probability that a vector is inserted next is proportional to its norm raised to this power.
_NORM_BIAS = 8
# Gather vectors in chunks of this many components, so they are still in the CPU cache when multiplied.
_COMPONENTS_PER_STEP = 1 << 15


@dataclass(frozen=True)
class GraphSettings:
    """Graph build parameters: maximum out-degree after pruning, beam width, and the pruning relaxation factor."""

    degree: int = 48
    beam_width: int = 64
    alpha: float = 1.2

    def __post_init__(self):
        if min(self.degree, self.beam_width, self.alpha) < 1:
            raise ValueError("degree, beam width and alpha must be at least 1")


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Normalise the vectors to unit length and cast them to float32."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale all vectors by a common factor so that products cannot overflow, and cast them to float32."""
    return (vectors / np.abs(vectors).max()).astype(np.float32)


def insertion_order(vectors: np.ndarray) -> np.ndarray:
    """Return a random insertion order biased towards high-norm vectors.

    The first nodes are the search entry points, and high-norm vectors tend to have the largest inner products. Sorting
    strictly by norm could put all entry points in one cluster.
    """
    gumbel_noise = np.random.default_rng(0).gumbel(size=len(vectors))
    return np.argsort(
        -_NORM_BIAS * np.log(np.hypot.reduce(np.abs(vectors), axis=1)) - gumbel_noise
    )


def build_graph(vectors: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Build the adjacency lists for non-zero vectors, which should be sorted by ``insertion_order``.

    Each vector is run as a query against the partial graph. The visited nodes are pruned by cosine distance to select
    its neighbours, and reverse edges are added. A final edge from each node to the next keeps every node reachable.
    """
    scaled_points = rescale_vectors(vectors)
    points = normalize_vectors(vectors)
    edges = np.full((len(points), settings.degree * 3 // 2), NO_NODE, np.int32)
    n_inserted = 1
    while n_inserted < len(points):
        nodes = np.arange(
            n_inserted,
            min(n_inserted + min(n_inserted // 4 + 1, BATCH_SIZE), len(points)),
        )
        _, visited = beam_search(
            scaled_points[:n_inserted], edges, points[nodes], settings.beam_width
        )
        edges[nodes, : settings.degree] = robust_prune(points, nodes, visited, settings)
        _add_reverse_edges(points, edges, nodes, settings)
        n_inserted += len(nodes)
    overfull_nodes = np.flatnonzero(
        (edges[:, settings.degree :] != NO_NODE).any(axis=1)
    )
    _reprune_nodes(points, edges, overfull_nodes, edges[overfull_nodes], settings)
    return np.column_stack(
        [
            edges[:, : settings.degree],
            np.roll(np.arange(len(points), dtype=np.int32), -1),
        ]
    )


def beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run a greedy search and return each query's top ``width`` nodes by inner product, plus all expanded nodes.

    The beam is initialised with the first ``width`` nodes. The best open (unexpanded) node in the beam is expanded
    until none remain.
    """
    width = min(width, len(points))
    results = np.empty((len(queries), width), np.int32)
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, :width] = seen[:, NO_NODE] = True

    active, visited = np.arange(len(queries)), []
    beam = np.tile(np.arange(width, dtype=np.int32), (len(queries), 1))
    scores = queries @ points[:width].T
    is_open = np.ones(beam.shape, bool)
    while len(active):
        best_idx = np.arange(len(active)), np.where(is_open, scores, -np.inf).argmax(
            axis=1
        )
        is_open[best_idx] = False
        visited.append(np.full(len(queries), NO_NODE, np.int32))
        visited[-1][active] = beam[best_idx]

        neighbours = edges[beam[best_idx]]
        is_new = ~seen[active[:, None], neighbours]
        query_idx = np.repeat(active, is_new.sum(axis=1))
        node_idx = neighbours[is_new]
        seen[query_idx, node_idx] = True
        new_scores = np.full(neighbours.shape, -np.inf, scores.dtype)
        new_scores[is_new] = _inner_products(queries, query_idx, points, node_idx)

        merged = (
            np.hstack([beam, neighbours]),
            np.hstack([scores, new_scores]),
            np.hstack([is_open, is_new]),
        )
        top_idx = (
            np.argpartition(merged[1], -width, axis=1)[:, -width:]
            + best_idx[0][:, None] * merged[0].shape[1]
        )
        beam, scores, is_open = (values.take(top_idx) for values in merged)

        has_open = is_open.any(axis=1)
        if not has_open.all():
            results[active] = beam
            active = active[has_open]
            beam = beam[has_open]
            scores = scores[has_open]
            is_open = is_open[has_open]
    return results, np.column_stack(visited)


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select each node's neighbours from its row of candidates, nearest first.

    A candidate is pruned once a selected neighbour is closer to it than the node is by a factor of ``alpha``.
    Candidates that are no closer to any selected neighbour than to the node take priority, so a dense cluster cannot
    displace the edges leading out of it.
    """
    rows = np.arange(len(nodes))
    vectors = points[candidates]
    # For unit vectors, cosine distance is half the squared Euclidean distance and lies in [0, 2].
    node_dist = 1 - np.einsum("ijk,ik->ij", vectors, points[nodes])
    pairwise_dist = 1 - vectors @ vectors.transpose(0, 2, 1)
    selected_dist = np.full_like(node_dist, np.inf)
    pruned = (candidates == NO_NODE) | (candidates == nodes[:, None])
    selected = np.full((len(nodes), settings.degree), NO_NODE, np.int32)
    for slot in range(settings.degree):
        best_idx = rows, np.where(
            pruned, np.inf, node_dist + np.float32(4) * (selected_dist < node_dist)
        ).argmin(axis=1)
        selected[:, slot] = np.where(pruned[best_idx], NO_NODE, candidates[best_idx])
        selected_dist = np.minimum(selected_dist, pairwise_dist[best_idx])
        pruned |= (settings.alpha**2 * selected_dist <= node_dist) | (
            candidates == selected[:, slot, None]
        )
    return selected


def _inner_products(
    queries: np.ndarray, query_idx: np.ndarray, points: np.ndarray, node_idx: np.ndarray
) -> np.ndarray:
    products = np.empty(len(query_idx), points.dtype)
    chunk_size = _COMPONENTS_PER_STEP // points.shape[1] + 1
    for chunk in (
        slice(start, start + chunk_size)
        for start in range(0, len(query_idx), chunk_size)
    ):
        np.vecdot(
            queries.take(query_idx[chunk], axis=0),
            points.take(node_idx[chunk], axis=0),
            out=products[chunk],
        )
    return products


def _add_reverse_edges(
    points: np.ndarray, edges: np.ndarray, nodes: np.ndarray, settings: GraphSettings
) -> None:
    """Add reverse edges for ``nodes`` and re-prune any target whose adjacency list overflows."""
    row, column = np.nonzero(edges[nodes] != NO_NODE)
    order = np.argsort(edges[nodes[row], column], kind="stable")
    sources = nodes[row[order]]
    targets, target_idx = np.unique(edges[sources, column[order]], return_inverse=True)
    slots = (edges[targets] != NO_NODE).sum(axis=1)[target_idx] + index_within_run(
        target_idx
    )

    capacity = edges.shape[1]
    extended = np.full(
        (len(targets), max(capacity, slots.max()) + 1), NO_NODE, np.int32
    )
    extended[:, :capacity] = edges[targets]
    extended[target_idx, slots] = sources
    edges[targets] = extended[:, :capacity]
    overflowing = extended[:, capacity] != NO_NODE
    _reprune_nodes(points, edges, targets[overflowing], extended[overflowing], settings)


def _reprune_nodes(
    points: np.ndarray,
    edges: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> None:
    edges[nodes] = NO_NODE
    for start in range(0, len(nodes), BATCH_SIZE):
        batch = slice(start, start + BATCH_SIZE)
        edges[nodes[batch], : settings.degree] = robust_prune(
            points, nodes[batch], candidates[batch], settings
        )
