"""Candidate generation with locality-sensitive hashing (LSH) on binary codes, plus cliques that skip comparison.

The codes of two vectors differ in a given bit with probability angle / pi (Charikar, 2002). Each table is keyed by a
subset of the bits, and enough tables are used for a matching pair to collide with high probability. Vectors within
half the threshold angle of the same centroid all match each other and form a *clique*.

The key length and centroids are chosen from a bounded sample of the vectors. Both affect only how work is partitioned.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from polargrid.llm.binary_codes import LEFT, get_code_bits

NO_CLIQUE = -1

# Shorter keys would produce more candidate pairs across all tables than an all-pairs comparison.
_KEY_BITS_RANGE = range(4, 49)
_MAX_TABLES = 4096
# Shuffling one code to a table takes about as long as estimating this many inner products.
_ESTIMATES_PER_SHUFFLED_ROW = 2000
# Create a centroid only where at least this many sampled vectors match the same vector.
_MIN_CLUSTER_SIZE = 4
_ANGLE_TOLERANCE = 1e-6
_SEED = 7


@dataclass(frozen=True)
class LshTables:
    """LSH parameters for one vector dimensionality: the key ``bits`` (one row per table) and clique ``centres``."""

    bits: np.ndarray
    centres: np.ndarray
    clique_cosine: float

    def keys(self, codes: np.ndarray, tables: slice) -> np.ndarray:
        """Return the hash keys of ``codes`` in the selected tables, one row per table."""
        signs = np.unpackbits(codes[:, LEFT], axis=1).T
        keys = np.zeros((len(self.bits[tables]), len(codes)), np.int64)
        for bit in self.bits[tables].T:
            keys = keys << 1 | signs[bit]
        return keys

    def masks(self, tables: slice) -> list[list[int]]:
        """Return each selected table's key bitmask over a code, packed into 64-bit words."""
        is_key_bit = np.zeros(
            (len(self.bits[tables]), get_code_bits(self.centres.shape[1])), bool
        )
        np.put_along_axis(is_key_bit, self.bits[tables], True, axis=1)
        return np.packbits(is_key_bit, axis=1).view("<i8").tolist()

    def cliques(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return, for each vector, the index of the first centroid within the clique radius, or ``NO_CLIQUE``."""
        is_near = unit_vectors @ self.centres.T >= self.clique_cosine
        return (
            np.column_stack([~is_near.any(axis=1), is_near]).argmax(axis=1) + NO_CLIQUE
        )


def plan_tables(
    sample: np.ndarray, n_vectors: int, threshold: float, miss_rate: float
) -> LshTables:
    """Choose the lowest-cost LSH tables for ``n_vectors`` unit vectors distributed like ``sample``.

    A pair exactly at ``threshold`` shares no key with probability ``miss_rate``. Closer pairs are missed less often.
    """
    code_bits = get_code_bits(sample.shape[1])
    angle = math.acos(threshold)
    cosines = np.clip(sample @ sample.T, -1, 1)
    # Append one orthogonal pair so the histogram is not empty when all sampled pairs match.
    bin_counts, bin_edges = np.histogram(
        1 - np.arccos(np.append(cosines[cosines < threshold], 0)) / np.pi, 100, (0, 1)
    )

    def estimate_cost(key_bits: int) -> float:
        false_positives = n_vectors * np.average(
            bin_edges[1:] ** key_bits, weights=bin_counts
        )
        return count_required_tables(code_bits, key_bits, angle, miss_rate) * (
            _ESTIMATES_PER_SHUFFLED_ROW + false_positives
        )

    key_bits = min(_KEY_BITS_RANGE, key=estimate_cost)
    bit_indices = np.tile(
        np.arange(code_bits),
        (count_required_tables(code_bits, key_bits, angle, miss_rate), 1),
    )
    bits = np.random.default_rng(_SEED).permuted(bit_indices, axis=1)[:, :key_bits]
    clique_cosine = (
        math.cos(angle / 2 - _ANGLE_TOLERANCE)
        if angle > 4 * _ANGLE_TOLERANCE
        else math.inf
    )
    return LshTables(
        bits, _find_cluster_centroids(sample, cosines >= threshold), clique_cosine
    )


def count_required_tables(
    code_bits: int, key_bits: int, angle: float, miss_rate: float
) -> int | float:
    """Return the number of tables needed to miss a pair at ``angle`` with probability at most ``miss_rate``."""
    hamming_distances = np.arange(code_bits + 1)
    flip_prob = max(angle / np.pi, 1e-12)
    log_binomials = np.append(
        0, np.log((code_bits - hamming_distances[:-1]) / hamming_distances[1:]).cumsum()
    )
    distance_pmf = np.exp(
        log_binomials
        + hamming_distances * np.log(flip_prob)
        + (code_bits - hamming_distances) * np.log1p(-flip_prob)
    )
    collision_prob = np.maximum(
        1 - hamming_distances[:, None] / (code_bits - np.arange(key_bits)), 0
    ).prod(axis=1)
    n_tables = 1
    while distance_pmf @ (1 - collision_prob) ** n_tables > miss_rate:
        if (n_tables := n_tables + 1 + n_tables // 16) > _MAX_TABLES:
            return math.inf
    return n_tables


def _find_cluster_centroids(sample: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    """Greedily cluster the sample and return the normalized centroids, largest cluster first."""
    centroids, adjacency = [], adjacency.copy()
    while (cluster_sizes := adjacency.sum(axis=1)).max(initial=0) >= _MIN_CLUSTER_SIZE:
        in_cluster = adjacency[cluster_sizes.argmax()].copy()
        centroid = sample[in_cluster].sum(axis=0)
        centroids.append(centroid / np.linalg.norm(centroid))
        adjacency[in_cluster] = adjacency[:, in_cluster] = False
    return np.reshape(centroids, (-1, sample.shape[1]))
