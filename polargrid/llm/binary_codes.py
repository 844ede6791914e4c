"""Binary quantization of unit vectors with unbiased inner product estimates (RaBitQ; Gao and Long, 2024).

A unit vector is zero-padded and randomly rotated, and its code is the sign bits of the result. The *correction factor*
is the inner product of the vector with the unit vector reconstructed from those signs. The reconstruction divided by
this factor equals the original vector plus an orthogonal, isotropic error of known norm.

Each vector is encoded under two independent rotations. The two sides of a comparison use different rotations, so
their errors are independent and their inner product is an unbiased estimate with known variance.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MIN_BITS = 256
LEFT, RIGHT = 0, 1

_SEED = 20_240_613
_rotation_cache: dict[int, np.ndarray] = {}


class VectorEstimates(NamedTuple):
    """Unbiased estimates of unit vectors (``points``) and each estimate's per-direction error ``variance``."""

    points: np.ndarray
    variance: np.ndarray


def get_code_bits(dimensions: int) -> int:
    """Return the code length in bits for the given vector dimensionality."""
    return max(MIN_BITS, -(-dimensions // 64) * 64)


def encode(unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return packed codes indexed by (vector, side, byte) and correction factors indexed by (vector, side)."""
    rotated = np.stack(
        [
            unit_vectors.astype(np.float32) @ rotation.T
            for rotation in _get_rotation(unit_vectors.shape[1])
        ],
        axis=1,
    )
    return np.packbits(rotated > 0, axis=2), np.abs(rotated).sum(axis=2) / np.float32(
        rotated.shape[2] ** 0.5
    )


def decode(
    codes: np.ndarray, factors: np.ndarray, dimensions: int, side: int
) -> VectorEstimates:
    """Reconstruct vector estimates from the output of ``encode`` for one side of a comparison."""
    n_bits = get_code_bits(dimensions)
    factors = factors[:, side]
    signs = np.unpackbits(codes[:, side], axis=1) * np.float32(2) - 1
    points = (
        signs
        @ _get_rotation(dimensions)[side]
        / (factors[:, None] * np.float32(n_bits**0.5))
    )
    return VectorEstimates(points, np.maximum(1 / factors**2 - 1, 0) / (n_bits - 1))


def find_candidate_pairs(
    left: VectorEstimates, right: VectorEstimates, threshold: float, z_score: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right indices of pairs whose inner product may be at least ``threshold``.

    A pair is pruned if its estimate is more than ``z_score`` standard errors below the threshold. The standard error
    assumes a pair at the threshold and covers each side's error along the other vector plus the product of both errors.
    """
    estimates = left.points @ right.points.T
    dimensions = left.points.shape[1]

    def lower_bound(left_var: np.ndarray, right_var: np.ndarray) -> np.ndarray:
        return threshold - z_score * np.sqrt(
            (left_var + right_var) * (1 - threshold**2)
            + left_var * right_var * dimensions
        )

    # The loosest bound prunes nearly all pairs at once, so per-pair bounds are computed only for the rest.
    loosest_bound = lower_bound(
        left.variance.max(initial=0), right.variance.max(initial=0)
    )
    left_idx, right_idx = np.unravel_index(
        np.flatnonzero(estimates >= loosest_bound), estimates.shape
    )
    is_candidate = estimates[left_idx, right_idx] >= lower_bound(
        left.variance[left_idx], right.variance[right_idx]
    )
    return left_idx[is_candidate], right_idx[is_candidate]


def _get_rotation(dimensions: int) -> np.ndarray:
    """Return a uniformly random rotation per side, without the padding columns. Only the latest result is cached."""
    if dimensions not in _rotation_cache:
        _rotation_cache.clear()
        gaussian = np.random.default_rng([_SEED, dimensions]).standard_normal(
            (2, get_code_bits(dimensions), dimensions)
        )
        q, r = np.linalg.qr(gaussian)
        _rotation_cache[dimensions] = np.float32(
            q * np.sign(r.diagonal(axis1=1, axis2=2))[:, None]
        )
    return _rotation_cache[dimensions]
