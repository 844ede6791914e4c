"""A factorization machine (Rendle, 2010) over binary term features, trained on sparse rows."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from polargrid.llm.rule_ensemble import sigmoid

_FACTOR_PENALTY = 0.05
_MINIBATCH_SIZE = 256
_ROWS_PER_PRODUCT = 2048
_MIN_STEPS = 400
_MIN_EPOCHS = 8
_WEIGHT_LEARNING_RATE = 3.0
_FACTOR_LEARNING_RATE = 0.2
_FACTOR_INIT_SCALE = 0.01


@dataclass(frozen=True)
class FactorizationMachine:
    """A model whose log-odds sum the bias, the weights of the terms present and their pairwise factor dot products.

    ``terms`` holds the term hashes in ascending order, aligned with the rows of ``weights`` and ``factors``. Unknown
    terms have zero weight and zero factors.
    """

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def log_odds(self, term_indices: np.ndarray) -> float:
        """Return the log-odds of one text from the indices of its distinct terms, in linear time."""
        factors = self.factors[term_indices]
        interactions = np.square(factors.sum(axis=0)).sum() - np.square(factors).sum()
        return float(self.bias + self.weights[term_indices].sum() + interactions / 2)

    def errors(self, examples: pa.ListArray, labels: np.ndarray) -> np.ndarray:
        """Return the residuals (label minus predicted probability). Each example is a list of term indices."""
        return labels - sigmoid(
            np.array([self.log_odds(example.values.to_numpy()) for example in examples])
        )


def fit_factorization_machine(
    terms: np.ndarray,
    examples: pa.ListArray,
    labels: np.ndarray,
    penalties: np.ndarray,
    rank: int,
) -> FactorizationMachine:
    """Minimise the log loss with proximal AdaGrad, which shrinks uninformative weights and factors to zero.

    Each example is a list of indices into ``terms``, and ``penalties`` holds the L1 penalty on each term's weight.
    """
    rng = np.random.default_rng(0)
    bias = float(np.log(labels.mean() / (1 - labels.mean())))
    weights = np.zeros(len(terms), np.float32)
    factors = rng.normal(0, _FACTOR_INIT_SCALE, (len(terms), rank)).astype(np.float32)
    bias_accumulator = 1.0
    weight_accumulator = np.ones_like(weights)
    factor_accumulator = np.ones_like(weights)

    n_epochs = max(_MIN_EPOCHS, _MIN_STEPS // -(-len(labels) // _MINIBATCH_SIZE))
    for epoch in range(n_epochs):
        # Factors near zero have almost no gradient, so ramp up their penalty to let the useful ones grow first.
        factor_penalty = _FACTOR_PENALTY * min(1.0, (2 * epoch / n_epochs) ** 2)
        for batch in _split_batches(rng.permutation(len(labels)), _MINIBATCH_SIZE):
            (active, features), batch_fraction = _build_presence_matrix(
                examples.take(batch), len(terms)
            ), len(batch) / len(labels)
            factor_sums = features @ factors[active]
            linear = weights[active] - np.square(factors[active]).sum(axis=1) / 2
            error = np.float32(
                sigmoid(
                    bias + features @ linear + np.square(factor_sums).sum(axis=1) / 2
                )
                - labels[batch]
            )
            weight_grad = error @ features
            factor_grad = (
                features.T @ (error[:, None] * factor_sums)
                - weight_grad[:, None] * factors[active]
            )

            bias_accumulator += float(error.sum()) ** 2
            bias -= _WEIGHT_LEARNING_RATE * float(error.sum()) / bias_accumulator**0.5

            weight_accumulator[active] += np.square(weight_grad)
            step_size = _WEIGHT_LEARNING_RATE / np.sqrt(weight_accumulator)
            weights[active] -= step_size[active] * weight_grad
            weights *= _shrinkage_factors(
                np.abs(weights), step_size * batch_fraction * penalties
            )

            factor_accumulator[active] += np.square(factor_grad).sum(axis=1)
            step_size = _FACTOR_LEARNING_RATE / np.sqrt(factor_accumulator)
            factors[active] -= step_size[active, None] * factor_grad
            factors *= _shrinkage_factors(
                np.linalg.norm(factors, axis=1),
                step_size * batch_fraction * factor_penalty,
            )[:, None]
    return FactorizationMachine(
        terms, bias, weights.astype(float), factors.astype(float)
    )


def score_interactions(features: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Return each feature's largest absolute z-score in a score test of pairwise interactions against the residuals."""
    means = features.mean(axis=0).astype(np.float32)
    n_features = features.shape[1]
    score = np.zeros((n_features, n_features), np.float32)
    variance = np.ones((n_features, n_features), np.float32)
    for batch in _split_batches(np.arange(len(residuals)), _ROWS_PER_PRODUCT):
        scaled = (features[batch] - means) * np.sqrt(
            np.abs(residuals[batch, None]), dtype=np.float32
        )
        # Split by residual sign to use Gram matrices (X.T @ X), which take half the work of a general product.
        positive = scaled[residuals[batch] > 0]
        negative = scaled[residuals[batch] < 0]
        squares = np.square(scaled)
        score += positive.T @ positive - negative.T @ negative
        variance += squares.T @ squares
    np.fill_diagonal(score, 0)
    return (np.abs(score) / np.sqrt(variance)).max(axis=1, initial=0)


def _build_presence_matrix(
    examples: pa.ListArray, n_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the terms that occur in the examples, and a binary example-by-term matrix over them."""
    term_indices = examples.flatten().to_numpy()
    is_active = np.bincount(term_indices, minlength=n_terms) > 0
    matrix = np.zeros((len(examples), is_active.sum()), np.float32)
    matrix[
        examples.value_parent_indices().to_numpy(), is_active.cumsum()[term_indices] - 1
    ] = 1
    return np.flatnonzero(is_active), matrix


def _split_batches(rows: np.ndarray, batch_size: int) -> Iterator[np.ndarray]:
    return iter(np.array_split(rows, -(-len(rows) // batch_size)))


def _shrinkage_factors(magnitudes: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the soft-thresholding multipliers that reduce each magnitude by its threshold, clipped at zero."""
    return np.maximum(magnitudes - thresholds, 0) / np.maximum(magnitudes, 1e-12)
