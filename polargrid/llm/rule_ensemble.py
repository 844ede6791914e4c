"""Sparse logistic regression over rules extracted from decision trees (RuleFit; Friedman and Popescu, 2008)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from polargrid.functions.sql import literal

ROWS_PER_TREE = 4096

_LEARNING_RATE = 0.1
_MIN_SPLIT_GAIN = 0.5
_MAX_NEWTON_STEPS = 200
_SWEEPS_PER_STEP = 30
_TOLERANCE = 1e-3


class Condition(NamedTuple):
    """A split condition on one feature column: ``> threshold`` if ``above`` is true, otherwise ``<= threshold``."""

    column: int
    above: bool
    threshold: float

    def holds(self, features: np.ndarray) -> np.ndarray:
        return (features[:, self.column] > self.threshold) == self.above


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A fitted model in which the log-odds of label 1 are the ``intercept`` plus the weights of all matching ``rules``.

    Each rule is a SQL predicate on the feature columns used in training. ``converged`` indicates whether the lasso
    solver converged within its iteration limit.
    """

    intercept: float
    rules: tuple[tuple[str, float], ...] = ()
    converged: bool = True

    def probability(self) -> str:
        """Return a SQL expression for the predicted probability of label 1."""
        terms = [f"if({rule}, {literal(weight)}, 0D)" for rule, weight in self.rules]
        return f"1 / (1 + exp(-{_balanced_sum([literal(self.intercept), *terms])}))"


def fit_rule_ensemble(
    features: np.ndarray,
    labels: np.ndarray,
    feature_names: Sequence[str],
    n_trees: int = 60,
    depth: int = 3,
    penalty: float = 1.0,
    rows_per_tree: int = ROWS_PER_TREE,
) -> RuleEnsemble:
    """Train shallow boosted trees, extract the path to each node as a rule, and fit the rule weights with the lasso.

    ``penalty`` is the L1 regularisation strength, in log-likelihood per unit of weight; larger values keep fewer rules.
    It is scaled up for longer rules, so the shorter of two similar rules is preferred. Each tree is trained on 75% of
    the rows, capped at ``rows_per_tree``; the lasso uses all rows. ``labels`` must contain both 0 and 1.
    """
    unique_rules = {}
    paths = set(
        _generate_boosted_rules(features, labels, n_trees, depth, rows_per_tree)
    )
    for rule in sorted(paths, key=lambda rule: (len(rule), rule)):
        unique_rules.setdefault(
            np.packbits(_evaluate_rule(rule, features)).tobytes(), rule
        )
    rules = list(unique_rules.values())
    masks, penalties = zip(
        *(
            (_evaluate_rule(rule, features), penalty * len(rule) ** 0.5)
            for rule in [(), *rules]
        )
    )
    (intercept, *weights), converged = fit_lasso_logistic(
        np.array(masks), labels, np.array(penalties)
    )
    selected = sorted(
        (pair for pair in zip(rules, weights) if pair[1]),
        key=lambda pair: -abs(pair[1]),
    )
    return RuleEnsemble(
        intercept,
        tuple((_rule_to_sql(rule, feature_names), weight) for rule, weight in selected),
        converged,
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflowing on large magnitudes."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _evaluate_rule(rule: Rule, features: np.ndarray) -> np.ndarray:
    return np.all(
        [
            np.ones(len(features), bool),
            *(condition.holds(features) for condition in rule),
        ],
        axis=0,
    )


def _rule_to_sql(rule: Rule, names: Sequence[str]) -> str:
    return " AND ".join(
        f"{names[column]} {'>' if above else '<='} {threshold!r}D"
        for column, above, threshold in rule
    )


def _balanced_sum(terms: list[str]) -> str:
    """Build a SQL sum as a balanced tree, since a chain of hundreds of additions is too deep for Spark's analyser."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum(terms[:mid])} + {_balanced_sum(terms[mid:])})"
        if mid
        else terms[0]
    )


def _generate_boosted_rules(
    features: np.ndarray, labels: np.ndarray, n_trees: int, depth: int, max_rows: int
) -> Iterator[Rule]:
    """Yield the path to every non-root node of gradient-boosted trees trained with row and column subsampling."""
    rng = np.random.default_rng(0)
    log_odds = np.full(len(features), np.log(labels.mean() / (1 - labels.mean())))
    for _ in range(n_trees):
        probs = sigmoid(log_odds)
        gradient = labels - probs
        hessian = probs * (1 - probs)
        columns = rng.permutation(features.shape[1])[: features.shape[1] // 2 + 1]
        stack = [
            (
                (),
                rng.permutation(len(features))[
                    : min(max_rows, len(features) * 3 // 4 + 1)
                ],
            )
        ]
        while stack:
            path, row_idx = stack.pop()
            split = len(path) < depth and _find_best_split(
                features[row_idx], gradient[row_idx], hessian[row_idx], columns
            )
            if not split:
                log_odds[_evaluate_rule(path, features)] += (
                    _LEARNING_RATE
                    * gradient[row_idx].sum()
                    / (hessian[row_idx].sum() + 1)
                )
                continue
            for branch in (split, split._replace(above=False)):
                yield tuple(sorted((*path, branch)))
                stack.append(
                    ((*path, branch), row_idx[branch.holds(features[row_idx])])
                )


def _find_best_split(
    features: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, columns: np.ndarray
) -> Condition | None:
    if len(features) < 2:
        return None
    order = np.argsort(features[:, columns], axis=0, kind="stable")
    values = np.take_along_axis(features[:, columns], order, axis=0)
    g_left = np.cumsum(gradient[order], axis=0)[:-1]
    h_left = np.cumsum(hessian[order], axis=0)[:-1]
    g_total, h_total = gradient.sum(), hessian.sum()
    gain = (
        g_left**2 / (h_left + 1)
        + (g_total - g_left) ** 2 / (h_total - h_left + 1)
        - g_total**2 / (h_total + 1)
    )
    gain[values[:-1] == values[1:]] = 0
    best_row, best_col = np.unravel_index(gain.argmax(), gain.shape)
    if gain[best_row, best_col] < _MIN_SPLIT_GAIN:
        return None
    return Condition(
        int(columns[best_col]),
        True,
        float(values[best_row : best_row + 2, best_col].mean()),
    )


def fit_lasso_logistic(
    rule_masks: np.ndarray, labels: np.ndarray, penalties: np.ndarray
) -> tuple[list[float], bool]:
    """Fit L1-regularised logistic regression using Newton steps and coordinate descent.

    Return one weight per row of ``rule_masks``, and whether the solver converged.
    """
    weights = np.zeros(len(rule_masks))
    log_odds = np.zeros(len(labels))
    for _ in range(_MAX_NEWTON_STEPS):
        probs = sigmoid(log_odds)
        gradient = np.einsum("ij,j->i", rule_masks, labels - probs)
        active = np.flatnonzero((weights != 0) | (np.abs(gradient) >= penalties))
        scaled = rule_masks[active] * np.sqrt(
            np.maximum(probs * (1 - probs), 1e-4), dtype=np.float32
        )
        new_weights = _coordinate_descent(
            scaled @ scaled.T, gradient[active], weights[active], penalties[active]
        )
        delta = np.einsum("ij,i->j", rule_masks[active], new_weights - weights[active])
        weights[active], log_odds = new_weights, log_odds + delta
        if np.abs(delta).max() < _TOLERANCE:
            return weights.tolist(), True
    return weights.tolist(), False


def _coordinate_descent(
    hessian: np.ndarray,
    gradient: np.ndarray,
    weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    for _ in range(_SWEEPS_PER_STEP):
        for i, row in enumerate(hessian):
            partial_corr = gradient[i] + row[i] * weights[i]
            new_weight = (
                np.sign(partial_corr)
                * max(abs(partial_corr) - penalties[i], 0)
                / row[i]
            )
            if new_weight != weights[i]:
                gradient -= row * (new_weight - weights[i])
                weights[i] = new_weight
    return weights
