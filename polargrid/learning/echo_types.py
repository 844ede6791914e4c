"""Classify echoes as precipitation, ground clutter or biological, using hand-labelled gates as training data.

The model is naive Bayes over binned readings and geometry. Training only aggregates counts, so it is
deterministic and the model has a fixed size. Inference takes a few array lookups per gate, and missing
moments contribute nothing to the score.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from polargrid.functions.readings import (
    finite_or_default,
    is_valid,
    gate_reading,
    valid_or_null,
)
from polargrid.functions.sql import exprs, literal
from polargrid.operators.gates import RAY_KEY, deduplicate_rays, with_ranges

ECHO_TYPES = ("precipitation", "clutter", "biological")
# Feature name -> (value expression, lower edge of the first bin, bin width, number of bins).
FEATURES = {
    "dbzh": (gate_reading("dbzh"), -20.0, 5.0, 18),
    "rhohv": (valid_or_null(gate_reading("rhohv")), 0.2, 0.05, 16),
    "zdr": (valid_or_null(gate_reading("zdr")), -5.0, 1.0, 13),
    "speed": (f"abs({valid_or_null(gate_reading('vradh'))})", 0.0, 1.5, 10),
    "ccorh": (valid_or_null(gate_reading("ccorh")), 0.0, 4.0, 8),
    "range": (finite_or_default(gate_reading("range_m")), 0.0, 4000.0, 16),
    "elevation": (finite_or_default("elevation"), 0.0, 1.0, 12),
}
# Additive smoothing, so that an empty bin doesn't give an echo type zero probability.
SMOOTHING = 0.5


def _add_feature_bins(gates_df: DataFrame) -> DataFrame:
    """Keep gates with valid reflectivity and add ``<feature>_bin``, null if missing. The outer bins are open-ended."""
    columns = []
    for name, (value, low, width, num_bins) in FEATURES.items():
        bin_index = f"least(greatest(floor(({name}_value - {literal(low)}) / {literal(width)}), 0), {num_bins - 1})"
        columns += [
            f"{value} AS {name}_value",
            f"if({name}_value IS NULL, NULL, int({bin_index})) AS {name}_bin",
        ]
    return gates_df.filter(is_valid(gate_reading("dbzh"))).selectExpr("*", *columns)


def train(rays_df: DataFrame, sweeps_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Train the model by counting valid labels per ``echo_type``, ``feature`` and ``bin``."""
    valid_labels_df = labels_df.filter(labels_df.echo_type.isin(*ECHO_TYPES))
    label_counts_df = valid_labels_df.groupBy(*RAY_KEY, "gate_idx", "echo_type").count()
    labelled_df = (
        deduplicate_rays(rays_df)
        .join(valid_labels_df, list(RAY_KEY), "left_semi")
        .join(label_counts_df, list(RAY_KEY))
    )
    stack_args = ", ".join(f"'{name}', {name}_bin" for name in FEATURES)
    return (
        _add_feature_bins(with_ranges(labelled_df, sweeps_df, "left"))
        .selectExpr(
            "echo_type",
            "count",
            f"stack({len(FEATURES)}, {stack_args}) AS (feature, bin)",
        )
        .filter("bin IS NOT NULL")
        .groupBy("echo_type", "feature", "bin")
        .agg(*exprs("sum(count) AS n_labels"))
    )


def _build_log_prob_exprs(model_df: DataFrame) -> dict[str, str]:
    """Build a gate's unnormalized log-probability expression for each echo type seen in training."""
    counts = {}
    for echo_type, feature, bin_index, n_labels in model_df.select(
        "echo_type", "feature", "bin", "n_labels"
    ).collect():
        counts.setdefault(
            echo_type, {name: np.zeros(spec[-1]) for name, spec in FEATURES.items()}
        )
        counts[echo_type][feature][bin_index] = n_labels
    scores = {}
    for echo_type in sorted(counts):
        terms = [literal(float(np.log(counts[echo_type]["dbzh"].sum())))]
        for name, bin_counts in counts[echo_type].items():
            likelihoods = (bin_counts + SMOOTHING) / (bin_counts + SMOOTHING).sum()
            terms.append(
                f"coalesce(get({literal(np.log(likelihoods).tolist())}, {name}_bin), 0D)"
            )
        scores[echo_type] = " + ".join(terms)
    return scores


def classify(
    rays_df: DataFrame, sweeps_df: DataFrame, model_df: DataFrame
) -> DataFrame:
    """Return the ``predicted_type`` and its probability (``confidence``) for every gate with valid reflectivity."""
    gates_df = _add_feature_bins(
        with_ranges(deduplicate_rays(rays_df), sweeps_df, "left").selectExpr(
            "*", "posexplode(dbzh) AS (gate_idx, echo)"
        )
    )
    key_columns = [*RAY_KEY, "gate_idx"]
    scores = _build_log_prob_exprs(model_df)
    if not scores:
        return gates_df.selectExpr(
            *key_columns, "string(NULL) AS predicted_type", "double(NULL) AS confidence"
        )
    scored_df = gates_df.selectExpr(
        *key_columns, *(f"{score} AS {name}" for name, score in scores.items())
    )
    return scored_df.selectExpr(
        "*", f"greatest(NULL, {', '.join(scores)}) AS best"
    ).selectExpr(
        *key_columns,
        f"CASE best {' '.join(f'WHEN {name} THEN {literal(name)}' for name in scores)} END AS predicted_type",
        f"1 / ({' + '.join(f'exp({name} - best)' for name in scores)}) AS confidence",
    )
