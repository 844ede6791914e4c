"""Impute missing differential reflectivity (ZDR) in rain from reflectivity and correlation.

Heavier rain has larger, flatter drops, so ZDR increases with reflectivity. Gates are first aggregated into a fixed
grid of reflectivity and correlation bins. A weighted regression on the bin averages matches a regression on all
gates and needs only a single pass over the data.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame

from polargrid.functions.readings import (
    HIGH_CORRELATION,
    PHYSICAL_BOUNDS,
    is_highly_correlated,
    is_valid,
    gate_reading,
    valid_or_null,
)
from polargrid.functions.sql import exprs, literal
from polargrid.operators.gates import RAY_KEY, deduplicate_rays
from polargrid.session import materialize

# Regression terms over reflectivity and correlation scaled to 0..1, and the number of bins along each scaled axis.
POLYNOMIAL_TERMS = (
    "strength",
    "pow(strength, 2)",
    "pow(strength, 3)",
    "purity",
    "pow(purity, 2)",
    "strength * purity",
)
MESH_STEPS = 220
# Just enough to keep the fit well defined when there are few distinct gates.
REGULARIZATION = 1e-6


def _clip(value: str, low: float, high: float) -> str:
    return f"least(greatest({value}, {literal(low)}), {literal(high)})"


def _add_scaled_features(gates: DataFrame) -> DataFrame:
    feature_ranges = {
        "strength": ("dbzh", *PHYSICAL_BOUNDS["dbzh"]),
        "purity": ("rhohv", HIGH_CORRELATION, 1.0),
    }
    scaled_exprs = (
        f"({_clip(moment, low, high)} - {literal(low)}) / {literal(high - low)} AS {name}"
        for name, (moment, low, high) in feature_ranges.items()
    )
    return gates.selectExpr("*", *scaled_exprs)


def select_rain_gates(rays: DataFrame) -> DataFrame:
    """Return gates with valid reflectivity and high correlation. Invalid ``zdr`` values become null."""
    return (
        deduplicate_rays(rays.filter("rhohv IS NOT NULL"))
        .selectExpr(*RAY_KEY, "rhohv", "zdr", "posexplode(dbzh) AS (gate_idx, dbzh)")
        .selectExpr(
            *RAY_KEY,
            "gate_idx",
            "dbzh",
            f"{gate_reading('rhohv')} AS rhohv",
            f"{valid_or_null(gate_reading('zdr'))} AS zdr",
        )
        .filter(f"{is_valid('dbzh')} AND {is_highly_correlated('rhohv')}")
    )


def train(gates: DataFrame) -> LinearRegressionModel | None:
    """Fit the model on the ``select_rain_gates`` rows with a non-null ``zdr``. Return None if there are none."""
    binned = materialize(
        _add_scaled_features(gates.filter("zdr IS NOT NULL"))
        .groupBy(
            *exprs(
                f"floor(strength * {MESH_STEPS}) AS row",
                f"floor(purity * {MESH_STEPS}) AS column",
            )
        )
        .agg(
            *exprs(
                "avg(strength) AS strength",
                "avg(purity) AS purity",
                f"avg({_clip('zdr', *PHYSICAL_BOUNDS['zdr'])}) AS label",
                "count(*) AS weight",
            )
        )
    )
    if binned.isEmpty():
        return None
    terms = binned.selectExpr(
        "label",
        "weight",
        *(f"{term} AS term_{i}" for i, term in enumerate(POLYNOMIAL_TERMS)),
    )
    assembled = VectorAssembler(
        inputCols=terms.columns[2:], outputCol="features"
    ).transform(terms)
    return LinearRegression(
        weightCol="weight", regParam=REGULARIZATION, solver="normal"
    ).fit(assembled)


def add_zdr_estimate(
    gates: DataFrame, model: LinearRegressionModel | None
) -> DataFrame:
    """Add ``zdr_estimate``, clipped to the physical bounds. The model is evaluated as a SQL expression."""
    if model is None:
        return gates.selectExpr("*", "double(NULL) AS zdr_estimate")
    weighted_terms = (
        f"{literal(float(weight))} * {term}"
        for weight, term in zip(model.coefficients.toArray(), POLYNOMIAL_TERMS)
    )
    estimate = _clip(
        " + ".join([literal(model.intercept), *weighted_terms]), *PHYSICAL_BOUNDS["zdr"]
    )
    return _add_scaled_features(gates).selectExpr(
        *gates.columns, f"{estimate} AS zdr_estimate"
    )
