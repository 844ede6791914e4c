"""Cluster sweeps into quality regimes with k-means, so outliers can be detected by their distance to a centroid."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from polargrid.functions.sql import literal
from polargrid.operators.quality import compute_sweep_quality

FEATURE_COLUMNS = ("dbzh_coverage", "mean_correlation", "high_correlation_fraction")
N_REGIMES = 4
MAX_ITERATIONS = 500
# Centroid movement below this is floating-point noise caused by summation order.
CONVERGENCE_TOLERANCE = 1e-12
SEED = 7
MIN_PARTITIONS = 8
SWEEPS_PER_PARTITION = 1_000_000


def compute_sweep_features(rays: DataFrame) -> DataFrame:
    """Return the ``FEATURE_COLUMNS`` of each sweep, dropping sweeps with a missing value."""
    return compute_sweep_quality(rays).select("sweep_id", *FEATURE_COLUMNS).dropna()


def _standardize(means: list[float], factors: list[float]) -> list[str]:
    return [
        f"({name} - {literal(mean)}) * {literal(factor)}"
        for name, mean, factor in zip(FEATURE_COLUMNS, means, factors)
    ]


def train(
    features: DataFrame,
    n_regimes: int = N_REGIMES,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit k-means and return one row per ``regime`` with its ``centre`` and the scaling ``means`` and ``factors``.

    Raises ``ArithmeticError`` if the centroids have not converged after ``max_iterations``.
    """
    factor_exprs = (
        f"if(min({name}) < max({name}), 1 / stddev_pop({name}), 0)"
        for name in FEATURE_COLUMNS
    )
    stats = features.selectExpr(
        "count(*) AS n_sweeps",
        f"array({', '.join(f'avg({name})' for name in FEATURE_COLUMNS)}) AS means",
        f"array({', '.join(factor_exprs)}) AS factors",
    ).first()
    centroids = []
    if stats.n_sweeps:
        # Seeded initialization depends on partitioning and row order, so partition and sort by id for reproducibility.
        n_partitions = max(MIN_PARTITIONS, stats.n_sweeps // SWEEPS_PER_PARTITION)
        partitioned = features.repartition(
            n_partitions, "sweep_id"
        ).sortWithinPartitions("sweep_id")
        standardized = partitioned.selectExpr(
            *_standardize(stats.means, stats.factors)
        ).toDF(*FEATURE_COLUMNS)
        assembled = VectorAssembler(
            inputCols=list(FEATURE_COLUMNS), outputCol="features"
        ).transform(standardized)
        model = KMeans(
            k=n_regimes,
            seed=SEED,
            maxIter=max_iterations + 1,
            tol=CONVERGENCE_TOLERANCE,
        ).fit(assembled)
        if model.summary.numIter > max_iterations:
            raise ArithmeticError(
                f"the regimes haven't settled after {max_iterations} iterations"
            )
        centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    return features.sparkSession.sql(
        f"""SELECT posexplode(CAST({literal(centroids)} AS array<array<double>>)) AS (regime, centre),
                   CAST({literal(stats.means)} AS array<double>) AS means, {literal(stats.factors)} AS factors"""
    )


def assign_regimes(features: DataFrame, model: DataFrame) -> DataFrame:
    """Add each sweep's nearest ``regime`` and its ``distance`` to that regime's centroid."""
    candidates = []
    for regime in model.collect():
        standardized = _standardize(regime.means, regime.factors)
        squared_diffs = (
            f"pow({value} - {literal(coordinate)}, 2)"
            for value, coordinate in zip(standardized, regime.centre)
        )
        candidates.append(
            f"struct(sqrt({' + '.join(squared_diffs)}) AS distance, {regime.regime} AS regime)"
        )
    nearest = f"array_min(CAST(array({', '.join(candidates)}) AS array<struct<distance: double, regime: int>>))"
    return features.selectExpr("*", f"{nearest} AS nearest").select(
        *features.columns, "nearest.regime", "nearest.distance"
    )
