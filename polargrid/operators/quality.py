"""Quality control of polar data: physical bounds, coverage, signal quality and completeness.

Each ray is reduced to a few counts on the map side, so the readings are never shuffled. The counts are additive
across sweeps, days or sectors, and the metrics are derived from their sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from polargrid.functions.readings import (
    ADAPTIVE_MOMENTS,
    CORE_MOMENTS,
    GATE_COUNT,
    NO_ECHO,
    is_finite,
    is_highly_correlated,
    is_out_of_bounds,
    is_physical,
    is_valid,
    gate_reading,
    valid_or_null,
)
from polargrid.functions.sql import exprs, literal, indicator
from polargrid.functions.times import date_of
from polargrid.operators.gates import RAY_KEY, sum_per_ray
from polargrid.operators.sweeps import filter_scans


def _count_if_present(moment: str, condition: str) -> str:
    return f"if({moment} IS NULL, NULL, {indicator(condition)})"


def _is_flawed(moment: str) -> str:
    passes_checks = f"{is_valid(gate_reading(moment))} AND {is_physical(moment, gate_reading(moment))}"
    return f"gate_idx < array_size({moment}) AND ({passes_checks}) IS NOT TRUE"


# Per-gate contribution to each count. Names are prefixed with the moment; most counts are null if its array is null.
COUNT_EXPRS = {
    "dbzh_points": indicator("gate_idx < array_size(dbzh)"),
    **{
        f"{moment}_valid": _count_if_present(moment, is_valid(gate_reading(moment)))
        for moment in ADAPTIVE_MOMENTS
    },
    **{
        f"{moment}_outside": _count_if_present(
            moment, is_out_of_bounds(moment, gate_reading(moment))
        )
        for moment in CORE_MOMENTS
    },
    **{
        f"{moment}_flawed": _count_if_present(moment, _is_flawed(moment))
        for moment in CORE_MOMENTS
    },
    **{
        f"{moment}_marked": _count_if_present(
            moment, f"{gate_reading(moment)} != {literal(NO_ECHO)}"
        )
        for moment in ADAPTIVE_MOMENTS
    },
    "dbzh_dropped": indicator(
        f"gate_idx < array_size(dbzh) AND nanvl({gate_reading('dbzh')}, NULL) IS NULL"
    ),
    "rhohv_sum": valid_or_null(gate_reading("rhohv")),
    "rhohv_high": _count_if_present(
        "rhohv", is_highly_correlated(gate_reading("rhohv"))
    ),
}

# Metrics derived from the summed counts. Coverage is always relative to the number of reflectivity points.
BOUNDS_CHECKS = {f"{moment}_bounds": f"{moment}_outside = 0" for moment in CORE_MOMENTS}
COVERAGE_METRICS = {
    f"{moment}_coverage": f"try_divide({moment}_valid, dbzh_points)"
    for moment in ADAPTIVE_MOMENTS
}
SIGNAL_METRICS = {
    "mean_correlation": "try_divide(rhohv_sum, rhohv_valid)",
    "high_correlation_fraction": "try_divide(rhohv_high, rhohv_valid)",
}
METRICS = BOUNDS_CHECKS | COVERAGE_METRICS | SIGNAL_METRICS
# Coarser, opt-in metrics: a missing reading fails the check, and any value other than "no echo" counts as covered.
STRICT_METRICS = {
    **{f"{moment}_flawless": f"{moment}_flawed = 0" for moment in CORE_MOMENTS},
    **{
        f"{moment}_raw_coverage": f"try_divide({moment}_marked, dbzh_points)"
        for moment in ADAPTIVE_MOMENTS
    },
}
_METRIC_EXPRS = METRICS | STRICT_METRICS


def get_required_counts(metrics: Sequence[str]) -> list[str]:
    """Return the ``COUNT_EXPRS`` keys that the given metrics depend on."""
    return [
        count_name
        for count_name in COUNT_EXPRS
        if any(count_name in _METRIC_EXPRS[metric] for metric in metrics)
    ]


def compute_ray_counts(
    rays: DataFrame,
    count_names: Sequence[str],
    keys: Sequence[str] = (),
    extra_exprs: Sequence[str] = (),
) -> DataFrame:
    """Return one row per distinct ray, with ``keys``, ``n_rays`` and the requested ``COUNT_EXPRS``.

    Only the moment columns needed for those counts are read.
    """
    moments = sorted({name.split("_")[0] for name in count_names})
    return sum_per_ray(
        rays,
        moments,
        {name: COUNT_EXPRS[name] for name in count_names},
        keys,
        ["1L AS n_rays", *extra_exprs],
    )


def sum_counts(counts: DataFrame, keys: Sequence[str], *extra_aggs: str) -> DataFrame:
    """Sum ``n_rays`` and any ``COUNT_EXPRS`` columns by key, and compute ``extra_aggs`` alongside them."""
    sum_exprs = (
        f"sum({name}) AS {name}"
        for name in counts.columns
        if name in ("n_rays", *COUNT_EXPRS)
    )
    return counts.groupBy(*keys).agg(*exprs(*sum_exprs, *extra_aggs))


def with_metrics(summed_counts: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Add a column for each requested metric to the summed counts."""
    return summed_counts.selectExpr(
        "*", *(f"{_METRIC_EXPRS[name]} AS {name}" for name in metrics)
    )


def compute_sweep_quality(
    rays: DataFrame, metrics: Sequence[str] = tuple(METRICS)
) -> DataFrame:
    """Compute the requested metrics and their underlying counts per sweep. Checks on absent moments are null."""
    return with_metrics(
        sum_counts(
            compute_ray_counts(rays, get_required_counts(metrics)), ["sweep_id"]
        ),
        metrics,
    )


def compute_daily_station_quality(
    volumes: DataFrame, sweeps: DataFrame, rays: DataFrame
) -> DataFrame:
    """Compute the number of out-of-bounds scans and metrics pooled over all readings, per station and day."""
    pooled_metrics = ["dbzh_coverage", *SIGNAL_METRICS]
    scan_quality = filter_scans(sweeps).join(
        compute_sweep_quality(rays, [*BOUNDS_CHECKS, *pooled_metrics]), "sweep_id"
    )
    any_failed = " OR ".join(f"NOT {check}" for check in BOUNDS_CHECKS)
    per_volume = sum_counts(
        scan_quality,
        ["volume_id"],
        "count(*) AS n_scans",
        f"count_if({any_failed}) AS n_failed",
    )
    volume_days = volumes.selectExpr(
        "volume_id", "station", f"{date_of('volume_ts')} AS volume_day"
    )
    per_day = sum_counts(
        volume_days.join(per_volume, "volume_id", "left"),
        ["station", "volume_day"],
        "count(*) AS n_volumes",
        "coalesce(sum(n_scans), 0) AS n_scans",
        "coalesce(sum(n_failed), 0) AS n_out_of_bounds",
    )
    return with_metrics(per_day, pooled_metrics).select(
        "station",
        "volume_day",
        "n_volumes",
        "n_scans",
        "n_out_of_bounds",
        *pooled_metrics,
    )


def compute_sector_quality(rays: DataFrame, sector_degrees: int = 10) -> DataFrame:
    """Compute coverage, dropout and correlation per station and azimuth sector to detect blockage or noise."""
    keys = ["station", "sector"]
    metrics = ["dbzh_coverage", "mean_correlation"]
    sector_expr = f"int(floor(pmod(azimuth, 360) / {sector_degrees})) AS sector"
    rays_with_sector = rays.filter(is_finite("azimuth")).selectExpr("*", sector_expr)
    counts = compute_ray_counts(
        rays_with_sector, [*get_required_counts(metrics), "dbzh_dropped"], keys
    )
    return with_metrics(sum_counts(counts, keys), metrics).selectExpr(
        *keys,
        "n_rays",
        "dbzh_points AS n_points",
        "dbzh_coverage AS coverage",
        "try_divide(dbzh_dropped, dbzh_points) AS dropout",
        "mean_correlation",
    )


def compute_scan_completeness(sweeps: DataFrame, rays: DataFrame) -> DataFrame:
    """Count each scan's missing, duplicate and truncated rays, and find its largest azimuth gap.

    Rays are first sorted and aggregated in one-degree azimuth buckets, which reduces any scan to a few hundred rows.
    """
    expected = filter_scans(sweeps).selectExpr(
        "sweep_id", "array_size(range_m) AS n_ranges"
    )
    degree_window = "PARTITION BY sweep_id, degree ORDER BY bearing"
    per_degree = (
        rays.selectExpr(
            *RAY_KEY,
            f"if({is_finite('azimuth')}, pmod(azimuth, 360), NULL) AS bearing",
            f"{GATE_COUNT} AS gates",
        )
        .groupBy(*RAY_KEY)
        .agg(
            *exprs(
                "count(*) AS n_rows", "max(bearing) AS bearing", "max(gates) AS gates"
            )
        )
        .join(expected, "sweep_id")
        # Rays without an azimuth don't affect the gaps; salt them into negative buckets to avoid skew.
        .selectExpr("*", "coalesce(floor(bearing), -1 - pmod(ray_idx, 360)) AS degree")
        .selectExpr("*", f"bearing - lag(bearing) OVER ({degree_window}) AS step")
        .groupBy("sweep_id", "degree")
        .agg(
            *exprs(
                "count(*) AS n_rays",
                "sum(n_rows) AS n_rows",
                "count_if(ray_idx >= 0) AS n_numbered",
                "max(ray_idx) AS last_ray",
                "count_if(gates < n_ranges) AS n_short",
                "min(bearing) AS low",
                "max(bearing) AS high",
                "max(step) AS step_inside",
            )
        )
    )
    per_scan = (
        per_degree.selectExpr(
            "*",
            "low - lag(high) OVER (PARTITION BY sweep_id ORDER BY degree) AS step_between",
        )
        .groupBy("sweep_id")
        .agg(
            *exprs(
                "sum(n_rays) AS n_rays",
                "sum(n_rows) - sum(n_rays) AS n_copies",
                "greatest(bigint(max(last_ray)) + 1, 0) - sum(n_numbered) AS n_lost",
                "sum(n_short) AS n_short",
                "greatest(max(step_inside), max(step_between), 360 - (max(high) - min(low))) AS max_azimuth_gap",
            )
        )
    )
    return (
        expected.select("sweep_id")
        .join(per_scan, "sweep_id", "left")
        .fillna(0, ["n_rays", "n_copies", "n_lost", "n_short"])
    )
