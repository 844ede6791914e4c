"""Approximate archive-wide aggregates using mergeable, bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from polargrid.functions.readings import (
    MOMENTS,
    is_valid,
    unpivot_moments,
    gate_reading,
    valid_or_null,
)
from polargrid.functions.sql import exprs, literal
from polargrid.functions.times import RAY_TIME, date_of
from polargrid.operators.gates import (
    with_ray_geometry,
    deduplicate_rays,
    explode_gates,
    geolocate_gates,
)

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
# A KLL sketch of this size takes about 100 KB and has a rank error below 0.1%.
QUANTILE_SKETCH_SIZE = 4096
BOXES_PER_DEGREE = 100
# A HyperLogLog sketch with 2^15 registers counts distinct boxes with a standard error of about 0.6%.
SKETCH_BITS = 15


def estimate_moment_quantiles(rays: DataFrame) -> DataFrame:
    """Return the exact count and approximate ``QUANTILES`` of valid readings per station and moment."""
    quantile_exprs = (
        f"kll_sketch_get_quantile_double(sketch, {literal(q)}) AS {name}"
        for name, q in QUANTILES.items()
    )
    return (
        explode_gates(deduplicate_rays(rays))
        .selectExpr(
            "station",
            *(
                f"{valid_or_null(gate_reading(moment))} AS {moment}"
                for moment in MOMENTS
            ),
        )
        .filter(f"coalesce({', '.join(MOMENTS)}) IS NOT NULL")
        .groupBy("station")
        .agg(
            *exprs(*(f"count({moment}) AS {moment}_count" for moment in MOMENTS)),
            *exprs(
                *(
                    f"kll_sketch_agg_double({moment}, {QUANTILE_SKETCH_SIZE}) AS {moment}"
                    for moment in MOMENTS
                )
            ),
        )
        .selectExpr(
            "station", unpivot_moments(MOMENTS, n_valid="{}_count", sketch="{}")
        )
        .filter("n_valid > 0")
        .selectExpr("station", "moment", "n_valid", *quantile_exprs)
    )


def estimate_echo_footprint(
    rays: DataFrame, sweeps: DataFrame, sites: DataFrame
) -> DataFrame:
    """Count echo gates and estimate distinct lat/lon boxes per station and day, with subtotals and a grand total.

    Gates are read once. The cube merges the per-station, per-day sketches, so overlaps are not double-counted.
    """
    dated_rays = rays.selectExpr("*", f"{date_of(RAY_TIME)} AS scan_day").filter(
        "scan_day IS NOT NULL"
    )
    box_hash = (
        f"xxhash64(floor({BOXES_PER_DEGREE} * lat), floor({BOXES_PER_DEGREE} * lon))"
    )
    return (
        geolocate_gates(
            with_ray_geometry(deduplicate_rays(dated_rays), sweeps, sites),
            is_valid(gate_reading("dbzh")),
        )
        .selectExpr("station", "scan_day", f"{box_hash} AS box")
        .groupBy("station", "scan_day")
        .agg(
            *exprs(
                "count(*) AS n_gates", f"hll_sketch_agg(box, {SKETCH_BITS}) AS boxes"
            )
        )
        .cube("station", "scan_day")
        .agg(
            *exprs(
                "sum(n_gates) AS n_gates",
                "hll_sketch_estimate(hll_union_agg(boxes)) AS approx_boxes",
            )
        )
    )
