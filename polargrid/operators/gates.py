"""Explode rays, which store their readings in arrays, into gates and compute gate positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from polargrid.functions.geometry import (
    FLAT_METERS_PER_DEGREE,
    SPHERE_METERS_PER_DEGREE,
)
from polargrid.functions.readings import (
    ADAPTIVE_MOMENTS,
    GATE_COUNT,
    MOMENTS,
    NO_ECHO,
    is_finite,
    is_valid,
    length,
    max_array_size,
    unpivot_moments,
    gate_reading,
    valid_or_null,
)
from polargrid.functions.sql import exprs, index_range, literal, indicator
from polargrid.functions.times import RAY_TIME
from polargrid.operators.hot_keys import prepare_for_skewed_join, disable_broadcast
from polargrid.operators.sweeps import repartition_by_sweep, with_site

RAY_KEY = ("sweep_id", "ray_idx")
# Minimum number of valid gates that a moment needs in a sweep to be regridded.
MIN_SOURCES = 10
DECIMATION_STEP = 10


def deduplicate_rays(rays: DataFrame) -> DataFrame:
    """Deduplicate rays by key. Duplicates are also dropped map-side, and unused columns aren't shuffled."""
    return rays.dropDuplicates(list(RAY_KEY))


def with_ranges(rays: DataFrame, sweeps: DataFrame, how: str = "inner") -> DataFrame:
    """Join the sweep's ``range_m`` to each ray."""
    return rays.join(sweeps.select("sweep_id", "range_m"), "sweep_id", how)


def with_ray_geometry(
    rays: DataFrame,
    sweeps: DataFrame,
    sites: DataFrame,
    metres_per_degree: float = FLAT_METERS_PER_DEGREE,
) -> DataFrame:
    """Filter to rays with a finite azimuth, and join their site and any sweep columns they don't already have.

    ``north`` and ``east`` are the degrees of latitude and longitude per metre of range, so the trigonometry
    is evaluated once per ray rather than once per gate.
    """
    sweep_cols = [column for column in sweeps.columns if column not in rays.columns]
    valid_rays = rays.filter(is_finite("azimuth")).join(
        sweeps.select("sweep_id", *sweep_cols), "sweep_id"
    )
    scale = literal(metres_per_degree)
    return with_site(valid_rays, sites).selectExpr(
        "*",
        f"cos(radians(azimuth)) / {scale} AS north",
        f"sin(radians(azimuth)) / ({scale} * cos(radians(site_lat))) AS east",
    )


def geolocate_gates(
    rays_with_geometry: DataFrame, condition: str = f"gate_idx < {GATE_COUNT}"
) -> DataFrame:
    """Return one row per gate with a finite range, adding ``gate_idx``, ``gate_range``, ``lat`` and ``lon``.

    A custom ``condition`` on the gate's readings replaces the default bounds check, so unused moments aren't read.
    """
    return (
        rays_with_geometry.selectExpr(
            "*", "posexplode(range_m) AS (gate_idx, gate_range)"
        )
        .filter(f"{is_finite('gate_range')} AND {condition}")
        .selectExpr(
            "*",
            "site_lat + gate_range * north AS lat",
            "site_lon + gate_range * east AS lon",
        )
    )


def flatten_rays(rays: DataFrame, sweeps: DataFrame) -> DataFrame:
    """Return one row per gate of every ray, with its raw readings."""
    timestamped_rays = with_ranges(deduplicate_rays(rays), sweeps, "left").selectExpr(
        "*", f"{RAY_TIME} AS ray_ts"
    )
    gate_exprs = (
        f"{gate_reading(array_col)} AS {array_col}"
        for array_col in ("range_m", *MOMENTS)
    )
    return explode_gates(timestamped_rays).selectExpr(
        *RAY_KEY, "gate_idx", "station", "azimuth", "elevation", "ray_ts", *gate_exprs
    )


def compute_flat_and_spherical_positions(
    rays: DataFrame, sweeps: DataFrame, sites: DataFrame
) -> DataFrame:
    """Compute each geolocated gate's latitude and longitude under both the flat and the spherical approximation."""
    ray_metadata = deduplicate_rays(
        rays.selectExpr(*RAY_KEY, "station", "azimuth", f"{GATE_COUNT} AS n_gates")
    )
    scale_ratio = literal(FLAT_METERS_PER_DEGREE / SPHERE_METERS_PER_DEGREE)
    return geolocate_gates(
        with_ray_geometry(ray_metadata, sweeps, sites, FLAT_METERS_PER_DEGREE),
        "gate_idx < n_gates",
    ).selectExpr(
        *RAY_KEY,
        "gate_idx",
        "lat AS lat_flat",
        "lon AS lon_flat",
        f"site_lat + gate_range * north * {scale_ratio} AS lat_sphere",
        f"site_lon + gate_range * east * {scale_ratio} AS lon_sphere",
        "location_defaulted",
    )


def explode_gates(
    rays: DataFrame, moments: Sequence[str] = MOMENTS, keep_empty: bool = False
) -> DataFrame:
    """Explode each ray into one row per ``gate_idx`` of the longest array among ``moments``.

    With ``keep_empty``, a ray without gates produces one row with a null ``gate_idx``.
    """
    generator = "explode_outer" if keep_empty else "explode"
    rays_with_last_gate = rays.selectExpr(
        "*", f"{max_array_size(moments)} - 1 AS last_gate"
    )
    return rays_with_last_gate.selectExpr(
        "*", f"{generator}({index_range('0', 'last_gate')}) AS gate_idx"
    )


def sum_per_ray(
    rays: DataFrame,
    moments: Sequence[str],
    terms: dict[str, str],
    keys: Sequence[str] = (),
    extra_aggs: Sequence[str] = (),
) -> DataFrame:
    """Return one row per ray with ``keys``, each of the ``terms`` summed over its gates, and ``extra_aggs``.

    Duplicate rays are included in the sums, which are then divided by the number of copies. A single, mostly
    map-side aggregation thus both sums and deduplicates, and no readings are shuffled.
    """
    gates = explode_gates(rays, moments, keep_empty=True)
    gates = gates.selectExpr(
        "*", *(f"{term} AS {name}" for name, term in terms.items())
    )
    copy_count = "count_if(coalesce(gate_idx, 0) = 0)"
    sum_exprs = (
        f"sum({name}) {'/' if dtype == 'double' else 'DIV'} {copy_count} AS {name}"
        for name, dtype in gates.dtypes
        if name in terms
    )
    return gates.groupBy(*RAY_KEY, *keys).agg(*exprs(*sum_exprs, *extra_aggs))


def count_source_gates(
    rays: DataFrame, sweeps: DataFrame, moments: Sequence[str] = ADAPTIVE_MOMENTS
) -> DataFrame:
    """Count each sweep's gates: all (``<moment>_points``), valid (``_valid``), and valid and geolocated (``_sources``).

    Arrays are counted without exploding them. Per-gate ranges are checked only where a gate may lack a finite range.
    """
    n_ranged_expr = f"if(forall(range_m, metres -> {is_finite('metres')}), array_size(range_m), 0) AS n_ranged"
    is_source = f"{is_valid('value')} AND {is_finite(gate_reading('range_m'))}"
    count_exprs = {}
    for moment in moments:
        echoes = f"array_remove({moment}, {literal(NO_ECHO)})"
        count_exprs[f"{moment}_points"] = length(moment)
        count_exprs[f"{moment}_valid"] = length(
            f"filter({echoes}, value -> {is_finite('value')})"
        )
        count_exprs[
            f"{moment}_sources"
        ] = f"""
            CASE WHEN {is_finite("azimuth")} IS NOT TRUE THEN 0
                 WHEN {moment}_points <= n_ranged THEN {moment}_valid
                 ELSE array_size(filter({moment}, (value, gate_idx) -> {is_source})) END"""
    return (
        rays.join(sweeps.selectExpr("sweep_id", "range_m", n_ranged_expr), "sweep_id")
        .selectExpr(
            *RAY_KEY,
            *(f"{count_expr} AS {name}" for name, count_expr in count_exprs.items()),
        )
        .groupBy(*RAY_KEY)
        .agg(*exprs(*(f"sum({name}) DIV count(*) AS {name}" for name in count_exprs)))
        .groupBy("sweep_id")
        .agg(*exprs(*(f"sum({name}) AS {name}" for name in count_exprs)))
    )


def _with_source_counts(
    rays: DataFrame, sweeps: DataFrame, moments: Sequence[str]
) -> DataFrame:
    sweep_counts = prepare_for_skewed_join(
        with_ranges(count_source_gates(rays, sweeps, moments), sweeps)
    )
    return deduplicate_rays(
        repartition_by_sweep(rays).filter(is_finite("azimuth"))
    ).join(disable_broadcast(sweep_counts), "sweep_id")


def get_valid_readings(
    rays: DataFrame,
    sweeps: DataFrame,
    moments: Sequence[str] = ADAPTIVE_MOMENTS,
    min_sources: int = MIN_SOURCES,
) -> DataFrame:
    """Return valid readings in long format, with one row per geolocated gate and moment.

    A moment is dropped from any sweep in which it has fewer than ``min_sources`` such readings.
    The counts are joined before the rays are exploded, so the long-format rows are never shuffled.
    """
    unpivot_expr = unpivot_moments(moments, readings="{}", n_valid="{}_sources")
    return (
        _with_source_counts(rays, sweeps, moments)
        .selectExpr(*RAY_KEY, "azimuth", "range_m", unpivot_expr)
        .filter(f"n_valid >= {min_sources}")
        .selectExpr("*", "posexplode(readings) AS (gate_idx, reading)")
        .withColumn("range_m", expr(gate_reading("range_m")))
        .select(
            "sweep_id",
            "moment",
            "ray_idx",
            "gate_idx",
            "azimuth",
            "range_m",
            "reading",
            "n_valid",
        )
        .filter(f"{is_valid('reading')} AND {is_finite('range_m')}")
    )


def get_valid_readings_wide(
    rays: DataFrame,
    sweeps: DataFrame,
    moments: Sequence[str] = ADAPTIVE_MOMENTS,
    min_sources: int = MIN_SOURCES,
) -> DataFrame:
    """Return ``get_valid_readings`` with one row per gate and one column per moment. Gate rows are never shuffled."""
    masked_exprs = (
        f"if({m}_sources >= {min_sources}, {valid_or_null(gate_reading(m))}, NULL) AS {m}"
        for m in moments
    )
    return (
        _with_source_counts(rays, sweeps, moments)
        .selectExpr("*", "posexplode(range_m) AS (gate_idx, gate_range)")
        .filter(is_finite("gate_range"))
        .selectExpr(*RAY_KEY, "gate_idx", *masked_exprs)
        .dropna("all", subset=list(moments))
    )


def moments_long(
    wide_df: DataFrame, keys: Sequence[str], moments: Sequence[str] = MOMENTS
) -> DataFrame:
    """Unpivot the moment columns into rows of ``moment`` and ``reading``, dropping null readings."""
    return wide_df.selectExpr(*keys, unpivot_moments(moments, reading="{}")).filter(
        "reading IS NOT NULL"
    )


def pivot_moments(
    long_df: DataFrame, keys: Sequence[str], moments: Sequence[str] = MOMENTS
) -> DataFrame:
    """Pivot rows of ``moment`` and ``reading`` into one column per moment."""
    pivot_exprs = (
        f"max(reading) FILTER (WHERE moment = '{moment.upper()}') AS {moment}"
        for moment in moments
    )
    return long_df.groupBy(*keys).agg(*exprs(*pivot_exprs))


def _decimate_array(array_col: str, step: int) -> str:
    if step < 1:
        raise ValueError("step must be at least 1")
    return f"filter({array_col}, (value, i) -> i % {step} = 0) AS {array_col}"


def decimate(rays: DataFrame, step: int = DECIMATION_STEP) -> DataFrame:
    """Keep every ``step``-th ray and gate, and deduplicate the rays. A missing ray isn't replaced by a neighbour."""
    decimated_exprs = [_decimate_array(moment, step) for moment in MOMENTS]
    return deduplicate_rays(
        rays.filter(f"ray_idx % {step} = 0").selectExpr(
            *rays.drop(*MOMENTS).columns, *decimated_exprs
        )
    )


def decimate_ranges(sweeps: DataFrame, step: int = DECIMATION_STEP) -> DataFrame:
    """Downsample each sweep's ``range_m`` to match the output of ``decimate``."""
    return sweeps.selectExpr("sweep_id", _decimate_array("range_m", step))
