"""Human-readable reports on how well regridding preserves the coverage of each volume's first scan."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from polargrid.functions.geometry import (
    LAT_STEP,
    SITE_GRID,
    SPHERE_METERS_PER_DEGREE,
    Grid,
)
from polargrid.functions.readings import is_valid, unpivot_moments, gate_reading
from polargrid.functions.sql import exprs, literal
from polargrid.operators.gates import with_ray_geometry, decimate, decimate_ranges
from polargrid.operators.regrid.fields import regrid_fields
from polargrid.operators.regrid.methods import ADAPTIVE
from polargrid.operators.regrid.nearest import MAX_DISTANCE, find_candidate_gates
from polargrid.operators.sweeps import get_first_scans, with_site, with_volume
from polargrid.plans.scan_grids import (
    FITTED_GRID,
    compute_cell_statistics,
    get_first_scans_with_bounds,
    compute_polar_statistics,
)
from polargrid.session import materialize
from polargrid.sinks.locations import validate_output_location
from polargrid.sinks.output_table import OutputTable, write_report
from polargrid.sources.tables import RadarTables

KM_PER_DEGREE = 111
_SWEEP_MOMENT_KEYS = ["sweep_id", "moment"]


def _compute_subsampled_coverage(
    rays: DataFrame, scans: DataFrame, sites: DataFrame
) -> DataFrame:
    """Compute the fraction of the site grid covered by sampling every tenth ray and gate, per scan and moment."""
    moment_rays = with_ray_geometry(
        decimate(rays), decimate_ranges(scans), sites, SPHERE_METERS_PER_DEGREE
    ).selectExpr(
        "*", *SITE_GRID.columns(), unpivot_moments(ADAPTIVE.moments, readings="{}")
    )
    return (
        find_candidate_gates(
            moment_rays,
            MAX_DISTANCE,
            lambda gate: is_valid(gate_reading("readings", gate)),
        )
        .groupBy(*_SWEEP_MOMENT_KEYS)
        .agg(
            *exprs(
                f"count(DISTINCT iy, ix) / {SITE_GRID.ny * SITE_GRID.nx} AS thinned_coverage"
            )
        )
    )


def report_coverage_loss(tables: RadarTables, output: str) -> DataFrame:
    """Compare polar coverage with that of subsampled regridding and of adaptive regridding to a fitted grid.

    Writes the metrics to ``figures`` and a text summary to ``report``, and returns the metrics.
    """
    output = validate_output_location(output)
    scans = materialize(get_first_scans_with_bounds(tables))
    fitted_stats = compute_cell_statistics(
        regrid_fields(tables.rays, scans, tables.sites, ADAPTIVE, FITTED_GRID)
    )
    metrics = (
        compute_polar_statistics(tables.rays, scans)
        .join(
            _compute_subsampled_coverage(tables.rays, scans, tables.sites),
            _SWEEP_MOMENT_KEYS,
            "left",
        )
        .join(fitted_stats, _SWEEP_MOMENT_KEYS, "left")
        .selectExpr(
            *_SWEEP_MOMENT_KEYS,
            "n_valid / n_points AS polar_coverage",
            "coalesce(thinned_coverage, 0) AS old_coverage",
            f"coalesce(n_filled, 0) / {FITTED_GRID.ny * FITTED_GRID.nx} AS new_coverage",
            f"coalesce(try_divide(polar_coverage, old_coverage), {literal(math.inf)}) AS loss_factor",
            "try_divide(new_coverage, old_coverage) AS improvement",
        )
    )
    saved_metrics = OutputTable(f"{output}/figures").replace(metrics)
    line_expr = """format_string(
        'sweep %d %-5s  polar %5.1f%%  thinned %5.1f%%  fitted %5.1f%%  %s',
        sweep_id, moment, 100 * polar_coverage, 100 * old_coverage, 100 * new_coverage,
        if(old_coverage > 0, format_string('thinning loses %.1fx, fitting gains %.1fx', loss_factor, improvement),
           'thinning leaves nothing'))"""
    write_report(saved_metrics, f"{output}/report", _SWEEP_MOMENT_KEYS, line_expr)
    return saved_metrics


def report_preservation(
    tables: RadarTables, output: str, grid: Grid = SITE_GRID
) -> DataFrame:
    """Compare polar and gridded coverage for each moment, with point counts, value ranges and grid resolution.

    Writes the metrics to ``figures`` and a text summary to ``report``, and returns the metrics.
    """
    output = validate_output_location(output)
    scans = materialize(with_volume(get_first_scans(tables.sweeps), tables.volumes))
    grid_stats = compute_cell_statistics(
        regrid_fields(tables.rays, scans, tables.sites, ADAPTIVE, grid)
    )
    metrics = (
        compute_polar_statistics(tables.rays, scans)
        .filter(f"n_sources >= {ADAPTIVE.min_sources}")
        .join(grid_stats, _SWEEP_MOMENT_KEYS, "left")
        .join(
            with_site(scans, tables.sites).selectExpr("*", *grid.columns()), "sweep_id"
        )
        .selectExpr(
            *_SWEEP_MOMENT_KEYS,
            "station",
            "n_points AS input_points",
            "100 * n_valid / n_points AS polar_pct",
            "bigint(ny) * nx AS output_points",
            "100 * coalesce(n_filled, 0) / output_points AS grid_pct",
            "mean_value",
            "min_value",
            "max_value",
            f"{LAT_STEP} AS resolution_deg",
            f"{KM_PER_DEGREE} * resolution_deg AS resolution_km",
            "site_lat",
            "site_lon",
        )
    )
    saved_metrics = OutputTable(f"{output}/figures").replace(metrics)
    line_expr = f"""format_string(
        '%s (%.4f, %.4f) sweep %d %-5s  %5.1f%% of %d gates -> %5.1f%% of %d cells, %.2f km apart, by %s%s',
        station, site_lat, site_lon, sweep_id, moment, polar_pct, input_points, grid_pct, output_points,
        resolution_km, '{ADAPTIVE.name}',
        if(grid_pct > 0, format_string('; mean %.2f, from %.2f to %.2f', mean_value, min_value, max_value), ''))"""
    write_report(
        saved_metrics, f"{output}/report", ["station", *_SWEEP_MOMENT_KEYS], line_expr
    )
    return saved_metrics
