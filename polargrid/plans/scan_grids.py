"""Jobs that regrid scans from every decoded volume. A rerun overwrites the job's previous output.

Gridded values are written to ``cells``, one row per scan and cell. Scan-level metadata (grid, site location and
method) is written once per scan to ``grids``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from polargrid.functions.geometry import BOUNDS_COLUMNS, MODEL_GRID, SITE_GRID, Grid
from polargrid.functions.readings import (
    CORE_MOMENTS,
    NEAREST_MOMENTS,
    is_finite,
    unpivot_moments,
)
from polargrid.functions.sql import exprs, literal
from polargrid.functions.times import NOW, date_of
from polargrid.operators.gates import count_source_gates
from polargrid.operators.grids import compute_echo_bounds, get_network_grid
from polargrid.operators.mosaic import merge_stations, build_station_frames
from polargrid.operators.quality import BOUNDS_CHECKS, METRICS, compute_sweep_quality
from polargrid.operators.regrid import nearest
from polargrid.operators.regrid.fields import regrid_fields
from polargrid.operators.regrid.methods import ADAPTIVE, MAX_CUTOFF
from polargrid.operators.sweeps import (
    get_first_scans,
    get_sweep_ids_with_moments,
    of_sweeps,
    with_site,
    with_volume,
)
from polargrid.plans.quality_records import to_quality_records
from polargrid.session import materialize
from polargrid.sinks.locations import validate_output_location
from polargrid.sinks.output_table import OutputTable
from polargrid.sources.tables import RadarTables

# Grid spanning the per-scan bounds from ``get_first_scans_with_bounds``.
FITTED_GRID = Grid(100, 100, *(f"echoes.{bound}" for bound in BOUNDS_COLUMNS))

_STATISTIC_TEMPLATES = {
    "n_filled": "count({})",
    "mean_value": "avg({})",
    "std_value": "stddev_pop({})",
    "min_value": "min({})",
    "max_value": "max({})",
    "cutoff": "max({}_cutoff)",
}


def compute_cell_statistics(
    cells: DataFrame, moments: Sequence[str] = ADAPTIVE.moments
) -> DataFrame:
    """Compute the non-null count, summary statistics and cutoff of adaptively gridded cells per sweep and moment."""
    aggregates = (
        f"{template.format(moment)} AS {moment}_{name}"
        for moment in moments
        for name, template in _STATISTIC_TEMPLATES.items()
    )
    unpivot_expr = unpivot_moments(
        moments, **{name: f"{{}}_{name}" for name in _STATISTIC_TEMPLATES}
    )
    return (
        cells.groupBy("sweep_id")
        .agg(*exprs(*aggregates))
        .selectExpr("sweep_id", unpivot_expr)
    )


def compute_polar_statistics(rays: DataFrame, scans: DataFrame) -> DataFrame:
    """Count total, valid and geolocated source gates per scan and moment, omitting moments with no array elements."""
    unpivot_expr = unpivot_moments(
        ADAPTIVE.moments,
        n_points="{}_points",
        n_valid="{}_valid",
        n_sources="{}_sources",
    )
    return (
        count_source_gates(rays, scans)
        .selectExpr("sweep_id", unpivot_expr)
        .filter("n_points > 0")
    )


def get_first_scans_with_bounds(tables: RadarTables) -> DataFrame:
    """Return each volume's first scan, with its echo bounding box in the ``echoes`` column."""
    scans = materialize(with_volume(get_first_scans(tables.sweeps), tables.volumes))
    bounds = compute_echo_bounds(of_sweeps(tables.rays, scans), scans, tables.sites)
    return scans.join(
        bounds.selectExpr("sweep_id", f"struct({', '.join(BOUNDS_COLUMNS)}) AS echoes"),
        "sweep_id",
    )


def _save_grids(
    scans: DataFrame, sites: DataFrame, grid: Grid, method_name: str, output: str
) -> DataFrame:
    grid_metadata = with_site(scans, sites).selectExpr(
        "sweep_id",
        "object_key AS source_key",
        "station",
        "volume_ts",
        "group_name",
        "site_lat",
        "site_lon",
        *grid.columns(),
        f"'{method_name}' AS method",
        f"{NOW} AS processed_at",
    )
    return OutputTable(f"{output}/grids").replace(grid_metadata)


def regrid_network(
    tables: RadarTables, output: str, grid: Grid | None = None
) -> DataFrame:
    """Quality-check each volume's first three scans and regrid them onto one grid, by default covering all sites.

    Scans without a core moment are excluded. Scans whose gates can't be geolocated produce no cells. Also writes
    ``quality`` as JSON. Returns one row per scan.
    """
    output = validate_output_location(output)
    grid = grid or get_network_grid(tables.sites, tables.volumes)
    candidates = with_volume(get_first_scans(tables.sweeps, 3), tables.volumes)
    quality = compute_sweep_quality(tables.rays).select("sweep_id", *METRICS)
    scans = materialize(
        candidates.join(quality.dropna("all", subset=list(BOUNDS_CHECKS)), "sweep_id")
    )

    _save_grids(scans, tables.sites, grid, nearest.METHOD_NAME, output)
    records = to_quality_records(
        scans, ["sweep_id", "group_name"], ["station", "volume_ts"]
    )
    OutputTable(f"{output}/quality", format="json").replace(records)
    cells = nearest.regrid_nearest(tables.rays, scans, tables.sites, grid).select(
        "sweep_id", "iy", "ix", *NEAREST_MOMENTS
    )
    saved = OutputTable(f"{output}/cells").replace(cells)

    cell_stats = saved.groupBy("sweep_id").agg(
        *exprs("count(*) AS n_cells", "avg(dbzh) AS dbzh_mean")
    )
    return scans.join(cell_stats, "sweep_id", "left").selectExpr(
        "sweep_id",
        "station",
        "volume_ts",
        "group_name",
        "coalesce(n_cells, 0) AS n_cells",
        "dbzh_mean",
        "dbzh_bounds",
        "dbzh_coverage",
        "mean_correlation",
    )


def build_quick_look(
    tables: RadarTables, output: str, grid: Grid = SITE_GRID
) -> DataFrame:
    """Regrid each volume's first two scans with a core moment around their site and return summary statistics.

    Also writes ``statistics``, one JSON record per scan. Raises if the saved cells fail grid bounds validation.
    """
    output = validate_output_location(output)
    usable_sweeps = tables.sweeps.join(
        get_sweep_ids_with_moments(tables.rays, CORE_MOMENTS), "sweep_id"
    )
    scans = materialize(with_volume(get_first_scans(usable_sweeps, 2), tables.volumes))
    grids = _save_grids(scans, tables.sites, grid, ADAPTIVE.name, output)
    cells = OutputTable(f"{output}/cells").replace(
        regrid_fields(tables.rays, scans, tables.sites, ADAPTIVE, grid)
    )
    validate_cell_bounds(grids, cells)

    stat_fields = "moment, n_filled / (bigint(ny) * nx) AS coverage, mean_value, std_value, min_value, max_value"
    records = (
        compute_cell_statistics(cells, CORE_MOMENTS)
        .filter("n_filled > 0")
        .join(grids, "sweep_id")
        .groupBy("sweep_id", "station", "volume_ts")
        .agg(*exprs(f"sort_array(collect_list(struct({stat_fields}))) AS moments"))
    )
    saved = OutputTable(f"{output}/statistics", format="json").replace(records)
    return saved.selectExpr("*", "inline(moments)").select(
        "sweep_id",
        "moment",
        "station",
        "volume_ts",
        "coverage",
        "mean_value",
        "std_value",
        "min_value",
        "max_value",
    )


def validate_cell_bounds(grids: DataFrame, cells: DataFrame) -> None:
    """Raise unless every scan with cells has a grid with valid coordinate ranges that contains all its cells."""
    extents = cells.groupBy("sweep_id").agg(
        *exprs(
            "min(least(iy, ix)) AS lowest",
            "max(iy) AS last_row",
            "max(ix) AS last_column",
        )
    )
    is_valid = f"""lowest >= 0 AND last_row < ny AND last_column < nx
        AND {" AND ".join(map(is_finite, BOUNDS_COLUMNS))} AND lat_min <= lat_max AND lon_min <= lon_max"""
    invalid_row = (
        extents.join(grids, "sweep_id", "left")
        .filter(f"({is_valid}) IS NOT TRUE")
        .select("sweep_id")
        .first()
    )
    if invalid_row:
        raise RuntimeError(
            f"the saved cells of sweep {invalid_row.sweep_id} don't fit its saved grid"
        )


def regrid_fitted(tables: RadarTables, output: str) -> DataFrame:
    """Regrid each volume's first scan over its echo bounding box and return the cutoff and coverage per moment."""
    output = validate_output_location(output)
    scans = materialize(get_first_scans_with_bounds(tables))
    _save_grids(scans, tables.sites, FITTED_GRID, ADAPTIVE.name, output)
    cells = regrid_fields(tables.rays, scans, tables.sites, ADAPTIVE, FITTED_GRID)
    saved = OutputTable(f"{output}/cells").replace(cells)
    return (
        compute_polar_statistics(tables.rays, scans)
        .filter(f"n_sources >= {ADAPTIVE.min_sources}")
        .join(compute_cell_statistics(saved), ["sweep_id", "moment"], "left")
        .selectExpr(
            "sweep_id",
            "moment",
            "n_sources",
            # A cutoff below the maximum always fills half of the cells, so an empty grid implies MAX_CUTOFF.
            f"coalesce(cutoff, {literal(MAX_CUTOFF)}) AS cutoff",
            f"coalesce(n_filled, 0) / {FITTED_GRID.ny * FITTED_GRID.nx} AS coverage",
            "mean_value",
        )
    )


def save_clean_fields(
    tables: RadarTables, output: str, grid: Grid = MODEL_GRID
) -> DataFrame:
    """Regrid gates that pass quality control, write ``clean_cells`` partitioned by station, and return the cells."""
    table = OutputTable(
        f"{validate_output_location(output)}/clean_cells", ["station"], ["sweep_id"]
    )
    return table.replace(
        nearest.regrid_clean_gates(tables.rays, tables.sweeps, tables.sites, grid)
    )


def save_mosaic(tables: RadarTables, output: str, grid: Grid = MODEL_GRID) -> DataFrame:
    """Write and return network-wide reflectivity ``frames``, overwriting only day partitions with input volumes."""
    table = OutputTable(
        f"{validate_output_location(output)}/frames", ["frame_day"], ["frame_ts"]
    )
    days = tables.volumes.selectExpr(f"{date_of('volume_ts')} AS frame_day").distinct()
    mosaic = merge_stations(
        build_station_frames(
            tables.rays, tables.sweeps, tables.volumes, tables.sites, grid
        )
    )
    saved = table.replace_owned(
        mosaic.selectExpr("*", f"{date_of('frame_ts')} AS frame_day"), days, "frame_day"
    )
    return saved.join(days, "frame_day", "left_semi").drop("frame_day")
