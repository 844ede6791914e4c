"""Nearest-gate regridding within a fixed radius.

The grid is regular, so the cells in range of a gate can be computed directly, without a spatial join. Each cell
then keeps its nearest candidate. Rays are repartitioned by sweep before their arrays are exploded, so cells are not
shuffled. If a sweep is too large for that, the minimum is partially aggregated on the map side. Duplicates don't
affect a minimum, so neither a very large sweep nor a heavily duplicated ray causes task skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from polargrid.functions.geometry import (
    CELL_LAT,
    CELL_LON,
    LAT_STEP,
    LON_STEP,
    MODEL_GRID,
    Grid,
    fractional_column_index,
    fractional_row_index,
)
from polargrid.functions.readings import (
    GATE_COUNT,
    NEAREST_MOMENTS,
    finite_or_default,
    is_finite,
    is_highly_correlated,
    is_physical,
    is_valid,
    gate_reading,
    valid_or_null,
)
from polargrid.functions.sql import exprs, index_range, filter_without_pushdown, literal
from polargrid.functions.times import EPOCH, RAY_TIME
from polargrid.operators.gates import with_ray_geometry, geolocate_gates
from polargrid.operators.sweeps import repartition_by_sweep, filter_scans

MAX_DISTANCE = 0.01
METHOD_NAME = "nearest_gate"
CELL_KEY = ("iy", "ix")
NEAREST_GATE_ORDER = ("distance", "ray_idx", "gate_idx")
# Tolerances so that rounding error doesn't drop a cell exactly at the radius, or a gate tied with its neighbour.
_EPSILON = 1e-9
_TIE_TOLERANCE_METRES = 1e-3
# Sorting is fastest with a high-cardinality leading key. The actual keys follow it, so collisions are harmless.
_SORT_KEY = "shiftleft(sweep_id, 24) ^ shiftleft(iy, 12) ^ ix AS sort_key"

GatePredicate = Callable[[str], str]


def _explode_grid_lines(
    gates: DataFrame, index_column: str, dim_size: str, position: str, max_offset: str
) -> DataFrame:
    """Explode each gate into one row per grid line within ``max_offset`` of its ``position``.

    Both are measured in grid steps. If either is null, all grid lines are included.
    """
    return gates.selectExpr(
        "*",
        f"int(least(greatest(ceil({position} - {max_offset}), 0), {dim_size})) AS first_{index_column}",
        f"int(greatest(least(floor({position} + {max_offset}), {dim_size} - 1), -1)) AS last_{index_column}",
    ).selectExpr(
        "*",
        f"explode({index_range(f'first_{index_column}', f'last_{index_column}')}) AS {index_column}",
    )


def find_candidate_gates(
    gridded_rays: DataFrame,
    radius: float,
    is_source: GatePredicate,
    is_competitor: GatePredicate | None = None,
) -> DataFrame:
    """Return one row per source gate and cell within ``radius`` of it, with ``iy``, ``ix`` and ``distance``.

    ``gridded_rays`` must have ray geometry and grid columns. Both predicates take a SQL expression for a gate index.
    A candidate is pruned if an adjacent gate on the same ray is closer to the cell and satisfies ``is_competitor``,
    which defaults to ``is_source``.
    """
    search_radius = literal(radius + _EPSILON)
    neighbour_ranges = (
        f"if({(is_competitor or is_source)(gate)}, {gate_reading('range_m', gate)}, NULL) AS {name}"
        for name, gate in (
            ("rival_before", "gate_idx - 1"),
            ("rival_after", "gate_idx + 1"),
        )
    )
    gates = geolocate_gates(gridded_rays, is_source("gate_idx"))
    grid_rows = _explode_grid_lines(
        gates,
        "iy",
        "ny",
        fractional_row_index("lat"),
        f"try_divide({search_radius}, {LAT_STEP})",
    ).selectExpr(
        "*",
        f"{CELL_LAT} - lat AS to_north",
        "1 / (north * north + east * east) AS stretch",
        *neighbour_ranges,
    )
    cells = _explode_grid_lines(
        grid_rows,
        "ix",
        "nx",
        fractional_column_index("lon"),
        f"try_divide({search_radius}, {LON_STEP})",
    ).selectExpr(
        "*",
        f"{CELL_LON} - lon AS to_east",
        "sqrt(to_north * to_north + to_east * to_east) AS distance",
        # The range at which the ray passes closest to the cell.
        "gate_range + (to_north * north + to_east * east) * stretch AS foot",
    )
    min_neighbour_offset = "least(abs(rival_before - foot), abs(rival_after - foot))"
    has_closer_neighbour = f"{min_neighbour_offset} < abs(gate_range - foot) - {literal(_TIE_TOLERANCE_METRES)}"
    return filter_without_pushdown(
        cells, f"distance <= {literal(radius)} AND ({has_closer_neighbour}) IS NOT TRUE"
    )


def min_row_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the minimum row for each key, comparing the non-key columns from left to right."""
    value_columns = ", ".join(column for column in df.columns if column not in keys)
    return (
        df.groupBy(*keys)
        .agg(*exprs(f"min(struct({value_columns})) AS best"))
        .select(*keys, "best.*")
    )


def regrid_nearest(
    rays: DataFrame,
    sweeps: DataFrame,
    sites: DataFrame,
    grid: Grid = MODEL_GRID,
    radius: float = MAX_DISTANCE,
    moments: Sequence[str] = NEAREST_MOMENTS,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return the nearest gate and its readings per sweep and cell. Gates with no echo are not masked out.

    ``carried`` lists sweep or site columns to pass through, which avoids joining them to the cells later.
    """
    partitioned_rays = repartition_by_sweep(
        rays.selectExpr("*", f"{GATE_COUNT} AS n_gates")
    )
    gridded_rays = with_ray_geometry(partitioned_rays, sweeps, sites).selectExpr(
        "*", *grid.columns()
    )
    return find_nearest_gates(gridded_rays, radius, moments, carried)


def find_nearest_gates(
    gridded_rays: DataFrame,
    radius: float,
    moments: Sequence[str],
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return the nearest gate per sweep and cell for rays that already have geometry, grid columns and ``n_gates``."""
    readings = (
        f"{finite_or_default(gate_reading(moment))} AS {moment}" for moment in moments
    )
    candidates = find_candidate_gates(
        gridded_rays, radius, lambda gate: f"{gate} < n_gates"
    )
    keys = ["sweep_id", *CELL_KEY, *carried]
    keyed_candidates = candidates.selectExpr(
        _SORT_KEY, *keys, *NEAREST_GATE_ORDER, *readings
    )
    return min_row_per_key(keyed_candidates, ["sort_key", *keys]).drop("sort_key")


def _passes_quality_control(gate: str) -> str:
    dbzh, rhohv, zdr = (
        gate_reading(moment, gate) for moment in ("dbzh", "rhohv", "zdr")
    )
    return f"""({is_valid(dbzh)} AND {is_physical("dbzh", dbzh)}
        AND {is_highly_correlated(rhohv)} AND {is_physical("rhohv", rhohv)}
        AND ({is_valid(zdr)} IS NOT TRUE OR {is_physical("zdr", zdr)}))"""


def regrid_clean_gates(
    rays: DataFrame,
    sweeps: DataFrame,
    sites: DataFrame,
    grid: Grid = MODEL_GRID,
    radius: float = MAX_DISTANCE,
) -> DataFrame:
    """Return the nearest physically plausible, highly correlated gate per sweep and cell."""
    gridded_rays = with_ray_geometry(
        rays.filter("rhohv IS NOT NULL"), sweeps, sites
    ).selectExpr("*", *grid.columns())
    keys = ["sweep_id", *CELL_KEY, "station"]
    candidates = find_candidate_gates(
        gridded_rays, radius, _passes_quality_control
    ).selectExpr(
        *keys,
        *NEAREST_GATE_ORDER,
        f"{gate_reading('dbzh')} AS dbzh",
        f"{gate_reading('rhohv')} AS rhohv",
        f"{valid_or_null(gate_reading('zdr'))} AS zdr",
    )
    return min_row_per_key(candidates, keys).drop(*NEAREST_GATE_ORDER)


def regrid_levels(
    rays: DataFrame,
    sweeps: DataFrame,
    sites: DataFrame,
    grid: Grid = MODEL_GRID,
    radius: float = MAX_DISTANCE,
    levels: int = 10,
    level_metres: float = 1000.0,
) -> DataFrame:
    """Return the nearest valid reflectivity per volume, height level ``iz`` and cell, using only that level's gates."""

    def level_index(gate: str) -> str:
        height = f"coalesce(altitude, 0) + {gate_reading('range_m', gate)} * climb"
        return f"floor(({height}) / {literal(float(level_metres))} + 0.5D)"

    def is_source(gate: str) -> str:
        return f"{is_valid(gate_reading('dbzh', gate))} AND {level_index(gate)} >= 0 AND {level_index(gate)} < {levels}"

    def is_competitor(gate: str) -> str:
        return f"{is_valid(gate_reading('dbzh', gate))} AND {level_index(gate)} = {level_index('gate_idx')}"

    gridded_rays = with_ray_geometry(
        rays.filter(is_finite("elevation")), filter_scans(sweeps), sites
    ).selectExpr("*", "sin(radians(elevation)) AS climb", *grid.columns())
    candidates = find_candidate_gates(
        gridded_rays, radius, is_source, is_competitor
    ).selectExpr(
        "volume_id",
        f"int({level_index('gate_idx')}) AS iz",
        *CELL_KEY,
        "distance",
        "sweep_id",
        "ray_idx",
        "gate_idx",
        f"{gate_reading('dbzh')} AS dbzh",
    )
    return min_row_per_key(candidates, ["volume_id", "iz", *CELL_KEY]).drop(
        *NEAREST_GATE_ORDER
    )


def build_observations(
    rays: DataFrame,
    sweeps: DataFrame,
    sites: DataFrame,
    grid: Grid = MODEL_GRID,
    radius: float = MAX_DISTANCE,
) -> DataFrame:
    """Return timestamped reflectivity candidates for each cell, including clear-air readings.

    Columns are ordered so that ``min_row_per_key`` selects each cell's latest observation.
    """
    timestamped_rays = rays.selectExpr("*", f"{RAY_TIME} AS observed_at").filter(
        "observed_at IS NOT NULL"
    )
    gridded_rays = with_ray_geometry(timestamped_rays, sweeps, sites).selectExpr(
        "*", f"{EPOCH} - observed_at AS age", *grid.columns()
    )
    recency_order = ("age", "distance", "sweep_id", "ray_idx", "gate_idx")
    candidates = find_candidate_gates(
        gridded_rays, radius, lambda gate: is_finite(gate_reading("dbzh", gate))
    )
    return candidates.selectExpr(
        *CELL_KEY,
        *recency_order,
        "observed_at",
        "station",
        f"{gate_reading('dbzh')} AS dbzh",
    )
