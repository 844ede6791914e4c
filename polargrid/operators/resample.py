"""Resample grids using bilinear interpolation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from polargrid.functions.geometry import (
    GRID_COLUMNS,
    LAT_STEP,
    LON_STEP,
    MODEL_GRID,
    Grid,
    bilinear_interpolate,
    fractional_column_index,
    fractional_row_index,
    within_bounds,
)
from polargrid.functions.readings import (
    GATE_COUNT,
    finite_or_default,
    is_finite,
    is_valid,
    gate_reading,
)
from polargrid.functions.sql import exprs, index_range, filter_without_pushdown, literal
from polargrid.operators.gates import (
    RAY_KEY,
    with_ray_geometry,
    deduplicate_rays,
    geolocate_gates,
)
from polargrid.operators.hot_keys import prepare_for_skewed_join
from polargrid.operators.rechunk import assemble_blocks
from polargrid.operators.regrid.nearest import MAX_DISTANCE, find_nearest_gates
from polargrid.operators.sweeps import repartition_by_sweep
from polargrid.operators.tiles import split_tiles_into_runs
from polargrid.session import materialize

BLOCK_SIZE = 256
# A sweep covers only part of the model grid, so smaller blocks fit its footprint more closely.
SWEEP_BLOCK_SIZE = 32
# (row, column) offsets of the four cells surrounding a point, relative to the south-west cell.
CORNER_OFFSETS = {
    "south_west": (0, 0),
    "south_east": (0, 1),
    "north_west": (1, 0),
    "north_east": (1, 1),
}

# Index (iy, ix) of the grid square enclosing a point's lat and lon, and the point's fractional offsets within it.
_ENCLOSING_CELL_EXPRS = (
    f"int(greatest(least(floor({fractional_row_index('lat')}), ny - 2), 0)) AS iy",
    f"int(greatest(least(floor({fractional_column_index('lon')}), nx - 2), 0)) AS ix",
    f"{fractional_row_index('lat')} - iy AS upward",
    f"{fractional_column_index('lon')} - ix AS rightward",
)
# Interpolated value at that point in a block from ``assemble_blocks``; null if any of the four cells is empty.
_BILINEAR_SAMPLE_SQL = bilinear_interpolate(
    *(
        f"get(cells, (iy + {dy} - y0) * n_cols + ix + {dx} - x0)"
        for dy, dx in CORNER_OFFSETS.values()
    ),
    "upward",
    "rightward",
)


def build_polar_mesh(
    centres: DataFrame,
    n_angles: int = 180,
    n_radii: int = 100,
    max_radius: float = 2.0,
    lat_span: Sequence[str] = ("NULL", "NULL"),
    lon_span: Sequence[str] = ("NULL", "NULL"),
) -> DataFrame:
    """Generate polar mesh points around each row's ``centre_lat`` and ``centre_lon``. Radii are in degrees.

    ``lat_span`` and ``lon_span`` are SQL expressions for the edges of a bounding box. Each radial is clipped to the
    box, so a small box generates few points.
    """

    def edge_intersections(span: Sequence[str], centre: str, direction: str) -> str:
        step = f"{direction} * {literal(max_radius / (n_radii - 1))}"
        return ", ".join(f"try_divide({edge} - {centre}, {step})" for edge in span)

    lat_limits = edge_intersections(lat_span, "centre_lat", "north")
    lon_limits = edge_intersections(lon_span, "centre_lon", "east")
    first_radius = f"int(ceil(least(greatest(least({lat_limits}), least({lon_limits}), 0), {n_radii}))) AS first_radius"
    last_radius = f"int(floor(greatest(least(greatest({lat_limits}), greatest({lon_limits}), {n_radii - 1}), -1))) AS last_radius"
    radius = f"({literal(float(max_radius))} * radius_idx / {n_radii - 1})"
    return (
        centres.selectExpr("*", f"explode(sequence(0, {n_angles - 1})) AS angle_idx")
        .selectExpr(
            "*",
            f"radians(360D * angle_idx / {n_angles - 1}) AS angle",
            "cos(angle) AS north",
            "sin(angle) AS east",
        )
        .selectExpr("*", first_radius, last_radius)
        .selectExpr(
            "*", f"explode({index_range('first_radius', 'last_radius')}) AS radius_idx"
        )
        .drop("first_radius", "last_radius")
        .selectExpr(
            "*",
            f"centre_lat + {radius} * north AS lat",
            f"centre_lon + {radius} * east AS lon",
        )
    )


def resample_to_polar(
    stores: DataFrame, tiles: DataFrame, sites: DataFrame, block_side: int = BLOCK_SIZE
) -> DataFrame:
    """Resample stored reflectivity onto a polar mesh around each store's site.

    A point is returned only if all four surrounding cells have values. Grids are split into overlapping blocks and
    each block samples its own points, so points are never shuffled.
    """
    runs = split_tiles_into_runs(stores, tiles.filter("moment = 'DBZH'"))
    blocks = assemble_blocks(
        runs,
        ["store_id", "station", *GRID_COLUMNS],
        str(block_side),
        str(block_side),
        halo=1,
    )
    blocks_with_centre = blocks.join(sites, "station", "left").selectExpr(
        "*",
        f"{finite_or_default('latitude', '(lat_min + lat_max) / 2')} AS centre_lat",
        f"{finite_or_default('longitude', '(lon_min + lon_max) / 2')} AS centre_lon",
    )
    # Pad by one cell on each side so that rounding does not drop points at block boundaries.
    lat_span = [
        f"lat_min + {row} * {LAT_STEP}" for row in ("(y0 - 1)", "(y0 + n_rows)")
    ]
    lon_span = [
        f"lon_min + {column} * {LON_STEP}" for column in ("(x0 - 1)", "(x0 + n_cols)")
    ]
    in_bounds_points = filter_without_pushdown(
        build_polar_mesh(blocks_with_centre, lat_span=lat_span, lon_span=lon_span),
        within_bounds("lat", "lon"),
    )
    samples = in_bounds_points.selectExpr(
        "*", *_ENCLOSING_CELL_EXPRS, f"{_BILINEAR_SAMPLE_SQL} AS dbzh"
    )
    in_block = f"iy DIV {block_side} = chunk_y AND ix DIV {block_side} = chunk_x"
    return filter_without_pushdown(samples, f"{in_block} AND dbzh IS NOT NULL").select(
        "store_id", "angle_idx", "radius_idx", "lat", "lon", "dbzh"
    )


def compute_roundtrip_error(
    rays: DataFrame,
    sweeps: DataFrame,
    sites: DataFrame,
    grid: Grid = MODEL_GRID,
    block_side: int = SWEEP_BLOCK_SIZE,
) -> DataFrame:
    """Compute the error of each sweep's nearest-gate reflectivity grid when sampled back at its valid gates.

    Rays are joined to the blocks they may intersect before being exploded, so gate rows are never shuffled. Gates
    outside the grid are assigned to the nearest block.
    """
    finite_ranges = f"filter(range_m, metres -> {is_finite('metres')})"
    sweep_ranges = sweeps.selectExpr(
        "sweep_id",
        "range_m",
        f"array_min({finite_ranges}) AS near",
        f"array_max({finite_ranges}) AS far",
    )
    unique_rays = deduplicate_rays(
        repartition_by_sweep(
            rays.selectExpr(
                *RAY_KEY, "station", "azimuth", "dbzh", f"{GATE_COUNT} AS n_gates"
            )
        )
    )
    rays_with_grid = materialize(
        with_ray_geometry(unique_rays, sweep_ranges, sites)
    ).selectExpr("*", *grid.columns())
    cells = find_nearest_gates(
        repartition_by_sweep(rays_with_grid), MAX_DISTANCE, ["dbzh"]
    ).filter(is_valid("dbzh"))
    runs = cells.selectExpr(
        "sweep_id", "iy", "ix", "array(dbzh) AS run", *grid.columns()
    )
    blocks = assemble_blocks(
        runs, ["sweep_id"], str(block_side), str(block_side), halo=1
    )

    def block_index(position: str, axis_size: str) -> str:
        return f"int(greatest(least(floor({position}), {axis_size} - 2), 0) DIV {block_side})"

    def block_row_at(range_m: str) -> str:
        return block_index(fractional_row_index(f"site_lat + {range_m} * north"), "ny")

    def block_column_at(range_m: str) -> str:
        return block_index(
            fractional_column_index(f"site_lon + {range_m} * east"), "nx"
        )

    ray_block_pairs = (
        rays_with_grid.selectExpr(
            "*",
            f"explode(sequence({block_row_at('near')}, {block_row_at('far')})) AS chunk_y",
        )
        .selectExpr(
            "*",
            f"explode(sequence({block_column_at('near')}, {block_column_at('far')})) AS chunk_x",
        )
        .join(
            prepare_for_skewed_join(blocks), ["sweep_id", "chunk_y", "chunk_x"], "left"
        )
    )
    in_block = f"{block_row_at('gate_range')} = chunk_y AND {block_column_at('gate_range')} = chunk_x"
    error_metrics = (
        "count(error) AS n_compared",
        "avg(error) AS mean_error",
        "sqrt(avg(error * error)) AS rms_error",
    )
    return (
        geolocate_gates(
            ray_block_pairs, f"{is_valid(gate_reading('dbzh'))} AND {in_block}"
        )
        .selectExpr(
            "*",
            *_ENCLOSING_CELL_EXPRS,
            f"if({within_bounds('lat', 'lon')}, {_BILINEAR_SAMPLE_SQL} - {gate_reading('dbzh')}, NULL) AS error",
        )
        .groupBy("sweep_id")
        .agg(*exprs("count(*) AS n_gates", *error_metrics))
    )
