"""Derive grid bounds from the data and explode grids into cells."""

from __future__ import annotations

from pyspark.sql import DataFrame

from polargrid.functions.geometry import (
    CELL_LAT,
    CELL_LON,
    MODEL_GRID,
    SPHERE_METERS_PER_DEGREE,
    Grid,
)
from polargrid.functions.readings import NO_ECHO, is_finite, length
from polargrid.functions.sql import exprs, literal
from polargrid.operators.gates import RAY_KEY, with_ranges
from polargrid.operators.sweeps import with_site

# Network grid: points per side, margin as a fraction of the sites' extent, and minimum margin in degrees.
NETWORK_POINTS = 150
NETWORK_MARGIN_FRACTION = 0.2
NETWORK_MIN_MARGIN_DEGREES = 0.5
# A fitted grid spans ECHO_BUFFER times the echo extent, or DEFAULT_HALF_WIDTH degrees around the site without echoes.
ECHO_BUFFER = 1.2
DEFAULT_HALF_WIDTH = 1.0


def explode_grid_cells(grids: DataFrame) -> DataFrame:
    """Explode each grid into one row per cell, adding ``iy``, ``ix``, ``lat`` and ``lon``."""
    return (
        grids.selectExpr("*", "explode(sequence(0, ny - 1)) AS iy")
        .selectExpr("*", "explode(sequence(0, nx - 1)) AS ix")
        .selectExpr("*", f"{CELL_LAT} AS lat", f"{CELL_LON} AS lon")
    )


def compute_network_bounds(sites: DataFrame, volumes: DataFrame) -> DataFrame:
    """Return one row with the grid covering all sites with coordinates and data, falling back to the model grid."""
    located_sites = sites.filter(
        f"{is_finite('latitude')} AND {is_finite('longitude')}"
    ).join(volumes.select("station").distinct(), "station")
    field_exprs = {"ny": str(NETWORK_POINTS), "nx": str(NETWORK_POINTS)}
    for axis, column in (("lat", "latitude"), ("lon", "longitude")):
        span = f"(max({column}) - min({column}))"
        margin = f"greatest({literal(NETWORK_MIN_MARGIN_DEGREES)}, {literal(NETWORK_MARGIN_FRACTION)} * {span})"
        field_exprs |= {
            f"{axis}_min": f"min({column}) - {margin}",
            f"{axis}_max": f"max({column}) + {margin}",
        }
    return located_sites.selectExpr(
        *(
            f"if(count(*) > 0, {field_expr}, {literal(getattr(MODEL_GRID, name))}) AS {name}"
            for name, field_expr in field_exprs.items()
        )
    )


def get_network_grid(sites: DataFrame, volumes: DataFrame) -> Grid:
    """Collect the result of ``compute_network_bounds`` as a ``Grid``."""
    return Grid(**compute_network_bounds(sites, volumes).first().asDict())


def compute_echo_bounds(
    rays: DataFrame, sweeps: DataFrame, sites: DataFrame, buffer: float = ECHO_BUFFER
) -> DataFrame:
    """Compute each sweep's bounding box around the gates whose reflectivity is neither null nor "no echo".

    Positions use the spherical approximation. Rays are straight, so only their nearest and farthest echoes are needed.
    """
    is_echo = f"{is_finite('metres')} AND get(dbzh, i) != {literal(NO_ECHO)}"
    echo_ranges = (
        f"if({is_finite('azimuth')}, filter(range_m, (metres, i) -> {is_echo}), NULL)"
    )
    ray_extents = (
        with_ranges(rays, sweeps, "left")
        .selectExpr(
            *RAY_KEY, "station", "radians(azimuth) AS angle", f"{echo_ranges} AS echoes"
        )
        .selectExpr(
            *RAY_KEY,
            "station",
            "angle",
            f"{length('echoes')} AS n_echoes",
            "array_min(echoes) AS near",
            "array_max(echoes) AS far",
        )
        .dropDuplicates([*RAY_KEY, "station"])
    )
    extent_aggs, bound_exprs = [], []
    for axis, axis_component, scale in (
        ("lat", "cos(angle)", literal(SPHERE_METERS_PER_DEGREE)),
        (
            "lon",
            "sin(angle)",
            f"({literal(SPHERE_METERS_PER_DEGREE)} * cos(radians(site_lat)))",
        ),
    ):
        endpoint_offsets = (
            f"near * {axis_component} / {scale}, far * {axis_component} / {scale}"
        )
        extent_aggs += [
            f"min(least({endpoint_offsets})) AS {axis}_low",
            f"max(greatest({endpoint_offsets})) AS {axis}_high",
        ]
        margin = f"({axis}_high - {axis}_low) * {literal((buffer - 1) / 2)}"
        default_half_width = literal(DEFAULT_HALF_WIDTH)
        bound_exprs += [
            f"site_{axis} + coalesce({axis}_low - {margin}, -{default_half_width}) AS {axis}_min",
            f"site_{axis} + coalesce({axis}_high + {margin}, {default_half_width}) AS {axis}_max",
        ]
    return (
        with_site(ray_extents, sites)
        .groupBy("sweep_id", "site_lat", "site_lon")
        .agg(*exprs("sum(n_echoes) AS n_echo_gates", *extent_aggs))
        .selectExpr(
            "sweep_id", "n_echo_gates", "n_echo_gates > 0 AS fitted", *bound_exprs
        )
    )
