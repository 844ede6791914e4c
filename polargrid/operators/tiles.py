"""Read saved grids from tiles that may be duplicated, truncated or padded."""

from __future__ import annotations

from pyspark.sql import DataFrame

from polargrid.functions.geometry import (
    BOUNDS_COLUMNS,
    CELL_LAT,
    CELL_LON,
    GRID_COLUMNS,
)
from polargrid.functions.readings import (
    MOMENTS,
    finite_or_default,
    is_finite,
    max_array_size,
    gate_reading,
)
from polargrid.functions.sql import exprs, index_range

TILE_KEY = ("store_id", "moment", "tile_y", "tile_x")

IS_SUCCESSFUL = "error_text IS NULL"
IS_CARTESIAN = "coordinate_system <=> 'cartesian'"
HAS_USABLE_GRID = f"""(ny >= 2 AND nx >= 2 AND chunk_ny >= 1 AND chunk_nx >= 1
    AND {" AND ".join(map(is_finite, BOUNDS_COLUMNS))} AND lat_min < lat_max AND lon_min < lon_max) IS TRUE"""

# Grid row and column for index ``element`` of a tile, and whether it is a grid cell rather than padding.
_ELEMENT_ROW = "(bigint(tile_y) * chunk_ny + element DIV chunk_nx)"
_ELEMENT_COLUMN = "(bigint(tile_x) * chunk_nx + element % chunk_nx)"
_IS_CELL = f"""(tile_y >= 0 AND tile_x >= 0 AND element DIV chunk_nx < chunk_ny
    AND {_ELEMENT_ROW} < ny AND {_ELEMENT_COLUMN} < nx)"""


def filter_gridded_stores(stores: DataFrame) -> DataFrame:
    """Keep only the stores that were saved successfully on a usable Cartesian grid."""
    return stores.filter(f"{IS_SUCCESSFUL} AND {IS_CARTESIAN} AND {HAS_USABLE_GRID}")


def find_unusable_grids(stores: DataFrame) -> DataFrame:
    """Return successfully saved Cartesian stores whose shape or bounds are invalid."""
    return stores.filter(
        f"{IS_SUCCESSFUL} AND {IS_CARTESIAN} AND NOT {HAS_USABLE_GRID}"
    )


def get_stored_tiles(stores: DataFrame, tiles: DataFrame) -> DataFrame:
    """Deduplicate tiles and join them to their gridded stores."""
    return tiles.dropDuplicates(list(TILE_KEY)).join(
        filter_gridded_stores(stores), "store_id"
    )


def split_tiles_into_runs(stores: DataFrame, tiles: DataFrame) -> DataFrame:
    """Split tiles into grid row segments. ``run`` holds the cells from (``iy``, ``ix``) eastward, null where empty."""
    return (
        get_stored_tiles(stores, tiles.filter("tile_y >= 0 AND tile_x >= 0"))
        .selectExpr(
            "*",
            f"transform(cells, value -> {finite_or_default('value')}) AS cleaned",
            "bigint(tile_y) * chunk_ny AS first_row",
            "bigint(tile_x) * chunk_nx AS ix",
            "least(chunk_ny, ny - first_row, ceil(array_size(cells) / chunk_nx)) - 1 AS last_line",
        )
        .filter("ix < nx")
        .selectExpr("*", f"explode({index_range('0', 'last_line')}) AS line")
        .selectExpr(
            *stores.columns,
            "moment",
            "first_row + line AS iy",
            "ix",
            "slice(cleaned, int(line * chunk_nx + 1), int(least(chunk_nx, nx - ix))) AS run",
        )
    )


def unpack(stores: DataFrame, tiles: DataFrame) -> DataFrame:
    """Explode tiles into one row per store and non-empty cell, with its coordinates and a column per moment.

    Moments are pivoted into columns before the arrays are exploded, so cell rows are never shuffled.
    """
    pivoted_tiles = tiles.groupBy("store_id", "tile_y", "tile_x").agg(
        *exprs(
            *(
                f"first(cells) FILTER (WHERE moment = '{moment.upper()}') AS {moment}"
                for moment in MOMENTS
            )
        )
    )
    return (
        pivoted_tiles.join(filter_gridded_stores(stores), "store_id")
        .selectExpr(
            "*",
            f"explode({index_range('0', max_array_size(MOMENTS) + ' - 1')}) AS element",
        )
        .filter(_IS_CELL)
        .selectExpr(
            "store_id",
            f"int({_ELEMENT_ROW}) AS iy",
            f"int({_ELEMENT_COLUMN}) AS ix",
            f"{CELL_LAT} AS lat",
            f"{CELL_LON} AS lon",
            *(
                f"{finite_or_default(gate_reading(moment, 'element'))} AS {moment}"
                for moment in MOMENTS
            ),
        )
        .filter(f"coalesce({', '.join(MOMENTS)}) IS NOT NULL")
    )


def compute_moment_statistics(stores: DataFrame, tiles: DataFrame) -> DataFrame:
    """Compute total and truncated tile counts and non-empty cell statistics per gridded store and stored moment."""
    is_first_element = "coalesce(element, 0) = 0"
    return (
        get_stored_tiles(stores, tiles)
        .selectExpr("*", "array_size(cells) < bigint(chunk_ny) * chunk_nx AS is_short")
        .selectExpr("*", "posexplode_outer(cells) AS (element, stored)")
        .selectExpr(
            "*", f"if({_IS_CELL}, {finite_or_default('stored')}, NULL) AS value"
        )
        .groupBy("store_id", "moment")
        .agg(
            *exprs(
                f"count_if({is_first_element}) AS n_tiles",
                f"count_if({is_first_element} AND is_short) AS n_short_tiles",
                "count(value) AS n_filled",
                "count(value) / max(bigint(ny) * nx) AS coverage",
                "avg(value) AS mean_value",
                "stddev_pop(value) AS std_value",
                "min(value) AS min_value",
                "max(value) AS max_value",
            )
        )
    )


def check_saved_grids(stores: DataFrame, tiles: DataFrame) -> DataFrame:
    """Report the grid, tile counts, coverage and value range per gridded store and declared or stored moment."""
    grids = filter_gridded_stores(stores)
    declared_moments = grids.selectExpr(
        "store_id",
        "explode(array_distinct(variable_names)) AS moment",
        "true AS listed",
    )
    return (
        declared_moments.filter("moment IS NOT NULL")
        .join(compute_moment_statistics(stores, tiles), ["store_id", "moment"], "full")
        .join(grids.select("store_id", *GRID_COLUMNS), "store_id")
        .selectExpr(
            "store_id",
            "moment",
            *GRID_COLUMNS,
            "listed IS TRUE AS declared",
            *(
                f"coalesce({name}, 0) AS {name}"
                for name in ("n_tiles", "n_short_tiles", "coverage")
            ),
            "min_value",
            "max_value",
        )
    )
