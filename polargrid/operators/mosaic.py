"""Network-wide products: reflectivity mosaics, strong-echo regions, and the bias between overlapping stations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from polargrid.functions.geometry import MODEL_GRID, Grid
from polargrid.functions.readings import is_valid
from polargrid.functions.sql import exprs, literal
from polargrid.functions.times import floor_minutes
from polargrid.operators.components import label_components, find_component_labels
from polargrid.operators.regrid.nearest import CELL_KEY, regrid_nearest
from polargrid.operators.sweeps import filter_scans, with_volume
from polargrid.session import materialize

FRAME_MINUTES = 10
STRONG_ECHO_DBZ = 30.0
PATCH_SIZE = 512
# (row, column) offsets of four of a cell's eight neighbours. Adjacency is symmetric, so the rest are redundant.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def build_station_frames(
    rays: DataFrame,
    sweeps: DataFrame,
    volumes: DataFrame,
    sites: DataFrame,
    grid: Grid = MODEL_GRID,
) -> DataFrame:
    """Regrid scans by nearest gate and return the maximum and mean reflectivity per frame, cell and station."""
    frame_sweeps = with_volume(filter_scans(sweeps), volumes).selectExpr(
        "sweep_id",
        "range_m",
        f"{floor_minutes('volume_ts', FRAME_MINUTES)} AS frame_ts",
    )
    return (
        regrid_nearest(
            rays,
            materialize(frame_sweeps),
            sites,
            grid,
            moments=["dbzh"],
            carried=["frame_ts", "station"],
        )
        .filter(is_valid("dbzh"))
        .groupBy("frame_ts", *CELL_KEY, "station")
        .agg(*exprs("max(dbzh) AS peak", "avg(dbzh) AS mean"))
    )


def merge_stations(frames: DataFrame) -> DataFrame:
    """Return the maximum reflectivity, the station that reported it, and the station count per frame and cell.

    ``frames`` is the output of ``build_station_frames``.
    """
    return frames.groupBy("frame_ts", *CELL_KEY).agg(
        *exprs(
            "max(peak) AS dbzh_max",
            "min(struct(-peak, station)).station AS top_station",
            "int(count(*)) AS n_stations",
        )
    )


def compute_overlap_bias(frames: DataFrame) -> DataFrame:
    """Compute the mean reflectivity difference for each station pair over their shared frames and cells.

    ``frames`` is the output of ``build_station_frames``. The sum of differences equals the difference of sums, so
    values are pre-aggregated per set of overlapping stations. Pairs are generated once per set, so their number
    depends on the network geometry rather than the data volume.
    """
    station_set_totals = (
        frames.groupBy("frame_ts", *CELL_KEY)
        .agg(
            *exprs(
                "sort_array(collect_list(struct(station, mean))) AS seen",
                "count(*) AS n_stations",
            )
        )
        .filter("n_stations > 1")
        .selectExpr("seen.station AS company", "inline(seen)")
        .groupBy("company", "station")
        .agg(*exprs("count(*) AS n", "sum(mean) AS total"))
    )
    return (
        station_set_totals.selectExpr(
            "station", "n", "total", "explode(array_remove(company, station)) AS other"
        )
        .groupBy(
            *exprs(
                "least(station, other) AS station_a",
                "greatest(station, other) AS station_b",
            )
        )
        .agg(
            *exprs(
                "sum(n) DIV 2 AS n_samples",
                "sum(if(station < other, total, -total)) / (sum(n) DIV 2) AS mean_diff",
            )
        )
    )


def label_strong_regions(
    mosaic: DataFrame,
    grid: Grid = MODEL_GRID,
    threshold: float = STRONG_ECHO_DBZ,
    patch_side: int = PATCH_SIZE,
) -> DataFrame:
    """Find the 8-connected regions of cells whose ``dbzh_max`` is at or above the threshold.

    Each task labels one patch of one frame. If the grid has several patches, labels are then merged across patch
    boundaries. A region's ID is the smallest row-major index (``iy * nx + ix``) among its cells.
    """
    strong_cells = mosaic.filter(f"dbzh_max >= {literal(float(threshold))}").selectExpr(
        "frame_ts",
        *CELL_KEY,
        "dbzh_max",
        f"iy DIV {patch_side} * {grid.nx} + ix DIV {patch_side} AS patch",
        f"iy * {grid.nx} + ix AS region_id",
    )
    cells = strong_cells.groupBy("frame_ts", "patch").applyInArrow(
        _label_patch, strong_cells.schema
    )
    if max(grid.ny, grid.nx) > patch_side:
        cells = _merge_regions_across_patches(materialize(cells), patch_side)
    bbox_aggs = (
        f"{agg}({index}) AS {index}_{agg}"
        for index in CELL_KEY
        for agg in ("min", "max")
    )
    return cells.groupBy("frame_ts", "region_id").agg(
        *exprs("count(*) AS n_cells", *bbox_aggs, "max(dbzh_max) AS dbzh_max")
    )


def _label_patch(cells: pa.Table) -> pa.Table:
    cells = cells.sort_by("region_id")
    row, column = (
        cells[index].to_numpy() - cells[index].to_numpy().min() + 1
        for index in CELL_KEY
    )
    node_ids = np.full((row.max() + 2, column.max() + 2), -1)
    node_ids[row, column] = np.arange(cells.num_rows)
    neighbours = np.array(
        [node_ids[row + dy, column + dx] for dy, dx in _FORWARD_NEIGHBOUR_OFFSETS]
    )
    has_neighbour = neighbours >= 0
    labels = find_component_labels(
        cells.num_rows, np.nonzero(has_neighbour)[1], neighbours[has_neighbour]
    )
    return cells.drop_columns("region_id").append_column(
        "region_id", cells["region_id"].take(labels)
    )


def _merge_regions_across_patches(cells: DataFrame, patch_side: int) -> DataFrame:
    cells = cells.selectExpr("*", "struct(frame_ts, region_id) AS node")
    border_cells = cells.filter(
        " OR ".join(
            f"{index} % {patch_side} IN (0, {patch_side - 1})" for index in CELL_KEY
        )
    )
    neighbour_coords = ", ".join(
        f"iy + {dy}, ix + {dx}" for dy, dx in _FORWARD_NEIGHBOUR_OFFSETS
    )
    cross_patch_edges = (
        border_cells.selectExpr(
            "frame_ts", "node AS other", f"stack(4, {neighbour_coords}) AS (iy, ix)"
        )
        .join(border_cells, ["frame_ts", *CELL_KEY])
        .filter("node != other")
        .selectExpr("stack(2, node, other, other, node) AS (node, other)")
        .distinct()
    )
    joined = cells.join(
        label_components(materialize(cross_patch_edges)), "node", "left"
    )
    return joined.withColumn("region_id", expr("coalesce(label.region_id, region_id)"))
