"""Queries that pack, unpack and rechunk arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from polargrid.functions.geometry import MODEL_GRID
from polargrid.functions.readings import NEAREST_MOMENTS
from polargrid.operators import gates, rechunk
from polargrid.operators.chunk_specs import DIMENSIONS, ChunkSpec, with_chunk_spec
from polargrid.operators.regrid.nearest import regrid_nearest
from polargrid.operators.tiles import unpack
from polargrid.plans import repack
from polargrid.session import new_temp_path
from polargrid.sinks.array_store import (
    export_arrays,
    read_moment_chunks,
    with_site_coordinates,
)
from polargrid.sources.tables import RadarTables


def parse_chunk_specs(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each job's rechunking option into a strategy and chunk sizes."""
    specs = with_chunk_spec(RadarTables(spark, folder).batch_requests, "rechunk_size")
    return specs.select(
        "job_id", "strategy", *(f"{dimension}_chunk" for dimension in DIMENSIONS)
    )


def chunk_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the optimal chunk layout along both dimensions of every sweep."""
    return rechunk.unpivot_layout(
        rechunk.compute_sweep_layout(RadarTables(spark, folder).rays)
    )


def chunk_info(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the optimal chunk layout along y and x for every saved moment."""
    tables = RadarTables(spark, folder)
    return rechunk.compute_grid_layout(tables.stores, tables.tiles)


def rechunk_sweeps(
    spark: SparkSession, folder: str, chunk_spec: str = "time:10,azimuth:30,range:16"
) -> DataFrame:
    """Write every sweep as azimuth-by-range blocks."""
    return repack.save_sweep_blocks(
        RadarTables(spark, folder).rays,
        new_temp_path(spark, "sweep-blocks"),
        chunk_spec,
    )


def rechunk_grids(
    spark: SparkSession, folder: str, chunk_spec: str = "optimal"
) -> DataFrame:
    """Write a rechunked copy of every saved grid."""
    tables = RadarTables(spark, folder)
    return repack.save_grid_chunks(
        tables.stores, tables.tiles, new_temp_path(spark, "grid-chunks"), chunk_spec
    )


def rechunk_time_series(
    spark: SparkSession, folder: str, chunk_spec: str = "time:10,y:50,x:50"
) -> DataFrame:
    """Stack each station's reflectivity grids along time and write them as blocks."""
    tables = RadarTables(spark, folder)
    blocks = repack.save_time_blocks(
        tables.stores, tables.tiles, new_temp_path(spark, "time-blocks"), chunk_spec
    )
    return blocks.select(
        "station",
        "series_start",
        "chunk_t",
        "chunk_y",
        "chunk_x",
        "step_times",
        "n_rows",
        "n_cols",
        "cells",
    )


def pack_tiles(
    spark: SparkSession, folder: str, chunk_spec: str = "y:25,x:25"
) -> DataFrame:
    """Regrid every sweep by nearest gate and pack the cells into blocks."""
    tables = RadarTables(spark, folder)
    cells = regrid_nearest(tables.rays, tables.sweeps, tables.sites)
    return rechunk.pack_cells(
        cells,
        ["sweep_id"],
        NEAREST_MOMENTS,
        MODEL_GRID,
        ChunkSpec.parse(spark, chunk_spec),
    )


def unpack_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Unpack saved tiles into one row per cell, with coordinates and one column per moment."""
    tables = RadarTables(spark, folder)
    return unpack(tables.stores, tables.tiles)


def moments_long(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the saved cells to one row per cell and moment."""
    return gates.moments_long(unpack_tiles(spark, folder), ["store_id", "iy", "ix"])


def export_array_store(spark: SparkSession, folder: str) -> DataFrame:
    """Export every saved grid as chunk files, then read back and summarize each file."""
    tables = RadarTables(spark, folder)
    index = export_arrays(
        with_site_coordinates(tables.stores, tables.sites),
        tables.tiles,
        new_temp_path(spark, "arrays"),
    )
    return read_moment_chunks(index).selectExpr(
        "store_id",
        "moment",
        "chunk_y",
        "chunk_x",
        "n_bytes",
        "bigint(array_size(values)) AS n_filled",
        "int(array_min(places)) AS first_filled",
        "array_max(values) AS max_value",
        "file_path",
    )
