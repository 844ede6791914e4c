"""Queries that derive grids, regrid sweeps and process gridded fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from polargrid.functions.geometry import MODEL_GRID, SITE_GRID
from polargrid.functions.readings import NEAREST_MOMENTS
from polargrid.operators import grids, mosaic, resample
from polargrid.operators.gap_fill import fill_gaps
from polargrid.operators.regrid import nearest
from polargrid.operators.regrid.fields import regrid_fields
from polargrid.operators.regrid.methods import ADAPTIVE, COMBINED, LINEAR
from polargrid.plans.scan_grids import save_clean_fields, save_mosaic
from polargrid.session import new_temp_path
from polargrid.sources.tables import RadarTables


def grid_from_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cells of a grid covering all sites that have coordinates and data."""
    tables = RadarTables(spark, folder)
    return grids.explode_grid_cells(
        grids.compute_network_bounds(tables.sites, tables.volumes)
    ).select("iy", "ix", "lat", "lon")


def grid_from_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Fit grid bounds to each sweep's echoes."""
    tables = RadarTables(spark, folder)
    return grids.compute_echo_bounds(tables.rays, tables.sweeps, tables.sites)


def regrid_nearest(spark: SparkSession, folder: str) -> DataFrame:
    """Regrid each sweep to the model grid using the nearest gate within 0.01 degrees."""
    tables = RadarTables(spark, folder)
    cells = nearest.regrid_nearest(tables.rays, tables.sweeps, tables.sites)
    return cells.select(
        "sweep_id", "iy", "ix", "ray_idx", "gate_idx", "distance", *NEAREST_MOMENTS
    )


def regrid_nearest_adaptive(spark: SparkSession, folder: str) -> DataFrame:
    """Regrid each sweep to its site grid using the nearest valid gate within an adaptive distance."""
    tables = RadarTables(spark, folder)
    cells = regrid_fields(tables.rays, tables.sweeps, tables.sites, ADAPTIVE, SITE_GRID)
    return cells.select("sweep_id", "iy", "ix", *ADAPTIVE.moments)


def regrid_linear(spark: SparkSession, folder: str) -> DataFrame:
    """Regrid each sweep to the model grid using linear interpolation over a Delaunay triangulation."""
    tables = RadarTables(spark, folder)
    return regrid_fields(tables.rays, tables.sweeps, tables.sites, LINEAR, MODEL_GRID)


def regrid_combined(spark: SparkSession, folder: str) -> DataFrame:
    """Regrid each sweep to its site grid: linear where valid gates surround a cell, adaptive nearest elsewhere."""
    tables = RadarTables(spark, folder)
    method_expr = "CASE dbzh_interpolated WHEN true THEN 'linear' WHEN false THEN 'nearest' END AS dbzh_method"
    cells = regrid_fields(tables.rays, tables.sweeps, tables.sites, COMBINED, SITE_GRID)
    return cells.selectExpr("sweep_id", "iy", "ix", *COMBINED.moments, method_expr)


def regrid_volume_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Regrid each volume's reflectivity to the model grid at ten height levels."""
    tables = RadarTables(spark, folder)
    return nearest.regrid_levels(tables.rays, tables.sweeps, tables.sites)


def regrid_quality_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """Regrid each sweep's quality-filtered gates to the model grid and save them partitioned by station."""
    return save_clean_fields(
        RadarTables(spark, folder), new_temp_path(spark, "clean")
    ).drop("station")


def network_mosaic(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the network's maximum reflectivity per cell and 10-minute window, and save it partitioned by day."""
    return save_mosaic(RadarTables(spark, folder), new_temp_path(spark, "mosaic"))


def echo_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected regions of at least 30 dBZ in each mosaic frame."""
    tables = RadarTables(spark, folder)
    frames = mosaic.build_station_frames(
        tables.rays, tables.sweeps, tables.volumes, tables.sites
    )
    return mosaic.label_strong_regions(mosaic.merge_stations(frames))


def resample_polar_view(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each saved reflectivity grid to the polar display mesh around its site."""
    tables = RadarTables(spark, folder)
    return resample.resample_to_polar(tables.stores, tables.tiles, tables.sites)


def regrid_roundtrip_error(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the round-trip error of nearest-gate regridding for each sweep."""
    tables = RadarTables(spark, folder)
    return resample.compute_roundtrip_error(tables.rays, tables.sweeps, tables.sites)


def fill_grid_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gaps in saved reflectivity grids that can be filled from neighbouring cells."""
    tables = RadarTables(spark, folder)
    return fill_gaps(tables.stores, tables.tiles)
