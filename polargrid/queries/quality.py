"""Data quality queries for polar data and saved grids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from polargrid.functions.readings import CORE_MOMENTS
from polargrid.operators import mosaic, quality, sketches
from polargrid.operators.calibration import compute_station_offsets
from polargrid.operators.sweeps import get_first_scans
from polargrid.operators.tiles import compute_moment_statistics
from polargrid.plans.quality_records import save_quality_report
from polargrid.session import new_temp_path
from polargrid.sources.tables import RadarTables


def qc_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each sweep's core moments are within their physical bounds."""
    quality_df = quality.compute_sweep_quality(
        RadarTables(spark, folder).rays, list(quality.BOUNDS_CHECKS)
    )
    return quality_df.select(
        "sweep_id",
        *quality.BOUNDS_CHECKS,
        *(f"{moment}_outside" for moment in CORE_MOMENTS),
    )


def qc_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of gates with a valid reading per sweep and moment."""
    quality_df = quality.compute_sweep_quality(
        RadarTables(spark, folder).rays, list(quality.COVERAGE_METRICS)
    )
    return quality_df.selectExpr(
        "sweep_id", "dbzh_points AS total_points", *quality.COVERAGE_METRICS
    )


def qc_signal(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each sweep's mean correlation and fraction of highly correlated gates."""
    quality_df = quality.compute_sweep_quality(
        RadarTables(spark, folder).rays, list(quality.SIGNAL_METRICS)
    )
    return quality_df.selectExpr(
        "sweep_id", "coalesce(rhohv_valid, 0) AS n_valid", *quality.SIGNAL_METRICS
    )


def qc_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Check that all of a sweep's readings are present and in bounds, and compute the fraction that isn't "no echo"."""
    metrics = list(quality.STRICT_METRICS)
    return quality.compute_sweep_quality(
        RadarTables(spark, folder).rays, metrics
    ).select("sweep_id", *metrics)


def qc_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write each scan's full quality record as JSON and read it back."""
    records = save_quality_report(
        RadarTables(spark, folder), new_temp_path(spark, "quality")
    )
    file_info_columns = (
        f"file_info.{name}"
        for name in ("station", "volume_ts", "file_name", "size_bytes")
    )
    return records.select("sweep_id", *file_info_columns, *quality.METRICS)


def qc_grid_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the coverage, mean, spread and range of the core moments for each saved grid."""
    tables = RadarTables(spark, folder)
    tiles = tables.tiles.filter(
        tables.tiles.moment.isin([moment.upper() for moment in CORE_MOMENTS])
    )
    return (
        compute_moment_statistics(tables.stores, tiles)
        .filter("n_filled > 0")
        .drop("n_tiles", "n_short_tiles")
    )


def qc_sweep_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Report each scan's missing, duplicate and truncated rays and its largest angular gap."""
    tables = RadarTables(spark, folder)
    return quality.compute_scan_completeness(tables.sweeps, tables.rays)


def qc_station_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Build a daily health report per station."""
    tables = RadarTables(spark, folder)
    return quality.compute_daily_station_quality(
        tables.volumes, tables.sweeps, tables.rays
    )


def qc_sector_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute coverage and signal quality per station and 10-degree azimuth sector."""
    return quality.compute_sector_quality(RadarTables(spark, folder).rays)


def qc_overlap_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the reflectivity bias between stations whose first scans cover the same cells at the same time."""
    tables = RadarTables(spark, folder)
    frames = mosaic.build_station_frames(
        tables.rays, get_first_scans(tables.sweeps), tables.volumes, tables.sites
    )
    return mosaic.compute_overlap_bias(frames)


def calibration_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the per-station calibration offsets that best fit the overlap biases."""
    return compute_station_offsets(qc_overlap_bias(spark, folder))


def approx_moment_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of each moment per station."""
    return sketches.estimate_moment_quantiles(RadarTables(spark, folder).rays)


def approx_echo_footprint(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the area covered by echoes, per station and day and overall."""
    tables = RadarTables(spark, folder)
    return sketches.estimate_echo_footprint(tables.rays, tables.sweeps, tables.sites)
