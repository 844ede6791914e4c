"""Queries that replay a full table through a streaming job and return its final stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from polargrid.session import new_temp_path
from polargrid.sources.tables import RadarTables
from polargrid.streaming.feeds import replay_table
from polargrid.streaming.listing import LiveCatalog, LiveSessions
from polargrid.streaming.rays import (
    LiveGrids,
    LiveMosaic,
    LiveStationWindows,
    LiveSweepQuality,
)
from polargrid.streaming.requests import RequestIntake


def stream_catalog_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert streamed listing entries into the file catalogue."""
    job = LiveCatalog(spark, new_temp_path(spark, "live-catalog"))
    return job.catch_up(replay_table(RadarTables(spark, folder), "archive_objects"))


def stream_scan_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each station's scans into periods of operation."""
    job = LiveSessions(spark, new_temp_path(spark, "live-sessions"))
    return job.catch_up(replay_table(RadarTables(spark, folder), "archive_objects"))


def stream_request_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Return each streamed request with the files queued for it."""
    tables = RadarTables(spark, folder)
    return RequestIntake(tables.listing, new_temp_path(spark, "intake")).catch_up(
        replay_table(tables, "text_requests")
    )


def stream_sweep_qc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each sweep's quality metrics from the ray stream."""
    job = LiveSweepQuality(spark, new_temp_path(spark, "live-quality"))
    return job.catch_up(replay_table(RadarTables(spark, folder), "radar_rays"))


def stream_station_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each station's ray stream into 10-minute windows."""
    job = LiveStationWindows(spark, new_temp_path(spark, "live-windows"))
    return job.catch_up(replay_table(RadarTables(spark, folder), "radar_rays"))


def stream_regrid(spark: SparkSession, folder: str) -> DataFrame:
    """Regrid each streamed sweep's reflectivity using the nearest gate."""
    tables = RadarTables(spark, folder)
    job = LiveGrids(tables.sweeps, tables.sites, new_temp_path(spark, "live-grids"))
    return job.catch_up(replay_table(tables, "radar_rays"))


def stream_latest_mosaic(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest observation for each mosaic cell."""
    tables = RadarTables(spark, folder)
    job = LiveMosaic(tables.sweeps, tables.sites, new_temp_path(spark, "live-mosaic"))
    return job.catch_up(replay_table(tables, "radar_rays"))
