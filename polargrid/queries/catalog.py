"""Queries on the archive listing."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from polargrid.operators import catalog
from polargrid.operators.replies import DEFAULT_END, DEFAULT_START
from polargrid.operators.sweeps import with_decode_status
from polargrid.plans.catalog import ingest_listing
from polargrid.session import new_temp_path
from polargrid.sources.tables import RadarTables


def catalog_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the latest entry per key into the catalog, quarantining invalid entries with a reason."""
    return ingest_listing(
        RadarTables(spark, folder).listing, new_temp_path(spark, "catalog")
    )


def files_in_window(
    spark: SparkSession,
    folder: str,
    start: datetime = DEFAULT_START,
    end: datetime = DEFAULT_END,
) -> DataFrame:
    """Return all files in a time window, numbered per station."""
    return catalog.get_files_between(RadarTables(spark, folder).listing, start, end)


def limit_files_per_station(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three earliest files for each station."""
    return catalog.get_earliest_files(
        catalog.get_volume_files(RadarTables(spark, folder).listing)
    )


def filter_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sampling candidates: files that appear to be complete volume scans."""
    return catalog.get_full_volumes(
        catalog.get_volume_files(RadarTables(spark, folder).listing)
    )


def discover_stations(spark: SparkSession, folder: str) -> DataFrame:
    """List the stations that have a directory for each day, flagging the first ten."""
    return catalog.list_stations_per_day(RadarTables(spark, folder).listing)


def stations_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Group each day's stations by the second character of the station code."""
    return catalog.group_stations_by_region(RadarTables(spark, folder).listing)


def sample_volume_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic sample of four recent, complete files."""
    return catalog.sample_recent_files(RadarTables(spark, folder).listing)


def file_decode_status(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each listed volume file was decoded and has scans."""
    tables = RadarTables(spark, folder)
    files = catalog.get_volume_files(tables.listing).drop("last_modified")
    return with_decode_status(files, tables.volumes, tables.sweeps).drop("sweep_id")


def archive_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of more than 15 minutes in each station's file deliveries."""
    return catalog.find_delivery_gaps(
        catalog.filter_volume_entries(
            RadarTables(spark, folder).listing, versioned_only=True
        )
    )
