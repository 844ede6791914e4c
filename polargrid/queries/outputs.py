"""Queries on the outputs of previous runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from polargrid.operators import outputs
from polargrid.operators.catalog import get_volume_files
from polargrid.plans.catalog import OutputCatalog, audit_saved_grids, save_run_summaries
from polargrid.session import new_temp_path
from polargrid.sources.tables import RadarTables


def run_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List every write attempt with its output name and shape, or its error."""
    return outputs.build_manifest(RadarTables(spark, folder).stores)


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each run's writes, errors, stations and time range, and save the result as JSON."""
    return save_run_summaries(
        RadarTables(spark, folder).stores, new_temp_path(spark, "runs")
    )


def upsert_output_catalog(
    spark: SparkSession, folder: str, batches: int = 3
) -> DataFrame:
    """Upsert all store records into a new catalog in batches and return the current output per station and time."""
    stores = RadarTables(spark, folder).stores
    catalog = OutputCatalog(spark, new_temp_path(spark, "outputs"))
    for batch in range(batches):
        catalog.merge(stores.filter(f"pmod(xxhash64(store_id), {batches}) = {batch}"))
    return catalog.read()


def plan_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files that a backfill needs to process, with the reason for each."""
    tables = RadarTables(spark, folder)
    return outputs.get_files_to_process(
        get_volume_files(tables.listing, versioned_only=True), tables.stores
    )


def validate_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the declared and stored moments of every saved grid, reporting tiles, coverage and value range."""
    tables = RadarTables(spark, folder)
    return audit_saved_grids(tables.stores, tables.tiles, new_temp_path(spark, "audit"))


def station_output_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Return each processed station's preferred output and whether the station has original data."""
    tables = RadarTables(spark, folder)
    return outputs.compare_with_original(tables.stores, tables.volumes)


def classify_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Count stations by processing outcome."""
    tables = RadarTables(spark, folder)
    return outputs.count_outcomes(tables.stores, tables.volumes)


def variable_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten variables by station count."""
    return outputs.get_most_common_variables(RadarTables(spark, folder).stores)
