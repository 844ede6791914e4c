"""Queries that run a batch job end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from polargrid.plans import (
    archive_batch,
    every_scan,
    model_input,
    raw_to_arrays,
    reports,
    scan_grids,
    sweep_store,
)
from polargrid.plans.catalog import save_volume_records
from polargrid.plans.daily_regrid import DailyRegrid
from polargrid.plans.decode import decode_files, describe_files
from polargrid.plans.request_to_grid import grid_requested_files
from polargrid.plans.site_store import build_site_store
from polargrid.session import new_temp_path
from polargrid.sources.tables import RadarTables


def request_to_grid_job(spark: SparkSession, folder: str) -> DataFrame:
    """Regrid the files selected by the natural-language requests and return the manifest."""
    return grid_requested_files(
        RadarTables(spark, folder), new_temp_path(spark, "requested")
    )


def archive_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run all structured jobs and return their outputs."""
    tables = RadarTables(spark, folder)
    return archive_batch.run_structured_jobs(
        tables.batch_requests, tables, new_temp_path(spark, "batch")
    )


def text_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run each natural-language request as a batch job and return the summary."""
    tables = RadarTables(spark, folder)
    return archive_batch.run_text_requests(
        tables.text_requests, tables, new_temp_path(spark, "text-batch")
    )


def decode_volume_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the downloaded files into radar tables and return each file's status and decoded data summary."""
    output = new_temp_path(spark, "decoded")
    results = decode_files(
        RadarTables(spark, folder).raw_files.withColumnRenamed("file_id", "volume_id"),
        output,
    )
    return describe_files(results, RadarTables(spark, output)).withColumnRenamed(
        "volume_id", "file_id"
    )


def regrid_every_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Regrid every scan and summarize its saved output, whether gridded or polar."""
    output = new_temp_path(spark, "every-scan")
    every_scan.regrid_every_scan(RadarTables(spark, folder), output)
    return every_scan.describe_outputs(spark, output)


def build_sweep_store_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build a store bucketed by sweep and return each group's ray count, gate count and maximum range."""
    stored = sweep_store.build_sweep_store(
        RadarTables(spark, folder), new_temp_path(spark, "sweep-store")
    )
    return sweep_store.describe_sweeps(stored)


def raw_to_array_store_job(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each downloaded file to an array store and summarize its contents."""
    records = raw_to_arrays.store_raw_files(
        RadarTables(spark, folder).raw_files, new_temp_path(spark, "file-stores")
    )
    return raw_to_arrays.describe_stores(records)


def model_input_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build each station's (time, height, y, x) reflectivity array and summarize its chunks."""
    stores = model_input.prepare_model_input(
        RadarTables(spark, folder), new_temp_path(spark, "model-input")
    )
    return model_input.describe_chunks(stores)


def local_store_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a metadata-only record for every decoded volume."""
    tables = RadarTables(spark, folder)
    records = save_volume_records(
        tables.volumes, tables.sites, new_temp_path(spark, "local")
    )
    return records.drop("source_key", "processed", "processed_at", "volume_day")


def network_regrid_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality-check each volume's first scans and regrid them onto one grid covering all sites."""
    return scan_grids.regrid_network(
        RadarTables(spark, folder), new_temp_path(spark, "network")
    )


def build_site_store_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build a sample store with one volume per site and return its groups."""
    return build_site_store(
        RadarTables(spark, folder), new_temp_path(spark, "site-store")
    )


def site_grid_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Regrid each volume's first two usable scans around their site and return summary statistics."""
    return scan_grids.build_quick_look(
        RadarTables(spark, folder), new_temp_path(spark, "quick-look")
    )


def fitted_grid_job(spark: SparkSession, folder: str) -> DataFrame:
    """Regrid each volume's first scan over its echo bounding box and return the cutoff and coverage."""
    return scan_grids.regrid_fitted(
        RadarTables(spark, folder), new_temp_path(spark, "fitted")
    )


def coverage_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the coverage lost to downsampling and recovered by fitted regridding."""
    return reports.report_coverage_loss(
        RadarTables(spark, folder), new_temp_path(spark, "coverage-loss")
    )


def final_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compare polar and gridded coverage for each volume's first scan."""
    metrics = reports.report_preservation(
        RadarTables(spark, folder), new_temp_path(spark, "preservation")
    )
    return metrics.drop("site_lat", "site_lon")


def restartable_regrid_job(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate an interruption midway through the daily regrid's second day, then restart and return its progress."""
    tables = RadarTables(spark, folder)
    output = new_temp_path(spark, "daily")
    interrupted_job = DailyRegrid(tables, output)
    interrupted_job.run(max_days=1)
    if pending_days := interrupted_job.open_days():
        interrupted_job.write_day(pending_days[0], share=0.5)
    restarted_job = DailyRegrid(tables, output)
    restarted_job.run()
    return restarted_job.progress()
