"""Metadata jobs: the file catalog, job validation, volume records, run summaries and output audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from polargrid.functions.readings import length
from polargrid.functions.sql import exprs
from polargrid.functions.times import NOW, date_of
from polargrid.operators.batch_requests import validate_jobs
from polargrid.operators.catalog import classify_keys, get_latest_entries
from polargrid.operators.outputs import OUTPUT_NAME, summarize_runs
from polargrid.operators.sweeps import build_root_records
from polargrid.operators.tiles import (
    IS_SUCCESSFUL,
    check_saved_grids,
    find_unusable_grids,
)
from polargrid.sinks.locations import validate_output_location
from polargrid.sinks.merge_table import MergeTable
from polargrid.sinks.output_table import OutputTable


def ingest_listing(listing: DataFrame, output: str) -> DataFrame:
    """Rebuild ``catalog`` and ``quarantine`` from a listing and return their union.

    ``catalog`` is partitioned by day and sorted by station and time.
    """
    output = validate_output_location(output)
    entries = classify_keys(get_latest_entries(listing))
    valid_entries = entries.filter("status = 'ok'").selectExpr(
        "*", f"{date_of('file_ts')} AS file_day"
    )
    catalog = OutputTable(
        f"{output}/catalog", ["file_day"], ["station", "file_ts"]
    ).replace(valid_entries)
    quarantine = OutputTable(f"{output}/quarantine").replace(
        entries.filter("status != 'ok'")
    )
    return catalog.drop("file_day").unionByName(quarantine)


def validate_and_save_jobs(jobs: DataFrame, output: str) -> DataFrame:
    """Validate structured jobs, write them to ``jobs`` partitioned by ``accepted``, and return both partitions."""
    return OutputTable(
        f"{validate_output_location(output)}/jobs", ["accepted"]
    ).replace(validate_jobs(jobs))


def save_volume_records(volumes: DataFrame, sites: DataFrame, output: str) -> DataFrame:
    """Write each volume's root record, without a grid, to ``volume_records`` and return the saved records.

    This is the default for a run without a request. A rerun overwrites only the records of its own volumes.
    """
    table = OutputTable(
        f"{validate_output_location(output)}/volume_records",
        ["volume_day"],
        ["station", "volume_ts"],
    )
    records = build_root_records(volumes, sites).selectExpr(
        "*",
        "true AS processed",
        f"{NOW} AS processed_at",
        f"{date_of('volume_ts')} AS volume_day",
    )
    return table.replace_owned(records, records, "volume_id").join(
        volumes, "volume_id", "left_semi"
    )


def save_run_summaries(stores: DataFrame, output: str) -> DataFrame:
    """Write one summary per run to ``run_summaries`` as JSON Lines."""
    return OutputTable(
        f"{validate_output_location(output)}/run_summaries", format="json"
    ).replace(summarize_runs(stores))


def audit_saved_grids(stores: DataFrame, tiles: DataFrame, output: str) -> DataFrame:
    """Check every saved grid. Stores with an unusable shape or bounds are reported in ``unusable_grids`` instead."""
    OutputTable(
        f"{validate_output_location(output)}/unusable_grids", format="json"
    ).replace(find_unusable_grids(stores))
    return check_saved_grids(stores, tiles)


class OutputCatalog:
    """Persistent catalog of the latest output per station and time. Merges are idempotent and order-independent."""

    SCHEMA = """
        station string, volume_ts timestamp_ntz, store_id bigint, run_id bigint, written_at timestamp_ntz,
        coordinate_system string, n_variables int, first_written_at timestamp_ntz"""

    def __init__(self, spark: SparkSession, output: str):
        path = f"{validate_output_location(output)}/output_catalog"
        self._table = MergeTable(spark, path, self.SCHEMA, _get_latest_saves)

    def merge(self, stores: DataFrame) -> None:
        """Upsert a batch of save records, ignoring failed saves."""
        saves = stores.filter(IS_SUCCESSFUL).selectExpr(
            "station",
            "volume_ts",
            "store_id",
            "run_id",
            "written_at",
            "coordinate_system",
            f"{length('variable_names')} AS n_variables",
            "written_at AS first_written_at",
        )
        self._table.merge(saves)

    def read(self) -> DataFrame:
        return self._table.read().selectExpr("*", f"{OUTPUT_NAME} AS output_name")


def _get_latest_saves(saves: DataFrame) -> DataFrame:
    latest_agg = "max(struct(written_at, store_id, run_id, coordinate_system, n_variables)) AS newest"
    return (
        saves.groupBy("station", "volume_ts")
        .agg(*exprs(latest_agg, "min(first_written_at) AS first_written_at"))
        .select("station", "volume_ts", "newest.*", "first_written_at")
    )
