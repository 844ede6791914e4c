"""Build per-scan quality records and write them as JSON."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from polargrid.functions.keys import FILE_NAME
from polargrid.functions.sql import exprs
from polargrid.operators.catalog import LATEST_ENTRY_AGG
from polargrid.operators.quality import METRICS, compute_sweep_quality
from polargrid.operators.sweeps import filter_scans
from polargrid.sinks.locations import validate_output_location
from polargrid.sinks.output_table import OutputTable
from polargrid.sources.tables import RadarTables


def to_quality_records(
    scan_metrics: DataFrame, keys: Sequence[str], file_columns: Sequence[str]
) -> DataFrame:
    """Select the key columns, a nested ``file_info`` struct and the quality metrics for JSON output."""
    return scan_metrics.selectExpr(
        *keys,
        f"struct({', '.join(file_columns)}, {FILE_NAME} AS file_name) AS file_info",
        *METRICS,
    )


def save_quality_report(tables: RadarTables, output: str) -> DataFrame:
    """Write a JSON object to ``quality`` for every scan with rays, and return the saved records.

    Checks that don't apply to a scan are omitted from its object.
    """
    table = OutputTable(f"{validate_output_location(output)}/quality", format="json")
    volumes_with_size = (
        tables.volumes.join(tables.listing, "object_key", "left")
        .groupBy("volume_id", "object_key", "station", "volume_ts")
        .agg(*exprs(f"{LATEST_ENTRY_AGG}.size_bytes AS size_bytes"))
    )
    scan_metrics = (
        filter_scans(tables.sweeps)
        .join(volumes_with_size, "volume_id")
        .join(compute_sweep_quality(tables.rays), "sweep_id")
    )
    return table.replace(
        to_quality_records(
            scan_metrics, ["sweep_id"], ["station", "volume_ts", "size_bytes"]
        )
    )
