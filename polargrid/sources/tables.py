"""The input tables of one radar network, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from polargrid.sources.buckets import read_table
from polargrid.sources.schemas import SCHEMAS


def _table(name: str, description: str) -> property:
    return property(lambda tables: tables.read(name), doc=description)


class RadarTables:
    """Input tables stored at ``<folder>/<name>.parquet``. Pass a DataFrame as a keyword argument to override one."""

    sites = _table("radar_sites", "One row per station.")
    listing = _table(
        "archive_objects", "The archive's file listing, with repeats and re-uploads."
    )
    volumes = _table("radar_volumes", "One row per decoded file.")
    sweeps = _table("radar_sweeps", "One row per group inside a volume.")
    rays = _table(
        "radar_rays", "One row per antenna direction of a sweep, possibly repeated."
    )
    echo_labels = _table("echo_labels", "Echo types assigned to single gates by hand.")
    text_requests = _table(
        "text_requests", "Requests in plain language, possibly repeated."
    )
    batch_requests = _table(
        "batch_requests", "Structured jobs with their options as typed."
    )
    stores = _table("grid_stores", "Outputs that earlier runs tried to save.")
    tiles = _table(
        "grid_tiles", "The stored blocks of those outputs, possibly repeated."
    )
    raw_files = _table(
        "raw_files",
        "Downloads of binary volume files; the content is null if one failed.",
    )
    model_calls = _table(
        "model_calls",
        "Requests with the recorded outcome of a call to a model, possibly repeated.",
    )

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **overrides: DataFrame
    ):
        unknown = sorted(overrides.keys() - SCHEMAS.keys())
        if unknown:
            raise ValueError(f"unknown tables: {unknown}")
        self.spark = spark
        self.folder = folder
        self._frames = overrides

    def location(self, name: str) -> str:
        """Return the storage path of the named table."""
        if self.folder is None:
            raise ValueError(f"there is no folder to read the table {name} from")
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read the named table, preserving any bucketing. The result is memoized, so its files are listed only once."""
        if name not in self._frames:
            self._frames[name] = read_table(
                self.spark, self.location(name), SCHEMAS[name]
            )
        return self._frames[name]
