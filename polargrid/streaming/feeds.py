"""Streaming file sources: directories that continuously receive Parquet files for a radar table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from polargrid.session import new_temp_path
from polargrid.sources.schemas import SCHEMAS
from polargrid.sources.tables import RadarTables

MAX_ROWS_PER_REPLAYED_FILE = 20_000


def read_feed(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory as a stream, using the declared schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def replay_table(tables: RadarTables, table: str, min_batches: int = 3) -> DataFrame:
    """Replay a stored table as a stream of ``min_batches`` or slightly more micro-batches, to backfill a new job.

    The file source reads whole files, so a table with too few is first copied unchanged into enough smaller files.
    """
    spark, path = tables.spark, tables.location(table)
    df = spark.read.schema(SCHEMAS[table]).parquet(path)
    if (n_files := _count_files(df)) < min_batches:
        rows_per_batch = math.ceil(df.count() / min_batches)
        path = new_temp_path(spark, "replay")
        df.write.option(
            "maxRecordsPerFile", min(rows_per_batch, MAX_ROWS_PER_REPLAYED_FILE)
        ).parquet(path)
        n_files = _count_files(spark.read.schema(SCHEMAS[table]).parquet(path))
    return read_feed(spark, path, table, max(n_files // min_batches, 1))


def _count_files(df: DataFrame) -> int:
    return df.select("_metadata.file_path").distinct().count()
