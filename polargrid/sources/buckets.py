"""Tables bucketed by ``sweep_id`` so that per-sweep operations avoid a shuffle.

A bucketed table is a plain directory of Parquet files plus a marker file holding the bucket count. Spark tracks
bucketing only in its catalog, so a catalog entry is created while writing or opening the table and then dropped.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from polargrid import filesystem
from polargrid.functions.sql import literal

BUCKET_KEY = "sweep_id"
MARKER_FILE = "_buckets"


def repartition_by_bucket(df: DataFrame, n_buckets: int) -> DataFrame:
    """Repartition ``df`` into one partition per bucket."""
    return df.repartition(n_buckets, BUCKET_KEY)


def write_buckets(
    df: DataFrame, location: str, n_buckets: int, sort_by: Sequence[str] = ()
) -> None:
    """Overwrite the bucketed table at ``location``, sorting each file by sweep and ``sort_by``.

    ``df`` should already be partitioned with ``repartition_by_bucket``.
    """
    writer = df.write.bucketBy(n_buckets, BUCKET_KEY).sortBy(BUCKET_KEY, *sort_by)
    with _temp_catalog_table(df.sparkSession) as name:
        writer.saveAsTable(
            name,
            "parquet",
            "overwrite",
            path=filesystem.qualify_path(df.sparkSession, location),
        )
    filesystem.publish_text(
        df.sparkSession, f"{location}/{MARKER_FILE}", str(n_buckets)
    )


def read_table(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read the Parquet table at ``location``, registering its bucket spec with Spark if it is bucketed."""
    if BUCKET_KEY not in schema or not filesystem.directory_contains(
        spark, location, MARKER_FILE
    ):
        return spark.read.schema(schema).parquet(location)
    n_buckets = int(filesystem.read_text(spark, f"{location}/{MARKER_FILE}"))
    with _temp_catalog_table(spark) as name:
        spark.sql(
            f"""CREATE TABLE {name} ({schema}) USING parquet CLUSTERED BY ({BUCKET_KEY}) INTO {n_buckets} BUCKETS
                LOCATION {literal(filesystem.qualify_path(spark, location))}"""
        )
        return spark.table(name)


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit. Its files and DataFrames remain usable."""
    name = f"polargrid_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
