"""Spark session setup, the shared working directory and lineage truncation."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from polargrid import filesystem

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# These settings affect only speed and memory use, never results.
PERFORMANCE_DEFAULTS = {
    # Split skewed join partitions even when the next aggregation could have reused the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A packed ray or tile explodes into thousands of rows, so even small inputs benefit from many tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    "spark.sql.files.openCostInBytes": "256k",
    # Arrays of readings are this much larger in memory than on disk; broadcast size estimates must account for it.
    "spark.sql.sources.fileCompressionFactor": "16",
    # A full-size ray takes 90 KB, so the default batch of 4096 rows would exhaust a task's memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}

_scoped_folders: ContextVar[list[filesystem.TemporaryDirectory]] = ContextVar(
    "scoped_folders"
)
_folder_by_df: WeakKeyDictionary[DataFrame, filesystem.TemporaryDirectory] = (
    WeakKeyDictionary()
)


def build_session(
    app_name: str = "polargrid", master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Start a session in UTC with the Spark UI disabled. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return apply_performance_defaults(
        builder.config(map=defaults | (settings or {})).getOrCreate()
    )


def apply_performance_defaults(spark: SparkSession) -> SparkSession:
    """Apply the performance defaults that aren't already set on the session."""
    for key, value in PERFORMANCE_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def defaults_applied(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply the settings that aren't already set on the session, and unset them on exit."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="polargrid-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once by writing it to Parquet in the shared directory and reading it back.

    The result survives executor loss, and its accurate size lets Spark choose a join strategy.
    """
    spark = df.sparkSession
    temp_dir = filesystem.TemporaryDirectory(spark, get_shared_folder(spark))
    _scoped_folders.get([]).append(temp_dir)
    df.write.mode("append").parquet(temp_dir.location)
    materialized_df = spark.read.schema(df.schema).parquet(temp_dir.location)
    _folder_by_df[materialized_df] = temp_dir
    return materialized_df


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. They must not be read afterwards."""
    for df in dfs:
        _folder_by_df.pop(df).remove()


@contextmanager
def short_lived_intermediates() -> Iterator[None]:
    """Delete data materialized inside the block on exit, rather than at application shutdown."""
    temp_dirs = []
    token = _scoped_folders.set(temp_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove()
