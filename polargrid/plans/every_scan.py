"""Regrid and save every decoded scan, continuing past individual failures.

A rerun overwrites only the data of its own scans. The output location contains:

``outputs``  one Parquet file per scan, grouped by day and tagged with its ``coordinate_system``. It holds either the
             grid, chunked according to the chunk spec, or the scan's original rays and ranges
``records``  a table with every scan's ``status``, ``output_path``, and the reason for any failure as ``error_text``
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from polargrid import filesystem
from polargrid.functions.geometry import GRID_COLUMNS, MODEL_GRID, Grid
from polargrid.functions.readings import MOMENTS, moment_name
from polargrid.functions.sql import exprs, literal
from polargrid.functions.times import NOW, date_of
from polargrid.operators.chunk_specs import ChunkSpec
from polargrid.operators.regrid.methods import LINEAR, Method
from polargrid.operators.sweeps import filter_scans, with_route, with_site, with_volume
from polargrid.plans.scan_outputs import (
    grid_description,
    write_grid_files,
    write_ray_files,
)
from polargrid.session import materialize
from polargrid.sinks.locations import validate_output_location
from polargrid.sinks.output_table import OutputTable
from polargrid.sources.archive import list_archive
from polargrid.sources.tables import RadarTables

_METADATA_COLUMNS = ("sweep_id", "source_key", "coordinate_system", "regrid_error")
# Columns to read from an output file, if present.
_MEASUREMENT_COLUMNS = (*_METADATA_COLUMNS, "moment", "cells", "ray_idx", *MOMENTS)
_FIGURES = """
    sweep_id bigint, source_key string, coordinate_system string, regrid_error string,
    n_rays bigint, n_values bigint, dbzh_values bigint, dbzh_sum double"""
# Number of rows (bands or rays) to read per batch.
_ROWS_PER_PART = 256
_STATUS_EXPR = "if(regrid_error IS NULL, coordinate_system, 'failed')"


def regrid_every_scan(
    tables: RadarTables,
    output: str,
    grid: Grid = MODEL_GRID,
    chunk_spec: str | None = "auto",
    method: Method = LINEAR,
) -> DataFrame:
    """Save every scan that has a volume and at least one ray, and return this run's records.

    A scan's status is 'cartesian' if it was gridded, 'polar' if none of its gates has a position, 'failed' if
    regridding raised an error, and 'error' if it couldn't be saved. Both 'polar' and 'failed' scans are saved ungridded.
    If the chunk spec can't be applied, the grid is saved as a single chunk.
    """
    spark = tables.spark
    output = validate_output_location(output)
    spec = ChunkSpec.parse(spark, chunk_spec)
    output_dir = f"{filesystem.qualify_path(spark, output)}/outputs"
    filesystem.make_directory(spark, output_dir)
    routed_scans = with_route(
        with_volume(filter_scans(tables.sweeps), tables.volumes), tables.rays
    ).where("route != 'metadata'")
    scans = materialize(
        with_site(
            routed_scans.withColumnRenamed("object_key", "source_key"), tables.sites
        ).selectExpr(
            "*",
            f"{NOW} AS processed_at",
            f"{date_of('volume_ts')} AS volume_day",
            f"concat({literal(output_dir)}, '/', volume_day, '/scan_', sweep_id, '.parquet') AS output_path",
        )
    )

    scans_to_regrid = scans.where("route = 'cartesian'").selectExpr(
        "*",
        *grid.columns(),
        f"{grid_description(spec, method)} AS grid",
        "route AS coordinate_system",
    )
    grid_results = materialize(
        write_grid_files(
            scans_to_regrid.drop(*GRID_COLUMNS),
            tables.rays,
            "sweep_id",
            grid,
            spec,
            method,
        )
    )
    scan_results = scans.join(
        grid_results.select("sweep_id", "regrid_error"), "sweep_id", "left"
    ).selectExpr("*", "if(regrid_error IS NULL, route, 'polar') AS coordinate_system")
    polar_scans = materialize(scan_results.where("coordinate_system = 'polar'"))
    polar_results = materialize(write_ray_files(polar_scans, tables.rays, "sweep_id"))
    write_failures = (
        grid_results.select(*polar_results.columns)
        .union(polar_results)
        .where("error_text IS NOT NULL")
    )

    records = materialize(
        scan_results.join(write_failures, "sweep_id", "left").selectExpr(
            "sweep_id",
            "source_key",
            f"if(error_text IS NULL, {_STATUS_EXPR}, 'error') AS status",
            "if(error_text IS NULL, output_path, NULL) AS output_path",
            "coalesce(error_text, regrid_error) AS error_text",
            "volume_day",
        )
    )
    OutputTable(f"{output}/records", ["volume_day"], ["sweep_id"]).replace_owned(
        records, records, "sweep_id"
    )
    return records


def describe_outputs(spark: SparkSession, output: str) -> DataFrame:
    """Return each saved output's status, ray count, finite value count and mean reflectivity, using only its file.

    There is one file per scan, so executors list and open them. Spark's reader would hold the listing on the driver.
    """
    output_dir = (
        f"{filesystem.qualify_path(spark, validate_output_location(output))}/outputs"
    )
    schema = to_arrow_schema(StructType.fromDDL(_FIGURES))

    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [
                row
                for key in batch["object_key"].to_pylist()
                for row in _read_output_stats(f"{output_dir}/{key}")
            ]
            yield pa.RecordBatch.from_pylist(stats, schema)

    return (
        list_archive(spark, output_dir, levels=2)
        .mapInArrow(compute_stats, _FIGURES)
        .groupBy(
            "sweep_id",
            "source_key",
            *exprs(f"{_STATUS_EXPR} AS status", "regrid_error AS error_text"),
        )
        .agg(
            *exprs(
                "sum(n_rays) AS n_rays",
                "sum(n_values) AS n_values",
                "try_divide(sum(dbzh_sum), sum(dbzh_values)) AS dbzh_mean",
            )
        )
        .select(
            "sweep_id",
            "source_key",
            "status",
            "n_rays",
            "n_values",
            "dbzh_mean",
            "error_text",
        )
    )


def _read_output_stats(location: str) -> Iterator[dict]:
    """Yield an output file's metadata and partial aggregates for each batch of bands or rays."""

    def get_finite_values(readings: pa.Array) -> np.ndarray:
        values = readings.drop_null().to_numpy()
        return values[np.isfinite(values)]

    fs, path = filesystem.get_arrow_filesystem(location)
    with fs.open_input_file(path) as stream:
        parquet_file = pq.ParquetFile(stream)
        for batch in parquet_file.iter_batches(
            _ROWS_PER_PART, columns=_MEASUREMENT_COLUMNS, use_threads=False
        ):
            is_gridded = "cells" in batch.schema.names
            if is_gridded:
                names, readings = batch["moment"].to_pylist(), [
                    cells.values for cells in batch["cells"]
                ]
            else:
                names, readings = map(moment_name, MOMENTS), [
                    batch[moment].flatten() for moment in MOMENTS
                ]
            finite_arrays = list(map(get_finite_values, readings))
            dbzh_arrays = [
                array for name, array in zip(names, finite_arrays) if name == "DBZH"
            ]
            yield {name: batch[name][0].as_py() for name in _METADATA_COLUMNS} | {
                "n_rays": 0 if is_gridded else len(batch) - batch["ray_idx"].null_count,
                "n_values": sum(map(len, finite_arrays)),
                "dbzh_values": sum(map(len, dbzh_arrays)),
                "dbzh_sum": sum(array.sum() for array in dbzh_arrays),
            }
