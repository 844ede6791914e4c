"""Main job: write one output for each archive file selected by natural-language requests.

Writes the following under the output location. A rerun overwrites only the data for the files it processes.

``outputs``  one Parquet file per archive file, by station and day, with the file's metadata on every row. Contains the
             first scan, linearly interpolated and chunked (large chunks are split into bands); or that scan's rays if
             they can't be gridded or regridding failed; or a single row if the file was not decoded
``records``  a table with every file's metadata, status and ``output_path``
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polargrid import filesystem
from polargrid.functions.geometry import BOUNDS_COLUMNS, GRID_COLUMNS, MODEL_GRID, Grid
from polargrid.functions.sql import exprs, literal
from polargrid.functions.times import (
    EPOCH,
    NOW,
    format_compact_time,
    date_of,
    seconds_between,
)
from polargrid.operators.catalog import get_default_stations, get_volume_files
from polargrid.operators.chunk_specs import ChunkSpec
from polargrid.operators.matching import select_files_for_requests
from polargrid.operators.regrid.methods import LINEAR, Method
from polargrid.operators.replies import read_replies
from polargrid.operators.sweeps import (
    filter_to_sweep_range,
    with_decode_status,
    with_route,
    with_site,
)
from polargrid.plans.scan_outputs import (
    WORKING_COLUMNS,
    grid_description,
    write_grid_files,
    write_ray_files,
)
from polargrid.session import materialize
from polargrid.sinks.locations import validate_output_location
from polargrid.sinks.output_table import OutputTable
from polargrid.sinks.single_files import write_file_per_key
from polargrid.sources.tables import RadarTables

_STORE_ID_EXPR = "shiftrightunsigned(xxhash64(object_key), 1) AS store_id"
_SAVED_CHUNKS_SCHEMA = """
    object_key string, moment string, y0 int, chunk_x int, n_rows int, n_cols int, cells array<double>"""
_SAVED_RECORDS_SCHEMA = """
    object_key string, station string, file_ts timestamp_ntz, status string, data_variables array<string>,
    processed_at timestamp_ntz, error_text string, group_name string, site_lat double, site_lon double,
    grid struct<ny int, nx int, lat_min double, lat_max double, lon_min double, lon_max double,
                y_chunks array<int>, x_chunks array<int>, band_rows int>"""


def grid_requested_files(
    tables: RadarTables,
    output: str,
    max_files: int = 3,
    max_stations: int = 10,
    chunk_spec: str | None = "auto",
    grid: Grid = MODEL_GRID,
    requests: DataFrame | None = None,
    dry_run: bool = False,
    method: Method = LINEAR,
) -> DataFrame:
    """Run the job and return its manifest. A dry run returns the parsed requests instead and writes nothing.

    ``requests`` must already be parsed and defaults to the recorded replies. ``max_files`` applies per request and
    station; ``max_stations`` applies to requests that specify no station. A file's status is 'cartesian', 'polar',
    'minimal' (not decoded), 'skipped' (no scan) or 'error' (write failed). If regridding a scan fails, its file falls
    back to 'polar' and the reason is recorded in ``regrid_error``.
    """
    output = validate_output_location(output)
    if min(max_files, max_stations) < 1:
        raise ValueError("the file and station limits must be at least 1")
    spec = ChunkSpec.parse(tables.spark, chunk_spec)
    if requests is None:
        requests = read_replies(tables.text_requests)
    if dry_run:
        return requests

    listing = tables.listing
    selected = select_files_for_requests(
        requests,
        get_volume_files(listing),
        get_default_stations(listing, max_stations),
        max_files,
    )
    requested_files = selected.groupBy(
        "object_key", "station", "file_ts", "size_bytes"
    ).agg(*exprs("count(*) AS n_requests"))
    files = materialize(
        with_decode_status(requested_files, tables.volumes, tables.sweeps)
    )
    rays = filter_to_sweep_range(tables.rays, files)
    grid_expr = grid_description(spec, method)
    files = _add_file_metadata(
        files,
        rays,
        tables,
        filesystem.qualify_path(tables.spark, output),
        grid,
        grid_expr,
    )

    write_results = _write_outputs(files, rays, grid, spec, method)
    records = _apply_polar_fallback(
        files.drop("range_m", *WORKING_COLUMNS).join(
            write_results, "object_key", "left"
        )
    )
    records = _override_on_error(
        records, "error_text", status="'error'", output_path="NULL", dbzh_cells="NULL"
    )
    OutputTable(
        f"{output}/records", ["file_day"], ["station", "file_ts"]
    ).replace_owned(records, files, "object_key")
    return records.selectExpr(
        "object_key",
        "station",
        "file_ts",
        "n_requests",
        "status",
        "sweep_id",
        "sweep_count",
        "bigint(coalesce(dbzh_cells, 0)) AS dbzh_cells",
        "try_divide(dbzh_sum, dbzh_cells) AS dbzh_mean",
        "output_path",
    )


def read_saved_outputs(spark: SparkSession, output: str) -> RadarTables:
    """Read this job's existing outputs as the ``stores`` and ``tiles`` tables used by downstream jobs.

    Use this to validate, rechunk or export the outputs as arrays, or to compare them with the archive for a backfill.
    """
    output = validate_output_location(output)
    records = (
        spark.read.schema(_SAVED_RECORDS_SCHEMA)
        .parquet(f"{output}/records")
        .filter("status != 'skipped'")
    )
    stores = records.selectExpr(
        _STORE_ID_EXPR,
        f"{seconds_between(EPOCH, 'processed_at')} AS run_id",
        "station",
        "file_ts AS volume_ts",
        "processed_at AS written_at",
        "error_text",
        "if(status IN ('cartesian', 'polar'), status, NULL) AS coordinate_system",
        "data_variables AS variable_names",
        "grid.ny",
        "grid.nx",
        "coalesce(grid.band_rows, grid.y_chunks[0]) AS chunk_ny",
        "grid.x_chunks[0] AS chunk_nx",
        *(f"grid.{bound}" for bound in BOUNDS_COLUMNS),
        "object_key AS source_key",
        "group_name AS sweep_name",
        "site_lat AS latitude",
        "site_lon AS longitude",
    )
    # Each band becomes a tile. Tiles have full-width rows even at the grid edge, so pad with nulls.
    padded_row = "concat(slice(cells, line * n_cols + 1, n_cols), array_repeat(double(NULL), chunk_nx - n_cols))"
    output_rows = spark.read.schema(_SAVED_CHUNKS_SCHEMA).parquet(
        f"{output}/outputs", recursiveFileLookup=True
    )
    chunks = output_rows.filter("moment IS NOT NULL").selectExpr(
        "* EXCEPT (object_key)", _STORE_ID_EXPR
    )
    tiles = chunks.join(stores, "store_id").selectExpr(
        "store_id",
        "moment",
        "int(y0 DIV chunk_ny) AS tile_y",
        "chunk_x AS tile_x",
        f"flatten(transform(sequence(0, n_rows - 1), line -> {padded_row})) AS cells",
    )
    return RadarTables(spark, grid_stores=stores, grid_tiles=tiles)


def _add_file_metadata(
    files: DataFrame,
    rays: DataFrame,
    tables: RadarTables,
    output: str,
    grid: Grid,
    grid_expr: str,
) -> DataFrame:
    """Enrich each file with its first scan's details, its site, and the derived status and metadata."""
    first_scans = tables.sweeps.select("sweep_id", "group_name", "range_m").join(
        files, "sweep_id"
    )
    routed_files = with_route(first_scans, rays).unionByName(
        files.filter("sweep_id IS NULL"), allowMissingColumns=True
    )
    status_expr = """
        CASE WHEN status = 'minimal' THEN 'minimal' WHEN status = 'no_scans' THEN 'skipped'
             WHEN route = 'cartesian' THEN 'cartesian' ELSE 'polar' END"""
    # Object keys can have arbitrary suffixes, so hash the key to distinguish files with the same timestamp.
    name_expr = (
        f"concat({format_compact_time('file_ts')}, '_', md5(object_key), '.parquet')"
    )
    path_expr = (
        f"concat_ws('/', {literal(output)}, 'outputs', station, file_day, {name_expr})"
    )
    return materialize(
        with_site(routed_files, tables.sites)
        .withColumn("status", F.expr(status_expr))
        .selectExpr(
            "*",
            *grid.columns(),
            f"if(status = 'cartesian', {grid_expr}, NULL) AS grid",
            "int(status = 'minimal') AS n_time_steps",
            f"{NOW} AS processed_at",
            f"{date_of('file_ts')} AS file_day",
            f"if(status = 'skipped', NULL, {path_expr}) AS output_path",
        )
        .drop(*GRID_COLUMNS)
    )


def _write_outputs(
    files: DataFrame, rays: DataFrame, grid: Grid, spec: ChunkSpec, method: Method
) -> DataFrame:
    """Write the outputs and return per-file results in the same format as ``write_grid_files``."""
    gridded, polar, minimal = (
        files.filter(f"status = '{status}'")
        for status in ("cartesian", "polar", "minimal")
    )
    # Minimal outputs are many small files, so set the write parallelism explicitly.
    n_partitions = files.sparkSession.sparkContext.defaultParallelism
    records = minimal.drop("range_m", *WORKING_COLUMNS).repartition(
        n_partitions, "object_key"
    )
    write_results = materialize(
        write_grid_files(gridded, rays, "object_key", grid, spec, method)
        .unionByName(
            write_ray_files(polar, rays, "object_key"), allowMissingColumns=True
        )
        .unionByName(
            write_file_per_key(records, ["object_key"], "output_path", gathered=True),
            allowMissingColumns=True,
        )
    )
    failed = write_results.filter("regrid_error IS NOT NULL").select(
        "object_key", "regrid_error"
    )
    if failed.isEmpty():
        return write_results
    fallback_writes = write_ray_files(
        _apply_polar_fallback(files.join(failed, "object_key")), rays, "object_key"
    )
    fallback_results = materialize(fallback_writes).join(failed, "object_key")
    return write_results.filter("regrid_error IS NULL").unionByName(
        fallback_results, allowMissingColumns=True
    )


def _apply_polar_fallback(files: DataFrame) -> DataFrame:
    return _override_on_error(files, "regrid_error", status="'polar'", grid="NULL")


def _override_on_error(df: DataFrame, error_col: str, **columns: str) -> DataFrame:
    """Override the given columns with SQL expressions in rows where ``error_col`` is not null."""
    return df.withColumns(
        {
            name: F.expr(f"if({error_col} IS NULL, {name}, {expr})")
            for name, expr in columns.items()
        }
    )
