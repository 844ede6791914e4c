"""Command-line interface: ``python -m polargrid <command> --input <tables> --output <location>``."""

from __future__ import annotations

import argparse
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from polargrid.functions.geometry import MODEL_GRID, Grid
from polargrid.functions.sql import literal
from polargrid.operators.chunk_specs import ChunkSpec
from polargrid.operators.hosted_parser import HostedModel, interpret_requests
from polargrid.plans import (
    archive_batch,
    catalog,
    model_input,
    repack,
    reports,
    scan_grids,
    sweep_store,
)
from polargrid.plans.daily_regrid import DailyRegrid
from polargrid.plans.decode import decode_archive
from polargrid.plans.every_scan import regrid_every_scan
from polargrid.plans.import_arrays import import_site_arrays, load_rays
from polargrid.plans.quality_records import save_quality_report
from polargrid.plans.raw_to_arrays import store_raw_files
from polargrid.plans.request_to_grid import grid_requested_files, read_saved_outputs
from polargrid.plans.requested_folders import process_archive_request
from polargrid.plans.site_store import build_site_store
from polargrid.plans.store_to_store import regrid_store
from polargrid.queries import all_queries
from polargrid.session import build_session
from polargrid.sinks.array_store import export_arrays, with_site_coordinates
from polargrid.sinks.locations import validate_output_location
from polargrid.sinks.output_table import OutputTable
from polargrid.sources.archive import Wanted
from polargrid.sources.tables import RadarTables
from polargrid.streaming.feeds import read_feed
from polargrid.streaming.listing import LiveCatalog, LiveSessions
from polargrid.streaming.rays import (
    LiveGrids,
    LiveMosaic,
    LiveStationWindows,
    LiveSweepQuality,
)
from polargrid.streaming.requests import RequestIntake

Command = Callable[[RadarTables, argparse.Namespace], DataFrame]

# Streaming job name -> (source table, factory that builds the job from the static tables and an output location).
STREAM_JOBS = {
    "catalog": (
        "archive_objects",
        lambda tables, output: LiveCatalog(tables.spark, output),
    ),
    "sessions": (
        "archive_objects",
        lambda tables, output: LiveSessions(tables.spark, output),
    ),
    "requests": (
        "text_requests",
        lambda tables, output: RequestIntake(tables.listing, output),
    ),
    "quality": (
        "radar_rays",
        lambda tables, output: LiveSweepQuality(tables.spark, output),
    ),
    "windows": (
        "radar_rays",
        lambda tables, output: LiveStationWindows(tables.spark, output),
    ),
    "grids": (
        "radar_rays",
        lambda tables, output: LiveGrids(tables.sweeps, tables.sites, output),
    ),
    "mosaic": (
        "radar_rays",
        lambda tables, output: LiveMosaic(tables.sweeps, tables.sites, output),
    ),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and show the first rows of its result."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.output = validate_output_location(options.output)
    except ValueError as error:
        parser.error(str(error))
    options.run(RadarTables(spark or build_session(), options.input), options).show(
        options.show, truncate=False
    )


def _single_row_df(tables: RadarTables, **columns: tuple) -> DataFrame:
    select_exprs = (
        f"CAST({literal(value)} AS {dtype}) AS {name}"
        for name, (value, dtype) in columns.items()
    )
    return tables.spark.range(1).selectExpr(*select_exprs)


def _build_text_requests(tables: RadarTables, options: argparse.Namespace) -> DataFrame:
    if options.query is None:
        return tables.text_requests
    return _single_row_df(
        tables,
        request_id=(options.id, "bigint"),
        submitted_at=(options.now, "timestamp_ntz"),
        query_text=(options.query, "string"),
        reply_text=(None, "string"),
    )


def _parse_grid(options: argparse.Namespace) -> Grid | None:
    return (
        Grid(*map(int, options.grid[:2]), *options.grid[2:]) if options.grid else None
    )


def _build_grid_requests(tables: RadarTables, options: argparse.Namespace) -> DataFrame:
    requests_df = None
    if options.query is not None or options.model:
        model = (
            HostedModel(pkgutil.resolve_name(options.model)) if options.model else None
        )
        requests_df = interpret_requests(
            _build_text_requests(tables, options), tables.sites, model
        )
    manifest_df = grid_requested_files(
        tables,
        options.output,
        options.max_files,
        options.max_stations,
        options.chunks,
        _parse_grid(options) or MODEL_GRID,
        requests_df,
        options.dry_run,
    )
    if options.arrays and not options.dry_run:
        outputs = read_saved_outputs(tables.spark, options.output)
        run_keys_df = manifest_df.selectExpr("station", "file_ts AS volume_ts")
        stores_df = outputs.stores.join(run_keys_df, run_keys_df.columns, "left_semi")
        export_arrays(
            stores_df,
            outputs.tiles,
            options.output,
            ChunkSpec.parse(tables.spark, options.chunks),
        )
    return manifest_df


def _run_text_batch(tables: RadarTables, options: argparse.Namespace) -> DataFrame:
    return archive_batch.run_text_requests(
        _build_text_requests(tables, options), tables, options.output, options.dry_run
    )


def _run_batch(tables: RadarTables, options: argparse.Namespace) -> DataFrame:
    single_job_df = _single_row_df(
        tables,
        job_id=(options.id, "bigint"),
        submitted_at=(options.now, "timestamp_ntz"),
        stations=(options.stations, "string"),
        start_time=(options.start, "string"),
        end_time=(options.end, "string"),
        max_files_per_station=(options.max_files, "int"),
        grid_size=(options.grid_size, "int"),
        include_sweeps=(options.sweeps, "string"),
        rechunk_size=(None, "string"),
    )
    jobs_df = tables.batch_requests if options.stations is None else single_job_df
    return archive_batch.run_structured_jobs(
        jobs_df, tables, options.output, options.dry_run, options.max_cells
    )


def _run_network(tables: RadarTables, options: argparse.Namespace) -> DataFrame:
    return scan_grids.regrid_network(tables, options.output, _parse_grid(options))


def _run_daily(tables: RadarTables, options: argparse.Namespace) -> DataFrame:
    job = DailyRegrid(tables, options.output, _parse_grid(options) or MODEL_GRID)
    job.run(options.max_days)
    return job.progress()


def _run_decode(tables: RadarTables, options: argparse.Namespace) -> DataFrame:
    if options.stations and not options.days:
        raise SystemExit("--stations needs --days")
    archive_filter = Wanted(*options.days, options.stations) if options.days else None
    return decode_archive(
        tables.spark, options.input, options.output, options.common, archive_filter
    )


def _run_serve(tables: RadarTables, options: argparse.Namespace) -> DataFrame:
    request = options.stations, options.start, options.end
    settings = (
        options.max_files,
        options.max_stations,
        _parse_grid(options) or MODEL_GRID,
        options.chunks,
    )
    return process_archive_request(
        tables.spark, options.input, *request, options.output, *settings
    )


def _run_regrid_store(tables: RadarTables, options: argparse.Namespace) -> DataFrame:
    grid = _parse_grid(options) or MODEL_GRID
    extra_moments = options.further_moments
    return regrid_store(
        tables.spark,
        options.input,
        options.output,
        grid,
        options.chunks,
        further_moments=extra_moments,
    )


def _run_regrid_all_scans(
    tables: RadarTables, options: argparse.Namespace
) -> DataFrame:
    return regrid_every_scan(
        tables, options.output, _parse_grid(options) or MODEL_GRID, options.chunks
    )


def _run_sweep_store(tables: RadarTables, options: argparse.Namespace) -> DataFrame:
    return sweep_store.describe_sweeps(
        sweep_store.build_sweep_store(tables, options.output)
    )


def _run_raw_arrays(tables: RadarTables, options: argparse.Namespace) -> DataFrame:
    return store_raw_files(
        tables.raw_files,
        options.output,
        _parse_grid(options) or MODEL_GRID,
        options.chunks,
    )


def _run_model_input(tables: RadarTables, options: argparse.Namespace) -> DataFrame:
    return model_input.prepare_model_input(
        tables, options.output, _parse_grid(options) or MODEL_GRID, options.chunks
    )


def _run_load(tables: RadarTables, options: argparse.Namespace) -> DataFrame:
    rays_df, unreadable_df = load_rays(tables.spark, options.input)
    OutputTable(f"{options.output}/unreadable", format="json").replace(unreadable_df)
    return OutputTable(f"{options.output}/rays").replace(rays_df)


def _run_export(tables: RadarTables, options: argparse.Namespace) -> DataFrame:
    return export_arrays(
        with_site_coordinates(tables.stores, tables.sites), tables.tiles, options.output
    )


def _run_stream(tables: RadarTables, options: argparse.Namespace) -> DataFrame:
    source_table, job_factory = STREAM_JOBS[options.job]
    job = job_factory(tables, options.output)
    stream_df = read_feed(
        tables.spark, options.feed, source_table, options.files_per_batch
    )
    if options.every:
        job.start(stream_df, processingTime=options.every).awaitTermination()
    return job.catch_up(stream_df)


def _run_query(tables: RadarTables, options: argparse.Namespace) -> DataFrame:
    result_df = all_queries()[options.name](tables.spark, options.input)
    return OutputTable(f"{options.output}/{options.name}").replace(result_df)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="polargrid", description="Weather-radar preprocessing on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    now = datetime.now(timezone.utc)
    shared_arguments = {
        "--query": dict(
            help="one request in plain language, in place of the table of requests"
        ),
        "--now": dict(
            type=datetime.fromisoformat,
            default=now,
            help="when the request counts as submitted",
        ),
        "--id": dict(
            type=int,
            default=int(now.timestamp()),
            help="its id; using one again replaces that run",
        ),
        "--model": dict(
            metavar="MODULE:FUNCTION",
            help="a function from a prompt to a language model's reply",
        ),
        "--dry-run": dict(
            action="store_true", help="show the settings and write nothing"
        ),
        "--chunks": dict(
            default="auto",
            help="'auto', 'optimal', time steps, or a list such as 'y:50,x:50'",
        ),
        "--grid": dict(
            type=float,
            nargs=6,
            metavar=("NY", "NX", "LAT_MIN", "LAT_MAX", "LON_MIN", "LON_MAX"),
        ),
    }
    request_flags = ("--query", "--now", "--id", "--dry-run")

    def add_command(
        name: str, description: str, handler: Command, *shared_flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument(
            "--input", required=True, help="the folder that holds the input"
        )
        subparser.add_argument(
            "--output", required=True, help="the location to write below"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many rows of the result to print"
        )
        for flag in shared_flags:
            subparser.add_argument(flag, **shared_arguments[flag])
        subparser.set_defaults(run=handler)
        return subparser

    grid_cmd = add_command(
        "grid",
        "grid the files that requests select",
        _build_grid_requests,
        *request_flags,
        "--model",
        "--chunks",
        "--grid",
    )
    grid_cmd.add_argument(
        "--arrays", action="store_true", help="also export the grids as chunk files"
    )
    grid_cmd.add_argument(
        "--max-files", type=int, default=3, help="files per request and station"
    )
    grid_cmd.add_argument(
        "--max-stations",
        type=int,
        default=10,
        help="stations for a request that names none",
    )

    batch_cmd = add_command(
        "batch",
        "run structured jobs on the continental grid",
        _run_batch,
        "--now",
        "--id",
        "--dry-run",
    )
    batch_cmd.add_argument(
        "--stations",
        help="comma-separated codes of one job, in place of the table of jobs",
    )
    batch_cmd.add_argument("--start", help="YYYY-MM-DD-HH:MM")
    batch_cmd.add_argument("--end", help="YYYY-MM-DD-HH:MM")
    batch_cmd.add_argument("--max-files", type=int, help="files per station")
    batch_cmd.add_argument("--grid-size", type=int, help="grid points a side")
    batch_cmd.add_argument("--sweeps", help="'all' or comma-separated sweep numbers")
    batch_cmd.add_argument(
        "--max-cells",
        type=int,
        help="refuse a scan that reaches more cells of a job's grid",
    )

    add_command(
        "text-batch",
        "run plain-language requests as batch jobs",
        _run_text_batch,
        *request_flags,
    )
    add_command(
        "daily",
        "regrid everything day by day, resuming where it stopped",
        _run_daily,
        "--grid",
    ).add_argument("--max-days", type=int, help="stop after this many days")
    add_command(
        "query", "save the result of a ready-made query", _run_query
    ).add_argument("name", choices=sorted(all_queries()), metavar="name")

    follow_cmd = add_command(
        "follow", "run a streaming job on a folder into which files arrive", _run_stream
    )
    follow_cmd.add_argument("job", choices=STREAM_JOBS)
    follow_cmd.add_argument("--feed", required=True, help="the folder to watch")
    follow_cmd.add_argument(
        "--every", help="such as '1 minute'; without it, catch up and stop"
    )
    follow_cmd.add_argument("--files-per-batch", type=int, help="at most this many")

    decode_cmd = add_command(
        "decode", "decode a folder of raw files into tables", _run_decode
    )
    decode_cmd.add_argument(
        "--common",
        nargs="+",
        default=(),
        metavar="CODE",
        help="stations for the rule-based parser",
    )
    decode_cmd.add_argument(
        "--days",
        type=date.fromisoformat,
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="open only these",
    )
    decode_cmd.add_argument(
        "--stations", nargs="+", metavar="CODE", help="and of those days only these"
    )

    serve_cmd = add_command(
        "serve",
        "grid one request straight from an archive's folders",
        _run_serve,
        "--chunks",
        "--grid",
    )
    serve_cmd.add_argument(
        "--stations",
        nargs="+",
        metavar="CODE",
        help="by default those of the first day",
    )
    serve_cmd.add_argument(
        "--start",
        type=datetime.fromisoformat,
        required=True,
        help="the first time, in ISO form",
    )
    serve_cmd.add_argument(
        "--end", type=datetime.fromisoformat, required=True, help="the last time"
    )
    serve_cmd.add_argument("--max-files", type=int, help="files per station")
    serve_cmd.add_argument(
        "--max-stations", type=int, help="stations, if none are named"
    )

    add_command(
        "regrid-store",
        "regrid a store of polar arrays, with its attributes",
        _run_regrid_store,
        "--chunks",
        "--grid",
    ).add_argument(
        "--further-moments",
        nargs="*",
        help="arrays to regrid beside the usual six; by default all",
    )
    add_command(
        "every-scan",
        "regrid and save every scan, whichever fail",
        _run_regrid_all_scans,
        "--chunks",
        "--grid",
    )
    add_command(
        "sweep-store", "copy the tables into buckets by sweep", _run_sweep_store
    )
    add_command(
        "raw-arrays",
        "turn each downloaded file into a store of arrays",
        _run_raw_arrays,
        "--chunks",
        "--grid",
    )
    model_input_cmd = add_command(
        "model-input",
        "stack each station's volumes into one array",
        _run_model_input,
        "--chunks",
        "--grid",
    )
    model_input_cmd.set_defaults(chunks=model_input.CHUNK_SPEC)
    add_command(
        "load",
        "read a store of arrays by station, volume and scan into rays",
        _run_load,
    )
    add_command(
        "import",
        "read per-site arrays into tables",
        lambda t, o: import_site_arrays(t.spark, o.input, o.output),
    )
    add_command(
        "catalog",
        "build the file catalogue",
        lambda t, o: catalog.ingest_listing(t.listing, o.output),
    )
    add_command(
        "local",
        "save each volume's metadata",
        lambda t, o: catalog.save_volume_records(t.volumes, t.sites, o.output),
    )
    add_command(
        "sample",
        "build a store with one volume per site",
        lambda t, o: build_site_store(t, o.output),
    )
    add_command("network", "regrid onto one shared grid", _run_network, "--grid")
    add_command(
        "quick-look",
        "regrid around each site",
        lambda t, o: scan_grids.build_quick_look(t, o.output),
    )
    add_command(
        "fitted",
        "regrid over each scan's echoes",
        lambda t, o: scan_grids.regrid_fitted(t, o.output),
    )
    add_command(
        "mosaic",
        "save network-wide frames",
        lambda t, o: scan_grids.save_mosaic(t, o.output),
    )
    add_command(
        "quality",
        "write quality records",
        lambda t, o: save_quality_report(t, o.output),
    )
    add_command(
        "coverage-loss",
        "compare regridding methods",
        lambda t, o: reports.report_coverage_loss(t, o.output),
    )
    add_command(
        "preservation",
        "report what regridding keeps",
        lambda t, o: reports.report_preservation(t, o.output),
    )
    add_command(
        "rechunk",
        "repack saved grids",
        lambda t, o: repack.save_grid_chunks(t.stores, t.tiles, o.output, o.chunks),
        "--chunks",
    )
    add_command("export", "export saved grids as chunk files", _run_export)
    return parser
