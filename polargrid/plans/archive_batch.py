"""Batch jobs on the archive: find files, select scans, check their quality, and regrid them to the continental grid.

Jobs arrive either as structured rows or as plain-language requests for the rule-based parser. Work shared by
several jobs is deduplicated. In every table, a rerun overwrites only the rows of its own jobs or outputs.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from polargrid.functions.geometry import Grid
from polargrid.functions.sql import exprs, literal
from polargrid.functions.times import format_compact_time, date_of, floor_minutes
from polargrid.operators.batch_requests import validate_jobs
from polargrid.operators.catalog import get_volume_files
from polargrid.operators.gates import with_ranges
from polargrid.operators.hot_keys import prepare_for_skewed_join, disable_broadcast
from polargrid.operators.matching import select_files_for_jobs
from polargrid.operators.quality import METRICS, compute_sweep_quality
from polargrid.operators.regrid.fields import regrid_fields, with_window
from polargrid.operators.regrid.methods import ADAPTIVE
from polargrid.operators.sweeps import (
    get_decoded_keys,
    get_sweep_ids_with_moments,
    select_requested_scans,
    filter_to_sweep_range,
    of_sweeps,
    with_site,
)
from polargrid.operators.text_requests import parse_by_rule
from polargrid.plans.quality_records import to_quality_records
from polargrid.session import materialize
from polargrid.sinks.locations import validate_output_location
from polargrid.sinks.output_table import OutputTable
from polargrid.sources.tables import RadarTables

# Fixed options for plain-language requests.
TEXT_MAX_FILES = 10
TEXT_GRID_POINTS = 100
TEXT_SWEEP_NUMBERS = (0, 1, 2)

_JOB_GROUP = "job_id DIV 1000 AS job_group"
_JOB_GRID = Grid.continental("grid_points")
_OPTIONS = "struct(valid_codes AS stations, start_ts, end_ts, max_files, grid_points, sweep_numbers) AS options"
_GRID_KEY = ["sweep_id", "grid_points"]
_OUTPUT_DETAIL_COLUMNS = [
    "output_id",
    "object_key",
    "group_name",
    "site_lat",
    "site_lon",
]
_FILE_DETAIL_COLUMNS = ["station", "file_ts", "object_key", "size_bytes"]


def run_structured_jobs(
    jobs: DataFrame,
    tables: RadarTables,
    output: str,
    dry_run: bool = False,
    max_cells: int | None = None,
) -> DataFrame:
    """Run structured jobs and return one row per job and saved scan. A dry run only returns the validation results.

    Writes ``grids``, sorted by job and output, and the JSON tables ``quality``, ``summaries``, ``errors`` and
    ``rejected``, all partitioned by job group. ``errors`` also records every regridding failure and write failure.
    If ``max_cells`` is set, a scan that could fill more cells of a job's grid is skipped with an error, so that a
    mistyped grid size does not block other jobs.
    """
    output = validate_output_location(output)
    jobs = validate_jobs(jobs).selectExpr("*", _JOB_GROUP)
    if dry_run:
        return jobs.selectExpr("*", _OPTIONS).select(
            "job_id", "options.*", "errors", "warning"
        )

    def save_json(name: str, df: DataFrame) -> DataFrame:
        table = OutputTable(f"{output}/{name}", ["job_group"], format="json")
        failures = table.try_replace_owned(
            df.selectExpr("*", _JOB_GROUP), jobs, "job_id"
        )
        return failures.selectExpr(
            "job_id", f"concat('{name} not saved: ', error_text) AS error_text"
        )

    accepted_jobs = jobs.filter("accepted")
    items = _build_work_items(accepted_jobs, tables, max_cells)
    outputs = items.filter("error_text IS NULL")

    grids_table = OutputTable(f"{output}/grids", ["job_group"], ["job_id", "output_id"])
    cells, regrid_failures = _regrid_outputs(outputs, tables, "job_id", _JOB_GROUP)
    items = _with_failures(
        items,
        regrid_failures,
        grids_table.try_replace_owned(cells, jobs, "job_id", apart=["job_id"]),
    )
    saved_items = items.filter("error_text IS NULL")

    errors = items.filter("error_text IS NOT NULL").select(
        "job_id", "object_key", "sweep_id", "error_text"
    )
    for name, df in {
        "rejected": jobs.filter("NOT accepted").drop("job_group"),
        "quality": to_quality_records(
            saved_items, ["job_id", "output_id", "sweep_id"], _FILE_DETAIL_COLUMNS
        ),
        "summaries": _summarize_jobs(
            accepted_jobs.selectExpr("job_id", _OPTIONS), items
        ),
    }.items():
        errors = errors.unionByName(save_json(name, df), allowMissingColumns=True)
    if write_failure := save_json("errors", errors).first():
        logging.getLogger(__name__).error(
            "job %s and others of its group: %s", *write_failure
        )
    return _with_reflectivity_stats(
        saved_items,
        grids_table.read(tables.spark, cells.schema),
        ["job_id", "sweep_id"],
    ).select(
        "job_id",
        "sweep_id",
        "object_key",
        "output_id",
        "dbzh_bounds",
        "dbzh_coverage",
        "mean_correlation",
        "dbzh_cells",
        "dbzh_mean",
    )


def run_text_requests(
    requests: DataFrame, tables: RadarTables, output: str, dry_run: bool = False
) -> DataFrame:
    """Parse requests by rule, run them and return one summary each. A dry run returns their settings without writing.

    Writes ``grids`` and ``quality`` once per output, partitioned by day, and ``summaries`` and ``rejected`` per request.
    """
    output = validate_output_location(output)
    jobs = parse_by_rule(requests, tables.sites).selectExpr(
        "request_id AS job_id",
        "stations AS valid_codes",
        f"{floor_minutes('start_ts')} AS start_ts",
        f"{floor_minutes('end_ts')} AS end_ts",
        f"{TEXT_MAX_FILES} AS max_files",
        f"{TEXT_GRID_POINTS} AS grid_points",
        f"{literal(TEXT_SWEEP_NUMBERS)} AS sweep_numbers",
    )
    reason = "CASE WHEN start_ts IS NULL OR end_ts IS NULL THEN 'bad_time' WHEN start_ts >= end_ts THEN 'bad_order' END"
    jobs = jobs.selectExpr("*", f"{reason} AS rejection")
    if dry_run:
        settings = jobs.selectExpr("job_id AS request_id", _OPTIONS, "rejection")
        return settings.select("request_id", "options.*", "rejection")

    jobs = materialize(jobs.selectExpr("*", _JOB_GROUP))
    rejected_table = OutputTable(f"{output}/rejected", ["job_group"], format="json")
    rejected_table.replace_owned(jobs.filter("rejection IS NOT NULL"), jobs, "job_id")
    items = _build_work_items(jobs.filter("rejection IS NULL"), tables).selectExpr(
        "*", f"{date_of('file_ts')} AS file_day"
    )
    outputs = items.filter("error_text IS NULL").drop("job_id").distinct()

    grids_table = OutputTable(f"{output}/grids", ["file_day"], ["output_id"])
    cells, regrid_failures = _regrid_outputs(outputs, tables, "file_day")
    items = _with_failures(
        items,
        regrid_failures,
        grids_table.try_replace_owned(cells, outputs, "sweep_id"),
    )
    saved_outputs = items.filter("error_text IS NULL").drop("job_id").distinct()
    records = to_quality_records(
        saved_outputs, ["output_id", "sweep_id", "file_day"], _FILE_DETAIL_COLUMNS
    )
    OutputTable(f"{output}/quality", ["file_day"], format="json").replace_owned(
        records, outputs, "sweep_id"
    )

    item_stats = _with_reflectivity_stats(
        items, grids_table.read(tables.spark, cells.schema), ["file_day", "sweep_id"]
    )
    summaries = _summarize_jobs(
        jobs.selectExpr("job_id", "job_group", "rejection", _OPTIONS),
        item_stats,
        "sum(dbzh_cells) AS dbzh_cells",
    )
    saved_summaries = OutputTable(
        f"{output}/summaries", ["job_group"], format="json"
    ).replace_owned(summaries, jobs, "job_id")
    return saved_summaries.join(
        disable_broadcast(jobs), ["job_group", "job_id"], "left_semi"
    ).selectExpr(
        "job_id AS request_id",
        "CASE WHEN rejection IS NOT NULL THEN 'rejected' WHEN n_files = 0 THEN 'no_files' ELSE 'done' END AS status",
        "n_files",
        "n_outputs",
        "stations_processed",
        "earliest",
        "latest",
        "dbzh_cells",
    )


def _build_work_items(
    jobs: DataFrame, tables: RadarTables, max_cells: int | None = None
) -> DataFrame:
    """Return one row per job and selected scan, with its quality metrics.

    ``error_text`` is set for any file or scan that yields no output.
    """
    files = (
        select_files_for_jobs(
            jobs, get_volume_files(tables.listing, versioned_only=True)
        )
        .join(
            disable_broadcast(jobs.select("job_id", "grid_points", "sweep_numbers")),
            "job_id",
        )
        .join(
            prepare_for_skewed_join(get_decoded_keys(tables.volumes)),
            "object_key",
            "left",
        )
    )
    files = materialize(with_site(files, tables.sites))
    scan_requests = disable_broadcast(
        files.select("job_id", "volume_id", "sweep_numbers")
    )
    selected_scans = materialize(
        select_requested_scans(scan_requests, tables.sweeps, ["job_id"]).drop(
            "sweep_numbers"
        )
    )
    # Deduplicate first: many jobs can select the same scan, and a semi-join would broadcast its ID once per job.
    scan_ids = materialize(selected_scans.select("sweep_id").distinct())
    rays = filter_to_sweep_range(tables.rays, scan_ids)
    quality = of_sweeps(compute_sweep_quality(rays), scan_ids).join(
        get_sweep_ids_with_moments(rays), "sweep_id"
    )
    metrics = quality.selectExpr("sweep_id", "true AS measured", *METRICS)
    scan_metrics = selected_scans.join(
        prepare_for_skewed_join(metrics), "sweep_id", "left"
    )
    error_expr = """
        CASE WHEN volume_id IS NULL THEN 'file is not decoded'
             WHEN sweep_id IS NULL THEN 'file has none of the wanted scans'
             WHEN measured IS NULL THEN 'scan has no radar moments' END"""
    output_id_expr = (
        f"concat(station, '_', {format_compact_time('file_ts')}, '_', group_name)"
    )
    items = files.drop("file_rank", "sweep_numbers").join(
        disable_broadcast(scan_metrics), ["job_id", "volume_id"], "left"
    )
    columns = items.columns
    if max_cells is not None:
        items = with_window(
            with_ranges(items, tables.sweeps, "left").selectExpr(
                "*", *_JOB_GRID.columns()
            ),
            ADAPTIVE,
        )
        limit_error_expr = f"if(n_window_cells > {max_cells}, 'scan reaches more than {max_cells} cells of the grid', NULL)"
        error_expr = f"coalesce({error_expr}, {limit_error_expr})"
    return materialize(
        items.selectExpr(
            *columns, f"{output_id_expr} AS output_id", f"{error_expr} AS error_text"
        )
    )


def _regrid_outputs(
    outputs: DataFrame, tables: RadarTables, *carried: str
) -> tuple[DataFrame, DataFrame]:
    """Regrid the outputs and return their cells and the regridding failures.

    Cells include the output details and the pass-through expressions in ``carried``. Identical grids are computed once.
    """
    rays = filter_to_sweep_range(tables.rays, outputs)
    targets = (
        outputs.select(*_GRID_KEY)
        .distinct()
        .join(disable_broadcast(tables.sweeps), "sweep_id")
    )
    gridded = regrid_fields(
        rays, targets, tables.sites, ADAPTIVE, _JOB_GRID, _GRID_KEY, tolerant=True
    )
    gridded = materialize(
        gridded.select(*_GRID_KEY, "iy", "ix", *ADAPTIVE.moments, "error_text")
    )
    details = disable_broadcast(
        outputs.selectExpr(*_GRID_KEY, *_OUTPUT_DETAIL_COLUMNS, *carried)
    )
    cells = (
        gridded.filter("error_text IS NULL").drop("error_text").join(details, _GRID_KEY)
    )
    return cells, gridded.filter("error_text IS NOT NULL").select(
        *_GRID_KEY, "error_text"
    )


def _with_failures(items: DataFrame, *failure_dfs: DataFrame) -> DataFrame:
    """Fill null ``error_text`` from the first matching failure, using each failure's other columns as join keys."""
    for failures in failure_dfs:
        items = items.join(
            failures.withColumnRenamed("error_text", "failure"),
            failures.drop("error_text").columns,
            "left",
        )
        items = items.withColumn(
            "error_text", expr("coalesce(error_text, failure)")
        ).drop("failure")
    return items


def _with_reflectivity_stats(
    items: DataFrame, saved_cells: DataFrame, join_keys: list[str]
) -> DataFrame:
    stats = saved_cells.groupBy(*join_keys).agg(
        *exprs("count(dbzh) AS dbzh_cells", "avg(dbzh) AS dbzh_mean")
    )
    return items.join(prepare_for_skewed_join(stats), join_keys, "left").fillna(
        0, ["dbzh_cells"]
    )


def _summarize_jobs(jobs: DataFrame, items: DataFrame, *extra_aggs: str) -> DataFrame:
    """Add each job's file, output and error counts, and the stations, time range and IDs of its outputs."""
    success_filter = "FILTER (WHERE error_text IS NULL)"
    totals = items.groupBy("job_id").agg(
        *exprs(
            "count(DISTINCT object_key) AS n_files",
            f"count(*) {success_filter} AS n_outputs",
            "count(error_text) AS n_errors",
            f"sort_array(collect_set(station) {success_filter}) AS stations_processed",
            f"min(file_ts) {success_filter} AS earliest",
            f"max(file_ts) {success_filter} AS latest",
            f"sort_array(collect_list(output_id) {success_filter}) AS outputs",
            *extra_aggs,
        )
    )
    array_defaults = {
        name: expr(f"coalesce({name}, array())")
        for name in ("stations_processed", "outputs")
    }
    return jobs.join(totals, "job_id", "left").fillna(0).withColumns(array_defaults)
