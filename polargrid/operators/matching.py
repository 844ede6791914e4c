"""Select archive files for requests.

A range join would pair every request with every file in its time window before applying the limit, which is
quadratic for a high-volume station. Instead, each station's files and window boundaries are unioned into one timeline
with a running file count. Each window then maps to a range of file positions, so the join cost is proportional to
the number of files selected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from polargrid.functions.sql import exprs
from polargrid.functions.times import date_of, floor_minutes
from polargrid.operators.hot_keys import with_running_count

# Consecutive file positions are bucketed into pages of this size, which form part of the join key.
PAGE_SIZE = 16
# Sort order for events with the same timestamp, which makes both window boundaries inclusive.
_OPENS, _FILE, _CLOSES = 0, 1, 2


def select_files(windows: DataFrame, files: DataFrame, id_col: str) -> DataFrame:
    """Return the earliest files in each time window, ranked as ``file_rank`` with ties broken by object key.

    ``windows`` has one row per ``id_col`` and station, with ``start_ts``, ``end_ts`` and ``max_files``.
    """
    boundary_events = windows.filter("start_ts <= end_ts").selectExpr(
        id_col,
        "station",
        "max_files",
        f"stack(2, start_ts, {_OPENS}, end_ts, {_CLOSES}) AS (file_ts, event)",
    )
    events = files.selectExpr(
        "station", "file_ts", f"{_FILE} AS event", "object_key", "size_bytes"
    ).unionByName(boundary_events, allowMissingColumns=True)
    timeline = with_running_count(
        events,
        ["station"],
        ["file_ts", "event", "object_key", id_col],
        counted=f"event = {_FILE}",
    )
    requested_pages = (
        timeline.filter(f"event != {_FILE}")
        .groupBy(id_col, "station", "max_files")
        .agg(
            *exprs(
                "min(position) AS skipped",
                "least(max(position), min(position) + max_files) AS last_wanted",
            )
        )
        .filter("skipped < last_wanted")
        .selectExpr(
            "*",
            f"explode(sequence((skipped + 1) DIV {PAGE_SIZE}, last_wanted DIV {PAGE_SIZE})) AS page",
        )
    )
    paged_files = timeline.filter(f"event = {_FILE}").selectExpr(
        "station",
        f"position DIV {PAGE_SIZE} AS page",
        "position",
        "object_key",
        "file_ts",
        "size_bytes",
    )
    return (
        requested_pages.join(paged_files, ["station", "page"])
        .filter("position > skipped AND position <= last_wanted")
        .selectExpr(
            id_col,
            "object_key",
            "station",
            "file_ts",
            "size_bytes",
            "int(position - skipped) AS file_rank",
        )
    )


def select_files_for_requests(
    requests: DataFrame,
    files: DataFrame,
    default_stations: DataFrame,
    max_files: int = 3,
) -> DataFrame:
    """Select files for parsed requests, truncating their start and end times to the minute.

    A request that specifies no stations uses the ``default_stations`` (file_day, station) for its start date.
    """
    stations_per_day = default_stations.groupBy("file_day").agg(
        *exprs("collect_list(station) AS day_stations")
    )
    windows = (
        requests.selectExpr(
            "request_id",
            "stations",
            "start_ts",
            "end_ts",
            f"{date_of('start_ts')} AS file_day",
        )
        .join(stations_per_day, "file_day", "left")
        .selectExpr(
            "request_id",
            "explode(if(array_size(stations) > 0, array_distinct(stations), day_stations)) AS station",
            f"{floor_minutes('start_ts')} AS start_ts",
            f"{floor_minutes('end_ts')} AS end_ts",
            f"{max_files:d} AS max_files",
        )
    )
    return select_files(windows, files, "request_id")


def select_files_for_jobs(jobs: DataFrame, files: DataFrame) -> DataFrame:
    """Select files for jobs that have ``valid_codes``, ``start_ts``, ``end_ts`` and a per-job ``max_files``."""
    windows = jobs.selectExpr(
        "job_id",
        "explode(array_distinct(valid_codes)) AS station",
        "start_ts",
        "end_ts",
        "max_files",
    )
    return select_files(windows, files, "job_id")
