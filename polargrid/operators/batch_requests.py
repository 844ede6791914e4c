"""Validate structured job requests, whose options arrive as raw user input."""

from __future__ import annotations

from pyspark.sql import DataFrame

from polargrid.functions.text import STATION_CODE_PATTERN, ascii_upper, matches, trim
from polargrid.functions.times import OPTION_TIME_PATTERN, parse_time

# Defaults for options that a job omits.
DEFAULT_MAX_FILES = 24
DEFAULT_GRID_SIZE = 100

# Warns when the window from start_ts to end_ts is under five minutes or more than seven whole days.
WINDOW_WARNING_SQL = """
    CASE WHEN start_ts >= end_ts THEN NULL
         WHEN end_ts - start_ts < INTERVAL '300' SECOND THEN 'too_short'
         WHEN end_ts - start_ts >= INTERVAL '8' DAY THEN 'too_long' END"""


def split_station_codes(jobs: DataFrame) -> DataFrame:
    """Split ``stations`` into trimmed, upper-cased ``valid_codes`` and ``invalid_codes``, preserving order."""
    codes_sql = (
        f"transform(split(stations, ','), piece -> {ascii_upper(trim('piece'))})"
    )
    return jobs.selectExpr(
        "*",
        f"coalesce({codes_sql}, array()) AS pieces",
        f"filter(pieces, piece -> {matches('piece', STATION_CODE_PATTERN)}) AS valid_codes",
        f"filter(pieces, piece -> NOT {matches('piece', STATION_CODE_PATTERN)}) AS invalid_codes",
    ).drop("pieces")


def validate_jobs(jobs: DataFrame) -> DataFrame:
    """Validate each job, adding ``errors``, ``accepted``, ``warning`` and its parsed options.

    The parsed options are ``valid_codes``, ``start_ts``, ``end_ts``, ``max_files``, ``grid_points`` and
    ``sweep_numbers``, where null means all sweeps.
    """
    all_sweeps_sql = (
        f"(include_sweeps IS NULL OR {ascii_upper('include_sweeps')} = 'ALL')"
    )
    sweeps_sql = f"transform(split(include_sweeps, ','), piece -> {trim('piece')})"
    error_conditions = {
        "no_stations": "array_size(valid_codes) = 0",
        "bad_time": "start_ts IS NULL OR end_ts IS NULL",
        "bad_order": "start_ts >= end_ts",
        "bad_limit": "max_files < 1",
        "bad_grid": "grid_points < 2",
        "bad_sweeps": f"NOT {all_sweeps_sql} AND NOT forall({sweeps_sql}, piece -> {matches('piece', '[0-9]{1,9}')})",
    }
    errors_sql = ", ".join(
        f"if({condition}, '{error_code}', NULL)"
        for error_code, condition in error_conditions.items()
    )
    return (
        split_station_codes(jobs)
        .selectExpr(
            "*",
            f"{parse_time('start_time', OPTION_TIME_PATTERN)} AS start_ts",
            f"{parse_time('end_time', OPTION_TIME_PATTERN)} AS end_ts",
            f"coalesce(max_files_per_station, {DEFAULT_MAX_FILES}) AS max_files",
            f"coalesce(grid_size, {DEFAULT_GRID_SIZE}) AS grid_points",
            f"if({all_sweeps_sql}, NULL, transform({sweeps_sql}, piece -> try_cast(piece AS bigint))) AS sweep_numbers",
        )
        .selectExpr(
            "*",
            f"array_compact(array({errors_sql})) AS errors",
            "array_size(errors) = 0 AS accepted",
            f"{WINDOW_WARNING_SQL} AS warning",
        )
    )
