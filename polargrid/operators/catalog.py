"""Derive volume files, stations and delivery gaps from the raw archive listing."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from polargrid.functions import keys
from polargrid.functions.sql import to_naive_utc, exprs, literal
from polargrid.functions.times import EPOCH, date_of, seconds_between
from polargrid.operators.hot_keys import limit_per_key, with_running_count

# A longer interval between a station's consecutive files counts as a delivery gap.
MAX_GAP_SECONDS = 900
# Suffix and size threshold that distinguish a full volume scan from a sidecar file or a truncated upload.
FULL_VOLUME_SUFFIX = "_V06"
FULL_VOLUME_BYTES = 500000

# Aggregate expression that selects the latest listing entry for an object key.
LATEST_ENTRY_AGG = "max(struct(last_modified, size_bytes))"


def get_latest_entries(listing: DataFrame) -> DataFrame:
    """Return the most recently modified entry for each object key, breaking ties by largest size."""
    return (
        listing.groupBy("object_key")
        .agg(*exprs(f"{LATEST_ENTRY_AGG} AS entry"))
        .select("object_key", "entry.size_bytes", "entry.last_modified")
    )


def classify_keys(entries: DataFrame) -> DataFrame:
    """Add ``status`` (ok, bad_name, bad_time or misfiled), plus station, file time and version for valid keys."""
    return entries.selectExpr("*", f"{keys.KEY_STATUS} AS status").selectExpr(
        "*",
        f"if(status = 'ok', {keys.FILE_NAME_STATION}, NULL) AS station",
        f"if(status = 'ok', {keys.FILE_NAME_TIME}, NULL) AS file_ts",
        f"if(status = 'ok', {keys.VERSION}, NULL) AS version",
    )


def filter_volume_entries(
    entries: DataFrame, versioned_only: bool = False
) -> DataFrame:
    """Filter to volume file entries and add ``station`` and ``file_ts``. Duplicates are kept."""
    volume_entries = entries.filter(
        f"{keys.IS_VOLUME_FILE} AND {keys.IS_VERSIONED}"
        if versioned_only
        else keys.IS_VOLUME_FILE
    )
    return volume_entries.selectExpr(
        "*", f"{keys.FILE_NAME_STATION} AS station", f"{keys.FILE_NAME_TIME} AS file_ts"
    )


def get_volume_files(listing: DataFrame, versioned_only: bool = False) -> DataFrame:
    """Return one row per volume file, with its latest size and modification time."""
    return filter_volume_entries(get_latest_entries(listing), versioned_only).select(
        "object_key", "station", "file_ts", "size_bytes", "last_modified"
    )


def filter_by_day_range(
    listing: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Filter to an inclusive range of day prefixes, using a key range that is pushed down to the Parquet scan."""
    start_prefix, end_prefix = (
        day.isoformat().replace("-", "/") for day in (start_date, end_date)
    )
    # "0" sorts immediately after "/", so the upper bound includes every key of the last day.
    return listing.filter(
        f"object_key >= '{start_prefix}/' AND object_key < '{end_prefix}0'"
    )


def get_files_between(listing: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return the volume files from ``start`` to ``end`` inclusive, ranked per station as ``file_rank``."""
    files = get_volume_files(
        filter_by_day_range(
            listing, to_naive_utc(start).date(), to_naive_utc(end).date()
        )
    )
    files_in_range = files.filter(
        f"file_ts >= {literal(start)} AND file_ts <= {literal(end)}"
    )
    return with_running_count(
        files_in_range, ["station"], ["file_ts", "object_key"]
    ).selectExpr(
        "object_key", "station", "file_ts", "size_bytes", "int(position) AS file_rank"
    )


def get_earliest_files(files: DataFrame, per_station: int = 3) -> DataFrame:
    """Return each station's earliest files, breaking ties by object key."""
    return limit_per_key(files, ["station"], ["file_ts", "object_key"], per_station)


def with_path_columns(listing: DataFrame) -> DataFrame:
    """Add ``file_day``, ``station`` and ``file_name`` from the key's path, without validating the file name."""
    return listing.selectExpr(
        "*",
        f"{keys.FOLDER_DATE} AS file_day",
        f"{keys.FOLDER_STATION} AS station",
        f"{keys.FILE_NAME} AS file_name",
    )


def get_station_folder_entries(
    listing: DataFrame, upper_case_only: bool = True
) -> DataFrame:
    """Return the day, station and object key of every entry in a four-character station folder."""
    dated_entries = with_path_columns(listing.filter(keys.HAS_STATION_FOLDER)).filter(
        "file_day IS NOT NULL"
    )
    entries = dated_entries.select("file_day", "station", "object_key")
    return (
        entries.filter("station RLIKE '[A-Z]' AND station NOT RLIKE '[a-z]'")
        if upper_case_only
        else entries
    )


def list_stations_per_day(listing: DataFrame, max_stations: int = 10) -> DataFrame:
    """Rank each day's stations by code and flag the defaults for requests that specify no stations."""
    counts = (
        get_station_folder_entries(listing)
        .distinct()
        .groupBy("file_day", "station")
        .agg(*exprs("count(*) AS n_objects"))
    )
    return with_running_count(
        counts, ["file_day"], ["station"], section="left(station, 2)"
    ).selectExpr(
        *counts.columns,
        "int(position) AS station_rank",
        f"position <= {max_stations} AS in_default_run",
    )


def get_default_stations(listing: DataFrame, max_stations: int = 10) -> DataFrame:
    """Return the default (file_day, station) pairs for requests that specify no stations."""
    stations = (
        get_station_folder_entries(listing).select("file_day", "station").distinct()
    )
    return limit_per_key(stations, ["file_day"], ["station"], max_stations)


def group_stations_by_region(listing: DataFrame) -> DataFrame:
    """Group each day's stations by region, the second character of the station code."""
    return (
        get_station_folder_entries(listing, upper_case_only=False)
        .selectExpr("file_day", "substr(station, 2, 1) AS region", "station")
        .distinct()
        .groupBy("file_day", "region")
        .agg(
            *exprs(
                "array_join(sort_array(collect_list(station)), ', ') AS stations",
                "int(count(*)) AS n_stations",
            )
        )
    )


def get_full_volumes(entries: DataFrame) -> DataFrame:
    """Filter the latest entries to those whose suffix and size indicate a complete volume scan."""
    return entries.filter(
        f"endswith(object_key, '{FULL_VOLUME_SUFFIX}') AND size_bytes > {FULL_VOLUME_BYTES}"
    )


def sample_recent_files(
    listing: DataFrame,
    sample_size: int = 4,
    seed: int = 42,
    days: int = 31,
    today: date | None = None,
) -> DataFrame:
    """Sample full volumes from the ``days`` days before ``today``, which defaults to the date of the newest file.

    Files are ordered by a seeded hash of the key, so the sample is deterministic regardless of row order or duplicates.
    """
    if today is None:
        today = (
            filter_volume_entries(listing)
            .selectExpr(date_of("max(file_ts)"))
            .first()[0]
            or date.max
        )
    start_date = today - min(timedelta(days), today - date.min)
    recent_files = get_volume_files(
        filter_by_day_range(listing, start_date, today)
    ).filter(f"{date_of('file_ts')} < {literal(today)}")
    sampled_files = (
        get_full_volumes(recent_files)
        .selectExpr("*", f"md5(concat('{seed:d}:', object_key)) AS digest")
        .orderBy("digest", "object_key")
        .limit(sample_size)
    )
    return sampled_files.selectExpr(
        "object_key",
        "row_number() OVER (ORDER BY digest, object_key) AS draw",
        "station",
        "file_ts",
        "size_bytes",
    )


def build_delivery_spans(
    files: DataFrame, max_pause: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Aggregate files into one span (start, end and file count) per station and ``max_pause``-second time bucket.

    A span cannot contain a gap, and a station has at most one span per bucket however many files it delivers.
    The size of a station's window partition is therefore bounded by the time range, not by the number of files.
    """
    return (
        files.selectExpr(
            "station",
            "file_ts",
            f"floor({seconds_between(EPOCH, 'file_ts')} / {max_pause}) AS slot",
        )
        .groupBy("station", "slot")
        .agg(
            *exprs(
                "min(file_ts) AS session_start",
                "max(file_ts) AS session_end",
                "count(*) AS n_files",
            )
        )
        .drop("slot")
    )


def _with_preceding_gap(spans: DataFrame) -> DataFrame:
    preceding_window = "PARTITION BY station ORDER BY session_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return spans.selectExpr(
        "*", f"max(session_end) OVER ({preceding_window}) AS previous_end"
    ).selectExpr("*", f"{seconds_between('previous_end', 'session_start')} AS pause")


def find_delivery_gaps(files: DataFrame, max_pause: int = MAX_GAP_SECONDS) -> DataFrame:
    """Return every gap of more than ``max_pause`` seconds between a station's consecutive files."""
    return (
        _with_preceding_gap(build_delivery_spans(files, max_pause))
        .filter(f"pause > {max_pause}")
        .selectExpr(
            "station",
            "previous_end AS gap_start",
            "session_start AS gap_end",
            "pause AS gap_seconds",
        )
    )


def join_spans(spans: DataFrame, max_pause: int = MAX_GAP_SECONDS) -> DataFrame:
    """Sessionize each station's spans, merging those that overlap or are at most ``max_pause`` seconds apart."""
    session_id_expr = f"count_if(pause > {max_pause}) OVER (PARTITION BY station ORDER BY session_start)"
    return (
        _with_preceding_gap(spans)
        .selectExpr("*", f"{session_id_expr} AS session")
        .groupBy("station", "session")
        .agg(
            *exprs(
                "min(session_start) AS session_start",
                "max(session_end) AS session_end",
                "sum(n_files) AS n_files",
            )
        )
        .drop("session")
    )
