"""Select scans within volumes and summarize volume and sweep contents."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from polargrid.functions.geometry import DEFAULT_LATITUDE, DEFAULT_LONGITUDE
from polargrid.functions.readings import (
    RADAR_MOMENTS,
    finite_or_default,
    has_any_moment,
    is_finite,
    max_array_size,
    moment_names,
    get_moment_columns,
)
from polargrid.functions.sql import exprs, literal
from polargrid.functions.times import HEADER_TIME_PATTERN, parse_time
from polargrid.operators.catalog import get_latest_entries
from polargrid.operators.hot_keys import (
    limit_per_key,
    prepare_for_skewed_join,
    with_running_count,
)

# Volumes also contain calibration and other auxiliary groups, so scans are identified by name prefix.
IS_SCAN = "startswith(group_name, 'sweep_')"
FILE_ORDER = ("group_idx", "sweep_id")
FILE_ORDER_BUCKET = "shiftright(group_idx, 12)"
# QC flag value for a good time step.
GOOD = 1
# Number of typical rays that a task can sort in memory, along with the cells they produce.
RAYS_PER_TASK = 20_000


def with_site(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Join site metadata on ``station``. Missing coordinates are filled with defaults and flagged."""
    has_location = f"{is_finite('latitude')} AND {is_finite('longitude')}"
    return df.join(sites, "station", "left").selectExpr(
        *df.columns,
        f"{finite_or_default('latitude', literal(DEFAULT_LATITUDE))} AS site_lat",
        f"{finite_or_default('longitude', literal(DEFAULT_LONGITUDE))} AS site_lon",
        f"({has_location}) IS NOT TRUE AS location_defaulted",
        "altitude",
        "nullif(instrument_type, '') AS instrument_type",
        "nullif(platform_type, '') AS platform_type",
    )


def filter_scans(sweeps: DataFrame) -> DataFrame:
    """Keep only the groups that are scans."""
    return sweeps.filter(IS_SCAN)


def get_first_scans(sweeps: DataFrame, limit: int = 1) -> DataFrame:
    """Return the first ``limit`` scans of each volume, ordered by file position rather than name."""
    return limit_per_key(filter_scans(sweeps), ["volume_id"], FILE_ORDER, limit)


def with_volume(sweeps: DataFrame, volumes: DataFrame) -> DataFrame:
    """Add the volume's ``object_key``, ``station`` and ``volume_ts``, dropping groups with no matching volume."""
    return sweeps.join(
        volumes.select("volume_id", "object_key", "station", "volume_ts"), "volume_id"
    )


def of_sweeps(df: DataFrame, sweeps: DataFrame) -> DataFrame:
    """Keep only the rows that belong to the given sweeps.

    If ``sweeps`` is small enough to broadcast, Spark pushes the semi join below any upstream aggregation by sweep.
    """
    return df.join(sweeps.select("sweep_id"), "sweep_id", "left_semi")


def filter_to_sweep_range(rays: DataFrame, sweeps: DataFrame) -> DataFrame:
    """Filter rays to the min/max ``sweep_id`` range of the given sweeps, returning a superset of their rays.

    Unlike a join, a range predicate is pushed down to the Parquet scan. When ids increase with time, a run over a
    few days skips the remaining data.
    """
    min_id, max_id = sweeps.selectExpr("min(sweep_id)", "max(sweep_id)").first()
    return rays.filter(
        f"sweep_id >= {literal(min_id)} AND sweep_id <= {literal(max_id)}"
    )


def repartition_by_sweep(
    rays: DataFrame, rays_per_task: int = RAYS_PER_TASK
) -> DataFrame:
    """Repartition rays by ``sweep_id`` into small partitions so downstream per-sweep steps do not shuffle or spill.

    Spark would size partitions by packed bytes, a poor predictor of the exploded row count. If any sweep exceeds
    ``rays_per_task``, the input is returned unchanged so that downstream steps can split that sweep.
    """
    if rays.isStreaming:
        return rays
    n_rows, max_sweep_rows = (
        rays.groupBy("sweep_id").count().selectExpr("sum(count)", "max(count)").first()
    )
    if not n_rows or max_sweep_rows > rays_per_task:
        return rays
    n_partitions = max(
        math.ceil(n_rows / rays_per_task),
        rays.sparkSession.sparkContext.defaultParallelism,
    )
    return rays.repartition(n_partitions, "sweep_id")


def get_sweep_ids_with_moments(
    rays: DataFrame, moments: Sequence[str] = RADAR_MOMENTS
) -> DataFrame:
    """Return the ``sweep_id`` of every sweep that has at least one of the given moments."""
    return rays.filter(has_any_moment(moments)).select("sweep_id").distinct()


def select_requested_scans(
    requests: DataFrame, sweeps: DataFrame, keys: Sequence[str], limit: int = 3
) -> DataFrame:
    """Select the first ``limit`` scans matching each request's ``volume_id`` and ``sweep_numbers`` (null means all).

    Only the first ``limit`` scans per sweep number can qualify, which bounds join fan-out regardless of volume size.
    """
    scans = filter_scans(sweeps).select(
        "volume_id", "sweep_id", "group_idx", "group_name", "sweep_number"
    )
    keyed_scans = scans.selectExpr(
        "*", "explode(array('all', CAST(sweep_number AS string))) AS wanted"
    )
    candidates = prepare_for_skewed_join(
        limit_per_key(keyed_scans, ["volume_id", "wanted"], FILE_ORDER, limit)
    )
    join_key_expr = "explode(coalesce(CAST(array_distinct(sweep_numbers) AS array<string>), array('all'))) AS wanted"
    matched_scans = (
        requests.selectExpr("*", join_key_expr)
        .join(candidates, ["volume_id", "wanted"])
        .drop("wanted")
    )
    return limit_per_key(matched_scans, [*keys, "volume_id"], FILE_ORDER, limit)


def compute_selection_flags(
    sweeps: DataFrame, rays: DataFrame, sweep_numbers: Sequence[int] = (0, 1, 2, 3)
) -> DataFrame:
    """Rank each scan within its volume and flag the selection rules it satisfies."""
    scans = filter_scans(sweeps).select(
        "sweep_id", "volume_id", "group_idx", "sweep_number"
    )
    listed_scans = scans.filter(
        f"array_contains({literal(list(sweep_numbers))}, sweep_number)"
    )
    selected_scans = limit_per_key(
        listed_scans, ["volume_id"], FILE_ORDER, 3
    ).selectExpr("sweep_id", "true AS listed")
    return (
        with_running_count(scans, ["volume_id"], FILE_ORDER, section=FILE_ORDER_BUCKET)
        .join(selected_scans, "sweep_id", "left")
        .join(
            get_sweep_ids_with_moments(rays).selectExpr("sweep_id", "true AS measured"),
            "sweep_id",
            "left",
        )
        .selectExpr(
            "sweep_id",
            "volume_id",
            "int(position) AS scan_rank",
            "int(group_size) AS sweep_count",
            "position = 1 AS is_first",
            "position <= 3 AS in_first_three",
            "listed IS TRUE AS in_listed",
            "measured IS TRUE AS has_moments",
        )
    )


def with_route(sweeps: DataFrame, rays: DataFrame) -> DataFrame:
    """Add each group's ``route``, ``data_variables``, ``ray_station`` and ``n_aimed``.

    The route is 'cartesian' if any gate can be geolocated, 'polar' if there are rays but no such gate, and
    'metadata' otherwise. ``n_aimed`` counts the ray rows with a finite azimuth.
    """
    moments = get_moment_columns(rays.columns)
    ray_stats = rays.groupBy("sweep_id", *exprs("station AS ray_station")).agg(
        *exprs(
            f"max(if({is_finite('azimuth')}, {max_array_size(moments)}, 0)) AS aimed_gates",
            f"count_if({is_finite('azimuth')}) AS n_aimed",
            f"{moment_names(lambda moment: f'count({moment}) > 0', moments)} AS moments",
        )
    )
    route = f"""
        CASE WHEN aimed_gates IS NULL THEN 'metadata'
             WHEN exists(slice(range_m, 1, aimed_gates), metres -> {is_finite('metres')}) THEN 'cartesian'
             ELSE 'polar' END"""
    return sweeps.join(ray_stats, "sweep_id", "left").selectExpr(
        *sweeps.columns,
        f"{route} AS route",
        "coalesce(moments, array()) AS data_variables",
        "ray_station",
        "n_aimed",
    )


def get_decoded_keys(volumes: DataFrame) -> DataFrame:
    """Map each decoded ``object_key`` to its ``volume_id``, using the lowest if it was decoded more than once."""
    return volumes.groupBy("object_key").agg(*exprs("min(volume_id) AS volume_id"))


def with_decode_status(
    files: DataFrame, volumes: DataFrame, sweeps: DataFrame
) -> DataFrame:
    """Add each file's status, volume, first scan and scan count. Undecoded files are kept as 'minimal' records."""
    scan_stats = (
        filter_scans(sweeps)
        .groupBy("volume_id")
        .agg(
            *exprs(
                "int(count(*)) AS n_scans",
                f"min(struct({', '.join(FILE_ORDER)})).sweep_id AS sweep_id",
            )
        )
    )
    decoded_files = get_decoded_keys(volumes).join(scan_stats, "volume_id", "left")
    return files.join(decoded_files, "object_key", "left").selectExpr(
        *files.columns,
        "CASE WHEN volume_id IS NULL THEN 'minimal' WHEN n_scans IS NULL THEN 'no_scans' ELSE 'decoded' END AS status",
        "volume_id",
        "sweep_id",
        "coalesce(n_scans, 0) AS sweep_count",
        f"if(volume_id IS NULL, {GOOD}, NULL) AS qc_flag",
    )


def build_root_records(volumes: DataFrame, sites: DataFrame) -> DataFrame:
    """Build volume-level records from header fields, parsed coverage timestamps and site metadata."""
    return with_site(volumes, sites).selectExpr(
        "volume_id",
        "station",
        "volume_ts",
        "volume_number",
        f"{parse_time('time_coverage_start', HEADER_TIME_PATTERN)} AS coverage_start",
        f"{parse_time('time_coverage_end', HEADER_TIME_PATTERN)} AS coverage_end",
        "site_lat AS latitude",
        "site_lon AS longitude",
        "location_defaulted",
        "altitude",
        "instrument_type",
        "platform_type",
        "object_key AS source_key",
    )


def compute_sweep_shapes(rays: DataFrame) -> DataFrame:
    """Compute ``n_rays``, ``n_gates``, ``max_gates`` (longest ray) and the ``has_<moment>`` flags per sweep."""
    moments = get_moment_columns(rays.columns)
    flag_columns = [f"has_{moment}" for moment in moments]
    flag_exprs = (f"{moment} IS NOT NULL AS has_{moment}" for moment in moments)
    return (
        rays.selectExpr(
            "sweep_id", "ray_idx", f"{max_array_size(moments)} AS gates", *flag_exprs
        )
        .dropDuplicates(["sweep_id", "ray_idx"])
        .groupBy("sweep_id")
        .agg(
            *exprs(
                "count(*) AS n_rays", "sum(gates) AS n_gates", "max(gates) AS max_gates"
            ),
            *exprs(*(f"bool_or({flag}) AS {flag}" for flag in flag_columns)),
        )
    )


def build_station_inventory(
    volumes: DataFrame, sweeps: DataFrame, rays: DataFrame, listing: DataFrame
) -> DataFrame:
    """Summarize each station's volume, group, ray and gate counts, maximum dimensions, moments and source bytes."""
    file_stats = (
        volumes.join(get_latest_entries(listing), "object_key", "left")
        .groupBy("station")
        .agg(
            *exprs(
                "count(*) AS n_volumes",
                "coalesce(sum(size_bytes), 0) AS original_bytes",
            )
        )
    )
    sweep_stats = (
        volumes.join(
            sweeps.join(compute_sweep_shapes(rays), "sweep_id", "left"),
            "volume_id",
            "left",
        )
        .groupBy("station")
        .agg(
            *exprs(
                "count(sweep_id) AS n_groups",
                f"count_if({IS_SCAN}) AS n_scans",
                "coalesce(sum(n_rays), 0) AS n_rays",
                "coalesce(sum(n_gates), 0) AS n_gates",
                "int(coalesce(max(n_rays), 0)) AS max_rays",
                "coalesce(max(max_gates), 0) AS max_gates",
                f"{moment_names(lambda moment: f'bool_or(has_{moment})')} AS moments",
            )
        )
    )
    return file_stats.join(sweep_stats, "station").select(
        "station", "n_volumes", *sweep_stats.columns[1:], "original_bytes"
    )
