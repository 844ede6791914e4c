"""Reports on the successful and failed output writes of previous runs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from polargrid.functions.readings import length
from polargrid.functions.sql import exprs
from polargrid.functions.times import format_compact_time
from polargrid.operators.tiles import IS_CARTESIAN, IS_SUCCESSFUL

OUTPUT_NAME = f"concat(station, '/', {format_compact_time('volume_ts')})"


def build_manifest(stores: DataFrame) -> DataFrame:
    """Return one row per write attempt, with the output name and either its shape and variable count or its error."""
    return stores.selectExpr(
        "store_id",
        "run_id",
        "station",
        "volume_ts",
        f"{OUTPUT_NAME} AS output_name",
        f"if({IS_SUCCESSFUL}, 'saved', 'error') AS status",
        f"if({IS_SUCCESSFUL}, {length('variable_names')}, NULL) AS n_variables",
        *(
            f"if({IS_SUCCESSFUL}, {size_column}, NULL) AS {size_column}"
            for size_column in ("ny", "nx")
        ),
        "error_text",
    )


def summarize_runs(stores: DataFrame) -> DataFrame:
    """Return each run's success and error counts, and the stations, time range and IDs of its successful writes."""
    success_filter = f"FILTER (WHERE {IS_SUCCESSFUL})"
    return stores.groupBy("run_id").agg(
        *exprs(
            f"count(*) {success_filter} AS n_saved",
            "count(error_text) AS n_errors",
            f"sort_array(collect_set(station) {success_filter}) AS stations",
            f"min(volume_ts) {success_filter} AS earliest",
            f"max(volume_ts) {success_filter} AS latest",
            f"sort_array(collect_list(store_id) {success_filter}) AS store_ids",
        )
    )


def get_files_to_process(files: DataFrame, stores: DataFrame) -> DataFrame:
    """Return files that have no write attempts, only failed ones, or were modified after the last successful one."""
    attempts = stores.groupBy("station", *exprs("volume_ts AS file_ts")).agg(
        *exprs(
            "count(*) AS attempts",
            f"max(written_at) FILTER (WHERE {IS_SUCCESSFUL}) AS saved_at",
        )
    )
    reason = """
        CASE WHEN attempts IS NULL THEN 'never'
             WHEN saved_at IS NULL THEN 'failed'
             WHEN saved_at < last_modified THEN 'stale' END"""
    return (
        files.join(attempts, ["station", "file_ts"], "left")
        .selectExpr(
            *files.columns, "coalesce(attempts, 0) AS n_attempts", f"{reason} AS reason"
        )
        .filter("reason IS NOT NULL")
    )


def select_preferred_outputs(stores: DataFrame) -> DataFrame:
    """Select one successful store per station: the latest gridded store, or the earliest store if none is gridded."""
    store_struct = (
        "struct(written_at, store_id, volume_ts, transformed, variable_names)"
    )
    return (
        stores.filter(IS_SUCCESSFUL)
        .selectExpr("*", f"{IS_CARTESIAN} AS transformed")
        .groupBy("station")
        .agg(
            *exprs(
                f"coalesce(max({store_struct}) FILTER (WHERE transformed), min({store_struct})) AS chosen"
            )
        )
        .select("station", "chosen.*")
    )


def compare_with_original(stores: DataFrame, volumes: DataFrame) -> DataFrame:
    """Return each processed station's preferred output and whether the station appears in the original data."""
    original_stations = volumes.selectExpr("station", "true AS original").distinct()
    return (
        select_preferred_outputs(stores)
        .join(original_stations, "station", "left")
        .selectExpr(
            "station",
            "store_id",
            "volume_ts",
            "transformed",
            f"{length('variable_names')} AS n_variables",
            "original IS TRUE AS in_original",
        )
    )


def count_outcomes(stores: DataFrame, volumes: DataFrame) -> DataFrame:
    """Count stations by category: gridded, metadata-only, total processed, and present in the original data."""
    outcomes = (
        stores.filter(IS_SUCCESSFUL)
        .selectExpr("station", f"{IS_CARTESIAN} AS transformed")
        .unionByName(
            volumes.selectExpr("station", "true AS original"), allowMissingColumns=True
        )
        .groupBy("station")
        .agg(
            *exprs(
                "bool_or(transformed) AS transformed", "bool_or(original) AS original"
            )
        )
    )
    return outcomes.selectExpr(
        "count_if(transformed) AS transformed",
        "count_if(NOT transformed) AS metadata_only",
        "count(transformed) AS total_processed",
        "count(original) AS original",
    ).unpivot([], None, "category", "n_stations")


def get_most_common_variables(stores: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` variables, ranked by the number of stations whose preferred output contains them."""
    return (
        select_preferred_outputs(stores)
        .selectExpr(
            "explode(array_distinct(array_compact(variable_names))) AS variable_name"
        )
        .groupBy("variable_name")
        .agg(*exprs("count(*) AS n_stations"))
        .orderBy(["n_stations", "variable_name"], ascending=[False, True])
        .limit(top_n)
        .selectExpr(
            "*",
            "row_number() OVER (ORDER BY n_stations DESC, variable_name) AS variable_rank",
        )
    )
