"""Job that processes one request directly from archive directories, without a listing or decoded tables.

Only directories for the requested days and stations are listed, and only files in the time window are read. Writes
the following under the output location:

``arrays``    one array store per selected file, as written by ``raw_to_arrays``
``records``   each selected file's status and current store, partitioned by day; a rerun upserts only its own files
``unlisted``  the directories that the latest run failed to list, with the reason, as JSON
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from polargrid.functions.geometry import MODEL_GRID, Grid
from polargrid.functions.sql import to_naive_utc, literal
from polargrid.functions.times import date_of
from polargrid.operators.catalog import classify_keys, get_earliest_files
from polargrid.operators.regrid.methods import LINEAR, Method
from polargrid.plans.raw_to_arrays import describe_stores, write_stores
from polargrid.session import materialize
from polargrid.sinks.locations import validate_output_location
from polargrid.sinks.output_table import OutputTable
from polargrid.sources.archive import Wanted, fetch_files, list_wanted


def process_archive_request(
    spark: SparkSession,
    root: str,
    stations: Sequence[str] | DataFrame | None,
    start: datetime,
    end: datetime,
    output: str,
    max_files: int | None = None,
    max_stations: int | None = None,
    grid: Grid = MODEL_GRID,
    chunk_spec: str | None = "auto",
    method: Method = LINEAR,
) -> DataFrame:
    """Decode, regrid and save the stations' files from ``start`` to ``end``, inclusive.

    See ``archive.Wanted`` for ``stations`` and ``max_stations``. ``max_files`` keeps the earliest files per station.
    Returns one row per listed file. Unselected files have the status 'outside' (outside the time window), 'surplus'
    (over the limit) or 'foreign' (not a volume file). Selected files are summarized by reading back their stores.
    """
    output = validate_output_location(output)
    if any(limit is not None and limit < 1 for limit in (max_files, max_stations)):
        raise ValueError("the file and station limits must be at least 1")
    archive_filter = Wanted(
        to_naive_utc(start).date(), to_naive_utc(end).date(), stations, max_stations
    )
    entries, listing_errors = list_wanted(spark, root, archive_filter)
    OutputTable(f"{output}/unlisted", format="json").replace(listing_errors)

    in_window = (
        f"file_ts >= {literal(start)} AND file_ts <= {literal(end)} AS in_window"
    )
    listed = classify_keys(entries).selectExpr(
        "object_key", "station", "file_ts", "size_bytes", in_window
    )
    selected = listed.filter("in_window")
    if max_files:
        selected = get_earliest_files(selected, max_files)
    selected = materialize(
        selected.drop("in_window").selectExpr(
            "*", "monotonically_increasing_id() AS file_id"
        )
    )

    raw_files = fetch_files(selected.select("file_id", "object_key"), root)
    stored = selected.join(
        write_stores(raw_files, output, grid, chunk_spec, method), "file_id"
    )
    records = materialize(stored.selectExpr("*", f"{date_of('file_ts')} AS file_day"))
    table = OutputTable(f"{output}/records", ["file_day"], ["station", "file_ts"])
    table.replace_owned(records.drop("file_id"), records, "object_key")

    store_summaries = describe_stores(records).join(
        records.select("file_id", "object_key"), "file_id"
    )
    unselected_status = "CASE WHEN in_window THEN 'surplus' WHEN NOT in_window THEN 'outside' ELSE 'foreign' END"
    return listed.join(store_summaries, "object_key", "left").selectExpr(
        *listed.drop("in_window").columns,
        f"coalesce(status, {unselected_status}) AS status",
        "sweep_name",
        "dbzh_cells",
        "dbzh_mean",
        "store_path",
    )
