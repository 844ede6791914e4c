"""Prepare forecast-model input: one reflectivity array per station, with dimensions time, height, y and x.

A station's store holds ``DBZH``, the coordinates ``time``, ``height``, ``lat`` and ``lon``, and one ``steps/<n>`` group
per time chunk, whose attributes list the source keys and scans of its steps. Each run writes to new directories and
then points the ``stores`` table at them, so readers never see a mix of two runs. ``quality`` has one record per scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from polargrid.functions.geometry import MODEL_GRID, Grid
from polargrid.functions.readings import total
from polargrid.functions.sql import exprs, literal
from polargrid.functions.text import STATION_CODE_PATTERN, matches
from polargrid.functions.times import EPOCH_MILLISECONDS, to_epoch_millis
from polargrid.operators.chunk_specs import ChunkSpec
from polargrid.operators.hot_keys import with_running_count
from polargrid.operators.quality import compute_sweep_quality
from polargrid.operators.regrid.nearest import regrid_levels
from polargrid.operators.sweeps import filter_scans, with_site, with_volume
from polargrid.plans.quality_records import to_quality_records
from polargrid.session import materialize
from polargrid.sinks import arrays
from polargrid.sinks.locations import validate_output_location
from polargrid.sinks.output_table import OutputTable
from polargrid.sources.site_arrays import read_attributes, read_chunks
from polargrid.sources.tables import RadarTables

CHUNK_SPEC = "time:10,y:50,x:50"


def prepare_model_input(
    tables: RadarTables,
    output: str,
    grid: Grid = MODEL_GRID,
    chunk_spec: str | None = CHUNK_SPEC,
    levels: int = 10,
    level_metres: float = 1000.0,
) -> DataFrame:
    """Write the stores and return each ``station`` with its ``store`` path.

    Every volume is a time step, ordered by time and ID, even if it yields no values. The height axis is never chunked.
    """
    output = validate_output_location(output)
    spec = ChunkSpec.parse(tables.spark, chunk_spec)
    steps = _build_time_steps(
        tables, arrays.new_store_root(tables.spark, output), grid, spec
    )
    stores = steps.filter("step = 0")
    cells = regrid_levels(
        tables.rays,
        tables.sweeps,
        tables.sites,
        grid,
        levels=levels,
        level_metres=level_metres,
    )

    time_dimension = {"time": ("n_time_steps", "depth")}
    dimensions = time_dimension | {
        "z": (str(levels), str(levels)),
        "y": ("ny", "height"),
        "x": ("nx", "width"),
    }
    chunk_sizes = {"step": "depth", "iz": str(levels), "iy": "height", "ix": "width"}
    site_attrs = [
        "site_lat AS latitude",
        "site_lon AS longitude",
        "altitude",
        "location_defaulted",
    ]
    arrays.write_or_raise(
        arrays.group_files(
            stores,
            [
                "station",
                *site_attrs,
                "'cartesian' AS coordinate_system",
                "n_time_steps",
            ],
        ),
        arrays.group_files(stores, ["depth AS steps_per_group"], "'steps'"),
        arrays.group_files(
            _build_provenance(steps, tables.sweeps),
            ["source_keys", "scan_names"],
            "'steps/' || chunk_t",
        ),
        arrays.grid_coordinate_files(stores),
        arrays.coordinate_files(
            stores,
            "'height'",
            "z",
            literal([n * level_metres for n in range(levels)]),
            "metres",
        ),
        arrays.array_files(
            stores, "'time'", time_dimension, [f"'{EPOCH_MILLISECONDS}' AS units"]
        ),
        arrays.cell_files(
            steps, "'time'", {"step": "depth"}, to_epoch_millis("volume_ts")
        ),
        arrays.array_files(
            stores,
            "'DBZH'",
            dimensions,
            ["'dBZ' AS units", "'time height lat lon' AS coordinates"],
        ),
        arrays.cell_files(
            cells.join(steps, "volume_id"), "'DBZH'", chunk_sizes, "dbzh"
        ),
        compressor="zstd",
    )

    scan_metrics = with_volume(filter_scans(tables.sweeps), tables.volumes).join(
        compute_sweep_quality(tables.rays), "sweep_id", "left"
    )
    records = to_quality_records(
        scan_metrics, ["sweep_id", "group_name"], ["station", "volume_ts"]
    )
    OutputTable(f"{output}/quality", format="json").replace(records)
    return OutputTable(f"{output}/stores").replace(stores.select("station", "store"))


def describe_chunks(stores: DataFrame) -> DataFrame:
    """Return one row per reflectivity chunk with its source keys and statistics, using only the stores' files."""
    chunks = read_chunks(stores.selectExpr("*", "store AS folder")).filter(
        "node = 'DBZH'"
    )

    def count_along_axis(axis_size: str, index_expr: str) -> str:
        matching = f"filter(planes, plane -> {index_expr} = n)"
        return f"transform(sequence(0, {axis_size} - 1), n -> bigint(array_size({matching})))"

    stats = chunks.selectExpr(
        "*",
        "transform(places, place -> place DIV chunk_shape[2] DIV chunk_shape[3]) AS planes",
    ).selectExpr(
        "station",
        *(
            f"chunk[{axis}] AS chunk_{name}"
            for axis, name in ((0, "t"), (2, "y"), (3, "x"))
        ),
        f"{count_along_axis('chunk_shape[0]', 'plane DIV chunk_shape[1]')} AS step_cells",
        f"{count_along_axis('chunk_shape[1]', 'plane % chunk_shape[1]')} AS level_cells",
        f"{total('values')} / array_size(values) AS dbzh_mean",
        "array_max(values) AS dbzh_max",
        "folder",
        "folder AS store_path",
    )
    stats_with_step_count = read_attributes(stats, {"n_time_steps": "bigint"}).drop(
        "error_text"
    )
    stats_with_step_path = stats_with_step_count.selectExpr(
        "* EXCEPT (folder)", "folder || '/steps/' || chunk_t AS folder"
    )
    return read_attributes(
        stats_with_step_path, {"source_keys": "array<string>"}
    ).selectExpr(
        "station",
        "chunk_t",
        "chunk_y",
        "chunk_x",
        "n_time_steps",
        "source_keys",
        "slice(step_cells, 1, array_size(source_keys)) AS step_cells",
        "level_cells",
        "dbzh_mean",
        "dbzh_max",
        "store_path",
    )


def _build_time_steps(
    tables: RadarTables, root: str, grid: Grid, spec: ChunkSpec
) -> DataFrame:
    """Return each volume with its ``step`` index and its station's site, ``store`` path, grid and chunk sizes."""
    volumes = tables.volumes.select("volume_id", "object_key", "station", "volume_ts")
    store_name = (
        f"if({matches('station', STATION_CODE_PATTERN)}, station, md5(station))"
    )
    return materialize(
        with_site(
            with_running_count(volumes, ["station"], ["volume_ts", "volume_id"]),
            tables.sites,
        ).selectExpr(
            "*",
            "position - 1 AS step",
            "group_size AS n_time_steps",
            f"concat({literal(root)}, '/', {store_name}) AS store",
            *grid.columns(),
            f"{spec.size('time', 'n_time_steps', '1')} AS depth",
            f"{spec.size('y', 'ny')} AS height",
            f"{spec.size('x', 'nx')} AS width",
        )
    )


def _build_provenance(steps: DataFrame, sweeps: DataFrame) -> DataFrame:
    """Collect the ``source_keys`` and per-step ``scan_names`` for each store and time chunk."""
    sorted_names_agg = "sort_array(collect_list(struct(group_idx, sweep_id, group_name))).group_name AS names"
    return (
        steps.join(
            filter_scans(sweeps).groupBy("volume_id").agg(*exprs(sorted_names_agg)),
            "volume_id",
            "left",
        )
        .groupBy("store", *exprs("step DIV depth AS chunk_t"))
        .agg(
            *exprs(
                "sort_array(collect_list(struct(step, object_key, coalesce(names, array()) AS names))) AS steps"
            )
        )
        .selectExpr("*", "steps.object_key AS source_keys", "steps.names AS scan_names")
    )
