"""Export and read saved grids as directories of chunk files with JSON metadata (Zarr version 3, uncompressed).

``<output>/arrays/<export>/<store_id>`` is a group with ``lat`` and ``lon`` arrays plus one array per moment. The
``<output>/index`` table records each store's current directory. An export writes to new directories and then points
the index at them, so a store never mixes old and new chunks and a model still reading the previous version is
unaffected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from polargrid.functions.geometry import GRID_COLUMNS
from polargrid.functions.readings import finite_or_default
from polargrid.functions.sql import literal
from polargrid.functions.text import matches
from polargrid.functions.times import date_of
from polargrid.operators.chunk_specs import OPTIMAL_SPEC, ChunkSpec
from polargrid.operators.rechunk import assemble_blocks
from polargrid.operators.tiles import filter_gridded_stores, split_tiles_into_runs
from polargrid.session import materialize
from polargrid.sinks import arrays
from polargrid.sinks.locations import validate_output_location
from polargrid.sinks.output_table import OutputTable
from polargrid.sources.site_arrays import read_chunks

# Optional store columns that are also written as group attributes when present.
PROVENANCE_COLUMNS = (
    "coordinate_system",
    "source_key",
    "sweep_name",
    "latitude",
    "longitude",
)

# Use the moment name as the directory name, or hash it if it could be mistaken for a path or a coordinate.
_ARRAY_NAME_EXPR = f"if({matches('moment', '[A-Z][A-Z0-9_]{0,63}')}, moment, concat('moment_', md5(moment)))"


def with_site_coordinates(stores: DataFrame, sites: DataFrame) -> DataFrame:
    """Add the ``latitude`` and ``longitude`` of each store's station, or null if unknown."""
    coordinate_exprs = (
        f"{finite_or_default(axis)} AS {axis}" for axis in ("latitude", "longitude")
    )
    return stores.join(
        sites.selectExpr("station", *coordinate_exprs), "station", "left"
    )


def export_arrays(
    stores: DataFrame, tiles: DataFrame, output: str, spec: ChunkSpec = OPTIMAL_SPEC
) -> DataFrame:
    """Export every moment of every gridded store and return the index rows for those stores."""
    entries = filter_gridded_stores(stores).selectExpr(
        "*",
        f"concat({literal(arrays.new_store_root(stores.sparkSession, output))}, '/', store_id) AS store",
        f"{spec.size('y', 'ny', 'chunk_ny')} AS chunk_rows",
        f"{spec.size('x', 'nx', 'chunk_nx')} AS chunk_columns",
        f"trunc({date_of('volume_ts')}, 'month') AS volume_month",
    )
    entries = materialize(entries)
    chunk_shape = ["chunk_rows", "chunk_columns"]
    moments = tiles.select("store_id", "moment").distinct().join(entries, "store_id")
    dimensions = {"y": ("ny", "chunk_rows"), "x": ("nx", "chunk_columns")}
    blocks = assemble_blocks(
        split_tiles_into_runs(entries, tiles),
        ["moment", "store", *chunk_shape],
        *chunk_shape,
    )
    provenance = [name for name in PROVENANCE_COLUMNS if name in stores.columns]
    arrays.write_or_raise(
        arrays.group_files(entries, ["station", "volume_ts AS time", *provenance]),
        arrays.grid_coordinate_files(entries),
        arrays.array_files(
            moments,
            _ARRAY_NAME_EXPR,
            dimensions,
            ["moment", "'lat lon' AS coordinates"],
        ),
        arrays.block_files(
            blocks,
            _ARRAY_NAME_EXPR,
            ["chunk_y", "chunk_x"],
            chunk_shape,
            ["n_rows", "n_cols"],
            "cells",
        ),
    )
    index_df = entries.select(
        "store_id",
        "station",
        "volume_ts",
        *GRID_COLUMNS,
        "store",
        *chunk_shape,
        "volume_month",
    )
    OutputTable(
        f"{validate_output_location(output)}/index", ["volume_month"]
    ).replace_owned(index_df, index_df, "store_id")
    return index_df


def read_index(spark: SparkSession, output: str) -> DataFrame:
    """Read the index of all stores exported to ``output``, with each store's grid and current path (``store``)."""
    return spark.read.parquet(f"{validate_output_location(output)}/index")


def read_moment_chunks(index_df: DataFrame) -> DataFrame:
    """Read the moment chunk files of the indexed stores with ``read_chunks``, adding ``moment`` and chunk indices."""
    chunks = read_chunks(index_df.selectExpr("store_id", "store AS folder")).filter(
        "array_size(chunk) = 2"
    )
    moment_expr = "get_json_object(attributes, '$.moment') AS moment"
    return chunks.selectExpr(
        "*", moment_expr, "chunk[0] AS chunk_y", "chunk[1] AS chunk_x"
    )
