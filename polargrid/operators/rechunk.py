"""Rechunk sweeps, grids and time series into blocks.

Data is shuffled as contiguous runs rather than individual values. Each group is either a single block or a sweep
whose row count shows that it fits in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from polargrid.functions.geometry import GRID_COLUMNS, Grid
from polargrid.functions.readings import (
    moment_name,
    get_moment_columns,
    unpivot_moments,
)
from polargrid.functions.sql import exprs, filter_without_pushdown
from polargrid.operators.chunk_specs import OPTIMAL_SPEC, ChunkSpec, chunk_lengths
from polargrid.operators.gates import RAY_KEY, deduplicate_rays
from polargrid.operators.hot_keys import (
    limit_per_key,
    disable_broadcast,
    with_running_count,
)
from polargrid.operators.sweeps import (
    repartition_by_sweep,
    of_sweeps,
    compute_sweep_shapes,
)
from polargrid.operators.tiles import filter_gridded_stores, split_tiles_into_runs
from polargrid.session import materialize

BLOCK_COLUMNS = ("chunk_y", "chunk_x", "y0", "x0", "n_rows", "n_cols")
SERIES_KEY = ("station", *GRID_COLUMNS)
# A sweep with at most this many gates, including duplicates and padding, is rechunked in a single task.
MAX_GATES_PER_TASK = 1 << 21

_SWEEP_BLOCK_SCHEMA = "moment string, azimuth_chunk int, range_chunk int, n_rays int, n_gates int, readings array<double>"
_SORTED_PIECES_AGG = "sort_array(collect_list(struct(start, start + array_size(part) AS stop, part))) AS pieces"


def _concat_with_null_padding(size: str) -> str:
    """Return SQL that concatenates the sorted ``pieces`` (start, stop, part) into a null-padded array of ``size``."""
    typed_null = "get(pieces[0].part, -1)"
    gap_padding = f"array_repeat({typed_null}, int(piece.start - coalesce(get(pieces, i - 1).stop, 0)))"
    tail_padding = (
        f"array_repeat({typed_null}, int({size} - element_at(pieces, -1).stop))"
    )
    return f"concat(flatten(transform(pieces, (piece, i) -> concat({gap_padding}, piece.part))), {tail_padding})"


def _block_extent(halo: int = 0) -> list[str]:
    """Return SQL for ``y0``, ``x0``, ``n_rows`` and ``n_cols`` of a ``height`` by ``width`` chunk, clipped to the grid."""
    return [
        f"int(greatest(bigint(chunk_y) * height - {halo}, 0)) AS y0",
        f"int(greatest(bigint(chunk_x) * width - {halo}, 0)) AS x0",
        f"int(least(bigint(chunk_y + 1) * height + {halo}, ny)) - y0 AS n_rows",
        f"int(least(bigint(chunk_x + 1) * width + {halo}, nx)) - x0 AS n_cols",
    ]


def assemble_blocks(
    runs: DataFrame,
    keys: Sequence[str],
    height: str,
    width: str,
    halo: int = 0,
    plane: str = "0",
    n_planes: str = "1",
) -> DataFrame:
    """Assemble the output of ``split_tiles_into_runs`` into blocks with ``keys``, ``BLOCK_COLUMNS`` and ``cells``.

    Blocks with no non-null cells are omitted. Each block overlaps its neighbours by ``halo`` cells. ``plane`` is a
    run's index in a stack of ``n_planes`` grids, where ``n_planes`` is an expression over the keys.
    """

    def explode_chunk_indices(
        first: str, last: str, chunk_size: str, dim_size: str
    ) -> str:
        low = f"greatest({first} - {halo}, 0)"
        high = f"least({last} + {halo}, {dim_size} - 1)"
        return f"explode(sequence(int({low} DIV {chunk_size}), int({high} DIV {chunk_size})))"

    run_slices = (
        runs.selectExpr("*", f"{height} AS height", f"{width} AS width")
        .selectExpr(
            "*", f"{explode_chunk_indices('iy', 'iy', 'height', 'ny')} AS chunk_y"
        )
        .selectExpr(
            "*",
            f"{explode_chunk_indices('ix', 'ix + array_size(run) - 1', 'width', 'nx')} AS chunk_x",
        )
        .selectExpr(
            "*",
            *_block_extent(halo),
            "greatest(ix, x0) AS first_column",
            f"(bigint({plane}) * n_rows + iy - y0) * n_cols + first_column - x0 AS start",
            "slice(run, int(first_column - ix + 1), int(x0 + n_cols - first_column)) AS part",
        )
    )
    return (
        filter_without_pushdown(run_slices, "array_max(part) IS NOT NULL")
        .groupBy(*keys, *BLOCK_COLUMNS)
        .agg(*exprs(_SORTED_PIECES_AGG))
        .selectExpr(
            *keys,
            *BLOCK_COLUMNS,
            f"{_concat_with_null_padding(f'bigint({n_planes}) * n_rows * n_cols')} AS cells",
        )
    )


def rechunk_grids(
    stores: DataFrame, tiles: DataFrame, spec: ChunkSpec = OPTIMAL_SPEC
) -> DataFrame:
    """Rechunk every moment of every gridded store. Edge chunks may be smaller, and empty cells are null."""
    height = spec.size("y", "ny", "chunk_ny")
    width = spec.size("x", "nx", "chunk_nx")
    return assemble_blocks(
        split_tiles_into_runs(stores, tiles), ["store_id", "moment"], height, width
    )


def compute_grid_layout(
    stores: DataFrame, tiles: DataFrame, spec: ChunkSpec = OPTIMAL_SPEC
) -> DataFrame:
    """Compute the y and x chunk lengths under ``spec`` for each gridded store and stored moment."""
    moments = tiles.select("store_id", "moment").distinct()
    return moments.join(filter_gridded_stores(stores), "store_id").selectExpr(
        "store_id",
        "moment",
        f"{chunk_lengths('ny', spec.size('y', 'ny', 'chunk_ny'))} AS y_chunks",
        f"{chunk_lengths('nx', spec.size('x', 'nx', 'chunk_nx'))} AS x_chunks",
    )


def _with_block_columns(cells: DataFrame, grid: Grid, spec: ChunkSpec) -> DataFrame:
    """Add ``BLOCK_COLUMNS`` and ``start``, each cell's row-major offset within its block."""
    return (
        cells.selectExpr(
            "*",
            *grid.columns(),
            f"{spec.size('y', 'ny')} AS height",
            f"{spec.size('x', 'nx')} AS width",
        )
        .selectExpr(
            "*",
            "int(iy DIV height) AS chunk_y",
            "int(ix DIV width) AS chunk_x",
            *_block_extent(),
        )
        .selectExpr("*", "bigint(iy - y0) * n_cols + ix - x0 AS start")
    )


def pack_cells(
    cells: DataFrame,
    keys: Sequence[str],
    moments: Sequence[str],
    grid: Grid,
    spec: ChunkSpec,
) -> DataFrame:
    """Pack cells with one column per moment into the block format of ``rechunk_grids``."""
    return (
        _with_block_columns(cells, grid, spec)
        .selectExpr("*", f"array(struct({', '.join(moments)})) AS part")
        .groupBy(*keys, *BLOCK_COLUMNS)
        .agg(
            *exprs(
                _SORTED_PIECES_AGG,
                *(f"count({moment}) AS {moment}_count" for moment in moments),
            )
        )
        .selectExpr(
            "*", f"{_concat_with_null_padding('bigint(n_rows) * n_cols')} AS block"
        )
        .selectExpr(
            *keys,
            *BLOCK_COLUMNS,
            unpivot_moments(moments, cells="block.{}", n_filled="{}_count"),
        )
        .where("n_filled > 0")
        .select(*keys, "moment", *BLOCK_COLUMNS, "cells")
    )


def assign_time_steps(stores: DataFrame, spec: ChunkSpec) -> DataFrame:
    """Keep the latest gridded store per station and time, and assign its position and time chunk in its series.

    A series consists of a station's stores on the same grid.
    """
    latest = limit_per_key(
        filter_gridded_stores(stores),
        ["station", "volume_ts"],
        ["written_at DESC", "store_id DESC"],
        1,
    )
    steps = with_running_count(latest, SERIES_KEY, ["volume_ts"]).selectExpr(
        "*",
        f"{spec.size('time', 'group_size', '1')} AS depth",
        "int((position - 1) DIV depth) AS chunk_t",
        "(position - 1) % depth AS plane",
    )
    series_starts = steps.where("position = 1").selectExpr(
        *SERIES_KEY, "volume_ts AS series_start"
    )
    chunk_window = "PARTITION BY station, series_start, chunk_t"
    return steps.join(series_starts, list(SERIES_KEY)).selectExpr(
        "*", f"sort_array(collect_list(volume_ts) OVER ({chunk_window})) AS step_times"
    )


def rechunk_series(
    steps: DataFrame, tiles: DataFrame, spec: ChunkSpec, moment: str = "DBZH"
) -> DataFrame:
    """Rechunk one moment into (time, y, x) blocks. ``steps`` is the output of ``assign_time_steps``."""
    runs = split_tiles_into_runs(steps, tiles.where(tiles.moment == moment))
    keys = ["station", "series_start", "chunk_t", "step_times"]
    height = spec.size("y", "ny")
    width = spec.size("x", "nx")
    return assemble_blocks(
        runs, keys, height, width, plane="plane", n_planes="array_size(step_times)"
    )


def compute_sweep_layout(
    rays: DataFrame, spec: ChunkSpec = OPTIMAL_SPEC, current_azimuth_size: int = 1
) -> DataFrame:
    """Compute each sweep's shape, and its chunk size and chunk lengths along azimuth and range.

    An azimuth chunk size of 'auto' resolves to ``current_azimuth_size``.
    """
    return compute_sweep_shapes(rays).selectExpr(
        "*",
        f"{spec.size('azimuth', 'n_rays', str(current_azimuth_size))} AS azimuth_size",
        f"{spec.size('range', 'max_gates')} AS range_size",
        f"{chunk_lengths('n_rays', 'azimuth_size')} AS azimuth_chunks",
        f"{chunk_lengths('max_gates', 'range_size')} AS range_chunks",
    )


def unpivot_layout(layout: DataFrame) -> DataFrame:
    """Unpivot the output of ``compute_sweep_layout`` to one row per sweep and non-empty dimension."""
    return layout.selectExpr(
        "sweep_id",
        """stack(2, 'azimuth', int(n_rays), azimuth_size, azimuth_chunks, 'range', max_gates, range_size, range_chunks)
           AS (dim_name, dim_size, chunk_size, chunk_lengths)""",
    ).where("dim_size > 0")


def compute_ray_order(rays: DataFrame) -> DataFrame:
    """Compute ``matrix_row``, each ray's zero-based dense rank within its sweep. Missing rays leave no gaps."""
    ranked_rays = with_running_count(
        rays.select(*RAY_KEY).distinct(),
        ["sweep_id"],
        ["ray_idx"],
        section="shiftright(ray_idx, 16)",
    )
    return ranked_rays.selectExpr(*RAY_KEY, "position - 1 AS matrix_row")


def rechunk_sweeps(
    rays: DataFrame,
    ray_order: DataFrame,
    layout: DataFrame,
    passthrough_columns: Sequence[str] = (),
    max_gates: int = MAX_GATES_PER_TASK,
) -> DataFrame:
    """Rechunk each sweep's moments into (azimuth, range) blocks of raw readings.

    ``ray_order`` and ``layout`` are the outputs of ``compute_ray_order`` and ``compute_sweep_layout``.
    ``passthrough_columns`` lists layout columns to include in the output. Sweeps with at most ``max_gates`` gates
    are shuffled once. Larger sweeps are shuffled by ray and then by block, so no task holds an entire sweep.
    """
    layout = layout.where("max_gates > 0")
    layout_columns = ["sweep_id", *passthrough_columns]
    sweep_sizes = disable_broadcast(rays.groupBy("sweep_id").count()).join(
        layout, "sweep_id"
    )
    large_sweeps = materialize(
        sweep_sizes.where(f"count * max_gates > {max_gates}").select("sweep_id")
    )
    if large_sweeps.isEmpty():
        return _rechunk_by_sweep(rays, layout, layout_columns)
    small_sweep_blocks = _rechunk_by_sweep(
        rays.join(large_sweeps, "sweep_id", "left_anti"), layout, layout_columns
    )
    large_sweep_blocks = _rechunk_by_ray(
        of_sweeps(rays, large_sweeps), of_sweeps(ray_order, large_sweeps), layout
    )
    return small_sweep_blocks.unionByName(
        large_sweep_blocks.join(
            disable_broadcast(layout.select(*layout_columns)), "sweep_id"
        )
    )


def _rechunk_by_sweep(
    rays: DataFrame, layout: DataFrame, layout_columns: Sequence[str]
) -> DataFrame:
    moments = get_moment_columns(rays.columns)
    schema = StructType(
        [
            *layout.select(*layout_columns).schema,
            *StructType.fromDDL(_SWEEP_BLOCK_SCHEMA),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def rechunk_group(sweep_rays: pa.Table, sweep_layout: pa.Table) -> pa.Table:
        if not (len(sweep_rays) and len(sweep_layout)):
            return arrow_schema.empty_table()
        (layout_row,) = sweep_layout.to_pylist()
        blocks = _build_sweep_blocks(
            sweep_rays,
            layout_row,
            [moment for moment in moments if layout_row[f"has_{moment}"]],
        )
        return pa.table(
            blocks
            | {
                name: [layout_row[name]] * len(blocks["moment"])
                for name in layout_columns
            },
            arrow_schema,
        )

    partitioned_rays = repartition_by_sweep(rays.select(*RAY_KEY, *moments))
    grouped_rays, grouped_layout = (
        df.toDF(*df.columns).groupBy("sweep_id") for df in (partitioned_rays, layout)
    )
    return grouped_rays.cogroup(grouped_layout).applyInArrow(rechunk_group, schema)


def _build_sweep_blocks(
    rays: pa.Table, layout_row: dict, moments: Sequence[str]
) -> dict:
    """Build one sweep's blocks as a dict of columns, given its layout row and the moments it contains."""
    _, unique_indices = np.unique(rays["ray_idx"].to_numpy(), return_index=True)
    n_gates = layout_row["max_gates"]
    height = layout_row["azimuth_size"]
    width = layout_row["range_size"]
    n_range_chunks = (n_gates - 1) // width + 1
    block_ids = (
        np.arange(len(unique_indices))[:, None] // height * n_range_chunks
        + np.arange(n_gates) // width
    ).ravel()
    row, gate = np.divmod(block_ids.argsort(kind="stable"), n_gates)

    def gather_readings(moment: str) -> pa.Array:
        list_array = rays[moment].combine_chunks()
        ray_offsets = list_array.offsets.to_numpy()
        value_indices = ray_offsets[unique_indices][row] + gate
        return list_array.values.take(
            pa.array(
                value_indices,
                mask=value_indices >= ray_offsets[unique_indices + 1][row],
            )
        )

    block_sizes = np.bincount(block_ids)
    azimuth_chunk, range_chunk = np.divmod(
        np.tile(np.arange(len(block_sizes)), len(moments)), n_range_chunks
    )
    block_offsets = np.append(0, np.tile(block_sizes, len(moments)).cumsum())
    return {
        "moment": [name for name in map(moment_name, moments) for _ in block_sizes],
        "azimuth_chunk": azimuth_chunk,
        "range_chunk": range_chunk,
        "n_rays": np.minimum(height, len(unique_indices) - azimuth_chunk * height),
        "n_gates": np.minimum(width, n_gates - range_chunk * width),
        "readings": pa.ListArray.from_arrays(
            block_offsets, pa.concat_arrays(list(map(gather_readings, moments)))
        ),
    }


def _rechunk_by_ray(
    rays: DataFrame, ray_order: DataFrame, layout: DataFrame
) -> DataFrame:
    ray_positions = disable_broadcast(
        disable_broadcast(ray_order).join(layout, "sweep_id")
    )
    moments = get_moment_columns(rays.columns)

    def block_row_expr(moment: str) -> str:
        sliced = f"slice({moment}, first_gate + 1, width)"
        padded = f"slice(concat(coalesce({sliced}, array()), array_repeat(double(NULL), width)), 1, width)"
        is_full_width = f"array_size({moment}) >= first_gate + width"
        return f"CASE WHEN {is_full_width} THEN {sliced} WHEN has_{moment} THEN {padded} END AS {moment}"

    block_key = ["sweep_id", "azimuth_chunk", "range_chunk"]
    return (
        deduplicate_rays(rays)
        .join(
            ray_positions.selectExpr(
                "*", "int(matrix_row DIV azimuth_size) AS azimuth_chunk"
            ),
            list(RAY_KEY),
        )
        .selectExpr(
            "*",
            "explode(sequence(0, int((max_gates - 1) DIV range_size))) AS range_chunk",
        )
        .selectExpr(
            "*",
            "range_chunk * range_size AS first_gate",
            "least(range_size, max_gates - first_gate) AS width",
        )
        .selectExpr(
            *block_key,
            "width",
            f"struct(ray_idx, {', '.join(map(block_row_expr, moments))}) AS line",
        )
        .groupBy(*block_key, "width")
        .agg(
            *exprs("sort_array(collect_list(line)) AS lines", "int(count(*)) AS n_rays")
        )
        .selectExpr("*", unpivot_moments(moments, readings="flatten(lines.{})"))
        .where("readings IS NOT NULL")
        .selectExpr(
            "sweep_id",
            "moment",
            "azimuth_chunk",
            "range_chunk",
            "n_rays",
            "width AS n_gates",
            "readings",
        )
    )
