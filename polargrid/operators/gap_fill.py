"""Iteratively fill small gaps in stored grids from neighbouring cells until convergence.

Each pass propagates values by one cell. A block with a halo of n cells can therefore run n passes independently and
still be exact in its interior, so grids are shuffled only once every n passes, and only if they have not converged.
A grid that fits into a single block runs to convergence in one stage.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from polargrid.operators.rechunk import assemble_blocks
from polargrid.operators.tiles import split_tiles_into_runs
from polargrid.session import materialize

MIN_NEIGHBOURS = 5
BLOCK_SIZE = 192
HALO_SIZE = 32

_GRID_KEY = ("store_id", "ny", "nx")
_RUN_SCHEMA = "store_id bigint, ny int, nx int, iy int, ix int, run array<double>, passes array<int>, may_go_on boolean"


def fill_gaps(
    stores: DataFrame,
    tiles: DataFrame,
    block_side: int = BLOCK_SIZE,
    margin: int = HALO_SIZE,
) -> DataFrame:
    """Fill each empty reflectivity cell that has at least five non-empty neighbours with their mean.

    Return only the newly filled cells, with the pass that filled each one as ``fill_round``.
    """
    runs = split_tiles_into_runs(stores, tiles.where("moment = 'DBZH'"))
    stages = []
    for passes_done in itertools.count(0, margin):
        blocks = assemble_blocks(
            runs, _GRID_KEY, str(block_side), str(block_side), halo=margin
        )
        fill_fn = partial(
            _fill_blocks, block_side=block_side, margin=margin, passes_done=passes_done
        )
        stages.append(materialize(blocks.mapInArrow(fill_fn, _RUN_SCHEMA)))
        unconverged_stores = stages[-1].where("may_go_on").select("store_id")
        if unconverged_stores.isEmpty():
            break
        runs = stages[-1].join(unconverged_stores.distinct(), "store_id", "left_semi")
    return (
        reduce(DataFrame.union, stages)
        .selectExpr("*", "posexplode(passes) AS (place, fill_round)")
        .where("fill_round > 0")
        .selectExpr(
            "store_id", "iy", "ix + place AS ix", "fill_round", "run[place] AS dbzh"
        )
    )


def _neighbourhood_sum(values: np.ndarray) -> np.ndarray:
    padded = np.zeros(np.add(values.shape, 2))
    padded[1:-1, 1:-1] = values
    vertical_sums = padded[:-2] + padded[1:-1] + padded[2:]
    return vertical_sums[:, :-2] + vertical_sums[:, 1:-1] + vertical_sums[:, 2:]


def _fill_iteratively(
    values: np.ndarray, max_passes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the filled values and the pass number that filled each cell, or 0 if no pass did."""
    has_value = ~np.isnan(values)
    values, fill_passes = np.where(has_value, values, 0), np.zeros(
        values.shape, dtype=np.int32
    )
    for pass_number in range(1, max_passes + 1):
        neighbour_counts = _neighbourhood_sum(has_value)
        is_fillable = ~has_value & (neighbour_counts >= MIN_NEIGHBOURS)
        if not is_fillable.any():
            break
        values[is_fillable] = (
            _neighbourhood_sum(values)[is_fillable] / neighbour_counts[is_fillable]
        )
        fill_passes[is_fillable] = pass_number
        has_value |= is_fillable
    return np.where(has_value, values, np.nan), fill_passes


def _fill_blocks(
    batches: Iterator[pa.RecordBatch], block_side: int, margin: int, passes_done: int
) -> Iterator[pa.RecordBatch]:
    """Fill each block and yield its rows without the halo. Single-block grids yield only the rows that changed."""
    for batch in batches:
        for block_idx, block in enumerate(batch.drop_columns("cells").to_pylist()):
            cells = batch["cells"][block_idx].values.to_numpy(zero_copy_only=False)
            is_single_block = max(block["ny"], block["nx"]) <= block_side
            values, fill_passes = _fill_iteratively(
                cells.reshape(block["n_rows"], block["n_cols"]),
                len(cells) if is_single_block else margin,
            )
            top, left = (
                block["chunk_y"] * block_side - block["y0"],
                block["chunk_x"] * block_side - block["x0"],
            )
            values, fill_passes = (
                matrix[top : top + block_side, left : left + block_side]
                for matrix in (values, fill_passes)
            )
            row_indices = np.flatnonzero(
                fill_passes.any(axis=1) | (not is_single_block)
            )
            runs = batch.select(_GRID_KEY).take(np.full(len(row_indices), block_idx))
            for name, column in {
                "iy": pa.array(row_indices + top + block["y0"], pa.int32()),
                "ix": pa.array([left + block["x0"]] * len(row_indices), pa.int32()),
                "run": _to_list_array(values[row_indices]),
                "passes": _to_list_array(
                    np.where(fill_passes, fill_passes + passes_done, 0)[row_indices]
                ),
                "may_go_on": pa.array(
                    (fill_passes[row_indices] == margin).any(axis=1)
                    & (not is_single_block)
                ),
            }.items():
                runs = runs.append_column(name, column)
            yield runs


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row, mapping NaN to null."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))
