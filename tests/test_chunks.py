"""Exact round-trip tests for rechunking with non-default chunk specs and for the array export."""

from __future__ import annotations

import json
from pathlib import Path

import numpy as np
import pytest

from polargrid.operators import rechunk
from polargrid.operators.chunk_specs import OPTIMAL_SPEC, ChunkSpec
from polargrid.queries import chunks, sql
from polargrid.sinks.array_store import export_arrays, read_moment_chunks, read_index
from tests import brute_force
from tests.compare import run_sql


@pytest.fixture(scope="module")
def filled(odd_folder) -> dict[tuple, float]:
    cells = run_sql(sql.build_statement("filled_cells"), odd_folder).to_pylist()
    return {
        (cell["store_id"], cell["moment"], cell["iy"], cell["ix"]): cell["value"]
        for cell in cells
    }


@pytest.mark.parametrize(
    "text, expected",
    [
        (None, ChunkSpec("auto")),
        ("12", ChunkSpec("time", {"time": 12})),
        ("range:500", ChunkSpec("listed", {"range": 500})),
        ("x:25, y : 20,x:40,fast", ChunkSpec("listed", {"y": 20, "x": 40})),
        ("y:0,x:4", ChunkSpec("invalid")),
        ("it's quick", ChunkSpec("fallback", {"time": 1})),
    ],
)
def test_parses_chunk_specs(spark, text, expected):
    assert ChunkSpec.parse(spark, text) == expected


def test_optimal_chunk_sizes(spark):
    cases = [
        ("x", 100),
        ("x", 101),
        ("range", 1000),
        ("range", 1001),
        ("time", 4),
        ("time", 50),
    ]
    sizes = (
        spark.range(1)
        .selectExpr(
            *(OPTIMAL_SPEC.size(dimension, str(extent)) for dimension, extent in cases)
        )
        .first()
    )
    assert list(sizes) == [100, 50, 500, 500, 4, 10]


@pytest.mark.parametrize(
    "text, first_shape",
    [("auto", (4, 5)), ("x:0", (4, 5)), ("y:3,x:7", (3, 7)), ("10", (11, 13))],
)
def test_rechunked_grids_contain_each_filled_cell_once(
    spark, odd, filled, text, first_shape
):
    blocks = sorted(
        rechunk.rechunk_grids(
            odd.stores, odd.tiles, ChunkSpec.parse(spark, text)
        ).collect()
    )
    cells = [
        (
            (
                block.store_id,
                block.moment,
                block.y0 + offset // block.n_cols,
                block.x0 + offset % block.n_cols,
            ),
            value,
        )
        for block in blocks
        for offset, value in enumerate(block.cells)
        if value is not None
    ]
    assert sorted(cells) == sorted(filled.items())
    assert (blocks[0].n_rows, blocks[0].n_cols) == first_shape


@pytest.mark.parametrize("text", ["auto", "azimuth:7,range:5"])
def test_sweep_blocks_reassemble_into_original_rays(spark, odd, odd_rows, text):
    layout = rechunk.compute_sweep_layout(odd.rays, ChunkSpec.parse(spark, text))
    blocks = rechunk.rechunk_sweeps(
        odd.rays, rechunk.compute_ray_order(odd.rays), layout
    ).filter("sweep_id = 8 AND moment = 'DBZH'")
    bands = {}
    for block in sorted(blocks.collect()):
        bands.setdefault(block.azimuth_chunk, []).append(
            np.array(block.readings, object).reshape(block.n_rays, -1)
        )
    rays = [
        ray["dbzh"] or []
        for ray in brute_force.deduplicate_rays(odd_rows["radar_rays"])
        if ray["sweep_id"] == 8
    ]
    assert repr(np.block(list(bands.values())).tolist()) == repr(
        [ray + [None] * (19 - len(ray)) for ray in rays]
    )


def test_exported_files_contain_exactly_the_filled_cells(spark, odd_folder, filled):
    exported = {}
    for row in chunks.export_array_store(spark, odd_folder).collect():
        file = Path(row.file_path.removeprefix("file:"))
        array_dir, store_dir = file.parents[2], file.parents[3]
        metadata = json.loads((array_dir / "zarr.json").read_text())
        height, width = metadata["chunk_grid"]["configuration"]["chunk_shape"]
        values = np.fromfile(file, "<f8")
        offsets = np.flatnonzero(~np.isnan(values))
        assert (row.n_bytes, row.n_filled, row.first_filled) == (
            8 * height * width,
            len(offsets),
            offsets[0],
        )
        assert row.max_value == values[offsets].max() and store_dir.name == str(
            row.store_id
        )
        assert [
            len(np.fromfile(store_dir / axis / "c" / "0")) for axis in ("lat", "lon")
        ] == metadata["shape"]
        for offset in offsets:
            cell = (
                row.chunk_y * height + offset // width,
                row.chunk_x * width + offset % width,
            )
            exported[(row.store_id, row.moment, *cell)] = values[offset]
    assert exported == filled


def test_reexported_store_has_no_stale_chunks(spark, odd, tmp_path):
    export_arrays(odd.stores.filter("store_id IN (16, 17)"), odd.tiles, str(tmp_path))
    export_arrays(
        odd.stores.filter("store_id = 16"),
        odd.tiles.filter("tile_y = 0"),
        str(tmp_path),
    )
    actual = (
        read_moment_chunks(read_index(spark, str(tmp_path)))
        .select("store_id", "chunk_y")
        .distinct()
        .collect()
    )
    assert sorted(map(tuple, actual)) == [(16, 0), (17, 0)]
