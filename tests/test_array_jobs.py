"""Tests for jobs that write array stores. All raw files, including the corrupt ones, are synthetic."""

from __future__ import annotations

import json
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from polargrid.plans.model_input import describe_chunks, prepare_model_input
from polargrid.queries import sql
from polargrid.sources.tables import RadarTables
from tests import brute_force
from tests.compare import run_sql
from tests.odd_network import at_minute, key


def to_local_path(location: str) -> Path:
    return Path(location.removeprefix("file:"))


def read_attributes(folder: Path) -> dict:
    return json.loads((folder / "zarr.json").read_text())["attributes"]


def read_full_array(folder: Path) -> np.ndarray:
    metadata = json.loads((folder / "zarr.json").read_text())
    chunk_shape = metadata["chunk_grid"]["configuration"]["chunk_shape"]
    padded = np.full(np.add(metadata["shape"], chunk_shape), np.nan)
    for file in filter(Path.is_file, (folder / "c").rglob("*")):
        offset = np.multiply(
            list(map(int, file.relative_to(folder / "c").parts)), chunk_shape
        )
        content = pa.decompress(file.read_bytes(), 8 * np.prod(chunk_shape), "zstd")
        padded[tuple(map(slice, offset, offset + chunk_shape))] = np.frombuffer(
            content
        ).reshape(chunk_shape)
    return padded[tuple(map(slice, metadata["shape"]))]


def test_model_input_stacks_all_volumes_and_rerun_has_no_stale_data(
    spark, odd, odd_folder, odd_rows, tmp_path
):
    stores = prepare_model_input(odd, str(tmp_path), chunk_spec="time:2,y:55,x:45")
    chunks = describe_chunks(stores).collect()
    cells = run_sql(sql.build_statement("regrid_volume_levels"), odd_folder)
    for station, store in stores.collect():
        volumes = [
            volume
            for volume in odd_rows["radar_volumes"]
            if volume["station"] == station
        ]
        volumes.sort(key=lambda volume: (volume["volume_ts"], volume["volume_id"]))
        time_steps = {volume["volume_id"]: step for step, volume in enumerate(volumes)}
        expected = np.full((len(time_steps), 10, 100, 100), np.nan)
        for cell in cells.to_pylist():
            if cell["volume_id"] in time_steps:
                expected[
                    time_steps[cell["volume_id"]], cell["iz"], cell["iy"], cell["ix"]
                ] = cell["dbzh"]
        np.testing.assert_array_equal(
            read_full_array(to_local_path(store) / "DBZH"), expected
        )
        times = (
            np.array(
                [volume["volume_ts"] for volume in volumes], "datetime64[us]"
            ).astype(float)
            / 1000
        )
        np.testing.assert_array_equal(
            read_full_array(to_local_path(store) / "time"), times
        )
        attrs = read_attributes(to_local_path(store))
        assert (attrs["latitude"], attrs["longitude"]) == brute_force.get_site_location(
            odd_rows, station
        )

        station_chunks = [row for row in chunks if row.station == station]
        assert (
            sum(sum(row.step_cells) for row in station_chunks)
            == np.isfinite(expected).sum()
        )
        for row in station_chunks:
            expected_chunk = expected[
                2 * row.chunk_t :, :, 55 * row.chunk_y :, 45 * row.chunk_x :
            ][:2, :, :55, :45]
            assert row.source_keys == [
                volume["object_key"] for volume in volumes[2 * row.chunk_t :][:2]
            ]
            assert (
                row.step_cells
                == np.isfinite(expected_chunk).sum(axis=(1, 2, 3)).tolist()
            )
            assert (
                row.level_cells
                == np.isfinite(expected_chunk).sum(axis=(0, 2, 3)).tolist()
            )
            expected_stats = (
                len(time_steps),
                np.nanmean(expected_chunk),
                np.nanmax(expected_chunk),
            )
            assert (row.n_time_steps, row.dbzh_mean, row.dbzh_max) == pytest.approx(
                expected_stats
            )

    filtered_tables = RadarTables(
        spark, odd_folder, radar_volumes=odd.volumes.filter("volume_id = 4")
    )
    ((_, store),) = prepare_model_input(filtered_tables, str(tmp_path)).collect()
    assert (
        np.isfinite(read_full_array(to_local_path(store) / "DBZH")).sum()
        == Counter(cells["volume_id"].to_pylist())[4]
    )
