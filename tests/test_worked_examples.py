"""Query tests on small inputs with hand-computed expected results. The malformed keys are synthetic."""

from __future__ import annotations

import math

import pytest

from polargrid.plans import catalog, repack, reports, scan_grids
from polargrid.plans.quality_records import save_quality_report
from polargrid.queries import all_queries
from polargrid.sources.tables import RadarTables
from tests.odd_network import at_minute, key, write_tables


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a query on only the given rows and collects the named columns as sorted tuples."""

    def run_query(query_name: str, columns: str, **tables: list[dict]) -> list[tuple]:
        result = all_queries()[query_name](spark, write_tables(tmp_path, tables))
        return sorted(map(tuple, result.select(*columns.split()).collect()))

    return run_query


def make_ray(sweep_id: int, ray_idx: int = 0, **moments) -> dict:
    return {
        "sweep_id": sweep_id,
        "ray_idx": ray_idx,
        "station": "KAAA",
        "azimuth": 0.0,
        **moments,
    }


def make_volume(volume_id: int, station: str, minutes: int = 0) -> dict:
    volume_ts = at_minute(minutes)
    return {
        "volume_id": volume_id,
        "station": station,
        "volume_ts": volume_ts,
        "object_key": key(station, volume_ts),
    }


def test_bounds_are_inclusive_and_ignore_missing_values(run):
    rays = [
        make_ray(1, dbzh=[-40, 70, None, math.nan], rhohv=[0, 1, -33], zdr=[-5, 8]),
        make_ray(2, dbzh=[70.001], rhohv=[-0.001], zdr=[math.inf]),
        make_ray(3, dbzh=[]),
    ]
    assert run(
        "qc_bounds", "sweep_id dbzh_bounds rhohv_bounds zdr_bounds", radar_rays=rays
    ) == [
        (1, True, True, True),
        (2, False, False, False),
        (3, True, None, None),
    ]


def test_coverage_is_relative_to_reflectivity_gate_count_and_can_exceed_one(run):
    rays = [make_ray(1, dbzh=[5, -33, math.nan], zdr=[1] * 5)] * 2 + [
        make_ray(1, 1, dbzh=[None], zdr=[2]),
        make_ray(2, zdr=[1]),
    ]
    assert run(
        "qc_coverage",
        "sweep_id dbzh_coverage zdr_coverage rhohv_coverage",
        radar_rays=rays,
    ) == [
        (1, 0.25, 1.5, None),
        (2, None, None, None),
    ]


def test_high_correlation_threshold_is_exclusive(run):
    rays = [
        make_ray(1, rhohv=[0.9, 1.0, -33, math.nan]),
        make_ray(1, 1, rhohv=[0.6, 0.5]),
        make_ray(2, rhohv=[-33]),
    ]
    assert run(
        "qc_signal",
        "sweep_id mean_correlation high_correlation_fraction",
        radar_rays=rays,
    ) == [
        (1, pytest.approx(0.75), 0.25),
        (2, None, None),
    ]


def test_backfill_selects_unprocessed_failed_and_stale_objects(run):
    listing = [
        {
            "object_key": key("KAAA", at_minute(i)),
            "size_bytes": 1,
            "last_modified": at_minute(50),
        }
        for i in range(4)
    ]
    write_attempts = [
        (1, 60, "disk full"),
        (2, 40, None),
        (3, 60, None),
        (3, 70, "disk full"),
    ]
    stores = [
        {
            "store_id": i,
            "station": "KAAA",
            "volume_ts": at_minute(volume_minute),
            "written_at": at_minute(write_minute),
            "error_text": error,
        }
        for i, (volume_minute, write_minute, error) in enumerate(write_attempts)
    ]
    backfill_plan = run(
        "plan_backfill",
        "object_key reason",
        archive_objects=listing,
        grid_stores=stores,
    )
    assert backfill_plan == [
        (key("KAAA", at_minute(i)), reason)
        for i, reason in enumerate(["never", "failed", "stale"])
    ]


def test_counts_stations_by_best_output(run):
    write_attempts = [
        ("KAAA", "cartesian", None),
        ("KAAA", None, None),
        ("KBBB", "polar", None),
        ("KCCC", "cartesian", "full"),
    ]
    stores = [
        {
            "store_id": i,
            "station": station,
            "volume_ts": at_minute(i),
            "coordinate_system": coord_system,
            "error_text": error,
        }
        for i, (station, coord_system, error) in enumerate(write_attempts)
    ]
    volumes = [
        make_volume(i, station)
        for i, station in enumerate(["KAAA", "KAAA", "KDDD", "KEEE"])
    ]
    counts = dict(
        run("classify_outputs", "*", grid_stores=stores, radar_volumes=volumes)
    )
    assert counts == {
        "transformed": 1,
        "metadata_only": 1,
        "total_processed": 2,
        "original": 3,
    }


def test_coverage_report_matches_expected_text(spark, tmp_path):
    tables = {
        "radar_volumes": [make_volume(1, "KAAA")],
        "radar_sweeps": [
            {
                "sweep_id": 7,
                "volume_id": 1,
                "group_name": "sweep_0",
                "range_m": [0.0, 1.0, 2.0, 3.0],
            }
        ],
        "radar_rays": [make_ray(7, dbzh=[5, -33, -33, -33], zdr=[-33, 1])],
    }
    reports.report_coverage_loss(
        RadarTables(spark, write_tables(tmp_path, tables)), f"{tmp_path}/out"
    )
    # The gate at the antenna fills the four surrounding cells, out of 6400 in the grid.
    assert "".join(
        file.read_text() for file in sorted(tmp_path.glob("out/report/*.txt"))
    ).splitlines() == [
        "sweep 7 DBZH   polar  25.0%  thinned   0.1%  fitted   0.0%  thinning loses 400.0x, fitting gains 0.0x",
        "sweep 7 ZDR    polar  50.0%  thinned   0.0%  fitted   0.0%  thinning leaves nothing",
    ]


def test_rechunking_writes_chunk_layouts(spark, frame, tmp_path):
    def read_sorted_rows(table: str, columns: str) -> list[tuple]:
        return sorted(
            spark.read.parquet(f"{tmp_path}/{table}").select(*columns.split()).collect()
        )

    rays = frame("radar_rays", [make_ray(1, n, dbzh=[1] * n) for n in (2, 5, 5, 7)])
    repack.save_sweep_blocks(rays, f"{tmp_path}/sweeps", "azimuth:2,range:3")
    assert read_sorted_rows("sweeps/layout", "azimuth_chunks range_chunks") == [
        ([2, 1], [3, 3, 1])
    ]
    assert read_sorted_rows("sweeps/ray_order", "ray_idx matrix_row") == [
        (2, 0),
        (5, 1),
        (7, 2),
    ]

    grid_spec = {
        "ny": 5,
        "nx": 4,
        "chunk_ny": 5,
        "chunk_nx": 4,
        "lat_min": 0,
        "lat_max": 1,
        "lon_min": 0,
        "lon_max": 1,
    }
    base_store = grid_spec | {"station": "KAAA", "coordinate_system": "cartesian"}
    stores = frame(
        "grid_stores",
        [base_store | {"store_id": i, "volume_ts": at_minute(-i)} for i in range(3)],
    )
    tiles = frame(
        "grid_tiles",
        [{"store_id": 0, "moment": "DBZH", "tile_y": 0, "tile_x": 0, "cells": [1.0]}],
    )
    repack.save_grid_chunks(stores, tiles, f"{tmp_path}/grids", "y:2,x:9")
    assert read_sorted_rows("grids/layout", "y_chunks x_chunks") == [([2, 2, 1], [4])]
    repack.save_time_blocks(stores, tiles, f"{tmp_path}/series", "2")
    assert read_sorted_rows("series/steps", "store_id chunk_t plane") == [
        (0, 1, 0),
        (1, 0, 1),
        (2, 0, 0),
    ]


def test_reruns_overwrite_previous_output(spark, odd, odd_folder, tmp_path):
    filtered_tables = RadarTables(
        spark,
        odd_folder,
        radar_volumes=odd.volumes.filter("volume_id = 4"),
        archive_objects=odd.listing.filter(
            f"object_key = '{key('KBBB', at_minute(3))}'"
        ),
    )
    for tables in (odd, filtered_tables):
        catalog_entries = catalog.ingest_listing(tables.listing, f"{tmp_path}/catalog")
        quality_records = save_quality_report(tables, f"{tmp_path}/report")
        scan_grids.regrid_fitted(tables, f"{tmp_path}/fitted")
    assert [row.station for row in catalog_entries.collect()] == ["KBBB"]
    assert {row.file_info.volume_ts for row in quality_records.collect()} == {
        at_minute(3)
    }
    for table_name in ("grids", "cells"):
        assert spark.read.parquet(f"{tmp_path}/fitted/{table_name}").select(
            "sweep_id"
        ).distinct().collect() == [(13,)]
