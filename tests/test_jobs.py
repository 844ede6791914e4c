"""Tests for batch job outputs, dry runs, reruns and failure handling."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from polargrid.functions.geometry import Grid
from polargrid.plans import archive_batch, catalog, reports, scan_grids
from polargrid.plans.daily_regrid import DailyRegrid
from polargrid.plans.quality_records import save_quality_report
from polargrid.plans.request_to_grid import grid_requested_files
from polargrid.plans.site_store import build_site_store
from polargrid.queries import sql
from polargrid.sinks.output_table import OutputTable
from polargrid.sources.tables import RadarTables
from tests.compare import assert_same_rows, run_sql
from tests.odd_network import at_minute, key


def read_json_records(folder: Path) -> list[dict]:
    def reject_constant(constant):
        raise AssertionError(f"{constant} is not standard JSON")

    lines = (
        line
        for file in sorted(folder.rglob("*.json"))
        for line in file.read_text().splitlines()
    )
    return [json.loads(line, parse_constant=reject_constant) for line in lines]


def inject_write_failures(monkeypatch, **conditions: str) -> None:
    """Make writes to each named table fail if any row matches that table's SQL condition."""
    original_write = OutputTable._write

    def failing_write(table, df, mode):
        condition = conditions.get(Path(table.path).name, "false")
        original_write(
            table,
            df.filter(f"assert_true(NOT ({condition}), 'disk full') IS NULL"),
            mode,
        )

    monkeypatch.setattr(OutputTable, "_write", failing_write)


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    return {file: file.stat().st_mtime_ns for file in folder.rglob("*")}


def test_write_failure_is_recorded_and_isolated_to_its_file(spark, odd, tmp_path):
    request = spark.sql(
        """SELECT 1L AS request_id, array('KBBB', 'KCCC', 'KAAA') AS stations,
                  TIMESTAMP_NTZ '2024-11-01 00:00' AS start_ts, TIMESTAMP_NTZ '2024-11-01 23:00' AS end_ts"""
    )
    baseline = grid_requested_files(
        odd, f"{tmp_path}/sound", max_files=50, requests=request
    ).collect()
    assert {row.status for row in baseline} == {
        "minimal",
        "skipped",
        "polar",
        "cartesian",
    }
    (target,) = [row for row in baseline if row.object_key == key("KAAA", at_minute(1))]
    assert (
        spark.read.parquet(target.output_path)
        .filter("moment = 'DBZH'")
        .first()
        .dbzh_cells
        == target.dbzh_cells
    )
    Path(target.output_path.removeprefix("file:").replace("/sound/", "/broken/")).mkdir(
        parents=True
    )

    broken = grid_requested_files(
        odd, f"{tmp_path}/broken", max_files=50, requests=request
    ).collect()
    outcomes = [
        {row.object_key: (row.status, row.dbzh_cells) for row in manifest}
        for manifest in (baseline, broken)
    ]
    assert outcomes[1] == outcomes[0] | {target.object_key: ("error", 0)}
    (failed,) = (
        spark.read.parquet(f"{tmp_path}/broken/records")
        .filter("error_text IS NOT NULL")
        .collect()
    )
    assert failed.output_path is None


def test_dry_runs_write_nothing_and_invalid_locations_fail_fast(odd, tmp_path):
    n_requests = odd.text_requests.distinct().count()
    assert grid_requested_files(odd, str(tmp_path), dry_run=True).count() == n_requests
    assert (
        archive_batch.run_text_requests(
            odd.text_requests, odd, str(tmp_path), dry_run=True
        ).count()
        == n_requests
    )
    assert not archive_batch.run_structured_jobs(
        odd.batch_requests, odd, str(tmp_path), dry_run=True
    ).isEmpty()
    assert not get_file_mtimes(tmp_path)
    with pytest.raises(ValueError, match="bucket"):
        grid_requested_files(odd, "s3://No_Such_Bucket/out", dry_run=True)


def test_structured_job_rerun_overwrites_only_its_own_outputs(
    spark, odd, frame, tmp_path
):
    window = {
        "submitted_at": at_minute(0),
        "start_time": "2024-11-01-00:00",
        "end_time": "2024-11-01-01:00",
    }
    first_job = window | {"job_id": 1, "stations": "KBBB"}
    second_job = window | {"job_id": 2, "stations": "KCCC,KAXX"}
    archive_batch.run_structured_jobs(
        frame("batch_requests", [first_job, second_job]), odd, str(tmp_path)
    )
    summaries = {
        record["job_id"]: record for record in read_json_records(tmp_path / "summaries")
    }
    assert summaries[1]["outputs"] == [
        f"KBBB_20241101_000300_sweep_{number}" for number in range(3)
    ]
    assert (
        summaries[2]["options"]["max_files"],
        summaries[2]["stations_processed"],
    ) == (24, ["KCCC"])
    assert sorted(
        record["error_text"] for record in read_json_records(tmp_path / "errors")
    ) == [
        "file is not decoded",
        "scan has no radar moments",
    ]

    archive_batch.run_structured_jobs(
        frame("batch_requests", [first_job | {"grid_size": 1}]), odd, str(tmp_path)
    )
    (rejected,) = read_json_records(tmp_path / "rejected")
    assert (rejected["job_id"], rejected["errors"]) == (1, ["bad_grid"])
    assert read_json_records(tmp_path / "summaries") == [summaries[2]]
    assert [
        record["file_info"]["station"]
        for record in read_json_records(tmp_path / "quality")
    ] == ["KCCC"]
    assert {
        row.job_id for row in spark.read.parquet(str(tmp_path / "grids")).collect()
    } == {2}


def test_grids_from_multiple_jobs_are_written_to_one_file(odd, frame, tmp_path):
    job = {
        "submitted_at": at_minute(0),
        "start_time": "2024-11-01-00:00",
        "end_time": "2024-11-01-01:00",
        "stations": "KBBB",
    }
    jobs = frame(
        "batch_requests",
        [job | {"job_id": job_id, "grid_size": 900} for job_id in range(8)],
    )
    saved = archive_batch.run_structured_jobs(jobs, odd, str(tmp_path))
    assert {row.job_id for row in saved.filter("dbzh_cells > 0").collect()} == set(
        range(8)
    )
    assert len(list((tmp_path / "grids").rglob("part-*.parquet"))) == 1


def test_text_batch_records_rejections_and_quality_checks_only_saved_outputs(
    odd, frame, tmp_path, monkeypatch
):
    # Synthetic request texts.
    texts = ["KBBB the last 30 hours", "KBBB 2024-02-30", "KBBB 2024-11-01 noon"]
    rows = [
        {"request_id": n, "submitted_at": at_minute(1600), "query_text": text}
        for n, text in enumerate(texts)
    ]
    monkeypatch.setattr(archive_batch, "TEXT_GRID_POINTS", 900)
    inject_write_failures(monkeypatch, grids="file_day = DATE '2024-11-02'")
    archive_batch.run_text_requests(frame("text_requests", rows), odd, str(tmp_path))
    rejections = {
        record["job_id"]: record["rejection"]
        for record in read_json_records(tmp_path / "rejected")
    }
    assert rejections == {1: "bad_time", 2: "bad_order"}
    (summary,) = [
        record
        for record in read_json_records(tmp_path / "summaries")
        if record["job_id"] == 0
    ]
    assert (
        sorted(
            record["output_id"] for record in read_json_records(tmp_path / "quality")
        )
        == summary["outputs"]
    )
    assert summary["outputs"] and not any(
        "20241102" in name for name in summary["outputs"]
    )


def test_quality_records_omit_missing_checks(odd, tmp_path):
    save_quality_report(odd, str(tmp_path))
    (record,) = [
        record
        for record in read_json_records(tmp_path)
        if record["file_info"]["station"] == "KZZZ"
    ]
    assert sorted(record) == ["dbzh_bounds", "dbzh_coverage", "file_info", "sweep_id"]


def test_rerun_does_not_duplicate_volume_records(spark, odd, tmp_path):
    catalog.save_volume_records(odd.volumes, odd.sites, str(tmp_path))
    assert (
        catalog.save_volume_records(
            odd.volumes.filter("volume_id < 3"), odd.sites, str(tmp_path)
        ).count()
        == 2
    )
    assert (
        spark.read.parquet(str(tmp_path / "volume_records")).filter("processed").count()
        == odd.volumes.count()
    )


def test_unusable_grids_are_reported(odd, tmp_path):
    catalog.audit_saved_grids(odd.stores, odd.tiles, str(tmp_path))
    assert sorted(record["store_id"] for record in read_json_records(tmp_path)) == [
        19,
        20,
        21,
        22,
        23,
        24,
    ]


def test_output_catalog_upsert_is_idempotent_and_order_independent(
    spark, odd, odd_folder, tmp_path
):
    for batch_filter in ("store_id = 13", "store_id != 13", "store_id < 15"):
        catalog.OutputCatalog(spark, str(tmp_path)).merge(
            odd.stores.filter(batch_filter)
        )
    expected = run_sql(sql.build_statement("upsert_output_catalog"), odd_folder)
    assert_same_rows(catalog.OutputCatalog(spark, str(tmp_path)).read(), expected)


def test_site_store_rebuild_overwrites_all_previous_data(
    spark, odd, odd_folder, tmp_path
):
    build_site_store(odd, str(tmp_path))
    build_site_store(
        RadarTables(
            spark, odd_folder, radar_volumes=odd.volumes.filter("volume_id = 1")
        ),
        str(tmp_path),
    )
    (attributes,) = read_json_records(tmp_path)
    assert attributes["sites_included"] == ["KAAA"]
    assert attributes["original_bytes"] == 500010 > attributes["stored_bytes"] > 0
    stored = (
        spark.read.parquet(str(tmp_path / "rays"))
        .select("station", "store_group")
        .distinct()
        .collect()
    )
    assert sorted(map(tuple, stored)) == [
        ("KAAA", f"sweep_0{number}") for number in range(7)
    ]


def test_mosaic_rerun_overwrites_only_affected_day_partitions(
    spark, odd, odd_folder, tmp_path
):
    scan_grids.save_mosaic(odd, str(tmp_path))
    next_day_mtimes = get_file_mtimes(tmp_path / "frames" / "frame_day=2024-11-02")
    rerun = scan_grids.save_mosaic(
        RadarTables(
            spark, odd_folder, radar_volumes=odd.volumes.filter("volume_id = 4")
        ),
        str(tmp_path),
    )
    assert {row.top_station for row in rerun.collect()} == {"KBBB"}
    assert (
        next_day_mtimes
        and get_file_mtimes(tmp_path / "frames" / "frame_day=2024-11-02")
        == next_day_mtimes
    )


def test_explicit_grid_overrides_grid_derived_from_sites(spark, odd, tmp_path):
    scan_grids.regrid_network(odd, str(tmp_path), Grid(5, 7, 40.0, 40.2, -96.2, -96.0))
    grids, cells = (
        spark.read.parquet(str(tmp_path / name)) for name in ("grids", "cells")
    )
    assert tuple(cells.selectExpr("max(iy)", "max(ix)").first()) == (4, 6)
    scan_grids.validate_cell_bounds(grids, cells)
    with pytest.raises(RuntimeError, match="don't fit"):
        scan_grids.validate_cell_bounds(grids, cells.withColumn("iy", cells.iy + 1))


def test_preservation_report_has_one_line_per_scan_and_moment(odd, tmp_path):
    metrics = reports.report_preservation(odd, str(tmp_path))
    lines = [
        line
        for file in sorted((tmp_path / "report").glob("*.txt"))
        for line in file.read_text().splitlines()
    ]
    assert len(lines) == metrics.count()
    assert lines[0].startswith("KAAA (40.0710, -96.1130) sweep 2 DBZH")
    assert "1.41 km apart, by adaptive_nearest" in lines[0]


def test_restart_skips_committed_days_and_overwrites_partial_writes(
    odd, odd_folder, tmp_path
):
    interrupted_job = DailyRegrid(odd, str(tmp_path))
    assert interrupted_job.run(max_days=1) == [date(2024, 10, 31)]
    interrupted_job.write_day(date(2024, 11, 1), share=0.5)
    assert interrupted_job.saved_cells().select("volume_day").distinct().count() == 1
    first_day_mtimes = get_file_mtimes(tmp_path / "cells" / "volume_day=2024-10-31")

    restarted_job = DailyRegrid(odd, str(tmp_path))
    assert restarted_job.run() == [date(2024, 11, 1), date(2024, 11, 2)]
    assert (
        get_file_mtimes(tmp_path / "cells" / "volume_day=2024-10-31")
        == first_day_mtimes
    )
    assert_same_rows(
        restarted_job.progress(),
        run_sql(sql.build_statement("restartable_regrid_job"), odd_folder),
    )

    all_mtimes = get_file_mtimes(tmp_path)
    assert (
        DailyRegrid(odd, str(tmp_path)).run() == []
        and get_file_mtimes(tmp_path) == all_mtimes
    )
