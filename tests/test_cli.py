"""Tests for the command-line interface. The request texts are synthetic."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from polargrid.cli import main
from polargrid.functions.readings import MOMENTS
from polargrid.operators.gates import pivot_moments
from polargrid.operators.tiles import unpack
from polargrid.plans.request_to_grid import read_saved_outputs
from polargrid.queries import regrid
from polargrid.sinks.array_store import read_moment_chunks, read_index
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "arguments, shown",
    [
        (
            [
                "grid",
                "--query",
                "KBBB today morning",
                "--now",
                "2024-11-01T15:00",
                "--dry-run",
            ],
            "2024-11-01 06:00:00",
        ),
        (["text-batch", "--query", "KBBB 2024-02-30", "--dry-run"], "bad_time"),
        (
            [
                "batch",
                "--stations",
                "kbbb",
                "--start",
                "2024-11-01-00:00",
                "--end",
                "2024-11-01-00:02",
                "--dry-run",
            ],
            "too_short",
        ),
        (["rechunk", "--chunks", "y:2,x:2"], "chunk_y"),
        (["local"], "location_defaulted"),
        (["query", "classify_outputs"], "metadata_only"),
    ],
    ids=lambda value: value[0] if isinstance(value, list) else "",
)
def test_commands_print_results_and_write_unless_dry_run(
    spark, odd_folder, tmp_path, capsys, arguments, shown
):
    main([*arguments, "--input", odd_folder, "--output", str(tmp_path)], spark)
    assert shown in capsys.readouterr().out
    assert any(tmp_path.iterdir()) != ("--dry-run" in arguments)


def test_grid_command_exports_regridded_scan_as_arrays(spark, odd_folder, tmp_path):
    request_args = [
        "--query",
        "KBBB the last 1 hour",
        "--now",
        "2024-11-01T01:30",
        "--chunks",
        "y:30,x:51",
        "--arrays",
    ]
    main(
        ["grid", *request_args, "--input", odd_folder, "--output", str(tmp_path)], spark
    )

    outputs = read_saved_outputs(spark, str(tmp_path))
    index = read_index(spark, str(tmp_path))
    cells = read_moment_chunks(index).selectExpr(
        "*", "inline(arrays_zip(places, values)) AS (place, reading)"
    )
    grid_cells = cells.selectExpr(
        "*",
        "int(chunk_y * 30 + place DIV 51) AS iy",
        "int(chunk_x * 51 + place % 51) AS ix",
    )
    expected = (
        regrid.regrid_linear(spark, odd_folder)
        .filter("sweep_id = 13")
        .drop("sweep_id")
        .toArrow()
    )
    assert_same_rows(
        unpack(outputs.stores, outputs.tiles).select("iy", "ix", *MOMENTS), expected
    )
    assert_same_rows(pivot_moments(grid_cells, ["iy", "ix"]), expected)
    group_metadata = json.loads(
        Path(index.first().store.removeprefix("file:"), "zarr.json").read_text()
    )
    assert group_metadata["attributes"] == {
        "station": "KBBB",
        "time": "2024-11-01T00:03:00.000000",
        "coordinate_system": "cartesian",
        "source_key": "2024/11/01/KBBB/KBBB20241101_000300_V06",
        "sweep_name": "sweep_0",
        "latitude": 40.133,
        "longitude": -95.987,
    }


def test_follow_command_processes_available_data_and_exits(
    spark, odd, tmp_path, capsys
):
    odd.listing.write.parquet(str(tmp_path / "feed"))
    main(
        [
            "follow",
            "sessions",
            "--feed",
            f"{tmp_path}/feed",
            "--input",
            odd.folder,
            "--output",
            f"{tmp_path}/out",
        ],
        spark,
    )
    assert "KAAA" in capsys.readouterr().out


def test_rejects_invalid_output_location_with_error_message(capsys):
    with pytest.raises(SystemExit):
        main(["local", "--input", "tables", "--output", "s3://Bad_Bucket"])
    assert "invalid bucket name" in capsys.readouterr().err
