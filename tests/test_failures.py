"""Failure isolation: a bad sweep or file must not affect others. All faults and malicious files are synthetic."""

from __future__ import annotations

import bz2
import dataclasses
import gzip
import struct
import tracemalloc

import numpy as np
import pyarrow.parquet as pq
import pytest

from polargrid import filesystem
from polargrid.functions.geometry import Grid
from polargrid.plans.every_scan import describe_outputs, regrid_every_scan
from polargrid.plans.request_to_grid import grid_requested_files
from tests.compare import assert_same_rows
from tests.odd_network import at_minute, key

EXPECTED_ERROR = "ZeroDivisionError: division by zero"


def find_unique_azimuth(odd_rows: dict, sweep_id: int) -> float:
    """Return an azimuth that occurs only in the given sweep."""
    rays = [
        ray
        for ray in odd_rows["radar_rays"]
        if ray["azimuth"] is not None and np.isfinite(ray["azimuth"])
    ]
    other_azimuths = {ray["azimuth"] for ray in rays if ray["sweep_id"] != sweep_id}
    return min({ray["azimuth"] for ray in rays} - other_azimuths)


def test_describe_outputs_does_not_list_files_on_driver(spark, odd, tmp_path):
    records = regrid_every_scan(odd, str(tmp_path))
    summary = describe_outputs(spark, str(tmp_path))
    assert not summary.inputFiles()
    assert_same_rows(
        summary["sweep_id", "source_key", "status"],
        records["sweep_id", "source_key", "status"],
    )


def test_interrupted_stream_write_preserves_existing_file(tmp_path):
    location = f"{tmp_path.as_uri()}/output"
    filesystem.write_file_in_task(location, b"earlier")
    with pytest.raises(KeyError), filesystem.stream_in_task(location) as stream:
        stream.write(b"half")
        raise KeyError
    assert [file.read_bytes() for file in tmp_path.iterdir()] == [b"earlier"]


def test_scans_outside_grid_are_saved_without_cells(spark, odd, tmp_path):
    records = regrid_every_scan(
        odd, str(tmp_path), Grid(5, 5, 10.0, 11.0, 10.0, 11.0)
    ).filter("status = 'cartesian'")
    saved = (
        describe_outputs(spark, str(tmp_path)).filter("status = 'cartesian'").collect()
    )
    assert (
        saved and [row[3:] for row in saved] == [(0, 0, None, None)] * records.count()
    )
