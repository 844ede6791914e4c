"""Tests for linear and combined regridding, and the code path for oversized sweeps."""

from __future__ import annotations

import dataclasses
import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st

from polargrid.functions.geometry import (
    FLAT_METERS_PER_DEGREE,
    SPHERE_METERS_PER_DEGREE,
    Grid,
)
from polargrid.functions.readings import ADAPTIVE_MOMENTS, MOMENTS
from polargrid.operators.regrid.nearest import regrid_nearest
from polargrid.queries import regrid, sql
from tests import brute_force
from tests.compare import assert_same_rows, run_sql


def cells_to_table(cells: dict, schema: pa.Schema) -> pa.Table:
    rows = [
        dict(zip(("sweep_id", "iy", "ix"), key)) | values
        for key, values in cells.items()
    ]
    return pa.Table.from_pylist(rows, schema)


def test_linear_regridding_matches_full_triangulation(spark, odd_folder, odd_rows):
    expected = defaultdict(dict)
    for (sweep_id, _, moment), gates in brute_force.collect_source_gates(
        odd_rows, MOMENTS, FLAT_METERS_PER_DEGREE, brute_force.is_finite
    ).items():
        for cell, value in brute_force.interpolate(
            gates, np.linspace(39, 41, 100), np.linspace(-97, -95, 100)
        ).items():
            expected[(sweep_id, *cell)][moment] = value
    actual = regrid.regrid_linear(spark, odd_folder).toArrow()
    assert_same_rows(actual, cells_to_table(expected, actual.schema), tolerance=1e-7)


def test_combined_regridding_is_linear_inside_convex_hull_and_nearest_outside(
    spark, odd_folder, odd_rows
):
    expected = defaultdict(dict)
    for row in run_sql(
        sql.build_statement("regrid_nearest_adaptive"), odd_folder
    ).to_pylist():
        expected[row["sweep_id"], row["iy"], row["ix"]] = row | {
            "dbzh_method": None if row["dbzh"] is None else "nearest"
        }
    layers = brute_force.collect_source_gates(
        odd_rows, ADAPTIVE_MOMENTS, SPHERE_METERS_PER_DEGREE, brute_force.is_valid
    )
    for (sweep_id, station, moment), gates in layers.items():
        axes = (
            np.linspace(centre - 0.5, centre + 0.5, 80)
            for centre in brute_force.get_site_location(odd_rows, station)
        )
        for cell, value in (
            brute_force.interpolate(gates, *axes) if len(gates) >= 10 else {}
        ).items():
            expected[(sweep_id, *cell)] |= {moment: value, f"{moment}_method": "linear"}
    actual = regrid.regrid_combined(spark, odd_folder).toArrow()
    assert_same_rows(actual, cells_to_table(expected, actual.schema), tolerance=1e-7)


def test_nearest_regridding_breaks_ties_by_lowest_ray_and_gate_index(frame):
    rays = [
        {
            "sweep_id": 1,
            "ray_idx": n,
            "station": "KAAA",
            "azimuth": 0.0,
            "dbzh": [n, n + 0.5],
        }
        for n in (7, 3)
    ]
    sweeps = frame("radar_sweeps", [{"sweep_id": 1, "range_m": [500.0, 500.0]}])
    cells = regrid_nearest(
        frame("radar_rays", rays), sweeps, frame("radar_sites", []), Grid(3, 3)
    )
    (cell,) = cells.collect()
    assert (cell.iy, cell.ix, cell.ray_idx, cell.gate_idx, cell.dbzh) == (
        1,
        1,
        3,
        0,
        3.0,
    )


@st.composite
def regular_sweeps(draw) -> tuple:
    """Generate exactly symmetric sweeps, with cocircular and collinear gates and cells on edges and vertices."""
    azimuths = (
        np.array(draw(st.lists(st.integers(-8, 31), min_size=1, max_size=16))) * 15.0
    )
    ranges = (
        np.array(draw(st.lists(st.integers(-2, 6), min_size=1, max_size=7))) * 1000.0
    )
    mask = draw(
        st.lists(
            st.booleans(),
            min_size=len(azimuths) * len(ranges),
            max_size=len(azimuths) * len(ranges),
        )
    )
    ray, gate = np.divmod(np.flatnonzero([True, *mask[1:]]), len(ranges))
    return (
        azimuths,
        ranges,
        ray,
        gate,
        draw(st.sampled_from([1.0, 2.0, 1 / math.cos(math.radians(40))])),
    )


def compute_gate_positions(
    azimuths, ranges, ray, gate, x_scale
) -> tuple[np.ndarray, np.ndarray]:
    angle = np.radians(azimuths[ray])
    return (ranges[gate] * np.sin(angle) * 1e-5 * x_scale).round(15), (
        ranges[gate] * np.cos(angle) * 1e-5
    ).round(15)


AXIS = np.arange(-14, 15) * 0.005
CELLS = (AXIS + 1j * AXIS[:, None]).ravel()
