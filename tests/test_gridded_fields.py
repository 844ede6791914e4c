"""Tests for gap filling, region labeling, resampling and calibration, including large-input code paths."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from polargrid.operators.calibration import compute_station_offsets
from polargrid.operators.gap_fill import fill_gaps
from polargrid.operators.mosaic import label_strong_regions
from polargrid.operators.resample import resample_to_polar
from polargrid.queries import quality, sql
from tests import brute_force
from tests.compare import assert_same_rows, run_sql
from tests.odd_network import BASE_DATE, at_minute


@pytest.mark.parametrize(
    "blocks", [{}, {"block_side": 9, "margin": 3}], ids=["one block", "many blocks"]
)
def test_gap_filling_matches_brute_force(odd, odd_folder, odd_rows, blocks):
    grids = defaultdict(dict)
    for cell in run_sql(sql.build_statement("filled_cells"), odd_folder).to_pylist():
        if cell["moment"] == "DBZH":
            grids[cell["store_id"]][cell["iy"], cell["ix"]] = cell["value"]
    expected = []
    for store in odd_rows["grid_stores"]:
        fills = brute_force.fill_holes(
            grids[store["store_id"]], store["ny"], store["nx"]
        )
        for (iy, ix), (iteration, value) in fills.items():
            expected.append(
                {
                    "store_id": store["store_id"],
                    "iy": iy,
                    "ix": ix,
                    "fill_round": iteration,
                    "dbzh": value,
                }
            )
    assert max(row["fill_round"] for row in expected) > 3
    actual = fill_gaps(odd.stores, odd.tiles, **blocks).toArrow()
    assert_same_rows(actual, pa.Table.from_pylist(expected, actual.schema))


def test_polar_resampling_is_independent_of_block_size(odd, odd_folder):
    expected = run_sql(sql.build_statement("resample_polar_view"), odd_folder)
    assert_same_rows(
        resample_to_polar(odd.stores, odd.tiles, odd.sites, block_side=8), expected
    )


@pytest.mark.parametrize("patch_side", [512, 4])
def test_regions_connect_long_chains_but_do_not_span_frames(spark, patch_side):
    chain = [(iy, ix) for iy in (0, 2, 4, 6) for ix in range(1, 9)] + [
        (1, 9),
        (3, 0),
        (5, 9),
    ]
    cells = [(BASE_DATE, *cell, 30.0) for cell in chain] + [
        (BASE_DATE, 7, 9, 29.9),
        (BASE_DATE, 8, 10, 44.0),
        (BASE_DATE, 2, 99, 31.0),
    ]
    mosaic = spark.createDataFrame(
        [*cells, (at_minute(10), 7, 9, 50.0)],
        "frame_ts timestamp_ntz, iy int, ix int, dbzh_max double",
    )
    assert sorted(
        map(tuple, label_strong_regions(mosaic, patch_side=patch_side).collect())
    ) == [
        (BASE_DATE, 1, 35, 0, 6, 0, 9, 30.0),
        (BASE_DATE, 299, 1, 2, 2, 99, 99, 31.0),
        (BASE_DATE, 810, 1, 8, 8, 10, 10, 44.0),
        (at_minute(10), 709, 1, 7, 7, 9, 9, 50.0),
    ]


def least_squares_offsets(pairs: list[tuple]) -> dict[str, float]:
    stations = sorted({station for pair in pairs for station in pair[:2]})
    design = np.array(
        [
            [(station == a) - (station == b) for station in stations]
            for a, b, _, _ in pairs
        ]
    )
    weights = np.sqrt([pair[2] for pair in pairs])
    differences = np.array([pair[3] for pair in pairs])
    return dict(
        zip(
            stations,
            np.linalg.lstsq(design * weights[:, None], differences * weights)[0],
        )
    )


def test_offsets_match_least_squares_solution_per_network(spark):
    pairs = [
        ("KA", "KB", 5, 1.0),
        ("KB", "KC", 900, -2.5),
        ("KA", "KC", 1, 4.0),
        ("KC", "KD", 7, 0.0),
        ("KX", "KY", 3, 6.0),
    ]
    biases = spark.createDataFrame(
        pairs, "station_a string, station_b string, n_samples bigint, mean_diff double"
    )
    rows = sorted(compute_station_offsets(biases).collect())
    assert [(row.network, row.n_neighbours) for row in rows] == [
        ("KA", 2),
        ("KA", 2),
        ("KA", 3),
        ("KA", 1),
        ("KX", 1),
        ("KX", 1),
    ]
    assert {row.station: row.offset_db for row in rows} == pytest.approx(
        least_squares_offsets(pairs), abs=1e-8
    )


def test_offsets_stay_accurate_with_extreme_weights_and_raise_on_non_convergence(spark):
    weights = [1, 10**8, 3, 10**5, 10**8, 1, 700, 10**7]
    pairs = [
        (f"K{n}", f"K{n + 1}", weight, (-1.7) ** (n % 4))
        for n, weight in enumerate(weights)
    ]
    biases = spark.createDataFrame(
        pairs, "station_a string, station_b string, n_samples bigint, mean_diff double"
    )
    # The stations form a chain, so every pairwise constraint can be satisfied exactly.
    exact = -np.cumsum([0, *(pair[3] for pair in pairs)])
    offsets = [
        row.offset_db for row in sorted(compute_station_offsets(biases).collect())
    ]
    assert offsets == pytest.approx(exact - exact.mean(), abs=1e-6)
    with pytest.raises(ArithmeticError, match="converge"):
        compute_station_offsets(biases.filter("station_b < 'K4'"), max_steps=1)


def test_offsets_match_least_squares_on_edge_case_network(spark, odd_folder):
    pairs = [
        tuple(row.values())
        for row in run_sql(
            sql.build_statement("qc_overlap_bias"), odd_folder
        ).to_pylist()
    ]
    offsets = {
        row.station: row.offset_db
        for row in quality.calibration_offsets(spark, odd_folder).collect()
    }
    assert offsets == pytest.approx(least_squares_offsets(pairs), abs=1e-8)
