"""Tests for counting the source gates that are valid for regridding."""

from __future__ import annotations

from math import inf, nan

from polargrid.operators.gates import count_source_gates


def test_counts_source_gates_without_exploding_arrays(frame, capsys):
    ranges = {1: [1.0] * 7, 2: [1.0] * 6, 3: [None, *[1.0] * 5, inf], 4: None}
    sweeps = frame(
        "radar_sweeps",
        [
            {"sweep_id": sweep_id, "range_m": range_m}
            for sweep_id, range_m in ranges.items()
        ],
    )
    dbzh = [5.0, -33.0, None, nan, -inf, 6.0, 7.0]
    ray_templates = [
        *[{"ray_idx": 0, "azimuth": 10.0, "dbzh": dbzh}] * 3,
        {"ray_idx": 1, "azimuth": nan, "dbzh": dbzh},
        {"ray_idx": 2, "azimuth": None, "dbzh": [1.0]},
        {"ray_idx": 3, "azimuth": 20.0, "dbzh": [], "zdr": [1.0]},
    ]
    rays = frame(
        "radar_rays",
        [ray | {"sweep_id": sweep_id} for sweep_id in ranges for ray in ray_templates],
    )
    counts = count_source_gates(rays, sweeps, ["dbzh", "zdr"])
    assert sorted(counts.collect()) == [
        (1, 15, 7, 3, 1, 1, 1),
        (2, 15, 7, 2, 1, 1, 1),
        (3, 15, 7, 1, 1, 1, 0),
        (4, 15, 7, 0, 1, 1, 0),
    ]
    counts.explain()
    assert "Generate" not in capsys.readouterr().out
