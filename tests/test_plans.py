"""Tests for physical plan properties that affect scalability."""

from __future__ import annotations

import re

import pytest

from polargrid.operators.catalog import filter_by_day_range
from polargrid.operators.gates import deduplicate_rays, get_valid_readings, with_ranges
from polargrid.operators.regrid.nearest import regrid_nearest
from polargrid.plans import request_to_grid
from polargrid.plans.sweep_store import build_sweep_store, describe_sweeps
from polargrid.queries import all_queries
from polargrid.session import materialize
from polargrid.sinks.output_table import OutputTable
from polargrid.sources.tables import RadarTables
from tests.compare import assert_same_rows
from tests.odd_network import BASE_DATE


@pytest.fixture
def plan(spark, odd_folder, capsys):
    """Yield a function that returns a query's physical plan, with automatic broadcast joins disabled."""

    def explain(query) -> str:
        df = (
            all_queries()[query](spark, odd_folder) if isinstance(query, str) else query
        )
        df.explain("formatted")
        return capsys.readouterr().out

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield explain
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def get_shuffled_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    ]


@pytest.mark.parametrize(
    "query",
    [
        "regrid_nearest",
        "regrid_volume_levels",
        "resample_polar_view",
        "qc_overlap_bias",
        "extract_stations",
    ],
)
def test_no_cross_join_forced_broadcast_single_partition_or_python_udf(plan, query):
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|SinglePartition|Python|InArrow", plan(query)
    )


def test_quality_checks_prune_columns_and_shuffle_only_counts(plan):
    signal_plan = plan("qc_signal")
    assert (
        "ReadSchema: struct<sweep_id:bigint,ray_idx:int,rhohv:array<double>>"
        in signal_plan
    )
    assert not any("rhohv" in columns for columns in get_shuffled_columns(signal_plan))


@pytest.mark.parametrize("query", ["regrid_linear", "regrid_nearest_adaptive"])
def test_interpolation_shuffles_rays_once(plan, query):
    assert (
        sum("azimuth" in columns for columns in get_shuffled_columns(plan(query))) == 1
    )


def test_nearest_regridding_shuffles_rays_once_when_only_sites_are_broadcast(plan, odd):
    cells = regrid_nearest(odd.rays, odd.sweeps, odd.sites.hint("broadcast"))
    assert (
        sum("azimuth" in columns for columns in get_shuffled_columns(plan(cells))) == 1
    )


@pytest.mark.parametrize(
    "operator",
    [regrid_nearest, lambda rays, sweeps, _: get_valid_readings(rays, sweeps)],
    ids=["nearest", "readings"],
)
def test_skewed_sweep_triggers_adaptive_skew_join(spark, plan, odd, operator):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    skewed_rays = spark.range(40000, numPartitions=8).selectExpr(
        "2L AS sweep_id",
        "int(id + 100) AS ray_idx",
        "'KAAA' AS station",
        "id / 111 AS azimuth",
        "array(1D) AS dbzh",
    )
    try:
        for name, value in skew_conf.items():
            spark.conf.set(name, value)
        cells = operator(
            odd.rays.unionByName(skewed_rays, True),
            odd.sweeps,
            odd.sites.hint("broadcast"),
        )
        cells.collect()
    finally:
        for name in skew_conf:
            spark.conf.unset(name)
    assert "skew=true" in plan(cells)


def ray_scans(plan: str) -> int:
    return len(re.findall(r"ReadSchema: .*dbzh:array", plan))


@pytest.mark.parametrize(("query", "n_exchanges"), [("regrid_roundtrip_error", 6)])
def test_gates_are_exploded_only_after_last_ray_shuffle(plan, query, n_exchanges):
    plan_text = plan(query)
    assert (
        ray_scans(plan_text) == 2
        and len(get_shuffled_columns(plan_text)) <= n_exchanges
    )
    assert not any(
        {"gate_idx", "upward"} & columns for columns in get_shuffled_columns(plan_text)
    )


def test_grid_requested_files_shuffles_cells_once(plan, odd, tmp_path, monkeypatch):
    captured_plans = []
    monkeypatch.setattr(
        request_to_grid,
        "materialize",
        lambda df: captured_plans.append(plan(df)) or materialize(df),
    )
    request_to_grid.grid_requested_files(odd, str(tmp_path))
    assert list(map(ray_scans, captured_plans)) == [0, 1, 2]
    assert (
        sum(
            bool({"iy", "cells"} & columns)
            for columns in get_shuffled_columns(captured_plans[-1])
        )
        == 1
    )


def test_quality_report_scans_rays_once_and_groups_only_decoded_entries(
    plan, monkeypatch
):
    monkeypatch.setattr(OutputTable, "replace", lambda table, df: df)
    plan_text = plan("qc_report")
    assert ray_scans(plan_text) == 1 and len(get_shuffled_columns(plan_text)) <= 7
    assert not re.search(r"Keys \[1\]: \[object_key", plan_text)


def test_unpacking_never_shuffles_cells(plan):
    assert not any(
        "element" in columns or "iy" in columns
        for columns in get_shuffled_columns(plan("unpack_tiles"))
    )


def test_day_range_filter_is_pushed_down_to_listing_scan(plan, odd):
    assert "GreaterThanOrEqual(object_key,2024/11/01/)" in plan(
        filter_by_day_range(odd.listing, BASE_DATE.date(), BASE_DATE.date())
    )


def test_bucketed_store_avoids_shuffle_by_sweep(spark, plan, odd, tmp_path):
    build_sweep_store(odd, str(tmp_path), rays_per_bucket=100)
    bucketed = RadarTables(spark, str(tmp_path))
    for df in (
        deduplicate_rays(bucketed.rays),
        with_ranges(bucketed.rays, bucketed.sweeps),
        describe_sweeps(bucketed),
    ):
        assert "Exchange" not in plan(df)
    regrid_plan = plan(all_queries()["regrid_linear"](spark, str(tmp_path)))
    assert not any(
        "azimuth" in columns for columns in get_shuffled_columns(regrid_plan)
    )
    assert_same_rows(
        with_ranges(bucketed.rays, bucketed.sweeps),
        with_ranges(deduplicate_rays(odd.rays), odd.sweeps),
    )
    assert not spark.catalog.listTables()
    with pytest.raises(ValueError, match="take the place"):
        build_sweep_store(bucketed, f"{tmp_path}/")

    skewed_store = build_sweep_store(odd, str(tmp_path), rays_per_bucket=5)
    assert "Exchange" in plan(describe_sweeps(skewed_store))
    assert_same_rows(describe_sweeps(skewed_store), describe_sweeps(odd))
