"""Tests for how often readings and cells are shuffled, which determines a job's disk usage."""

from __future__ import annotations

from polargrid.operators import rechunk
from polargrid.operators.chunk_specs import ChunkSpec
from polargrid.operators.sweeps import repartition_by_sweep
from polargrid.queries import all_queries
from polargrid.session import materialize
from tests.compare import assert_same_rows
from tests.test_plans import get_shuffled_columns


def collect_shuffle_columns(
    spark, folder: str, query: str, plans: list[str]
) -> list[set[str]]:
    """Run a query end to end and return the input columns of each shuffle."""
    materialize(all_queries()[query](spark, folder))
    return get_shuffled_columns("".join(plans))


def count_shuffles_with_readings(shuffles: list[set[str]]) -> int:
    """Count the shuffles that contain readings, either as raw values or in aggregation buffers."""
    return sum(bool({"dbzh", "first", "buf", "min"} & columns) for columns in shuffles)


def test_rechunk_sweeps_shuffles_rays_once_and_never_shuffles_blocks(
    spark, odd_folder, written_plans
):
    collect_shuffle_columns(spark, odd_folder, "rechunk_sweeps", written_plans)
    assert count_shuffles_with_readings(get_shuffled_columns(written_plans[-2])) == 1


def test_large_and_small_sweep_code_paths_produce_same_blocks(odd):
    ray_order = materialize(rechunk.compute_ray_order(odd.rays))
    layout = materialize(
        rechunk.compute_sweep_layout(
            odd.rays, ChunkSpec("listed", {"azimuth": 7, "range": 3})
        )
    )
    avg_gates = layout.selectExpr("bigint(avg(n_gates))").first()[0]
    actual = rechunk.rechunk_sweeps(
        odd.rays, ray_order, layout, ["range_size"], max_gates=avg_gates
    )
    assert_same_rows(
        actual,
        rechunk.rechunk_sweeps(odd.rays, ray_order, layout, ["range_size"]),
        tolerance=0,
    )


def test_repartition_by_sweep_scales_partition_count_unless_a_sweep_is_oversized(spark):
    rays = spark.range(1000).selectExpr("id % 100 AS sweep_id")
    assert repartition_by_sweep(rays, rays_per_task=50).rdd.getNumPartitions() == 20
    assert repartition_by_sweep(rays, rays_per_task=9) is rays


def test_nearest_regridding_does_not_shuffle_cells(spark, odd_folder, written_plans):
    assert not any(
        "iy" in columns
        for columns in collect_shuffle_columns(
            spark, odd_folder, "regrid_nearest", written_plans
        )
    )


def test_bucketed_store_build_shuffles_rays_once(spark, odd_folder, written_plans):
    assert (
        count_shuffles_with_readings(
            collect_shuffle_columns(
                spark, odd_folder, "build_sweep_store_job", written_plans
            )
        )
        == 1
    )


def test_packing_nearest_gate_grids_needs_no_extra_shuffle(
    spark, odd_folder, written_plans
):
    assert (
        count_shuffles_with_readings(
            collect_shuffle_columns(spark, odd_folder, "pack_tiles", written_plans)
        )
        == 1
    )


def test_round_trip_shuffles_blocks_instead_of_cells(spark, odd_folder, written_plans):
    shuffles = collect_shuffle_columns(
        spark, odd_folder, "regrid_roundtrip_error", written_plans
    )
    assert not any({"iy", "buf"} & columns for columns in shuffles)
