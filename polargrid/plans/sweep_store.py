"""Job that writes rays and sweeps as co-bucketed tables, so downstream jobs can avoid shuffling the rays."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from polargrid import filesystem
from polargrid.functions.readings import finite_or_default
from polargrid.functions.sql import exprs
from polargrid.operators.gates import deduplicate_rays
from polargrid.operators.sweeps import compute_sweep_shapes
from polargrid.sinks.locations import validate_output_location
from polargrid.sinks.output_table import OutputTable
from polargrid.sources.buckets import repartition_by_bucket, write_buckets
from polargrid.sources.tables import RadarTables

# Full-size rays take about 10 KB each on disk.
RAYS_PER_BUCKET = 20_000
# Spark's limit on the bucket count, which a session can raise.
_MAX_BUCKETS_CONF = "spark.sql.sources.bucketing.maxBuckets"


def build_sweep_store(
    tables: RadarTables, output: str, rays_per_bucket: int = RAYS_PER_BUCKET
) -> RadarTables:
    """Copy the sites, volumes, sweeps and deduplicated rays to ``output`` and return the stored tables.

    Each bucket is read by a single task. If any sweep exceeds the bucket capacity, the tables are therefore written
    unbucketed so that Spark can still split that sweep across tasks.
    """
    target = RadarTables(tables.spark, validate_output_location(output))
    if (
        tables.folder
        and len(
            {
                filesystem.qualify_path(tables.spark, store.folder)
                for store in (tables, target)
            }
        )
        == 1
    ):
        raise ValueError(
            "the store can't take the place of the tables that it is made from"
        )
    counts = tables.rays.groupBy("sweep_id").agg(
        *exprs("count(DISTINCT ray_idx) AS n_rays", "count(*) AS n_rows")
    )
    n_rays, max_rays, max_rows = (
        counts.selectExpr("sum(n_rays)", "max(n_rays)", "max(n_rows)").fillna(0).first()
    )
    desired_buckets = max(
        math.ceil(n_rays / rays_per_bucket),
        tables.spark.sparkContext.defaultParallelism,
    )
    n_buckets = min(desired_buckets, int(tables.spark.conf.get(_MAX_BUCKETS_CONF)))
    bucket_capacity = max(rays_per_bucket, n_rays / n_buckets)

    for name in ("radar_sites", "radar_volumes"):
        OutputTable(target.location(name)).replace(tables.read(name))
    if max_rays > bucket_capacity:
        OutputTable(target.location("radar_sweeps"), sort_by=["sweep_id"]).replace(
            tables.sweeps
        )
        OutputTable(
            target.location("radar_rays"), sort_by=["sweep_id", "ray_idx"]
        ).replace(deduplicate_rays(tables.rays))
        return target
    # Deduplicate within each bucket to save a shuffle, unless the duplicates would push it over capacity.
    if max_rows <= bucket_capacity:
        rays = deduplicate_rays(repartition_by_bucket(tables.rays, n_buckets))
    else:
        rays = repartition_by_bucket(deduplicate_rays(tables.rays), n_buckets)
    write_buckets(
        repartition_by_bucket(tables.sweeps, n_buckets),
        target.location("radar_sweeps"),
        n_buckets,
    )
    write_buckets(rays, target.location("radar_rays"), n_buckets, ["ray_idx"])
    return target


def describe_sweeps(tables: RadarTables) -> DataFrame:
    """Return each group's ray count, gate count and maximum ray range. Needs no shuffle on a bucketed store."""
    gate_ranges = f"transform(slice(range_m, 1, max_gates), metres -> {finite_or_default('metres')})"
    return tables.sweeps.join(
        compute_sweep_shapes(tables.rays), "sweep_id", "left"
    ).selectExpr(
        "sweep_id",
        "volume_id",
        "group_name",
        "coalesce(n_rays, 0) AS n_rays",
        "coalesce(n_gates, 0) AS n_gates",
        f"array_max({gate_ranges}) AS farthest_range",
    )
