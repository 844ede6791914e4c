"""Job that builds a small sample store with one volume per site, for development and test runs.

The store has three tables: ``groups`` (site, volume and sweep attributes), ``rays`` (partitioned by site, sorted by
group) and ``attributes`` (one JSON object). Rebuilding the store overwrites all three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from polargrid import filesystem
from polargrid.functions.keys import FILE_NAME
from polargrid.functions.readings import GATE_COUNT
from polargrid.functions.sql import exprs
from polargrid.functions.times import NOW
from polargrid.operators.catalog import get_latest_entries, get_full_volumes
from polargrid.operators.gates import deduplicate_rays
from polargrid.operators.hot_keys import limit_per_key, with_running_count
from polargrid.operators.sweeps import FILE_ORDER, FILE_ORDER_BUCKET, with_site
from polargrid.sinks.locations import validate_output_location
from polargrid.sinks.output_table import OutputTable
from polargrid.sources.tables import RadarTables

FORMAT_VERSION = "1.0"
_GROUP_KEYS = ["station", "store_group"]


def sample_station_volumes(tables: RadarTables) -> DataFrame:
    """Deterministically sample one full volume per station by taking the smallest object key hash."""
    candidates = tables.volumes.join(
        get_full_volumes(get_latest_entries(tables.listing)), "object_key"
    )
    return limit_per_key(candidates, ["station"], ["md5(object_key)", "volume_id"], 1)


def build_site_store(tables: RadarTables, output: str) -> DataFrame:
    """Build and validate the store, then read it back and return one row per group."""
    output = validate_output_location(output)
    sampled = tables.sweeps.join(
        with_site(sample_station_volumes(tables), tables.sites), "volume_id"
    )
    renamed = with_running_count(
        sampled, ["volume_id"], FILE_ORDER, section=FILE_ORDER_BUCKET
    ).selectExpr(
        *sampled.drop("size_bytes").columns,
        "format_string('sweep_%02d', position - 1) AS store_group",
        f"{FILE_NAME} AS original_filename",
        "size_bytes AS original_size_bytes",
        "int(group_size) AS num_sweeps",
    )
    groups = OutputTable(f"{output}/groups").replace(renamed)
    group_rays = deduplicate_rays(
        tables.rays.drop("station").join(
            groups.select("sweep_id", *_GROUP_KEYS), "sweep_id"
        )
    )
    rays = OutputTable(
        f"{output}/rays", ["station"], ["store_group", "ray_idx"]
    ).replace(group_rays)

    stored_bytes = sum(
        filesystem.get_directory_size(tables.spark, f"{output}/{name}")
        for name in ("groups", "rays")
    )
    OutputTable(f"{output}/attributes", format="json").replace(
        _build_validated_attributes(groups, stored_bytes)
    )

    counts = rays.groupBy(*_GROUP_KEYS).agg(
        *exprs("count(*) AS n_rays", f"sum({GATE_COUNT}) AS n_gates")
    )
    group_metadata = groups.select(
        *_GROUP_KEYS,
        "volume_id",
        "group_name",
        "original_filename",
        "original_size_bytes",
        "num_sweeps",
    )
    return group_metadata.join(counts, _GROUP_KEYS, "left").fillna(
        0, ["n_rays", "n_gates"]
    )


def _build_validated_attributes(groups: DataFrame, stored_bytes: int) -> DataFrame:
    """Build the store's attributes. Evaluating the result fails if a site has missing or duplicate groups."""
    is_complete = (
        "count(*) = max(num_sweeps) AND count(DISTINCT store_group) = count(*)"
    )
    sites = groups.groupBy("station").agg(
        *exprs(
            f"if({is_complete}, station, raise_error(concat('groups are missing or repeated for ', station))) AS verified",
            "max(original_size_bytes) AS original_bytes",
        )
    )
    return sites.selectExpr(
        "sort_array(collect_list(verified)) AS sites_included",
        f"{NOW} AS created_at",
        f"'{FORMAT_VERSION}' AS format_version",
        "coalesce(sum(original_bytes), 0) AS original_bytes",
        f"bigint({stored_bytes}) AS stored_bytes",
    )
