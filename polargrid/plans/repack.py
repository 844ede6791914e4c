"""Jobs that rechunk and save sweeps, grids and time series according to a spec. A rerun overwrites their tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from polargrid.operators import rechunk
from polargrid.operators.chunk_specs import ChunkSpec
from polargrid.sinks.locations import validate_output_location
from polargrid.sinks.output_table import OutputTable


def save_sweep_blocks(
    rays: DataFrame, output: str, chunk_spec: str | None
) -> DataFrame:
    """Save and return azimuth-by-range ``blocks``; ``ray_order`` and ``layout`` describe how to reassemble them."""
    output = validate_output_location(output)
    spec = ChunkSpec.parse(rays.sparkSession, chunk_spec)
    ray_order = OutputTable(f"{output}/ray_order").replace(
        rechunk.compute_ray_order(rays)
    )
    layout = OutputTable(f"{output}/layout").replace(
        rechunk.compute_sweep_layout(rays, spec)
    )
    return OutputTable(f"{output}/blocks").replace(
        rechunk.rechunk_sweeps(rays, ray_order, layout)
    )


def save_grid_chunks(
    stores: DataFrame, tiles: DataFrame, output: str, chunk_spec: str | None = "optimal"
) -> DataFrame:
    """Save and return grids as ``chunks``, recording the chunk sizes in ``layout``.

    'auto' or an invalid spec keeps the shapes of the stored tiles.
    """
    output = validate_output_location(output)
    spec = ChunkSpec.parse(stores.sparkSession, chunk_spec)
    OutputTable(f"{output}/layout").replace(
        rechunk.compute_grid_layout(stores, tiles, spec)
    )
    return OutputTable(f"{output}/chunks").replace(
        rechunk.rechunk_grids(stores, tiles, spec)
    )


def save_time_blocks(
    stores: DataFrame,
    tiles: DataFrame,
    output: str,
    chunk_spec: str | None,
    moment: str = "DBZH",
) -> DataFrame:
    """Save and return one moment as (time, y, x) ``blocks``, partitioned by station; ``steps`` has each series' grid."""
    output = validate_output_location(output)
    spec = ChunkSpec.parse(stores.sparkSession, chunk_spec)
    steps = OutputTable(f"{output}/steps").replace(
        rechunk.assign_time_steps(stores, spec)
    )
    blocks = rechunk.rechunk_series(steps, tiles, spec, moment)
    return OutputTable(
        f"{output}/blocks", ["station"], ["series_start", "chunk_t"]
    ).replace(blocks)
