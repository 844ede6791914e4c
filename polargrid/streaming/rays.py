"""Streaming jobs that consume rays, including late and duplicate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from polargrid.functions.geometry import MODEL_GRID, Grid
from polargrid.functions.readings import gate_reading, valid_or_null
from polargrid.functions.times import RAY_TIME, floor_minutes
from polargrid.operators.gates import RAY_KEY, deduplicate_rays
from polargrid.operators.quality import (
    SIGNAL_METRICS,
    get_required_counts,
    compute_ray_counts,
    sum_counts,
    with_metrics,
)
from polargrid.operators.regrid.nearest import (
    CELL_KEY,
    min_row_per_key,
    build_observations,
    regrid_nearest,
)
from polargrid.sinks.merge_table import MergeTable
from polargrid.sinks.output_table import OutputTable
from polargrid.streaming.job import DeduplicationLog, StreamJob

WINDOW_MINUTES = 10
# A ray is late if it arrives more than this long after it was measured.
LATE_AFTER_SECONDS = 600


class LiveSweepQuality(StreamJob):
    """Maintains per-sweep quality metrics over the rays received so far."""

    _FIGURES = ("dbzh_coverage", *SIGNAL_METRICS)

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.rays = DeduplicationLog(f"{self.output}/rays", RAY_KEY)
        self.sums = MergeTable(
            spark,
            f"{self.output}/sweep_quality",
            """sweep_id bigint, n_rays bigint, dbzh_points bigint, dbzh_valid bigint, dbzh_outside bigint,
               rhohv_valid bigint, rhohv_high bigint, rhohv_sum double""",
            lambda counts: sum_counts(counts, ["sweep_id"]),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        counts = compute_ray_counts(
            batch_df, [*get_required_counts(self._FIGURES), "dbzh_outside"]
        )
        self.sums.merge(
            self.rays.admit(counts, batch_id, made_from=batch_df).drop("ray_idx"),
            batch_id,
        )

    def result(self) -> DataFrame:
        return with_metrics(self.sums.read(), self._FIGURES).selectExpr(
            "sweep_id",
            "n_rays",
            "dbzh_coverage",
            "coalesce(dbzh_outside, 0) AS dbzh_outside",
            *SIGNAL_METRICS,
        )


class LiveStationWindows(StreamJob):
    """Aggregates ray count, late arrivals, coverage and peak reflectivity per station and 10-minute scan-time window.

    Rays without a valid timestamp are quarantined in ``untimed_rays`` with all their columns.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.rays = DeduplicationLog(f"{self.output}/rays", RAY_KEY)
        self.windows = MergeTable(
            spark,
            f"{self.output}/windows",
            """station string, window_start timestamp_ntz, n_rays bigint, n_late bigint, dbzh_points bigint,
               dbzh_valid bigint, dbzh_max double""",
            lambda counts: sum_counts(
                counts,
                ["station", "window_start"],
                "sum(n_late) AS n_late",
                "max(dbzh_max) AS dbzh_max",
            ),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        windowed_rays = batch_df.selectExpr(
            "*",
            f"{RAY_TIME} AS ray_ts",
            f"{floor_minutes('ray_ts', WINDOW_MINUTES)} AS window_start",
            f"int(received_at > ray_ts + INTERVAL '{LATE_AFTER_SECONDS}' SECOND) AS n_late",
        )
        max_dbzh_expr = f"max({valid_or_null(gate_reading('dbzh'))}) AS dbzh_max"
        counts = compute_ray_counts(
            windowed_rays,
            get_required_counts(["dbzh_coverage"]),
            ["station", "window_start", "n_late"],
            [max_dbzh_expr],
        )
        new_counts = self.rays.admit(counts, batch_id, made_from=batch_df)
        untimed_rays = deduplicate_rays(batch_df.filter(f"{RAY_TIME} IS NULL")).join(
            new_counts, list(RAY_KEY), "left_semi"
        )
        OutputTable(f"{self.output}/untimed_rays/batch={batch_id}").replace(
            untimed_rays
        )
        self.windows.merge(
            new_counts.filter("window_start IS NOT NULL").drop(*RAY_KEY), batch_id
        )

    def result(self) -> DataFrame:
        return with_metrics(self.windows.read(), ["dbzh_coverage"]).select(
            "station", "window_start", "n_rays", "n_late", "dbzh_coverage", "dbzh_max"
        )


class LiveGrids(StreamJob):
    """Maintains a nearest-gate reflectivity grid per sweep. A late ray updates cells where it has a closer gate."""

    def __init__(
        self, sweeps: DataFrame, sites: DataFrame, output: str, grid: Grid = MODEL_GRID
    ):
        super().__init__(sweeps.sparkSession, output)
        self.sweeps = sweeps
        self.sites = sites
        self.grid = grid
        self.cells = MergeTable(
            self.spark,
            f"{self.output}/cells",
            "sweep_id bigint, iy int, ix int, distance double, ray_idx int, gate_idx int, dbzh double",
            lambda cells: min_row_per_key(cells, ["sweep_id", *CELL_KEY]),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        cells = regrid_nearest(
            batch_df, self.sweeps, self.sites, self.grid, moments=["dbzh"]
        )
        self.cells.merge(cells, batch_id)

    def result(self) -> DataFrame:
        return self.cells.read().drop("distance")


class LiveMosaic(StreamJob):
    """Maintains a network-wide mosaic of the latest observation in each cell, including clear air."""

    def __init__(
        self, sweeps: DataFrame, sites: DataFrame, output: str, grid: Grid = MODEL_GRID
    ):
        super().__init__(sweeps.sparkSession, output)
        self.sweeps = sweeps
        self.sites = sites
        self.grid = grid
        self.picture = MergeTable(
            self.spark,
            f"{self.output}/picture",
            """iy int, ix int, age interval day to second, distance double, sweep_id bigint, ray_idx int,
               gate_idx int, observed_at timestamp_ntz, station string, dbzh double""",
            lambda cells: min_row_per_key(cells, CELL_KEY),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.picture.merge(
            build_observations(batch_df, self.sweeps, self.sites, self.grid), batch_id
        )

    def result(self) -> DataFrame:
        return self.picture.read().select(*CELL_KEY, "observed_at", "station", "dbzh")
