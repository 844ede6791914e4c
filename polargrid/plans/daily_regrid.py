"""Resumable job that regrids the whole archive one day at a time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from polargrid import filesystem
from polargrid.functions.geometry import MODEL_GRID, Grid
from polargrid.functions.sql import exprs, literal
from polargrid.functions.times import date_of
from polargrid.operators.regrid.nearest import regrid_nearest
from polargrid.operators.sweeps import filter_scans
from polargrid.session import materialize
from polargrid.sinks.locations import validate_output_location
from polargrid.sinks.output_table import OutputTable
from polargrid.sources.tables import RadarTables


class DailyRegrid:
    """Regrid every scan by nearest gate and write the result to ``cells``, partitioned by day and station.

    A day is complete once its marker file exists in ``committed``. If an interrupted attempt leaves output for a
    day without a marker, the next attempt overwrites it.
    """

    def __init__(self, tables: RadarTables, output: str, grid: Grid = MODEL_GRID):
        self.tables = tables
        self.output = validate_output_location(output)
        self.grid = grid
        self._volumes = tables.volumes.selectExpr(
            "volume_id", "station", f"{date_of('volume_ts')} AS volume_day"
        )
        scans = filter_scans(tables.sweeps).select("volume_id", "sweep_id", "range_m")
        self._scans = materialize(self._volumes.join(scans, "volume_id", "left"))
        daily_id_ranges = self._scans.groupBy("volume_day").agg(
            *exprs("min(sweep_id)", "max(sweep_id)")
        )
        self._sweep_ids = {
            day: (min_id, max_id) for day, min_id, max_id in daily_id_ranges.collect()
        }

    def run(self, max_days: int | None = None) -> list[date]:
        """Run one attempt: write and commit the pending days, oldest first, and return the days committed."""
        committed = self.committed_days()
        attempt = max(committed.values(), default=0) + 1
        days = self.open_days()[:max_days]
        for day in days:
            self.write_day(day)
            filesystem.publish_text(
                self.tables.spark, f"{self.output}/committed/{day}", str(attempt)
            )
        return days

    def committed_days(self) -> dict[date, int]:
        """Map each committed day to the number of the attempt that committed it."""
        spark = self.tables.spark
        marker_dir = f"{self.output}/committed"
        names = (
            filesystem.list_directory(spark, marker_dir)
            if filesystem.exists(spark, marker_dir)
            else []
        )
        return {
            date.fromisoformat(name): int(
                filesystem.read_text(spark, f"{marker_dir}/{name}")
            )
            for name in names
            if not name.endswith(filesystem.TEMP_FILE_SUFFIX)
        }

    def open_days(self) -> list[date]:
        """Return the uncommitted days, oldest first."""
        return sorted(self._sweep_ids.keys() - self.committed_days().keys())

    def write_day(self, day: date, share: float = 1.0) -> None:
        """Write a day's cells without committing them. A ``share`` below 1 simulates an interrupted, partial write."""
        min_id, max_id = self._sweep_ids[day]
        if max_id is not None and share < 1:
            max_id = min_id + int((max_id - min_id) * share)
        # The range predicate is pushed down to the Parquet scan, which skips the data of other days.
        rays = self.tables.rays.filter(
            f"sweep_id >= {literal(min_id)} AND sweep_id <= {literal(max_id)}"
        )
        cells = self._cells(
            rays, self._scans.filter(f"volume_day = {literal(day)}")
        ).drop("volume_day")
        OutputTable(f"{self.output}/cells/volume_day={day}", ["station"]).replace(cells)

    def saved_cells(self) -> DataFrame:
        """Read the cells of all committed days."""
        template = self._cells(self.tables.rays, self._scans)
        days = list(self.committed_days())
        if not days:
            return template.limit(0)
        cells = OutputTable(f"{self.output}/cells", ["volume_day", "station"]).read(
            self.tables.spark, template.schema
        )
        return cells.filter(f"volume_day IN ({', '.join(map(literal, days))})")

    def progress(self) -> DataFrame:
        """Return each volume's attempt number (null if uncommitted), saved cell count and maximum reflectivity."""
        attempts = ", ".join(
            f"{literal(day)}, {attempt}"
            for day, attempt in self.committed_days().items()
        )
        stats = (
            self.saved_cells()
            .groupBy("volume_id")
            .agg(*exprs("count(*) AS n_cells", "max(dbzh) AS dbzh_max"))
        )
        return self._volumes.join(stats, "volume_id", "left").selectExpr(
            *self._volumes.columns,
            f"try_element_at(CAST(map({attempts}) AS map<date, int>), volume_day) AS attempt",
            "coalesce(n_cells, 0) AS n_cells",
            "dbzh_max",
        )

    def _cells(self, rays: DataFrame, scans: DataFrame) -> DataFrame:
        return regrid_nearest(
            rays, scans, self.tables.sites, self.grid, carried=self._volumes.columns
        )
