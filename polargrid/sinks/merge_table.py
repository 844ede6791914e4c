"""A merge-on-read Parquet table with atomic commits, used in the absence of a table format that supports MERGE.

A merge writes only its own rows to a new folder, then publishes a small versioned commit file listing the table's
folders. Until then readers see the previous snapshot, so an interrupted merge has no effect. Readers combine the
folders. To limit the folder count, each full generation is compacted into one folder of the next generation, so a row
is rewritten only a few times over the table's lifetime. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from polargrid import filesystem


@dataclass(frozen=True)
class MergeTable:
    """A table whose rows are reduced with ``combine`` on read and write.

    ``combine`` must preserve ``schema`` and give the same result whether or not some rows were already combined.
    """

    spark: SparkSession
    path: str
    schema: str | StructType
    combine: Callable[[DataFrame], DataFrame]
    folders_per_generation: int = 32

    def read(self) -> DataFrame:
        """Read the latest committed snapshot."""
        stored_df = self._read(
            [folder for folders in self._latest()["generations"] for folder in folders]
        )
        return self.combine(stored_df).select(*stored_df.columns)

    def merge(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Merge ``changes`` into the table. A ``batch_id`` at or below the last merged one is skipped as a replay."""
        commit = self._latest()
        if batch_id is not None and batch_id <= commit["batch_id"]:
            return
        version = commit["version"] + 1
        generations = commit["generations"]
        generations[0].append(self._write(changes.unionByName(self._read([])), version))
        for level, folders in enumerate(generations):
            if len(folders) >= self.folders_per_generation:
                if folders is generations[-1]:
                    generations.append([])
                generations[level + 1].append(self._write(self._read(folders), version))
                folders.clear()
        commit |= {
            "version": version,
            "batch_id": commit["batch_id"] if batch_id is None else batch_id,
        }
        filesystem.publish_text(
            self.spark, self._commit_file(version), json.dumps(commit)
        )

    def superseded_folders(self) -> list[str]:
        """List data folders not referenced by the latest commit. They may be deleted once no reader needs them."""
        unused = set(
            filesystem.list_directory(self.spark, f"{self.path}/data")
        ).difference(*self._latest()["generations"])
        return [f"{self.path}/data/{folder}" for folder in sorted(unused)]

    def _write(self, df: DataFrame, version: int) -> str:
        folder = f"{version:012d}-{uuid.uuid4().hex}"
        self.combine(df).write.parquet(f"{self.path}/data/{folder}")
        return folder

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/data/{folder}" for folder in folders)
        )

    def _commit_file(self, version: int) -> str:
        return f"{self.path}/commits/{version:012d}.json"

    def _latest(self) -> dict:
        """Load the latest commit. Versions are contiguous, so it can be found by exponential search."""
        version, stride = 0, 1
        while stride:
            if filesystem.exists(self.spark, self._commit_file(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if not version:
            return {"version": 0, "batch_id": -1, "generations": [[]]}
        return json.loads(filesystem.read_text(self.spark, self._commit_file(version)))
