"""Streaming jobs that consume the archive listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from polargrid.functions.keys import IS_VOLUME_FILE, KEY_STATUS
from polargrid.functions.sql import exprs
from polargrid.operators.catalog import (
    build_delivery_spans,
    join_spans,
    filter_volume_entries,
)
from polargrid.sinks.merge_table import MergeTable
from polargrid.streaming.job import DeduplicationLog, StreamJob


class LiveCatalog(StreamJob):
    """Maintains the latest listing entry for each volume file. A late, older entry never overwrites a newer one.

    Entries for any other object keys are written to ``quarantine``.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.catalog = MergeTable(
            spark,
            f"{self.output}/catalog",
            """object_key string, station string, file_ts timestamp_ntz, size_bytes bigint,
               last_modified timestamp_ntz, first_modified timestamp_ntz""",
            _get_latest_entries,
        )
        self.quarantine = MergeTable(
            spark,
            f"{self.output}/quarantine",
            "object_key string, size_bytes bigint, last_modified timestamp_ntz, status string",
            lambda entries: entries.distinct(),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.catalog.merge(
            filter_volume_entries(batch_df).selectExpr(
                "*", "last_modified AS first_modified"
            ),
            batch_id,
        )
        self.quarantine.merge(
            batch_df.filter(f"NOT {IS_VOLUME_FILE}").selectExpr(
                "*", f"{KEY_STATUS} AS status"
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.catalog.read()


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    return (
        entries.groupBy("object_key", "station", "file_ts")
        .agg(
            *exprs(
                "max(struct(last_modified, size_bytes)) AS newest",
                "min(first_modified) AS first_modified",
            )
        )
        .select("object_key", "station", "file_ts", "newest.*", "first_modified")
    )


class LiveSessions(StreamJob):
    """Sessionizes each station's files into periods of continuous operation. A late file can merge two sessions."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.files = DeduplicationLog(f"{self.output}/files", ["object_key"])
        self.sessions = MergeTable(
            spark,
            f"{self.output}/sessions",
            "station string, session_start timestamp_ntz, session_end timestamp_ntz, n_files bigint",
            join_spans,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        entries = filter_volume_entries(
            batch_df.select("object_key"), versioned_only=True
        )
        new_files = self.files.admit(entries.distinct(), batch_id, made_from=entries)
        self.sessions.merge(build_delivery_spans(new_files), batch_id)

    def result(self) -> DataFrame:
        return self.sessions.read()
