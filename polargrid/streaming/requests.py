"""Streaming job that consumes natural-language requests."""

from __future__ import annotations

from pyspark.sql import DataFrame

from polargrid.functions.sql import exprs, literal
from polargrid.functions.times import floor_minutes
from polargrid.operators.catalog import get_default_stations, get_volume_files
from polargrid.operators.matching import select_files_for_requests
from polargrid.operators.replies import read_replies
from polargrid.session import materialize
from polargrid.sinks.merge_table import MergeTable
from polargrid.sinks.output_table import OutputTable
from polargrid.streaming.job import DeduplicationLog, StreamJob


class RequestIntake(StreamJob):
    """Looks up each incoming request's files in a static listing and appends them to ``queue`` exactly once.

    The result has one row per request, including requests that match no files.
    """

    def __init__(
        self,
        listing: DataFrame,
        output: str,
        max_files: int = 3,
        max_stations: int = 10,
    ):
        super().__init__(listing.sparkSession, output)
        self.max_files = max_files
        self.files = materialize(
            get_volume_files(listing).sortWithinPartitions("file_ts")
        )
        self.defaults = materialize(get_default_stations(listing, max_stations))
        self.requests = DeduplicationLog(f"{self.output}/requests", ["request_id"])
        self.intake = MergeTable(
            self.spark,
            f"{self.output}/intake",
            """request_id bigint, parsed boolean, n_files bigint, n_stations bigint, total_bytes bigint,
               object_keys array<string>""",
            lambda requests: requests,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_requests = self.requests.admit(
            read_replies(batch_df), batch_id, made_from=batch_df
        )
        min_ts, max_ts = new_requests.selectExpr(
            floor_minutes("min(start_ts)"), "max(end_ts)"
        ).first()
        candidate_files = self.files.filter(
            f"file_ts >= {literal(min_ts)} AND file_ts <= {literal(max_ts)}"
        )
        selected_files = select_files_for_requests(
            new_requests, candidate_files, self.defaults, self.max_files
        )
        queued_files = OutputTable(f"{self.output}/queue/batch={batch_id}").replace(
            selected_files
        )
        totals = (
            new_requests.join(queued_files, "request_id", "left")
            .groupBy("request_id", "parsed")
            .agg(
                *exprs(
                    "count(object_key) AS n_files",
                    "count_if(file_rank = 1) AS n_stations",
                    "coalesce(sum(size_bytes), 0) AS total_bytes",
                    "sort_array(collect_list(object_key)) AS object_keys",
                )
            )
        )
        self.intake.merge(totals, batch_id)

    def result(self) -> DataFrame:
        return self.intake.read()
