"""Base class and deduplication log shared by the streaming jobs.

Rays can arrive hours late and must never be dropped, so there is no watermark that would let Spark evict state.
The jobs therefore keep no state on the executors: each micro-batch is aggregated and merged into stored tables,
adding only its own rows. Spark retries an interrupted batch with the same batch ID, and
every step here is idempotent: it either skips the retry or reproduces the same result.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from polargrid.functions.sql import literal
from polargrid.session import short_lived_intermediates
from polargrid.sinks.locations import validate_output_location
from polargrid.sinks.merge_table import MergeTable


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``output`` and resumes from there on restart."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = validate_output_location(output)

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result of all batches processed so far."""

    def start(self, stream_df: DataFrame, **trigger_options) -> StreamingQuery:
        """Start the streaming query, passing any keyword arguments to ``DataStreamWriter.trigger``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_intermediates():
                self.apply(batch_df, batch_id)

        writer = stream_df.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", f"{self.output}/checkpoint"
        )
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()


@dataclass(frozen=True)
class DeduplicationLog:
    """An append-only log of the rows seen so far and their batch IDs, used to deduplicate across batches.

    Rows in a batch tend to be clustered on the first key, so only that key range of the log is scanned.
    """

    path: str
    keys: Sequence[str]

    def admit(
        self, df: DataFrame, batch_id: int, made_from: DataFrame | None = None
    ) -> DataFrame:
        """Log the rows whose keys no earlier batch had and return them as stored. Keys in ``df`` must be unique.

        If ``df`` is expensive to compute, pass its source as ``made_from`` to get the key range from that instead.
        """
        entries = df.selectExpr("*", f"{batch_id}L AS batch")
        first_key = self.keys[0]
        log_table = MergeTable(
            df.sparkSession, self.path, entries.schema, lambda log_df: log_df
        )
        key_source_df = df if made_from is None else made_from
        min_key, max_key = key_source_df.selectExpr(
            f"min({first_key})", f"max({first_key})"
        ).first()
        existing_df = log_table.read().filter(
            f"{first_key} >= {literal(min_key)} AND {first_key} <= {literal(max_key)}"
        )
        log_table.merge(
            entries.join(existing_df, list(self.keys), "left_anti"), batch_id
        )
        return log_table.read().filter(f"batch = {batch_id}").drop("batch")
