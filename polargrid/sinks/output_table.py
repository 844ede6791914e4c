"""Job output tables with three write modes for reruns: full overwrite, partition overwrite and replace by key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from polargrid import filesystem
from polargrid.functions.sql import exprs, literal
from polargrid.session import materialize

# Preserve microsecond precision in JSON timestamps; Spark's default format truncates to milliseconds.
FORMAT_OPTIONS = {"json": {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}}
WRITE_ERRORS = (Py4JJavaError, PySparkException)


@dataclass(frozen=True)
class OutputTable:
    """A table partitioned by ``partition_by``, with each file sorted by ``sort_by``.

    Writes rebalance on the partition columns to avoid small files while letting Spark split oversized partitions.
    """

    path: str
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    format: str = "parquet"

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        df = spark.read.load(
            self.path, self.format, schema, **FORMAT_OPTIONS.get(self.format, {})
        )
        # Partition paths don't distinguish an empty string from null, and partition columns are never null.
        return (
            df.fillna("", list(self.partition_by)).select(*schema.names)
            if self.partition_by
            else df
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the whole table with ``df`` and read it back."""
        self._write(df, "static")
        return self.read(df.sparkSession, df.schema)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        self._write(df, "dynamic")

    def replace_owned(self, df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
        """Replace all rows whose ``key`` is in ``keys_df`` with ``df``, and return the whole table.

        ``keys_df`` must include the partition columns. Only its partitions are read and rewritten, and rows with
        other keys in those partitions are preserved.
        """
        spark = df.sparkSession
        if not filesystem.exists(spark, self.path):
            return self.replace(df)
        partition_cols = list(self.partition_by)
        table = spark.read.load(
            self.path, self.format, df.schema, **FORMAT_OPTIONS.get(self.format, {})
        )
        existing_df = (
            table.selectExpr(
                "*", "regexp_replace(_metadata.file_path, '/[^/]*$', '') AS stored_in"
            )
            .fillna("", partition_cols)
            .join(
                materialize(keys_df.select(*partition_cols).distinct()),
                partition_cols,
                "left_semi",
            )
        )
        merged_df = materialize(
            df.unionByName(
                existing_df.join(keys_df.select(key), key, "left_anti").drop(
                    "stored_in"
                )
            )
        )
        # Dynamic overwrite skips partitions that end up with no rows, so they must be cleared explicitly.
        empty_partitions = materialize(
            existing_df.select(*partition_cols, "stored_in")
            .distinct()
            .join(merged_df, partition_cols, "left_anti")
        )
        self.replace_partitions(merged_df)
        for partition in empty_partitions.toLocalIterator():
            df.drop(*partition_cols).limit(0).write.save(
                unquote(partition.stored_in), self.format, "overwrite"
            )
        return self.read(spark, df.schema)

    def try_replace_owned(
        self, df: DataFrame, keys_df: DataFrame, key: str, apart: Sequence[str] = ()
    ) -> DataFrame:
        """Like ``replace_owned``, but a write failure in one partition doesn't block the others.

        Returns the ``key`` and ``error_text`` of the ``keys_df`` rows that weren't saved. Errors computing ``df`` are
        raised rather than reported as write failures. The ``apart`` columns further isolate failures within a partition.
        """
        failures = keys_df.selectExpr(key, "string(NULL) AS error_text").limit(0)
        try:
            self.replace_owned(df, keys_df, key)
            return failures
        except WRITE_ERRORS:
            df = materialize(df)
        try:
            filesystem.make_directory(df.sparkSession, self.path)
        except (OSError, *WRITE_ERRORS) as error:
            return keys_df.selectExpr(key, _error_text_expr(error))

        # Bisect the partitions on successive bits of their hash until the failing ones are isolated.
        partition_hash = f"xxhash64({', '.join([*self.partition_by, *apart])})"
        pending = [(0, 0)]
        while pending:
            n_bits, bits = pending.pop()
            predicate = f"{partition_hash} & {2**n_bits - 1} = {bits}"
            n_partitions = (
                keys_df.filter(predicate)
                .agg(*exprs(f"count(DISTINCT {partition_hash})"))
                .first()[0]
            )
            try:
                if n_partitions:
                    self.replace_owned(
                        df.filter(predicate), keys_df.filter(predicate), key
                    )
            except WRITE_ERRORS as error:
                if n_partitions > 1:
                    pending += [(n_bits + 1, bits), (n_bits + 1, bits + 2**n_bits)]
                else:
                    failures = failures.union(
                        keys_df.filter(predicate).selectExpr(
                            key, _error_text_expr(error)
                        )
                    )
        return failures

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        output_df = (
            df.hint("rebalance", *self.partition_by) if self.partition_by else df
        )
        if self.sort_by:
            output_df = output_df.sortWithinPartitions(
                *self.partition_by, *self.sort_by
            )
        output_df.write.save(
            self.path,
            self.format,
            "overwrite",
            list(self.partition_by) or None,
            partitionOverwriteMode=overwrite_mode,
            **FORMAT_OPTIONS.get(self.format, {}),
        )


def _error_text_expr(error: Exception) -> str:
    return f"{literal(str(getattr(error, 'java_exception', error)).splitlines()[0])} AS error_text"


def write_report(
    df: DataFrame, path: str, order_by: Sequence[str], line_expr: str
) -> None:
    """Write ``line_expr`` for each row as text. Lines are sorted by ``order_by`` when files are read in name order."""
    df.orderBy(*order_by).selectExpr(line_expr).write.mode("overwrite").text(path)
