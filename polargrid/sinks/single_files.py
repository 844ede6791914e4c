"""Single-file Parquet outputs that are written, replaced and read independently of each other."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from polargrid import filesystem


class _WriteRejected(Exception):
    """Raised to abort writing a file. The message is the rejection reason."""


def write_file_per_key(
    df: DataFrame,
    keys: Sequence[str],
    path_col: str,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter,
    summed: Sequence[str] = (),
    veto: str | None = None,
    gathered: bool = False,
) -> DataFrame:
    """Write one file per distinct value of ``keys`` to the fully qualified path in ``path_col``.

    Files are written lazily, when the result is evaluated. Each file's batches pass through ``transform`` and are
    streamed to the file system, and the file atomically replaces any existing one. The result has one row per file:
    ``keys``, the totals of the ``summed`` columns after ``transform``, and ``error_text`` if the write failed. If any
    row has a rejection reason in the ``veto`` column, its file is skipped and the result reports the reason.

    Set ``gathered`` to skip the shuffle only if each file's rows are guaranteed to be in one partition already.
    """
    reason_exprs = (f"string(NULL) AS {name}" for name in ("error_text", veto) if name)
    schema = df.selectExpr(
        *keys, *(f"0D AS {name}" for name in summed), *reason_exprs
    ).schema
    arrow_schema = to_arrow_schema(schema)

    def validate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        if veto and batch[veto].null_count < len(batch):
            raise _WriteRejected(batch[veto].drop_null()[0].as_py())
        return batch

    def write_group(batches: Iterator[pa.RecordBatch]) -> dict:
        first = next(batches)
        try:
            return _write_file(
                first[path_col][0].as_py(),
                transform(map(validate_batch, chain([first], batches))),
                summed,
            )
        except _WriteRejected as reason:
            return {veto: str(reason)}
        except OSError as error:
            return {"error_text": str(error)}

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Write every column as nullable so that a file's schema doesn't depend on how its rows were computed.
        nullable_batches = (
            pa.RecordBatch.from_arrays(batch.columns, batch.column_names)
            for batch in batches
        )
        for key, group in groupby(
            _split_batches_by_key(nullable_batches, keys), itemgetter(0)
        ):
            result = (
                dict(zip(keys, key))
                | dict.fromkeys(summed, 0)
                | write_group(batch_slice for _, batch_slice in group)
            )
            yield pa.RecordBatch.from_pylist([result], arrow_schema)

    # Files share Arrow batches because a stream per file would cost about as much as writing it. Repartition on a hash
    # of the keys, which always forces the shuffle: after a join on the same keys, Spark may eliminate a shuffle on the
    # raw keys and then split a skewed join key across partitions.
    partitioned_df = df if gathered else df.repartition(xxhash64(*keys))
    return partitioned_df.sortWithinPartitions(*keys).mapInArrow(
        write_partition, schema
    )


def _split_batches_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split the batches wherever the ``keys`` change, yielding ``(key values, slice)`` pairs."""
    for batch in batches:
        start = 0
        for key, rows in groupby(zip(*(batch[name].to_pylist() for name in keys))):
            batch_slice = batch.slice(start, len(list(rows)))
            yield key, batch_slice
            start += len(batch_slice)


def _write_file(
    location: str, batches: Iterator[pa.RecordBatch], summed: Sequence[str]
) -> dict[str, float]:
    first, sums = next(batches), dict.fromkeys(summed, 0)
    with (
        filesystem.stream_in_task(location) as stream,
        pq.ParquetWriter(
            stream, first.schema, use_dictionary=False, store_schema=False
        ) as writer,
    ):
        for batch in chain([first], batches):
            writer.write_batch(batch)
            sums = {
                name: total + pc.sum(batch[name], min_count=0).as_py()
                for name, total in sums.items()
            }
    return sums
