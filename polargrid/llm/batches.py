"""Helpers for processing Arrow batches with NumPy in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import from_arrow_type

TEXT_BYTES = "CAST(coalesce(text, '') AS BINARY)"


def apply_text_udf(func: Callable[[bytes], object], return_type: pa.DataType) -> Column:
    """Apply ``func`` to the UTF-8 bytes of the ``text`` column as an Arrow UDF, treating null as empty."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], return_type)

    return arrow_udf(apply, from_arrow_type(return_type))(expr(TEXT_BYTES))


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets: the start of each text and the end of the last."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def chunk_by_bytes(texts: pa.Array, n_bytes: int) -> Iterator[slice]:
    """Split ``texts`` into consecutive slices, each smaller than ``n_bytes`` excluding its last text."""
    starts = np.flatnonzero(is_run_start(flatten_to_bytes(texts)[1][:-1] // n_bytes))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def index_within_run(values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based index within its run of consecutive equal values."""
    indices = np.arange(len(values))
    return indices - np.maximum.accumulate(np.where(is_run_start(values), indices, 0))


def map_small_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
    rows_per_call: int,
) -> DataFrame:
    """Like ``applyInArrow``, but batch many small groups into each call to reduce overhead.

    ``func`` receives about ``rows_per_call`` rows, sorted by the integer column ``key``. Groups are never split
    across calls, so the caller must bound the group size.
    """

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_group(batches, key, rows_per_call):
            yield from func(table).to_batches()

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(apply, schema)


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, n_rows: int
) -> Iterator[pa.Table]:
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        keys, start = table[key].to_numpy(), 0
        while start + n_rows < len(keys) and keys[start + n_rows - 1] != keys[-1]:
            end = int(np.searchsorted(keys, keys[start + n_rows - 1], "right"))
            yield table[start:end]
            start = end
        pending = table[start:].to_batches()
    if any(map(len, pending)):
        yield pa.Table.from_batches(pending)
