"""Split texts into segments so that identical substrings fall into segments with the same key.

The *anchor* of a substring is its minimizer: the smallest hash among its k-grams, for some shorter length k.
Adjacent substrings usually share an anchor, and a consecutive run with the same anchor is a *segment*.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from polargrid.llm.batches import flatten_to_bytes, is_run_start, index_within_run
from polargrid.llm.suffix_sort import GRAM_BYTES, byte_grams

# Compute anchors in chunks of this many substrings so the arrays fit in the CPU cache.
_STRINGS_PER_STEP = 32_768
# Periodic text keeps the same anchor indefinitely, so its segments are split at multiples of this size.
_PERIODIC_SEGMENT_SIZE = 256
_POSITION_MASK = np.uint64(2**24 - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_shared_segments(
    passages: DataFrame, length: int, anchor_bytes: int
) -> DataFrame:
    """Return segments whose anchor occurs more than once. Only these can contain a duplicate substring.

    ``passages`` has ``doc_id``, ``origin`` and ``bytes``. Each segment has both ids, its ``anchor``, the ``start``
    offset of its first ``length``-byte substring in the passage, and ``n_strings``. No text is shuffled. An anchor's
    occurrences are numbered within each batch and the number is part of the window key, so a window partition has
    at most one row per batch.
    """

    def segment_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _split_into_segments(batch, length, max(anchor_bytes, GRAM_BYTES))

    return (
        passages.filter(f"length(bytes) >= {length}")
        .mapInArrow(
            segment_batches,
            "doc_id long, origin int, start int, n_strings int, anchor long, occurrence int",
        )
        .selectExpr(
            "*",
            "count(*) OVER (PARTITION BY anchor, greatest(occurrence, 1)) AS n_batches",
        )
        .filter("occurrence > 0 OR n_batches > 1")
        .drop("occurrence", "n_batches")
    )


def _split_into_segments(
    batch: pa.RecordBatch, length: int, anchor_bytes: int
) -> pa.RecordBatch:
    """Return a batch's segments. ``occurrence`` is 0 if the anchor is unique in the batch, else it counts from 1."""
    data, offsets = flatten_to_bytes(batch["bytes"])
    chunk_starts = range(0, len(data) - length + 1, _STRINGS_PER_STEP)
    change_points, anchors = map(
        np.concatenate,
        zip(
            *(
                _find_anchor_changes(data, start, length, anchor_bytes)
                for start in chunk_starts
            )
        ),
    )

    start_limits = offsets[1:] - length + 1
    boundaries = np.sort(
        np.concatenate([change_points, offsets[:-1], start_limits]), kind="stable"
    )
    row_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    is_valid = (boundaries[:-1] < start_limits[row_idx]) & (
        boundaries[:-1] < boundaries[1:]
    )
    starts = boundaries[:-1][is_valid]
    sizes = np.diff(boundaries)[is_valid]
    row_idx = row_idx[is_valid]
    anchors = anchors[np.searchsorted(change_points, starts, "right") - 1]

    run_starts = np.flatnonzero(
        is_run_start(anchors)
        | is_run_start(row_idx)
        | is_run_start(starts // _PERIODIC_SEGMENT_SIZE)
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_idx[run_starts]),
            "origin": batch["origin"].take(row_idx[run_starts]),
            "start": (starts - offsets[row_idx])[run_starts].astype(np.int32),
            "n_strings": np.add.reduceat(sizes, run_starts).astype(np.int32),
            "anchor": anchors[run_starts].view(np.int64),
            "occurrence": _number_occurrences(anchors)[run_starts],
        }
    )


def _find_anchor_changes(
    data: np.ndarray, start: int, length: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """For one chunk, return the offsets where the anchor's position changes, and the anchor at each offset."""
    chunk = data[start : start + _STRINGS_PER_STEP + length - 1]
    grams = byte_grams(chunk)[: 1 - GRAM_BYTES]
    hashes = _scrambled(
        _widen_windows(
            grams,
            GRAM_BYTES,
            anchor_bytes,
            lambda left, right: _scrambled(left) + right,
        )
    )
    hashes_with_position = hashes & ~_POSITION_MASK | np.arange(
        len(hashes), dtype=np.uint64
    )
    minimizers = _widen_windows(
        hashes_with_position, anchor_bytes, length, np.minimum, overlap=anchor_bytes - 1
    )
    change_points = np.flatnonzero(is_run_start(minimizers))
    return start + change_points, hashes[minimizers[change_points] & _POSITION_MASK]


def _widen_windows(
    values: np.ndarray,
    width: int,
    target_width: int,
    combine: Callable,
    overlap: int = 0,
) -> np.ndarray:
    """Combine values for ``width``-byte sliding windows into values for ``target_width``-byte windows by doubling."""
    while width < target_width:
        step = min(width - overlap, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _scrambled(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    values ^= values >> 32
    values *= _HASH_MULTIPLIER
    return values


def _number_occurrences(anchors: np.ndarray) -> np.ndarray:
    order = np.argsort(anchors, kind="stable")
    n_preceding = index_within_run(anchors[order])
    occurrences = np.empty(len(anchors), np.int32)
    occurrences[order] = np.where(
        n_preceding + np.roll(n_preceding, -1) > 0, n_preceding + 1, 0
    )
    return occurrences
