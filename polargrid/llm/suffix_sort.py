"""Suffix array construction within a single task, using bucket-pointer refinement (Schürmann and Stoye, 2007)."""

from __future__ import annotations

import numpy as np

from polargrid.llm.batches import is_run_start

GRAM_BYTES = 8
# Buckets are refined in batches of this many suffixes. Each batch uses the pointers updated by earlier batches.
_SUFFIXES_PER_BATCH = 8192


def byte_grams(data: np.ndarray) -> np.ndarray:
    """Encode the eight bytes starting at each position as an order-preserving integer, zero-padding at the end."""
    padded = np.concatenate([data, np.zeros(GRAM_BYTES, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=1).astype(np.uint64)


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of ``data``. The order of suffixes that share their first ``depth`` bytes is arbitrary.

    Suffixes are first bucketed by their leading q-gram, and each has a pointer to its bucket. A bucket whose suffixes
    share ``k`` bytes is then sorted by the pointers at offset ``k``. Pointers are updated immediately, so buckets that
    are already refined resolve many bytes of the next bucket in one step.
    """
    grams = byte_grams(data)
    order = np.argsort(grams)
    padded_length = len(data) + depth
    # Pointers decrease past the end of the data, so a suffix sorts before longer suffixes that have it as a prefix.
    pointers = len(data) - 1 - np.arange(padded_length)
    prefix_lengths = np.full(padded_length, GRAM_BYTES)

    def split_buckets(slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Create a bucket for each run of equal keys and return the slots that need further refinement."""
        is_bucket_start = is_run_start(keys)
        suffixes = order[slots]
        pointers[suffixes] = np.maximum.accumulate(np.where(is_bucket_start, slots, 0))
        is_singleton = is_bucket_start & np.roll(is_bucket_start, -1)
        return slots[~is_singleton & (prefix_lengths[suffixes] < depth)]

    def refine_buckets(slots: np.ndarray) -> np.ndarray:
        suffixes = order[slots]
        successors = suffixes + prefix_lengths[suffixes]
        keys = pointers[suffixes] * padded_length + pointers[successors]
        prefix_lengths[suffixes] = np.minimum(
            prefix_lengths[suffixes] + prefix_lengths[successors], depth
        )
        key_order = np.argsort(keys)
        order[slots] = suffixes[key_order]
        return split_buckets(slots, keys[key_order])

    unsorted = split_buckets(np.arange(len(data)), grams[order])
    batch_starts = np.searchsorted(
        unsorted, pointers[order[unsorted[::_SUFFIXES_PER_BATCH]]]
    )
    for slots in np.split(unsorted, batch_starts):
        while len(slots):
            slots = refine_buckets(slots)
    return order


def mark_duplicate_positions(
    data: np.ndarray, is_start: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the ``is_start`` positions whose next ``length`` bytes match those at an earlier start."""
    order = sort_suffixes(data, length)
    starts = order[is_start[order]]
    grams = byte_grams(data)
    matches_previous = np.arange(1, len(starts))
    for offset in (length - GRAM_BYTES, *range(0, length - GRAM_BYTES, GRAM_BYTES)):
        shifted = grams[offset:]
        matches_previous = matches_previous[
            shifted[starts[matches_previous]] == shifted[starts[matches_previous - 1]]
        ]
    first_occurrences = np.minimum.reduceat(
        starts, np.delete(np.arange(len(starts)), matches_previous)
    )
    is_duplicate = is_start.copy()
    is_duplicate[first_occurrences] = False
    return is_duplicate
