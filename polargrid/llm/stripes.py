"""N-gram counting with stripes, which map each prefix to counts of the words that follow it (Lin and Dyer, 2010).

A stripe's total includes occurrences with no following word. To bound stripe size, the stripe of a frequent prefix is
split into parts by a hash of the next word. Words are UTF-8 bytes, and a prefix is its words joined by spaces.

Most stripes have a single entry and are smaller than the per-row overhead, so stripes with the same shuffle
destination are packed into one row, called a *bundle*.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from polargrid.llm.batches import flatten_to_bytes, is_run_start

# Phrases never span a phrase delimiter. Word separators only split words.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_SEPARATORS = b" \t"
# The ``part`` of an unsplit stripe. The parts of a split stripe are numbered from 1.
UNSPLIT_PART = 0
BUNDLE_SCHEMA = """
    bucket int, lang string, prefixes binary, parts array<long>, totals array<long>, sizes array<long>, words binary,
    counts array<long>"""

_IS_PHRASE_DELIMITER = np.isin(np.arange(256), list(PHRASE_DELIMITERS))
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(PHRASE_DELIMITERS + WORD_SEPARATORS))
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_SPACE = pa.scalar(b" ")
_NEWLINE = pa.scalar(b"\n")
# Spreads the parts of a stripe across the 32-bit partition key space.
_PART_STRIDE = 0x9E3779B1


class TokenizedTexts(NamedTuple):
    """Each token's ``vocabulary`` index (``number``), ``text`` index, and whether its phrase continues after it."""

    vocabulary: pa.Array
    number: np.ndarray
    text: np.ndarray
    goes_on: np.ndarray


class StripeSplitCounts(NamedTuple):
    """Number of parts per word's stripe: ``counts`` for the sorted ``checksums``, with ``others`` as the default."""

    checksums: np.ndarray
    counts: np.ndarray
    others: int

    def of(self, checksums: np.ndarray) -> np.ndarray:
        """Look up the number of parts for each word checksum."""
        idx = self.checksums.searchsorted(checksums)
        return np.where(
            np.append(self.checksums, -1)[idx] == checksums,
            np.append(self.counts, 0)[idx],
            self.others,
        )


class Stripes(NamedTuple):
    """Columnar stripes.

    ``lang``, ``prefix``, ``part`` and ``total`` have one value per stripe; ``stripe``, ``word`` and ``n`` have one
    value per entry.
    """

    lang: pa.DictionaryArray
    prefix: pa.Array
    part: np.ndarray
    total: np.ndarray
    stripe: np.ndarray
    word: pa.Array
    n: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize binary texts into words, lowercasing A-Z."""
    data, bounds = flatten_to_bytes(texts)
    # Insert a delimiter before each text and after the last one so that words and phrases never span two texts.
    data = np.insert(data, bounds, PHRASE_DELIMITERS[0])
    in_word = _IS_WORD_BYTE[data]
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T + 1
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(_LOWERCASE_TABLE[data[in_word]]),
    ]
    words = pa.Array.from_buffers(pa.binary(), len(starts), buffers).dictionary_encode()

    is_phrase_start = np.zeros(len(starts) + 1, bool)
    is_phrase_start[starts.searchsorted(np.flatnonzero(_IS_PHRASE_DELIMITER[data]))] = (
        True
    )
    n_words = np.diff(starts.searchsorted(bounds + np.arange(len(bounds))))
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        np.arange(len(texts)).repeat(n_words),
        ~is_phrase_start[1:],
    )


def checksums(vocabulary: pa.Array) -> np.ndarray:
    """Return the CRC-32 of each word."""
    return np.fromiter(
        map(zlib.crc32, vocabulary.to_numpy(zero_copy_only=False)),
        np.int64,
        len(vocabulary),
    )


def build_bundles(
    languages: pa.Array,
    texts: pa.Array,
    max_prefix_length: int,
    split_counts: StripeSplitCounts,
    n_buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the stripes of the texts as bundles, one batch per prefix length.

    A prefix is no more frequent than its rarest word, so it is split into as many parts as that word. An unsplit stripe
    inherits the partition key, and therefore the bucket, of the entry it extends.
    """
    words = split_words(texts)
    languages = languages.dictionary_encode()
    word_checksums = checksums(words.vocabulary)
    word_parts = split_counts.of(word_checksums)
    sentinel = len(words.vocabulary)

    # For each occurrence of a prefix of the current length, track its end position and its distinct prefix id.
    ends = np.arange(len(words.number))
    language, word, _, prefix_ids = _count_distinct_pairs(
        languages.indices.to_numpy()[words.text], words.number
    )
    prefixes = words.vocabulary.take(word)
    n_parts = word_parts[word]
    keys = word_checksums[word]
    for length in range(1, max_prefix_length + 1):
        has_next = words.goes_on[ends]
        next_word = np.where(
            has_next, words.number.take(ends + 1, mode="clip"), sentinel
        )
        prefix, word, count, entry_ids = _count_distinct_pairs(prefix_ids, next_word)
        part = np.where(
            n_parts[prefix] > 1,
            1 + np.append(word_checksums, 0)[word] % n_parts[prefix],
            UNSPLIT_PART,
        )
        stripe_prefix, part, _, stripe = _count_distinct_pairs(prefix, part)
        lang = pa.DictionaryArray.from_arrays(
            language[stripe_prefix], languages.dictionary
        )
        is_word = word != sentinel
        entries = stripe[is_word], words.vocabulary.take(word[is_word]), count[is_word]
        stripes = Stripes(
            lang,
            prefixes.take(stripe_prefix),
            part,
            _sum_by_group(stripe, count, len(stripe_prefix)),
            *entries,
        )
        keys = (keys[stripe_prefix] + part * pow(_PART_STRIDE, length, 2**32)) % 2**32
        yield pack_bundles(stripes, keys % n_buckets)

        if length < max_prefix_length:
            ends = ends[has_next] + 1
            prefix_ids = entry_ids[has_next]
            word = np.where(is_word, word, 0)
            language = language[prefix]
            n_parts = np.minimum(n_parts[prefix], word_parts[word])
            keys = keys[stripe]
            prefixes = pc.binary_join_element_wise(
                prefixes.take(prefix), words.vocabulary.take(word), _SPACE
            )


def pack_bundles(stripes: Stripes, bucket: np.ndarray) -> pa.RecordBatch:
    """Pack stripes into one ``BUNDLE_SCHEMA`` row per language and bucket.

    ``bucket`` holds the bucket of each stripe. Prefixes and words are stored newline-delimited.
    """
    bucket, language, n_stripes, bundle = _count_distinct_pairs(
        bucket, stripes.lang.indices.to_numpy()
    )
    stripe_order = _stable_argsort(bundle)
    entry_order = _stable_argsort(bundle[stripes.stripe])
    n_entries = np.bincount(bundle[stripes.stripe], minlength=len(bucket))
    return pa.record_batch(
        {
            "bucket": bucket.astype(np.int32),
            "lang": stripes.lang.dictionary.take(language),
            "prefixes": pc.binary_join(
                _to_list_array(stripes.prefix.take(stripe_order), n_stripes), _NEWLINE
            ),
            "parts": _to_list_array(stripes.part[stripe_order], n_stripes),
            "totals": _to_list_array(stripes.total[stripe_order], n_stripes),
            "sizes": _to_list_array(
                np.bincount(stripes.stripe, minlength=len(bundle))[stripe_order],
                n_stripes,
            ),
            "words": pc.binary_join(
                _to_list_array(stripes.word.take(entry_order), n_entries), _NEWLINE
            ),
            "counts": _to_list_array(stripes.n[entry_order], n_entries),
        }
    )


def merge_bundles(bundles: pa.RecordBatch) -> Stripes:
    """Unpack the bundles and sum matching stripes element-wise."""

    def flatten_column(column: str) -> np.ndarray:
        return bundles[column].flatten().to_numpy()

    def split_lines(column: str) -> pa.DictionaryArray:
        non_empty = bundles[column].filter(pc.not_equal(bundles[column], b""))
        return (
            pc.split_pattern(non_empty, _NEWLINE.as_py()).flatten().dictionary_encode()
        )

    languages = bundles["lang"].dictionary_encode()
    prefixes = split_lines("prefixes")
    words = split_lines("words")
    language_ids = languages.indices.to_numpy().repeat(bundles["parts"].value_lengths())
    prefix, language, _, prefix_ids = _count_distinct_pairs(
        prefixes.indices.to_numpy(), language_ids
    )
    stripe_prefix, part, _, stripe_ids = _count_distinct_pairs(
        prefix_ids, flatten_column("parts")
    )
    stripe, word, _, entry_ids = _count_distinct_pairs(
        stripe_ids.repeat(flatten_column("sizes")), words.indices.to_numpy()
    )
    return Stripes(
        pa.DictionaryArray.from_arrays(language[stripe_prefix], languages.dictionary),
        prefixes.dictionary.take(prefix[stripe_prefix]),
        part,
        _sum_by_group(stripe_ids, flatten_column("totals"), len(stripe_prefix)),
        stripe,
        words.dictionary.take(word),
        _sum_by_group(entry_ids, flatten_column("counts"), len(word)),
    )


def filter_frequent(stripes: Stripes, min_count: int) -> pa.RecordBatch:
    """Return ``lang``, ``prefix``, ``total`` and a ``following`` map of the entries with count >= ``min_count``.

    Unsplit stripes with a total below ``min_count`` are dropped. Parts are always kept, as their totals are partial.
    """
    entry_ids = np.flatnonzero(stripes.n >= min_count)
    stripe_ids = np.flatnonzero(
        (stripes.total >= min_count) | (stripes.part != UNSPLIT_PART)
    )
    offsets = np.append(
        stripes.stripe[entry_ids].searchsorted(stripe_ids), len(entry_ids)
    ).astype(np.int32)
    return pa.record_batch(
        {
            "lang": stripes.lang.take(stripe_ids).dictionary_decode(),
            "prefix": stripes.prefix.take(stripe_ids),
            "total": stripes.total[stripe_ids],
            "following": pa.MapArray.from_arrays(
                offsets, stripes.word.take(entry_ids), stripes.n[entry_ids]
            ),
        }
    )


def _count_distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the first and second elements of the sorted distinct pairs, their counts, and the inverse indices."""
    packed = first.astype(np.int64) << 32 | second
    order = np.argsort(packed)
    is_new = is_run_start(packed[order])
    inverse = np.empty(len(packed), np.int64)
    inverse[order] = np.cumsum(is_new) - 1
    distinct = packed[order[is_new]]
    return (
        distinct >> 32,
        distinct & 0xFFFFFFFF,
        np.diff(np.flatnonzero(is_new), append=len(packed)),
        inverse,
    )


def _sum_by_group(
    group_ids: np.ndarray, counts: np.ndarray, n_groups: int
) -> np.ndarray:
    sums = np.zeros(n_groups, np.int64)
    np.add.at(sums, group_ids, counts)
    return sums


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    return np.sort(values << 32 | np.arange(len(values))) & 0xFFFFFFFF


def _to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, lengths.cumsum()).astype(np.int32), values
    )
