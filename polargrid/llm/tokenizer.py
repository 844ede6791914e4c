"""Batched byte-level BPE tokenization.

Token ids match those of the ``tokenizers`` library for the same file without added special tokens. As in that library,
a special token's string inside a text is encoded as that token. Encoding is about twenty times faster because each
batch is split into words and ``tiktoken`` runs only once per distinct word.

A *word* starts at a space or line feed that follows a non-whitespace character. No pre-token crosses such a boundary
or depends on the text beyond it, so a text's ids are the concatenation of its words' ids.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession

from polargrid.llm.batches import flatten_to_bytes, chunk_by_bytes

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
VALID_TEXT_SQL = "make_valid_utf8(coalesce(text, ''))"
WORD_START = re.compile(r"(?<=\S)(?=[ \n])")

# Byte-level BPE pre-tokenizer pattern. Whitespace is matched in blocks so long runs don't overflow the regex engine.
_PRE_TOKEN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{256})*\s+(?!\S)|\s+"""
# Bytes that map to themselves in a vocabulary file; all others map to code points starting at 256.
_PRINTABLE_BYTES = (*range(33, 127), *range(161, 173), *range(174, 256))
# Possible second-to-last bytes of a non-ASCII whitespace character in UTF-8.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
# Contains a word boundary, so it can never occur inside a word and is safe to use as a delimiter.
_SEPARATOR = "< >"
_BYTES_PER_BATCH = 8 << 20


@dataclass(frozen=True)
class EncodedWords:
    """The ``words`` of the texts in ``rows`` and their token ``ids``. ``bounds[i:i + 2]`` is text i's word range."""

    rows: slice
    words: pa.Array
    ids: pa.Array
    bounds: np.ndarray

    def documents(self, end_id: int, dtype: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the offsets of the texts."""
        offsets = self.ids.offsets.to_numpy()[self.bounds]
        return np.insert(
            self.ids.values.to_numpy().astype(dtype), offsets[1:], end_id
        ), offsets + np.arange(len(offsets))


class Tokenizer:
    """A byte-level BPE tokenizer, loaded once from a ``tokenizers`` JSON file and broadcast to the executors.

    ``path`` defaults to ``DEFAULT_TOKENIZER_FILE`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        config = json.loads(path.read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(
                f"{path} is not a plain byte-level BPE with ids in the order of its merges"
            )
        self.name = path.name
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.n_ids = (
            max(*config["model"]["vocab"].values(), *self.special_ids.values()) + 1
        )
        encoding = tiktoken.Encoding(
            path.name,
            pat_str=_PRE_TOKEN_PATTERN,
            mergeable_ranks=_build_merge_ranks(
                config["model"]["vocab"], self.special_ids
            ),
            special_tokens=self.special_ids | {_SEPARATOR: self.n_ids},
        )
        self._encoding = spark.sparkContext.broadcast(encoding)

    def encode(self, text: str) -> list[int]:
        """Return the token ids of a single text."""
        return self._encoding.value.encode(
            text, allowed_special=set(self.special_ids), disallowed_special=()
        )

    def encode_words(self, texts: pa.Array) -> Iterator[EncodedWords]:
        """Encode non-null, valid UTF-8 texts in chunks of a few megabytes."""
        for rows in chunk_by_bytes(texts, _BYTES_PER_BATCH):
            words, word_offsets = _split_into_words(texts[rows])
            dict_encoded = words.dictionary_encode()
            yield EncodedWords(
                rows,
                words,
                self._encode_each(dict_encoded.dictionary).take(dict_encoded.indices),
                word_offsets,
            )

    def _encode_each(self, words: pa.Array) -> pa.Array:
        word_list = pa.LargeListArray.from_arrays([0, len(words)], words)
        joined = (
            pc.binary_join(word_list, pa.scalar(_SEPARATOR, words.type))[0].as_py()
            + _SEPARATOR
        )
        ids = self._encoding.value.encode_to_numpy(joined, allowed_special="all")
        sep_indices = np.flatnonzero(ids == self.n_ids)
        return pa.LargeListArray.from_arrays(
            np.append(0, sep_indices - np.arange(len(sep_indices))),
            np.delete(ids, sep_indices),
        )


def to_binary_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the ids between each pair of consecutive offsets into one binary value."""
    byte_offsets = (offsets * ids.itemsize).astype(np.int64)
    packed = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
    )
    return packed.cast(pa.binary())


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, text_offsets = flatten_to_bytes(texts)
    space_indices = np.flatnonzero((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) + 1
    prev_byte = data[space_indices - 1]
    second_prev_byte = data[space_indices - 2]
    follows_space = (prev_byte <= ord(" ")) | (prev_byte >= 0x80) & np.isin(
        second_prev_byte, _WIDE_SPACE_BYTES
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_indices[~follows_space]] = is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_string(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    return words, np.searchsorted(boundaries, text_offsets)


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    unsupported = [config.get("normalizer"), pre_tokenizer.get("add_prefix_space")]
    unsupported += [
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported += [
        token[option]
        for token in config["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip")
    ]
    if any(unsupported):
        return False
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merge_ids == sorted(set(merge_ids))


def _build_merge_ranks(
    vocabulary: dict[str, int], special_ids: dict[str, int]
) -> dict[bytes, int]:
    non_printable_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    code_point_to_byte = {256 + i: byte for i, byte in enumerate(non_printable_bytes)}
    return {
        token.translate(code_point_to_byte).encode("latin-1"): token_id
        for token, token_id in vocabulary.items()
        if token not in special_ids
    }
