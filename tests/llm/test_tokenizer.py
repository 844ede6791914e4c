"""Compare encoding by distinct words with the ``tokenizers`` reference implementation."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from polargrid.llm.tokenizer import DEFAULT_TOKENIZER_FILE, WORD_START, Tokenizer

# Text fragments that exercise pre-tokenization edge cases.
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "'s",
    "'",
    "a",
    "é",
    "7",
    ".",
    "< >",
    "<",
    ">",
    "<|endoftext|>",
    "😀",
]
EDGE_CASE_FRAGMENTS += [
    " " * 255,
    "\n" * 512,
    "\x1c",
    "\x85",
    "\u00a0",
    "\u1680",
    "\u2003",
    "\u2028",
    "\u205f",
    "\u3000",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=30
).map("".join)


def encode_texts(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    chunks = (
        encoded.documents(0, "<u4")
        for encoded in tokenizer.encode_words(pa.array(texts, pa.string()))
    )
    return [
        tokens[:-1].tolist()
        for ids, offsets in chunks
        for tokens in np.split(ids, offsets[1:-1])
    ]


@given(st.lists(TEXT_STRATEGY, max_size=6))
@settings(max_examples=400, deadline=None)
def test_all_encoding_methods_match_reference(tokenizer, plain_ids, texts):
    expected = list(map(plain_ids, texts))
    assert encode_texts(tokenizer, texts) == expected
    assert [
        [i for word in WORD_START.split(text) for i in tokenizer.encode(word)]
        for text in texts
    ] == expected


def test_pair_based_and_rank_based_merges_are_equivalent():
    # If BPE encodes each token's text as that single token, no other adjacent pair can ever concatenate to it.
    reference = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    split_tokens = [
        token
        for token in reference.get_vocab()
        if len(reference.model.tokenize(token)) != 1
    ]
    assert split_tokens == ["<|endoftext|>"]


def test_encodes_batch_spanning_multiple_chunks(tokenizer, plain_ids, sample_texts):
    texts = list(sample_texts.values())[:200]
    assert encode_texts(tokenizer, texts * 20) == list(map(plain_ids, texts)) * 20


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
