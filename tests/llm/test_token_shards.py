"""Tests for the keyed permutation and the round trip from documents through shard files to token IDs."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from polargrid import filesystem
from polargrid.llm import queries
from polargrid.llm.feistel import Permutation
from polargrid.llm.token_shards import read_sequences, shard_name, write_token_shards
from tests.llm.corpora import (
    deduplicate_texts,
    documents,
    edge_case_documents,
    generate_text,
)

END_ID = 50256
ROWS = [
    (i * 7 % 40, generate_text(i, 3 * i)) for i in range(40)
] + edge_case_documents()


def reference_token_stream(texts: dict[int, str], plain_ids) -> list[int]:
    return [i for doc_id in sorted(texts) for i in (*plain_ids(texts[doc_id]), END_ID)]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 65_537])
def test_permutation_is_bijective(size):
    permutation = Permutation(size, "key")
    indices = np.arange(size)
    slots = permutation.forward(indices)
    assert sorted(slots) == list(indices) == list(permutation.backward(slots))


def test_permutation_is_pseudorandom_and_key_dependent():
    size, indices = 10**15 + 37, np.arange(10_000)
    first, second = (Permutation(size, key).forward(indices) for key in ("one", "two"))
    assert (
        np.abs(
            np.corrcoef([indices, first, second, np.roll(first, 1)]) - np.eye(4)
        ).max()
        < 0.05
    )
    assert first.max() < size and first.mean() / size == pytest.approx(0.5, abs=0.02)


def test_shards_store_token_stream_in_slot_order(spark, tokenizer, plain_ids, tmp_path):
    index_df = write_token_shards(
        documents(spark, ROWS),
        str(tmp_path),
        tokenizer,
        "k",
        100,
        sequences_per_shard=150,
    )
    index = sorted(index_df.collect())
    sequences = list(read_sequences(tmp_path.as_uri()))
    assert [row.slot for row in index] == list(range(len(sequences)))
    assert [row.sequence for row in index] == list(
        Permutation(len(index), "k").backward(np.arange(len(index)))
    )

    stream = reference_token_stream(deduplicate_texts(ROWS), plain_ids)
    in_stream_order = sorted(index, key=lambda row: row.sequence)
    padding = [END_ID] * (-len(stream) % 100)
    assert (
        np.concatenate([sequences[row.slot] for row in in_stream_order]).tolist()
        == stream + padding
    )
    assert sum(row.n_tokens for row in index) == len(stream)
    assert list(
        dict.fromkeys(i for row in in_stream_order for i in row.doc_ids)
    ) == list(deduplicate_texts(ROWS))
    for row in index[::50]:
        assert (
            zlib.crc32(
                (tmp_path / shard_name(row.shard)).read_bytes()[row.byte_offset :][:200]
            )
            == row.crc32
        )
    np.testing.assert_array_equal(
        list(read_sequences(tmp_path.as_uri(), 449)), sequences[449:]
    )


def test_shards_are_independent_of_partitioning_waves_and_interrupted_runs(
    spark, tokenizer, tmp_path
):
    (tmp_path / "5").mkdir()
    (tmp_path / "5" / shard_name(0)).write_bytes(b"left by a run that stopped")
    contents = []
    for n in (1, 5):
        df = documents(spark, ROWS[:40]).repartition(n)
        write_token_shards(
            df,
            f"{tmp_path}/{n}",
            tokenizer,
            sequence_length=64,
            sequences_per_shard=50,
            waves=n,
        )
        contents.append(
            {
                file.name: file.read_bytes()
                for file in (tmp_path / str(n)).glob("shard*")
            }
        )
    assert contents[0] == contents[1] and len(contents[0]) > 3


def test_handles_empty_input_and_rejects_existing_output(spark, tokenizer, tmp_path):
    assert (
        write_token_shards(documents(spark, []), str(tmp_path), tokenizer).count() == 0
    )
    assert list(read_sequences(tmp_path.as_uri())) == []
    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark, ROWS), str(tmp_path), tokenizer)


def test_training_order_shards_query_matches_reference(
    spark, sample_folder, sample_texts, plain_ids
):
    index = (
        queries.training_order_shards(spark, sample_folder)
        .orderBy("sequence")
        .collect()
    )
    sequences = list(read_sequences(filesystem.qualify_path(spark, index[0].location)))
    stream = np.concatenate([sequences[row.slot][: row.n_tokens] for row in index])
    assert stream.tolist() == reference_token_stream(sample_texts, plain_ids)
