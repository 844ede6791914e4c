"""Write a corpus as binary token shards in training order.

Each document's token ids, followed by an end-of-text id, are concatenated in ``doc_id`` order into one stream, which
is split into fixed-length *sequences*. A keyed permutation assigns each sequence a *slot*, and each range of slots
forms one *shard*: a headerless file of little-endian ids. Any sequence can be located from its slot and the stride, so
a trainer can resume with a single seek. The output depends only on the documents and the shard layout, not on
partitioning or cluster size.

Null or empty text produces only the end-of-text id, which also pads the last sequence. Empty input produces a metadata
file and no shards. Null and duplicate ids are handled by ``corpus.deduplicate_by_id``. Long documents span as many
sequences as needed. Other columns are ignored, regardless of their names.
"""

from __future__ import annotations

import json
import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polargrid import filesystem
from polargrid.functions.sql import exprs
from polargrid.llm.batches import flatten_to_bytes, is_run_start, index_within_run
from polargrid.llm.corpus import deduplicate_by_id, store
from polargrid.llm.feistel import Permutation
from polargrid.llm.tokenizer import VALID_TEXT_SQL, Tokenizer, to_binary_array
from polargrid.session import drop_materialized
from polargrid.sinks.locations import validate_output_location

METADATA_FILE = "shards.json"
END_OF_TEXT = "<|endoftext|>"
_INDEX_SCHEMA = "slot long, sequence long, shard long, byte_offset long, n_tokens long, doc_ids array<long>, crc32 long"


@dataclass(frozen=True)
class ShardMetadata:
    """The metadata needed to read the shards, stored in ``METADATA_FILE``."""

    tokenizer: str
    dtype: str
    end_id: int
    key: str
    sequence_length: int
    sequences_per_shard: int
    n_tokens: int

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize


def shard_name(shard_id: int) -> str:
    """Return the file name of a shard."""
    return f"shard-{shard_id:08d}.bin"


def write_token_shards(
    documents: DataFrame,
    location: str,
    tokenizer: Tokenizer,
    key: str = "epoch-0",
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    end_id: int | None = None,
    waves: int = 3,
) -> DataFrame:
    """Write the shards under ``location`` and return their index.

    The index has one row per sequence: ``slot``, ``sequence`` (position in the stream), ``shard``, ``byte_offset``
    within the shard, ``n_tokens`` excluding padding, the ordered ``doc_ids``, and the ``crc32`` of its bytes.

    ``end_id`` defaults to the tokenizer's ``END_OF_TEXT`` id. Shards are written in ``waves`` batches, so executor
    disks hold only one batch's share of the tokens at a time. Each file is written atomically and the metadata file is
    written last: an interrupted run can be retried in the same location, while rerunning a completed one raises
    ``FileExistsError``.
    """
    spark = documents.sparkSession
    end_id = tokenizer.special_ids[END_OF_TEXT] if end_id is None else end_id
    if min(sequence_length, sequences_per_shard, waves) < 1 or end_id < 0:
        raise ValueError(
            "lengths and counts must be positive, and the end id not negative"
        )
    location = filesystem.qualify_path(spark, validate_output_location(location))
    if filesystem.exists(spark, f"{location}/{METADATA_FILE}"):
        raise FileExistsError(f"{location} already holds token shards")

    dtype = "<u2" if max(tokenizer.n_ids - 1, end_id) < 2**16 else "<u4"
    tokens = store(
        _tokenize_documents(
            deduplicate_by_id(documents.select("doc_id", "text")),
            tokenizer,
            end_id,
            dtype,
        )
    )
    n_tokens = tokens.agg(F.sum("n_tokens")).first()[0] or 0
    metadata = ShardMetadata(
        tokenizer.name,
        dtype,
        end_id,
        key,
        sequence_length,
        sequences_per_shard,
        n_tokens,
    )
    # Use a sort-merge join: the offsets grow with the corpus and must not be broadcast or held in memory.
    fragments = store(
        _split_into_fragments(
            tokens.join(_with_stream_offsets(tokens).hint("merge"), "doc_id"), metadata
        )
    )
    drop_materialized(tokens)

    index = spark.createDataFrame([], _INDEX_SCHEMA).limit(0)
    shards_per_batch = max(1, math.ceil(metadata.n_shards / waves))
    for first_shard in range(0, metadata.n_shards, shards_per_batch):
        shard_range = range(
            first_shard, min(first_shard + shards_per_batch, metadata.n_shards)
        )
        index = index.union(
            store(_write_shard_batch(fragments, shard_range, metadata, location))
        )
    drop_materialized(fragments)
    filesystem.publish_text(
        spark, f"{location}/{METADATA_FILE}", json.dumps(asdict(metadata), indent=2)
    )
    return index


def read_sequences(location: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order from ``first_slot``, without Spark. ``location`` must include a URI scheme."""
    metadata = ShardMetadata(
        **json.loads(filesystem.read_file_in_task(f"{location}/{METADATA_FILE}"))
    )
    slot = first_slot
    while slot < metadata.n_sequences:
        shard_id, index_in_shard = divmod(slot, metadata.sequences_per_shard)
        end_slot = min(
            (shard_id + 1) * metadata.sequences_per_shard, metadata.n_sequences
        )
        fs, path = filesystem.get_arrow_filesystem(f"{location}/{shard_name(shard_id)}")
        with fs.open_input_file(path) as file:
            file.seek(index_in_shard * metadata.stride)
            for _ in range(slot, end_slot):
                yield np.frombuffer(
                    file.read(metadata.stride), metadata.dtype, metadata.sequence_length
                )
        slot = end_slot


def _tokenize_documents(
    documents: DataFrame, tokenizer: Tokenizer, end_id: int, dtype: str
) -> DataFrame:
    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for encoded in tokenizer.encode_words(batch["text"]):
                ids, offsets = encoded.documents(end_id, dtype)
                columns = [
                    batch["doc_id"][encoded.rows],
                    np.diff(offsets),
                    to_binary_array(ids, offsets),
                ]
                yield pa.record_batch(columns, ["doc_id", "n_tokens", "ids"])

    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", f"{VALID_TEXT_SQL} AS text"
    )
    return texts.mapInArrow(encode_batches, "doc_id long, n_tokens long, ids binary")


def _with_stream_offsets(tokens: DataFrame) -> DataFrame:
    """Return each document's token offset in the stream as ``before``.

    Prefix sums run in parallel per ``doc_id`` range partition; only the partition totals go through a global window.
    """
    partitioned = tokens.select("doc_id", "n_tokens").repartitionByRange("doc_id")
    doc_sizes = store(partitioned.selectExpr("*", "spark_partition_id() AS section"))
    partition_offsets = (
        doc_sizes.groupBy("section")
        .agg(*exprs("sum(n_tokens) AS total"))
        .selectExpr("section", "sum(total) OVER (ORDER BY section) - total AS earlier")
    )
    local_offsets = doc_sizes.selectExpr(
        "*",
        "sum(n_tokens) OVER (PARTITION BY section ORDER BY doc_id) - n_tokens AS within",
    )
    return local_offsets.join(partition_offsets, "section").selectExpr(
        "doc_id", "earlier + within AS before"
    )


def _split_into_fragments(tokens: DataFrame, metadata: ShardMetadata) -> DataFrame:
    """Split documents at sequence boundaries and tag each fragment with its ``sequence`` and ``slot``."""
    seq_length = metadata.sequence_length
    bytes_per_token = np.dtype(metadata.dtype).itemsize
    permutation = Permutation(metadata.n_sequences, metadata.key)

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (data, byte_offsets), stream_offsets = (
                flatten_to_bytes(batch["ids"]),
                batch["before"].to_numpy(),
            )
            first_seq = stream_offsets // seq_length
            last_seq = (stream_offsets + batch["n_tokens"].to_numpy() - 1) // seq_length
            row_indices = np.repeat(np.arange(len(batch)), last_seq - first_seq + 1)
            sequences = first_seq[row_indices] + index_within_run(row_indices)
            starts = (
                byte_offsets[row_indices]
                + np.maximum(sequences * seq_length - stream_offsets[row_indices], 0)
                * bytes_per_token
            )
            columns = [
                batch["doc_id"].take(row_indices),
                sequences,
                permutation.forward(sequences),
            ]
            ids = to_binary_array(data, np.append(starts, len(data)))
            yield pa.record_batch(
                [*columns, ids], ["doc_id", "sequence", "slot", "ids"]
            )

    return tokens.mapInArrow(
        split_batches, "doc_id long, sequence long, slot long, ids binary"
    )


def _write_shard_batch(
    fragments: DataFrame, shard_range: range, metadata: ShardMetadata, location: str
) -> DataFrame:
    """Write a range of shards, using one partition per shard."""
    sequences_per_shard = metadata.sequences_per_shard

    def write_group(table: pa.Table) -> pa.Table:
        return _write_shard(table, metadata, location)

    return (
        fragments.filter(
            f"slot >= {shard_range.start * sequences_per_shard} AND slot < {shard_range.stop * sequences_per_shard}"
        )
        .selectExpr(
            "*", f"int(slot DIV {sequences_per_shard} - {shard_range.start}) AS part"
        )
        .repartitionById(len(shard_range), "part")
        .groupBy("part")
        .applyInArrow(write_group, _INDEX_SCHEMA)
    )


def _write_shard(
    fragments: pa.Table, metadata: ShardMetadata, location: str
) -> pa.Table:
    fragments = fragments.sort_by([("slot", "ascending"), ("doc_id", "ascending")])
    run_starts = np.flatnonzero(is_run_start(fragments["slot"].to_numpy()))
    slots = fragments["slot"].to_numpy()[run_starts]
    offsets = np.append(run_starts, len(fragments))
    shard_ids, positions = np.divmod(slots, metadata.sequences_per_shard)

    sequences = np.full(
        (len(slots), metadata.sequence_length), metadata.end_id, metadata.dtype
    )
    n_tokens = np.zeros(len(slots), np.int64)
    for position, start, end in zip(positions, offsets, offsets[1:]):
        ids = np.frombuffer(
            b"".join(fragments["ids"][start:end].to_pylist()), metadata.dtype
        )
        sequences[position, : len(ids)], n_tokens[position] = ids, len(ids)
    filesystem.write_file_in_task(
        f"{location}/{shard_name(shard_ids[0])}", sequences.tobytes()
    )

    return pa.table(
        {
            "slot": slots,
            "sequence": fragments["sequence"].take(run_starts),
            "shard": shard_ids,
            "byte_offset": positions * metadata.stride,
            "n_tokens": n_tokens,
            "doc_ids": pa.ListArray.from_arrays(
                offsets.astype(np.int32), fragments["doc_id"].combine_chunks()
            ),
            "crc32": pa.array(map(zlib.crc32, sequences), pa.int64()),
        }
    )
