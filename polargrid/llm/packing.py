"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has three capacity limits: tokens, documents and attention cost. Attention cost is the sum of squared piece
lengths, assuming no cross-document attention. Pieces are hash-partitioned into pools of bounded size, each a
representative sample of the length distribution. Within a pool, pieces are assigned longest first to the best-fitting
sequence that satisfies all three limits. Pieces are never split to fit.

A null or empty text produces one piece containing only the end id. Empty input produces an empty result. Pieces of
equal length are placed in id order, and ties between sequences go to the one created first, so the result is
independent of partitioning. Null and duplicate document ids are handled by ``corpus.deduplicate_by_id``. A very long
text produces many full-length pieces, which are spread across pools. Other document columns are ignored regardless of
name.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from polargrid.functions.sql import exprs
from polargrid.llm.batches import index_within_run
from polargrid.llm.corpus import deduplicate_by_id, store
from polargrid.llm.tokenizer import VALID_TEXT_SQL, Tokenizer, to_binary_array

PIECES_PER_POOL = 8192
_PLACEMENT_COLUMNS = ("sequence_id", "offset")


def dot_product(
    weights: np.ndarray, demand: np.ndarray, left: np.ndarray
) -> np.ndarray:
    """Score each fit by the dot product of the weighted demand and the remaining capacity. Lower is better."""
    return (weights * demand) @ left


def residual_norm(
    weights: np.ndarray, demand: np.ndarray, left: np.ndarray
) -> np.ndarray:
    """Score each fit by the squared L2 norm of the weighted remaining capacity. Lower is better."""
    return np.square(weights) @ np.square(left)


@dataclass(frozen=True)
class Capacity:
    """Per-sequence capacity limits and the heuristic used to choose a sequence for each piece.

    ``attention`` defaults to the cost of one full-length piece. A piece that exceeds this limit by itself gets its own
    sequence. ``misfit`` is the cost function. It receives the three ``weights``, then the demand and the remaining
    capacity as fractions of the limits. The default weights prioritise tokens, which yields the fewest sequences.
    """

    tokens: int = 1024
    documents: int = 128
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    misfit: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray] = residual_norm

    def __post_init__(self):
        if self.limits.min() < 1 or min(self.weights) < 0:
            raise ValueError("capacities must be positive, and weights not negative")

    @property
    def limits(self) -> np.ndarray:
        return np.array(
            [
                self.tokens,
                self.documents,
                self.tokens**2 if self.attention is None else self.attention,
            ]
        )


def tokenize_into_pieces(
    documents: DataFrame, tokenizer: Tokenizer, end_id: int, max_tokens: int = 1024
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result only if it exceeds ``max_tokens``.

    Only the first piece of a document can be shorter than ``max_tokens``. The columns are ``doc_id``, ``piece`` (index
    within the document), ``start`` (token offset within the document), ``length``, and ``ids`` (token ids encoded as
    little-endian unsigned 32-bit integers).
    """
    if max_tokens < 1:
        raise ValueError("a piece needs room for a token")

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for encoded in tokenizer.encode_words(batch["text"]):
                yield _split_into_pieces(
                    batch["doc_id"][encoded.rows],
                    *encoded.documents(end_id, "<u4"),
                    max_tokens,
                )

    texts = deduplicate_by_id(documents.select("doc_id", "text"))
    return texts.selectExpr(
        "bigint(doc_id) AS doc_id", f"{VALID_TEXT_SQL} AS text"
    ).mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack(
    pieces: DataFrame,
    capacity: Capacity = Capacity(),
    pieces_per_pool: int = PIECES_PER_POOL,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, replacing columns with those names.

    ``pieces`` must contain ``doc_id``, ``piece`` and ``length``; other columns are passed through. Every row is packed,
    including duplicates. A length that is null or not between 1 and the token capacity raises an error.
    """
    pieces = store(pieces.drop(*_PLACEMENT_COLUMNS))
    n_pools = max(1, math.ceil(pieces.count() / pieces_per_pool))

    def pack_pool(pool_key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        sequences, offsets = vector_best_fit(table["length"].to_numpy(), capacity)
        sequence_ids = pa.array(sequences * n_pools + pool_key[0].as_py())
        return table.append_column("sequence_id", sequence_ids).append_column(
            "offset", pa.array(offsets)
        )

    schema = StructType(
        [
            *pieces.schema,
            *(StructField(name, LongType()) for name in _PLACEMENT_COLUMNS),
        ]
    )
    return pieces.groupBy(
        *exprs(f"pmod(xxhash64(doc_id, piece), {n_pools})")
    ).applyInArrow(pack_pool, schema)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence: ``sequence_id``, ``doc_ids``, ``lengths`` and ``ids``."""
    grouped_df = packed_df.groupBy("sequence_id").agg(
        *exprs(
            "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS pieces"
        )
    )
    ids_sql = "aggregate(pieces.ids, X'', (joined, more) -> concat(joined, more))"
    return grouped_df.selectExpr(
        "sequence_id",
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
        f"{ids_sql} AS ids",
    )


def vector_best_fit(
    lengths: np.ndarray, capacity: Capacity
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's 0-based sequence index and offset. ``lengths`` must be sorted in descending order."""
    if not ((lengths >= 1) & (lengths <= capacity.tokens)).all():
        raise ValueError(f"a piece must have 1 to {capacity.tokens} tokens")
    limits = capacity.limits
    weights = np.array(capacity.weights)
    lengths = lengths.astype(np.int64)
    demands = np.minimum(
        np.column_stack([lengths, np.ones_like(lengths), lengths**2]), limits
    )
    sequences = np.arange(len(lengths))
    offsets = np.zeros(len(lengths), np.int64)

    # The longest pieces reach a capacity limit by themselves, so their sequences are excluded from the search.
    n_full = n_sequences = int((demands == limits).any(axis=1).sum())
    remaining = np.repeat(limits[:, None], len(lengths), axis=1)
    for piece in range(n_full, len(lengths)):
        demand, selected = demands[piece], n_sequences
        candidates = n_full + np.flatnonzero(
            (remaining[:, n_full:n_sequences] >= demand[:, None]).all(axis=0)
        )
        if len(candidates):
            residual = (remaining.take(candidates, axis=1) - demand[:, None]) / limits[
                :, None
            ]
            selected = candidates[
                capacity.misfit(weights, demand / limits, residual).argmin()
            ]
        else:
            n_sequences += 1
        sequences[piece], offsets[piece] = (
            selected,
            capacity.tokens - remaining[0, selected],
        )
        remaining[:, selected] -= demand
    return sequences, offsets


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, bounds: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    doc_lengths = np.diff(bounds)
    n_pieces = -(-doc_lengths // max_tokens)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    piece_idx = index_within_run(doc_idx)
    end = doc_lengths[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * max_tokens
    start = np.maximum(end - max_tokens, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": to_binary_array(
                token_ids, np.append(bounds[doc_idx] + start, len(token_ids))
            ),
        }
    )
