"""Approximate maximum inner product search over a sharded graph index.

Vectors are hash-partitioned into shards by id, so clusters and duplicates cannot skew a shard. Each shard is sized to
fit in task memory and indexed with a robust-pruned graph (``pruned_graph``); vectors need not be normalised. The index
is a plain table that can be saved. Each shard is loaded once and all queries are streamed through it. Its beam width is
increased until a sample of the queries reaches the target recall against brute force. Candidates are then rescored
exactly in double precision, and Spark merges the per-shard top-k results.

Only the ``vec_id`` and ``embedding`` columns are read; other columns are ignored regardless of name. Vectors that fail
``vectors.IS_USABLE`` are skipped. Any dimensionality is supported, but only vectors of the same dimensionality are
compared. Ties are broken by the smaller id. Empty vector or query input produces an empty result. Null and duplicate
ids are handled by ``corpus.deduplicate_by_id``.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from polargrid.functions.sql import exprs
from polargrid.llm.batches import is_run_start, index_within_run
from polargrid.llm.corpus import deduplicate_by_id, store
from polargrid.llm.pruned_graph import (
    BATCH_SIZE,
    GraphSettings,
    beam_search,
    build_graph,
    normalize_vectors,
    insertion_order,
    rescale_vectors,
)
from polargrid.llm.vectors import IS_USABLE, to_matrix, cast_vectors

# Memory budget for a shard's vectors and edges. A task needs about five times this amount.
BYTES_PER_SHARD = 96 << 20
# Small tables are still split into up to this many shards, of a few thousand vectors each, to build in parallel.
MIN_SHARDS = 8
TARGET_RECALL = 0.97
# Number of queries, sampled by id hash, used to calibrate each shard's beam width.
CALIBRATION_QUERIES = 128

_SMALL_SHARD_SIZE = 2048
_BEAM_GROWTH = 1.5
_INDEX_SCHEMA = "dimensions int, shard long, node int, vec_id long, embedding array<double>, neighbours array<int>"
_RESULT_SCHEMA = "query_id long, vec_id long, score double"


def build_index(
    vectors: DataFrame,
    settings: GraphSettings = GraphSettings(),
    vectors_per_shard: int | None = None,
) -> DataFrame:
    """Build a sharded graph index with one row per vector.

    The columns are ``dimensions``, ``shard``, ``node``, ``vec_id``, ``embedding`` and the node's ``neighbours``.
    Identical vectors in a shard share a node. ``vectors_per_shard`` overrides the shard size derived from
    ``BYTES_PER_SHARD``.
    """

    def index_shard(table: pa.Table) -> pa.Table:
        unique_vectors, inverse = np.unique(
            to_matrix(table["embedding"]), axis=0, return_inverse=True
        )
        order = insertion_order(unique_vectors)
        edges = build_graph(unique_vectors[order], settings)
        nodes = np.argsort(order).astype(np.int32)[inverse.ravel()]
        neighbours = pa.FixedSizeListArray.from_arrays(
            edges[nodes].ravel(), edges.shape[1]
        ).cast(pa.list_(pa.int32()))
        return table.append_column("node", pa.array(nodes)).append_column(
            "neighbours", neighbours
        )

    n_shards_by_memory = (
        f"ceil(count * (8 * dimensions + {4 * settings.degree}) / {BYTES_PER_SHARD})"
    )
    n_shards = f"greatest({n_shards_by_memory}, least(ceil(count / {_SMALL_SHARD_SIZE}), {MIN_SHARDS}))"
    shard_sql = f"pmod(xxhash64(vec_id), {f'ceil(count / {vectors_per_shard})' if vectors_per_shard else n_shards})"
    valid_df = _filter_valid_vectors(vectors)
    sharded_df = valid_df.join(
        store(valid_df.groupBy("dimensions").count()), "dimensions"
    ).selectExpr("dimensions", f"{shard_sql} AS shard", "vec_id", "embedding")
    return store(
        sharded_df.groupBy("dimensions", "shard").applyInArrow(
            index_shard, _INDEX_SCHEMA
        )
    )


def search(
    index: DataFrame, queries: DataFrame, k: int, target_recall: float = TARGET_RECALL
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    The columns are ``query_id``, the 1-based ``rank``, ``vec_id`` and the exact ``score``. The vector with the query's
    own id is excluded. Recall is approximately ``target_recall`` or higher.
    """
    return _search_top_k(index, queries, k, target_recall)


def exact_search(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Run a brute-force version of ``search``, which provides the ground truth for ``recall``."""
    return _search_top_k(index, queries, k, None)


def recall(approximate_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of true nearest neighbours that were retrieved, or 1 if there are none."""
    hits = approximate_df.selectExpr("query_id", "vec_id", "1 AS hit")
    hit_rate = (
        exact_df.join(hits, ["query_id", "vec_id"], "left")
        .agg(*exprs("avg(coalesce(hit, 0))"))
        .first()[0]
    )
    return 1.0 if hit_rate is None else hit_rate


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    valid_df = deduplicate_by_id(
        cast_vectors(vectors).filter(IS_USABLE), "vec_id", "embedding"
    )
    return valid_df.selectExpr("size(embedding) AS dimensions", "*")


def _search_top_k(
    index: DataFrame, queries: DataFrame, k: int, target_recall: float | None
) -> DataFrame:
    if k < 1:
        raise ValueError("k must be at least 1")
    shard_counts = store(
        index.groupBy("dimensions").agg(*exprs("max(shard) + 1 AS n_shards"))
    )
    shard_queries = (
        _filter_valid_vectors(queries)
        .join(shard_counts, "dimensions")
        .selectExpr("*", "explode(sequence(0, n_shards - 1)) AS shard")
    )

    def search_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, runs in groupby(
            _split_batches_by_shard(batches),
            lambda run: (run["dimensions"][0], run["shard"][0]),
        ):
            index_batches, shard = [], None
            for run in runs:
                if run["node"][0].is_valid:
                    index_batches.append(run)
                elif shard or index_batches:
                    shard = shard or _Shard(
                        pa.Table.from_batches(index_batches), k, target_recall
                    )
                    index_batches = []
                    yield from shard.answers(run)

    combined_df = index.unionByName(
        shard_queries, allowMissingColumns=True
    ).repartition("dimensions", "shard")
    sorted_df = combined_df.sortWithinPartitions(
        "dimensions", "shard", *exprs("node IS NULL", "xxhash64(vec_id, shard)")
    )
    rank_sql = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    ranked_df = sorted_df.mapInArrow(search_shards, _RESULT_SCHEMA).selectExpr(
        "query_id", rank_sql, "vec_id", "score"
    )
    return ranked_df.filter(f"rank <= {k}")


def _split_batches_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each contains only index rows or only query rows, all for the same shard."""
    for batch in batches:
        keys = batch["dimensions"], batch["shard"], batch["node"].is_null()
        starts = np.flatnonzero(
            np.any([is_run_start(np.asarray(key)) for key in keys], axis=0)
        )
        yield from (
            batch[start:end] for start, end in pairwise([*starts.tolist(), len(batch)])
        )


class _Shard:
    """An in-memory shard that finds the top ``k`` by graph search, or by brute force if ``target_recall`` is None."""

    def __init__(self, table: pa.Table, k: int, target_recall: float | None):
        order = np.lexsort((table["vec_id"], table["node"]))
        self.vec_ids = table["vec_id"].to_numpy()[order]
        self.heads = np.flatnonzero(is_run_start(table["node"].to_numpy()[order]))
        self.points, self.edges = (
            to_matrix(table[name])[order[self.heads]]
            for name in ("embedding", "neighbours")
        )
        # Only the first k + 1 duplicates of a vector can matter: k results, plus the query itself.
        self.n_copies = np.minimum(np.diff(self.heads, append=len(table)), k + 1)
        self.searched = rescale_vectors(self.points)
        self.k = k
        self.target_recall = target_recall
        self.beam_width, self.n_calibrated = 2 * k + 1, 0

    def answers(self, queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield this shard's top ``k`` results for each query, with exact scores."""
        for start in range(0, len(queries), BATCH_SIZE):
            batch = pa.table(queries[start : start + BATCH_SIZE])
            batch_ids, query_vectors = batch["vec_id"].to_numpy(), to_matrix(
                batch["embedding"]
            )
            if self.target_recall is None:
                nodes = self._best_nodes(query_vectors, 2 * self.k + 1)
            else:
                self._calibrate(
                    query_vectors[: CALIBRATION_QUERIES - self.n_calibrated],
                    batch["n_shards"][0].as_py(),
                )
                nodes = self._beam(query_vectors)
            node_scores = np.column_stack(
                [
                    (self.points[column] * query_vectors).sum(axis=1)
                    for column in nodes.T
                ]
            )
            pair_idx = np.repeat(np.arange(nodes.size), self.n_copies[nodes.ravel()])
            query_ids = batch_ids[pair_idx // nodes.shape[1]]
            scores = node_scores.ravel()[pair_idx]
            candidate_ids = self.vec_ids[
                self.heads[nodes.ravel()[pair_idx]] + index_within_run(pair_idx)
            ]
            order = np.lexsort((candidate_ids, -scores, query_ids))
            order = order[candidate_ids[order] != query_ids[order]]
            top_k = order[index_within_run(query_ids[order]) < self.k]
            yield pa.record_batch(
                {
                    "query_id": query_ids[top_k],
                    "vec_id": candidate_ids[top_k],
                    "score": scores[top_k],
                }
            )

    def _beam(self, queries: np.ndarray) -> np.ndarray:
        return beam_search(
            self.searched, self.edges, normalize_vectors(queries), self.beam_width
        )[0]

    def _best_nodes(self, queries: np.ndarray, count: int) -> np.ndarray:
        """Return the top ``count`` nodes per query by brute force, in descending score order."""
        neg_scores = -queries @ self.points.T
        count = min(count, len(self.points))
        top_nodes = np.argpartition(neg_scores, count - 1, axis=1)[:, :count]
        return np.take_along_axis(
            top_nodes,
            np.take_along_axis(neg_scores, top_nodes, axis=1).argsort(axis=1),
            axis=1,
        )

    def _calibrate(self, sample: np.ndarray, n_shards: int) -> None:
        """Increase the beam width until the sample reaches the target recall or the beam covers the whole shard.

        Each node is weighted by the probability that its rank within the shard places it in the global top ``k + 1``,
        which includes the query's own row.
        """
        if not len(sample):
            return
        self.n_calibrated += len(sample)
        exact_nodes = self._best_nodes(sample, self.k + 1)
        binomial_pmf = reduce(
            np.convolve, [[1 - 1 / n_shards, 1 / n_shards]] * (self.k + 1)
        )
        rank_weights = binomial_pmf[:0:-1].cumsum()[::-1][: exact_nodes.shape[1]]
        while self.beam_width < len(self.points):
            is_found = (exact_nodes[:, :, None] == self._beam(sample)[:, None]).any(
                axis=2
            )
            if (
                np.average(is_found.mean(axis=0), weights=rank_weights)
                >= self.target_recall
            ):
                break
            self.beam_width = math.ceil(self.beam_width * _BEAM_GROWTH)
