"""Near-duplicate detection with SimHash.

When split into blocks, fingerprints that differ in at most ``d`` bits match on all but at most ``d`` blocks. Each
combination of potentially matching blocks is a join key, and Hamming distances are verified among the fingerprints
that share a key. Identical fingerprints are deduplicated first, and each bucket emits a spanning forest instead of all
matching pairs.

Null, empty or blank text has fingerprint zero and is matched like any other text. Empty input produces empty output.
Null and duplicate ids are handled by ``corpus.deduplicate_by_id``. Each text is hashed in full by a single task,
however long it is. Extra columns are ignored or passed through, regardless of their names.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from polargrid.functions.sql import exprs
from polargrid.llm.batches import map_small_groups, apply_text_udf
from polargrid.llm.corpus import deduplicate_by_id, store
from polargrid.operators.components import label_components, find_component_labels
from polargrid.session import drop_materialized

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Buckets with more fingerprints than this are split into tiles of this size, which are compared in separate tasks.
TILE_SIZE = 1024
# Shuffling one fingerprint costs about as much as this many comparisons.
_COMPARISONS_PER_SHUFFLED_ROW = 100
_ROWS_PER_CALL = 16_384


def compute_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id`` and the 64-bit SimHash ``fingerprint``, as a long, for each row.

    Text is split on ASCII whitespace and A-Z is lowercased. A shingle is ``shingle_words`` words joined by spaces, or
    all words of a shorter text. A bit is set if more than half of the shingles' XXH64 hashes have it, so ties give 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint = apply_text_udf(
        partial(_compute_fingerprint, shingle_words=shingle_words), pa.int64()
    )
    return documents.select("doc_id", fingerprint.alias("fingerprint"))


def near_copy_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each document (see ``group_fingerprints``)."""
    fingerprints = store(
        compute_fingerprints(
            deduplicate_by_id(documents.select("doc_id", "text")), shingle_words
        )
    )
    return group_fingerprints(fingerprints, max_distance)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns."""
    documents = deduplicate_by_id(documents)
    groups = group_fingerprints(
        store(compute_fingerprints(documents, shingle_words)), max_distance
    )
    duplicates = store(groups.filter("doc_id != component_id").select("doc_id"))
    return documents.join(
        duplicates, documents["doc_id"] == duplicates["doc_id"], "left_anti"
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` reachable via edges of Hamming distance <= ``max_distance``."""
    nodes = store(
        fingerprints.groupBy("fingerprint").agg(*exprs("bigint(min(doc_id)) AS node"))
    )
    members = store(
        _assign_buckets(nodes, block_masks(nodes.count(), max_distance), tile_size)
    )
    edges = _find_edges(
        members.selectExpr("xxhash64(bucket, tile) AS meeting", "node", "fingerprint"),
        max_distance,
    )
    labels = label_components(edges)
    skewed_members = members.filter("tiles > 1")
    if not skewed_members.isEmpty():
        cross_tile_edges = _find_edges(
            _assign_cross_tile_pairs(skewed_members, labels, tile_size), max_distance
        )
        labels = label_components(
            cross_tile_edges.union(
                _symmetrize_edges(labels.selectExpr("node", "label AS other"))
            )
        )
        drop_materialized(cross_tile_edges)
    drop_materialized(members, edges)
    components = nodes.join(labels, "node", "left").selectExpr(
        "fingerprint", "coalesce(label, node) AS component_id"
    )
    return fingerprints.join(components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def block_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``max_distance`` match under at least one mask.

    More blocks mean more masks but smaller buckets. The block count is chosen to minimize the estimated cost for the
    corpus and never affects which pairs are found.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must lie between 0 and {BITS - 1}")

    def estimate_cost(n_blocks: int) -> float:
        bucket_size = n_fingerprints / 2 ** (
            BITS * (n_blocks - max_distance) / n_blocks
        )
        return math.comb(n_blocks, max_distance) * (
            _COMPARISONS_PER_SHUFFLED_ROW + bucket_size
        )

    n_blocks = min(range(max_distance + 1, BITS + 1), key=estimate_cost)
    blocks = [
        2**end - 2**start
        for start, end in pairwise(BITS * i // n_blocks for i in range(n_blocks + 1))
    ]
    return [
        sum(key_blocks) for key_blocks in combinations(blocks, n_blocks - max_distance)
    ]


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def _assign_buckets(nodes: DataFrame, masks: list[int], tile_size: int) -> DataFrame:
    """Return the nodes of each non-singleton ``bucket``, with its number of ``tiles`` and each node's ``tile``."""
    signed_masks = np.array(masks, np.uint64).view(np.int64)
    keys = ", ".join(
        f"xxhash64({i}, fingerprint & {mask}L)" for i, mask in enumerate(signed_masks)
    )
    entries = nodes.selectExpr(
        "node", "fingerprint", f"explode(array({keys})) AS bucket"
    )
    bucket_sizes = entries.groupBy("bucket").count().filter("count > 1")
    tile_counts = store(
        bucket_sizes.selectExpr("bucket", f"ceil(count / {tile_size}) AS tiles")
    )
    return entries.join(tile_counts, "bucket").selectExpr(
        "*", "pmod(xxhash64(bucket, fingerprint), tiles) AS tile"
    )


def _assign_cross_tile_pairs(
    skewed_members: DataFrame, labels: DataFrame, tile_size: int
) -> DataFrame:
    """Assign comparison groups that pair each outlier in a skewed bucket with every tile of that bucket.

    A skewed bucket is mostly a single cluster of near-duplicates, already connected by the edges within tiles. Any
    missing edge has an endpoint outside the bucket's largest component (``family``); those nodes are the outliers.
    """
    labelled = skewed_members.join(labels, "node", "left").selectExpr(
        "bucket", "tiles", "tile", "fingerprint", "coalesce(label, node) AS node"
    )
    largest_components = (
        labelled.groupBy("bucket", "node")
        .count()
        .groupBy("bucket")
        .agg(
            *exprs(
                "max_by(node, struct(count, node)) AS family",
                "sum(count) - max(count) AS n_strays",
            )
        )
        .filter("n_strays > 0")
        .selectExpr("bucket", "family", f"ceil(n_strays / {tile_size}) AS parties")
    )
    members = labelled.join(store(largest_components), "bucket")
    replicas = members.selectExpr(
        "bucket",
        "node",
        "fingerprint",
        "tile",
        "explode(sequence(0, parties - 1)) AS party",
    )
    outliers = members.filter("node != family").selectExpr(
        "bucket",
        "node",
        "fingerprint",
        "explode(sequence(0, tiles - 1))",
        "pmod(xxhash64(fingerprint), parties)",
    )
    return replicas.union(outliers).selectExpr(
        "xxhash64(bucket, tile, party) AS meeting", "node", "fingerprint"
    )


def _find_edges(candidates: DataFrame, max_distance: int) -> DataFrame:
    build_forest = partial(_build_spanning_forest, max_distance=max_distance)
    edges = map_small_groups(
        candidates, "meeting", build_forest, "node long, other long", _ROWS_PER_CALL
    )
    return store(_symmetrize_edges(edges).distinct())


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _build_spanning_forest(rows: pa.Table, max_distance: int) -> pa.Table:
    """Return at most one edge per node, connecting the near-duplicates within each comparison group (``meeting``)."""
    group_ids = rows["meeting"].to_numpy()
    bits = rows["fingerprint"].to_numpy().view(np.uint64)
    nodes, node_indices = np.unique(rows["node"].to_numpy(), return_inverse=True)
    labels = np.arange(len(nodes))
    left = np.arange(len(group_ids))
    n_following = np.searchsorted(group_ids, group_ids, "right") - left - 1
    for offset in range(1, n_following.max() + 1):
        left = left[n_following[left] >= offset]
        matches = left[
            np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
        ]
        endpoints = (
            labels[node_indices[matches]],
            labels[node_indices[matches + offset]],
        )
        if (endpoints[0] != endpoints[1]).any():
            labels = find_component_labels(len(nodes), *endpoints)[labels]
    has_parent = nodes[labels] != nodes
    return pa.table({"node": nodes[has_parent], "other": nodes[labels][has_parent]})
