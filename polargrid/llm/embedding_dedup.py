"""Group near-duplicate embeddings by cosine similarity.

Only the ``binary_codes`` are shuffled to the LSH buckets of ``code_tables``. Within a bucket, similarity estimates and
their confidence bounds prune nearly all pairs. Full vectors are joined in only for the remaining candidates, to
compute the exact cosine in double precision. Each pair is evaluated once, in the first table where it collides, and
tasks return counts and a spanning forest rather than pairs. To handle skew, identical vectors are deduplicated,
oversized buckets are split into tiles, and edges within a clique are counted without being enumerated, so a group of
duplicates or near duplicates may make up any fraction of the rows.

No edge has a similarity below the threshold. An edge exactly at the threshold is missed with a probability of about
``miss_rate``, and more similar pairs far less often. Only the ``vec_id`` and ``embedding`` columns are read; others are
ignored, regardless of their names. A vector that fails ``vectors.IS_USABLE`` has no edges, and the rest are compared
only with vectors of the same dimension d; each task holds a d x d rotation matrix. Empty input gives empty output.
Null and duplicate ids are handled by ``corpus.deduplicate_by_id``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from polargrid.functions.sql import exprs, literal
from polargrid.llm import binary_codes
from polargrid.llm.batches import map_small_groups, is_run_start
from polargrid.llm.code_tables import NO_CLIQUE, LshTables, plan_tables
from polargrid.llm.corpus import deduplicate_by_id, store
from polargrid.llm.vectors import (
    IS_USABLE,
    rescale_by_power_of_two,
    to_matrix,
    cast_vectors,
    l2_normalize,
)
from polargrid.operators.components import label_components, find_component_labels
from polargrid.session import drop_materialized

THRESHOLD = 0.9
MISS_RATE = 1e-4
# Number of distinct vectors, sampled by id hash, that are collected to the driver to plan the LSH tables.
SAMPLE_SIZE = 1024
# Larger buckets are split into tiles of this size, which are compared pairwise.
TILE_SIZE = 2048
# Number of LSH tables processed per round. With 64 or more dimensions, this limits a round's shuffle to about twice
# the disk space of the vectors in single precision.
TABLES_PER_ROUND = 6

# Above this fraction of candidate pairs in a tile pair, one dense matrix product is faster than per-pair dot products.
_DENSE_FRACTION = 1 / 64
_PAIRS_PER_STEP = 4096
_ROWS_PER_CALL = 4096
# ``code`` holds the 64-bit words of the left code, which the bucket keys are built from, followed by the right code.
_CODE_SCHEMA = (
    "node long, dimensions int, clique long, code array<long>, factors array<float>"
)
_CODE_COLUMNS = ("node", "dimensions", "clique", "code", "factors")
_ASSIGNMENT_SCHEMA = "meeting long, table_no int, side int, node long"
_ASSIGNMENT_COLUMNS = ("meeting", "table_no", "side", "node")
# The ``side`` value for the rows of a tile that is compared with itself.
_BOTH_SIDES = 2


def group_near_duplicates(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    miss_rate: float = MISS_RATE,
    sample_size: int = SAMPLE_SIZE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each vector.

    ``n_links`` counts the other vectors with a cosine similarity of at least ``threshold``. ``component_id`` is the
    smallest id in the vector's connected component, and ``kept`` is true if that is the vector's own id.
    """
    if not (
        0 < threshold <= 1 and 0 < miss_rate < 1 and min(sample_size, tile_size) > 0
    ):
        raise ValueError(
            "the threshold and the miss rate must lie between 0 and 1, and the sizes must be positive"
        )
    vectors = deduplicate_by_id(cast_vectors(vectors), "vec_id", "embedding")
    digest = f"if({IS_USABLE}, array(xxhash64(embedding), xxhash64(1, embedding)), NULL) AS digest"
    digests = store(vectors.selectExpr("vec_id", digest))
    exact_groups = digests.filter("digest IS NOT NULL").groupBy("digest")
    exact_groups = store(
        exact_groups.agg(*exprs("min(vec_id) AS node", "count(*) AS weight"))
    )
    unique_vectors = store(
        vectors.selectExpr(
            "vec_id AS node", "size(embedding) AS dimensions", "embedding"
        ).join(exact_groups.drop("digest"), "node")
    )

    search = _plan_search(unique_vectors, threshold, miss_rate, sample_size)
    codes = store(unique_vectors.drop("weight").mapInArrow(search.encode, _CODE_SCHEMA))
    edges = _find_edges(search, codes, unique_vectors, tile_size)
    components = _compute_components(
        codes.select("node", "dimensions", "clique").join(exact_groups, "node"), edges
    )
    drop_materialized(unique_vectors, codes, edges, exact_groups)

    labeled = digests.join(components, "digest").select(
        "vec_id", "n_links", "component_id"
    )
    unusable = digests.filter("digest IS NULL").selectExpr("vec_id", "0L", "vec_id")
    return labeled.union(unusable).selectExpr("*", "vec_id = component_id AS kept")


def drop_near_duplicates(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return the vector with the smallest id in each group of near duplicates, keeping all columns."""
    vectors = deduplicate_by_id(vectors, "vec_id", "embedding")
    duplicates = store(
        group_near_duplicates(vectors, threshold).filter("NOT kept").select("vec_id")
    )
    return vectors.join(
        duplicates, vectors["vec_id"] == duplicates["vec_id"], "left_anti"
    )


def _plan_search(
    unique_vectors: DataFrame, threshold: float, miss_rate: float, sample_size: int
) -> _SimilaritySearch:
    """Plan the search from a sample, allocating 90% of the miss rate to the tables and 10% to the confidence bounds."""
    sample_ids = store(
        unique_vectors.select("node")
        .orderBy(*exprs("xxhash64(node)", "node"))
        .limit(sample_size)
    )
    sample = (
        unique_vectors.join(sample_ids.hint("broadcast"), "node")
        .toArrow()
        .sort_by("node")
    )
    samples_by_dim = {
        dim: l2_normalize(to_matrix(rows["embedding"]))
        for dim, rows in _group_by_dimensions(sample)
    }
    tables = {
        dim: plan_tables(
            samples_by_dim.get(dim, np.empty((0, dim))),
            count,
            threshold,
            0.9 * miss_rate,
        )
        for dim, count in unique_vectors.groupBy("dimensions").count().collect()
    }
    return _SimilaritySearch(tables, threshold, -NormalDist().inv_cdf(0.1 * miss_rate))


def _find_edges(
    search: _SimilaritySearch,
    codes: DataFrame,
    unique_vectors: DataFrame,
    tile_size: int,
) -> DataFrame:
    """Return one row per ``node`` and tile pair in which it has edges.

    ``n_links`` is the total weight of its neighbors there, and ``other`` is the representative of its local component.
    """
    screened = []
    for start in range(0, search.n_tables, TABLES_PER_ROUND):
        assignments = _assign_tile_pairs(
            _assign_buckets(
                codes, search.tables, slice(start, start + TABLES_PER_ROUND)
            ),
            tile_size,
        )
        screened.append(
            store(
                map_small_groups(
                    assignments,
                    "meeting",
                    search.screen,
                    _ASSIGNMENT_SCHEMA,
                    _ROWS_PER_CALL,
                )
            )
        )
    candidates = (
        reduce(DataFrame.union, screened)
        .join(codes, "node")
        .join(unique_vectors.drop("dimensions"), "node")
    )
    schema = "node long, other long, n_links long"
    edges = store(
        map_small_groups(candidates, "meeting", search.verify, schema, _ROWS_PER_CALL)
    )
    drop_materialized(*screened)
    return edges


def _assign_buckets(
    codes: DataFrame, tables: dict[int, LshTables], table_range: slice
) -> DataFrame:
    """Return one row per code and LSH table in ``table_range``, with its ``table_no`` and ``bucket``."""
    map_entries = ", ".join(
        f"{dim}, {literal(dim_tables.masks(table_range))}"
        for dim, dim_tables in tables.items()
    )
    masks = f"CAST(map({map_entries}) AS map<int, array<array<long>>>)[dimensions]"
    return codes.selectExpr("*", f"posexplode({masks}) AS (place, mask)").selectExpr(
        *_CODE_COLUMNS,
        f"{table_range.start} + place AS table_no",
        "xxhash64(dimensions, table_no, transform(mask, (bits, word) -> code[word] & bits)) AS bucket",
    )


def _assign_tile_pairs(entries: DataFrame, tile_size: int) -> DataFrame:
    """Replicate each entry for every pairing of its tile with a tile of the same bucket, keyed by ``meeting``.

    A bucket's largest clique (``family``) gets dedicated tiles if it exceeds ``tile_size``. These tiles are numbered
    last and are not compared with each other.
    """
    is_large_clique = f"clique != {NO_CLIQUE} AND count > {tile_size}"
    oversized_buckets = store(
        entries.groupBy("bucket", "clique")
        .count()
        .groupBy("bucket")
        .agg(
            *exprs(
                "sum(count) AS size",
                f"max(struct(count, clique)) FILTER (WHERE {is_large_clique}) AS largest",
            )
        )
        .filter(f"size > {tile_size}")
        .selectExpr(
            "bucket",
            "largest.clique AS family",
            f"ceil((size - coalesce(largest.count, 0)) / {tile_size}) AS open_tiles",
            f"ceil(coalesce(largest.count, 0) / {tile_size}) AS family_tiles",
        )
    )
    tile = """
        CASE WHEN clique = family THEN open_tiles + pmod(xxhash64(node), family_tiles)
             ELSE coalesce(pmod(xxhash64(node), open_tiles), 0) END"""
    n_partners = (
        "if(clique = family, open_tiles, coalesce(open_tiles + family_tiles, 1))"
    )
    side = f"if(tile = partner, {_BOTH_SIDES}, if(tile < partner, {binary_codes.LEFT}, {binary_codes.RIGHT}))"
    return (
        entries.join(oversized_buckets, "bucket", "left")
        .selectExpr("*", f"{tile} AS tile", f"{n_partners} AS n_partners")
        .filter("n_partners > 0")
        .selectExpr("*", "explode(sequence(0, n_partners - 1)) AS partner")
        .selectExpr(
            "xxhash64(bucket, least(tile, partner), greatest(tile, partner)) AS meeting",
            "table_no",
            f"{side} AS side",
            *_CODE_COLUMNS,
        )
    )


def _compute_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``n_links`` and ``component_id`` per vector ``digest``, contracting each clique to a single graph node."""
    by_clique = nodes.filter(f"clique != {NO_CLIQUE}").groupBy("dimensions", "clique")
    # Safe to broadcast: there are fewer cliques than sampled vectors.
    cliques = by_clique.agg(*exprs("min(node) AS head", "sum(weight) AS size")).hint(
        "broadcast"
    )
    nodes = store(
        nodes.join(cliques, ["dimensions", "clique"], "left").selectExpr(
            "node",
            "digest",
            "coalesce(head, node) AS head",
            "coalesce(size, weight) - 1 AS n_certain",
        )
    )
    contracted_edges = (
        edges.filter("node != other")
        .select("node", "other")
        .distinct()
        .join(nodes, "node")
        .join(nodes.selectExpr("node AS other", "head AS other_head"), "other")
        .selectExpr("stack(2, head, other_head, other_head, head) AS (node, other)")
    )
    labels = label_components(store(contracted_edges.distinct())).withColumnRenamed(
        "node", "head"
    )
    neighbor_counts = edges.groupBy("node").agg(*exprs("sum(n_links) AS n_found"))
    return store(
        nodes.join(neighbor_counts, "node", "left")
        .join(labels, "head", "left")
        .selectExpr(
            "digest",
            "n_certain + coalesce(n_found, 0) AS n_links",
            "coalesce(label, head) AS component_id",
        )
    )


@dataclass(frozen=True)
class _SimilaritySearch:
    """Executor-side search steps. ``tables`` is keyed by vector dimension, and ``confidence`` is in standard errors."""

    tables: dict[int, LshTables]
    threshold: float
    confidence: float

    @property
    def n_tables(self) -> int:
        return max((len(tables.bits) for tables in self.tables.values()), default=1)

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each vector's clique, binary codes and correction factors."""
        for batch in batches:
            for dim, rows in _group_by_dimensions(pa.table(batch)):
                unit_vectors = l2_normalize(to_matrix(rows["embedding"]))
                codes, factors = binary_codes.encode(unit_vectors)
                words = codes.reshape(len(rows), -1).view("<i8")
                cliques = self.tables[dim].cliques(unit_vectors)
                columns = [
                    rows["node"],
                    rows["dimensions"],
                    cliques,
                    _to_list_array(words),
                    _to_list_array(factors),
                ]
                yield from pa.table(columns, _CODE_COLUMNS).to_batches()

    def screen(self, assignments: pa.Table) -> pa.Table:
        """Keep the assignments of vectors that belong to a candidate pair, one that the codes cannot rule out."""
        is_candidate = np.zeros(len(assignments), bool)
        for tile_pair in _iter_tile_pairs(assignments):
            is_candidate[tile_pair][
                np.concatenate(self._undecided(assignments[tile_pair]))
            ] = True
        return assignments.select(_ASSIGNMENT_COLUMNS).filter(is_candidate)

    def verify(self, assignments: pa.Table) -> pa.Table:
        """Verify candidate pairs by exact cosine similarity.

        For each assignment with edges, return the total weight of its neighbors and the first node of its connected
        component within the tile pair.
        """
        nodes = assignments["node"].to_numpy()
        weights = assignments["weight"].to_numpy()
        n_links = np.zeros_like(nodes)
        roots = nodes.copy()
        for tile_pair in _iter_tile_pairs(assignments):
            points = rescale_by_power_of_two(
                to_matrix(assignments[tile_pair]["embedding"])
            )
            pairs = np.array(self._undecided(assignments[tile_pair]))
            first, second = pairs[:, _compute_cosines(points, *pairs) >= self.threshold]
            for src, dst in ((first, second), (second, first)):
                np.add.at(n_links[tile_pair], src, weights[tile_pair][dst])
            roots[tile_pair] = nodes[tile_pair][
                find_component_labels(len(points), first, second)
            ]
        return pa.table({"node": nodes, "other": roots, "n_links": n_links}).filter(
            n_links > 0
        )

    def _undecided(self, assignments: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of the candidate pairs that need an exact cosine in this tile pair."""
        dim = assignments["dimensions"][0].as_py()
        table_no = assignments["table_no"][0].as_py()
        side, nodes, cliques = (
            assignments[name].to_numpy() for name in ("side", "node", "clique")
        )
        codes = _extract_codes(assignments)
        factors = to_matrix(assignments["factors"])
        left = np.flatnonzero(side != binary_codes.RIGHT)
        right = np.flatnonzero(side != binary_codes.LEFT)
        rows, columns = binary_codes.find_candidate_pairs(
            binary_codes.decode(codes[left], factors[left], dim, binary_codes.LEFT),
            binary_codes.decode(codes[right], factors[right], dim, binary_codes.RIGHT),
            self.threshold,
            self.confidence,
        )
        first, second = left[rows], right[columns]
        is_ordered = (side[first] != _BOTH_SIDES) | (nodes[first] < nodes[second])
        pairs = np.flatnonzero(
            is_ordered
            & ((cliques[first] == NO_CLIQUE) | (cliques[first] != cliques[second]))
        )
        for keys in self.tables[dim].keys(codes, slice(table_no if pairs.size else 0)):
            pairs = pairs[keys[first[pairs]] != keys[second[pairs]]]
        return first[pairs], second[pairs]


def _group_by_dimensions(rows: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    dims = rows["dimensions"]
    return ((dim.as_py(), rows.filter(pc.equal(dims, dim))) for dim in dims.unique())


def _iter_tile_pairs(assignments: pa.Table) -> Iterator[slice]:
    starts = np.flatnonzero(is_run_start(assignments["meeting"].to_numpy()))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(assignments)]))


def _extract_codes(rows: pa.Table) -> np.ndarray:
    return (
        to_matrix(rows["code"]).astype("<i8").view(np.uint8).reshape(len(rows), 2, -1)
    )


def _to_list_array(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel()
    )


def _compute_cosines(
    points: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Return the exact cosine similarity of each pair of points indexed by ``first`` and ``second``."""
    is_left, is_right = (
        np.bincount(side, minlength=len(points)) > 0 for side in (first, second)
    )
    if len(first) > _DENSE_FRACTION * is_left.sum() * is_right.sum():
        products = (points[is_left] @ points[is_right].T)[
            is_left.cumsum()[first] - 1, is_right.cumsum()[second] - 1
        ]
    else:
        batches = np.array_split(
            np.array([first, second]), len(first) // _PAIRS_PER_STEP + 1, axis=1
        )
        products = np.concatenate(
            [np.einsum("ij,ij->i", *points[batch]) for batch in batches]
        )
    squared_norms = np.square(points).sum(axis=1)
    return products / np.sqrt(squared_norms[first] * squared_norms[second])
