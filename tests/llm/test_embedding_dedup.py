"""Tests for embedding near-duplicate detection against an all-pairs comparison. The small vector sets are synthetic."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from polargrid.llm import binary_codes, embedding_dedup, queries
from polargrid.llm.code_tables import NO_CLIQUE, plan_tables
from polargrid.llm.embedding_dedup import drop_near_duplicates, group_near_duplicates
from polargrid.llm.vectors import l2_normalize
from tests.llm.corpora import table

CONFLICTING_COLUMNS = (
    "node",
    "digest",
    "weight",
    "clique",
    "code",
    "dimensions",
    "kept",
    "n_links",
)


def make_vectors_df(spark, rows):
    df = table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))
    return df.selectExpr("*", *(f"'x' AS {name}" for name in CONFLICTING_COLUMNS))


def reference_duplicate_groups(
    points: np.ndarray, threshold: float = 0.9
) -> list[tuple]:
    adjacency = l2_normalize(points) @ l2_normalize(points).T >= threshold
    labels = np.arange(len(points))
    while (
        (min_labels := np.where(adjacency, labels, len(points)).min(axis=1)) < labels
    ).any():
        labels = min_labels
    return [
        (row, adjacency[row].sum() - 1, labels[row], labels[row] == row)
        for row in range(len(points))
    ]


def random_vectors_at_cosine(rng, directions: np.ndarray, cosine) -> np.ndarray:
    """Return random unit vectors with the given cosine similarity to `directions`."""
    noise = rng.standard_normal(directions.shape)
    orthogonal = l2_normalize(
        noise - directions * (noise * directions).sum(axis=1, keepdims=True)
    )
    return cosine * directions + np.sqrt(1 - np.square(cosine)) * orthogonal


def make_clustered_vectors(dimensions: int) -> np.ndarray:
    """Generate singletons, pairs straddling the threshold, a chain, tight and loose clusters, and exact duplicates."""
    rng = np.random.default_rng(dimensions)
    base_vectors = l2_normalize(rng.standard_normal((500, dimensions)))
    chain = [base_vectors[:1]]
    for _ in range(40):
        chain.append(random_vectors_at_cosine(rng, chain[-1], 0.93))
    near_threshold = random_vectors_at_cosine(
        rng, base_vectors[100:400], rng.uniform(0.88, 0.93, (300, 1))
    )
    tight_cluster = random_vectors_at_cosine(
        rng, base_vectors[[1] * 500], rng.uniform(0.96, 1, (500, 1))
    )
    loose_cluster = random_vectors_at_cosine(
        rng, base_vectors[[2] * 150], rng.uniform(0.9, 0.97, (150, 1))
    )
    points = np.vstack(
        [base_vectors, *chain[1:], near_threshold, tight_cluster, loose_cluster]
    )
    points *= rng.lognormal(0, 2, (len(points), 1))
    return rng.permutation(np.vstack([points, points[[3] * 60 + [-1] * 5 + [900] * 3]]))


@pytest.mark.parametrize("dimensions", [8, 64, 384])
@pytest.mark.parametrize("cosine", [0.0, 0.9])
def test_cosine_estimates_are_unbiased_and_within_error_bounds(dimensions, cosine):
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize(rng.standard_normal((3000, dimensions)))
    left, right = (
        binary_codes.decode(*binary_codes.encode(points), dimensions, side)
        for side, points in enumerate(
            [base_vectors, random_vectors_at_cosine(rng, base_vectors, cosine)]
        )
    )
    assert (left.points * right.points).sum(axis=1).mean() == pytest.approx(
        cosine, abs=0.004
    )
    coverage = [
        np.equal(*binary_codes.find_candidate_pairs(left, right, cosine, z_score)).sum()
        / len(base_vectors)
        for z_score in (1, 4.5)
    ]
    assert coverage == [pytest.approx(0.84, abs=0.03), 1]


def test_error_bounds_prune_nearly_all_unrelated_pairs():
    codes = binary_codes.encode(
        l2_normalize(np.random.default_rng(1).standard_normal((2000, 64)))
    )
    candidate_pairs = binary_codes.find_candidate_pairs(
        *(binary_codes.decode(*codes, 64, side) for side in (0, 1)), 0.9, 4.5
    )
    assert np.not_equal(*candidate_pairs).sum() < 10


def test_lsh_tables_for_a_billion_vectors_have_high_recall_and_few_false_positives():
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.standard_normal((4000, 64)))
    tables = plan_tables(base_vectors[:1000], 10**9, 0.9, 0.01)
    base_keys, neighbour_keys = (
        tables.keys(binary_codes.encode(points)[0], slice(None))
        for points in (base_vectors, random_vectors_at_cosine(rng, base_vectors, 0.9))
    )
    assert (base_keys == neighbour_keys).any(axis=0).mean() > 0.985
    assert (base_keys == np.roll(neighbour_keys, 1, axis=1)).mean() < 1e-4


@pytest.mark.parametrize("dimensions", [3, 64, 300])
def test_masked_codes_match_iff_bucket_keys_match(dimensions):
    points = l2_normalize(np.random.default_rng(3).standard_normal((200, dimensions)))
    tables = plan_tables(points, 10**5, 0.9, 0.01)
    codes = binary_codes.encode(points)[0]
    words = codes[:, binary_codes.LEFT].copy().view("<i8")
    for keys, mask in zip(
        tables.keys(codes, slice(2, 6)), tables.masks(slice(2, 6)), strict=True
    ):
        assert (
            (keys[:, None] == keys) == ~((words[:, None] ^ words) & mask).any(axis=2)
        ).all()
    assert tables.masks(slice(len(tables.bits), None)) == []


def test_dense_cluster_forms_fully_connected_clique():
    points = l2_normalize(make_clustered_vectors(64))
    cliques = plan_tables(points[:300], len(points), 0.9, 0.01).cliques(points)
    assert (cliques == 0).sum() > 250
    for clique in set(cliques) - {NO_CLIQUE}:
        assert (points[cliques == clique] @ points[cliques == clique].T >= 0.9).all()


@pytest.mark.parametrize("dimensions, tile_size", [(64, 2048), (16, 100), (384, 200)])
def test_links_and_groups_match_all_pairs_reference(
    spark, monkeypatch, dimensions, tile_size
):
    def plan_for_larger_dataset(sample, count, *args):
        return plan_tables(sample, count * 50, *args)

    monkeypatch.setattr(embedding_dedup, "plan_tables", plan_for_larger_dataset)
    points = make_clustered_vectors(dimensions)
    groups_df = group_near_duplicates(
        make_vectors_df(spark, list(enumerate(points))),
        miss_rate=1e-5,
        tile_size=tile_size,
    )
    assert sorted(groups_df.collect()) == reference_duplicate_groups(points)


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 0.0],
        [1.0, math.nan, 0.0],
        [math.inf, 1.0, 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2, 100),
        (1, [1.0, 3.0, 0.0]),
        (1, [1.0, 3.0, 0.0]),
        (-(2**63), [0.0, 3.0, 1.0]),
        (None, [1.0, 3.0, 0.0]),
        (3, [1e300, 0.0, 0.0]),
        (2**63 - 1, [1e-300, 1e-320, 0.0]),
        (5, [-1.0, 0.0, 0.0]),
        (6, [1.0, 0.0]),
        (7, [2.0]),
        (8, [5.0]),
    ]
    groups = {
        row.vec_id: row[1:3]
        for row in group_near_duplicates(make_vectors_df(spark, rows)).collect()
    }
    expected_duplicates = {
        1: (1, -(2**63)),
        -(2**63): (1, -(2**63)),
        3: (1, 3),
        2**63 - 1: (1, 3),
        7: (1, 7),
        8: (1, 7),
    }
    assert groups == expected_duplicates | {
        vec_id: (0, vec_id) for vec_id in (5, 6, *range(100, 112))
    }


def test_drop_near_duplicates_preserves_all_columns(spark):
    actual = drop_near_duplicates(
        make_vectors_df(spark, [(2, [1.0, 0.1]), (1, [1.0, 0.0]), (3, None)])
    ).collect()
    assert sorted(actual) == [
        (1, [1.0, 0.0], *"x" * len(CONFLICTING_COLUMNS)),
        (3, None, *"x" * len(CONFLICTING_COLUMNS)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(make_vectors_df(spark, [])).collect() == []


def test_embedding_groups_query_matches_all_pairs_reference(spark, sample_folder):
    embeddings = pq.read_table(f"{sample_folder}/embeddings.parquet").sort_by("vec_id")
    expected = reference_duplicate_groups(np.array(embeddings["embedding"].to_pylist()))
    assert sorted(queries.embedding_groups(spark, sample_folder).collect()) == expected
