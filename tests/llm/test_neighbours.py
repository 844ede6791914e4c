"""Tests for graph-based approximate nearest neighbour search against brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from polargrid.llm import queries
from polargrid.llm.neighbours import build_index, exact_search, recall, search
from polargrid.llm.pruned_graph import NO_NODE, GraphSettings, robust_prune
from polargrid.session import defaults_applied
from tests.llm.corpora import table


def make_vectors_df(spark, rows):
    df = table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32()))
    return df.selectExpr(
        "*", "'x' AS shard", "'x' AS score", "'x' AS dimensions", "'x' AS row"
    )


def reference_nearest_neighbours(
    points: np.ndarray, query_id: int, k: int
) -> list[int]:
    scores = points.astype(float) @ points[query_id].astype(float)
    return [i for i in np.argsort(-scores, kind="stable").tolist() if i != query_id][:k]


def test_pruning_keeps_edges_in_different_directions():
    angles = np.radians([0, 10, 20, -30, 100])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    args = points, np.array([0]), np.array([[4, 3, 2, 1, 1, 0, NO_NODE]])
    assert robust_prune(*args, GraphSettings(4, alpha=1.0)).tolist() == [
        [1, 3, NO_NODE, NO_NODE]
    ]
    assert robust_prune(*args, GraphSettings(4, alpha=1.2)).tolist() == [
        [1, 3, 4, NO_NODE]
    ]


@pytest.mark.parametrize("shape", ["uneven lengths", "tight clusters"])
def test_recall(spark, shape):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(3000, 32))
    if shape == "uneven lengths":
        points *= rng.lognormal(sigma=0.7, size=(3000, 1))
    else:
        points[:2000] = points[rng.integers(3, size=2000)] + rng.normal(
            scale=0.03, size=(2000, 32)
        )
    points = points.astype(np.float32)
    vectors_df = make_vectors_df(spark, list(enumerate(points)))
    index_df = build_index(vectors_df, vectors_per_shard=1500)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    exact_df = exact_search(index_df, queries_df, 10)
    assert [row.vec_id for row in sorted(exact_df.collect())] == [
        vec_id
        for query_id in range(0, 3000, 20)
        for vec_id in reference_nearest_neighbours(points, query_id, 10)
    ]
    assert (
        index_df.count() == 3000
        and recall(search(index_df, queries_df, 10), exact_df) >= 0.95
    )


def test_recall_in_full_shard_with_highly_skewed_norms(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(8192, 64)) * rng.lognormal(sigma=1.5, size=(8192, 1))
    points = points.astype(np.float32)
    vectors_df = make_vectors_df(spark, list(enumerate(points)))
    index_df = build_index(vectors_df, vectors_per_shard=8192)
    actual = {
        (row.query_id, row.vec_id)
        for row in search(index_df, vectors_df.filter("vec_id < 200"), 20).collect()
    }
    expected = {
        (query_id, vec_id)
        for query_id in range(200)
        for vec_id in reference_nearest_neighbours(points, query_id, 20)
    }
    assert len(actual & expected) >= 0.95 * len(expected)


@pytest.mark.parametrize("dimensions", [64, 384, 768])
def test_recall_for_random_unit_vectors_across_dimensions(spark, tmp_path, dimensions):
    points = np.random.default_rng(0).normal(size=(8000, dimensions))
    points = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)
    pq.write_table(
        pa.table({"vec_id": np.arange(8000), "embedding": list(points)}),
        tmp_path / "vectors.parquet",
    )
    vectors_df = spark.read.parquet(str(tmp_path))
    index_df = build_index(vectors_df)
    with defaults_applied(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "150"}
    ):
        actual = search(index_df, vectors_df.filter("vec_id % 20 = 0"), 20).collect()
    expected = np.argsort(-points[::20] @ points.T, axis=1)[:, 1:21]
    assert (
        len(actual) == expected.size
        and np.mean([row.vec_id in expected[row.query_id // 20] for row in actual])
        >= 0.95
    )


def test_edge_case_vectors_ties_and_fewer_than_k_candidates(spark):
    rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [-3, 0]),
        (3, [0, 1]),
        (4, [0, -1]),
        (5, [2, 2]),
    ]
    rows += [(None, [9, 9]), (6, [1, 1, 1])]
    rows += [
        (7, None),
        (8, []),
        (9, [0, 0]),
        (10, [1, None]),
        (11, [math.nan, 1]),
        (12, [-math.inf, 1]),
    ]
    actual = sorted(
        search(
            build_index(make_vectors_df(spark, rows), vectors_per_shard=2),
            make_vectors_df(spark, rows),
            20,
        ).collect()
    )
    assert actual[:4] == [
        (1, 1, 5, 2.0),
        (1, 2, 3, 0.0),
        (1, 3, 4, 0.0),
        (1, 4, 2, -3.0),
    ]
    assert [row.query_id for row in actual] == sorted([1, 2, 3, 4, 5] * 4)


def test_breaks_ties_between_duplicates_by_smallest_id(spark):
    points = np.random.default_rng(1).normal(size=(900, 8))
    points[::3] = 5
    vectors_df = make_vectors_df(spark, list(enumerate(points.astype(np.float32))))
    neighbours_df = search(
        build_index(vectors_df, vectors_per_shard=400),
        vectors_df.filter("vec_id = 3"),
        4,
    )
    assert [row.vec_id for row in sorted(neighbours_df.collect())] == [0, 6, 9, 12]


def test_empty_tables(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(0, [1.0])])
    assert search(build_index(empty_df), single_row_df, 5).count() == 0
    assert [
        search(build_index(single_row_df), queries_df, 5).count()
        for queries_df in (empty_df, single_row_df)
    ] == [0, 0]


def test_nearest_neighbours_query_recall_and_scores(spark, data_folder):
    embeddings = pq.read_table(f"{data_folder}/sf0.1/embeddings.parquet").sort_by(
        "vec_id"
    )
    points = np.array(embeddings["embedding"].to_pylist())
    actual = queries.nearest_neighbours(spark, f"{data_folder}/sf0.1").collect()
    expected = {
        (query_id, vec_id)
        for query_id in range(0, len(points), 20)
        for vec_id in reference_nearest_neighbours(points, query_id, 20)
    }
    assert (
        len(actual) == len(expected)
        and np.mean([(row.query_id, row.vec_id) in expected for row in actual]) >= 0.95
    )
    assert all(
        row.score == pytest.approx(points[row.query_id] @ points[row.vec_id], abs=1e-14)
        for row in actual
    )
