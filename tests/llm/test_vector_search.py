"""Tests for nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from fantally.llm import plans, vector_search
from fantally.llm.vantage_trees import KnnSearch, VantagePointTree
from fantally.llm.vector_search import measure_recall, nearest_neighbours
from tests.llm.corpus import make_documents_df
from tests.support import make_df, collect_sorted_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_knn(vectors, query_ids, k):
    def rank_neighbours(query_id):
        candidate_ids = vectors.keys() - {query_id}
        scores = [
            (-np.dot(vectors[query_id], vectors[candidate_id]), candidate_id)
            for candidate_id in candidate_ids
        ]
        return enumerate(sorted(scores)[:k], start=1)

    return [
        (query_id, rank, neighbour_id, -negated_score)
        for query_id in sorted(query_ids)
        for rank, (negated_score, neighbour_id) in rank_neighbours(query_id)
    ]


def test_factor_one_is_exact_across_shards_with_ties_duplicates_and_varying_norms(
    spark, monkeypatch
):
    monkeypatch.setattr(vector_search, "NUMBERS_PER_SHARD", 700)
    monkeypatch.setattr(vector_search, "NUMBERS_PER_BLOCK", 100)
    rng = np.random.default_rng(1)
    embeddings = rng.integers(-4, 5, (600, 4)) * rng.choice([1, 8], (600, 1)) + [
        0.5,
        0,
        0,
        0,
    ]
    embeddings[::3] = [30.0, 30.0, 0.0, 0.0]
    vectors = dict(zip(range(-300, 300), embeddings.tolist()))
    vectors_df = make_documents_df(spark, vectors.items(), VECTORS_SCHEMA)
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), k=7, leaf_size=4
    )
    assert collect_sorted_rows(neighbours_df) == brute_force_knn(
        vectors, range(-300, 300, 10), 7
    )


def test_larger_approximation_factor_compares_fewer_vectors():
    points = np.random.default_rng(2).normal(size=(5000, 4))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    ids = np.arange(len(points))
    tree = VantagePointTree(ids, points, leaf_size=16)
    exact, approximate = (
        KnnSearch(tree, ids[:100], points[:100], 10, factor) for factor in (1, 2)
    )
    assert np.array_equal(exact.ids, np.argsort(-points[:100] @ points.T)[:, 1:11])
    assert approximate.compared < 0.8 * exact.compared < 0.1 * 100 * len(points)
    assert (
        np.mean([np.isin(*pair).mean() for pair in zip(exact.ids, approximate.ids)])
        >= 0.9
    )


def test_sample_queries_meet_recall_target(spark, largest_dir):
    vectors_df = plans.read_table(spark, largest_dir, "embeddings")
    vectors = {row.vec_id: np.array(row.embedding) for row in vectors_df.collect()}
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    neighbours_df = plans.embedding_neighbours(spark, largest_dir)
    assert (
        measure_recall(
            neighbours_df, make_df(spark, expected, neighbours_df.schema.toDDL())
        )
        >= 0.95
    )
    rows = collect_sorted_rows(neighbours_df)
    assert [row[:2] for row in rows] == [row[:2] for row in expected]
    dot_products = [
        vectors[query_id] @ vectors[neighbour_id]
        for query_id, _, neighbour_id, _ in rows
    ]
    assert [row[3] for row in rows] == pytest.approx(dot_products, abs=1e-14)


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    valid_rows = [(10, [1.0, 0.0])] * 2 + [
        (11, [-3.0, 0.0]),
        (11, [-2.0, 1.0]),
        (12, [1.0, 1.0, 1.0]),
    ]
    vectors_df = make_documents_df(
        spark,
        [*enumerate(invalid_vectors), (None, [1.0, 1.0]), *valid_rows],
        VECTORS_SCHEMA,
    )
    assert collect_sorted_rows(nearest_neighbours(vectors_df, vectors_df, k=5)) == [
        (10, 1, 11, -2.0),
        (11, 1, 10, -2.0),
    ]


def test_empty_vectors_or_queries_return_no_rows(spark):
    vectors_df = make_df(spark, [(1, [1.0])], VECTORS_SCHEMA)
    empty_df = make_df(spark, [], VECTORS_SCHEMA)
    assert nearest_neighbours(vectors_df, empty_df, 3).collect() == []
    assert nearest_neighbours(empty_df, vectors_df, 3).collect() == []
