"""Test LSH nearest-neighbour search for 90% recall, exact scores and edge-case handling."""

import itertools
import math
from functools import reduce

import numpy as np
import pytest
from pyspark.sql.functions import lit

from stocktake.llm import neighbours
from stocktake.llm.cross_polytope import CrossPolytopeLSH, hadamard_transform
from stocktake.llm.neighbours import (
    exact_neighbours,
    measure_recall,
    nearest_neighbours,
)
from tests.support import sorted_rows, table

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(matrix, query_ids, k):
    rows = []
    for query_id in query_ids:
        scores = np.cumsum(matrix * matrix[query_id], axis=1)[:, -1]
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        ]
    return rows


def test_fast_transform_matches_hadamard_matrix():
    matrix = reduce(np.kron, [np.array([[1, 1], [1, -1]])] * 4) / 4
    assert hadamard_transform(np.eye(16)) == pytest.approx(matrix)


@pytest.mark.parametrize("dimension, bits", [(1, 1), (6, 3), (6, 4), (6, 9)])
def test_probes_start_at_query_cell_and_cover_all_cells(dimension, bits):
    vectors = np.random.default_rng(0).normal(size=(20, dimension))
    lsh = CrossPolytopeLSH(dimension, 3, bits, seed=1)
    probes = lsh.probes(vectors, 2**bits)
    assert (probes[:, :, 0] == lsh.cells(vectors * 2.0**900)).all()
    assert (np.sort(probes.reshape(20, -1)) == np.arange(3 * 2**bits)).all()
    assert (lsh.probes(vectors, 2) == probes[:, :, :2]).all()


@pytest.mark.parametrize("spread_of_norms", [0.0, 0.7])
def test_recall_against_brute_force(spark, spread_of_norms):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(3000, 24))
    matrix *= (
        rng.lognormal(0, spread_of_norms, (3000, 1))
        / np.linalg.norm(matrix, axis=1)[:, None]
    )
    vectors = table(spark, VECTOR_SCHEMA, enumerate(matrix.tolist()))
    actual = nearest_neighbours(
        vectors.where("vec_id % 10 = 0"), vectors, 10, sample_queries=64
    )
    rows = actual.collect()
    query_ids = range(0, 3000, 10)
    assert [row[:2] for row in rows] == list(itertools.product(query_ids, range(1, 11)))
    scores = [matrix[row.query_id] @ matrix[row.vec_id] for row in rows]
    assert [row.score for row in rows] == pytest.approx(scores, rel=1e-12)
    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_knn(matrix, query_ids, 10)
    }
    assert (
        0.9
        <= sum((row.query_id, row.vec_id) in ground_truth for row in rows)
        / len(ground_truth)
        < 1
    )


def test_multi_pass_search_matches_single_pass(spark):
    # Small integers make many scores tie with a query's score threshold from earlier passes.
    matrix = np.random.default_rng(3).integers(-1, 2, (1500, 12)).astype(float)
    vectors = table(spark, VECTOR_SCHEMA, enumerate(matrix.tolist()))
    queries = vectors.where("vec_id % 10 = 0")
    single_pass, multi_pass = (
        sorted_rows(
            nearest_neighbours(
                queries, vectors, 10, tables=5, recall=0.7, tables_per_pass=n
            )
        )
        for n in (5, 2)
    )
    assert len(single_pass) == 1500 and multi_pass == single_pass


def test_duplicate_vectors_are_tiled_and_ties_broken_by_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_TILE_ROWS", 40)
    matrix = np.random.default_rng(2).normal(size=(300, 8))
    matrix[::3] = matrix[0] * 9
    vectors = table(spark, VECTOR_SCHEMA, enumerate(matrix.tolist()))
    queries = vectors.where("vec_id % 3 = 0")
    approx = nearest_neighbours(queries, vectors, 5)
    exact = exact_neighbours(queries, vectors, 5)
    assert (
        sorted_rows(approx)
        == sorted_rows(exact)
        == brute_force_knn(matrix, range(0, 300, 3), 5)
    )
    assert measure_recall(approx.where("rank < 5"), exact) == 0.8


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]
    rows = [
        *enumerate(invalid, 10),
        (None, [1.0, 1.0]),
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
    ]
    rows += [(2, [-3.0]), (3, [0.0, 1.0]), (3, [0.0, 0.5])]
    vectors = table(spark, VECTOR_SCHEMA, rows).withColumns(
        {"cell": lit(1), "score": lit(2)}
    )
    assert sorted_rows(nearest_neighbours(vectors, vectors, 20)) == [
        (1, 1, 3, 2.0),
        (1, 2, 2, -3.0),
        (2, 1, 3, 0.0),
        (2, 2, 1, -3.0),
        (3, 1, 1, 2.0),
        (3, 2, 2, 0.0),
    ]


def test_empty_table(spark):
    empty_df = table(spark, VECTOR_SCHEMA, [])
    assert nearest_neighbours(empty_df, empty_df, 3).collect() == []
