"""Test cross-polytope LSH nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from loanlens.llm import neighbours
from loanlens.llm.cross_polytope import CrossPolytopeHash, hadamard
from loanlens.llm.neighbours import exact_neighbours, nearest_neighbours
from tests.llm.support import with_clashing_columns
from tests.support import assert_same_rows, make_df, collect_rows


def table(spark, rows):
    return with_clashing_columns(
        make_df(spark, rows, "vec_id long, embedding array<double>")
    )


def inner_product(left: list[float], right: list[float]) -> float:
    total = 0.0
    for x, y in zip(left, right):
        total += x * y
    return total


def brute_force_knn(vectors: dict[int, list[float]], query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = {
            vec_id: inner_product(vectors[query_id], vectors[vec_id])
            for vec_id in vectors
        }
        top_k = sorted(
            vectors.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return rows


def test_fast_transform_matches_hadamard_matrix():
    matrix = [
        [(-1) ** (row & column).bit_count() / 4 for column in range(16)]
        for row in range(16)
    ]
    assert hadamard(np.eye(16)) == pytest.approx(np.array(matrix))


@pytest.mark.parametrize("cells", [1, 100, 2000])
def test_probes_expand_from_primary_cell_to_all_cells(cells):
    hasher = CrossPolytopeHash(6, cells, tables=2)
    vectors = np.random.default_rng(1).normal(size=(20, hasher.width))
    primary_cells, nearby_cells, all_cells = (
        hasher.probe(vectors, count) for count in (1, 5, hasher.cells)
    )
    assert (
        hasher.cells >= cells
        and (hasher.probe(vectors * 1e200, 1) == primary_cells).all()
    )
    assert all(
        set(a) < set(b) for a, b in zip(primary_cells.tolist(), nearby_cells.tolist())
    )
    assert (np.sort(all_cells) == np.arange(2 * hasher.cells)).all()


@pytest.mark.parametrize("length_spread", [0, 0.7])
def test_recall_on_random_vectors(spark, length_spread):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(2000, 48))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    matrix *= rng.lognormal(0, length_spread, (2000, 1))
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = table(spark, vectors.items())
    actual = collect_rows(
        nearest_neighbours(
            vectors_df, vectors_df.where("vec_id % 20 = 0"), sampled_queries=40
        )
    )
    expected = brute_force_knn(vectors, range(0, 2000, 20), 20)
    pairs = [{(row[0], *row[2:]) for row in result} for result in (actual, expected)]
    assert len(actual) == len(expected) and len(pairs[0] & pairs[1]) >= 0.9 * len(
        expected
    )
    assert all(
        score == inner_product(vectors[a], vectors[b]) for a, _, b, score in actual
    )


def test_duplicate_vector_ties_are_broken_by_id_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 16)
    matrix = np.random.default_rng(3).normal(size=(240, 10))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = table(spark, vectors.items())
    queries_df = vectors_df.where("vec_id % 2 = 0")
    expected = brute_force_knn(vectors, range(0, 240, 2), 5)
    assert_same_rows(exact_neighbours(vectors_df, queries_df, 5), expected)
    assert_same_rows(
        nearest_neighbours(vectors_df, queries_df, 5, tables=3, recall=1), expected
    )


def test_duplicate_vectors_avoid_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []
    original_search = neighbours._search

    def search_spy(queries, vectors, k):
        candidate_counts.append(vectors.count())
        return original_search(queries, vectors, k)

    monkeypatch.setattr(neighbours, "_search", search_spy)
    vectors_df = table(
        spark, [(n, [1.0, 2.0]) for n in range(3000)] + [(3000, [2.0, 2.0])]
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id < 3000"), 3, tables=2, recall=1
    )
    expected = [(n, 1, 3000, 6.0) for n in range(3000)]
    for n in range(3000):
        first_id, second_id, *_ = (vec_id for vec_id in range(3) if vec_id != n)
        expected += [(n, 2, first_id, 5.0), (n, 3, second_id, 5.0)]
    assert_same_rows(result_df, expected)
    assert set(candidate_counts) == {5}


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {
        0: [1.0, 2.0, 3.0],
        -20: [-1.0, -2.0, -3.0],
        1: [1.0, 2.0, 3.0],
        2: [5.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 1.0],
        [math.nan] * 3,
        [1.0, -math.inf, 0.0],
    ]
    edge_cases = [(20 * n, vector) for n, vector in enumerate(invalid_vectors, 1)] + [
        (None, [1.0]),
        (2, [5.0]),
    ]
    vectors_df = table(spark, [*valid_vectors.items(), *edge_cases])
    result_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 20 = 0"), recall=0.1
    )
    assert_same_rows(result_df, brute_force_knn(valid_vectors, [0, -20], 20))


def test_empty_input_returns_empty_result(spark):
    result_df = nearest_neighbours(table(spark, []), table(spark, []))
    assert result_df.count() == 0
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
