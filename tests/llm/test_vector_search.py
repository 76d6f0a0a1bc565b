"""Test exact vector search against brute-force pairwise scoring."""

import math

import numpy as np
import pytest

from muster.llm import vector_search
from muster.llm.vector_search import (
    ApproximationFile,
    read_until_certain,
    quantize_embeddings,
)
from tests.llm.support import with_colliding_columns
from tests.support import make_df, to_sorted_tuples

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_knn(vectors, query_ids, k):
    def rank_neighbors(query_id):
        scores = {
            vec_id: sum(a * b for a, b in zip(v, vectors[query_id]))
            for vec_id, v in vectors.items()
        }
        top_ids = sorted(
            set(vectors) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        return [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]

    return [row for query_id in query_ids for row in rank_neighbors(query_id)]


@pytest.mark.parametrize(("bits", "largest"), [(1, 2), (6, 500), (8, 10**9)])
def test_search_is_exact_across_pages_and_ties(spark, bits, largest):
    matrix = np.random.default_rng(bits).integers(-largest, largest, (600, 8))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist())) | {
        20: [],
        40: [0] * 8,
        61: [largest, -1],
    }
    vectors_df = with_colliding_columns(
        make_df(spark, [*vectors.items()] * 2, VECTOR_SCHEMA), "page", "score"
    )
    index = ApproximationFile.build(vectors_df, bits, page_components=1200)
    neighbors_df = index.search(vectors_df.filter("vec_id % 20 = 0"), k=7)
    assert index.count > 1 and to_sorted_tuples(neighbors_df) == brute_force_knn(
        vectors, range(0, 600, 20), 7
    )


@pytest.mark.parametrize(("lane_pages", "k"), [(1, 3), (16, 3), (16, 40)])
def test_results_are_independent_of_shard_and_block_size(spark, lane_pages, k):
    matrix = np.random.default_rng(k).integers(-3, 4, (400, 4))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = make_df(spark, [*vectors.items()], VECTOR_SCHEMA)
    index = ApproximationFile.build(vectors_df, bits=2, page_components=100)
    neighbors_df = index.search(
        vectors_df.filter("vec_id % 20 = 0"), k, lane_pages, block_numbers=20 * k
    )
    assert index.count == 16 and to_sorted_tuples(neighbors_df) == brute_force_knn(
        vectors, range(0, 400, 20), k
    )


def test_earlier_pages_prune_candidates_in_later_pages(spark, monkeypatch):
    def record_candidate_count(exact_vectors, query, candidates, upper_bounds, k):
        candidate_counts.append(len(candidates))
        return read_until_certain(exact_vectors, query, candidates, upper_bounds, k)

    matrix = np.random.default_rng(5).integers(-500, 500, (4000, 8))
    candidate_counts = []
    vectors_df = make_df(spark, [*enumerate(matrix.tolist())], VECTOR_SCHEMA)
    shard = ApproximationFile.build(vectors_df, page_components=2000).pages.toArrow()
    query_block = ApproximationFile.build(
        vectors_df.filter("vec_id < 20")
    ).pages.toArrow()
    monkeypatch.setattr(vector_search, "read_until_certain", record_candidate_count)
    assert len(vector_search._search_shard(shard, query_block, k=10)) == 20 * 10
    assert sum(candidate_counts) < len(shard) * 20 * 10 / 2


def test_scan_stops_early_once_top_k_is_final():
    class ReadCountingVectors:
        read = 0

        def __getitem__(self, indices):
            self.read += len(indices)
            return (1000 - indices)[:, None]

    exact_vectors = ReadCountingVectors()
    candidates = np.arange(1000)
    top_indices, scores = read_until_certain(
        exact_vectors, np.array([1]), candidates, 1003.0 - candidates, k=5
    )
    assert (top_indices.tolist(), scores[-1], exact_vectors.read) == (
        [0, 1, 2, 3, 4],
        996,
        10,
    )


def test_invalid_vectors_are_excluded(spark):
    invalid_embeddings = [
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 0.0],
        [1e30, 0.0],
    ]
    rows = [
        (0, [0.5, -0.0001]),
        (1, [1.0, 1.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_embeddings, 2),
    ]
    vectors_df = quantize_embeddings(
        make_df(spark, rows, "vec_id bigint, embedding array<double>")
    )
    assert to_sorted_tuples(vectors_df) == [(0, [512, -1]), (1, [1024, 1024])]
    index = ApproximationFile.build(vectors_df)
    assert to_sorted_tuples(index.search(vectors_df)) == [
        (0, 1, 1, 523_264),
        (1, 1, 0, 523_264),
    ]
    assert index.search(vectors_df.limit(0)).isEmpty()
    assert ApproximationFile.build(vectors_df.limit(0)).search(vectors_df).isEmpty()
