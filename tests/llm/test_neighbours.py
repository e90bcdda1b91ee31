"""Tests for LSH nearest-neighbour search against a brute-force matrix product."""

from itertools import combinations

import numpy as np
import pytest

from fleetloom.llm.neighbours import (
    exact_neighbours,
    nearest_neighbours,
    compute_recall,
)
from fleetloom.llm.queries import embedding_neighbours
from fleetloom.llm.stable_hashing import (
    StableHashing,
    generate_perturbations,
    tune_index,
)
from tests.llm.corpus import read_sample_rows
from tests.support import collect_sorted_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def _brute_force_neighbours(matrix, k):
    rows = []
    for query_id in range(0, len(matrix), 20):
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


def _recall(approx, exact):
    assert [row[:2] for row in approx] == [row[:2] for row in exact]
    approx, exact = (
        {(query_id, *rest) for query_id, _, *rest in rows} for rows in (approx, exact)
    )
    return len(approx & exact) / len(exact)


def _make_clustered_vectors(count, seed):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(50, 24))
    return centroids[rng.integers(0, 50, count)] + rng.normal(0, 0.2, (count, 24))


def test_recall_with_varying_norms_many_duplicates_and_small_blocks(spark):
    matrix = _make_clustered_vectors(1800, 1) * np.random.default_rng(2).lognormal(
        0, 0.5, (1800, 1)
    )
    matrix[::3] = matrix[0]
    vectors = spark.createDataFrame(list(enumerate(matrix.tolist())), VECTOR_SCHEMA)
    queries = vectors.filter("vec_id % 20 = 0")
    approx_df = nearest_neighbours(
        vectors, queries, 10, sample_queries=45, block_values=24 * 60
    )
    exact_df = exact_neighbours(vectors, queries, 10)
    assert collect_sorted_rows(exact_df) == _brute_force_neighbours(matrix, 10)
    recall = _recall(collect_sorted_rows(approx_df), collect_sorted_rows(exact_df))
    assert recall >= 0.9 and compute_recall(approx_df, exact_df) == pytest.approx(
        recall
    )


def test_query_scans_small_fraction_of_clustered_vectors():
    matrix = _make_clustered_vectors(10_000, 3)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    neighbour_ids = np.argsort(-matrix[:100] @ matrix.T)[:, 1:11].ravel()
    tuning_pairs = np.repeat(matrix[:100], 10, axis=0), matrix[neighbour_ids]
    index = tune_index(
        StableHashing(24, 1.0, tables=4), *tuning_pairs, buckets=5_000, recall=0.95
    )
    bucket_keys = index.buckets(matrix)
    probe_keys = index.probed(matrix[100:150])
    assert index.probes > 1
    assert (
        np.mean([np.isin(bucket_keys, keys).any(axis=1).mean() for keys in probe_keys])
        < 0.1
    )


def test_tuning_prefers_probes_when_hash_tables_are_expensive():
    matrix = _make_clustered_vectors(10_000, 4)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    neighbour_ids = np.argsort(-matrix[:400] @ matrix.T)[:, 1:11]
    tuning_pairs = (
        np.repeat(matrix[:200], 10, axis=0),
        matrix[neighbour_ids[:200].ravel()],
    )
    largest_index = StableHashing(24, 1.0, tables=12)
    few_probes = tune_index(largest_index, *tuning_pairs, 5_000, 0.95)
    few_tables = tune_index(
        largest_index, *tuning_pairs, 5_000, 0.95, lambda probes: 1_000 + probes
    )
    assert (
        few_tables.tables < few_probes.tables and few_tables.probes > few_probes.probes
    )
    bucket_keys = few_tables.buckets(matrix)
    probe_keys = few_tables.probed(matrix[200:400])
    held_out_hits = [
        np.isin(bucket_keys[ids], keys).any(axis=1)
        for ids, keys in zip(neighbour_ids[200:], probe_keys)
    ]
    assert np.mean(held_out_hits) >= 0.9


def test_probes_start_at_query_bucket_and_cover_each_neighbouring_bucket_once():
    perturbations = generate_perturbations(3, 100)
    assert perturbations[:3].tolist() == [
        [0] * 6,
        [1, 0, 0, 0, 0, 0],
        [0, 1, 0, 0, 0, 0],
    ]
    assert (
        len(perturbations) == 3**3
        and not (perturbations & perturbations[:, ::-1]).any()
    )
    assert not any((a == b).all() for a, b in combinations(perturbations, 2))


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (3, [2.0, 5.0]),
        (2, [2.0]),
        (1, [-9.0, 0.0]),
    ]
    rows = [
        *valid_rows,
        (None, [1.0, 1.0]),
        *zip(range(20, 200, 20), invalid_embeddings),
    ]
    vectors = spark.createDataFrame(
        [(*row, "own") for row in rows], f"{VECTOR_SCHEMA}, id string"
    )
    result_df = nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), 20)
    assert collect_sorted_rows(result_df) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -9.0),
    ]
    assert nearest_neighbours(vectors.limit(0), vectors.limit(0), 20).isEmpty()


@pytest.mark.parametrize("threshold", ["-1", "10MB"])
def test_duplicate_vectors_and_ids_with_and_without_broadcast_joins(
    spark, settings, threshold
):
    duplicate_vectors = [(vec_id, [1.0, 1.0]) for vec_id in range(1, 60)]
    rows = [
        *duplicate_vectors,
        *duplicate_vectors[:2] * 30,
        (70, [9.0, 0.0]),
        (70, [0.5, 0.0]),
    ]
    vectors = spark.createDataFrame(rows, VECTOR_SCHEMA)
    with settings({"spark.sql.autoBroadcastJoinThreshold": threshold}):
        result_df = nearest_neighbours(
            vectors, vectors.filter("vec_id in (2, 40, 70)"), 3
        )
    expected = [(2, [1, 3, 4], 2.0), (40, [1, 2, 3], 2.0), (70, [1, 2, 3], 0.5)]
    assert collect_sorted_rows(result_df) == [
        (query_id, rank, vec_id, score)
        for query_id, neighbour_ids, score in expected
        for rank, vec_id in enumerate(neighbour_ids, 1)
    ]


def test_empty_vectors_or_queries_return_empty_result(spark):
    vectors = spark.createDataFrame([(0, [1.0]), (1, [2.0])], VECTOR_SCHEMA)
    assert nearest_neighbours(vectors, vectors.limit(0), 3).isEmpty()
    assert nearest_neighbours(vectors.limit(0), vectors, 3).isEmpty()


def test_job_meets_recall_target(spark, sample_dir):
    rows = sorted(
        read_sample_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    exact_rows = _brute_force_neighbours(
        np.array([row["embedding"] for row in rows]), 20
    )
    result_df = embedding_neighbours(spark, sample_dir)
    expected_dtypes = {
        "query_id": "bigint",
        "rank": "int",
        "vec_id": "bigint",
        "score": "double",
    }
    assert result_df.dtypes == list(expected_dtypes.items())
    assert _recall(collect_sorted_rows(result_df), exact_rows) >= 0.9
