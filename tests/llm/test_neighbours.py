"""Test the permutation index against brute-force cosine similarity search."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.support import assert_same_rows
from tracelake.llm.neighbours import build_index, recall
from tracelake.llm.queries import nearest_neighbours


def embeddings(spark, rows):
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    return df.withColumns(
        {name: lit(name) for name in ("vector", "nearest", "shard", "score", "rank")}
    )


def exact_neighbours(vectors: dict[int, list[float]], query_ids, k: int) -> list[tuple]:
    def cosine(a, b):
        return math.fsum(x * y for x, y in zip(a, b)) / math.hypot(*a) / math.hypot(*b)

    rows = []
    for query_id in query_ids:
        ranked = sorted(
            (-cosine(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return rows


def test_sample_vectors_meet_recall_target_with_exact_scores(spark, corpus_dir, corpus):
    vectors = {row["vec_id"]: row["embedding"] for row in corpus["embeddings"]}
    all_neighbours = exact_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], len(vectors)
    )
    ground_truth = {
        (query_id, vec_id): (rank, score)
        for query_id, rank, vec_id, score in all_neighbours
    }
    actual = nearest_neighbours(spark, corpus_dir).collect()
    assert sorted(row[:2] for row in actual) == [
        row[:2] for row in all_neighbours if row[1] <= 5
    ]
    assert all(
        row.score == pytest.approx(ground_truth[row.query_id, row.vec_id][1], abs=1e-12)
        for row in actual
    )
    assert (
        np.mean([ground_truth[row.query_id, row.vec_id][0] <= 5 for row in actual])
        >= 0.9
    )


def test_sharded_block_search_meets_recall_target_and_full_scan_is_exact(at_scale):
    vectors = dict(enumerate(np.random.default_rng(0).normal(size=(3000, 24)).tolist()))
    df = embeddings(at_scale, list(vectors.items()))
    index = build_index(df)
    queries = df.filter("vec_id % 50 = 0")
    exact = index.search(queries, 5, first_share=1)
    assert_same_rows(exact, exact_neighbours(vectors, range(0, 3000, 50), 5))
    assert (
        recall(index.search(queries, 5, shard_rows=1100, block_rows=25), exact) >= 0.9
    )


def test_pruned_search_meets_recall_target_on_clustered_vectors(spark):
    rng = np.random.default_rng(1)
    clustered = rng.normal(size=(40, 24))[rng.integers(0, 40, 3000)] + rng.normal(
        0, 0.2, (3000, 24)
    )
    df = embeddings(spark, list(enumerate(clustered.tolist())))
    index = build_index(df)
    queries = df.filter("vec_id % 50 = 0")
    n_probes = index.measured_reach(df.filter("vec_id % 50 = 1"), 5)
    assert n_probes < len(index.pivots) / 10
    assert (
        recall(
            index.search(queries, 5, shard_rows=20, reach=n_probes),
            index.search(queries, 5, first_share=1),
        )
        >= 0.95
    )
    assert (
        index.search(
            df.filter("vec_id = 0"), 3000, shard_rows=20, reach=n_probes
        ).count()
        < 3000 / 4
    )


@pytest.mark.parametrize("shard_rows", [900, 50])
def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark, shard_rows):
    df = embeddings(
        spark,
        [(vec_id, [1.0, 2.0, float(vec_id % 3 == 2)]) for vec_id in range(900, 0, -1)],
    )
    actual = build_index(df).search(df.filter("vec_id = 3"), 3, shard_rows=shard_rows)
    assert_same_rows(actual, [(3, 1, 1, 1.0), (3, 2, 4, 1.0), (3, 3, 6, 1.0)])


def test_ignores_invalid_vectors(spark):
    valid = {1: [1.0, 0.0], 2: [1e200, 1e200], 3: [-1.0], 4: [1.0, 1.0, 1.0]}
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [-math.inf, 1.0]]
    df = embeddings(
        spark,
        [
            *valid.items(),
            *enumerate(invalid, start=10),
            (None, [1.0, 0.0]),
            (1, [1.0, 0.0]),
        ],
    )
    actual = build_index(df).search(
        df.filter("vec_id IS NULL OR vec_id NOT IN (2, 3)"), 5
    )
    assert_same_rows(actual, exact_neighbours(valid, [1, 4], 5))


@pytest.mark.parametrize("indexed", [[], [(1, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, indexed):
    assert (
        build_index(embeddings(spark, indexed))
        .search(embeddings(spark, [(1, [1.0])]), 5)
        .collect()
        == []
    )
