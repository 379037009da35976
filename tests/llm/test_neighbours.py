import math

import numpy as np
import pytest

from ratesmith.llm import queries
from ratesmith.llm.neighbours import ForestSettings, build_forest_index, recall
from tests.llm.support import make_documents, read_rows, with_clashing_columns
from tests.support import assert_same_rows

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors, query_ids, k):
    rows = []
    for query_id in query_ids:
        scores = vectors @ vectors[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1].tolist()
            if vec_id != query_id
        ][:k]
        rows += [
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    return rows


@pytest.mark.parametrize("spread_of_lengths", [0.0, 0.5])
def test_recall_on_full_shards_of_random_vectors(spark, spread_of_lengths):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((16_000, 64))
    vectors *= rng.lognormal(0, spread_of_lengths, (16_000, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    df = make_documents(spark, enumerate(vectors), SCHEMA)
    index = build_forest_index(df)
    query_df = df.filter("vec_id % 100 = 0")
    exact_df = index.search(query_df, visits=None)
    assert_same_rows(
        exact_df.collect(), brute_force_neighbours(vectors, range(0, 16_000, 100), 20)
    )
    assert recall(index.search(query_df), exact_df) >= 0.9


@pytest.mark.parametrize(("dimension", "longest"), [(384, 1), (64, 4)])
def test_search_expands_to_reach_target_recall(spark, dimension, longest):
    vectors = np.random.default_rng(0).standard_normal((8192, dimension))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[1] *= longest
    df = make_documents(spark, enumerate(vectors), SCHEMA)
    rows = build_forest_index(df).search(df.filter("vec_id % 20 = 0")).collect()
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(
            vectors, range(0, 8192, 20), 20
        )
    }
    actual_recall = len(expected & {(row.query_id, row.vec_id) for row in rows}) / len(
        expected
    )
    assert actual_recall >= 0.9


def test_nearest_neighbours_query_meets_target_recall(spark, large_dir):
    rows = sorted(read_rows(large_dir, "embeddings"), key=lambda row: row["vec_id"])
    expected = brute_force_neighbours(
        np.array([row["embedding"] for row in rows]), range(0, len(rows), 20), 20
    )
    actual = {
        (row.query_id, row.vec_id): row.score
        for row in queries.nearest_neighbours(spark, large_dir).collect()
    }
    hits = [
        actual.get((query_id, vec_id)) == pytest.approx(score, abs=1e-12)
        for query_id, _, vec_id, score in expected
    ]
    assert len(actual) == len(expected) and np.mean(hits) >= 0.9


def test_duplicate_vectors_break_ties_by_smallest_id_across_shards(spark):
    vectors = np.random.default_rng(1).standard_normal((3000, 7))
    vectors[::3] = 5 * vectors[0]
    df = make_documents(spark, enumerate(vectors), SCHEMA)
    neighbours_df = build_forest_index(df, ForestSettings(shard_size=500)).search(
        df.filter("vec_id = 6"), k=4
    )
    assert [row.vec_id for row in neighbours_df.orderBy("rank").collect()] == [
        0,
        3,
        9,
        12,
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (None, [9.0, 9.0]),
        (3, [1.0] * 5000),
    ]
    df = with_clashing_columns(
        make_documents(spark, [*rows, *enumerate(invalid_vectors, start=10)], SCHEMA)
    )
    assert_same_rows(
        build_forest_index(df).search(df).collect(), [(1, 1, 2, -2.0), (2, 1, 1, -2.0)]
    )
    assert build_forest_index(df.limit(0)).search(df).collect() == []
