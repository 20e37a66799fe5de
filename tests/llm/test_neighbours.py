"""Test vector search against a brute-force reference."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.kdtree import KdTree
from ledgerloom.llm.neighbours import Projection, build_index, search
from ledgerloom.operators.frames import from_rows
from tests.llm.corpus import with_clashing_columns
from tests.support import collect_tuples


def make_vectors_df(spark, rows):
    return with_clashing_columns(
        from_rows(spark, rows, "vec_id bigint, embedding array<double>")
    )


def recall(result_df, matrix, k):
    hits = []
    for query_id, rows in result_df.toPandas().sort_values("rank").groupby("query_id"):
        scores = matrix @ matrix[query_id]
        scores[query_id] = -np.inf
        assert list(rows["rank"]) == list(range(1, k + 1))
        assert rows.score.is_monotonic_decreasing
        assert np.allclose(rows.score, scores[rows.vec_id], rtol=1e-12)
        hits.append(np.isin(np.argsort(-scores)[:k], rows.vec_id))
    return np.mean(hits)


def test_kdtree_radius_query_matches_brute_force():
    rng = np.random.default_rng(0)
    for size in (1, 2, 3, 9, 1000):
        points = rng.normal(size=(size, 3)).round(1)
        centres = rng.normal(size=(50, 3))
        tree, order = KdTree.build(points, leaf_size=2)
        squared_radii = rng.exponential(size=50)
        squared_dists = ((centres[:, None] - points[order]) ** 2).sum(axis=2)
        assert (
            tree.within(centres, squared_radii)
            == (squared_dists <= squared_radii[:, None])
        ).all()


@pytest.mark.parametrize("size, quantile", [(1, 3.841), (2, 5.991), (12, 21.026)])
def test_stopping_criterion_uses_chi_square_quantile(size, quantile):
    assert Projection(size).stretch(0.95) == pytest.approx(quantile, abs=1e-3)


def test_recall_on_sample_data(spark, samples):
    table = pq.read_table(samples / "sf0.1" / "embeddings.parquet").sort_by("vec_id")
    matrix = np.array(table["embedding"].to_pylist())
    assert (
        recall(queries.nearest_neighbours(spark, samples / "sf0.1"), matrix, 20) >= 0.95
    )


def test_recall_across_shards_and_blocks_with_varying_norms(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(30, 24)).repeat(100, axis=0) + rng.normal(
        0, 0.4, (3000, 24)
    )
    matrix *= rng.lognormal(0, 0.5, (3000, 1))
    vectors = make_vectors_df(spark, list(enumerate(matrix.tolist())))
    index = build_index(vectors, shard_bytes=200_000)
    result_df = search(index, vectors.where("vec_id % 20 = 0"), 10, block_bytes=10_000)
    assert index.shard_count > 1 and recall(result_df, matrix, 10) >= 0.95


def test_search_handles_ties_duplicates_and_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    vectors = make_vectors_df(
        spark,
        [
            (0, [1.0, 0.0]),
            (0, [1.0, 0.0]),
            (None, [9.0, 0.0]),
            (7, [1.0, 1.0, 1.0]),
            (3, [2.0, 5.0]),
            (2, [2.0, -1.0]),
            (2, [1.0, 0.0]),
            (4, [-1e200, 0.0]),
            (5, [1e-200, 0.0]),
            *enumerate(invalid_vectors, 10),
        ],
    )
    result_df = search(
        build_index(vectors), vectors.where("vec_id = 0 OR vec_id >= 7"), 20
    )
    assert collect_tuples(result_df) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 5, 1e-200),
        (0, 4, 4, -1e200),
    ]


def test_ties_among_many_identical_vectors_break_by_smallest_id(spark):
    vectors = make_vectors_df(spark, [(n, [0.1, 0.7, -0.3]) for n in range(2000)])
    result_df = search(
        build_index(vectors, shard_bytes=20_000), vectors.where("vec_id = 1"), 3
    )
    assert collect_tuples(result_df, "rank", "vec_id") == [(1, 0), (2, 2), (3, 3)]


def test_empty_index_returns_no_results(spark):
    assert search(
        build_index(make_vectors_df(spark, [])), make_vectors_df(spark, [(1, [1.0])]), 5
    ).isEmpty()
