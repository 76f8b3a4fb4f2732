"""Test that pivot index search matches brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from metrogauge.llm import pivot_search
from metrogauge.llm.pivot_search import METRICS, BatchSearcher, build_index, top_k
from tests.llm.corpus import create_df_with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


@pytest.fixture(scope="module")
def points():
    """Return clusters with widely varying norms, many ties, and one vector in a third of the rows."""
    rng = np.random.default_rng(0)
    centres = rng.integers(-9, 9, (8, 5)) * rng.integers(1, 9, (8, 1))
    points = centres[rng.integers(0, 8, 1800)] + rng.integers(-3, 4, (1800, 5))
    points[::3] = points[0]
    return points.astype(float)


@pytest.fixture(scope="module")
def vectors(spark, points):
    return create_df_with_conflicting_columns(
        spark, list(enumerate(points.tolist())), VECTOR_SCHEMA
    )


@pytest.fixture(scope="module")
def index(vectors):
    return build_index(vectors, pivots=12, sample_size=300, shard_size=300)


@pytest.mark.parametrize("metric", METRICS)
def test_top_k_matches_brute_force(points, vectors, index, metric):
    expected = []
    for query_id in range(0, len(points), 20):
        products = points @ points[query_id]
        distances = ((points - points[query_id]) ** 2).sum(1)
        scores = products if metric == "inner_product" else -distances
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:7]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    queries_df = vectors.filter("vec_id % 20 = 0")
    result_df = top_k(
        index, queries_df, 7, metric=metric, exclude_own=True, queries_per_task=50
    )
    assert sorted(map(tuple, result_df.collect())) == expected


def test_shards_are_balanced_and_distant_shards_are_pruned(points, index):
    assert {
        row_count for _, row_count in index.entries.groupBy("shard").count().collect()
    } == {300}
    queries = pa.record_batch(
        {"shard": [-1], "vector": [points[1].tolist()], "floor": [-9.0]}
    )
    searcher = BatchSearcher(index.pivots, 7, "euclidean", False)
    (routes,) = searcher.route([queries], index.shards, index.annuli, home=False)
    assert 1 <= len(routes["hosts"][0]) <= 2


def test_shuffled_rows_scale_linearly_with_vector_count(spark, monkeypatch):
    tiled_dfs, original_tiles = [], pivot_search.tiles

    def tiles_spy(*args):
        tiled_dfs.extend(original_tiles(*args))
        return tiled_dfs[-2:]

    def count_shuffled_rows(num_clusters):
        rng = np.random.default_rng(num_clusters)
        centres = rng.integers(-1000, 1000, (num_clusters, 16)).repeat(500, axis=0)
        points = centres + rng.integers(-9, 9, centres.shape)
        table = pa.table({"vec_id": range(len(points)), "embedding": list(points)})
        vectors_df = spark.createDataFrame(table)
        index = build_index(vectors_df, pivots=8 * num_clusters, shard_size=250)
        tiled_dfs.clear()
        top_k(
            index,
            vectors_df.filter("vec_id % 20 = 0"),
            5,
            metric="euclidean",
            queries_per_task=50,
        )
        return sum(df.count() for df in tiled_dfs)

    monkeypatch.setattr(pivot_search, "tiles", tiles_spy)
    assert count_shuffled_rows(32) < 5 * count_shuffled_rows(8)


def test_integer_scores_are_exact_beyond_double_precision_and_raise_on_overflow(spark):
    def get_top_matches(rows, metric="inner_product"):
        vectors_df = create_df_with_conflicting_columns(
            spark, list(enumerate(rows)), "vec_id long, embedding array<long>"
        )
        query_df = vectors_df.filter("vec_id = 0")
        result_df = top_k(
            build_index(vectors_df), query_df, 2, metric=metric, exclude_own=True
        )
        return [(row.vec_id, row.score) for row in sorted(result_df.collect())]

    assert get_top_matches([[2**40, 1], [2**14, 0], [2**14, 1]]) == [
        (2, 2**54 + 1),
        (1, 2**54),
    ]
    assert get_top_matches([[0], [2**27, 1], [2**27]], "euclidean") == [
        (2, -(2**54)),
        (1, -(2**54) - 1),
    ]
    with pytest.raises(PythonException, match="exceeds 64 bits"):
        get_top_matches([[2**40], [2**40]])


def test_top_k_handles_edge_cases(spark):
    rows = [
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (2, [3.0]),
        (3, []),
        (None, [9.0, 9.0]),
        (4, None),
    ]
    rows += [(5, [9.0, None]), (6, [9.0, math.nan]), (7, [-math.inf, 9.0])]
    vectors_df = create_df_with_conflicting_columns(spark, rows, VECTOR_SCHEMA)
    empty_df = create_df_with_conflicting_columns(spark, [], VECTOR_SCHEMA)
    index = build_index(vectors_df, shard_size=1)
    assert sorted(
        map(tuple, top_k(index, vectors_df, 20, exclude_own=True).collect())
    ) == [
        *[(1, 1, 2, 3), (1, 2, 2, 3), (1, 3, 3, 0)],
        *[(2, 1, 1, 3), (2, 2, 3, 0)],
        *[(3, 1, 1, 0), (3, 2, 2, 0), (3, 3, 2, 0)],
    ]
    assert (
        top_k(index, empty_df, 1).isEmpty()
        and top_k(build_index(empty_df), vectors_df, 1).isEmpty()
    )
