"""Tests that source mixing meets its targets with full epochs plus a weighted sample."""

from __future__ import annotations

import random
from collections import defaultdict
from statistics import mean

import pytest
from pyspark.sql import functions as F

from metrogauge.llm.columns import uniform, word_count
from metrogauge.llm.mixing import mix_sources, prose_ratio, explode_copies
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    to_multiset,
    create_df_with_conflicting_columns,
)

SIZED_DOCUMENT_SCHEMA = "doc_id long, source string, size long, quality double"


def mixed(spark, rows, weights, **options):
    weights_df = spark.createDataFrame(
        list(weights.items()), "source string, weight int"
    )
    size, quality = F.col("size"), F.col("quality")
    return mix_sources(
        create_df_with_conflicting_columns(spark, rows, SIZED_DOCUMENT_SCHEMA),
        weights_df,
        size,
        quality,
        **options,
    )


def test_selection_matches_sorted_prefix_sum(strained_spark):
    rng = random.Random(0)
    sources = ["hot"] * 2000 + ["middle"] * 600 + ["small"] * 210 + [None] * 20
    rows = [
        (n, s, rng.randint(1, 99), rng.choice([0.2, 1.0]))
        for n, s in enumerate(sources)
    ]
    weights = {"hot": 2, "middle": 3, "small": 2, None: 4}
    sampling_key = -F.log(uniform(F.lit("mix"), F.lit(7), "doc_id")) / F.col("quality")
    result_df = mixed(strained_spark, rows, weights, identity=["doc_id"], seed=7)
    by_source = defaultdict(list)
    for row in result_df.withColumn("drawn", sampling_key).orderBy("drawn").collect():
        by_source[row.source].append(row)

    # The null source hits the epoch cap immediately; "small" only once that excess is reallocated.
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    assert sum(sizes.values()) * 2 / 11 < 3 * sizes["small"]
    remaining_budget = sum(sizes.values()) - 3 * sizes["small"] - 3 * sizes[None]
    targets = {"hot": 0.4 * remaining_budget, "middle": 0.6 * remaining_budget} | {
        s: 3 * sizes[s] for s in ("small", None)
    }
    for source, source_rows in by_source.items():
        epochs, remainder = divmod(targets[source], sizes[source])
        for row in source_rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(targets[source]),
            )
            assert row.copies == epochs + (row.size / 2 < remainder)
            remainder -= row.size
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= 50
    low_quality_rate, high_quality_rate = (
        mean(r.copies for r in by_source["hot"] if r.quality == q) for q in (0.2, 1.0)
    )
    assert high_quality_rate > 3 * low_quality_rate


def test_oversized_budget_caps_weighted_sources_at_max_epochs(spark):
    rows = [(1, "a", 5, 1.0), (2, "b", 7, 1.0), (3, "unweighted", 9, 1.0)]
    weights = {"a": 1, "b": 9, "absent": 5}
    result_df = mixed(
        spark, rows, weights, identity=["doc_id"], budget=1000, max_epochs=2
    )
    copies = explode_copies(result_df).collect()
    assert sorted(to_multiset(copies, "doc_id", "epoch").elements()) == [
        (1, 0),
        (1, 1),
        (2, 0),
        (2, 1),
    ]
    assert_conflicting_columns_preserved(copies)


def test_handles_edge_case_rows(spark):
    schema = "doc_id long, source string, text string"
    rows = [
        (1, "a", None),
        (2, "b", ""),
        (None, "a", "word " * 100_000),
        (4, "a", "###"),
    ]
    rows += [(3, None, "twice over")] * 2
    weights_df = spark.createDataFrame(
        [("a", 1), ("b", 1), (None, 1)], "name string, share int"
    )
    text = F.col("text")
    documents_df = create_df_with_conflicting_columns(spark, rows, schema).withColumn(
        "taken", F.lit("stale")
    )
    result = mix_sources(
        documents_df, weights_df, word_count(text), prose_ratio(text)
    ).collect()
    assert to_multiset(result, "doc_id", "size", "copies", "target") == {
        (1, 0, 0, 99_993): 1,
        (2, 0, 0, 0): 1,
        (None, 100_000, 1, 99_993): 1,
        (4, 1, 0, 99_993): 1,
        (3, 2, 3, 12): 2,
    }
    empty_df = create_df_with_conflicting_columns(spark, [], schema)
    assert mix_sources(
        empty_df, weights_df, word_count(text), prose_ratio(text)
    ).isEmpty()
