"""Tests that fuzzy matching with custom scorers or candidate pruning agrees with brute force."""

from __future__ import annotations

import difflib
from random import Random

import pytest
from pyspark.sql import functions as F

from metrogauge.catalog import sql_for
from metrogauge.functions.names import comparable_words
from metrogauge.functions.outlines import min_edit_distance, build_signature
from metrogauge.functions.similarity import SCORERS, KeyedScorer, jaccard
from metrogauge.operators.fuzzy_join import fuzzy_left_join
from metrogauge.operators.pack_scan import (
    best_by_function,
    select_best_match,
    scan_packs,
    with_bucket_numbers,
)
from metrogauge.plans.rankings.matching import closest_match, rank_history_fuzzy
from metrogauge.sources.tables import read_table
from tests import brute_force
from tests.comparing import query
from tests.miniature import make_report_grids
from tests.tables import create_df, get_physical_plan, collect_sorted_rows, write_tables


def shared_letters(left, right):
    return 100 * jaccard(
        *(F.array_distinct(F.split(name, "")) for name in (left, right))
    )


def longer_with_same_start(left, right):
    """Score by length difference: asymmetric, possibly negative, null if first characters differ."""
    return F.when(
        left.substr(1, 1) == right.substr(1, 1), F.length(right) - F.length(left)
    )


def sequence_likeness(left, right):
    return F.udf(lambda a, b: difflib.SequenceMatcher(None, a, b).ratio(), "double")(
        left, right
    )


REFERENCE_SCORERS = {
    shared_letters: lambda a, b: 100 * (len(set(a) & set(b)) / len(set(a + b))),
    longer_with_same_start: lambda a, b: len(b) - len(a) if a[0] == b[0] else None,
    sequence_likeness: lambda a, b: difflib.SequenceMatcher(None, a, b).ratio(),
}


@pytest.mark.parametrize(
    ("scorer", "threshold"),
    [(shared_letters, 80), (longer_with_same_start, -3), (sequence_likeness, 0.6)],
)
def test_custom_scorer_matches_brute_force(
    strained_spark, monkeypatch, scorer, threshold
):
    monkeypatch.setattr("metrogauge.operators.pack_scan._CRATE_SIZE", 8)
    rng = Random(7)
    names = [None, "", *brute_force.generate_similar_names(rng, 150), "", None]
    rows = [
        (n, rng.choice(["A", "A", "B", None]), name) for n, name in enumerate(names)
    ]
    candidates, queries = rows[:50], rows[50:]
    expected = []
    for row_id, state, name in queries:
        block_candidates = [
            (n, other)
            for n, other_state, other in candidates
            if name and other and other_state == state
        ]
        scores = [
            (REFERENCE_SCORERS[scorer](name, other), -n)
            for n, other in block_candidates
            if state
        ]
        matches = [
            entry for entry in scores if entry[0] is not None and entry[0] >= threshold
        ]
        expected.append(
            (row_id, -max(matches)[1], max(matches)[0])
            if matches
            else (row_id, None, None)
        )
    assert 10 < sum(score is not None for _, _, score in expected) < len(expected)

    schema = "n int, state string, name string"
    left, right = (
        create_df(strained_spark, schema, side) for side in (queries, candidates)
    )
    options = {"threshold": threshold, "scorer": scorer, "prepare": lambda name: name}
    joined_df = fuzzy_left_join(left, right, "name", ["n"], block="state", **options)
    assert collect_sorted_rows(joined_df.select("n", "match.n", "score")) == expected


def both_ends(name):
    return F.array(name.substr(1, 2), name.substr(-2, 2), F.lit(None))


@pytest.mark.parametrize("score", [shared_letters, sequence_likeness])
def test_keyed_scorer_matches_brute_force(strained_spark, monkeypatch, score):
    monkeypatch.setattr("metrogauge.operators.pack_scan._CRATE_SIZE", 2)
    rows = list(
        enumerate(
            [
                None,
                "",
                *brute_force.generate_similar_names(Random(8), 150),
                "",
                None,
                "?",
            ]
        )
    )
    candidates, queries = rows[:60], rows[60:]
    expected = []
    for row_id, name in queries:
        scores = [
            (REFERENCE_SCORERS[score](name, other), -n)
            for n, other in candidates
            if name and other and {name[:2], name[-2:]} & {other[:2], other[-2:]}
        ]
        best = max(scores, default=None)
        expected.append((row_id, -best[1], best[0]) if best else (row_id, None, None))

    left, right = (
        create_df(strained_spark, "n int, name string", side)
        for side in (queries, candidates)
    )
    keyed_scorer = KeyedScorer(score, both_ends)
    options = {"threshold": 0, "prepare": lambda name: name}
    for scorer in keyed_scorer, lambda a, b: keyed_scorer(a, b):
        joined_df = fuzzy_left_join(
            left, right, "name", ["n"], scorer=scorer, **options
        )
        assert (
            collect_sorted_rows(joined_df.select("n", "match.n", "score")) == expected
        )


def test_keyed_scorer_only_scores_pairs_sharing_a_blocking_key(spark):
    call_count = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def score_and_count(left, right):
        call_count.add(1)
        return 100 * (left == right)

    names_df = spark.range(3000).selectExpr(
        "id", "concat(id div 3, ' mill ', id % 3) as name"
    )
    scorer = KeyedScorer(
        score_and_count, lambda name: F.slice(F.split(name, " "), 1, 1)
    )
    joined_df = fuzzy_left_join(names_df, names_df, "name", ["id"], scorer=scorer)
    assert joined_df.filter("match.id = id").count() == 3000
    assert call_count.value == 3 * 3000


def test_only_large_blocks_are_split_into_multiple_buckets(spark, monkeypatch):
    monkeypatch.setattr("metrogauge.operators.pack_scan._CRATE_SIZE", 50)
    texts_df = spark.range(3000).selectExpr(
        "if(id < 1000, -1, id div 50) block", "hex(id) text"
    )
    bucket_counts_df = (
        with_bucket_numbers(texts_df).groupBy("block").agg(F.count_distinct("number"))
    )
    assert dict(bucket_counts_df.collect()) == {-1: 20} | dict.fromkeys(
        range(20, 60), 1
    )


def test_custom_scorer_does_not_materialize_a_row_per_pair(strained_spark):
    texts_df = strained_spark.range(50).selectExpr(
        "id % 2 block", "hex(id) text", "struct(id) match"
    )
    plan = get_physical_plan(
        best_by_function(texts_df.drop("match"), texts_df, shared_letters, 0)
    )
    assert not [
        node for node in ("Cartesian", "NestedLoop", "explode(crate") if node in plan
    ]


def test_jobs_accept_scorer_as_callable_or_import_path(spark, tmp_path):
    grids = make_report_grids([("abcd", 1), ("wxyz", 2)], [("dcba", 5)], [("abcd", 7)])
    input_dir = write_tables(
        tmp_path, report_grids=grids, rank_sheet=[(1, "ZY"), (2, "cab")]
    )
    matches_df = closest_match(
        spark, input_dir, threshold=50, scorer=f"{__name__}:shared_letters"
    )
    assert collect_sorted_rows(matches_df) == [
        ("abcd", "cab", 75),
        ("dcba", "cab", 75),
        ("wxyz", None, None),
    ]
    history_df = rank_history_fuzzy(spark, input_dir, scorer=shared_letters)
    assert collect_sorted_rows(history_df.select("metro_name", "rank_2020")) == [
        ("abcd", 5),
        ("wxyz", None),
    ]


def substring_edit_distance(shorter, longer):
    column = best_column = list(range(len(shorter[0]) + 1))
    for longer_chars in zip(*longer):
        prev_column, column = column, [0]
        for row, shorter_chars in enumerate(zip(*shorter), 1):
            cost = not set(shorter_chars) & set(longer_chars)
            column.append(
                min(prev_column[row] + 1, column[-1] + 1, prev_column[row - 1] + cost)
            )
        best_column = min(best_column, column, key=lambda distances: distances[-1])
    return best_column[-1]


def sum_band_edit_distances(shorter, longer):
    bands = (
        [text[i : i + 62] for text in shorter] for i in range(0, len(shorter[0]), 62)
    )
    return sum(substring_edit_distance(band, longer) for band in bands)


def test_edit_distance_lower_bound_matches_dynamic_programming_reference(spark):
    rng = Random(1)

    def generate_batch(length):
        count = rng.choice([1, 1, 4])
        return ["".join(rng.choices("abcdefghklmn ", k=length)) for _ in range(count)]

    lengths = [*rng.choices(range(1, 20), k=300), 61, 62, 62, 63, 124, 125, 300]
    rows = [
        (n, generate_batch(length), generate_batch(length + rng.randint(0, 70)))
        for n, length in enumerate(lengths)
    ]
    rows.append((len(rows), ["a" * 62], ["a" * 62]))
    batches_df = create_df(
        spark, "n int, shorter array<string>, longer array<string>", rows
    )
    bounds_df = batches_df.select(
        "n",
        min_edit_distance(
            build_signature(batches_df.shorter), build_signature(batches_df.longer)
        ),
    )
    assert collect_sorted_rows(bounds_df) == [
        (n, sum_band_edit_distances(*pair)) for n, *pair in rows
    ]
    assert all(
        sum_band_edit_distances(*pair) <= substring_edit_distance(*pair)
        for _, *pair in rows
    )


def test_very_long_name_scans_only_the_matching_batch(spark):
    rng = Random(2)
    names = [
        "".join(rng.choices("abcdefghijklmnopqrstu ", k=500 + 9 * n)) for n in range(12)
    ]
    noisy_name = "".join(
        "z" if i % 10 == 5 else char for i, char in enumerate(names[7][50:450])
    )
    candidates_df = create_df(spark, "match int, text string", list(enumerate(names)))
    queries_df = create_df(spark, "block int, text string", [(0, noisy_name)])
    scanned_df = scan_packs(
        queries_df, candidates_df.withColumn("block", F.lit(0)), SCORERS["partial"], 1
    )
    assert collect_sorted_rows(scanned_df.select("match", "score", "pairs")) == [
        (7, 90, 1)
    ]


def test_most_candidates_are_pruned_for_low_scoring_names(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    expected = query(input_dir, f"FROM ({sql_for('closest_match')}) WHERE score < 72")
    keys = {"block": F.lit(0), "text": comparable_words("metro_name")}
    low_score_df = spark.createDataFrame(expected).withColumns(keys)
    sheet_df = (
        read_table(spark, input_dir, "rank_sheet")
        .withColumns(keys)
        .filter("text != ''")
    )
    candidates_df = sheet_df.groupBy(*keys).agg(
        F.expr("min(struct(row_id, metro_name)) as match")
    )

    scanned_df = scan_packs(
        low_score_df.select(*keys), candidates_df, SCORERS["partial"], 1
    ).cache()
    matches_df = select_best_match(scanned_df).select(
        "text", "match.metro_name", "score"
    )
    assert (
        collect_sorted_rows(matches_df)
        == collect_sorted_rows(low_score_df.select("text", "closest_match", "score"))
        != []
    )
    assert (
        scanned_df.agg(F.sum("pairs")).first()[0]
        < low_score_df.count() * candidates_df.count() / 8
    )
