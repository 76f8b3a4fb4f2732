"""Test that similarity joins find the same matches as a brute-force all-pairs comparison."""

from __future__ import annotations

from itertools import combinations, pairwise
from random import Random

import pytest

from metrogauge.operators.fuzzy_join import fuzzy_left_join
from metrogauge.operators.graph import connected_components
from metrogauge.operators.substring_join import substring_links
from metrogauge.plans.rankings.matching import approx_similar_names, closest_match
from metrogauge.plans.rankings.reconcile import fill_ranks, reconcile_ranks_until_stable
from tests import brute_force
from tests.miniature import make_report_grids
from tests.tables import (
    create_df,
    sort_rows,
    read_input,
    collect_sorted_rows,
    write_tables,
)


@pytest.mark.parametrize("minimum", [3, 5, 7])
def test_substring_links_match_brute_force(spark, minimum):
    rng = Random(minimum)
    names = dict.fromkeys(brute_force.generate_similar_names(rng, 150))
    rows = [(n, rng.choice(["A", None]), text) for n, text in enumerate(names)]
    expected = [
        (a, b)
        for a, block_a, receiver in rows
        for b, block_b, donor in rows
        if block_a == block_b
        and brute_force.longest_common_substring_length(donor, receiver)
        >= max(minimum, len(donor) // 2 + 1)
    ]
    links_df = substring_links(
        create_df(spark, "id bigint, block string, text string", rows), minimum
    )
    assert collect_sorted_rows(links_df.select("receiver.id", "donor.id")) == expected


@pytest.mark.parametrize(
    ("scorer", "threshold", "every_floor"),
    [
        ("weighted", 90, False),
        ("weighted", 65, False),
        ("weighted", 0, False),
        ("partial", 101, False),
        ("partial", 1, False),
        ("partial", 1, True),
        ("ratio", 30, False),
        ("sorted_words", 100, False),
    ],
)
def test_fuzzy_join_matches_brute_force(
    spark, monkeypatch, scorer, threshold, every_floor
):
    if every_floor:
        monkeypatch.setattr("metrogauge.operators.fuzzy_join._SCORINGS_PER_CORE", 0)
        monkeypatch.setattr("metrogauge.operators.pack_scan._CRATE_SIZE", 8)
    names = [
        *brute_force.generate_similar_names(Random(threshold), 130),
        "zzzzzzzzzzzza",
        "z",
        "",
        None,
    ]
    candidates = list(enumerate(names[:30]))
    queries = list(enumerate(names[30:]))
    expected = []
    for query_id, name in queries:
        score, negated_id = max(
            (brute_force.score(name, candidate, scorer), -n)
            for n, candidate in candidates
        )
        expected.append(
            (query_id, -negated_id, score)
            if score >= threshold
            else (query_id, None, None)
        )

    left_df, right_df = (
        create_df(spark, "n int, name string", rows) for rows in (queries, candidates)
    )
    joined_df = fuzzy_left_join(
        left_df, right_df, "name", ["n"], threshold=threshold, scorer=scorer
    )
    assert collect_sorted_rows(joined_df.select("n", "match.n", "score")) == expected


def test_closest_match_requires_score_above_threshold(spark, tmp_path):
    grid = [
        ["", "Overall\nRanking"],
        ["abcde", "1"],
        ["vwxyz12345", "2"],
        ["Exact", "3"],
    ]
    sheet = [(1, "abcdX"), (2, "vwxyz1234X"), (3, "Exact")]
    input_dir = write_tables(
        tmp_path, report_grids=[(1, 2021, 31, 0, grid)], rank_sheet=sheet
    )
    assert collect_sorted_rows(
        closest_match(spark, input_dir, threshold=80, scorer="ratio")
    ) == [
        ("Exact", None, None),
        ("abcde", None, None),
        ("vwxyz12345", "vwxyz1234X", 90),
    ]


def test_closest_match_handles_null_empty_and_duplicate_names(
    strained_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("metrogauge.operators.fuzzy_join._SCORINGS_PER_CORE", 0)
    monkeypatch.setattr("metrogauge.operators.pack_scan._CRATE_SIZE", 2)
    # The names and their misspellings are synthetic.
    report_names = [
        "Alderfielt",
        "Alderfielt",
        "Birchwxyd",
        "Cezzz",
        "Cedar",
        "000",
        "",
        None,
    ]
    grids = make_report_grids([(name, 1) for name in report_names])
    sheet = [(1, None), (2, ""), (3, "Alderfield"), (3, "Birchwood"), (4, "ALDERFIELD")]
    input_dir = write_tables(
        tmp_path, report_grids=grids, rank_sheet=[*sheet, (5, "Cedar")] * 2
    )
    assert collect_sorted_rows(closest_match(strained_spark, input_dir)) == [
        ("", None, None),
        ("000", None, None),
        ("Alderfielt", "Alderfield", 90),
        ("Birchwxyd", "Birchwood", 78),
        ("Cedar", None, None),
        ("Cezzz", "Cedar", 40),
    ]


def test_connected_components_on_long_chain_and_star_graphs(spark):
    chain = Random(2).sample(range(1000, 1200), 200)
    edges = [*pairwise(chain), *((50, leaf) for leaf in range(1, 100)), (500, 500)]
    components_df = connected_components(create_df(spark, "a bigint, b bigint", edges))
    expected = [(node, 1000) for node in chain] + [(node, 1) for node in range(1, 100)]
    assert collect_sorted_rows(components_df) == sort_rows(expected)


class TestFillingRanks:
    SCHEMA = "row_id bigint, metro_name string, rank_a int, rank_b int"

    def filled(self, spark, rows, **options):
        return collect_sorted_rows(
            fill_ranks(create_df(spark, self.SCHEMA, rows), **options)
        )

    def test_mutual_donors_are_both_dropped(self, spark):
        rows = [(1, "AlderAspenHazel,AA", 4, None), (2, "AlderAspenBirch,AA", None, 6)]
        assert self.filled(spark, rows) == []
        assert [row[2:] for row in self.filled(spark, rows, drop_donors=False)] == [
            (4, 6, 1)
        ] * 2

    def test_state_suffix_causes_false_match_unless_city_only(self, spark):
        rows = [(1, "Dayton,OH", 4, None), (2, "Akron,OH", 7, 8)]
        assert self.filled(spark, rows) == [(1, "Dayton,OH", 4, 8, 1)]
        assert self.filled(spark, rows, city_only=True) == [(*row, 0) for row in rows]


def test_rank_propagates_one_hop_per_iteration(spark, tmp_path):
    letters = "".join(Random(5).choices("abcdefghijklmnopqrstuvwxyz", k=60))
    sheet = [(n, letters[4 * n : 4 * n + 12], 9 if n == 0 else None) for n in range(8)]
    result_df = reconcile_ranks_until_stable(
        spark, write_tables(tmp_path, rank_sheet=sheet)
    )
    assert collect_sorted_rows(
        result_df.select("row_id", "rank_2019", "last_round")
    ) == [(n, 9, n) for n in range(8)]


@pytest.mark.parametrize(
    ("session", "folder"), [("spark", "medium_dir"), ("strained_spark", "awkward_dir")]
)
def test_approx_similar_names_has_high_recall_and_no_false_positives(
    request, session, folder
):
    spark = request.getfixturevalue(session)
    input_dir = request.getfixturevalue(folder)
    sheet = read_input(input_dir, "rank_sheet").sort_by("row_id").to_pylist()
    trigram_sets = [
        (row["row_id"], brute_force.trigrams(row["metro_name"])) for row in sheet
    ]
    jaccard_scores = {
        (a, b): len(x & y) / len(x | y)
        for (a, x), (b, y) in combinations(trigram_sets, 2)
        if x & y
    }
    true_pairs = {
        (*pair, score) for pair, score in jaccard_scores.items() if score >= 0.6
    }

    actual = collect_sorted_rows(approx_similar_names(spark, input_dir))
    assert len(actual) == len(set(actual)) >= 0.95 * len(true_pairs) > 0
    assert {pair for pair in true_pairs if pair[2] == 1} <= set(actual) <= true_pairs
