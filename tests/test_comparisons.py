"""Test source and edition comparisons on synthetic data with hand-computed results."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Window
from pyspark.sql import functions as F

from metrogauge.functions.labels import ALL_AGES, ALL_EDUCATION
from metrogauge.operators.ordering import with_ranks
from metrogauge.plans.areas.agreement import compare_sources
from metrogauge.plans.areas.population import COUNTY, METRO, MICRO
from metrogauge.plans.rankings import next_edition
from metrogauge.sources.tables import TABLES
from tests.awkward import make_timestamp
from tests.miniature import make_panel_rows
from tests.tables import to_arrow_table, create_df, read_report, collect_sorted_rows


def create_population_df(spark, rows):
    return create_df(spark, TABLES["area_population"].schema, rows)


def test_sources_are_compared_only_where_data_is_complete(strained_spark):
    def make_total_cells(geography, *emp_values):
        quarters = enumerate(emp_values, 1)
        return [
            (geography, "A", 2021, n, ALL_AGES, ALL_EDUCATION, emp)
            for n, emp in quarters
        ]

    cells = make_total_cells("0110100", 999, 60, 10, 10) + make_total_cells(
        "0210100", 10, 30, -1, 10
    )
    cells += (
        make_total_cells("110100", 5)
        + make_total_cells("0110200", 0, 40)
        + make_total_cells("0110300", 7)
    )
    panel = make_panel_rows(cells) + make_panel_rows(
        make_total_cells("0110100", 20), make_timestamp(2023), 100
    )
    monthly_rows = [
        (
            f"ENU0100{county}10010",
            2021,
            date(2021, month, 1),
            10.0 * county + month % 3 - 1,
        )
        for county, last_month in [(1, 12), (2, 11)]
        for month in range(1, last_month + 1)
    ]
    areas = [("10100", METRO), ("10200", METRO), ("10300", MICRO)]
    counties = [("10100", 1), ("10100", 1), ("10100", 2), ("10200", 2), ("10300", 1)]
    population = [(code, None, "A", area_type, 1) for code, area_type in areas]
    population += [(code, f"0100{county}", "A", COUNTY, 1) for code, county in counties]
    monthly_schema = "series_id string, year int, month_start date, jobs double"
    comparison_df = compare_sources(
        strained_spark.createDataFrame(to_arrow_table("workforce_panel", panel)),
        create_df(strained_spark, monthly_schema, monthly_rows),
        create_population_df(strained_spark, population),
    )
    assert collect_sorted_rows(comparison_df.drop("year")) == [
        ("10100", 1, 30, 30, 0, 0, 1, 0.5),
        ("10100", 2, 90, 30, 0, 0, 3, 1.5),
        ("10100", 3, 10, 30, 1, 0, None, None),
        ("10100", 4, 20, 10, 0, 1, None, None),
        ("10200", 1, 0, 20, 0, 0, None, None),
        ("10200", 2, 40, 20, 0, 0, 2, 1),
    ]


def test_rank_gains_use_only_metros_ranked_in_both_editions(strained_spark):
    spark = strained_spark
    scores = [
        ("a", 0.9, 1),
        ("b", 0.5, 2),
        ("c", 0.5, 2),
        ("d", 0.1, 4),
        ("e", None, None),
    ]
    metros = [
        ("a", "A2", 9),
        ("a", "A1", 9),
        ("a", None, 9),
        ("a", "A0", None),
        ("b", "B", None),
    ]
    metros += [
        ("c", None, 1_000_000),
        ("c", "C", 5),
        ("d", "D", 10**7),
        ("e", "E", 500_000),
    ]
    links = [
        ("a", 2021, 100, 30),
        ("a", 2021, 90, 1),
        ("c", 2021, 95, 21),
        ("c", 2021, 95, 20),
    ]
    links += [
        ("d", 2021, 100, 20),
        ("e", 2021, 100, 2),
        ("b", 2019, 91, 7),
        (None, 2021, None, 3),
    ]
    links_df = create_df(
        spark, "cbsa_code string, edition int, score int, overall_rank int", links
    )
    edition_df = next_edition.build_edition_table(
        create_df(spark, "cbsa_code string, score double, overall_rank bigint", scores),
        create_population_df(
            spark,
            [
                (code, None, name, METRO, population)
                for code, name, population in metros
            ],
        ),
        next_edition.published_ranks(links_df),
    )
    assert collect_sorted_rows(edition_df.drop("score")) == [
        ("a", "A1", "SMALL", 1, 1, None, None, 30, 2),
        ("b", "B", "LARGE", 2, 1, 7, None, None, None),
        ("c", None, "LARGE", 2, 1, None, None, 20, -1),
        ("d", "D", "LARGE", 4, 3, None, None, 20, -2),
        ("e", "E", "MEDIUM", None, None, None, None, 2, None),
    ]


def test_edition_report_is_sorted_by_rank_with_nulls_last(spark, small_dir, tmp_path):
    edition_df = next_edition.next_edition_report(spark, small_dir, tmp_path)
    header, rows = read_report(tmp_path / "next_edition_report")
    ranks = [row[header.index("overall_rank")] for row in rows]
    assert header == edition_df.columns and (ranks[0], ranks[-1]) == ("1", "")
    assert ranks == [
        str(rank or "")
        for (rank,) in collect_sorted_rows(edition_df.select("overall_rank"))
    ]


def test_ranks_within_groups_match_window_rank(strained_spark):
    df = strained_spark.range(300).selectExpr(
        "id", "nullif(id % 3, 0) kind", "id % 7 as x"
    )
    expected_df = df.withColumn(
        "place", F.rank().over(Window.partitionBy("kind").orderBy("x"))
    )
    assert collect_sorted_rows(
        with_ranks(df, F.col("x"), "place", within=["kind"])
    ) == collect_sorted_rows(expected_df)
