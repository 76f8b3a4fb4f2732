"""Accuracy and data leakage tests for approximate aggregations and models."""

from __future__ import annotations

from random import Random

import numpy as np
import pandas as pd
import pytest

from metrogauge.catalog import sql_for
from metrogauge.functions.labels import ALL_AGES, ALL_EDUCATION
from metrogauge.plans.models.forecast import county_employment_forecast
from metrogauge.plans.models.nowcast import share_nowcast
from metrogauge.plans.models.peers import geography_peer_groups
from metrogauge.plans.models.suppression import (
    balance_suppressed_cells,
    suppressed_emp_estimates,
)
from metrogauge.plans.workforce.cells import CELL_KEY
from metrogauge.plans.workforce.quality import (
    approx_employment_quantiles,
    approx_panel_coverage,
)
from tests.comparing import assert_same_rows, query
from tests.tables import read_input, collect_sorted_rows, write_tables

KNOWN_CELLS_SQL = (
    f"(FROM ({sql_for('current_cells')}) WHERE age + education IS NOT NULL)"
)
YEAR_INDICATORS_SQL = f"({sql_for('geography_year_indicators')})"
HOLDOUT_PREDICATE = (
    "quarter = 2 AND firmage_label = '2-3 Years' AND education_label LIKE 'Bachelor%'"
)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def input_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error_tolerance(spark, input_dir):
    groups = query(
        input_dir,
        f"""SELECT year, firmage_label, education_label, list(emp ORDER BY emp)
            FROM ({sql_for("labelled_panel")})
            WHERE age + education + emp IS NOT NULL GROUP BY ALL""",
    ).to_pandas()
    exact = {tuple(row[:3]): row[3] for row in groups.itertuples(index=False)}
    quantile_rows = collect_sorted_rows(approx_employment_quantiles(spark, input_dir))
    assert {row[:3]: row[3] for row in quantile_rows} == {
        key: len(emp) for key, emp in exact.items()
    }
    for row in quantile_rows:
        values, n = exact[row[:3]], row[3]
        for probability, quantile in zip((0.1, 0.5, 0.9, 0.99), row[4:]):
            ranks = np.flatnonzero(values == quantile) + 1
            assert np.abs(ranks - probability * n).min() <= 0.005 * n + 1


def test_approx_distinct_counts_are_accurate_and_ignore_duplicates(
    spark, input_dir, tmp_path
):
    exact = query(
        input_dir,
        f"""SELECT left(geography, 2) AS state, year, count(*), count(DISTINCT geography),
                   count(DISTINCT (geography, industry)), count(DISTINCT ({", ".join(CELL_KEY)}))
            FROM workforce_panel WHERE length(geography) = 7
            GROUP BY ROLLUP (state, year) ORDER BY state, year""",
    )
    coverage = collect_sorted_rows(approx_panel_coverage(spark, input_dir))
    for estimated, expected in zip(
        coverage, zip(*exact.to_pydict().values()), strict=True
    ):
        assert estimated[:3] == expected[:3]
        assert estimated[3:] == pytest.approx(expected[3:], rel=0.05)

    duplicated = query(
        input_dir, "FROM workforce_panel UNION ALL FROM workforce_panel ORDER BY emp"
    )
    duplicated_dir = write_tables(tmp_path, workforce_panel=duplicated)
    duplicated_coverage = collect_sorted_rows(
        approx_panel_coverage(spark, duplicated_dir)
    )
    assert [row[3:] for row in duplicated_coverage] == [row[3:] for row in coverage]


def test_peer_groups_are_compact_and_independent_of_row_order(
    spark, input_dir, tmp_path
):
    geographies = query(
        input_dir,
        f"""SELECT DISTINCT ON (geography) geography, year, young_share, degree_share, ln(avg_emp)
            FROM {YEAR_INDICATORS_SQL} WHERE avg_emp > 0 AND young_share + degree_share IS NOT NULL
            ORDER BY geography, year DESC""",
    ).to_pandas()
    assignments = collect_sorted_rows(geography_peer_groups(spark, input_dir))
    assert [row[:2] for row in assignments] == list(
        zip(geographies.geography, geographies.year)
    )

    features = geographies.iloc[:, 2:]
    points = ((features - features.mean()) / features.std()).to_numpy()
    group_ids, distances = (np.array([row[i] for row in assignments]) for i in (2, 3))
    assert set(group_ids) == set(range(5))
    centroids = np.array(
        [points[group_ids == group_id].mean(axis=0) for group_id in range(5)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(group_ids)), group_ids], abs=1e-9
    )
    assert (centroid_distances.argmin(axis=1) == group_ids).mean() >= 0.95
    assert (distances**2).sum() <= (points**2).sum() / 2

    panel = read_input(input_dir, "workforce_panel")
    shuffled = panel.take(Random(1).sample(range(panel.num_rows), panel.num_rows))
    rerun_rows = collect_sorted_rows(
        geography_peer_groups(spark, write_tables(tmp_path, workforce_panel=shuffled))
    )
    assert [row[:3] for row in rerun_rows] == [row[:3] for row in assignments]


def test_nowcast_beats_naive_baseline_without_leakage(spark, input_dir, tmp_path):
    nowcast_df = share_nowcast(spark, input_dir)
    expected_sql = f"""SELECT geography, a.young_share AS previous, b.young_share AS actual
                   FROM {YEAR_INDICATORS_SQL} a JOIN {YEAR_INDICATORS_SQL} b USING (geography)
                   WHERE a.year = 2021 AND b.year = 2022 AND previous + actual IS NOT NULL"""
    assert_same_rows(
        nowcast_df.drop("predicted").toArrow(), query(input_dir, expected_sql)
    )
    rows = nowcast_df.toPandas()
    assert rows.predicted.between(0, 100).all()
    if len(rows) >= 100:
        errors = rows[["predicted", "previous"]].sub(rows.actual, axis=0).abs().sum()
        assert errors.predicted < errors.previous

    perturbed_sql = """SELECT * REPLACE (if(year > 2021, emp * (1 + row_id % 3), emp) AS emp)
                 FROM workforce_panel"""
    perturbed_dir = write_tables(
        tmp_path,
        workforce_panel=query(input_dir, perturbed_sql),
        national_panel=read_input(input_dir, "national_panel"),
    )
    assert collect_sorted_rows(
        share_nowcast(spark, perturbed_dir).drop("actual")
    ) == collect_sorted_rows(nowcast_df.drop("actual"))


def test_forecast_beats_seasonal_naive_baseline_without_leakage(
    spark, input_dir, tmp_path
):
    forecast_df = county_employment_forecast(spark, input_dir)
    expected_sql = f"""
        WITH months AS ({sql_for("county_monthly_jobs")}), bases AS (
            SELECT series_id, (month_start + INTERVAL 1 YEAR)::DATE AS month_start,
                   jobs AS year_before
            FROM months WHERE year = 2021 QUALIFY count(*) OVER (PARTITION BY series_id) = 12)
        SELECT bases.*, jobs AS actual FROM bases LEFT JOIN months USING (series_id, month_start)"""
    assert_same_rows(
        forecast_df.drop("predicted").toArrow(), query(input_dir, expected_sql)
    )
    rows = forecast_df.toPandas()
    assert rows.predicted.between(0, 1e12).all()
    if rows.series_id.nunique() >= 100:
        errors = (
            rows.dropna()[["predicted", "year_before"]]
            .sub(rows.actual, axis=0)
            .abs()
            .sum()
        )
        assert errors.predicted < 0.75 * errors.year_before

    perturbed_sql = r"""SELECT * REPLACE (regexp_replace(
        body, '("year": ?"202[2-9]"[^}]*"value": ?")', '\19', 'g') AS body) FROM series_responses"""
    perturbed_dir = write_tables(
        tmp_path, series_responses=query(input_dir, perturbed_sql)
    )
    rerun_df = county_employment_forecast(spark, perturbed_dir)
    assert collect_sorted_rows(rerun_df) != collect_sorted_rows(forecast_df)
    assert collect_sorted_rows(rerun_df.drop("actual")) == collect_sorted_rows(
        forecast_df.drop("actual")
    )


def test_holdout_cell_estimates_are_accurate_without_leakage(
    spark, input_dir, tmp_path
):
    estimates_df = suppressed_emp_estimates(spark, input_dir)
    expected_sql = f"SELECT row_id, emp AS actual FROM {KNOWN_CELLS_SQL} WHERE emp IS NULL OR {HOLDOUT_PREDICATE}"
    assert_same_rows(
        estimates_df.drop("estimate").toArrow(), query(input_dir, expected_sql)
    )
    rows = estimates_df.toPandas()
    assert rows.estimate.between(0, 1e12).all()
    large_cells = rows[rows.actual >= 100]
    if len(large_cells) >= 100:
        assert (large_cells.estimate / large_cells.actual - 1).abs().median() <= 0.04

    perturbed_sql = f"SELECT * REPLACE (if({HOLDOUT_PREDICATE}, emp * 7 + 3, emp) AS emp) FROM workforce_panel"
    perturbed_dir = write_tables(
        tmp_path, workforce_panel=query(input_dir, perturbed_sql)
    )
    rerun_df = suppressed_emp_estimates(spark, perturbed_dir)
    assert collect_sorted_rows(rerun_df.drop("actual")) == collect_sorted_rows(
        estimates_df.drop("actual")
    )


@pytest.mark.parametrize(
    ("session", "folder"), [("spark", "medium_dir"), ("strained_spark", "awkward_dir")]
)
def test_balanced_cells_do_not_exceed_marginal_totals(request, session, folder):
    spark = request.getfixturevalue(session)
    input_dir = request.getfixturevalue(folder)
    cells_sql = f"SELECT row_id, {', '.join(CELL_KEY)}, emp FROM {KNOWN_CELLS_SQL}"
    cells = query(input_dir, cells_sql).to_pandas()
    imputed = balance_suppressed_cells(spark, input_dir).toPandas()
    assert sorted(imputed.row_id) == sorted(cells.row_id[cells.emp.isna()])
    assert ((imputed.emp >= imputed.lower_bound) & (imputed.lower_bound >= 0)).all()
    assert 0 < (imputed.emp != imputed.estimate).mean() < 0.5
    assert imputed.consistent.mean() > 0.9

    combined = pd.concat([cells[cells.emp >= 0], imputed], ignore_index=True)
    total_labels = {
        "education_label": ALL_EDUCATION,
        "firmage_label": ALL_AGES,
        "industry": "00",
    }
    for dimension, label in total_labels.items():
        is_total = combined[dimension] == label
        margins = (
            combined.assign(
                has_total=is_total,
                room=combined.emp.where(is_total, -combined.emp),
                vouched=combined.consistent.eq(True),
            )
            .groupby([name for name in CELL_KEY if name != dimension])[
                ["has_total", "room", "vouched"]
            ]
            .sum()
        )
        checked_margins = margins.query("has_total > 0 and vouched > 0")
        assert len(checked_margins) > 0
        assert (checked_margins.room >= 0).all()
