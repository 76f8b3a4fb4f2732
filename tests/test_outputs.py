"""Tests for job outputs and rerun behavior."""

from __future__ import annotations

import json
import re
from collections import Counter

import pytest

from metrogauge.catalog import jobs, sql_for
from metrogauge.cli import build_parser, main
from metrogauge.functions.labels import ALL_AGES, ALL_EDUCATION
from metrogauge.plans.areas.gdp import (
    gdp_observations,
    metro_gdp_report,
    parameter_catalog,
)
from metrogauge.plans.areas.scorecard import metro_scorecard
from metrogauge.plans.counties.observations import series_observations
from metrogauge.plans.counties.reports import (
    county_employment_report,
    employment_annual_and_latest,
)
from metrogauge.plans.manifests.building import build_manifests
from metrogauge.plans.manifests.extracting import manifest_extract
from metrogauge.plans.publishing import run_all_reports
from metrogauge.plans.rankings.editions import edition_ranks, rank_history
from metrogauge.plans.workforce.national import national_employment_trend
from metrogauge.plans.workforce.quality import panel_validation
from metrogauge.sources.manifests import read_manifest_files
from metrogauge.sources.outputs import OutputFolder
from metrogauge.sources.tables import EXTRACT_HEADINGS, read_table, read_trend
from tests import awkward
from tests.comparing import query
from tests.tables import (
    create_df,
    plans_run,
    read_report,
    collect_sorted_rows,
    write_tables,
)


def count_problems(report_dir) -> Counter:
    return Counter(row[-1] for row in read_report(report_dir)[1])


def test_write_csv_preserves_text_and_overwrites_only_its_own_output(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    output = OutputFolder(spark, tmp_path)
    output.write_csv("report", spark.range(5))
    output.write_csv(
        "report", create_df(spark, "a string, b string", [(' x, "y"\n\\ ', None)])
    )
    assert read_report(tmp_path / "report") == (["a", "b"], [[' x, "y"\n\\ ', ""]])
    assert collect_sorted_rows(output.read_csv("report")) == [(' x, "y"\n\\ ', None)]
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "report").mkdir()
    (tmp_path / "report" / "draft.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        OutputFolder(spark, tmp_path).write_csv("report", spark.range(5))
    assert (tmp_path / "report" / "draft.txt").exists()


@pytest.mark.parametrize("name", ["", ".", "..", "a/../..", "/a"])
def test_output_name_must_resolve_inside_output_dir(spark, tmp_path, name):
    with pytest.raises(ValueError, match="not a valid output name"):
        OutputFolder(spark, tmp_path).path_of(name)


def test_run_all_reports_is_idempotent_after_interrupted_run(
    spark, awkward_dir, tmp_path
):
    def run_reports():
        outcomes = collect_sorted_rows(run_all_reports(spark, awkward_dir, tmp_path))
        return outcomes, {name: read_report(tmp_path / name) for name, *_ in outcomes}

    outcomes, reports = run_reports()
    assert all(len(reports[name][1]) == row_count for name, _, _, row_count in outcomes)
    assert reports["metro_gdp_report"][0] == [
        "GeoFips",
        "GeoName",
        *map(str, range(2017, 2023)),
    ]
    assert reports["county_wage_report"][0][1:] == [
        f"{year}-Annual" for year in range(2017, 2024)
    ]
    problem_counts = count_problems(tmp_path / "county_wage_report_problems")
    assert problem_counts == {"unreadable": 8, "failed": 2}

    (tmp_path / "county_wage_report" / "_SUCCESS").unlink()
    (tmp_path / "county_wage_report" / "part-99999.csv").write_text("half a li")
    assert run_reports() == (outcomes, reports)


def test_failed_reports_do_not_stop_the_others(spark, tmp_path, capsys):
    input_dir = write_tables(
        tmp_path, regional_responses=awkward.generate_tables()["regional_responses"]
    )
    args = ["run_all_reports", "--input", input_dir, "--output", str(tmp_path / "out")]
    assert main(args, spark) == 1
    stdout = capsys.readouterr().out
    assert (stdout.count("ok|"), stdout.count("failed|")) == (1, 4)
    assert read_report(tmp_path / "out" / "metro_gdp_report")[1]


def test_cli_help_and_readme_list_every_job(pytestconfig):
    help_text = build_parser().format_help()
    readme = (pytestconfig.rootpath / "README.md").read_text(encoding="utf-8")
    assert [
        name for name in jobs() if name not in help_text or f"`{name}`" not in readme
    ] == []


def test_employment_report_keeps_first_published_values_verbatim(
    spark, awkward_dir, tmp_path
):
    report_df = county_employment_report(spark, awkward_dir, tmp_path)
    header, rows = read_report(tmp_path / "county_employment_report")
    assert header[12:15] == ["2017-December", "2017-Annual", "2018-January"]
    assert (len(header), header[-1], report_df.columns[-1]) == (
        91,
        "2023-December",
        "december_2023",
    )

    first_values = query(awkward_dir, sql_for("first_county_values")).to_pylist()
    expected = {
        (row["series_id"], row["period_label"]): row["value_text"]
        for row in first_values
    }
    assert len(rows) == report_df.count() == 4
    for series_id, *cells in rows:
        months = [pair for pair in zip(header[1:], cells) if "Annual" not in pair[0]]
        assert months == [
            (month, expected.get((series_id, month), "0")) for month, _ in months
        ]


def test_condensed_report_uses_existing_report_header(spark, awkward_dir, tmp_path):
    county_employment_report(
        spark, awkward_dir, tmp_path, first_year=2016, open_year=2018
    )
    condensed_df = employment_annual_and_latest(
        spark, awkward_dir, tmp_path, rebuild=False
    )
    assert condensed_df.columns[1:3] == ["annual_2016", "annual_2017"]
    assert collect_sorted_rows(condensed_df.select("latest_period").distinct()) == [
        ("2018-December",)
    ]


def test_regional_jobs_report_skipped_responses(spark, awkward_dir, tmp_path, caplog):
    metro_gdp_report(spark, awkward_dir, tmp_path)
    parameter_catalog(spark, awkward_dir, tmp_path)
    assert count_problems(tmp_path / "metro_gdp_report_problems") == {
        "unreadable": 8,
        "failed": 3,
        "no_results": 2,
        "duplicate_entry": 1,
    }
    assert count_problems(tmp_path / "parameter_catalog_problems") == {
        "failed": 1,
        "no_results": 1,
    }
    assert "metro_gdp_report passed over 8 inputs (unreadable)" in caplog.text


@pytest.mark.parametrize(
    ("job", "bad"), [(series_observations, 10), (gdp_observations, 13)]
)
def test_bad_responses_are_quarantined(spark, awkward_dir, tmp_path, job, bad):
    job(spark, awkward_dir, tmp_path)
    quarantine_df = spark.read.parquet(
        str(tmp_path / job.__name__ / "outcome=quarantined")
    )
    assert (
        quarantine_df.filter("problem is not null")
        .select("response_id")
        .distinct()
        .count()
        == bad
    )


def test_every_panel_row_is_written_intact_as_clean_or_quarantined(
    spark, awkward_dir, tmp_path
):
    invalid_df = panel_validation(spark, awkward_dir, tmp_path)
    output_df = spark.read.parquet(str(tmp_path / "validated_panel"))
    panel_df = read_table(spark, awkward_dir, "workforce_panel")
    assert collect_sorted_rows(
        output_df.select(panel_df.columns)
    ) == collect_sorted_rows(panel_df)
    quarantine_df = output_df.filter("outcome = 'quarantined'")
    assert collect_sorted_rows(
        quarantine_df.select(invalid_df.columns)
    ) == collect_sorted_rows(invalid_df)


def test_validated_panel_is_written_once_without_extra_sort(
    spark, awkward_dir, tmp_path
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_value = spark.conf.get(conf_key)
    with plans_run(spark) as plans:
        panel_validation(spark, awkward_dir, tmp_path)
    (write_plan,) = (plan for plan in plans if "WriteFiles" in plan)
    assert "validated_panel" in write_plan and not re.search(
        r"outcome#\d+\)? ASC", write_plan
    )
    assert spark.conf.get(conf_key) == original_value


def test_validation_keeps_null_and_duplicate_rows_and_overwrites_output(
    spark, tmp_path
):
    # These rows are synthetic test data.
    valid_row = (
        "QWI_1.csv",
        None,
        "0110100",
        "A",
        "00",
        2021,
        1,
        ALL_AGES,
        ALL_EDUCATION,
        None,
    )
    null_row = (None,) * len(valid_row)
    null_errors = [
        "bad_geography",
        "bad_quarter",
        "unknown_firm_age",
        "unknown_education",
    ]
    mixed_rows = [(1, *valid_row), (1, *valid_row), (2, *null_row), (3, *null_row)]
    errors = [
        (1, "QWI_1.csv", ["repeat"]),
        (2, None, null_errors),
        (3, None, [*null_errors, "repeat"]),
    ]
    for i, (rows, expected) in enumerate(
        [(mixed_rows, errors), (mixed_rows[:1], []), ([], [])]
    ):
        input_dir = write_tables(tmp_path / f"in{i}", workforce_panel=rows)
        assert (
            collect_sorted_rows(panel_validation(spark, input_dir, tmp_path))
            == expected
        )
        output_df = spark.read.schema("row_id bigint").parquet(
            str(tmp_path / "validated_panel")
        )
        assert collect_sorted_rows(output_df.select("row_id")) == [
            row[:1] for row in rows
        ]
        assert (tmp_path / "validated_panel" / "_SUCCESS").exists()


def test_scorecard_is_written_in_rank_order(spark, small_dir, tmp_path):
    scorecard_df = metro_scorecard(spark, small_dir, tmp_path)
    header, rows = read_report(tmp_path / "metro_scorecard")
    assert header == scorecard_df.columns
    ranks = [int(row[-1]) if row[-1] else None for row in rows]
    assert ranks == [
        rank for (rank,) in collect_sorted_rows(scorecard_df.select("overall_rank"))
    ]


def test_employment_trend_round_trips_as_trend_file(spark, small_dir, tmp_path):
    trend_df = national_employment_trend(spark, small_dir, tmp_path)
    reloaded_df = read_trend(spark, str(tmp_path / "national_employment_trend"))
    assert collect_sorted_rows(reloaded_df) == collect_sorted_rows(
        trend_df.select("year", "trend")
    )


def test_manifests_round_trip(spark, awkward_dir, tmp_path):
    manifests_df = build_manifests(spark, awkward_dir, tmp_path)
    reloaded_df = read_manifest_files(spark, str(tmp_path / "manifests"))
    assert collect_sorted_rows(reloaded_df.drop("folder")) == collect_sorted_rows(
        manifests_df.select("file_name", "body")
    )


def test_each_vintage_has_one_manifest(spark, awkward_dir, tmp_path):
    build_manifests(spark, awkward_dir, tmp_path)
    area_counts = {
        path.name: len(json.loads(path.read_text())["selected_areas"]["geo_ids"])
        for path in tmp_path.glob("manifests/output_*")
    }
    assert area_counts == {"output_2020.qwi": 2, "output_2022.qwi": 6}


def test_manifest_extract_is_partitioned_by_year(spark, awkward_dir, tmp_path):
    extract_df = manifest_extract(spark, awkward_dir, tmp_path)
    counts_by_year = dict(extract_df.groupBy("year").count().collect())
    assert set(counts_by_year) == {2021, 2022}
    for year, row_count in counts_by_year.items():
        header, rows = read_report(
            tmp_path / "manifest_extract" / f"extract_year={year}"
        )
        assert (header, len(rows)) == (list(EXTRACT_HEADINGS), row_count)
    assert count_problems(tmp_path / "manifest_extract_problems") == {"unreadable": 8}


def test_rankings_use_given_page_ranges(spark, awkward_dir, tmp_path):
    page_ranges = {2019: (149, 149), 2020: (100, 200)}
    edition_ranks(spark, awkward_dir, tmp_path, pages=page_ranges)
    rank_history(spark, awkward_dir, tmp_path, pages=page_ranges)
    name_col = "Metropolitan Statistical Area"
    first_edition = read_report(tmp_path / "edition_ranks_2019")
    assert first_edition == ([name_col, "2019Rank"], [["Pasttheend", "1"]])
    header, rows = read_report(tmp_path / "rank_history")
    assert header == [name_col, "2019Rank", "2020Rank"]
    assert sorted(rows) == [["Pasttheend", "1", ""], ["Wrongedition", "", "1"]]
