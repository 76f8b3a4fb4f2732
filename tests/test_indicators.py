"""Test workforce indicators against hand-computed values and from CSV input to CSV report."""

from __future__ import annotations

import csv
import json

import pytest

from metrogauge.functions.labels import (
    ALL_AGES,
    ALL_EDUCATION,
    BACHELORS,
    EDUCATION_LEVELS,
)
from metrogauge.plans.workforce import indicators, national
from metrogauge.plans.workforce.refresh import workforce_refresh
from metrogauge.sources.tables import EXTRACT_HEADINGS, POPULATION_HEADINGS, read_table
from tests.awkward import make_timestamp
from tests.tables import read_input, read_report, collect_sorted_rows, write_tables


@pytest.fixture(scope="module")
def two_quarters(spark, tmp_path_factory):
    employment = [
        (1, "0-1 Years", 20, 10, 10),
        (1, ALL_AGES, 100, 20, 80),
        (2, "0-1 Years", 30, 6, 24),
        (2, ALL_AGES, 300, 60, 240),
    ]
    rows = [
        (
            "QWI.csv",
            make_timestamp(2022),
            "0110100",
            "Alder",
            "00",
            2021,
            quarter,
            age,
            education,
            emp,
        )
        for quarter, age, *counts in employment
        for education, emp in zip(
            (ALL_EDUCATION, BACHELORS, EDUCATION_LEVELS[1]), counts
        )
    ]
    rows_with_ids = [(row_id, *row) for row_id, row in enumerate(rows)]
    input_dir = write_tables(
        tmp_path_factory.mktemp("panel"), workforce_panel=rows_with_ids
    )
    return read_table(spark, input_dir, "workforce_panel")


def test_metro_share_is_a_ratio_of_yearly_sums(two_quarters):
    assert indicators.area_shares(two_quarters).first().yf_emp_share == 12.5


def test_national_share_is_a_mean_of_quarterly_ratios(two_quarters):
    assert national.share_trend(two_quarters).first().yf_emp_share == pytest.approx(
        0.15
    )


@pytest.mark.parametrize(("young_only", "expected"), [(False, 22.5), (True, 35.0)])
def test_knowledge_intensity_aggregates_selected_firm_ages(
    two_quarters, young_only, expected
):
    intensity = indicators.area_intensities(two_quarters, young_only).first().yf_k_int
    assert intensity == pytest.approx(expected)


def test_share_is_zero_when_no_quarter_has_a_total(spark, tmp_path):
    rows = [
        (1, "00", None, 2020, 1, "0-1 Years", None, 5),
        (2, "00", None, 2021, 1, "0-1 Years"),
    ]
    change_df = national.national_share_change(
        spark, write_tables(tmp_path, national_panel=rows)
    )
    assert collect_sorted_rows(change_df) == [(2020, 0.0, None), (2021, None, None)]


def write_csv(
    rows: list[dict], header_map: dict[str, str], path, encoding: str = "utf-8"
) -> None:
    path.parent.mkdir(exist_ok=True)
    with path.open("w", encoding=encoding, errors="replace", newline="") as file:
        lines = [
            list(header_map),
            *([row[name] for name in header_map.values()] for row in rows),
        ]
        csv.writer(file).writerows(lines)


@pytest.fixture(scope="module")
def csv_dir(small_dir, tmp_path_factory):
    """Write the sample tables in the agencies' CSV formats, with two extract column orders."""
    input_dir = tmp_path_factory.mktemp("csv")
    panel_rows = read_input(small_dir, "workforce_panel").to_pylist()
    for file_index, file_name in enumerate(
        sorted({row["file_name"] for row in panel_rows})
    ):
        rows = [row for row in panel_rows if row["file_name"] == file_name]
        header_map = dict(sorted(EXTRACT_HEADINGS.items(), reverse=file_index % 2 == 0))
        write_csv(rows, header_map, input_dir / "workforce_panel.csv" / file_name)
    national_rows = (
        read_input(small_dir, "national_panel").sort_by("row_id").to_pylist()
    )
    header_map = {
        header: name for header, name in EXTRACT_HEADINGS.items() if name != "industry"
    }
    write_csv(national_rows, header_map, input_dir / "national_panel.csv", "utf-8-sig")
    population_rows = read_input(small_dir, "area_population").to_pylist()
    write_csv(
        population_rows,
        POPULATION_HEADINGS,
        input_dir / "area_population.csv",
        "latin-1",
    )
    return str(input_dir)


def test_rejects_national_file_without_year_column(spark, tmp_path):
    write_tables(tmp_path, workforce_panel=[], area_population=[])
    (tmp_path / "national_panel.csv").write_text(
        "quarter,firmage_label.value,Emp\n1,0-1 Years,5\n"
    )
    with pytest.raises(ValueError, match="no column for year"):
        indicators.young_firm_share_index(spark, str(tmp_path))


def test_index_applies_trend_file_and_requires_year_column(
    spark, awkward_dir, tmp_path
):
    def compute_index(trend_csv: str):
        path = tmp_path / "trend.csv"
        path.write_text(trend_csv)
        return collect_sorted_rows(
            indicators.young_firm_share_index(spark, awkward_dir, trend_file=str(path))
        )

    observed = collect_sorted_rows(indicators.young_firm_share(spark, awkward_dir))
    expected = [
        x if x is None or size == "SMALL" else int(2 * x) for _, _, size, x in observed
    ]
    assert [
        row[3] for row in compute_index("trend,year\n,2029\n1.0,2030\n")
    ] == expected
    with pytest.raises(ValueError, match="no column for year"):
        compute_index("trend\n1.0\n")


def test_refresh_writes_every_stage_and_is_idempotent(spark, awkward_dir, tmp_path):
    def run_refresh() -> dict:
        workforce_refresh(spark, awkward_dir, tmp_path)
        extract_dirs = (tmp_path / "vintage_extracts").glob("extract_year=*")
        return {
            **{
                path.name: json.loads(path.read_text())
                for path in tmp_path.glob("*/*.qwi")
            },
            **{path.name: sorted(read_report(path)[1]) for path in extract_dirs},
            **{path.name: read_report(path) for path in tmp_path.glob("*_index")},
        }

    first_run = run_refresh()
    assert set(first_run) == {
        *("output_2020.qwi", "output_2022.qwi", "USA_DATA.qwi"),
        *("extract_year=2020", "extract_year=2022"),
        *("young_firm_share_index", "knowledge_intensity_index"),
    }
    assert run_refresh() == first_run
