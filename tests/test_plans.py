"""Tests for the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re

import pytest

from metrogauge.operators.ordering import top_per_group
from metrogauge.operators.skew import MIN_HOT_ROWS_SETTING
from metrogauge.plans.counties.observations import first_values
from metrogauge.plans.counties.reports import wide_report
from metrogauge.plans.manifests.extracting import filter_requested_rows
from metrogauge.plans.workforce.cells import current_cells
from metrogauge.plans.workforce.indicators import area_shares, read_extracts
from metrogauge.sources.manifests import parse_manifests, read_manifests
from metrogauge.sources.responses import read_series, flatten_series_responses
from metrogauge.sources.tables import InputFolder, read_table
from tests.miniature import TABLES
from tests.tables import get_physical_plan, write_tables


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def count_sorts(plan: str) -> int:
    return len(re.findall(r"\bSort \[", plan))


def test_area_shares_prunes_columns_pushes_down_filter_and_shuffles_once(
    spark, small_dir
):
    plan = get_physical_plan(area_shares(read_extracts(InputFolder(spark, small_dir))))
    scanned_cols = re.findall(
        r"(\w+)#", re.search(r"FileScan parquet \[(.*?)\]", plan)[1]
    )
    assert scanned_cols == ["file_name", "geography", "year", "firmage_label", "emp"]
    assert re.search(r"PushedFilters: .*StringEndsWith\(file_name", plan)
    assert count_shuffles(plan) == 1


def test_latest_rows_and_top_n_are_reduced_before_shuffle(spark, small_dir):
    panel_df = read_table(spark, small_dir, "workforce_panel")
    assert (
        "partial_max"
        in get_physical_plan(current_cells(panel_df)).partition("Exchange")[2]
    )
    top_n_df = top_per_group(panel_df, ["year"], ["emp", "row_id"], 10)
    assert "WindowGroupLimit" in get_physical_plan(top_n_df).partition("Exchange")[2]


def test_manifest_filters_are_pushed_down_to_scan(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    input_dir = write_tables(tmp_path, **TABLES)
    panel_df = read_table(session, input_dir, "workforce_panel")
    plan = get_physical_plan(
        filter_requested_rows(
            panel_df, parse_manifests(read_manifests(session, input_dir))
        )
    )
    (pushed_filters,) = re.findall(r"PushedFilters: .*", plan)
    for predicate in (
        "EqualTo(year,2021)",
        "EqualTo(industry,00)",
        "In(quarter, [1,2])",
        "In(firmage",
    ):
        assert predicate in pushed_filters


def test_wide_report_shuffles_twice_and_adds_one_sort(spark, small_dir):
    values_df = first_values(flatten_series_responses(read_series(spark, small_dir)))
    plan = get_physical_plan(wide_report(values_df, [(2020, "Annual"), (2021, "May")]))
    assert plan.count("hashpartitioning(series_id") == 2
    assert (
        count_sorts(plan) == count_sorts(get_physical_plan(values_df)) + 1
        and "ObjectHashAggregate" not in plan
    )


def test_filter_does_not_duplicate_json_parsing(spark, small_dir):
    values_df = first_values(
        flatten_series_responses(read_series(spark, small_dir)).filter(
            "problem is null"
        )
    )
    assert get_physical_plan(values_df).count("from_json(") == 1
