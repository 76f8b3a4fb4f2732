"""End-to-end tests for multi-step pipelines and their outputs. All inputs are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from metrogauge.functions.labels import ALL_AGES, ALL_EDUCATION, YOUNG_AGES
from metrogauge.plans.manifests.cycle import manifest_cycle
from metrogauge.plans.models.peers import geography_peer_groups
from metrogauge.plans.models.suppression import suppressed_emp_estimates
from metrogauge.plans.rankings.matching import rank_history_fuzzy
from metrogauge.plans.rankings.reconcile import ranking_refresh
from metrogauge.plans.workforce.indicators import young_firm_share_index
from metrogauge.plans.workforce.national import national_share_trend_summed
from metrogauge.plans.workforce.refresh import delivery_to_indicators, workforce_refresh
from metrogauge.plans.workforce.revisions import share_incremental_refresh
from metrogauge.sources.outputs import OutputFolder
from tests.awkward import make_timestamp
from tests.miniature import (
    CELLS,
    TABLES,
    make_report_grids,
    make_panel_rows,
    make_year_cells,
)
from tests.tables import read_report, collect_sorted_rows, write_tables


@pytest.fixture(scope="module")
def miniature(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("miniature"), **TABLES)


def test_delivery_updates_reports_idempotently(spark, miniature, tmp_path):
    first_run = collect_sorted_rows(delivery_to_indicators(spark, miniature, tmp_path))
    # Alder's 2021 total rose by 25%, and Cedar is no longer a metro.
    assert [(*row[:4], row[5], row[7]) for row in first_run] == [
        ("10100", 2020, "SMALL", 10, pytest.approx(20), 0),
        ("10100", 2021, "SMALL", 16, pytest.approx(30), 1),
        ("10200", 2020, "MEDIUM", 37, 44, 0),
        ("10200", 2021, "MEDIUM", 12, 67, 0),
    ]
    report = read_report(tmp_path / "young_firm_share_index")
    assert [row[2] for row in report[1]] == ["10.0", "16.0", "37.0", "12.0"]
    for table, reason in ("extract_rows", "bad_year"), (
        "delivered_areas",
        "unclosed_quote",
    ):
        quarantine_df = spark.read.parquet(
            str(tmp_path / table / "outcome=quarantined")
        )
        assert collect_sorted_rows(quarantine_df.select("line_no", "reason")) == [
            (4, reason)
        ]

    assert (
        collect_sorted_rows(delivery_to_indicators(spark, miniature, tmp_path))
        == first_run
    )
    assert read_report(tmp_path / "young_firm_share_index") == report


def test_manifest_cycle_persists_manifests_and_writes_extracts(
    spark, miniature, tmp_path
):
    def run_cycle(output_dir, cycle_number, **options):
        rows = collect_sorted_rows(
            manifest_cycle(spark, miniature, output_dir, **options)
        )
        return (
            rows,
            read_report(output_dir / f"manifest_cycles/{cycle_number}/summary")[1],
        )

    def make_expected_rows(national_action, action_2020, action_2021):
        return [
            ("USA_DATA.qwi", national_action, 160, 17_800),
            ("broken.qwi", "kept", None, None),
            ("output_2020.qwi", action_2020, 80, 5200),
            ("output_2021.qwi", action_2021, 160, 20_320),
        ]

    changed = make_expected_rows("added", "added", "replaced"), [
        ["0", "2", "0", "false"]
    ]
    unchanged = make_expected_rows("replaced", "kept", "kept"), [
        ["2", "0", "0", "true"]
    ]
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("metrogauge.plans.manifests.cycle._extract", lambda *_: 1 / 0)
        run_cycle(tmp_path, 1)
    assert run_cycle(tmp_path, 1) == changed
    assert run_cycle(tmp_path, 2) == unchanged
    assert (
        run_cycle(tmp_path / "new", 1, store=str(tmp_path / "manifest_cycles/1/store"))
        == unchanged
    )
    report_names = [
        "manifest_extract/extract_year=2020",
        "national_extract",
        "manifest_extract_problems",
    ]
    assert [len(read_report(tmp_path / name)[1]) for name in report_names] == [
        80,
        160,
        1,
    ]


def test_writes_ranking_and_trend_reports(spark, miniature, tmp_path):
    for job in ranking_refresh, rank_history_fuzzy, national_share_trend_summed:
        job(spark, miniature, tmp_path)
    alder = ["Alder,AA", "1", "3", "2"]
    cedar = ["Cedar,BB", "3", "2", "1"]
    history = [
        alder,
        ["BirchFalls,AA", "2", "", "3"],
        cedar,
        ["BirchFals,AA", "", "1", ""],
    ]
    assert read_report(tmp_path / "rank_history")[1] == history
    assert read_report(tmp_path / "reconciled_rank_history")[1] == [alder, cedar]
    header, rows = read_report(tmp_path / "rank_history_fuzzy")
    assert [row[header.index("score_2020")] for row in rows] == ["100", "92", "100"]
    header, rows = read_report(tmp_path / "national_share_trend_summed")
    assert (header[-1], rows[0]) == ("yoy_growth", ["2020", "0.1", "", ""])


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_skewed_join_key_is_spread_across_partitions(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(OutputFolder, "write_csv", lambda *_: None)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    session.conf.set("spark.sql.shuffle.partitions", "16")
    grids = make_report_grids(*[[("Alder, AA", rank) for rank in range(100)]] * 3)
    history_df = rank_history_fuzzy(session, write_tables(tmp_path, report_grids=grids))
    partition_sizes = [
        count
        for _, count in history_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1_000_000 and max(partition_sizes) < 400_000


def test_incremental_refresh_applies_revisions_and_late_arriving_rows(spark, tmp_path):
    def make_release(row_id, timestamp, firm_age, emp):
        return make_panel_rows(
            [("0110100", "A", 2020, 1, firm_age, ALL_EDUCATION, emp)], timestamp, row_id
        )

    def run_refresh(rows):
        input_dir = write_tables(tmp_path / str(len(rows)), workforce_panel=rows)
        shares_df = share_incremental_refresh(spark, input_dir, tmp_path / "out")
        return collect_sorted_rows(shares_df.select("run_year", "yf_emp_share"))

    rows = make_release(1, make_timestamp(2021), ALL_AGES, 100) + make_release(
        2, make_timestamp(2022), YOUNG_AGES[0], 10
    )
    assert run_refresh(rows) == [(2021, 0), (2022, 10)]
    rows += make_release(3, make_timestamp(2022, 5000), YOUNG_AGES[0], 30)
    assert run_refresh(rows) == [(2021, 0), (2022, 30)]
    rows += make_release(4, make_timestamp(2021, 9), YOUNG_AGES[1], 5)
    assert run_refresh(rows) == [(2021, 5), (2022, 35)]


def test_invalid_csv_rows_are_quarantined_without_affecting_scores(spark, tmp_path):
    lines = [
        "0110100,2021,1,All Firm Ages,100",
        "0110100,2021,1,0-1 Years,10",
        "0210300,2021,1,All Firm Ages,100",
        "0110100,20x1,1,All Firm Ages,7",
        "0110100,2021,5,0-1 Years,7",
        ",2021,1,0-1 Years,7",
    ]
    header = "geography,year,quarter,firmage_label.value,Emp"
    (tmp_path / "workforce_panel.csv").write_text("\n".join([header, *lines]))
    write_tables(
        tmp_path,
        **{name: TABLES[name] for name in ("area_population", "national_panel")},
    )
    index_df = young_firm_share_index(spark, str(tmp_path), tmp_path / "out")
    assert collect_sorted_rows(index_df) == [
        ("10100", 2021, "SMALL", 10, pytest.approx(0.5**0.5)),
        ("10300", 2021, "SMALL", 0, pytest.approx(-(0.5**0.5))),
    ]
    _, quarantined = read_report(tmp_path / "out" / "young_firm_share_index_problems")
    assert sorted(row[1] for row in quarantined) == [
        "bad_geography",
        "bad_quarter",
        "bad_year",
    ]
    assert any("20x1" in row[2] for row in quarantined)


def test_knowledge_intensity_excludes_metros_without_education_levels(spark, tmp_path):
    cells = [cell for cell in CELLS if cell[0] != "0110100" or cell[5] == ALL_EDUCATION]
    input_dir = write_tables(
        tmp_path / "in", **TABLES | {"workforce_panel": make_panel_rows(cells)}
    )
    workforce_refresh(spark, input_dir, tmp_path)
    report_names = ("young_firm_share_index", "knowledge_intensity_index")
    area_codes = [
        {row[0] for row in read_report(tmp_path / name)[1]} for name in report_names
    ]
    assert area_codes == [{"10100", "10200"}, {"10200"}]


def test_peer_groups_handle_zero_variance_feature(spark, tmp_path):
    cells = [
        c
        for n in range(1, 9)
        for c in make_year_cells(f"011010{n}", 2021, 1000 * n, n**3, 0, [1])
    ]
    groups_df = geography_peer_groups(
        spark, write_tables(tmp_path, workforce_panel=make_panel_rows(cells))
    )
    assert {row.peer_group for row in groups_df.collect()} == set(range(5))


def test_superseded_rows_do_not_affect_estimates(spark, tmp_path):
    superseded = make_panel_rows(
        [(*cell[:-1], 10**6) for cell in CELLS[::7]], make_timestamp(2020), 1000
    )
    baseline_dir = write_tables(
        tmp_path / "plain", workforce_panel=make_panel_rows(CELLS)
    )
    revised_dir = write_tables(
        tmp_path / "revised", workforce_panel=make_panel_rows(CELLS) + superseded
    )
    estimates = collect_sorted_rows(suppressed_emp_estimates(spark, baseline_dir))
    assert (
        collect_sorted_rows(suppressed_emp_estimates(spark, revised_dir))
        == estimates
        != []
    )
