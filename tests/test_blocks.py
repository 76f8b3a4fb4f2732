"""Test that large tables are sorted in tasks of bounded size without unnecessary shuffling."""

from __future__ import annotations

import re
from datetime import datetime, timezone
from itertools import product
from random import Random
from string import ascii_lowercase

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from metrogauge.functions.labels import ALL_AGES, ALL_EDUCATION, EDUCATIONS, FIRM_AGES
from metrogauge.functions.similarity import SCORERS
from metrogauge.operators import balancing, fuzzy_join, pack_scan, staging
from metrogauge.operators.regression import cross_products
from metrogauge.operators.skew import MIN_HOT_ROWS_SETTING
from metrogauge.plans.counties.observations import series_observations
from metrogauge.plans.models import suppression
from metrogauge.plans.workforce import quality, revisions
from metrogauge.plans.workforce.cells import CELL_KEY, current_cells
from metrogauge.plans.workforce.store import WorkforceStore, latest_delivered_cells
from metrogauge.sources.outputs import OutputFolder
from metrogauge.sources.tables import read_table
from metrogauge.streaming import workforce
from tests.comparing import assert_matches_sql
from tests.miniature import TABLES
from tests.tables import (
    create_df,
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
    write_tables,
)

ROWS_PER_TASK = 200

# The geographies, values and delivered file are synthetic test data.
GEOGRAPHIES = [f"01{10100 + 100 * i}" for i in range(30)]
CELLS = [
    *product(GEOGRAPHIES, ["00", "23"], [2021], [1, 2], FIRM_AGES, EDUCATIONS),
    (GEOGRAPHIES[1], None, 2021, 1, None, None),
]
DELIVERED = {
    (GEOGRAPHIES[0], "00", 2021, quarter, ALL_AGES, ALL_EDUCATION): emp
    for quarter, emp in [(1, 5), (2, None), (3, 6)]
}


def released(year, cell_values, first_id):
    released_at = datetime(year, 1, 1, tzinfo=timezone.utc)
    return [
        (
            row_id,
            "QWI_1.csv",
            released_at,
            geography,
            f"Place {geography[::-1]}",
            *rest,
            emp,
        )
        for row_id, ((geography, *rest), emp) in enumerate(cell_values, first_id)
    ]


FIRST_RELEASE = [
    (cell, None if n % 7 == 3 else 100 + n * n % 900) for n, cell in enumerate(CELLS)
]
REVISED_RELEASE = [(CELLS[0], 1), (CELLS[1], None), (CELLS[-1], 3)]
PANEL = released(2022, FIRST_RELEASE, 0) + released(2023, REVISED_RELEASE, 10_000)


@pytest.fixture(scope="module")
def session(spark):
    """Return a session that treats the panel as large but none of its blocks as skewed."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(MIN_HOT_ROWS_SETTING, "100")
    session.conf.set("spark.metrogauge.rowsPerTask", ROWS_PER_TASK)
    return session


@pytest.fixture(scope="module")
def input_dir(tmp_path_factory):
    header = (
        "geography,industry,year,quarter,firmage_label.value,education_label.value,Emp"
    )
    lines = (",".join(map(str, [*cell, emp or ""])) for cell, emp in DELIVERED.items())
    landed_at = datetime(2024, 1, 1, tzinfo=timezone.utc)
    files = [
        (1, "extracts", "QWI_2.csv", landed_at, "\n".join([header, *lines]).encode())
    ]
    tables = TABLES | {"workforce_panel": PANEL, "landed_files": files}
    return write_tables(tmp_path_factory.mktemp("blocks"), **tables)


def count_shuffled_rows(df) -> int:
    """Execute a DataFrame and return the total number of shuffle records written."""

    def count_in_subtree(node) -> int:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return count_in_subtree(node.executedPlan())
        if name.endswith("QueryStage"):
            return count_in_subtree(node.plan())
        written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return written + sum(
            count_in_subtree(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())


def capture_plans(monkeypatch, module, func_name: str) -> list[str]:
    """Patch a function to append the physical plan of each result to the returned list."""
    original, plans = getattr(module, func_name), []

    def spy(*args):
        df = original(*args)
        plans.append(get_physical_plan(df))
        return df

    monkeypatch.setattr(module, func_name, spy)
    return plans


def assert_sorted_in_bounded_tasks(plan: str) -> None:
    """Assert that the first shuffle has no sort before it and enough partitions for the panel."""
    first_shuffle = plan.rpartition("Exchange hashpartitioning")[2]
    assert "Sort" not in first_shuffle
    assert (
        int(re.match(r"\(.*?, (\d+)\)", first_shuffle)[1])
        >= len(CELLS) // ROWS_PER_TASK
    )


def test_current_cells_deduplicates_in_bounded_tasks(session, input_dir):
    cells_df = current_cells(read_table(session, input_dir, "workforce_panel")).select(
        *CELL_KEY, "emp"
    )
    assert_sorted_in_bounded_tasks(get_physical_plan(cells_df))
    assert collect_sorted_rows(cells_df) == sort_rows(
        (*cell, emp) for cell, emp in dict(FIRST_RELEASE + REVISED_RELEASE).items()
    )


def test_hot_key_in_large_panel_is_aggregated_before_shuffle(session, tmp_path):
    duplicates = [(CELLS[5], emp) for emp in range(3000)]
    folder = write_tables(
        tmp_path, workforce_panel=PANEL + released(2024, duplicates, 20_000)
    )
    cells_df = current_cells(read_table(session, folder, "workforce_panel")).select(
        *CELL_KEY, "emp"
    )
    assert count_shuffled_rows(cells_df) <= len(PANEL) + 3
    expected = dict(FIRST_RELEASE + REVISED_RELEASE + duplicates)
    assert collect_sorted_rows(cells_df) == sort_rows(
        (*cell, emp) for cell, emp in expected.items()
    )


def test_store_read_shuffles_only_changed_blocks(session, input_dir, tmp_path):
    output = OutputFolder(session, tmp_path)
    store = WorkforceStore(output)
    panel_df = read_table(session, input_dir, "workforce_panel")
    store.take_panel(panel_df.filter("row_id < 10000"))
    store.take_delivery(
        latest_delivered_cells(revisions.load_extracts(input_dir, output))
    )
    store.take_panel(panel_df)
    cells_df = store.read()
    assert 0 < count_shuffled_rows(cells_df) < len(CELLS) / 10
    expected = dict(FIRST_RELEASE + REVISED_RELEASE) | DELIVERED
    assert collect_sorted_rows(cells_df) == sort_rows(
        (*cell, emp) for cell, emp in expected.items()
    )


def test_upsert_does_not_shuffle_blocks_without_updates(session, input_dir, tmp_path):
    merged_df = revisions.panel_upsert(session, input_dir, tmp_path)
    assert 0 < count_shuffled_rows(merged_df) < len(CELLS) / 10
    assert_matches_sql(merged_df, "panel_upsert", input_dir)


def test_fuzzy_join_does_not_shuffle_unmatched_substrings(session):
    rng = Random(3)
    names = ["".join(rng.choices(ascii_lowercase, k=20)) for _ in range(200)]
    # The misspellings are synthetic test data.
    misspelled = [f"{name[:9]}0{name[10:]}" for name in names[:20]]
    candidate_rows = [(0, name, i) for i, name in enumerate(names)]
    candidates_df = create_df(
        session, "block int, text string, match int", candidate_rows
    )
    queries_df = create_df(
        session, "block int, text string", [(0, name) for name in misspelled]
    )
    matches_df = fuzzy_join._match_at_threshold(
        queries_df, candidates_df, SCORERS["partial"], 88
    )
    assert count_shuffled_rows(matches_df) < 10 * len(names)
    assert collect_sorted_rows(matches_df) == sort_rows(
        (0, name, i, 95) for i, name in enumerate(misspelled)
    )


def test_salted_join_replicates_queries_not_candidate_buckets(session):
    queries_df = session.range(400).selectExpr("0 as block", "hex(id) as text")
    joined_df = pack_scan._join_candidate_buckets(
        queries_df, session.range(16).selectExpr("0 as block", "id as number")
    )
    plan = get_physical_plan(joined_df)
    assert "_right_salt" in plan and "_left_salt" not in plan
    assert joined_df.count() == joined_df.distinct().count() == 400 * 16


def test_all_three_margins_share_one_shuffle(spark, session, input_dir, monkeypatch):
    expected = collect_sorted_rows(
        suppression.balance_suppressed_cells(spark, input_dir)
    )
    margin_plans = capture_plans(monkeypatch, suppression, "_unknowns")
    pass_plans = capture_plans(monkeypatch, balancing, "_one_pass")
    assert (
        collect_sorted_rows(suppression.balance_suppressed_cells(session, input_dir))
        == expected
        != []
    )
    for plan in margin_plans[0], pass_plans[0]:
        assert plan.count("Exchange") == 1 and "Join" not in plan


def test_large_batch_is_deduplicated_in_bounded_tasks(
    session, input_dir, tmp_path, monkeypatch
):
    batch_plans = capture_plans(monkeypatch, workforce, "_latest_with_count")
    single_batch_df = workforce.stream_panel_upsert(
        session, input_dir, tmp_path / "at_once"
    )
    assert_sorted_in_bounded_tasks(batch_plans[0])
    assert_matches_sql(single_batch_df, "stream_panel_upsert", input_dir)
    two_batch_df = workforce.stream_panel_upsert(
        session, input_dir, tmp_path / "two", files_per_batch=2
    )
    assert_matches_sql(two_batch_df, "stream_panel_upsert", input_dir)


def test_education_totals_are_audited_in_bounded_tasks(session, input_dir):
    audit_df = quality.education_total_audit(session, input_dir)
    assert_sorted_in_bounded_tasks(get_physical_plan(audit_df))
    assert_matches_sql(audit_df, "education_total_audit", input_dir)


def test_first_and_latest_releases_are_found_in_bounded_tasks(session, input_dir):
    accuracy_df = revisions.first_release_accuracy(session, input_dir)
    assert_sorted_in_bounded_tasks(get_physical_plan(accuracy_df))
    assert_matches_sql(accuracy_df, "first_release_accuracy", input_dir)


def test_observations_and_quarantine_are_written_unsorted(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_save = DataFrameWriter.save
    marker = tmp_path / "series_observations/_SUCCESS"
    writes = []

    def save_spy(writer, *args, **options):
        plan = spark.sql(
            "explain insert overwrite table screened select response_id, outcome from {rows}",
            rows=writer._df,
        ).first()[0]
        original_save(writer, *args, **options)
        writes.append(("WriteFiles" in plan and "Sort" not in plan, marker.exists()))

    spark.sql(
        "create table screened (id long, outcome string) partitioned by (outcome)"
    )
    monkeypatch.setattr(DataFrameWriter, "save", save_spy)
    for _ in range(2):
        observations_df = series_observations(spark, awkward_dir, tmp_path)
    spark.sql("drop table screened")
    assert writes == [(True, False), (True, True)] * 2
    assert_matches_sql(observations_df, "series_observations", awkward_dir)


def test_evidence_is_staged_only_for_cells_to_estimate(
    spark, session, input_dir, monkeypatch
):
    expected = collect_sorted_rows(
        suppression.suppressed_emp_estimates(spark, input_dir)
    )
    original, evidence_row_counts = staging._noted, []

    def staging_spy(staged_df, folder):
        if "guess" in staged_df.columns:
            evidence_row_counts.append(staged_df.count())
        return original(staged_df, folder)

    monkeypatch.setattr(staging, "_noted", staging_spy)
    window_plans = capture_plans(monkeypatch, suppression, "_with_evidence")
    assert (
        collect_sorted_rows(suppression.suppressed_emp_estimates(session, input_dir))
        == expected
        != []
    )
    assert evidence_row_counts == [len(expected)]
    assert window_plans[0].count("Exchange") == 1
    assert_sorted_in_bounded_tasks(window_plans[0])


def test_keep_filter_does_not_affect_regression_fit(spark):
    examples = [(1.0, 2.0), (3.0, 5.0), (None, 7.0), (4.0, None), (float("nan"), 1.0)]
    df = create_df(spark, "x double, y double", examples)
    fit = cross_products(df, ["x"], "y", keep=F.isnull("y"))
    assert (fit.rows, fit.sums.tolist()) == (2, [[10, 17], [17, 29]])
    assert fit.sums.tolist() == cross_products(df, ["x"], "y").sums.tolist()
    assert collect_sorted_rows(fit.kept) == [(4.0, None)]
