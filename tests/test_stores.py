"""Tests that reused output directories never serve stale data. All inputs are synthetic."""

from __future__ import annotations

import re
from itertools import count

import pytest
from pyspark.sql import functions as F
from metrogauge.functions.labels import ALL_AGES, ALL_EDUCATION, YOUNG_AGES
from metrogauge.plans.areas.population import MICRO
from metrogauge.plans.workforce.refresh import delivery_to_indicators
from metrogauge.plans.workforce.restatements import indicator_restatements, restated
from metrogauge.plans.workforce.revisions import panel_upsert, share_incremental_refresh
from metrogauge.plans.workforce.store import WorkforceStore, row_checksum
from metrogauge.sources.outputs import OutputFolder
from metrogauge.sources.tables import read_table
from tests.awkward import make_timestamp
from tests.comparing import assert_matches_sql, query
from tests.miniature import TABLES, make_panel_rows, make_year_cells
from tests.tables import (
    create_df,
    plans_run,
    read_report,
    collect_sorted_rows,
    write_tables,
)


def release(row_id, released_at, emp, quarter=1, geography="0110100", age=ALL_AGES):
    return make_panel_rows(
        [(geography, "A", 2021, quarter, age, ALL_EDUCATION, emp)], released_at, row_id
    )


def make_extract_row(file_id, landed_at, quarter, emp):
    header = "geography,year,quarter,firmage_label.value,education_label.value,Emp"
    content = f"{header}\n0110100,2021,{quarter},{ALL_AGES},{ALL_EDUCATION},{emp}\n"
    return file_id, "extracts", f"QWI_{file_id}.csv", landed_at, content.encode()


def estimate(file_id, landed_at, cbsa_code, area_type, population):
    content = (
        f"CBSA,NAME,LSAD,POPESTIMATE2022\n{cbsa_code},A,{area_type},{population}\n"
    )
    return file_id, "population", f"areas_{file_id}.csv", landed_at, content.encode()


@pytest.fixture
def inputs(tmp_path):
    """Return a factory that writes the sample tables, with overrides, to a new directory."""
    counter = count()
    return lambda **overrides: write_tables(
        tmp_path / f"in{next(counter)}", **TABLES | overrides
    )


def test_upsert_applies_panel_changes_and_keeps_latest_delivery(
    spark, inputs, tmp_path
):
    def run_upsert(panel_rows, files):
        result_df = panel_upsert(
            spark, inputs(workforce_panel=panel_rows, landed_files=files), tmp_path
        )
        return collect_sorted_rows(result_df.select("quarter", "emp", "action"))

    def count_written_rows():
        version_dirs = (tmp_path / "current_workforce" / "released").glob("[cs]*")
        return {
            path.name: spark.read.parquet(str(path)).count() for path in version_dirs
        }

    q1_rows = release(1, make_timestamp(2022), 10)
    q2_rows = release(2, make_timestamp(2022), 20, quarter=2)
    assert run_upsert(
        q1_rows + q2_rows, [make_extract_row(5, make_timestamp(2024), 1, 11)]
    ) == [
        (1, 11, "updated"),
        (2, 20, "unchanged"),
    ]
    # Neither a later release nor a file that landed earlier overwrites the delivered value.
    later_rows = release(3, make_timestamp(2025), 12) + release(
        4, make_timestamp(2025), 30, quarter=3
    )
    upserted_rows = run_upsert(
        q1_rows + q2_rows + later_rows,
        [make_extract_row(6, make_timestamp(2023), 1, 99)],
    )
    assert upserted_rows == [
        (1, 11, "unchanged"),
        (2, 20, "unchanged"),
        (3, 30, "unchanged"),
    ]
    assert count_written_rows() == {"changes-0": 2, "changes-1": 2}

    corrected_rows = (
        q1_rows + release(2, make_timestamp(2022), 20, quarter=4) + later_rows
    )
    assert run_upsert(
        corrected_rows, [make_extract_row(5, make_timestamp(2024), 1, "")]
    ) == [
        (1, None, "updated"),
        (3, 30, "unchanged"),
        (4, 20, "unchanged"),
    ]


def test_incremental_share_refresh_reflects_corrected_geography(
    spark, inputs, tmp_path
):
    total_rows = release(1, make_timestamp(2021), 100)
    for geography in "0110100", "0110200":
        young_firm_rows = release(
            2, make_timestamp(2021), 10, geography=geography, age=YOUNG_AGES[0]
        )
        input_dir = inputs(workforce_panel=total_rows + young_firm_rows)
        shares_df = share_incremental_refresh(spark, input_dir, tmp_path)
        assert_matches_sql(shares_df, "share_incremental_refresh", input_dir)
    assert collect_sorted_rows(shares_df.select("cbsa_code", "yf_emp_share")) == [
        ("10100", 0),
        ("10200", None),
    ]


def test_restatements_resume_after_failure_and_are_idempotent(spark, inputs, tmp_path):
    new_year_rows = make_panel_rows(
        make_year_cells("0110100", 2022, 1000, 500, 50), make_timestamp(2024), 5000
    )
    files = [
        estimate(1, make_timestamp(2023), "10300", MICRO, 9),
        make_extract_row(2, make_timestamp(2025), 1, 3600),
    ]
    input_dir = inputs(
        workforce_panel=TABLES["workforce_panel"] + new_year_rows, landed_files=files
    )

    def run_restatements(*cut_offs):
        history_df = indicator_restatements(
            spark, input_dir, tmp_path, cut_offs=cut_offs
        )
        changed_df = history_df.filter("run_no > 1 and action != 'unchanged'")
        return history_df.count(), collect_sorted_rows(
            changed_df.select("run_no", "vintage", "yf_emp_share", "action")
        )

    first = "2023-01-01"
    second = "2024-06-01T00:00+02:00"
    assert run_restatements(first) == (5, [])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            "metrogauge.plans.workforce.restatements.restated", lambda *_: 1 / 0
        )
        run_restatements(first, second)
    expected = [
        (2, 2021, None, "removed"),
        (2, 2022, 50, "added"),
        (3, 2021, 16, "revised"),
    ]
    assert (
        run_restatements(first, second, None)
        == run_restatements(first, second, None)
        == (16, expected)
    )
    shares = [row[2] for row in read_report(tmp_path / "young_firm_share_index")[1]]
    assert shares == ["10.0", "16.0", "50.0", "37.0", "12.0"]
    with pytest.raises(ValueError, match="run 2 has already been made"):
        run_restatements(first, "2024-07-01", None)
    with pytest.raises(ValueError, match="cannot see less"):
        run_restatements(None, first)


def test_restatements_compute_panel_stats_once_and_never_count_the_store(
    spark, inputs, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    later_rows = release(5000, make_timestamp(2024), 7) + release(
        5001, make_timestamp(2025), 8
    )
    input_dir = inputs(workforce_panel=TABLES["workforce_panel"] + later_rows)
    cut_offs = "2023-12-01", "2024-12-01", None
    with plans_run(session) as plans:
        indicator_restatements(session, input_dir, tmp_path, cut_offs=cut_offs)

    def count_plans_scanning(path):
        return sum(bool(re.search(f"Location: .*{path}", plan)) for plan in plans)

    # Each run scans the panel for new releases and the store to compute indicator scores.
    assert count_plans_scanning("workforce_panel.parquet") == 1 + len(cut_offs)
    assert count_plans_scanning("released/changes-0") == len(cut_offs)


def test_panel_stats_handle_null_timestamps_duplicates_and_empty_input(
    strained_spark, inputs, tmp_path
):
    undated_rows = release(1, None, 10) + release(2, None, 20, quarter=2)
    duplicate_rows = release(3, make_timestamp(2022), 11) * 2 + release(
        3, make_timestamp(2022), 5, age=None
    )
    rows = (
        undated_rows
        + duplicate_rows
        + release(4, make_timestamp(2024), None, geography=None)
    )
    panel_df = read_table(
        strained_spark, inputs(workforce_panel=rows), "workforce_panel"
    )
    store = WorkforceStore(OutputFolder(strained_spark, tmp_path))
    expected_by_cut_off = {
        make_timestamp(2020): [],
        make_timestamp(2023): [(5,), (11,)],
        make_timestamp(2025): [(5,), (11,), (None,)],
        None: [(5,), (11,), (20,), (None,)],
    }
    stats_df = store.tally(panel_df, expected_by_cut_off)
    for version, (cut_off, expected) in enumerate(expected_by_cut_off.items()):
        is_visible = F.col("released_at") < cut_off if cut_off else F.lit(True)
        store.take_panel(panel_df.filter(is_visible), stats_df.filter(is_visible))
        assert (
            collect_sorted_rows(store.read(stats_df.filter(is_visible)).select("emp"))
            == expected
        )
        digest = F.concat_ws(":", F.count("*"), F.bit_xor(row_checksum()))
        basis_df = strained_spark.read.parquet(
            f"{tmp_path}/{store.released.name}/basis-{version}"
        )
        assert collect_sorted_rows(basis_df.select("digest")) == collect_sorted_rows(
            panel_df.filter(is_visible).select(digest)
        )
    dir_names = sorted(
        path.name for path in (tmp_path / store.released.name).glob("[cs]*")
    )
    assert dir_names == ["changes-0", "changes-2", "snapshot-1", "snapshot-3"]


def test_restatements_reject_store_with_deliveries_after_cut_off(
    spark, inputs, tmp_path
):
    panel_upsert(spark, input_dir := inputs(), tmp_path)
    with pytest.raises(ValueError, match="already holds deliveries"):
        indicator_restatements(spark, input_dir, tmp_path, cut_offs=["2022-06-01"])


def test_revision_requires_size_change_or_indicator_change_above_tolerance(spark):
    def make_scores_df(*rows):
        schema = "vintage int, metro_size string, yf_emp_share double, yf_k_int double, z double"
        keyed_rows = [("10100", vintage, *row) for vintage, row in enumerate(rows)]
        return create_df(spark, f"cbsa_code string, {schema}", keyed_rows)

    before_df = make_scores_df(*[("SMALL", 1.0, None, 0.0)] * 4)
    after_df = make_scores_df(
        ("SMALL", 1.0000009, None, 9.0),
        ("SMALL", 1.0000011, None, 0.0),
        ("SMALL", 1.0, 0.0, 0.0),
        ("LARGE", 1.0, None, 0.0),
    )
    assert [row[-1] for row in collect_sorted_rows(restated(after_df, before_df))] == [
        "unchanged",
        *["revised"] * 3,
    ]
