"""Tests for reading source files and directories from disk."""

from __future__ import annotations

import os

import pytest

from metrogauge.plans.areas.population import population_upsert
from metrogauge.plans.manifests.store import manifest_sync
from metrogauge.plans.rankings.editions import edition_ranks
from metrogauge.plans.rankings.reconcile import reconcile_ranks
from metrogauge.plans.workforce.revisions import extract_folder_load
from metrogauge.sources.csv_files import LATIN_1, read_csv
from metrogauge.sources.tables import read_table
from metrogauge.streaming.ingest import stream_extract_ingest
from metrogauge.streaming.services import stream_fetch_health
from tests import awkward
from tests.comparing import assert_matches_sql
from tests.tables import read_report, collect_sorted_rows, write_tables


def test_csv_columns_are_aligned_by_header(spark, tmp_path):
    (tmp_path / "one (1)+[a].csv").write_bytes(
        'a,b.c\n"x, ""y""",é\n'.encode("latin-1")
    )
    (tmp_path / "two%20.csv").write_bytes(b"b.c,,d,d\r\n 1 ,2,3,4\r\n")
    (tmp_path / "empty.csv").write_bytes(b"")
    df = read_csv(spark, str(tmp_path), LATIN_1)
    assert collect_sorted_rows(df.select("a", "`b.c`", "d")) == [
        ('x, "y"', "é", None),
        (None, " 1 ", "3"),
    ]


def test_csv_rows_are_numbered_in_file_order_across_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    table_dir = tmp_path / "national_panel.csv"
    table_dir.mkdir()
    for name, emp_values in [("a.csv", range(1, 101)), ("b.csv", range(101, 401))]:
        lines = "".join(f"2020,1,0-1 Years,{emp}.0\n" for emp in emp_values)
        (table_dir / name).write_text(f"year,quarter,firmage_label.value,Emp\n{lines}")
    df = read_table(session, str(tmp_path), "national_panel", ["row_id", "emp"])
    assert collect_sorted_rows(df) == [(n, n) for n in range(1, 401)]


def test_csv_rank_sheet_supports_arbitrary_editions(spark, tmp_path):
    (tmp_path / "rank_sheet.csv").write_text(
        "2031Rank,Metropolitan Statistical Area,Note,2030Rank\n"
        ',"AlderAspen,AA",kept,4.0\n'
        '6,"Alderney,BB",other state,\n'
        '7,"AlderAsp,AA",donor,2\n'
    )
    reconcile_ranks(spark, str(tmp_path), tmp_path / "out")
    assert read_report(tmp_path / "out" / "reconcile_ranks") == (
        ["Metropolitan Statistical Area", "2031Rank", "2030Rank"],
        [["AlderAspen,AA", "7", "4"], ["Alderney,BB", "6", ""]],
    )


@pytest.fixture(scope="module")
def real_folders(tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("delivery")
    for _, subdir, name, landed_at, content in awkward.landed_files():
        path = landing_dir / subdir / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(content)
        os.utime(path, (landed_at.timestamp(), landed_at.timestamp()))
    return write_tables(
        landing_dir, area_population=awkward.generate_tables()["area_population"]
    )


def test_extracts_load_from_directory_and_quarantine_invalid_rows(
    spark, real_folders, awkward_dir, tmp_path
):
    expected = collect_sorted_rows(
        extract_folder_load(spark, awkward_dir, tmp_path).drop("file_id")
    )
    assert (
        collect_sorted_rows(
            extract_folder_load(spark, real_folders, tmp_path).drop("file_id")
        )
        == expected
    )

    quarantine_df = spark.read.parquet(
        str(tmp_path / "extract_rows" / "outcome=quarantined")
    )
    assert quarantine_df.filter("file_name != 'QWI_a.csv' or line is null").isEmpty()
    assert collect_sorted_rows(quarantine_df.select("line_no", "reason")) == [
        (4, "unclosed_quote"),
        (5, "wrong_field_count"),
        (6, "wrong_field_count"),
        (7, "no_geography"),
        (8, "bad_year"),
        (9, "bad_quarter"),
        (10, "bad_year"),
        (14, "wrong_field_count"),
    ]


def test_extracts_stream_from_directory(spark, real_folders, awkward_dir):
    from_files, from_table = (
        collect_sorted_rows(stream_extract_ingest(spark, input_dir).drop("file_id"))
        for input_dir in (real_folders, awkward_dir)
    )
    assert (
        from_files == from_table and ("QWI_empty.csv", "loaded", 0, 0, 0) in from_files
    )


def test_tables_can_be_read_from_json_lines(spark, awkward_dir, tmp_path):
    for name in ("series_responses", "regional_responses", "report_grids"):
        read_table(spark, awkward_dir, name).write.json(str(tmp_path / f"{name}.json"))
    for job in (edition_ranks, stream_fetch_health):
        assert_matches_sql(job(spark, str(tmp_path)), job.__name__, awkward_dir)
    with pytest.raises(FileNotFoundError, match="no table county_list"):
        read_table(spark, str(tmp_path), "county_list")


def test_extract_lines_are_numbered_per_file_across_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    (tmp_path / "extracts").mkdir()
    for name, num_lines in [("a.csv", 300), ("b.csv", 90)]:
        body = "".join(
            f"{line_no},2020,1,0110100\r\n" for line_no in range(2, num_lines + 1)
        )
        (tmp_path / "extracts" / name).write_text(
            f"Emp,year,quarter,geography\r\n{body}"
        )
    loaded_df = extract_folder_load(session, str(tmp_path)).select(
        "file_id", "line_no", "emp"
    )
    assert collect_sorted_rows(loaded_df) == [(1, n, n) for n in range(2, 301)] + [
        (2, n, n) for n in range(2, 91)
    ]


def test_population_loads_from_directory(spark, real_folders, awkward_dir):
    assert_matches_sql(
        population_upsert(spark, real_folders), "population_upsert", awkward_dir
    )


def test_truncated_multibyte_character_drops_only_affected_line(spark, tmp_path):
    # Synthetic input: the final UTF-8 character is missing its second byte.
    content = "geography,year,quarter\n0110100,2020,1\né".encode()[:-1]
    files = [(1, "extracts", "QWI.csv", awkward.make_timestamp(2024), content)]
    loaded_df = extract_folder_load(spark, write_tables(tmp_path, landed_files=files))
    assert collect_sorted_rows(
        loaded_df.select("line_no", "geography", "industry")
    ) == [(2, "0110100", "00")]


def test_manifests_sync_from_directories(spark, tmp_path):
    files = {
        "stored/a.qwi": '{"x": 1, "y": 2}',
        "incoming/b.qwi": '{\n "y": 2,\n "x": 1\n}',
    }
    for name, body in files.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text(body)
    store_df = manifest_sync(spark, str(tmp_path), tmp_path / "out")
    assert collect_sorted_rows(store_df) == [("a.qwi", files["stored/a.qwi"], "kept")]
    assert read_report(tmp_path / "out" / "manifest_sync_summary") == (
        ["known", "changed", "unreadable", "all_already_stored"],
        [["1", "0", "0", "true"]],
    )
