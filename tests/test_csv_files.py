"""Test single-scan CSV reads with arbitrary headers. Valid and malformed files are synthetic."""

from __future__ import annotations

import csv
import gzip
from collections import Counter
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from metrogauge import filesystem
from metrogauge.operators import staging
from metrogauge.operators.ordering import with_running_aggregate
from metrogauge.plans.publishing import run_all_reports
from metrogauge.plans.workforce.indicators import young_firm_share_index
from metrogauge.plans.workforce.refresh import workforce_refresh
from metrogauge.sources.csv_files import CsvFiles, read_csv
from metrogauge.sources.outputs import OutputFolder
from metrogauge.sources.tables import InputFolder
from tests.miniature import CELLS, TABLES
from tests.tables import (
    get_physical_plan,
    read_report,
    collect_sorted_rows,
    write_tables,
)

HEADER = "geography,geography_label,year,quarter,firmage_label.value,education_label.value,Emp"


def test_reads_files_with_different_headers(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "100k")
    for n in range(1001):
        (tmp_path / f"{n:04}.csv").write_text(
            f"extra_{n},{',' * (n % 3)}Emp\nx,{',' * (n % 3)}{n}"
        )
    df = read_csv(session, str(tmp_path), columns=["emp", "extra_7"])
    assert collect_sorted_rows(df.select("_source.row_id", "emp", "extra_7")) == [
        (n + 1, str(n), "x" if n == 7 else None) for n in range(1001)
    ]
    assert "Exchange hashpartitioning" not in get_physical_plan(df)


def test_split_files_match_plain_csv_reader_without_broadcasts(
    strained_spark, tmp_path
):
    session = strained_spark.newSession()
    for setting, value in strained_spark.conf.getAll.items():
        if "Broadcast" in setting or "metrogauge" in setting:
            session.conf.set(setting, value)
    session.conf.set("spark.sql.files.maxPartitionBytes", "900")
    rng, expected = Random(0), []
    for file_id, num_rows in enumerate([300, 0, 9, 40], 1):
        columns = rng.sample("abcde", rng.randint(2, 5))
        with (tmp_path / f"{file_id}.csv").open(
            "w", encoding="utf-8-sig", newline=""
        ) as file:
            writer = csv.DictWriter(file, columns)
            writer.writeheader()
            for line_no in range(2, num_rows + 2):
                row = {
                    name: "".join(rng.choices('x é,"', k=line_no % 4))
                    for name in columns
                }
                writer.writerow(row)
                expected.append(
                    (file_id, line_no, *(row.get(name) or None for name in "abcde"))
                )
    df = read_csv(session, str(tmp_path))
    assert (
        collect_sorted_rows(df.select("_source.file_id", "_source.line_no", *"abcde"))
        == expected
    )


def test_detects_headers_with_mixed_case_leading_blank_lines_and_gzip(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"\n  \nName,2019Rank\rx,1\r")
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"2020 rank,NAME\n2,y\n\n3\n"))
    (tmp_path / "c.csv").write_bytes(b"\n\n")
    files = CsvFiles(spark, str(tmp_path))
    assert files.headings() == ["Name", "2019Rank", "2020 rank"]
    assert files.lacking({"name": ["title", "name"], "year": ["year"]}) == ["year"]
    df = files.rows({"name": ["name"], "rank": files.headings("(?i)rank")})
    assert collect_sorted_rows(
        df.select("file_name", "line_no", "text.*", "problem")
    ) == [
        ("a.csv", 4, "x", "1", None),
        ("b.csv.gz", 2, "y", "2", None),
        ("b.csv.gz", 4, None, "3", None),
    ]


def test_malformed_lines_are_reported_with_file_and_line_number(
    spark, tmp_path, caplog
):
    folder = tmp_path / "area_population.csv"
    folder.mkdir()
    lines = [
        "CBSA,LSAD,POPESTIMATE2022",
        "1,a,10",
        "2,b,1,000",
        '3,"c,30',
        "4,d,40,,",
        "5,e",
    ]
    (folder / "a.csv").write_text("\n".join(lines))
    (folder / "b.csv").write_text("CBSA,LSAD\n6,f\n")
    inputs = InputFolder(spark, str(tmp_path))
    areas_df = inputs.read("area_population").select("cbsa", "popestimate2022")
    assert collect_sorted_rows(areas_df) == [("1", 10), ("4", 40), ("5", None)]
    assert f"left out 3 bad lines of {folder}" in caplog.text
    inputs.report_rejected(OutputFolder(spark, tmp_path), "areas")
    assert sorted(read_report(tmp_path / "areas_problems")[1]) == [
        ["a.csv", "too_many_fields", lines[2], "3"],
        ["a.csv", "unclosed_quote", lines[3], "4"],
        ["b.csv", "missing_column", "6,f", "2"],
    ]


@pytest.mark.parametrize(
    ("job", "listing"),
    [
        (young_firm_share_index, "young_firm_share_index_problems"),
        (workforce_refresh, "panels_problems"),
        (run_all_reports, "knowledge_intensity_index_problems"),
    ],
)
def test_reports_and_quarantine_share_one_scan(
    spark, tmp_path, monkeypatch, job, listing
):
    """Truncate the input file after the first scan so that a second scan would return no rows."""
    path = tmp_path / "workforce_panel.csv"
    read_counts = Counter()
    data_lines = (",".join(f'"{field}"' for field in cell) for cell in CELLS)
    lines = [HEADER, *data_lines, "0110100,A,20x1,1,a,e,7"]
    path.write_text("\n".join(lines))
    write_tables(
        tmp_path,
        **{name: TABLES[name] for name in ("area_population", "national_panel")},
    )
    original_read_text = DataFrameReader.text
    original_as_table = staging._as_table

    def read_text_spy(reader, source, **options):
        read_counts[source] += 1
        return original_read_text(reader, source, **options)

    def stage_and_truncate_input(df):
        staged_df = original_as_table(df)
        path.write_text("")
        return staged_df

    monkeypatch.setattr(DataFrameReader, "text", read_text_spy)
    monkeypatch.setattr(staging, "_as_table", stage_and_truncate_input)
    job(spark, str(tmp_path), tmp_path / "out")
    assert read_counts == {str(path): 1}
    shares = read_report(tmp_path / "out" / "young_firm_share_index")[1]
    assert {("10100", "20.0"), ("10200", "12.0")} < {(row[0], row[2]) for row in shares}
    assert read_report(tmp_path / "out" / listing)[1] == [
        [path.name, "bad_year", lines[-1], str(len(lines))]
    ]


def test_running_totals_carry_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    amounts = {"rows": F.lit(1), "total": F.expr("nullif(id % 5, 0)")}
    totals_df = with_running_aggregate(session.range(200), [F.desc("id")], amounts)
    expected = accumulate(i % 5 for i in reversed(range(200)))
    assert collect_sorted_rows(totals_df.select(*amounts)) == list(
        enumerate(expected, 1)
    )


def test_scratch_scope_releases_all_but_retained_dataframes(spark):
    with staging.scratch_scope() as retain:
        intermediate_df = staging.stage_to_parquet(staging.checkpoint(spark.range(3)))
        result_df = retain(staging.stage_to_parquet(intermediate_df))
    assert not any(
        filesystem.exists(spark, file) for file in intermediate_df.inputFiles()
    )
    assert result_df.count() == 3


def test_only_staged_dataframes_are_released(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "own"))
    source_df = spark.read.parquet(str(tmp_path / "own"))
    staged_df = staging.stage_to_parquet(source_df)
    for df in source_df, staged_df.select("id"):
        staging.release(df)
    assert source_df.count() == staged_df.count() == 3
    staging.release(staged_df)
    assert not any(filesystem.exists(spark, file) for file in staged_df.inputFiles())
