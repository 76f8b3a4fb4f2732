"""Test CSV line breaks, quoting, headers and encodings. Valid and malformed files are synthetic."""

from __future__ import annotations

import csv
from random import Random

import pytest

from metrogauge.operators.skew import MIN_HOT_ROWS_SETTING
from metrogauge.sources.csv_files import CsvFiles, read_csv
from metrogauge.sources.outputs import OutputFolder
from metrogauge.sources.rank_sheet import read_rank_sheet, sheet_headings
from tests.tables import create_df, get_physical_plan, collect_sorted_rows


def write_quoting_all_quotes(file, records):
    csv.writer(file).writerows(records)


def write_leaving_quotes_bare(file, records):
    def format_field(text):
        needs_quotes = text.startswith('"') or "," in text or "\n" in text
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    file.writelines(",".join(map(format_field, record)) + "\n" for record in records)


@pytest.mark.parametrize("write", [write_quoting_all_quotes, write_leaving_quotes_bare])
@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_records_spanning_splits_match_plain_csv_reader(
    spark, tmp_path, broadcast_limit, write
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    session.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    session.conf.set(MIN_HOT_ROWS_SETTING, "2")
    rng, expected = Random(3), []
    for file_id, num_rows in enumerate([400, 1, 60], 1):
        path = tmp_path / f"{file_id}.csv"
        records = [
            ["".join(rng.choices('xé,"\n', k=rng.randint(0, 4))) for _ in "abc"]
            for _ in range(num_rows)
        ]
        records[num_rows // 2][1] = "a long note\n" * 200
        records += [['x"', "y\nx", "y\n"], ["\nx", "y\n", 'z"'], [",\n", "x", ""]]
        with path.open("w", encoding="utf-8", newline="") as file:
            write(file, [rng.sample("abc", 3), *records])
        with path.open(encoding="utf-8", newline="") as file:
            reader, line_no = csv.DictReader(file), 2
            for row in reader:
                expected.append(
                    (file_id, line_no, None, *(row[name] or None for name in "abc"))
                )
                line_no = reader.line_num + 1
    df = read_csv(session, str(tmp_path)).select("_source.*", *"abc")
    sorted_rows = collect_sorted_rows(
        df.select("row_id", "file_id", "line_no", "problem", *"abc")
    )
    assert [row[1:] for row in sorted_rows] == expected
    assert len({row[0] for row in sorted_rows}) == len(expected)


def test_reads_multiline_header_without_shuffling_rows(spark, tmp_path):
    content = '\ufeff"Overall\r\nRanking",Name\r\n1,"Ash-\r\n\r\nElm, BA"\r\n2,Oak\r\n'
    (tmp_path / "ranks.csv").write_bytes(content.encode())
    df = read_csv(spark, str(tmp_path))
    assert df.columns == ["Overall\nRanking", "Name", "_source"]
    assert collect_sorted_rows(df.withColumn("_source", df["_source.line_no"])) == [
        ("1", "Ash-\n\nElm, BA", 3),
        ("2", "Oak", 6),
    ]
    assert "Exchange hashpartitioning" not in get_physical_plan(df)


def test_unclosed_quote_invalidates_only_its_own_line(spark, tmp_path):
    lines = [
        "n,name",
        '1,"cut',
        "2,plain",
        '3,"two',
        'lines"',
        '4,"cut',
        '5,"Elm, BA"',
        '6,end"',
    ]
    (tmp_path / "a.csv").write_text("\n".join([*lines, '7,"cut']))
    (tmp_path / "b.csv").write_text('n,name\n8,end"\n9,plain')
    df = read_csv(spark, str(tmp_path)).select("n", "name", "_source.*")
    assert collect_sorted_rows(df.filter("problem is null").select("n", "name")) == [
        ("2", "plain"),
        ("3", "two\nlines"),
        ("5", "Elm, BA"),
        ("6", 'end"'),
        ("8", 'end"'),
        ("9", "plain"),
    ]
    unclosed_df = df.filter("problem = 'unclosed_quote'").select("file_id", "line_no")
    assert collect_sorted_rows(unclosed_df) == [(1, 2), (1, 6), (1, 9)]


def test_quote_is_literal_unless_at_field_start(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'width",depth",name\n12",3",Elm\n4",,"Oak, ""Old"""\n'
    )
    df = read_csv(spark, str(tmp_path))
    assert df.columns == ['width"', 'depth"', "name", "_source"]
    assert collect_sorted_rows(df.withColumn("_source", df["_source.problem"])) == [
        ('12"', '3"', "Elm", None),
        ('4"', None, 'Oak, "Old"', None),
    ]


def test_strict_mode_parses_each_line_separately(spark, tmp_path):
    (tmp_path / "a.csv").write_text('n,name\n1,"two\nlines"\n')
    df = CsvFiles(spark, str(tmp_path), strict=True).rows({"n": ["n"]})
    assert collect_sorted_rows(df.select("line_no", "problem")) == [
        (n, "unclosed_quote") for n in (2, 3)
    ]


def test_rank_sheet_with_multiline_names_round_trips(spark, tmp_path):
    entries = [("Ash-\nElm, BA", 1), ('The "Oaks"\nand more', 2), ("Pine, CO", None)]
    sheet_df = create_df(spark, "metro_name string, rank_2019 int", entries)
    renamed_df = sheet_df.withColumnsRenamed(sheet_headings(sheet_df))
    OutputFolder(spark, tmp_path).write_csv("rank_sheet.csv", renamed_df)
    assert collect_sorted_rows(
        read_rank_sheet(spark, str(tmp_path)).drop("row_id")
    ) == sorted(entries)


def test_preserves_columns_with_blank_or_duplicate_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(',Emp,emp,Emp_c2,emp_c2_,Emp,""\n0,1,2,3,4,5,6\n')
    (tmp_path / "b.csv").write_text("EMP,\n7,8\n")
    df = read_csv(spark, str(tmp_path)).drop("_source")
    assert df.columns == [
        "_c0",
        "Emp",
        "emp_c2__",
        "Emp_c2",
        "emp_c2_",
        "Emp_c5",
        "_c6",
        "_c1",
    ]
    assert [tuple(row) for row in df.orderBy("Emp").collect()] == [
        (*"0123456", None),
        (None, "7", *[None] * 5, "8"),
    ]


def test_duplicate_edition_columns_are_coalesced(spark, tmp_path):
    (tmp_path / "rank_sheet.csv").write_text(
        ",metro_name,2019Rank,2019Rank\n0,Ash,1,7\n1,Elm,,2"
    )
    sheet_df = read_rank_sheet(spark, str(tmp_path))
    assert sheet_df.columns == ["row_id", "metro_name", "rank_2019"]
    assert collect_sorted_rows(sheet_df.drop("row_id")) == [("Ash", 1), ("Elm", 2)]


@pytest.mark.parametrize(
    ("encoding", "name"),
    [
        ("utf-8-sig", "Cañon–Łąka"),
        ("latin-1", "Cañon"),
        ("cp1252", "O’Œil–€"),
        ("cp852", "Łąka"),
    ],
)
def test_reads_utf8_and_single_byte_encodings(spark, tmp_path, encoding, name):
    (tmp_path / "a.csv").write_text(f'{name},n\n"{name}, BA",1\n', encoding)
    df = read_csv(spark, str(tmp_path), encoding).drop("_source")
    assert [row.asDict() for row in df.collect()] == [{name: f"{name}, BA", "n": "1"}]


@pytest.mark.parametrize("encoding", ["utf-16", "shift_jis", "cp037"])
def test_rejects_unsupported_encodings(spark, tmp_path, encoding):
    (tmp_path / "a.csv").write_text("n\n1\n", encoding)
    with pytest.raises(ValueError, match="single-byte"):
        read_csv(spark, str(tmp_path), encoding)
