"""Test column functions against hand-computed values and brute-force implementations."""

from __future__ import annotations

import json
from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F

from metrogauge.functions import codes, documents, labels, names, numbers, periods, runs
from metrogauge.functions.similarity import (
    SCORERS,
    resolve_scorer,
    best_score,
    order_by_length,
)
from tests import brute_force
from tests.tables import create_df


def apply(spark, schema: str, column_fn, inputs: list) -> list:
    """Evaluate a column function on each input, unpacking tuples into multiple arguments."""
    rows = [(n, *(x if isinstance(x, tuple) else (x,))) for n, x in enumerate(inputs)]
    df = create_df(spark, f"n int, {schema}", rows)
    result_df = df.select("n", column_fn(*map(F.col, df.columns[1:])))
    return [value for _, value in sorted(result_df.collect())]


CASES = {
    "to_number": (
        "x string",
        numbers.to_number,
        {" 12 ": 12, "-3.5": -3.5}
        | dict.fromkeys(
            [None, "", "-", "NaN", "1,234", "1e3", ".5", "5.", "7\n", "\t7", "+1"]
        ),
    ),
    "to_year": ("x string", numbers.to_year, {"2021": 2021, "21": None, " 2021": None}),
    "row_sum": (
        "a int, b int",
        numbers.row_sum,
        {(1, 2): 3, (None, 2): 2, (None, None): 0},
    ),
    "percent": (
        "a int, b int",
        numbers.percent,
        {(1, 8): 12.5, (1, 0): None, (0, 0): None},
    ),
    "growth": (
        "a int, b int",
        numbers.growth,
        {(3, 2): 0.5, (3, 0): None, (3, None): None},
    ),
    "truncate": (
        "x double",
        numbers.truncate,
        {8.9: 8.0, -8.9: -8.0, 1e30: 1e30, None: None},
    ),
    "clamp": (
        "x double",
        lambda x: numbers.clamp(x, 0.0, 1.0),
        {-1.0: 0, 2.0: 1, None: None},
    ),
    "area_code": ("x string", codes.area_code, {"0211260": "11260", "211260": "11260"}),
    "size_class": (
        "x bigint",
        codes.size_class,
        {
            499_999: "SMALL",
            500_000: "MEDIUM",
            999_999: "MEDIUM",
            10**6: "LARGE",
            None: "LARGE",
        },
    ),
    "series_id": (
        "x string",
        lambda fips: codes.series_id(codes.county_code(fips), codes.EMPLOYMENT),
        {
            "1001": "ENU0100110010",
            "0001001": "ENU0100110010",
            "1234567": "ENU123456710010",
        }
        | {"0": "ENU0000010010", "NA": None, "": None, None: None},
    ),
    "series_county": ("x string", codes.series_county, {"ENU123456750010": "1234567"}),
    "is_extract_file": (
        "x string",
        codes.is_extract_file,
        dict.fromkeys(["QWI_2020.csv", "usa_yf.csv", "QWI_2020_USA.csv"], True)
        | dict.fromkeys(
            ["aYF.csv", "QWI_USA.csv", "QWI_AllStates.csv", "USA.csv", "a.CSV"], False
        ),
    ),
    "recode": (
        "x string",
        lambda x: labels.recode(x, labels.FIRM_AGE_TAGS),
        {"2-3 Years": "_2_3_years", "2-3 years": None, None: None},
    ),
    "recode_keeping_unknown": (
        "x string",
        lambda x: labels.recode(x, labels.EDUCATION_TAGS, keep_unknown=True),
        {labels.BACHELORS: "_bachelors", "Other": "Other", None: None},
    ),
    "month_start": (
        "y int, p string",
        periods.month_start,
        {
            (2021, "March"): date(2021, 3, 1),
            (2021, "march"): None,
            (2021, "Annual"): None,
        },
    ),
    "quarter_spine": (
        "a int, b int",
        periods.quarter_spine,
        {
            (2020, 2021): [f"{y}.{q}" for y in (2020, 2021) for q in range(1, 5)],
            (2021, 2020): [],
        },
    ),
    "quarter_bit": ("q int", periods.quarter_bit, {1: 1, 4: 8, 0: 0, 5: 0, -1: 0}),
    "clean_name": (
        "x string",
        names.clean_name,
        {"St. A-\nB, C–D\xa0": "St.AB,C–D\xa0"},
    ),
    "state_suffix": (
        "x string",
        names.state_suffix,
        {"A,Old,\xa0OH\t": "OH", "A,": "", "A": None, "A, O H ": "O H"},
    ),
    "city_part": (
        "x string",
        names.city_part,
        {"A ,Old,OH": "A ,Old", "A": "A", ",OH": ""},
    ),
    "comparable_words": (
        "x string",
        names.comparable_words,
        {"L’Éclair--2, BB*": "l clair 2 bb"},
    ),
    "contains_most_of": (
        "a string, b string",
        runs.contains_most_of,
        {
            ("Dayton,OH", "Akron,OH"): True,
            ("DaytonKettering,OH", "Dayton,OH"): True,
            ("Dayton,OH", "DaytonKettering,OH"): False,
            ("abcdefXXXXXX", "abcdefYYYYYY"): False,
            ("Port", "Port"): False,
        },
    ),
    "json_object": (
        "x string",
        lambda x: F.to_json(documents.json_object(x)),
        {' {"b": 1, "a": [2]}\n': '{"a":[2],"b":1}'}
        | dict.fromkeys([None, "", "[]", "1", '{"a":', "{'a':1}", '{"a":NaN}'])
        | dict.fromkeys(["{}x", "{}{}", "{}}"]),
    ),
    "csv_fields": (
        "x string",
        lambda x: F.transform(documents.csv_fields(x), documents.csv_value),
        {
            'a,"b,""c""",, d ,""': ["a", 'b,"c"', None, " d ", None],
            "": [None],
            '""""': ['"'],
        },
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_known_values(spark, case):
    schema, column_fn, expected = CASES[case]
    assert (
        dict(zip(expected, apply(spark, schema, column_fn, list(expected)))) == expected
    )


def test_parse_json_struct_accepts_only_a_single_valid_object(spark):
    # Mutate a synthetic document at every offset by truncating, deleting, inserting and replacing.
    valid_json = (
        '{"a": "x\\n", "skip": [{"b": 1.5}, null], "parts": [{"c": "y"}, {"c": ["z"]}]}'
    )
    offsets = range(len(valid_json) + 1)
    texts = [valid_json[:offset] for offset in offsets] + [
        valid_json[:offset] + inserted + valid_json[offset + skip :]
        for offset in offsets
        for inserted, skip in [
            ("", 1),
            *((char, skip) for char in "{}[],\"'\\x0" for skip in (0, 1)),
        ]
    ]

    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    schema = "struct<a: string, parts: array<struct<c: string>>>"
    parsed = apply(
        spark, "x string", lambda x: documents.parse_json_struct(x, schema), texts
    )
    assert [
        text
        for text, row in zip(texts, parsed)
        if (row is not None) != is_json_object(text)
    ] == []


def generate_text_pairs(count: int) -> list[tuple[str, str]]:
    rng = Random(3)
    texts = brute_force.generate_similar_names(rng, 2 * count)
    return [(rng.choice(texts), rng.choice(texts)) for _ in range(count)]


def test_longest_common_substring_length_matches_brute_force(spark):
    pairs = [*generate_text_pairs(300), ("", ""), ("a" * 64, "a" * 64), ("𝔇𝔇x", "y𝔇𝔇")]
    actual = apply(spark, "a string, b string", runs.longest_shared_run, pairs)
    assert actual == [
        brute_force.longest_common_substring_length(a, b) for a, b in pairs
    ]


@pytest.mark.parametrize("scorer", SCORERS)
def test_similarity_matches_brute_force(spark, scorer):
    pairs = [
        *generate_text_pairs(200),
        ("", "a"),
        (None, "a"),
        ("abcdefgh", "abcdefgx"),
    ]

    def score(a, b):
        a = names.comparable_words(a)
        b = names.comparable_words(b)
        similarity = best_score(*order_by_length(a, b), SCORERS[scorer])
        return F.when((a != "") & (b != ""), similarity).otherwise(0)

    actual = apply(spark, "a string, b string", score, pairs)
    assert actual == [brute_force.score(a, b, scorer) for a, b in pairs]


def test_unknown_scorer_raises_value_error():
    with pytest.raises(ValueError, match="unknown scorer"):
        resolve_scorer("soundex")


def test_deterministic_sum_is_order_independent_and_handles_large_values(spark):
    values = [(0.1 * n + 1e-7 * n * n,) for n in range(500)]
    df = create_df(spark, "x double", values)
    sums = {
        df.repartition(n).select(numbers.deterministic_sum("x")).first()[0]
        for n in (1, 3, 7)
    }
    assert len(sums) == 1
    assert sums.pop() == pytest.approx(sum(x for (x,) in values), rel=1e-14)

    large_values_df = create_df(spark, "x double", [(1e25,), (1e25,), (1.0,)])
    assert large_values_df.select(numbers.deterministic_sum("x")).first()[0] == 2e25


def test_annual_columns_follow_december_except_in_the_open_year():
    columns = periods.report_periods([2023, 2022], open_year=2023)
    assert columns[11:14] == [(2022, "December"), (2022, "Annual"), (2023, "January")]
    assert columns[-1] == (2023, "December")
