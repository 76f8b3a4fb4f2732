"""Small test input tables covering edge cases and malformed data.

All places, values and corrupt payloads are synthetic. The panel, population table, grids and rank
sheet are skewed: in each, one hot key accounts for about a third of the rows.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone
from itertools import product
from random import Random

from metrogauge.functions.labels import ALL_AGES, ALL_EDUCATION, EDUCATIONS, FIRM_AGES
from metrogauge.functions.periods import MONTHS
from metrogauge.plans.areas.population import COUNTY, METRO, MICRO

# (geography, label, industries, years, number of quarters reported in the final year)
_GEOGRAPHIES = [
    ("0110100", "Alder, AA", ["00", "11", "22"], [2019, 2021, 2022], 4),
    (
        "0110200",
        'Birch "Falls", AA-BB (AA part)',
        ["00"],
        [2015, 2020, 2021, 2022, 2023],
        2,
    ),
    ("0210200", " Birch Falls, AA-BB (BB part)", ["00"], [2018, 2019, 2020, 2021], 3),
    ("0210300", "Cédar, BB", ["00"], [2020, 2021], 3),
    ("01A0001", "𝔇ogwood, AA", ["00"], [2021, 2022], 4),
    ("0110500", "ｅlm, AA", ["00"], [2021, 2022], 4),
    ("0199999", None, ["00"], [2021, 2022], 4),
    ("0399999", "", ["00"], [2016], 2),
    ("0310100", "Alder, AA", ["00"], [2016], 3),
    ("110100", "alder, AA", ["00"], [2022], 1),
    ("01a0001", "Lower, AA", ["00"], [2022], 1),
    ("0110100\n", "Line feed, AA", ["00"], [2022], 1),
]
_FILE_NAMES = ["QWI_1.csv"] * 30 + [
    "QWI_YF.csv",
    "USA.csv",
    "QWI_USA.csv",
    "usa_yf.csv",
    "QWI.CSV",
]
_HEADER = "geography,geography_label.value,year,quarter,firmage_label.value,education_label.value,Emp"


def make_timestamp(year: int, hours: float = 0) -> datetime:
    return datetime(year, 1, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def _assign_ids_and_shuffle(rows: list[tuple], rng: Random) -> list[tuple]:
    """Prepend a sequential ID to each row, then shuffle the rows."""
    rows_with_ids = [(row_id, *row) for row_id, row in enumerate(rows, 1)]
    rng.shuffle(rows_with_ids)
    return rows_with_ids


def _generate_quarter_values(rng: Random, scale: int):
    """Yield one quarter's (age, education, emp), some suppressed, mislabelled or duplicated."""
    for age, education in product(FIRM_AGES, EDUCATIONS):
        baseline = (
            scale
            * (30 if age == ALL_AGES else 1)
            * (5 if education == ALL_EDUCATION else 1)
        )
        emp = int(baseline * rng.uniform(0.8, 1.2))
        yield age, education, rng.choice([emp] * 60 + [None, None, 0, -1])
        if rng.random() < 0.08:
            yield (
                rng.choice([age, age, None, "6-10 Years", f"{age} "]),
                rng.choice([education, education, None, ""]),
                rng.choice([emp, emp + 1, None]),
            )


def _generate_workforce_panel(rng: Random) -> list[tuple]:
    rows = []
    for geography, label, industries, years, last_quarter in _GEOGRAPHIES:
        scale = rng.randint(20, 400)
        for industry, year, quarter in product(industries, years, range(1, 5)):
            if (year, quarter) <= (years[-1], last_quarter):
                for values in _generate_quarter_values(
                    rng, scale if industry == "00" else scale // 3
                ):
                    # 23:30 UTC on December 31 falls in the next year in time zones east of UTC.
                    released_at = make_timestamp(
                        year + rng.choice([1, 1, 2]), rng.choice([-0.5, 0, 9])
                    )
                    dimensions = (geography, label, industry, year, quarter)
                    rows.append(
                        (rng.choice(_FILE_NAMES), released_at, *dimensions, *values)
                    )
    for geography, year, quarter in [("0310100", 2016, 5), ("0399999", 2014, 0)]:
        dimensions = (geography, "Odd quarter", "00", year, quarter)
        rows.append(
            (
                "QWI_1.csv",
                make_timestamp(2017),
                *dimensions,
                ALL_AGES,
                ALL_EDUCATION,
                None,
            )
        )
    hot_key = ("0110100", "Alder, AA", "11", 2021, 1, "0-1 Years", EDUCATIONS[1])
    for _ in range(len(rows) // 2):
        released_at = make_timestamp(2022, rng.randrange(500) * 40)
        rows.append(("QWI_2.csv", released_at, *hot_key, rng.choice([7, 7, 8, None])))
    return _assign_ids_and_shuffle(rows, rng)


def _generate_national_panel(rng: Random) -> list[tuple]:
    rows = [
        ("00", "Nation", year, quarter, *values)
        for year, quarter in product([2015, 2016, 2018, 2020, 2021, 2022], range(1, 5))
        for values in _generate_quarter_values(rng, 50_000)
    ]
    edge_cases = [
        (1, ALL_AGES, 0),
        (1, "0-1 Years", 5),
        (2, "0-1 Years", 5),
        (3, ALL_AGES, None),
    ]
    rows += [
        ("00", None, 2019, q, age, EDUCATIONS[2], emp) for q, age, emp in edge_cases
    ]
    return _assign_ids_and_shuffle(rows, rng)


def _generate_area_population() -> list[tuple]:
    return [
        ("10100", None, "Alder-Aspen Grove, AA", METRO, 500_000),
        ("10100", None, "Alder-Aspen Grove, AA", METRO, 500_000),
        ("10100", None, "Alder, AA", METRO, 1_000_000),
        ("10200", None, "Birch Falls, AA-BB", METRO, None),
        ("10300", None, "Cédar, BB", MICRO, 40_000),
        ("10400", None, "Birch Fall, AA-BB", METRO, 0),
        ("10500", None, "Elmington,\xa0AA", METRO, 999_999),
        ("10500", None, None, MICRO, 1_200_000),
        ("A0001", None, "Dogwood, AA", METRO, 499_999),
        ("A0002", None, "Misspelt, AA", f"{METRO} ", 1),
        (None, None, "Source: made up", None, None),
        (None, "01009", "No area, AA", METRO, 5),
        *(("10100", f"0100{n}", f"County {n}", COUNTY, 10) for n in (1, 1, 2, 3, 5, 6)),
        ("10200", "01002", "Shared County", COUNTY, 10),
        ("10200", None, "No code", COUNTY, 10),
        ("10300", "01003", "Micro County", COUNTY, 10),
        ("10500", "01003", "Elm County", COUNTY, 10),
        ("A0001", "123456", "Long County", COUNTY, 10),
    ]


def _broken(body: str) -> list[str | None]:
    return [
        None,
        "",
        "<html>busy</html>",
        body[:-9],
        f"{body}x",
        body * 2,
        f"[{body}]",
        "null",
    ]


def _generate_series_responses(rng: Random) -> list[tuple]:
    def make_series(county: str, measure: str, periods: tuple[str, ...]) -> dict:
        edge_cases = [
            None,
            "-",
            "NaN",
            "1,234",
            "",
            " 12 ",
            "3.25",
            "0",
            "-4",
            "7\n",
            "1e3",
        ]
        data = [
            {"year": year, "periodName": period, "value": str(rng.randint(90, 130))}
            for year, period in product(
                [*map(str, range(2016, 2025)), "22", None], periods
            )
            if rng.random() < 0.99
        ]
        for entry in rng.sample(data, len(data) // 30 + 1):
            entry["value"] = rng.choice(edge_cases)
        data += [{**entry, "value": "55"} for entry in rng.sample(data, 2)]
        data += [
            None,
            {"year": "2021", "periodName": "march", "value": "1"},
            {"year": "2021"},
        ]
        return {"seriesID": f"ENU{county}{measure}", "data": data}

    def make_body(entries: object, status: str = "REQUEST_SUCCEEDED") -> str:
        return json.dumps({"status": status, "Results": {"series": entries}})

    bodies = [
        make_body(
            [
                make_series(county, "10010", (*MONTHS, "Annual")),
                make_series(county, "50010", ("Annual",)),
            ]
        )
        for county in ("01001", "01002", "01003", "123456", "01005", "01001", "01001")
    ]
    bodies += [
        bodies[1],
        make_body([make_series("01002", "50010", ("1st Quarter", "2nd Quarter"))]),
        make_body(
            [
                {"seriesID": "ENU0100410010", "data": []},
                None,
                {"seriesID": "ENU0100450010"},
            ]
        ),
        make_body([{"data": [{"year": "2020", "periodName": "May", "value": "1"}]}]),
        make_body([make_series("01006", "10010", MONTHS)], "REQUEST_FAILED"),
        make_body("none"),
        " {} ",
        *_broken(bodies[0]),
    ]
    return _assign_ids_and_shuffle(
        [(make_timestamp(2024, rng.uniform(0, 6)), body) for body in bodies], rng
    )


def _generate_regional_responses(rng: Random) -> list[tuple]:
    def make_records(
        code: str | None, name: str | None, years=range(2016, 2024)
    ) -> list[dict]:
        geo_fields = {"GeoFips": code, "GeoName": name}
        return [
            {
                **geo_fields,
                "TimePeriod": str(year),
                "DataValue": f"{rng.randint(9, 9999):,}",
            }
            for year in years
        ]

    def make_body(**results: object) -> str:
        return json.dumps({"BEAAPI": {"Results": results}})

    revisions = make_records("10100", "Alder", range(2017, 2021))
    for entry, value in zip(revisions, [None, "(NA)", " 1,5 ", "-3"]):
        entry["DataValue"] = value
    valid_body = make_body(
        Data=make_records("10100", "Alder") + make_records("10200", 'Birch "Falls", AA')
    )
    params_body = make_body(
        ParamValue=[{"Key": "1", "Desc": "One"}, {"Key": "1"}, {"Desc": " "}, None]
    )
    rows = [
        (200, None, valid_body),
        (
            200,
            None,
            make_body(
                Data=revisions + make_records("10200", "Renamed", [2022]) + [None]
            ),
        ),
        (
            200,
            None,
            make_body(
                Data=make_records("10400", "Twice")
                + make_records("10400", "Twice", [2016])
            ),
        ),
        (
            200,
            None,
            make_body(
                Data=make_records("A0001", None) * 2 + make_records("10500", "Elm")
            ),
        ),
        (
            200,
            None,
            make_body(
                Data=make_records(None, "Nowhere")
                + make_records("77777", "Old", [2016, "x"])
            ),
        ),
        (200, None, make_body(Data=[])),
        (200, None, make_body(Error={"APIErrorCode": "1"})),
        (500, None, make_body(Data=make_records("10100", "Alder"))),
        (None, None, valid_body),
        *((200, None, body) for body in _broken(valid_body)),
        *((200, target, params_body) for target in ("Year", "year", "GeoFips", None)),
        (429, "LineCode", params_body),
        (200, "LineCode", make_body(ParamValue={"Key": "1"})),
    ]
    return _assign_ids_and_shuffle(
        [(make_timestamp(2024, rng.uniform(0, 6)), *row) for row in rows], rng
    )


def make_manifest(
    geo_ids, quarters, ages=("0", "1"), educations=("EO", "E4"), industries=("00",)
):
    return {
        "selected_areas": {"geo_ids": geo_ids},
        "firm_attributes": {"selected_naics": industries, "firm_age": ages},
        "worker_attributes": {"attr2": educations},
        "quarters": quarters,
    }


def _generate_extract_manifests() -> list[tuple]:
    first = make_manifest(
        ["0110100", "0110100", None, "0777777", "00"], ["2022.2", "2021.1", None]
    )
    second = make_manifest(
        ["0110100", "0210300"], ["2021.1"], ["1", "3"], ["E1", "E9"], ["11", "00"]
    )
    national = make_manifest(["00"], ["2020.1"], educations=["E0", "EO"])
    to_json = json.dumps
    return [
        ("first.qwi", "stored", to_json(first)),
        ("second.qwi", "stored", to_json(second)),
        ("USA_DATA.qwi", "stored", to_json(national)),
        ("backup.qwi.bak", "stored", to_json(make_manifest(["0110200"], ["2020.1"]))),
        ("bare.qwi", "stored", "{}"),
        ("empty.qwi", "stored", to_json(make_manifest([], []))),
        *(
            (f"broken{n}.qwi", "stored", body)
            for n, body in enumerate(_broken(to_json(first)))
        ),
        ("reordered.qwi", "incoming", to_json(first, indent=2, sort_keys=True)),
        ("first.qwi", "incoming", to_json(second)),
        ("second.qwi", "incoming", to_json({**second, "note": "extra"})),
        (
            "swapped.qwi",
            "incoming",
            to_json({**first, "quarters": first["quarters"][::-1]}),
        ),
        ("nation.qwi", "incoming", to_json(national)),
        ("broken0.qwi", "incoming", to_json(national)),
        ("bare.qwi", "incoming", "[]"),
        ("cut.qwi", "incoming", to_json(first)[:-1]),
        ("other.qwi", "archive", to_json(first)),
    ]


def landed_files() -> list[tuple]:
    total_labels = f"{ALL_AGES},{ALL_EDUCATION}"
    extract_lines = [
        _HEADER,
        f'0110100,"Alder, ""new"" AA",2022,4,{total_labels},123',
        "",
        f'0110100,"Alder, AA,2022,3,{total_labels},1',
        f"0110100,Alder,2022,3,{total_labels},1,extra",
        "0110100,Alder,2022",
        f",Alder,2022,3,{total_labels},1",
        f"0110100,Alder,22,3,{total_labels},1",
        f"0110100,Alder,2022,5,{total_labels},1",
        _HEADER,
        f'"0110100","",2024,1,{total_labels},n/a',
        f"0110100, spaced ,2022,2,{total_labels},{'9' * 19}",
        f'0110100,"{"é, " * 20_000}",2024,2,,,-7',
        "   ",
    ]
    reordered_csv = '"Emp",quarter,year,industry,geography\r\n5,1,2024,11,0110100\r\n6,2,2024,,0110100\r\n'
    population_lines = [
        "NAME,CBSA,LSAD,POPESTIMATE2022",
        f'"Cédar, BB",10300,{METRO},600000',
        f"Alder,10100,{METRO},1000000",
        f"Birch,10200,{METRO},-5",
        f"New,20000,{MICRO},12",
        f"New,20000,{MICRO},13",
        f"County,10100,{COUNTY},3",
        f"No code,,{METRO},3",
        f'"Open,10500,{METRO},3',
        "End of release",
    ]
    files = [
        (
            "extracts",
            "QWI_a.csv",
            make_timestamp(2024, 2),
            "\n".join(extract_lines).encode(),
        ),
        (
            "extracts",
            "QWI b+[1].csv",
            make_timestamp(2024, 1),
            reordered_csv.encode("utf-8-sig"),
        ),
        ("extracts", "QWI_empty.csv", make_timestamp(2024), b""),
        ("extracts", "QWI_header.csv", make_timestamp(2024), _HEADER.encode()),
        ("extracts", "QWI_YF.csv", make_timestamp(2024), reordered_csv.encode()),
        ("extracts", "QWI_a.csv.bak", make_timestamp(2024), reordered_csv.encode()),
        (
            "population",
            "a.csv",
            make_timestamp(2024, 2),
            "\r\n".join(population_lines).encode("latin-1"),
        ),
        (
            "population",
            "b.csv",
            make_timestamp(2024, 1),
            f"{population_lines[0]}\nOld,20000,{MICRO},9\n".encode(),
        ),
        (
            "population",
            "c.csv",
            make_timestamp(2024, 3),
            f"CBSA,LSAD\n20000,{METRO}\n".encode(),
        ),
        ("other", "QWI_other.csv", make_timestamp(2024), reordered_csv.encode()),
    ]
    return [(file_id, *row) for file_id, row in enumerate(files, 1)]


_AREA_NAMES = [
    "Alder-Aspen Grove, AA",
    "Alder-Aspen\nGrove, AA",
    "ALDER-ASPEN GROVE, AA",
    "Alder–Aspen Gr0ve,\xa0AA",
    "Birch Falls, AA-BB",
    "St. Birch Falls, AA-BB",
    "Birch Falls St., AA-BB",
    "Dogwood, AA",
    "Elmington,\xa0AA",
    "Greater Old Elmington, AA",
    "L’Éclair, BB",
    "Qzx",
    "???",
]


def _generate_report_grids(rng: Random) -> list[tuple]:
    header = ["", "Overall\nRanking", "", "Score"]
    rows = []
    for edition, page in [
        (2019, 134),
        (2019, 148),
        (2020, 23),
        (2020, 33),
        (2021, 31),
        (2021, 40),
    ]:
        names = [*rng.sample(_AREA_NAMES, 7), *["Hot Springs, CC"] * 4]
        body = [[name, str(rng.randint(1, 9)), "▲", "-1 %", "beyond"] for name in names]
        edge_cases = [
            None,
            [],
            [None],
            ["", "1-2"],
            ["Unranked", "n/a"],
            ["Huge", "9" * 10],
        ]
        rows.append((edition, page, 0, [header, *body, *rng.sample(edge_cases, 3)]))
    rows += [
        (
            2021,
            35,
            1,
            [["", "OVERALL\nRANKING"], ["Dogwood, AA", "2"], ["Elmington,\xa0AA", "5"]],
        ),
        (2019, 149, 0, [header, ["Past the end", "1"]]),
        (2020, 134, 0, [header, ["Wrong edition", "1"]]),
        (2020, 25, 1, [["Legend", "Meaning"], ["▲", "up"]]),
        (2020, 25, 2, [[None, "Overall\nRanking"], ["Null heading", "1"]]),
        *(
            (2021, 32, 0, cells)
            for cells in (None, [], [header], [None, ["No header", "1"]])
        ),
    ]
    return _assign_ids_and_shuffle(rows, rng)


def _generate_rank_sheet(rng: Random) -> list[tuple]:
    letters = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=140))
    match_chain = [
        (f"{letters[4 * n : 4 * n + 14]},DD", None, None, None) for n in range(5)
    ]
    match_chain[0], match_chain[-1] = (match_chain[0][0], 11, None, None), (
        match_chain[-1][0],
        None,
        None,
        33,
    )
    names = [
        *(name.replace(" ", "").replace("-", "") for name in _AREA_NAMES[::2]),
        *("Dayton,OH", "Akron,OH", "DaytonKettering,OH", "Dayton,\xa0OH ", "Dayton,oh"),
        *(
            "Dayton,Old,OH",
            "Nocomma",
            "Nocommas",
            "Nocomma,",
            "Port",
            "Port",
            "A,OH",
            "A,OH",
        ),
        *("𝔇𝔇𝔇𝔇𝔇a,EE", "𝔇𝔇𝔇𝔇𝔇bcd,EE", "aaaaaaaaaaaa,EE", "aaaaaaa,EE", "", None, None),
        *(f"{letters[30:]},EE", f"{letters[30:100]},EE", f"x{letters[50:130]},EE"),
        *["HotSpring,CC"] * 16,
    ]
    ranked_rows = [
        (name, *(rng.choice([None, n]) for n in rng.sample(range(99), 3)))
        for name in names
    ]
    return _assign_ids_and_shuffle(match_chain + ranked_rows, rng)


def generate_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = Random(seed)
    return {
        "workforce_panel": _generate_workforce_panel(rng),
        "national_panel": _generate_national_panel(rng),
        "area_trends": [
            ("Alder, AA", 1.0, 2.0, None, 3.0, float("nan"), -50.0, 10.0, 1.0),
            (_GEOGRAPHIES[1][1], 1.5, 2.5, 3.5, 4.5, 5.5, 6.5, 7.5, -100.0),
            ("Elsewhere", *[1.0] * 8),
        ],
        "area_population": _generate_area_population(),
        "county_list": [
            (code, "County", "AA")
            for code in (
                *"1001 01001 0001002 1003 1004 1006 123456 NA".split(),
                "",
                None,
            )
        ],
        "series_responses": _generate_series_responses(rng),
        "regional_responses": _generate_regional_responses(rng),
        "extract_manifests": _generate_extract_manifests(),
        "landed_files": landed_files(),
        "report_grids": _generate_report_grids(rng),
        "rank_sheet": _generate_rank_sheet(rng),
    }
