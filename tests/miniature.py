"""Three synthetic metros with round values, so every job's output can be computed by hand.

=========== ======== ====== ================================ ================================
Metro       Code     Size   2020: jobs, young, graduates     2021: jobs, young, graduates
=========== ======== ====== ================================ ================================
Alder       10100    SMALL  1000, 10 %, 20 %                 1200, 20 %, 30 %
Birch Falls 10200    MEDIUM 500, 30 %, 40 % (in state 02)    1000, 10 %, 60 % (in state 01)
Cedar       10300    SMALL                                   1000, 30 %, 40 % (one quarter)
National                    1000, 10 %, 20 %                 1000, 12.5 %, 22.4 %
=========== ======== ====== ================================ ================================
"""

from __future__ import annotations

import json

from metrogauge.functions.labels import EDUCATIONS, FIRM_AGES
from metrogauge.functions.periods import MONTHS
from metrogauge.plans.areas.population import COUNTY, METRO, MICRO
from tests.awkward import make_manifest, make_timestamp

JOBS_1, PAY_1, JOBS_3, PAY_3 = (
    f"ENU0100{county}{kind}0010" for county in "13" for kind in "15"
)


def make_year_cells(
    geography, year, jobs, young_firm_jobs, graduate_pct, quarters=(1, 2, 3, 4)
) -> list[tuple]:
    """Build all twenty cells for each quarter, with the same graduate share at every firm age."""
    return [
        (
            geography,
            "A place",
            year,
            quarter,
            age,
            education,
            round(age_jobs * percent / 100),
        )
        for quarter in quarters
        for age, age_jobs in zip(FIRM_AGES, (jobs, young_firm_jobs, 0, 0))
        for education, percent in zip(
            EDUCATIONS, (100, 100 - graduate_pct, 0, 0, graduate_pct)
        )
    ]


def make_panel_rows(
    cells: list[tuple], released_at=make_timestamp(2022), first_id: int = 1
) -> list[tuple]:
    indexed_cells = enumerate(cells, first_id)
    return [
        (n, "QWI_1.csv", released_at, *cell[:2], "00", *cell[2:])
        for n, cell in indexed_cells
    ]


def make_report_grids(*editions: list[tuple]) -> list[tuple]:
    pages = [(1, 2019, 134), (2, 2020, 23), (3, 2021, 31)]
    return [
        (
            *page,
            0,
            [["", "Overall\nRanking"], *([name, str(rank)] for name, rank in entries)],
        )
        for page, entries in zip(pages, editions)
    ]


def make_series_response_body(series_values: dict[str, dict[int, int]]) -> str:
    series = [
        {
            "seriesID": series_id,
            "data": [
                {"year": str(year), "periodName": period, "value": str(value)}
                for year, value in values_by_year.items()
                for period in (MONTHS if series_id.endswith("10010") else ["Annual"])
            ],
        }
        for series_id, values_by_year in series_values.items()
    ]
    return json.dumps({"status": "REQUEST_SUCCEEDED", "Results": {"series": series}})


CELLS = [
    *make_year_cells("0110100", 2020, 1000, 100, 20),
    *make_year_cells("0110100", 2021, 1200, 240, 30),
    *make_year_cells("0210200", 2020, 500, 150, 40),
    *make_year_cells("0110200", 2021, 1000, 100, 60),
    *make_year_cells("0210300", 2021, 1000, 300, 40, quarters=[2]),
]
_NATIONAL_CELLS = make_year_cells("00", 2020, 1000, 100, 20) + make_year_cells(
    "00", 2021, 1000, 125, 22.4
)
_COUNTY_SERIES_VALUES = {
    JOBS_1: {2021: 100, 2022: 110},
    JOBS_3: {2022: 330},
    PAY_1: {2021: 40_000, 2022: 40_000},
    PAY_3: {2022: 60_000},
}
_GDP = [
    {"GeoFips": "10100", "GeoName": "Alder", "TimePeriod": year, "DataValue": value}
    for year, value in [("2017", "100"), ("2021", "1,600"), ("2022", "3,200")]
]
_MANIFEST = make_manifest(["0110100", "0999999", "00"], ["2021.2", "2021.1"])
_EXTRACT_CSV = """geography,year,quarter,firmage_label.value,education_label.value,Emp
0110100,2021,1,All Firm Ages,All Education Categories,3600
0110100,2021,2,All Firm Ages,All Education Categories,1200
0110100,20x1,3,All Firm Ages,All Education Categories,1
"""
_POPULATION_ESTIMATES_CSV = f"""CBSA,NAME,LSAD,POPESTIMATE2022
10300,"Cédar, BB",{MICRO},40000
10500,"Elm, BB",{METRO},1000000
10100,"Alder, AA,{METRO},9
"""

TABLES = {
    "workforce_panel": make_panel_rows(CELLS),
    "national_panel": [(n, *cell) for n, cell in enumerate(_NATIONAL_CELLS)],
    "area_population": [
        ("10100", None, "Alder, AA", METRO, 100_000),
        ("10100", "01001", "One", COUNTY, 1),
        ("10100", "01003", "Three", COUNTY, 1),
        ("10200", None, "Birch Falls, AA", METRO, 600_000),
        ("10300", None, "Cedar, BB", METRO, 200_000),
        ("10400", None, "Dogwood, BB", MICRO, None),
    ],
    "county_list": [("1001",), ("01001",), ("1003",), ("NA",)],
    "series_responses": [
        (1, make_timestamp(2023), make_series_response_body(_COUNTY_SERIES_VALUES)),
        (2, make_timestamp(2024), make_series_response_body({PAY_1: {2022: 42_000}})),
    ],
    "regional_responses": [
        (
            1,
            make_timestamp(2023),
            200,
            None,
            json.dumps({"BEAAPI": {"Results": {"Data": _GDP}}}),
        )
    ],
    "report_grids": make_report_grids(
        [("Alder, AA", 1), ("Birch Falls, AA", 2), ("Cedar, BB", 3)],
        [("Birch Fals, AA", 1), ("Cedar, BB", 2), ("Alder, AA", 3)],
        [("Cedar, BB", 1), ("Alder, AA", 2), ("Birch Falls, AA", 3)],
    ),
    "rank_sheet": [
        (1, "BirchFalls,AA", 2, None, 3),
        (2, "BirchFals,AA", None, 1, None),
        (3, "BirchFalls,BB", 9, 9, 9),
        (4, None, None, None, None),
        (5, None, 7, None, None),
    ],
    "extract_manifests": [
        ("output_2021.qwi", "stored", json.dumps(_MANIFEST)),
        ("broken.qwi", "stored", "{"),
        ("same.qwi", "incoming", json.dumps(_MANIFEST, indent=2, sort_keys=True)),
        ("new.qwi", "incoming", "{}"),
    ],
    "landed_files": [
        (1, "extracts", "QWI_2.csv", make_timestamp(2023), _EXTRACT_CSV.encode()),
        (
            2,
            "population",
            "areas.csv",
            make_timestamp(2023),
            _POPULATION_ESTIMATES_CSV.encode("latin-1"),
        ),
    ],
}
