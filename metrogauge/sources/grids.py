"""Parse tables extracted from the yearly ranking's pages, each a cell grid with a header row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogauge.functions.names import clean_name
from metrogauge.functions.numbers import cast_if_matches

PageRanges = Mapping[int, tuple[int, int]]

# The inclusive page range of the ranking in each edition, and the variants of its rank heading.
RANKING_PAGES: PageRanges = {2019: (134, 148), 2020: (23, 33), 2021: (31, 40)}
RANK_HEADINGS = ("Overall\nRanking", "OVERALL\nRANKING")


def grid_rows(grids: DataFrame, pages: PageRanges = RANKING_PAGES) -> DataFrame:
    """Explode the grids on the given pages into data rows with ``header`` and ``entry``."""
    page_filter = " or ".join(
        f"edition = {int(edition)} and page between {int(first)} and {int(last)}"
        for edition, (first, last) in pages.items()
    )
    with_header = grids.filter(page_filter or "false").withColumn(
        "header", F.get("cells", 0)
    )
    rows = with_header.selectExpr(
        "edition", "page", "grid_id", "header", "posexplode(cells) as (row_no, entry)"
    )
    return rows.filter("row_no > 0")


def grid_cells(grids: DataFrame, pages: PageRanges = RANKING_PAGES) -> DataFrame:
    """Return one cleaned cell per data row and heading; its value is null if the row is short."""
    cells = grid_rows(grids, pages).selectExpr(
        "*", "posexplode(header) as (place, heading)"
    )
    return cells.select(
        "edition",
        "page",
        "grid_id",
        "row_no",
        F.expr("place + 1 as column_no"),
        "heading",
        clean_name(F.get("entry", "place")).alias("value"),
    )


def ranking_entries(grids: DataFrame, pages: PageRanges = RANKING_PAGES) -> DataFrame:
    """Return the cleaned metro name and rank of each ranking table row, skipping legends."""
    is_ranking = (F.get("header", 0) == "") & F.get("header", 1).isin(*RANK_HEADINGS)
    rows = grid_rows(grids, pages).filter(is_ranking)
    return rows.select(
        "edition",
        "grid_id",
        "row_no",
        clean_name(F.get("entry", 0)).alias("metro_name"),
        cast_if_matches(clean_name(F.get("entry", 1)), "[0-9]{1,9}", "int").alias(
            "overall_rank"
        ),
    )
