"""Keys, deduplication and shared helpers for workforce panel cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrogauge.functions.labels import ALL_AGES, YOUNG_AGES, firm_age_is
from metrogauge.functions.numbers import percent, total
from metrogauge.operators.ordering import last_per_key
from metrogauge.operators.reshape import project
from metrogauge.sources.outputs import OutputFolder
from metrogauge.sources.tables import EXTRACT_HEADINGS

CELL_KEY = (
    "geography",
    "industry",
    "year",
    "quarter",
    "firmage_label",
    "education_label",
)
CELL_SCHEMA = (
    "geography string, industry string, year int, quarter int, firmage_label string,"
    " education_label string"
)
# Cells are released, revised and delivered in blocks keyed by these columns.
CELL_BLOCK = ("geography", "industry", "year")
RELEASE_ORDER = ("released_at", "row_id")
EXTRACT_COLUMNS = tuple(EXTRACT_HEADINGS.values())

_MAX_PUSHDOWN_VALUES = 100_000


def current_cells(
    panel: DataFrame,
    value_cols: Sequence[str] = ("emp",),
    tallies: DataFrame | None = None,
) -> DataFrame:
    """Return the latest row for each cell, dropping superseded revisions and duplicates."""
    return last_per_key(panel, CELL_KEY, RELEASE_ORDER, value_cols, CELL_BLOCK, tallies)


def filter_with_pushdown(panel: DataFrame, filter_keys: DataFrame) -> DataFrame:
    """Filter the panel with an ``IN`` predicate for each column of ``filter_keys``, such as year.

    Literal values can be pushed down so the scan skips files and row groups. This is only an
    optimization for a subsequent join, so no filter is applied if there are too many values.
    """
    values_by_column = (
        filter_keys.distinct().limit(_MAX_PUSHDOWN_VALUES + 1).toArrow().to_pydict()
    )
    for column, values in values_by_column.items():
        if len(values) <= _MAX_PUSHDOWN_VALUES:
            panel = panel.filter(F.col(column).isin(sorted(set(values) - {None})))
    return panel


def employment_by_age(value_col: str = "emp") -> list[Column]:
    """Return the ``young_emp`` and ``all_emp`` aggregates, treating suppressed values as 0."""
    return [
        total(value_col, firm_age_is(*YOUNG_AGES)).alias("young_emp"),
        total(value_col, firm_age_is(ALL_AGES)).alias("all_emp"),
    ]


def with_young_share(totals: DataFrame) -> DataFrame:
    """Add ``yf_emp_share``, in percent, to the totals from :func:`employment_by_age`."""
    return totals.withColumn("yf_emp_share", percent("young_emp", "all_emp"))


def with_published_headings(panel: DataFrame) -> DataFrame:
    """Select the extract columns and rename them to their published headings."""
    return project(
        panel, {column: heading for heading, column in EXTRACT_HEADINGS.items()}
    )


def write_yearly_extracts(output: OutputFolder, name: str, panel: DataFrame) -> None:
    """Write panel rows as CSV in the published format, partitioned by year."""
    extracts = with_published_headings(panel).withColumn("extract_year", F.col("year"))
    output.write_csv(name, extracts, split_by=["extract_year"])
