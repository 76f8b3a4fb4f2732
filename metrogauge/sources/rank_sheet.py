"""Read the manually maintained rank sheet."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from metrogauge.sources.csv_files import CsvFiles
from metrogauge.sources.tables import (
    NAME_HEADING,
    TableSpec,
    accepted_rows,
    find_table,
    read_table,
    validate_csv,
)


def rank_columns(sheet: DataFrame) -> list[str]:
    """Return the names of a DataFrame's ``rank_<edition>`` columns."""
    return [name for name in sheet.columns if name.startswith("rank_")]


def sheet_headings(sheet: DataFrame) -> dict[str, str]:
    """Map the name and rank columns to their headings in an exported sheet."""
    rank_headings = {
        name: f"{name.removeprefix('rank_')}Rank" for name in rank_columns(sheet)
    }
    return {"metro_name": NAME_HEADING, **rank_headings}


def read_rank_sheet(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read ``rank_sheet`` from a table, or from a CSV with any edition columns, e.g. ``2019Rank``.

    If a file has several columns for one edition, the first non-null value is used.
    """
    path = find_table(spark, input_dir, "rank_sheet")
    if path is None or not path.endswith(".csv"):
        return read_table(spark, input_dir, "rank_sheet")
    files = CsvFiles(spark, path)
    rank_mapping = {
        heading: "rank_" + re.sub(r"rank|_c\d+_*$|[^a-z0-9]", "", heading.lower())
        for heading in files.headings("(?i)rank")
    }
    if not rank_mapping:
        raise ValueError(f"{path} has no rank column")
    rank_ddl = "".join(f", {name} int" for name in dict.fromkeys(rank_mapping.values()))
    spec = TableSpec(
        f"row_id bigint, metro_name string{rank_ddl}",
        {NAME_HEADING: "metro_name", **rank_mapping},
        required=("metro_name",),
    )
    return accepted_rows(validate_csv(files, spec))
