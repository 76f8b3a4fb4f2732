"""Identify and classify geographies, series and files. Codes are strings to keep leading zeros."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from metrogauge.functions import ColumnOrName, as_column
from metrogauge.functions.numbers import matches

# Minimum populations for the MEDIUM and LARGE metro size classes.
MEDIUM_SIZE_THRESHOLD = 500_000
LARGE_SIZE_THRESHOLD = 1_000_000

# National geography code, and the area code for the part of a state outside its defined areas.
NATION = "00"
REST_OF_STATE = "99999"
ALL_INDUSTRIES = "00"

# County series id format: <prefix><county code><measure suffix>.
SERIES_PREFIX = "ENU"
EMPLOYMENT = "10010"
WAGES = "50010"

# File name markers for derived or national files stored alongside the source extracts.
WORKING_COPY_MARKER = "YF"
WORKING_COPY_PREFIXES = ("QWI_USA", "QWI_AllStates", "USA")


def area_code(geography: ColumnOrName = "geography") -> Column:
    """Extract the area code (last five characters), even if the state lost its leading zero."""
    return F.right(geography, F.lit(5))


def state_code(geography: ColumnOrName = "geography") -> Column:
    """Extract the state code (first two characters). Only valid when :func:`has_state` is true."""
    return F.left(geography, F.lit(2))


def has_state(geography: ColumnOrName = "geography") -> Column:
    """Return whether a geography code has all seven characters, including the state prefix."""
    return F.length(geography) == 7


def size_class(population: ColumnOrName) -> Column:
    """Classify a population as SMALL, MEDIUM or LARGE. Null is classified as LARGE."""
    population = as_column(population)
    return (
        F.when(population < MEDIUM_SIZE_THRESHOLD, "SMALL")
        .when(population < LARGE_SIZE_THRESHOLD, "MEDIUM")
        .otherwise("LARGE")
    )


def county_code(fips: ColumnOrName) -> Column:
    """Normalize a FIPS code, zero-padding to at least five digits; null unless it is all digits."""
    fips = as_column(fips).cast("string")
    digits = F.regexp_replace(fips, r"\A0+", "")
    padded = F.lpad(digits, F.greatest(F.length(digits), F.lit(5)), "0")
    return F.when(matches(fips, "[0-9]+"), padded)


def series_id(county: ColumnOrName, measure: str) -> Column:
    """Build the id of a county's :data:`EMPLOYMENT` or :data:`WAGES` series."""
    return F.concat(F.lit(SERIES_PREFIX), county, F.lit(measure))


def measures(series: ColumnOrName, measure: str) -> Column:
    """Return whether a series id belongs to ``measure``."""
    return as_column(series).like(f"{SERIES_PREFIX}%{measure}")


def series_county(series: ColumnOrName) -> Column:
    """Extract the county code from a series id."""
    length = F.length(series) - (len(SERIES_PREFIX) + len(EMPLOYMENT))
    return F.substring(series, len(SERIES_PREFIX) + 1, length)


def is_extract_file(file_name: ColumnOrName = "file_name") -> Column:
    """Return whether a file is a source extract, not a backup, working copy or national summary."""
    name = as_column(file_name)
    is_extract = name.endswith(".csv") & ~name.contains(WORKING_COPY_MARKER)
    for prefix in WORKING_COPY_PREFIXES:
        is_extract &= ~name.startswith(prefix)
    return is_extract
