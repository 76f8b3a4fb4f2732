"""Month, quarter and timestamp helpers, independent of the session time zone and locale."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from metrogauge.functions import ColumnOrName, as_column

# Period names as published by the county statistics service.
MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
ANNUAL = "Annual"

QUARTERS = (1, 2, 3, 4)
FULL_YEAR_MASK = 0b1111


def month_number(period_name: ColumnOrName) -> Column:
    """Convert an English month name to 1-12; null unless the name matches exactly."""
    position = F.array_position(
        F.split(F.lit(" ".join(MONTHS)), " "), as_column(period_name)
    )
    return F.nullifzero(position).cast("int")


def month_start(year: ColumnOrName, period_name: ColumnOrName) -> Column:
    """Return the first day of the month, or null if the period is not a month."""
    return F.make_date(year, month_number(period_name), F.lit(1))


def period_label(year: ColumnOrName, period_name: ColumnOrName) -> Column:
    """Format a label such as ``2021-March`` or ``2021-Annual``; null if either input is null."""
    return F.concat(year, F.lit("-"), period_name)


def report_periods(
    years: Iterable[int], open_year: int | None
) -> list[tuple[int, str]]:
    """List months chronologically, with an annual period after each year except ``open_year``."""
    return [
        (year, period)
        for year in sorted(years)
        for period in (MONTHS if year == open_year else (*MONTHS, ANNUAL))
    ]


def quarter_label(
    year: ColumnOrName = "year", quarter: ColumnOrName = "quarter"
) -> Column:
    """Format a year and quarter as a label such as ``2021.3``."""
    return F.concat(year, F.lit("."), quarter)


def quarter_spine(first_year: ColumnOrName, last_year: ColumnOrName) -> Column:
    """Return the ordered quarter labels for an inclusive year range; empty for an empty range."""
    first = as_column(first_year)
    last = as_column(last_year)
    quarters = F.lit(list(QUARTERS))
    labels = F.transform(
        F.sequence(first, last),
        lambda year: F.transform(
            quarters, lambda quarter: quarter_label(year, quarter)
        ),
    )
    return F.when(first <= last, F.flatten(labels)).otherwise(F.array())


def quarter_bit(quarter: ColumnOrName = "quarter") -> Column:
    """Map each valid quarter to a bit, so ``bit_or`` over a full year is :data:`FULL_YEAR_MASK`."""
    bits = F.lit([1 << (number - 1) for number in QUARTERS])
    return F.coalesce(F.get(bits, as_column(quarter) - 1), F.lit(0))


def utc_year(timestamp: ColumnOrName) -> Column:
    """Extract the calendar year of a timestamp in UTC."""
    return F.year(
        F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86_400).cast("int"))
    )


def after_utc_year(timestamp: ColumnOrName, year: int) -> Column:
    """Return whether :func:`utc_year` exceeds ``year``. Supports Parquet predicate pushdown."""
    return as_column(timestamp) >= datetime(year + 1, 1, 1, tzinfo=timezone.utc)


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / 3600) * 3600)
