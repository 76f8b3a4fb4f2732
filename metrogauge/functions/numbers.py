"""Strict number parsing and safe arithmetic that returns null instead of an error or infinity."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from metrogauge.functions import ColumnOrName, as_column


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the whole string matches. Unlike ``$``, do not ignore a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    """Cast a string to ``data_type`` if it fully matches ``pattern``, otherwise return null."""
    text = as_column(text)
    return F.when(matches(text, pattern), text).cast(data_type)


def to_number(text: ColumnOrName) -> Column:
    """Trim spaces and parse a plain decimal. ``-``, ``NaN`` and ``1,234`` become null."""
    return cast_if_matches(F.trim(text), r"-?[0-9]+(\.[0-9]+)?", "double")


def to_year(text: ColumnOrName) -> Column:
    """Parse a year as an integer; null unless the string is exactly four digits."""
    return cast_if_matches(text, "[0-9]{4}", "int")


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def row_sum(*values: ColumnOrName) -> Column:
    """Sum columns row-wise, treating nulls as 0."""
    return reduce(operator.add, map(or_zero, values))


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``100 * part / whole``, or null if ``whole`` is zero."""
    return F.try_divide(as_column(part) * 100.0, whole)


def growth(current: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Return the growth rate ``(current - earlier) / earlier``, or null if ``earlier`` is zero."""
    return F.try_divide(F.try_subtract(current, earlier), earlier)


def truncate(value: Column) -> Column:
    """Truncate toward zero, preserving the data type."""
    return value - value % 1


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows that satisfy ``where``; 0 if there are no non-null values."""
    return or_zero(F.sum(value if where is None else F.when(where, as_column(value))))


def deterministic_sum(value: ColumnOrName) -> Column:
    """Aggregate doubles into a sum that does not depend on row order.

    Summing in fixed point (18 decimal places) makes reports exactly reproducible across runs. Sums
    that would overflow fall back to floating point.
    """
    decimal_value = as_column(value).try_cast("decimal(38,18)")
    exact_sum = F.when(
        F.max(F.abs(value)) < 1e19, F.try_sum(decimal_value).cast("double")
    )
    return F.coalesce(exact_sum, F.sum(value))


def deterministic_mean(value: ColumnOrName) -> Column:
    """Average a group's non-null values, using :func:`deterministic_sum` for reproducibility."""
    return F.try_divide(deterministic_sum(value), F.count(value))


def null_propagating_sum(value: ColumnOrName) -> Column:
    """Sum a group's values, returning null if any of them is null."""
    return F.when(F.every(F.isnotnull(value)), deterministic_sum(value))


def sample_stddev(value: ColumnOrName) -> Column:
    """Return a group's sample standard deviation; null if constant, to avoid rounding noise."""
    return F.when(F.min(value) < F.max(value), F.stddev_samp(value))
