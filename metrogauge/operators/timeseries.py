"""Year-over-year comparison, compounding and as-of lookups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrogauge.functions.numbers import or_zero, truncate
from metrogauge.operators.skew import skew_safe_join
from metrogauge.operators.staging import checkpoint


def with_previous(
    df: DataFrame, columns: Mapping[str, str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add lag columns, given as ``{new name: source column}``, ignoring gaps between years.

    ``df`` must have one row per key and ``year``, which bounds each window partition by the
    number of years. Without keys, the entire DataFrame is aggregated into one small array.
    """
    if not keys:
        row = F.struct("year", *df.drop("year").columns)
        history_df = df.select(F.sort_array(F.collect_list(row)).alias("_years"))
        lag_exprs = (
            f"get(_years, pos - 1).{value} as {name}" for name, value in columns.items()
        )
        return history_df.selectExpr("_years", "posexplode(_years)").selectExpr(
            "col.*", *lag_exprs
        )
    window = Window.partitionBy(*keys).orderBy("year")
    return df.withColumns(
        {name: F.lag(value).over(window) for name, value in columns.items()}
    )


def with_year_before(
    df: DataFrame, value: str, output_col: str, keys: Sequence[str]
) -> DataFrame:
    """Like :func:`with_previous`, but null unless the previous row is exactly one year earlier."""
    prior_year_window = Window.partitionBy(*keys).orderBy("year").rangeBetween(-1, -1)
    return df.withColumn(output_col, F.max(value).over(prior_year_window))


def compound(value: Column, rates: Column) -> Column:
    """Compound a value by an array of growth rates, treating null rates as zero.

    The fold starts from the value and applies the rates in order, because floating-point
    rounding can change the result if it is later truncated.
    """
    return F.aggregate(
        rates, value.cast("double"), lambda acc, rate: acc * (or_zero(rate) + 1)
    )


def collect_yearly_trend(trend_df: DataFrame) -> Column:
    """Return a scalar subquery that collects one ``trend`` per ``year`` into a sorted array."""
    for required_col in ("year", "trend"):
        if required_col not in trend_df.columns:
            raise ValueError(f"the trend table has no {required_col!r} column")
    return trend_df.select(
        F.sort_array(F.collect_list(F.struct("year", "trend")))
    ).scalar()


def carry_forward(
    df: DataFrame,
    trend_df: DataFrame,
    value: str,
    year: str,
    *,
    exempt: Column | None = None,
    include_start: bool = True,
    whole: bool = True,
) -> DataFrame:
    """Extrapolate values to the last trend year and record the year reached in ``carried_to``.

    Args:
        trend_df: One row per ``year`` with its fractional growth rate in ``trend``. Missing
            years are skipped; rows with no applicable trend years are left unchanged.
        exempt: Condition matching rows to leave unchanged.
        include_start: Also apply the growth rate of the row's own year.
        whole: Truncate extrapolated values toward zero.
    """
    first_year = F.col(year) + (0 if include_start else 1)
    steps = F.filter("_calendar", lambda step: step["year"] >= first_year)
    should_carry = F.size("_steps") > 0
    if exempt is not None:
        should_carry &= ~exempt
    compounded = compound(F.col(value), F.col("_steps.trend"))
    updates = {
        value: F.when(
            should_carry, truncate(compounded) if whole else compounded
        ).otherwise(F.col(value)),
        "carried_to": F.when(should_carry, F.array_max("_steps.year")).otherwise(
            F.col(year)
        ),
    }
    steps_df = df.withColumn("_calendar", collect_yearly_trend(trend_df)).withColumn(
        "_steps", steps
    )
    return steps_df.withColumns(updates).drop("_calendar", "_steps")


def prior_by_lookup(
    df: DataFrame, keys: Sequence[str], order_col: str, value: str
) -> DataFrame:
    """Perform an as-of self-join for keys with many rows per year.

    Adds a ``prior`` struct with the ``year``, ``order_col`` and ``value`` of the key's first row
    in its most recent earlier year, or null if there is none. Null keys never match. The lookup
    table has one row per key and year, so ``df`` is not shuffled if that table can be broadcast.
    """
    first_rows_df = (
        df.dropna(subset=list(keys))
        .groupBy(*keys, "year")
        .agg(F.min(order_col).alias(order_col), F.min_by(value, order_col).alias(value))
        .select(*keys, "year", F.struct("year", order_col, value).alias("_first"))
    )
    lookup_df = with_previous(first_rows_df, {"prior": "_first"}, keys).filter(
        "prior is not null"
    )
    return skew_safe_join(
        df, checkpoint(lookup_df.drop("_first")), [*keys, "year"], "left"
    )


def prior_by_window(
    df: DataFrame, keys: Sequence[str], order_col: str, value: str
) -> DataFrame:
    """Compute the same result as :func:`prior_by_lookup` for keys with about one row per year.

    The lookup table would be as large as ``df``, so this uses a window with a single shuffle.
    All rows for a key go to one task; use :func:`prior_by_lookup` for potentially skewed keys.
    """
    prior_years_window = (
        Window.partitionBy(*keys)
        .orderBy("year")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    sort_key = F.struct("year", F.bitwise_not(order_col))
    prior = F.max_by(F.struct("year", order_col, value), sort_key).over(
        prior_years_window
    )
    has_key = F.expr(" and ".join(f"{key} is not null" for key in keys))
    return df.withColumn("prior", F.when(has_key, prior))
