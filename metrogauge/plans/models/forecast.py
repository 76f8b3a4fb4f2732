"""Forecast county employment one year ahead.

Each month is forecast as the same month of the previous year, which accounts for seasonality,
times a growth factor fitted on two features:

* ``drift``: the county's mean year-over-year growth to date;
* ``momentum``: its employment growth from that month to December, minus the prior years' median.

Each calendar month of the training data has its own intercept, so a shock common to all counties
does not affect the coefficients.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrogauge.catalog import job
from metrogauge.functions.numbers import clamp, or_zero
from metrogauge.operators.regression import cross_products, linear_combination
from metrogauge.operators.staging import checkpoint
from metrogauge.plans.counties.observations import first_values, monthly_jobs
from metrogauge.sources.responses import read_series, flatten_series_responses

_FEATURES = ("drift", "momentum")
_PENALTY = 0.01


def _median(array_col: str) -> Column:
    """Return the median of a sorted array column, or null if the array is empty."""
    size = f"size({array_col})"
    return F.expr(
        f"(get({array_col}, int(({size} - 1) / 2)) + get({array_col}, int({size} / 2))) / 2"
    )


def _build_forecast_origins(months: DataFrame, max_growth: float) -> DataFrame:
    """Build one forecast origin per series and month: year-end features and next year's value."""
    # All windows reuse one shuffle by series; a series has one row per calendar month.
    levels = months.repartition("series_id").selectExpr(
        "*", "month(month_start) as month", "log1p(greatest(jobs, 0)) as level"
    )
    year_window = Window.partitionBy("series_id", "year")
    month_window = Window.partitionBy("series_id", "month").orderBy("year")
    december_level = F.max(F.expr("if(month = 12, level, null)")).over(year_window)
    year_end_changes = levels.withColumns(
        {
            "rise": december_level - F.col("level"),
            "months": F.count("*").over(year_window),
        }
    )
    prior_years_window = month_window.rowsBetween(Window.unboundedPreceding, -1)
    year_over_year = year_end_changes.withColumns(
        {
            "usual_rises": F.sort_array(
                F.collect_list("rise").over(prior_years_window)
            ),
            "growth": F.col("level")
            - F.max("level").over(month_window.rangeBetween(-1, -1)),
            "next_jobs": F.max("jobs").over(month_window.rangeBetween(1, 1)),
        }
    )
    expanding_window = Window.partitionBy("series_id").orderBy("year")
    features = {
        "momentum": F.col("rise") - _median("usual_rises"),
        "drift": F.avg(clamp(F.col("growth"), -max_growth, max_growth)).over(
            expanding_window
        ),
    }
    clamped = [
        clamp(or_zero(name), -max_growth, max_growth).alias(name) for name in features
    ]
    return year_over_year.withColumns(features).select(
        *levels.columns, "months", "next_jobs", *clamped
    )


@job
def county_employment_forecast(
    spark: SparkSession, input_dir: str, *, year: int = 2022, max_growth: float = 0.25
) -> DataFrame:
    """Forecast each month of ``year`` for counties with complete data for the previous year.

    The model uses no data from ``year`` or later; the ``actual`` value is included where available.

    Args:
        max_growth: Absolute limit on yearly changes in log(1 + jobs). Features and training
            targets are clamped to it so that bad values cannot distort the model.
    """
    observations = flatten_series_responses(read_series(spark, input_dir)).filter(
        f"year <= {int(year)}"
    )
    months = monthly_jobs(first_values(observations))
    origins = checkpoint(
        _build_forecast_origins(months, max_growth).filter(f"year < {year}")
    )

    target = F.expr("log1p(greatest(next_jobs, 0)) - level")
    training_data = origins.filter(
        f"year < {year - 1} and next_jobs is not null"
    ).withColumn("outcome", clamp(target, -max_growth, max_growth))
    fit = cross_products(training_data, _FEATURES, "outcome", centre_by=["month_start"])

    predicted = F.greatest(
        F.expm1(F.col("level") + linear_combination(fit.ridge(_PENALTY))), F.lit(0.0)
    )
    return origins.filter(f"year = {year - 1} and months = 12").select(
        "series_id",
        F.add_months("month_start", 12).alias("month_start"),
        F.col("jobs").alias("year_before"),
        F.col("next_jobs").alias("actual"),
        predicted.alias("predicted"),
    )
