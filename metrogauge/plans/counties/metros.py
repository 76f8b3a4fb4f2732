"""County employment and pay rolled up to metros."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogauge.catalog import job
from metrogauge.functions.codes import series_county
from metrogauge.functions.numbers import deterministic_mean, deterministic_sum
from metrogauge.operators.reshape import pivot_strict
from metrogauge.operators.skew import skew_safe_join
from metrogauge.operators.staging import checkpoint
from metrogauge.operators.timeseries import with_year_before
from metrogauge.plans.areas.population import area_counties, metro_populations
from metrogauge.plans.counties.observations import (
    CLOSED_YEARS,
    compute_annual_values,
    first_values,
    monthly_jobs,
)
from metrogauge.sources.responses import read_series, flatten_series_responses
from metrogauge.sources.tables import read_table


def _filter_closed_years(values_df: DataFrame) -> DataFrame:
    return values_df.filter(F.col("year").between(CLOSED_YEARS[0], CLOSED_YEARS[-1]))


def _aggregate_by_metro(
    county_years_df: DataFrame, population_df: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Aggregate county-year rows by metro and year, adding a ``counties`` count."""
    joined_df = skew_safe_join(
        area_counties(population_df), checkpoint(county_years_df), "county"
    )
    areas_df = joined_df.groupBy("cbsa_code", "year").agg(
        F.count("*").alias("counties"), *agg_exprs
    )
    return areas_df.join(metro_populations(population_df), "cbsa_code", "left_semi")


def employment_growth(values_df: DataFrame, population_df: DataFrame) -> DataFrame:
    """Compute employment per metro and closed year from ``first_values`` output.

    Year-over-year growth includes only counties reported in both years.
    """
    county_years_df = (
        monthly_jobs(_filter_closed_years(values_df))
        .groupBy(series_county("series_id").alias("county"), "year")
        .agg(deterministic_mean("jobs").alias("jobs"))
    )
    comparable_jobs = deterministic_sum(F.expr("if(earlier is null, null, jobs)"))
    return _aggregate_by_metro(
        with_year_before(county_years_df, "jobs", "earlier", ["county"]),
        population_df,
        deterministic_sum("jobs").alias("jobs"),
        (F.try_divide(comparable_jobs, deterministic_sum("earlier")) - 1).alias(
            "growth"
        ),
    )


def average_pay(
    values_df: DataFrame, counties_df: DataFrame, population_df: DataFrame
) -> DataFrame:
    """Compute pay per job and its annual growth by metro and closed year from ``first_values``."""
    annual_df = compute_annual_values(_filter_closed_years(values_df), counties_df)
    measure_columns = {"jobs": "employment", "pay": "wages"}
    pivoted_df = pivot_strict(
        annual_df, ["county", "year"], "measure", measure_columns, "annual"
    )
    metros_df = _aggregate_by_metro(
        pivoted_df.filter("jobs > 0 and pay > 0"),
        population_df,
        F.try_divide(
            deterministic_sum(F.expr("pay * jobs")), deterministic_sum("jobs")
        ).alias("avg_pay"),
    )
    lagged_df = with_year_before(metros_df, "avg_pay", "earlier", ["cbsa_code"])
    return lagged_df.selectExpr(
        *metros_df.columns, "try_divide(avg_pay, earlier) - 1 as pay_growth"
    )


@job
def metro_employment_growth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute annual metro employment and its growth across counties reported in both years.

    This prevents changes in county coverage from being counted as changes in employment.
    """
    values_df = first_values(flatten_series_responses(read_series(spark, input_dir)))
    return employment_growth(values_df, read_table(spark, input_dir, "area_population"))


@job
def metro_average_pay(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each metro's average annual pay per job, weighted by county employment."""
    return average_pay(
        first_values(flatten_series_responses(read_series(spark, input_dir))),
        read_table(spark, input_dir, "county_list"),
        read_table(spark, input_dir, "area_population"),
    )
