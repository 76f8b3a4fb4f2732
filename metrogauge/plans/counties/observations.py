"""County series in long format: observations, missing data and revisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrogauge.catalog import job
from metrogauge.functions.codes import (
    EMPLOYMENT,
    WAGES,
    county_code,
    measures,
    series_id,
)
from metrogauge.functions.numbers import (
    growth,
    percent,
    null_propagating_sum,
    to_number,
)
from metrogauge.functions.periods import ANNUAL, MONTHS, month_start
from metrogauge.operators.ordering import first_per_key, with_row_number
from metrogauge.operators.staging import checkpoint
from metrogauge.sources.outputs import OutputFolder
from metrogauge.sources.responses import read_series, flatten_series_responses
from metrogauge.sources.tables import read_table

# Years requested from the API. Data for the open year is still being published.
CLOSED_YEARS = range(2017, 2023)
OPEN_YEAR = 2023

# API limit on the number of series per request.
SERIES_PER_REQUEST = 50

PERIOD_KEY = ("series_id", "year", "period_name")
STORAGE_ORDER = ("response_id", "series_no", "item_no")


def series_requests(counties_df: DataFrame) -> DataFrame:
    """Return the employment and wage ``series_id`` and ``measure`` per distinct valid county."""
    county_codes_df = (
        counties_df.select(county_code("fips").alias("county")).dropna().distinct()
    )
    stacked_series = F.stack(
        F.lit(2),
        *(series_id("county", EMPLOYMENT), F.lit("employment")),
        *(series_id("county", WAGES), F.lit("wages")),
    )
    return county_codes_df.select(
        stacked_series.alias("series_id", "measure"), "county"
    )


def first_values(observations_df: DataFrame) -> DataFrame:
    """Deduplicate by series and period, keeping the first stored value as text and as a number.

    Employment series keep only monthly periods; wage series keep all periods.
    """
    is_month = F.col("period_name").isin(*MONTHS)
    is_supported = measures("series_id", WAGES) | (
        measures("series_id", EMPLOYMENT) & is_month
    )
    filtered_df = observations_df.filter(is_supported).dropna(
        subset=[*PERIOD_KEY, "value_text"]
    )
    deduplicated_df = first_per_key(
        filtered_df, PERIOD_KEY, STORAGE_ORDER, ["value_text"]
    )
    return deduplicated_df.select(
        *PERIOD_KEY, "value_text", to_number("value_text").alias("value")
    )


def monthly_jobs(values_df: DataFrame) -> DataFrame:
    """Select numeric employment values from :func:`first_values` output and add ``month_start``."""
    employment_df = values_df.filter(
        measures("series_id", EMPLOYMENT) & F.isnotnull("value")
    )
    return employment_df.select(
        "series_id",
        "year",
        month_start("year", "period_name").alias("month_start"),
        F.col("value").alias("jobs"),
    )


def annual_value() -> Column:
    """Aggregate one series and year: the sum for wages, or the sum divided by 12 for employment.

    A missing month counts as 0, while a non-numeric value makes the annual result null.
    """
    divisor = F.when(measures("series_id", EMPLOYMENT), len(MONTHS)).otherwise(1)
    return (null_propagating_sum("value") / divisor).alias("annual")


def compute_annual_values(values_df: DataFrame, counties_df: DataFrame) -> DataFrame:
    """Compute :func:`annual_value` per requested series and year from :func:`first_values`."""
    annual_df = values_df.groupBy("series_id", "year").agg(annual_value())
    return series_requests(counties_df).join(annual_df, "series_id")


@job
def requested_series(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the employment and wage series to fetch for the county list."""
    return series_requests(read_table(spark, input_dir, "county_list"))


@job
def series_observations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all stored county observations to a typed table, and quarantine invalid responses."""
    observations_df = flatten_series_responses(read_series(spark, input_dir))
    observations_df = observations_df.filter(
        "item_no is not null or problem is not null"
    )
    output = OutputFolder(spark, output_dir)
    valid_df, _ = output.write_screened(
        "series_observations", observations_df, F.isnotnull("problem")
    )
    return valid_df.drop("fetched_at", "problem")


@job
def county_annual_figures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the annual values of both county reports in long format for downstream joins."""
    observations_df = flatten_series_responses(read_series(spark, input_dir))
    values_df = first_values(
        observations_df.filter(F.col("year").between(CLOSED_YEARS[0], OPEN_YEAR))
    )
    return compute_annual_values(values_df, read_table(spark, input_dir, "county_list"))


@job
def missing_series(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find series to refetch: those that are ``absent``, ``empty`` or have closed-year ``gaps``."""
    observations_df = flatten_series_responses(read_series(spark, input_dir)).filter(
        "series_id is not null"
    )
    period = F.col("period_name")
    is_wages = measures("series_id", WAGES)
    is_expected_period = F.when(is_wages, period == ANNUAL).otherwise(
        period.isin(*MONTHS)
    )
    is_populated = (
        is_expected_period & F.col("year").isin(*CLOSED_YEARS) & F.isnotnull("value")
    )
    counts_df = observations_df.groupBy("series_id").agg(
        F.count("item_no").alias("observations"),
        F.count_distinct(F.when(is_populated, F.col("period_label"))).alias("filled"),
    )
    coverage_df = requested_series(spark, input_dir).join(
        counts_df, "series_id", "left"
    )
    return coverage_df.selectExpr(
        "series_id",
        "measure",
        "case when observations is null then 'absent' when observations = 0 then 'empty'"
        " else 'gaps' end as problem",
        f"int(if(measure = 'wages', 1, {len(MONTHS)}) * {len(CLOSED_YEARS)} - coalesce(filled, 0))"
        " as missing_periods",
    ).filter("missing_periods > 0")


@job
def series_refetch_plan(
    spark: SparkSession, input_dir: str, *, batch_size: int = SERIES_PER_REQUEST
) -> DataFrame:
    """Batch the missing series into as few API requests as possible, each with a JSON body.

    The caller must add a registration key before sending the requests.
    """
    missing_df = checkpoint(missing_series(spark, input_dir).select("series_id"))
    request_no = F.expr(f"(position - 1) div {int(batch_size)} + 1 as request_no")
    requests_df = (
        with_row_number(missing_df, ["series_id"])
        .groupBy(request_no)
        .agg(F.sort_array(F.collect_list("series_id")).alias("series_ids"))
    )
    body_expr = f"""to_json(named_struct(
        'seriesid', series_ids, 'startyear', '{CLOSED_YEARS[0]}', 'endyear', '{OPEN_YEAR}'
    ))"""
    return requests_df.withColumn("body", F.expr(body_expr))


@job
def series_revisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return county values revised between the first and latest fetch, with the percent change."""
    observations_df = flatten_series_responses(read_series(spark, input_dir)).dropna(
        subset=[*PERIOD_KEY, "value"]
    )
    fetch_order = F.struct("fetched_at", *STORAGE_ORDER)
    distinct_values_df = observations_df.groupBy(*PERIOD_KEY, "value").agg(
        F.min(fetch_order).alias("first_fetch"), F.max(fetch_order).alias("last_fetch")
    )
    periods_df = distinct_values_df.groupBy(*PERIOD_KEY).agg(
        F.min_by("value", "first_fetch").alias("initial_value"),
        F.max_by("value", "last_fetch").alias("latest_value"),
        F.expr("int(count(*)) as distinct_values"),
        F.max("last_fetch.fetched_at").alias("revised_at"),
    )
    revision_pct = percent(F.expr("latest_value - initial_value"), "initial_value")
    return periods_df.filter("initial_value != latest_value").withColumn(
        "revision_pct", revision_pct
    )


@job
def county_monthly_momentum(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute monthly county employment, year-over-year growth and a trailing 12-month average.

    Both metrics use range windows, so a missing month yields null instead of shifting the window.
    """
    monthly_df = monthly_jobs(
        first_values(flatten_series_responses(read_series(spark, input_dir)))
    )
    window = Window.partitionBy("series_id").orderBy("month_index")
    prior_year_window = window.rangeBetween(-12, -12)
    trailing_window = window.rangeBetween(-11, 0)
    trailing_avg = F.when(
        F.count("jobs").over(trailing_window) == 12, F.avg("jobs").over(trailing_window)
    )
    return monthly_df.withColumn(
        "month_index", F.expr("year * 12 + month(month_start)")
    ).select(
        "series_id",
        "month_start",
        "jobs",
        growth("jobs", F.max("jobs").over(prior_year_window)).alias("yoy_growth"),
        trailing_avg.alias("trailing_avg"),
    )
