"""Wide-format county reports. Data stays in long format until the final pivot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogauge.catalog import job
from metrogauge.functions import quoted
from metrogauge.functions.codes import EMPLOYMENT, WAGES, measures
from metrogauge.functions.numbers import to_number
from metrogauge.functions.periods import ANNUAL, MONTHS, report_periods
from metrogauge.operators.reshape import columns_containing
from metrogauge.operators.staging import checkpoint, run_concurrently, stage_to_parquet
from metrogauge.plans.counties.observations import (
    CLOSED_YEARS,
    OPEN_YEAR,
    annual_value,
    first_values,
    requested_series,
)
from metrogauge.sources.outputs import OutputFolder
from metrogauge.sources.responses import (
    get_response_errors,
    read_series,
    flatten_series_responses,
)

REPORT_YEARS = range(CLOSED_YEARS[0], OPEN_YEAR + 1)

_REPORT_NAMES = {EMPLOYMENT: "county_employment_report", WAGES: "county_wage_report"}

Periods = Sequence[tuple[int, str]]


def wide_report(values_df: DataFrame, periods: Periods) -> DataFrame:
    """Pivot to one row per series and one column per period (``2021-March``, ``2021-Annual``).

    Monthly columns keep the raw text and annual columns are numeric. Missing periods default to 0.
    """
    years = sorted({year for year, _ in periods})
    month_exprs = [
        f"ifnull(max(value_text) filter (where period_name = '{month}'), '0')"
        for month in MONTHS
    ]
    default_expr = "struct(0D as annual, array_repeat('0', 12) as months)"
    year_exprs = [
        f"ifnull(max(struct(annual, months)) filter (where year = {year}), {default_expr}) as of_{year}"
        for year in years
    ]
    # The input is already deduplicated, so each series has at most one row per period and fits
    # in a single task. Both aggregations reuse the same sort.
    by_year_df = (
        values_df.filter(F.col("year").isin(years))
        .repartition("series_id")
        .groupBy("series_id", "year")
        .agg(annual_value(), F.array(*map(F.expr, month_exprs)).alias("months"))
        .groupBy("series_id")
        .agg(*map(F.expr, year_exprs))
    )
    field_paths = {ANNUAL: "annual"} | {
        month: f"months[{i}]" for i, month in enumerate(MONTHS)
    }
    select_exprs = (
        f"of_{year}.{field_paths[period]} as `{year}-{period}`"
        for year, period in periods
    )
    return by_year_df.selectExpr("series_id", *select_exprs)


def _read_measure(spark: SparkSession, input_dir: str, measure: str) -> DataFrame:
    """Filter the responses' series to one measure and stage the result to avoid reparsing."""
    matching_series = F.filter(
        "series", lambda entry: measures(entry["seriesID"], measure)
    )
    return stage_to_parquet(
        read_series(spark, input_dir).withColumn("series", matching_series),
        measured=False,
    )


def _write_report(
    responses_df: DataFrame,
    input_dir: str,
    output: OutputFolder,
    measure: str,
    periods: Periods,
) -> DataFrame:
    spark = output.spark
    report_name = _REPORT_NAMES[measure]

    def write() -> DataFrame:
        values_df = first_values(
            flatten_series_responses(responses_df).filter(
                measures("series_id", measure)
            )
        )
        requested_df = requested_series(spark, input_dir)
        report_df = wide_report(values_df, periods).join(
            requested_df, "series_id", "left_semi"
        )
        report_df = checkpoint(report_df, measured=False)
        output.write_csv(report_name, report_df.orderBy("series_id"))
        return report_df.toDF(*map(_column_name, report_df.columns))

    return run_concurrently(
        spark,
        write,
        lambda: output.report_problems(report_name, get_response_errors(responses_df)),
    )[0]


def write_employment_report(
    responses_df: DataFrame,
    input_dir: str,
    output: OutputFolder,
    years: range = REPORT_YEARS,
) -> DataFrame:
    """Write the employment report from parsed responses, treating the last of ``years`` as open."""
    return _write_report(
        responses_df, input_dir, output, EMPLOYMENT, report_periods(years, years[-1])
    )


def write_wage_report(
    responses_df: DataFrame,
    input_dir: str,
    output: OutputFolder,
    years: range = REPORT_YEARS,
) -> DataFrame:
    """Write the wage report from parsed responses."""
    return _write_report(
        responses_df, input_dir, output, WAGES, [(year, ANNUAL) for year in years]
    )


def _column_name(heading: str) -> str:
    """Convert a CSV header such as ``2021-March`` to a column name such as ``march_2021``."""
    return "_".join(reversed(heading.lower().split("-")))


@job
def county_employment_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    first_year: int = CLOSED_YEARS[0],
    open_year: int = OPEN_YEAR,
) -> DataFrame:
    """Write monthly employment per requested county, with an annual average after each closed year.

    Failed and malformed responses are reported and skipped.
    """
    responses_df = _read_measure(spark, input_dir, EMPLOYMENT)
    output = OutputFolder(spark, output_dir)
    return write_employment_report(
        responses_df, input_dir, output, range(first_year, open_year + 1)
    )


@job
def county_wage_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    first_year: int = CLOSED_YEARS[0],
    open_year: int = OPEN_YEAR,
) -> DataFrame:
    """Write each requested county's pay per job, with one total per year.

    Failed and malformed responses are reported and skipped.
    """
    responses_df = _read_measure(spark, input_dir, WAGES)
    output = OutputFolder(spark, output_dir)
    return write_wage_report(
        responses_df, input_dir, output, range(first_year, open_year + 1)
    )


def annual_and_latest(report_df: DataFrame) -> DataFrame:
    """Select ``series_id`` and the annual and latest-period columns, cast from text to numbers."""
    latest_period = report_df.columns[-1]
    annual_columns = (
        F.col(quoted(heading)).try_cast("double").alias(_column_name(heading))
        for heading in columns_containing(report_df, ANNUAL)
    )
    return report_df.select(
        "series_id",
        *annual_columns,
        F.lit(latest_period).alias("latest_period"),
        to_number(quoted(latest_period)).alias("latest_value"),
    )


@job
def employment_annual_and_latest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rebuild: bool = True,
) -> DataFrame:
    """Extract the annual averages and the latest month from the employment report CSV.

    Columns are selected from the CSV header, so any range of years is supported.

    Args:
        rebuild: Write the report first. Set to False to read an existing one from ``output_dir``.
    """
    output = OutputFolder(spark, output_dir)
    if rebuild:
        county_employment_report(spark, input_dir, output.path)
    return annual_and_latest(output.read_csv(_REPORT_NAMES[EMPLOYMENT]))
