"""Yearly national trends, used to carry forward the values of late-reporting metros."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogauge.catalog import job
from metrogauge.functions.labels import (
    ALL_AGES,
    BACHELORS,
    EDUCATION_TAGS,
    FIRM_AGE_TAGS,
    FIRM_AGES,
    YOUNG_AGES,
    firm_age_is,
)
from metrogauge.functions.numbers import (
    growth,
    or_zero,
    percent,
    row_sum,
    deterministic_mean,
    total,
)
from metrogauge.operators.reshape import pivot_first
from metrogauge.operators.staging import checkpoint
from metrogauge.operators.timeseries import with_previous
from metrogauge.plans.workforce.cells import employment_by_age
from metrogauge.sources.outputs import OutputFolder
from metrogauge.sources.tables import read_table


def _yearly_mean(
    df: DataFrame, ratio: Column, mean_col: str, lag_col: str
) -> DataFrame:
    yearly = (
        df.withColumn(mean_col, ratio)
        .groupBy("year")
        .agg(deterministic_mean(mean_col).alias(mean_col))
    )
    return with_previous(yearly, {lag_col: mean_col})


def _yearly_trend(
    df: DataFrame, ratio: Column, mean_col: str, lag_col: str
) -> DataFrame:
    return _yearly_mean(df, ratio, mean_col, lag_col).withColumn(
        "trend", growth(mean_col, lag_col)
    )


def _quarterly_sums(national: DataFrame) -> DataFrame:
    quarters = national.filter(firm_age_is(*FIRM_AGES)).groupBy("year", "quarter")
    return quarters.agg(
        *employment_by_age(), F.bool_or(firm_age_is(ALL_AGES)).alias("has_total")
    )


def first_values_by_age(national: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Pivot the first employment value per key into young age band columns and ``all_ages``."""
    pivot_columns = {tag: label for label, tag in FIRM_AGE_TAGS.items()} | {
        "all_ages": ALL_AGES
    }
    return pivot_first(
        national, group_keys, "firmage_label", pivot_columns, "emp", "row_id"
    )


def share_trend(national: DataFrame) -> DataFrame:
    """Compute the yearly mean of quarterly young-firm shares, as a fraction, and its growth.

    Uses the first value per firm age and quarter. This is the all-education total, which the
    national file lists before the individual education levels.
    """
    quarters = first_values_by_age(national, ["year", "quarter"])
    ratio = F.try_divide(row_sum(*FIRM_AGE_TAGS.values()), "all_ages")
    return _yearly_trend(quarters, ratio, "yf_emp_share", "lagged_emp_share")


def intensity_trend(national: DataFrame) -> DataFrame:
    """Compute the yearly mean graduate share over quarters and young age bands, and its growth."""
    age_bands = pivot_first(
        national.filter(firm_age_is(*YOUNG_AGES)),
        ["year", "quarter", "firmage_label"],
        "education_label",
        {tag: label for label, tag in EDUCATION_TAGS.items()},
        "emp",
        "row_id",
    )
    ratio = F.try_divide(EDUCATION_TAGS[BACHELORS], row_sum(*EDUCATION_TAGS.values()))
    return _yearly_trend(
        age_bands, ratio, "knowledge_intensity_ratio", "lagged_intensity_ratio"
    )


@job
def national_share_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the yearly national share of jobs in young firms and its growth."""
    return share_trend(read_table(spark, input_dir, "national_panel"))


@job
def national_intensity_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the yearly national graduate share in young firms and its growth."""
    return intensity_trend(read_table(spark, input_dir, "national_panel"))


@job
def national_employment_trend(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the yearly growth of employment summed over all national panel rows.

    Undefined growth defaults to 0, so the file can be applied as a trend without gaps.
    """
    national = read_table(spark, input_dir, "national_panel")
    yearly = national.groupBy("year").agg(total("emp").alias("total_emp"))
    trend = checkpoint(
        with_previous(yearly, {"previous": "total_emp"}).select(
            "year", "total_emp", or_zero(growth("total_emp", "previous")).alias("trend")
        )
    )
    report = trend.select("year", "trend")
    OutputFolder(spark, output_dir).write_csv("national_employment_trend", report)
    return trend


@job
def national_share_trend_summed(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the national young-firm trend, summing all education rows to be order-independent."""
    quarters = _quarterly_sums(read_table(spark, input_dir, "national_panel"))
    ratio = F.try_divide("young_emp", "all_emp")
    trend = _yearly_trend(quarters, ratio, "yf_emp_share", "lagged_emp_share")
    trend = checkpoint(trend.withColumnRenamed("trend", "yoy_growth"))
    OutputFolder(spark, output_dir).write_csv("national_share_trend_summed", trend)
    return trend


@job
def national_share_change(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the national young-firm share in percent and its yearly change in percentage points.

    The share is 0 when young-firm employment is nonzero but the total is zero. Quarters without
    an all-ages total are skipped, unless no quarter has one.
    """
    quarters = _quarterly_sums(read_table(spark, input_dir, "national_panel"))
    include_quarter = (
        F.col("has_total") | ~quarters.select(F.bool_or("has_total")).scalar()
    )
    share = F.when(F.expr("all_emp = 0 and young_emp != 0"), 0.0).otherwise(
        percent("young_emp", "all_emp")
    )
    yearly = _yearly_mean(
        quarters, F.when(include_quarter, share), "yf_emp_share", "previous"
    )
    return yearly.selectExpr(
        "year", "yf_emp_share", "yf_emp_share - previous as change"
    )
