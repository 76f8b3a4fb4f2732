"""Reconcile employment counts between the workforce panel and the county series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrogauge.catalog import job
from metrogauge.functions.codes import (
    ALL_INDUSTRIES,
    area_code,
    has_state,
    series_county,
)
from metrogauge.functions.labels import (
    ALL_AGES,
    ALL_EDUCATION,
    education_is,
    firm_age_is,
)
from metrogauge.functions.numbers import deterministic_mean, deterministic_sum
from metrogauge.operators.ordering import last_per_key
from metrogauge.operators.skew import skew_safe_join
from metrogauge.operators.staging import checkpoint
from metrogauge.plans.areas.population import area_counties, metro_populations
from metrogauge.plans.counties.observations import first_values, monthly_jobs
from metrogauge.plans.workforce.cells import RELEASE_ORDER
from metrogauge.sources.responses import read_series, flatten_series_responses
from metrogauge.sources.tables import read_table

_QUARTER_KEY = ("cbsa_code", "year", "quarter")


def aggregate_panel_by_quarter(panel_df: DataFrame) -> DataFrame:
    """Sum the latest state-part totals by area and quarter, and count ``parts_missing``.

    A total that is suppressed or negative in its latest release counts as missing.
    """
    panel_df = panel_df.filter(has_state())
    part_counts_df = panel_df.groupBy(area_code().alias("cbsa_code")).agg(
        F.count_distinct("geography").alias("parts")
    )
    is_total = firm_age_is(ALL_AGES) & education_is(ALL_EDUCATION)
    totals_df = panel_df.filter(is_total & (F.col("industry") == ALL_INDUSTRIES))
    quarterly_df = (
        last_per_key(
            totals_df, ["geography", "year", "quarter"], RELEASE_ORDER, ["emp"]
        )
        .filter("emp >= 0")
        .groupBy(area_code().alias("cbsa_code"), "year", "quarter")
        .agg(F.expr("sum(emp) as panel_jobs"), F.expr("count(*) as present"))
    )
    return quarterly_df.join(part_counts_df, "cbsa_code").selectExpr(
        *_QUARTER_KEY, "panel_jobs", "parts - present as parts_missing"
    )


def aggregate_counties_by_quarter(
    monthly_df: DataFrame, population_df: DataFrame
) -> DataFrame:
    """Sum three-month county averages by area and quarter, and count ``counties_missing``."""
    county = series_county("series_id")
    quarter = F.quarter("month_start")
    complete_quarters_df = (
        monthly_df.groupBy(county.alias("county"), "year", quarter.alias("quarter"))
        .agg(deterministic_mean("jobs").alias("jobs"), F.expr("count(*) as months"))
        .filter("months = 3")
    )
    crosswalk_df = area_counties(population_df)
    county_counts_df = crosswalk_df.groupBy("cbsa_code").agg(
        F.expr("count(*) as counties")
    )
    quarterly_df = (
        skew_safe_join(
            crosswalk_df, checkpoint(complete_quarters_df.drop("months")), "county"
        )
        .groupBy(*_QUARTER_KEY)
        .agg(
            deterministic_sum("jobs").alias("county_jobs"),
            F.expr("count(*) as present"),
        )
    )
    return quarterly_df.join(county_counts_df, "cbsa_code").selectExpr(
        *_QUARTER_KEY, "county_jobs", "counties - present as counties_missing"
    )


def compare_sources(
    panel_df: DataFrame, monthly_df: DataFrame, population_df: DataFrame
) -> DataFrame:
    """Return both employment counts and their ratio for each metro and quarter in both sources.

    Both sides are aggregated first, so each partition of the median window has at most one row
    per quarter.
    """
    joined_df = (
        aggregate_panel_by_quarter(panel_df)
        .join(
            aggregate_counties_by_quarter(monthly_df, population_df), list(_QUARTER_KEY)
        )
        .join(metro_populations(population_df), "cbsa_code", "left_semi")
    )
    is_comparable = (
        "parts_missing + counties_missing = 0 and panel_jobs > 0 and county_jobs > 0"
    )
    ratios_df = joined_df.selectExpr(
        *(
            *_QUARTER_KEY,
            "panel_jobs",
            "county_jobs",
            "parts_missing",
            "counties_missing",
        ),
        f"if({is_comparable}, panel_jobs / county_jobs, null) as ratio",
    )
    median_ratio = F.median("ratio").over(Window.partitionBy("cbsa_code"))
    return ratios_df.withColumn("relative_ratio", F.try_divide("ratio", median_ratio))


@job
def employment_source_agreement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each metro's quarterly panel employment with the total for its counties.

    The sources define employment differently, so ``ratio`` need not be 1 but should be stable.
    ``relative_ratio`` divides it by the metro's median; values far from 1 indicate drift in one
    source. The ratio is null for quarters with a missing state part or county.
    """
    return compare_sources(
        read_table(spark, input_dir, "workforce_panel"),
        monthly_jobs(
            first_values(flatten_series_responses(read_series(spark, input_dir)))
        ),
        read_table(spark, input_dir, "area_population"),
    )
