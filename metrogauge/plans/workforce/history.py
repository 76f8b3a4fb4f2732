"""Yearly time series and summaries built from cleaned, deduplicated panel data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrogauge.catalog import job
from metrogauge.functions.codes import (
    ALL_INDUSTRIES,
    area_code,
    has_state,
    size_class,
    state_code,
)
from metrogauge.functions.labels import (
    ALL_AGES,
    ALL_EDUCATION,
    BACHELORS,
    FIRM_AGE_TAGS,
    FIRM_AGES,
    education_is,
    firm_age_is,
    slot,
    get_slot_index,
)
from metrogauge.functions.numbers import growth, percent, row_sum
from metrogauge.operators.reshape import pivot_last
from metrogauge.operators.timeseries import (
    compound,
    collect_yearly_trend,
    with_previous,
)
from metrogauge.plans.areas.population import metro_populations
from metrogauge.plans.workforce.cells import (
    RELEASE_ORDER,
    current_cells,
    employment_by_age,
    with_young_share,
)
from metrogauge.plans.workforce.national import share_trend
from metrogauge.sources.tables import read_table


def _filter_all_industry_totals(panel: DataFrame) -> DataFrame:
    return panel.filter(has_state() & (F.col("industry") == ALL_INDUSTRIES))


def yearly_indicators(panel: DataFrame) -> DataFrame:
    """Compute young-firm and graduate shares per geography and year from complete quarters.

    Incomplete quarters are excluded so a suppressed age band does not appear as a drop in share.
    """
    young_slots = {
        f"jobs{tag}": get_slot_index(age, ALL_EDUCATION)
        for age, tag in FIRM_AGE_TAGS.items()
    }
    graduate_slots = {
        f"graduates{tag}": get_slot_index(age, BACHELORS)
        for age, tag in FIRM_AGE_TAGS.items()
    }
    pivot_columns = {
        "all_jobs": get_slot_index(ALL_AGES, ALL_EDUCATION),
        **young_slots,
        **graduate_slots,
    }
    industry_totals = _filter_all_industry_totals(panel).filter(
        education_is(ALL_EDUCATION, BACHELORS)
    )
    quarters = pivot_last(
        industry_totals.withColumn("slot", slot()),
        ["geography", "year", "quarter"],
        "slot",
        pivot_columns,
        "emp",
        RELEASE_ORDER,
    )
    complete_quarters = quarters.filter(
        " and ".join(f"{name} >= 0" for name in pivot_columns)
    )
    young_jobs = F.sum(row_sum(*young_slots))
    return complete_quarters.groupBy("geography", "year").agg(
        F.expr("int(count(*)) as quarters"),
        F.avg("all_jobs").alias("avg_emp"),
        percent(young_jobs, F.sum("all_jobs")).alias("young_share"),
        percent(F.sum(row_sum(*graduate_slots)), young_jobs).alias("degree_share"),
    )


@job
def geography_year_indicators(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each geography's yearly employment and both shares, without double counting jobs."""
    return yearly_indicators(read_table(spark, input_dir, "workforce_panel"))


@job
def geography_employment_growth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare mean yearly employment per geography and industry with the prior available year."""
    series_keys = ["geography", "industry"]
    totals = read_table(spark, input_dir, "workforce_panel").filter(
        firm_age_is(ALL_AGES) & education_is(ALL_EDUCATION) & F.isnotnull("emp")
    )
    yearly = (
        totals.groupBy(*series_keys, "year", "quarter")
        .agg(F.min_by("emp", "row_id").alias("emp"))
        .groupBy(*series_keys, "year")
        .agg(F.expr("int(count(*)) as quarters"), F.avg("emp").alias("avg_emp"))
    )
    lagged = with_previous(
        yearly, {"previous_year": "year", "previous_emp": "avg_emp"}, series_keys
    )
    return lagged.withColumns(
        {
            "change": F.expr("avg_emp - previous_emp"),
            "growth": growth("avg_emp", "previous_emp"),
        }
    )


@job
def share_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll up metro young-firm employment by year, state and size class, with ``ALL`` subtotals."""
    industry_totals = _filter_all_industry_totals(
        read_table(spark, input_dir, "workforce_panel")
    ).filter(firm_age_is(*FIRM_AGES) & education_is(ALL_EDUCATION))
    state_area_totals = (
        current_cells(industry_totals)
        .groupBy("year", state_code().alias("state"), area_code().alias("cbsa_code"))
        .agg(*employment_by_age())
    )
    metros = metro_populations(read_table(spark, input_dir, "area_population"))
    metro_totals = state_area_totals.join(
        metros.withColumn("metro_size", size_class("population")), "cbsa_code"
    )
    group_keys = ["year", "state", "metro_size"]
    grouping_sets = [group_keys, ["year", "state"], ["year", "metro_size"], ["year"]]
    rollup = metro_totals.groupingSets(grouping_sets, *group_keys).agg(
        F.count_distinct("cbsa_code").alias("metros"),
        F.sum("young_emp").alias("young_emp"),
        F.sum("all_emp").alias("all_emp"),
    )
    return with_young_share(rollup.fillna("ALL", ["state", "metro_size"]))


@job
def carry_forward_backtest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backtest national-trend projections of local shares against a no-change baseline.

    Each complete year of a geography is projected to each of its later complete years. Errors, in
    percentage points, are averaged per base and target year.
    """
    indicators = geography_year_indicators(spark, input_dir)
    complete_years = indicators.filter("quarters = 4 and young_share is not null")
    # One row per geography and year, so the collected list is bounded by the number of years.
    geography_window = Window.partitionBy("geography").orderBy("year")
    following_window = geography_window.rowsBetween(1, Window.unboundedFollowing)
    year_pairs = complete_years.withColumn(
        "targets",
        F.collect_list(F.struct("year", "young_share")).over(following_window),
    ).selectExpr(
        "year as base_year",
        "young_share as base",
        "inline(targets) as (target_year, target)",
    )
    yearly_trend = collect_yearly_trend(
        share_trend(read_table(spark, input_dir, "national_panel"))
    )
    growth_rates = F.expr(
        "filter(calendar, step -> step.year > base_year and step.year <= target_year).trend"
    )
    errors = year_pairs.withColumn("calendar", yearly_trend).withColumn(
        "error", compound(F.col("base"), growth_rates) - F.col("target")
    )
    return errors.groupBy("base_year", "target_year").agg(
        F.expr("count(*) as geographies"),
        F.expr("avg(abs(error)) as carried_mae"),
        F.expr("avg(error) as carried_bias"),
        F.expr("avg(abs(base - target)) as unchanged_mae"),
    )
