"""Reporting completeness by state. A state's *vintage* is its latest year with four quarters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogauge.catalog import job
from metrogauge.functions.codes import REST_OF_STATE, area_code, has_state, state_code
from metrogauge.functions.periods import (
    FULL_YEAR_MASK,
    QUARTERS,
    quarter_bit,
    quarter_label,
)
from metrogauge.operators.skew import skew_safe_join
from metrogauge.operators.staging import checkpoint
from metrogauge.sources.tables import read_table


def _aggregate_reported_quarters(panel: DataFrame, *keys: str) -> DataFrame:
    return panel.groupBy(*keys, "year").agg(
        F.bit_or(quarter_bit()).alias("quarter_bits"),
        F.min("quarter").alias("first_quarter"),
        F.max("quarter").alias("last_quarter"),
    )


def reporting_calendar(panel: DataFrame) -> DataFrame:
    """Compute and checkpoint reported quarters per ``geography`` and ``year``, adding ``state``."""
    reported_quarters = _aggregate_reported_quarters(
        panel.filter(has_state()), "geography"
    )
    return checkpoint(
        reported_quarters.withColumn("state", state_code()), measured=False
    )


def latest_complete_years(calendar: DataFrame) -> DataFrame:
    """Return each state's ``vintage``, if any, combining quarters across all its geographies."""
    state_years = calendar.groupBy("state", "year").agg(
        F.bit_or("quarter_bits").alias("quarter_bits")
    )
    complete_years = state_years.filter(f"quarter_bits = {FULL_YEAR_MASK}")
    return checkpoint(
        complete_years.groupBy("state").agg(F.max("year").alias("vintage"))
    )


def geography_vintages(calendar: DataFrame, vintages: DataFrame) -> DataFrame:
    """Return every ``geography`` with its ``state`` and that state's ``vintage`` (nullable)."""
    geographies = calendar.select("state", "geography").distinct()
    return skew_safe_join(geographies, vintages, "state", "left")


@job
def state_vintages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each state's latest complete year and how far it lags the most current state."""
    calendar = reporting_calendar(read_table(spark, input_dir, "workforce_panel"))
    vintages = latest_complete_years(calendar)
    coverage = calendar.groupBy("state").agg(
        F.count_distinct("geography").alias("geographies"),
        F.max(F.struct("year", "last_quarter")).alias("latest"),
    )
    max_vintage = vintages.select(F.max("vintage")).scalar()
    return vintages.join(coverage, "state").select(
        "state",
        "vintage",
        (max_vintage - F.col("vintage")).alias("years_behind"),
        "geographies",
        quarter_label("latest.year", "latest.last_quarter").alias("latest_quarter"),
    )


@job
def split_metro_vintages(spark: SparkSession, input_dir: str) -> DataFrame:
    """List multi-state areas and flag those whose states have different vintages.

    A ``mixed`` area appears in the indicator reports once per vintage, with each row covering only
    part of the area.
    """
    calendar = reporting_calendar(read_table(spark, input_dir, "workforce_panel"))
    geographies = geography_vintages(calendar, latest_complete_years(calendar))
    # An area has at most one geography per state, which bounds the size of both arrays.
    areas = geographies.groupBy(area_code().alias("cbsa_code")).agg(
        F.sort_array(F.collect_set("state")).alias("states"),
        F.sort_array(F.collect_set("vintage")).alias("vintages"),
        F.expr("int(count_if(vintage is null)) as states_without_vintage"),
    )
    multi_state_areas = areas.filter(
        f"size(states) > 1 and cbsa_code != '{REST_OF_STATE}'"
    )
    return multi_state_areas.withColumn("mixed", F.size("vintages") > 1)


@job
def quarter_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """List missing quarters to re-request, within each geography and industry's year range."""
    series_key = ["geography", "industry"]
    reported_quarters = _aggregate_reported_quarters(
        read_table(spark, input_dir, "workforce_panel"), *series_key
    )
    series_ranges = reported_quarters.groupBy(*series_key).agg(
        F.expr("map_from_entries(collect_list(struct(year, quarter_bits))) as seen"),
        F.expr("min(struct(year, first_quarter as quarter)) as earliest"),
        F.expr("max(struct(year, last_quarter as quarter)) as latest"),
    )
    expected = series_ranges.selectExpr(
        "*", "explode(sequence(earliest.year, latest.year)) as year"
    ).selectExpr("*", f"explode(array{QUARTERS}) as quarter")
    missing = expected.filter(
        F.expr("coalesce(seen[year], 0)").bitwiseAND(quarter_bit()) == 0
    )
    gap_position = F.expr("""case when struct(year, quarter) < earliest then 'leading'
                when struct(year, quarter) > latest then 'trailing'
                else 'inner' end""")
    return missing.select(
        *series_key, quarter_label().alias("quarter_label"), gap_position.alias("place")
    )
