"""Composite metro ranking based on all five indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogauge.catalog import job
from metrogauge.functions.numbers import deterministic_mean
from metrogauge.operators.ordering import with_ranks
from metrogauge.operators.reshape import union_by_name
from metrogauge.operators.staging import checkpoint, run_concurrently
from metrogauge.operators.standardize import with_zscores
from metrogauge.plans.areas.gdp import metro_gdp_growth
from metrogauge.plans.areas.population import metro_sizes
from metrogauge.plans.counties.metros import average_pay, employment_growth
from metrogauge.plans.counties.observations import CLOSED_YEARS, first_values
from metrogauge.plans.workforce.refresh import carry_indicators_forward, vintage_extract
from metrogauge.plans.workforce.vintages import (
    latest_complete_years,
    reporting_calendar,
)
from metrogauge.sources.outputs import OutputFolder
from metrogauge.sources.responses import read_series, flatten_series_responses
from metrogauge.sources.tables import InputFolder

_INDICATORS = {
    "share_z": "yf_emp_share",
    "intensity_z": "yf_k_int",
    "jobs_z": "growth",
    "pay_z": "pay_growth",
    "gdp_z": "growth_1y",
}

# Scores that are equal when rounded to this many decimals share a rank.
_RANK_DECIMALS = 6


def score_metros(indicators_df: DataFrame) -> DataFrame:
    """Rank metros by the mean z-score of the five indicators.

    Each input row has ``cbsa_code`` and any subset of the indicators. Multiple rows for a metro
    are averaged per indicator. The score is null unless all five are present.
    """
    metros_df = indicators_df.groupBy("cbsa_code").agg(
        *(
            deterministic_mean(indicator).alias(indicator)
            for indicator in _INDICATORS.values()
        )
    )
    standardized_df = with_zscores(metros_df, _INDICATORS).dropna(
        "all", subset=list(_INDICATORS)
    )
    scored_df = standardized_df.selectExpr(
        "cbsa_code",
        *_INDICATORS,
        f"({' + '.join(_INDICATORS)}) / {len(_INDICATORS)} as score",
    )
    return with_ranks(scored_df, -F.round("score", _RANK_DECIMALS), "overall_rank")


def build_scorecard(inputs: InputFolder) -> DataFrame:
    """Compute the three sources' latest indicators concurrently and apply :func:`score_metros`."""
    spark = inputs.spark
    input_dir = inputs.path
    year = CLOSED_YEARS[-1]
    population_df = inputs.read("area_population")

    def compute_workforce() -> DataFrame:
        panel_df = inputs.read("workforce_panel")
        extract_df = vintage_extract(
            panel_df, latest_complete_years(reporting_calendar(panel_df))
        )
        national_df = inputs.read("national_panel")
        return checkpoint(
            carry_indicators_forward(
                extract_df, metro_sizes(population_df), national_df
            )
        )

    def compute_jobs_and_pay() -> DataFrame:
        observations_df = flatten_series_responses(
            read_series(spark, input_dir)
        ).filter(F.col("year").isin(year - 1, year))
        values_df = checkpoint(first_values(observations_df))
        employment_df = employment_growth(values_df, population_df)
        pay_df = average_pay(values_df, inputs.read("county_list"), population_df)
        return checkpoint(
            union_by_name([employment_df, pay_df]).filter(F.col("year") == year)
        )

    def compute_gdp() -> DataFrame:
        return checkpoint(metro_gdp_growth(spark, input_dir, year=year))

    return score_metros(
        union_by_name(
            run_concurrently(
                spark, compute_workforce, compute_jobs_and_pay, compute_gdp
            )
        )
    )


@job
def metro_scorecard(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank metros on young firms, graduates and the latest growth in employment, pay and GDP.

    The five indicators are weighted equally. The report is sorted by rank, highest score first.
    """
    scorecard_df = checkpoint(build_scorecard(InputFolder(spark, input_dir)))
    sorted_df = scorecard_df.orderBy(F.asc_nulls_last("overall_rank"), "cbsa_code")
    OutputFolder(spark, output_dir).write_csv("metro_scorecard", sorted_df)
    return scorecard_df
