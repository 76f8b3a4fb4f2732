"""Build the manifests that request each state's latest complete year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogauge.catalog import job
from metrogauge.functions.codes import NATION
from metrogauge.functions.periods import quarter_spine
from metrogauge.operators.staging import checkpoint
from metrogauge.plans.workforce.vintages import (
    geography_vintages,
    latest_complete_years,
    reporting_calendar,
)
from metrogauge.sources.manifests import EXTENSION, NATIONAL_NAME, manifest_body
from metrogauge.sources.outputs import OutputFolder
from metrogauge.sources.tables import read_table


def vintage_manifests(calendar_df: DataFrame, vintages_df: DataFrame) -> DataFrame:
    """Build one manifest per vintage, plus a national one spanning all vintages for the trend.

    Each manifest is a single document, so its distinct geography IDs are collected in one task
    as the final step.
    """
    regional_df = (
        geography_vintages(calendar_df, vintages_df)
        .filter("vintage is not null")
        .groupBy("vintage")
        .agg(F.sort_array(F.collect_list("geography")).alias("geo_ids"))
        .selectExpr(
            f"concat('output_', vintage, '{EXTENSION}') as file_name",
            "geo_ids",
            "vintage as first_year",
            "vintage as last_year",
        )
    )
    national_df = vintages_df.selectExpr(
        f"'{NATIONAL_NAME}{EXTENSION}' as file_name",
        f"array('{NATION}') as geo_ids",
        "min(vintage) as first_year",
        "max(vintage) as last_year",
    ).filter("first_year is not null")
    manifests_df = regional_df.unionByName(national_df).select(
        "file_name",
        "geo_ids",
        quarter_spine("first_year", "last_year").alias("quarters"),
    )
    return manifests_df.withColumn("body", manifest_body("geo_ids", "quarters"))


@job
def build_manifests(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the JSON manifests that request each state's latest complete year and national data."""
    calendar_df = reporting_calendar(read_table(spark, input_dir, "workforce_panel"))
    manifests_df = checkpoint(
        vintage_manifests(calendar_df, latest_complete_years(calendar_df))
    )
    OutputFolder(spark, output_dir).write_documents("manifests", manifests_df)
    return manifests_df
