"""Area coverage by data source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogauge.catalog import job
from metrogauge.functions.codes import area_code
from metrogauge.plans.areas.population import population_dimension
from metrogauge.sources.responses import flatten_gdp_responses, read_regional
from metrogauge.sources.tables import read_table


@job
def source_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize each area code's coverage in the population table, workforce panel and GDP data.

    Reports keep only areas common to their sources; this shows which areas they drop.
    """
    area_types_df = population_dimension(spark, input_dir).select(
        "cbsa_code", "area_type"
    )
    panel_df = read_table(spark, input_dir, "workforce_panel", ["geography", "year"])
    panel_stats_df = panel_df.groupBy(area_code().alias("cbsa_code")).agg(
        F.count("*").alias("panel_rows"), F.max("year").alias("latest_panel_year")
    )
    gdp_df = flatten_gdp_responses(read_regional(spark, input_dir)).filter(
        "geo_fips is not null"
    )
    gdp_stats_df = gdp_df.groupBy(F.col("geo_fips").alias("cbsa_code")).agg(
        F.expr("int(count(distinct if(gdp is null, null, year))) as gdp_years")
    )
    coverage_df = area_types_df.join(panel_stats_df, "cbsa_code", "full").join(
        gdp_stats_df, "cbsa_code", "full"
    )
    return coverage_df.fillna(0, ["panel_rows", "gdp_years"])
