"""Metro GDP from stored regional accounts API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogauge.catalog import job
from metrogauge.operators.reshape import pivot_last
from metrogauge.operators.staging import checkpoint, run_concurrently
from metrogauge.plans.areas.population import metro_populations
from metrogauge.sources.outputs import OutputFolder
from metrogauge.sources.responses import (
    NO_RESULTS,
    flatten_gdp_responses,
    get_response_errors,
    read_regional,
)
from metrogauge.sources.tables import read_table

DUPLICATE_ENTRY = "duplicate_entry"


def flag_duplicate_entries(responses_df: DataFrame) -> DataFrame:
    """Flag responses that contain duplicate entries for an area and period.

    The correct value cannot be determined, so the entire response is treated as invalid.
    """
    keys_expr = """transform(
        filter(figures, e -> e.GeoFips is not null and e.GeoName is not null
                             and e.TimePeriod is not null),
        e -> to_json(array(e.GeoFips, e.GeoName, e.TimePeriod))
    )"""
    has_duplicates = F.expr("array_size(array_distinct(_keys)) < array_size(_keys)")
    problem = F.when(has_duplicates, DUPLICATE_ENTRY).otherwise(F.col("problem"))
    return (
        responses_df.withColumn("_keys", F.expr(keys_expr))
        .withColumn("problem", problem)
        .drop("_keys")
    )


@job
def metro_gdp_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    first_year: int = 2017,
    last_year: int = 2022,
) -> DataFrame:
    """Write metro GDP pivoted by year, keeping the most recently fetched values as raw text.

    Responses that failed, are malformed or contain duplicate entries are reported and skipped.
    """
    output = OutputFolder(spark, output_dir)
    responses_df = checkpoint(
        flag_duplicate_entries(read_regional(spark, input_dir)).drop("parameter_values")
    )
    entries_df = responses_df.filter("problem is null").selectExpr(
        "response_id", "inline(figures) as (geo_fips, geo_name, period, value_text)"
    )
    keys = ["geo_fips", "geo_name"]
    year_columns = {
        f"gdp_{year}": str(year) for year in range(first_year, last_year + 1)
    }
    report_df = checkpoint(
        pivot_last(
            entries_df, keys, "period", year_columns, "value_text", ["response_id"]
        )
    )
    csv_df = report_df.orderBy(*keys).toDF("GeoFips", "GeoName", *year_columns.values())
    run_concurrently(
        spark,
        lambda: output.write_csv("metro_gdp_report", csv_df),
        lambda: output.report_problems(
            "metro_gdp_report", get_response_errors(responses_df)
        ),
    )
    return report_df


@job
def gdp_observations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all stored GDP values as numbers in long format, and quarantine invalid responses."""
    gdp_df = flatten_gdp_responses(read_regional(spark, input_dir))
    gdp_df = gdp_df.filter("position is not null or problem is not null")
    output = OutputFolder(spark, output_dir)
    valid_df, _ = output.write_screened(
        "gdp_observations", gdp_df, F.isnotnull("problem")
    )
    return valid_df.drop("fetched_at", "problem")


@job
def parameter_catalog(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the allowed values of each API parameter, omitting descriptions for years.

    Parameter requests that failed or returned no values are reported as problems.
    """
    responses_df = read_regional(spark, input_dir)
    failed_df = responses_df.filter(
        "target_parameter is not null and parameter_values is null"
    )
    OutputFolder(spark, output_dir).report_problems(
        "parameter_catalog",
        failed_df.fillna(NO_RESULTS, ["problem"]).select(
            "response_id", "fetched_at", "target_parameter", "problem"
        ),
    )
    return responses_df.selectExpr(
        "*", "posexplode(parameter_values) as (place, entry)"
    ).selectExpr(
        "response_id",
        "place + 1 as position",
        "target_parameter",
        "entry.Key as param_key",
        "if(target_parameter <=> 'Year', null, entry.`Desc`) as description",
    )


@job
def metro_gdp_growth(
    spark: SparkSession, input_dir: str, *, year: int = 2022
) -> DataFrame:
    """Compute metro GDP in ``year``, 1-year and annualized 5-year growth, and dollars per capita."""
    gdp_df = flatten_gdp_responses(read_regional(spark, input_dir)).filter("gdp > 0")
    pivoted_df = pivot_last(
        gdp_df.withColumnRenamed("geo_fips", "cbsa_code"),
        ["cbsa_code"],
        "year",
        {"latest": year, "one_before": year - 1, "five_before": year - 5},
        "gdp",
        ["response_id", "position"],
    )
    metros_df = pivoted_df.join(
        metro_populations(read_table(spark, input_dir, "area_population")), "cbsa_code"
    )
    return metros_df.filter("latest is not null").selectExpr(
        "cbsa_code",
        f"latest as gdp_{year}",
        "latest / one_before - 1 as growth_1y",
        "pow(latest / five_before, 0.2) - 1 as growth_5y_annual",
        "if(population > 0, 1000 * latest / population, null) as gdp_per_head",
    )
