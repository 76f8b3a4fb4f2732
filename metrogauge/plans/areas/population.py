"""The area dimension: area types, populations, size classes and county membership."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogauge.catalog import job
from metrogauge.functions.codes import size_class
from metrogauge.functions.names import clean_name
from metrogauge.operators.ordering import last_per_key
from metrogauge.sources.deliveries import (
    DELIVERY_ORDER,
    FILE_ORDER,
    read_population_lines,
)
from metrogauge.sources.outputs import OutputFolder
from metrogauge.sources.tables import read_table
from metrogauge.sources.versioned import VersionedTable

# The relevant area types, as they appear in the population table's lsad column.
METRO = "Metropolitan Statistical Area"
MICRO = "Micropolitan Statistical Area"
COUNTY = "County or equivalent"


def filter_by_area_type(population_df: DataFrame, *area_types: str) -> DataFrame:
    """Return rows of the given area types with a non-null ``cbsa``, renamed to ``cbsa_code``."""
    filtered_df = population_df.filter(
        F.col("lsad").isin(*area_types) & F.isnotnull("cbsa")
    )
    return filtered_df.withColumnsRenamed(
        {"cbsa": "cbsa_code", "popestimate2022": "population"}
    )


def _max_population_by_area(areas_df: DataFrame) -> DataFrame:
    return areas_df.groupBy("cbsa_code").agg(F.max("population").alias("population"))


def metro_sizes(population_df: DataFrame) -> DataFrame:
    """Return each metro's distinct size classes. Conflicting estimates can yield more than one."""
    metro_size = size_class("population").alias("metro_size")
    return (
        filter_by_area_type(population_df, METRO)
        .select("cbsa_code", metro_size)
        .distinct()
    )


def metro_populations(population_df: DataFrame) -> DataFrame:
    """Return one row per metro with its maximum population estimate."""
    return _max_population_by_area(filter_by_area_type(population_df, METRO))


def metro_names(population_df: DataFrame) -> DataFrame:
    """Return each metro's distinct names, normalized the same way as names in rankings."""
    metro_name = clean_name("name").alias("metro_name")
    return (
        filter_by_area_type(population_df, METRO)
        .select("cbsa_code", metro_name)
        .dropna()
        .distinct()
    )


def area_counties(population_df: DataFrame) -> DataFrame:
    """Return distinct (``cbsa_code``, ``county``) pairs. A county may belong to several areas."""
    counties_df = filter_by_area_type(population_df, COUNTY).selectExpr(
        "cbsa_code", "stcou as county"
    )
    return counties_df.dropna().distinct()


def area_dimension(population_df: DataFrame) -> DataFrame:
    """Build one row per area with its maximum estimate, classified as metro if any row is."""
    areas_df = filter_by_area_type(population_df, METRO, MICRO)
    return areas_df.groupBy("cbsa_code").agg(
        F.when(F.bool_or(F.col("lsad") == METRO), "metro")
        .otherwise("micro")
        .alias("area_type"),
        F.max("population").alias("population"),
        size_class(F.max("population")).alias("metro_size"),
    )


@job
def population_dimension(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per metro or micro area with its type, population and size class."""
    return area_dimension(read_table(spark, input_dir, "area_population"))


def load_areas(input_dir: str, output: OutputFolder) -> DataFrame:
    """Write areas from the delivered files, quarantine rejected lines and return the valid rows."""
    lines_df = read_population_lines(output.spark, input_dir)
    is_rejected = F.isnotnull("reason")
    is_area = F.col("lsad").isin(METRO, MICRO) & F.isnotnull("cbsa")
    records_df = lines_df.filter(is_rejected | is_area).select(
        "file_id",
        "line_no",
        F.col("cbsa").alias("cbsa_code"),
        "name",
        "lsad",
        F.col("popestimate2022").alias("population"),
        size_class("popestimate2022").alias("metro_size"),
        "landed_at",
        "file_name",
        "reason",
        "line",
    )
    return output.write_screened("delivered_areas", records_df, is_rejected)[0]


def delivered_estimates(output: OutputFolder) -> VersionedTable:
    """Return the versioned table of each area's latest estimate and type across all deliveries."""
    schema = "cbsa_code string, landed_at timestamp, file_id bigint, population bigint, lsad string"
    return VersionedTable(output, "delivered_estimates", schema, ["cbsa_code"])


def merge_populations(
    population_df: DataFrame, updates_df: DataFrame, output: OutputFolder
) -> DataFrame:
    """Upsert ``updates_df`` and write ``area_dimension`` with an ``is_metro`` flag.

    As in the workforce store, all deliveries to date take precedence over the current base table.
    """
    base_df = area_dimension(population_df).selectExpr(
        "cbsa_code", "area_type", "population as stored", "metro_size as previous_size"
    )
    estimates_df = updates_df.filter("population is not null")
    table = delivered_estimates(output)
    latest_df = last_per_key(
        estimates_df, ["cbsa_code"], DELIVERY_ORDER, ["population", "lsad"]
    )
    table.merge(latest_df.drop("line_no"), FILE_ORDER)
    merged_population = F.coalesce("population", "stored")
    merged_df = base_df.join(table.read(), "cbsa_code", "full").select(
        "cbsa_code",
        merged_population.alias("population"),
        size_class(merged_population).alias("metro_size"),
        "previous_size",
        F.when(F.isnull("previous_size"), "inserted")
        .when(F.equal_null(merged_population, "stored"), "unchanged")
        .otherwise("updated")
        .alias("action"),
        F.coalesce(F.col("lsad") == METRO, F.col("area_type") == "metro").alias(
            "is_metro"
        ),
    )
    return output.write_table("area_dimension", merged_df)


@job
def population_file_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load delivered Latin-1 population files into a table of areas with their size classes.

    Counties, divisions and footnotes are skipped; malformed lines are quarantined.
    """
    areas_df = load_areas(input_dir, OutputFolder(spark, output_dir))
    return areas_df.drop("landed_at", "file_name", "reason", "line")


@job
def population_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert revised estimates into the area dimension, returning the old and new size classes.

    Earlier deliveries to the same output directory still apply. ``previous_size`` always comes
    from the input population table.
    """
    output = OutputFolder(spark, output_dir)
    population_df = read_table(spark, input_dir, "area_population")
    return merge_populations(population_df, load_areas(input_dir, output), output).drop(
        "is_metro"
    )
