"""Parse stored responses from the county statistics and regional accounts APIs.

Each body is parsed once, in the JVM. Unusable responses are kept as rows with the reason in
``problem``, so a single pass yields both the data and the list of failures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogauge.functions import evaluate_once
from metrogauge.functions.documents import allow_duplicate_keys, parse_json_struct
from metrogauge.functions.numbers import to_number, to_year
from metrogauge.functions.periods import month_start, period_label
from metrogauge.operators.staging import spread
from metrogauge.sources.tables import read_table

SUCCEEDED = "REQUEST_SUCCEEDED"

UNREADABLE = "unreadable"
FAILED = "failed"
NO_RESULTS = "no_results"

_SERIES_DOCUMENT = """struct<status: string, Results: struct<series: array<struct<
    seriesID: string,
    data: array<struct<year: string, periodName: string, value: string>>
>>>>"""

_REGIONAL_DOCUMENT = """struct<BEAAPI: struct<Results: struct<
    Data: array<struct<GeoFips: string, GeoName: string, TimePeriod: string, DataValue: string>>,
    ParamValue: array<struct<Key: string, `Desc`: string>>
>>>"""


def _parse_json_body(responses: DataFrame, schema: str) -> DataFrame:
    allow_duplicate_keys(responses.sparkSession)
    document = evaluate_once(parse_json_struct("body", schema))
    return responses.withColumn("document", document).drop("body")


def parse_series(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with ``problem`` and, for successful responses, the ``series`` array."""
    succeeded = F.expr(f"document.status <=> '{SUCCEEDED}'")
    parsed_cols = {
        "problem": F.when(F.isnull("document"), UNREADABLE).when(~succeeded, FAILED),
        "series": F.when(succeeded, F.col("document.Results.series")),
    }
    return (
        _parse_json_body(responses, _SERIES_DOCUMENT)
        .withColumns(parsed_cols)
        .drop("document")
    )


def parse_regional(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with ``problem`` and the ``figures`` and ``parameter_values`` arrays."""
    succeeded = F.expr("http_status <=> 200")
    result_cols = {
        "figures": F.when(succeeded, F.col("document.BEAAPI.Results.Data")),
        "parameter_values": F.when(
            succeeded, F.col("document.BEAAPI.Results.ParamValue")
        ),
    }
    problem = (
        F.when(F.isnull("document"), UNREADABLE)
        .when(~succeeded, FAILED)
        .when(F.expr("figures is null and parameter_values is null"), NO_RESULTS)
    )
    parsed = _parse_json_body(responses, _REGIONAL_DOCUMENT).withColumns(result_cols)
    return parsed.withColumn("problem", problem).drop("document")


def read_series(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read and parse the ``series_responses`` table."""
    return parse_series(
        spread(read_table(spark, input_dir, "series_responses"), "response_id")
    )


def read_regional(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read and parse the ``regional_responses`` table."""
    return parse_regional(read_table(spark, input_dir, "regional_responses"))


def get_response_errors(df: DataFrame) -> DataFrame:
    """Return the unusable responses with their failure reason."""
    return df.filter("problem is not null").select(
        "response_id", "fetched_at", "problem"
    )


def flatten_series_responses(parsed: DataFrame) -> DataFrame:
    """Flatten parsed county responses to one row per observation, without dropping any.

    Observations have an ``item_no``. A series without data, or a response without series, is kept
    as one row with a null ``item_no``.
    """
    meta_cols = ("response_id", "fetched_at", "problem")
    series = parsed.selectExpr(*meta_cols, "posexplode_outer(series) as (place, entry)")
    observations = series.selectExpr(
        *meta_cols,
        "place",
        "entry.seriesID",
        "posexplode_outer(entry.data) as (item_place, item)",
    )
    year = to_year("item.year")
    return observations.select(
        *meta_cols,
        F.expr("place + 1 as series_no"),
        F.expr("item_place + 1 as item_no"),
        F.expr("seriesID as series_id"),
        year.alias("year"),
        F.expr("item.periodName as period_name"),
        period_label("item.year", "item.periodName").alias("period_label"),
        month_start(year, "item.periodName").alias("month_start"),
        F.expr("item.value as value_text"),
        to_number("item.value").alias("value"),
    )


def flatten_gdp_responses(parsed: DataFrame) -> DataFrame:
    """Flatten parsed regional responses. Those without data are kept with a null ``position``."""
    entries = parsed.selectExpr(
        "response_id",
        "fetched_at",
        "problem",
        "posexplode_outer(figures) as (place, entry)",
    )
    return entries.withColumns(
        {
            "position": F.expr("place + 1"),
            "geo_fips": F.col("entry.GeoFips"),
            "geo_name": F.col("entry.GeoName"),
            "year": to_year("entry.TimePeriod"),
            "value_text": F.col("entry.DataValue"),
            "gdp": to_number(F.replace("entry.DataValue", F.lit(","))),
        }
    ).drop("place", "entry")
