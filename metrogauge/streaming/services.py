"""Streaming jobs over stored responses from the series and regional statistics APIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogauge.catalog import job
from metrogauge.functions.codes import EMPLOYMENT, measures
from metrogauge.functions.periods import utc_hour
from metrogauge.operators.ordering import last_per_key
from metrogauge.operators.staging import checkpoint, spread
from metrogauge.plans.counties.observations import annual_value
from metrogauge.sources.outputs import OutputFolder
from metrogauge.sources.responses import (
    UNREADABLE,
    parse_regional,
    parse_series,
    get_response_errors,
    flatten_series_responses,
)
from metrogauge.sources.tables import stream_table
from metrogauge.sources.versioned import VersionedTable
from metrogauge.streaming.runner import (
    DEFAULT_STATE_PARTITIONS,
    FILES_PER_BATCH,
    process_available_batches,
    upsert_stream,
    create_stateful_session,
)

# Prefer the latest fetch. The ranks are negated positions, so a response's first entry wins ties.
_RECENCY_ORDER_COLUMNS = ("fetched_at", "response_id", "series_rank", "item_rank")
_MONTH_FIELDS = (
    "month: int, fetched_at: timestamp, response_id: bigint, series_rank: int, item_rank: int,"
    " value: double"
)


def _compute_annual_averages(monthly_df: DataFrame) -> DataFrame:
    """Average the latest monthly values per series and year, retaining them in ``figures``."""
    latest_df = last_per_key(
        monthly_df, ["series_id", "year", "month"], _RECENCY_ORDER_COLUMNS, ["value"]
    )
    return latest_df.groupBy("series_id", "year").agg(
        F.expr("int(count(*)) as months"),
        annual_value().alias("annual_avg"),
        F.collect_list(F.struct("month", *_RECENCY_ORDER_COLUMNS, "value")).alias(
            "figures"
        ),
    )


@job
def stream_county_annual_employment(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update annual county employment from new and revised API responses.

    Each month uses its most recently fetched value, regardless of arrival order. Failed and
    unparseable responses are quarantined.
    """
    output = OutputFolder(spark, output_dir)
    table = VersionedTable(
        output,
        "annual_employment",
        "series_id string, year int, months int, annual_avg double,"
        f" figures array<struct<{_MONTH_FIELDS}>>",
        ("series_id", "year"),
        combine=lambda df: _compute_annual_averages(
            df.select("series_id", "year", F.inline("figures"))
        ),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = checkpoint(parse_series(spread(batch_df, "response_id")))
        output.write_table(
            f"{table.name}_quarantine/batch={batch_id}", get_response_errors(parsed_df)
        )
        employment_df = flatten_series_responses(parsed_df).filter(
            measures("series_id", EMPLOYMENT)
        )
        monthly_df = employment_df.dropna(
            subset=["month_start", "value_text"]
        ).selectExpr(
            "*",
            "month(month_start) as month",
            "-series_no as series_rank",
            "-item_no as item_rank",
        )
        table.commit(batch_id, _compute_annual_averages(monthly_df))

    responses_df = stream_table(spark, input_dir, "series_responses", files_per_batch)
    process_available_batches(responses_df, output, table.name, write_batch)
    return table.read().drop("figures")


@job
def stream_fetch_health(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count successful, failed and unparseable responses per API and hour to detect outages."""
    table = VersionedTable(
        OutputFolder(spark, output_dir),
        "fetch_health",
        "source string, hour_start timestamp, succeeded bigint, failed bigint, unreadable bigint",
        ("source", "hour_start"),
    )
    session = create_stateful_session(spark, DEFAULT_STATE_PARTITIONS)
    series_df, regional_df = (
        parse(
            stream_table(session, input_dir, f"{source}_responses", files_per_batch)
        ).select(
            F.lit(source).alias("source"),
            utc_hour("fetched_at").alias("hour_start"),
            "problem",
        )
        for source, parse in (("series", parse_series), ("regional", parse_regional))
    )
    hourly_counts_df = (
        series_df.unionByName(regional_df)
        .groupBy(*table.keys)
        .agg(
            F.expr("count_if(problem is null) as succeeded"),
            F.expr(f"count_if(problem != '{UNREADABLE}') as failed"),
            F.expr(f"count_if(problem = '{UNREADABLE}') as unreadable"),
        )
    )
    return upsert_stream(hourly_counts_df, table, "update")
