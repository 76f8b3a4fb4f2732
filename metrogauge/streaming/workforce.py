"""Streaming jobs over the workforce panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrogauge.catalog import job
from metrogauge.functions.codes import area_code, has_state, is_extract_file, state_code
from metrogauge.functions.labels import FIRM_AGES, firm_age_is
from metrogauge.functions.periods import QUARTERS
from metrogauge.operators.blocks import apply_by_block
from metrogauge.operators.staging import checkpoint
from metrogauge.plans.areas.population import metro_sizes
from metrogauge.plans.workforce.cells import (
    CELL_KEY,
    CELL_BLOCK,
    CELL_SCHEMA,
    RELEASE_ORDER,
    employment_by_age,
    with_young_share,
)
from metrogauge.sources.outputs import OutputFolder
from metrogauge.sources.tables import read_table, stream_table
from metrogauge.sources.versioned import VersionedTable
from metrogauge.streaming.runner import (
    DEFAULT_STATE_PARTITIONS,
    FILES_PER_BATCH,
    upsert_stream,
    create_stateful_session,
)


def _latest_with_count(rows: DataFrame) -> DataFrame:
    """Return the latest record and total delivery count for each cell.

    The aggregation is associative, so it can be reapplied to partial results.
    """

    def aggregate_releases(releases_df: DataFrame) -> DataFrame:
        return releases_df.groupBy(*CELL_KEY).agg(
            F.max(F.struct(*RELEASE_ORDER, "emp")).alias("latest"),
            F.sum("deliveries").alias("deliveries"),
        )

    return apply_by_block(rows, CELL_BLOCK, aggregate_releases).select(
        *CELL_KEY, "latest.*", "deliveries"
    )


@job
def stream_panel_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert each cell's latest value and delivery count as releases arrive.

    Records are ordered by release time, not arrival time, so a late-arriving older release never
    overwrites a newer one. A stateful aggregation would duplicate the panel in the state store, so
    each batch is aggregated independently and the table merges the results on read.
    """
    table = VersionedTable(
        OutputFolder(spark, output_dir),
        "streamed_workforce",
        f"{CELL_SCHEMA}, emp bigint, released_at timestamp, row_id bigint, deliveries bigint",
        CELL_KEY,
        combine=_latest_with_count,
    )
    panel_df = stream_table(spark, input_dir, "workforce_panel", files_per_batch)
    deliveries_df = panel_df.withColumn("deliveries", F.lit(1))
    return upsert_stream(deliveries_df, table, "append", _latest_with_count)


@job
def stream_young_firm_share(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    state_partitions: int | None = None,
) -> DataFrame:
    """Incrementally update each metro's annual young-firm employment share from extract rows.

    The state holds two sums per area and year, and each batch upserts only the keys it updates.

    Args:
        state_partitions: Number of state store partitions, fixed by the first run. Defaults to one
            per core.
    """
    table = VersionedTable(
        OutputFolder(spark, output_dir),
        "streamed_shares",
        "cbsa_code string, year int, metro_size string, young_emp bigint, all_emp bigint,"
        " yf_emp_share double",
        ("cbsa_code", "year", "metro_size"),
    )
    metro_sizes_df = metro_sizes(read_table(spark, input_dir, "area_population"))
    num_partitions = state_partitions or spark.sparkContext.defaultParallelism
    session = create_stateful_session(spark, num_partitions, on_disk=True)
    totals_df = (
        stream_table(session, input_dir, "workforce_panel", files_per_batch)
        .filter(is_extract_file() & firm_age_is(*FIRM_AGES))
        .groupBy(area_code().alias("cbsa_code"), "year")
        .agg(*employment_by_age())
    )
    # Checkpoint to force evaluation of every state partition, even if the join would skip them.
    return upsert_stream(
        totals_df,
        table,
        "update",
        lambda batch_df: with_young_share(
            checkpoint(batch_df).join(metro_sizes_df, "cbsa_code")
        ),
    )


def _compute_year_completeness(first_releases: DataFrame) -> DataFrame:
    years_df = first_releases.selectExpr(
        "state",
        "year",
        "size(array_compact(releases)) as quarters",
        f"if(quarters = {len(QUARTERS)}, array_max(releases), null) as completed_at",
    )
    complete_year = F.expr("if(completed_at is null, null, year)")
    latest_complete_year = F.max(complete_year).over(Window.partitionBy("state"))
    return years_df.withColumn("is_vintage", F.equal_null("year", latest_complete_year))


@job
def stream_year_completion(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track when each state has all four quarters of a year, meaning a new extract is due.

    ``is_vintage`` marks the latest complete year, so completing a year can also change an older
    row. The table is small, so it is rewritten in full after every batch.
    """
    table = VersionedTable(
        OutputFolder(spark, output_dir),
        "year_completion",
        "state string, year int, quarters int, completed_at timestamp, is_vintage boolean",
        ("state", "year"),
    )
    first_release_sql = ", ".join(
        f"min(if(quarter = {quarter}, released_at, null))" for quarter in QUARTERS
    )
    session = create_stateful_session(spark, DEFAULT_STATE_PARTITIONS)
    first_releases = (
        stream_table(session, input_dir, "workforce_panel", files_per_batch)
        .filter(has_state() & F.col("quarter").isin(*QUARTERS))
        .groupBy(state_code().alias("state"), "year")
        .agg(F.expr(f"array({first_release_sql}) as releases"))
    )
    return upsert_stream(first_releases, table, "complete", _compute_year_completeness)
