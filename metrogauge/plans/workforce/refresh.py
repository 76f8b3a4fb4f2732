"""End-to-end workforce pipelines that compute both indicators from the panel or a delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogauge.catalog import job
from metrogauge.functions.codes import ALL_INDUSTRIES, area_code, has_state, state_code
from metrogauge.functions.labels import has_known_labels
from metrogauge.operators.changes import detect_changes
from metrogauge.operators.skew import skew_safe_join
from metrogauge.operators.staging import checkpoint, run_concurrently
from metrogauge.operators.standardize import with_zscores
from metrogauge.plans.areas.population import load_areas, merge_populations, metro_sizes
from metrogauge.plans.manifests.building import vintage_manifests
from metrogauge.plans.workforce.cells import (
    CELL_KEY,
    CELL_BLOCK,
    EXTRACT_COLUMNS,
    current_cells,
    filter_with_pushdown,
    write_yearly_extracts,
)
from metrogauge.plans.workforce.indicators import (
    INDEX_KEY,
    INTENSITY_INDEX,
    SHARE_INDEX,
    area_indicators,
)
from metrogauge.plans.workforce.revisions import load_extracts
from metrogauge.plans.workforce.store import WorkforceStore, latest_delivered_cells
from metrogauge.plans.workforce.vintages import (
    latest_complete_years,
    reporting_calendar,
)
from metrogauge.sources.outputs import OutputFolder
from metrogauge.sources.tables import InputFolder


def vintage_extract(panel: DataFrame, vintages: DataFrame) -> DataFrame:
    """Return the latest all-industry values for each state's vintage, including totals."""
    filtered = (
        filter_with_pushdown(panel, vintages.selectExpr("vintage as year"))
        .filter(
            has_state() & has_known_labels() & (F.col("industry") == ALL_INDUSTRIES)
        )
        .withColumns({"state": state_code(), "vintage": F.col("year")})
    )
    vintage_rows = skew_safe_join(filtered, vintages, ["state", "vintage"], "left_semi")
    return current_cells(vintage_rows, ["geography_label", "emp"]).select(
        *EXTRACT_COLUMNS
    )


def carry_indicators_forward(
    cells: DataFrame, metros: DataFrame, national_panel: DataFrame
) -> DataFrame:
    """Compute both indicators per metro, add its size, and carry each forward by its own trend."""
    indicators = area_indicators(cells).join(metros, "cbsa_code")
    for index in (SHARE_INDEX, INTENSITY_INDEX):
        indicators = index.carry(indicators, index.trend_of(national_panel))
    return indicators.select(
        *INDEX_KEY, SHARE_INDEX.value, INTENSITY_INDEX.value, "has_levels"
    )


def publish_indicators(
    cells: DataFrame, metros: DataFrame, inputs: InputFolder, output: OutputFolder
) -> DataFrame:
    """Add z-scores to the output of :func:`carry_indicators_forward` and write both reports."""
    indicators = carry_indicators_forward(cells, metros, inputs.read("national_panel"))
    scored = with_zscores(
        indicators, {"share_z": "yf_emp_share", "intensity_z": "yf_k_int"}
    )
    run_concurrently(
        output.spark,
        lambda: SHARE_INDEX.write(output, scored, "share_z"),
        lambda: INTENSITY_INDEX.write(
            output, scored.filter("has_levels"), "intensity_z"
        ),
        lambda: inputs.report_rejected(output, "panels"),
    )
    return scored.select(
        *INDEX_KEY, "yf_emp_share", "share_z", "yf_k_int", "intensity_z"
    )


def merge_and_publish(
    panel: DataFrame,
    lines: DataFrame,
    areas: DataFrame,
    inputs: InputFolder,
    output: OutputFolder,
    bucket_stats: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Merge the panel and delivered ``lines`` and ``areas`` into the stores, then publish scores.

    Returns the scores and the delivered cells.

    Args:
        bucket_stats: Precomputed :meth:`WorkforceStore.tally` result for the panel, if available.
    """
    store = WorkforceStore(output)
    if bucket_stats is None:
        bucket_stats = store.tally(panel)

    def merge_delivery() -> DataFrame:
        cells = latest_delivered_cells(lines)
        store.take_delivery(cells)
        return cells

    _, delivery, area_dim = run_concurrently(
        output.spark,
        lambda: store.take_panel(panel, bucket_stats),
        merge_delivery,
        lambda: merge_populations(inputs.read("area_population"), areas, output),
    )
    metros = area_dim.filter("is_metro").select("cbsa_code", "metro_size")
    scored = publish_indicators(
        store.read(bucket_stats).filter(has_state()), metros, inputs, output
    )
    return scored, delivery


@job
def workforce_refresh(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score both indicators for each state's latest complete year.

    Writes the manifests and extracts for those years, along with both reports.
    """
    inputs = InputFolder(spark, input_dir)
    output = OutputFolder(spark, output_dir)
    panel = inputs.read("workforce_panel")
    metros = metro_sizes(inputs.read("area_population"))
    calendar = reporting_calendar(panel)
    vintages = latest_complete_years(calendar)
    extract = checkpoint(vintage_extract(panel, vintages), measured=False)
    return run_concurrently(
        spark,
        lambda: publish_indicators(extract, metros, inputs, output),
        lambda: output.write_documents(
            "manifests", vintage_manifests(calendar, vintages)
        ),
        lambda: write_yearly_extracts(output, "vintage_extracts", extract),
    )[0]


@job
def delivery_to_indicators(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge landed extracts and population files into the stored tables and score the result.

    Rejected lines are quarantined and both reports are overwritten. Every stored cell with a full
    geography code is counted once, regardless of year or industry. ``changed_cells`` counts cells
    where the delivery differs from the panel, so reprocessing a delivery is idempotent. When an
    output folder is reused, new panel rows are merged in and earlier deliveries are retained.
    """
    inputs = InputFolder(spark, input_dir)
    output = OutputFolder(spark, output_dir)
    landed = run_concurrently(
        spark,
        lambda: load_extracts(input_dir, output),
        lambda: load_areas(input_dir, output),
    )
    scored, delivery = merge_and_publish(
        inputs.read("workforce_panel"), *landed, inputs, output
    )
    released = WorkforceStore(output).released.read()
    changes = detect_changes(released, delivery, CELL_KEY, "emp", CELL_BLOCK)
    change_counts = (
        changes.filter(has_state())
        .groupBy(area_code().alias("cbsa_code"), F.col("year").alias("vintage"))
        .agg(F.count("*").alias("changed_cells"))
    )
    return scored.join(change_counts, ["cbsa_code", "vintage"], "left").fillna(
        0, ["changed_cells"]
    )
