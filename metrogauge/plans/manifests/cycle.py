"""End-to-end manifest pipeline: build manifests, upsert them into the store, and extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogauge import filesystem
from metrogauge.catalog import job
from metrogauge.functions.codes import ALL_INDUSTRIES
from metrogauge.operators.staging import checkpoint, run_concurrently
from metrogauge.plans.manifests.building import vintage_manifests
from metrogauge.plans.manifests.extracting import (
    parse_active_manifests,
    filter_requested_rows,
    totals_by_manifest,
    unreadable,
)
from metrogauge.plans.manifests.store import (
    upsert_manifests,
    classify_incoming,
    summarize_statuses,
)
from metrogauge.plans.workforce.cells import (
    EXTRACT_COLUMNS,
    with_published_headings,
    write_yearly_extracts,
)
from metrogauge.plans.workforce.vintages import (
    latest_complete_years,
    reporting_calendar,
)
from metrogauge.sources.manifests import NATIONAL_NAME, STORED, read_manifests
from metrogauge.sources.outputs import OutputFolder
from metrogauge.sources.tables import read_table

_CYCLES = "manifest_cycles"


def _last_completed_cycle(output: OutputFolder) -> int:
    """Return the number of the latest cycle with a committed summary, or 0 if there is none."""
    markers = filesystem.glob(
        output.spark, f"{output.path_of(_CYCLES)}/*/summary/_SUCCESS"
    )
    return max((int(marker.split("/")[-3]) for marker in markers), default=0)


def _extract(store: DataFrame, input_dir: str, output: OutputFolder) -> DataFrame:
    """Write the extracts for a store's manifests and return the totals per readable manifest."""
    spark = output.spark
    manifests = checkpoint(parse_active_manifests(store).drop("body", "content"))
    is_national = F.col("file_name").startswith(NATIONAL_NAME)

    def extract_regional() -> DataFrame:
        panel = read_table(spark, input_dir, "workforce_panel", EXTRACT_COLUMNS)
        rows = checkpoint(filter_requested_rows(panel, manifests.filter(~is_national)))
        write_yearly_extracts(output, "manifest_extract", rows)
        return totals_by_manifest(rows, manifests.filter(~is_national))

    def extract_national() -> DataFrame:
        panel = read_table(spark, input_dir, "national_panel")
        panel = panel.withColumn("industry", F.lit(ALL_INDUSTRIES))
        rows = filter_requested_rows(panel, manifests.filter(is_national))
        output.write_csv(
            "national_extract", with_published_headings(rows.orderBy("row_id"))
        )
        return totals_by_manifest(rows, manifests.filter(is_national))

    regional_totals, national_totals, _ = run_concurrently(
        spark,
        extract_regional,
        extract_national,
        lambda: output.report_problems("manifest_extract", unreadable(manifests)),
    )
    readable = manifests.filter("readable").select("file_name")
    return readable.join(
        regional_totals.union(national_totals), "file_name", "left"
    ).fillna(0)


@job
def manifest_cycle(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    store: str | None = None,
) -> DataFrame:
    """Build manifests from the panel, upsert them into the store and write the store's extracts.

    Cycle n writes ``manifest_cycles/<n>/store``, then the extracts, and finally a ``summary`` next
    to the store that records whether every regional manifest was already stored. It starts from
    the store of the last cycle with a summary, falling back to the input store, so an interrupted
    cycle is safe to rerun. The national manifest is always upserted. Returns every file in the
    store with its upsert action and, for readable manifests, the selected row count and employment.

    Args:
        store: Path of a store to start from instead, written elsewhere by a cycle or a sync.
    """
    output = OutputFolder(spark, output_dir)
    last_cycle = _last_completed_cycle(output)
    if store or last_cycle:
        stored = spark.read.parquet(
            store or output.path_of(f"{_CYCLES}/{last_cycle}/store")
        )
    else:
        stored = read_manifests(spark, input_dir).filter(F.col("folder") == STORED)

    calendar = reporting_calendar(read_table(spark, input_dir, "workforce_panel"))
    generated = vintage_manifests(calendar, latest_complete_years(calendar))
    generated = checkpoint(generated.select("file_name", "body"))
    is_national = F.col("file_name").startswith(NATIONAL_NAME)
    classified = checkpoint(classify_incoming(stored, generated.filter(~is_national)))
    changed = (
        classified.filter("status = 'changed'")
        .drop("status")
        .union(generated.filter(is_national))
    )

    cycle_dir = f"{_CYCLES}/{last_cycle + 1}"
    merged = output.write_table(f"{cycle_dir}/store", upsert_manifests(stored, changed))
    totals = _extract(merged, input_dir, output)
    output.write_csv(f"{cycle_dir}/summary", summarize_statuses(classified))
    return merged.select("file_name", "action").join(totals, "file_name", "left")
