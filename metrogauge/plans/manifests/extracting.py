"""Extract the panel rows requested by manifests."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogauge.catalog import job
from metrogauge.functions.labels import has_known_labels, slot
from metrogauge.functions.periods import quarter_label
from metrogauge.operators.skew import skew_safe_join
from metrogauge.operators.staging import checkpoint, run_concurrently
from metrogauge.plans.workforce.cells import (
    EXTRACT_COLUMNS,
    filter_with_pushdown,
    write_yearly_extracts,
)
from metrogauge.sources.manifests import (
    EDUCATION_CODES,
    EXTENSION,
    FIRM_AGE_CODES,
    STORED,
    parse_manifests,
    read_manifests,
)
from metrogauge.sources.outputs import OutputFolder
from metrogauge.sources.tables import read_table

_REQUEST_KEY = ("geography", "industry", "year", "quarter")


def _expand_requests(manifests: DataFrame, *extra_keys: str) -> DataFrame:
    """Return one row per requested geography, industry and quarter, with a label-pair bitmask.

    Bitmasks are computed per manifest before they are merged, so a firm age from one manifest
    never combines with an education level from another. Even when manifests overlap, a panel row
    matches at most one request, or one per distinct value of the ``extra_keys`` columns.
    """
    bitmask_sql = " + ".join(
        f"if(array_contains(firm_ages, '{age}') and array_contains(educations, '{education}'),"
        f" {1 << bit_index}, 0)"
        for bit_index, (age, education) in enumerate(
            product(FIRM_AGE_CODES, EDUCATION_CODES)
        )
    )
    periods_sql = """transform(quarters, label -> struct(
        label,
        try_cast(split_part(label, '.', 1) as int) as year,
        try_cast(split_part(label, '.', 2) as int) as quarter
    ))"""
    periods = F.filter(
        F.expr(periods_sql), lambda p: p.label == quarter_label(p.year, p.quarter)
    )
    with_bitmask = manifests.select(
        *extra_keys,
        "geo_ids",
        "industries",
        periods.alias("periods"),
        F.expr(f"{bitmask_sql} as slots"),
    )
    # The shuffle for distinct also distributes a large manifest's geographies across tasks.
    geographies = (
        with_bitmask.withColumn("geography", F.explode("geo_ids"))
        .drop("geo_ids")
        .distinct()
    )
    return (
        geographies.withColumn("industry", F.explode("industries"))
        .select("*", F.inline("periods"))
        .groupBy(*extra_keys, *_REQUEST_KEY)
        .agg(F.bit_or("slots").alias("slots"))
    )


def filter_requested_rows(panel: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return each panel row once if it matches all criteria of at least one parsed manifest."""
    requests = checkpoint(_expand_requests(manifests))
    candidates = filter_with_pushdown(
        panel, requests.select("industry", "year", "quarter")
    )
    matched = skew_safe_join(
        candidates.filter(has_known_labels()), requests, _REQUEST_KEY
    )
    return matched.filter(F.bit_get("slots", slot()) == 1).select(panel.columns)


def totals_by_manifest(rows: DataFrame, manifests: DataFrame) -> DataFrame:
    """Compute ``extract_rows`` and ``total_emp`` for each ``file_name`` that matches any row."""
    cell_totals = rows.groupBy(*_REQUEST_KEY, slot().alias("slot")).agg(
        F.count("*").alias("copies"), F.sum("emp").alias("emp")
    )
    return (
        skew_safe_join(
            _expand_requests(manifests, "file_name"),
            checkpoint(cell_totals),
            _REQUEST_KEY,
        )
        .filter("bit_get(slots, slot) = 1")
        .groupBy("file_name")
        .agg(F.sum("copies").alias("extract_rows"), F.sum("emp").alias("total_emp"))
    )


def parse_active_manifests(store: DataFrame) -> DataFrame:
    """Parse the manifests in a store, excluding backup files."""
    return parse_manifests(store.filter(F.col("file_name").endswith(EXTENSION)))


def unreadable(manifests: DataFrame) -> DataFrame:
    """Return problem records for manifests that are not JSON objects and so select no rows."""
    return manifests.filter("not readable").selectExpr(
        "file_name", "'unreadable' as problem"
    )


@job
def manifest_extract(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the panel rows requested by the stored manifests, as one CSV extract per year.

    Backup files are ignored. Unreadable manifests are reported and skipped.
    """
    output = OutputFolder(spark, output_dir)
    manifests = parse_active_manifests(
        read_manifests(spark, input_dir).filter(F.col("folder") == STORED)
    )
    panel = read_table(
        spark, input_dir, "workforce_panel", ["row_id", *EXTRACT_COLUMNS]
    )
    rows = checkpoint(filter_requested_rows(panel, manifests), measured=False)
    run_concurrently(
        spark,
        lambda: write_yearly_extracts(output, "manifest_extract", rows),
        lambda: output.report_problems("manifest_extract", unreadable(manifests)),
    )
    return rows
