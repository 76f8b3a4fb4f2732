"""Maintain and inspect the manifest store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogauge.catalog import job
from metrogauge.functions.codes import NATION
from metrogauge.operators.skew import skew_safe_join
from metrogauge.operators.staging import checkpoint, run_concurrently
from metrogauge.sources.manifests import (
    INCOMING,
    NATIONAL_PREFIX,
    STORED,
    parse_manifests,
    read_manifests,
)
from metrogauge.sources.outputs import OutputFolder
from metrogauge.sources.tables import read_table


def _read_stored_and_incoming(spark: SparkSession, input_dir: str) -> list[DataFrame]:
    manifests = read_manifests(spark, input_dir)
    return [
        manifests.filter(F.col("folder") == folder) for folder in (STORED, INCOMING)
    ]


def classify_incoming(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Assign each incoming file a ``status``: ``unreadable``, ``known`` or ``changed``.

    A file is known if its content matches any stored non-national manifest, regardless of file
    name, whitespace or key order.
    """

    def compute_digests(files: DataFrame) -> DataFrame:
        parsed = parse_manifests(files.select("file_name", "body"))
        return parsed.selectExpr("file_name", "body", "sha2(content, 256) as digest")

    regional = compute_digests(
        stored.filter(~F.col("file_name").startswith(NATIONAL_PREFIX))
    )
    known_digests = checkpoint(
        regional.selectExpr("digest", "true as known").distinct()
    )
    return skew_safe_join(
        compute_digests(incoming), known_digests, "digest", "left"
    ).selectExpr(
        "file_name",
        "body",
        "case when digest is null then 'unreadable' when known then 'known' else 'changed' end"
        " as status",
    )


def upsert_manifests(stored: DataFrame, changed: DataFrame) -> DataFrame:
    """Upsert the ``changed`` files into the store by file name and record each ``action``."""
    existing = stored.selectExpr(
        "file_name", "body as stored_body", "true as was_there"
    )
    return existing.join(
        changed.select("file_name", "body"), "file_name", "full"
    ).selectExpr(
        "file_name",
        "coalesce(body, stored_body) as body",
        "case when body is null then 'kept' when was_there then 'replaced' else 'added' end"
        " as action",
        f"'{STORED}' as folder",
    )


def summarize_statuses(classified: DataFrame) -> DataFrame:
    """Return one row with the file count per status and a flag that is true if none changed."""
    return classified.selectExpr(
        *(
            f"count_if(status = '{status}') as {status}"
            for status in ("known", "changed", "unreadable")
        ),
        "count_if(status = 'changed') = 0 as all_already_stored",
    )


@job
def manifest_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the incoming manifests that a sync would upsert. If empty, no extract is needed."""
    return (
        classify_incoming(*_read_stored_and_incoming(spark, input_dir))
        .filter("status = 'changed'")
        .drop("status")
    )


@job
def manifest_sync(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming manifests with new content into the store, keyed by file name.

    Writes the merged store, a quarantine table of unreadable incoming files and a one-row summary
    of whether every readable file was already stored. The input is never modified, so the job is
    idempotent.
    """
    output = OutputFolder(spark, output_dir)
    stored, incoming = _read_stored_and_incoming(spark, input_dir)
    classified = checkpoint(classify_incoming(stored, incoming))
    merged = upsert_manifests(stored, classified.filter("status = 'changed'"))
    unreadable = classified.filter("status = 'unreadable'")
    return run_concurrently(
        spark,
        lambda: output.write_table("manifest_store", merged).drop("folder"),
        lambda: output.write_table("manifest_quarantine", unreadable),
        lambda: output.write_csv(
            "manifest_sync_summary", summarize_statuses(classified)
        ),
    )[0]


@job
def manifest_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize each manifest's filters and count its geographies missing from the panel."""
    metadata_cols = ["folder", "file_name", "readable", "geo_count"]
    filter_cols = ["first_quarter", "last_quarter", "firm_ages", "educations"]
    summaries = parse_manifests(read_manifests(spark, input_dir)).withColumns(
        {
            "geo_count": F.expr("bigint(array_size(geo_ids))"),
            "first_quarter": F.array_min("quarters"),
            "last_quarter": F.array_max("quarters"),
        }
    )
    requested_geos = summaries.selectExpr(
        *metadata_cols, *filter_cols, "explode_outer(geo_ids) as geography"
    )
    panel = read_table(spark, input_dir, "workforce_panel", ["geography"])
    panel_geos = checkpoint(panel.distinct().withColumn("seen", F.lit(True)))
    unknown_count_sql = f"count_if(seen is null and geography != '{NATION}')"
    counts = (
        skew_safe_join(requested_geos, panel_geos, "geography", "left")
        .groupBy(*metadata_cols, *filter_cols)
        .agg(F.expr(f"if(readable, {unknown_count_sql}, null) as unknown_geo_count"))
    )
    return counts.select(*metadata_cols, "unknown_geo_count", *filter_cols)
