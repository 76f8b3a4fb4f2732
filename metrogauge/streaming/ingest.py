"""Streaming ingestion of CSV extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogauge.catalog import job
from metrogauge.functions.codes import is_extract_file
from metrogauge.sources.deliveries import (
    deduplicate_files,
    parse_extract_lines,
    stream_extract_files,
)
from metrogauge.sources.outputs import OutputFolder
from metrogauge.sources.versioned import VersionedTable
from metrogauge.streaming.runner import (
    FILES_PER_BATCH,
    process_available_batches,
    get_batch_files,
)


@job
def stream_extract_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest each landed extract exactly once and return a ledger of per-file load results.

    Accepted and quarantined lines are appended to ``ingested_rows``, partitioned by batch. The
    ledger is computed from the written lines and committed last, so it only counts persisted data.
    ``total_emp`` is null on 64-bit overflow, so that one bad file cannot block the stream.
    """
    output = OutputFolder(spark, output_dir)
    ledger = VersionedTable(
        output,
        "ingest_ledger",
        "file_id bigint, file_name string, status string, accepted_lines bigint,"
        " rejected_lines bigint, total_emp bigint",
        ("file_id",),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        files_df = deduplicate_files(
            batch_df, lambda: get_batch_files(output, ledger.name, batch_id)
        )
        accepted_df, rejected_df = output.write_screened(
            f"ingested_rows/batch={batch_id}",
            parse_extract_lines(files_df),
            F.isnotnull("reason"),
        )
        stats_df = (
            accepted_df.unionByName(rejected_df)
            .groupBy("file_id")
            .agg(
                F.expr("count_if(reason is null) as accepted_lines"),
                F.expr("count(reason) as rejected_lines"),
                F.expr("try_sum(if(reason is null, coalesce(emp, 0), 0)) as total_emp"),
            )
        )
        status = (
            F.when(is_extract_file(), "loaded").otherwise("skipped").alias("status")
        )
        ledger_df = files_df.select("file_id", "file_name", status).join(
            stats_df, "file_id", "left"
        )
        ledger_df = ledger_df.withColumn(
            "total_emp", F.expr("nvl2(accepted_lines, total_emp, 0)")
        )
        ledger.commit(
            batch_id, ledger_df.fillna(0, ["accepted_lines", "rejected_lines"])
        )

    process_available_batches(
        stream_extract_files(spark, input_dir, files_per_batch),
        output,
        ledger.name,
        write_batch,
    )
    return ledger.read()
