"""Read delivered workforce extracts and population files as typed rows.

Rejected lines are kept in the result, with a ``reason`` and their raw text in ``line``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogauge import filesystem
from metrogauge.functions import evaluate_each_once
from metrogauge.functions.codes import ALL_INDUSTRIES, is_extract_file
from metrogauge.functions.numbers import cast_if_matches, to_year
from metrogauge.operators.ordering import last_per_key
from metrogauge.operators.staging import checkpoint
from metrogauge.sources.csv_files import LATIN_1
from metrogauge.sources.csv_lines import LineReader
from metrogauge.sources.tables import (
    EXTRACT_HEADINGS,
    POPULATION_HEADINGS,
    find_table,
    read_table,
    stream_files,
    stream_table,
)

EXTRACTS = "extracts"
POPULATION = "population"

# Sort keys for precedence: later files and lines supersede earlier ones.
FILE_ORDER = ("landed_at", "file_id")
DELIVERY_ORDER = (*FILE_ORDER, "line_no")

_READERS = {
    EXTRACTS: LineReader(EXTRACT_HEADINGS),
    POPULATION: LineReader(POPULATION_HEADINGS, LATIN_1),
}
_REJECTED_TEXT = "if(reason is null, null, line)"


def _read_lines(
    spark: SparkSession, input_dir: str, folder: str, file_filter: Column
) -> DataFrame:
    """Read a folder's lines from the ``landed_files`` table, falling back to the subdirectory."""
    if find_table(spark, input_dir, "landed_files"):
        files = read_table(spark, input_dir, "landed_files")
        return _READERS[folder].from_table(
            files.filter((F.col("folder") == folder) & file_filter)
        )
    return _READERS[folder].from_folder(
        spark, filesystem.join(input_dir, folder), file_filter
    )


def _cast_and_validate_extracts(lines: DataFrame) -> DataFrame:
    period = evaluate_each_once(
        to_year("year").alias("year"),
        cast_if_matches("quarter", "[1-4]", "int").alias("quarter"),
    )
    with_period = lines.select(*lines.drop("year", "quarter").columns, period)
    reason = F.expr("""case when reason is not null then reason
                when geography is null then 'no_geography'
                when year is null then 'bad_year'
                when quarter is null then 'bad_quarter' end""")
    validated = with_period.withColumns(
        {
            "industry": F.coalesce("industry", F.lit(ALL_INDUSTRIES)),
            "emp": cast_if_matches("emp", "-?[0-9]{1,18}", "bigint"),
            "reason": reason,
        }
    )
    return validated.withColumn("line", F.expr(_REJECTED_TEXT)).select(lines.columns)


def read_extract_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the lines of the delivered extracts, excluding working copies and backups."""
    return _cast_and_validate_extracts(
        _read_lines(spark, input_dir, EXTRACTS, is_extract_file())
    )


def stream_extract_files(
    spark: SparkSession, input_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream extracts from the ``landed_files`` table, falling back to the subdirectory.

    Pass each micro-batch through :func:`deduplicate_files`.
    """
    if find_table(spark, input_dir, "landed_files"):
        landed_files = stream_table(spark, input_dir, "landed_files", files_per_batch)
        return landed_files.filter(F.col("folder") == EXTRACTS)
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    extracts_dir = filesystem.join(input_dir, EXTRACTS)
    return stream_files(spark, extracts_dir, "binaryFile", schema, files_per_batch)


def deduplicate_files(
    batch: DataFrame, list_paths: Callable[[], DataFrame]
) -> DataFrame:
    """Convert a micro-batch to ``landed_files`` rows, deduplicating file-source rows by path.

    Spark duplicates a batch's files if a file name contains a glob character, such as ``[``, and
    emits no row for an empty file. The batch's paths from ``list_paths`` are used to correct both.
    """
    if "path" not in batch.columns:
        return batch
    loaded = batch.selectExpr("path", "modificationTime as landed_at", "content")
    placeholders = list_paths().selectExpr("path", "timestamp(null)", "binary('')")
    files = last_per_key(
        loaded.union(placeholders), ["path"], ["landed_at"], ["content"]
    )
    id_cols = {
        "file_id": F.xxhash64("path"),
        "file_name": F.expr("split_part(path, '/', -1)"),
    }
    return checkpoint(files.withColumns(id_cols))


def parse_extract_lines(files: DataFrame) -> DataFrame:
    """Parse the given ``landed_files`` rows in the same way as :func:`read_extract_lines`."""
    return _cast_and_validate_extracts(
        _READERS[EXTRACTS].from_table(files.filter(is_extract_file()))
    )


def read_population_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the lines of the delivered population files."""
    return _read_lines(spark, input_dir, POPULATION, F.lit(True)).withColumns(
        {
            "popestimate2022": cast_if_matches(
                "popestimate2022", "[0-9]{1,18}", "bigint"
            ),
            "line": F.expr(_REJECTED_TEXT),
        }
    )
