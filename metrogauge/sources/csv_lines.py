"""Read delivered CSV files as numbered lines, from either a table or a directory.

Deliveries are parsed in strict mode: headings must match exactly, and each line must have the same
number of fields as its header.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogauge.functions import evaluate_each_once, evaluate_once
from metrogauge.functions.documents import csv_fields, csv_value, has_unclosed_quote
from metrogauge.sources.csv_files import (
    UTF_8,
    CsvFiles,
    decode_bytes,
    parse_header,
    resolve_header_layout,
)

_FILE_COLUMNS = ("file_id", "file_name", "landed_at")


@dataclass(frozen=True)
class LineReader:
    """Parses one type of CSV file into one row per non-empty data line.

    Each row has ``file_id``, ``file_name``, ``landed_at``, ``line_no``, the string columns selected
    and renamed by ``headings``, the raw ``line``, and a ``reason`` if it is malformed.
    """

    headings: Mapping[str, str]
    encoding: str = UTF_8

    def from_table(self, files: DataFrame) -> DataFrame:
        """Parse files stored one per row, as in ``landed_files``."""
        lines = F.split(decode_bytes(F.col("content"), self.encoding), "\r?\n")
        numbered = (
            files.select(*_FILE_COLUMNS, evaluate_once(lines).alias("lines"))
            .withColumn("layout", evaluate_once(self._layout(F.get("lines", 0))))
            .selectExpr(*_FILE_COLUMNS, "layout", "posexplode(lines) as (place, line)")
        )
        # Repartitioning the lines costs far less than parsing them, and removes file size skew.
        parallelism = files.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(parallelism, files.rdd.getNumPartitions())
        return self._parsed(numbered.repartition(num_partitions, "file_id", "place"))

    def from_folder(
        self, spark: SparkSession, path: str, file_filter: Column
    ) -> DataFrame:
        """Read the files whose ``file_name`` matches ``file_filter``, numbered in path order."""
        files = CsvFiles(spark, path, self.encoding, file_filter, strict=True)
        lines = files.lines(resolve_header_layout(F.col("headings"), self.headings))
        return self._parsed(lines.withColumn("place", F.expr("int(line_no - 1)")))

    def _layout(self, header: Column) -> Column:
        return resolve_header_layout(parse_header(header), self.headings)

    def _parsed(self, lines: DataFrame) -> DataFrame:
        values = F.transform(
            "layout.places", lambda index: csv_value(F.get("fields", index))
        )
        reason = F.when(has_unclosed_quote("line"), "unclosed_quote").when(
            F.expr("size(fields) != layout.width"), "wrong_field_count"
        )
        field_exprs = (
            f"picked[{i}] as {name}" for i, name in enumerate(self.headings.values())
        )
        return (
            lines.filter("place > 0 and line != ''")
            .withColumn("fields", evaluate_once(csv_fields("line")))
            .select(
                "*", evaluate_each_once(values.alias("picked"), reason.alias("reason"))
            )
            .selectExpr(
                *_FILE_COLUMNS, "place + 1 as line_no", *field_exprs, "reason", "line"
            )
        )
