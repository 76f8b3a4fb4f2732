"""Write job outputs: reports, tables and quarantined records."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from metrogauge import filesystem
from metrogauge.operators.staging import new_staging_path, release, stage_to_parquet

log = logging.getLogger(__name__)

# Standard CSV: header row, quotes escaped by doubling, whitespace preserved, null as an empty field.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_OUTPUT_NAME = re.compile(r"\w[\w=.-]*(/\w[\w=.-]*)*")

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES_LOCK = Lock()
# Half of Parquet's default row group size, so two open files buffer no more than one normally does.
_HALF_ROW_GROUP_BYTES = 64 * 2**20


@contextmanager
def _allow_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Let each task write two output partitions at once, avoiding a sort by partition column."""
    with _OPEN_FILES_LOCK:
        original_limit = spark.conf.get(_OPEN_FILES_SETTING)
        # Spark falls back to sorting as soon as the limit is reached, so it must exceed two.
        spark.conf.set(_OPEN_FILES_SETTING, max(int(original_limit), 3))
        try:
            yield
        finally:
            spark.conf.set(_OPEN_FILES_SETTING, original_limit)


class OutputFolder:
    """A directory of named outputs, each written in parallel as a directory of part files.

    Each write overwrites only its own output, so reruns are idempotent and other contents of the
    directory are untouched. If no path is given, a new one under ``spark.checkpoint.dir`` is used.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path) if path else new_staging_path(spark, "output")

    def path_of(self, name: str) -> str:
        """Return an output's path. The name must not resolve to this directory or outside it."""
        if not _OUTPUT_NAME.fullmatch(name):
            raise ValueError(f"{name!r} is not a valid output name")
        return filesystem.join(self.path, name)

    def _is_replaceable(self, path: str) -> bool:
        """Check if an existing path is an empty directory or a complete or partial Spark output."""
        has_match = partial(filesystem.matches_any, self.spark)
        return has_match(f"{path}/{{_SUCCESS,_temporary,__magic*,part-*,*=*}}") or not (
            has_match(f"{path}/*") or filesystem.is_file(self.spark, path)
        )

    def _save(
        self,
        name: str,
        writer: DataFrameWriter,
        file_format: str,
        *append_writers: DataFrameWriter,
    ) -> str:
        """Overwrite an output, then run ``append_writers``. Only the last write adds _SUCCESS."""
        path = self.path_of(name)
        if filesystem.exists(self.spark, path) and not self._is_replaceable(path):
            raise FileExistsError(f"{path} is in the way and is not an earlier output")
        for index, part_writer in enumerate([writer, *append_writers]):
            options = {
                "partitionOverwriteMode": "static",
                "mapreduce.fileoutputcommitter.marksuccessfuljobs": index
                == len(append_writers),
            }
            part_writer.save(
                path, file_format, mode="append" if index else "overwrite", **options
            )
        log.info("wrote %s", path)
        return path

    def write_csv(self, name: str, df: DataFrame, split_by: Sequence[str] = ()) -> None:
        """Write CSV with a header row, partitioned by ``split_by``."""
        self._save(name, df.write.partitionBy(*split_by).options(**CSV_DIALECT), "csv")

    def read_csv(self, name: str) -> DataFrame:
        """Read a CSV output back as string columns named by its header."""
        return self.spark.read.options(**CSV_DIALECT).csv(
            self.path_of(name), multiLine=True
        )

    def write_table(
        self, name: str, df: DataFrame, split_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back, so downstream steps do not recompute it."""
        path = self._save(name, df.write.partitionBy(*split_by), "parquet")
        return self.spark.read.schema(df.schema).parquet(path)

    def write_screened(
        self, name: str, df: DataFrame, is_invalid: Column, direct: bool = False
    ) -> tuple[DataFrame, DataFrame]:
        """Write accepted and quarantined rows in one pass over the input, and return both.

        They go to the partitions ``outcome=accepted`` and ``outcome=quarantined``. Writing both at
        once would make each task sort all its rows, so each is copied from a staging table.

        Args:
            direct: Skip both the sort and the staging table by keeping one file open per outcome.
                This changes a session config for the duration of the write, so no other thread in
                the session should write a partitioned table concurrently.
        """
        outcome = F.when(is_invalid, "quarantined").otherwise("accepted")
        classified = df.withColumn("outcome", outcome)
        if direct:
            writer = classified.write.option(
                "parquet.block.size", _HALF_ROW_GROUP_BYTES
            )
            with _allow_concurrent_writers(self.spark):
                path = self._save(name, writer.partitionBy("outcome"), "parquet")
        else:
            classified = stage_to_parquet(classified, measured=False)

            def make_writer(value: str) -> DataFrameWriter:
                # Spark only skips the sort if the partition column is a literal.
                rows = classified.filter(F.col("outcome") == value).withColumn(
                    "outcome", F.lit(value)
                )
                return rows.write.partitionBy("outcome")

            path = self._save(
                name, make_writer("accepted"), "parquet", make_writer("quarantined")
            )
            release(classified)
        table = self.spark.read.schema(classified.schema).parquet(path)
        return (
            table.filter("outcome = 'accepted'").drop("outcome"),
            table.filter("outcome = 'quarantined'").drop("outcome"),
        )

    def write_documents(self, name: str, df: DataFrame) -> None:
        """Write each row's ``body`` to a file named ``file_name``. Meant for small DataFrames."""
        writer = df.select("file_name", "body").write.partitionBy("file_name")
        path = self._save(name, writer.option("compression", "none"), "text")
        for partition_dir in filesystem.glob(
            self.spark, filesystem.join(path, "file_name=*")
        ):
            file_name = unquote(partition_dir.rpartition("file_name=")[2])
            filesystem.promote_single_part_file(
                self.spark, partition_dir, self.path_of(f"{name}/{file_name}")
            )

    def report_problems(self, name: str, problems: DataFrame) -> None:
        """Write the inputs a job skipped to ``<name>_problems`` and log the counts as warnings.

        The ``problem`` column holds the reason each input was skipped.
        """
        report_name = f"{name}_problems"
        self.write_csv(report_name, problems.hint("rebalance"))
        for problem, count in sorted(
            self.read_csv(report_name).groupBy("problem").count().collect()
        ):
            log.warning(
                "%s passed over %d inputs (%s); see %s",
                name,
                count,
                problem,
                report_name,
            )
