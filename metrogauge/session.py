"""SparkSession setup for the CLI. All jobs can also run in a user-provided session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from metrogauge import filesystem

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site costs several JVM round trips per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Compressed input expands about 10x in memory, so this yields partitions of a few hundred MB.
_INPUT_BYTES_PER_PARTITION = 32 * 2**20
_MAX_PARTITIONS = 200_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("metrogauge")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def size_shuffles(spark: SparkSession, input_dir: str) -> None:
    """Set the shuffle partition count from the input size, unless it is already configured."""
    conf_key = "spark.sql.shuffle.partitions"
    if conf_key not in spark.conf.getAll:
        target_partitions = (
            filesystem.get_size_bytes(spark, input_dir) // _INPUT_BYTES_PER_PARTITION
        )
        cores = spark.sparkContext.defaultParallelism
        spark.conf.set(conf_key, max(cores, min(target_partitions, _MAX_PARTITIONS)))
