"""Helpers for running streaming queries with the ``availableNow`` trigger."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from metrogauge.sources.outputs import OutputFolder
from metrogauge.sources.versioned import VersionedTable

FILES_PER_BATCH = 1000

# Sufficient for state that grows only with the number of time periods.
DEFAULT_STATE_PARTITIONS = 4

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def create_stateful_session(
    spark: SparkSession, num_partitions: int, on_disk: bool = False
) -> SparkSession:
    """Return a copy of the session configured with ``num_partitions`` state store partitions.

    By default Spark uses the session's shuffle partition count and never coalesces state
    partitions, so each one adds overhead to every batch. With ``on_disk``, state is stored in
    RocksDB instead of on the executor heap, unless the session already sets a state store provider.
    These settings are fixed by a query's first run.
    """
    session = spark.newSession()
    inherited = session.conf.getAll
    settings = {_STATE_STORE_PROVIDER_KEY: _ROCKSDB_PROVIDER} if on_disk else {}
    settings |= spark.conf.getAll
    settings["spark.sql.shuffle.partitions"] = str(num_partitions)
    for key, value in settings.items() - inherited.items():
        # Skip application-level configs that cannot be set on another session.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    return session


def process_available_batches(
    stream_df: DataFrame,
    output: OutputFolder,
    name: str,
    write_batch: Callable[[DataFrame, int], object],
    mode: str = "append",
) -> None:
    """Call ``write_batch`` on each available micro-batch, checkpointing to ``<name>_progress``.

    An interrupted batch is replayed with the same batch ID, so ``write_batch`` must be idempotent:
    it must overwrite a location derived from that ID.
    """
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
    )
    query = writer.option(
        "checkpointLocation", output.path_of(f"{name}_progress")
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def get_batch_files(output: OutputFolder, name: str, batch_id: int) -> DataFrame:
    """Read the ``path`` of each file in a batch from a single-source stream's checkpoint log."""
    log_path = f"{output.path_of(f'{name}_progress')}/sources/0/{{{batch_id},{batch_id}.compact}}"
    log_df = output.spark.read.json(log_path, "path string, batchId long").filter(
        f"batchId = {batch_id}"
    )
    return log_df.selectExpr(
        "url_decode(replace(replace(path, ':///', ':/'), '+', '%2B')) path"
    )


def upsert_stream(
    stream_df: DataFrame,
    table: VersionedTable,
    mode: str,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> DataFrame:
    """Transform and upsert each available micro-batch into ``table``, then return its contents."""
    process_available_batches(
        stream_df,
        table.folder,
        table.name,
        lambda batch_df, batch_id: table.commit(batch_id, transform(batch_df)),
        mode,
    )
    return table.read()
