"""Materialize intermediate results so that they survive executor loss.

Results are written to the shared directory configured in ``spark.checkpoint.dir`` and deleted
when they are released or the application exits.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from pathlib import Path
from typing import TypeVar
from urllib.parse import urlparse
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from metrogauge import filesystem
from metrogauge.operators.sizes import store_and_measure

Result = TypeVar("Result")

# The directory that this run created for each materialized DataFrame.
_STORAGE_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SCOPED_FRAMES: ContextVar[set[DataFrame]] = ContextVar("stored_in_scope")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, defaulting to a temporary one in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            not current_dir
            or urlparse(configured_dir).path.strip("./") + "/" not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
        return configured_dir
    if not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = Path(tempfile.mkdtemp(prefix="metrogauge-")).as_uri()
        filesystem.delete_on_exit(spark, temp_dir)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_staging_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return filesystem.join(
        get_checkpoint_dir(spark), f"metrogauge-{purpose}-{uuid.uuid4().hex}"
    )


def _noted(stored: DataFrame, folder: str) -> DataFrame:
    filesystem.delete_on_exit(stored.sparkSession, folder)
    _STORAGE_PATHS[stored] = folder
    _SCOPED_FRAMES.get(set()).add(stored)
    return stored


def _write_checkpoint(frame: DataFrame) -> DataFrame:
    get_checkpoint_dir(frame.sparkSession)
    stored = frame.checkpoint()
    return _noted(
        stored, stored._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )


def _as_table(frame: DataFrame, compression: str | None = None) -> DataFrame:
    spark = frame.sparkSession
    path = new_staging_path(spark, "stage")
    frame.write.parquet(path, compression=compression)
    return _noted(spark.read.schema(frame.schema).parquet(path), path)


def checkpoint(frame: DataFrame, measured: bool = True) -> DataFrame:
    """Eagerly checkpoint a DataFrame, preserving its partitions and their row order.

    Its size is recorded during the write. Pass ``measured=False`` if no join will need the size.
    """
    return (
        store_and_measure(_write_checkpoint, frame)
        if measured
        else _write_checkpoint(frame)
    )


def stage_to_parquet(
    frame: DataFrame, measured: bool = True, compact: bool = False
) -> DataFrame:
    """Materialize a DataFrame as Parquet and read it back.

    Prefer this to :func:`checkpoint` for large DataFrames, because readers can prune columns, and
    in loops, because Spark's size estimates are reset instead of multiplying with every join.
    ``compact`` uses zstd, trading a little time for better compression of text-heavy data.
    """
    materialize = partial(_as_table, compression="zstd") if compact else _as_table
    return store_and_measure(materialize, frame) if measured else materialize(frame)


def release(frame: DataFrame) -> None:
    """Delete the files of a DataFrame that is no longer needed. No-op if not materialized here."""
    if path := _STORAGE_PATHS.pop(frame, None):
        filesystem.delete_temp_dir(frame.sparkSession, path)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, release every DataFrame that this thread materialized within the scope.

    Yields a function that retains a DataFrame by moving it to the enclosing scope.
    """
    current_scope = set()
    outer_scope = _SCOPED_FRAMES.get(set())

    def retain(frame: DataFrame) -> DataFrame:
        current_scope.remove(frame)
        outer_scope.add(frame)
        return frame

    token = _SCOPED_FRAMES.set(current_scope)
    try:
        yield retain
    finally:
        _SCOPED_FRAMES.reset(token)
        for frame in current_scope:
            release(frame)


def spread(frame: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a small scan or checkpoint across all cores before expensive per-row work.

    Input that already has enough partitions, as all large input does, is not shuffled.
    """
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(parallelism, *partition_cols)
        if frame.rdd.getNumPartitions() < parallelism
        else frame
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently so that small stages do not leave executors idle."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
