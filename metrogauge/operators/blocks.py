"""Process large tables in tasks of bounded size, keeping related rows co-located.

A *block* is the set of rows that share a few key columns, such as place and year. Partitioning by
block improves compression in shuffles and files, and lets later aggregations reduce rows locally.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogauge.operators.skew import (
    HotKeys,
    Step,
    fits_in_one_task,
    hash_keys,
    shuffle_partitions,
)

ROWS_PER_TASK_SETTING = "spark.metrogauge.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 500_000

# Spark streams shuffle output for up to 200 partitions, but buffers and spills it above that. Tasks
# may therefore grow to several times their target size before that limit is exceeded.
_STREAMED_PARTITIONS = 200
_MAX_BLOCK_LOAD_FACTOR = 8

# Size of the block bitmap, regardless of the number of blocks.
_BITMAP_BITS = 2**24


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of tasks needed to sort the rows in memory, at least one per core."""
    ideal_tasks = row_count / int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK))
    )
    capped_tasks = min(
        ceil(ideal_tasks), max(_STREAMED_PARTITIONS, shuffle_partitions(spark))
    )
    return max(
        spark.sparkContext.defaultParallelism,
        capped_tasks,
        ceil(ideal_tasks / _MAX_BLOCK_LOAD_FACTOR),
    )


def apply_by_block(
    df: DataFrame,
    block_cols: Sequence[str],
    step: Step,
    hot_step: Step | None = None,
    row_cost: int = 1,
    tallies: DataFrame | None = None,
) -> DataFrame:
    """Partition ``df`` by block and apply ``step``.

    Every grouping and window in ``step`` must include ``block_cols``.

    When most keys have one row, map-side aggregation saves nothing but makes each task sort its
    whole input. The rows are therefore counted and repartitioned by block first, into as many tasks
    as they need, and that one shuffle serves the whole step. ``df`` is read multiple times.

    Args:
        hot_step: Handles hot blocks and small inputs without that shuffle. Defaults to ``step``,
            so that partial aggregation still shrinks a hot key before it reaches a single task.
        row_cost: The cost of one row in the step, relative to a plain row.
        tallies: Row counts by block, to skip the counting pass; see :meth:`HotKeys.by_rows`.
    """
    spark = df.sparkSession
    hot_step = hot_step or step
    hot_keys = HotKeys.by_rows(df, block_cols, row_cost, tallies)
    if fits_in_one_task(spark, hot_keys.rows, row_cost):
        return hot_step(df)
    num_tasks = estimate_task_count(spark, hot_keys.rows * row_cost)
    return hot_keys.route(
        df, lambda rows: step(rows.repartition(num_tasks, *block_cols)), hot_step
    )


def split_affected_blocks(
    df: DataFrame, other: DataFrame, block_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into the blocks that may occur in ``other`` and the rest.

    Only a bitmap of bounded size is broadcast. There are no false negatives, but hash collisions
    can cause false positives. Key comparison is null-safe.
    """
    bit_index = F.pmod(hash_keys(df, block_cols), F.lit(_BITMAP_BITS)).cast("int")
    word_index = F.shiftright(bit_index, 6)
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index % 64)
    bitmap = F.broadcast(
        other.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    is_affected = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) != 0
    )
    return df.join(bitmap, is_affected, "left_semi"), df.join(
        bitmap, is_affected, "left_anti"
    )
