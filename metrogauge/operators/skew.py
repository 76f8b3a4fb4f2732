"""Joins and per-key operations that stay balanced under data skew.

A key is *hot* if its workload exceeds the per-task target: half that of an average shuffle
partition. There are fewer than twice as many hot keys as partitions, so the list is always small.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from metrogauge.functions import quoted
from metrogauge.operators.sizes import recorded_size, row_bytes_sql, size_of

MIN_HOT_ROWS_SETTING = "spark.metrogauge.minHotRows"
_DEFAULT_MIN_HOT_ROWS = 100_000
_BUCKETS_PER_SPLIT = 16
_BYTE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}

Step = Callable[[DataFrame], DataFrame]


def _broadcast_limit(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * _BYTE_UNITS[unit]


def fits_in_broadcast(df: DataFrame) -> bool:
    """Return whether the measured size of ``df`` is within the session's broadcast threshold."""
    limit = _broadcast_limit(df.sparkSession)
    return limit >= 0 and size_of(df).bytes <= limit


def hash_keys(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the key columns. Hashes depend on type, so keys are cast to their types in ``df``."""
    return F.xxhash64(
        *(F.col(key).try_cast(dtype) for key, dtype in df.select(*keys).dtypes)
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _split_limits(spark: SparkSession, row_cost: int) -> tuple[int, int]:
    """Return the maximum useful number of splits and the minimum rows that justify a split."""
    min_hot_rows = spark.conf.get(MIN_HOT_ROWS_SETTING, str(_DEFAULT_MIN_HOT_ROWS))
    return 2 * shuffle_partitions(spark), max(int(min_hot_rows) // row_cost, 1)


def hash_bucket(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return the hash ``bucket`` in which :meth:`HotKeys.by_rows` counts a row."""
    num_buckets = _split_limits(df.sparkSession, 1)[0] * _BUCKETS_PER_SPLIT
    return F.pmod(hash_keys(df, keys), F.lit(num_buckets))


def fits_in_one_task(spark: SparkSession, rows: int, row_cost: int = 1) -> bool:
    """Return whether this row count is too low to be hot even if all rows share one key."""
    return rows <= _split_limits(spark, row_cost)[1]


class HotKeys:
    """Hot keys, the number of splits for each, and the total row count (``rows``) if known."""

    def __init__(
        self,
        spark: SparkSession,
        bucket: Column,
        pieces: pa.Table,
        rows: int | None = None,
    ):
        hot_buckets = pieces.rename_columns(["_bucket", "_pieces"]).filter(
            pc.field("_pieces") > 1
        )
        self.found = hot_buckets.num_rows > 0
        self.any_rows = pieces.num_rows > 0
        self._bucket, self.rows = bucket, rows
        # Spark stops reading an Arrow table at its first empty chunk.
        self._hot = (
            spark.createDataFrame(hot_buckets.combine_chunks()) if self.found else None
        )

    @classmethod
    def by_rows(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        row_cost: int = 1,
        bucket_counts: DataFrame | None = None,
    ) -> HotKeys:
        """Detect hot keys by row count, weighting each row as ``row_cost`` ordinary rows.

        Rows are counted in a fixed number of hash buckets regardless of key cardinality. This never
        misses a hot key, and splitting the few other keys in its bucket does not affect results.

        Args:
            bucket_counts: Precomputed counts, as ``rows`` per :func:`hash_bucket`, used instead of
                scanning ``df``. They may be overestimates, and a bucket may appear more than once.
        """
        max_splits, min_rows = _split_limits(df.sparkSession, row_cost)
        if (size := recorded_size(df)) and size.rows <= min_rows:
            single_split = pa.table({"bucket": [0], "pieces": [1]})
            return cls(df.sparkSession, F.lit(0), single_split, size.rows)
        bucket = hash_bucket(df, keys)
        if bucket_counts is None:
            counts = df.groupBy(bucket.alias("bucket")).count().toArrow()
        else:
            counts = (
                bucket_counts.groupBy("bucket")
                .agg(F.sum("rows").alias("count"))
                .toArrow()
            )
        rows = counts["count"].to_numpy()
        split_size = max(rows.sum() // max_splits + 1, min_rows)
        splits = {
            "bucket": counts["bucket"],
            "pieces": (rows + split_size - 1) // split_size,
        }
        return cls(df.sparkSession, bucket, pa.table(splits), int(rows.sum()))

    def with_pieces(self, df: DataFrame) -> DataFrame:
        """Add the key's split count as ``_pieces`` (1 unless hot). Requires the key columns."""
        if not self.found:
            return df.withColumn("_pieces", F.lit(1))
        bucketed_df = df.withColumn("_bucket", self._bucket)
        joined_df = bucketed_df.join(F.broadcast(self._hot), "_bucket", "left")
        return joined_df.withColumn("_pieces", F.expr("coalesce(_pieces, 1)")).drop(
            "_bucket"
        )

    def scatter(
        self, df: DataFrame, salt_col: str, hash_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Salt each row by hashing its content, so that task retries are deterministic.

        If ``hash_cols`` is given, rows of a key that match on those columns get the same salt.
        """
        hashable_cols = (
            name for name, dtype in df.dtypes if not re.search("map<|variant", dtype)
        )
        salt = F.pmod(F.xxhash64(*map(quoted, hash_cols or hashable_cols)), "_pieces")
        return self.with_pieces(df).withColumn(salt_col, salt).drop("_pieces")

    def replicate(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row once for every salt value of its key."""
        salts = F.expr("explode(sequence(0L, _pieces - 1))")
        return self.with_pieces(df).withColumn(salt_col, salts).drop("_pieces")

    def route(self, df: DataFrame, default_step: Step, hot_step: Step) -> DataFrame:
        """Apply ``hot_step`` to rows with hot keys and ``default_step`` to all other rows."""
        if not self.found:
            return default_step(df)
        tagged_df = self.with_pieces(df)
        return default_step(
            tagged_df.filter("_pieces = 1").drop("_pieces")
        ).unionByName(hot_step(tagged_df.filter("_pieces > 1").drop("_pieces")))


class _Tiling(NamedTuple):
    """Salting plan for both sides of a join, covering keys that produce many row pairs."""

    left: HotKeys
    right: HotKeys
    can_broadcast: bool


def _plan_tiling(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    row_cost: int,
    right_width: int,
) -> _Tiling:
    """Count pairs and measure ``right`` in one pass; balance tile sides to minimize replication."""
    spark = left.sparkSession
    bucket = hash_keys(left, keys)
    observation = Observation()
    max_splits, min_pairs = _split_limits(spark, row_cost)
    top_buckets = (
        left.select(bucket.alias("bucket"), F.expr("bigint(null) as bytes"))
        .union(right.select(bucket, F.expr(row_bytes_sql(right))))
        .groupBy("bucket")
        .agg(
            F.expr("greatest(count_if(bytes is null), 1D) as lefts"),
            F.expr("greatest(count(bytes), 1D) as rights"),
            F.expr("sum(bytes) as bytes"),
        )
        .withColumn("pairs", F.expr("lefts * rights"))
        .observe(
            observation,
            *(F.expr(f"coalesce(sum({x}), 0) as {x}") for x in ("pairs", "bytes")),
        )
        .filter(f"pairs > {min_pairs}")
        .orderBy(F.desc("pairs"))
        .limit(max_splits)
        .toArrow()
    )
    left_counts = top_buckets["lefts"].to_numpy()
    right_counts = top_buckets["rights"].to_numpy()
    num_tiles = np.ceil(
        left_counts
        * right_counts
        / max(observation.get["pairs"] / max_splits, min_pairs)
    )
    ideal_left_splits = np.sqrt(num_tiles * left_counts / (right_counts * right_width))
    # The right side cannot have more splits than rows.
    left_splits = np.ceil(
        np.clip(ideal_left_splits, num_tiles / right_counts, num_tiles)
    )
    hot_keys = (
        HotKeys(
            spark,
            bucket,
            pa.table({"bucket": top_buckets["bucket"], "cuts": splits.astype(int)}),
        )
        for splits in (left_splits, np.ceil(num_tiles / left_splits))
    )
    return _Tiling(
        *hot_keys,
        all(num_tiles <= 1) and observation.get["bytes"] <= _broadcast_limit(spark),
    )


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    many_to_many: bool = False,
    row_cost: int = 1,
    right_width: int = 1,
) -> DataFrame:
    """Equi-join two DataFrames without forcing a hot join key through a single task.

    ``right`` is measured and broadcast if it fits. Otherwise the hot keys of ``left`` are salted.
    Set ``many_to_many`` (inner joins only) if ``right`` can also have many rows per key; hot keys
    are then detected by pair count and salted on both sides, however small ``right`` is.
    ``row_cost`` is the downstream cost of a joined row relative to an ordinary row. ``right_width``
    is the size of a right row relative to a left row; higher values favour replicating left rows.

    Both inputs may be scanned more than once, so materialize any that is expensive to compute. A
    materialized DataFrame passed unchanged reuses its recorded size. Salts are derived from row
    content, so add an ID column if many rows can be exact duplicates.
    """
    if how not in ("inner", "left", "left_semi", "left_anti") or (
        many_to_many and how != "inner"
    ):
        raise ValueError(f"a {how} join cannot be salted this way")
    keys = [on] if isinstance(on, str) else list(on)
    tiling = (
        _plan_tiling(left, right, keys, row_cost, right_width) if many_to_many else None
    )
    if tiling.can_broadcast if tiling else fits_in_broadcast(right):
        return left.join(F.broadcast(right), keys, how)

    hot_left = tiling.left if tiling else HotKeys.by_rows(left, keys, row_cost)
    hot_right = tiling and tiling.right
    salt_cols = []
    if hot_left.found:
        salt_cols.append("_left_salt")
        left, right = hot_left.scatter(left, salt_cols[-1]), hot_left.replicate(
            right, salt_cols[-1]
        )
    if hot_right and hot_right.found:
        salt_cols.append("_right_salt")
        left, right = hot_right.replicate(left, salt_cols[-1]), hot_right.scatter(
            right, salt_cols[-1]
        )
    if salt_cols:
        # Pin the partition count: AQE sizes tasks by input bytes and would coalesce the splits.
        num_partitions = shuffle_partitions(left.sparkSession)
        left, right = (
            side.repartition(num_partitions, *keys, *salt_cols)
            for side in (left, right)
        )
    # Spark underestimates the size of exploded DataFrames; the hint prevents an auto-broadcast.
    return left.join(right.hint("merge"), keys + salt_cols, how).drop(*salt_cols)


def apply_by_key_size(
    df: DataFrame, keys: Sequence[str], default_step: Step, hot_step: Step
) -> DataFrame:
    """Process hot keys separately from all other keys and union the results.

    ``default_step`` may process a whole key in one task, typically with a window and one shuffle.
    ``hot_step`` receives the keys that are too large for that and must return the same columns.
    """
    return HotKeys.by_rows(df, keys).route(df, default_step, hot_step)
