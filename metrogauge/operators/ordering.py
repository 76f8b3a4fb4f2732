"""Select and number rows by an explicit ordering, without moving them to a single partition."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrogauge.functions import ColumnOrName
from metrogauge.operators.blocks import apply_by_block
from metrogauge.operators.skew import skew_safe_join
from metrogauge.operators.staging import checkpoint

# monotonically_increasing_id() puts the row number in these low bits and the partition ID above.
_ROW_BITS = 33
_PARTITION_ID_SQL = f"cast(shiftright(_id, {_ROW_BITS}) as int)"


def _reduce_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
    agg_func: Callable[[Column], Column],
    block_cols: Sequence[str] = (),
    bucket_counts: DataFrame | None = None,
) -> DataFrame:
    def reduce_rows(input_df: DataFrame) -> DataFrame:
        agg_df = input_df.groupBy(*keys).agg(
            agg_func(F.struct(*order_by, *value_cols)).alias("_chosen")
        )
        return agg_df.select(*keys, "_chosen.*")

    return (
        apply_by_block(df, block_cols, reduce_rows, tallies=bucket_counts)
        if block_cols
        else reduce_rows(df)
    )


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return the ``order_by`` and ``value_cols`` columns of the first row for each key.

    Partial aggregation reduces every key before the shuffle, so a hot key costs no more than any
    other. Null keys are grouped like any other value.
    """
    return _reduce_per_key(df, keys, order_by, value_cols, F.min)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
    block_cols: Sequence[str] = (),
    bucket_counts: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`first_per_key`, but return the last row for each key.

    If most keys have a single row, pass a subset of ``keys`` as ``block_cols``. See
    :func:`apply_by_block`, which receives ``bucket_counts`` as its ``tallies`` argument.
    """
    return _reduce_per_key(
        df, keys, order_by, value_cols, F.max, block_cols, bucket_counts
    )


def head(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows with their ``position``. Each task emits at most ``n`` rows."""
    sortable_row = F.struct(*order_by, F.struct("*").alias("_row"))
    top_df = (
        df.orderBy(*order_by)
        .limit(n)
        .select(F.collect_list(sortable_row).alias("_rows"))
    )
    numbered_df = top_df.select(F.posexplode(F.sort_array("_rows")))
    return numbered_df.selectExpr("pos + 1 as position", "col._row.*")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group with their ``position``.

    Spark applies the limit in every task before the shuffle, provided ``n`` does not exceed
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def _sort_and_checkpoint(
    df: DataFrame, order_by: Sequence[ColumnOrName], num_partitions: int | None = None
) -> DataFrame:
    if num_partitions:
        sorted_df = df.repartitionByRange(
            num_partitions, *order_by
        ).sortWithinPartitions(*order_by)
    else:
        sorted_df = df.orderBy(*order_by)
    return checkpoint(
        sorted_df.withColumn("_id", F.monotonically_increasing_id()), measured=False
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Sort a DataFrame of any size and prepend a 1-based row number column.

    Rows are numbered within their range partition and offset by the row counts of the preceding
    partitions. The result stays sorted within and across partitions. The session determines the
    partition count unless ``num_partitions`` is given.
    """
    sorted_df = _sort_and_checkpoint(df, order_by, num_partitions)
    row_counts = dict(sorted_df.groupBy(F.expr(_PARTITION_ID_SQL)).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
    )
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{_PARTITION_ID_SQL}]"
    )
    position = F.expr(f"{offset_sql} + _id % {2**_ROW_BITS}")
    return sorted_df.select(position.alias(output_col), "*").drop("_id")


def with_running_aggregate(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    values: Mapping[str, Column],
    agg_func: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Add the cumulative sum, maximum or minimum of each value, including the current row.

    Each task processes one range partition, preceded by a carry-in row that aggregates all earlier
    partitions. Only the carry-in rows, one per partition, pass through a single task.
    """
    sorted_df = _sort_and_checkpoint(df.withColumns(values), order_by)
    partitioned_df = sorted_df.withColumn("_part", F.expr(_PARTITION_ID_SQL))
    preceding_window = Window.orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_in_df = (
        partitioned_df.groupBy("_part")
        .agg(*(agg_func(name).alias(name) for name in values))
        .withColumns({name: agg_func(name).over(preceding_window) for name in values})
    )
    running_window = (
        Window.partitionBy("_part")
        .orderBy("_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.unionByName(carry_in_df, allowMissingColumns=True)
        .repartitionById(max(sorted_df.rdd.getNumPartitions(), 1), "_part")
        .withColumns({name: agg_func(name).over(running_window) for name in values})
        .filter("_id is not null")
        .drop("_id", "_part")
    )


def with_ranks(
    df: DataFrame,
    value: Column,
    output_col: str,
    ties: str = "first",
    within: Sequence[str] = (),
) -> DataFrame:
    """Rank rows by ascending ``value``; null values get a null rank.

    Tied values share their ``"first"`` position or the ``"mean"`` of their positions. Ranks restart
    in each ``within`` group. All groups share one global sort, so none is confined to one task.
    """
    tie_agg = {"first": F.min, "mean": F.avg}[ties]
    if within:
        value = F.when(
            value.isNotNull(), F.struct(F.struct(*within).alias("group"), value)
        )
    keyed_df = checkpoint(df.withColumn("_ranked", value))
    positions_df = with_row_number(
        keyed_df.select("_ranked").filter("_ranked is not null"), ["_ranked"]
    )
    if within:
        positions_df = positions_df.withColumn("group", F.col("_ranked.group"))
        offsets_df = checkpoint(
            positions_df.groupBy("group").agg(F.expr("min(position) - 1 as before"))
        )
        positions_df = skew_safe_join(positions_df, offsets_df, "group").selectExpr(
            "_ranked", "position - before as position"
        )
    ranks_df = positions_df.groupBy("_ranked").agg(
        tie_agg("position").alias(output_col)
    )
    return skew_safe_join(keyed_df, ranks_df, "_ranked", "left").drop("_ranked")


def distinct_in_order(df: DataFrame, value_col: str, order_by: str) -> DataFrame:
    """Return distinct values numbered by first occurrence, with min ``order_by`` and count."""
    distinct_df = df.groupBy(value_col).agg(
        F.min(order_by).alias(f"first_{order_by}"), F.count("*").alias("occurrences")
    )
    return with_row_number(distinct_df, [f"first_{order_by}"])
