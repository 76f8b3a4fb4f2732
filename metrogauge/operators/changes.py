"""Upserts and version histories. All key comparisons are null-safe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metrogauge.operators.blocks import split_affected_blocks
from metrogauge.operators.ordering import last_per_key, with_row_number
from metrogauge.operators.skew import hash_bucket, apply_by_key_size, skew_safe_join
from metrogauge.operators.staging import checkpoint


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on same-named columns with null-safe equality. Supports inner and left join types."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " and ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def upsert(
    existing: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    block_cols: Sequence[str] = (),
    order_cols: Sequence[str] = (),
    tallies: DataFrame | None = None,
) -> DataFrame:
    """Upsert ``changes`` into ``existing``. Both must have one row per key.

    Args:
        block_cols: A subset of the keys. Existing rows in unchanged blocks are then not shuffled.
        order_cols: Ordering columns of ``changes``, used to deduplicate it to the last row per key.
        tallies: Upper bounds on the existing ``rows`` per :func:`hash_bucket` of the blocks. If
            given, only the changes have to be counted.
    """
    value_cols = existing.drop(*keys).columns
    if block_cols:
        affected, unaffected = split_affected_blocks(existing, changes, block_cols)
        combined = affected.withColumn("_is_change", F.lit(False)).unionByName(
            changes.withColumn("_is_change", F.lit(True)), allowMissingColumns=True
        )
        if tallies is not None:
            change_counts = changes.select(hash_bucket(combined, block_cols), F.lit(1))
            tallies = tallies.select("bucket", "rows").union(change_counts)
        merged = last_per_key(
            combined, keys, ["_is_change", *order_cols], value_cols, block_cols, tallies
        )
        return unaffected.unionByName(merged.drop("_is_change", *order_cols))
    if order_cols:
        changes = last_per_key(changes, keys, order_cols, value_cols).drop(*order_cols)
    return null_safe_join(
        existing, changes.select(*keys), keys, "left_anti"
    ).unionByName(changes)


def _join_stored_values(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    block_cols: Sequence[str],
) -> DataFrame:
    """Add the existing ``value_cols`` to incoming rows as a struct ``_before``, null if new."""
    affected, _ = split_affected_blocks(existing, incoming, block_cols or keys)
    before = affected.select(*keys, F.struct(*value_cols).alias("_before"))
    # Force a sort-merge join: compressed file sizes can make a large table look broadcastable.
    return null_safe_join(incoming, before.hint("merge"), keys, "left")


def filter_newer_rows(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    block_cols: Sequence[str] = (),
) -> DataFrame:
    """Return incoming rows that have a new key, or are changed and no older by ``order_cols``."""
    value_cols = incoming.drop(*keys).columns
    is_not_older = F.struct(*order_cols) >= F.struct(
        *(f"_before.{name}" for name in order_cols)
    )
    is_change = F.isnull("_before") | (
        is_not_older & (F.struct(*value_cols) != F.col("_before"))
    )
    return (
        _join_stored_values(existing, incoming, keys, value_cols, block_cols)
        .filter(is_change)
        .drop("_before")
    )


def detect_changes(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    value_col: str,
    block_cols: Sequence[str] = (),
) -> DataFrame:
    """Return new or changed incoming rows, with an ``action`` of inserted or updated.

    For a large batch, pass the keys it is clustered by as ``block_cols`` to keep the rest of the
    existing table out of the shuffle.
    """
    action = F.when(F.isnull("_before"), "inserted").when(
        ~F.equal_null(f"_before.{value_col}", value_col), "updated"
    )
    compared = _join_stored_values(
        existing, incoming, keys, [value_col], block_cols
    ).withColumn("action", action)
    return compared.filter("action is not null").drop("_before")


def build_version_history(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tie_break_col: str,
    value_col: str,
) -> DataFrame:
    """Turn an observation log into numbered SCD Type 2 versions (``valid_from``, ``valid_to``).

    Among rows with the same key and ``time_col``, the highest ``tie_break_col`` is kept. A version
    starts whenever ``value_col`` changes and is valid until the next one starts.
    """
    output_cols = [
        *keys,
        "version",
        value_col,
        F.col(time_col).alias("valid_from"),
        "valid_to",
    ]

    def build_with_window(rows: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(time_col, tie_break_col)
        is_superseded = F.equal_null(F.lead(time_col).over(window), time_col)
        is_unchanged = F.equal_null(F.lag(value_col).over(window), value_col) & (
            F.row_number().over(window) > 1
        )
        deduplicated = rows.withColumn("_superseded", is_superseded).filter(
            "not _superseded"
        )
        changes = deduplicated.withColumn("_repeated", is_unchanged).filter(
            "not _repeated"
        )
        version_cols = {
            "version": F.row_number().over(window),
            "valid_to": F.lead(time_col).over(window),
        }
        return changes.withColumns(version_cols).select(*output_cols)

    def build_with_join(rows: DataFrame) -> DataFrame:
        keyed = rows.withColumn("_key", F.struct(*keys))
        deduplicated = last_per_key(
            keyed, ["_key", time_col], [tie_break_col], [value_col]
        )
        lagged = _with_adjacent_value(
            with_row_number(deduplicated, ["_key", time_col]), -1, value_col
        )
        changes = lagged.filter(
            f"_neighbour is null or not _neighbour.{value_col} <=> {value_col}"
        )
        changes = with_row_number(
            changes.select("_key", time_col, value_col), ["_key", time_col]
        )
        first_positions = changes.groupBy("_key").agg(
            F.min("position").alias("_origin")
        )
        versions = skew_safe_join(
            _with_adjacent_value(changes, 1, time_col), first_positions, "_key"
        ).selectExpr(
            "_key.*",
            "cast(position - _origin + 1 as int) as version",
            value_col,
            time_col,
            f"_neighbour.{time_col} as valid_to",
        )
        return versions.select(*output_cols)

    return apply_by_key_size(
        df.select(*keys, time_col, tie_break_col, value_col),
        keys,
        build_with_window,
        build_with_join,
    )


def _with_adjacent_value(numbered: DataFrame, offset: int, column: str) -> DataFrame:
    """Emulate ``lag`` or ``lead`` within ``_key`` with a self-join on position to avoid skew."""
    neighbours = numbered.selectExpr(
        "_key", f"position - ({offset}) as position", f"struct({column}) as _neighbour"
    )
    return numbered.join(neighbours, ["_key", "position"], "left")


def with_duplicate_flag(
    df: DataFrame, keys: Sequence[str], order_col: str, flag_col: str
) -> DataFrame:
    """Flag every row but the first per key, ordered by ``order_col``, as a duplicate."""

    def flag_with_window(rows: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(order_col)
        return rows.withColumn(flag_col, F.row_number().over(window) > 1)

    def flag_with_join(rows: DataFrame) -> DataFrame:
        first_per_key = rows.groupBy(*keys).agg(F.min(order_col).alias(order_col))
        originals = checkpoint(
            first_per_key.select(order_col, F.lit(False).alias(flag_col))
        )
        return skew_safe_join(rows, originals, order_col, "left").fillna(
            {flag_col: True}
        )

    return apply_by_key_size(df, keys, flag_with_window, flag_with_join)
