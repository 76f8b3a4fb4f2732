"""Reshape DataFrames and select columns by name.

The pivots take their output columns as ``{name: label}`` and run as one conditional aggregation,
with a single shuffle and no extra pass to discover labels. Rows with a null key or an unlisted
label are dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrogauge.functions import quoted
from metrogauge.functions.numbers import total


def pivot(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    columns: Mapping[str, object],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    """Pivot to one row per key; ``agg_func`` maps a label-match predicate to the cell's value."""
    labels = F.col(pivot_col)
    agg_exprs = [
        agg_func(labels == label).alias(name) for name, label in columns.items()
    ]
    filtered_df = df.filter(labels.isin(*columns.values())).dropna(subset=list(keys))
    return filtered_df.groupBy(*keys).agg(*agg_exprs)


def pivot_sum(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    columns: Mapping[str, object],
    value_col: str,
) -> DataFrame:
    """Add up repeated cells; an absent cell is 0."""
    value = F.col(value_col)
    return pivot(df, keys, pivot_col, columns, lambda is_match: total(value, is_match))


def pivot_first(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    columns: Mapping[str, object],
    value_col: str,
    order_by: str,
) -> DataFrame:
    """Take each cell's first non-null value by ``order_by``; keys with only nulls are dropped."""
    sort_key = F.col(order_by)
    non_null_df = df.filter(F.isnotnull(value_col))
    return pivot(
        non_null_df,
        keys,
        pivot_col,
        columns,
        lambda is_match: F.min_by(value_col, F.when(is_match, sort_key)),
    )


def pivot_last(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    columns: Mapping[str, object],
    value_col: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Take each cell's last value by ``order_by``, even if null: a revision can retract a value."""
    sort_key = F.struct(*order_by)
    return pivot(
        df,
        keys,
        pivot_col,
        columns,
        lambda is_match: F.max_by(value_col, F.when(is_match, sort_key)),
    )


def pivot_strict(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    columns: Mapping[str, object],
    value_col: str,
) -> DataFrame:
    """Pivot without combining values; a duplicate cell fails the job and reports its key."""
    value = F.col(value_col)
    duplicate_error = F.raise_error(
        F.concat(F.lit("repeated cell at "), F.to_json(F.struct(*keys)))
    )

    def require_single_value(is_match: Column) -> Column:
        return F.when(F.count_if(is_match) > 1, duplicate_error).otherwise(
            F.max(F.when(is_match, value))
        )

    return pivot(df, keys, pivot_col, columns, require_single_value)


def project(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select, reorder and rename columns using an ``{old name: new name}`` mapping."""
    return df.select(*map(quoted, columns)).toDF(*columns.values())


def columns_containing(df: DataFrame, substring: str) -> list[str]:
    """Return the column names that contain ``substring``, in schema order."""
    return [name for name in df.columns if substring in name]


def with_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Fill nulls with the given defaults, adding any columns that are missing."""
    existing_cols = set(df.columns)
    return df.withColumns(
        {
            name: (
                F.coalesce(quoted(name), default) if name in existing_cols else default
            )
            for name, default in defaults.items()
        }
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
