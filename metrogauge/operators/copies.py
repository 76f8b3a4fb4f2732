"""Deduplicate values before matching, then expand the matches back to the original rows.

A name may be repeated millions of times. Matching each distinct value once keeps those duplicates
from multiplying the comparisons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrogauge.operators.skew import skew_safe_join
from metrogauge.operators.staging import checkpoint, spread


def deduplicate_values(
    df: DataFrame, value_col: str, row_id_col: str, *aggregates: Column
) -> tuple[DataFrame, DataFrame]:
    """Return one row per distinct non-null value, and all input rows with their value's ``id``.

    A value's ``id`` is its lowest ``row_id_col``.
    """
    grouped = df.filter(F.isnotnull(value_col)).groupBy(value_col)
    distinct = checkpoint(grouped.agg(F.min(row_id_col).alias("id"), *aggregates))
    return distinct, skew_safe_join(
        df, distinct.select(value_col, "id"), value_col, "left"
    )


def expand_pairs(
    pairs: DataFrame,
    members: DataFrame,
    row_id_col: str,
    first_col: str,
    second_col: str,
) -> DataFrame:
    """Expand the value id pairs in ``first_col`` and ``second_col`` into row id pairs."""
    members = checkpoint(members.filter("id is not null").select("id", row_id_col))
    # Joining from the rows spreads the output of a heavily duplicated pair across all tasks.
    first_members = spread(members, row_id_col).toDF("_first", first_col)
    pairs = checkpoint(
        pairs.withColumnsRenamed({first_col: "_first", second_col: "_second"})
    )
    first_expanded = skew_safe_join(first_members, pairs, "_first", many_to_many=True)
    expanded = skew_safe_join(
        first_expanded,
        members.toDF("_second", second_col),
        "_second",
        many_to_many=True,
    )
    return expanded.filter(F.col(first_col) != F.col(second_col)).drop(
        "_first", "_second"
    )
