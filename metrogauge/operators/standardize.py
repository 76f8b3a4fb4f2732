"""Compute z-scores over an entire DataFrame."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from metrogauge.functions.numbers import deterministic_mean, deterministic_sum
from metrogauge.operators.staging import checkpoint


def with_zscores(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add ``(value - mean) / sample standard deviation`` for each ``{output: input}`` column pair.

    Nulls are ignored and stay null. A column with fewer than two distinct values yields all nulls.
    The input is evaluated once, and only single-row aggregates are collected to the driver. These
    do not depend on partitioning, so results are exactly reproducible.
    """
    values = [F.col(value) for value in columns.values()]
    observation = Observation()
    metrics = (
        F.struct(
            F.count(value), deterministic_mean(value), F.max(value) - F.min(value)
        ).alias(name)
        for name, value in zip(columns, values)
    )
    df = checkpoint(df.observe(observation, *metrics), measured=False)
    stats = [observation.get[name] for name in columns]
    # Scale deviations by the range so that fixed-point summation works at any magnitude.
    deviations = [
        (value - mean) / value_range if value_range else F.lit(None).cast("double")
        for value, (_, mean, value_range) in zip(values, stats)
    ]
    sums_of_squares = df.select([deterministic_sum(x * x) for x in deviations]).first()
    return df.withColumns(
        {
            name: deviation / (sum_sq / (count - 1)) ** 0.5 if sum_sq else deviation
            for name, deviation, sum_sq, (count, _, _) in zip(
                columns, deviations, sums_of_squares, stats
            )
        }
    )
