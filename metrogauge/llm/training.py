"""Bounded, deterministic sampling for models fitted with NumPy."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrogauge.llm.columns import uniform
from metrogauge.operators.sizes import size_of
from metrogauge.operators.staging import checkpoint


def bounded_sample(
    df: DataFrame, max_rows: int, key_columns: Sequence[str], *columns: Column | str
) -> DataFrame:
    """Select ``columns`` from up to ``max_rows`` rows with the lowest hash of ``key_columns``.

    The input is first filtered to slightly more than ``max_rows`` rows, so ``columns`` can be
    expensive expressions. They are evaluated once, and the sample keeps its input partitioning.
    Rows with the same key, including null, hash alike; if that leaves too few rows, sampling is
    retried with a larger fraction.
    """
    if max_rows < 1:
        raise ValueError("a sample needs at least one row")
    key_hash = uniform(F.lit("sample"), *key_columns)
    fraction = (max_rows + 5 * math.sqrt(max_rows) + 10) / max(df.count(), 1)
    sort_key = F.struct(
        key_hash.alias("draw"), F.monotonically_increasing_id().alias("place")
    )
    projection = sort_key.alias("ticket"), F.struct(*columns).alias("row")
    sample = checkpoint(df.filter(key_hash <= fraction).select(*projection))
    while size_of(sample).rows < max_rows and fraction < 1:
        fraction *= 4
        sample = checkpoint(df.filter(key_hash <= fraction).select(*projection))
    if size_of(sample).rows > max_rows:
        max_key = (
            sample.select("ticket")
            .orderBy("ticket")
            .limit(max_rows)
            .agg(F.max("ticket"))
            .first()[0]
        )
        cutoff = F.struct(
            F.lit(max_key.draw).alias("draw"), F.lit(max_key.place).alias("place")
        )
        sample = sample.filter(F.col("ticket") <= cutoff)
    return sample.select("row.*")


def collect_sorted_matrix(sample: DataFrame, width: int) -> np.ndarray:
    """Collect a bounded sample of arrays as a matrix, sorted to be independent of partitioning."""
    rows = sample.toArrow()[0].combine_chunks().flatten().to_numpy().reshape(-1, width)
    return rows[np.lexsort(rows.T)]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
