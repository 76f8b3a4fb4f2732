"""Approximate set similarity search with banded MinHash (LSH)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogauge.functions.similarity import jaccard
from metrogauge.operators.skew import skew_safe_join
from metrogauge.operators.staging import checkpoint, spread


def bands_needed(threshold: float, hashes_per_band: int, recall: float) -> int:
    """Return the band count needed to find a pair at ``threshold`` with probability ``recall``."""
    if threshold >= 1:
        return 1
    return math.ceil(math.log1p(-recall) / math.log1p(-(threshold**hashes_per_band)))


def find_similar_sets(
    sets: DataFrame, threshold: float, hashes_per_band: int = 4, recall: float = 0.995
) -> DataFrame:
    """Return pairs ``id_a < id_b`` whose exact Jaccard ``similarity`` is at least ``threshold``.

    ``sets`` has an ``id`` and distinct, non-empty ``elements`` arrays. Every returned pair is
    verified. A pair at the threshold is found with probability ``recall``, and more similar pairs
    with higher probability.
    """
    num_bands = bands_needed(threshold, hashes_per_band, recall)
    band_keys = f"""transform(sequence(1, {num_bands}), band -> xxhash64(
        transform(sequence(1, {hashes_per_band}), seed ->
            array_min(transform(elements, element -> xxhash64(band, seed, element))))
    ))"""
    buckets = checkpoint(
        spread(sets, "id").selectExpr("id", f"explode({band_keys}) as key")
    )
    candidates = skew_safe_join(
        buckets.toDF("id_a", "key"),
        buckets.toDF("id_b", "key"),
        "key",
        many_to_many=True,
    )
    pairs = checkpoint(
        candidates.filter("id_a < id_b").select("id_a", "id_b").distinct()
    )
    for side in "ab":
        elements = sets.select("id", "elements").toDF(f"id_{side}", f"elements_{side}")
        pairs = skew_safe_join(pairs, elements, f"id_{side}")
    score = jaccard(F.col("elements_a"), F.col("elements_b")).alias("similarity")
    return pairs.select("id_a", "id_b", score).filter(F.col("similarity") >= threshold)
