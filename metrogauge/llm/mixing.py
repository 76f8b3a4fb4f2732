"""Mix sources according to target weights using only built-in Spark functions.

A source's target is met by as many complete epochs as fit into it, and then by a weighted sample
without replacement (Efraimidis and Spirakis, "Weighted random sampling with a reservoir", 2006):
each document's sampling key is an exponential variate divided by its quality weight, and documents
are selected in key order until their cumulative size reaches the remaining target.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrogauge.llm.columns import nest_columns, unnest_columns, uniform
from metrogauge.operators.sizes import size_of
from metrogauge.operators.skew import skew_safe_join
from metrogauge.operators.staging import stage_to_parquet

_MIN_QUALITY = 1e-12


def prose_ratio(text: Column) -> Column:
    """Return a heuristic quality weight: the fraction of lowercase letters and whitespace."""
    non_prose_count = F.regexp_count(text, F.lit(r"[^a-z\s\p{Ll}\p{Lo}\p{M}]"))
    return 1 - F.try_divide(non_prose_count, F.length(text))


def _clamp_weight(weight: Column, min_weight: float) -> Column:
    non_nan_weight = F.nanvl(weight.cast("double"), F.lit(min_weight))
    return F.least(F.greatest(non_nan_weight, F.lit(min_weight)), F.lit(1e100))


def _allocate_budget(
    sources: DataFrame, budget: float | None, max_epochs: float
) -> DataFrame:
    """Allocate the budget by ``weight``, redistributing any excess over a source's capacity.

    Uses water-filling: each target is the source's weight times a common rate, capped at
    ``source_size * max_epochs``. The rate increases until no more sources become saturated.
    """
    weight = F.col("weight")
    capacity = F.col("source_size") * float(max_epochs)
    saturation_rate = F.coalesce(F.try_divide(capacity, weight), F.lit(math.inf))
    rate = 0.0
    while True:
        is_saturated = saturation_rate <= rate
        stats = sources.agg(
            F.sum("source_size").alias("corpus"),
            F.sum(F.when(is_saturated, capacity).otherwise(0.0)).alias("supplied"),
            F.sum(F.when(~is_saturated, weight)).alias("open_weight"),
            F.min(F.when(~is_saturated, saturation_rate)).alias("next_full"),
        ).first()
        if not stats.open_weight:
            break
        total_budget = stats.corpus if budget is None else budget
        rate = max(rate, (total_budget - stats.supplied) / stats.open_weight)
        if rate <= stats.next_full:
            break
    target = F.when(saturation_rate <= rate, capacity).otherwise(weight * rate)
    epochs = F.floor(target / F.greatest("source_size", F.lit(1)))
    return sources.select(
        "group", "source_size", target.alias("target"), epochs.alias("epochs")
    )


def _exclusive_cumulative_size(order_column: str) -> Column:
    return F.sum("size").over(
        Window.partitionBy("group").orderBy(order_column)
    ) - F.col("size")


def _compute_cutoffs(
    banded: DataFrame, band_sizes: DataFrame, targets: DataFrame
) -> DataFrame:
    """Compute the ``last_band`` and ``last_key`` cutoffs for each source's fractional epoch.

    The prefix sum runs over band totals, and over individual keys only in the band where it reaches
    the budget. This avoids sorting an entire source in one task, however large the source is.
    """
    remaining = (
        F.col("target")
        - F.col("epochs") * F.col("source_size")
        - _exclusive_cumulative_size("band")
    )
    band_budgets = skew_safe_join(band_sizes, targets, "group").withColumn(
        "left", remaining
    )
    cutoff_bands = stage_to_parquet(
        band_budgets.filter("left >= 0 and left < size").select("group", "band", "left")
    )
    key_sizes = (
        skew_safe_join(banded, cutoff_bands, ["group", "band"])
        .groupBy("group", "band", "left", "key")
        .agg(F.sum("size").alias("size"))
    )
    reduces_error = _exclusive_cumulative_size("key") + F.col("size") / 2 < F.col(
        "left"
    )
    flagged_keys = key_sizes.withColumn(
        "taken_key", F.when(reduces_error, F.col("key"))
    )
    return flagged_keys.groupBy("group").agg(
        F.max("band").alias("last_band"), F.max("taken_key").alias("last_key")
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    size: Column,
    quality: Column,
    *,
    budget: float | None = None,
    max_epochs: float = 3,
    seed: int = 0,
    source_column: str = "source",
    identity: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Compute how many copies of each document go into the mix, without truncating or sorting texts.

    Adds the document's ``size``, its source's ``source_size`` and ``target``, the number of
    ``copies`` and their total size, ``taken``. Each source is within half a document of its target,
    and the result is deterministic for a given seed regardless of partitioning.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and a
    budget above the total capacity is not met. A document with a null or non-positive size, such as
    a null or empty text, gets size 0 and is not sampled. Documents with null, NaN or non-positive
    quality are sampled last. Rows with the same ``identity`` and quality, including nulls, tie and
    are included or excluded together. Empty input gives empty output. Other columns pass through
    unless an output column of the same name overwrites them.

    Args:
        weights: Two columns: source and weight. Multiple weights for a source are summed.
        size: Each document's token count.
        quality: Each document's sampling weight in the fractional epoch.
        budget: Total size of the mix. Defaults to the corpus size.
        max_epochs: Upper bound on each target, as a multiple of its source's size.
        identity: Columns used to derive each document's random draw.
    """
    if max_epochs <= 0 or (budget or 0) < 0:
        raise ValueError(
            "max_epochs must be positive and the budget cannot be negative"
        )
    uniform_draw = uniform(F.lit("mix"), F.lit(seed), *identity)
    rows = nest_columns(
        documents,
        # Wrap the source in an array to make the join key null-safe.
        group=F.array(source_column),
        size=F.greatest(size.cast("long"), F.lit(0)),
        key=-F.log(uniform_draw) / _clamp_weight(quality, _MIN_QUALITY),
    )
    sampling_keys = stage_to_parquet(rows.drop("row"))

    # The density of log(key) is bounded by 1/e for any weights, so banding on it limits skew.
    # The band count and the rows per band both grow as the square root of the corpus row count.
    band = F.floor(
        F.log("key") * math.ceil(math.sqrt(size_of(sampling_keys).rows) / 16)
    )
    banded = sampling_keys.withColumn("band", band)
    band_sizes = stage_to_parquet(
        banded.groupBy("group", "band").agg(F.sum("size").alias("size"))
    )

    source_type = documents.schema[source_column].dataType
    source_weights = weights.toDF("source", "weight").select(
        F.array(F.col("source").cast(source_type)).alias("group"),
        F.lit(None).alias("size"),
        _clamp_weight(F.col("weight"), 0.0).alias("weight"),
    )
    sources = (
        source_weights.union(band_sizes.select("group", "size", F.lit(0.0)))
        .groupBy("group")
        .agg(F.sum("size").alias("source_size"), F.sum("weight").alias("weight"))
    )
    targets = _allocate_budget(
        stage_to_parquet(sources.filter("source_size is not null")), budget, max_epochs
    )
    plan = stage_to_parquet(
        targets.join(_compute_cutoffs(banded, band_sizes, targets), "group", "left")
    )

    is_sampled = (band < F.col("last_band")) | (F.col("key") <= F.col("last_key"))
    copies = F.col("epochs") + F.when(is_sampled, 1).otherwise(0)
    copies = F.when(F.col("size") > 0, copies).otherwise(0)
    return unnest_columns(
        skew_safe_join(rows, plan, "group"),
        **{name: F.col(name) for name in ("size", "source_size", "target")},
        copies=copies,
        taken=copies * F.col("size"),
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Explode the output of :func:`mix_sources` into one row per copy, with a 0-based ``epoch``.

    Rows with null or non-positive ``copies`` are dropped, and duplicate rows are each exploded.
    Texts of any length and all other columns pass through, including nulls, but an existing
    ``epoch`` is overwritten. Empty input gives empty output.
    """
    copies = F.posexplode(F.array_repeat(F.lit(0), F.col("row.copies").cast("int")))
    return unnest_columns(nest_columns(mixed).select("row", copies), epoch=F.col("pos"))
