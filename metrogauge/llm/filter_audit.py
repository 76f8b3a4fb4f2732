"""Count the documents removed by each of up to five filters, for every possible filter order.

Five filters have 32 subsets, so the subsets that a document survives fit into a 32-bit mask: bit
``s`` is set if it passes every filter whose bit is set in ``s``. A positional popcount over all
masks gives the survivor count of every subset, and the metrics for any order are differences of
those counts. Masks are summed with carry-save adders, 32 positions at a time (Klarqvist, Muła
and Lemire, "Efficient computation of positional population counts", 2021).
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrogauge.llm.batches import concat_ranges, lengths_to_offsets

MAX_FILTERS = 5
_NUM_SUBSETS = 2**MAX_FILTERS

# Carry-save adders reduce a block of this many 32-bit words to six, one per bit of the counts.
_BLOCK_WORDS = 63


def survival_bitmask(failures: list[Column]) -> Column:
    """Return a bitmask of the filter subsets a row survives. A null failure counts as a pass."""
    all_subsets = F.lit(2**_NUM_SUBSETS - 1)
    mask = all_subsets
    for index, fails in enumerate(failures):
        unaffected = sum(
            1 << subset for subset in range(_NUM_SUBSETS) if not subset >> index & 1
        )
        mask = mask.bitwiseAND(F.when(fails, unaffected).otherwise(all_subsets))
    return mask


def _bit_sliced_sum(masks: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Sum 2^k - 1 mask arrays per bit position, yielding bit planes, least significant first."""
    while masks:
        sum_bits, carries = masks[0], []
        for left, right in zip(masks[1::2], masks[2::2]):
            half_sum = sum_bits ^ left
            carries.append(sum_bits & left | half_sum & right)
            sum_bits = half_sum ^ right
        yield sum_bits
        masks = carries


def positional_popcounts(
    masks: np.ndarray, groups: np.ndarray, num_groups: int
) -> np.ndarray:
    """Count the set bits at each bit position for each group. ``groups`` must be sorted."""
    sizes = np.bincount(groups, minlength=num_groups)
    block_offsets = lengths_to_offsets(sizes // _BLOCK_WORDS + 1)
    padded = np.zeros(block_offsets[-1] * _BLOCK_WORDS, np.uint32)
    padded[concat_ranges(block_offsets[:-1] * _BLOCK_WORDS, sizes)] = masks
    planes = _bit_sliced_sum(list(padded.reshape(-1, _BLOCK_WORDS).T))
    positions = np.arange(_NUM_SUBSETS)
    counts = sum(
        (plane[:, None] >> positions & 1) << power for power, plane in enumerate(planes)
    )
    return np.add.reduceat(counts, block_offsets[:-1])


def _count_survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each batch to one row per part: 32 overall counts, then 32 for each label."""
    for parts, masks, *labels in (batch.columns for batch in batches if len(batch)):
        encoded = parts.dictionary_encode(null_encoding="encode")
        order = np.argsort(encoded.indices.to_numpy())
        groups, sorted_masks = (
            encoded.indices.to_numpy()[order],
            masks.to_numpy()[order],
        )
        selections = [
            slice(None),
            *(flag.to_numpy(zero_copy_only=False)[order] for flag in labels),
        ]
        num_groups = len(encoded.dictionary)
        counts = np.hstack(
            [
                positional_popcounts(sorted_masks[rows], groups[rows], num_groups)
                for rows in selections
            ]
        )
        offsets = np.arange(num_groups + 1, dtype=np.int32) * counts.shape[1]
        survivors = pa.ListArray.from_arrays(offsets, counts.ravel())
        yield pa.record_batch([encoded.dictionary, survivors], ["part", "survivors"])


def _survivor_count(subset: Column | int, label_index: int = 0) -> Column:
    return F.get("survivors", subset + label_index * _NUM_SUBSETS)


def _removal_counts_by_order(filter_index: int, num_filters: int) -> Column:
    """Sum a filter's removals over all orders. Only the subset of preceding filters matters."""

    def count_weighted_removals(subset: int) -> Column:
        num_orders = factorial(subset.bit_count()) * factorial(
            num_filters - 1 - subset.bit_count()
        )
        return num_orders * (
            _survivor_count(subset) - _survivor_count(subset | 1 << filter_index)
        )

    prior_subsets = (
        subset for subset in range(2**num_filters) if not subset >> filter_index & 1
    )
    return reduce(operator.add, map(count_weighted_removals, prior_subsets))


def _steps(num_filters: int) -> Column:
    """Explode each order (``turns``) into steps: filter index ``place`` and subset ``before``."""
    orders = ", ".join(
        f"array({str(list(order))[1:-1]})" for order in permutations(range(num_filters))
    )
    return F.expr(
        f"""inline(flatten(transform(array({orders}), turns -> transform(turns, (place, done) ->
            struct(turns as turns, done + 1 as step, place as place,
                   aggregate(slice(turns, 1, done), 0, (bits, each) -> bits | shiftleft(1, each))
                       as before)))))"""
    )


def audit_filters(
    documents: DataFrame,
    failures: Mapping[str, Column],
    group_key: Column,
    labels: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return filter metrics per ``part``, ``filter_order`` (a list of names) and 1-based ``step``.

    ``part`` is ``group_key`` cast to string. Each row names the step's ``filter`` and counts the
    group's documents that are ``kept`` after it, ``removed`` by it, ``redundant`` (failing it, but
    removed earlier) and ``unique_fails`` (failing only this filter). ``<label>_lost`` counts the
    removed documents with each label, and ``shapley`` is the filter's removal count summed over all
    orders. Zero counts are included.

    Each document is evaluated once and never shuffled. Batches are pre-aggregated to one row per
    group, so large groups do not cause skew. Null failures and labels are treated as false, and a
    null key forms its own group. Duplicate rows are each counted, empty input produces no rows, and
    unreferenced columns are ignored regardless of their names.

    Args:
        failures: Maps each filter name to a condition that is true when a document fails it.
        labels: Maps each label name to a condition that is true when a document has it.
    """
    num_filters, labels = len(failures), labels or {}
    if not 1 <= num_filters <= MAX_FILTERS:
        raise ValueError(f"an audit takes from 1 to {MAX_FILTERS} filters")
    evaluated = documents.select(
        group_key.cast("string").alias("part"),
        survival_bitmask(list(failures.values())).alias("word"),
        *(
            flag.eqNullSafe(True).alias(f"label_{n}")
            for n, flag in enumerate(labels.values())
        ),
    )
    sums = ", ".join(
        f"sum(survivors[{n}])" for n in range(_NUM_SUBSETS * (1 + len(labels)))
    )
    survivor_counts = (
        evaluated.mapInArrow(_count_survivors, "part string, survivors array<long>")
        .groupBy("part")
        .agg(F.expr(f"array({sums}) as survivors"))
    )
    shapleys = F.array(
        [_removal_counts_by_order(i, num_filters) for i in range(num_filters)]
    )

    filter_names = F.lit(list(failures))
    all_filters = 2**num_filters - 1
    prior_subset = F.col("before")
    filter_bit = F.expr("shiftleft(1, place)")

    def count_removed(label_index: int = 0) -> Column:
        return _survivor_count(prior_subset, label_index) - _survivor_count(
            prior_subset + filter_bit, label_index
        )

    steps = survivor_counts.withColumn("shapleys", shapleys).select(
        "*", _steps(num_filters)
    )
    return steps.select(
        "part",
        F.transform("turns", lambda index: F.get(filter_names, index)).alias(
            "filter_order"
        ),
        "step",
        F.get(filter_names, "place").alias("filter"),
        _survivor_count(prior_subset + filter_bit).alias("kept"),
        count_removed().alias("removed"),
        (_survivor_count(0) - _survivor_count(filter_bit) - count_removed()).alias(
            "redundant"
        ),
        (
            _survivor_count(all_filters - filter_bit) - _survivor_count(all_filters)
        ).alias("unique_fails"),
        *(
            count_removed(index).alias(f"{name}_lost")
            for index, name in enumerate(labels, 1)
        ),
        F.get("shapleys", "place").alias("shapley"),
    )
