"""Character n-gram and common-substring expressions.

Similarity joins use n-grams as join keys. One side emits a few short n-grams, at least one of which
must occur in any match, and the other side emits all of its n-grams. Restricting the lengths to
:data:`NGRAM_LENGTHS` keeps the number of keys near-linear in string length, even for long strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 1 to 6, then 8, 12, 16, 24, 32, 48. Longer n-grams would be no more selective in practice.
NGRAM_LENGTHS = (1, 2, 3, 4, 5, 6, 8, 12, 16, 24, 32, 48)

MIN_SHARED_NGRAM_LENGTH = 5


def ngram_lengths_between(min_length: Column, max_length: Column) -> Column:
    """Return the values of :data:`NGRAM_LENGTHS` between two bounds, inclusive."""
    return F.filter(
        F.expr(f"array{NGRAM_LENGTHS}"), lambda n: n.between(min_length, max_length)
    )


def round_down_to_ngram_length(length: Column) -> Column:
    """Return the largest value in :data:`NGRAM_LENGTHS` that does not exceed ``length``."""
    return F.array_max(ngram_lengths_between(F.lit(1), length))


def ngram_start_positions(text: Column, length: Column) -> Column:
    """Return the 1-based n-gram start positions; empty if ``text`` is shorter than ``length``."""
    last_start = F.length(text) - length + 1
    return F.when(last_start >= 1, F.sequence(F.lit(1), last_start)).otherwise(
        F.array()
    )


def distinct_ngrams(text: Column, length: int) -> Column:
    """Return the distinct n-grams of one length, sorted so that equal sets are equal arrays."""
    ngrams = F.transform(
        ngram_start_positions(text, F.lit(length)),
        lambda pos: F.substring(text, pos, length),
    )
    return F.sort_array(F.array_distinct(ngrams))


def has_common_ngram(first: Column, second: Column, length: Column) -> Column:
    """Return whether two strings share an n-gram of ``length`` characters."""
    return F.exists(
        ngram_start_positions(second, length),
        lambda pos: F.contains(first, F.substring(second, pos, length)),
    )


def majority_length(text: Column, minimum: int = MIN_SHARED_NGRAM_LENGTH) -> Column:
    """Return the smallest length that covers over half of ``text`` and is at least ``minimum``."""
    return F.greatest(F.shiftright(F.length(text), 1) + 1, F.lit(minimum))


def contains_most_of(
    first: Column, second: Column, minimum: int = MIN_SHARED_NGRAM_LENGTH
) -> Column:
    """Return whether ``first`` contains over half of ``second`` as one substring. Not symmetric."""
    return has_common_ngram(first, second, majority_length(second, minimum))


def longest_shared_run(first: Column, second: Column) -> Column:
    """Return the length of the longest common substring, using a bitwise binary search."""
    top_bit = F.ceil(F.log2(F.length(second) + 1)).cast("int")
    steps = F.transform(
        F.sequence(top_bit, F.lit(0)), lambda bit: F.pow(2, bit).cast("int")
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: acc
        + F.when(has_common_ngram(first, second, acc + step), step).otherwise(0),
    )
