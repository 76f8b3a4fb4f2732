"""Edit-distance similarity scores from 0 to 100.

A scorer is a tuple of comparisons and yields the highest of their scores. This declarative form
lets the fuzzy join prune pairs that cannot reach a threshold before generating them. Any function
from two string columns to a number is also a valid scorer, but requires scoring every pair or, with
:class:`KeyedScorer`, every pair that shares a blocking key.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from pkgutil import resolve_name

from pyspark.sql import Column
from pyspark.sql import functions as F

from metrogauge.functions import let
from metrogauge.functions.names import sorted_words

# Returned by levenshtein() when the distance exceeds its threshold.
_DISTANCE_EXCEEDED = -1


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division, avoiding floating-point rounding errors in scores."""
    return F.call_function("div", dividend, divisor).cast("int")


@dataclass(frozen=True)
class Comparison:
    """A string similarity metric: ``weight * (1 - edits / length)``, rounded half up.

    Attributes:
        weight: The score of a perfect match.
        sort_words: Ignore word order.
        partial: Compare the shorter string with the closest equal-length substring of the longer
            one, normalizing edits by the shorter length. Otherwise compare the full strings and
            normalize by the longer length.
        min_length_ratio: Score 0 unless one string is at least this many times as long.
    """

    weight: int = 100
    sort_words: bool = False
    partial: bool = False
    min_length_ratio: float = 1.0

    def form(self, text: Column) -> Column:
        """Preprocess a string for comparison, sorting its words if ``sort_words`` is set."""
        return sorted_words(text) if self.sort_words else text

    def edit_rate(self, threshold: int) -> Fraction:
        """Return the maximum edits per character for a score that still rounds to ``threshold``."""
        return Fraction(2 * (self.weight - threshold) + 1, 2 * self.weight)

    def score_at(
        self, edits: Column, short_length: Column, long_length: Column
    ) -> Column:
        """Compute the score from an edit distance and lengths; null below ``min_length_ratio``."""
        length = short_length if self.partial else long_length
        rounded = integer_divide(
            (length - edits) * (2 * self.weight) + length, length * 2
        )
        return F.when(long_length >= short_length * self.min_length_ratio, rounded)

    def score(self, shorter: Column, longer: Column, threshold: int | Column) -> Column:
        """Score two non-empty strings, returning null early if ``threshold`` is unreachable."""
        short_length = F.length(shorter)
        long_length = F.length(longer)
        length = short_length if self.partial else long_length
        slack = 2 * (self.weight - threshold) + 1
        max_edits = integer_divide(length * slack, F.lit(2 * self.weight))

        def substring_distances(args: Column) -> Column:
            def distance_at(pos: Column) -> Column:
                substring = args.longer.substr(pos, args.length)
                return F.call_function(
                    "levenshtein", args.shorter, substring, args.allowed
                )

            return F.transform(
                F.sequence(F.lit(1), long_length - args.length + 1), distance_at
            )

        # Bind these once to avoid recomputing them from the full strings for every substring.
        operands = F.struct(
            self.form(shorter).alias("shorter"),
            self.form(longer).alias("longer"),
            length.alias("length"),
            max_edits.alias("allowed"),
        )
        edits = F.array_min(
            F.array_remove(let(operands, substring_distances), _DISTANCE_EXCEEDED)
        )
        return F.when(F.lit(slack > 0), self.score_at(edits, short_length, long_length))

    def highest(
        self, substring_edits: Column, short_length: Column, long_length: Column
    ) -> Column:
        """Return an upper bound on the score, given the minimum substring edit distance."""
        edits = F.greatest(
            substring_edits, F.lit(0) if self.partial else long_length - short_length
        )
        return self.score_at(edits, short_length, long_length)


Comparisons = tuple[Comparison, ...]
ScoreFunction = Callable[[Column, Column], Column]
Scorer = Comparisons | ScoreFunction


@dataclass(frozen=True)
class KeyedScorer:
    """A scorer that applies only to strings sharing a blocking key; other pairs do not match.

    The fuzzy join generates candidate pairs solely through an equi-join on these keys.

    Attributes:
        keys: Returns a string's array of keys, e.g. words or phonetic codes. Nulls never match.
    """

    score: ScoreFunction
    keys: Callable[[Column], Column]

    def __call__(self, left: Column, right: Column) -> Column:
        return F.when(
            F.arrays_overlap(self.keys(left), self.keys(right)), self.score(left, right)
        )


SCORERS: dict[str, Comparisons] = {
    "ratio": (Comparison(),),
    "partial": (Comparison(partial=True),),
    "sorted_words": (Comparison(sort_words=True),),
    "weighted": (
        Comparison(),
        Comparison(weight=95, sort_words=True),
        Comparison(weight=90, partial=True, min_length_ratio=1.5),
    ),
}


def resolve_scorer(scorer: Scorer | str) -> Scorer:
    """Resolve a :data:`SCORERS` key or ``module:name`` path. Scorer objects are returned as is."""
    if not isinstance(scorer, str):
        return scorer
    if ":" in scorer:
        return resolve_name(scorer)
    if scorer not in SCORERS:
        raise ValueError(f"unknown scorer {scorer!r}; choose from {', '.join(SCORERS)}")
    return SCORERS[scorer]


def order_by_length(first: Column, second: Column) -> tuple[Column, Column]:
    """Return two strings ordered as ``(shorter, longer)``."""
    in_order = F.length(first) <= F.length(second)
    return F.when(in_order, first).otherwise(second), F.when(
        in_order, second
    ).otherwise(first)


def best_score(
    shorter: Column, longer: Column, scorer: Comparisons, threshold: int | Column = 1
) -> Column:
    """Return the highest comparison score for two non-empty strings; 0 if below ``threshold``."""
    scores = (comparison.score(shorter, longer, threshold) for comparison in scorer)
    return F.greatest(F.lit(0), *scores)


def jaccard(first: Column, second: Column) -> Column:
    """Compute the Jaccard similarity (intersection over union) of two non-empty sets."""
    intersection_size = F.size(F.array_intersect(first, second))
    return intersection_size / (F.size(first) + F.size(second) - intersection_size)
