"""Brute-force reference implementations of the string similarity metrics, and synthetic names."""

from __future__ import annotations

import math
import re
from fractions import Fraction
from functools import cache
from random import Random


def generate_similar_names(rng: Random, count: int) -> list[str]:
    """Generate names from a few stems with random typos, covering the full similarity range."""
    stems = ["".join(rng.choices("abcdefg", k=rng.randint(1, 11))) for _ in range(9)]
    names = []
    for _ in range(count):
        chars = list(rng.choice(" -,").join(rng.sample(stems, rng.randint(1, 3))))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 4])):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "a", "X", "é"])
        names.append("".join(chars))
    return names


def longest_common_substring_length(a: str, b: str) -> int:
    spans = ((i, j) for i in range(len(a) + 1) for j in range(i, len(a) + 1))
    return max(j - i for i, j in spans if a[i:j] in b)


@cache
def _levenshtein_ratio(a: str, b: str) -> Fraction:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return 1 - Fraction(row[-1], max(len(a), len(b)))


def score(a: str | None, b: str | None, scorer: str) -> int:
    normalized = (
        re.sub("[^a-z0-9]+", " ", (name or "").lower()).strip() for name in (a, b)
    )
    shorter, longer = sorted(normalized, key=len)
    if not shorter:
        return 0
    windows = (
        longer[i : i + len(shorter)] for i in range(len(longer) - len(shorter) + 1)
    )
    scores = {
        "ratio": 100 * _levenshtein_ratio(shorter, longer),
        "partial": 100 * max(_levenshtein_ratio(shorter, window) for window in windows),
        "sorted_words": 100
        * _levenshtein_ratio(*(" ".join(sorted(x.split())) for x in (shorter, longer))),
    }
    scores["weighted"] = max(
        scores["ratio"],
        scores["sorted_words"] * Fraction(95, 100),
        (
            scores["partial"] * Fraction(90, 100)
            if 2 * len(longer) >= 3 * len(shorter)
            else 0
        ),
    )
    return math.floor(scores[scorer] + Fraction(1, 2))


def trigrams(name: str | None) -> set[str]:
    text = re.sub("[^a-z0-9]", "", (name or "").lower())
    return {text[i : i + 3] for i in range(len(text) - 2)}
