"""Test that suffix array repetition detection matches brute-force n-gram counting."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from metrogauge.llm.repetition import evaluate_repetition, build_suffix_array
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_df_with_conflicting_columns,
    generate_text,
    words_of,
)


def find_repeated_ngram_positions(words, length):
    ngrams = [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]
    counts = Counter(ngrams)
    repeat_starts = (start for start, ngram in enumerate(ngrams) if counts[ngram] > 1)
    return {pos for start in repeat_starts for pos in range(start, start + length)}


def test_suffixes_are_sorted():
    rng = random.Random(0)
    for size in range(60):
        symbols = [*rng.choices(range(1, 2 + size % 4), k=size), 0]
        suffix_array, _ = build_suffix_array(np.array(symbols))
        assert suffix_array.tolist() == sorted(
            range(size + 1), key=lambda start: symbols[start:]
        )


def test_repetition_metrics_match_ngram_counts(spark):
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices(["a", "é€", "b\n"][: 1 + n % 3], k=n % 70))
        for n in range(300)
    ]
    for min_words in (1, 5, 8):
        documents_df = create_df_with_conflicting_columns(spark, list(enumerate(texts)))
        for row in evaluate_repetition(documents_df, min_words=min_words).collect():
            words = words_of(row.text)
            repeat_positions = find_repeated_ngram_positions(words, min_words)
            repeat_lengths = (
                n
                for n in range(min_words, len(words))
                if find_repeated_ngram_positions(words, n)
            )
            assert [pos for span in row.repeat_spans for pos in range(*span)] == sorted(
                repeat_positions
            )
            assert row.longest_repeat == max(repeat_lengths, default=0)
            assert (row.n_words, row.word_chars) == (len(words), len("".join(words)))
            assert row.n_repeat_words == len(repeat_positions)
            assert row.repeat_chars == sum(len(words[pos]) for pos in repeat_positions)


def test_filter_thresholds_and_edge_cases(spark):
    rng = random.Random(2)
    passage = generate_text(rng, 201)
    filler = " ".join(f"{n:02}" for n in range(40))
    cases = [
        (None, True),
        ("", True),
        ("no\N{NO-BREAK SPACE}break", True),
        (f"aa bb cc dd ee {filler} aa bb cc dd ee", True),
        (f"aa bb cc dd ee {filler[3:]} aa bb cc dd ee", False),
        (f"{passage} {generate_text(rng, 300_000)} {passage}", False),
        ("spam " * 200_000, False),
    ]
    documents_df = create_df_with_conflicting_columns(
        spark, cases * 2, "text string, expected boolean"
    )
    rows = evaluate_repetition(
        documents_df.withColumn("kept", F.lit("stale"))
    ).collect()
    assert len(rows) == 14 and all(row.kept is row.expected for row in rows)
    assert max(row.longest_repeat for row in rows) == 199_999
    assert_conflicting_columns_preserved(rows)
    assert evaluate_repetition(create_df_with_conflicting_columns(spark, [])).isEmpty()
