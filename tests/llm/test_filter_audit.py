"""Tests that the count-based filter audit matches applying the filters sequentially."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from metrogauge.llm.filter_audit import audit_filters, positional_popcounts
from metrogauge.llm.profiles import profile_documents
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    to_multiset,
    create_df_with_conflicting_columns,
    count_shuffles_with_column,
    words_of,
)


def reference_audit(documents, filter_names):
    """Compute the expected audit rows by applying the filters in every order.

    Each document is a tuple of (part, set of failed filters, label).
    """
    rows, removed_totals = [], Counter()
    for part in {part for part, _, _ in documents}:
        part_docs = [
            (failed, label) for doc_part, failed, label in documents if doc_part == part
        ]
        for order in permutations(filter_names):
            remaining = part_docs
            for step, name in enumerate(order, 1):
                removed = [label for failed, label in remaining if name in failed]
                remaining = [
                    (failed, label) for failed, label in remaining if name not in failed
                ]
                total_fails = sum(name in failed for failed, _ in part_docs)
                unique_fails = sum(failed == {name} for failed, _ in part_docs)
                counts = (
                    len(remaining),
                    len(removed),
                    total_fails - len(removed),
                    unique_fails,
                    removed.count(True),
                )
                rows.append((part, order, step, name, *counts))
                removed_totals[part, name] += len(removed)
    return Counter((*row, removed_totals[row[0], row[3]]) for row in rows)


@pytest.mark.parametrize("size", [0, 1, 62, 63, 64, 126, 5000])
def test_positional_popcounts_match_naive_bit_counts(size):
    rng = np.random.default_rng(size)
    groups = np.sort(rng.choice([1, 4], size, p=[0.999, 0.001]))
    for words in rng.integers(0, 2**32, size), np.full(size, 2**32 - 1):
        expected = [
            [sum(words[groups == g] >> bit & 1) for bit in range(32)] for g in range(6)
        ]
        assert positional_popcounts(words, groups, 6).tolist() == expected


@pytest.mark.parametrize("names", ["a", "abc", "abcde"])
def test_audit_matches_reference_for_every_filter_order(spark, names):
    rng = random.Random(1)
    flag_values = [True, False, False, False, None]
    rows = [
        (rng.choice(["x", "x", "", None]), *rng.choices(flag_values, k=6))
        for _ in range(700)
    ]
    rows.append(("clean", *[False] * 6))
    schema = "source string, good boolean, " + ", ".join(
        f"{name} boolean" for name in "abcde"
    )
    audit_df = audit_filters(
        create_df_with_conflicting_columns(spark, rows, schema).withColumns(
            {"part": F.lit(0), "word": F.lit(0)}
        ),
        {name: F.col(name) for name in names},
        F.col("source"),
        {"good": F.col("good")},
    )
    documents = [
        (row[0], {n for n, fails in zip(names, row[2:]) if fails}, row[1])
        for row in rows
    ]
    actual = Counter(
        (row.part, tuple(row.filter_order), *row[2:]) for row in audit_df.collect()
    )
    assert actual == reference_audit(documents, names)
    assert count_shuffles_with_column(audit_df, "word") == 0


def test_profile_documents_handles_edge_case_texts(strained_spark):
    texts = [
        None,
        "",
        " \t\n",
        "A a a É",
        "x\xa0y\x1cz #1 & *",
        "😀 漢字\vZ|",
        "to be " * 200_000,
    ]
    rows = [
        *enumerate(texts),
        (3, texts[3]),
        (None, texts[3]),
        (None, "alone"),
        (None, "alone"),
    ]
    rows += [(doc_id, "crowd") for doc_id in range(10, 40)]
    documents_df = create_df_with_conflicting_columns(strained_spark, rows).withColumn(
        "before", F.ifnull("text", F.lit(""))
    )
    profiles = profile_documents(
        documents_df.withColumn("n_words", F.lit("stale"))
    ).collect()
    for row in profiles:
        words = words_of(row.before)
        assert (row.n_words, row.n_distinct_words) == (len(words), len(set(words)))
        assert row.n_code_points == len(row.before)
        assert row.n_capitals == sum("A" <= char <= "Z" for char in row.before)
        assert row.n_symbols == sum(map(row.before.count, "#$%&*|"))
    duplicates = to_multiset(
        [row for row in profiles if row.is_copy], "doc_id", "before"
    )
    assert duplicates == Counter(
        [(1, ""), (None, texts[3]), *((n, "crowd") for n in range(11, 40))]
    )
    assert len(profiles) == len(rows)
    assert_conflicting_columns_preserved(profiles)


def test_audit_handles_empty_input_and_rejects_too_many_filters(spark):
    empty_df = profile_documents(create_df_with_conflicting_columns(spark, []))
    assert audit_filters(empty_df, {"copy": F.col("is_copy")}, F.lit("all")).isEmpty()
    with pytest.raises(ValueError, match="from 1 to 5"):
        audit_filters(empty_df, dict.fromkeys("abcdef", F.lit(True)), F.lit("all"))
