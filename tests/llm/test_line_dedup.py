"""Tests that winnowing-based line deduplication matches a brute-force comparison of all runs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from metrogauge.llm.line_dedup import (
    RunThreshold,
    deduplicate_line_runs,
    winnow_fingerprints,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    to_multiset,
    create_df_with_conflicting_columns,
    generate_text,
    words_of,
)


def reference_line_dedup(texts, min_lines, min_words):
    seen = set()
    for text in texts:
        lines = text.split("\n")
        non_blank = [
            (index, line.strip()) for index, line in enumerate(lines) if words_of(line)
        ]
        removed_indices = set()
        for first in range(len(non_blank)):
            for last in range(first, len(non_blank)):
                run = tuple(line for _, line in non_blank[first : last + 1])
                if len(run) >= min_lines or len(words_of(" ".join(run))) >= min_words:
                    if run in seen:
                        removed_indices.update(
                            range(non_blank[first][0], non_blank[last][0] + 1)
                        )
                    seen.add(run)
        yield "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )


@pytest.mark.parametrize(("min_lines", "min_words"), [(3, 8), (5, 1000)])
def test_removes_all_duplicate_runs(strained_spark, min_lines, min_words):
    rng = random.Random(min_lines)
    line_pool = [
        "",
        " \t",
        "footer",
        "footer\r",
        *(generate_text(rng, size) for size in (1, 2, 3, 5, 9)),
    ]
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randint(1, 25))) for _ in range(120)
    ]
    documents_df = create_df_with_conflicting_columns(
        strained_spark, list(enumerate(texts))
    )
    rows = deduplicate_line_runs(
        documents_df, min_lines=min_lines, min_words=min_words
    ).collect()
    expected = list(reference_line_dedup(texts, min_lines, min_words))
    assert [row.text for row in sorted(rows)] == expected != texts


def test_handles_edge_case_rows(spark):
    passage = generate_text(random.Random(0), 50)
    long_text = "\n".join(f"line {number}" for number in range(30_000))
    cases = [
        (1, "a\nb\nc", "a\nb\nc"),
        (1, "a\nb\nc", "a\nb\nc"),
        (2, "x\n\n a\n\nb\nc\n\ny", "x\n\n\ny"),
        (3, "a\nb\nz", "a\nb\nz"),
        (None, "a\nb\nc", ""),
        (4, None, None),
        (5, "", ""),
        (6, passage, passage),
        (7, f"before\n{passage}\nafter", "before\nafter"),
        (8, "again\n" * 5000 + "end", "again\nend"),
        (9, long_text, long_text),
        (10, long_text + "\nnew", "new"),
    ]
    documents_df = create_df_with_conflicting_columns(
        spark, [case[:2] for case in cases]
    ).withColumn("removed_lines", F.lit(0))
    rows = deduplicate_line_runs(documents_df).collect()
    assert to_multiset(rows, "doc_id", "text") == to_multiset(cases, 0, 2)
    assert [row.removed_lines for row in rows if row.doc_id == 2] == [[2, 3, 4, 5]]
    assert_conflicting_columns_preserved(rows)
    assert deduplicate_line_runs(
        create_df_with_conflicting_columns(spark, [])
    ).isEmpty()


def test_winnowing_selects_about_two_fingerprints_per_window(spark):
    text = F.lit("\n".join(map(str, range(4000))))
    (n_fingerprints,) = (
        spark.range(1)
        .select(F.size(winnow_fingerprints(text, RunThreshold(7, 50))))
        .first()
    )
    assert n_fingerprints == pytest.approx(4000 * 2 / (7 + 1), rel=0.1)
