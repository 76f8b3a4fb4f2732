"""Helpers for building and checking small synthetic test corpora."""

from __future__ import annotations

import io
import random
import re
from collections import Counter
from contextlib import redirect_stdout

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Internal column names, plus one that needs quoting. Inputs may contain any of them.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "number",
    "group",
    "position",
    "pos",
    "col",
    "_pieces",
    "a.b",
)

_SYLLABLES = "ba be di do fu ga ki ko la lu me mi no pa re ro sa te vu zé".split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def create_df_with_conflicting_columns(
    spark, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame and add each of ``CONFLICTING_COLUMNS``, with its name as its value."""
    return spark.createDataFrame(rows, schema).withColumns(
        {n: F.lit(n) for n in CONFLICTING_COLUMNS}
    )


def assert_conflicting_columns_preserved(rows) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def to_multiset(rows, *columns: str) -> Counter:
    return Counter(tuple(row[column] for column in columns) for row in rows)


def count_shuffles_with_column(df: DataFrame, column: str) -> int:
    """Count the shuffle exchanges in the physical plan whose input includes ``column``."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return len(re.findall(rf"\) Exchange\nInput .*\b{column}#", plan.getvalue()))
