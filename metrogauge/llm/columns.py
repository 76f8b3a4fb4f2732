"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value in (0, 1) that is deterministic across runs and retries."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / 2.0**52


def document_key(id_column: str, text_column: str) -> Column:
    """Build a join and sort key that orders documents by id (nulls last), then by text hash.

    The key is never null, so joining on it does not drop rows.
    """
    return F.struct(
        F.isnull(id_column).alias("unnamed"),
        F.col(id_column).alias("id"),
        F.xxhash64(text_column).alias("digest"),
    )


def nest_columns(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct and add ``temp_columns`` without name collisions."""
    aliased = (column.alias(name) for name, column in temp_columns.items())
    return df.select(F.struct("*").alias("row"), *aliased)


def unnest_columns(df: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``results``, replacing columns of the same name."""
    fields = df.schema["row"].dataType.names
    temp_name = "_" * (1 + max(map(len, [*fields, *results])))
    aliased = (column.alias(name) for name, column in results.items())
    flat_df = df.select("row.*", F.struct(*aliased).alias(temp_name))
    return flat_df.withColumns({name: F.col(temp_name)[name] for name in results}).drop(
        temp_name
    )
