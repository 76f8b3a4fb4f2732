"""Per-document statistics and duplicate flags for heuristic filters."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogauge.llm.batches import WordBatch, apply_text_udf, find_run_offsets
from metrogauge.llm.columns import nest_columns, unnest_columns
from metrogauge.operators.skew import skew_safe_join
from metrogauge.operators.staging import stage_to_parquet

_COUNT_COLUMNS = (
    "n_words",
    "n_distinct_words",
    "n_code_points",
    "n_capitals",
    "n_symbols",
)


def _compute_counts(texts: pa.Array, symbols: bytes) -> pa.StructArray:
    words = WordBatch(texts)
    text_word_keys = np.sort(words.owners() << 32 | words.encoded()[0])
    distinct_counts = np.bincount(
        text_word_keys[find_run_offsets(text_word_keys)[:-1]] >> 32,
        minlength=len(texts),
    )

    def count_matching_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(
            np.searchsorted(np.flatnonzero(mask), words.offsets[words.bounds])
        )

    is_symbol = np.isin(np.arange(256), list(symbols))
    counts = (
        words.counts,
        distinct_counts,
        pc.utf8_length(texts).fill_null(0).cast(pa.int64()),
        count_matching_bytes((words.data >= ord("A")) & (words.data <= ord("Z"))),
        count_matching_bytes(is_symbol[words.data]),
    )
    return pa.StructArray.from_arrays(counts, _COUNT_COLUMNS)


def profile_documents(
    documents: DataFrame,
    *,
    symbols: str = "#$%&*|",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Replace each text with its counts and ``is_copy``. Texts are read once and never shuffled.

    The counts cover the full text: ``n_words``, ``n_distinct_words`` (case-sensitive),
    ``n_code_points``, ``n_capitals`` (A to Z) and ``n_symbols``. A document is a duplicate if one
    with a smaller id has the same SHA-256 digest. A null text is treated as empty, with all counts 0.

    Rows with the same id and text are not flagged as duplicates of each other, and null ids sort
    last. Large duplicate groups are partially aggregated before the shuffle and distributed across
    tasks after it. Empty input gives empty output. Other columns are preserved unless they share a
    name with an output column.

    Args:
        symbols: The ASCII characters counted in ``n_symbols``.
    """
    text = F.ifnull(F.col(text_column).cast("string"), F.lit(""))
    schema = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    counts = apply_text_udf(
        partial(_compute_counts, symbols=symbols.encode("ascii")), text, schema
    )
    sort_key = F.struct(
        F.isnull(id_column).alias("unnamed"), F.col(id_column).alias("id")
    )
    profiles = nest_columns(
        documents, counts=counts, digest=F.unhex(F.sha2(text, 256)), turn=sort_key
    )
    profiles = stage_to_parquet(
        profiles.withColumn("row", F.col("row").dropFields(text_column))
    )

    digest_groups = profiles.groupBy("digest").agg(
        F.min("turn").alias("first"), F.max("turn").alias("last")
    )
    duplicate_groups = stage_to_parquet(
        digest_groups.filter("first < last").drop("last")
    )
    return unnest_columns(
        skew_safe_join(profiles, duplicate_groups, "digest", "left"),
        **{name: F.col("counts")[name] for name in _COUNT_COLUMNS},
        is_copy=F.expr("coalesce(turn > first, false)"),
    )
