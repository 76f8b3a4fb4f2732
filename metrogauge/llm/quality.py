"""Text quality scoring with an additive model over document-level features.

The features need no word lists, so one model works for any language with space-delimited words,
and its lookup tables can be inspected to explain why a text was rejected.
"""

from __future__ import annotations

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogauge.llm.additive_model import AdditiveModel, fit_additive_model
from metrogauge.llm.batches import (
    WHITESPACE,
    WordBatch,
    concat_texts,
    apply_text_udf,
    find_run_offsets,
)
from metrogauge.llm.training import bounded_sample, collect_sorted_matrix

_BYTE_CLASSES = {
    "capital_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "space_share": WHITESPACE,
    "stop_share": b".,;:",
    "exclamation_share": b"!?",
    "symbol_share": b"#$%&*+/<=>@[\\]^_`{|}~",
}
FEATURES = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "bytes_per_line",
    "repeated_line_share",
    "words",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "repeated_pair_share",
)
_SHORT_WORD, _LONG_WORD = 3, 20


def _layout_features(texts: pa.Array) -> dict[str, np.ndarray]:
    raw_bytes, offsets = concat_texts(texts)
    histograms = np.empty((len(texts), 256))
    line_counts, distinct_line_counts = np.empty((2, len(texts)))
    for row, (start, stop) in enumerate(pairwise(offsets.tolist())):
        text = raw_bytes[start:stop]
        histograms[row] = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        nonblank_lines = [line for line in text.split(b"\n") if line.strip()]
        line_counts[row], distinct_line_counts[row] = len(nonblank_lines), len(
            set(nonblank_lines)
        )
    sizes = np.diff(offsets)
    byte_freqs = histograms / np.maximum(sizes, 1)[:, None]
    return {
        **{
            name: byte_freqs[:, list(byte_values)].sum(1)
            for name, byte_values in _BYTE_CLASSES.items()
        },
        "byte_entropy": -(
            byte_freqs * np.log2(np.where(byte_freqs > 0, byte_freqs, 1))
        ).sum(1),
        "bytes_per_line": sizes / np.maximum(line_counts, 1),
        "repeated_line_share": (line_counts - distinct_line_counts)
        / np.maximum(line_counts, 1),
    }


def _word_features(texts: pa.Array) -> dict[str, np.ndarray]:
    words = WordBatch(texts)
    word_ids, vocabulary = words.encoded()
    text_indices = words.owners()
    lengths = words.characters()
    radix = len(vocabulary) + 1
    text_word_keys = text_indices * radix + word_ids

    sorted_keys = np.sort(text_word_keys)
    run_offsets = find_run_offsets(sorted_keys)
    run_text_indices = sorted_keys[run_offsets[:-1]] // radix
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, run_text_indices, np.diff(run_offsets) - 1)
    bigrams = np.sort(
        (text_word_keys[:-1] * radix + word_ids[1:])[
            text_indices[:-1] == text_indices[1:]
        ]
    )

    def count_per_text(indices: np.ndarray) -> np.ndarray:
        return np.bincount(indices, minlength=len(texts))

    totals = {
        "mean_word_length": words.totals(lengths),
        "short_word_share": words.totals(lengths <= _SHORT_WORD),
        "long_word_share": count_per_text(text_indices[lengths >= _LONG_WORD]),
        "distinct_word_share": count_per_text(run_text_indices),
        "top_word_share": max_repeats,
        "doubled_word_share": count_per_text(
            text_indices[1:][text_word_keys[1:] == text_word_keys[:-1]]
        ),
        "repeated_pair_share": count_per_text(
            bigrams[1:][bigrams[1:] == bigrams[:-1]] // radix**2
        ),
    }
    per_word = {
        name: total / np.maximum(words.counts, 1) for name, total in totals.items()
    }
    return {"words": words.counts, **per_word}


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. A null or empty text gives all zeros."""
    features_by_name = _layout_features(texts) | _word_features(texts)
    return np.column_stack([features_by_name[name] for name in FEATURES])


def _feature_lists(texts: pa.Array) -> pa.Array:
    rows = pa.FixedSizeListArray.from_arrays(
        text_features(texts).ravel(), len(FEATURES)
    )
    return rows.cast(pa.list_(pa.float64()))


def fit_quality(
    examples: DataFrame,
    *,
    max_examples: int = 30_000,
    num_interactions: int = 8,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> AdditiveModel:
    """Fit a quality model on texts labelled 1 (good) or 0 (bad).

    ``FEATURES`` are computed on executors, so texts are never collected. Rows with a null or any
    other label are ignored, and duplicate rows are kept. With no examples, every text scores 0.5;
    with a single class, every text scores the smoothed fraction of positive examples.

    Args:
        max_examples: Maximum training rows, sampled by id and text; ids may be null or duplicated.
        num_interactions: Number of pairwise feature interactions, each with its own lookup table.
    """
    label = F.col(label_column).try_cast("double")
    features = apply_text_udf(_feature_lists, F.col(text_column), "array<double>")
    labelled = examples.filter(label.isin(0, 1))
    key_columns = [id_column, text_column]
    sample = bounded_sample(
        labelled, max_examples, key_columns, F.array_append(features, label)
    )
    training_data = collect_sorted_matrix(sample, len(FEATURES) + 1)
    return fit_additive_model(
        training_data[:, :-1], training_data[:, -1], pairs=num_interactions
    )


def score_quality(
    documents: DataFrame, model: AdditiveModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that a text is high quality, computed without truncation.

    Requires no shuffle. The score depends only on the text, so identical texts score the same, and
    a null text is treated as empty. Empty input gives empty output. Other columns are preserved,
    including nulls, except that an existing ``score`` is overwritten.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(text_features(texts)))

    return documents.withColumn(
        "score", apply_text_udf(score_batch, F.col(text_column), "double")
    )
