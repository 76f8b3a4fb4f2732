"""Filter repetitive documents using a word-level suffix array.

Sorted suffixes that share a prefix form a contiguous longest-common-prefix (LCP) interval. The
deepest interval containing a suffix gives the longest repeat starting at that position. The repeat
is maximal unless it is contained in the repeat starting one word earlier.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogauge.llm.batches import (
    WordBatch,
    lengths_to_offsets,
    apply_text_udf,
    find_run_offsets,
)
from metrogauge.llm.columns import nest_columns, unnest_columns

_METRIC_TYPES = {
    "n_words": "long",
    "word_chars": "long",
    "n_repeat_words": "long",
    "repeat_chars": "long",
    "longest_repeat": "long",
    "repeat_spans": "array<struct<start: long, stop: long>>",
}


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build a suffix array by prefix doubling. ``symbols`` must end with a unique sentinel.

    Also returns the suffix ranks for prefix lengths 1, 2, 4, ... Each pass re-sorts only the
    suffixes that are still tied (Larsson and Sadakane, "Faster suffix sorting", 2007), so typical
    prose needs only two or three passes.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    tied_indices = np.arange(size)
    keys = symbols
    rank, ranks = np.empty(size, np.int32), []
    while len(tied_indices):
        key_order = np.argsort(keys)
        suffix_array[tied_indices] = suffixes = suffix_array[tied_indices][key_order]
        group_offsets = find_run_offsets(keys[key_order])
        group_sizes = np.diff(group_offsets)
        rank[suffixes] = np.repeat(tied_indices[group_offsets[:-1]], group_sizes)
        tied_indices = tied_indices[np.repeat(group_sizes > 1, group_sizes)]
        suffixes = suffix_array[tied_indices]
        keys = rank[suffixes].astype(np.int64) * size + rank[suffixes + 2 ** len(ranks)]
        ranks.append(rank.copy())
    return suffix_array, ranks


def _longest_repeat_lengths(symbols: np.ndarray, min_length: int) -> np.ndarray:
    """Return each suffix's maximum LCP with any other suffix, or 0 if below ``min_length``."""
    suffix_array, ranks = build_suffix_array(symbols)
    prefix_ranks = ranks[min(min_length.bit_length(), len(ranks)) - 1][suffix_array]
    candidates = np.flatnonzero(prefix_ranks[:-1] == prefix_ranks[1:])
    left = suffix_array[candidates]
    right = suffix_array[candidates + 1]
    lcp = np.zeros(len(candidates), np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[left + lcp] == rank[right + lcp]) * 2**level
    lcp[lcp < min_length] = 0
    lengths = np.zeros(len(symbols), np.int64)
    lengths[left] = lcp
    lengths[right] = np.maximum(lengths[right], lcp)
    return lengths


def _find_maximal_repeats(
    words: WordBatch, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each repeat occurrence not contained in another."""
    word_ids, vocabulary = words.encoded()
    # Give each text its own symbol range and sentinel so one suffix array covers the whole batch.
    alphabet_size = len(vocabulary) + 1
    text_ids = np.arange(len(words.counts))
    symbols = np.insert(
        words.owners() * alphabet_size + word_ids + 1,
        words.bounds[1:],
        text_ids * alphabet_size,
    )
    lengths = np.delete(
        _longest_repeat_lengths(symbols, min_words), words.bounds[1:] + text_ids
    )
    starts = np.flatnonzero((lengths > 0) & (np.diff(lengths, prepend=0) >= 0))
    return starts, lengths[starts]


def _compute_repetition_metrics(texts: pa.Array, min_words: int) -> pa.StructArray:
    words = WordBatch(texts)
    starts, lengths = _find_maximal_repeats(words, min_words)
    text_ids = np.searchsorted(words.bounds, starts, "right") - 1
    max_lengths = np.zeros(len(texts), np.int64)
    np.maximum.at(max_lengths, text_ids, lengths)

    # No repeat contains another, so the end offsets are sorted just like the start offsets.
    stops = starts + lengths
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (starts[1:] > stops[:-1]) | (text_ids[1:] != text_ids[:-1])
    starts = starts[is_span_start]
    stops = stops[np.roll(is_span_start, -1)]
    text_ids = text_ids[is_span_start]

    span_offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
    char_offsets = lengths_to_offsets(words.characters())
    text_starts = words.bounds[text_ids]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, stops - text_starts], ["start", "stop"]
    )
    metrics = [
        words.counts,
        np.diff(char_offsets[words.bounds]),
        np.diff(lengths_to_offsets(stops - starts)[span_offsets]),
        np.diff(
            lengths_to_offsets(char_offsets[stops] - char_offsets[starts])[span_offsets]
        ),
        max_lengths,
        pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
    ]
    return pa.StructArray.from_arrays(metrics, list(_METRIC_TYPES))


def evaluate_repetition(
    documents: DataFrame,
    *,
    min_words: int = 5,
    max_covered: float = 0.2,
    max_repeat_words: int = 200,
    text_column: str = "text",
) -> DataFrame:
    """Compute repetition metrics over each document's full text and flag the documents to keep.

    Adds ``n_words`` and ``word_chars`` (code points in words); ``repeat_spans``, the union of all
    repeats as half-open word index ranges, including first and overlapping occurrences; the spans'
    ``n_repeat_words``, ``repeat_chars`` and ``covered_fraction`` of ``word_chars``;
    ``longest_repeat`` in words; and ``kept``.

    Rows are evaluated independently, without a shuffle, so duplicate rows get the same result and
    empty input gives empty output. Null and empty texts have no repeats and are kept. Thresholds
    are inclusive. A text of n words needs O(n log(longest repeat)) memory. Other columns pass
    through unchanged, including nulls, unless their names collide with an output column.

    Args:
        min_words: Minimum length of a repeat, in words.
        max_covered: Maximum ``covered_fraction`` for a document to be kept.
        max_repeat_words: Maximum ``longest_repeat`` for a document to be kept.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _METRIC_TYPES.items()
    )
    metrics_expr = apply_text_udf(
        partial(_compute_repetition_metrics, min_words=min_words),
        F.col(text_column),
        schema,
    )
    metrics = F.col("found")
    covered_fraction = metrics.repeat_chars / F.greatest(metrics.word_chars, F.lit(1))
    return unnest_columns(
        nest_columns(documents, found=metrics_expr),
        **{name: metrics[name] for name in _METRIC_TYPES},
        covered_fraction=covered_fraction,
        kept=(covered_fraction <= max_covered)
        & (metrics.longest_repeat <= max_repeat_words),
    )
