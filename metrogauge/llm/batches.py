"""Utilities for processing Arrow batches of text as flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = ord(" ")
WHITESPACE = b"\t\n\v\f\r "

# Intermediate arrays are many times larger than the input; this size keeps them in the CPU cache.
_CHUNK_BYTES = 2**20


def make_separator_table(separators: bytes = WHITESPACE) -> bytes:
    """Build a ``bytes.translate`` table that maps the separators to spaces."""
    return bytes.maketrans(separators, b" " * len(separators))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy Arrow binary array from a byte buffer and its offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_texts(texts: pa.Array, terminator: bytes = b"") -> tuple[bytes, np.ndarray]:
    """Return UTF-8 bytes and offsets, with ``terminator`` after each text. Nulls count as empty."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    lengths = pc.binary_length(encoded).to_numpy() + len(terminator)
    return terminator.join([*encoded.to_pylist(), b""]), lengths_to_offsets(lengths)


def iter_chunks(texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Split a batch into slices of about ``chunk_bytes``, without splitting any text."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    return (
        slice(*bounds)
        for bounds in pairwise(find_run_offsets(starts // chunk_bytes).tolist())
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], text: Column, result_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one chunk of whole texts at a time."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in iter_chunks(texts)])

    return F.arrow_udf(apply_in_chunks, result_type)(text.cast("string"))


class WordBatch:
    """A batch of texts tokenized into words.

    Attributes:
        data: The bytes of all words, each followed by one space.
        offsets: The start offset of each word in ``data``.
        bounds: The index of each text's first word, followed by the total word count.
        counts: The number of words in each text.
    """

    def __init__(self, texts: pa.Array, translation: bytes = make_separator_table()):
        raw, text_offsets = concat_texts(texts, b" ")
        data = np.frombuffer(raw.translate(translation), np.uint8)
        in_word = data != SPACE
        is_word_end = np.roll(in_word, 1) & ~in_word
        self.data = data[in_word | is_word_end]
        self.offsets = np.concatenate([[0], np.flatnonzero(self.data == SPACE) + 1])
        self.bounds = np.searchsorted(np.flatnonzero(is_word_end), text_offsets)
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def characters(self) -> np.ndarray:
        """Return the number of code points in each word."""
        continuations = np.flatnonzero(self.data >> 6 == 0b10)
        word_idx = np.searchsorted(self.offsets, continuations, "right") - 1
        return (
            np.diff(self.offsets)
            - 1
            - np.bincount(word_idx, minlength=len(self.offsets) - 1)
        )

    def encoded(self) -> tuple[np.ndarray, pa.LargeBinaryArray]:
        """Dictionary-encode the words into indices and a vocabulary that keeps trailing spaces."""
        words = to_binary_array(self.data, self.offsets).dictionary_encode()
        return words.indices.to_numpy(), words.dictionary

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(lengths_to_offsets(values)[self.bounds])
