"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
import string
from array import array
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from metrogauge.llm.batches import (
    SPACE,
    iter_chunks,
    concat_ranges,
    concat_texts,
    lengths_to_offsets,
    to_binary_array,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_BYTES = 4

BatchEncoder = Callable[[pa.Array, int | None], Iterator[tuple[slice, pa.Array]]]

_CHUNK_BYTES = 2**22
_REMEMBERED_BYTES = 2**25
_FRAGMENT_BATCH_SIZE = 1024
_WORDS_PER_ROW = 32

# Possible first bytes of an ASCII or Unicode whitespace character.
_WHITESPACE_LEAD_BYTES = bytes(range(SPACE + 1)) + b"\xc2\xe1\xe2\xe3"

# Normalizers that never cross a word boundary, and the pre-tokenizer that drops whitespace.
_WORD_LEVEL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLITTER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def _is_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
    )


def _drops_whitespace(definition: dict) -> bool:
    normalizer = definition.get("normalizer") or {"normalizers": []}
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    first_step, *other_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    return (
        all(
            step in _WORD_LEVEL_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and first_step == _WORD_SPLITTER
        and [step["type"] for step in other_steps] == ["ByteLevel"]
    )


def _splits_into_words(definition: dict) -> bool:
    """Return whether the tokenizer pre-tokenizes plain text with one of the two known patterns."""
    return (
        (_is_byte_level(definition) or _drops_whitespace(definition))
        and not definition["model"].get("dropout")
        and all(
            token["content"].split() == [token["content"]]
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            and not (token["normalized"] and definition.get("normalizer"))
            for token in definition["added_tokens"]
        )
    )


def _word_end_mask(tokenizer: Tokenizer, suffix: str | None) -> np.ndarray | None:
    """Return a mask of word-final token ids, or None if a word can end without ``suffix``."""
    vocabulary = tokenizer.get_vocab()
    if not suffix or any(
        byte + suffix not in vocabulary for byte in ByteLevel.alphabet()
    ):
        return None
    mask = np.zeros(max(vocabulary.values()) + 1, bool)
    mask[
        [token_id for token, token_id in vocabulary.items() if token.endswith(suffix)]
    ] = True
    return mask


class _WordBoundaryFinder:
    """Finds byte positions where both known patterns always split, regardless of context."""

    def __init__(self, added_tokens: Iterable[str]):
        self._starts = np.ones(256, bool)
        self._starts[list(_WHITESPACE_LEAD_BYTES)] = False
        self._ends = np.zeros((256, 256), bool)
        letters = string.ascii_letters.encode()
        punctuation = string.punctuation.encode()
        self._ends[np.ix_(list(letters), list(punctuation))] = True
        # Added tokens are extracted before the pattern is applied, so they must stay intact.
        for token_bytes in (list(token.encode()) for token in added_tokens):
            self._starts[token_bytes[0]] = self._ends[
                token_bytes[:-1], token_bytes[1:]
            ] = False

    def mark(self, data: np.ndarray, is_boundary: np.ndarray) -> None:
        """Add word boundaries in place to the text boundaries already in ``is_boundary``.

        Marks the last space or newline before a word and the punctuation directly after it.
        """
        spaces = np.flatnonzero((data[:-1] == SPACE) | (data[:-1] == ord("\n")))
        spaces = spaces[self._starts[data[spaces + 1]] & ~is_boundary[spaces + 1]]
        # A space belongs to the following word, but a newline is its own fragment.
        is_boundary[spaces] = is_boundary[spaces[data[spaces] != SPACE] + 1] = True
        non_letters = np.flatnonzero((data[1:] | 0x20) - np.uint8(ord("a")) >= 26) + 1
        is_boundary[
            non_letters[self._ends[data[non_letters - 1], data[non_letters]]]
        ] = True


class Encoder:
    """Encodes text as little-endian 32-bit token ids using a ``tokenizers`` definition.

    Most tokenizers never merge across word boundaries. When the definition guarantees this, texts
    are split into fragments at those boundaries and each fragment's ids are cached. This is several
    times faster and produces identical ids.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        added_tokens = (token["content"] for token in config["added_tokens"])
        self._edges = (
            _WordBoundaryFinder(added_tokens) if _splits_into_words(config) else None
        )
        self._known = self._known_ids = pa.array([], pa.large_binary())
        self._ends_word = None
        if self._edges and _drops_whitespace(config):
            self._ends_word = _word_end_mask(
                self._tokenizer, config["model"].get("end_of_word_suffix")
            )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._edges:
            self._edges.mark(data, is_boundary)
        return np.flatnonzero(is_boundary)

    def _tokenized(self, fragments: pa.Array) -> Iterator[pa.Array]:
        for start in range(0, len(fragments), _FRAGMENT_BATCH_SIZE):
            batch = fragments.slice(start, _FRAGMENT_BATCH_SIZE).to_numpy(
                zero_copy_only=False
            )
            texts = [fragment.decode(errors="replace") for fragment in batch]
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            yield pa.array(
                [array("I", enc.ids).tobytes() for enc in encodings], pa.large_binary()
            )

    def _tokenized_words(self, words: pa.Array) -> Iterator[pa.Array]:
        """Tokenize alphabetic words in joined rows, then split the ids at word-final tokens.

        This costs half as much as tokenizing each word separately.
        """
        for start in range(0, len(words), _FRAGMENT_BATCH_SIZE):
            batch = words.slice(start, _FRAGMENT_BATCH_SIZE)
            rows = np.array_split(
                batch.to_numpy(False), len(batch) // _WORDS_PER_ROW + 1
            )
            data, _ = concat_texts(
                next(self._tokenized(pa.array(map(b" ".join, rows))))
            )
            word_ends = np.flatnonzero(self._ends_word[np.frombuffer(data, "<u4")]) + 1
            if len(word_ends) == len(batch):
                yield to_binary_array(
                    np.frombuffer(data, np.uint8), np.append(0, word_ends) * ID_BYTES
                )
            else:
                # Normalization split a word into several, so tokenize each word separately.
                yield from self._tokenized(batch)

    def _ids_of(self, fragments: pa.Array) -> pa.Array:
        while self._known.nbytes + self._known_ids.nbytes > _REMEMBERED_BYTES:
            # Frequent fragments tend to appear early, so evict the newest cache entries.
            keep_count = len(self._known) * 3 // 4
            self._known, self._known_ids = (
                self._known[:keep_count],
                self._known_ids[:keep_count],
            )
        fragment_indices = pc.index_in(self._known, fragments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(fragments), -1)
        cache_indices[fragment_indices[fragment_indices >= 0]] = np.flatnonzero(
            fragment_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_word = np.zeros(len(misses), bool)
        if self._ends_word is not None:
            uncached_texts = fragments.take(misses).view(pa.large_string())
            is_word = pc.match_substring_regex(uncached_texts, r"\A ?\pL+\z").to_numpy(
                False
            )
        words = fragments.take(misses[is_word])
        non_words = fragments.take(misses[~is_word])
        cache_indices[np.append(misses[is_word], misses[~is_word])] = len(
            self._known
        ) + np.arange(len(misses))
        new_ids = [*self._tokenized_words(words), *self._tokenized(non_words)]
        self._known, self._known_ids = (
            pa.concat_arrays([self._known, words, non_words]),
            pa.concat_arrays([self._known_ids, *new_ids]),
        )
        return self._known_ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> pa.LargeBinaryArray:
        """Encode each text without truncating or adding special tokens. Nulls encode as empty."""
        raw, text_offsets = concat_texts(texts)
        data = np.frombuffer(raw, np.uint8)
        boundaries = self._cuts(data, text_offsets)
        fragments = to_binary_array(data, boundaries).dictionary_encode()
        ids = self._ids_of(fragments.dictionary).take(fragments.indices)
        ids_by_text = pa.LargeListArray.from_arrays(
            np.searchsorted(boundaries, text_offsets), ids
        )
        return pc.binary_join(ids_by_text, pa.scalar(b"", pa.large_binary()))


def tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    """Return the path of a tokenizer file under ``$TOKENIZER_DIR``."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def make_batch_encoder(spark: SparkSession, tokenizer_file: str | None) -> BatchEncoder:
    """Build an executor-side function mapping texts and an optional end id to (row slice, ids) pairs.

    Only the JSON definition is broadcast, because executors cannot unpickle this package's classes.
    Workers reuse the broadcast value across tasks, which also preserves the encoder and its cache.
    """
    definition = Path(tokenizer_file or tokenizer_path()).read_text("utf-8")
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def encode(texts: pa.Array, end_id: int | None) -> Iterator[tuple[slice, pa.Array]]:
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        end_bytes = b"" if end_id is None else end_id.to_bytes(ID_BYTES, "little")
        for row_slice in iter_chunks(texts, _CHUNK_BYTES):
            ids = broadcast.value["encoder"].encode(texts[row_slice]).cast(pa.binary())
            yield row_slice, pc.binary_join_element_wise(ids, end_bytes, b"")

    return encode


def _split_into_pieces(
    doc_ids: pa.Array, ids: pa.Array, max_tokens: int
) -> list[pa.Array]:
    raw, offsets = concat_texts(ids)
    token_counts = np.diff(offsets) // ID_BYTES
    piece_counts = -(-token_counts // max_tokens)
    doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    stops = (
        token_counts[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * max_tokens
    )
    starts = np.maximum(stops - max_tokens, 0)
    piece_tokens = to_binary_array(
        np.frombuffer(raw, np.uint8), lengths_to_offsets((stops - starts) * ID_BYTES)
    )
    position_columns = map(
        pa.array, (piece_indices.astype(np.int32), starts, stops - starts)
    )
    return [
        doc_ids.take(doc_indices),
        *position_columns,
        piece_tokens.cast(pa.binary()),
    ]


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    *,
    max_tokens: int = 2048,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it if it exceeds ``max_tokens``.

    Returns the id column, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length`` and ``ids`` (binary, little-endian uint32). All of a document's pieces have
    ``max_tokens`` tokens except the first, which may be shorter.

    A null or empty text produces one piece containing only ``end_id``. Rows are processed
    independently, including duplicates and rows with a null id. Empty input produces no pieces.
    Other columns are ignored.

    Args:
        tokenizer_file: Path to a ``tokenizers`` JSON file on the driver. Defaults to
            ``$TOKENIZER_DIR/byte_bpe_50k.json``.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be at least 1")
    encode = make_batch_encoder(documents.sparkSession, tokenizer_file)
    input_df = documents.select(id_column, F.col(text_column).cast("string"))
    result_fields = StructType.fromDDL("piece int, start long, length long, ids binary")
    schema = StructType([input_df.schema[0], *result_fields])

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in (batch.columns for batch in batches):
            for row_slice, ids in encode(texts, end_id):
                # Arrow would otherwise retain the encoder's working memory during the split.
                pa.default_memory_pool().release_unused()
                yield pa.record_batch(
                    _split_into_pieces(doc_ids[row_slice], ids, max_tokens),
                    schema.names,
                )

    return input_df.mapInArrow(tokenize, schema)
