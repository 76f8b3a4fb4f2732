"""Test vector packing: all three sequence limits, token preservation and the dot-product heuristic.

The conversations in these tests are synthetic.
"""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from metrogauge.llm.conversations import build_conversation_examples
from metrogauge.llm.jobs import filled_sequences, packed_conversations
from metrogauge.llm.packing import assemble_sequences
from metrogauge.llm.vector_packing import SequenceLimits, ExamplePool, pack_examples
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    to_multiset,
    create_df_with_conflicting_columns,
)
from tests.llm.test_packing import read_tokenizer_definition

EXAMPLE_SCHEMA = "doc_id long, ids binary, loss_mask binary"


def make_loss_masks(sizes):
    return [np.arange(length) >= length - loss_tokens for length, loss_tokens in sizes]


def generate_sizes(rng, count, max_length):
    return [
        (length, rng.randint(0, length))
        for length in rng.choices(range(1, max_length + 1), k=count)
    ]


def reference_dot_product_packing(sizes, limits):
    pending = {
        i: (length, 1, loss_tokens) for i, (length, loss_tokens) in enumerate(sizes)
    }
    weights = [
        sum(demands) / limit for demands, limit in zip(zip(*pending.values()), limits)
    ]
    while pending:
        remaining, sequence = limits, []
        while candidates := [
            i for i in pending if all(map(int.__le__, pending[i], remaining))
        ]:
            terms = {i: zip(weights, pending[i], remaining, limits) for i in candidates}
            scores = {
                i: sum(w * d / limit * r / limit for w, d, r, limit in terms[i])
                for i in candidates
            }
            sequence.append(max(candidates, key=scores.get))
            remaining = [
                capacity - demand
                for capacity, demand in zip(remaining, pending.pop(sequence[-1]))
            ]
        yield sequence


def get_validated_sequence_lengths(pieces, limits):
    """Return sequence lengths after asserting that offsets are contiguous and all limits hold."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        sequences[piece.sequence_id].append(piece)
    lengths = [
        sum(piece.length for piece in sequence) for sequence in sequences.values()
    ]
    assert (
        max(lengths) <= limits.tokens
        and max(map(len, sequences.values())) <= limits.segments
    )
    assert all(
        sum(p.loss_tokens for p in sequence) <= limits.loss_tokens
        for sequence in sequences.values()
    )
    return lengths


def assert_documents_complete(pieces, texts):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition("word_bpe_49k.json"))
    token_counts = Counter()
    encodings = tokenizer.encode_batch([text or "" for text in texts.values()])
    expected_ids = {
        doc_id: np.array([*encoding.ids, 2], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    for row in sorted(pieces):
        assert (row.start, row.doc_tokens) == (
            token_counts[row.doc_id],
            len(expected_ids[row.doc_id]),
        )
        assert row.ids_crc32 == zlib.crc32(
            expected_ids[row.doc_id][row.start :][: row.length]
        )
        token_counts[row.doc_id] += row.length
    assert token_counts == {doc_id: len(ids) for doc_id, ids in expected_ids.items()}


def test_pool_matches_reference_dot_product_packing():
    rng = random.Random(0)
    limits = SequenceLimits(64, 64, 32)
    for count in range(60):
        sizes = generate_sizes(rng, count, 32)
        actual = [
            [p.example for p in sequence]
            for sequence in ExamplePool(make_loss_masks(sizes), limits).sequences()
        ]
        assert actual == list(reference_dot_product_packing(sizes, limits))


def test_long_completions_are_paired_with_long_prompts():
    pool = ExamplePool(
        make_loss_masks([(50, 45)] * 20 + [(50, 5)] * 20), SequenceLimits(100, 8, 50)
    )
    assert [
        sum(piece.loss_tokens for piece in sequence) for sequence in pool.sequences()
    ] == [50] * 20


@pytest.mark.parametrize("max_padding", [None, 0])
def test_short_examples_are_packed_with_long_examples(max_padding):
    sizes = [(length, 0) for length in range(20, 100)] + [(1, 0)] * 260
    min_sequences = math.ceil(sum(length for length, _ in sizes) / 100)
    pool = ExamplePool(make_loss_masks(sizes), SequenceLimits(100, 8, 100), max_padding)
    assert len(list(pool.sequences())) <= min_sequences + 3


@pytest.mark.parametrize("max_padding", [None, 0, 3, 1000])
def test_random_pools_respect_limits_and_preserve_tokens(max_padding):
    rng = random.Random(1)
    for _ in range(150):
        limits = SequenceLimits(
            rng.randint(1, 40), rng.randint(1, 6), rng.randint(1, 40)
        )
        masks = make_loss_masks(generate_sizes(rng, 25, rng.choice([2, 12, 90])))
        pool = ExamplePool(masks, limits, max_padding)
        token_counts = Counter()
        for pieces in pool.sequences():
            loads = np.sum(
                [(piece.length, 1, piece.loss_tokens) for piece in pieces], axis=0
            )
            assert all(loads <= limits)
            for example, start, length, loss_tokens in pieces:
                assert start == token_counts[example] and length > 0
                assert loss_tokens == masks[example][start : start + length].sum()
                token_counts[example] += length
        for example, _, length, loss_tokens in pool.unplaced:
            assert (
                max_padding is None
                and max(np.subtract((length, 1, loss_tokens), limits)) > 0
            )
            token_counts[example] += length
        assert token_counts == dict(enumerate(map(len, masks)))


def test_split_examples_round_trip_through_full_sequences(strained_spark):
    rng = random.Random(2)
    limits = SequenceLimits(64, 16, 64)
    rows = [
        (doc_id, rng.randbytes(4 * rng.randint(33, 50)), None) for doc_id in range(300)
    ]
    rows.append((300, rng.randbytes(40_000), None))
    examples_df = create_df_with_conflicting_columns(
        strained_spark, rows, EXAMPLE_SCHEMA
    ).repartition(9)
    packed_df = pack_examples(examples_df, limits, max_padding=0, pool_size=24)
    pieces = packed_df.collect()
    assert set(sorted(get_validated_sequence_lengths(pieces, limits))[1:]) == {64}
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    reconstructed = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert 4 * piece.start == len(reconstructed[piece.doc_id])
        reconstructed[piece.doc_id] += sequences[piece.sequence_id][4 * piece.offset :][
            : 4 * piece.length
        ]
    assert reconstructed == {doc_id: ids for doc_id, ids, _ in rows}


def test_pack_examples_handles_edge_cases(spark):
    rows = [
        (1, bytes(20), b"\0\0"),
        (1, bytes(20), b"\0\0"),
        (None, bytes(4), bytes(9)),
    ]
    rows += [
        (2, None, None),
        (3, b"", b"\1"),
        (4, bytes(48), bytes(12)),
        (5, bytes(28), None),
    ]
    examples_df = create_df_with_conflicting_columns(
        spark, rows, EXAMPLE_SCHEMA
    ).withColumns({"offset": F.lit(""), "open": F.lit(1)})
    pieces = pack_examples(examples_df, SequenceLimits(11, 3, 6)).collect()
    assert to_multiset(pieces, "doc_id", "length", "loss_tokens", "offset") == Counter(
        [(1, 5, 3, 0), (1, 5, 3, 5), (None, 1, 0, 10)]
        + [(2, 0, 0, None), (3, 0, 0, None), (4, 12, 0, None), (5, 7, 7, None)]
    )
    assert_conflicting_columns_preserved(pieces)
    assert pack_examples(
        create_df_with_conflicting_columns(spark, [], EXAMPLE_SCHEMA)
    ).isEmpty()


def test_loss_mask_selects_only_assistant_tokens(spark):
    turns = [
        (1, 1, "assistant", " Paris."),
        (1, 0, "user", " Capital?"),
        (1, 2, None, None),
    ] * 2
    turns.append((None, None, "assistant", ""))
    turns_df = create_df_with_conflicting_columns(
        spark, turns, "conv_id long, turn long, role string, text string"
    )
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    decoded = {}
    for row in build_conversation_examples(turns_df, max_turns=2).collect():
        ids = np.frombuffer(row.ids, "<u4")
        mask = np.frombuffer(row.loss_mask, bool)
        decoded[row.conv_id, row.first_turn] = tokenizer.decode(ids), tokenizer.decode(
            ids[mask]
        )
    # This vocabulary decodes the EOS token ID (0) as an exclamation mark.
    assert decoded == {
        (1, 0): ("user: Capital?!assistant: Paris.!", " Paris.!"),
        (1, 2): (":!", ""),
        (None, None): ("assistant:!", "!"),
    }
    assert build_conversation_examples(turns_df.limit(0)).isEmpty()


def test_sample_conversations_pack_efficiently_without_splitting(spark, data_dir):
    limits = SequenceLimits(4096, 6, 3000)
    pieces = packed_conversations(
        spark, str(data_dir / "sf0.1"), limits=limits
    ).collect()
    placed_pieces = [piece for piece in pieces if piece.sequence_id is not None]
    assert (
        len({piece.conv_id for piece in pieces})
        == len(pieces)
        < 1.05 * len(placed_pieces)
    )
    loads = np.sum(
        [(piece.length, 1, piece.loss_tokens) for piece in placed_pieces], axis=0
    )
    assert len(get_validated_sequence_lengths(placed_pieces, limits)) <= 1.05 * max(
        loads / limits
    )


def test_sample_documents_pack_with_minimal_padding(spark, medium_dir):
    documents = pq.read_table(f"{medium_dir}/documents.parquet").to_pydict()
    pieces = filled_sequences(spark, medium_dir).collect()
    assert_documents_complete(pieces, dict(zip(documents["doc_id"], documents["text"])))
    assert (
        sorted(get_validated_sequence_lengths(pieces, SequenceLimits()))[1] >= 4096 - 8
    )
    unnecessarily_split_ids = {
        row.doc_id for row in pieces if row.length < row.doc_tokens <= 4096
    }
    assert len(unnecessarily_split_ids) < len(documents["doc_id"]) / 50
