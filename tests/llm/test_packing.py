"""Test that tokenization and packing preserve tokens and that planning matches best-fit decreasing."""

from __future__ import annotations

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from metrogauge.llm.packing import assemble_sequences, pack_pieces, plan_layouts
from metrogauge.llm.tokens import DEFAULT_TOKENIZER, Encoder, tokenize_into_pieces
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    to_multiset,
    create_df_with_conflicting_columns,
    generate_text,
)


def read_tokenizer_definition(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


def best_fit_remaining_capacities(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        candidates = [
            remaining for remaining in remaining_capacities if remaining >= length
        ]
        if candidates:
            remaining_capacities.remove(min(candidates))
        remaining_capacities.append(min(candidates, default=capacity) - length)
    return sorted(remaining_capacities)


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_word_cache_preserves_token_ids(name, monkeypatch):
    monkeypatch.setattr("metrogauge.llm.tokens._REMEMBERED_BYTES", 100_000)
    rng = random.Random(0)
    parts = [
        *" \n\t\r\x1c\x85\xa0\u2003\u3000\0'’.|1é漢😀",
        "\n\n",
        " ",
        "'s",
        "it",
        "<|endoftext|>",
    ]
    parts += [
        "'LL",
        "<",
        "İ",
        "Σ",
        "e",
        "\N{COMBINING ACUTE ACCENT}",
        "\u0338",
        "\u1100",
        "\u1161",
    ]
    texts = ["".join(rng.choices(parts, k=size % 30)) for size in range(20_000)]
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    encoder = Encoder(read_tokenizer_definition(name))
    for _ in range(2):
        for text, ids in zip(
            texts, encoder.encode(pa.array(texts)).to_pylist(), strict=True
        ):
            expected = tokenizer.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(ids, "<u4").tolist() == expected


def test_batched_word_encoding_matches_tokenizer():
    text = generate_text(random.Random(0), 9000).title() + " Ærø ΟΔΟΣ 漢字"
    definition = read_tokenizer_definition("word_bpe_49k.json")
    (ids,) = Encoder(definition).encode(pa.array([text])).to_pylist()
    assert (
        np.frombuffer(ids, "<u4").tolist()
        == Tokenizer.from_str(definition).encode(text).ids
    )


def test_plan_matches_best_fit_decreasing():
    rng = random.Random(1)
    for size in range(200):
        lengths = rng.choices(range(1, rng.randint(2, 33)), k=size)
        layouts = plan_layouts(Counter(lengths), 32)
        remaining_capacities = [
            layout.room for layout in layouts for _ in range(layout.sequences)
        ]
        assert remaining_capacities == best_fit_remaining_capacities(lengths, 32)


def test_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(2)
    histogram = {length: rng.randrange(10**12) for length in range(1, 2049)}
    assert len(plan_layouts(histogram, 2048)) <= 2 * 2048


def test_documents_round_trip_through_packed_sequences(strained_spark):
    rng = random.Random(3)
    texts = [None, "", " a" * 63, " a" * 64, " a" * 127, generate_text(rng, 20_000)]
    texts += [generate_text(rng, rng.randint(1, 40)) for _ in range(200)]
    pieces_df = tokenize_into_pieces(
        create_df_with_conflicting_columns(strained_spark, list(enumerate(texts))),
        max_tokens=64,
    )
    packed_df = pack_pieces(pieces_df, capacity=64)
    packed_rows = sorted(packed_df.collect())
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    remaining_capacities = sorted(64 - len(ids) // 4 for ids in sequences.values())
    assert remaining_capacities == best_fit_remaining_capacities(
        [row.length for row in packed_rows], 64
    )

    reconstructed = [[] for _ in texts]
    for row in packed_rows:
        assert row.start == len(reconstructed[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        ids = np.frombuffer(sequences[row.sequence_id], "<u4")
        reconstructed[row.doc_id] += ids[row.offset : row.offset + row.length].tolist()
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    assert reconstructed == [[*tokenizer.encode(text or "").ids, 0] for text in texts]


def test_pack_pieces_handles_edge_cases(spark):
    rows = [(1, 0, 5), (1, 0, 5), (None, None, 10), (2, 0, None), (3, 0, 0), (4, 0, 11)]
    pieces_df = create_df_with_conflicting_columns(
        spark, rows, "doc_id long, piece int, length int"
    )
    packed_rows = pack_pieces(
        pieces_df.withColumn("offset", F.lit("stale")), capacity=10
    ).collect()
    expected = [(1, 0), (1, 5), (None, 0), (2, None), (3, None), (4, None)]
    assert to_multiset(packed_rows, "doc_id", "offset") == Counter(expected)
    assert len({row.sequence_id for row in packed_rows} - {None}) == 2
    assert_conflicting_columns_preserved(packed_rows)
    assert pack_pieces(
        tokenize_into_pieces(create_df_with_conflicting_columns(spark, []))
    ).isEmpty()
