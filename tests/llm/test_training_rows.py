"""Test that training rows preserve the token IDs and loss mask of every packed example."""

from __future__ import annotations

from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from metrogauge.llm.jobs import packed_conversations
from metrogauge.llm.training_rows import build_training_rows, write_training_rows
from metrogauge.llm.vector_packing import SequenceLimits, pack_examples
from metrogauge.sources.outputs import OutputFolder
from tests.llm.corpus import create_df_with_conflicting_columns

PIECE_SCHEMA = "sequence_id long, offset long, ids binary, loss_mask binary, flags string, length string"


def serialize_token_ids(*token_ids):
    return np.array(token_ids, "<u4").tobytes()


def test_examples_round_trip_through_written_rows(spark, tmp_path):
    rng = Random(5)
    examples = [
        (
            doc_id,
            serialize_token_ids(*rng.choices(range(2**20), k=size)),
            bytes(rng.choices([0, 1], k=size)),
        )
        for doc_id, size in enumerate([*rng.choices(range(1, 50), k=200), 0, 101])
    ]
    examples_df = create_df_with_conflicting_columns(
        spark, examples, "doc_id long, ids binary, loss_mask binary"
    )
    output = OutputFolder(spark, tmp_path)
    training_df = write_training_rows(
        pack_examples(examples_df, SequenceLimits(100, 5, 55)), output, 100, pad_id=7
    )
    pieces_df, unplaced_df = (
        spark.read.parquet(output.path_of(name)) for name in ("pieces", "unplaced")
    )
    doc_id_by_position = {
        (piece.sequence_id, piece.offset): piece.doc_id for piece in pieces_df.collect()
    }

    reconstructed = [
        (row.doc_id, row.ids, row.loss_mask) for row in unplaced_df.collect()
    ]
    assert len(reconstructed) == 2
    for row in training_df.collect():
        padding = 0 if row.length.bit_count() == 1 else 100 - row.length
        assert row.ids[4 * row.length :] == serialize_token_ids(7) * padding
        assert row.loss_mask[row.length :] == bytes(padding)
        assert sum(row.loss_mask) == row.loss_tokens <= 55
        for start, stop in pairwise([0, *row.segment_ends]):
            doc_id = doc_id_by_position[row.sequence_id, start]
            reconstructed.append(
                (doc_id, row.ids[4 * start : 4 * stop], row.loss_mask[start:stop])
            )
    assert sorted(reconstructed) == examples


def test_written_sample_conversations_preserve_loss_token_counts(
    spark, small_dir, tmp_path
):
    placed_df = packed_conversations(spark, small_dir, str(tmp_path)).filter(
        "sequence_id is not null"
    )
    training_df = spark.read.parquet(str(tmp_path / "sequences"))
    sum_exprs = "sum(length)", "sum(loss_tokens)"
    written_totals = training_df.selectExpr(
        *sum_exprs, "sum(size(segment_ends))"
    ).first()
    assert written_totals == placed_df.selectExpr(*sum_exprs, "count(*)").first()
    assert 0 < written_totals[1] < written_totals[0]


def test_build_training_rows_handles_edge_cases(spark):
    pieces = [
        (1, 2, serialize_token_ids(3, 4), b"\0"),
        (1, 0, serialize_token_ids(1, 2), None),
        *[(2, 0, serialize_token_ids(6), b"\xff")] * 2,
        (2, 0, serialize_token_ids(5), b"\0\1"),
        (3, 0, None, None),
        (3, 0, b"", None),
        (None, None, serialize_token_ids(9), None),
    ]
    pieces_df = create_df_with_conflicting_columns(
        spark, [(*piece, "clash", None) for piece in pieces], PIECE_SCHEMA
    )
    assert sorted(map(tuple, build_training_rows(pieces_df, 6).collect())) == [
        (1, serialize_token_ids(1, 2, 3, 4), b"\1\1\0\1", 4, 3, [2, 4]),
        (
            2,
            serialize_token_ids(5, 6, 6, 0, 0, 0),
            b"\0\xff\xff\0\0\0",
            3,
            2,
            [1, 2, 3],
        ),
    ]
    unmasked_rows = build_training_rows(pieces_df.drop("loss_mask"), 6).collect()
    assert sorted(row.loss_tokens for row in unmasked_rows) == [3, 4]
    assert build_training_rows(pieces_df.limit(0)).isEmpty()
    with pytest.raises(SparkRuntimeException, match="exceeds 3 tokens"):
        build_training_rows(pieces_df, 3).collect()
