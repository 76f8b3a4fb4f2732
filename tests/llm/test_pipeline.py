"""Test that each pipeline stage applies its changes to the data passed downstream."""

from __future__ import annotations

import zlib
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from metrogauge.llm.tables import DOCUMENT_COLUMNS, SCHEMAS
from metrogauge.operators.staging import get_checkpoint_dir
from tests.llm.corpus import create_df_with_conflicting_columns


@pytest.fixture(scope="module")
def apply(spark, medium_dir):
    def run_stage(stage, rows):
        docs = [
            (doc_id, text, None, source, text and len(text) or None)
            for doc_id, text, source in rows
        ]
        result_df = stage(
            spark,
            create_df_with_conflicting_columns(spark, docs, SCHEMAS["documents"]),
            medium_dir,
        )
        assert (
            stage is corpus_pipeline.pack_sequences
            or tuple(result_df.columns) == DOCUMENT_COLUMNS
        )
        return result_df.collect()

    return run_stage


def count_doc_ids(rows):
    return Counter(row.doc_id for row in rows)


@pytest.fixture(scope="module")
def labelled(medium_dir):
    labels = pq.read_table(f"{medium_dir}/labels.parquet")
    return (
        pq.read_table(f"{medium_dir}/documents.parquet")
        .join(labels, "doc_id")
        .to_pylist()
    )


def test_quality_filter_drops_rejected_documents(apply, labelled):
    good_text = max((row["text"] for row in labelled if row["quality"]), key=len)
    rows = [
        (1, good_text, "a"),
        (1, good_text, "a"),
        (None, good_text, None),
        (2, "BUY!! NOW### " * 50_000, "a"),
    ]
    counts = count_doc_ids(
        apply(corpus_pipeline.keep_quality, [*rows, (3, None, "a"), (4, "", "a")])
    )
    assert (counts[1], counts[None], counts[2]) == (2, 1, 0) and counts[3] == counts[4]


def test_removes_repeated_lines_and_emptied_documents(apply):
    rows = [(1, "a\nb\nc", "a")] * 2 + [
        (None, "a\nb\nc", None),
        (3, None, "a"),
        (4, "", "a"),
    ]
    result = apply(
        corpus_pipeline.delete_repeated_lines,
        [*rows, (2, "a\nb\nc\n" * 9000 + "d", "a")],
    )
    assert count_doc_ids(result) == {1: 2, 2: 1, 3: 1, 4: 1}
    assert [(row.text, row.n_chars) for row in result if row.doc_id == 2] == [("d", 1)]


def test_deduplication_keeps_one_document_per_group(apply):
    long_text = "to and fro " * 50_000
    rows = [(2, long_text, "a")] * 2 + [
        (None, long_text.upper(), None),
        (4, None, "a"),
        (3, "", "a"),
    ]
    assert count_doc_ids(apply(corpus_pipeline.keep_one_per_group, rows)) == {
        2: 1,
        3: 1,
    }


def test_mixing_upsamples_and_downsamples_sources(apply):
    rows = [(doc_id, "word " * 20_000, "a") for doc_id in range(10)] + [
        (None, "word " * 20_000, None)
    ] * 2
    counts = count_doc_ids(
        apply(corpus_pipeline.mix_to_weights, [*rows, (10, None, "a"), (11, "", "a")])
    )
    assert (
        counts.pop(None) == 6
        and len(counts) == counts.total() == 6
        and max(counts) < 10
    )


def test_packing_preserves_duplicate_documents(apply):
    rows = [(1, " a" * 5000, "a")] * 2 + [(None, None, None), (2, "", "a")]
    pieces = apply(corpus_pipeline.pack_sequences, rows)
    assert Counter(row.length for row in pieces) == {2048: 4, 905: 2, 1: 2}
    assert len({row.sequence_id for row in pieces}) == 5


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_table(apply, stage):
    assert apply(stage, []) == []


def test_written_training_set_matches_packing_plan(spark, small_dir, tmp_path):
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    existing_checkpoints = set(checkpoint_dir.iterdir())
    pieces = corpus_pipeline.run(spark, small_dir, str(tmp_path)).collect()
    assert set(checkpoint_dir.iterdir()) <= existing_checkpoints
    documents_df = spark.read.parquet(str(tmp_path / "documents"))
    plan_df = corpus_pipeline.pack_sequences(spark, documents_df, small_dir)
    assert sorted(pieces) == sorted(plan_df.collect())

    # Verify the output files directly, without Spark.
    written = pq.read_table(tmp_path / "sequences").to_pydict()
    sequences = dict(zip(written["sequence_id"], written["ids"]))
    assert (
        sum(map(len, sequences.values()))
        == 4 * sum(piece.length for piece in pieces)
        > 0
    )
    for piece in pieces:
        ids = sequences[piece.sequence_id][4 * piece.offset :][: 4 * piece.length]
        assert zlib.crc32(ids) == piece.ids_crc32


def test_full_pipeline_drops_low_quality_and_duplicate_documents(
    spark, medium_dir, labelled
):
    packed_counts = count_doc_ids(
        corpus_pipeline.run(spark, medium_dir).filter("piece = 0").collect()
    )
    retained_docs = [row for row in labelled if row["doc_id"] in packed_counts]
    assert (
        len({row["text"] for row in retained_docs})
        == len(retained_docs)
        > len(labelled) / 3
    )
    assert not [row for row in retained_docs if row["quality"] == 0]
    assert 1 < max(packed_counts.values()) <= 3
