"""Job tests on the sample corpus, checked against SQL, reference code or held-out labels."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from metrogauge.catalog import sql_for
from metrogauge.llm import jobs
from metrogauge.llm.tables import SCHEMAS
from tests.comparing import assert_same_rows
from tests.llm.corpus import words_of
from tests.llm.test_packing import read_tokenizer_definition
from tests.llm.test_repetition import find_repeated_ngram_positions
from tests.llm.test_simhash import (
    find_pairs_within_distance,
    reference_simhash,
    find_connected_components,
)


@pytest.fixture(scope="module")
def texts(medium_dir):
    table = pq.read_table(f"{medium_dir}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))


@pytest.mark.parametrize(
    "job", [jobs.deduplicated_lines, jobs.best_inner_products, jobs.filter_interactions]
)
def test_job_matches_reference_sql(spark, medium_dir, job):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{medium_dir}/{name}.parquet'"
            )
        expected = connection.sql(sql_for(job.__name__)).to_arrow_table()
    assert_same_rows(job(spark, medium_dir).toArrow(), expected)


@pytest.mark.parametrize(
    ("job", "label", "accuracy", "recall", "precision"),
    [
        (jobs.quality_scores, "quality", 0.99, 0.99, 0.99),
        (jobs.toxicity_scores, "toxic", 0.97, 0.88, 0.9),
    ],
)
def test_held_out_metrics_meet_thresholds(
    spark, data_dir, job, label, accuracy, recall, precision
):
    rows_by_id = {
        row.doc_id: row for row in job(spark, str(data_dir / "sf0.1")).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in rows_by_id.items()
    )
    labels = pq.read_table(data_dir / "sf0.1" / "labels.parquet").to_pydict()
    labelled_rows = (
        (rows_by_id[doc_id], true_label)
        for doc_id, true_label in zip(labels["doc_id"], labels[label])
    )
    y_pred, y_true = np.array(
        [
            (row.predicted, true_label)
            for row, true_label in labelled_rows
            if row.held_out
        ]
    ).T
    assert np.mean(y_pred == y_true) >= accuracy
    assert (
        y_pred[y_true == 1].mean() >= recall and y_true[y_pred == 1].mean() >= precision
    )


def test_source_mix(spark, medium_dir, texts):
    rows = jobs.source_mix(spark, medium_dir).collect()
    assert {r.doc_id: r.size for r in rows} == {
        doc_id: len(words_of(text)) for doc_id, text in texts.items()
    }
    by_source = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.source):
        by_source[row.source].append(row)
    targets_per_weight = set()
    for source_index, source_rows in enumerate(by_source.values()):
        assert (
            abs(sum(r.taken for r in source_rows) - source_rows[0].target)
            <= max(r.size for r in source_rows) / 2
        )
        if source_rows[0].target < 3 * source_rows[0].source_size:
            targets_per_weight.add(
                round(source_rows[0].target / (source_index % 3 + 1), 6)
            )
    assert len(targets_per_weight) == 1 and all(
        row.taken <= 3 * row.size for row in rows
    )
    total_target = sum(source_rows[0].target for source_rows in by_source.values())
    assert total_target == pytest.approx(sum(row.size for row in rows))


def test_packed_pieces(spark, medium_dir, texts):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    token_ids = {
        doc_id: np.array([*tokenizer.encode(text).ids, 0], "<u4")
        for doc_id, text in texts.items()
    }
    sequence_lengths = Counter()
    for row in sorted(
        jobs.packed_pieces(spark, medium_dir).collect(), key=lambda row: row.offset
    ):
        assert row.ids_crc32 == zlib.crc32(
            token_ids[row.doc_id][row.start : row.start + row.length]
        )
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        sequence_lengths.total()
        == sum(map(len, token_ids.values()))
        > 0.99 * 2048 * len(sequence_lengths)
    )
    assert max(sequence_lengths.values()) == 2048


def test_repetition_verdicts(spark, medium_dir, texts):
    rows = jobs.repetition_verdicts(spark, medium_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id]
        words = words_of(text)
        lines = list(filter(words_of, text.split("\n")))
        n_repeated = len(find_repeated_ngram_positions(words, 5))
        failed = len(words) < 10 or 5 * n_repeated > len(words)
        n_symbols, n_dup_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
            set(lines)
        )
        assert row[1:7] == (
            len(words),
            len("".join(words)),
            n_symbols,
            n_dup_lines,
            n_repeated,
            failed,
        )
        assert not (failed and row.kept) and (row.kept or failed or n_repeated)


def test_simhash_components(spark, medium_dir, texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    components = find_connected_components(
        fingerprints.values(),
        find_pairs_within_distance(list(fingerprints.values()), 2),
    )
    expected = [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in components[fingerprint]
            ),
        )
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert sorted(jobs.simhash_components(spark, medium_dir).collect()) == sorted(
        expected
    )


def is_no_card(word):
    """Return whether ``word`` is a 16-digit number that fails the Luhn check for card numbers."""
    match = re.fullmatch(r"(\d{16})\W*", word)
    weighted_digits = [
        int(digit) * (2 - i % 2) for i, digit in enumerate(match[1] if match else "")
    ]
    return sum(sum(divmod(value, 10)) for value in weighted_digits) % 10 != 0


def test_pseudonymised_documents(spark, medium_dir, texts):
    rows = jobs.pseudonymised_documents(spark, medium_dir).collect()
    assert len(rows) == len(texts) and any(row.n_entities for row in rows)
    for row in rows:
        words = words_of(texts[row.doc_id])
        pii_words = {
            w for w in words if "@" in w or "AKIA" in w or sum(map(str.isdigit, w)) > 4
        }
        false_positives = set(filter(is_no_card, pii_words))
        assert pii_words & set(words_of(row.text)) == false_positives
        pii_words -= false_positives
        assert (
            (row.text != texts[row.doc_id]) == bool(row.n_entities) == bool(pii_words)
        )
