"""Tests for importance resampling against a reference using explicit n-grams and a full sort."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from metrogauge.llm.importance import (
    HashedNgramFeatures,
    fit_importance,
    resample,
    add_importance_weights,
)
from metrogauge.llm.jobs import benchmark_like_sample
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    to_multiset,
    create_df_with_conflicting_columns,
    generate_text,
)


def reference_tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def hash_ngrams_to_buckets(text, max_n=2, n_buckets=10_000):
    words = reference_tokenize(text)
    ngrams = (
        words[i : i + n] for n in range(1, max_n + 1) for i in range(len(words) - n + 1)
    )
    return [zlib.crc32(" ".join(ngram).encode()) % n_buckets for ngram in ngrams]


def reference_sample(documents, targets):
    features = [hash_ngrams_to_buckets(text) for _, text in documents]
    corpus_counts = Counter(
        bucket for doc_features in features for bucket in doc_features
    )
    target_counts = Counter(
        bucket for text in targets for bucket in hash_ngrams_to_buckets(text)
    )
    corpus_total = corpus_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * corpus_total
                / ((corpus_counts[b] + 1) * target_total)
            )
        )
        for b in corpus_counts
    }
    rows, eligible = [], []
    for (doc_id, text), doc_features in zip(documents, features):
        weight = sum(map(log_ratios.get, doc_features)) // max(len(doc_features), 1)
        uniform_draw = (
            int(hashlib.sha256(b"7:%d" % doc_id).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        gumbel_noise = math.floor(-1000 * math.log(-math.log(uniform_draw)))
        rows.append([doc_id, len(doc_features), weight, weight + gumbel_noise, None])
        if len(reference_tokenize(text)) >= 20:
            eligible.append(rows[-1])
    eligible.sort(key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(eligible[: len(eligible) // 4], 1):
        row[4] = rank
    return Counter(map(tuple, rows))


@pytest.mark.parametrize("longest", [1, 2, 3, 5])
def test_incremental_ngram_hashes_match_reference(monkeypatch, longest):
    monkeypatch.setattr("metrogauge.llm.importance._STRETCH_BYTES", 4)
    rng = random.Random(longest)
    for size in range(600):
        text = "".join(rng.choices(" \n\0\x7f\x85\xa0_@[`{/:09AZazÉé漢😀", k=size % 60))
        chunks = list(HashedNgramFeatures(longest, 997).of(text.encode()))
        assert sum(n_words for n_words, _ in chunks) == len(reference_tokenize(text))
        actual = [bucket for _, buckets in chunks for bucket in buckets]
        assert sorted(actual) == sorted(hash_ngrams_to_buckets(text, longest, 997))


def test_benchmark_like_sample_matches_reference(spark, medium_dir):
    documents = pq.read_table(f"{medium_dir}/documents.parquet").to_pydict()
    targets = pq.read_table(f"{medium_dir}/benchmark.parquet")["text"].to_pylist()
    expected = reference_sample(
        list(zip(documents["doc_id"], documents["text"])), targets
    )
    result_df = benchmark_like_sample(spark, medium_dir)
    assert {dtype for _, dtype in result_df.dtypes} == {"bigint"}
    assert (
        to_multiset(
            result_df.collect(), "doc_id", "n_features", "weight", "score", "rank"
        )
        == expected
    )


def test_resample_handles_edge_case_rows_and_favours_target(strained_spark):
    rng = random.Random(0)
    target_text = "solve the equation for x " * 5
    rows = [(n, target_text if n < 10 else generate_text(rng, 300)) for n in range(60)]
    rows += [(60, None), (61, ""), (62, "?!"), (None, generate_text(rng, 100_000))]
    documents_df = create_df_with_conflicting_columns(strained_spark, rows).withColumn(
        "weight", F.lit("stale")
    )
    model = fit_importance(
        documents_df,
        create_df_with_conflicting_columns(
            strained_spark, [(0, target_text * 9000), (1, None)]
        ),
    )
    result = resample(add_importance_weights(documents_df, model), 0.17).collect()
    assert {row.doc_id for row in result if row.rank} == set(range(10))
    assert {
        (r.n_words, r.n_features, r.weight) for r in result if r.doc_id in (60, 61, 62)
    } == {(0, 0, 0)}
    assert [row.n_features for row in result if row.doc_id is None] == [199_999]
    assert_conflicting_columns_preserved(result)


def test_ties_break_by_lowest_id_and_duplicates_get_distinct_ranks(spark, monkeypatch):
    monkeypatch.setattr("metrogauge.llm.importance._gumbel_noise", lambda *_: F.lit(0))
    rows = [(None, 30, 5), (3, 30, 5), (2, 30, 5), (2, 30, 5), (9, 30, 6)]
    rows += [(1, 19, 99), (4, None, 99), (5, 30, None)]
    weighted_df = create_df_with_conflicting_columns(
        spark, rows, "doc_id long, n_words long, weight long"
    )

    def sample_ranked_ids(fraction):
        result = resample(weighted_df, fraction).collect()
        assert len(result) == len(rows)
        return sorted((row.rank, row.doc_id) for row in result if row.rank)

    assert sample_ranked_ids(0.6) == [(1, 9), (2, 2), (3, 2)]
    assert (
        sample_ranked_ids(1)[3:] == [(4, 3), (5, None)] and sample_ranked_ids(0) == []
    )


def test_handles_empty_tables(spark):
    empty_df = create_df_with_conflicting_columns(spark, [])
    model = fit_importance(empty_df, empty_df)
    assert (
        not model.gains.any()
        and resample(add_importance_weights(empty_df, model)).isEmpty()
    )
