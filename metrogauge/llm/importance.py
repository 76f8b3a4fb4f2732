"""Select documents that resemble a target corpus using importance resampling.

Both corpora are modelled as word n-gram frequencies over a fixed number of hash buckets. A
document's weight is the mean log-ratio of the two over its n-grams. Taking the top weights after
adding Gumbel noise samples without replacement in proportion to the ratios (Xie, Santurkar, Ma and
Liang, "Data selection for language models via importance resampling", 2023).

Logarithms are stored as fixed-point thousandths, so results do not depend on summation order.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrogauge.llm.batches import iter_chunks, apply_text_udf
from metrogauge.llm.columns import nest_columns, unnest_columns
from metrogauge.operators.ordering import with_row_number
from metrogauge.operators.staging import stage_to_parquet

_FIXED_POINT_SCALE = 1000
_STRETCH_BYTES = 2**18

# Lowercases A-Z and replaces non-alphanumeric ASCII with spaces. The bytes of multi-byte UTF-8
# characters are all above 127, so they are left unchanged.
_WORD_TRANSLATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()


def _as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def _iter_word_chunks(text: bytes) -> Iterator[list[bytes]]:
    """Yield the words of a text in chunks, to limit memory use on long texts."""
    normalised = text.translate(_WORD_TRANSLATION_TABLE)
    start = 0
    while start < len(normalised):
        stop = normalised.find(b" ", start + _STRETCH_BYTES) + 1 or len(normalised)
        yield normalised[start:stop].split()
        start = stop


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Space-joined n-grams of one to ``longest`` words, hashed with CRC-32 into ``buckets``."""

    longest: int = 2
    buckets: int = 10_000

    def __post_init__(self):
        if self.longest < 1 or self.buckets < 1:
            raise ValueError("features need at least one word and one bucket")

    def of(self, text: bytes) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each chunk's word count and the hash buckets of the n-grams that end in it.

        N-grams are never materialised: each checksum seeds the CRC of the following word.
        """
        overlap: list[bytes] = []
        for chunk_words in _iter_word_chunks(text):
            words = overlap + chunk_words
            hashes = list(map(crc32, words))
            chunk_hashes = hashes[len(overlap) :]
            for offset in range(1, self.longest):
                hashes = list(
                    map(crc32, words[offset:], map(crc32, repeat(b" "), hashes))
                )
                chunk_hashes += hashes[max(len(overlap) - offset, 0) :]
            yield len(chunk_words), np.array(chunk_hashes, np.int64) % self.buckets
            overlap = words[max(len(words) - self.longest + 1, 0) :]

    def _tally(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for (texts,) in (batch.columns for batch in batches):
            for text in (
                text for chunk in iter_chunks(texts) for text in _as_bytes(texts[chunk])
            ):
                for _, buckets in self.of(text):
                    counts.update(buckets.tolist())
        columns = [
            pa.array(list(values), pa.int64()) for values in (counts, counts.values())
        ]
        yield pa.record_batch(columns, ["bucket", "features"])

    def counts_in(self, df: DataFrame, text_column: str) -> np.ndarray:
        """Count features per bucket across all texts. Each task pre-aggregates into one Counter."""
        partial_counts = df.select(F.col(text_column).cast("string")).mapInArrow(
            self._tally, "bucket long, features long"
        )
        buckets, sums = (
            partial_counts.groupBy("bucket").agg(F.sum("features")).toArrow().columns
        )
        counts = np.zeros(self.buckets, np.int64)
        counts[buckets.to_numpy()] = sums.to_numpy()
        return counts


@dataclass(frozen=True)
class ImportanceModel:
    """The log-ratio of target to corpus probability for each hash bucket."""

    features: HashedNgramFeatures
    gains: np.ndarray

    def _measures(self, text: bytes) -> tuple[int, int, int]:
        num_words = num_features = log_ratio_sum = 0
        for chunk_word_count, buckets in self.features.of(text):
            num_words = num_words + chunk_word_count
            num_features = num_features + len(buckets)
            log_ratio_sum += int(self.gains[buckets].sum())
        return num_words, num_features, log_ratio_sum // max(num_features, 1)

    def measures(self, texts: pa.Array) -> pa.StructArray:
        """Compute ``n_words``, ``n_features`` and ``weight`` for each text."""
        columns = np.array(list(map(self._measures, _as_bytes(texts))), np.int64).T
        return pa.StructArray.from_arrays(
            list(columns), ["n_words", "n_features", "weight"]
        )


def fit_importance(
    corpus: DataFrame,
    target: DataFrame,
    features: HashedNgramFeatures = HashedNgramFeatures(),
    *,
    text_column: str = "text",
) -> ImportanceModel:
    """Fit per-bucket log-ratios from the full texts of both corpora, with add-one smoothing.

    Null and empty texts have no features, and duplicate rows are each counted. An empty DataFrame
    gives a uniform distribution. Other columns are ignored. Each task emits at most one count per
    bucket, so its shuffle output is bounded regardless of word frequency or corpus size.
    """
    corpus_counts, target_counts = (
        features.counts_in(df, text_column) + 1.0 for df in (corpus, target)
    )
    ratios = target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
    log_ratios = [math.floor(_FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios]
    return ImportanceModel(features, np.array(log_ratios, np.int64))


def add_importance_weights(
    documents: DataFrame, model: ImportanceModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight`` (the mean feature log-ratio, rounded down).

    No shuffle is needed. Results depend only on the full text, so identical texts get equal weights
    and empty input stays empty. All three are 0 for texts that are null, empty or have no words.
    Other columns pass through, including nulls, unless an output column has the same name.
    """
    names = ("n_words", "n_features", "weight")
    schema = ", ".join(f"{name} long" for name in names)
    scored = nest_columns(
        documents, measures=apply_text_udf(model.measures, F.col(text_column), schema)
    )
    return unnest_columns(scored, **{name: F.col("measures")[name] for name in names})


def _gumbel_noise(key: Column, seed: int) -> Column:
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), key.cast("string")), 256)
    uniform = (F.conv(F.left(digest, F.lit(8)), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-_FIXED_POINT_SCALE * F.log(-F.log(uniform)))


def _find_score_cutoff(histogram: dict[int, int], sample_size: int) -> int | None:
    for score in sorted(histogram, reverse=True):
        sample_size -= histogram[score]
        if sample_size <= 0:
            return score
    return None


def resample(
    weighted: DataFrame,
    fraction: float = 0.25,
    *,
    min_words: int = 20,
    seed: int = 0,
    id_column: str = "doc_id",
) -> DataFrame:
    """Add a noisy ``score`` to :func:`add_importance_weights` output, and a ``rank`` if sampled.

    Of the rows with at least ``min_words`` words, ``fraction`` (rounded down) are sampled and
    ranked from 1 by descending score. All rows are returned. The cutoff comes from a histogram of
    the integer scores, which have at most about a hundred thousand distinct values. Only rows at or
    above it are sorted, using range partitioning so that no task holds the entire sample.

    Ties are broken by ascending id, nulls last. Rows with the same id, including null, get the same
    noise, and duplicate rows get separate ranks. Rows with a null weight or word count are never
    sampled, and empty input stays empty. Other columns pass through unless an output column has the
    same name.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("the share must lie between 0 and 1")
    score = F.col("weight").cast("long") + _gumbel_noise(F.col(id_column), seed)
    is_eligible = (F.col("n_words") >= min_words) & score.isNotNull()
    scored = stage_to_parquet(
        nest_columns(weighted, score=score, eligible=is_eligible), measured=False
    )

    histogram = dict(scored.filter("eligible").groupBy("score").count().collect())
    sample_size = math.floor(Fraction(str(fraction)) * sum(histogram.values()))
    meets_cutoff = F.col("score") >= F.lit(_find_score_cutoff(histogram, sample_size))
    is_candidate = F.coalesce(F.col("eligible") & meets_cutoff, F.lit(False))
    order = [F.desc("score"), F.col("row")[id_column].asc_nulls_last()]
    ranked = with_row_number(scored.filter(is_candidate), order).unionByName(
        scored.filter(~is_candidate), allowMissingColumns=True
    )
    rank = F.when(F.col("position") <= sample_size, F.col("position"))
    return unnest_columns(ranked, score=F.col("score"), rank=rank)
