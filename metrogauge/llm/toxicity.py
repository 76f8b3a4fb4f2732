"""Toxicity classification with positive-unlabelled (PU) learning, which needs no clean examples.

The unlabelled texts contain a known fraction of toxic texts, the class *prior*. The risk on clean
texts is therefore the risk on unlabelled texts minus the prior-weighted risk on toxic ones. This
estimate goes negative when the model overfits, and training then applies gradient ascent (Kiryo,
Niu, du Plessis and Sugiyama, "Positive-unlabeled learning with non-negative risk estimator", 2017).
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from metrogauge.llm.batches import (
    WHITESPACE,
    WordBatch,
    apply_text_udf,
    find_run_offsets,
    make_separator_table,
)
from metrogauge.llm.training import bounded_sample, sigmoid

_SEPARATORS = make_separator_table(WHITESPACE + string.punctuation.encode()).lower()
_OTHER_PUNCTUATION = " \N{NO-BREAK SPACE}¡«»¿–—‘’‚“”„…"
_TERM_BITS = 40
_LEARNING_RATE = 0.1


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The defaults were chosen by cross-validation on training data.

    Attributes:
        stems: Lengths of the word prefixes used as terms in addition to whole words.
        min_deviance: Minimum deviance for selecting a term that is overrepresented in toxic texts.
            About one term in 400 reaches 8 by chance.
        dropout: Fraction of feature occurrences dropped in each step, to prevent co-adaptation.
        penalty: L1 penalty per unit of weight, as a fraction of the cost of one false negative.
        steps: Number of gradient steps.
    """

    stems: tuple[int, ...] = (5,)
    min_deviance: float = 8.0
    dropout: float = 0.6
    penalty: float = 0.03
    steps: int = 300


def _hash_terms(terms: pa.Array) -> np.ndarray:
    encoded = terms.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(terms))
    return (hashes >> (64 - _TERM_BITS)).astype(np.int64)


def terms_of(
    texts: pa.Array, stems: tuple[int, ...], among: np.ndarray | None = None
) -> pa.Array:
    """Return the distinct hashes of each text's lowercased words and stems.

    If ``among`` is given, only hashes it contains are returned.
    """
    words = WordBatch(texts, _SEPARATORS)
    word_ids, vocabulary = words.encoded()
    normalized = pc.utf8_lower(
        pc.utf8_trim(vocabulary.cast(pa.large_string()), _OTHER_PUNCTUATION)
    )
    text_indices, key_arrays = words.owners(), []
    for terms in normalized, *(
        pc.utf8_slice_codeunits(normalized, 0, length) for length in stems
    ):
        hashes = _hash_terms(terms)
        selected = slice(None) if among is None else np.isin(hashes, among)[word_ids]
        key_arrays.append(
            text_indices[selected] << _TERM_BITS | hashes[word_ids[selected]]
        )
    keys = np.sort(np.concatenate(key_arrays))
    keys = keys[find_run_offsets(keys)[:-1]]
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << _TERM_BITS)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), keys % 2**_TERM_BITS)


@dataclass(frozen=True)
class SparseFeatureMatrix:
    """A binary text-by-feature matrix with ``size`` rows, in coordinate (COO) format.

    ``texts`` and ``cues`` hold the row and feature index of each nonzero entry.
    """

    size: int
    texts: np.ndarray
    cues: np.ndarray

    @classmethod
    def of(cls, terms: pa.ListArray, features: np.ndarray) -> SparseFeatureMatrix:
        """Build a matrix from each text's terms, which must all be in the sorted ``features``."""
        feature_indices = np.searchsorted(features, terms.flatten().to_numpy())
        return cls(
            len(terms), pc.list_parent_indices(terms).to_numpy(), feature_indices
        )

    def thinned(self, rng: np.random.Generator, dropout: float) -> SparseFeatureMatrix:
        """Return a copy with each entry dropped with probability ``dropout``."""
        keep_mask = rng.random(len(self.cues)) >= dropout
        return SparseFeatureMatrix(
            self.size, self.texts[keep_mask], self.cues[keep_mask]
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Score each text. ``weights`` holds one weight per feature, followed by the bias."""
        return sigmoid(
            np.bincount(self.texts, weights[self.cues], self.size) + weights[-1]
        )

    def mean_score(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean sigmoid loss and its gradient, treating every text as clean."""
        scores = self.scores(weights)
        logit_gradients = scores * (1 - scores) / self.size
        feature_gradients = np.bincount(
            self.cues, logit_gradients[self.texts], len(weights) - 1
        )
        return scores.mean(), np.append(feature_gradients, logit_gradients.sum())


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over sorted term hashes (``cues``). The last weight is the bias."""

    cues: np.ndarray
    weights: np.ndarray
    stems: tuple[int, ...] = ()

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the toxicity score of each text."""
        matched_terms = terms_of(texts, self.stems, self.cues)
        return pa.array(
            SparseFeatureMatrix.of(matched_terms, self.cues).scores(self.weights)
        )


def risk_gradient(
    weights: np.ndarray,
    toxic: SparseFeatureMatrix,
    unlabelled: SparseFeatureMatrix,
    prior: float,
) -> np.ndarray:
    """Return the PU risk gradient, or the negated clean-risk gradient if clean risk is negative."""
    toxic_loss, toxic_gradient = toxic.mean_score(weights)
    unlabelled_loss, unlabelled_gradient = unlabelled.mean_score(weights)
    clean_gradient = unlabelled_gradient - prior * toxic_gradient
    if unlabelled_loss - prior * toxic_loss < 0:
        return -clean_gradient
    return clean_gradient - prior * toxic_gradient


def _minimise_risk(
    toxic: SparseFeatureMatrix,
    unlabelled: SparseFeatureMatrix,
    num_features: int,
    prior: float,
    settings: TrainingConfig,
) -> np.ndarray:
    """Fit with Adam. Feature weights stay non-negative so that filler text cannot lower a score."""
    weights = np.append(np.zeros(num_features), math.log(prior / (1 - prior)))
    first_moment, second_moment = np.zeros((2, num_features + 1))
    rng = np.random.default_rng(0)
    for step in range(1, settings.steps + 1):
        dropout_matrices = (
            matrix.thinned(rng, settings.dropout) for matrix in (toxic, unlabelled)
        )
        gradient = risk_gradient(weights, *dropout_matrices, prior)
        gradient[:-1] += prior / toxic.size * settings.penalty * np.sign(weights[:-1])
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient**2 - second_moment)
        denominator = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-9
        weights -= _LEARNING_RATE * first_moment / (1 - 0.9**step) / denominator
        weights[:-1] = weights[:-1].clip(min=0)
    return weights


def _select_features(
    sample: DataFrame, class_counts: dict[bool, int], prior: float, min_deviance: float
) -> DataFrame:
    """Select terms that are significantly overrepresented in, and mostly found in, toxic texts."""
    term_counts = (
        sample.select("toxic", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            F.count_if("toxic").alias("seen"),
            F.count_if(~F.col("toxic")).alias("elsewhere"),
        )
    )
    observed = F.col("seen")
    expected = class_counts[True] * (F.col("elsewhere") + 1) / (class_counts[False] + 1)
    deviance = 2 * (observed * F.log(observed / expected) - observed + expected)
    is_predictive = (
        (observed > expected)
        & (prior * observed >= 0.5 * expected)
        & (deviance >= min_deviance)
    )
    return term_counts.filter(is_predictive).select("term")


def fit_toxicity(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    *,
    max_toxic: int = 10_000,
    max_unlabelled: int = 30_000,
    settings: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit a toxicity classifier on word and stem features.

    Executors process the sampled texts in full, and every term that passes feature selection is
    used. Only each text's selected features are collected to the driver. Null texts are treated as
    empty, and rows are not deduplicated. If either input is empty, the model predicts the prior.

    Args:
        toxic: Texts confirmed to be toxic.
        unlabelled: Unfiltered texts, including toxic ones.
        prior: Fraction of the unlabelled texts that are toxic.
        max_toxic: Maximum number of toxic training rows, sampled by id and text. Ids may be null.
        max_unlabelled: Maximum number of unlabelled training rows, sampled the same way.
    """
    if not 0 < prior < 1:
        raise ValueError("the prior must lie strictly between 0 and 1")
    text = F.make_valid_utf8(text_column)
    key_columns = [id_column, text_column]
    terms = apply_text_udf(
        partial(terms_of, stems=settings.stems), text, "array<long>"
    ).alias("terms")
    toxic_sample = bounded_sample(
        toxic, max_toxic, key_columns, terms, F.lit(True).alias("toxic")
    )
    unlabelled_sample = bounded_sample(
        unlabelled, max_unlabelled, key_columns, terms, F.lit(False).alias("toxic")
    )
    sample = toxic_sample.union(unlabelled_sample)
    class_counts = dict(sample.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return ToxicityModel(
            np.empty(0, np.int64), np.array([math.log(prior / (1 - prior))])
        )

    features_df = _select_features(sample, class_counts, prior, settings.min_deviance)
    features = np.sort(features_df.toArrow()["term"].to_numpy())

    @F.arrow_udf("array<long>")
    def filter_terms(terms: pa.Array) -> pa.Array:
        is_feature = np.isin(terms.flatten().to_numpy(), features)
        text_indices = pc.list_parent_indices(terms).to_numpy()[is_feature]
        offsets = np.searchsorted(text_indices, np.arange(len(terms) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, terms.flatten().filter(is_feature))

    rows = sorted(
        sample.select("toxic", filter_terms("terms").alias("terms")).collect()
    )
    terms_by_class = (
        [row.terms for row in rows if row.toxic == label] for label in (True, False)
    )
    matrices = (
        SparseFeatureMatrix.of(pa.array(class_terms, pa.list_(pa.int64())), features)
        for class_terms in terms_by_class
    )
    weights = _minimise_risk(*matrices, len(features), prior, settings)
    return ToxicityModel(features, weights, settings.stems)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add a ``score`` column from 0 to 1, where higher is more toxic. Term position is ignored.

    Requires no shuffle. The score depends only on the text, so identical texts score the same.
    Null and empty texts get the model's minimum score, and empty input produces empty output. An
    existing ``score`` column is replaced; other columns pass through unchanged, including nulls.
    """
    score = apply_text_udf(model.scores, F.make_valid_utf8(text_column), "double")
    return documents.withColumn("score", score)
