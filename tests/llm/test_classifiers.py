"""Tests for the quality and toxicity classifiers, including generalisation to unseen rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from metrogauge.llm.additive_model import fit_additive_model
from metrogauge.llm.quality import FEATURES, fit_quality, score_quality, text_features
from metrogauge.llm.toxicity import (
    SparseFeatureMatrix,
    TrainingConfig,
    fit_toxicity,
    risk_gradient,
    score_toxicity,
)
from metrogauge.llm.training import bounded_sample
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_df_with_conflicting_columns,
    generate_text,
)

LABELLED_SCHEMA = "doc_id long, text string, quality int"
# Nonsense words used as placeholders for insults.
TOXIC_WORDS = ("grobnik", "snarfle", "wübbler", "плюгарь")


def test_learning_interaction_requires_pairwise_term():
    features = np.random.default_rng(0).normal(size=(6000, 5))
    labels = (features[:, 1] > 0) ^ (features[:, 3] > 0)
    models = [
        fit_additive_model(features[:4000], 1.0 * labels[:4000], pairs=pairs)
        for pairs in (0, 1)
    ]
    baseline_accuracy, pairwise_accuracy = (
        np.mean((m.probabilities(features) > 0.5)[4000:] == labels[4000:])
        for m in models
    )
    assert baseline_accuracy < 0.6 and pairwise_accuracy > 0.95
    assert models[1].terms[-1].features == (1, 3)


def test_additive_model_learns_non_monotonic_effect():
    rng = np.random.default_rng(1)
    features = np.column_stack([rng.uniform(-2, 2, 20_000), np.zeros(20_000)])
    labels = 1.0 * (rng.random(20_000) < np.where(abs(features[:, 0]) < 1, 0.8, 0.2))
    actual = fit_additive_model(features, labels).probabilities(
        np.array([[-1.5, 0], [0, 0], [1.5, 0]])
    )
    assert actual == pytest.approx([0.2, 0.8, 0.2], abs=0.04)


def logistic(log_odds):
    return 1 / (1 + math.exp(-log_odds))


def reference_boosted_trees(rows, labels, cycles, learning_rate):
    """Fit boosted trees on each of two features, then on both, and return the probabilities.

    Each leaf is a list of row indices.
    """
    logits = [math.log((sum(labels) + 1) / (len(rows) - sum(labels) + 1))] * len(rows)
    all_indices = range(len(rows))

    def sum_residuals(leaf):
        return sum(labels[i] - logistic(logits[i]) for i in leaf)

    def leaf_value(leaf):
        return sum_residuals(leaf) / (
            1 + sum(logistic(logits[i]) * logistic(-logits[i]) for i in leaf)
        )

    def select_best(trees):
        return max(
            trees,
            key=lambda leaves: sum(
                sum_residuals(leaf) * leaf_value(leaf) for leaf in leaves
            ),
        )

    def iter_splits(leaf, feature):
        for threshold in sorted({row[feature] for row in rows}):
            yield [
                [i for i in leaf if (rows[i][feature] > threshold) == side]
                for side in (False, True)
            ]

    def split_nodes(nodes, feature):
        return [
            leaf for node in nodes for leaf in select_best(iter_splits(node, feature))
        ]

    for feature in [0, 1] * cycles + [None] * cycles:
        if feature is None:
            tree = select_best(
                split_nodes(nodes, 1 - root_feature)
                for root_feature in (0, 1)
                for nodes in iter_splits(all_indices, root_feature)
            )
        else:
            tree = split_nodes(select_best(iter_splits(all_indices, feature)), feature)
        for leaf, step in [(leaf, learning_rate * leaf_value(leaf)) for leaf in tree]:
            for i in leaf:
                logits[i] += step
    return list(map(logistic, logits))


def test_additive_model_matches_reference_boosted_trees():
    rng = np.random.default_rng(4)
    features = 1.0 * rng.integers(0, 5, (300, 2))
    labels = 1.0 * (rng.random(300) < (1 + features[:, 0] * features[:, 1]) / 18)
    model = fit_additive_model(features, labels, pairs=1, cycles=3, learning_rate=0.3)
    expected = reference_boosted_trees(features.tolist(), labels.tolist(), 3, 0.3)
    assert model.probabilities(features) == pytest.approx(expected)


def test_text_features_match_expected_values():
    features = text_features(pa.array([None, "Go go go!\n\nGo go go!\n#1 #1", ""]))
    actual = dict(zip(FEATURES, features[1]))
    expected = {
        "words": 8,
        "mean_word_length": 18 / 8,
        "distinct_word_share": 4 / 8,
        "doubled_word_share": 1 / 8,
        "repeated_pair_share": 2 / 8,
        "repeated_line_share": 1 / 3,
        "symbol_share": 2 / 26,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert not features[[0, 2]].any()


def test_quality_model_scores_unseen_and_edge_case_rows(spark):
    rng = random.Random(2)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: text[:30] * 9,
    ]
    texts = [generate_text(rng, rng.randint(20, 200)) for _ in range(600)]
    rows = [
        (n, corruptions[n % 3](t) if n % 4 == 0 else t, int(n % 4 > 0))
        for n, t in enumerate(texts)
    ]
    invalid_rows = [(None, None, None), (1, "", 7)]
    model = fit_quality(
        create_df_with_conflicting_columns(
            spark, rows[:400] + invalid_rows, LABELLED_SCHEMA
        ),
        max_examples=300,
    )

    trailing_spam_row = (None, texts[1] + " BUY NOW!!! ###" * 100_000, 0)
    test_rows = [
        *rows[400:],
        trailing_spam_row,
        trailing_spam_row,
        (1, None, None),
        (2, "", None),
    ]
    documents_df = create_df_with_conflicting_columns(
        spark, test_rows, LABELLED_SCHEMA
    ).withColumn("score", F.lit("stale"))
    scored = score_quality(documents_df, model).collect()
    assert [int(row.score >= 0.5) for row in scored[:-2]] == [
        row[2] for row in test_rows[:-2]
    ]
    assert 0 <= scored[-1].score == scored[-2].score <= 1
    assert_conflicting_columns_preserved(scored)
    assert score_quality(create_df_with_conflicting_columns(spark, []), model).isEmpty()


@pytest.mark.parametrize(("rows", "score"), [([], 0.5), ([(1, "fine", 1)] * 2, 0.75)])
def test_quality_score_is_constant_without_both_classes(spark, rows, score):
    model = fit_quality(
        create_df_with_conflicting_columns(spark, rows, LABELLED_SCHEMA)
    )
    assert score_quality(
        create_df_with_conflicting_columns(spark, [(1, "any")]), model
    ).first().score == pytest.approx(score)


def test_risk_gradient_applies_non_negative_correction():
    toxic = SparseFeatureMatrix(2, np.array([0, 1]), np.array([0, 0]))
    unlabelled = SparseFeatureMatrix(10, np.array([0]), np.array([0]))

    def compute_risks(weights):
        mean_toxic_score = toxic.scores(weights).mean()
        clean_risk = unlabelled.scores(weights).mean() - 0.3 * mean_toxic_score
        return np.array([0.3 * (1 - mean_toxic_score) + clean_risk, -clean_risk])

    for weights, overfitted in ((np.array([0.5, -1.0]), 0), (np.array([8.0, -4.0]), 1)):
        assert (compute_risks(weights)[1] > 0) == overfitted
        numerical_grads = [
            (compute_risks(weights + step) - compute_risks(weights)) / 1e-7
            for step in np.eye(2) * 1e-7
        ]
        actual = risk_gradient(weights, toxic, unlabelled, 0.3)
        assert actual == pytest.approx(
            [grad[overfitted] for grad in numerical_grads], abs=1e-6
        )


def reference_toxicity_scores(toxic, unlabelled, prior):
    """Train on unhashed term sets with Adam; return the unlabelled scores and feature count."""
    datasets = [
        [
            {term for word in text.split() for term in (word, word[:5])}
            for text in dataset
        ]
        for dataset in (toxic, unlabelled)
    ]
    toxic_counts, unlabelled_counts = (
        Counter(term for terms in dataset for term in terms) for dataset in datasets
    )
    weights = {None: math.log(prior / (1 - prior))}
    for term, observed in toxic_counts.items():
        expected = len(toxic) * (unlabelled_counts[term] + 1) / (len(unlabelled) + 1)
        if (
            prior * observed >= expected / 2
            and observed * math.log(observed / expected) - observed + expected >= 4
        ):
            weights[term] = 0
    datasets = [
        [[None, *terms & set(weights)] for terms in dataset] for dataset in datasets
    ]

    def score(features):
        return logistic(sum(map(weights.get, features)))

    def compute_mean_gradients(dataset):
        grads = Counter()
        for features in dataset:
            grads.update(
                dict.fromkeys(
                    features, score(features) * (1 - score(features)) / len(dataset)
                )
            )
        return grads

    first_moment, second_moment = Counter(), Counter()
    for step in range(1, 301):
        mean_toxic_score, mean_unlabelled_score = (
            sum(map(score, dataset)) / len(dataset) for dataset in datasets
        )
        toxic_grads, unlabelled_grads = map(compute_mean_gradients, datasets)
        for feature, weight in weights.items():
            clean_grad = unlabelled_grads[feature] - prior * toxic_grads[feature]
            grad = (
                -clean_grad
                if mean_unlabelled_score < prior * mean_toxic_score
                else clean_grad - prior * toxic_grads[feature]
            )
            grad += 0.03 * prior / len(toxic) * (feature is not None and weight > 0)
            first_moment[feature] += 0.1 * (grad - first_moment[feature])
            second_moment[feature] += 0.001 * (grad**2 - second_moment[feature])
            denominator = math.sqrt(second_moment[feature] / (1 - 0.999**step)) + 1e-9
            weight -= 0.1 * first_moment[feature] / (1 - 0.9**step) / denominator
            weights[feature] = weight if feature is None else max(weight, 0)
    return list(map(score, datasets[1])), len(weights) - 1


def test_toxicity_scores_match_reference(spark):
    rng = random.Random(6)
    texts = [
        f"{generate_text(rng, 8)} {rng.choice(TOXIC_WORDS) * (n < 100)}"
        for n in range(260)
    ]
    toxic_df, unlabelled_df = (
        create_df_with_conflicting_columns(spark, list(enumerate(subset)))
        for subset in (texts[:60], texts[60:])
    )
    model = fit_toxicity(
        toxic_df, unlabelled_df, 0.19, settings=TrainingConfig(dropout=0)
    )
    expected, n_features = reference_toxicity_scores(texts[:60], texts[60:], 0.19)
    assert len(model.cues) == n_features >= len(TOXIC_WORDS)
    assert [
        r.score for r in score_toxicity(unlabelled_df, model).collect()
    ] == pytest.approx(expected)


def test_feature_selection_keeps_all_significant_terms(spark):
    toxic_text = " ".join(f"{number:04}" for number in range(6000))
    training_dfs = [
        create_df_with_conflicting_columns(spark, [(n, text) for n in range(20)])
        for text in (toxic_text, "calm")
    ]
    assert len(fit_toxicity(*training_dfs, 0.1).cues) == 6000


def test_toxicity_model_learns_from_positive_and_unlabelled_data(spark):
    rng = random.Random(3)

    def make_text(is_toxic):
        return f"{generate_text(rng, 30)} {', '.join(rng.sample(TOXIC_WORDS, 2 * is_toxic))} {generate_text(rng, 30)}"

    toxic_df = create_df_with_conflicting_columns(
        spark, [(n, make_text(True)) for n in range(80)] + [(None, None)]
    )
    unlabelled_df = create_df_with_conflicting_columns(
        spark, [(n, make_text(n % 5 == 0)) for n in range(800)] + [(0, "")] * 2
    )
    model = fit_toxicity(toxic_df, unlabelled_df, 0.2, max_toxic=60, max_unlabelled=600)

    test_rows = [(n, make_text(n % 2), n % 2) for n in range(200)] + [
        (None, None, 0),
        (0, "", 0),
    ] * 2
    test_rows.append((1, "fine " * 300_000 + "«WÜBBLER», Плюгарь!", 1))
    documents_df = create_df_with_conflicting_columns(
        spark, test_rows, "doc_id long, text string, score int"
    )
    scored = score_toxicity(documents_df, model).collect()
    assert [int(row.score >= 0.7) for row in scored] == [row[2] for row in test_rows]
    assert_conflicting_columns_preserved(scored)
    assert score_toxicity(
        create_df_with_conflicting_columns(spark, []), model
    ).isEmpty()


@pytest.mark.parametrize("confirmed", [[], [(1, "same")]])
def test_toxicity_model_flags_nothing_without_significant_terms(spark, confirmed):
    documents_df = create_df_with_conflicting_columns(spark, [(1, "same"), (2, "same")])
    model = fit_toxicity(
        create_df_with_conflicting_columns(spark, confirmed), documents_df, 0.1
    )
    assert all(
        0 < row.score < 0.11 for row in score_toxicity(documents_df, model).collect()
    )


def test_sample_is_bounded_and_deterministic(spark):
    first_df, second_df = (
        bounded_sample(spark.range(0, 5000, 1, n), 50, ["id"], "id") for n in (1, 7)
    )
    assert first_df.count() == 50 and sorted(first_df.collect()) == sorted(
        second_df.collect()
    )
    assert (
        bounded_sample(spark.range(12).selectExpr("1 as id"), 5, ["id"], "id").count()
        == 5
    )
    for id_expr in "null", "1", "id % 3":
        df = spark.range(2000).selectExpr(f"bigint({id_expr}) as id")
        assert bounded_sample(df, 20, ["id"], "id").count() == 20


def test_quality_model_trains_on_rows_with_null_ids(spark):
    rng = random.Random(5)
    rows = [
        (None, generate_text(rng, 30).replace(" ", " " if n % 2 else "#"), n % 2)
        for n in range(2000)
    ]
    model = fit_quality(
        create_df_with_conflicting_columns(spark, rows, LABELLED_SCHEMA),
        max_examples=200,
    )
    scored = score_quality(
        create_df_with_conflicting_columns(spark, rows[:50], LABELLED_SCHEMA), model
    ).collect()
    assert all((row.score >= 0.5) == row.quality for row in scored)
