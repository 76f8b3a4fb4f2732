"""Exact best-match search when pairs cannot be prefiltered: low thresholds or arbitrary scorers.

Candidates are grouped into *buckets* of bounded size (the ``crate`` column), and each query text in
``wanted`` is joined to every bucket in its block. Each joined row is reduced to its best candidate
in place, so individual pairs are neither shuffled nor returned. Both inputs have ``block`` and
``text`` columns; the candidate's ``match`` column breaks ties.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrogauge.functions import evaluate_each_once, evaluate_once, let
from metrogauge.functions.outlines import min_edit_distance, build_signature
from metrogauge.functions.similarity import (
    Comparisons,
    KeyedScorer,
    ScoreFunction,
    best_score,
    order_by_length,
)
from metrogauge.operators.sizes import size_of
from metrogauge.operators.skew import skew_safe_join
from metrogauge.operators.staging import checkpoint

_CRATE_SIZE = 2048
# Larger packs have less selective signatures: at eight names per pack, about half must be scanned.
_PACK_SIZE = 4
# Processing one candidate costs as much as joining this many rows.
_CANDIDATE_COST = 10


def select_best_match(scored_df: DataFrame) -> DataFrame:
    """Return the highest-scoring ``match`` for each text, breaking ties by smallest ``match``."""
    return scored_df.groupBy("block", "text").agg(
        F.expr("min_by(match, struct(-score, match)) as match"),
        F.max("score").alias("score"),
    )


def with_bucket_numbers(candidates: DataFrame) -> DataFrame:
    """Add each candidate's bucket ``number``, using only as many buckets as its block needs."""
    if size_of(candidates).rows <= _CRATE_SIZE:
        return candidates.withColumn("number", F.lit(0))
    large_blocks_df = (
        candidates.groupBy("block").count().filter(f"count > {_CRATE_SIZE}")
    )
    counted_df = skew_safe_join(
        candidates, checkpoint(large_blocks_df), "block", "left"
    )
    bucket_number = F.expr(
        f"pmod(xxhash64(text), coalesce(ceil(count / {_CRATE_SIZE}), 1))"
    )
    return counted_df.withColumn("number", bucket_number).drop("count")


def _join_candidate_buckets(wanted: DataFrame, buckets_df: DataFrame) -> DataFrame:
    return skew_safe_join(
        wanted,
        checkpoint(buckets_df),
        "block",
        many_to_many=True,
        row_cost=_CRATE_SIZE * _CANDIDATE_COST,
        right_width=_CRATE_SIZE,
    )


def best_by_function(
    wanted: DataFrame, candidates: DataFrame, scorer: ScoreFunction, threshold: float
) -> DataFrame:
    """Return the best candidate for each text using an arbitrary scoring function.

    Every pair within a block must be scored. Null and NaN scores never match.
    """
    buckets_df = (
        with_bucket_numbers(candidates)
        .groupBy("block", "number")
        .agg(F.expr("collect_list(struct(match, text as other)) as crate"))
    )
    joined_df = _join_candidate_buckets(wanted, buckets_df)

    def score_candidate(candidate: Column) -> Column:
        score = scorer(F.col("text"), candidate.other)
        return F.struct((-score).alias("deficit"), candidate.match.alias("match"))

    try:
        entries = F.filter(
            F.transform("crate", score_candidate), lambda x: x.deficit.isNotNull()
        )
        scored_df = joined_df.select(
            "*", evaluate_each_once(F.array_min(entries).alias("entry"))
        )
    except AnalysisException:
        # Python UDFs cannot run in higher-order functions, so explode to one row per candidate.
        pairs_df = joined_df.select(
            "block", "text", F.explode("crate").alias("candidate")
        )
        scored_df = pairs_df.withColumn(
            "entry", evaluate_once(score_candidate(F.col("candidate")))
        )
    matches_df = scored_df.selectExpr(
        "block", "text", "entry.match", "-entry.deficit as score"
    )
    return select_best_match(
        matches_df.filter((F.col("score") >= threshold) & ~F.isnan("score"))
    )


def best_by_keys(
    wanted: DataFrame, candidates: DataFrame, scorer: KeyedScorer, threshold: float
) -> DataFrame:
    """Run :func:`best_by_function` with each block subdivided by the scorer's blocking keys.

    A pair is scored once per shared key. Frequent keys are split across tasks like any large block.
    """

    def block_by_key(texts_df: DataFrame) -> DataFrame:
        keys = F.array_compact(F.array_distinct("keys"))
        keyed_df = texts_df.withColumn("keys", scorer.keys(F.col("text")))
        exploded_df = keyed_df.withColumn("key", F.explode(keys))
        return checkpoint(
            exploded_df.withColumn("block", F.struct("block", "key")).select(
                texts_df.columns
            )
        )

    matches_df = best_by_function(
        block_by_key(wanted), block_by_key(candidates), scorer.score, threshold
    )
    return select_best_match(matches_df.withColumn("block", F.col("block.block")))


def _text_signatures(texts: Column, scorer: Comparisons) -> Column:
    """Build a signature for each text form that the comparisons use."""
    forms = {
        f"sorted_{comparison.sort_words}": comparison.form for comparison in scorer
    }
    return F.struct(
        *(
            build_signature(F.transform(texts, form)).alias(name)
            for name, form in forms.items()
        )
    )


def _packed(candidates: DataFrame, scorer: Comparisons) -> DataFrame:
    """Build buckets of *packs*: small groups of same-length, alphabetically adjacent candidates."""
    group_cols = ["block", "number", "length"]
    bucketed_df = with_bucket_numbers(candidates).repartition("block", "number")
    with_length_df = bucketed_df.withColumn("length", F.length("text"))
    row_index = F.row_number().over(Window.partitionBy(*group_cols).orderBy("text")) - 1
    packs_df = (
        with_length_df.withColumn("pack", F.floor(row_index / _PACK_SIZE))
        .groupBy(*group_cols, "pack")
        .agg(F.expr("collect_list(struct(match, text)) as members"))
        .withColumn("outlines", _text_signatures(F.col("members.text"), scorer))
    )
    bucket = F.expr("collect_list(struct(length, outlines, members)) as crate")
    return packs_df.groupBy("block", "number").agg(bucket)


def _score_upper_bound(pack: Column, scorer: Comparisons) -> Column:
    """Return an upper bound on the score of any pack member against the query text."""
    query_length = F.length("text")
    lengths = F.least(query_length, pack.length), F.greatest(query_length, pack.length)

    def bound_for_form(sort_words: bool) -> Column:
        query_signature, pack_signature = (
            side[f"sorted_{sort_words}"] for side in (F.col("outlines"), pack.outlines)
        )
        query_is_shorter = query_length <= pack.length
        shorter = F.when(query_is_shorter, query_signature).otherwise(pack_signature)
        longer = F.when(query_is_shorter, pack_signature).otherwise(query_signature)

        def max_score(min_edits: Column) -> Column:
            comparisons = (c for c in scorer if c.sort_words == sort_words)
            return F.greatest(
                F.lit(0), *(c.highest(min_edits, *lengths) for c in comparisons)
            )

        return let(min_edit_distance(shorter, longer), max_score)

    return F.greatest(F.lit(0), *map(bound_for_form, {c.sort_words for c in scorer}))


def scan_packs(
    wanted: DataFrame, candidates: DataFrame, scorer: Comparisons, threshold: int
) -> DataFrame:
    """Return the best ``match``, its ``score`` and the ``pairs`` scored per text and bucket.

    Packs are scanned in descending order of upper bound and pruned once the bound falls below the
    best score so far. The match is null if no candidate reaches ``threshold``.
    """
    queries_df = wanted.withColumn(
        "outlines", _text_signatures(F.array("text"), scorer)
    )
    joined_df = _join_candidate_buckets(queries_df, _packed(candidates, scorer))

    def build_pack_bound(pack: Column, index: Column) -> Column:
        return F.struct(
            _score_upper_bound(pack, scorer).alias("bound"), index.alias("place")
        )

    def update_best(best: Column, candidate: Column) -> Column:
        def merge_score(score: Column) -> Column:
            wins_tie = best.match.isNull() | (candidate.match < best.match)
            is_better = (score > best.score) | ((score == best.score) & wins_tie)
            return F.struct(
                F.greatest(score, best.score).alias("score"),
                F.when(is_better, candidate.match).otherwise(best.match).alias("match"),
                (best.pairs + 1).alias("pairs"),
            )

        return let(
            best_score(
                *order_by_length(F.col("text"), candidate.text), scorer, best.score
            ),
            merge_score,
        )

    def scan_pack(best: Column, pack_bound: Column) -> Column:
        updated_best = F.aggregate(
            F.col("crate")[pack_bound.place].members, best, update_best
        )
        return F.when(pack_bound.bound >= best.score, updated_best).otherwise(best)

    pack_bounds = F.sort_array(F.transform("crate", build_pack_bound), asc=False)
    null_match = F.lit(None).cast(candidates.schema["match"].dataType).alias("match")
    initial = F.struct(
        F.lit(threshold).alias("score"), null_match, F.lit(0).alias("pairs")
    )
    return joined_df.select(
        "block", "text", F.inline(F.array(F.aggregate(pack_bounds, initial, scan_pack)))
    )
