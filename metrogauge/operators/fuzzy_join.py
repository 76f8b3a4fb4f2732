"""Exact best-match join by edit distance, using filter-and-verify.

If two strings are at most ``d`` edits apart and one is split into ``d + 1`` segments, some segment
occurs unchanged in the other (the partition filter of Li, Deng, Wang and Feng, "Pass-Join", VLDB
2011). An equi-join of segments with substrings therefore finds every pair that can reach a
threshold, and only those pairs are scored.

At low thresholds the segments are one or two characters long and prune nothing. Names without a
good match then fall back to a scan over batches of candidates, as do all names with a custom scorer
function. If that scorer provides blocking keys, only names that share a key are compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrogauge.functions import evaluate_once
from metrogauge.functions.names import comparable_words
from metrogauge.functions.runs import round_down_to_ngram_length, ngram_lengths_between
from metrogauge.functions.similarity import (
    Comparisons,
    KeyedScorer,
    Scorer,
    resolve_scorer,
    best_score,
    order_by_length,
)
from metrogauge.operators.blocks import split_affected_blocks
from metrogauge.operators.pack_scan import (
    best_by_function,
    best_by_keys,
    select_best_match,
    scan_packs,
)
from metrogauge.operators.reshape import union_by_name
from metrogauge.operators.sizes import size_of
from metrogauge.operators.skew import skew_safe_join
from metrogauge.operators.staging import checkpoint, run_concurrently, spread

# For a low threshold these tiers are searched first; the last is the lowest at which the filter is
# worthwhile. A name matched at one tier has its best match and is excluded from further searches.
_THRESHOLD_TIERS = (88, 72)

# Tiers are skipped when scanning the remaining pairs is cheaper than starting another search.
_SCORINGS_PER_CORE = 100_000


def _with_char_bitmask(texts: DataFrame) -> DataFrame:
    """Add each text's length and a bitmask of its characters; the shift wraps around at 64."""
    bitmask = "aggregate(split(text, ''), 0L, (bits, each) -> bits | shiftleft(1L, ascii(each)))"
    return texts.selectExpr("*", "length(text) as length", f"{bitmask} as letters")


def _expand_comparisons(
    texts: DataFrame, scorer: Comparisons, threshold: int
) -> DataFrame:
    """Return a row per text and comparison that can reach the threshold, with its limits."""
    variants = []
    for index, comparison in enumerate(scorer):
        if comparison.weight >= threshold:
            rate = comparison.edit_rate(threshold)
            limits = F.expr(
                f"""struct({index} as comparison, {comparison.partial} as partial,
                    {comparison.min_length_ratio}D as min_ratio,
                    {rate.numerator}L as rate_edits, {rate.denominator}L as rate_length)"""
            )
            variants.append(limits.withField("form", comparison.form(F.col("text"))))
    return _with_char_bitmask(texts).select("*", F.inline(F.array(*variants)))


def _substring_join_key(substring: Column, targets_candidates: str) -> Column:
    """Hash a substring together with its comparison and the join side to search for it."""
    return F.xxhash64("comparison", F.expr(targets_candidates), substring)


def _with_segments(variants: DataFrame) -> DataFrame:
    """Split each text as evenly as possible into one more segment than its maximum edit count."""
    with_max_edits = variants.withColumn(
        "edits", F.expr("length * rate_edits div rate_length")
    )
    spans = F.expr("""transform(sequence(0, edits), piece -> struct(
            int(piece * length div (edits + 1)) + 1 as start,
            (piece + 1) * length div (edits + 1) - piece * length div (edits + 1) as size
        ))""")
    segments = F.transform(
        spans,
        lambda span: F.substring(
            "form", span.start, round_down_to_ngram_length(span.size)
        ),
    )
    return with_max_edits.withColumn("pieces", F.array_distinct(segments))


def _with_substrings(variants: DataFrame) -> DataFrame:
    """Add join keys for the substrings of every length that a matching text's segments can have."""
    min_size = F.expr(
        "if(partial, 1, greatest(1, length * rate_length div (length * rate_edits + rate_length)))"
    )
    max_size = F.expr(
        "least(ceil(rate_length / rate_edits), length / if(partial, min_ratio, 1))"
    )

    def hash_substrings(size: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.col("length") - size + 1),
            lambda pos: _substring_join_key(
                F.substring("form", pos, size), "match is not null"
            ),
        )

    sizes = ngram_lengths_between(round_down_to_ngram_length(min_size), max_size)
    return variants.withColumn(
        "runs", F.array_distinct(F.flatten(F.transform(sizes, hash_substrings)))
    )


def _match_at_threshold(
    queries: DataFrame, candidates: DataFrame, scorer: Comparisons, threshold: int
) -> DataFrame:
    """Find each query's best candidate scoring at least ``threshold``, using the partition filter.

    Either side may be the segmented one, so segments and substrings are generated for both; only
    candidates have a ``match``. Pairs are scored as they are generated, and those below the
    threshold are dropped.
    """
    variants = _expand_comparisons(
        spread(union_by_name([queries, candidates]), "text"), scorer, threshold
    )
    variants = checkpoint(_with_substrings(_with_segments(variants)), measured=False)
    substrings = variants.selectExpr(
        "block", "explode(runs) as run", "text", "form", "match", "length", "letters"
    )
    segments = variants.selectExpr("*", "posexplode(pieces) as (place, piece)").select(
        "block",
        _substring_join_key(F.col("piece"), "match is null").alias("run"),
        F.expr(
            "struct(text, match, length, letters, edits, partial, min_ratio) as cut"
        ),
        F.expr("slice(pieces, 1, place) as earlier_pieces"),
    )
    # Most substrings match no segment, so prune them before the shuffle.
    substrings, _ = split_affected_blocks(substrings, segments, ["block", "run"])
    joined = skew_safe_join(substrings, segments, ["block", "run"], many_to_many=True)
    # Each character missing from the other text costs at least one edit.
    filtered = joined.filter("""(match is null) != (cut.match is null)
        and if(cut.partial, length >= cut.length * cut.min_ratio,
               length between cut.length - cut.edits and cut.length)
        and bit_count(cut.letters & ~letters) <= cut.edits""")
    shorter, longer = order_by_length(F.col("text"), F.col("cut.text"))
    pairs = filtered.select(
        "block",
        F.expr("if(match is null, text, cut.text) as text"),
        F.expr("coalesce(match, cut.match) as match"),
        shorter.alias("shorter"),
        longer.alias("longer"),
        "form",
        "earlier_pieces",
    )
    # The join emits a pair once per shared segment; score only the first occurrence.
    is_duplicate = F.exists(
        "earlier_pieces", lambda segment: F.contains("form", segment)
    )
    score = F.when(
        ~is_duplicate, best_score(F.col("shorter"), F.col("longer"), scorer, threshold)
    )
    return select_best_match(
        pairs.withColumn("score", evaluate_once(score)).filter(f"score >= {threshold}")
    )


def _best_matches(
    queries: DataFrame, candidates: DataFrame, scorer: Comparisons, threshold: int
) -> DataFrame:
    """Return each query's best candidate scoring at least ``threshold``, if it has one."""
    max_score = max(comparison.weight for comparison in scorer)
    num_candidates = size_of(candidates).rows
    if threshold > max_score or not size_of(queries).rows * num_candidates:
        return candidates.limit(0).withColumn("score", F.lit(0))
    if threshold >= _THRESHOLD_TIERS[-1]:
        return _match_at_threshold(queries, candidates, scorer, threshold)

    scan_budget = (
        _SCORINGS_PER_CORE * queries.sparkSession.sparkContext.defaultParallelism
    )
    matches = []
    for tier in _THRESHOLD_TIERS:
        if tier <= max_score and size_of(queries).rows * num_candidates > scan_budget:
            matches.append(
                checkpoint(_match_at_threshold(queries, candidates, scorer, tier))
            )
            queries = checkpoint(
                queries.join(matches[-1], ["block", "text"], "left_anti")
            )
    if size_of(queries).rows:
        scanned = scan_packs(queries, candidates, scorer, threshold)
        matches.append(select_best_match(scanned.filter("match is not null")))
    return union_by_name(matches)


def fuzzy_left_join(
    left: DataFrame,
    right: DataFrame,
    name: str,
    match: Sequence[str],
    *,
    threshold: float = 90,
    scorer: Scorer | str = "weighted",
    prepare: Callable[[Column], Column] = comparable_words,
    block: str | None = None,
) -> DataFrame:
    """Join each left row to the most similar right row, adding a struct ``match`` and a ``score``.

    Both are null if no score reaches ``threshold``. Each distinct name is matched once. Null and
    empty names score 0, which only a threshold of 0 accepts; with a custom scorer function they
    never match.

    Args:
        name: The column to compare, present on both sides.
        match: The right columns to return. They also break ties, in order: the lowest wins.
        scorer: Comparisons, their name, or any function of the left and right names, including a
            UDF. A function is applied to all pairs in a block or, as a :class:`KeyedScorer`, to
            pairs that share a key. Its score type is preserved.
        prepare: Normalisation applied to every name before scoring.
        block: A blocking column that must be equal on both sides. Nulls never match.
    """
    join_keys = {
        "_block": F.col(block) if block else F.lit(0),
        "_text": prepare(F.col(name)),
    }
    keyed_left = left.withColumns(join_keys)

    def select_matchable(df: DataFrame, *extra_cols: str) -> DataFrame:
        valid = df.filter("_block is not null and _text != ''")
        return valid.selectExpr("_block as block", "_text as text", *extra_cols)

    keyed_right = right.withColumns({**join_keys, "match": F.struct(*match)})
    distinct_right = (
        select_matchable(keyed_right, "match")
        .groupBy("block", "text")
        .agg(F.expr("min(match) match"))
    )
    queries, candidates = run_concurrently(
        left.sparkSession,
        lambda: checkpoint(select_matchable(keyed_left).distinct()),
        lambda: checkpoint(distinct_right),
    )
    if callable(scorer := resolve_scorer(scorer)):
        search = best_by_keys if isinstance(scorer, KeyedScorer) else best_by_function
        matches = search(queries, candidates, scorer, threshold)
    else:
        matches = _best_matches(
            queries, candidates, scorer, max(math.ceil(threshold), 1)
        )
    matches = checkpoint(matches.toDF(*join_keys, "match", "score"))
    joined = skew_safe_join(keyed_left, matches, list(join_keys), "left")
    if threshold <= 0 and not callable(scorer):
        fallbacks = keyed_right.groupBy("_block").agg(F.min("match").alias("_least"))
        joined = skew_safe_join(
            joined, checkpoint(fallbacks), "_block", "left"
        ).withColumns(
            {
                "match": F.coalesce("match", "_least"),
                "score": F.expr("coalesce(score, if(_least is null, null, 0))"),
            }
        )
    return joined.drop(*join_keys, "_least")
