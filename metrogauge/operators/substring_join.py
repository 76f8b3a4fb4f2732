"""Exact substring self-join on "contains more than half of", without an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrogauge.functions.runs import (
    MIN_SHARED_NGRAM_LENGTH,
    contains_most_of,
    majority_length,
    round_down_to_ngram_length,
    ngram_lengths_between,
    ngram_start_positions,
)
from metrogauge.operators.skew import skew_safe_join
from metrogauge.operators.staging import spread


def substring_links(
    texts_df: DataFrame, min_length: int = MIN_SHARED_NGRAM_LENGTH
) -> DataFrame:
    """Pair each ``receiver`` with every ``donor`` in its block whose text it mostly contains.

    ``texts_df`` has distinct rows of ``id``, ``block`` and ``text``; block comparison is null-safe.
    Both output columns are structs of those three fields. A long enough text also matches itself.

    Each donor is indexed by a few *anchor* n-grams, spaced so that every substring of the required
    length contains one. Only texts that contain an anchor are compared with that donor.
    """
    text, ngram_length = F.col("text"), F.col("size")
    record = F.struct("id", "block", "text")
    eligible_df = spread(texts_df, "id").filter(F.length(text) >= min_length)

    def explode_ngram_hashes(starts: Column) -> Column:
        hashes = F.transform(
            starts,
            lambda pos: F.xxhash64("block", F.substring(text, pos, ngram_length)),
        )
        return F.explode(F.array_distinct(hashes)).alias("run")

    min_overlap_df = eligible_df.withColumn("needed", majority_length(text, min_length))
    anchor_length_df = min_overlap_df.withColumn(
        "size", round_down_to_ngram_length(F.col("needed"))
    )
    anchor_starts = F.expr("""transform(
            sequence(needed - size, length(text) - size, needed - size + 1),
            start -> least(start, length(text) - needed) + 1
        )""")
    anchors_df = anchor_length_df.select(
        record.alias("donor"), explode_ngram_hashes(anchor_starts)
    )

    ngram_lengths = ngram_lengths_between(
        round_down_to_ngram_length(F.lit(min_length)), F.length(text)
    )
    ngrams_df = eligible_df.withColumn("size", F.explode(ngram_lengths)).select(
        record.alias("receiver"),
        explode_ngram_hashes(ngram_start_positions(text, ngram_length)),
    )

    is_match = F.equal_null("receiver.block", "donor.block") & contains_most_of(
        F.col("receiver.text"), F.col("donor.text"), min_length
    )
    candidate_pairs_df = skew_safe_join(ngrams_df, anchors_df, "run", many_to_many=True)
    return candidate_pairs_df.filter(is_match).select("receiver", "donor").distinct()
