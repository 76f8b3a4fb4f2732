"""Deduplicate runs of lines across a corpus using only built-in Spark functions.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum line hash of every window as a
fingerprint. The selection depends only on the window's content, so all occurrences of a run that
fills a window share a fingerprint. Shared fingerprints are used as seed matches.

Seeds are never self-joined, since a footer may produce billions of them. Each is extended to the
left and right, and every extension is joined to the earliest position with the same lines.
Overlapping matches are then merged to cover the whole duplicate run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrogauge.functions import let
from metrogauge.llm.columns import (
    nest_columns,
    document_key,
    unnest_columns,
    word_count,
)
from metrogauge.operators.skew import skew_safe_join
from metrogauge.operators.staging import stage_to_parquet

_TRIM_CHARS = " \t\v\f\r"


@dataclass(frozen=True)
class RunThreshold:
    """Minimum size of a run to deduplicate: either ``lines`` lines or ``words`` words."""

    lines: int
    words: int

    def reached_by(self, run: Column) -> Column:
        """Return whether an array of hashed lines meets the threshold."""
        total_words = F.aggregate(
            run["words"], F.lit(0).cast("long"), lambda acc, x: acc + x
        )
        return (F.size(run) >= self.lines) | (total_words >= self.words)


def _hash_lines(text: Column) -> Column:
    """Return the line number, word count and two independent hashes of each non-blank line."""

    def hash_line(line: Column, line_number: Column) -> Column:
        return F.struct(
            F.xxhash64(line).alias("hash"),
            F.xxhash64(F.lit("check"), line).alias("check"),
            word_count(line).alias("words"),
            line_number.alias("number"),
        )

    trimmed = F.transform(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_TRIM_CHARS))
    )
    return F.filter(F.transform(trimmed, hash_line), lambda line: line.words > 0)


def _rightmost_min_position(backwards: Column) -> Column:
    position_from_end = F.array_position(backwards, F.array_min(backwards)).cast("int")
    return F.array_size(backwards) + 1 - position_from_end


def _winnow(lines: Column, threshold: RunThreshold) -> Column:
    """Return the distinct 1-based positions of each sliding window's rightmost minimum hash."""

    def find_min_position(_: Column, offset: Column) -> Column:
        runs = (
            F.slice(lines, offset + 1, length)
            for length in range(1, threshold.lines + 1)
        )
        window = F.coalesce(
            *(F.when(threshold.reached_by(run), run["hash"]) for run in runs)
        )
        return offset + let(F.reverse(window), _rightmost_min_position)

    return F.array_distinct(F.array_compact(F.transform(lines, find_min_position)))


def winnow_fingerprints(text: Column, threshold: RunThreshold) -> Column:
    """Return each ``fingerprint``, its context lines (``around``) and its position in them (``place``)."""

    def build_fingerprint(lines: Column, position: Column) -> Column:
        start = F.greatest(position - threshold.lines + 1, F.lit(1))
        context = F.slice(lines, start, position + threshold.lines - start)
        return F.struct(
            F.element_at(lines, position)["hash"].alias("fingerprint"),
            F.transform(context, lambda line: line.dropFields("hash")).alias("around"),
            (position - start + 1).alias("place"),
        )

    return let(
        _hash_lines(text),
        lambda lines: F.transform(
            _winnow(lines, threshold),
            lambda position: build_fingerprint(lines, position),
        ),
    )


def _find_seed_matches(positions: DataFrame) -> DataFrame:
    """Return the positions of fingerprints that occur more than once."""
    counts = positions.groupBy("fingerprint").count()
    shared_fingerprints = stage_to_parquet(
        counts.filter("count > 1").select("fingerprint")
    )
    return skew_safe_join(positions, shared_fingerprints, "fingerprint", "left_semi")


def _extend_seeds(seeds: DataFrame, threshold: RunThreshold) -> DataFrame:
    """Enumerate the left and right extensions of each seed that meet the threshold."""
    seed_position = F.col("place")
    runs = [
        F.when(
            (seed_position > left) & (seed_position + right <= F.size("around")),
            F.slice("around", seed_position - left, left + 1 + right),
        )
        for left in range(threshold.lines)
        for right in range(threshold.lines - left)
    ]
    eligible_runs = F.filter(F.array_compact(F.array(*runs)), threshold.reached_by)
    return seeds.select(
        "key", "fingerprint", F.explode(eligible_runs).alias("run")
    ).select(
        "fingerprint",
        F.xxhash64("run.check").alias("content"),
        F.struct("key", F.array_min("run.number").alias("first")).alias("position"),
        F.array_max("run.number").alias("last"),
    )


def _find_duplicate_lines(extensions: DataFrame) -> DataFrame:
    """Return the duplicate line numbers, as ``removed``, for each document that has any."""
    join_keys = ["fingerprint", "content"]
    matches = extensions.groupBy(*join_keys).agg(
        F.min("position").alias("earliest"), F.count("*")
    )
    first_occurrences = stage_to_parquet(
        matches.filter(F.col("count(1)") > 1).select(*join_keys, "earliest")
    )
    duplicates = skew_safe_join(extensions, first_occurrences, join_keys).filter(
        "position > earliest"
    )
    lines = duplicates.select(
        "position.key", F.explode(F.sequence("position.first", "last"))
    )
    return lines.groupBy("key").agg(F.sort_array(F.collect_set("col")).alias("removed"))


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_numbers, lambda number: lines[number]), "\n"
        )

    return let(F.split(text, "\n"), join_remaining_lines)


def deduplicate_line_runs(
    documents: DataFrame,
    *,
    min_lines: int = 3,
    min_words: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate line runs of at least ``min_lines`` lines or ``min_words`` words.

    All such runs are found regardless of text length, and shorter runs are kept. Lines are compared
    after trimming whitespace. Blank lines are ignored when matching and are removed only inside a
    duplicate run. A run is a duplicate if it occurs earlier in the same text or in a document with
    a smaller id, so the first occurrence of every line is kept.

    Every row is returned, with its deduplicated text and the 0-based line numbers in
    ``removed_lines``. A text becomes empty if all its lines are removed. Null and empty texts are
    unchanged, and empty input gives empty output. Null ids sort last, different texts with the same
    id are ordered by a digest, and rows with the same id and text are treated as one document.
    Other columns pass through, including nulls, but an existing ``removed_lines`` is overwritten.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("min_lines and min_words must be at least 1")
    threshold = RunThreshold(min_lines, min_words)
    key = document_key(id_column, text_column)
    fingerprints = F.inline(winnow_fingerprints(F.col(text_column), threshold))
    positions = stage_to_parquet(documents.select(key.alias("key"), fingerprints))
    removals = _find_duplicate_lines(
        stage_to_parquet(_extend_seeds(_find_seed_matches(positions), threshold))
    )

    # Use a shuffle hash join to avoid sorting the texts.
    joined = nest_columns(documents, key=key).join(
        removals.hint("shuffle_hash"), "key", "left"
    )
    text = F.col("row")[text_column]
    removed = F.col("removed")
    return unnest_columns(
        joined,
        **{
            text_column: F.when(removed.isNull(), text).otherwise(
                _remove_lines(text, removed)
            )
        },
        removed_lines=F.coalesce(removed, F.array()),
    )
