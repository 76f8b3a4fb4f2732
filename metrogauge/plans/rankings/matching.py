"""Fuzzy matching of metro names across sources."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogauge.catalog import job
from metrogauge.functions import evaluate_once
from metrogauge.functions.names import normalize_alphanumeric, state_suffix
from metrogauge.functions.runs import distinct_ngrams
from metrogauge.functions.similarity import Scorer
from metrogauge.operators.copies import deduplicate_values, expand_pairs
from metrogauge.operators.fuzzy_join import fuzzy_left_join
from metrogauge.operators.minhash import find_similar_sets
from metrogauge.operators.ordering import distinct_in_order
from metrogauge.operators.reshape import union_by_name
from metrogauge.operators.skew import skew_safe_join
from metrogauge.operators.staging import checkpoint, spread
from metrogauge.plans.areas.population import metro_names
from metrogauge.plans.rankings.editions import read_entries
from metrogauge.sources.outputs import OutputFolder
from metrogauge.sources.rank_sheet import read_rank_sheet
from metrogauge.sources.tables import EDITIONS, read_table


@job
def distinct_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the rank sheet's distinct names and their counts, in order of first appearance."""
    return distinct_in_order(read_rank_sheet(spark, input_dir), "metro_name", "row_id")


@job
def rank_history_fuzzy(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    threshold: int = 90,
    scorer: Scorer | str = "weighted",
) -> DataFrame:
    """Build a rank history for the first edition's metros, tolerating misread or changed names.

    In each later edition, a metro is matched to the most similar name that scores at least
    ``threshold``. Ties go to the earliest entry. The result is also written as CSV.
    """
    first_edition, *later_editions = EDITIONS
    entries = checkpoint(read_entries(spark, input_dir), measured=False)
    history = entries.filter(f"edition = {first_edition}").selectExpr(
        "grid_id", "row_no", "metro_name", f"overall_rank as rank_{first_edition}"
    )
    matched = fuzzy_left_join(
        history.select("metro_name")
        .distinct()
        .withColumn("edition", F.explode(F.lit(later_editions))),
        entries.filter(f"edition != {first_edition}"),
        "metro_name",
        ["grid_id", "row_no", "metro_name"],
        threshold=threshold,
        scorer=scorer,
        block="edition",
    )
    # Wrap the names in structs to make the join keys null-safe.
    name_mapping = checkpoint(
        matched.selectExpr(
            "edition",
            "struct(metro_name) as name",
            "struct(match.metro_name) as matched",
            "score",
        )
    )
    entry_ranks = entries.selectExpr(
        "edition",
        "struct(metro_name) as matched",
        "overall_rank",
        "struct(grid_id, row_no) entry",
    )
    matched_names = name_mapping.filter("score is not null")
    matched_ranks = skew_safe_join(
        entry_ranks, matched_names, ["edition", "matched"], many_to_many=True
    )
    # Placeholder rows for unmatched names allow inner joins, which can split skew on both sides.
    rank_lookup = checkpoint(
        union_by_name([matched_ranks, name_mapping.filter("score is null")]),
        measured=False,
    )

    output_columns = history.columns
    history = spread(history, "grid_id", "row_no").withColumn(
        "name", F.struct("metro_name")
    )
    for edition in later_editions:
        edition_ranks = rank_lookup.filter(f"edition = {edition}").selectExpr(
            "name",
            f"entry as entry_{edition}",
            f"matched.metro_name as matched_{edition}",
            f"score as score_{edition}",
            f"overall_rank as rank_{edition}",
        )
        history = skew_safe_join(history, edition_ranks, "name", many_to_many=True)
        output_columns += edition_ranks.columns[2:]
    history = checkpoint(history.select(output_columns), measured=False)
    OutputFolder(spark, output_dir).write_csv(
        "rank_history_fuzzy", history.orderBy(output_columns)
    )
    return history


@job
def closest_match(
    spark: SparkSession,
    input_dir: str,
    *,
    threshold: int = 0,
    scorer: Scorer | str = "partial",
) -> DataFrame:
    """Suggest the closest rank sheet name for each published name missing from the sheet.

    A suggestion must score strictly above ``threshold``; ties go to the earliest row. The scorer
    is ``partial``, ``ratio``, ``sorted_words``, ``weighted``, or a function of two columns, passed
    on the command line as ``module:name``.
    """
    sheet = read_rank_sheet(spark, input_dir)
    published_names = checkpoint(
        read_entries(spark, input_dir).select("metro_name").dropna().distinct()
    )
    unmatched_names = published_names.join(
        sheet.select("metro_name").distinct(), "metro_name", "left_anti"
    )
    suggestions = fuzzy_left_join(
        checkpoint(unmatched_names),
        sheet,
        "metro_name",
        ["row_id", "metro_name"],
        threshold=math.nextafter(threshold, math.inf),
        scorer=scorer,
    )
    return published_names.join(suggestions, "metro_name", "left").selectExpr(
        "metro_name", "match.metro_name as closest_match", "score"
    )


def with_area_codes(
    df: DataFrame, population: DataFrame, threshold: int, scorer: Scorer | str
) -> DataFrame:
    """Add the ``cbsa_code``, name and ``score`` of the best-matching metro in the same state."""
    state = state_suffix("metro_name")
    matched = fuzzy_left_join(
        df.withColumn("state", state),
        metro_names(population).withColumn("state", state),
        "metro_name",
        ["cbsa_code", "metro_name"],
        threshold=threshold,
        scorer=scorer,
        block="state",
    )
    match_columns = ["match.cbsa_code", "match.metro_name as matched_key", "score"]
    return matched.selectExpr(*df.columns, *match_columns)


@job
def fuzzy_area_lookup(
    spark: SparkSession,
    input_dir: str,
    *,
    threshold: int = 90,
    scorer: Scorer | str = "weighted",
) -> DataFrame:
    """Look up each sheet row's area code by fuzzy matching its name within its state."""
    sheet_names = read_rank_sheet(spark, input_dir).select("row_id", "metro_name")
    return with_area_codes(
        sheet_names, read_table(spark, input_dir, "area_population"), threshold, scorer
    )


@job
def area_rank_history(
    spark: SparkSession,
    input_dir: str,
    *,
    threshold: int = 90,
    scorer: Scorer | str = "weighted",
) -> DataFrame:
    """Return the published ranks keyed by area code, so they can be joined to the indicators.

    Keeps each area's best rank per edition. ``spellings`` counts the distinct names matched to the
    area, and ``lowest_score`` is the minimum similarity score among those matches.
    """
    entries = read_entries(spark, input_dir).filter("overall_rank is not null")
    population = read_table(spark, input_dir, "area_population")
    matched = with_area_codes(entries, population, threshold, scorer).filter(
        "cbsa_code is not null"
    )
    return matched.groupBy("cbsa_code").agg(
        *(
            F.expr(
                f"min(overall_rank) filter (where edition = {edition}) as rank_{edition}"
            )
            for edition in EDITIONS
        ),
        F.count_distinct("metro_name").alias("spellings"),
        F.min("score").alias("lowest_score"),
    )


@job
def approx_similar_names(
    spark: SparkSession,
    input_dir: str,
    *,
    threshold: float = 0.6,
    hashes_per_band: int = 4,
) -> DataFrame:
    """Find pairs of similarly named sheet rows across all states, using MinHash LSH on trigrams.

    Similarities are exact and identical names always match. For other pairs, the expected false
    negative rate is below 1%, and whether a pair is missed depends only on its two names.

    Args:
        hashes_per_band: Each increment makes unrelated names collide about ten times less often
            and roughly doubles the hashing cost. Increase it for sheets with millions of names.
    """
    sheet = read_rank_sheet(spark, input_dir)
    normalized = sheet.select(
        "row_id", evaluate_once(normalize_alphanumeric("metro_name")).alias("text")
    )
    trigrams = normalized.filter("length(text) >= 3").select(
        "row_id", distinct_ngrams(F.col("text"), 3).alias("elements")
    )
    distinct_sets, members = deduplicate_values(
        trigrams, "elements", "row_id", F.count("*").alias("copies")
    )
    similar_pairs = find_similar_sets(distinct_sets, threshold, hashes_per_band)
    identical_pairs = distinct_sets.filter("copies > 1").selectExpr(
        "id as id_a", "id as id_b", "1D as similarity"
    )
    row_pairs = expand_pairs(
        similar_pairs.unionByName(identical_pairs), members, "row_id", "id_a", "id_b"
    )
    return row_pairs.filter("similarity < 1 or id_a < id_b").selectExpr(
        "least(id_a, id_b) as row_id_a",
        "greatest(id_a, id_b) as row_id_b",
        "similarity",
    )
