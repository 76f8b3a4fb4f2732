"""Reconcile rank sheet rows that use different names for the same metro.

Two rows match when they are in the same state and the name of one, the *receiver*, contains more
than half of the name of the other, the *donor*. Matching runs per distinct name, not per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogauge.catalog import job
from metrogauge.functions.names import city_part, state_suffix
from metrogauge.functions.runs import MIN_SHARED_NGRAM_LENGTH, longest_shared_run
from metrogauge.operators.copies import deduplicate_values, expand_pairs
from metrogauge.operators.graph import (
    select_donor_values,
    connected_components,
    fill_until_stable,
)
from metrogauge.operators.ordering import with_row_number
from metrogauge.operators.reshape import project
from metrogauge.operators.skew import skew_safe_join
from metrogauge.operators.staging import checkpoint, run_concurrently
from metrogauge.operators.substring_join import substring_links
from metrogauge.plans.rankings.editions import merge_editions, read_entries
from metrogauge.sources.grids import RANKING_PAGES, PageRanges
from metrogauge.sources.outputs import OutputFolder
from metrogauge.sources.rank_sheet import rank_columns, read_rank_sheet, sheet_headings


def _summarize_rank(rank: str) -> Column:
    """Aggregate a rank column into its last non-null row ID and value, and its last null row ID."""
    return F.expr(f"""struct(
            '{rank}' as field,
            max(row_id) filter (where {rank} is not null) as last_with,
            max_by({rank}, row_id) filter (where {rank} is not null) as value,
            max(row_id) filter (where {rank} is null) as last_without
        )""")


class SheetMatches:
    """The distinct metro names in a rank sheet and the substring matches between them.

    For the graph operators, each distinct name is a ``node`` and each rank column is a ``field``.

    Attributes:
        rows: Sheet rows with the ``id`` of their name, or null if the name is too short to match.
        links: Matching name pairs, as ``receiver`` and ``donor`` structs.
    """

    def __init__(self, sheet_df: DataFrame, city_only: bool = False):
        """Match distinct names. ``city_only`` excludes the state suffix from substring matching."""
        match_text = city_part("metro_name") if city_only else F.col("metro_name")
        match_key = F.struct(
            state_suffix("metro_name").alias("block"), match_text.alias("text")
        )
        keyed_df = sheet_df.withColumn(
            "spelling",
            F.when(F.length(match_text) >= MIN_SHARED_NGRAM_LENGTH, match_key),
        )
        rank_summaries = F.array(*map(_summarize_rank, rank_columns(sheet_df))).alias(
            "fields"
        )
        names_df, rows_df = deduplicate_values(
            keyed_df, "spelling", "row_id", rank_summaries
        )
        self.rows = rows_df.drop("spelling")
        self.links = checkpoint(substring_links(names_df.select("id", "spelling.*")))
        self._fields = names_df.selectExpr("id as node", "inline(fields)")

    def holders(self) -> DataFrame:
        """Return the last non-null value of each rank column for each distinct name."""
        non_null_df = self._fields.filter("last_with is not null")
        return non_null_df.selectExpr("node", "field", "value", "last_with as priority")

    def needs(self) -> DataFrame:
        """Return each (name, rank column) pair that has a null, once per donor of that name."""
        missing_df = self._fields.filter("last_without is not null")
        missing_df = missing_df.selectExpr("node", "field", "last_without as priority")
        edges_df = self.links.selectExpr("receiver.id as node", "donor.id as donor")
        return checkpoint(skew_safe_join(edges_df, missing_df, "node"))


def _join_match_results(rows_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Add ``found``, a map from rank column to the match result for each row's name."""
    result_struct = F.struct(*results_df.drop("node", "field").columns)
    result_map = F.map_from_entries(F.collect_list(F.struct("field", result_struct)))
    lookup_df = results_df.groupBy(F.col("node").alias("id")).agg(
        result_map.alias("found")
    )
    return skew_safe_join(rows_df, checkpoint(lookup_df), "id", "left")


def _match_for_missing_rank(rank: str) -> Column:
    """Return the match result for ``rank`` if the row's value is missing, otherwise null."""
    return F.when(F.isnull(rank), F.col("found")[rank])


def fill_ranks_from_matches(sheet_df: DataFrame, city_only: bool = False) -> DataFrame:
    """Fill each null rank from the last matching row with a value, counting fills in ``filled``.

    A row is flagged as ``donor`` if it has a rank that one of its receivers is missing, even when
    another row's value is selected.

    Args:
        city_only: Ignore the state suffix, which can cause false positives for short names.
    """
    rank_cols = rank_columns(sheet_df)
    matches = SheetMatches(sheet_df, city_only)
    missing_df = matches.needs()
    fill_values_df = select_donor_values(missing_df, matches.holders()).selectExpr(
        "node", "field", "value", "false"
    )
    results_df = (
        missing_df.selectExpr(
            "donor as node", "field", "null as value", "true as asked"
        )
        .union(fill_values_df)
        .groupBy("node", "field")
        .agg(F.max("value").alias("value"), F.bool_or("asked").alias("asked"))
    )
    fill_exprs = [_match_for_missing_rank(rank)["value"] for rank in rank_cols]
    donor_condition = " or ".join(
        f"({rank} is not null and found['{rank}'].asked)" for rank in rank_cols
    )
    return _join_match_results(matches.rows, results_df).select(
        "row_id",
        "metro_name",
        *(
            F.coalesce(rank, value).alias(rank)
            for rank, value in zip(rank_cols, fill_exprs)
        ),
        F.size(F.array_compact(F.array(*fill_exprs))).alias("filled"),
        F.expr(f"({donor_condition}) is true as donor"),
    )


def fill_ranks(
    sheet_df: DataFrame, city_only: bool = False, drop_donors: bool = True
) -> DataFrame:
    """Fill null ranks with :func:`fill_ranks_from_matches`, dropping donor rows by default.

    Two rows that fill each other are both donors, so ``drop_donors`` removes both.
    """
    filled_df = fill_ranks_from_matches(sheet_df, city_only)
    return (filled_df.filter("not donor") if drop_donors else filled_df).drop("donor")


@job
def substring_match_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """List ordered pairs of matching rows and their longest common substring length, for review."""
    matches = SheetMatches(read_rank_sheet(spark, input_dir))
    name_pairs_df = matches.links.select(
        F.col("receiver.id").alias("receiver_id"),
        F.col("donor.id").alias("donor_id"),
        F.col("donor.block").alias("state"),
        longest_shared_run(F.col("receiver.text"), F.col("donor.text")).alias(
            "shared_length"
        ),
    )
    row_pairs_df = expand_pairs(
        name_pairs_df, matches.rows, "row_id", "receiver_id", "donor_id"
    )
    return row_pairs_df.select(name_pairs_df.columns)


@job
def reconcile_ranks(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fill missing ranks from matching rows, drop the donor rows, and write the result."""
    reconciled_df = checkpoint(
        fill_ranks(read_rank_sheet(spark, input_dir)).drop("filled")
    )
    report_df = project(reconciled_df.orderBy("row_id"), sheet_headings(reconciled_df))
    OutputFolder(spark, output_dir).write_csv("reconcile_ranks", report_df)
    return reconciled_df


@job
def ranking_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pages: PageRanges = RANKING_PAGES,
) -> DataFrame:
    """Build a reconciled rank history from the editions' page tables and report the changes.

    The editions are merged into a wide table, with rows numbered in order of their ranks, then
    name, nulls last. It is written as ``rank_history`` before reconciliation and as
    ``reconciled_rank_history`` after. Returns all rows with the number of ranks ``filled`` and a
    ``dropped`` flag marking the donor rows excluded from the reconciled output.
    """
    output = OutputFolder(spark, output_dir)
    merged_df = merge_editions(read_entries(spark, input_dir, pages), sorted(pages))
    sort_keys = [
        F.col(column).asc_nulls_last()
        for column in (*rank_columns(merged_df), "metro_name")
    ]
    # A unique tiebreaker lets the sort spread large groups of duplicate rows across partitions.
    indexed_df = checkpoint(
        merged_df.withColumn("copy", F.monotonically_increasing_id())
    )
    history_df = with_row_number(indexed_df, [*sort_keys, "copy"], "row_id").drop(
        "copy"
    )
    filled_df = checkpoint(fill_ranks_from_matches(history_df))
    reconciled_df = filled_df.filter("not donor").orderBy("row_id")
    headings = sheet_headings(history_df)
    run_concurrently(
        spark,
        lambda: output.write_csv("rank_history", project(history_df, headings)),
        lambda: output.write_csv(
            "reconciled_rank_history", project(reconciled_df, headings)
        ),
    )
    return filled_df.withColumnsRenamed({"row_id": "position", "donor": "dropped"})


@job
def reconcile_ranks_by_city(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fill missing ranks conservatively: match city names within each state and keep every row."""
    return fill_ranks(
        read_rank_sheet(spark, input_dir), city_only=True, drop_donors=False
    )


@job
def reconcile_ranks_until_stable(spark: SparkSession, input_dir: str) -> DataFrame:
    """Propagate ranks transitively across matching names until no more nulls can be filled.

    ``last_round`` is the maximum hop count among a row's filled ranks, or 0 if none were filled.
    """
    sheet_df = read_rank_sheet(spark, input_dir)
    rank_cols = rank_columns(sheet_df)
    matches = SheetMatches(sheet_df)
    propagated_df = fill_until_stable(matches.needs(), matches.holders())
    return _join_match_results(matches.rows, propagated_df).select(
        "row_id",
        "metro_name",
        *(
            F.coalesce(rank, _match_for_missing_rank(rank)["value"]).alias(rank)
            for rank in rank_cols
        ),
        F.greatest(
            F.lit(0), *(_match_for_missing_rank(rank)["step"] for rank in rank_cols)
        ).alias("last_round"),
    )


@job
def metro_name_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster transitively matching names, returning each row with its cluster's ID and best ranks.

    A cluster is named after its first row in the sheet.
    """
    sheet_df = read_rank_sheet(spark, input_dir)
    matches = SheetMatches(sheet_df, city_only=True)
    components_df = connected_components(
        matches.links.select("receiver.id", "donor.id")
    )
    joined_df = skew_safe_join(
        matches.rows, components_df.toDF("id", "component"), "id", "left"
    )
    rows_df = checkpoint(
        joined_df.withColumn("cluster_id", F.coalesce("component", "id", "row_id"))
    )
    clusters_df = checkpoint(
        rows_df.groupBy("cluster_id").agg(
            F.min_by("metro_name", "row_id").alias("cluster_name"),
            F.count("*").alias("cluster_size"),
            *(F.min(rank).alias(rank) for rank in rank_columns(sheet_df)),
        )
    )
    members_df = skew_safe_join(
        rows_df.select("row_id", "cluster_id"), clusters_df, "cluster_id"
    )
    return members_df.select("row_id", *clusters_df.columns)
