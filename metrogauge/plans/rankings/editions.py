"""Assemble, join and compare the published editions of the ranking."""

from __future__ import annotations

from functools import partial
from itertools import combinations, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogauge.catalog import job
from metrogauge.functions.numbers import sample_stddev
from metrogauge.operators.ordering import top_per_group, with_ranks
from metrogauge.operators.reshape import pivot, project
from metrogauge.operators.skew import skew_safe_join
from metrogauge.operators.staging import checkpoint, run_concurrently, spread
from metrogauge.sources.grids import (
    RANKING_PAGES,
    PageRanges,
    grid_cells,
    ranking_entries,
)
from metrogauge.sources.outputs import OutputFolder
from metrogauge.sources.rank_sheet import sheet_headings
from metrogauge.sources.tables import EDITIONS, read_table


def read_entries(
    spark: SparkSession, input_dir: str, pages: PageRanges = RANKING_PAGES
) -> DataFrame:
    """Read the cleaned metro name and rank of every entry in every edition."""
    return ranking_entries(read_table(spark, input_dir, "report_grids"), pages)


def merge_editions(entries: DataFrame, editions: list[int]) -> DataFrame:
    """Return the null-safe full outer join of the editions on ``metro_name``.

    Each name is first padded with a placeholder row for every edition it is missing from. This
    turns the outer joins into inner joins, where skewed keys can be split on both sides.
    """
    keyed = checkpoint(
        entries.withColumn("name", F.struct("metro_name")).drop("metro_name")
    )
    missing_editions = F.array_except(F.lit(editions), F.collect_set("edition"))
    placeholders = keyed.groupBy("name").agg(missing_editions.alias("lacking"))
    placeholders = placeholders.select("name", F.explode("lacking").alias("edition"))
    padded = checkpoint(keyed.unionByName(placeholders, allowMissingColumns=True))

    def select_edition(edition: int) -> DataFrame:
        return padded.filter(f"edition = {edition}").selectExpr(
            "name",
            f"overall_rank as rank_{edition}",
            f"struct(grid_id, row_no) as row_{edition}",
        )

    merged = spread(select_edition(editions[0]), "name", f"row_{editions[0]}")
    for edition in editions[1:]:
        merged = skew_safe_join(
            merged, select_edition(edition), "name", many_to_many=True
        )
    return merged.select(
        "name.metro_name", *(f"rank_{edition}" for edition in editions)
    )


def _best_ranks(entries: DataFrame) -> DataFrame:
    """Pivot to one row per ranked metro name, with its minimum rank in each edition."""
    ranked = entries.filter("metro_name != '' and overall_rank is not null")
    columns = {f"rank_{edition}": edition for edition in EDITIONS}
    rank = F.col("overall_rank")
    return pivot(
        ranked,
        ["metro_name"],
        "edition",
        columns,
        lambda in_edition: F.min(F.when(in_edition, rank)),
    )


def _pair_edition_ranks(
    best_ranks: DataFrame, pairs: list[tuple[int, int]]
) -> DataFrame:
    """Unpivot to one row per metro name and edition pair, with its rank in both editions."""
    stack_args = ", ".join(f"{a}, {b}, rank_{a}, rank_{b}" for a, b in pairs)
    return best_ranks.selectExpr(
        "metro_name",
        f"stack({len(pairs)}, {stack_args}) as (edition_a, edition_b, rank_a, rank_b)",
    )


@job
def report_grid_cells(
    spark: SparkSession, input_dir: str, *, pages: PageRanges = RANKING_PAGES
) -> DataFrame:
    """Return every table cell on the ranking pages in long format, with its column header."""
    return grid_cells(read_table(spark, input_dir, "report_grids"), pages)


@job
def edition_ranks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pages: PageRanges = RANKING_PAGES,
) -> DataFrame:
    """Assemble each edition's ranking from the tables on its pages and write one CSV per edition.

    Args:
        pages: Each edition's first and last ranking page.
    """
    output = OutputFolder(spark, output_dir)
    entries = read_entries(spark, input_dir, pages)

    def write_edition(edition: int) -> None:
        ranking = entries.filter(f"edition = {edition}").orderBy("grid_id", "row_no")
        ranking = ranking.withColumnRenamed("overall_rank", f"rank_{edition}")
        output.write_csv(
            f"edition_ranks_{edition}", project(ranking, sheet_headings(ranking))
        )

    run_concurrently(spark, *(partial(write_edition, edition) for edition in pages))
    return entries


@job
def rank_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pages: PageRanges = RANKING_PAGES,
) -> DataFrame:
    """Write a wide table with one rank column per edition, joined on exact cleaned names.

    A name with duplicate entries in an edition gets one row per combination of its entries.
    """
    history = merge_editions(read_entries(spark, input_dir, pages), sorted(pages))
    report = project(history, sheet_headings(history))
    OutputFolder(spark, output_dir).write_csv("rank_history", report)
    return history


@job
def rank_movers(spark: SparkSession, input_dir: str, *, places: int = 25) -> DataFrame:
    """Return the metros with the largest rank gains and losses between consecutive editions."""
    rank_pairs = _pair_edition_ranks(
        _best_ranks(read_entries(spark, input_dir)), list(pairwise(EDITIONS))
    )
    rank_changes = rank_pairs.filter("rank_a != rank_b").selectExpr(
        "edition_b as edition",
        "if(rank_a > rank_b, 'up', 'down') as direction",
        "metro_name",
        "rank_a as previous_rank",
        "rank_b as overall_rank",
        "rank_a - rank_b as gain",
    )
    sort_order = [F.abs("gain").desc(), "metro_name"]
    top_movers = top_per_group(
        rank_changes, ["edition", "direction"], sort_order, places
    )
    return top_movers.select(
        "edition", "direction", "position", *rank_changes.columns[2:]
    )


@job
def edition_rank_agreement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the overlap, mean absolute rank change and Spearman correlation between editions."""
    pairs = list(combinations(EDITIONS, 2))
    keys = ["edition_a", "edition_b"]
    rank_pairs = checkpoint(
        _pair_edition_ranks(_best_ranks(read_entries(spark, input_dir)), pairs)
    )
    overlap = rank_pairs.groupBy(*keys).agg(
        F.expr("count(rank_a - rank_b) as shared"),
        F.expr("count_if(rank_a is not null and rank_b is null) as only_a"),
        F.expr("count_if(rank_a is null and rank_b is not null) as only_b"),
        F.expr("avg(abs(rank_a - rank_b)) as mean_abs_move"),
    )

    # Re-rank all groups with one global sort. This offsets each group's ranks by the row count of
    # the preceding groups, but a constant offset does not affect the correlation.
    unpivoted = rank_pairs.dropna().unpivot(
        ["metro_name", *keys], ["rank_a", "rank_b"], "side", "rank"
    )
    reranked = with_ranks(
        unpivoted, F.struct(*keys, "side", "rank"), "place", ties="mean"
    )
    reranked_pairs = reranked.groupBy("metro_name", *keys).agg(
        F.expr("max(if(side = 'rank_a', place, null)) as a"),
        F.expr("max(if(side = 'rank_b', place, null)) as b"),
    )
    spearman = F.try_divide(
        F.covar_samp("a", "b"), sample_stddev("a") * sample_stddev("b")
    )
    correlations = reranked_pairs.groupBy(*keys).agg(spearman.alias("spearman"))

    all_pairs = spark.sql(f"values {', '.join(map(str, pairs))}").toDF(*keys)
    metrics = all_pairs.join(overlap, keys, "left").join(correlations, keys, "left")
    return metrics.fillna(0, ["shared", "only_a", "only_b"])
