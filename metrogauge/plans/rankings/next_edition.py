"""The next edition's report, comparing new ranks with previously published ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogauge.catalog import job
from metrogauge.functions.codes import size_class
from metrogauge.functions.similarity import Scorer
from metrogauge.operators.ordering import with_ranks
from metrogauge.operators.reshape import pivot, pivot_strict
from metrogauge.operators.staging import checkpoint, run_concurrently
from metrogauge.plans.areas.population import METRO, filter_by_area_type
from metrogauge.plans.areas.scorecard import build_scorecard
from metrogauge.plans.rankings.editions import read_entries
from metrogauge.plans.rankings.matching import with_area_codes
from metrogauge.sources.outputs import OutputFolder
from metrogauge.sources.tables import EDITIONS, InputFolder

_RANK_COLUMN_EDITIONS = {f"rank_{edition}": edition for edition in EDITIONS}


def published_ranks(matched_entries: DataFrame) -> DataFrame:
    """Pivot to one rank per area and edition, preferring the top match score, then best rank."""
    sort_key = F.struct(-F.col("score"), "overall_rank")

    def best_match_rank(in_edition: Column) -> Column:
        return F.min_by("overall_rank", F.when(in_edition, sort_key))

    return pivot(
        matched_entries,
        ["cbsa_code"],
        "edition",
        _RANK_COLUMN_EDITIONS,
        best_match_rank,
    )


def _get_metro_attributes(population: DataFrame) -> DataFrame:
    """Return each metro's name and population from its largest estimate, breaking ties by name."""
    top_row = F.expr(
        "min(struct(population is null, ~population, name is null, name, population))"
    )
    metros = (
        filter_by_area_type(population, METRO)
        .groupBy("cbsa_code")
        .agg(top_row.alias("chosen"))
    )
    return metros.selectExpr(
        "cbsa_code", "chosen.name as metro_name", "chosen.population"
    )


def build_edition_table(
    scorecard: DataFrame, population: DataFrame, previous_ranks: DataFrame
) -> DataFrame:
    """Add each scored metro's name, size class, ``size_rank``, previous ranks and ``gain``.

    ``gain`` is the change in position among metros ranked both now and in the latest edition, so
    a metro does not rise just because others dropped out. All three rankings share a single sort.
    """
    metros = checkpoint(
        scorecard.select("cbsa_code", "score", "overall_rank")
        .join(_get_metro_attributes(population), "cbsa_code", "left")
        .join(previous_ranks, "cbsa_code", "left")
        .withColumn("metro_size", size_class("population")),
        measured=False,
    )
    latest_rank_col = f"rank_{EDITIONS[-1]}"
    unpivoted = metros.filter("overall_rank is not null").selectExpr(
        "cbsa_code",
        f"""stack(3, 'size_rank', metro_size, overall_rank,
                     'place_then', '', bigint({latest_rank_col}),
                     'place_now', '', if({latest_rank_col} is null, null, overall_rank)
            ) as (contest, field, rank)""",
    )
    ranked = with_ranks(unpivoted, F.col("rank"), "place", within=["contest", "field"])
    pivot_columns = {name: name for name in ("size_rank", "place_then", "place_now")}
    positions = pivot_strict(ranked, ["cbsa_code"], "contest", pivot_columns, "place")
    return metros.join(positions, "cbsa_code", "left").selectExpr(
        *(
            "cbsa_code",
            "metro_name",
            "metro_size",
            "score",
            "overall_rank",
            "size_rank",
        ),
        *_RANK_COLUMN_EDITIONS,
        "place_then - place_now as gain",
    )


@job
def next_edition_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    threshold: int = 90,
    scorer: Scorer | str = "weighted",
) -> DataFrame:
    """Write the next edition's table, with each metro's new and previously published ranks.

    New ranks come from the scorecard. Published ranks come from the editions' page tables, whose
    names are fuzzy matched to area codes within each state. The report is sorted by overall rank,
    with metros that are missing an indicator last.
    """
    inputs = InputFolder(spark, input_dir)
    population = inputs.read("area_population")

    def load_previous_ranks() -> DataFrame:
        entries = read_entries(spark, input_dir).filter("overall_rank is not null")
        entries = checkpoint(entries.select("edition", "metro_name", "overall_rank"))
        return checkpoint(
            published_ranks(with_area_codes(entries, population, threshold, scorer))
        )

    scorecard, previous_ranks = run_concurrently(
        spark, lambda: build_scorecard(inputs), load_previous_ranks
    )
    table = checkpoint(
        build_edition_table(scorecard, population, previous_ranks), measured=False
    )
    report = table.orderBy(F.asc_nulls_last("overall_rank"), "cbsa_code")
    OutputFolder(spark, output_dir).write_csv("next_edition_report", report)
    return table
