"""The two headline indicators: young-firm employment share and graduate share.

The panel is aggregated to one row per area and year before any join, so large metros do not cause
join skew.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogauge.catalog import job
from metrogauge.functions.codes import area_code, is_extract_file
from metrogauge.functions.labels import (
    BACHELORS,
    EDUCATION_LEVELS,
    FIRM_AGES,
    YOUNG_AGES,
    education_is,
    firm_age_is,
)
from metrogauge.functions.numbers import sample_stddev, deterministic_mean, total
from metrogauge.operators.ordering import top_per_group
from metrogauge.operators.reshape import project
from metrogauge.operators.staging import checkpoint
from metrogauge.operators.standardize import with_zscores
from metrogauge.operators.timeseries import carry_forward
from metrogauge.plans.areas.population import metro_sizes
from metrogauge.plans.workforce.cells import employment_by_age, with_young_share
from metrogauge.plans.workforce.national import intensity_trend, share_trend
from metrogauge.sources.outputs import OutputFolder
from metrogauge.sources.tables import InputFolder, read_table, read_trend

INDEX_KEY = ("cbsa_code", "vintage", "metro_size")


def read_extracts(inputs: InputFolder) -> DataFrame:
    """Read the workforce panel, excluding rows from working copies and backups."""
    return inputs.read("workforce_panel").filter(is_extract_file())


def _area_and_vintage() -> list[Column]:
    return [area_code().alias("cbsa_code"), F.col("year").alias("vintage")]


def area_shares(panel: DataFrame) -> DataFrame:
    """Compute the percentage of jobs in young firms per area and year as a ratio of yearly sums."""
    grouped = panel.filter(firm_age_is(*FIRM_AGES)).groupBy(*_area_and_vintage())
    return with_young_share(grouped.agg(*employment_by_age()))


def area_indicators(panel: DataFrame) -> DataFrame:
    """Compute both indicators and the ``has_levels`` flag per area and year in a single pass.

    The graduate share ``yf_k_int`` is a mean of quarterly ratios that pools all known firm ages.
    """
    is_education_level = education_is(*EDUCATION_LEVELS)
    graduate_share = F.try_divide(
        total("emp", education_is(BACHELORS)), total("emp", is_education_level)
    )
    quarters = (
        panel.filter(firm_age_is(*FIRM_AGES))
        .groupBy(*_area_and_vintage(), "quarter")
        .agg(
            *employment_by_age(),
            graduate_share.alias("graduates"),
            F.bool_or(is_education_level).alias("levels"),
        )
    )
    yearly = quarters.groupBy("cbsa_code", "vintage").agg(
        F.sum("young_emp").alias("young_emp"),
        F.sum("all_emp").alias("all_emp"),
        (deterministic_mean("graduates") * 100).alias("yf_k_int"),
        F.bool_or("levels").alias("has_levels"),
    )
    return with_young_share(yearly)


def area_intensities(panel: DataFrame, young_only: bool = False) -> DataFrame:
    """Compute the percentage of jobs held by graduates per area and year.

    The published index sums the all-ages rows and the young age bands, so it covers all firms
    and double counts young ones. ``young_only`` restricts the calculation to young firms.
    """
    education_rows = panel.filter(education_is(*EDUCATION_LEVELS))
    if young_only:
        education_rows = education_rows.filter(firm_age_is(*YOUNG_AGES))
    return area_indicators(education_rows).select("cbsa_code", "vintage", "yf_k_int")


def filter_to_metros(
    areas: DataFrame, population: DataFrame, *value_cols: str
) -> DataFrame:
    """Filter to metro areas, returning each row once per size class in the population table."""
    return areas.join(metro_sizes(population), "cbsa_code").select(
        *INDEX_KEY, *value_cols
    )


@dataclass(frozen=True)
class IndexSpec:
    """Specification for building a published index from an indicator.

    Attributes:
        value: The indicator's column name.
        report: The name of the CSV report, in which the column is renamed to ``heading``.
        trend_of: Derives the carry-forward trend from the national panel.
    """

    value: str
    report: str
    heading: str
    trend_of: Callable[[DataFrame], DataFrame]

    def carry(self, metros: DataFrame, trend: DataFrame) -> DataFrame:
        """Carry the value forward using the published index's method.

        Small metros are unchanged. For the others, growth is compounded from the vintage year
        (inclusive) and the result is truncated to a whole percent.
        """
        is_small = F.col("metro_size") == "SMALL"
        return carry_forward(
            metros, trend, self.value, "vintage", exempt=is_small
        ).drop("carried_to")

    def score(
        self, areas: DataFrame, population: DataFrame, trend: DataFrame
    ) -> DataFrame:
        """Filter ``areas`` to metros, carry the value forward and add its ``zscore``."""
        metros = filter_to_metros(areas, population, self.value)
        return with_zscores(self.carry(metros, trend), {"zscore": self.value})

    def score_with_inputs(
        self, areas: DataFrame, inputs: InputFolder, trend_file: str | None = None
    ) -> DataFrame:
        """Run :meth:`score` using ``inputs``; ``trend_file`` overrides the national trend."""
        if trend_file:
            trend = read_trend(inputs.spark, trend_file)
        else:
            trend = self.trend_of(inputs.read("national_panel"))
        return self.score(areas, inputs.read("area_population"), trend)

    def write(
        self, output: OutputFolder, scored: DataFrame, zscore_col: str = "zscore"
    ) -> None:
        """Write the report, ordered by area and vintage."""
        metro_headings = {"cbsa_code": "CBSACode", "metro_size": "MetroSize"}
        headings = {**metro_headings, self.value: self.heading, zscore_col: "zscore"}
        output.write_csv(self.report, project(scored.orderBy(*INDEX_KEY), headings))

    def publish(
        self,
        areas: DataFrame,
        inputs: InputFolder,
        output: OutputFolder,
        trend_file: str | None = None,
    ) -> DataFrame:
        """Score ``areas``, write the report and return the scores."""
        scored = self.score_with_inputs(areas, inputs, trend_file)
        self.write(output, scored)
        inputs.report_rejected(output, self.report)
        return scored


SHARE_INDEX = IndexSpec(
    "yf_emp_share", "young_firm_share_index", "YF_Emp_Share", share_trend
)
INTENSITY_INDEX = IndexSpec(
    "yf_k_int", "knowledge_intensity_index", "YF_K_INT", intensity_trend
)


@job
def young_firm_share_index(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    trend_file: str | None = None,
) -> DataFrame:
    """Score every metro by its share of jobs in firms up to five years old, and write the report.

    Reporting lag varies by state, so older shares are first carried forward using the national
    trend, or the ``year`` and ``trend`` columns of the CSV ``trend_file``.
    """
    inputs = InputFolder(spark, input_dir)
    areas = area_shares(read_extracts(inputs))
    return SHARE_INDEX.publish(
        areas, inputs, OutputFolder(spark, output_dir), trend_file
    )


@job
def knowledge_intensity_index(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    trend_file: str | None = None,
) -> DataFrame:
    """Score every metro by its share of jobs held by graduates, and write the report.

    Older shares are carried forward as in :func:`young_firm_share_index`.
    """
    inputs = InputFolder(spark, input_dir)
    areas = area_intensities(read_extracts(inputs))
    return INTENSITY_INDEX.publish(
        areas, inputs, OutputFolder(spark, output_dir), trend_file
    )


@job
def young_only_knowledge_intensity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score the graduate share of young firms only, excluding the all-ages rows."""
    inputs = InputFolder(spark, input_dir)
    areas = area_intensities(read_extracts(inputs), young_only=True)
    return INTENSITY_INDEX.score_with_inputs(areas, inputs)


@job
def young_firm_share(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the unadjusted young-firm share per metro and year."""
    areas = area_shares(read_extracts(InputFolder(spark, input_dir)))
    return filter_to_metros(
        areas, read_table(spark, input_dir, "area_population"), SHARE_INDEX.value
    )


@job
def knowledge_intensity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the unadjusted graduate share per metro and year."""
    areas = area_intensities(read_extracts(InputFolder(spark, input_dir)))
    return filter_to_metros(
        areas, read_table(spark, input_dir, "area_population"), INTENSITY_INDEX.value
    )


@job
def share_carried_unrounded(spark: SparkSession, input_dir: str) -> DataFrame:
    """Carry young-firm shares forward without the published index's special rules.

    All size classes are adjusted, growth starts after the vintage year, and nothing is truncated.
    """
    observed = young_firm_share(spark, input_dir).selectExpr(
        *INDEX_KEY, "yf_emp_share as observed_share", "yf_emp_share as carried_share"
    )
    trend = share_trend(read_table(spark, input_dir, "national_panel"))
    carried = carry_forward(
        observed, trend, "carried_share", "vintage", include_start=False, whole=False
    )
    return with_zscores(carried, {"zscore": "carried_share"})


@job
def index_method_bias(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure the bias of the published carry-forward method by size class and vintage.

    A metro's shift is its z-score in :func:`young_firm_share_index` minus its z-score in
    :func:`share_carried_unrounded`, which isolates the effect of the method.
    """
    trend = share_trend(read_table(spark, input_dir, "national_panel"))
    shares = young_firm_share(spark, input_dir).withColumn(
        "plain", F.col(SHARE_INDEX.value)
    )
    shares = carry_forward(
        shares, trend, "plain", "vintage", include_start=False, whole=False
    )
    scored = with_zscores(
        SHARE_INDEX.carry(shares, trend),
        {"index_z": SHARE_INDEX.value, "plain_z": "plain"},
    )
    return scored.groupBy("vintage", "metro_size").agg(
        F.expr("count(plain) as metros"),
        F.expr("avg(index_z - plain_z) as mean_shift"),
        F.expr("max(abs(index_z - plain_z)) as largest_shift"),
    )


@job
def top_metros_by_size(
    spark: SparkSession, input_dir: str, *, places: int = 10
) -> DataFrame:
    """Return the top metros by young-firm share per year and size class, with in-class z-scores."""
    group_keys = ["vintage", "metro_size"]
    shares = checkpoint(
        young_firm_share(spark, input_dir).filter("yf_emp_share is not null")
    )
    class_stats = shares.groupBy(*group_keys).agg(
        F.avg("yf_emp_share").alias("mean"),
        sample_stddev("yf_emp_share").alias("spread"),
    )
    top_metros = top_per_group(
        shares, group_keys, [F.desc("yf_emp_share"), "cbsa_code"], places
    )
    return top_metros.join(class_stats, group_keys).selectExpr(
        *group_keys,
        "position",
        "cbsa_code",
        "yf_emp_share",
        "try_divide(yf_emp_share - mean, spread) as class_zscore",
    )
