"""Data quality checks and profiling for the workforce panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogauge.catalog import job
from metrogauge.functions.codes import has_state, state_code
from metrogauge.functions.labels import (
    ALL_EDUCATION,
    EDUCATION_LEVELS,
    EDUCATIONS,
    FIRM_AGES,
    education_is,
    firm_age_is,
    has_known_labels,
)
from metrogauge.functions.numbers import matches, percent, total
from metrogauge.functions.periods import QUARTERS
from metrogauge.operators.blocks import apply_by_block
from metrogauge.operators.changes import with_duplicate_flag
from metrogauge.plans.workforce.cells import CELL_KEY, CELL_BLOCK, RELEASE_ORDER
from metrogauge.sources.outputs import OutputFolder
from metrogauge.sources.tables import read_table

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of each quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000

# HLL sketches with 2 ** 14 registers use at most 16 kB and have a standard error of 0.8%.
_SKETCH_BITS = 14


def with_rule_violations(panel: DataFrame) -> DataFrame:
    """Add a ``reasons`` array listing the validation rules each row fails (empty if valid).

    A null ``emp`` is a suppressed value and is valid. Revisions are not flagged as duplicates
    because their ``emp`` differs.
    """
    rules = {
        "bad_geography": matches("geography", "[0-9]{2}[0-9A-Z]{5}"),
        "bad_quarter": F.col("quarter").isin(*QUARTERS),
        "unknown_firm_age": firm_age_is(*FIRM_AGES),
        "unknown_education": education_is(*EDUCATIONS),
        "negative_emp": F.expr("emp is null or emp >= 0"),
        "repeat": ~F.col("_repeat"),
    }
    violations = F.concat_ws(
        " ",
        *(
            F.when(is_valid, None).otherwise(reason)
            for reason, is_valid in rules.items()
        ),
    )
    flagged = with_duplicate_flag(panel, [*CELL_KEY, "emp"], "row_id", "_repeat")
    return flagged.withColumn("_broken", violations).selectExpr(
        *panel.columns, "if(_broken = '', array(), split(_broken, ' ')) as reasons"
    )


@job
def panel_validation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the panel into valid and quarantine tables, and return each invalid row's reasons."""
    validated = with_rule_violations(read_table(spark, input_dir, "workforce_panel"))
    output = OutputFolder(spark, output_dir)
    is_invalid = F.size("reasons") > 0
    _, invalid_rows = output.write_screened(
        "validated_panel", validated, is_invalid, direct=True
    )
    return invalid_rows.select("row_id", "file_name", "reasons")


@job
def education_total_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile all-education totals with the sum of their levels, per geography and year.

    A positive gap is expected because not every worker has an education level. Levels that sum to
    more than the total indicate a faulty release.
    """
    panel = read_table(spark, input_dir, "workforce_panel").filter(
        firm_age_is(*FIRM_AGES)
    )
    release_order = F.struct(*RELEASE_ORDER)
    latest_emp = {
        label: F.max_by("emp", F.when(education_is(label), release_order))
        for label in EDUCATIONS
    }
    gap = latest_emp[ALL_EDUCATION] - sum(
        latest_emp[label] for label in EDUCATION_LEVELS
    )

    def aggregate_gaps(df: DataFrame) -> DataFrame:
        return df.groupBy(
            "geography", "industry", "year", "quarter", "firmage_label"
        ).agg(latest_emp[ALL_EDUCATION].alias("published"), gap.alias("gap"))

    by_geography_year = apply_by_block(panel, CELL_BLOCK, aggregate_gaps).groupBy(
        "geography", "year"
    )
    return by_geography_year.agg(
        F.expr("count(*) as all_groups"),
        F.expr("count(gap) as complete_groups"),
        F.expr("count_if(gap < 0) as groups_over_total"),
        total("gap").alias("gap_emp"),
        percent(F.sum("gap"), total("published", F.isnotnull("gap"))).alias("gap_pct"),
    )


@job
def approx_employment_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate employment quantiles per year, firm age and education, for outlier thresholds."""
    keys = ["year", "firmage_label", "education_label"]
    panel = read_table(spark, input_dir, "workforce_panel")
    employment = panel.filter(has_known_labels() & F.isnotnull("emp"))
    quantiles = employment.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.percentile_approx("emp", list(_QUANTILES.values()), _QUANTILE_ACCURACY).alias(
            "cuts"
        ),
    )
    quantile_exprs = (f"cuts[{i}] as {name}" for i, name in enumerate(_QUANTILES))
    return quantiles.selectExpr(*keys, "n", *quantile_exprs)


@job
def approx_panel_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct counts of geographies, series and cells per state and year, with totals.

    A single scan builds HyperLogLog sketches, which are rolled up into state totals (null ``year``)
    and a grand total (null ``state`` too). Row order and duplicates do not affect the estimates.
    """
    key_hashes = {
        "geographies": F.xxhash64("geography"),
        "series": F.xxhash64("geography", "industry"),
        # xxhash64 skips nulls, so add a flag to distinguish which of the two labels is null.
        "cells": F.xxhash64(*CELL_KEY, F.isnull("firmage_label")),
    }
    panel = read_table(spark, input_dir, "workforce_panel").filter(has_state())
    sketches = panel.groupBy(state_code().alias("state"), "year").agg(
        F.count("*").alias("row_count"),
        *(
            F.hll_sketch_agg(key, _SKETCH_BITS).alias(name)
            for name, key in key_hashes.items()
        ),
    )
    merged = sketches.rollup("state", "year").agg(
        F.sum("row_count").alias("row_count"),
        *(F.hll_union_agg(name).alias(name) for name in key_hashes),
    )
    # An unmerged sketch's estimate depends on update order; a self-union removes that dependency.
    estimates = {
        name: F.hll_sketch_estimate(F.hll_union(name, name)) for name in key_hashes
    }
    return merged.withColumns(estimates)
