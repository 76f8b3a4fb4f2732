"""Publish the five standard reports in one run."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from metrogauge.catalog import job
from metrogauge.operators.staging import checkpoint, run_concurrently
from metrogauge.plans.areas.gdp import metro_gdp_report
from metrogauge.plans.counties.reports import write_employment_report, write_wage_report
from metrogauge.plans.workforce.indicators import (
    INTENSITY_INDEX,
    SHARE_INDEX,
    area_indicators,
    read_extracts,
)
from metrogauge.sources.outputs import OutputFolder
from metrogauge.sources.responses import read_series
from metrogauge.sources.tables import InputFolder

log = logging.getLogger(__name__)


@job
def run_all_reports(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the GDP, employment, wage and both workforce reports, and return their statuses.

    The three sources are processed concurrently, and each is read once. A failed report is logged
    and marked as failed without stopping the others. Row counts come from the written files.
    """
    inputs = InputFolder(spark, input_dir)
    output = OutputFolder(spark, output_dir)
    get_responses = cache(lambda: checkpoint(read_series(spark, input_dir)))
    get_indicators = cache(lambda: checkpoint(area_indicators(read_extracts(inputs))))
    reports_by_source = [
        {"metro_gdp_report": lambda: metro_gdp_report(spark, input_dir, output.path)},
        {
            "county_employment_report": lambda: write_employment_report(
                get_responses(), input_dir, output
            ),
            "county_wage_report": lambda: write_wage_report(
                get_responses(), input_dir, output
            ),
        },
        {
            SHARE_INDEX.report: lambda: SHARE_INDEX.publish(
                get_indicators(), inputs, output
            ),
            INTENSITY_INDEX.report: lambda: INTENSITY_INDEX.publish(
                get_indicators().filter("has_levels"), inputs, output
            ),
        },
    ]

    def run_report(name: str, write: Callable[[], object]) -> dict:
        try:
            write()
            return {
                "report": name,
                "status": "ok",
                "row_count": output.read_csv(name).count(),
            }
        except Exception:
            log.exception("%s failed", name)
            return {"report": name, "status": "failed", "row_count": None}

    def run_reports(reports: dict[str, Callable[[], object]]) -> list[dict]:
        return [run_report(*report) for report in reports.items()]

    results = run_concurrently(
        spark, *(partial(run_reports, reports) for reports in reports_by_source)
    )
    summary = pa.Table.from_pylist(
        [result for source_results in results for result in source_results]
    )
    numbered = summary.add_column(1, "position", pa.array(range(1, len(summary) + 1)))
    schema = "report string, position int, status string, row_count bigint"
    return spark.createDataFrame(numbered, schema)
