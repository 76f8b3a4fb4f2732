"""Track changes to published indicators across runs as new releases and deliveries arrive."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogauge.catalog import job
from metrogauge.operators.staging import run_concurrently
from metrogauge.plans.areas.population import delivered_estimates, load_areas
from metrogauge.plans.workforce.refresh import merge_and_publish
from metrogauge.plans.workforce.revisions import load_extracts
from metrogauge.plans.workforce.store import WorkforceStore
from metrogauge.sources.outputs import OutputFolder
from metrogauge.sources.tables import InputFolder
from metrogauge.sources.versioned import VersionedTable

CUT_OFFS = ("2024-01-01", "2024-10-08", None)

_KEY = ["cbsa_code", "vintage"]
_INDICATORS = ("yf_emp_share", "yf_k_int")
# Indicator changes within this absolute tolerance do not count as revisions.
_TOLERANCE = 0.000001


def restatement_history(output: OutputFolder) -> VersionedTable:
    """Return the history table for :func:`indicator_restatements`, with one version per run."""
    schema = (
        "run_no int, cbsa_code string, vintage int, metro_size string, yf_emp_share double,"
        " share_z double, yf_k_int double, intensity_z double, action string, cut_off string"
    )
    return VersionedTable(
        output, "indicator_restatements", schema, _KEY, snapshot_every=None
    )


def restated(scores: DataFrame, previous_scores: DataFrame) -> DataFrame:
    """Full outer join current and previous scores by area and vintage, adding a change ``action``.

    Z-scores shift whenever any metro changes, so a z-score change alone is not a revision.
    """
    baseline = previous_scores.select(
        *_KEY, F.struct("metro_size", *_INDICATORS).alias("before")
    )
    indicator_changed = " or ".join(
        f"coalesce(abs({name} - before.{name}) > {_TOLERANCE}, not {name} <=> before.{name})"
        for name in _INDICATORS
    )
    action = f"""case when before is null then 'added'
                      when metro_size is null then 'removed'
                      when metro_size != before.metro_size or {indicator_changed} then 'revised'
                      else 'unchanged' end"""
    return (
        scores.join(baseline, _KEY, "full")
        .withColumn("action", F.expr(action))
        .drop("before")
    )


def _parse_cut_offs(cut_offs: Sequence[str | datetime | None]) -> list[datetime | None]:
    parsed = (cut_off and datetime.fromisoformat(str(cut_off)) for cut_off in cut_offs)
    tz_aware = (ts and ts.replace(tzinfo=ts.tzinfo or timezone.utc) for ts in parsed)
    utc_cut_offs = [ts and ts.astimezone(timezone.utc) for ts in tz_aware]
    if any(curr and (not prev or curr < prev) for prev, curr in pairwise(utc_cut_offs)):
        raise ValueError("a run cannot see less than the run before it")
    return utc_cut_offs


def _before(df: DataFrame, timestamp_col: str, cut_off: datetime | None) -> DataFrame:
    return df.filter(F.col(timestamp_col) < cut_off) if cut_off else df


def _get_pending_runs(
    output: OutputFolder, cut_offs: list[datetime | None]
) -> dict[int, datetime | None]:
    """Return unfinished runs and any final run without a cut-off; raise if the store is ahead."""
    history = restatement_history(output)
    runs = dict(enumerate(cut_offs, 1))
    last_completed = history.last_version() or 0
    for run_no, stored_cut_off in (
        history.history().select("run_no", "cut_off").distinct().collect()
    ):
        if run_no in runs and stored_cut_off != (
            runs[run_no] and runs[run_no].isoformat()
        ):
            raise ValueError(
                f"run {run_no} has already been made, with the cut-off {stored_cut_off}"
            )
    if last_completed == len(runs) and None in cut_offs:
        last_completed -= 1
    pending_runs = {
        run_no: cut_off for run_no, cut_off in runs.items() if run_no > last_completed
    }
    if earliest := next(iter(pending_runs.values()), None):
        for layer in WorkforceStore(output).delivered, delivered_estimates(output):
            if not layer.history().filter(F.col("landed_at") >= earliest).isEmpty():
                raise ValueError(
                    f"{output.path} already holds deliveries from after {earliest}"
                )
    return pending_runs


@job
def indicator_restatements(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    cut_offs: Sequence[str | datetime | None] = CUT_OFFS,
) -> DataFrame:
    """Score both indicators at each cut-off using one store, and record each run's restatements.

    Each run incrementally merges the panel rows and files from before its cut-off into the stored
    tables, scores them and overwrites both reports. Its rows are labeled ``added``, ``revised``,
    ``removed`` or ``unchanged`` and appended to a history table, which is returned.

    Completed runs are skipped, so a restart resumes and additional cut-offs append new runs. Only
    a final run without a cut-off is rerun, replacing its previous rows.

    Args:
        cut_offs: One timestamp per run, in UTC unless a time zone is given. None includes all data.
    """
    inputs = InputFolder(spark, input_dir)
    output = OutputFolder(spark, output_dir)
    history = restatement_history(output)
    if pending_runs := _get_pending_runs(output, _parse_cut_offs(cut_offs)):
        lines, areas = run_concurrently(
            spark,
            lambda: load_extracts(input_dir, output),
            lambda: load_areas(input_dir, output),
        )
        final_panel = _before(
            inputs.read("workforce_panel"),
            "released_at",
            pending_runs[max(pending_runs)],
        )
        bucket_stats = WorkforceStore(output).tally(final_panel, pending_runs.values())
        for run_no, cut_off in pending_runs.items():
            panel = _before(inputs.read("workforce_panel"), "released_at", cut_off)
            landed = (_before(df, "landed_at", cut_off) for df in (lines, areas))
            run_stats = _before(bucket_stats, "released_at", cut_off)
            scores, _ = merge_and_publish(panel, *landed, inputs, output, run_stats)
            previous_scores = history.history().filter(
                f"run_no = {run_no - 1} and action != 'removed'"
            )
            cut_off_col = F.lit(cut_off and cut_off.isoformat()).cast("string")
            run_metadata = {"run_no": F.lit(run_no), "cut_off": cut_off_col}
            history.commit(
                run_no, restated(scores, previous_scores).withColumns(run_metadata)
            )
    return history.history().drop("version", "cut_off")
