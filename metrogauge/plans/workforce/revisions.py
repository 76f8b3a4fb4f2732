"""Ingest new and revised workforce data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrogauge.catalog import job
from metrogauge.functions.codes import area_code, has_state, state_code
from metrogauge.functions.labels import FIRM_AGES, firm_age_is
from metrogauge.functions.numbers import or_zero, percent, total
from metrogauge.functions.periods import QUARTERS, after_utc_year, utc_year
from metrogauge.operators.blocks import apply_by_block
from metrogauge.operators.changes import detect_changes, upsert, build_version_history
from metrogauge.operators.ordering import last_per_key
from metrogauge.operators.skew import apply_by_key_size, skew_safe_join
from metrogauge.operators.staging import checkpoint, run_concurrently, stage_to_parquet
from metrogauge.plans.workforce.cells import (
    CELL_KEY,
    CELL_BLOCK,
    EXTRACT_COLUMNS,
    RELEASE_ORDER,
    employment_by_age,
    filter_with_pushdown,
    with_young_share,
)
from metrogauge.plans.workforce.store import (
    WorkforceStore,
    latest_delivered_cells,
    row_checksum,
)
from metrogauge.sources.deliveries import read_extract_lines
from metrogauge.sources.outputs import OutputFolder
from metrogauge.sources.tables import read_table
from metrogauge.sources.versioned import VersionedTable

_AREA_YEAR = ("cbsa_code", "year")


def share_table(output: OutputFolder) -> VersionedTable:
    """Return the table maintained by :func:`share_incremental_refresh`, one version per run."""
    schema = (
        "run_year int, cbsa_code string, year int, young_emp bigint, all_emp bigint,"
        " yf_emp_share double, input_digest string"
    )
    return VersionedTable(
        output, "area_shares", schema, _AREA_YEAR, snapshot_every=None
    )


def load_extracts(input_dir: str, output: OutputFolder) -> DataFrame:
    """Write the delivered extract lines, quarantine invalid ones, and return the accepted lines."""
    lines = read_extract_lines(output.spark, input_dir)
    return output.write_screened("extract_rows", lines, F.isnotnull("reason"))[0]


@job
def extract_folder_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a delivery of CSV extracts into one typed table.

    Column order may vary between files. Working copies and backups are skipped, and invalid
    lines are quarantined with their file, line number and rejection reason.
    """
    accepted = load_extracts(input_dir, OutputFolder(spark, output_dir))
    return accepted.select("file_id", "line_no", *EXTRACT_COLUMNS)


@job
def panel_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered extracts into the workforce store and return each cell with its ``action``.

    The store is synced with the panel first. Merges write only changed rows, so they are idempotent
    and an interruption loses no data. A delivered value can only be overwritten by a file that
    landed at the same time or later.
    """
    output = OutputFolder(spark, output_dir)
    store = WorkforceStore(output)
    _, delivery = run_concurrently(
        spark,
        lambda: store.take_panel(read_table(spark, input_dir, "workforce_panel")),
        lambda: latest_delivered_cells(load_extracts(input_dir, output)),
    )
    existing = store.read()
    changes = stage_to_parquet(
        detect_changes(
            existing, store.take_delivery(delivery), CELL_KEY, "emp", CELL_BLOCK
        )
    )
    return upsert(
        existing.withColumn("action", F.lit("unchanged")), changes, CELL_KEY, CELL_BLOCK
    )


@job
def panel_revision_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the history of each cell's values with their validity intervals (SCD Type 2)."""
    panel = read_table(spark, input_dir, "workforce_panel")
    history = build_version_history(panel, CELL_KEY, *RELEASE_ORDER, "emp")
    return OutputFolder(spark, output_dir).write_table(
        "panel_revision_history", history
    )


@job
def first_release_accuracy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure first-release lag and the size of later revisions, per state and year.

    Use this to decide whether to trust a new vintage or wait for revisions. ``days_to_release`` is
    measured from the end of a cell's quarter. ``revision_pct`` is the total absolute change as a
    percentage of the initial values, over cells whose first and latest values are both non-null.
    """
    release = F.struct(*RELEASE_ORDER, "emp")
    release_aggs = F.min(release).alias("earliest"), F.max(release).alias("latest")
    panel = read_table(spark, input_dir, "workforce_panel")
    valid_rows = panel.filter(has_state() & F.col("quarter").isin(*QUARTERS))
    cells = apply_by_block(
        valid_rows, CELL_BLOCK, lambda df: df.groupBy(*CELL_KEY).agg(*release_aggs)
    )
    quarter_end = "unix_date(add_months(make_date(year, 1, 1), 3 * quarter))"
    abs_change = F.expr("abs(latest.emp - earliest.emp)")
    return cells.groupBy(state_code().alias("state"), "year").agg(
        F.expr("count(*) as cells"),
        F.expr("count_if(not earliest.emp <=> latest.emp) as revised_cells"),
        F.expr(
            f"avg(unix_seconds(earliest.released_at) / 86400 - {quarter_end}) days_to_release"
        ),
        percent(F.sum(abs_change), total("earliest.emp", abs_change.isNotNull())).alias(
            "revision_pct"
        ),
    )


def shares_by_run(df: DataFrame) -> DataFrame:
    """Compute the share per area and year as of each ``run_year`` in which it received rows.

    Each release contributes a delta: its value minus the cell's previous value. Running totals of
    these deltas give the state after every run with a single shuffle of the input rows.
    """

    def compute_deltas(releases: DataFrame) -> DataFrame:
        release_window = Window.partitionBy(*CELL_KEY).orderBy(*RELEASE_ORDER)
        delta = or_zero("emp") - or_zero(F.lag("emp").over(release_window))
        return releases.select(
            *_AREA_YEAR, "run_year", "firmage_label", delta.alias("change")
        )

    def compute_hot_key_deltas(releases: DataFrame) -> DataFrame:
        keys = [*CELL_KEY, "cbsa_code", "run_year"]
        return compute_deltas(last_per_key(releases, keys, RELEASE_ORDER, ["emp"]))

    run_deltas = (
        apply_by_key_size(df, CELL_KEY, compute_deltas, compute_hot_key_deltas)
        .groupBy("run_year", *_AREA_YEAR)
        .agg(*employment_by_age("change"))
    )
    cumulative_window = Window.partitionBy(*_AREA_YEAR).orderBy("run_year")
    totals = {
        name: F.sum(name).over(cumulative_window) for name in ("young_emp", "all_emp")
    }
    return with_young_share(run_deltas.withColumns(totals))


def _input_digests(df: DataFrame) -> dict[int, str]:
    """Return the cumulative row count and checksum of all releases through each run year."""
    run_stats = df.groupBy("run_year").agg(F.count("*"), F.bit_xor(row_checksum()))
    digests, row_count, checksum = {}, 0, 0
    for run_year, run_row_count, run_checksum in sorted(run_stats.collect()):
        row_count = row_count + run_row_count
        checksum = checksum ^ run_checksum
        digests[run_year] = f"{row_count}:{checksum}"
    return digests


@job
def share_incremental_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    through_year: int | None = None,
) -> DataFrame:
    """Incrementally refresh the stored young-firm shares, with one run per release year.

    Runs are upserted oldest first, each with a digest of its input rows. A restart skips completed
    runs whose digest still matches. Starting at the first run that is new or has inserted, updated
    or deleted input rows, it recomputes the affected areas and years.
    Returns the rows written by all runs, which always match the result of a full refresh.

    Args:
        through_year: The last release year to process (inclusive).
    """
    table = share_table(OutputFolder(spark, output_dir))
    panel = read_table(spark, input_dir, "workforce_panel").filter(
        firm_age_is(*FIRM_AGES)
    )
    releases = panel.withColumns(
        {"run_year": utc_year("released_at"), "cbsa_code": area_code()}
    )
    if through_year is not None:
        releases = releases.filter(~after_utc_year("released_at", through_year))

    current_digests = _input_digests(releases)
    stored_digests = dict(
        table.history().select("run_year", "input_digest").distinct().collect()
    )
    pending_runs = sorted(
        run
        for run in current_digests | stored_digests
        if current_digests.get(run) != stored_digests.get(run)
        and (through_year is None or run <= through_year)
    )
    if pending_runs:
        if stored_digests:
            pending_releases = releases.filter(
                after_utc_year("released_at", pending_runs[0] - 1)
            )
            affected_keys = checkpoint(pending_releases.select(*_AREA_YEAR).distinct())
            releases = filter_with_pushdown(releases, affected_keys.select("year"))
            releases = skew_safe_join(releases, affected_keys, _AREA_YEAR, "left_semi")
        shares = checkpoint(
            shares_by_run(releases).filter(f"run_year >= {pending_runs[0]}")
        )
        for run in pending_runs:
            digest = F.lit(current_digests.get(run)).cast("string")
            table.commit(
                run,
                shares.filter(f"run_year = {run}").withColumn("input_digest", digest),
            )
    return table.history().drop("version", "input_digest")
