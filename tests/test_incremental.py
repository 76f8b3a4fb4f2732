"""Test incremental updates to persisted tables across reruns, failures and restarts."""

from __future__ import annotations

import os
from contextlib import contextmanager
from random import Random

import pyarrow.parquet as pq
import pytest

from metrogauge.catalog import jobs
from metrogauge.plans.workforce.revisions import (
    panel_upsert,
    share_incremental_refresh,
    share_table,
)
from metrogauge.plans.workforce.store import WorkforceStore
from metrogauge.sources.outputs import OutputFolder
from metrogauge.sources.versioned import VersionedTable
from metrogauge.streaming.runner import create_stateful_session
from tests.comparing import assert_matches_sql
from tests.tables import create_df, read_input, collect_sorted_rows, write_tables

STREAM_INPUTS = {
    "stream_panel_upsert": ["workforce_panel"],
    "stream_young_firm_share": ["workforce_panel"],
    "stream_year_completion": ["workforce_panel"],
    "stream_extract_ingest": ["landed_files"],
    "stream_county_annual_employment": ["series_responses"],
    "stream_fetch_health": ["series_responses", "regional_responses"],
}

# Expected row counts for append-only sinks, where a replayed batch would show up as duplicates.
APPENDED_ROWS = {
    "stream_extract_ingest": ("ingested_rows", 14),
    "stream_county_annual_employment": ("annual_employment_quarantine", 10),
}


@contextmanager
def stopping_after(version: int):
    """Inject a failure after `version` is committed but before the job records its progress."""
    original_commit = VersionedTable.commit

    def commit_then_fail(table, commit_version, df):
        result = original_commit(table, commit_version, df)
        if commit_version == version:
            raise InterruptedError("stopped for the test")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the"
    ):
        patch.setattr(VersionedTable, "commit", commit_then_fail)
        yield


def test_table_upserts_snapshots_and_ignores_uncommitted_versions(spark, tmp_path):
    schema = "key string, value int"
    table = VersionedTable(
        OutputFolder(spark, tmp_path), "t", schema, ["key"], snapshot_every=3
    )
    assert (table.last_version(), collect_sorted_rows(table.read())) == (None, [])

    expected = {}
    for version, key in enumerate(["a", None, "a", None, "b"], 8):
        table.commit(version, create_df(spark, schema, [(key, version)]))
        expected[key] = version
        assert dict(table.read().collect()) == expected
    assert [path.name for path in tmp_path.glob("t/snapshot-*")] == ["snapshot-11"]

    (tmp_path / "t" / "changes-12" / "_SUCCESS").unlink()
    assert (table.last_version(), collect_sorted_rows(table.read())) == (
        11,
        [("a", 10), (None, 11)],
    )


def test_upsert_recovers_from_failure_and_is_idempotent(spark, awkward_dir, tmp_path):
    with stopping_after(0):
        panel_upsert(spark, awkward_dir, tmp_path)
    merged_df = panel_upsert(spark, awkward_dir, tmp_path)
    assert_matches_sql(merged_df, "panel_upsert", awkward_dir)

    rerun_df = panel_upsert(spark, awkward_dir, tmp_path)
    assert collect_sorted_rows(rerun_df.select("action").distinct()) == [("unchanged",)]
    stored_df = WorkforceStore(OutputFolder(spark, tmp_path)).read()
    assert (
        collect_sorted_rows(stored_df)
        == collect_sorted_rows(rerun_df.drop("action"))
        == collect_sorted_rows(merged_df.drop("action"))
    )


def test_share_refresh_resumes_after_last_committed_run(spark, awkward_dir, tmp_path):
    share_incremental_refresh(spark, awkward_dir, tmp_path, through_year=2019)
    with stopping_after(2022):
        share_incremental_refresh(spark, awkward_dir, tmp_path)
    committed_files = set(tmp_path.glob("area_shares/*/part-*"))

    runs_df = share_incremental_refresh(spark, awkward_dir, tmp_path)
    assert_matches_sql(runs_df, "share_incremental_refresh", awkward_dir)
    assert committed_files < set(tmp_path.glob("area_shares/*/part-*"))
    latest_by_key = {row[1:3]: row for row in collect_sorted_rows(runs_df)}
    stored_df = share_table(OutputFolder(spark, tmp_path)).read().drop("input_digest")
    assert set(collect_sorted_rows(stored_df)) == set(latest_by_key.values())


def test_stateful_session_does_not_modify_caller_config(strained_spark):
    original_conf = strained_spark.conf.getAll
    session = create_stateful_session(strained_spark, 7, on_disk=True)
    assert strained_spark.conf.getAll == original_conf
    assert session.conf.get("spark.sql.shuffle.partitions") == "7"
    assert session.conf.get("spark.sql.session.timeZone") == "Asia/Kathmandu"


@pytest.mark.parametrize("name", STREAM_INPUTS)
def test_stream_is_unaffected_by_order_batching_and_restarts(
    spark, awkward_dir, tmp_path, name
):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"

    def write_input_batch(batch_index: int) -> None:
        for table_name in STREAM_INPUTS[name]:
            table = read_input(awkward_dir, table_name)
            row_indices = Random(4).sample(range(table.num_rows), table.num_rows)
            table_dir = input_dir / f"{table_name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                table.take(row_indices[batch_index::3]),
                table_dir / f"{batch_index}.parquet",
            )
            if batch_index == 2:
                # Simulate a file restored from an archive, which keeps its old modification time.
                os.utime(table_dir / f"{batch_index}.parquet", (10**9, 10**9))

    def run_stream():
        return jobs()[name](spark, str(input_dir), str(output_dir), files_per_batch=1)

    write_input_batch(0)
    write_input_batch(1)
    write_tables(input_dir, area_population=read_input(awkward_dir, "area_population"))
    with stopping_after(1):
        run_stream()
    write_input_batch(2)
    assert_matches_sql(run_stream(), name, awkward_dir)
    if name in APPENDED_ROWS:
        table_name, expected_count = APPENDED_ROWS[name]
        assert (
            spark.read.parquet(str(output_dir / table_name)).count() == expected_count
        )
