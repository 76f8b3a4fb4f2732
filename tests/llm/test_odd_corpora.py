"""Tests for every job on null, empty and duplicate rows and empty tables. All rows are synthetic."""

from __future__ import annotations

import math
import os
import subprocess
import sys
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import metrogauge
from metrogauge.llm import jobs
from metrogauge.llm.tables import SCHEMAS
from tests.llm.corpus import to_multiset, create_df_with_conflicting_columns

MULTILINE_TEXT = "#1 a@mail.example\nx | y\n \n \nx | y"
EDGE_CASE_TABLES = {
    "documents": [
        (1, None, None, None, None),
        (2, "", "", "", 0),
        *[(3, MULTILINE_TEXT, "en", "s", 9)] * 2,
    ],
    "labels": [(1, None, None), (2, 0, 1), (3, 1, 0), (3, 1, 0), (9, 1, 1)],
    "embeddings": [
        (0, [0.5, -0.01]),
        *[(1, [0.99, 1.0])] * 2,
        (20, None),
        (2, [None, 1.0]),
    ]
    + [(40, [math.nan, 1.0]), (3, [math.inf, 1.0])],
    "benchmark": [(None, None), (1, "")],
    "conversations": [(1, None, None, None)] * 2,
}
EXPECTED_ALL_DOC_IDS = ("doc_id",), [(1,), (2,), (3,), (3,)]
EXPECTED = {
    jobs.deduplicated_lines: (
        ("text",),
        [(None,), ("",), (MULTILINE_TEXT,), (MULTILINE_TEXT,)],
    ),
    jobs.toxicity_scores: EXPECTED_ALL_DOC_IDS,
    jobs.source_mix: (("size", "taken"), [(0, 0), (0, 0), (8, 8), (8, 8)]),
    jobs.quality_scores: EXPECTED_ALL_DOC_IDS,
    jobs.packed_pieces: EXPECTED_ALL_DOC_IDS,
    jobs.repetition_verdicts: (
        ("n_symbols", "n_dup_lines"),
        [(0, 0), (0, 0), (3, 1), (3, 1)],
    ),
    jobs.simhash_components: (("component_id",), [(1,), (1,), (3,), (3,)]),
    jobs.best_inner_products: (
        ("query_id", "vec_id", "score"),
        [(0, 1, 32 * 63 - 64)] * 2,
    ),
    jobs.pseudonymised_documents: (("n_entities",), [(0,), (0,), (1,), (1,)]),
    jobs.benchmark_like_sample: (("n_features", "rank"), [(0, None), (15, None)] * 2),
    jobs.filter_interactions: (
        ("part", "unique_fails"),
        {("", 0): 480, ("", 1): 120, ("s", 0): 600},
    ),
    jobs.filled_sequences: EXPECTED_ALL_DOC_IDS,
    jobs.packed_conversations: (("conv_id", "loss_tokens"), [(1, 0)]),
}

SUBPROCESS_SCRIPT = """
import sys
from concurrent.futures import ThreadPoolExecutor

root, input_dir, *names = sys.argv[1:]
sys.path.insert(0, root)
import corpus_pipeline
from metrogauge.llm import jobs, warc_files
from metrogauge.session import build_session

spark = build_session("local[4]", {"spark.sql.shuffle.partitions": "2"})
runs = [corpus_pipeline.run, *(getattr(jobs, name) for name in names)]
runs.append(lambda spark, folder: warc_files.read_warc(spark, f"{folder}/labels.parquet"))
with ThreadPoolExecutor(4) as pool:
    assert all(pool.map(lambda run: run(spark, input_dir).collect(), runs))
"""


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all cases in a thread pool, since each is too small to saturate the cores."""
    input_dirs = {
        scenario: tmp_path_factory.mktemp(scenario) for scenario in ("odd", "empty")
    }
    for name, rows in EDGE_CASE_TABLES.items():
        df = create_df_with_conflicting_columns(spark, rows, SCHEMAS[name])
        df.write.parquet(str(input_dirs["odd"] / f"{name}.parquet"))
        df.limit(0).write.parquet(str(input_dirs["empty"] / f"{name}.parquet"))

    def run_job(job, scenario):
        return job(spark, str(input_dirs[scenario])).collect()

    with ThreadPoolExecutor(4) as pool:
        yield {
            (job, scenario): pool.submit(run_job, job, scenario)
            for job in EXPECTED
            for scenario in input_dirs
        }


@pytest.mark.parametrize("job", EXPECTED)
def test_job_handles_edge_case_rows_and_empty_tables(results, job):
    columns, expected = EXPECTED[job]
    rows = results[job, "odd"].result()
    assert to_multiset(rows, *columns) == Counter(expected)
    assert all(0 <= row.score <= 1 for row in rows if "predicted" in row)
    assert results[job, "empty"].result() == []


def test_jobs_run_without_package_installed_on_executors(small_dir, tmp_path):
    jvm_only_jobs = (
        jobs.deduplicated_lines,
        jobs.source_mix,
        jobs.pseudonymised_documents,
    )
    job_names = [job.__name__ for job in EXPECTED if job not in jvm_only_jobs]
    repo_root = Path(metrogauge.__file__).parents[1]
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [
        sys.executable,
        "-c",
        SUBPROCESS_SCRIPT,
        str(repo_root),
        small_dir,
        *job_names,
    ]
    subprocess.run(command, cwd=tmp_path, env=environment, check=True, timeout=600)
