"""Test that WARC revisit records resolve to the correct response. All records are synthetic."""

from __future__ import annotations

import gzip
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from metrogauge.llm.revisits import (
    RECORD_SCHEMA,
    _find_latest_prior_responses,
    resolve_revisits,
)
from metrogauge.llm.urls import canonical_url
from metrogauge.llm.warc_files import parse_warc, read_warc, iter_records
from tests.llm.corpus import to_multiset, create_df_with_conflicting_columns

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"
TAG = ("ETag", '"1"')
OTHER_TAG = ("etag", '"2"')
WEAK_TAG = ("ETAG", 'W/"1"')
MONDAY = ("Last-Modified", "Monday")
FRIDAY = ("Last-Modified", "Friday")


def _make_capture_key(url_path, minute):
    fetched_at = (
        None if minute is None else datetime(2024, 1, 1) + timedelta(minutes=minute)
    )
    return url_path and f"http://site.example/{url_path}", fetched_at


def response(
    record_id,
    url_path,
    minute,
    headers=(),
    *,
    status=200,
    cut=None,
    digest=None,
    body=None,
):
    payload = record_id.encode() if body is None else body
    return (
        record_id,
        "response",
        *_make_capture_key(url_path, minute),
        None,
        cut,
        digest,
        status,
        headers,
        payload,
    )


def revisit(
    record_id,
    url_path,
    minute,
    headers=(),
    *,
    status=304,
    profile=REVISIT_PROFILE,
    digest=None,
):
    return (
        record_id,
        "revisit",
        *_make_capture_key(url_path, minute),
        profile,
        None,
        digest,
        status,
        headers,
        None,
    )


def resolved(spark, records):
    records_df = create_df_with_conflicting_columns(
        spark, records, RECORD_SCHEMA
    ).withColumn("canonical_url", F.lit("stale"))
    return resolve_revisits(records_df).collect()


def test_canonical_urls(spark):
    cases = {
        "<HTTP://me:pw@WWW.Site.example.:80>": "http://www.site.example/",
        "https://site.example:443/A/./b/../c/#top": "https://site.example/A/c/",
        "https://site.example:80/a/b/..": "https://site.example:80/a/",
        "http://site.example/%7euser/%2f%zz%": "http://site.example/~user/%2F%zz%",
        "http://site.example?b=2&utm_source=x&a=9&a=1&": "http://site.example/?a=9&a=1&b=2",
        "http://[::1]:8080/../.hidden?gclid=1": "http://[::1]:8080/.hidden",
        "dns:site.example": None,
        "": None,
        None: None,
    }
    urls_df = spark.createDataFrame(zip(cases), "url string")
    assert dict(urls_df.select("url", canonical_url(F.col("url"))).collect()) == cases


VALIDATION_CASES = [
    ([TAG, MONDAY], [TAG, FRIDAY], "resolved"),
    ([TAG], [WEAK_TAG], "resolved"),
    ([WEAK_TAG], [TAG], "etag_mismatch"),
    ([TAG, MONDAY], [OTHER_TAG, MONDAY], "etag_mismatch"),
    ([TAG, MONDAY], [MONDAY], "resolved"),
    ([MONDAY], [FRIDAY], "last_modified_mismatch"),
    ([TAG], [MONDAY], "no_shared_validator"),
    (None, None, "resolved"),
]


@pytest.fixture(scope="module")
def answers(spark):
    original_headers = [
        ("Content-Length", "9"),
        ("Set-Cookie", "a"),
        ("set-cookie", "b"),
        ("X-Hop", "old"),
    ]
    revisit_headers = [
        ("Content-Length", "0"),
        ("SET-COOKIE", "c"),
        ("Connection", "close, X-Hop"),
    ]
    records = [
        response("page", "headers", 0, original_headers, body=b"\xff" * 3_000_000),
        revisit(
            "headers",
            "headers#top",
            1,
            [*revisit_headers, ("X-Hop", "new"), ("Age", "1"), None],
        ),
        response("old", "changed", 0, [TAG]),
        response("new", "changed", 1, [OTHER_TAG]),
        revisit("changed", "changed", 2, [TAG]),
        *[response(record_id, "tied", 0, body=b"") for record_id in "abb"],
        response("failed", "tied", 1, status=500),
        response("cut", "tied", 2, cut="length"),
        response("simultaneous", "tied", 3),
        *[revisit("tied", "tied", 3)] * 2,
        revisit("early", "tied", -1),
        revisit("undated", "tied", None),
        revisit(None, None, 9),
        revisit(
            "other profile", "tied", 9, status=200, profile="identical-payload-digest"
        ),
        response("summed", "summed", 0, [TAG], digest="sha1:AA"),
        revisit("summed", "summed", 1, [TAG], digest="sha1:BB", status=None),
        (None,) * 10,
    ]
    for i, (old_validators, new_validators, _) in enumerate(VALIDATION_CASES):
        records += [
            response("full", f"v{i}", 0, old_validators),
            revisit(f"v{i}", f"v{i}", 1, new_validators),
        ]
    return resolved(spark, records)


def test_resolution_outcomes(answers):
    assert to_multiset(answers, "record_id", "original_id", "outcome") == {
        ("headers", "page", "resolved"): 1,
        ("changed", "new", "etag_mismatch"): 1,
        ("tied", "b", "resolved"): 2,
        ("early", None, "no_earlier_response"): 1,
        ("undated", None, "unusable"): 1,
        (None, None, "unusable"): 1,
        ("summed", "summed", "digest_mismatch"): 1,
        **{(f"v{i}", "full", case[2]): 1 for i, case in enumerate(VALIDATION_CASES)},
    }
    assert all(
        (row.payload is not None) == (row.outcome == "resolved") for row in answers
    )


def test_only_permitted_headers_are_merged(answers):
    (row,) = (row for row in answers if row.record_id == "headers")
    expected_headers = [
        ("Content-Length", "9"),
        ("X-Hop", "old"),
        ("SET-COOKIE", "c"),
        ("Age", "1"),
    ]
    assert (row.status, row.headers, len(row.payload)) == (
        200,
        expected_headers,
        3_000_000,
    )


def test_resolution_with_skewed_urls_matches_brute_force(strained_spark):
    rng = random.Random(0)
    url_paths = ["hot"] * 20 + list("abcdefghij")
    responses = [
        response(f"full{i}", rng.choice(url_paths), rng.randrange(900))
        for i in range(25)
    ]
    revisits = [
        revisit(f"again{i}", rng.choice(url_paths), rng.randrange(900))
        for i in range(600)
    ]
    expected = {}
    for record_id, _, url, fetched_at, *_ in revisits:
        prior_responses = [
            (r[3], r[0], r[9]) for r in responses if r[2] == url and r[3] < fetched_at
        ]
        expected[record_id, max(prior_responses)[2] if prior_responses else None] = 1
    assert (
        to_multiset(
            resolved(strained_spark, responses + revisits), "record_id", "payload"
        )
        == expected
    )


def test_captures_microseconds_apart_are_balanced_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    captures_df = session.range(200_000).selectExpr(
        "'one' canonical_url",
        "timestamp_micros(id) fetched_at",
        "id % 120000 = 5 is_full",
    )
    matches_by_partition = _find_latest_prior_responses(captures_df).groupBy(
        F.spark_partition_id()
    )
    expected_expr = "if(unix_micros(fetched_at) < 120005, 5, 120005)"
    partition_stats_df = matches_by_partition.agg(
        F.count("*"), F.expr(f"every(unix_micros(original_at) = {expected_expr})")
    )
    _, row_counts, is_correct = zip(*partition_stats_df.collect())
    assert (
        all(is_correct) and sum(row_counts) == 200_000 - 7 and max(row_counts) < 80_000
    )


def test_empty_table(spark):
    assert resolved(spark, []) == []


def make_warc_record(record_type, second, block):
    header = (
        f"WARC/1.1\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <urn:test:{second}>\r\n"
        f"WARC-Date: 2024-01-01T00:00:0{second}Z\r\nWARC-Target-URI: http://site.example/\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def test_revisit_resolves_across_files(spark, tmp_path):
    payload = b"\xff\r\n\r\nWARC/1.1\r\n"
    response_record = make_warc_record(
        "response", 1, b'HTTP/2 200\r\nETag: "1"\r\nVary: a,\r\n b\r\n\r\n' + payload
    )
    revisit_record = make_warc_record(
        "revisit", 2, b'HTTP/1.1 304 Not Modified\r\nETag: "1"\r\n\r\n'
    )
    (tmp_path / "first.warc").write_bytes(
        make_warc_record("warcinfo", 0, b"about") + response_record
    )
    # The second gzip member is deliberately truncated.
    (tmp_path / "again.warc.gz").write_bytes(
        gzip.compress(revisit_record) + gzip.compress(response_record)[:60]
    )
    records_df = read_warc(spark, str(tmp_path))
    record_types = sorted(row.record_type for row in records_df.collect())
    assert record_types == ["response", "revisit", "unreadable", "warcinfo"]
    (row,) = resolve_revisits(records_df).collect()
    assert (row.original_id, row.payload) == ("<urn:test:1>", payload)
    assert row.headers == [("Vary", "a, b"), ("ETag", '"1"')]


# Functions that deliberately corrupt a WARC record or its gzip member.
CORRUPTIONS = {
    "too short": lambda record: record.replace(b"Length: 40", b"Length: 37"),
    "too long": lambda record: record.replace(b"Length: 40", b"Length: 977"),
    "ten digits": lambda record: record.replace(b"Length: 40", b"Length: 1000000040"),
    "no length": lambda record: record.replace(b"Length: 40", b"Length: -1"),
    "cut off": lambda record: record[:-30],
    "no start": lambda record: record[1:],
    "flipped": lambda member: member[:40] + bytes([member[40] ^ 255]) + member[41:],
}


@pytest.mark.parametrize("place", [0, 2, 99])
@pytest.mark.parametrize("damage", CORRUPTIONS)
def test_corrupt_record_does_not_affect_other_records(monkeypatch, damage, place):
    monkeypatch.setattr("metrogauge.llm.warc_files._STEP_BYTES", 1000)
    blocks = [b"%40d" % i for i in range(100)]
    records = [make_warc_record("resource", 1, block) for block in blocks]
    corrupt = CORRUPTIONS[damage]
    input_records = [
        corrupt(record) if i == place else record for i, record in enumerate(records)
    ]
    members = [gzip.compress(record, mtime=0) for record in records]
    uncompressed = b"".join(input_records)
    files = [
        uncompressed,
        gzip.compress(uncompressed),
        b"".join(map(gzip.compress, input_records)),
    ]
    if damage in ("flipped", "cut off", "no start"):
        members[place] = corrupt(members[place])
        files = [b"".join(members), *(files if damage != "flipped" else [])]
    for content in files:
        rows = list(iter_records("file", content))
        valid_payloads = [
            row["payload"] for row in rows if row["record_type"] != "unreadable"
        ]
        assert (
            valid_payloads == blocks[:place] + blocks[place + 1 :] and len(rows) == 100
        )


def test_reads_large_records_with_zero_padded_content_length():
    block = random.Random(0).randbytes(300_000)
    record = make_warc_record("resource", 1, block).replace(
        b"Length: ", b"Length: 000000"
    )
    for content in record * 2, gzip.compress(record) * 2:
        assert [row["payload"] for row in iter_records("file", content)] == [block] * 2


def test_empty_files_and_directories_have_no_records(spark, tmp_path):
    assert read_warc(spark, str(tmp_path)).isEmpty()
    files = [("a", None), (None, b""), ("b", b"\r\n"), ("c", gzip.compress(b""))]
    assert parse_warc(
        create_df_with_conflicting_columns(spark, files, "path string, content binary")
    ).isEmpty()
