"""Resolve "not modified" web archive records to their original responses.

When a crawler receives a 304, it stores a revisit record with no payload (WARC 1.1, section 6.7).
If the validators match, the revisit takes the payload of the latest prior full response, along
with that response's headers as updated by the 304 (RFC 9111, sections 3.2 and 4.3.4).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrogauge.functions import let
from metrogauge.llm.urls import canonical_url
from metrogauge.operators.ordering import top_per_group, with_running_aggregate
from metrogauge.operators.skew import HotKeys, shuffle_partitions, skew_safe_join
from metrogauge.operators.staging import stage_to_parquet

RECORD_SCHEMA = (
    "record_id string, record_type string, url string, fetched_at timestamp, profile string,"
    " truncated string, payload_digest string, status int,"
    " headers array<struct<name: string, value: string>>, payload binary"
)

# A 304 must not update connection-specific headers or headers that describe the stored payload.
_HOP_BY_HOP_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
_PAYLOAD_HEADERS = (
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)
# Joining one payload to a revisit costs as much as joining this many narrow rows.
_PAYLOAD_COST = 500


def _header_values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: F.lower(header["name"]) == name)["value"]


def _last_header_value(headers: Column, name: str) -> Column:
    return F.trim(F.try_element_at(_header_values(headers, name), F.lit(-1)))


def _resolution_status(revisit: Column, original: Column) -> Column:
    """Return ``resolved`` or a failure reason, based on the highest-priority shared validator."""
    etag, stored_etag = (
        _last_header_value(record.headers, "etag") for record in (revisit, original)
    )
    date, stored_date = (
        _last_header_value(record.headers, "last-modified")
        for record in (revisit, original)
    )
    # A weak ETag can validate a stored strong ETag, but not vice versa.
    etags_match = (etag == stored_etag) | (etag == F.concat(F.lit("W/"), stored_etag))
    digest, stored_digest = (
        F.upper(record.payload_digest) for record in (revisit, original)
    )
    same_algorithm = F.substring_index(digest, ":", 1) == F.substring_index(
        stored_digest, ":", 1
    )
    return (
        F.when(original.isNull(), "no_earlier_response")
        .when(same_algorithm & (digest != stored_digest), "digest_mismatch")
        .when(etags_match, "resolved")
        .when(~etags_match, "etag_mismatch")
        .when(date != stored_date, "last_modified_mismatch")
        .when((date == stored_date) | same_algorithm, "resolved")
        .when(F.coalesce(etag, stored_etag, date, stored_date).isNull(), "resolved")
        .otherwise("no_shared_validator")
    )


def merge_headers(stored: Column, incoming: Column) -> Column:
    """Upsert the updatable ``incoming`` headers into ``stored`` by name, placing updates last."""
    stored, incoming = (
        F.coalesce(headers, F.array()) for headers in (stored, incoming)
    )
    connection_options = F.split(
        F.lower(F.array_join(_header_values(incoming, "connection"), ",")), r"[\s,]+"
    )

    def is_updatable(header: Column) -> Column:
        name = F.lower(header["name"])
        is_excluded = name.isin(*_HOP_BY_HOP_HEADERS, *_PAYLOAD_HEADERS)
        return ~is_excluded & ~F.array_contains(connection_options, name)

    def apply_updates(updates: Column) -> Column:
        def is_retained(old: Column) -> Column:
            return ~F.exists(
                updates, lambda new: F.lower(new["name"]) == F.lower(old["name"])
            )

        return F.concat(F.filter(stored, is_retained), updates)

    return let(F.filter(incoming, is_updatable), apply_updates)


def _find_latest_prior_responses(captures: DataFrame) -> DataFrame:
    """Find the latest prior full response time (``original_at``) for each revisit URL and time.

    Events are range-partitioned by URL and timestamp, and the latest full response is carried
    forward across partitions. This spreads a heavily crawled URL over multiple tasks to avoid skew.
    """
    events = (
        captures.dropna(subset=["canonical_url", "fetched_at"])
        .select("canonical_url", "fetched_at", "is_full")
        .distinct()
    )
    # Revisits sort first on timestamp ties, so they only match strictly earlier responses.
    response = F.when(F.col("is_full"), F.struct("canonical_url", "fetched_at"))
    return (
        with_running_aggregate(events, events.columns, {"latest": response}, F.max)
        .filter("not is_full and latest.canonical_url = canonical_url")
        .selectExpr("canonical_url", "fetched_at", "latest.fetched_at as original_at")
    )


def _join_originals(revisits: DataFrame, responses: DataFrame) -> DataFrame:
    """Left-join revisits to responses. Payloads are shuffled once and replicated for hot keys."""
    join_keys = ["canonical_url", "original_at"]
    tie_breakers = [F.desc("original.record_id"), F.xxhash64("original")]
    originals = top_per_group(responses, join_keys, tie_breakers, 1).drop("position")
    hot_keys = HotKeys.by_rows(revisits, join_keys, _PAYLOAD_COST)
    if not hot_keys.found:
        return revisits.join(originals.hint("merge"), join_keys, "left")

    salted = hot_keys.scatter(revisits, "salt")
    num_partitions = shuffle_partitions(revisits.sparkSession)
    skewed_revisits, replicas = (
        df.filter("salt > 0").repartition(num_partitions, *join_keys, "salt")
        for df in (salted, hot_keys.replicate(originals, "salt"))
    )
    base_join = salted.filter("salt = 0").join(
        originals.hint("merge"), join_keys, "left"
    )
    return base_join.unionByName(
        skewed_revisits.join(replicas.hint("merge"), [*join_keys, "salt"], "left")
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified record, with its reconstructed full response.

    ``records`` is scanned once and must have the ``RECORD_SCHEMA`` columns; others are ignored. A
    record is *not modified* if it is a revisit with the server-not-modified profile, or a revisit
    or response with status 304. A *full* response has status 200 or 203 and a non-null, untruncated
    payload of any length, including zero.

    Returns the record's ``record_id``, ``url``, ``canonical_url`` and ``fetched_at``; the
    ``original_id`` and ``original_at`` of the latest strictly earlier full response; an
    ``outcome``; and, only if that is ``resolved``, ``status``, merged ``headers`` and ``payload``.
    There is no fallback to older responses. The other outcomes are ``unusable`` (a null timestamp,
    or a null or non-HTTP URL), ``no_earlier_response``, ``digest_mismatch``, ``etag_mismatch``,
    ``last_modified_mismatch`` and ``no_shared_validator``.

    Timestamp ties between responses are broken by highest record id. Duplicate revisits each
    produce one row, null headers are treated as empty, and empty input gives empty output.
    """
    is_full = F.expr(
        "lower(record_type) = 'response' and status in (200, 203) and truncated is null"
        " and payload is not null"
    )
    is_not_modified = F.expr(
        "lower(record_type) = 'revisit' and endswith(profile, '/server-not-modified')"
        " or lower(record_type) in ('revisit', 'response') and status = 304"
    )
    revisit = F.when(
        is_not_modified, F.struct("record_id", "url", "headers", "payload_digest")
    )
    original = F.struct("record_id", "status", "headers", "payload_digest", "payload")
    captures = records.filter(is_full | is_not_modified).select(
        canonical_url(F.col("url")).alias("canonical_url"),
        "fetched_at",
        revisit.isNull().alias("is_full"),
        revisit.alias("revisit"),
        F.when(is_full, original).alias("original"),
        F.monotonically_increasing_id().alias("number"),
    )
    captures = stage_to_parquet(captures, measured=False, compact=True)
    revisits = skew_safe_join(
        captures.filter("not is_full").drop("original"),
        stage_to_parquet(_find_latest_prior_responses(captures)),
        ["canonical_url", "fetched_at"],
        "left",
    )
    responses = captures.filter("is_full").selectExpr(
        "canonical_url", "fetched_at as original_at", "original"
    )

    revisit = F.col("revisit")
    original = F.col("original")
    is_unusable = F.isnull("canonical_url") | F.isnull("fetched_at")
    outcome = F.when(is_unusable, "unusable").otherwise(
        _resolution_status(revisit, original)
    )
    is_resolved = F.col("outcome") == "resolved"
    return (
        _join_originals(stage_to_parquet(revisits), responses)
        .withColumn("outcome", outcome)
        .select(
            "revisit.record_id",
            "revisit.url",
            "canonical_url",
            "fetched_at",
            original.record_id.alias("original_id"),
            "original_at",
            "outcome",
            F.when(is_resolved, original.status).alias("status"),
            F.when(is_resolved, merge_headers(original.headers, revisit.headers)).alias(
                "headers"
            ),
            F.when(is_resolved, original.payload).alias("payload"),
        )
    )
