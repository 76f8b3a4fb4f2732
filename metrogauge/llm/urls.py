"""Normalize URLs that identify the same web resource to one canonical form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from metrogauge.functions import let

_HTTP_URL = (
    r"(?is)\A(https?)://(?:[^/?#]*@)?(\[[^\]/?#]+\]|[^/?#:]*[^/?#:.])\.?(?::0*(\d*))?"
    r"(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?\z"
)
# Query parameters used only for click tracking.
_TRACKING_PARAM = r"(?i)\A(?:utm_\w+|gclid|fbclid|msclkid)(?:=|\z)"


def _normalize_percent_encoding(url: Column) -> Column:
    """Decode percent-encoded letters, digits and ``-._~``, and uppercase all other escapes."""

    def normalize_escape(part: Column) -> Column:
        hex_code = F.regexp_extract(part, r"\A%([0-9A-Fa-f]{2})", 1)
        decoded = F.decode(F.unhex(hex_code), "ISO-8859-1")
        escape = F.when(decoded.rlike(r"[\w.~-]"), decoded).otherwise(
            F.upper(F.left(part, F.lit(3)))
        )
        return F.when(hex_code == "", part).otherwise(
            F.concat(escape, F.substr(part, F.lit(4)))
        )

    normalized = F.array_join(F.transform(F.split(url, "(?=%)"), normalize_escape), "")
    return F.when(url.contains("%"), normalized).otherwise(url)


def _remove_dot_segments(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, r"/[^/]*\z", "")
        child = F.concat(acc, F.lit("/"), segment)
        return (
            F.when(segment == "..", parent).when(segment == ".", acc).otherwise(child)
        )

    segments = F.split(
        F.substr(F.regexp_replace(path, r"/\.\.?\z", "$0/"), F.lit(2)), "/"
    )
    resolved = F.aggregate(segments, F.lit(""), resolve_segment)
    return F.when(path == "", "/").when(path.contains("/."), resolved).otherwise(path)


def _build_canonical_url(parts: Column) -> Column:
    scheme, host, port, path, query = (parts[index] for index in range(5))
    is_default_port = (port == "") | F.concat(F.lower(scheme), port).isin(
        "http80", "https443"
    )
    params = F.filter(
        F.split(query, "&"), lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAM)
    )
    # Sort by name and position to preserve the order of repeated parameters, which can matter.
    keyed_params = F.transform(
        params,
        lambda pair, index: F.struct(
            F.substring_index(pair, "=", 1), index, pair.alias("pair")
        ),
    )
    origin = F.concat_ws(
        ":", F.concat(scheme, F.lit("://"), host), F.when(~is_default_port, port)
    )
    return F.concat_ws(
        "?",
        F.concat(F.lower(origin), _remove_dot_segments(path)),
        let(
            F.array_join(F.sort_array(keyed_params)["pair"], "&"),
            lambda qs: F.when(qs != "", qs),
        ),
    )


def canonical_url(url: Column) -> Column:
    """Normalize an HTTP(S) URL according to RFC 3986, returning null for any other input.

    Also removes credentials, the fragment and tracking parameters, and sorts the other parameters.
    The scheme, a leading ``www.`` and a trailing slash are kept, as servers may distinguish them.
    """

    def canonicalize(cleaned_url: Column) -> Column:
        parts = F.split(F.regexp_replace(cleaned_url, _HTTP_URL, "$1#$2#$3#$4#$5"), "#")
        return F.when(cleaned_url.rlike(_HTTP_URL), let(parts, _build_canonical_url))

    return let(
        _normalize_percent_encoding(F.btrim(url, F.lit("<> \t\r\n"))), canonicalize
    )
