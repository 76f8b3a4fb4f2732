"""Strict parsing of JSON documents and single CSV lines."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from metrogauge.functions import ColumnOrName, as_column, let

# In strict mode, every quote opens or closes a quoted section. In lenient mode, this applies only
# to fields that start with a quote. Possessive quantifiers avoid stack overflow on very long lines.
_STRICT_FIELD = r'(?:[^,"]++|"[^"]*+")*+'
_LENIENT_FIELD = rf'(?:(?!")[^,]*+|{_STRICT_FIELD})'

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

# Spark's JSON parsers ignore trailing content after the first value. To detect it, the input is
# parsed as the first of exactly two items. The second is a random sentinel no input can predict.
_MARKER = f"end{secrets.token_hex(16)}"


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Configure the session to accept duplicate keys, as JSON allows. The last value is kept."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def json_object(body: ColumnOrName) -> Column:
    """Parse a string as a variant; null unless the entire string is a single JSON object."""
    parsed = let(
        F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{_MARKER}"]'))),
        lambda items: F.when(
            F.try_variant_get(items, "$[1]", "string") == _MARKER,
            F.try_variant_get(items, "$[0]", "variant"),
        ),
    )
    return F.when(as_column(body).rlike(r"\A\s*\{"), parsed)


def parse_json_struct(body: ColumnOrName, struct_type: str) -> Column:
    """Like :func:`json_object`, but return a struct. Missing or mistyped fields are null.

    ``from_json`` is several times faster than variant parsing but cannot distinguish malformed JSON
    from a schema mismatch, so only the records it rejects fall back to the variant parser.
    """

    def unwrap(parsed: Column) -> Column:
        items = parsed[_MARKER]
        is_valid = (F.map_keys(items) == F.lit(["body", _MARKER])) & parsed[
            "misfit"
        ].isNull()
        fallback = F.try_variant_get(json_object(body), "$", struct_type)
        return F.when(is_valid, items["body"]).otherwise(fallback)

    wrapped = F.concat(
        F.lit(f'{{"{_MARKER}":{{"body":'), body, F.lit(f',"{_MARKER}":null}}}}')
    )
    schema = f"{_MARKER} map<string, {struct_type}>, misfit string"
    return let(F.from_json(wrapped, schema, _STRICT_JSON), unwrap)


def has_unclosed_quote(line: ColumnOrName, strict: bool = True) -> Column:
    """Return whether a CSV line ends inside a quoted field, as parsed by :func:`csv_fields`."""
    line = as_column(line)
    if strict:
        return (
            F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
        ) % 2 == 1
    return line.contains('"') & ~line.rlike(
        rf"\A(?:{_LENIENT_FIELD},)*+{_LENIENT_FIELD}\z"
    )


def csv_fields(line: ColumnOrName, strict: bool = True) -> Column:
    """Split a CSV line into any number of raw fields, preserving their quotes.

    If ``strict`` is false, quotes are literal in fields that do not start with one, as in ``12"``.
    """
    field_pattern = F.lit(f"({_STRICT_FIELD if strict else _LENIENT_FIELD}),")
    raw_fields = F.regexp_extract_all(F.concat(line, F.lit(",")), field_pattern, 1)
    return F.when(as_column(line).contains('"'), raw_fields).otherwise(
        F.split(line, ",")
    )


def csv_value(field: ColumnOrName) -> Column:
    """Unquote and unescape a field from :func:`csv_fields`; null if it is empty."""
    field = as_column(field)
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.like('"%"'), unquoted)
        .otherwise(field)
    )
