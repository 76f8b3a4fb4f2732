"""Read CSV files with headers, of any size and number, in one scan, resolving columns by name.

Spark's CSV reader binds columns by position and cannot report the file and line number of a
rejected record. This module scans the files once as plain text into a staging table. Headers are
extracted from those lines and kept in a table that is joined back, so every file may have its own
schema. Quoted fields may span lines, including in the header. Quotes in unquoted fields are literal.
"""

from __future__ import annotations

import codecs
import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from metrogauge.functions import ColumnOrName, evaluate_once, let
from metrogauge.functions.documents import csv_fields, csv_value, has_unclosed_quote
from metrogauge.operators.ordering import with_running_aggregate
from metrogauge.operators.skew import skew_safe_join
from metrogauge.operators.staging import checkpoint, release, stage_to_parquet
from metrogauge.sources.csv_records import merge_multiline_records, record_boundary

UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"

# Maps each output column to its accepted header names, in order of preference.
HeadingAliases = Mapping[str, Sequence[str]]


def _differences_from_latin_1(encoding: str) -> dict[str, str]:
    """Map Latin-1 characters to those of a single-byte encoding, for the bytes that differ."""
    decoder = codecs.getincrementaldecoder(encoding)
    char_map = {
        chr(byte): decoder("replace").decode(bytes([byte])) for byte in range(256)
    }
    differences = {
        latin: decoded for latin, decoded in char_map.items() if decoded != latin
    }
    if any(
        latin.isascii() or len(decoded) != 1 for latin, decoded in differences.items()
    ):
        raise ValueError(
            f"{encoding} is neither UTF-8 nor a single-byte extension of ASCII"
        )
    return differences


def decode_bytes(raw: Column, encoding: str) -> Column:
    """Decode a binary column as UTF-8 or any single-byte encoding, given its Python codec name.

    Invalid bytes become replacement characters, so a file truncated mid-character corrupts one
    line instead of failing the job.
    """
    if codecs.lookup(encoding).name.startswith("utf-8"):
        return F.make_valid_utf8(raw.cast("string"))
    text = F.decode(raw, LATIN_1)
    char_map = _differences_from_latin_1(encoding)
    return (
        F.translate(text, "".join(char_map), "".join(char_map.values()))
        if char_map
        else text
    )


def parse_header(header: Column, strict: bool = True) -> Column:
    """Split a header line into headings, stripping the byte-order mark. Blanks become null."""
    return F.transform(
        csv_fields(F.regexp_replace(header, r"\A\uFEFF", ""), strict), csv_value
    )


def _disambiguate_headings(headings: Column) -> Column:
    """Suffix blank or duplicate headings (ignoring case) with their index: ``_c0``, ``Emp_c7``."""

    def rename_headings(lowercased: Column) -> Column:
        def avoid_collision(name: Column, existing: Column) -> Column:
            return F.when(
                F.lower(name) == existing, F.concat(name, F.lit("_"))
            ).otherwise(name)

        def make_unique(heading: Column, index: Column) -> Column:
            suffixed = F.concat_ws("", heading, F.lit("_c"), index.cast("string"))
            is_first = F.array_position(lowercased, F.lower(heading)) == index + 1
            unique_name = F.aggregate(
                F.sort_array(lowercased), suffixed, avoid_collision
            )
            return F.when(is_first, heading).otherwise(unique_name)

        return F.transform(headings, make_unique)

    return let(_lowercase_headings(headings), rename_headings)


def resolve_header_layout(headings: Column, wanted: Sequence[str]) -> Column:
    """Return the header ``width`` and ``places``: each wanted heading's first index, or -1."""

    def build_layout(header: Column) -> Column:
        names = F.lit(list(wanted)).cast("array<string>")
        indices = F.transform(
            names, lambda name: (F.array_position(header, name) - 1).cast("int")
        )
        return F.struct(F.size(header).alias("width"), indices.alias("places"))

    return let(headings, build_layout)


def _lowercase_headings(headings: ColumnOrName) -> Column:
    return F.transform(headings, lambda heading: F.lower(heading))


class CsvFiles:
    """A CSV file, or all files under a directory, scanned only once, at construction.

    Args:
        wanted: A predicate on ``file_name``. Files that do not match are not opened.
        strict: If true, every line feed terminates a record and nothing else does, quotes must be
            balanced, and the header is line 1 even if it is blank.

    Attributes:
        headers: One row per distinct header, with ``kind``, ``headings`` and ``first_file``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        encoding: str = UTF_8,
        wanted: Column | str = "true",
        strict: bool = False,
    ):
        self.path, self._strict = path, strict
        raw_df = spark.read.text(
            path, lineSep="\n" if strict else None, recursiveFileLookup=True
        )
        line = decode_bytes(F.expr("binary(value)"), encoding)
        filtered = raw_df.select("value", "_metadata.*").filter(wanted)
        lines = filtered.select(
            F.expr("xxhash64(file_path, file_block_start) as split"),
            F.expr("file_path as path"),
            F.expr("file_block_start as first_byte"),
            F.expr("url_decode(replace(file_name, '+', '%2B')) as file_name"),
            F.expr("file_modification_time as landed_at"),
            (F.regexp_replace(line, r"\r\z", "") if strict else line).alias("line"),
            F.monotonically_increasing_id().alias("id"),
        )
        is_blank = F.lit(False) if strict else F.expr("trim(line) = ''")
        boundary = F.when(F.lit(not strict), record_boundary(F.col("line")))
        metrics = Observation()
        flagged = lines.withColumns({"blank": is_blank, "edge": boundary})
        flagged = flagged.observe(
            metrics, F.expr("any(edge.opens) and any(edge.closes) as multiline")
        )
        self._lines = self._scanned = stage_to_parquet(flagged, measured=False)

        splits = checkpoint(
            self._lines.groupBy("split", "path", "first_byte").agg(
                F.expr("count(*) as lines"),
                F.expr("min(id) as first_id"),
                F.expr(
                    "min(id) filter (where first_byte = 0 and not blank) as header_id"
                ),
            )
        )
        file_window = Window.partitionBy("path").orderBy("first_byte")
        offset = F.sum("lines").over(file_window) - F.expr("lines + first_id - 1")
        offsets = splits.select("split", "path", offset.alias("shift"))
        if metrics.get["multiline"]:
            with_offsets = skew_safe_join(
                self._scanned, checkpoint(offsets.drop("path")), "split"
            )
            numbered = with_offsets.withColumn("line_no", F.expr("id + shift"))
            self._lines = merge_multiline_records(numbered).select(
                self._scanned.columns
            )
        files = self._files(splits)
        split_metadata = offsets.join(files, "path")
        self._splits = checkpoint(
            split_metadata.select(
                "split", "shift", "file_id", "rows_before", "header_id", "kind"
            )
        )
        unique_headers = files.groupBy("kind", "header").agg(
            F.min("file_id").alias("first_file")
        )
        headings = _disambiguate_headings(parse_header(F.col("header"), strict)).alias(
            "headings"
        )
        self.headers = checkpoint(unique_headers.select("kind", headings, "first_file"))

    def _files(self, splits: DataFrame) -> DataFrame:
        """Return one row per file that has a header, numbered in path order."""
        file_stats = splits.groupBy("path").agg(
            F.expr("sum(lines) - 1 as `rows`"), F.min("header_id").alias("header_id")
        )
        first_splits = self._lines.filter("first_byte = 0").selectExpr(
            "id header_id", "line header"
        )
        header_ids = checkpoint(splits.select("header_id").dropna())
        headers = skew_safe_join(first_splits, header_ids, "header_id", "left_semi")
        totals = {"file_id": F.lit(1), "rows_through": F.col("rows")}
        files = with_running_aggregate(
            file_stats.join(headers, "header_id"), ["path"], totals
        )
        return files.selectExpr(
            "*", "rows_through - `rows` rows_before", "xxhash64(header) kind"
        )

    def headings(self, pattern: str = "") -> list[str]:
        """Return headings matching a regex in order of appearance, deduplicated ignoring case."""
        exploded = self.headers.selectExpr(
            "first_file", "posexplode(headings) as (place, heading)"
        )
        first_occurrences = (
            exploded.filter(F.col("heading").rlike(pattern))
            .groupBy(F.lower("heading"))
            .agg(F.min(F.struct("first_file", "place", "heading")))
        )
        return [
            first.heading
            for first in sorted(row[1] for row in first_occurrences.collect())
        ]

    def lacking(self, columns: HeadingAliases) -> list[str]:
        """Return the columns that are missing from every file."""
        presence = self.headers.select(
            [F.bool_or(self._has(aliases)) for aliases in columns.values()]
        )
        return [
            name for name, found in zip(columns, presence.first() or ()) if not found
        ]

    @staticmethod
    def _has(aliases: Sequence[str]) -> Column:
        candidates = F.lit([alias.lower() for alias in aliases])
        return F.arrays_overlap(_lowercase_headings("headings"), candidates).eqNullSafe(
            True
        )

    def lines(self, layout: Column) -> DataFrame:
        """Return each data ``line`` with a ``layout`` computed from its file's ``headings``.

        Rows also have ``file_id``, ``file_name``, ``landed_at``, ``line_no`` and a ``row_id`` that
        increases across files. Both numbers are derived from the sizes of the preceding splits,
        which avoids sorting the lines. It also avoids a shuffle, provided one row per split and per
        multi-line record can be broadcast. A multi-line record is returned as a single ``line``
        with the numbers of its first line.
        """
        layouts = checkpoint(self.headers.select("kind", layout.alias("layout")))
        joined = skew_safe_join(self._lines.filter("not blank"), self._splits, "split")
        return skew_safe_join(
            joined.filter("id != header_id"), layouts, "kind"
        ).selectExpr(
            *("file_id", "file_name", "landed_at", "id + shift as line_no"),
            *("rows_before + id + shift - 1 as row_id", "line", "layout"),
        )

    def rows(self, columns: HeadingAliases, required: Sequence[str] = ()) -> DataFrame:
        """Return :meth:`lines` with ``columns``, matched ignoring case, in a ``text`` struct.

        Missing columns, empty fields and fields past the end of a short line are null. ``problem``
        flags invalid lines: ``unclosed_quote``, ``too_many_fields``, or ``missing_column`` if the
        file lacks a ``required`` column.
        """
        all_aliases = list(
            dict.fromkeys(
                alias.lower() for aliases in columns.values() for alias in aliases
            )
        )
        has_required = reduce(
            operator.and_, (self._has(columns[n]) for n in required), F.lit(True)
        )
        layout = resolve_header_layout(
            _lowercase_headings("headings"), all_aliases
        ).withField("complete", has_required)

        def get_field(heading: str) -> Column:
            index = all_aliases.index(heading.lower())
            return csv_value(F.expr(f"get(fields, layout.places[{index}])"))

        values = (
            F.coalesce(*map(get_field, aliases)).alias(name)
            for name, aliases in columns.items()
        )
        extra_sql = "array_join(slice(fields, layout.width + 1, size(fields)), '')"
        problem = (
            F.when(has_unclosed_quote("line", self._strict), "unclosed_quote")
            .when(
                F.expr(f"size(fields) > layout.width and {extra_sql} != ''"),
                "too_many_fields",
            )
            .when(F.expr("not layout.complete"), "missing_column")
        )
        fields = evaluate_once(csv_fields("line", self._strict))
        parsed = self.lines(layout).withColumn("fields", fields)
        output_cols = {"text": F.struct(*values), "problem": problem}
        return parsed.withColumns(output_cols).drop("fields", "layout")

    def release(self) -> None:
        """Release the staged lines. Call only after all derived results are materialized."""
        release(self._scanned)


def read_csv(
    spark: SparkSession, path: str, encoding: str = UTF_8, columns: Sequence[str] = ()
) -> DataFrame:
    """Read a file, or all files under a directory, into one DataFrame of string columns.

    An extra ``_source`` struct holds the per-line metadata from :meth:`CsvFiles.rows`. Blank or
    duplicate headings are suffixed with their column index, as in ``_c0`` or ``Emp_c7``.

    Args:
        encoding: UTF-8 or a single-byte encoding, such as ``latin-1`` or ``cp1252``.
        columns: The headings to read. Defaults to the union of headings across all files.
    """
    files = CsvFiles(spark, path, encoding)
    if not (columns := columns or files.headings()):
        raise ValueError(f"there is no CSV file with a header at {path}")
    rows = files.rows({name: [name] for name in columns})
    return rows.select("text.*", F.struct(rows.drop("text").columns).alias("_source"))
