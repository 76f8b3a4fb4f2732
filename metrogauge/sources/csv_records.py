"""Merge the lines of CSV records whose quoted fields contain line breaks.

Spark's multi-line reader processes each file in a single task, and one unmatched quote can consume
the rest of the file. This module keeps files splittable. Only the few *boundary* lines, which could
start or end a multi-line record, are sorted and paired, and only lines within a record are grouped.
Lines that do not combine into a well-formed record are left unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrogauge.operators.ordering import with_row_number, with_running_aggregate
from metrogauge.operators.skew import skew_safe_join
from metrogauge.operators.staging import checkpoint

# RFC 4180 grammar for the first, last and inner lines of a record.
_QUOTED = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED}"|(?!")[^,]*+)'
_OPENING = rf'(?:{_FIELD},)*+"{_QUOTED}'
_FIRST_LINE = rf"\A\uFEFF?+{_OPENING}\z"
_LAST_LINE = rf'\A{_QUOTED}"(?:,{_FIELD})*+\z'
_INNER_LINE = rf'\A{_QUOTED}(?:",{_OPENING})?\z'

# Bin size for the range join: a line is only compared with the records that overlap its block.
_BLOCK_LINES = 32


def record_boundary(line: Column) -> Column:
    """Flag whether a line ``opens`` or ``closes`` a multi-line record; null if it can do neither.

    A line such as ``",x`` matches both. A line such as ``x","y`` opens a record, unless it
    ``continues`` one that is already open.
    """
    patterns = {"opens": _FIRST_LINE, "closes": _LAST_LINE, "continues": _INNER_LINE}
    flags = F.struct(
        *(line.rlike(pattern).alias(name) for name, pattern in patterns.items())
    )
    return F.when(line.contains('"') & line.rlike(f"{_FIRST_LINE}|{_LAST_LINE}"), flags)


def _with_parser_state(boundaries: DataFrame) -> DataFrame:
    """Add each boundary's ``position`` and whether the parser is ``inside`` a record after it.

    A boundary that can both open and close a record toggles the state. Any other boundary, or the
    start of a file, is an anchor that sets it. The state is therefore derived from the latest
    anchor and the distance to it.
    """
    file_starts = boundaries.selectExpr(
        "path", "0L", "false", "false", "false"
    ).distinct()
    numbered = with_row_number(
        checkpoint(boundaries.union(file_starts), measured=False), ["path", "line_no"]
    )
    anchor = F.expr("if(opens and closes, null, struct(position, opens))")
    with_anchor = with_running_aggregate(
        numbered, ["position"], {"settled": anchor}, F.max
    )
    in_record = F.expr("(position - settled.position + int(settled.opens)) % 2 = 1")
    return with_anchor.withColumn("inside", in_record)


def _find_record_spans(lines: DataFrame) -> DataFrame:
    """Return the ``span`` of each record that is closed before another is opened."""
    boundaries = _with_parser_state(
        lines.filter("edge is not null").select("path", "line_no", "edge.*")
    )
    end_counts = with_running_aggregate(
        boundaries, ["position"], {"ends": F.expr("int(not (inside and continues))")}
    )
    # A closing boundary increments the end count, but still belongs to the record it closes.
    records = end_counts.groupBy("path", F.expr("ends - int(not inside)")).agg(
        F.expr("struct(min(line_no) as start, max(line_no) as stop) as span"),
        F.expr("any(not inside) as closed"),
    )
    return records.filter("closed and span.start < span.stop").select("path", "span")


def _with_spans(lines: DataFrame) -> DataFrame:
    """Add the record ``span`` that contains each line, if any."""
    block_sql = f"explode(sequence(span.start div {_BLOCK_LINES}, span.stop div {_BLOCK_LINES}))"
    blocks = (
        _find_record_spans(lines)
        .withColumn("block", F.expr(block_sql))
        .groupBy("path", "block")
    )
    candidates = skew_safe_join(
        lines.withColumn("block", F.expr(f"line_no div {_BLOCK_LINES}")),
        checkpoint(blocks.agg(F.collect_list("span").alias("spans"))),
        ["path", "block"],
        "left",
    )
    span_sql = "get(filter(spans, span -> line_no between span.start and span.stop), 0) as span"
    return candidates.select(*lines.columns, F.expr(span_sql))


def merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge each multi-line record into its first row, with the full text in ``line``.

    ``lines`` must have ``path``, a gapless ``line_no`` and :func:`record_boundary` as ``edge``. It
    is read several times, so materialize it first. Line breaks within a record become line feeds.
    """
    with_spans = _with_spans(lines)
    record_key = ["path", "span"]
    record_lines = checkpoint(with_spans.filter("span is not null"))
    inner_lines = record_lines.filter("line_no not in (span.start, span.stop)")
    malformed_lines = inner_lines.filter(~F.col("line").rlike(_INNER_LINE))
    invalid_spans = checkpoint(malformed_lines.select(record_key).distinct())

    merged_text_sql = (
        "array_join(sort_array(collect_list(struct(line_no, line))).line, '\n')"
    )
    first_row = F.min_by(F.struct(lines.drop("line").columns), "line_no")
    records = (
        skew_safe_join(record_lines, invalid_spans, record_key, "left_anti")
        .groupBy(record_key)
        .agg(first_row.alias("first"), F.expr(merged_text_sql).alias("line"))
        .select("first.*", "line")
    )
    unmerged_lines = with_spans.filter("span is null").unionByName(
        skew_safe_join(record_lines, invalid_spans, record_key, "left_semi")
    )
    return unmerged_lines.drop("span").unionByName(checkpoint(records, measured=False))
