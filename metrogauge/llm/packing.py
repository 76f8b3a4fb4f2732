"""Best-fit sequence packing, planned from a histogram of piece lengths.

Pieces of equal length are interchangeable, so best-fit decreasing can run on counts (Krell, Kosec,
Perez and Fitzgibbon, "Efficient sequence packing without cross-contamination", 2021). The plan has
at most two layouts per length, and each layout has fewer than ``sqrt(2 * capacity)`` lengths, so
the plan size is bounded by the capacity regardless of corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogauge.llm.columns import nest_columns, unnest_columns
from metrogauge.operators.ordering import with_row_number
from metrogauge.operators.staging import stage_to_parquet

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "pieces",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


class Layout(NamedTuple):
    """A group of ``sequences`` with the same ``contents``, as (length, piece count) pairs."""

    room: int
    sequences: int
    contents: tuple[tuple[int, int], ...] = ()

    def holding(self, length: int, num_pieces: int, num_sequences: int) -> Layout:
        """Return a layout for ``num_sequences`` sequences, each with ``num_pieces`` more pieces."""
        return Layout(
            self.room - length * num_pieces,
            num_sequences,
            (*self.contents, (length, num_pieces)),
        )


def plan_layouts(histogram: Mapping[int, int], capacity: int) -> list[Layout]:
    """Compute the exact best-fit decreasing layouts from a histogram of piece lengths.

    Each piece is assigned to the fullest sequence it fits in. That sequence remains the best fit
    until no further piece fits, so all sequences of one layout are filled in a single step.
    """
    layouts: list[Layout] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            best_fit = bisect_left(layouts, (length,))
            layout = (
                layouts.pop(best_fit)
                if best_fit < len(layouts)
                else Layout(capacity, remaining)
            )
            per_sequence = min(layout.room // length, remaining)
            num_filled = min(layout.sequences, remaining // per_sequence)
            insort(layouts, layout.holding(length, per_sequence, num_filled))
            if layout.contents and num_filled < layout.sequences:
                insort(
                    layouts, layout._replace(sequences=layout.sequences - num_filled)
                )
            remaining -= per_sequence * num_filled
    return layouts


def _iter_slots(layouts: list[Layout]) -> Iterator[tuple[int, ...]]:
    """Yield the range of piece ranks and their placement for each length in each layout."""
    assigned_counts, sequence_id = Counter(), 0
    for layout in layouts:
        offset = 0
        for length, per_sequence in layout.contents:
            yield length, assigned_counts[
                length
            ], per_sequence * layout.sequences, per_sequence, sequence_id, offset
            assigned_counts[length] += per_sequence * layout.sequences
            offset += per_sequence * length
        sequence_id += layout.sequences


def _build_slot_table(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    lengths = sorted(histogram)
    rank_offsets = dict(
        zip(lengths, accumulate(map(histogram.get, lengths), initial=0))
    )
    rows = [
        {**dict(zip(_SLOT_COLUMNS, slot)), "shorter": rank_offsets[slot[0]]}
        for slot in _iter_slots(plan_layouts(histogram, capacity))
    ]
    schema = pa.schema([(name, pa.int64()) for name in (*_SLOT_COLUMNS, "shorter")])
    return pa.Table.from_pylist(rows, schema)


def pack_pieces(
    pieces: DataFrame,
    *,
    capacity: int = 2048,
    length_column: str = "length",
    key_columns: tuple[str, ...] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Pieces of equal length are ranked by a hash of ``key_columns``, which may contain nulls. Ranking
    uses a range-partitioned sort, so a heavily skewed length is distributed across all tasks.
    Duplicate rows each get their own slot. A piece whose length is null or outside 1 to
    ``capacity`` is returned unassigned, and empty input gives empty output. Other columns are
    preserved unless they share a name with an output column.
    """
    length = F.col(length_column).cast("long")
    staged_pieces = stage_to_parquet(
        nest_columns(
            pieces,
            number=F.monotonically_increasing_id(),
            length=F.when(length.between(1, capacity), length),
            luck=F.xxhash64(*key_columns),
        )
    )
    valid_pieces = staged_pieces.drop("row").filter("length is not null")
    histogram = dict(valid_pieces.groupBy("length").count().collect())
    slots = pieces.sparkSession.createDataFrame(_build_slot_table(histogram, capacity))

    rank_within_length = F.col("position") - 1 - F.col("shorter")
    assignments = (
        with_row_number(valid_pieces, ["length", "luck", "number"])
        .join(F.broadcast(slots), "length")
        .withColumn("slot", rank_within_length - F.col("first_rank"))
        .filter("slot >= 0 and slot < pieces")
        .selectExpr(
            "number",
            "first_sequence + slot div per_sequence as sequence_id",
            "first_offset + slot % per_sequence * length as offset",
        )
    )
    packed = staged_pieces.join(assignments.hint("shuffle_hash"), "number", "left")
    return unnest_columns(
        packed, sequence_id=F.col("sequence_id"), offset=F.col("offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' concatenated ``ids`` and ``offsets``.

    Each group is one sequence, so its size is bounded by the capacity. Pieces with a null sequence
    or null ids are dropped, offset ties are broken by byte order, and duplicate rows are kept.
    Empty input gives empty output, and other columns are ignored.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(sorted_pieces["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x))
    sequences = packed.dropna(subset=["sequence_id", "ids"]).groupBy("sequence_id")
    return sequences.agg(ids.alias("ids"), sorted_pieces["offset"].alias("offsets"))
