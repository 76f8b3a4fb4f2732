"""Vector bin packing of examples into sequences, with limits on tokens, segments and loss tokens.

An example's demand and a sequence's remaining capacity are vectors normalized by those limits.
Sequences are filled one at a time, always with the example that fits and whose demand has the
largest weighted dot product with the remaining capacity (Panigrahy, Talwar, Uyeda and Wieder,
"Heuristics for vector bin packing", 2011). A sequence near its loss token limit therefore favors
examples with long prompts.

Each task packs its own partition, one bounded pool at a time, to avoid shuffling token ids. Only
the last, unfinished sequence of each task is shuffled and repacked with those of other tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metrogauge.llm.batches import iter_chunks
from metrogauge.llm.columns import unnest_columns
from metrogauge.llm.tokens import ID_BYTES, make_batch_encoder
from metrogauge.operators.staging import stage_to_parquet

# Number of low bits in a sequence id used for the per-task counter. Higher bits identify the task.
_SEQUENCE_BITS = 32
_POOL_BYTES = 2**25
_PLACEMENT_COLUMNS = ("length", "loss_tokens", "sequence_id", "offset")

Batches = Iterator[pa.RecordBatch]


class SequenceLimits(NamedTuple):
    """Capacity limits for a single sequence."""

    tokens: int = 4096
    segments: int = 128
    loss_tokens: int = 4096


class Piece(NamedTuple):
    """A span of ``length`` tokens from an example, beginning at token offset ``start``."""

    example: int
    start: int
    length: int
    loss_tokens: int


class ExamplePool:
    """A pool of examples to pack, each represented by its per-token loss mask.

    Args:
        max_padding: If more token capacity than this remains and no example fits, one is split to
            fill it. If None, nothing is split and examples that exceed the limits stay ``unplaced``.
    """

    def __init__(
        self,
        masks: list[np.ndarray],
        limits: SequenceLimits,
        max_padding: int | None = None,
    ):
        self._masks = masks
        self._max_padding = max_padding
        self._limits = np.array(limits)
        self._starts = [0] * len(masks)
        sizes = [(len(mask), 1, np.count_nonzero(mask)) for mask in masks]
        self._demands = np.array(sizes, float).reshape(-1, len(limits)).T.copy()
        self._waiting = self._demands[0] > 0
        if max_padding is None:
            self._waiting = self._fitting(self._limits)
        self.unplaced = [
            Piece(i, 0, *sizes[i][::2]) for i in np.flatnonzero(~self._waiting)
        ]
        self._total = self._demands[:, self._waiting].sum(1)
        # Weight each dimension by the pool's total demand, so the tightest limit dominates.
        self._weights = self._total / self._limits**3.0

    def _fitting(self, capacity: np.ndarray) -> np.ndarray:
        return (
            self._waiting
            & (self._demands[0] <= capacity[0])
            & (self._demands[2] <= capacity[2])
        )

    def _unreserved(self, capacity: np.ndarray, future_slots: float) -> np.ndarray:
        """Return the capacity left after reserving space for the shortest examples.

        Space is reserved only if later sequences have too few segment slots. The dot product favors
        long examples, so the last sequences would otherwise hit the segment limit nearly empty.
        """
        num_reserved = int(min(self._total[1] - future_slots, capacity[1])) - 1
        if num_reserved < 1 or self._total[1] <= capacity[1]:
            return capacity
        pending = self._demands[:, self._waiting]
        shortest = pending[
            :, np.argpartition(pending[0], num_reserved - 1)[:num_reserved]
        ]
        return (capacity - shortest.sum(1)).clip(min=0)

    def _best_fit(self, capacity: np.ndarray, unreserved: np.ndarray) -> Piece | None:
        scores = np.where(
            self._fitting(unreserved), (self._weights * capacity) @ self._demands, -1
        )
        best = int(scores.argmax())
        length, _, loss_tokens = map(int, self._demands[:, best])
        return (
            Piece(best, self._starts[best], length, loss_tokens)
            if scores[best] >= 0
            else None
        )

    def _filling(self, capacity: np.ndarray) -> Piece | None:
        """Return as much of the longest example as fits, since it most likely needs splitting."""
        longest = int((self._demands[0] * self._waiting).argmax())
        start = self._starts[longest]
        loss_token_counts = np.cumsum(
            self._masks[longest][start : start + int(capacity[0])]
        )
        length = int(np.searchsorted(loss_token_counts, capacity[2], "right"))
        return (
            Piece(longest, start, length, int(loss_token_counts[length - 1]))
            if length
            else None
        )

    def _next_piece(self, capacity: np.ndarray, unreserved: np.ndarray) -> Piece | None:
        piece = self._best_fit(capacity, unreserved)
        if self._max_padding is None or (piece and capacity[1] > 1):
            return piece
        length = piece.length if piece else 0
        is_empty = capacity[0] == self._limits[0]
        if capacity[0] - length <= self._max_padding and (piece or not is_empty):
            return piece
        split_piece = self._filling(unreserved)
        return split_piece if split_piece and split_piece.length > length else piece

    def _take(self, piece: Piece) -> None:
        is_last_piece = piece.length == self._demands[0, piece.example]
        consumed = piece.length, is_last_piece, piece.loss_tokens
        self._starts[piece.example] += piece.length
        self._demands[:, piece.example] -= consumed
        self._total -= consumed
        self._waiting[piece.example] = not is_last_piece

    def sequences(self) -> Iterator[list[Piece]]:
        """Yield packed sequences until no pending examples remain."""
        # A sequence that ends in a split has one fewer segment slot for whole examples.
        slots = self._limits[1] - (self._max_padding is not None)
        while self._total[1]:
            future_slots = (np.ceil(self._total / self._limits).max() - 1) * slots
            capacity, pieces = self._limits.astype(float), []
            while self._total[1] and capacity[0] and capacity[1]:
                unreserved = self._unreserved(capacity, future_slots)
                piece = self._next_piece(capacity, unreserved)
                if not piece and unreserved is not capacity:
                    piece = self._next_piece(capacity, capacity)
                if not piece:
                    break
                self._take(piece)
                pieces.append(piece)
                capacity = capacity - (piece.length, 1, piece.loss_tokens)
            yield pieces


def _decode_loss_mask(ids: bytes, flags: bytes | None) -> np.ndarray:
    length = len(ids) // ID_BYTES
    return np.frombuffer((flags or b"")[:length].ljust(length, b"\1"), np.uint8) != 0


@dataclass(frozen=True)
class _Packer:
    """Packs the examples of one partition into sequences."""

    limits: SequenceLimits
    max_padding: int | None
    pool_size: int

    def __post_init__(self):
        if min(*self.limits, self.pool_size) < 1 or (self.max_padding or 0) < 0:
            raise ValueError(
                "limits and pool_size must be positive, and max_padding not negative"
            )

    def _packed(
        self, examples: pa.RecordBatch, first_id: int
    ) -> tuple[pa.RecordBatch, int]:
        """Pack one pool and return a batch with one row per piece, plus the last sequence id."""
        ids = examples["ids"].to_pylist()
        flags = examples["loss_mask"].to_pylist()
        masks = list(map(_decode_loss_mask, ids, flags))
        pool = ExamplePool(masks, self.limits, self.max_padding)
        token_counts = pa.array(map(len, masks))
        placements = [(*piece, None, None) for piece in pool.unplaced]
        sequence_id = first_id
        for sequence_id, pieces in enumerate(pool.sequences(), first_id):
            offset = 0
            for piece in pieces:
                placements.append((*piece, sequence_id, offset))
                offset += piece.length

        def slice_pieces(values: list[bytes | None], width: int) -> pa.Array:
            spans = (
                (values[i], start * width, (start + length) * width)
                for i, start, length, *_ in placements
            )
            return pa.array(
                [value and value[start:end] for value, start, end in spans], pa.binary()
            )

        example_indices, starts, *placement_arrays = (
            pa.array(column, pa.int64()) for column in zip(*placements)
        )
        columns = {
            "row": examples["row"].take(example_indices),
            "ids": slice_pieces(ids, ID_BYTES),
            "loss_mask": slice_pieces(flags, 1),
            "start": pc.add(examples["start"].take(example_indices), starts),
            "example_tokens": pc.coalesce(
                examples["example_tokens"], token_counts
            ).take(example_indices),
        }
        return (
            pa.record_batch(columns | dict(zip(_PLACEMENT_COLUMNS, placement_arrays))),
            sequence_id,
        )

    def _pools(self, batches: Batches) -> Iterator[list[pa.RecordBatch]]:
        buffer, step = [], math.ceil(self.pool_size / 8)
        sub_batches = (
            batch.slice(start, step)
            for batch in batches
            for start in range(0, len(batch), step)
        )
        for sub_batch in sub_batches:
            for chunk in iter_chunks(sub_batch["ids"], _POOL_BYTES):
                buffer.append(sub_batch[chunk])
                buffer_bytes = sum(buffered["ids"].nbytes for buffered in buffer)
                if (
                    sum(map(len, buffer)) >= self.pool_size
                    or buffer_bytes >= _POOL_BYTES
                ):
                    yield buffer
                    buffer = []
        if buffer:
            yield buffer

    def pack(self, batches: Batches, final: bool = False) -> Batches:
        """Pack a partition, carrying each pool's last sequence over into the next pool.

        The partition's last sequence is flagged as ``open``.
        """
        next_id, carryover = (
            2 * TaskContext.get().partitionId() + final
        ) << _SEQUENCE_BITS, []
        for pool_batches in self._pools(batches):
            schema = pool_batches[0].schema
            requeued = [
                pieces.select(schema.names).cast(schema) for pieces in carryover
            ]
            pieces, next_id = self._packed(
                pa.concat_batches(requeued + pool_batches), next_id
            )
            is_last = pc.equal(pieces["sequence_id"], next_id).fill_null(False)
            pieces = pieces.append_column("open", is_last)
            carryover = [pieces.filter(is_last)]
            yield pieces.filter(pc.invert(is_last))
        yield from carryover


def _waiting(
    df: DataFrame, ids: Column, loss_mask: Column, *drop_columns: str
) -> DataFrame:
    passthrough = (
        F.struct("*")
        .withField("start", F.lit(0))
        .dropFields("ids", "loss_mask", *drop_columns)
    )
    return df.select(
        passthrough.alias("row"),
        F.ifnull(ids.cast("binary"), F.lit(b"")).alias("ids"),
        loss_mask.cast("binary").alias("loss_mask"),
        F.expr("0L as start"),
        F.expr("bigint(null) as example_tokens"),
    )


def _run_packing_pass(
    input_df: DataFrame, pack_partition: Callable[[Batches], Batches], packer: _Packer
) -> DataFrame:
    """Pack each partition, stage the result to Parquet, then repack the open sequences together."""
    result_ddl = ", ".join(
        [*(f"{name} long" for name in _PLACEMENT_COLUMNS), "open boolean"]
    )
    schema = StructType(
        [*input_df.schema, *StructType.fromDDL(result_ddl)]
    ).toNullable()
    pieces = stage_to_parquet(
        input_df.mapInArrow(pack_partition, schema), measured=False
    )
    open_pieces = pieces.filter("open")
    if num_partitions := math.ceil(open_pieces.count() / packer.pool_size):
        repacked = (
            open_pieces.repartition(
                num_partitions, F.pmod(F.xxhash64("sequence_id"), F.lit(num_partitions))
            )
            .sortWithinPartitions("sequence_id", "offset")
            .select(input_df.columns)
            .mapInArrow(partial(packer.pack, final=True), schema)
        )
        pieces = pieces.filter("not open").union(
            stage_to_parquet(repacked, measured=False)
        )
    return unnest_columns(
        pieces,
        **{name: F.col(name) for name in (*input_df.columns[1:], *_PLACEMENT_COLUMNS)},
    )


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    *,
    max_padding: int | None = None,
    pool_size: int = 2048,
) -> DataFrame:
    """Pack examples into sequences that satisfy all ``limits`` and return one row per piece.

    Each example has ``ids`` (binary, 32 bits per token) and an optional ``loss_mask`` (binary, one
    byte per token, where 0 excludes the token from the loss). Tokens not covered by the mask count
    toward the loss. Each piece has its slice of both, its ``start`` within the ``example_tokens``,
    its ``length`` and ``loss_tokens``, and its ``sequence_id`` and ``offset``. Pieces in a sequence
    are contiguous from offset 0. The result is materialized, so executor loss cannot change it.
    Identical input partitions produce identical sequences.

    Examples with null or empty ids get a null ``sequence_id``, as do examples that exceed the
    limits when splitting is disabled. Ties go to the earlier row, rows are not deduplicated, and
    empty input produces empty output. Other columns, including nulls, are copied to every piece of
    an example unless their names collide with an output column.

    Args:
        max_padding: None disables splitting, as required for instruction data. Otherwise, examples
            may be split whenever a sequence would need more than this many padding tokens.
        pool_size: Number of candidate examples per pool. Larger pools take more time per example.
    """
    packer = _Packer(limits, max_padding, pool_size)
    mask = F.col("loss_mask") if "loss_mask" in examples.columns else F.lit(None)
    return _run_packing_pass(
        _waiting(examples, F.col("ids"), mask), packer.pack, packer
    )


def pack_texts(
    documents: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    tokenizer_file: str | None = None,
    *,
    end_id: int = 0,
    max_padding: int | None = 8,
    pool_size: int = 2048,
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents and pack them on the same worker, as in :func:`pack_examples`.

    ``end_id`` is appended to each text's ids, and all tokens count toward the loss. A null or empty
    text produces only ``end_id``. The text column is dropped from the output.
    """
    packer = _Packer(limits, max_padding, pool_size)
    encode = make_batch_encoder(documents.sparkSession, tokenizer_file)

    def tokenize(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice, ids in encode(batch["ids"], end_id):
                yield batch[row_slice].set_column(1, "ids", ids)

    input_df = _waiting(
        documents, F.col(text_column).cast("string"), F.lit(None), text_column
    )
    return _run_packing_pass(
        input_df, lambda batches: packer.pack(tokenize(batches)), packer
    )
