"""Assemble packed pieces into padded training rows with loss masks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrogauge.llm.tokens import ID_BYTES
from metrogauge.sources.outputs import OutputFolder

_LOSS, _NO_LOSS = b"\1", b"\0"


def _concat_binary(array_column: str) -> Column:
    return F.aggregate(array_column, F.lit(b""), lambda acc, part: F.concat(acc, part))


def build_training_rows(
    pieces: DataFrame, max_tokens: int = 4096, *, pad_id: int = 0
) -> DataFrame:
    """Aggregate packed pieces into one training row per ``sequence_id``.

    Each row has ``ids`` and ``loss_mask`` in the pieces' binary formats, ``length`` and
    ``loss_tokens`` before padding, and ``segment_ends`` for restricting attention to each piece.
    Unless its length is a power of two, a row is padded to ``max_tokens`` with ``pad_id``. Padding
    is masked out of the loss.

    Each group is one sequence, so the packer's limit bounds the group size. A sequence longer than
    ``max_tokens`` raises an error and is never truncated. Tokens not covered by a mask count toward
    the loss. Pieces without a sequence or ids are dropped, ties in ``offset`` are broken by
    comparing bytes, and rows are not deduplicated. Empty input produces no rows, and other columns
    are ignored.
    """
    mask = F.col("loss_mask") if "loss_mask" in pieces.columns else F.lit(b"")
    token_count = F.expr(f"int(length(ids) div {ID_BYTES})")
    flags = F.rpad(F.ifnull(mask, F.lit(b"")), token_count, F.lit(_LOSS))
    piece = F.struct("offset", "ids", flags.alias("flags"), token_count.alias("size"))
    ends_sql = "aggregate(pieces.size, array(0), (ends, size) -> ends || array(array_max(ends) + size))"
    sequences = (
        pieces.filter("sequence_id is not null and length(ids) > 0")
        .groupBy("sequence_id")
        .agg(
            F.sort_array(F.collect_list(piece)).alias("pieces"),
            F.sum(token_count).alias("length"),
        )
        .withColumn("flags", _concat_binary("pieces.flags"))
    )
    padded_length = (
        F.when(
            F.col("length") > max_tokens,
            F.raise_error(f"a sequence exceeds {max_tokens} tokens"),
        )
        .when(F.bit_count("length") == 1, F.col("length").cast("int"))
        .otherwise(max_tokens)
    )
    pad_bytes = F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    nonzero_flags = F.replace(F.decode("flags", "ISO-8859-1"), F.lit(_NO_LOSS.decode()))
    return sequences.select(
        "sequence_id",
        F.rpad(_concat_binary("pieces.ids"), padded_length * ID_BYTES, pad_bytes).alias(
            "ids"
        ),
        F.rpad("flags", padded_length, F.lit(_NO_LOSS)).alias("loss_mask"),
        "length",
        F.length(nonzero_flags).cast("long").alias("loss_tokens"),
        F.expr(f"slice({ends_sql}, 2, size(pieces)) as segment_ends"),
    )


def write_training_rows(
    pieces: DataFrame, output: OutputFolder, max_tokens: int = 4096, *, pad_id: int = 0
) -> DataFrame:
    """Write the result of :func:`build_training_rows` as the ``sequences`` table and return it.

    Also writes ``pieces``, which maps each segment to its source example, and ``unplaced``, which
    holds the full examples not assigned to a sequence so that none is silently dropped. All three
    tables are written even if empty.
    """
    output.write_table(
        "pieces", pieces.filter("sequence_id is not null").drop("ids", "loss_mask")
    )
    output.write_table("unplaced", pieces.filter("sequence_id is null"))
    return output.write_table(
        "sequences", build_training_rows(pieces, max_tokens, pad_id=pad_id)
    )
