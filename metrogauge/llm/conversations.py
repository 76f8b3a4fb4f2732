"""Convert chat turns into tokenized training examples with loss masks."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrogauge.llm.tokens import ID_BYTES, make_batch_encoder
from metrogauge.operators.ordering import first_per_key


def _build_loss_mask(ids_column: str, include_in_loss: Column) -> Column:
    num_tokens = F.expr(f"int(octet_length({ids_column}) div {ID_BYTES})")
    return F.repeat(F.char(include_in_loss.cast("int")), num_tokens).cast("binary")


def _concat_binary(parts: Column) -> Column:
    return F.aggregate(parts, F.lit(b""), lambda acc, part: F.concat(acc, part))


def build_conversation_examples(
    turns: DataFrame,
    tokenizer_file: str | None = None,
    *,
    end_id: int = 0,
    roles_to_train: Sequence[str] = ("assistant",),
    max_turns: int = 64,
) -> DataFrame:
    """Build examples for packing from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    The output has ``conv_id``, ``first_turn``, ``ids`` and ``loss_mask``. Each turn is encoded as
    its role and a colon, then its full text and ``end_id``. Only the last two contribute to the
    loss, and only for ``roles_to_train``. Conversations are split into a new example every
    ``max_turns`` turn numbers to bound the group size.

    Rows are deduplicated by conversation and turn, including null keys, keeping the first by role
    and text. A null turn forms its own example, and null roles and texts are treated as empty.
    Empty input produces no examples, and other columns are ignored.
    """
    encode = make_batch_encoder(turns.sparkSession, tokenizer_file)

    def to_ids(text: Column, eos_id: int | None) -> Column:
        def tokenize(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays([ids for _, ids in encode(texts, eos_id)])

        return F.arrow_udf(tokenize, "binary")(text)

    deduplicated = first_per_key(turns, ["conv_id", "turn"], ["role", "text"], [])
    header = to_ids(F.concat_ws("", "role", F.lit(":")), None)
    body = to_ids(F.col("text"), end_id)
    tokenized = deduplicated.withColumns({"head": header, "body": body})
    include_in_loss = F.col("role").isin(*roles_to_train).eqNullSafe(True)
    mask = F.concat(
        _build_loss_mask("head", F.lit(False)),
        _build_loss_mask("body", include_in_loss),
    )
    encoded_turn = F.struct(
        "turn", F.concat("head", "body").alias("ids"), mask.alias("loss_mask")
    )
    sorted_turns = F.sort_array(F.collect_list(encoded_turn))
    return (
        tokenized.groupBy(
            "conv_id", F.floor(F.col("turn") / max_turns).alias("stretch")
        )
        .agg(
            F.min("turn").alias("first_turn"),
            *(
                _concat_binary(sorted_turns[name]).alias(name)
                for name in ("ids", "loss_mask")
            ),
        )
        .drop("stretch")
    )
