"""Find near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Distinct fingerprints are sorted by Gray rank and split into equal-sized shards. The bits common to
a shard's members form a leaf of the top-level :class:`GrayIndex`, which routes each fingerprint
only to shards that could contain a neighbour. Each shard builds a local index of its members and
emits only the edges needed to preserve the connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from metrogauge.llm.batches import (
    WordBatch,
    concat_ranges,
    apply_text_udf,
    find_run_offsets,
    make_separator_table,
)
from metrogauge.llm.columns import nest_columns, document_key
from metrogauge.llm.gray_index import GrayIndex
from metrogauge.operators.graph import connected_components
from metrogauge.operators.ordering import top_per_group, with_row_number
from metrogauge.operators.sizes import size_of
from metrogauge.operators.skew import (
    fits_in_broadcast,
    shuffle_partitions,
    skew_safe_join,
)
from metrogauge.operators.staging import stage_to_parquet

_SEED = 42
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)

# The top-level index is serialised with every task. At 16 bytes per shard, this caps it near 1 MB.
_MAX_SHARDS = 2**16
_MIN_SHARD_SIZE = 2**12


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = WordBatch(texts, make_separator_table().lower())
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    first_words = concat_ranges(words.bounds[:-1], shingle_counts)
    stops = (
        words.offsets[
            first_words
            + np.repeat(np.minimum(words.counts, shingle_words), shingle_counts)
        ]
        - 1
    )
    spans = map(slice, words.offsets[first_words].data, stops.data)
    shingles = map(words.data.tobytes().__getitem__, spans)
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(first_words)
    )

    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    bits = np.packbits(
        2 * np.hstack(bit_counts) > shingle_counts[:, None], axis=1, bitorder="little"
    )
    return pa.array(bits.view("<i8").ravel())


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the full text's 64-bit SimHash by strict majority vote over XXH64 shingle hashes.

    ASCII letters are lowercased, and every occurrence of a shingle is counted. A text shorter than
    ``shingle_words`` is a single shingle. Null texts and texts with no words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return apply_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), text, "long"
    )


def _add_gray_order_position(fingerprints: DataFrame) -> DataFrame:
    ranked = fingerprints.withColumn("rank", F.col("fingerprint"))
    rank = F.col("rank")
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", rank.bitwiseXOR(F.shiftrightunsigned(rank, shift))
        )
    return with_row_number(ranked, ["rank"]).drop("rank")


def _to_uint64(bits: pa.Array) -> np.ndarray:
    return bits.to_numpy().view(np.uint64)


def _pack_by_shard(
    shards: np.ndarray, bits: np.ndarray, positions: np.ndarray | None
) -> pa.RecordBatch:
    """Pack fingerprints into one array per shard. Position is set for members, null for probes."""
    order = np.argsort(shards, kind="stable")
    offsets = find_run_offsets(shards[order])
    first_indices = order[offsets[:-1]]
    columns = {
        "shard": shards[first_indices],
        "position": (
            pa.nulls(len(first_indices), pa.int64())
            if positions is None
            else positions[first_indices]
        ),
        "bits": pa.ListArray.from_arrays(
            offsets.astype(np.int32), bits[order].view(np.int64)
        ),
    }
    return pa.record_batch(columns)


def _route_to_shards(
    batches: Iterator[pa.RecordBatch],
    patterns: np.ndarray,
    masks: np.ndarray,
    max_distance: int,
) -> Iterator[pa.RecordBatch]:
    """Route each fingerprint to its own shard as a member and to candidate shards as a probe.

    Each pair of shards is probed in one direction only. The shard with fewer common bits sends the
    probes, because it would otherwise receive most of the table.
    """
    shard_index = GrayIndex(patterns, masks)
    shard_rank = np.bitwise_count(masks).astype(np.int64) * len(masks) + np.arange(
        len(masks)
    )
    for batch in batches:
        source_shards = batch["shard"].to_numpy()
        bits = _to_uint64(batch["fingerprint"])
        yield _pack_by_shard(source_shards, bits, batch["position"].to_numpy())
        probe_indices, target_shards = map(
            np.concatenate, zip(*shard_index.within(bits, max_distance))
        )
        should_probe = (
            shard_rank[target_shards] > shard_rank[source_shards[probe_indices]]
        )
        yield _pack_by_shard(
            target_shards[should_probe], bits[probe_indices[should_probe]], None
        )


class _Shard:
    """A shard's Gray-ordered fingerprints, with a local index and a union-find structure."""

    def __init__(self, members: np.ndarray, max_distance: int):
        self._members = members
        self._max_distance = max_distance
        self._index = GrayIndex(members)
        self._parents = np.arange(len(members))

    def _roots(self, indices: np.ndarray) -> np.ndarray:
        roots = self._parents[indices]
        while ((parents := self._parents[roots]) != roots).any():
            self._parents[indices] = roots = parents
        return roots

    def inner_links(self) -> pa.RecordBatch:
        """Compute local components and return an edge from each non-root member to its root."""
        for left, right in self._index.within(self._members, self._max_distance):
            while (unmerged := left != right).any():
                left = self._roots(left[unmerged])
                right = self._roots(right[unmerged])
                np.minimum.at(
                    self._parents, np.maximum(left, right), np.minimum(left, right)
                )
        non_roots = np.flatnonzero(self._parents != np.arange(len(self._members)))
        return self._links(self._members[non_roots], self._roots(non_roots))

    def links_from(self, probes: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield an edge from each probe to every local component in which it has a neighbour."""
        for probe_indices, member_indices in self._index.within(
            probes, self._max_distance
        ):
            if len(probe_indices):
                probe_indices, roots = np.unique(
                    [probe_indices, self._roots(member_indices)], axis=1
                )
                yield self._links(probes[probe_indices], roots)

    def _links(self, bits: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
        endpoints = bits.view(np.int64), self._members[roots].view(np.int64)
        return pa.record_batch(list(endpoints), ["one", "other"])


def _link_within_shards(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges by indexing one shard in memory at a time and streaming its probes."""
    rows = (row for batch in batches for row in zip(*batch.columns))
    for (_, is_member), group in groupby(
        rows, lambda row: (row[0].as_py(), row[1].is_valid)
    ):
        fingerprint_arrays = (_to_uint64(bits.values) for _, _, bits in group)
        if is_member:
            shard = _Shard(np.concatenate(list(fingerprint_arrays)), max_distance)
            yield shard.inner_links()
        else:
            for probes in fingerprint_arrays:
                yield from shard.links_from(probes)


def find_hamming_links(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Link distinct fingerprints into the same components as all pairs within ``max_distance``."""
    if max_distance < 0 or shard_size < 1:
        raise ValueError("max_distance cannot be negative, nor a shard empty")
    num_rows = size_of(fingerprints).rows
    num_partitions = shuffle_partitions(fingerprints.sparkSession)
    if not num_rows:
        return fingerprints.selectExpr("fingerprint as one", "fingerprint as other")
    rows_per_partition = max(math.ceil(num_rows / num_partitions), _MIN_SHARD_SIZE)
    shard_size = max(
        min(shard_size, rows_per_partition), math.ceil(num_rows / _MAX_SHARDS)
    )
    ordered = _add_gray_order_position(fingerprints.select("fingerprint"))
    sharded = ordered.withColumn("shard", F.expr(f"(position - 1) div {shard_size}"))

    and_bits = F.bit_and("fingerprint")
    or_bits = F.bit_or("fingerprint")
    leaves = sharded.groupBy("shard").agg(
        and_bits, F.bitwise_not(and_bits.bitwiseXOR(or_bits))
    )
    _, patterns, masks = map(_to_uint64, leaves.toArrow().sort_by("shard").columns)
    route = partial(
        _route_to_shards, patterns=patterns, masks=masks, max_distance=max_distance
    )
    return (
        sharded.mapInArrow(route, "shard long, position long, bits array<long>")
        .repartitionById(len(patterns), F.col("shard").cast("int"))
        .sortWithinPartitions("shard", F.col("position").asc_nulls_last())
        .mapInArrow(
            partial(_link_within_shards, max_distance=max_distance),
            "one long, other long",
        )
    )


def _find_component_leaders(
    doc_fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Map each ``fingerprint`` to its ``leader``, the minimum document ``key`` in its component."""
    vertices = stage_to_parquet(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("key").alias("leader"))
    )
    components = connected_components(
        find_hamming_links(vertices, max_distance, shard_size)
    )
    members = stage_to_parquet(
        vertices.join(components.toDF("fingerprint", "component"), "fingerprint")
    )
    component_leaders = members.groupBy("component").agg(
        F.min("leader").alias("leader")
    )
    assignments = skew_safe_join(
        members.drop("leader"), component_leaders, "component"
    ).select("fingerprint", "leader")
    return (
        vertices.union(assignments)
        .groupBy("fingerprint")
        .agg(F.min("leader").alias("leader"))
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int = 2**22,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, :func:`simhash` ``fingerprint`` and ``component_id`` of each row.

    Fingerprints that differ in at most ``max_distance`` bits are linked, and the component id is
    the minimum id in the connected component. The search is exact. Texts are read once, in full,
    and fingerprints are deduplicated before the search.

    Null texts and texts with no words have fingerprint 0 and are matched normally. Duplicate rows
    and rows with a null id are all returned; the component id is null only if every member's id is
    null. Empty input gives empty output. All other columns are ignored.

    Args:
        shard_size: Maximum fingerprints indexed per task, raised if needed to stay within 65,536
            shards. Does not affect the result.
    """
    fingerprint = simhash(F.col(text_column), shingle_words).alias("fingerprint")
    doc_fingerprints = stage_to_parquet(
        documents.select(document_key(id_column, text_column).alias("key"), fingerprint)
    )
    leaders = stage_to_parquet(
        _find_component_leaders(doc_fingerprints, max_distance, shard_size)
    )
    return skew_safe_join(doc_fingerprints, leaders, "fingerprint").select(
        F.col("key.id").alias(id_column),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int = 2**22,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all columns, per group from :func:`find_near_duplicate_groups`.

    Keeps the row with the minimum id, with nulls last. Ties are broken by text digest, then
    arbitrarily for rows with the same id and text. Only the keys of duplicates are joined back, so
    texts avoid a full shuffle when those keys can be broadcast and are shuffled once otherwise.
    """
    key = document_key(id_column, text_column)
    fingerprint = simhash(F.col(text_column), shingle_words).alias("fingerprint")
    doc_fingerprints = stage_to_parquet(documents.select(key.alias("key"), fingerprint))
    leaders = _find_component_leaders(
        doc_fingerprints, max_distance, shard_size
    ).selectExpr("leader as key", "true as leads")
    key_stats = (
        leaders.union(doc_fingerprints.selectExpr("key", "false"))
        .groupBy("key")
        .agg(F.expr("any(leads) as leads"), F.expr("count_if(not leads) as copies"))
    )
    duplicate_keys = stage_to_parquet(
        key_stats.filter("not leads or copies > 1").drop("copies")
    )
    # Staged key fields are nullable. Cast now, as an implicit cast in the join reshuffles the texts.
    rows = nest_columns(documents, key=key.cast(duplicate_keys.schema["key"].dataType))

    def deduplicate_by_key(df: DataFrame) -> DataFrame:
        return top_per_group(df, ["key"], ["key"], 1).drop("position")

    if not fits_in_broadcast(duplicate_keys):
        non_leader_keys = duplicate_keys.filter("not leads").hint("merge")
        return (
            deduplicate_by_key(rows)
            .join(non_leader_keys, "key", "left_anti")
            .select("row.*")
        )
    result = rows.join(F.broadcast(duplicate_keys), "key", "left_anti")
    duplicate_leaders = duplicate_keys.filter("leads")
    if not duplicate_leaders.isEmpty():
        result = result.union(
            deduplicate_by_key(
                rows.join(F.broadcast(duplicate_leaders), "key", "left_semi")
            )
        )
    return result.select("row.*")
