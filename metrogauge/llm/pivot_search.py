"""Exact top-k search over vectors keyed by their nearest pivot and their distance from it.

Based on Jagadish, Ooi, Tan, Yu and Zhang, "iDistance" (2005). Sorted by that key, a range of vectors
forms an annulus around a pivot, and the triangle inequality bounds its distance from a query. Each
query first searches its home shard, which covers its own key. It then probes only the shards that
could beat its k-th score, scanning annuli by descending upper bound until the rest can be pruned.

Queries are routed before any shard is shuffled. Each shard is then replicated once per task-sized
batch of its queries, and skipped if it has none, so shuffle volume scales with the number of probes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from metrogauge.llm.batches import lengths_to_offsets, find_run_offsets
from metrogauge.llm.training import bounded_sample
from metrogauge.operators.ordering import top_per_group, with_row_number
from metrogauge.operators.skew import shuffle_partitions
from metrogauge.operators.staging import stage_to_parquet

METRICS = ("inner_product", "euclidean")

# The directory has a 40-byte entry per shard and per pivot, and is serialised with the tasks.
_MAX_SHARDS = 2**16
_MAX_TASKS = 2**17
# Smaller shards would cost more in query replication than they gain in parallelism.
_MIN_SHARD_SIZE = 512
_ANNULUS_SIZE = 256
_BOUNDS_BATCH_SIZE = 2**17
_KMEANS_ITERATIONS = 8
# Bounds are relaxed by this fraction of the squared norms, well above any rounding error.
_TOLERANCE = 1e-6

_INT64_INFO = np.iinfo(np.int64)


class Annuli(NamedTuple):
    """Statistics per range of vectors: pivot, min and max distance to it, and max norm."""

    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    longest: np.ndarray


@dataclass(frozen=True)
class PivotIndex:
    """The stored index ``entries``, and a directory mapping ``shards`` to their ``annuli``."""

    pivots: np.ndarray
    entries: DataFrame
    shards: np.ndarray
    annuli: Annuli


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dtype: type = float) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    mask = np.arange(lengths.max(initial=1)) < lengths[:, None]
    components = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros(mask.shape, dtype)
    matrix[mask] = components
    return matrix


def _inner_products(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    shared_dims = min(rows.shape[1], columns.shape[1])
    return rows[:, :shared_dims] @ columns[:, :shared_dims].T


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return (vectors * vectors).sum(1)


def _squared_distances(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return (
        _squared_norms(rows)[:, None]
        + _squared_norms(columns)
        - 2 * _inner_products(rows, columns)
    ).clip(min=0)


def _has_integer_elements(df: DataFrame, vector_column: str = "vector") -> bool:
    return isinstance(df.schema[vector_column].dataType.elementType, IntegralType)


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    element_type = "long" if _has_integer_elements(df, vector_column) else "double"
    vectors = df.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).cast(f"array<{element_type}>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    return vectors.filter(F.isnotnull("id") & is_finite)


def _choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Choose pivots with a few k-means iterations. Their quality affects speed, not correctness."""
    points = np.unique(sample, axis=0) if len(sample) else np.zeros((1, 1))
    pivots = np.random.default_rng(0).permutation(points)[:count]
    for _ in range(_KMEANS_ITERATIONS):
        nearest = _squared_distances(points, pivots).argmin(1)
        pivots = np.array(
            [points[nearest == pivot].mean(0) for pivot in np.unique(nearest)]
        )
    return _order_by_nearest_neighbor(pivots)


def _order_by_nearest_neighbor(pivots: np.ndarray) -> np.ndarray:
    """Order pivots by a greedy nearest-neighbour tour, so that nearby pivots share a shard."""
    distances = _squared_distances(pivots, pivots)
    tour = [0]
    while len(tour) < len(pivots):
        distances[:, tour[-1]] = np.inf
        tour.append(distances[tour[-1]].argmin())
    return pivots[tour]


def build_index(
    vectors: DataFrame,
    *,
    pivots: int = 64,
    sample_size: int = 4096,
    shard_size: int = 2**15,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> PivotIndex:
    """Sort vectors by pivot and distance, and store equal-sized shards regardless of pivot skew.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are treated as zero-padded, and other columns are ignored.

    Args:
        sample_size: Maximum number of rows sampled to choose the ``pivots``.
        shard_size: Maximum vectors per shard, unless that would exceed 65,536 shards. A small index
            uses smaller shards, about one per task.
    """
    valid_vectors = _filter_valid_vectors(vectors, id_column, vector_column)
    sample = bounded_sample(valid_vectors, sample_size, ["id"], "vector").toArrow()
    centroids = _choose_pivots(_to_matrix(sample["vector"]), pivots)

    @F.arrow_udf("pivot long, distance double, length double")
    def compute_index_key(batch: pa.Array) -> pa.Array:
        matrix = _to_matrix(batch)
        sq_distances = _squared_distances(matrix, centroids)
        fields = (
            sq_distances.argmin(1),
            np.sqrt(sq_distances.min(1)),
            np.sqrt(_squared_norms(matrix)),
        )
        return pa.StructArray.from_arrays(fields, ["pivot", "distance", "length"])

    keyed = valid_vectors.withColumn("key", compute_index_key("vector")).select(
        "id", "vector", "key.*"
    )
    ordered = with_row_number(keyed, ["pivot", "distance", "id"])
    num_vectors = ordered.count()
    vectors_per_task = max(
        math.ceil(num_vectors / shuffle_partitions(vectors.sparkSession)),
        _MIN_SHARD_SIZE,
    )
    shard_size = max(
        min(shard_size, vectors_per_task), math.ceil(num_vectors / _MAX_SHARDS)
    )
    entries = ordered.withColumn("shard", F.expr(f"(position - 1) div {shard_size}"))
    extents = F.min("distance"), F.max("distance"), F.max("length")
    directory = (
        entries.groupBy("shard", "pivot").agg(*extents).toArrow().sort_by("shard")
    )
    shards, *annuli = (column.to_numpy() for column in directory.columns)
    return PivotIndex(centroids, entries, shards, Annuli(*annuli))


class _TopKBuffer:
    """Running top-k results per query, initialised with the threshold entry a result must beat."""

    def __init__(self, thresholds: np.ndarray, threshold_ids: np.ndarray, k: int):
        self.scores, self.ids = (
            np.repeat(initial[:, None], k, 1) for initial in (thresholds, threshold_ids)
        )

    def offer(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Update the given queries' top k from their score matrix against the vectors ``ids``."""
        kth_score = self.scores[query_indices, -1:]
        kth_id = self.ids[query_indices, -1:]
        rows, columns = np.nonzero(
            (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))
        )
        updated_queries = np.unique(query_indices[rows])
        k = self.scores.shape[1]
        query_keys = np.concatenate(
            [np.repeat(updated_queries, k), query_indices[rows]]
        )
        scores = np.concatenate(
            [self.scores[updated_queries].ravel(), scores[rows, columns]]
        )
        ids = np.concatenate([self.ids[updated_queries].ravel(), ids[columns]])
        order = np.lexsort((ids, -scores, query_keys))
        top_indices = order[
            find_run_offsets(query_keys[order])[:-1, None] + np.arange(k)
        ]
        self.scores[updated_queries], self.ids[updated_queries] = (
            scores[top_indices],
            ids[top_indices],
        )


@dataclass(frozen=True)
class BatchSearcher:
    """Routes and searches query batches on executors. Higher scores are better for both metrics."""

    pivots: np.ndarray
    k: int
    metric: str
    exclude_own: bool
    whole: bool = False

    @property
    def no_score(self) -> float:
        """Sentinel lower than any valid score."""
        return -_INT64_INFO.max if self.whole else -math.inf

    def _scores(
        self, queries: np.ndarray, vectors: np.ndarray, same_id: np.ndarray
    ) -> np.ndarray:
        """Compute pairwise scores. Integers use doubles when exact, and Python ints otherwise."""
        max_abs = max(
            max(float(matrix.max()), -float(matrix.min()))
            for matrix in (queries, vectors)
        )
        num_dims = max(queries.shape[1], vectors.shape[1])
        needs_python_ints = self.whole and 4 * num_dims * max_abs**2 > 2**53
        operands = (
            matrix.astype(object if needs_python_ints else float)
            for matrix in (queries, vectors)
        )
        scores = (
            -_squared_distances(*operands)
            if self.metric == "euclidean"
            else _inner_products(*operands)
        )
        is_eligible = ~(same_id & self.exclude_own)
        if (
            needs_python_ints
            and abs(scores[is_eligible]).max(initial=0) >= _INT64_INFO.max
        ):
            raise OverflowError(
                "a score exceeds 64 bits; search these vectors as doubles"
            )
        return np.where(is_eligible, scores, self.no_score).astype(queries.dtype)

    def _gaps(
        self, queries: np.ndarray, annuli: Annuli
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's distance to each annulus's pivot, and to the annulus itself."""
        pivot_distances = np.sqrt(_squared_distances(queries, self.pivots))[
            :, annuli.pivot
        ]
        return pivot_distances, np.maximum(
            pivot_distances - annuli.outer, annuli.inner - pivot_distances
        ).clip(min=0)

    def _bounds(self, queries: np.ndarray, annuli: Annuli) -> np.ndarray:
        """Return an upper bound on the score for each query and annulus."""
        _, annulus_distances = self._gaps(queries, annuli)
        query_sq_norms = _squared_norms(queries)[:, None]
        sq_norm_sums = query_sq_norms + annuli.longest**2
        slack = _TOLERANCE * (sq_norm_sums + _squared_norms(self.pivots)[annuli.pivot])
        if self.metric == "euclidean":
            return slack - annulus_distances**2
        pivot_bounds = (
            _inner_products(queries, self.pivots)[:, annuli.pivot]
            + np.sqrt(query_sq_norms) * annuli.outer
        )
        return slack + np.minimum(
            (sq_norm_sums - annulus_distances**2) / 2, pivot_bounds
        )

    def route(
        self,
        batches: Iterator[pa.RecordBatch],
        shards: np.ndarray,
        annuli: Annuli,
        home: bool,
    ) -> Iterator[pa.RecordBatch]:
        """Add ``hosts``, the shards to probe for each query.

        This is the home shard if ``home`` is set, and otherwise every other shard that could beat
        the query's score threshold (``floor``).
        """
        shard_starts = find_run_offsets(shards)[:-1]
        chunk_size = max(_BOUNDS_BATCH_SIZE // len(shards), 1)
        chunks = (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        )
        for chunk in chunks:
            queries = _to_matrix(chunk["vector"])
            if home:
                pivot_distances, annulus_distances = self._gaps(queries, annuli)
                rows = np.arange(len(chunk))
                target_shards = shards[(pivot_distances + annulus_distances).argmin(1)]
            else:
                bounds = np.maximum.reduceat(
                    self._bounds(queries, annuli), shard_starts, axis=1
                )
                is_unsearched = (
                    shards[shard_starts] != chunk["shard"].to_numpy()[:, None]
                )
                rows, shard_indices = np.nonzero(
                    is_unsearched & (bounds >= chunk["floor"].to_numpy()[:, None])
                )
                target_shards = shards[shard_starts[shard_indices]]
            offsets = np.searchsorted(rows, np.arange(len(chunk) + 1)).astype(np.int32)
            yield chunk.append_column(
                "hosts", pa.ListArray.from_arrays(offsets, target_shards)
            )

    def in_shard(self, shard_queries: pa.Table, shard_entries: pa.Table) -> pa.Table:
        """Search one shard and update each query's score threshold (``floor``).

        Adds the ``ids`` and ``scores`` of the top-k results that beat the previous threshold.
        """
        query_ids, thresholds, threshold_ids = (
            shard_queries[key].to_numpy() for key in ("id", "floor", "floor_id")
        )
        shard_entries = shard_entries.sort_by("position")
        ids, pivot, distance, norms = (
            shard_entries[key].to_numpy()
            for key in ("id", "pivot", "distance", "length")
        )
        queries, vectors = (
            _to_matrix(table["vector"], thresholds.dtype)
            for table in (shard_queries, shard_entries)
        )
        boundaries = np.union1d(
            find_run_offsets(pivot), np.arange(0, len(ids), _ANNULUS_SIZE)
        )
        starts, stops = boundaries[:-1], boundaries[1:]
        max_norms = np.maximum.reduceat(norms, starts)
        annuli = Annuli(pivot[starts], distance[starts], distance[stops - 1], max_norms)

        bounds = self._bounds(queries.astype(float), annuli)
        buffer = _TopKBuffer(thresholds, threshold_ids, self.k)
        for next_annuli in np.argsort(-bounds, axis=1).T:
            can_improve = (
                bounds[np.arange(len(queries)), next_annuli] >= buffer.scores[:, -1]
            )
            if not can_improve.any():
                break
            for annulus in np.unique(next_annuli[can_improve]):
                query_indices = np.flatnonzero(can_improve & (next_annuli == annulus))
                annulus_slice = slice(starts[annulus], stops[annulus])
                same_id = query_ids[query_indices, None] == ids[annulus_slice]
                scores = self._scores(
                    queries[query_indices], vectors[annulus_slice], same_id
                )
                buffer.offer(query_indices, scores, ids[annulus_slice])

        is_hit = (buffer.scores != thresholds[:, None]) | (
            buffer.ids != threshold_ids[:, None]
        )
        offsets = lengths_to_offsets(is_hit.sum(1)).astype(np.int32)
        return pa.table(
            {
                **{name: shard_queries[name] for name in ("shard", "id", "vector")},
                "floor": buffer.scores[:, -1],
                "floor_id": buffer.ids[:, -1],
                "ids": pa.ListArray.from_arrays(offsets, buffer.ids[is_hit]),
                "scores": pa.ListArray.from_arrays(offsets, buffer.scores[is_hit]),
            }
        )


def tiles(
    routed: DataFrame, entries: DataFrame, queries_per_task: int
) -> list[DataFrame]:
    """Co-partition routed queries and index entries by ``tile``, replicating shards as needed."""
    probes = routed.withColumn("shard", F.explode("hosts")).drop("hosts")
    # Collects one row per probed shard, so at most 65,536 rows.
    shards, query_counts = (
        probes.groupBy("shard").count().toArrow().sort_by("shard").columns
    )
    replica_counts = -(-query_counts.to_numpy() // queries_per_task)
    columns = {
        "shard": shards.to_numpy(),
        "copies": replica_counts,
        "first": lengths_to_offsets(replica_counts)[:-1],
    }
    plan = F.broadcast(routed.sparkSession.createDataFrame(pa.table(columns)))
    num_partitions = int(replica_counts.sum().clip(1, _MAX_TASKS))

    def partition_by_tile(rows: DataFrame, replica_expr: str) -> DataFrame:
        with_replica = rows.join(plan, "shard").withColumn("copy", F.expr(replica_expr))
        # AQE sizes partitions by bytes, which is a poor proxy for a tile's compute cost.
        tiled = with_replica.selectExpr(*rows.columns, "int(first + copy) as tile")
        return tiled.repartitionById(num_partitions, "tile")

    return [
        partition_by_tile(probes, "pmod(xxhash64(id), copies)"),
        partition_by_tile(entries, "explode(sequence(0L, copies - 1))"),
    ]


def top_k(
    index: PivotIndex,
    queries: DataFrame,
    k: int,
    *,
    metric: str = "inner_product",
    exclude_own: bool = False,
    queries_per_task: int = 2**14,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    The result is identical to a brute-force search. If both sides hold integers, scores are exact
    integers, and a score that overflows 64 bits raises an error.

    Ties are broken by smaller id, duplicate index rows are returned separately, and a query gets
    all vectors if there are fewer than ``k``. Queries are validated like index rows and deduplicated
    by id, keeping the minimum vector. An empty index or query set gives empty output. Each task
    holds one shard and at most about ``queries_per_task`` of the queries routed to it.

    Args:
        metric: ``"inner_product"``, or ``"euclidean"`` for the negative squared distance.
        exclude_own: Whether to exclude vectors with the same id as the query.
    """
    if metric not in METRICS or k < 1:
        raise ValueError(f"k must be at least 1 and the metric one of {METRICS}")
    valid_queries = _filter_valid_vectors(queries, id_column, vector_column)
    valid_queries = valid_queries.groupBy("id").agg(F.min("vector").alias("vector"))
    is_integral = _has_integer_elements(valid_queries) and _has_integer_elements(
        index.entries
    )
    searcher = BatchSearcher(index.pivots, k, metric, exclude_own, is_integral)
    numeric_type = "long" if is_integral else "double"
    if not len(index.shards):
        return valid_queries.limit(0).selectExpr(
            "id query_id", "0 rank", "id vec_id", f"cast(0 as {numeric_type}) score"
        )
    state_schema = f"shard long, id long, vector array<{numeric_type}>, floor {numeric_type}, floor_id long"

    def search_shards(query_state: DataFrame, home: bool) -> DataFrame:
        route = partial(
            searcher.route, shards=index.shards, annuli=index.annuli, home=home
        )
        routed = query_state.mapInArrow(route, f"{state_schema}, hosts array<long>")
        tiled_dfs = tiles(
            stage_to_parquet(routed, measured=False), index.entries, queries_per_task
        )
        grouped_queries, grouped_entries = (df.groupBy("tile") for df in tiled_dfs)
        return grouped_queries.cogroup(grouped_entries).applyInArrow(
            lambda left, right: searcher.in_shard(left, right),
            f"{state_schema}, ids array<long>, scores array<{numeric_type}>",
        )

    initial_state = valid_queries.select(
        F.expr("0L as shard"),
        "id",
        F.col("vector").cast(f"array<{numeric_type}>"),
        F.lit(searcher.no_score).alias("floor"),
        F.lit(_INT64_INFO.min).alias("floor_id"),
    )
    home_shard_results = stage_to_parquet(
        search_shards(initial_state, home=True), measured=False
    )
    other_shard_results = search_shards(
        home_shard_results.drop("ids", "scores"), home=False
    )
    hits = home_shard_results.union(other_shard_results).select(
        "id", F.inline(F.arrays_zip("ids", "scores"))
    )
    hits = hits.toDF("query_id", "vec_id", "score")
    top_hits = top_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_hits.selectExpr("query_id", "position as rank", "vec_id", "score")
