"""Deterministic k-means clustering, independent of input partitioning and row order."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogauge.operators.staging import checkpoint, run_concurrently

_NUM_STARTS = 3
_INITIAL_MAX_ITER = 60
# The fraction of points that must be assigned to their nearest centroid.
_CONVERGENCE_RATIO = 0.98


def _fit_kmeans(
    vectors: DataFrame, groups: int, start: int
) -> tuple[tuple[int, float], KMeansModel]:
    """Fit k-means once and return a sort key and the model.

    The key ranks models by most non-empty clusters, then by lowest training cost.
    """
    k_means = KMeans(featuresCol="_point", predictionCol="_found", k=groups, tol=2e-3)
    model = (
        k_means.setMaxIter(_INITIAL_MAX_ITER)
        .setSeed(start)
        .setInitSteps(2 + start)
        .fit(vectors)
    )
    num_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
    return (-num_non_empty, float(f"{model.summary.trainingCost:.9g}")), model


def _with_centroid_distances(
    assigned: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Number the ``_found`` clusters in centroid order and add ``_distances`` to all centroids."""
    centroids = (
        assigned.groupBy("_found")
        .agg(F.array(*map(F.avg, feature_cols)).alias("mean"))
        .collect()
    )
    centroids.sort(key=lambda centroid: centroid.mean)
    squared_distances = (
        " + ".join(
            f"pow({name} - ({x!r}D), 2)" for name, x in zip(feature_cols, centroid.mean)
        )
        for centroid in centroids
    )
    cluster_id = (
        F.array_position(F.lit([label for label, _ in centroids]), F.col("_found")) - 1
    )
    return assigned.withColumns(
        {
            "cluster": cluster_id.cast("int"),
            "_distances": F.array(
                *(F.expr(f"sqrt({squared})") for squared in squared_distances)
            ),
        }
    )


def with_clusters(
    points: DataFrame,
    key: str,
    feature_cols: Sequence[str],
    groups: int,
    num_partitions: int = 8,
) -> DataFrame:
    """Add each point's zero-based ``cluster`` and its ``distance`` to that cluster's centroid.

    ``points`` is read twice and must have a unique ``key``. Clusters are numbered in centroid
    order. The best of several initialisations is kept, as a single run can end in a poor local
    optimum, and is refined while over 2 percent of the points are closer to another centroid.
    """
    if points.select(*feature_cols).distinct().limit(2).count() < 2:
        return points.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})

    # Initialisation samples by partition and row position, so derive both from the key.
    partitioned = points.repartition(num_partitions, key).sortWithinPartitions(key)
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="_point")
    vectors = checkpoint(assembler.transform(partitioned))
    fit_jobs = (
        partial(_fit_kmeans, vectors, groups, seed) for seed in range(_NUM_STARTS)
    )
    _, best_model = min(
        run_concurrently(points.sparkSession, *fit_jobs), key=lambda fit: fit[0]
    )

    clustered = _with_centroid_distances(best_model.transform(vectors), feature_cols)
    converged_ratio = F.expr("avg(int(_distances[cluster] = array_min(_distances)))")
    while clustered.select(converged_ratio).first()[0] < _CONVERGENCE_RATIO:
        nearest = F.expr("array_position(_distances, array_min(_distances))")
        clustered = _with_centroid_distances(
            checkpoint(clustered.withColumn("_found", nearest)), feature_cols
        )
    return clustered.selectExpr(
        *points.columns, "cluster", "_distances[cluster] as distance"
    )
