"""Cluster comparable geographies into peer groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogauge.catalog import job
from metrogauge.operators.clustering import with_clusters
from metrogauge.operators.ordering import last_per_key
from metrogauge.operators.standardize import with_zscores
from metrogauge.plans.workforce.history import geography_year_indicators

_FEATURES = {"size_z": "log_emp", "young_z": "young_share", "degree_z": "degree_share"}


@job
def geography_peer_groups(
    spark: SparkSession, input_dir: str, *, groups: int = 5, tasks: int = 8
) -> DataFrame:
    """Cluster geographies by size, young-firm share and graduate share using k-means.

    Features come from each geography's latest valid year. Groups are numbered in ascending order
    of employment size; ``distance`` is the distance to the centroid, in standard deviations. A
    feature with zero variance gets a z-score of 0.

    Args:
        tasks: Number of tasks used for fitting. Also determines the random initializations.
    """
    indicators = (
        geography_year_indicators(spark, input_dir).filter("avg_emp > 0").dropna()
    )
    features = indicators.withColumn("log_emp", F.ln("avg_emp"))
    latest = last_per_key(features, ["geography"], ["year"], list(_FEATURES.values()))
    standardized = with_zscores(latest, _FEATURES).fillna(0.0, list(_FEATURES))
    clustered = with_clusters(standardized, "geography", list(_FEATURES), groups, tasks)
    return clustered.selectExpr(
        "geography", "year", "cluster as peer_group", "distance"
    )
