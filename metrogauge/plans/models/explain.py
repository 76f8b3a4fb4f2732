"""Measure how well the workforce indicators explain the published ranking."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogauge.catalog import job
from metrogauge.functions.codes import area_code
from metrogauge.operators.regression import cross_products
from metrogauge.operators.skew import skew_safe_join
from metrogauge.operators.staging import checkpoint
from metrogauge.plans.areas.population import metro_names
from metrogauge.plans.rankings.editions import read_entries
from metrogauge.plans.workforce.history import geography_year_indicators
from metrogauge.sources.tables import EDITIONS, read_table

_FEATURES = ("young_share", "degree_share")

# Weighted means of equal shares can differ by rounding error, so a column whose range is within
# this tolerance is treated as constant.
_MIN_RANGE = 1e-9


@job
def rank_drivers(
    spark: SparkSession, input_dir: str, *, edition: int = EDITIONS[-1]
) -> DataFrame:
    """Regress an edition's ranks on that year's young-firm and graduate shares.

    Coefficients are standardized; a negative one means that a higher indicator value is associated
    with a better rank. They are null if the data do not determine them.
    """
    entries = read_entries(spark, input_dir).filter(F.col("edition") == edition)
    ranks_by_name = checkpoint(
        entries.groupBy("metro_name").agg(F.min("overall_rank").alias("rank"))
    )
    name_lookup = metro_names(read_table(spark, input_dir, "area_population"))
    matched = skew_safe_join(name_lookup, ranks_by_name, "metro_name")
    ranks = matched.groupBy("cbsa_code").agg(F.min("rank").alias("rank"))

    indicators = (
        geography_year_indicators(spark, input_dir)
        .filter(F.col("year") == edition)
        .dropna()
    )
    shares = indicators.groupBy(area_code().alias("cbsa_code")).agg(
        *(
            F.expr(f"try_divide(sum({x} * avg_emp), sum(avg_emp)) as {x}")
            for x in _FEATURES
        )
    )
    metros = checkpoint(shares.join(ranks, "cbsa_code").dropna())

    products = cross_products(metros, _FEATURES, "rank", centre_by=[])
    ranges = metros.selectExpr(
        *(f"max({x}) - min({x})" for x in (*_FEATURES, "rank"))
    ).first()
    fit = (
        all((col_range or 0) > _MIN_RANGE for col_range in ranges)
        and products.standardized()
    )
    coefficients, r_squared = fit or (dict.fromkeys(_FEATURES), None)
    rows = [
        {
            "feature": name,
            "coefficient": value,
            "r_squared": r_squared,
            "metros": products.rows,
        }
        for name, value in coefficients.items()
    ]
    schema = "feature string, coefficient double, r_squared double, metros bigint"
    return spark.createDataFrame(pa.Table.from_pylist(rows), schema)
