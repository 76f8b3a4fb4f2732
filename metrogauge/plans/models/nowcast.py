"""A regression-based alternative to extrapolating shares from the national trend alone.

A geography's share is modelled as following the national trend and reverting toward its own past
values. Both effects are fitted on all earlier year-over-year changes, pooled across geographies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrogauge.catalog import job
from metrogauge.functions.labels import FIRM_AGE_TAGS
from metrogauge.functions.numbers import clamp, or_zero
from metrogauge.operators.regression import cross_products, linear_combination
from metrogauge.operators.staging import checkpoint
from metrogauge.operators.timeseries import collect_yearly_trend, with_year_before
from metrogauge.plans.workforce.history import geography_year_indicators
from metrogauge.plans.workforce.national import first_values_by_age
from metrogauge.sources.tables import read_table

_FEATURES = ("national_step", "to_own_mean", "to_year_before")
_PENALTY = 0.02


def national_log_changes(national: DataFrame) -> DataFrame:
    """Compute the year-over-year log change in the national young-firm share, as ``trend``.

    Uses the median across matching quarters and education levels, which is robust to outliers.
    """
    keys = ["quarter", "education_label"]
    cells = first_values_by_age(national.filter("emp > 0"), ["year", *keys])
    log_share = F.expr(f"ln(({' + '.join(FIRM_AGE_TAGS.values())}) / all_ages)")
    lagged = with_year_before(
        cells.withColumn("level", log_share), "level", "earlier", keys
    )
    return lagged.groupBy("year").agg(
        F.expr("coalesce(median(level - earlier), 0) as trend")
    )


def _build_forecast_origins(
    shares: DataFrame, national: DataFrame, max_step: float
) -> DataFrame:
    """Build one forecast origin per geography and year, with its features and next year's share."""
    trend_sum_sql = "aggregate(filter(calendar, step -> {}).trend, 0D, (so_far, step) -> so_far + step)"
    levels = shares.withColumn(
        "calendar", collect_yearly_trend(national_log_changes(national))
    ).selectExpr(
        "geography",
        "year",
        "young_share",
        f"log1p(young_share) - {trend_sum_sql.format('step.year <= year')} as level",
        f"{trend_sum_sql.format('step.year = year + 1')} as national_step",
    )
    geography_window = Window.partitionBy("geography").orderBy("year")
    expanding_window = geography_window.rowsBetween(Window.unboundedPreceding, 0)
    reversion_features = {
        "to_own_mean": F.avg("level").over(expanding_window) - F.col("level"),
        "to_year_before": or_zero(
            F.lag("level").over(geography_window) - F.col("level")
        ),
    }
    return levels.withColumns(
        {
            name: clamp(feature, -max_step, max_step)
            for name, feature in reversion_features.items()
        }
        | {"next_share": F.max("young_share").over(geography_window.rangeBetween(1, 1))}
    )


@job
def share_nowcast(
    spark: SparkSession, input_dir: str, *, year: int = 2022, max_step: float = 0.5
) -> DataFrame:
    """Predict each geography's young-firm share for ``year`` and return it with the actual value.

    The model uses no local data from ``year`` or later. It does use national data for ``year``,
    which is published before that of the lagging states.

    Args:
        max_step: Absolute limit on changes in log(1 + share). Reversion features and training
            targets are clamped to it so that bad values cannot distort the model.
    """
    shares = geography_year_indicators(spark, input_dir).filter(
        f"young_share is not null and year <= {int(year)}"
    )
    national = read_table(spark, input_dir, "national_panel")
    origins = checkpoint(_build_forecast_origins(shares, national, max_step))

    residual = F.expr("log1p(next_share) - log1p(young_share) - national_step")
    training_data = origins.filter(f"year < {year - 1}").withColumn(
        "surprise", clamp(residual, -max_step, max_step)
    )
    correction = linear_combination(
        cross_products(training_data, _FEATURES, "surprise").ridge(_PENALTY)
    )

    predicted = F.expm1(F.expr("log1p(young_share) + national_step") + correction)
    return origins.filter(f"year = {year - 1} and next_share is not null").select(
        "geography",
        F.col("young_share").alias("previous"),
        F.col("next_share").alias("actual"),
        clamp(predicted, 0.0, 100.0).alias("predicted"),
    )
