"""Single-pass least squares: only a small cross-product matrix is collected to the driver."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from metrogauge.operators.staging import stage_to_parquet

# Round coefficients so that they do not depend on floating-point summation order.
_DIGITS = 6
_COLLINEARITY_TOLERANCE = 1e-10


@dataclass(frozen=True)
class CrossProducts:
    """Cross-product matrix of the features and label, with the label in the last row and column."""

    features: Sequence[str]
    rows: int
    sums: np.ndarray
    kept: DataFrame | None = None

    def ridge(self, penalty: float) -> dict[str, float]:
        """Return ridge regression coefficients, which are all 0 if there is no data to fit."""
        gram = self.sums[:-1, :-1] + penalty * np.eye(len(self.features))
        coefficients = np.linalg.solve(gram, self.sums[:-1, -1]).round(_DIGITS)
        return dict(zip(self.features, coefficients.tolist()))

    def standardized(self) -> tuple[dict[str, float], float] | None:
        """Return standardized OLS coefficients and R-squared, or None without a unique solution."""
        scale = np.sqrt(np.diag(self.sums))
        if not scale.all():
            return None
        correlation = self.sums / np.outer(scale, scale)
        feature_corr = correlation[:-1, :-1]
        label_corr = correlation[:-1, -1]
        if np.linalg.eigvalsh(feature_corr).min() < _COLLINEARITY_TOLERANCE:
            return None
        coefficients = np.linalg.solve(feature_corr, label_corr)
        return dict(zip(self.features, coefficients.tolist())), float(
            coefficients @ label_corr
        )


def _sum_products(
    df: DataFrame,
    column_pairs: Sequence[tuple[str, str]],
    centre_by: Sequence[str] | None,
) -> Sequence[float | None]:
    """Return the row count followed by the sum of products for each column pair."""
    sql_template = (
        "sum({} * {})" if centre_by is None else "covar_pop({}, {}) * count(*)"
    )
    group_sums_df = df.groupBy(*centre_by or ()).agg(
        F.count("*").alias("rows"),
        *(
            F.expr(f"{sql_template.format(*pair)} as sum_{n}")
            for n, pair in enumerate(column_pairs)
        ),
    )
    total_exprs = (f"sum(sum_{n})" for n in range(len(column_pairs)))
    return group_sums_df.selectExpr("sum(rows)", *total_exprs).first()


def _stage_and_sum_products(
    df: DataFrame,
    columns: Sequence[str],
    column_pairs: Sequence[tuple[str, str]],
    keep: Column,
) -> tuple[DataFrame, Sequence[float | None]]:
    """Stage rows matching ``keep``; sum products over all rows with no null or NaN ``columns``."""
    is_complete = " and ".join(
        f"{name} is not null and not isnan({name})" for name in columns
    )
    metrics = {"rows": f"count_if({is_complete})"} | {
        f"sum_{n}": f"sum(if({is_complete}, {left} * {right}, null))"
        for n, (left, right) in enumerate(column_pairs)
    }
    observation = Observation()
    observed_df = df.observe(
        observation, *(F.expr(sql).alias(name) for name, sql in metrics.items())
    )
    staged_df = stage_to_parquet(observed_df.filter(keep), measured=False)
    totals = observation.get
    return staged_df, [totals[name] for name in metrics]


def cross_products(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    centre_by: Sequence[str] | None = None,
    keep: Column | None = None,
) -> CrossProducts:
    """Compute the cross-product matrix over rows with no missing feature or label.

    Args:
        centre_by: Grouping columns for mean-centring, which gives each group its own intercept.
            An empty list fits a single intercept, and None fits no intercept.
        keep: Stage rows matching this predicate as ``kept`` in the same pass. This avoids
            materializing an expensive DataFrame in full to apply the fit to a few of its rows.
            Cannot be combined with ``centre_by``.
    """
    if keep is not None and centre_by is not None:
        raise ValueError("rows can be kept only in a fit without intercepts")
    columns = [*feature_cols, label_col]
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    column_pairs = [(columns[i], columns[j]) for i, j in index_pairs]
    if keep is None:
        staged_df, (row_count, *totals) = None, _sum_products(
            df.dropna(subset=columns), column_pairs, centre_by
        )
    else:
        staged_df, (row_count, *totals) = _stage_and_sum_products(
            df, columns, column_pairs, keep
        )
    sums = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(index_pairs, totals):
        sums[i, j] = sums[j, i] = value or 0.0
    return CrossProducts(feature_cols, row_count or 0, sums, staged_df)


def linear_combination(coefficients: Mapping[str, float]) -> Column:
    """Return the weighted sum of the feature columns."""
    return F.expr(
        " + ".join(f"{name} * {weight!r}D" for name, weight in coefficients.items())
    )
