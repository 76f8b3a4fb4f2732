"""Impute suppressed workforce values and constrain them to the published totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrogauge.catalog import job
from metrogauge.functions.codes import ALL_INDUSTRIES
from metrogauge.functions.labels import (
    BACHELORS,
    EDUCATIONS,
    FIRM_AGES,
    NUM_SLOTS,
    YOUNG_AGES,
    education_is,
    firm_age_is,
    has_known_labels,
    slot,
)
from metrogauge.functions.numbers import or_zero
from metrogauge.operators.balancing import balance_estimates
from metrogauge.operators.blocks import apply_by_block, estimate_task_count
from metrogauge.operators.ordering import last_per_key
from metrogauge.operators.regression import cross_products, linear_combination
from metrogauge.operators.sizes import size_of
from metrogauge.operators.skew import skew_safe_join
from metrogauge.operators.staging import checkpoint, stage_to_parquet
from metrogauge.plans.workforce.cells import CELL_BLOCK, RELEASE_ORDER
from metrogauge.sources.tables import read_table

_FEATURES = ("habit", "lately", "to_table")
_PENALTY = 1.0

# Number of sort buffers that hold a task's rows at the same time in a chain of window functions.
_SORT_COST = 2

# A cell's three margins. Each is keyed by its total cell: the same cell with the education, age
# or industry set to "all".
_TOTAL_LEVELS = (
    ("education = 0", "industry, age, 0 as education"),
    ("age = 0", "industry, 0 as age, education"),
    (
        f"industry = '{ALL_INDUSTRIES}'",
        f"'{ALL_INDUSTRIES}' as industry, age, education",
    ),
)
# The grouping columns of each of those margins, in addition to geography, year and quarter.
_PEER_GROUPINGS = ("industry, age", "industry, education", "age, education")

_QUARTER_KEY = ("geography", "industry", "year", "quarter")
_LABEL_CODES = (
    f"int(slot / {len(EDUCATIONS)}) as age",
    f"slot % {len(EDUCATIONS)} as education",
)


def _read_rows_with_known_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "workforce_panel").filter(has_known_labels())


def _leave_one_out_mean(value: str, *group: str) -> Column:
    """Average ``value`` over other cells in the same series and ``group``, using ``weight``."""
    window = f"over (partition by {', '.join(('series', *group))})"
    weighted_value = f"coalesce(weight * {value}, 0)"
    row_weight = f"if({value} is null, 0, weight)"
    return F.expr(
        f"try_divide(sum({weighted_value}) {window} - {weighted_value}, sum({row_weight}) {window} - {row_weight})"
    )


def _get_latest_cells(rows: DataFrame, is_holdout: Column) -> DataFrame:
    """Return each cell's latest value and ``slot``; null and holdout cells are ``wanted``."""
    flagged = rows.withColumns({"slot": slot(), "wanted": is_holdout | F.isnull("emp")})
    latest = last_per_key(
        flagged, [*_QUARTER_KEY, "slot"], RELEASE_ORDER, ["emp", "wanted"], CELL_BLOCK
    )
    return latest.drop("released_at")


def _levels(cells: DataFrame) -> DataFrame:
    """Compute each cell's ``level``: log employment minus the mean for its slot (``usual``).

    Repartitions by ``series`` first, because log values would compress poorly in the shuffle.
    """
    log_emp = F.when(~F.col("wanted") & (F.col("emp") >= 0), F.log1p("emp"))
    slot_means = dict(cells.groupBy("slot").agg(F.round(F.avg(log_emp), 6)).collect())
    slot_means_sql = ", ".join(
        f"{slot_means.get(index) or 0.0!r}D" for index in range(NUM_SLOTS)
    )
    num_partitions = estimate_task_count(
        cells.sparkSession, size_of(cells).rows * _SORT_COST
    )
    with_series = cells.withColumn("series", F.xxhash64("geography", "industry"))
    with_log_emp = with_series.repartition(num_partitions, "series").withColumn(
        "log_emp", log_emp
    )
    return with_log_emp.selectExpr(
        "row_id",
        *_QUARTER_KEY,
        "emp",
        "wanted",
        *_LABEL_CODES,
        "series",
        f"array({slot_means_sql})[slot] as usual",
        "double(ceil(exp(usual))) as weight",
        "log_emp - usual as level",
    )


def _with_evidence(levels: DataFrame) -> DataFrame:
    """Add leave-one-out features to each cell, computed from related observed cells.

    The baseline (``guess``) uses the mean level of the other cells in the same age band and
    quarter. The features are the cell's mean residual from that baseline in all other quarters
    (``habit``) and in the nearest observed ones (``lately``), and the difference between the mean
    level of the rest of its quarter and the baseline (``to_table``).
    """
    quarter_mean = _leave_one_out_mean("level", "year", "quarter")
    baselines = [
        _leave_one_out_mean("level", "year", "quarter", "age"),
        quarter_mean,
        _leave_one_out_mean("level"),
    ]
    # All windows reuse these two sorts; a series has at most 20 cells per quarter.
    with_baseline = (
        levels.sortWithinPartitions("series", "year", "quarter", "age")
        .withColumns(
            {"guess": F.coalesce(*baselines, F.lit(0.0)), "table_level": quarter_mean}
        )
        .withColumn("miss", F.expr("level - guess"))
        .sortWithinPartitions("series", "age", "education", "year", "quarter")
    )
    cell_window = Window.partitionBy("series", "age", "education").orderBy(
        "year", "quarter"
    )
    adjacent_residuals = [
        F.expr(f"{func}(miss) ignore nulls").over(cell_window)
        for func in ("lag", "lead")
    ]
    local_residual = (
        F.coalesce(*adjacent_residuals) + F.coalesce(*reversed(adjacent_residuals))
    ) / 2
    mean_residual = _leave_one_out_mean("miss", "age", "education")
    features = {
        "habit": or_zero(mean_residual),
        "lately": or_zero(local_residual),
        "to_table": F.expr("coalesce(table_level - guess, 0)"),
    }
    return with_baseline.withColumns(features).withColumn(
        "guess", F.expr("usual + guess")
    )


def estimate_suppressed_cells(
    rows: DataFrame, is_holdout: Column, keep: Sequence[str] = ()
) -> DataFrame:
    """Fit a ridge regression on the published cells and impute the suppressed ones.

    Returns each cell's ``row_id``, ``emp`` and ``wanted`` flag, with an ``estimate`` if flagged.

    Args:
        rows: Panel rows with known labels.
        is_holdout: Condition selecting published cells to treat as suppressed.
        keep: Additional key columns to return; labels are encoded as ``age`` and ``education``.
    """
    output_cols = ["row_id", *keep, "emp", "wanted"]
    cells = stage_to_parquet(_get_latest_cells(rows, is_holdout))
    features = _with_evidence(_levels(cells)).select(
        *output_cols, "guess", "miss", *_FEATURES
    )
    fit = cross_products(features, _FEATURES, "miss", keep=F.col("wanted"))
    correction = linear_combination(fit.ridge(_PENALTY))
    estimate = F.round(F.greatest(F.expm1(F.col("guess") + correction), F.lit(0.0)), 2)
    estimated = fit.kept.select(*output_cols, estimate.alias("estimate"))
    published = (
        cells.filter("wanted is not true")
        .selectExpr("*", *_LABEL_CODES)
        .select(*output_cols)
    )
    return estimated.unionByName(published, allowMissingColumns=True)


@job
def suppressed_emp_estimates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate every suppressed value from related published cells.

    To evaluate the estimates, one published cell per year (second quarter, firms aged 2-3 years,
    graduates) is held out from the model and returned with its ``actual`` value.
    """
    is_holdout = (
        (F.col("quarter") == 2) & firm_age_is(YOUNG_AGES[1]) & education_is(BACHELORS)
    )
    cells = estimate_suppressed_cells(
        _read_rows_with_known_labels(spark, input_dir), is_holdout
    )
    return cells.filter("wanted").selectExpr("row_id", "emp as actual", "estimate")


def _margin_sql(dimension: int) -> str:
    """Build the SQL for a cell's ``margin`` key and ``is_total`` flag in one dimension."""
    is_total, total_key = _TOTAL_LEVELS[dimension]
    return (
        f"struct({dimension} as dimension, geography, year, quarter, {total_key}) as margin,"
        f" {is_total} as is_total"
    )


def _expand_margin_roles(cells: DataFrame) -> DataFrame:
    """Explode each cell into one row per dimension, as either a margin's total or a component."""
    roles = ", ".join(
        f"struct({_margin_sql(dimension)})" for dimension in range(len(_TOTAL_LEVELS))
    )
    return cells.selectExpr("row_id", "emp", "estimate", f"inline(array({roles}))")


def _roles_by_window(cells: DataFrame) -> DataFrame:
    """Compute suppressed cells' ``roles`` with windows, for geographies that fit in one task."""
    window_exprs, roles = [], []
    for dimension, ((is_total, _), group_cols) in enumerate(
        zip(_TOTAL_LEVELS, _PEER_GROUPINGS)
    ):
        window = f"over (partition by geography, year, quarter, {group_cols})"
        window_exprs.append(
            f"max(if({is_total}, emp, null)) {window} as total_{dimension}"
        )
        window_exprs.append(
            f"sum(if({is_total}, 0, emp)) {window} as parts_{dimension}"
        )
        known_sql = f"total_{dimension} as known_total, coalesce(parts_{dimension}, 0) as known_parts"
        roles.append(f"struct({_margin_sql(dimension)}, {known_sql})")
    suppressed = cells.selectExpr("*", *window_exprs).filter("wanted")
    return suppressed.selectExpr(
        "row_id", "estimate", f"array({', '.join(roles)}) as roles"
    )


def _roles_by_lookup(cells: DataFrame) -> DataFrame:
    """Compute the result of :func:`_roles_by_window` with joins, for geographies of any size."""
    suppressed_roles = _expand_margin_roles(cells.filter("wanted"))
    margin_keys = checkpoint(suppressed_roles.select("margin").distinct())
    published_totals = (
        skew_safe_join(
            _expand_margin_roles(cells.filter("not wanted")),
            margin_keys,
            "margin",
            "left_semi",
        )
        .groupBy("margin")
        .agg(
            F.expr("max(if(is_total, emp, null)) as known_total"),
            F.expr("sum(if(is_total, 0, emp)) as known_parts"),
        )
    )
    role = (
        "struct(margin, is_total, known_total, coalesce(known_parts, 0) as known_parts)"
    )
    return (
        skew_safe_join(suppressed_roles, checkpoint(published_totals), "margin", "left")
        .groupBy("row_id", "estimate")
        .agg(F.expr(f"collect_list({role}) as roles"))
    )


def _unknowns(suppressed: DataFrame, published: DataFrame) -> DataFrame:
    """Return each suppressed cell with its three ``roles`` and those margins' published sums."""
    cells = suppressed.unionByName(published.drop("row_id"), allowMissingColumns=True)
    unknowns = apply_by_block(
        cells, ["geography", "year"], _roles_by_window, _roles_by_lookup, _SORT_COST
    )
    return unknowns.selectExpr(
        "row_id as cell", "bigint(round(estimate)) as estimate", "roles"
    )


@job
def balance_suppressed_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute suppressed values with integers that jointly satisfy all published totals.

    Totals also include unlisted categories, so each is an upper bound on the sum of its education
    levels, age bands or industries. Each suppressed cell starts from its model ``estimate`` and is
    adjusted only as much as those three constraints require, giving ``emp``. ``lower_bound`` is
    the minimum implied by the cell's components. ``consistent`` is false where published values
    already exceed a total that the cell belongs to.
    """
    keys = [*_QUARTER_KEY, "age", "education"]
    cells = estimate_suppressed_cells(
        _read_rows_with_known_labels(spark, input_dir), F.lit(False), keys
    )
    suppressed = checkpoint(cells.filter("wanted"))
    margin = F.expr("roles[0].margin")
    group_key = F.struct(margin.geography, margin.year, margin.quarter)
    balanced = balance_estimates(
        _unknowns(suppressed, cells.filter("emp >= 0")), group_key
    )
    labelled = suppressed.select(
        "row_id",
        *_QUARTER_KEY,
        F.get(F.lit(list(FIRM_AGES)), "age").alias("firmage_label"),
        F.get(F.lit(list(EDUCATIONS)), "education").alias("education_label"),
    )
    return labelled.join(
        balanced.withColumnsRenamed({"cell": "row_id", "value": "emp"}), "row_id"
    )
