"""Balance estimated counts against several overlapping sets of marginal totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrogauge.operators.blocks import apply_by_block
from metrogauge.operators.reshape import union_by_name
from metrogauge.operators.sizes import size_of
from metrogauge.operators.skew import skew_safe_join
from metrogauge.operators.staging import checkpoint, scratch_scope, stage_to_parquet

_OUTPUT_COLUMNS = ("cell", "estimate", "lower_bound", "value", "consistent")

# Approximate cost of sorting a cell with its roles, relative to a plain row.
_CELL_COST = 6


def _explode_roles(cells: DataFrame) -> DataFrame:
    return cells.selectExpr(
        "cell",
        "block",
        "estimate",
        "lower_bound",
        "aim",
        "value",
        "aim - lower_bound as wish",
        "explode(roles) as role",
    ).withColumn("margin", F.col("role.margin"))


def _margin_sums(over: str = "") -> list[Column]:
    """Return a margin's total, its parts' required minimum and their demand above that minimum.

    These are plain aggregates, or window aggregates if an ``over`` clause is given.
    """
    total = f"coalesce(max(role.known_total) {over}, max(if(role.is_total, value, null)) {over})"
    required = (
        f"max(role.known_parts) {over} + sum(if(role.is_total, 0, lower_bound)) {over}"
    )
    demand = f"sum(if(role.is_total, 0, wish)) {over}"
    return [
        F.expr(f"{total} total"),
        F.expr(f"{required} needed"),
        F.expr(f"{demand} wishes"),
    ]


def _one_pass(cells: DataFrame) -> DataFrame:
    """Raise each unknown total to cover its parts, and scale parts down to fit their totals.

    ``aim`` is a cell's target value: its estimate or, for a total, the sum of its parts' targets if
    that is greater.
    """

    def adjust_with_window(df: DataFrame) -> DataFrame:
        roles = _explode_roles(df).filter("margin is not null")
        return _adjust_cells(
            roles.select("*", *_margin_sums("over (partition by block, margin)"))
        )

    def adjust_with_join(df: DataFrame) -> DataFrame:
        roles = _explode_roles(df)
        margins = checkpoint(roles.groupBy("margin").agg(*_margin_sums()))
        return _adjust_cells(skew_safe_join(roles, margins, "margin"))

    return apply_by_block(
        cells, ["block"], adjust_with_window, adjust_with_join, _CELL_COST
    )


def _adjust_cells(roles: DataFrame) -> DataFrame:
    """Compute each cell's next state from its roles and their :func:`_margin_sums`."""
    allocation = """case when role.is_total or total is null or total - needed >= wishes then wish
                      when total <= needed then 0
                      else cast(wish as decimal(19, 0)) * (total - needed) div wishes end"""
    updated = roles.groupBy(
        "cell", "block", "estimate", "lower_bound", "aim", "value"
    ).agg(
        F.expr(
            "greatest(estimate, max(if(role.is_total, needed + wishes, 0))) as new_aim"
        ),
        F.expr("max(if(role.is_total, needed, 0)) as new_bound"),
        F.expr(f"lower_bound + min({allocation}) as allowed"),
        F.expr(
            "every(role.known_total is null or needed <= role.known_total) as consistent"
        ),
        F.expr("collect_list(role) as roles"),
    )
    return updated.selectExpr(
        "cell",
        "block",
        "estimate",
        "roles",
        "consistent",
        "new_bound != lower_bound or new_aim != aim or greatest(allowed, new_bound) != value"
        " as moved",
        "new_bound as lower_bound",
        "new_aim as aim",
        "greatest(allowed, new_bound) as value",
    )


def balance_estimates(cells: DataFrame, block: Column | None = None) -> DataFrame:
    """Adjust non-negative integer estimates until no total is less than the sum of its parts.

    A *margin* is one total with its parts. ``cells`` has one row per unknown ``cell`` with its
    ``estimate`` and a short array ``roles``, one entry per margin that it belongs to: ``margin``,
    whether the cell ``is_total`` there, the margin's ``known_total`` (null if unknown or absent)
    and the sum of its ``known_parts``.

    Requirements propagate bottom-up, so an unknown total grows before it constrains its parts. The
    slack under each total is then allocated top-down, proportionally. The hierarchy of totals must
    be acyclic; it converges in about twice as many passes as it has levels. Estimates that already
    fit are unchanged.

    Args:
        block: A value shared by all cells of a margin. A block with no changes has converged and
            is excluded from later passes. By default all cells are in one block.

    Returns:
        ``cell``, ``estimate``, ``lower_bound``, the balanced ``value``, and ``consistent``, which
        is false where known values contradict each other so that no value is feasible.
    """
    # Hash collisions are harmless: colliding blocks iterate until all of them have converged.
    cells = cells.withColumn("block", F.lit(0) if block is None else F.xxhash64(block))
    with scratch_scope() as retain_result:
        cells = stage_to_parquet(
            cells.selectExpr("*", "0L as lower_bound", "estimate aim", "estimate value")
        )
        converged = []
        while True:
            with scratch_scope() as retain_pass:
                cells = retain_pass(stage_to_parquet(_one_pass(cells), measured=False))
            active_blocks = checkpoint(cells.filter("moved").select("block").distinct())
            if not size_of(active_blocks).rows:
                return retain_result(
                    stage_to_parquet(
                        union_by_name([*converged, cells]).select(*_OUTPUT_COLUMNS)
                    )
                )
            results = cells.select("block", *_OUTPUT_COLUMNS)
            converged.append(
                skew_safe_join(results, active_blocks, "block", "left_anti")
            )
            cells = skew_safe_join(cells, active_blocks, "block", "left_semi")
