"""Test that skipping converged blocks reduces work without changing the results."""

from __future__ import annotations

from itertools import product
from random import Random

from pyspark.sql import functions as F

from metrogauge.operators import balancing
from tests.tables import create_df, collect_sorted_rows

ROLE_SCHEMA = "margin string, is_total boolean, known_total bigint, known_parts bigint"


def generate_unknown_cell_roles(rng, block_id):
    """Yield margin roles for the unknown cells of a 3x3 table with totals in row and column 0."""
    positions = list(product(range(3), repeat=2))
    balanced_values = {pos: 10 * 2 ** pos.count(0) for pos in positions}
    known = {pos: balanced_values[pos] for pos in rng.sample(positions, 5)}
    for index, pos in enumerate(positions):
        estimate = balanced_values[pos] if block_id % 3 else rng.randint(0, 60)
        for axis in () if pos in known else (0, 1):
            total, *parts = (other for other in positions if other[axis] == pos[axis])
            known_sums = known.get(total), sum(known.get(part, 0) for part in parts)
            margin = f"{block_id} {axis} {pos[axis]}"
            yield 9 * block_id + index, estimate, margin, pos == total, *known_sums


def test_later_passes_skip_converged_blocks(spark, strained_spark, monkeypatch):
    rng = Random(4)
    roles = [
        role
        for block_id in range(30)
        for role in generate_unknown_cell_roles(rng, block_id)
    ]
    original_one_pass = balancing._one_pass
    row_counts = []

    def create_cells_df(session):
        flat_df = create_df(
            session, f"cell bigint, estimate bigint, {ROLE_SCHEMA}", roles
        )
        roles_agg = F.collect_list(F.struct(*flat_df.columns[2:])).alias("roles")
        return flat_df.groupBy("cell", "estimate").agg(roles_agg)

    def one_pass_spy(cells_df):
        row_counts.append(cells_df.count())
        return original_one_pass(cells_df)

    expected = collect_sorted_rows(balancing.balance_estimates(create_cells_df(spark)))
    monkeypatch.setattr(balancing, "_one_pass", one_pass_spy)
    by_block_df = balancing.balance_estimates(
        create_cells_df(strained_spark), F.expr("cell div 9")
    )
    assert collect_sorted_rows(by_block_df) == expected
    assert row_counts[0] == len(expected) == 120
    assert row_counts == sorted(row_counts, reverse=True) and row_counts[-1] <= 40
