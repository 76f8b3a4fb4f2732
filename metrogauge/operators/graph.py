"""Iterative graph algorithms of unbounded depth. Intermediate results go to shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogauge.operators.reshape import union_by_name
from metrogauge.operators.skew import HotKeys, skew_safe_join
from metrogauge.operators.staging import checkpoint, stage_to_parquet

_CHECKPOINT_INTERVAL = 6


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Return distinct edges, directed from the higher ``node`` to the lower ``neighbour``."""
    non_loop_edges = edges.toDF("one", "other").filter("one != other")
    oriented = non_loop_edges.selectExpr(
        "greatest(one, other) as node", "least(one, other) as neighbour"
    )
    return stage_to_parquet(oriented.distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by its lowest node id.

    ``edges`` has two id columns. This alternates large-star and small-star steps (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014): the edge count never grows and a chain
    converges in a logarithmic number of passes.
    """
    oriented = _orient_edges(edges)
    while True:
        neighbourhoods = oriented.union(oriented.select("neighbour", "node")).groupBy(
            "node"
        )
        min_ids = checkpoint(
            neighbourhoods.agg(
                F.expr("least(node, min(neighbour)) lowest"), F.expr("count(*) degree")
            )
        )
        if min_ids.filter("lowest < node and degree > 1").isEmpty():
            return min_ids.selectExpr("node", "lowest as component")

        neighbour_min_ids = min_ids.selectExpr("node as neighbour", "lowest")
        large_star = skew_safe_join(oriented, neighbour_min_ids, "neighbour").select(
            "node", "lowest"
        )
        centres = checkpoint(
            large_star.groupBy("node").agg(F.min("lowest").alias("centre"))
        )
        small_star = skew_safe_join(large_star, centres, "node").select(
            "lowest", "centre"
        )
        oriented = _orient_edges(small_star.union(centres))


def select_donor_values(edges: DataFrame, known_values: DataFrame) -> DataFrame:
    """Return the ``value`` of the highest-priority donor for each ``node`` and ``field``.

    The value is null if no donor has one.

    Args:
        edges: ``node``, ``field`` and a ``donor`` from which that field may be filled.
        known_values: ``node``, ``field``, ``value`` and ``priority`` of the available values.
    """
    donor_values = known_values.selectExpr(
        "node as donor", "field", "value", "priority as donor_priority"
    )
    group_cols = [column for column in edges.columns if column != "donor"]
    joined = skew_safe_join(edges, donor_values, ["donor", "field"], "left")
    return joined.groupBy(*group_cols).agg(
        F.max_by("value", "donor_priority").alias("value")
    )


def _propagate_values(state: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Send the ``fresh`` values, filled in the previous step, to their receivers.

    No other values need sending: a field that is still missing has no donor filled earlier.
    """
    messages = state.selectExpr(
        "*", "explode(array_append(if(fresh, receivers, array()), null)) as target"
    ).selectExpr(
        "coalesce(target, node) as node",
        "field",
        "piece",
        "if(target is null, struct(priority, receivers, value, step), null) as own",
        "if(target is null, null, struct(priority, value, step)) as offer",
    )
    salts = F.expr(
        "explode(if(offer is null, array(piece), sequence(0L, _pieces - 1)))"
    )
    aggregated = (
        hot_keys.with_pieces(messages)
        .withColumn("piece", salts)
        .groupBy("node", "field", "piece")
        .agg(F.max("own").alias("own"), F.max("offer").alias("offer"))
    )
    return aggregated.filter("own is not null").selectExpr(
        "node",
        "field",
        "piece",
        "own.priority",
        "own.receivers",
        "coalesce(own.value, offer.value) as value",
        "coalesce(own.step, offer.step + 1) as step",
        "own.step is null and offer is not null as fresh",
    )


def fill_until_stable(edges: DataFrame, known_values: DataFrame) -> DataFrame:
    """Repeat :func:`select_donor_values` until convergence, propagating filled values too.

    ``edges`` also gives the ``priority`` that a node has once filled. The result has one row per
    filled node and field, with the one-based ``step`` that filled it.

    Each missing field carries an adjacency list of its receivers, split by salt if very large, so
    a step takes one shuffle and no join. Rows leave the loop once their value has been propagated.
    """
    keys = ["node", "field"]
    outgoing = edges.filter("node != donor").selectExpr(
        "donor as node", "field", "node as receiver"
    )
    hot_keys = HotKeys.by_rows(outgoing, keys)
    adjacency = (
        hot_keys.scatter(outgoing, "piece")
        .groupBy(*keys, "piece")
        .agg(F.collect_list("receiver").alias("receivers"))
    )
    state = hot_keys.replicate(select_donor_values(edges, known_values), "piece").join(
        adjacency, [*keys, "piece"], "left"
    )
    state = state.withColumns(
        {
            "receivers": F.expr("coalesce(receivers, array())"),
            "step": F.expr("if(value is null, null, 1)"),
            "fresh": F.isnotnull("value"),
        }
    )
    filled = []
    while True:
        for _ in range(_CHECKPOINT_INTERVAL):
            state = _propagate_values(state, hot_keys)
        state = stage_to_parquet(state)
        filled.append(state.filter("piece = 0 and step is not null and not fresh"))
        if state.filter("fresh").isEmpty():
            return union_by_name(filled).select(*keys, "value", "step")
        state = state.filter("step is null or fresh")
