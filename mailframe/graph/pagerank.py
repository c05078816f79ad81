"""Weighted PageRank with a guaranteed error bound.

Teleportation and the scores of dangling nodes are both distributed uniformly, so PageRank is proportional to the
solution of x = 1 + damping * inflow, and no step needs a global sum. If a step changes no value by more than e,
every value is within relative error e of that solution, which is the convergence criterion.
"""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from mailframe.graph.network import Graph
from mailframe.operators.sizing import fits_broadcast
from mailframe.sources.scratch import discard, materialize_with_metrics

_STEPS_PER_CHECKPOINT = 8
# Extrapolation roughly halves the step count, but only plain iteration is guaranteed to converge, so its use is capped.
_EXTRAPOLATIONS = 6


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Return (node, score) for `edges` (src, dst, weight) without self-loops. `tolerance` bounds each score's relative error."""
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must be in [0, 1) and tolerance above 0")
    graph = _build_transition_graph(Graph(edges), damping)
    steps = range(_STEPS_PER_CHECKPOINT)
    deltas = [f"(x{step + 1} - x{step})" for step in steps]
    dot_products = ", ".join(
        f"sum({a} * {b})" for a, b in itertools.combinations_with_replacement(deltas, 2)
    )
    latest_col = f"x{_STEPS_PER_CHECKPOINT}"

    checkpointed_state = state = graph.edges.filter("src = dst").selectExpr(
        "src AS node", "1D AS x0"
    )
    # Checking the size at each step would recompute the earlier steps, so check once with the widest possible state.
    can_broadcast = fits_broadcast(
        state.selectExpr("*", *(f"x0 AS x{step + 1}" for step in steps))
    )
    for checkpoint in itertools.count():
        for step in steps:
            state = _step(graph, state, step, can_broadcast)
        state, metrics = materialize_with_metrics(
            state,
            total=F.sum(latest_col),
            largest_move=expr(f"max(abs{deltas[-1]})"),
            products=expr(f"array({dot_products})"),
        )
        discard(checkpointed_state)
        checkpointed_state = state
        # The normalizing total has the same relative error as each value, so the tolerance is split between them.
        if (metrics["largest_move"] or 0) <= tolerance / (2 + tolerance):
            return state.select(
                "node", (col(latest_col) / (metrics["total"] or 1.0)).alias("score")
            )
        restart_expr = (
            _build_extrapolation_sql(metrics["products"])
            if checkpoint < _EXTRAPOLATIONS
            else latest_col
        )
        state = state.selectExpr("node", f"{restart_expr} AS x0")


def _build_transition_graph(weighted_graph: Graph, damping: float) -> Graph:
    """Compute each edge's damped transition probability, and add zero-weight self-loops so every node stays in the state."""
    out_weights = (
        weighted_graph.edges.selectExpr(
            "stack(2, src, DOUBLE(weight), dst, 0D) AS (node, weight)"
        )
        .groupBy("node")
        .agg(F.sum("weight").alias("total"))
    )
    transitions = weighted_graph.send(out_weights).select(
        "src", "dst", (damping * col("weight") / col("total")).alias("share")
    )
    return Graph(
        transitions.union(out_weights.selectExpr("node AS src", "node AS dst", "0D"))
    )


def _step(graph: Graph, state: DataFrame, step: int, can_broadcast: bool) -> DataFrame:
    """Add the next iterate as a column. Earlier iterates pass through the self-loops, so the state is read only once."""
    previous_iterates = (
        expr(f"max(IF(src = dst, x{index}, NULL)) AS x{index}")
        for index in range(step + 1)
    )
    next_iterate = expr(f"1 + sum(share * x{step}) AS x{step + 1}")
    return (
        graph.send(state, can_broadcast)
        .groupBy(col("dst").alias("node"))
        .agg(*previous_iterates, next_iterate)
    )


def _build_extrapolation_sql(dot_products: list[float]) -> str:
    """Return SQL for the weighted sum of the latest iterates that minimizes the residual (reduced-rank extrapolation)."""
    gram = np.zeros((_STEPS_PER_CHECKPOINT, _STEPS_PER_CHECKPOINT))
    gram[np.triu_indices_from(gram)] = dot_products
    gram = (gram + np.triu(gram, 1).T) / gram.trace() + 1e-13 * np.eye(len(gram))
    weights = np.linalg.solve(gram, np.ones(len(gram)))
    return " + ".join(
        f"{weight:.17e} * x{step + 1}"
        for step, weight in enumerate(weights / weights.sum())
    )
