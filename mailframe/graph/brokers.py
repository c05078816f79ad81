"""Betweenness centrality, estimated from the shortest paths of sampled pivots (Brandes and Pich, 2007).

Pivots are sampled per connected component, and a component with no more nodes than pivots is computed exactly. One
multi-source BFS covers all pivots, so the number of passes scales with the diameter and the work is linear in the edges.

A few outliers can be the endpoints of most long paths, and uniform sampling would miss them. An initial BFS from each
large component's highest-degree node therefore bounds any node's contribution to the sum of all scores. Nodes with similar
bounds form a stratum, which gets as many pivots as the error target for that sum requires, up to all its nodes.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    count,
    element_at,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    signum,
    when,
    xxhash64,
)

from mailframe.graph.components import connected_components
from mailframe.graph.network import Graph
from mailframe.graph.shortest_paths import compute_dependencies, search
from mailframe.operators.joins import join_dimension
from mailframe.operators.numbering import assign_ids
from mailframe.operators.sizing import repartition_small_scan
from mailframe.sources.scratch import (
    discard,
    materialize,
    materialize_with_metrics,
    union_materialized,
)

MAX_ERROR = 0.05
MAX_SUM_ERROR = 0.15

_STRATUM_KEYS = ["component_id", "level"]


def compute_pivot_count(max_error: float) -> int:
    """Return the number of pivots that keeps a score within `max_error` at 95% confidence, for any graph.

    A score is the mean over pivots of fractions between 0 and 1, whose standard deviation is at most 0.5.
    """
    return math.floor((1.96 * 0.5 / max_error) ** 2)


def compute_pivot_count_for_sum(max_sum_error: float) -> float:
    """Return the number of pivots that bounds the relative error of the sum of all scores, at three standard deviations.

    A stratum needs this many times the sum of its bounds divided by M, the number of pairs that are connected but
    not adjacent. Each such pair adds at least 1 to the sum S, so the variance is at most M (S - M) 4 (error / 3) ** 2,
    and M (S - M) never exceeds S ** 2 / 4.
    """
    return (3 * 0.5 / max_sum_error) ** 2


def betweenness(
    links: DataFrame, max_error: float = MAX_ERROR, max_sum_error: float = MAX_SUM_ERROR
) -> DataFrame:
    """Return (node, betweenness) for undirected `links`: the fraction of other nodes' shortest paths through each node."""
    graph = Graph(repartition_small_scan(links.select("src", "dst"), "dst"))
    nodes, metrics = materialize_with_metrics(
        _compute_node_stats(graph), count=count("*"), unlinked=F.sum("strangers")
    )
    if not metrics["unlinked"]:
        return nodes.selectExpr("node", "0D AS betweenness")

    pivots_per_component = compute_pivot_count(max_error)
    pivots_per_bound = compute_pivot_count_for_sum(max_sum_error) / metrics["unlinked"]
    nodes = _assign_strata(
        _with_dependency_bounds(graph, nodes, pivots_per_component),
        pivots_per_component,
        pivots_per_bound,
    )
    # Each level has its own range of pivot slots, shared by all components. Levels are logarithmic, so there are few to collect.
    levels, slot_counts = zip(
        *sorted(nodes.groupBy("level").agg(F.max("pivots")).collect())
    )
    levels = lit(list(levels))
    slot_offsets = list(itertools.accumulate(slot_counts, initial=0))
    first_slot = element_at(
        lit(slot_offsets), array_position(levels, col("level")).cast("int")
    )
    # Systematic sampling: a stratum's positions are consecutive, so this picks evenly spaced pivots and numbers them from 0.
    pivots = (
        nodes.withColumn("mark", expr("CAST(position % size AS DECIMAL(19)) * pivots"))
        .filter("mark % size < pivots")
        .select("node", (first_slot + expr("mark DIV size")).alias("slot"))
    )
    dependencies = compute_dependencies(
        graph, nodes.select("node", "degree"), pivots, slot_offsets
    )
    dependencies = dependencies.select(
        "node", levels[col("group")].alias("level"), col("dependency").alias("share")
    )
    weights = nodes.selectExpr(
        "component_id", "level", "try_divide(size, pivots) AS weight"
    ).distinct()
    weighted = join_dimension(
        nodes.select("node", "component_id").join(dependencies, "node", "left"),
        weights,
        _STRATUM_KEYS,
        "left",
    )
    pair_count = float((metrics["count"] - 1) * (metrics["count"] - 2))
    estimate = F.round(expr("coalesce(sum(share * weight), 0)") / pair_count, 15)
    return weighted.groupBy("node").agg(least(estimate, lit(1.0)).alias("betweenness"))


def _compute_node_stats(graph: Graph) -> DataFrame:
    """Return each node's component, degree, highest-degree neighbour and count of reachable non-neighbours (`strangers`)."""
    return (
        graph.send(graph.degrees())
        .groupBy(col("dst").alias("node"))
        .agg(expr("max(struct(degree, src)) AS hub"), count("*").alias("degree"))
        .join(connected_components(graph.edges), "node")
        .withColumn("strangers", expr("DOUBLE(component_size - 1 - degree)"))
    )


def _with_dependency_bounds(
    graph: Graph, nodes: DataFrame, pivots_per_component: int
) -> DataFrame:
    """Add an upper `bound` on the total number of intermediate nodes on a node's paths to all reachable non-neighbours.

    The path via the BFS root between nodes at depths a and b has a + b - 1 of them, which is (a + 1) + (b - 2). A
    component that is not sampled needs no depths: it only matters whether any of its bounds is above 0.
    """
    sampled_nodes = nodes.filter(col("component_size") > pivots_per_component)
    roots = sampled_nodes.groupBy("component_id").agg(
        expr("max(struct(degree, node)).node AS node")
    )
    layers = search(graph, roots.selectExpr("node", "0L AS slot"), 1)
    nodes_with_depth = materialize(
        nodes.join(
            union_materialized(layers).select("node", "depth"), "node", "left"
        ).fillna(0, "depth")
    )
    discard(*layers)
    excess_depths = nodes_with_depth.groupBy("component_id").agg(
        expr("sum(greatest(depth - 2, 0D)) AS far_out")
    )
    return join_dimension(nodes_with_depth, excess_depths, "component_id").withColumn(
        "bound", expr("strangers * (depth + 1) + far_out")
    )


def _assign_strata(
    nodes: DataFrame, pivots_per_component: int, pivots_per_bound: float
) -> DataFrame:
    """Return nodes with their stratum's `level`, `size` and `pivots`, and a `position` ordered by highest-degree neighbour.

    Evenly spaced pivots then sample each hub's neighbourhood proportionally, which halves the error.
    """
    is_sampled = col("component_size") > pivots_per_component
    nodes = nodes.withColumn(
        "level", when(is_sampled, floor(log2(col("bound") + 1))).otherwise(0)
    )
    size, max_bound = count("*"), F.max("bound")
    sample_fraction = least(
        greatest(
            pivots_per_component / F.max("component_size"), pivots_per_bound * max_bound
        ),
        signum(max_bound),
    )
    strata = materialize(
        nodes.groupBy(_STRATUM_KEYS).agg(
            size.alias("size"), ceil(size * sample_fraction).alias("pivots")
        )
    )
    sort_keys = [*_STRATUM_KEYS, "hub", "degree", xxhash64("node"), "node"]
    indexed_nodes = assign_ids(
        join_dimension(nodes, strata, _STRATUM_KEYS), "position", sort_keys, start=0
    )
    return indexed_nodes.select(
        "node", "degree", *_STRATUM_KEYS, "size", "pivots", "position"
    )
