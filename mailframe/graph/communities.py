"""Communities by the Louvain method (Blondel et al., 2008), with many nodes moving at once."""

from __future__ import annotations

import itertools
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from mailframe.graph.network import Graph
from mailframe.operators.joins import join_dimension
from mailframe.sources.scratch import materialize, materialize_with_metrics

# If all nodes moved together, neighbours would swap places forever. A hash picks those that may.
_MOVING_PERCENT = 60
_MOVES_PER_LEVEL = 3


class _CommunityPartition(NamedTuple):
    """Who is in which community, the graph of those communities, and each as a community of its own there."""

    members: DataFrame
    graph: Graph
    groups: DataFrame
    total_weight: float
    modularity: float


def detect_communities(links: DataFrame, min_gain: float = 0.005) -> DataFrame:
    """(node, community_id, community_size) for undirected weighted `links`; the id is the smallest member.

    Nodes move to the neighbouring community that raises modularity most. Then each community becomes one
    node, and the same is done on that smaller graph. Once a level adds less than `min_gain`, the original
    nodes move again, which frees those that a hub drew in early; if that adds as little, the search has
    converged. Modularity is at most 1, so it always does.

    Weights must be whole numbers, so that sums, and with them the result, don't depend on partitioning.
    """
    network = Graph(links.select("src", "dst", "weight"))
    best, refining = _build_partition(network), False
    for level in itertools.count():
        graph, state = (
            (network, best.members) if refining else (best.graph, best.groups)
        )
        for move in range(_MOVES_PER_LEVEL):
            state = materialize(
                _move_nodes(
                    graph,
                    state,
                    best.total_weight,
                    seed=level * _MOVES_PER_LEVEL + move,
                )
            )
        members = state if graph is network else _reassign_members(best.members, state)
        found = _build_partition(_aggregate_communities(graph, state), members)
        stalled = found.modularity - best.modularity < min_gain
        # Simultaneous moves can undo each other; a level that made things worse is left out.
        best = found if found.modularity > best.modularity else best
        if stalled and refining:
            break
        refining = stalled
    members = best.members.select("node", "community")
    named = members.groupBy("community").agg(
        F.min("node").alias("community_id"), count("*").alias("community_size")
    )
    return join_dimension(members, named, "community").drop("community")


def _build_partition(
    graph: Graph, members: DataFrame | None = None
) -> _CommunityPartition:
    """The partition whose communities are the nodes of `graph`."""
    nodes = graph.edges.groupBy(col("src").alias("node")).agg(
        expr("sum(weight) AS strength"), expr("sum(IF(src = dst, weight, 0)) AS inside")
    )
    nodes, found = materialize_with_metrics(
        nodes,
        total=F.sum("strength"),
        modularity=expr(
            "sum(inside) / sum(strength) - sum(pow(strength, 2)) / pow(sum(strength), 2)"
        ),
    )
    groups = nodes.selectExpr("node", "strength", "node AS community")
    members = groups if members is None else members
    return _CommunityPartition(
        members, graph, groups, found["total"] or 1, found["modularity"] or 0.0
    )


def _reassign_members(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Move every member along with its community."""
    merged = join_dimension(
        members,
        groups.selectExpr("node AS community", "community AS merged"),
        "community",
    )
    return materialize(merged.selectExpr("node", "strength", "merged AS community"))


def _move_nodes(
    graph: Graph, state: DataFrame, total_weight: float, seed: int
) -> DataFrame:
    # A node that may not move is offered only its own community, so the links to it are never shuffled.
    may_move = f"pmod(xxhash64(dst, {seed}), 100) < {_MOVING_PERCENT}"
    neighbours = graph.send(state.drop("strength")).filter(f"src != dst AND {may_move}")
    options = (
        neighbours.selectExpr("dst AS node", "community", "weight")
        .union(state.selectExpr("node", "community", "0"))
        .groupBy("node", "community")
        .agg(F.sum("weight").alias("pull"))
    )
    sizes = state.groupBy("community").agg(F.sum("strength").alias("total"))
    options = join_dimension(
        join_dimension(options, sizes, "community"),
        state.withColumnRenamed("community", "own"),
        "node",
    )
    gain = f"pull - strength / {float(total_weight)!r}D * (total - IF(community = own, strength, 0))"
    best = expr(
        f"max_by(community, struct({gain}, community = own, community)) AS community"
    )
    return options.groupBy("node", "strength").agg(best)


def _aggregate_communities(graph: Graph, state: DataFrame) -> Graph:
    """The graph of communities; the links inside one become a loop."""
    both = graph.with_both_ends(state.select("node", "community"))
    return Graph(
        both.groupBy("community", "dst_community")
        .agg(F.sum("weight"))
        .toDF("src", "dst", "weight")
    )
