"""Exact k-core decomposition.

Each node's upper bound starts at its degree and is repeatedly lowered to the largest h such that h neighbours have
a bound of at least h. This converges to the core numbers in any update order (Montresor, De Pellegrini and
Miorandi, 2013), so fast block-local steps that skip hubs can alternate with a full step that also checks convergence.

Most updates cascade among nodes with the same bound. The local steps assign such nodes to the same block
where size permits, and run a cascade to completion within the block without another shuffle. After the first
round, only the neighbours of nodes whose bound decreased are active, and only their edges are shuffled.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, least, lit, pmod

from mailframe.graph.network import Graph
from mailframe.operators.joins import join_dimension
from mailframe.session import register_pickle_by_value
from mailframe.sources.scratch import discard, materialize, materialize_with_metrics

register_pickle_by_value(sys.modules[__name__])

# Approximate maximum number of edges a task holds in memory at once. A node with a tenth as many is a hub.
_BLOCK_LINKS = 1_000_000
_BOUND_CLASSES = 32
_LOCAL_STEPS = 5
_INACTIVE_DEGREE = 2**62
_LINK_SCHEMA = (
    "src long, dst long, degree long, dst_degree long, core long, dst_core long"
)


def compute_core_numbers(
    links: DataFrame, links_per_block: int = _BLOCK_LINKS
) -> DataFrame:
    """Return (node, degree, core) for undirected `links`."""
    graph = Graph(links.select("src", "dst"))
    min_hub_degree = links_per_block // 10
    # Co-locate each node's edges, but spread a hub's to avoid skew. Each bound value spans `num_shards` blocks.
    num_shards = max(1, math.ceil(graph.edges.count() / links_per_block))
    shard = pmod(
        F.hash(expr(f"IF(dst_degree < {min_hub_degree}, dst, src)")), num_shards
    )
    block_key = (col("dst_core") % _BOUND_CLASSES * num_shards + shard).alias("block")

    state = graph.degrees().withColumns({"core": col("degree"), "active": lit(True)})
    bounds = graph.with_both_ends(state.drop("active"))
    while True:
        for _ in range(_LOCAL_STEPS):
            bounds = bounds.groupBy(block_key).applyInArrow(
                lambda block: _refine_block_bounds(block, min_hub_degree), _LINK_SCHEMA
            )
        refined_bounds = materialize(
            _refine_all_bounds(bounds.filter(col("dst_degree") != _INACTIVE_DEGREE))
        )
        new_state, metrics = materialize_with_metrics(
            _next_state(graph, state, refined_bounds), active=count_if("active")
        )
        discard(state, refined_bounds)
        state = new_state
        if not metrics["active"]:
            return state.selectExpr("node", "degree", "INT(core) AS core")
        bounds = _get_active_links(graph, state)


def _next_state(graph: Graph, state: DataFrame, refined_bounds: DataFrame) -> DataFrame:
    """Apply one round's bounds. A node is active if a neighbour's bound has decreased since the node was last evaluated."""
    merged = state.join(
        refined_bounds.selectExpr("node", "core AS bound", "lowered"), "node", "left"
    )
    lowered_nodes = merged.filter("bound < core").select("node", "lowered")
    messages = (
        graph.send(lowered_nodes)
        .groupBy(col("dst").alias("node"))
        .agg(F.max("lowered").alias("just_now"))
    )
    return merged.join(messages, "node", "left").selectExpr(
        "node",
        "degree",
        "least(core, bound) AS core",
        "just_now IS NOT NULL AND (just_now OR NOT active) AS active",
    )


def _get_active_links(graph: Graph, state: DataFrame) -> DataFrame:
    """Return the edges of active nodes in both directions. Inactive nodes have incomplete edge lists, so are marked as hubs."""
    dst_state = state.selectExpr(
        "node AS dst",
        f"IF(active, degree, {_INACTIVE_DEGREE}) AS dst_degree",
        "core AS dst_core",
    )
    outgoing = materialize(
        join_dimension(
            graph.send(state.filter("active").drop("active")), dst_state, "dst"
        )
    )
    to_inactive = outgoing.filter(col("dst_degree") == _INACTIVE_DEGREE)
    return outgoing.select(
        "src", "dst", "degree", "dst_degree", "core", "dst_core"
    ).union(
        to_inactive.select("dst", "src", "dst_degree", "degree", "dst_core", "core")
    )


def _refine_block_bounds(links: pa.Table, min_hub_degree: int) -> pa.Table:
    """Lower the bounds of the block's destination nodes, and reverse the edges to propagate them to neighbours.

    An edge's dst_core is the bound that its destination sent one step earlier. It may be stale, but it is the
    same on all of the destination's edges, which keeps them in one block.
    """
    src, dst, src_bounds = (links[name].to_numpy() for name in ("src", "dst", "core"))
    nodes, first_indexes, dst_indexes = np.unique(
        dst, return_index=True, return_inverse=True
    )
    bounds = links["dst_core"].to_numpy()[first_indexes]
    has_all_edges = links["dst_degree"].to_numpy()[first_indexes] < min_hub_degree
    src_indexes = np.searchsorted(nodes, src) % len(nodes)
    src_in_block = nodes[src_indexes] == src
    while True:
        src_bounds = np.where(
            src_in_block, np.minimum(src_bounds, bounds[src_indexes]), src_bounds
        )
        needs_update = has_all_edges & (
            np.bincount(dst_indexes, src_bounds >= bounds[dst_indexes]) < bounds
        )
        if not needs_update.any():
            break
        edge_mask = needs_update[dst_indexes]
        bounds[needs_update] = _compute_h_indexes(
            dst_indexes[edge_mask], src_bounds[edge_mask]
        )
    return pa.table(
        {
            "src": dst,
            "dst": src,
            "degree": links["dst_degree"],
            "dst_degree": links["degree"],
            "core": bounds[dst_indexes],
            "dst_core": links["core"],
        }
    )


def _compute_h_indexes(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each group in ascending order, the largest h such that h of its values are at least h."""
    order = np.lexsort((-values, groups))
    _, starts, sizes = np.unique(groups[order], return_index=True, return_counts=True)
    ranks = np.arange(1, len(order) + 1) - np.repeat(starts, sizes)
    return np.maximum.reduceat(np.minimum(values[order], ranks), starts)


def _refine_all_bounds(bounds: DataFrame) -> DataFrame:
    """Update every node from a histogram of its neighbours' bounds, which is small even for a hub."""
    node_keys = ["dst", "dst_degree", "dst_core"]
    histogram = bounds.groupBy(
        *node_keys, least("core", "dst_core").alias("bound")
    ).count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy("dst").orderBy(desc("bound"))
    )
    return (
        histogram.withColumn("support", least("bound", cumulative_count))
        .groupBy(node_keys)
        .agg(F.max("support").alias("core"))
        .selectExpr(
            "dst AS node", "dst_degree AS degree", "core", "core < dst_core AS lowered"
        )
    )
