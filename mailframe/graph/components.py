"""Connected components by repeated graph contraction, in a number of passes logarithmic in the graph's size.

Edges are partitioned by source. Each task contracts its local components to one node each. A node that appears
in several tasks links their local components, and those links form the next, smaller graph.
Local component labels are chosen by a new hash in every pass, so even a long chain shrinks by a constant factor.
"""

from __future__ import annotations

import itertools
import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, size, sort_array

from mailframe.operators.joins import join_dimension
from mailframe.operators.sizing import get_shuffle_partitions
from mailframe.session import register_pickle_by_value
from mailframe.sources.scratch import discard, materialize, materialize_with_metrics

register_pickle_by_value(sys.modules[__name__])

# The maximum number of edges a task holds in memory at once, and the minimum that justifies a separate task.
_BLOCK_EDGES = 2_000_000
_MIN_TASK_EDGES = 100_000


def connected_components(
    edges: DataFrame, block_edges: int = _BLOCK_EDGES
) -> DataFrame:
    """Return (node, component_id, component_size) for the nodes of `edges` (src, dst); the id is the smallest node."""
    max_partitions = get_shuffle_partitions(edges.sparkSession)
    # The first pass uses the existing partitioning, which already reduces a hub to one edge per task.
    remaining_edges, contractions = edges, []
    for seed in itertools.count():
        contraction, metrics = materialize_with_metrics(
            _contract_edges(remaining_edges, seed, block_edges),
            ties=F.sum(size("pieces") - 1),
        )
        contractions.append(contraction)
        if not metrics["ties"]:
            break
        num_partitions = min(
            max_partitions,
            math.ceil(metrics["ties"] / min(_MIN_TASK_EDGES, block_edges)),
        )
        contracted_edges = contraction.selectExpr(
            "pieces[0] AS a", "explode(pieces) AS b"
        ).filter("a != b")
        symmetric_edges = contracted_edges.selectExpr(
            "stack(2, a, b, b, a) AS (src, dst)"
        ).distinct()
        # Range partitioning co-locates a node's edges but still splits a hub's across partitions.
        remaining_edges = symmetric_edges.repartitionByRange(
            num_partitions, "src", "dst"
        )

    labels = None
    for contraction in reversed(contractions):
        current_labels = contraction.selectExpr("node", "pieces[0] AS label")
        if labels is not None:
            merged = join_dimension(
                current_labels,
                labels.selectExpr("node AS label", "label AS merged"),
                "label",
                "left",
            )
            current_labels = materialize(
                merged.selectExpr("node", "coalesce(merged, label) AS label")
            )
            discard(contraction, labels)
        labels = current_labels
    components = labels.groupBy("label").agg(
        F.min("node").alias("component_id"), count("*").alias("component_size")
    )
    return join_dimension(labels, components, "label").drop("label")


def compute_local_components(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node 0 to `num_nodes` - 1 with the smallest node in its component, using in-memory union-find."""
    parent = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    return parent


def _contract_edges(edges: DataFrame, seed: int, block_edges: int) -> DataFrame:
    """Return (node, pieces), where `pieces` holds the sorted labels of a node's local components, at most one per block."""
    # Sort so that a retried task produces the same blocks, and therefore the same labels.
    ranked = edges.sortWithinPartitions("src", "dst").selectExpr(
        "src",
        "dst",
        f"xxhash64(src, {seed}) AS src_rank",
        f"xxhash64(dst, {seed}) AS dst_rank",
    )
    local_labels = ranked.mapInArrow(
        lambda batches: map(_label_block_components, _blocks(batches, block_edges)),
        "node long, piece long",
    )
    return local_labels.groupBy("node").agg(
        sort_array(collect_set("piece")).alias("pieces")
    )


def _blocks(batches: Iterator[pa.RecordBatch], block_size: int) -> Iterator[pa.Table]:
    pending = None
    for batch in batches:
        pending = pa.Table.from_batches(
            [*(pending.to_batches() if pending else []), batch]
        )
        while pending.num_rows >= block_size:
            yield pending.slice(0, block_size)
            pending = pending.slice(block_size)
    if pending:
        yield pending


def _label_block_components(block: pa.Table) -> pa.RecordBatch:
    """Label each node with the lowest-ranked member of its connected component within the block."""
    endpoints = np.concatenate([block["src"].to_numpy(), block["dst"].to_numpy()])
    ranks = np.concatenate([block["src_rank"].to_numpy(), block["dst_rank"].to_numpy()])
    nodes, first_indexes, node_indexes = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    rank_order = np.argsort(ranks[first_indexes], kind="stable")
    left, right = np.split(np.argsort(rank_order)[node_indexes], 2)
    return pa.record_batch(
        {
            "node": nodes[rank_order],
            "piece": nodes[rank_order][
                compute_local_components(left, right, len(nodes))
            ],
        }
    )
