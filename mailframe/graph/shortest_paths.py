"""Multi-source shortest paths: each node's BFS depth from a set of pivots, and its Brandes dependency on them.

Pivots are batched into bands. A row represents one node or edge for one band, with a bitmask of the pivots it applies
to. The BFS uses only these bitmasks. Its depths determine which edges lie on a shortest path (`steps`), and for which
pivots. Most edges apply to few pivots, so values are propagated only along those edges and are stored sparsely in
`amounts`: one double per set bit.

Nodes and edges are hash-partitioned into blocks, with a hub's edges salted across several. Each task aggregates one
block at a time.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from mailframe.graph.network import Graph
from mailframe.operators.joins import SkewedKeys, join_dimension
from mailframe.session import register_pickle_by_value
from mailframe.sources.scratch import (
    discard,
    materialize,
    materialize_with_metrics,
    read_partition,
    union_materialized,
)

register_pickle_by_value(sys.modules[__name__])

# A band's bitmask is stored in the columns word0, word1, etc.
_WORD_BITS, _MOST_WORDS = 64, 16
# Target number of nodes or edges per block; whichever yields smaller blocks applies.
_BLOCK_NODES, _BLOCK_LINKS = 4096, 65_536
# To limit skew, a hub's edges are split into parts of about this size, each assigned to a different block.
_PART_LINKS = 4096
# Number of edges a task processes per batch, chosen so that the partial sums stay in the CPU cache.
_STEPS_AT_ONCE = 512

_VALUES_SCHEMA = "node long, band long, bits binary, amounts binary"
# A message from one block to another is a single row, with the bits and amounts of all its nodes concatenated.
_MESSAGE_SCHEMA = (
    "block long, band long, origin long, nodes array<long>, bits binary, amounts binary"
)


def search(graph: Graph, pivots: DataFrame, slots: int) -> list[DataFrame]:
    """Run a multi-source BFS and return one DataFrame of (node, band, word0, ..., depth) per depth, starting at 0.

    `pivots` has columns (node, slot), with each slot less than `slots`. Pivots may share a slot only if they are in
    different connected components.
    """
    n_bands = math.ceil(slots / (_MOST_WORDS * _WORD_BITS))
    words = [f"word{i}" for i in range(math.ceil(slots / (n_bands * _WORD_BITS)))]
    width = len(words) * _WORD_BITS
    bit = f"shiftleft(1L, INT(slot % {_WORD_BITS}))"
    pivot_bits = (
        f"IF(slot % {width} DIV {_WORD_BITS} = {i}, {bit}, 0) AS {word}"
        for i, word in enumerate(words)
    )
    unvisited_bits = [
        expr(f"bit_or({word}) & ~bit_or(IF(known, {word}, 0)) AS {word}")
        for word in words
    ]
    layers = [
        materialize(
            pivots.selectExpr(
                "node", f"slot DIV {width} AS band", *pivot_bits, "0 AS depth"
            )
        )
    ]
    while True:
        neighbors = graph.send(layers[-1]).selectExpr(
            "dst AS node", "band", *words, "false AS known"
        )
        # In an undirected graph, any previously visited neighbor is in one of the last two layers.
        visited = union_materialized(layers[-2:]).selectExpr(
            "node", "band", *words, "true AS known"
        )
        frontier = (
            neighbors.union(visited)
            .groupBy("node", "band")
            .agg(*unvisited_bits)
            .filter(_any_bit_set_sql(words))
        )
        layer, metrics = materialize_with_metrics(
            frontier.withColumn("depth", lit(len(layers))), rows=count("*")
        )
        if not metrics["rows"]:
            return layers
        layers.append(layer)


def compute_dependencies(
    graph: Graph, degrees: DataFrame, pivots: DataFrame, group_bounds: Sequence[int]
) -> DataFrame:
    """Return (node, group, dependency): each node's Brandes dependency, summed over each group of pivots.

    `degrees` has columns (node, degree) and `pivots` is as for `search`; at least one node must be two hops from a
    pivot. Group i covers the slots in [`group_bounds[i]`, `group_bounds[i + 1]`). Starting at the deepest layer, each
    node propagates one plus its own dependency backward, divided among its shortest paths. Nodes that are not an
    intermediate node of any shortest path are omitted.
    """
    n_nodes, n_edges = degrees.agg(count("*"), F.sum("degree")).first()
    n_blocks = math.ceil(max(n_nodes / _BLOCK_NODES, n_edges / _BLOCK_LINKS))
    parts_sql = f"least(ceil(degree / {_PART_LINKS}), {n_blocks}) AS parts"
    hubs = materialize(degrees.selectExpr("node", parts_sql).filter("parts > 1"))
    layers = search(graph, pivots, group_bounds[-1])
    words = _get_bitmask_columns(layers[0].columns)
    steps = materialize(
        _build_shortest_path_edges(
            graph, _with_hub_splits(union_materialized(layers), hubs), words
        ),
        partition_by="depth",
    )
    discard(*layers[1:])

    def get_block_id(node_col: str, salt: str = "0") -> Column:
        return expr(f"pmod(BIGINT(hash(BIGINT({node_col}))) + {salt}, {n_blocks})")

    def group_by_block(rows: DataFrame, salt: str = "0") -> GroupedData:
        return rows.withColumn("block", get_block_id("node", salt)).groupBy(
            "block", "band"
        )

    def send_messages(
        values: DataFrame, depth: int, from_col: str, to_col: str
    ) -> GroupedData:
        edges = read_partition(steps, "depth", depth).selectExpr(
            f"{from_col} AS node",
            f"{to_col} AS target",
            "band",
            *words,
            f"pmod(xxhash64({to_col}), {from_col}_parts) AS part",
        )
        edges = edges.withColumn("target_block", get_block_id("target"))
        replicated = _with_hub_splits(values, hubs).selectExpr(
            "node",
            "band",
            "bits",
            "amounts",
            "explode(sequence(0L, parts - 1)) AS part",
        )
        cogrouped = group_by_block(edges, "part").cogroup(
            group_by_block(replicated, "part")
        )
        return cogrouped.applyInArrow(_propagate_values, _MESSAGE_SCHEMA).groupBy(
            "block", "band"
        )

    path_counts = [
        group_by_block(layers[0]).applyInArrow(_init_path_counts, _VALUES_SCHEMA)
    ]
    for depth in range(len(layers) - 1):
        path_counts.append(
            materialize(
                send_messages(path_counts[-1], depth, "src", "dst").applyInArrow(
                    _sum_messages, _VALUES_SCHEMA
                )
            )
        )

    per_path = group_by_block(path_counts[-1]).applyInArrow(
        _invert_path_counts, _VALUES_SCHEMA
    )
    layer_results = []
    for depth in reversed(range(1, len(path_counts) - 1)):
        cogrouped = group_by_block(path_counts[depth]).cogroup(
            send_messages(per_path, depth, "dst", "src")
        )
        per_path = materialize(
            cogrouped.applyInArrow(
                lambda counts, messages: _accumulate_dependencies(
                    counts, messages, group_bounds
                ),
                f"{_VALUES_SCHEMA}, shares array<double>",
            )
        )
        layer_results.append(per_path)
        discard(*path_counts[depth:])
    discard(steps, hubs, layers[0])
    shares = (
        union_materialized(layer_results)
        .selectExpr("node", "posexplode(shares) AS (group, share)")
        .filter("share != 0")
    )
    return shares.groupBy("node", "group").agg(F.sum("share").alias("dependency"))


def _get_bitmask_columns(columns: Sequence[str]) -> list[str]:
    return [column for column in columns if column.startswith("word")]


def _any_bit_set_sql(words: Sequence[str]) -> str:
    return f"({' | '.join(words)}) != 0"


def _with_hub_splits(rows: DataFrame, hubs: DataFrame) -> DataFrame:
    return join_dimension(rows, hubs, "node", "left").fillna(1, "parts")


def _build_shortest_path_edges(
    graph: Graph, reached: DataFrame, words: Sequence[str]
) -> DataFrame:
    """Return the edges from each `depth` to the next, with a bitmask of the pivots whose shortest paths use them."""
    dst_words = (f"{word} AS dst_{word}" for word in words)
    next_layer = reached.selectExpr(
        "node AS dst", "band", "depth - 1 AS depth", "parts AS dst_parts", *dst_words
    )
    joined = join_dimension(
        graph.send(reached),
        next_layer,
        ["dst", "band", "depth"],
        hot=SkewedKeys(graph.edges, "dst"),
    )
    common_bits = (f"{word} & dst_{word} AS {word}" for word in words)
    steps = joined.selectExpr(
        "src", "dst", "band", *common_bits, "parts AS src_parts", "dst_parts", "depth"
    )
    return steps.filter(_any_bit_set_sql(words))


def _init_path_counts(pivots: pa.Table) -> pa.Table:
    path_counts = np.unpackbits(
        _bitmasks_to_bytes(pivots), axis=1, bitorder="little"
    ).astype(float)
    return _matrix_to_values(pivots["node"].to_numpy(), pivots["band"][0], path_counts)


def _propagate_values(steps: pa.Table, values: pa.Table) -> pa.Table:
    """Build one message per target block from a block's edges, pre-aggregating by target node before the shuffle."""
    if not steps.num_rows:
        return pa.table({})
    nodes, matrix = _values_to_matrix(values)
    steps = steps.take(
        np.lexsort(
            [steps[column].to_numpy() for column in ("node", "target", "target_block")]
        )
    )
    bits = _bitmasks_to_bytes(steps)
    source_rows = np.searchsorted(nodes, steps["node"])
    targets = steps["target"].to_numpy()
    is_group_start = np.append(True, targets[1:] != targets[:-1])
    is_group_start[::_STEPS_AT_ONCE] = True

    def aggregate_batch(start: int) -> tuple[np.ndarray, np.ndarray]:
        batch = slice(start, start + _STEPS_AT_ONCE)
        group_ids = is_group_start[batch].cumsum()
        source_indices, target_indices = _set_bit_indices(
            bits[batch], source_rows[batch], group_ids - 1
        )
        return _pack_matrix(
            np.bincount(
                target_indices,
                matrix.take(source_indices),
                group_ids[-1] * matrix.shape[1],
            ).reshape(group_ids[-1], -1)
        )

    packed_sums = map(
        np.concatenate, zip(*map(aggregate_batch, range(0, len(steps), _STEPS_AT_ONCE)))
    )
    blocks, block_starts = np.unique(
        steps["target_block"].to_numpy()[is_group_start], return_index=True
    )
    offsets = np.append(block_starts, is_group_start.sum())
    band, origin = (
        pa.repeat(steps[column][0], len(blocks)) for column in ("band", "block")
    )
    target_nodes = pa.ListArray.from_arrays(
        offsets, targets[is_group_start].astype(np.int64)
    )
    return pa.table(
        {
            "block": blocks,
            "band": band,
            "origin": origin,
            "nodes": target_nodes,
            **_split_packed_rows(*packed_sums, offsets),
        }
    )


def _sum_messages(passed: pa.Table) -> pa.Table:
    nodes = np.unique(passed["nodes"].combine_chunks().flatten())
    return _matrix_to_values(
        nodes, passed["band"][0], _sum_messages_by_node(passed, nodes)
    )


def _invert_path_counts(paths: pa.Table) -> pa.Table:
    """Return 1 / path count, the per-path value propagated backward by the deepest nodes, whose dependency is zero."""
    nodes, counts = _values_to_matrix(paths)
    return _matrix_to_values(
        nodes, paths["band"][0], np.divide(1, counts, out=counts, where=counts > 0)
    )


def _accumulate_dependencies(
    paths: pa.Table, messages: pa.Table, group_bounds: Sequence[int]
) -> pa.Table:
    """Return the per-path values a block's nodes propagate backward, with their dependencies by group in `shares`."""
    (nodes, counts), band = _values_to_matrix(paths), paths["band"][0]
    received = _sum_messages_by_node(messages, nodes) if messages.num_rows else 0
    width = counts.shape[1]
    groups = np.split(
        counts * received,
        np.clip(np.array(group_bounds[1:-1], int) - band.as_py() * width, 0, width),
        axis=1,
    )
    shares = np.column_stack([group.sum(axis=1) for group in groups]).ravel()
    per_path = _matrix_to_values(
        nodes, band, np.divide(1, counts, out=counts, where=counts > 0) + received
    )
    return per_path.append_column(
        "shares",
        pa.ListArray.from_arrays(np.arange(len(nodes) + 1) * len(groups), shares),
    )


def _values_to_matrix(values: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's sorted nodes and a dense matrix of their amounts: one row per node, one column per pivot."""
    nodes, row_indices = np.unique(values["node"], return_inverse=True)
    return nodes, _unpack_matrix(values, row_indices, len(nodes))


def _sum_messages_by_node(passed: pa.Table, nodes: np.ndarray) -> np.ndarray:
    """Sum the messages for each of the sorted `nodes`, in a deterministic order regardless of input row order."""
    passed = passed.sort_by("origin")
    return _unpack_matrix(
        passed,
        np.searchsorted(nodes, passed["nodes"].combine_chunks().flatten()),
        len(nodes),
    )


def _matrix_to_values(
    nodes: np.ndarray, band: pa.Scalar, amounts: np.ndarray
) -> pa.Table:
    """Pack a dense matrix into one table row per node. Inverse of `_values_to_matrix`."""
    packed = _split_packed_rows(*_pack_matrix(amounts), np.arange(len(nodes) + 1))
    return pa.table(
        {"node": nodes.astype(np.int64), "band": pa.repeat(band, len(nodes)), **packed}
    )


def _bitmasks_to_bytes(rows: pa.Table) -> np.ndarray:
    return (
        np.column_stack(
            [rows[word] for word in _get_bitmask_columns(rows.column_names)]
        )
        .astype("<i8")
        .view(np.uint8)
    )


def _count_set_bits(bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits.view(np.uint64)).sum(axis=1, dtype=int)


def _set_bit_indices(bits: np.ndarray, *row_mappings: np.ndarray) -> list[np.ndarray]:
    """Return the flat matrix indices of the set bits, once for each mapping from rows of `bits` to matrix rows."""
    positions = np.flatnonzero(np.unpackbits(bits, bitorder="little").view(bool))
    bits_per_row = _count_set_bits(bits)
    return [
        positions
        + np.repeat(
            (row_indices - np.arange(len(bits))) * (8 * bits.shape[1]), bits_per_row
        )
        for row_indices in row_mappings
    ]


def _unpack_matrix(rows: pa.Table, row_indices: np.ndarray, n_lines: int) -> np.ndarray:
    """Unpack `rows` into a dense matrix, adding each node's amounts to the matrix row given by `row_indices`."""
    bits = np.frombuffer(b"".join(rows["bits"].to_numpy()), np.uint8).reshape(
        len(row_indices), -1
    )
    amounts = np.frombuffer(b"".join(rows["amounts"].to_numpy()))
    return np.bincount(
        *_set_bit_indices(bits, row_indices), amounts, n_lines * 8 * bits.shape[1]
    ).reshape(n_lines, -1)


def _pack_matrix(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    is_nonzero = matrix != 0
    return np.packbits(is_nonzero, axis=1, bitorder="little"), matrix.take(
        np.flatnonzero(is_nonzero)
    )


def _split_packed_rows(
    bits: np.ndarray, amounts: np.ndarray, row_offsets: np.ndarray
) -> dict[str, pa.Array]:
    """Build the binary `bits` and `amounts` columns, with one value per range between consecutive `row_offsets`."""

    def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        buffers = [
            None,
            pa.array(offsets * data.itemsize, pa.int32()).buffers()[1],
            pa.py_buffer(data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

    amount_offsets = np.append(0, _count_set_bits(bits).cumsum())
    return {
        "bits": to_binary_array(bits, row_offsets * bits.shape[1]),
        "amounts": to_binary_array(amounts, amount_offsets[row_offsets]),
    }
