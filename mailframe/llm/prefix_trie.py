"""Build a prefix trie over conversation turns and compute the prefix-cache token savings of each subtree.

Each conversation is encoded as a path of fixed-size steps, so no text is shuffled. Sorting the paths yields the trie in
depth-first order, and any contiguous range of them can form a shard. This handles skew: a common first turn, or a
million copies of one conversation, is split across many shards. Each shard is encoded as balanced parentheses. A node's
closing parenthesis delimits its subtree, rank queries count its leaves, and prefix sums give its conversation count and
token savings.

Only spine nodes, those on a shard's first or last path, can span multiple shards. Their partial metrics are merged by
aggregation; the metrics of all other nodes are final within their shard.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from mailframe.llm.parentheses import BalancedParenthesesTree
from mailframe.llm.tasks import buffers, slice_by_bytes
from mailframe.llm.turns import DIGEST_BYTES, TURN_ORDER, normalise_turns
from mailframe.operators.joins import join_dimension
from mailframe.sources.scratch import materialize

TURNS_PER_SHARD = 200_000
NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)

_STEP_DTYPE = np.dtype([("digest", f"V{DIGEST_BYTES}"), ("tokens", ">i8")])
# `name` is a spine node's key, identical across shards. Its children reference that key in `parent`.
_SHARD_NODES_DDL = ", ".join(
    [
        *(f"{name} long" for name in (*NODE_COLUMNS, "shard", "tokens")),
        "name binary, parent binary, ends array<long>",
    ]
)


class PrefixTrie(NamedTuple):
    """A trie whose nodes are keyed by `depth` and `conv_id`, the smallest conversation id sharing the node's prefix.

    A node represents the first `depth` turns of that conversation.

    `nodes` has the NODE_COLUMNS. `n_leaves` is the number of leaves in the subtree, and `saved_tokens` is the sum over
    the subtree of each node's last-turn tokens times (n_convs - 1). `endings` has (conv_id, depth, ends), where `ends`
    lists the conversations that end at the node in ascending order. A long list is split across several rows with
    non-overlapping id ranges.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    tokens: Column | None = None,
    shard_turns: int = TURNS_PER_SHARD,
) -> PrefixTrie:
    """Build the trie of `turns` (conv_id, turn, role, text), with one node per distinct conversation prefix.

    Conversations in `conv_ids` that have no turns belong only to the root. `tokens` is the token count of a turn and
    defaults to its text length in UTF-8 bytes; it must depend only on role and text. `shard_turns` does not affect the
    result.

    See `normalise_turns` for null handling and tie-breaking. A duplicate row counts as an additional turn, an empty
    text is a turn with zero tokens, and texts are compared in full regardless of length. Other columns are ignored.
    With no conversations the trie is empty and has no root. The only unit that is never split is a conversation's
    path, which takes 24 bytes per turn.
    """
    paths = _build_conversation_paths(
        turns, conv_ids, octet_length("text") if tokens is None else tokens
    )
    shard_nodes = materialize(
        paths.repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
        .withColumn("place", monotonically_increasing_id())
        .mapInArrow(
            functools.partial(
                _encode_shards, shard_bytes=shard_turns * _STEP_DTYPE.itemsize
            ),
            _SHARD_NODES_DDL,
        )
    )
    local_nodes = shard_nodes.filter("name IS NULL")
    spine_nodes = shard_nodes.filter("name IS NOT NULL")
    merged = materialize(_merge_spine_nodes(spine_nodes.drop("ends")))

    parents = merged.selectExpr("name AS parent", "conv_id AS parent_conv_id")
    unresolved_nodes = (
        local_nodes.filter("parent IS NOT NULL").select(merged.columns).union(merged)
    )
    nodes = join_dimension(unresolved_nodes, parents, "parent", "left").select(
        *NODE_COLUMNS
    )
    spine_endings = join_dimension(
        spine_nodes.select("name", "depth", "ends"),
        merged.select("name", "conv_id"),
        "name",
    )
    endings = local_nodes.select("conv_id", "depth", "ends").unionByName(
        spine_endings.drop("name")
    )
    return PrefixTrie(
        local_nodes.filter("parent IS NULL").select(*NODE_COLUMNS).union(nodes),
        endings.filter("size(ends) > 0"),
    )


def _build_conversation_paths(
    turns: DataFrame, conv_ids: DataFrame | None, tokens: Column
) -> DataFrame:
    steps = normalise_turns(
        turns, coalesce(tokens.cast("long"), lit(0)).alias("tokens")
    )
    steps = steps.select("conv_id", struct(*TURN_ORDER, "tokens").alias("step"))
    if conv_ids is not None:
        steps = steps.unionByName(
            conv_ids.select("conv_id").dropna(), allowMissingColumns=True
        )

    def to_hex(step: Column) -> Column:
        return concat(
            F.hex(step.digest),
            lpad(F.hex(step.tokens), 2 * _STEP_DTYPE["tokens"].itemsize, "0"),
        )

    path = unhex(array_join(transform(sort_array(collect_list("step")), to_hex), ""))
    return steps.groupBy("conv_id").agg(path.alias("path"))


def _encode_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        for row_slice in slice_by_bytes(batch["path"], shard_bytes):
            pending.append(batch[row_slice])
            if sum(chunk.nbytes for chunk in pending) >= shard_bytes:
                yield _build_shard_nodes(pa.concat_batches(pending))
                pending = []
    if pending:
        yield _build_shard_nodes(pa.concat_batches(pending))


def _build_shard_nodes(shard: pa.RecordBatch) -> pa.RecordBatch:
    """Build the trie nodes for a contiguous range of sorted paths, with shard-local metrics."""
    conv_ids = shard["conv_id"].to_numpy()
    steps, depths, terminal_nodes = _enumerate_trie_nodes(shard["path"])
    tree = BalancedParenthesesTree(depths)
    openings = tree.openings()
    closings = tree.find_close(openings)
    subtree_ends = tree.rank(closings)
    parents = tree.parents()

    # The number of paths that end before a node in depth-first order is the index of the node's first path.
    path_offsets = np.searchsorted(terminal_nodes, np.arange(len(depths) + 1))
    start = path_offsets[:-1]
    end = path_offsets[subtree_ends]
    min_conv_ids = np.minimum.reduceat(
        np.append(conv_ids, 0), np.column_stack([start, end]).ravel()
    )[::2]
    tokens = steps["tokens"].astype(np.int64)
    cumulative_savings = np.append(0, np.cumsum((end - start - 1) * tokens))

    spine_keys = np.full(len(depths), None)
    for node in np.flatnonzero((start == 0) | (end == len(shard))):
        spine_keys[node] = hashlib.sha256(
            (spine_keys[parents[node]] or b"") + steps[node].tobytes()
        ).digest()[:DIGEST_BYTES]
    return pa.record_batch(
        {
            "conv_id": min_conv_ids,
            "depth": depths,
            "parent_conv_id": pa.array(min_conv_ids[parents], mask=depths == 0),
            "n_convs": end - start,
            "n_children": np.bincount(parents[1:], minlength=len(depths)),
            "n_leaves": tree.leaf_rank(closings) - tree.leaf_rank(openings),
            "saved_tokens": cumulative_savings[subtree_ends] - cumulative_savings[:-1],
            "shard": pa.repeat(shard["place"][0], len(depths)),
            "tokens": tokens,
            "name": pa.array(spine_keys, pa.binary()),
            "parent": pa.array(spine_keys[parents], pa.binary(), mask=depths == 0),
            "ends": pa.ListArray.from_arrays(path_offsets, conv_ids),
        }
    )


def _enumerate_trie_nodes(paths: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's last step and depth in depth-first order, and the terminal node of each sorted path."""
    data, offsets = buffers(paths)
    steps = np.frombuffer(data, _STEP_DTYPE)
    offsets = offsets // _STEP_DTYPE.itemsize
    lengths = np.diff(offsets)
    positions = np.arange(len(steps))
    starts = np.repeat(offsets[:-1], lengths)
    prev_lengths = np.repeat(np.append(0, lengths[:-1]), lengths)
    differs = (positions - starts >= prev_lengths) | (
        steps["digest"] != steps["digest"][positions - prev_lengths]
    )
    # Once a path diverges from the previous path, each of its remaining steps is a new node.
    node_positions = np.flatnonzero(
        np.maximum.accumulate(np.where(differs, positions, -1)) >= starts
    )
    root = np.zeros(1, _STEP_DTYPE)
    return (
        np.append(root, steps[node_positions]),
        np.append(0, node_positions - starts[node_positions] + 1),
        np.searchsorted(node_positions, offsets[1:]),
    )


def _merge_spine_nodes(spine_nodes: DataFrame) -> DataFrame:
    """Aggregate the per-shard metrics of each spine node, correcting for over- and undercounting at shard boundaries.

    A node that also appears in an earlier shard is not counted as a child again, and its first conversation in the
    current shard also saves the turn's tokens. A node that also appears in a later shard is not counted as a leaf yet,
    because the paths that end at a node sort before those that extend it.
    """
    shard_ranges = spine_nodes.groupBy("name").agg(
        F.min("shard").alias("first_shard"), F.max("shard").alias("last_shard")
    )
    in_earlier_shard = expr("shard > first_shard")
    in_later_shard = expr("shard < last_shard")
    bottom_up_window = Window.partitionBy("shard").orderBy(desc("depth"))

    def sum_along_spine(on_spine: Column, value: Column) -> Column:
        return when(
            on_spine, F.sum(when(on_spine, value.cast("long"))).over(bottom_up_window)
        ).otherwise(0)

    corrected_metrics = {
        "n_children": col("n_children")
        - (sum_along_spine(in_earlier_shard, lit(1)) > 1).cast("long"),
        "n_leaves": col("n_leaves")
        - sum_along_spine(in_later_shard, col("n_children") == 0),
        "saved_tokens": col("saved_tokens")
        + sum_along_spine(in_earlier_shard, col("tokens")),
    }
    return (
        join_dimension(spine_nodes, shard_ranges, "name")
        .withColumns(corrected_metrics)
        .groupBy("name", "parent", "depth")
        .agg(
            F.min("conv_id").alias("conv_id"),
            *(F.sum(name).alias(name) for name in ("n_convs", *corrected_metrics)),
        )
    )
