"""Streaming job that maintains each address's best display name and the number of times it has changed.

Counting changes requires replaying names in order, but not in a single task. Each address's mentions are split into
blocks. A block's effect on any current name depends only on its longest name and its own best name, so these
summaries determine each block's initial name, and the blocks are then replayed in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    expr,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from mailframe.functions.names import name_quality_score, null_if_invalid_name
from mailframe.operators.best_names import resolve_best_name
from mailframe.operators.mentions import canonicalize_addresses, derive_names
from mailframe.operators.numbering import assign_ids
from mailframe.sources.keyed_tables import KeyedTable
from mailframe.sources.snapshots import Snapshot
from mailframe.streaming.delivery import enforce_ordering, start_publishing

BEST_NAMES_TABLE = KeyedTable("best_names", ("email",))


def start_best_names(
    mentions: DataFrame,
    folder: str,
    interval: str | None = None,
    block_size: int = 100_000,
) -> StreamingQuery:
    """Maintain BEST_NAMES_TABLE (email, display_name, n_mentions, n_changes).

    `mentions` (seq, address, raw_name) must arrive in ascending `seq` order across batches; see `enforce_ordering`.
    """

    def update_best_names(batch: DataFrame, snapshot: Snapshot) -> Snapshot:
        named_mentions = derive_names(
            canonicalize_addresses(batch).dropna(subset="email")
        )
        candidates = named_mentions.select(
            "seq", "email", null_if_invalid_name(col("display_name")).alias("name")
        ).distinct()
        ordered_candidates = assign_ids(candidates, "position", ["email", "seq"])
        stored_names = None
        if BEST_NAMES_TABLE.name in snapshot.tables:
            stored_names = BEST_NAMES_TABLE.current(
                snapshot, among=ordered_candidates.select("email").distinct()
            )
        return BEST_NAMES_TABLE.upsert(
            _compute_name_changes(ordered_candidates, stored_names, block_size),
            snapshot,
        )

    return start_publishing(
        mentions, folder, enforce_ordering(update_best_names, "seq"), interval
    )


def _compute_name_changes(
    ordered_candidates: DataFrame, stored_names: DataFrame | None, block_size: int
) -> DataFrame:
    blocks = ordered_candidates.groupBy(
        "email", expr(f"position DIV {block_size} AS block")
    ).agg(
        count("*").alias("n_mentions"),
        F.max(length("name")).alias("longest"),
        expr(
            "sort_array(collect_list(struct(seq, name)) FILTER (WHERE name IS NOT NULL)).name AS names"
        ),
    )
    null_name = lit(None).cast("string")
    block_summaries = blocks.select(
        "email", "block", "longest", _fold_names(null_name)["name"].alias("winner")
    )
    if stored_names is None:
        block_summaries = block_summaries.withColumns(
            {"display_name": null_name, "n_mentions": lit(0), "n_changes": lit(0)}
        )
    else:
        block_summaries = block_summaries.join(stored_names, "email", "left").fillna(
            0, ["n_mentions", "n_changes"]
        )

    preceding_window = (
        Window.partitionBy("email")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_name = aggregate(
        collect_list(struct("winner", "longest")).over(preceding_window),
        col("display_name"),
        lambda acc, summary: resolve_best_name(
            acc, summary["winner"], summary["longest"]
        ),
    )
    initial_states = block_summaries.select(
        "email",
        "block",
        initial_name.alias("incoming"),
        struct("n_mentions", "n_changes").alias("before"),
    )
    return (
        blocks.join(initial_states, ["email", "block"])
        .withColumn("after", _fold_names(col("incoming")))
        .groupBy("email", "before")
        .agg(
            expr("max_by(after.name, block) AS display_name"),
            expr("before.n_mentions + sum(n_mentions) AS n_mentions"),
            expr("before.n_changes + sum(after.changes) AS n_changes"),
        )
        .drop("before")
    )


def _fold_names(initial_name: Column) -> Column:
    """Fold a block's `names` in order, starting from `initial_name`, and return a (name, changes) struct."""

    def apply_candidate(acc: Column, candidate: Column) -> Column:
        should_replace = (
            length(candidate) > name_quality_score(acc["name"])
        ) & ~candidate.eqNullSafe(acc["name"])
        return when(
            should_replace,
            struct(candidate.alias("name"), (acc["changes"] + 1).alias("changes")),
        ).otherwise(acc)

    return aggregate(
        "names",
        struct(initial_name.alias("name"), lit(0).alias("changes")),
        apply_candidate,
    )
