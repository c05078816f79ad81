"""Reconstruct email threads from reply headers."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    nullif,
)

from mailframe.analytics.conversations import (
    all_referenced_ids,
    join_replies_to_parents,
)
from mailframe.functions.text import SPACES, collapse_to_spaces
from mailframe.graph.components import connected_components
from mailframe.operators.joins import SkewedKeys, join_dimension
from mailframe.sources.scratch import materialize, materialize_with_metrics


def build_reply_threads(emails: DataFrame) -> DataFrame:
    """Return each email's root_email_id, its depth below that root, and the thread_size."""
    reply_roots = find_roots(
        join_replies_to_parents(emails).selectExpr(
            "email_id AS node", "parent_email_id AS parent"
        )
    )
    threaded = (
        emails.select("email_id")
        .join(reply_roots.withColumnRenamed("node", "email_id"), "email_id", "left")
        .selectExpr(
            "email_id",
            "coalesce(root, email_id) AS root_email_id",
            "INT(coalesce(depth, 0)) AS depth",
        )
    )
    reply_counts = reply_roots.groupBy(col("root").alias("root_email_id")).count()
    return join_dimension(threaded, reply_counts, "root_email_id", "left").selectExpr(
        "email_id", "root_email_id", "depth", "coalesce(count, 0) + 1 AS thread_size"
    )


def group_by_references(emails: DataFrame) -> DataFrame:
    """Return each email's group_id and group_size, grouping emails that share a message ID (own or referenced)."""
    message_ids = array_union(array("message_id"), all_referenced_ids())
    email_tokens = materialize(
        emails.select("email_id", explode(message_ids).alias("token"))
    )
    # Linking each email to the smallest email_id with the same message ID gives the same components as all pairs.
    anchors = email_tokens.groupBy("token").agg(F.min("email_id").alias("anchor"))
    edges = (
        join_dimension(email_tokens, anchors, "token")
        .filter("email_id != anchor")
        .selectExpr("email_id AS src", "anchor AS dst")
    )
    groups = connected_components(edges).withColumnRenamed("node", "email_id")
    return emails.join(groups, "email_id", "left").selectExpr(
        "email_id",
        "coalesce(component_id, email_id) AS group_id",
        "coalesce(component_size, 1) AS group_size",
    )


def build_reading_list(emails: DataFrame) -> DataFrame:
    """Return each email's covered_by, read_email_id (the uncovered email containing its text) and n_represented.

    A reply covers its parent if it contains all of the parent's words contiguously, plus additional text; quote
    markers and line breaks are ignored. If several replies qualify, the smallest ID is chosen. Only uncovered
    emails need to be read.
    """
    reply_edges = materialize(
        join_replies_to_parents(emails).select("email_id", "parent_email_id")
    )
    bodies = emails.select("email_id", "body")
    parent_bodies = bodies.toDF("parent_email_id", "parent_body").join(
        reply_edges, "parent_email_id", "semi"
    )
    pairs = join_dimension(
        reply_edges.join(bodies, "email_id"),
        parent_bodies,
        "parent_email_id",
        hot=SkewedKeys(reply_edges, "parent_email_id"),
    )
    reply_text, parent_text = (
        concat(lit(" "), collapse_to_spaces(body, f">{SPACES}"), lit(" "))
        for body in ("body", "parent_body")
    )
    cover_edges = materialize(
        pairs.filter(nullif(reply_text, parent_text).contains(parent_text))
        .groupBy(col("parent_email_id").alias("node"))
        .agg(F.min("email_id").alias("parent"))
    )
    cover_roots = find_roots(cover_edges)
    covered_counts = cover_roots.groupBy(col("root").alias("node")).count()
    return (
        emails.selectExpr("email_id AS node")
        .join(cover_edges.join(cover_roots, "node"), "node", "left")
        .join(covered_counts, "node", "left")
        .selectExpr(
            "node AS email_id",
            "parent AS covered_by",
            "coalesce(root, node) AS read_email_id",
            "IF(parent IS NULL, coalesce(count, 0) + 1, 0) AS n_represented",
        )
    )


def find_roots(edges: DataFrame) -> DataFrame:
    """Return (node, root, depth) for each non-root node in `edges` (node, parent).

    The smallest node of a cycle is treated as its root. Pointer jumping doubles the distance traversed in each
    iteration, so a chain of a million nodes takes twenty iterations.
    """
    edges = materialize(edges)
    results = []
    while True:
        resolved, unresolved = _run_pointer_jumping(edges)
        results += resolved
        if unresolved is None:
            return functools.reduce(DataFrame.union, results).selectExpr(
                "node", "top AS root", "depth"
            )
        # Break each detected cycle at its smallest node, then rerun on only the nodes in or leading to a cycle.
        edges = materialize(
            unresolved.filter("smallest != node").select("node", "parent")
        )


def _run_pointer_jumping(edges: DataFrame) -> tuple[list[DataFrame], DataFrame | None]:
    """Return the nodes resolved to a root in each iteration, and the unresolved nodes if a cycle stops progress."""
    pending = edges.selectExpr(
        "node",
        "parent",
        "parent AS top",
        "1L AS depth",
        "parent AS smallest",
        "false AS rooted",
    )
    resolved = []
    while True:
        all_nodes = functools.reduce(DataFrame.union, resolved, pending)
        ancestors = all_nodes.selectExpr(
            "node AS top", "struct(top, depth, smallest, rooted) AS above"
        )
        jumped = join_dimension(pending, ancestors, "top", "left").selectExpr(
            "node",
            "parent",
            "coalesce(above.top, top) AS top",
            "depth + coalesce(above.depth, 0) AS depth",
            "least(smallest, above.smallest) AS smallest",
            "coalesce(above.rooted, true) AS rooted",
        )
        # A node that is its own smallest ancestor is on a cycle.
        jumped, metrics = materialize_with_metrics(
            jumped,
            nodes=count("*"),
            rooted=count_if("rooted"),
            cycles=expr("count_if(smallest = node)"),
        )
        resolved.append(jumped.filter("rooted"))
        pending = jumped.filter("NOT rooted")
        if metrics["rooted"] == metrics["nodes"]:
            return resolved, None
        if metrics["cycles"] and not metrics["rooted"]:
            return resolved, pending
