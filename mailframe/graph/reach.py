"""Reachability from one person in the email graph: hop distances and earliest arrival times."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr, lit, struct

from mailframe.analytics.search import DEFAULT_PATTERN, filter_by_pattern
from mailframe.analytics.traffic import (
    get_person_to_person_messages,
    get_most_frequent_id,
)
from mailframe.graph.network import Graph
from mailframe.operators.joins import join_dimension
from mailframe.operators.sizing import is_small_input
from mailframe.sources.scratch import (
    discard,
    materialize,
    materialize_with_metrics,
    union_materialized,
)

_MIN_ARRIVAL_TIME = -(2**63)


def compute_hop_distances(edges: DataFrame, source: int | None) -> DataFrame:
    """Return (person_id, hops, via_person_id) for everyone reachable from `source` via directed `edges`, including itself."""
    arrivals = _compute_earliest_arrivals(
        Graph(edges.select("src", "dst")),
        source,
        0,
        lambda messages: messages.selectExpr("dst", "arrival + 1", "src"),
    )
    return arrivals.selectExpr(
        "node AS person_id", "INT(arrival) AS hops", "via AS via_person_id"
    )


def trace_keyword_spread(
    emails: DataFrame,
    recipients: DataFrame,
    pattern: str = DEFAULT_PATTERN,
    source: int | None = None,
) -> DataFrame:
    """Return (person_id, reached_at, via_email_id): the earliest time a topic could have reached each person.

    A matching email propagates the topic only if its sender was reached strictly earlier. The source, by default
    the person who sent the most matching emails, counts as reached from the start.
    """
    matching_emails = materialize(
        filter_by_pattern(emails, pattern)
        .select("email_id", "from_person_id", "sent_utc")
        .dropna()
    )
    edges = get_person_to_person_messages(matching_emails, recipients).selectExpr(
        "from_person_id AS src",
        "to_person_id AS dst",
        "unix_micros(sent_utc) AS sent",
        "email_id",
    )
    arrivals = _compute_earliest_arrivals(
        Graph(edges),
        (
            get_most_frequent_id(matching_emails, "from_person_id")
            if source is None
            else source
        ),
        _MIN_ARRIVAL_TIME,
        lambda messages: messages.filter("sent > arrival").select(
            "dst", "sent", "email_id"
        ),
    )
    return arrivals.filter("via IS NOT NULL").selectExpr(
        "node AS person_id",
        "timestamp_micros(arrival) AS reached_at",
        "via AS via_email_id",
    )


def _compute_earliest_arrivals(
    graph: Graph,
    source: int | None,
    source_arrival: int,
    relax_edges: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return (node, arrival, via) with each node's minimum arrival over all paths, breaking ties by the smallest via.

    `relax_edges` maps edges joined with their source's arrival to candidate (node, arrival, via) rows. Only nodes
    whose arrival has just improved form the next frontier, and each iteration writes only the rows that changed.
    """
    initial_state = graph.edges.sparkSession.range(
        0 if source is None else 1, numPartitions=1
    ).select(
        *(
            lit(value).cast("long").alias(name)
            for name, value in dict(
                node=source, arrival=source_arrival, via=None
            ).items()
        )
    )
    deltas = [materialize(initial_state.withColumn("improved", lit(True)))]
    while True:
        frontier = deltas[-1].filter("improved").select("node", "arrival")
        candidates = relax_edges(graph.send(frontier)).toDF(*initial_state.columns)
        visited = union_materialized(deltas).drop("improved")
        if not is_small_input(visited):
            candidates = materialize(_min_arrival_per_node(candidates))
            visited = join_dimension(visited, candidates.select("node"), "node", "semi")
        delta, metrics = materialize_with_metrics(
            visited.withColumn("known", struct("arrival", "via"))
            .unionByName(candidates, allowMissingColumns=True)
            .groupBy("node")
            .agg(expr("min(struct(arrival, via)) AS best"), expr("min(known) AS known"))
            .filter("known IS NULL OR best < known")
            .selectExpr(
                "node", "best.*", "NOT (best.arrival <=> known.arrival) AS improved"
            ),
            improved=count_if("improved"),
        )
        discard(candidates)
        deltas.append(delta)
        if not metrics["improved"]:
            return _min_arrival_per_node(union_materialized(deltas))


def _min_arrival_per_node(arrivals: DataFrame) -> DataFrame:
    return (
        arrivals.groupBy("node")
        .agg(expr("min(struct(arrival, via)) AS best"))
        .select("node", "best.*")
    )
