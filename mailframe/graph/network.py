"""The contact network as an edge table, and the joins used for message passing along its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from mailframe.analytics.traffic import get_person_to_person_messages
from mailframe.operators.joins import SkewedKeys, CachedDimensionJoin, join_dimension
from mailframe.sources.scratch import materialize


def get_deliveries(emails: DataFrame, recipients: DataFrame) -> DataFrame:
    """Return (email_id, src, dst), with one row per email and recipient other than the sender."""
    pairs = get_person_to_person_messages(emails, recipients)
    return pairs.selectExpr(
        "email_id", "from_person_id AS src", "to_person_id AS dst"
    ).distinct()


def build_directed_edges(emails: DataFrame, recipients: DataFrame) -> DataFrame:
    """Return (src, dst, weight), where the weight is the number of emails that src sent to dst."""
    pairs = get_person_to_person_messages(emails, recipients).selectExpr(
        "email_id", "from_person_id AS src", "to_person_id AS dst"
    )
    return pairs.groupBy("src", "dst").agg(count_distinct("email_id").alias("weight"))


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return undirected links: each pair in both directions, with the weights of the two directions summed."""
    symmetric_edges = edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", "weight"
    )
    return symmetric_edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def build_contact_links(emails: DataFrame, recipients: DataFrame) -> DataFrame:
    """Build the undirected contact network; see `symmetrize_edges`."""
    return symmetrize_edges(build_directed_edges(emails, recipients))


class Graph:
    """Materialized edges (src, dst, ...) for repeated traversal by iterative algorithms."""

    def __init__(self, edges: DataFrame) -> None:
        self.edges = materialize(edges)
        self._by_source = CachedDimensionJoin(self.edges, "src")
        self._busy_targets = SkewedKeys(self.edges, "dst")

    def degrees(self) -> DataFrame:
        """Return (node, degree) for every node with an outgoing edge."""
        return self.edges.groupBy(col("src").alias("node")).agg(
            count("*").alias("degree")
        )

    def send(self, state: DataFrame, can_broadcast: bool | None = None) -> DataFrame:
        """Join each node in `state` to its outgoing edges. Hubs are split across tasks to avoid skew."""
        return self._by_source.join(
            state.withColumnRenamed("node", "src"), can_broadcast
        )

    def with_both_ends(self, state: DataFrame) -> DataFrame:
        """Join `state` to both endpoints of each edge, prefixing the destination's columns with dst_."""
        dst_state = state.toDF(
            *("dst" if name == "node" else f"dst_{name}" for name in state.columns)
        )
        return join_dimension(
            self.send(state), dst_state, "dst", hot=self._busy_targets
        )
