"""Count triangles without enumerating each node's neighbor pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, explode, expr, lit

from mailframe.graph.network import Graph
from mailframe.operators.joins import join_dimension
from mailframe.sources.scratch import materialize


def triangles(edges: DataFrame) -> DataFrame:
    """Return exact (node, degree, triangles, clustering) values for the undirected `edges`.

    Each edge is oriented toward its higher-degree endpoint. This bounds every out-degree by sqrt(2 * edges),
    even for hubs, and each triangle is found exactly once by intersecting two adjacency lists.
    """
    graph = Graph(edges.select("src", "dst"))
    degrees = graph.degrees()
    oriented_edges = graph.with_both_ends(degrees).filter(
        "(degree, src) < (dst_degree, dst)"
    )
    adjacency = materialize(
        oriented_edges.groupBy("src").agg(collect_list("dst").alias("above"))
    )
    edges_with_neighbors = adjacency.withColumn("dst", explode("above"))
    triangle_nodes = (
        join_dimension(
            edges_with_neighbors,
            adjacency.selectExpr("src AS dst", "above AS above_dst"),
            "dst",
        )
        .selectExpr("src", "dst", "explode(array_intersect(above, above_dst)) AS third")
        .selectExpr(
            "explode(array(src, dst, third)) AS node", "0L AS degree", "1L AS triangles"
        )
    )
    return (
        triangle_nodes.union(degrees.withColumn("triangles", lit(0)))
        .groupBy("node")
        .agg(F.sum("degree").alias("degree"), F.sum("triangles").alias("triangles"))
        .withColumn(
            "clustering",
            expr("coalesce(try_divide(2 * triangles, degree * (degree - 1D)), 0D)"),
        )
    )
