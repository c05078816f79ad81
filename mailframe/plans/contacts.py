"""Jobs that analyse the sender-recipient contact graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailframe.analytics import traffic
from mailframe.analytics.search import DEFAULT_PATTERN
from mailframe.graph import brokers, network, overlap, reach
from mailframe.graph.communities import detect_communities
from mailframe.graph.components import connected_components
from mailframe.graph.cores import compute_core_numbers
from mailframe.graph.pagerank import pagerank
from mailframe.graph.triangles import triangles
from mailframe.sources.archive import Archive


def person_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each address's sent and received emails, contacts and active period."""
    archive = Archive(spark, data_dir)
    return traffic.compute_person_activity(
        archive.persons, archive.emails, archive.email_recipients
    )


def domain_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate email traffic by sender domain and recipient domain."""
    archive = Archive(spark, data_dir)
    return traffic.compute_domain_traffic(
        archive.emails, archive.email_recipients, archive.domains
    )


def contact_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contact graph as a weighted edge table, including each edge's reverse traffic."""
    return traffic.build_contact_edges(*_read_mail_tables(spark, data_dir))


def new_contacts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new contacts per month to track growth and turnover in the contact graph."""
    return traffic.count_new_contacts_by_month(*_read_mail_tables(spark, data_dir))


def co_recipients(spark: SparkSession, data_dir: str, min_shared: int = 3) -> DataFrame:
    """Find pairs of people who received at least `min_shared` of the same emails."""
    return overlap.find_co_recipients(
        Archive(spark, data_dir).email_recipients, min_shared
    )


def contact_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each person's triangles: pairs of their contacts who also email each other."""
    return _rename_node_to_person_id(triangles(_build_contact_links(spark, data_dir)))


def contact_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's k-core number, which separates densely connected groups from the periphery."""
    return _rename_node_to_person_id(
        compute_core_numbers(_build_contact_links(spark, data_dir))
    )


def contact_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the contact graph."""
    return _rename_node_to_person_id(
        connected_components(
            network.build_directed_edges(*_read_mail_tables(spark, data_dir))
        )
    )


def contact_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of people who mostly email each other."""
    return _rename_node_to_person_id(
        detect_communities(_build_contact_links(spark, data_dir))
    )


def person_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's PageRank in the directed contact graph, accurate to within 1%."""
    return _rename_node_to_person_id(
        pagerank(network.build_directed_edges(*_read_mail_tables(spark, data_dir)))
    )


def broker_scores(
    spark: SparkSession, data_dir: str, max_error: float = brokers.MAX_ERROR
) -> DataFrame:
    """Estimate betweenness centrality: how often each person lies on the shortest path between two others."""
    return _rename_node_to_person_id(
        brokers.betweenness(_build_contact_links(spark, data_dir), max_error)
    )


def contact_distance(
    spark: SparkSession, data_dir: str, source: int | None = None
) -> DataFrame:
    """Compute the hop distance from `source` (the top sender by default) to every reachable person."""
    emails, recipients = _read_mail_tables(spark, data_dir)
    source = (
        traffic.get_most_frequent_id(emails, "from_person_id")
        if source is None
        else source
    )
    return reach.compute_hop_distances(
        network.build_directed_edges(emails, recipients), source
    )


def keyword_spread(
    spark: SparkSession,
    data_dir: str,
    pattern: str = DEFAULT_PATTERN,
    source: int | None = None,
) -> DataFrame:
    """Find the people a topic could have reached from `source`, with the earliest arrival time for each."""
    return reach.trace_keyword_spread(
        *_read_mail_tables(spark, data_dir), pattern, source
    )


def _read_mail_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    archive = Archive(spark, data_dir)
    return archive.emails, archive.email_recipients


def _build_contact_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.build_contact_links(*_read_mail_tables(spark, data_dir))


def _rename_node_to_person_id(nodes: DataFrame) -> DataFrame:
    return nodes.withColumnRenamed("node", "person_id")
