"""Jobs for the standard volume and sender reports, the denormalized emails_flat view and ad hoc SQL."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from mailframe.analytics import quality, search, senders, volume
from mailframe.operators import flat_view, messages
from mailframe.operators.sizing import repartition_small_scan
from mailframe.sources.archive import Archive
from mailframe.sources.scratch import new_scratch_location
from mailframe.sources.snapshots import publish

# Default query for `run_sql`: the domains that received recent emails with a matching subject.
# Salting spreads the skewed home domain across tasks, and the year predicate prunes files from earlier years.
RECIPIENT_DOMAINS_SQL = """
SELECT d.domain, r.recipient_type,
       count(DISTINCT f.email_id) AS n_emails,
       count(DISTINCT r.person_id) AS n_recipients,
       count(DISTINCT f.from_email) AS n_senders
FROM emails_flat f
JOIN email_recipients r ON r.email_id = f.email_id
JOIN (SELECT *, explode(sequence(0, 31)) AS salt FROM domains) d
  ON d.domain_id = r.domain_id AND d.salt = pmod(hash(r.email_id, r.person_id), 32)
WHERE lower(f.subject) LIKE :t AND f.sent_utc >= :since AND (f.year >= INT(left(:since, 4)) OR f.year IS NULL)
GROUP BY d.domain, r.recipient_type
"""
RECIPIENT_DOMAINS_PARAMS = {"t": "%invoice%", "since": "2023-01-01T00:00:00Z"}


def analysis_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pattern: str = search.DEFAULT_PATTERN,
) -> DataFrame:
    """Write daily volume, top senders and keyword hits as three tables, and return them as one report."""
    archive = Archive(spark, data_dir)
    snapshot = publish(
        spark,
        output_dir or new_scratch_location(spark, "report"),
        daily=volume.daily_volume(archive.emails),
        senders=senders.top_senders(archive.emails, archive.persons),
        hits=search.keyword_search(archive.emails, pattern),
    )

    def build_section(table_name: str, order_by: str, *columns: str) -> DataFrame:
        """Read a section and number its rows. The unpartitioned window only sees one row per day or a top-k."""
        return snapshot.read(table_name).selectExpr(
            f"'{table_name}' AS section",
            f"row_number() OVER (ORDER BY {order_by}) AS pos",
            *columns,
        )

    return (
        build_section("daily", "day", "STRING(day) AS label", "n")
        .union(build_section("senders", "n DESC, sender", "sender", "n"))
        .unionByName(
            build_section(
                "hits", "sent_utc, email_id", "subject AS label", "email_id", "context"
            ),
            allowMissingColumns=True,
        )
    )


def emails_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the emails_flat temp view: one row per email with its sender and its To and Cc lists."""
    archive = Archive(spark, data_dir)
    flat_emails = flat_view.emails_flat(
        archive.emails, archive.email_recipients, archive.persons
    )
    flat_emails.createOrReplaceTempView(flat_view.FLAT_VIEW)
    return spark.table(flat_view.FLAT_VIEW)


def recipient_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the To and Cc address lists for each email with at least one To or Cc recipient."""
    archive = Archive(spark, data_dir)
    return flat_view.build_recipient_lists(archive.email_recipients, archive.persons)


def run_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str = RECIPIENT_DOMAINS_SQL,
    params: Mapping[str, Any] = RECIPIENT_DOMAINS_PARAMS,
) -> DataFrame:
    """Run a query with :named parameters against the four warehouse tables and emails_flat."""
    return flat_view.run_sql(Archive(spark, data_dir).warehouse, statement, params)


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count emails per UTC day."""
    return volume.daily_volume(Archive(spark, data_dir).emails)


def raw_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct emails per UTC day directly from raw messages, to preview them without loading."""
    parsed = messages.parse_messages(
        repartition_small_scan(Archive(spark, data_dir).raw_messages, "ord")
    )
    normalized = messages.fill_missing_message_ids(messages.normalize_dates(parsed))
    return volume.daily_volume(quality.first_copies(normalized, "sent_utc"))


def daily_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily time series with rolling seven-day volume and sender counts, for charting."""
    return volume.compute_daily_volume_trend(Archive(spark, data_dir).emails)


def weekday_hour_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute email volume by day of week and hour."""
    return volume.compute_weekday_hour_volume(Archive(spark, data_dir).emails)


def sender_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a sender's volume far exceeded their baseline from the previous four weeks."""
    return volume.detect_sender_volume_spikes(Archive(spark, data_dir).emails)


def top_senders(
    spark: SparkSession, data_dir: str, k: int = senders.TOP_SENDERS
) -> DataFrame:
    """Return the top `k` senders by email count, grouped by name."""
    archive = Archive(spark, data_dir)
    return senders.top_senders(archive.emails, archive.persons, k)


def monthly_top_senders(
    spark: SparkSession, data_dir: str, k: int = senders.TOP_SENDERS
) -> DataFrame:
    """Return each month's top `k` senders with their rank in the previous month."""
    archive = Archive(spark, data_dir)
    return senders.get_monthly_top_senders(archive.emails, archive.persons, k)


def shared_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses that share a name: aliases, or different people that a ranking by name would merge."""
    archive = Archive(spark, data_dir)
    return senders.find_duplicate_names(archive.persons, archive.emails)


def bulk_mailings(spark: SparkSession, data_dir: str, min_reach: int = 10) -> DataFrame:
    """Find message bodies that a single sender sent to at least `min_reach` recipients."""
    archive = Archive(spark, data_dir)
    return senders.find_bulk_mailings(
        archive.emails, archive.email_recipients, min_reach
    )
