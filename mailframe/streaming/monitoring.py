"""Streaming jobs that monitor incoming emails: daily volume, top senders and watchlist alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, row_number
from pyspark.sql.streaming import StreamingQuery

from mailframe.analytics.senders import (
    TOP_SENDERS,
    get_top_senders,
    count_by_sender_name,
)
from mailframe.analytics.volume import count_emails_by_day
from mailframe.analytics.watchlist import build_term_alerts
from mailframe.session import overriding
from mailframe.sources.keyed_tables import (
    MAX_FILTER_RANGES,
    KeyedTable,
    build_range_filter,
)
from mailframe.sources.scratch import materialize
from mailframe.sources.snapshots import Snapshot
from mailframe.streaming.delivery import start_publishing, build_stream_writer

DAILY_VOLUME_TABLE = KeyedTable("daily_volume", ("day",))
SENDER_TOTALS_TABLE = KeyedTable("sender_totals", ("sender",))
RANKING_TABLE = "top_senders"

# There are few distinct dates at any data volume, and each state store partition writes files in every batch.
_DAILY_STATE_PARTITIONS = 4
_CALENDAR_DAYS = 36_500
_ALERT_SCHEMA = "term_id long, email_id long, sent_utc timestamp, in_subject boolean, in_body boolean"


def start_daily_volume(
    emails: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain DAILY_VOLUME_TABLE. Late emails update the day they were sent; the state is one count per date."""

    def stage_daily_counts(daily_counts: DataFrame, snapshot: Snapshot) -> Snapshot:
        return snapshot.stage(
            {
                DAILY_VOLUME_TABLE.name: DAILY_VOLUME_TABLE.write(
                    daily_counts, _CALENDAR_DAYS, snapshot
                )
            }
        )

    with overriding(
        emails.sparkSession, {"spark.sql.shuffle.partitions": _DAILY_STATE_PARTITIONS}
    ):
        return start_publishing(
            count_emails_by_day(emails), folder, stage_daily_counts, interval, "update"
        )


def start_top_senders(
    emails: DataFrame,
    folder: str,
    persons: DataFrame,
    k: int = TOP_SENDERS,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish RANKING_TABLE (place, sender, n) after each batch, using the exact counts in SENDER_TOTALS_TABLE.

    Totals never decrease, so the only candidates are the previous top `k` and the senders updated by the batch.
    """

    def update_ranking(batch: DataFrame, snapshot: Snapshot) -> Snapshot:
        updated_totals = candidates = materialize(
            count_by_sender_name(batch, _prune_persons_to_senders(persons, batch))
        )
        if RANKING_TABLE in snapshot.tables:
            stored_totals = SENDER_TOTALS_TABLE.current(
                snapshot, among=updated_totals.select("sender")
            )
            updated_totals = materialize(
                updated_totals.unionByName(stored_totals)
                .groupBy("sender")
                .agg(F.sum("n").alias("n"))
            )
            candidates = updated_totals.unionByName(
                snapshot.read(RANKING_TABLE).drop("place")
            )
        top_k = get_top_senders(
            candidates.groupBy("sender").agg(F.max("n").alias("n")), k
        )
        rank = row_number().over(Window.orderBy(desc("n"), "sender")).alias("place")
        return SENDER_TOTALS_TABLE.upsert(updated_totals, snapshot).stage_more(
            {RANKING_TABLE: top_k.select(rank, "sender", "n")}
        )

    return start_publishing(
        emails.select("from_person_id"), folder, update_ranking, interval
    )


def start_keyword_alerts(
    emails: DataFrame, folder: str, terms: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append an alert for each matching (email, term) pair. The terms are read when the query starts."""
    return (
        build_stream_writer(build_term_alerts(emails, terms), folder, interval)
        .format("parquet")
        .start(f"{folder}/alerts")
    )


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the alerts raised so far. The file sink's metadata log excludes files from uncommitted batches."""
    return spark.read.schema(_ALERT_SCHEMA).parquet(f"{folder}/alerts")


def _prune_persons_to_senders(persons: DataFrame, batch: DataFrame) -> DataFrame:
    """Filter `persons` to the batch's senders if there are few, enabling data skipping on a table sorted by id."""
    sender_ids = (
        batch.select("from_person_id").dropna().distinct().take(MAX_FILTER_RANGES + 1)
    )
    if len(sender_ids) > MAX_FILTER_RANGES:
        return persons
    return persons.filter(
        build_range_filter(
            "person_id", ((sender_id, sender_id) for (sender_id,) in sender_ids)
        )
    )
