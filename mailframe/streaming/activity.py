"""Streaming jobs that match replies to their parent emails and sessionize each sender's activity.

With unbounded lateness, Spark's stream-stream join and session window would keep all history in the state store
and send each hot key to a single task. These jobs store a narrow history in keyed tables instead, and each batch
reads only the key ranges it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    lit,
    make_dt_interval,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from mailframe.analytics.conversations import delay_seconds, parents, get_replies
from mailframe.analytics.volume import filter_dated_emails
from mailframe.functions import utc
from mailframe.operators.joins import join_dimension
from mailframe.sources.keyed_tables import KeyedTable
from mailframe.sources.scratch import materialize, materialize_with_metrics
from mailframe.sources.snapshots import Snapshot, TableWrite
from mailframe.streaming.delivery import start_publishing

MATCHES_TABLE = "reply_matches"
SESSIONS_TABLE = KeyedTable("sessions", ("person_id", "session_start"))

_ORIGINALS_TABLE = KeyedTable("originals", ("message_id", "email_id"))
_PENDING_REPLIES_TABLE = KeyedTable("waiting", ("parent_message_id", "email_id"))


def start_reply_matches(
    emails: DataFrame,
    folder: str,
    within_seconds: int = utc.SECONDS_PER_DAY,
    interval: str | None = None,
) -> StreamingQuery:
    """Append (email_id, parent_email_id, delay_seconds) to MATCHES_TABLE for replies sent within `within_seconds`.

    A reply and its parent may arrive in either order.
    """

    def match_replies(batch: DataFrame, snapshot: Snapshot) -> Snapshot:
        new_emails = filter_dated_emails(batch).select(
            "email_id", "message_id", "sent_utc"
        )
        new_emails, email_metrics = materialize_with_metrics(
            new_emails, rows=count("*")
        )
        new_replies = materialize(get_replies(filter_dated_emails(batch), "sent_utc"))
        originals = new_emails
        pending = new_replies.withColumn("is_new", lit(True))
        if MATCHES_TABLE in snapshot.tables:
            # Pending replies have no stored parent, so only new replies need a lookup in the stored originals.
            parent_ids = materialize(
                new_replies.selectExpr("parent_message_id AS message_id").distinct()
            )
            stored_originals = materialize(
                _ORIGINALS_TABLE.current(snapshot, among=parent_ids)
            )
            new_message_ids = new_emails.selectExpr(
                "message_id AS parent_message_id"
            ).distinct()
            stored_pending = materialize(
                _PENDING_REPLIES_TABLE.current(snapshot, among=new_message_ids)
            )
            originals = originals.unionByName(stored_originals)
            pending = pending.unionByName(
                stored_pending.withColumn("is_new", lit(False))
            )
        # Add new replies with no parent to the pending table, and remove stored ones whose parent has arrived.
        parent_emails = materialize(parents(originals, "sent_utc")).withColumn(
            "has_parent", lit(True)
        )
        has_parent = isnotnull("has_parent")
        is_pending_change = col("is_new") != has_parent
        joined, join_metrics = materialize_with_metrics(
            join_dimension(pending, parent_emails, "parent_message_id", "left"),
            moves=count_if(is_pending_change),
        )
        timely_replies = joined.filter("email_id != parent_email_id").filter(
            delay_seconds().between(0, within_seconds)
        )
        matches = timely_replies.select(
            "email_id", "parent_email_id", delay_seconds().alias("delay_seconds")
        )
        pending_changes = joined.filter(is_pending_change).select(
            *new_replies.columns, has_parent.alias("_removed")
        )
        return snapshot.stage(
            {
                MATCHES_TABLE: TableWrite(matches, append=True),
                _ORIGINALS_TABLE.name: _ORIGINALS_TABLE.write(
                    new_emails, email_metrics["rows"], snapshot
                ),
                _PENDING_REPLIES_TABLE.name: _PENDING_REPLIES_TABLE.write(
                    pending_changes, join_metrics["moves"], snapshot
                ),
            }
        )

    return start_publishing(emails, folder, match_replies, interval)


def start_sender_sessions(
    emails: DataFrame, folder: str, gap_seconds: int = 1800, interval: str | None = None
) -> StreamingQuery:
    """Maintain SESSIONS_TABLE (person_id, session_start, session_end, n_emails). Late emails may merge sessions."""

    def update_sessions(batch: DataFrame, snapshot: Snapshot) -> Snapshot:
        # Emails in the same `gap_seconds` bucket always share a session, so pre-aggregate by sender and bucket.
        time_bucket = floor(unix_seconds("sent_utc") / gap_seconds).alias("slot")
        spans = (
            batch.groupBy("person_id", time_bucket)
            .agg(
                F.min("sent_utc").alias("session_start"),
                F.max("sent_utc").alias("session_end"),
                count("*").alias("n_emails"),
                lit(True).alias("is_new"),
            )
            .drop("slot")
        )
        if SESSIONS_TABLE.name in snapshot.tables:
            gap = make_dt_interval(secs=lit(gap_seconds))
            time_bounds = batch.groupBy("person_id").agg(
                (F.min("sent_utc") - gap).alias("earliest"),
                (F.max("sent_utc") + gap).alias("latest"),
            )
            overlap_condition = "session_end >= earliest AND session_start <= latest"
            stored_sessions = SESSIONS_TABLE.current(
                snapshot, among=materialize(time_bounds), where=overlap_condition
            )
            spans = spans.unionByName(stored_sessions.withColumn("is_new", lit(False)))
        return SESSIONS_TABLE.upsert(
            _compute_session_changes(spans, gap_seconds), snapshot
        )

    send_events = emails.select(
        col("from_person_id").alias("person_id"), "sent_utc"
    ).dropna()
    return start_publishing(send_events, folder, update_sessions, interval)


def _compute_session_changes(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Return upserts for sessions that contain a new span, and tombstones for the stored sessions merged into them."""
    sender_window = Window.partitionBy("person_id").orderBy("session_start")
    previous_end = F.max("session_end").over(
        sender_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_session = (
        unix_micros("session_start") - unix_micros(previous_end)
        > gap_seconds * 1_000_000
    )
    sessions = (
        spans.withColumn("opens", starts_session)
        .withColumn("session", count_if("opens").over(sender_window))
        .groupBy("person_id", "session")
        .agg(
            F.min("session_start").alias("first"),
            F.max("session_end").alias("session_end"),
            F.sum("n_emails").alias("n_emails"),
            F.max("is_new").alias("changed"),
            collect_list(when(~col("is_new"), col("session_start"))).alias(
                "stored_starts"
            ),
        )
    )
    return (
        sessions.filter("changed")
        .withColumn(
            "session_start", explode(array_union(array("first"), "stored_starts"))
        )
        .selectExpr(
            "person_id",
            "session_start",
            "session_end",
            "n_emails",
            "session_start != first AS _removed",
        )
    )
