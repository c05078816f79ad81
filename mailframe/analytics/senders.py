"""Sender analytics: email counts, rankings, duplicate names and bulk mailings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    lower,
    min_by,
    struct,
)

from mailframe.analytics.volume import filter_dated_emails
from mailframe.functions import utc
from mailframe.operators.joins import SkewedKeys, join_dimension
from mailframe.operators.numbering import assign_ids
from mailframe.sources.scratch import materialize

TOP_SENDERS = 25


def count_by_sender_id(emails: DataFrame) -> DataFrame:
    """Count emails per sender as (person_id, n). Supports streaming."""
    senders = emails.select(col("from_person_id").alias("person_id")).dropna()
    return senders.groupBy("person_id").agg(count("*").alias("n"))


def top_senders(
    emails: DataFrame, persons: DataFrame, k: int = TOP_SENDERS
) -> DataFrame:
    """Return (sender, n) for the top `k` names by descending email count. Addresses that share a name are combined."""
    return get_top_senders(count_by_sender_name(emails, persons), k)


def count_by_sender_name(emails: DataFrame, persons: DataFrame) -> DataFrame:
    """Count emails per sender name as (sender, n)."""
    return (
        count_by_sender_id(emails)
        .join(_get_sender_labels(persons), "person_id")
        .groupBy("sender")
        .agg(F.sum("n").alias("n"))
    )


def get_top_senders(sender_counts: DataFrame, k: int) -> DataFrame:
    """Return the top `k` rows of a `count_by_sender_name` result."""
    return sender_counts.orderBy(desc("n"), "sender").limit(k)


def get_monthly_top_senders(
    emails: DataFrame, persons: DataFrame, k: int = TOP_SENDERS
) -> DataFrame:
    """Return each month's top `k` names: month, place, sender, n, share and previous_place (even if outside the top `k`).

    Every sender must be ranked, and a single month can contain most of them, so ranks come from a distributed
    sort rather than a window partitioned by month.
    """
    grouped_by_person = filter_dated_emails(emails).groupBy(
        utc.month("sent_utc").alias("month"), col("from_person_id").alias("person_id")
    )
    sender_counts = (
        grouped_by_person.count()
        .join(_get_sender_labels(persons), "person_id")
        .groupBy("month", "sender")
        .agg(F.sum("count").alias("n"))
    )
    numbered = assign_ids(sender_counts, "position", ["month", desc("n"), "sender"])
    # One row per calendar month, so always small enough to broadcast.
    monthly_stats = broadcast(
        numbered.groupBy("month").agg(
            F.min("position").alias("first"), F.sum("n").alias("total")
        )
    )
    ranked = numbered.join(monthly_stats, "month").withColumn(
        "place", expr("INT(position - first + 1)")
    )
    previous_ranks = ranked.selectExpr(
        "add_months(month, 1) AS month", "sender", "place AS previous_place"
    )
    return (
        ranked.filter(col("place") <= k)
        .join(previous_ranks, ["month", "sender"], "left")
        .select(
            utc.month_label(col("month")).alias("month"),
            "place",
            "sender",
            "n",
            (col("n") / col("total")).alias("share"),
            "previous_place",
        )
    )


def find_duplicate_names(persons: DataFrame, emails: DataFrame) -> DataFrame:
    """Find persons who share a display name (case-insensitive), with each group's top sender as main_person_id."""
    named_persons = persons.filter(col("display_name") != "").select(
        "person_id", "email", lower("display_name").alias("name_key")
    )
    person_counts = named_persons.join(
        count_by_sender_id(emails), "person_id", "left"
    ).withColumn("n_sent", coalesce("n", lit(0)))
    name_groups = person_counts.groupBy("name_key").agg(
        count("*").alias("group_size"),
        min_by("person_id", struct(-col("n_sent"), "person_id")).alias(
            "main_person_id"
        ),
    )
    duplicates = join_dimension(
        person_counts,
        name_groups.filter("group_size > 1"),
        "name_key",
        hot=SkewedKeys(named_persons, "name_key"),
    )
    return duplicates.select(
        "person_id", "email", "name_key", "group_size", "n_sent", "main_person_id"
    )


def find_bulk_mailings(
    emails: DataFrame, recipients: DataFrame, min_reach: int = 10
) -> DataFrame:
    """Find bodies that one sender sent to at least `min_reach` other people, across one or more emails."""
    mailing_keys = ["person_id", "body_sha256"]
    non_empty_emails = emails.filter(
        col("from_person_id").isNotNull() & (col("body") != "")
    )
    # Materialize so that the bodies are scanned only once.
    sent = materialize(
        non_empty_emails.selectExpr(
            "email_id",
            "from_person_id AS person_id",
            "body_sha256",
            "sent_utc",
            "subject",
        )
    )
    received = recipients.selectExpr("email_id", "person_id AS recipient")
    mailing_reach = (
        join_dimension(received, sent.select("email_id", *mailing_keys), "email_id")
        .filter("recipient != person_id")
        .groupBy(mailing_keys)
        .agg(count_distinct("recipient").alias("reach"))
        .filter(col("reach") >= min_reach)
    )
    mailing_stats = sent.groupBy(mailing_keys).agg(
        count("*").alias("n_emails"),
        F.min("sent_utc").alias("first_sent"),
        F.max("sent_utc").alias("last_sent"),
        min_by("subject", "email_id").alias("subject"),
    )
    return mailing_stats.join(mailing_reach, mailing_keys).select(
        *mailing_keys, "n_emails", "reach", "first_sent", "last_sent", "subject"
    )


def _get_sender_labels(persons: DataFrame) -> DataFrame:
    return persons.select(
        "person_id", coalesce("display_name", "email").alias("sender")
    )
