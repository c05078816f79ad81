"""Reply and conversation analytics. Parent ids can be skewed: one announcement may get a large share of all replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lower,
    min_by,
    regexp_replace,
    struct,
    unix_seconds,
    when,
)

from mailframe.functions import utc
from mailframe.functions.headers import (
    extract_referenced_ids,
    extract_first_referenced_id,
)
from mailframe.functions.text import collapse_to_spaces
from mailframe.operators.joins import join_dimension
from mailframe.operators.numbering import assign_ids


def get_replies(emails: DataFrame, *extra_columns: str) -> DataFrame:
    """Return email_id, `extra_columns` and parent_message_id for emails that reference a parent."""
    candidates = emails.filter(col("in_reply_to").contains("<")).select(
        "email_id",
        *extra_columns,
        extract_first_referenced_id("in_reply_to").alias("parent_message_id"),
    )
    return candidates.dropna(subset="parent_message_id")


def parents(emails: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per message id with its first email_id and `extra_columns`, all prefixed with parent_."""
    return emails.groupBy(col("message_id").alias("parent_message_id")).agg(
        F.min("email_id").alias("parent_email_id"),
        *(
            min_by(column, "email_id").alias(f"parent_{column}")
            for column in extra_columns
        ),
    )


def join_replies_to_parents(emails: DataFrame, *extra_columns: str) -> DataFrame:
    """Inner join `get_replies` to `parents`, excluding emails that reference themselves."""
    joined = join_dimension(
        get_replies(emails, *extra_columns),
        parents(emails, *extra_columns),
        "parent_message_id",
    )
    return joined.filter("email_id != parent_email_id")


def delay_seconds() -> Column:
    """Return the number of seconds between a parent email and its reply."""
    return unix_seconds("sent_utc") - unix_seconds("parent_sent_utc")


def all_referenced_ids() -> Column:
    """Return the distinct message ids in the In-Reply-To and References headers."""
    return array_union(
        extract_referenced_ids("in_reply_to"), extract_referenced_ids("msg_references")
    )


def build_reply_links(emails: DataFrame) -> DataFrame:
    """Return each reply with its parent_message_id, plus parent_email_id and delay_seconds when known."""
    joined = join_dimension(
        get_replies(emails, "sent_utc"),
        parents(emails, "sent_utc"),
        "parent_message_id",
        "left",
    )
    has_parent = col("parent_email_id") != col("email_id")
    return joined.select(
        "email_id",
        "parent_message_id",
        when(has_parent, col("parent_email_id")).alias("parent_email_id"),
        when(has_parent, delay_seconds()).alias("delay_seconds"),
    )


def compute_reply_time_stats(emails: DataFrame) -> DataFrame:
    """Compute n_replies, exact median_seconds and p90_seconds, and n_within_hour for each person's replies to others.

    A single distributed sort assigns row numbers to the delays. Quantiles are then looked up by position, so
    one person's replies never have to fit in a single task.
    """
    delays = (
        join_replies_to_parents(emails, "from_person_id", "sent_utc")
        .filter("from_person_id != parent_from_person_id")
        .select(
            col("from_person_id").alias("person_id"),
            delay_seconds().alias("delay"),
            "email_id",
        )
        .filter("delay >= 0")
    )
    ranked_delays = assign_ids(delays, "position", ["person_id", "delay", "email_id"])
    person_stats = ranked_delays.groupBy("person_id").agg(
        count("*").alias("n_replies"),
        count_if(col("delay") <= utc.SECONDS_PER_HOUR).alias("n_within_hour"),
        (F.min("position") - 1).alias("before"),
    )
    quantile_positions = expr(
        "array(before + (n_replies + 1) DIV 2, before + (9 * n_replies + 9) DIV 10)"
    )
    return (
        person_stats.withColumn("position", explode(quantile_positions))
        .join(ranked_delays.select("position", "delay"), "position")
        .groupBy("person_id", "n_replies", "n_within_hour")
        .agg(
            F.min("delay").alias("median_seconds"), F.max("delay").alias("p90_seconds")
        )
        .select(
            "person_id", "n_replies", "median_seconds", "p90_seconds", "n_within_hour"
        )
    )


def find_unanswered_emails(
    emails: DataFrame,
    recipients: DataFrame,
    within_seconds: int = 7 * utc.SECONDS_PER_DAY,
) -> DataFrame:
    """Find dated emails that no To recipient replied to in `within_seconds`, with the first late reply time, if any."""
    first_replies = (
        join_replies_to_parents(emails, "from_person_id", "sent_utc")
        .filter(delay_seconds() >= 0)
        .groupBy(
            col("parent_email_id").alias("email_id"),
            col("from_person_id").alias("person_id"),
        )
        .agg(F.min("sent_utc").alias("answered_at"))
    )
    sent = emails.select("email_id", "from_person_id", "sent_utc").dropna()
    to_recipients = recipients.filter(col("recipient_type") == "to").select(
        "email_id", "person_id"
    )
    reply_delay = unix_seconds("late_answer_at") - unix_seconds("sent_utc")
    return (
        join_dimension(to_recipients, sent, "email_id")
        .filter("person_id != from_person_id")
        .join(first_replies, ["email_id", "person_id"], "left")
        .groupBy(sent.columns)
        .agg(
            count("*").alias("n_addressees"),
            F.min("answered_at").alias("late_answer_at"),
        )
        .filter(reply_delay.isNull() | (reply_delay > within_seconds))
    )


def find_missing_references(emails: DataFrame) -> DataFrame:
    """Find referenced message ids that are missing from the archive, with their reference count and first reference."""
    references = emails.select(
        "email_id", "sent_utc", explode(all_referenced_ids()).alias("message_id")
    )
    reference_stats = references.groupBy("message_id").agg(
        count("*").alias("n_citing"),
        F.min("email_id").alias("first_email_id"),
        F.min("sent_utc").alias("first_cited_at"),
    )
    return reference_stats.join(emails.select("message_id"), "message_id", "left_anti")


def group_by_normalized_subject(emails: DataFrame) -> DataFrame:
    """Summarize subjects shared by multiple emails, ignoring case, whitespace and Re: or Fwd: prefixes."""
    normalized_subject = regexp_replace(
        collapse_to_spaces(lower("subject")), r"\A(?:(?:re|fwd?): ?)++", ""
    )
    nulls_last_key = struct(isnull("sent_utc"), "sent_utc", "email_id")
    per_sender = emails.groupBy(
        normalized_subject.alias("topic"), "from_person_id"
    ).agg(
        count("*").alias("n"),
        F.min(nulls_last_key).alias("first"),
        F.max("sent_utc").alias("last_sent"),
    )
    return (
        per_sender.groupBy("topic")
        .agg(
            # Exclude empty topics with a conditional sum; a filter would evaluate the normalization twice.
            F.sum(when(col("topic") != "", col("n"))).alias("n_emails"),
            count("from_person_id").alias("n_senders"),
            F.min("first")["sent_utc"].alias("first_sent"),
            F.max("last_sent").alias("last_sent"),
            F.min("first")["email_id"].alias("first_email_id"),
        )
        .filter("n_emails > 1")
    )
