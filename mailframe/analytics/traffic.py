"""Email traffic between people and between domains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    lag,
    least,
    lit,
    nullif,
)

from mailframe.analytics.volume import filter_dated_emails
from mailframe.functions import utc
from mailframe.operators.joins import SkewedKeys, join_dimension
from mailframe.schema import RECIPIENT_TYPES

NO_DOMAIN = "(none)"
PAIR_KEYS = ["from_person_id", "to_person_id"]


def join_email_columns(
    recipients: DataFrame, emails: DataFrame, *columns: Column | str
) -> DataFrame:
    """Join `columns` from `emails` onto recipient rows, dropping rows with no matching email."""
    return join_dimension(recipients, emails.select("email_id", *columns), "email_id")


def get_person_to_person_messages(
    emails: DataFrame, recipients: DataFrame
) -> DataFrame:
    """Return (email_id, to_person_id, recipient_type, from_person_id, sent_utc) where sender and recipient differ."""
    received = recipients.selectExpr(
        "email_id", "person_id AS to_person_id", "recipient_type"
    )
    return join_email_columns(received, emails, "from_person_id", "sent_utc").filter(
        "from_person_id != to_person_id"
    )


def get_most_frequent_id(df: DataFrame, column: str) -> int | None:
    """Return the most frequent non-null value of an id column (the smallest on ties), or None if there is none."""
    top_row = (
        df.dropna(subset=column)
        .groupBy(column)
        .count()
        .orderBy(desc("count"), column)
        .first()
    )
    return top_row[column] if top_row else None


def build_contact_edges(emails: DataFrame, recipients: DataFrame) -> DataFrame:
    """Build directed sender-recipient edges: total and per-type counts, first and last sent, and reverse count n_back."""
    edges = (
        get_person_to_person_messages(emails, recipients)
        .groupBy(PAIR_KEYS)
        .agg(
            count_distinct("email_id").alias("n_emails"),
            *recipient_type_counts(),
            F.min("sent_utc").alias("first_sent"),
            F.max("sent_utc").alias("last_sent"),
        )
    )
    undirected_pair_window = Window.partitionBy(least(*PAIR_KEYS), greatest(*PAIR_KEYS))
    return edges.withColumn(
        "n_back", F.sum("n_emails").over(undirected_pair_window) - col("n_emails")
    )


def count_new_contacts_by_month(emails: DataFrame, recipients: DataFrame) -> DataFrame:
    """Count active sender-recipient pairs per month, split into new, retained from the prior month and reactivated."""
    active_pairs = (
        get_person_to_person_messages(filter_dated_emails(emails), recipients)
        .select(*PAIR_KEYS, utc.month("sent_utc").alias("month"))
        .distinct()
    )
    last_active_month = col("previous")
    prior_month = add_months("month", -1)
    return (
        active_pairs.withColumn(
            "previous",
            lag("month").over(Window.partitionBy(PAIR_KEYS).orderBy("month")),
        )
        .groupBy("month")
        .agg(
            count("*").alias("n_active"),
            count_if(last_active_month.isNull()).alias("n_new"),
            count_if(last_active_month == prior_month).alias("n_kept"),
            count_if(last_active_month < prior_month).alias("n_returned"),
        )
        # The unpartitioned window is safe because only one row per calendar month remains.
        .withColumn("n_to_date", F.sum("n_new").over(Window.orderBy("month")))
        .withColumn("month", utc.month_label(col("month")))
    )


def compute_person_activity(
    persons: DataFrame, emails: DataFrame, recipients: DataFrame
) -> DataFrame:
    """Compute each person's sent and received counts, distinct correspondents, and first and last activity times."""
    received = join_email_columns(
        recipients.drop("domain_id"), emails, "from_person_id", "sent_utc"
    )
    # Unpivot each recipient row into two events: one for the recipient and one for the sender.
    contact_events = received.selectExpr(
        """stack(2, person_id, from_person_id, recipient_type, from_person_id, person_id, 'wrote')
           AS (person_id, other_id, recipient_type)""",
        "sent_utc",
    )
    sent_events = emails.selectExpr(
        "from_person_id", "BIGINT(NULL)", "'sent'", "sent_utc"
    )
    activity = (
        contact_events.union(sent_events)
        .groupBy("person_id")
        .agg(
            count_if(col("recipient_type") == "sent").alias("n_sent"),
            *recipient_type_counts(),
            count_distinct(nullif("other_id", "person_id")).alias("n_correspondents"),
            F.min("sent_utc").alias("first_active"),
            F.max("sent_utc").alias("last_active"),
        )
    )
    return (
        persons.select("person_id", "email")
        .join(activity, "person_id", "left")
        .fillna(0)
    )


def compute_domain_traffic(
    emails: DataFrame, recipients: DataFrame, domains: DataFrame
) -> DataFrame:
    """Count distinct emails, deliveries, senders and recipients per (from_domain, to_domain) pair."""
    deliveries = join_email_columns(
        recipients, emails, "from_person_id", "from_domain_id"
    )
    for join_key, domain_column, source_df in (
        ("from_domain_id", "from_domain", emails),
        ("domain_id", "to_domain", recipients),
    ):
        deliveries = join_dimension(
            deliveries,
            domains.select("domain_id", "domain").toDF(join_key, domain_column),
            join_key,
            "left",
            SkewedKeys(source_df, join_key),
        )
    return (
        deliveries.fillna(NO_DOMAIN, ["from_domain", "to_domain"])
        .groupBy("from_domain", "to_domain")
        .agg(
            count_distinct("email_id").alias("n_emails"),
            count_distinct("email_id", "person_id").alias("n_deliveries"),
            count_distinct("from_person_id").alias("n_senders"),
            count_distinct("person_id").alias("n_recipients"),
        )
    )


def internal_flags(
    emails: DataFrame, recipients: DataFrame, home_domain_id: int | None = None
) -> DataFrame:
    """Count each email's distinct recipients inside and outside the home domain, and flag internal-only emails.

    The home domain defaults to the most frequent sender domain.
    """
    home_domain = lit(
        get_most_frequent_id(emails, "from_domain_id")
        if home_domain_id is None
        else home_domain_id
    )

    def is_home_domain(column: str) -> Column:
        return coalesce(col(column) == home_domain, lit(False))

    recipient_counts = (
        recipients.select(
            "email_id", "person_id", is_home_domain("domain_id").alias("inside")
        )
        .distinct()
        .groupBy("email_id")
        .agg(
            count_if("inside").alias("n_inside"),
            count_if(~col("inside")).alias("n_outside"),
        )
    )
    emails_with_counts = emails.join(recipient_counts, "email_id", "left").fillna(
        0, ["n_inside", "n_outside"]
    )
    is_internal = (
        is_home_domain("from_domain_id")
        & (col("n_inside") > 0)
        & (col("n_outside") == 0)
    )
    return emails_with_counts.select(
        "email_id", "n_inside", "n_outside", is_internal.alias("is_internal")
    )


def recipient_type_counts() -> list[Column]:
    """Return the n_to, n_cc and n_bcc aggregate expressions for recipient rows."""
    return [
        count_if(col("recipient_type") == recipient_type).alias(f"n_{recipient_type}")
        for recipient_type in RECIPIENT_TYPES
    ]
