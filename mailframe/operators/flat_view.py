"""The denormalized one-row-per-email view, and SQL queries over the warehouse."""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    sort_array,
    struct,
    when,
)

from mailframe.functions import utc
from mailframe.functions.text import null_if_empty
from mailframe.operators.joins import join_dimension
from mailframe.operators.messages import CALENDAR_COLUMNS
from mailframe.schema import Warehouse

FLAT_VIEW = "emails_flat"
ADDRESS_COLUMNS = ("from_email", "from_name", "to_emails", "cc_emails")


def build_recipient_lists(recipients: DataFrame, persons: DataFrame) -> DataFrame:
    """Return comma-separated `to_emails` and `cc_emails` per email, in person_id order. Bcc is excluded.

    Each collected group is a single email's address list, which becomes one value in the result.
    """

    def collect_addresses(recipient_type: str) -> Column:
        addresses = collect_list(
            when(col("recipient_type") == recipient_type, struct("person_id", "email"))
        )
        return null_if_empty(array_join(sort_array(addresses)["email"], ",")).alias(
            f"{recipient_type}_emails"
        )

    to_cc_df = recipients.filter(col("recipient_type").isin("to", "cc")).drop(
        "domain_id"
    )
    addresses_df = join_dimension(
        to_cc_df, persons.select("person_id", "email"), "person_id"
    )
    return addresses_df.groupBy("email_id").agg(
        collect_addresses("to"), collect_addresses("cc")
    )


def with_sender(emails: DataFrame, persons: DataFrame) -> DataFrame:
    """Add from_email and from_name to every email; null where the sender is missing or unknown."""
    senders_df = persons.selectExpr(
        "person_id AS from_person_id",
        "email AS from_email",
        "display_name AS from_name",
    )
    return join_dimension(emails, senders_df, "from_person_id", "left")


def with_addresses(
    emails: DataFrame, recipients: DataFrame, persons: DataFrame
) -> DataFrame:
    """Add the ADDRESS_COLUMNS to every email; each is null if there is no matching sender or recipient."""
    return with_sender(emails, persons).join(
        build_recipient_lists(recipients, persons), "email_id", "left"
    )


def emails_flat(
    emails: DataFrame, recipients: DataFrame, persons: DataFrame
) -> DataFrame:
    """Return one row per email with its timestamp, subject, sender and To/Cc recipients, without the body."""
    email_columns = ["email_id", "sent_utc", *CALENDAR_COLUMNS, "subject"]
    flat_df = with_addresses(
        emails.select(*email_columns, "from_person_id"), recipients, persons
    )
    return flat_df.select(*email_columns, *ADDRESS_COLUMNS).withColumn(
        "sent_utc", utc.format_iso_timestamp("sent_utc")
    )


def register_temp_views(tables: Warehouse, flat: bool = True) -> None:
    """Register the four warehouse tables as temp views, plus the flat view if `flat` is true."""
    for name, df in tables._asdict().items():
        df.createOrReplaceTempView(name)
    if flat:
        emails_flat(
            tables.emails, tables.email_recipients, tables.persons
        ).createOrReplaceTempView(FLAT_VIEW)


def run_sql(
    tables: Warehouse, statement: str, params: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run one Spark SQL query with `:name` parameters, which are bound as values and never interpolated."""
    spark = tables.emails.sparkSession
    query = re.sub(r"[;\s]+\Z", "", statement)
    # `spark.sql` executes commands such as INSERT eagerly; this raises unless the statement is a query.
    spark._jsparkSession.sessionState().sqlParser().parseQuery(query)
    # Planning the flat view samples the tables for skewed keys, so skip it if the query can't reference it.
    register_temp_views(
        tables, flat=bool(re.search(f"{FLAT_VIEW}|identifier", query, re.IGNORECASE))
    )
    return spark.sql(query, args=dict(params or {}))
