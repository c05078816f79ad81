"""Purging of emails past their retention date, along with the rows this would orphan."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, lit, lower

from mailframe.operators.joins import join_dimension
from mailframe.schema import Warehouse
from mailframe.sources.scratch import materialize


def find_expired_rows(
    tables: Warehouse, cutoff: datetime.datetime, hold_keyword: str
) -> DataFrame:
    """Return (table_name, removed_id, n_recipient_rows) for the emails, persons and domains to purge.

    An email expires if it is dated before `cutoff` and neither its subject nor its body contains `hold_keyword`
    (case-insensitive). A person or domain is purged if it is referenced by expired emails and no others.
    """
    expired_emails_df = tables.emails.filter(_is_expired(cutoff, hold_keyword))
    expired_ids_df = materialize(
        expired_emails_df.selectExpr("email_id", "true AS expired")
    )

    def unpivot_references(
        df: DataFrame, person_column: str, domain_column: str, recipient_row_count: int
    ) -> DataFrame:
        return join_dimension(
            df.select("email_id", person_column, domain_column),
            expired_ids_df,
            "email_id",
            "left",
        ).selectExpr(
            f"stack(3, 'emails', IF(expired, email_id, NULL), 'persons', {person_column}, 'domains', {domain_column})"
            " AS (table_name, removed_id)",
            "expired IS NOT NULL AS expired",
            f"{recipient_row_count} AS n",
        )

    existing_ids_df = (
        expired_ids_df.selectExpr("'emails' AS table_name", "email_id AS removed_id")
        .union(tables.persons.selectExpr("'persons'", "person_id"))
        .union(tables.domains.selectExpr("'domains'", "domain_id"))
    )
    return (
        unpivot_references(tables.emails, "from_person_id", "from_domain_id", 0)
        .union(unpivot_references(tables.email_recipients, "person_id", "domain_id", 1))
        .groupBy(existing_ids_df.columns)
        .agg(F.sum("n").alias("n_recipient_rows"), every("expired").alias("unneeded"))
        .filter("unneeded")
        .drop("unneeded")
        .join(existing_ids_df, existing_ids_df.columns, "semi")
    )


def purge_expired_rows(
    tables: Warehouse,
    expired_df: DataFrame,
    cutoff: datetime.datetime,
    hold_keyword: str,
) -> Warehouse:
    """Drop the rows found by `find_expired_rows`. Emails are filtered, not joined, to avoid shuffling bodies."""

    def drop_expired(df: DataFrame, table_name: str, key: str) -> DataFrame:
        expired_ids_df = expired_df.filter(col("table_name") == table_name).select(
            col("removed_id").alias(key)
        )
        return join_dimension(df, expired_ids_df, key, "anti").select(df.columns)

    return Warehouse(
        drop_expired(tables.persons, "persons", "person_id"),
        drop_expired(tables.domains, "domains", "domain_id"),
        tables.emails.filter(~_is_expired(cutoff, hold_keyword).eqNullSafe(True)),
        drop_expired(tables.email_recipients, "emails", "email_id"),
    )


def _is_expired(cutoff: datetime.datetime, hold_keyword: str) -> Column:
    keyword = lower(lit(hold_keyword))
    return (col("sent_utc") < cutoff) & ~(
        lower("subject").contains(keyword) | lower("body").contains(keyword)
    )
