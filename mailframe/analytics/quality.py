"""Data quality checks for a loaded warehouse, and for an export before it is loaded."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    size,
    struct,
    when,
)

from mailframe.analytics.senders import count_by_sender_id
from mailframe.analytics.traffic import recipient_type_counts
from mailframe.functions import utc
from mailframe.functions.addresses import parse_address_list
from mailframe.operators.flat_view import with_sender
from mailframe.operators.mentions import resolve_senders
from mailframe.operators.messages import (
    CALENDAR_COLUMNS,
    parse_all_fields,
    get_unparseable_rows,
)
from mailframe.schema import RECIPIENT_TYPES, Warehouse
from mailframe.sources.scratch import materialize


def count_table_rows(**tables: DataFrame) -> DataFrame:
    """Return a single row with each table's row count in a column named after the table."""
    tagged_dfs = (df.select(lit(name).alias("name")) for name, df in tables.items())
    return functools.reduce(DataFrame.union, tagged_dfs).agg(
        *(count_if(col("name") == name).alias(name) for name in tables)
    )


def compute_date_coverage(emails: DataFrame) -> DataFrame:
    """Return one row of non-null counts: `with_date`, and one per calendar column (null for empty input)."""
    non_null_counts = (
        F.sum(isnotnull(column).cast("int")).alias(f"{column}_ok")
        for column in CALENDAR_COLUMNS
    )
    return emails.agg(count("sent_utc").alias("with_date"), *non_null_counts)


def named_persons(persons: DataFrame) -> DataFrame:
    """Return a single row with the number of persons that have a non-empty display name."""
    return persons.agg(count_if(col("display_name") != "").alias("named_persons"))


def find_duplicate_bodies(emails: DataFrame, k: int = 20) -> DataFrame:
    """Return (body_sha256, c) for the `k` most frequent bodies that occur more than once."""
    duplicates = (
        emails.groupBy("body_sha256").agg(count("*").alias("c")).filter("c > 1")
    )
    return duplicates.orderBy(desc("c"), "body_sha256").limit(k)


def build_sanity_report(
    emails: DataFrame, persons: DataFrame, domains: DataFrame
) -> DataFrame:
    """Return all post-load checks as (check_name, item, n) rows. `item` is empty except for duplicate bodies."""
    summaries = [
        count_table_rows(emails=emails, persons=persons, domains=domains),
        compute_date_coverage(emails),
        named_persons(persons),
    ]
    checks = [
        summary.unpivot([], None, "check_name", "n").selectExpr(
            "check_name", "'' AS item", "n"
        )
        for summary in summaries
    ]
    checks.append(
        find_duplicate_bodies(emails).selectExpr("'duplicate_body'", "body_sha256", "c")
    )
    return functools.reduce(DataFrame.union, checks)


def first_copies(parsed: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by message id, returning first_ord, the first copy's `columns` and the copy count. Supports streaming."""
    return parsed.groupBy("message_id").agg(
        F.min("ord").alias("first_ord"),
        *(min_by(column, "ord").alias(column) for column in columns),
        count("*").alias("copies"),
    )


def reconcile_export(parsed: DataFrame, emails: DataFrame) -> DataFrame:
    """Classify each message id in an export as 'new' to the warehouse, or as 'same' or 'changed' by body hash."""
    existing = emails.groupBy("message_id").agg(
        F.min("email_id").alias("email_id"),
        min_by("body_sha256", "email_id").alias("stored_sha256"),
    )
    status = (
        when(isnull("email_id"), "new")
        .when(col("body_sha256") == col("stored_sha256"), "same")
        .otherwise("changed")
    )
    joined = first_copies(parsed, "body_sha256").join(existing, "message_id", "left")
    return joined.select(
        "message_id", "first_ord", "copies", "email_id", status.alias("status")
    )


def find_conflicting_duplicates(parsed: DataFrame) -> DataFrame:
    """Find message ids whose duplicates differ in body, sender or date, so that deduplication would lose data."""
    columns_by_alias = {
        "n_bodies": "body_sha256",
        "n_senders": "from_email",
        "n_dates": "sent_utc",
    }
    # Wrap each column in a struct so that null counts as a distinct value.
    distinct_counts = (
        count_distinct(struct(column)).alias(alias)
        for alias, column in columns_by_alias.items()
    )
    return (
        resolve_senders(parsed)
        .groupBy("message_id")
        .agg(
            F.min("ord").alias("first_ord"),
            count("*").alias("copies"),
            *distinct_counts,
        )
        .filter(greatest(*columns_by_alias) > 1)
    )


def compute_export_quality_by_mailbox(raw: DataFrame) -> DataFrame:
    """Count unparseable, duplicate and incomplete rows per mailbox in `raw` (ord, mailbox, message)."""
    address_counts = {
        role: size(parse_address_list(col(f"{role}_header")))
        for role in ("from", *RECIPIENT_TYPES)
    }
    issue_flags = {
        "n_no_id": col("id_from_body"),
        "n_no_date": isnull("sent_utc"),
        "n_no_sender": address_counts["from"] == 0,
        "n_no_recipient": greatest(*(address_counts[role] for role in RECIPIENT_TYPES))
        == 0,
        "n_empty_body": col("body") == "",
    }
    flagged = materialize(
        parse_all_fields(raw)
        .withColumns(issue_flags)
        .select("ord", "mailbox", "message_id", *issue_flags)
    )
    # Duplicates per mailbox = parsed rows - first occurrences, which avoids a join on message_id.
    tagged_dfs = [
        flagged.withColumn("kind", lit("copy")),
        first_copies(flagged, "mailbox").selectExpr("mailbox", "'first' AS kind"),
        get_unparseable_rows(raw).selectExpr("mailbox", "'skipped' AS kind"),
    ]
    counts_by_kind = {
        kind: count_if(col("kind") == kind) for kind in ("copy", "first", "skipped")
    }
    return (
        functools.reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            tagged_dfs,
        )
        .groupBy("mailbox")
        .agg(
            (counts_by_kind["copy"] + counts_by_kind["skipped"]).alias("n_rows"),
            counts_by_kind["skipped"].alias("n_skipped"),
            *(count_if(flag).alias(flag) for flag in issue_flags),
            (counts_by_kind["copy"] - counts_by_kind["first"]).alias("n_duplicates"),
        )
    )


def email_inventory(tables: Warehouse) -> DataFrame:
    """List every stored email with its keys, sender, ISO timestamp, and recipient counts in total and by type."""
    recipient_counts = tables.email_recipients.groupBy("email_id").agg(
        count("*").alias("n_recipients"), *recipient_type_counts()
    )
    emails = tables.emails.select(
        "email_id",
        "message_id",
        "from_person_id",
        "from_domain_id",
        utc.format_iso_timestamp("sent_utc").alias("sent_utc"),
        "body_sha256",
    )
    return (
        with_sender(emails, tables.persons)
        .join(recipient_counts, "email_id", "left")
        .fillna(0, recipient_counts.columns[1:])
    )


def build_person_inventory(tables: Warehouse) -> DataFrame:
    """List every stored person with their counts of sent emails and recipient rows."""
    sent_counts = count_by_sender_id(tables.emails).withColumnRenamed("n", "n_sent")
    received_counts = tables.email_recipients.groupBy("person_id").agg(
        count("*").alias("n_received")
    )
    persons = tables.persons.select("person_id", "email", "display_name")
    return (
        persons.join(sent_counts, "person_id", "left")
        .join(received_counts, "person_id", "left")
        .fillna(0)
    )


def profile_tables(tables: Warehouse) -> DataFrame:
    """Return each table's row count, min and max of its first column, and total string length, to validate a copy."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        char_count_expr = " + ".join(
            f"coalesce(sum(length({column})), 0)"
            for column, dtype in df.dtypes
            if dtype == "string"
        )
        key_column = df.columns[0]
        return df.selectExpr(
            f"'{table_name}' AS table_name",
            "count(*) AS n_rows",
            f"min({key_column}) AS min_id",
            f"max({key_column}) AS max_id",
            f"{char_count_expr} AS n_chars",
        )

    return functools.reduce(DataFrame.union, map(profile_table, tables._fields, tables))
