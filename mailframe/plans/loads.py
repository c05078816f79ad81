"""Jobs that build, update and validate the warehouse tables."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from mailframe import loading
from mailframe.analytics import quality, traffic
from mailframe.functions import utc
from mailframe.operators import (
    constraints,
    dimensions,
    mentions,
    messages,
    retention,
    warehouse,
)
from mailframe.operators.sizing import repartition_small_scan
from mailframe.schema import SCHEMAS
from mailframe.sources import csv_exports
from mailframe.sources.archive import Archive, build_emails_write, write_warehouse
from mailframe.sources.scratch import materialize, new_scratch_location
from mailframe.sources.snapshots import TableWrite, publish


def load_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV exports into a new warehouse and return its emails with sender and recipient count."""
    exports = Archive(spark, data_dir).csv_exports
    exports_dir = new_scratch_location(spark, "exports")
    warehouse_dir = output_dir or new_scratch_location(spark, "warehouse")
    csv_exports.unpack_exports(exports, exports_dir)
    loading.load_archive(
        spark,
        exports_dir,
        warehouse_dir,
        header=csv_exports.build_export_listing(exports),
    )
    return quality.email_inventory(Archive(spark, warehouse_dir).warehouse).select(
        "email_id",
        "message_id",
        "from_person_id",
        "from_domain_id",
        "from_email",
        "from_name",
        "sent_utc",
        "body_sha256",
        "n_recipients",
    )


def build_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw messages into a new warehouse and return counts of rows read, parsed and stored."""
    warehouse_dir = output_dir or new_scratch_location(spark, "warehouse")
    report = loading.build_warehouse(
        Archive(spark, data_dir).raw_messages, warehouse_dir
    )
    output_archive = Archive(spark, warehouse_dir)
    counts = quality.count_table_rows(
        emails_stored=output_archive.emails,
        persons=output_archive.persons,
        named_persons=output_archive.persons.dropna(subset="display_name"),
        domains=output_archive.domains,
        recipients=output_archive.email_recipients,
    )
    return counts.selectExpr(
        f"{report.rows_read}L AS rows_read",
        f"{report.rows_parsed}L AS rows_parsed",
        "*",
    )


def merge_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the raw messages into a branch of the warehouse.

    Returns the branch's emails, with whether each is new and how many recipients were added to it.
    """
    source_archive = Archive(spark, data_dir)
    branch_dir = output_dir or new_scratch_location(spark, "warehouse")
    source_archive.branch(branch_dir)
    loading.merge_batch(source_archive.raw_messages, branch_dir)
    existing_emails = source_archive.emails.selectExpr("email_id", "true AS known")
    prior_recipient_counts = source_archive.email_recipients.groupBy("email_id").agg(
        count("*").alias("n_before")
    )
    return (
        quality.email_inventory(Archive(spark, branch_dir).warehouse)
        .join(existing_emails, "email_id", "left")
        .join(prior_recipient_counts, "email_id", "left")
        .selectExpr(
            "email_id",
            "message_id",
            "known IS NULL AS is_new",
            "from_person_id",
            "from_domain_id",
            "from_name",
            "body_sha256",
            "n_recipients",
            "n_recipients - coalesce(n_before, 0) AS n_added",
        )
    )


def build_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the emails table from raw messages, deduplicating by message id and keeping the first occurrence."""
    batch = warehouse.parse_batch(Archive(spark, data_dir).raw_messages)
    emails = warehouse.build_emails(batch, warehouse.assign_batch_ids(batch))
    return emails.withColumn("sent_utc", utc.format_iso_timestamp("sent_utc"))


def build_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the email_recipients table from raw messages, including recipients found only in later duplicates."""
    batch = warehouse.parse_batch(Archive(spark, data_dir).raw_messages)
    return warehouse.build_recipients(batch, warehouse.assign_batch_ids(batch))


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consecutive email_id each raw message id would be assigned, in first-seen order."""
    raw_messages = repartition_small_scan(Archive(spark, data_dir).raw_messages, "ord")
    email_ids = dimensions.assign_surrogate_keys(
        messages.fill_missing_message_ids(messages.parse_messages(raw_messages)),
        "message_id",
        "ord",
    )
    return email_ids.selectExpr("email_id", "message_id", "ord AS first_ord")


def build_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the persons table from header entries, with ids in first-seen order and the best name per address."""
    return dimensions.build_persons(_read_header_entries(Archive(spark, data_dir)))


def build_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the domains table from header entries, with ids in first-seen order."""
    return dimensions.build_domains(
        mentions.extract_domains(_read_header_entries(Archive(spark, data_dir)))
    )


def upsert_persons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the header entries into the persons table, write the result and return each person's outcome."""
    archive = Archive(spark, data_dir)
    merged = materialize(
        dimensions.upsert_persons(archive.persons, _read_header_entries(archive))
    )
    publish(
        spark,
        output_dir or new_scratch_location(spark, "persons"),
        persons=merged.select(SCHEMAS["persons"].names),
    )
    return merged


def resolve_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the surrogate keys for each header entry's message, address and domain; null if unmatched."""
    archive = Archive(spark, data_dir)
    entries = archive.address_mentions.select("seq", "message_id", "address").distinct()
    resolved = dimensions.resolve_keys(
        mentions.extract_domains(mentions.canonicalize_addresses(entries)),
        message_id=dimensions.build_key_index(archive.emails, "message_id"),
        email=dimensions.build_key_index(archive.persons, "email"),
        domain=dimensions.build_key_index(archive.domains, "domain"),
    )
    return resolved.select("seq", "email_id", "person_id", "domain_id")


def insert_recipients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new, valid staged recipients to a branch of the warehouse and write invalid ones to `quarantine`."""
    archive = Archive(spark, data_dir)
    validated = materialize(
        constraints.validate_recipients(archive.staged_recipients, archive.warehouse)
    )
    inserted = validated.filter("outcome = 'inserted'").select(
        SCHEMAS["email_recipients"].names
    )
    invalid = validated.filter(col("outcome").isin(*constraints.INVALID_OUTCOMES))
    branch = archive.branch(output_dir or new_scratch_location(spark, "warehouse"))
    branch.publish(
        {"email_recipients": TableWrite(inserted, append=True), "quarantine": invalid}
    )
    return validated


def check_constraints(
    spark: SparkSession, data_dir: str, with_staged: bool = True
) -> DataFrame:
    """Report violations of the 17 warehouse constraints, by default as if the staged recipients were appended."""
    archive = Archive(spark, data_dir)
    tables = archive.warehouse
    if with_staged:
        tables = tables._replace(
            email_recipients=tables.email_recipients.unionByName(
                archive.staged_recipients
            )
        )
    return constraints.check_constraints(tables)


def flag_internal_emails(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    home_domain_id: int | None = None,
) -> DataFrame:
    """Write the emails table with is_internal set on emails sent entirely within the home domain.

    Returns the flags with their supporting evidence.
    """
    archive = Archive(spark, data_dir)
    flags = materialize(
        traffic.internal_flags(archive.emails, archive.email_recipients, home_domain_id)
    )
    flagged_emails = warehouse.update_flag(archive.emails, flags, "is_internal")
    publish(
        spark,
        output_dir or new_scratch_location(spark, "emails"),
        emails=build_emails_write(flagged_emails),
    )
    return flags


def purge_expired_mail(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = "2022-07-01T00:00:00Z",
    hold_word: str = "contract",
) -> DataFrame:
    """Write the warehouse without emails sent before `cutoff`, except those on hold, and return the purged rows."""
    tables = Archive(spark, data_dir).warehouse
    cutoff_ts = datetime.datetime.fromisoformat(cutoff)
    cutoff_ts = (
        cutoff_ts if cutoff_ts.tzinfo else cutoff_ts.replace(tzinfo=datetime.UTC)
    )
    expired_rows = materialize(
        retention.find_expired_rows(tables, cutoff_ts, hold_word)
    )
    retained_tables = retention.purge_expired_rows(
        tables, expired_rows, cutoff_ts, hold_word
    )
    write_warehouse(
        retained_tables, output_dir or new_scratch_location(spark, "warehouse")
    )
    return expired_rows


def _read_header_entries(archive: Archive) -> DataFrame:
    return mentions.canonicalize_addresses(archive.address_mentions).select(
        "seq", "email", "raw_name"
    )
