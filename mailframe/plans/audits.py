"""Data quality jobs that audit a warehouse after a load, or an export before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailframe.analytics import quality
from mailframe.operators import messages
from mailframe.operators.sizing import repartition_small_scan
from mailframe.sources.archive import Archive


def sanity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all post-load checks in one table: row counts, date coverage, named persons and duplicate bodies."""
    archive = Archive(spark, data_dir)
    return quality.build_sanity_report(archive.emails, archive.persons, archive.domains)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the emails, persons and domains tables."""
    archive = Archive(spark, data_dir)
    return quality.count_table_rows(
        emails=archive.emails, persons=archive.persons, domains=archive.domains
    )


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the emails with a non-null value for the date and for each date part."""
    return quality.compute_date_coverage(Archive(spark, data_dir).emails)


def named_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the persons that have a display name."""
    return quality.named_persons(Archive(spark, data_dir).persons)


def duplicate_bodies(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the `k` bodies most often duplicated across different message ids."""
    return quality.find_duplicate_bodies(Archive(spark, data_dir).emails, k)


def reconcile_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify raw messages as new, already in the warehouse, or stored with a different body."""
    archive = Archive(spark, data_dir)
    parsed = messages.parse_messages(
        repartition_small_scan(archive.raw_messages, "ord")
    )
    return quality.reconcile_export(
        messages.fingerprint_messages(parsed), archive.emails
    )


def conflicting_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find message ids whose raw duplicates differ in body, sender or date."""
    return quality.find_conflicting_duplicates(
        messages.parse_all_fields(
            repartition_small_scan(Archive(spark, data_dir).raw_messages, "ord")
        )
    )


def export_quality_by_mailbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many raw messages per mailbox are unparseable, duplicated or missing key headers."""
    return quality.compute_export_quality_by_mailbox(
        repartition_small_scan(Archive(spark, data_dir).raw_messages, "ord")
    )
