"""Jobs that analyse replies, threads and conversations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailframe.analytics import conversations, reply_text
from mailframe.graph import threads
from mailframe.operators.sizing import repartition_small_scan
from mailframe.sources.archive import Archive
from mailframe.sources.scratch import new_scratch_location


def reply_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each reply to its parent email and compute the reply delay."""
    return conversations.build_reply_links(Archive(spark, data_dir).emails)


def reply_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reply time statistics per person."""
    return conversations.compute_reply_time_stats(Archive(spark, data_dir).emails)


def unanswered_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails that no To recipient answered within a week."""
    archive = Archive(spark, data_dir)
    return conversations.find_unanswered_emails(
        archive.emails, archive.email_recipients
    )


def missing_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that are referenced by other emails but missing from the archive."""
    return conversations.find_missing_references(Archive(spark, data_dir).emails)


def subject_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group emails into conversations by normalized subject, for use when reply headers are missing."""
    return conversations.group_by_normalized_subject(Archive(spark, data_dir).emails)


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each email's thread root, depth and thread size."""
    return threads.build_reply_threads(Archive(spark, data_dir).emails)


def reference_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group emails into conversations using all reply headers, including links through missing messages."""
    return threads.group_by_references(Archive(spark, data_dir).emails)


def thread_reading_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the emails that need review, mapping each fully quoted email to the reply that contains its text."""
    return threads.build_reading_list(Archive(spark, data_dir).emails)


def split_reply_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each email's authored text, quoted text and signature to `reply_texts` in a branch of the warehouse."""
    archive = Archive(spark, data_dir)
    body_parts = reply_text.split_bodies(
        repartition_small_scan(archive.emails.select("email_id", "body"), "email_id")
    ).drop("body")
    branch = archive.branch(output_dir or new_scratch_location(spark, "warehouse"))
    return branch.publish({"reply_texts": body_parts}).read("reply_texts")
