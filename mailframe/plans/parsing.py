"""Jobs that run each parsing step in isolation, from reading CSV exports to cleaning display names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailframe.analytics import attachments
from mailframe.functions import utc
from mailframe.operators import mentions, messages
from mailframe.operators.sizing import repartition_small_scan
from mailframe.sources import csv_exports
from mailframe.sources.archive import Archive
from mailframe.sources.scratch import new_scratch_location
from mailframe.sources.snapshots import publish


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the CSV exports and read the raw message of every record, in arrival order."""
    exports = Archive(spark, data_dir).csv_exports
    exports_dir = new_scratch_location(spark, "exports")
    csv_exports.unpack_exports(exports, exports_dir)
    return csv_exports.read_messages(
        spark, exports_dir, csv_exports.build_export_listing(exports)
    )


def drop_unparseable(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split raw messages into the `accepted` and `quarantine` tables and return each row's outcome."""
    raw_messages = Archive(spark, data_dir).raw_messages
    snapshot = publish(
        spark,
        output_dir or new_scratch_location(spark, "screened"),
        accepted=messages.drop_unparseable(raw_messages),
        quarantine=messages.get_unparseable_rows(raw_messages),
    )
    accepted = snapshot.read("accepted").selectExpr(
        "ord", "file", "true AS accepted", "STRING(NULL) AS reason"
    )
    return accepted.union(
        snapshot.read("quarantine").selectExpr("ord", "file", "false", "reason")
    )


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the 13 headers used during loading into columns."""
    return _read_parsed_messages(spark, data_dir).select(
        "ord", *messages.HEADER_COLUMNS
    )


def extract_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one decoded text body per message, excluding attachments."""
    return messages.extract_bodies(_read_parsed_messages(spark, data_dir)).select(
        "ord", "body"
    )


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each message's date to UTC, as an ISO 8601 string and as date parts."""
    normalized = messages.normalize_dates(_read_parsed_messages(spark, data_dir))
    return normalized.select(
        "ord",
        utc.format_iso_timestamp("sent_utc").alias("sent_utc"),
        *messages.CALENDAR_COLUMNS,
    )


def fingerprint_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's body hash and the message id used as its deduplication key."""
    fingerprinted = messages.fingerprint_messages(
        _read_parsed_messages(spark, data_dir)
    )
    return fingerprinted.select("ord", "message_id", "body_sha256", "id_from_body")


def explode_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the From, To, Cc and Bcc headers into one row per address, with its raw display name."""
    addresses = mentions.explode_addresses(_read_parsed_messages(spark, data_dir))
    return addresses.select("ord", "header_role", "pos", "email", "raw_name")


def resolve_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each message's sender address, name and domain."""
    return mentions.resolve_senders(_read_parsed_messages(spark, data_dir)).select(
        "ord", "from_email", "from_name", "from_domain"
    )


def clean_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and normalize each header entry's display name; invalid names become null."""
    return mentions.clean_display_names(_read_header_entries(spark, data_dir)).select(
        "seq", "display_name"
    )


def derive_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each header entry's display name, derived from its address when missing."""
    return mentions.derive_names(_read_header_entries(spark, data_dir)).select(
        "seq", "email", "derived_name", "display_name"
    )


def extract_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each header entry's canonical address and domain."""
    return mentions.extract_domains(_read_header_entries(spark, data_dir)).select(
        "seq", "email", "domain"
    )


def attachment_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the attachments skipped during loading, with the number of messages that contain each file."""
    return attachments.build_attachment_inventory(
        messages.fingerprint_messages(_read_parsed_messages(spark, data_dir))
    )


def _read_parsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.parse_messages(
        repartition_small_scan(Archive(spark, data_dir).raw_messages, "ord")
    )


def _read_header_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_entries = repartition_small_scan(
        Archive(spark, data_dir).address_mentions, "seq"
    )
    return mentions.canonicalize_addresses(
        raw_entries.select("seq", "address", "raw_name").distinct()
    )
