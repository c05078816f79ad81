"""Parsing of raw message text into columns.

Each transformation adds columns and keeps the rest, without a shuffle, so they also work on streams. The
optimizer prunes any columns the caller doesn't select, including those computed by Python UDFs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, day, month, sha2, when, year

from mailframe.functions import dates, headers, utc
from mailframe.functions.text import strip

# Maps each output column to the header field it is read from.
HEADER_COLUMNS = {
    "message_id": "Message-ID",
    "date_header": "Date",
    "from_header": "From",
    "to_header": "To",
    "cc_header": "Cc",
    "bcc_header": "Bcc",
    "subject": "Subject",
    "in_reply_to": "In-Reply-To",
    "msg_references": "References",
    "x_from": "X-From",
    "x_to": "X-To",
    "x_cc": "X-cc",
    "x_bcc": "X-bcc",
}
CALENDAR_COLUMNS = ("year", "month", "day", "hour")


def is_parseable() -> Column:
    """Return whether `message` is non-empty; null if `message` is null."""
    return col("message") != ""


def drop_unparseable(raw_df: DataFrame) -> DataFrame:
    """Drop rows with a null or empty `message`. Any other text can be loaded, even if malformed."""
    return raw_df.filter(is_parseable())


def get_unparseable_rows(raw_df: DataFrame) -> DataFrame:
    """Return the rows that `drop_unparseable` rejects, with a `reason` column."""
    is_null = col("message").isNull()
    reason = when(is_null, "null_message").otherwise("empty_message")
    return raw_df.filter(is_null | (col("message") == "")).withColumn("reason", reason)


def parse_messages(raw_df: DataFrame) -> DataFrame:
    """Add `header_block` and the HEADER_COLUMNS to every parseable row. Missing headers become empty strings."""
    header_block = col("header_block")
    header_values = {
        column: headers.extract_header_value(header_block, name)
        for column, name in HEADER_COLUMNS.items()
    }
    header_values["message_id"] = strip(header_values["message_id"])
    return (
        drop_unparseable(raw_df)
        .withColumn("header_block", headers.header_block("message"))
        .withColumns(header_values)
    )


def extract_bodies(parsed_df: DataFrame) -> DataFrame:
    """Add `body`: the first non-attachment plain-text part, falling back to the first other such part."""
    return parsed_df.withColumn(
        "body", headers.extract_body_text(col("message"), col("header_block"))
    )


def normalize_dates(parsed_df: DataFrame) -> DataFrame:
    """Add the `sent_utc` timestamp and its CALENDAR_COLUMNS in UTC; all are null for an unparseable date."""
    sent_date = utc.date("sent_utc")
    return (
        parsed_df.withColumn("date_fields", dates.date_fields("date_header"))
        .withColumn("sent_utc", dates.timestamp_from_fields(col("date_fields")))
        .withColumns(
            {
                "year": year(sent_date),
                "month": month(sent_date),
                "day": day(sent_date),
                "hour": utc.hour("sent_utc"),
            }
        )
        .drop("date_fields")
    )


def fingerprint_messages(parsed_df: DataFrame) -> DataFrame:
    """Add `body` and `body_sha256`. A missing `message_id` is set to the hash and flagged by `id_from_body`."""
    is_missing_id = col("message_id") == ""
    message_id = when(is_missing_id, col("body_sha256")).otherwise(col("message_id"))
    hashed_df = extract_bodies(parsed_df).withColumn("body_sha256", sha2("body", 256))
    return hashed_df.withColumns(
        {"id_from_body": is_missing_id, "message_id": message_id}
    )


def fill_missing_message_ids(parsed_df: DataFrame) -> DataFrame:
    """Fill a missing `message_id` as `fingerprint_messages` does, decoding only those messages' bodies."""
    is_missing_id = col("message_id") == ""
    body = headers.extract_body_text(
        when(is_missing_id, col("message")), when(is_missing_id, col("header_block"))
    )
    return parsed_df.withColumn(
        "message_id", when(is_missing_id, sha2(body, 256)).otherwise(col("message_id"))
    )


def parse_all_fields(raw_df: DataFrame) -> DataFrame:
    """Parse the headers, date, body and message id of every parseable row."""
    return fingerprint_messages(normalize_dates(parse_messages(raw_df)))
