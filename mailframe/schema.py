"""Schema definitions for every table that the library reads or writes."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RECIPIENT_TYPES = ("to", "cc", "bcc")
RECIPIENT_KEY = ["email_id", "person_id", "recipient_type"]

_LONG = LongType()
_INT = IntegerType()
_TEXT = StringType()
_FLAG = BooleanType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    # Warehouse tables.
    "persons": _build_schema(person_id=_LONG, display_name=_TEXT, email=_TEXT),
    "domains": _build_schema(domain_id=_LONG, domain=_TEXT),
    "emails": _build_schema(
        email_id=_LONG,
        message_id=_TEXT,
        from_person_id=_LONG,
        from_domain_id=_LONG,
        sent_utc=TimestampType(),
        year=_INT,
        month=_INT,
        day=_INT,
        hour=_INT,
        subject=_TEXT,
        body=_TEXT,
        body_sha256=_TEXT,
        in_reply_to=_TEXT,
        msg_references=_TEXT,
        folder=_TEXT,
        is_auto=_FLAG,
        is_internal=_FLAG,
    ),
    "email_recipients": _build_schema(
        email_id=_LONG, person_id=_LONG, domain_id=_LONG, recipient_type=_TEXT
    ),
    # Source, staging and auxiliary analysis tables.
    "raw_messages": _build_schema(ord=_LONG, mailbox=_TEXT, file=_TEXT, message=_TEXT),
    "csv_exports": _build_schema(file_name=_TEXT, has_header=_FLAG, content=_TEXT),
    "address_mentions": _build_schema(
        seq=_LONG, message_id=_TEXT, header_role=_TEXT, address=_TEXT, raw_name=_TEXT
    ),
    "staged_recipients": _build_schema(
        email_id=_LONG, person_id=_LONG, domain_id=_LONG, recipient_type=_TEXT
    ),
    "email_labels": _build_schema(email_id=_LONG, automatic=_FLAG, relevant=_FLAG),
    "search_terms": _build_schema(term_id=_LONG, pattern=_TEXT),
}


class Warehouse(NamedTuple):
    """The warehouse tables: two dimensions, a fact table with one row per message, and a recipient bridge table."""

    persons: DataFrame
    domains: DataFrame
    emails: DataFrame
    email_recipients: DataFrame


class SchemaMismatchError(ValueError):
    """Raised when a table's columns or types do not exactly match its declared schema."""


def enforce_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Return `df` in schema column order, raising `SchemaMismatchError` on missing, extra or mistyped columns."""
    expected = [
        (field.name, field.dataType.simpleString()) for field in SCHEMAS[table_name]
    ]
    if sorted(df.dtypes) != sorted(expected):
        missing = [column for column in expected if column not in df.dtypes]
        unexpected = [column for column in df.dtypes if column not in expected]
        raise SchemaMismatchError(
            f"{table_name} does not fit its schema: missing {missing}, unexpected {unexpected}"
        )
    return df if df.dtypes == expected else df.select(SCHEMAS[table_name].names)
