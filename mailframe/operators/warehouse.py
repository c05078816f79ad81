"""Transformation of a batch of raw messages into warehouse rows.

Messages are parsed once and materialized. Id assignment, deduplication and name resolution then run on narrow
columns. Bodies go through a single join on a unique key, so heavily duplicated messages never skew a task.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from mailframe.operators.best_names import best_names
from mailframe.operators.dimensions import (
    ID_COLUMNS,
    merge_persons,
    assign_surrogate_keys,
    resolve_keys,
)
from mailframe.operators.joins import (
    SkewedKeys,
    find_skewed_keys_by_column,
    join_dimension,
)
from mailframe.operators.mentions import ROLES, extract_domains, extract_participants
from mailframe.operators.messages import CALENDAR_COLUMNS, parse_all_fields
from mailframe.operators.sizing import repartition_small_scan
from mailframe.schema import RECIPIENT_KEY, SCHEMAS, Warehouse
from mailframe.session import run_concurrently
from mailframe.sources.scratch import materialize, materialize_with_metrics

_CONTENT_COLUMNS = (
    "sent_utc",
    *CALENDAR_COLUMNS,
    "subject",
    "body",
    "body_sha256",
    "in_reply_to",
    "msg_references",
)


@dataclass(frozen=True)
class ParsedBatch:
    """A batch's parsed messages, including duplicates, and their sender and recipient mentions."""

    messages: DataFrame
    mentions: DataFrame
    rows_read: int
    rows_parsed: int

    @functools.cached_property
    def hot(self) -> dict[str, SkewedKeys]:
        """The skewed message ids, addresses and domains, shared by all joins of mentions to surrogate keys."""
        return find_skewed_keys_by_column(self.mentions, *ID_COLUMNS)


@dataclass(frozen=True)
class BatchIds:
    """The `assign_surrogate_keys` results for a batch's message ids, addresses and domains."""

    emails: DataFrame
    persons: DataFrame
    domains: DataFrame


@dataclass(frozen=True)
class WarehouseLookup:
    """Lookups against the existing warehouse, used when loading a batch incrementally.

    `near(table, keys)` returns a table's key and id columns for at least the given keys. `persons(addresses)`
    returns the current rows for only the given distinct addresses.
    """

    largest_ids: Mapping[str, int]
    near: Callable[[str, DataFrame], DataFrame]
    persons: Callable[[DataFrame], DataFrame]


def parsed_messages(raw: DataFrame) -> DataFrame:
    """Parse each parseable row of `raw` (ord, message) and select the columns needed for a load."""
    header_columns = (f"{role}_header" for role in ROLES)
    return parse_all_fields(raw).select(
        "ord", "message_id", *_CONTENT_COLUMNS, "x_from", *header_columns
    )


def parse_batch(raw: DataFrame) -> ParsedBatch:
    """Parse `raw` (ord, message), where `ord` is the unique arrival position."""
    read_observation = Observation()
    input_df = repartition_small_scan(raw.select("ord", "message"), "ord").observe(
        read_observation, count("*").alias("rows")
    )
    messages_df, parse_metrics = materialize_with_metrics(
        parsed_messages(input_df), rows=count("*")
    )
    return ParsedBatch(
        messages_df,
        materialize(extract_participants(messages_df)),
        read_observation.get["rows"],
        parse_metrics["rows"],
    )


def assign_batch_ids(
    batch: ParsedBatch,
    lookup: WarehouseLookup | None = None,
    addresses_df: DataFrame | None = None,
) -> BatchIds:
    """Look up or assign surrogate keys for a batch's emails, persons and domains.

    Pass `addresses_df` (email, first_seq), if available, to avoid scanning the mentions for persons and domains.
    """
    participants_df = (
        batch.mentions
        if addresses_df is None
        else extract_domains(addresses_df.selectExpr("email", "first_seq AS seq"))
    )

    def assign_table_keys(
        df: DataFrame, key: str, order_by: str, table: str
    ) -> DataFrame:
        if lookup is None:
            return assign_surrogate_keys(df, key, order_by)
        return assign_surrogate_keys(
            df, key, order_by, lookup.near(table, df), lookup.largest_ids[table]
        )

    return BatchIds(
        *run_concurrently(
            batch.messages.sparkSession,
            lambda: assign_table_keys(batch.messages, "message_id", "ord", "emails"),
            lambda: assign_table_keys(participants_df, "email", "seq", "persons"),
            lambda: assign_table_keys(participants_df, "domain", "seq", "domains"),
        )
    )


def build_emails(batch: ParsedBatch, ids: BatchIds) -> DataFrame:
    """Build one emails row per new message id, taking every value from its first occurrence."""
    senders_df = batch.mentions.filter(col("header_role") == "from").select(
        "ord", "email", "domain"
    )
    sender_ids_df = resolve_keys(
        senders_df, batch.hot, email=ids.persons, domain=ids.domains
    ).selectExpr("ord", "person_id AS from_person_id", "domain_id AS from_domain_id")
    first_occurrences_df = ids.emails.filter("is_new").select("ord", "email_id")
    return (
        batch.messages.join(first_occurrences_df, "ord")
        .join(sender_ids_df, "ord", "left")
        .withColumns(
            {
                "folder": lit(None).cast("string"),
                "is_auto": lit(False),
                "is_internal": lit(False),
            }
        )
        .select(SCHEMAS["emails"].names)
    )


def build_recipients(batch: ParsedBatch, ids: BatchIds) -> DataFrame:
    """Build a batch's distinct recipient rows, including those found only in dropped duplicate messages."""
    recipients_df = (
        batch.mentions.filter(col("header_role") != "from")
        .selectExpr("message_id", "email", "domain", "header_role AS recipient_type")
        .distinct()
    )
    resolved_df = resolve_keys(
        recipients_df,
        batch.hot,
        message_id=ids.emails,
        email=ids.persons,
        domain=ids.domains,
    )
    return resolved_df.select(SCHEMAS["email_recipients"].names)


def get_stored_recipient_keys(
    recipients_df: DataFrame, email_ids_df: DataFrame
) -> DataFrame:
    """Return the stored recipient keys for the given emails. Row groups outside their id range are skipped."""
    min_id, max_id = email_ids_df.agg(F.min("email_id"), F.max("email_id")).first()
    in_range_df = recipients_df.select(RECIPIENT_KEY).filter(
        col("email_id").between(min_id, max_id)
    )
    return (
        in_range_df
        if min_id is None
        else join_dimension(in_range_df, email_ids_df, "email_id", "semi")
    )


def compute_batch_changes(
    batch: ParsedBatch, lookup: WarehouseLookup | None = None
) -> Warehouse:
    """Return a batch's new rows for each table, plus updated persons, which are flagged `renamed`."""
    spark = batch.messages.sparkSession
    candidate_names_df = best_names(batch.mentions)
    ids = assign_batch_ids(batch, lookup, candidate_names_df)
    recipients_df = build_recipients(batch, ids)
    existing_persons_df = None
    if lookup is not None:
        # Materialize the existing email ids so they get their own size estimate; they usually fit a broadcast.
        existing_email_ids_df = materialize(
            ids.emails.filter("NOT is_new").select("email_id")
        )
        existing_recipients_df, existing_persons_df = run_concurrently(
            spark,
            lambda: get_stored_recipient_keys(
                lookup.near("email_recipients", existing_email_ids_df),
                existing_email_ids_df,
            ),
            lambda: lookup.persons(ids.persons.filter("NOT is_new").select("email")),
        )
        recipients_df = recipients_df.join(
            existing_recipients_df, RECIPIENT_KEY, "left_anti"
        )
    changed_persons_df = merge_persons(
        existing_persons_df, ids.persons, candidate_names_df
    ).filter("outcome != 'unchanged'")
    return Warehouse(
        persons=changed_persons_df.selectExpr(
            *SCHEMAS["persons"].names, "outcome = 'renamed' AS renamed"
        ),
        domains=ids.domains.filter("is_new").select(SCHEMAS["domains"].names),
        emails=build_emails(batch, ids),
        email_recipients=recipients_df,
    )


def update_flag(
    emails_df: DataFrame, flags_df: DataFrame, flag_column: str
) -> DataFrame:
    """Replace `flag_column` in `emails_df` with the values from `flags_df`, leaving other columns unchanged."""
    flagged_df = flags_df.filter(flag_column).select("email_id", flag_column)
    return (
        emails_df.drop(flag_column)
        .join(flagged_df, "email_id", "left")
        .fillna(False, flag_column)
        .select(emails_df.columns)
    )
