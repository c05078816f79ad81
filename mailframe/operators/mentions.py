"""Mentions: one row per occurrence of an address in a header. None of these transformations shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    get,
    lit,
    lower,
    posexplode,
    when,
)

from mailframe.functions import addresses, names
from mailframe.schema import RECIPIENT_TYPES

# The order in which a message's address headers are processed during a load.
ROLES = ("from", *RECIPIENT_TYPES)


def explode_addresses(parsed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per From, To, Cc and Bcc address: ord, header_role, pos, email, raw_name and `extra_columns`.

    `seq` orders the rows by message, role and position. It is a single number rather than a struct so that
    Spark can compute its minimum with a hash aggregate.
    """
    exploded_headers = posexplode(array(*(f"{role}_header" for role in ROLES))).alias(
        "role_index", "header"
    )
    addresses_df = (
        parsed_df.select("ord", *extra_columns, exploded_headers)
        .filter(col("header") != "")
        .select(
            "ord",
            *extra_columns,
            "role_index",
            posexplode(addresses.parse_address_list(col("header"))),
        )
    )
    return addresses_df.select(
        "ord",
        *extra_columns,
        expr(
            "CAST(ord AS DECIMAL(19)) * 10000000000BD + (role_index * 2500000000 + pos)"
        ).alias("seq"),
        lit(list(ROLES))[col("role_index")].alias("header_role"),
        (col("pos") + 1).alias("pos"),
        lower("col.address").alias("email"),
        "col.raw_name",
    )


def canonicalize_addresses(mentions_df: DataFrame) -> DataFrame:
    """Add `email`, the canonical form of the raw `address`."""
    return mentions_df.withColumn("email", addresses.normalize_address("address"))


def extract_domains(mentions_df: DataFrame) -> DataFrame:
    """Add the `domain` of `email`, or null."""
    return mentions_df.withColumn("domain", addresses.extract_domain("email"))


def clean_display_names(mentions_df: DataFrame) -> DataFrame:
    """Add `display_name`, the cleaned `raw_name`. A lone initial is replaced by the name derived from `email`."""
    cleaned_name = names.clean_display_name(
        col("raw_name"), for_initial=names.derived_name("email")
    )
    return mentions_df.withColumn("display_name", cleaned_name)


def derive_names(mentions_df: DataFrame) -> DataFrame:
    """Add `derived_name`, the name derived from `email`, and a `display_name` that falls back to it."""
    return mentions_df.withColumn(
        "derived_name", names.derived_name("email")
    ).withColumn(
        "display_name",
        coalesce(names.clean_display_name(col("raw_name")), "derived_name"),
    )


def resolve_senders(parsed_df: DataFrame) -> DataFrame:
    """Add `from_email`, `from_name` and `from_domain` for the first From address; null if there is none."""
    from_email = col("from_email")
    from_name = names.display_name(
        from_email, col("sender.raw_name"), when(from_email.isNotNull(), col("x_from"))
    )
    return (
        parsed_df.withColumn(
            "sender", get(addresses.parse_address_list(col("from_header")), 0)
        )
        .withColumn("from_email", lower("sender.address"))
        .withColumns(
            {
                "from_name": from_name,
                "from_domain": addresses.extract_domain(from_email),
            }
        )
        .drop("sender")
    )


def extract_participants(parsed_df: DataFrame) -> DataFrame:
    """Return the mentions to load: the sender and all recipients of every message, duplicates included.

    Columns: ord, seq, message_id, header_role, email, domain, raw_name, and x_from for senders.
    """
    is_sender = col("header_role") == "from"
    mentions_df = explode_addresses(parsed_df, "message_id", "x_from").filter(
        ~is_sender | (col("pos") == 1)
    )
    return (
        extract_domains(mentions_df)
        .withColumn("x_from", when(is_sender, col("x_from")))
        .drop("pos")
    )
