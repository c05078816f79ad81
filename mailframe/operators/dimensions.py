"""Surrogate key assignment in first-seen order, and the persons and domains dimension tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, isnotnull, lit, when

from mailframe.operators.best_names import best_names, resolve_best_name
from mailframe.operators.joins import (
    SkewedKeys,
    find_skewed_keys_by_column,
    join_dimension,
)
from mailframe.operators.numbering import assign_ids
from mailframe.operators.sizing import is_small_input
from mailframe.session import run_concurrently

# Maps each natural key column to its surrogate key column.
ID_COLUMNS = {"message_id": "email_id", "email": "person_id", "domain": "domain_id"}


def assign_surrogate_keys(
    df: DataFrame,
    key: str,
    order_by: str,
    existing_df: DataFrame | None = None,
    max_id: int | None = None,
) -> DataFrame:
    """Return one row per non-null `key` in `df`, with its id, minimum `order_by` value and `is_new` flag.

    Keys in `existing_df` keep their ids. New keys get consecutive ids after `max_id`, in first-seen
    order. If `max_id` is not given, it is computed by scanning `existing_df`.
    """
    id_column = ID_COLUMNS[key]
    # Filtering on the key itself would trigger predicate pushdown and evaluate a parsed key twice.
    batch_keys_df = (
        df.groupBy(key)
        .agg(F.min(when(isnotnull(key), col(order_by))).alias(order_by))
        .dropna(subset=order_by)
    )
    if existing_df is None:
        return assign_ids(batch_keys_df, id_column, [order_by]).withColumn(
            "is_new", lit(True)
        )

    if max_id is None:
        max_id = existing_df.agg(F.max(id_column)).first()[0] or 0
    if not is_small_input(existing_df):
        # For a small batch, the semi join lets Spark filter the existing table without shuffling it.
        # The join implies the null filter; making it explicit lets both uses of `batch_keys_df` share one
        # scan and shuffle.
        batch_keys_df = batch_keys_df.filter(isnotnull(key))
        existing_df = existing_df.join(batch_keys_df, key, "left_semi")
    existing_ids_df = build_key_index(existing_df, key).withColumnRenamed(
        id_column, "stored_id"
    )
    joined_df = batch_keys_df.join(existing_ids_df, key, "left").withColumn(
        "is_new", col("stored_id").isNull()
    )
    numbered_df = assign_ids(
        joined_df, "next_id", [desc("is_new"), order_by], start=max_id + 1
    )
    return numbered_df.select(
        key, order_by, coalesce("stored_id", "next_id").alias(id_column), "is_new"
    )


def build_key_index(df: DataFrame, key: str) -> DataFrame:
    """Map each natural key to its surrogate id. Files don't enforce uniqueness, so the minimum id is used."""
    return df.groupBy(key).agg(F.min(ID_COLUMNS[key]).alias(ID_COLUMNS[key]))


def resolve_keys(
    df: DataFrame,
    skewed_keys: Mapping[str, SkewedKeys] | None = None,
    **indexes: DataFrame,
) -> DataFrame:
    """Add the surrogate id for each natural key index passed, such as `email=...`; null if unmatched.

    If `skewed_keys` is not given, skew in those columns is detected from `df`.
    """
    resolved_df = df
    skewed_keys = skewed_keys or find_skewed_keys_by_column(df, *indexes)
    for key, index_df in indexes.items():
        resolved_df = join_dimension(
            resolved_df,
            index_df.select(key, ID_COLUMNS[key]),
            key,
            "left",
            skewed_keys[key],
        )
    return resolved_df


def build_domains(mentions_df: DataFrame) -> DataFrame:
    """Build the domains table from `mentions_df` (seq, domain)."""
    return assign_surrogate_keys(mentions_df, "domain", "seq").select(
        "domain_id", "domain"
    )


def build_persons(mentions_df: DataFrame) -> DataFrame:
    """Build the persons table from `mentions_df` (seq, email, raw_name)."""
    numbered_df = assign_ids(best_names(mentions_df), "person_id", ["first_seq"])
    return numbered_df.select(
        "person_id", col("best_name").alias("display_name"), "email"
    )


def upsert_persons(existing_df: DataFrame, mentions_df: DataFrame) -> DataFrame:
    """Upsert persons from `mentions_df` and return all persons, each with its `old_name` and `outcome`."""
    person_ids_df, candidate_names_df = run_concurrently(
        existing_df.sparkSession,
        lambda: assign_surrogate_keys(mentions_df, "email", "seq", existing_df),
        lambda: best_names(mentions_df),
    )
    return merge_persons(existing_df, person_ids_df, candidate_names_df)


def merge_persons(
    existing_df: DataFrame | None,
    person_ids_df: DataFrame,
    candidate_names_df: DataFrame,
) -> DataFrame:
    """Merge a batch's `assign_surrogate_keys` and `best_names` results into the existing persons, if any."""
    inserted_df = (
        person_ids_df.filter("is_new")
        .join(candidate_names_df, "email")
        .selectExpr(
            "person_id",
            "email",
            "best_name AS display_name",
            "STRING(NULL) AS old_name",
            "'inserted' AS outcome",
        )
    )
    if existing_df is None:
        return inserted_df
    old_name = col("old_name")
    updated_df = (
        existing_df.withColumnRenamed("display_name", "old_name")
        .join(candidate_names_df, "email", "left")
        .withColumn(
            "display_name",
            resolve_best_name(old_name, col("best_name"), col("longest")),
        )
        .withColumn(
            "outcome",
            when(old_name.eqNullSafe(col("display_name")), "unchanged").otherwise(
                "renamed"
            ),
        )
    )
    return updated_df.select(inserted_df.columns).unionByName(inserted_df)
