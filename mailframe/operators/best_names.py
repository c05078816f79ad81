"""Select one display name for each email address.

The rule is sequential: a new name replaces the current one if that is missing, shorter, or contains directory
artifacts. A name with artifacts can therefore win on length and then be replaced by the next name.

Applying the rule row by row would put all mentions of a hot key into one task, so this module uses its closed form:
the final name is the earliest clean one that no later name exceeds in length or, if there is none, the
last name. (The longest name is always accepted when it arrives. If it is clean it is final; otherwise selection
restarts after it.) This needs only aggregates, which are partially computed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, max_by, when

from mailframe.functions.names import (
    display_name,
    name_quality_score,
    null_if_invalid_name,
)
from mailframe.operators.joins import join_dimension
from mailframe.operators.sizing import is_small_input
from mailframe.sources.scratch import materialize, materialize_with_metrics


def best_names(mentions: DataFrame) -> DataFrame:
    """Return each `email` with its `first_seq`, `best_name` (assuming no stored name) and `longest` name length.

    `mentions` has seq, email, raw_name and optionally x_from, and may be scanned twice. Duplicates have no effect.
    The result is materialized, so reusing it does not rescan `mentions`.
    """
    candidates, metrics = materialize_with_metrics(
        _select_best_name_lengths(_spellings(mentions)), unsettled=count("after_seq")
    )
    resolved = candidates.filter("after_seq IS NULL AND email IS NOT NULL").select(
        "email", "first_seq", "longest", "best_name"
    )
    if not metrics["unsettled"]:
        return resolved

    # For these addresses the best length is known, but not which name of that length came first after
    # the longer name with artifacts. They are rare, so this subset is usually small enough to broadcast.
    unresolved = candidates.filter("after_seq IS NOT NULL").selectExpr(
        "email", "struct(first_seq, longest, length, after_seq) AS pick"
    )
    unresolved = unresolved if is_small_input(unresolved) else materialize(unresolved)
    second_pass = (
        _spellings(
            join_dimension(mentions, unresolved, "email").filter(
                "seq > pick.after_seq"
            ),
            "pick",
        )
        .groupBy("email", "pick")
        .agg(
            expr(
                "min_by(name, IF(is_clean AND length = pick.length, first_seq, NULL)) AS best_name"
            )
        )
    )
    return materialize(
        resolved.union(
            second_pass.select("email", "pick.first_seq", "pick.longest", "best_name")
        )
    )


def resolve_best_name(
    stored_name: Column, best_name: Column, longest: Column
) -> Column:
    """Return the batch's `best_name` if its `longest` name length exceeds the stored name's score, else `stored_name`."""
    return when(longest > name_quality_score(stored_name), best_name).otherwise(
        stored_name
    )


def _spellings(mentions: DataFrame, *extra_group_columns: str) -> DataFrame:
    """Deduplicate each address's name variants, then clean them, so that each variant is cleaned only once."""
    name_columns = [
        column for column in ("raw_name", "x_from") if column in mentions.columns
    ]
    return (
        mentions.groupBy("email", *name_columns, *extra_group_columns)
        .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
        .withColumn(
            "name",
            null_if_invalid_name(display_name(col("email"), *map(col, name_columns))),
        )
        .withColumns(
            {
                "length": expr("coalesce(length(name), 0)"),
                "is_clean": name_quality_score(col("name")) > 0,
            }
        )
    )


def _select_best_name_lengths(name_variants: DataFrame) -> DataFrame:
    """Find the length of each address's best name, and the name itself unless `after_seq` is set."""
    per_length = name_variants.groupBy("email", "length").agg(
        expr("min(first_seq) AS first_seq"),
        expr("max(last_seq) AS last_seq"),
        expr("max_by(name, last_seq) AS last_name"),
        expr("min(first_seq) FILTER (WHERE is_clean) AS first_clean_seq"),
        expr("max(last_seq) FILTER (WHERE is_clean) AS last_clean_seq"),
        expr("min_by(name, first_seq) FILTER (WHERE is_clean) AS first_clean_name"),
    )
    longer_names_window = (
        Window.partitionBy("email")
        .orderBy(desc("length"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    has_clean_after_longer = expr(
        "coalesce(last_clean_seq > last_longer_seq, last_clean_seq IS NOT NULL)"
    )
    return (
        per_length.withColumn(
            "last_longer_seq", F.max("last_seq").over(longer_names_window)
        )
        .withColumn("lasting_length", when(has_clean_after_longer, col("length")))
        .groupBy("email")
        .agg(
            expr("min(first_seq) AS first_seq"),
            expr("max(length) AS longest"),
            expr("max(lasting_length) AS length"),
            expr(
                "max_by(IF(first_clean_seq < last_longer_seq, last_longer_seq, NULL), lasting_length) AS after_seq"
            ),
            coalesce(
                max_by("first_clean_name", "lasting_length"),
                expr("max_by(last_name, last_seq) FILTER (WHERE length > 0)"),
            ).alias("best_name"),
        )
    )
