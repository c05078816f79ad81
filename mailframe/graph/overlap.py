"""Exact pairs of frequent co-recipients, found without generating every recipient pair of every email.

This is a set-overlap join with a prefix filter (Chaudhuri, Ganti and Kaushik, 2006). Order all emails by
recipient count. Two people who share `min_shared` emails must share one that is not among the `min_shared - 1`
largest of either, so each person's largest emails generate no candidate pairs and are only checked during
verification. This keeps company-wide announcements out of candidate generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
)

from mailframe.operators.joins import SkewedKeys, join_dimension
from mailframe.sources.scratch import materialize

# Recipients that pass the prefix filter are paired in tiles of about this many people per side.
_TILE_SIZE = 256


def find_co_recipients(
    recipients: DataFrame, min_shared: int = 3, tile: int = _TILE_SIZE
) -> DataFrame:
    """Return (person_a, person_b, n_shared, jaccard) for all pairs that share at least `min_shared` emails."""
    received = materialize(recipients.select("email_id", "person_id").distinct())
    recipient_counts = (
        received.groupBy("email_id")
        .agg(count("*").alias("audience"))
        .filter("audience > 1")
    )
    shared_emails = join_dimension(received, recipient_counts, "email_id").selectExpr(
        "person_id", "struct(audience, email_id) AS mail"
    )
    profiles = materialize(
        _build_recipient_profiles(received, shared_emails, min_shared)
    )

    with_cutoffs = join_dimension(
        shared_emails,
        profiles.select("person_id", "cutoff"),
        "person_id",
        hot=SkewedKeys(received, "person_id"),
    )
    candidate_pairs = materialize(
        _count_pairs(
            with_cutoffs.filter("mail <= cutoff").select("person_id", "mail.*"), tile
        )
    )
    enriched_pairs = candidate_pairs
    for side in ("a", "b"):
        profile = profiles.selectExpr(
            f"person_id AS person_{side}",
            f"struct(n_emails, cutoff, largest) AS {side}",
        )
        enriched_pairs = join_dimension(
            enriched_pairs,
            profile,
            f"person_{side}",
            hot=SkewedKeys(candidate_pairs, f"person_{side}"),
        )

    # Shared emails up to the lower of the two cutoffs are already counted. Any others are among that person's largest.
    probes = enriched_pairs.selectExpr(
        "person_a",
        "person_b",
        "counted",
        "a.n_emails + b.n_emails AS n_emails",
        "IF(a.cutoff <= b.cutoff, person_b, person_a) AS person_id",
        "explode_outer(IF(a.cutoff <= b.cutoff, a.largest, b.largest)) AS email_id",
    )
    return (
        join_dimension(
            probes,
            received.withColumn("found", lit(True)),
            ["email_id", "person_id"],
            "left",
        )
        .groupBy("person_a", "person_b", "counted", "n_emails")
        .agg((col("counted") + count("found")).alias("n_shared"))
        .filter(col("n_shared") >= min_shared)
        .selectExpr(
            "person_a",
            "person_b",
            "n_shared",
            "n_shared / (n_emails - n_shared) AS jaccard",
        )
    )


def _build_recipient_profiles(
    received: DataFrame, shared_emails: DataFrame, min_shared: int
) -> DataFrame:
    """Return `n_emails`, the `largest` emails and the next largest (`cutoff`) for each person with enough shared emails."""
    row_number = F.row_number().over(
        Window.partitionBy("person_id").orderBy(desc("mail"))
    )
    top_emails = (
        shared_emails.withColumn("place", row_number)
        .filter(col("place") <= min_shared)
        .groupBy("person_id")
        .agg(
            expr(f"max(mail) FILTER (WHERE place = {min_shared}) AS cutoff"),
            expr(
                f"sort_array(collect_list(mail.email_id) FILTER (WHERE place < {min_shared})) AS largest"
            ),
        )
        .filter("cutoff IS NOT NULL")
    )
    return top_emails.join(
        received.groupBy("person_id").agg(count("*").alias("n_emails")), "person_id"
    )


def _count_pairs(prefix_emails: DataFrame, tile: int) -> DataFrame:
    """Return (person_a, person_b, counted). Tiling spreads a large email's remaining recipients across many tasks."""
    buckets = (
        prefix_emails.selectExpr(
            "email_id", "person_id", f"INT(audience DIV {tile} + 1) AS groups"
        )
        .groupBy("email_id", "groups", expr("pmod(hash(person_id), groups) AS own"))
        .agg(collect_list("person_id").alias("people"))
    )
    tile_rows = buckets.selectExpr(
        "email_id",
        "own AS low",
        "explode(sequence(own, groups - 1)) AS high",
        "people AS lows",
    )
    tile_columns = buckets.selectExpr(
        "email_id", "explode(sequence(0, own)) AS low", "own AS high", "people AS highs"
    )
    return (
        tile_rows.join(tile_columns, ["email_id", "low", "high"])
        .selectExpr("low = high AS diagonal", "highs", "explode(lows) AS one")
        .selectExpr("diagonal", "one", "explode(highs) AS other")
        .filter("one < other OR NOT diagonal")
        .groupBy(
            least("one", "other").alias("person_a"),
            greatest("one", "other").alias("person_b"),
        )
        .agg(count("*").alias("counted"))
    )
