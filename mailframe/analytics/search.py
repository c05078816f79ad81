"""Full-text search over emails. Bodies are matched during the scan and are only shuffled for exports."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    col,
    count,
    count_if,
    desc,
    least,
    lit,
    min_by,
    row_number,
    sha2,
    size,
    struct,
    when,
)

from mailframe.functions import patterns, utc
from mailframe.functions.text import words
from mailframe.operators.flat_view import with_addresses
from mailframe.operators.joins import join_dimension
from mailframe.operators.sizing import repartition_small_scan
from mailframe.sources.scratch import materialize
from mailframe.sources.snapshots import TableWrite, publish

DEFAULT_PATTERN = "%contract%"
# Standard BM25 parameters: k1 controls term frequency saturation, b controls document length normalization.
BM25_K1 = 1.2
BM25_B = 0.75

# CSV options that round-trip losslessly through any RFC 4180 reader, including Spark's.
_LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quoteAll": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_EXPORT_TEXT_COLUMNS = [
    "sent_utc",
    "from_email",
    "to_emails",
    "cc_emails",
    "subject",
    "body",
]


def filter_by_pattern(emails: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Return the emails whose subject or body matches `pattern`."""
    return emails.filter(patterns.email_matches(pattern))


def keyword_search(
    emails: DataFrame, pattern: str = DEFAULT_PATTERN, k: int = 50
) -> DataFrame:
    """Return email_id, sent_utc as an ISO string, subject and context for the `k` oldest matches, null dates first."""
    context = patterns.context(col("body"), pattern).alias("context")
    hits = filter_by_pattern(emails, pattern).select(
        "email_id", "sent_utc", "subject", context
    )
    return (
        hits.orderBy("sent_utc", "email_id")
        .limit(k)
        .withColumn("sent_utc", utc.format_iso_timestamp("sent_utc"))
    )


def ranked_search(emails: DataFrame, query: Sequence[str], k: int = 50) -> DataFrame:
    """Return (email_id, subject, score) for the top `k` emails by BM25 score, matching `query` terms as whole words."""
    terms = list(dict.fromkeys(word.lower() for word in query))
    if not terms:
        return emails.filter(lit(False)).selectExpr(
            "email_id", "subject", "0D AS score"
        )
    doc_length = size("words")
    tf_columns = {
        f"tf_{index}": doc_length - size(array_remove("words", term))
        for index, term in enumerate(terms)
    }
    term_counts = (
        repartition_small_scan(emails, "email_id")
        .select("email_id", "subject", words("subject", "body").alias("words"))
        .withColumns({"length": doc_length, **tf_columns})
        .drop("words")
    )
    # Scan the text once: observe corpus statistics over all emails while materializing only the candidates.
    observation = Observation()
    doc_frequencies = (
        count_if(col(tf_column) > 0).alias(tf_column) for tf_column in tf_columns
    )
    term_counts = term_counts.observe(
        observation,
        count("*").alias("emails"),
        avg("length").alias("mean"),
        *doc_frequencies,
    )
    term_counts = materialize(term_counts.filter(sum(map(col, tf_columns), lit(0)) > 0))
    corpus_stats = observation.get
    length_norm = BM25_K1 * (
        1 - BM25_B + BM25_B * col("length") / (corpus_stats["mean"] or 1.0)
    )
    score = lit(0.0)
    for tf_column in tf_columns:
        idf = math.log(
            1
            + (corpus_stats["emails"] - corpus_stats[tf_column] + 0.5)
            / (corpus_stats[tf_column] + 0.5)
        )
        score += idf * col(tf_column) * (BM25_K1 + 1) / (col(tf_column) + length_norm)
    scored = term_counts.select("email_id", "subject", score.alias("score"))
    return scored.orderBy(desc("score"), "email_id").limit(k)


def compute_keyword_exposure(
    emails: DataFrame,
    recipients: DataFrame,
    persons: DataFrame,
    pattern: str = DEFAULT_PATTERN,
) -> DataFrame:
    """Return sent and received counts and the earliest dated match for each person who sent or received a match."""
    hits = materialize(
        filter_by_pattern(emails, pattern).select(
            "email_id", "from_person_id", "sent_utc"
        )
    )
    sent = hits.selectExpr(
        "email_id", "from_person_id AS person_id", "sent_utc", "true AS is_sender"
    )
    received = join_dimension(
        recipients.select("email_id", "person_id"),
        hits.drop("from_person_id"),
        "email_id",
    ).distinct()
    sort_key = when(col("sent_utc").isNotNull(), struct("sent_utc", "email_id"))
    exposure = (
        sent.unionByName(received.withColumn("is_sender", lit(False)))
        .groupBy("person_id")
        .agg(
            count_if("is_sender").alias("n_sent"),
            count_if(~col("is_sender")).alias("n_received"),
            min_by("email_id", sort_key).alias("first_email_id"),
            F.min("sent_utc").alias("first_seen"),
        )
    )
    return persons.select("person_id", "email").join(exposure, "person_id")


def sample_matches_by_month(
    emails: DataFrame, pattern: str = DEFAULT_PATTERN, samples_per_month: int = 20
) -> DataFrame:
    """Return a deterministic sample of matches, stratified by month: email_id, month, stratum_size and weight.

    Selects the rows with the smallest message id hashes, so the sample is independent of storage order and of
    other months. Spark applies the limit within each task before the shuffle.
    """
    month = utc.month_label(utc.date("sent_utc")).alias("month")
    hits = materialize(
        filter_by_pattern(emails, pattern).select(
            "email_id", month, sha2("message_id", 256).alias("draw")
        )
    )
    hash_rank = row_number().over(
        Window.partitionBy("month").orderBy("draw", "email_id")
    )
    sampled = hits.withColumn("place", hash_rank).filter(
        col("place") <= samples_per_month
    )
    stratum_sizes = hits.groupBy("month").agg(count("*").alias("stratum_size"))
    weight = col("stratum_size") / least("stratum_size", lit(samples_per_month))
    return sampled.join(stratum_sizes, "month").select(
        "email_id", "month", "stratum_size", weight.alias("weight")
    )


def export_search_hits(
    emails: DataFrame,
    recipients: DataFrame,
    persons: DataFrame,
    output_dir: str,
    pattern: str = DEFAULT_PATTERN,
) -> DataFrame:
    """Publish all matches as CSV partitioned by month, replacing any previous export, and return the data read back."""
    hits = materialize(
        filter_by_pattern(emails, pattern).select(
            "email_id", "from_person_id", "sent_utc", "subject", "body"
        )
    )
    hit_recipients = join_dimension(
        recipients, hits.select("email_id"), "email_id", "semi"
    )
    export_rows = (
        with_addresses(hits, hit_recipients, persons)
        .withColumns(
            {
                "month": utc.month_label(utc.date("sent_utc")),
                "sent_utc": utc.format_iso_timestamp("sent_utc"),
            }
        )
        .select("email_id", "month", *_EXPORT_TEXT_COLUMNS)
        # Rebalancing coalesces a small month into one file while still splitting a skewed month across tasks.
        .hint("rebalance", "month")
    )
    table_write = TableWrite(
        export_rows,
        partition_by=("month",),
        format="csv",
        options=_LOSSLESS_CSV_OPTIONS,
    )
    return (
        publish(emails.sparkSession, output_dir, hits=table_write)
        .read("hits")
        .fillna("", _EXPORT_TEXT_COLUMNS)
    )
