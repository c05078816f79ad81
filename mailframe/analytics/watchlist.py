"""Match a watchlist of search patterns against emails.

To avoid a cross join of emails and terms, the patterns are compiled into the scan in fixed-size batches.
Each text is lower-cased once per batch, and the scan outputs only matching rows.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode_outer,
    inline,
    lit,
    lower,
    struct,
)

from mailframe.analytics.volume import filter_dated_emails
from mailframe.functions import patterns, utc
from mailframe.operators.sizing import fits_broadcast, repartition_small_scan

PATTERNS_PER_SCAN = 500


def find_pattern_hits(
    emails: DataFrame,
    terms: DataFrame,
    *keep_cols: str,
    per_scan: int = PATTERNS_PER_SCAN,
) -> DataFrame:
    """Return one row per email and distinct matching pattern: `keep_cols`, pattern, in_subject and in_body."""
    lowercased = repartition_small_scan(emails, "email_id").select(
        *keep_cols, lower("subject").alias("subject"), lower("body").alias("body")
    )

    def match_batch(batch: list[str]) -> DataFrame:
        matches = lowercased.select(
            *keep_cols,
            *(
                patterns.matching_patterns(field, batch).alias(field)
                for field in ("subject", "body")
            ),
        )
        return matches.withColumn(
            "pattern", explode_outer(array_union("subject", "body"))
        ).dropna(subset="pattern")

    return functools.reduce(
        DataFrame.union, map(match_batch, _iter_pattern_batches(terms, per_scan))
    ).selectExpr(
        *keep_cols,
        "pattern",
        "array_contains(subject, pattern) AS in_subject",
        "array_contains(body, pattern) AS in_body",
    )


def build_term_alerts(emails: DataFrame, terms: DataFrame) -> DataFrame:
    """Return (term_id, email_id, sent_utc, in_subject, in_body) for each term that an email matches."""
    hits = find_pattern_hits(emails, terms, "email_id", "sent_utc")
    alerts = hits.join(broadcast(terms) if fits_broadcast(terms) else terms, "pattern")
    return alerts.select("term_id", "email_id", "sent_utc", "in_subject", "in_body")


def summarize_watchlist_hits(emails: DataFrame, terms: DataFrame) -> DataFrame:
    """Return per-term counts of matching emails, subjects, bodies and senders, with the first and last sent times."""
    pattern_stats = (
        find_pattern_hits(emails, terms, "from_person_id", "sent_utc")
        .groupBy("pattern")
        .agg(
            count("*").alias("n_emails"),
            count_if("in_subject").alias("n_subject"),
            count_if("in_body").alias("n_body"),
            count_distinct("from_person_id").alias("n_senders"),
            F.min("sent_utc").alias("first_sent"),
            F.max("sent_utc").alias("last_sent"),
        )
    )
    return (
        terms.join(pattern_stats, "pattern", "left")
        .select("term_id", *pattern_stats.columns)
        .fillna(0)
    )


def compute_keyword_monthly_trend(emails: DataFrame, terms: DataFrame) -> DataFrame:
    """Return n_emails, n_hits, share and hits_to_date for every term and every month with emails."""
    emails_with_month = filter_dated_emails(emails).withColumn(
        "month", utc.month("sent_utc")
    )
    hits = (
        find_pattern_hits(emails_with_month, terms, "month")
        .groupBy("pattern", "month")
        .agg(count("*").alias("n_hits"))
    )
    # The collected array stays small because it has only one entry per month.
    monthly_totals = (
        emails_with_month.groupBy("month")
        .agg(count("*").alias("n_emails"))
        .agg(collect_list(struct("*")))
    )
    n_hits = coalesce("n_hits", lit(0))
    return (
        terms.withColumn("months", monthly_totals.scalar())
        .select("term_id", "pattern", inline("months"))
        .join(hits, ["pattern", "month"], "left")
        .select(
            "term_id",
            utc.month_label(col("month")).alias("month"),
            "n_emails",
            n_hits.alias("n_hits"),
            (n_hits / col("n_emails")).alias("share"),
            F.sum(n_hits)
            .over(Window.partitionBy("term_id").orderBy("month"))
            .alias("hits_to_date"),
        )
    )


def _iter_pattern_batches(terms: DataFrame, batch_size: int) -> Iterator[list[str]]:
    """Yield the distinct patterns in batches of up to `batch_size`. Always yields at least one, possibly empty."""
    all_patterns = terms.select("pattern").dropna()
    first_rows = all_patterns.take(batch_size + 1)
    if len(first_rows) <= batch_size:
        yield sorted({row.pattern for row in first_rows})
        return
    remaining = all_patterns
    while batch := [
        row.pattern for row in remaining.distinct().orderBy("pattern").take(batch_size)
    ]:
        yield batch
        remaining = all_patterns.filter(col("pattern") > batch[-1])
