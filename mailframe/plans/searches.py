"""Full-text search jobs. See `mailframe.functions.patterns` for the pattern syntax."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailframe.analytics import reply_text, search, watchlist, word_index
from mailframe.analytics.search import DEFAULT_PATTERN
from mailframe.sources.archive import Archive
from mailframe.sources.scratch import new_scratch_location
from mailframe.sources.snapshots import Snapshot


def keyword_search(
    spark: SparkSession, data_dir: str, pattern: str = DEFAULT_PATTERN, k: int = 50
) -> DataFrame:
    """Return the `k` oldest emails that match a pattern, with a snippet around the match."""
    return search.keyword_search(Archive(spark, data_dir).emails, pattern, k)


def ranked_search(
    spark: SparkSession,
    data_dir: str,
    words: str = "contract breach settlement",
    k: int = 50,
) -> DataFrame:
    """Return the top `k` emails for a multi-word query, ranked by BM25."""
    return search.ranked_search(Archive(spark, data_dir).emails, words.split(), k)


def build_search_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the emails to a new or existing inverted index and return the frequency of every indexed word."""
    emails = Archive(spark, data_dir).emails
    index_dir = output_dir or new_scratch_location(spark, "index")
    return word_index.compute_word_statistics(
        word_index.add_to_index(emails, index_dir)
    )


def phrase_search(
    spark: SparkSession, data_dir: str, phrase: str = "the contract"
) -> DataFrame:
    """Search an inverted index for a word or phrase and return all matching emails with occurrence counts.

    If `data_dir` does not contain an index, its emails are indexed first.
    """
    index = Snapshot.latest(spark, data_dir)
    if word_index.POSTINGS_TABLE.name not in index.tables:
        index = word_index.add_to_index(
            Archive(spark, data_dir).emails, new_scratch_location(spark, "index")
        )
    count_exprs = (f"BIGINT(size({field})) AS n_{field}" for field in word_index.FIELDS)
    return word_index.find_phrase(index, phrase).selectExpr("email_id", *count_exprs)


def keyword_authors(
    spark: SparkSession, data_dir: str, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Classify senders by whether a pattern matches their authored text, or only quoted text or a signature."""
    return reply_text.classify_keyword_senders(Archive(spark, data_dir).emails, pattern)


def keyword_exposure(
    spark: SparkSession, data_dir: str, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Find everyone who sent or received an email that matches a pattern, with their first exposure time."""
    archive = Archive(spark, data_dir)
    return search.compute_keyword_exposure(
        archive.emails, archive.email_recipients, archive.persons, pattern
    )


def export_search_hits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pattern: str = DEFAULT_PATTERN,
) -> DataFrame:
    """Export all emails that match a pattern as CSV files partitioned by month, for external review."""
    archive = Archive(spark, data_dir)
    export_dir = output_dir or new_scratch_location(spark, "export")
    return search.export_search_hits(
        archive.emails, archive.email_recipients, archive.persons, export_dir, pattern
    )


def review_sample(
    spark: SparkSession,
    data_dir: str,
    pattern: str = DEFAULT_PATTERN,
    per_month: int = 20,
) -> DataFrame:
    """Draw a deterministic sample of each month's matches for manual review, with weights for extrapolation."""
    return search.sample_matches_by_month(
        Archive(spark, data_dir).emails, pattern, per_month
    )


def watchlist_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the emails that match each watchlist pattern."""
    archive = Archive(spark, data_dir)
    return watchlist.summarize_watchlist_hits(archive.emails, archive.search_terms)


def keyword_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly share of emails that match each watchlist pattern."""
    archive = Archive(spark, data_dir)
    return watchlist.compute_keyword_monthly_trend(archive.emails, archive.search_terms)
