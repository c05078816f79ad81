"""Tests for the search functions with arguments that the built-in jobs do not use."""

import pytest

from mailframe.analytics import search, watchlist
from mailframe.sources.archive import Archive
from tests.support import assert_rows_equal, query_duckdb


@pytest.mark.parametrize("per_scan", [1, 7])
def test_watchlist_split_across_multiple_scans_returns_all_hits(
    spark, awkward_dir, per_scan
):
    archive = Archive(spark, awkward_dir)
    expected = query_duckdb(
        awkward_dir,
        """SELECT DISTINCT email_id, pattern,
                  lower(subject) LIKE lower(pattern) AS in_subject, lower(body) LIKE lower(pattern) AS in_body
           FROM emails JOIN search_terms ON lower(subject) LIKE lower(pattern) OR lower(body) LIKE lower(pattern)""",
    )
    assert_rows_equal(
        watchlist.find_pattern_hits(
            archive.emails, archive.search_terms, "email_id", per_scan=per_scan
        ),
        expected,
    )


@pytest.mark.parametrize(
    "pattern", ["%PRICE%cap", "%\\share\\%", "thanks_", "%'; --${x}%", ""]
)
def test_keyword_search_returns_matches_oldest_first(spark, awkward_dir, pattern):
    escaped_pattern = pattern.lower().replace("'", "''")
    expected = query_duckdb(
        awkward_dir,
        f"""SELECT email_id FROM emails WHERE lower(subject) LIKE '{escaped_pattern}' OR lower(body) LIKE '{escaped_pattern}'
            ORDER BY sent_utc NULLS FIRST, email_id LIMIT 9""",
    )
    matches_df = search.keyword_search(Archive(spark, awkward_dir).emails, pattern, k=9)
    assert [row.email_id for row in matches_df.collect()] == [
        row["email_id"] for row in expected
    ]


@pytest.mark.parametrize("query", [[], ["contrac"], ["no such word"]])
def test_ranked_search_matches_only_whole_words(spark, awkward_dir, query):
    assert (
        search.ranked_search(Archive(spark, awkward_dir).emails, query).collect() == []
    )
