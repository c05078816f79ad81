"""Tests that sketch-based estimates stay within their error bounds, including when sketches exceed their capacity."""

from collections import Counter, defaultdict

import pytest

from mailframe.analytics import estimates
from mailframe.plans import sketches
from tests.one_by_one import canonicalize_address
from tests.support import read_table, collect_dicts, query_duckdb, collect_sorted_tuples

MONTH_SQL = "strftime(sent_utc AT TIME ZONE 'UTC', '%Y-%m')"


@pytest.fixture(scope="module")
def crowd(spark):
    """Return emails and recipients for two months, with 150,000 distinct recipients each and 50,000 in common."""
    emails = spark.range(2).selectExpr(
        "id AS email_id",
        "7L AS from_domain_id",
        "100000L AS from_person_id",
        "timestamp_seconds(id * 3000000) AS sent_utc",
    )
    return emails, spark.range(300_000).selectExpr(
        "id % 2 AS email_id", "id DIV 2 + id % 2 * 100000 AS person_id"
    )


def test_domain_reach(spark, data_dir):
    exact_rows = query_duckdb(
        data_dir,
        f"""SELECT from_domain_id, period, count(*) AS n_rows, count(DISTINCT person_id) AS reach
            FROM (SELECT *, unnest([{MONTH_SQL}, 'all']) AS period FROM emails JOIN email_recipients USING (email_id))
            WHERE from_domain_id IS NOT NULL AND sent_utc IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2""",
    )
    expected = [
        (*key, pytest.approx(reach, rel=0.05))
        for *key, reach in map(dict.values, exact_rows)
    ]
    assert (
        collect_sorted_tuples(sketches.approx_domain_reach(spark, data_dir)) == expected
    )


def test_domain_reach_at_high_cardinality(crowd):
    reach = {
        row["period"]: row["reach"]
        for row in collect_dicts(estimates.estimate_domain_reach(*crowd))
    }
    assert reach == pytest.approx(
        {"1970-01": 150_000, "1970-02": 150_000, "all": 250_000}, rel=0.03
    )


def test_monthly_overlap(spark, data_dir):
    active_by_month = defaultdict(set)
    query = f"""SELECT {MONTH_SQL} AS month, unnest([from_person_id, person_id]) AS person
                    FROM emails LEFT JOIN email_recipients USING (email_id)"""
    for row in query_duckdb(data_dir, query):
        if None not in row.values():
            active_by_month[row["month"]].add(row["person"])
    expected = [
        (
            a,
            b,
            len(active_by_month[a] | active_by_month[b]),
            len(active_by_month[a] & active_by_month[b]),
        )
        for a in active_by_month
        for b in active_by_month
        if a < b
    ]
    assert collect_sorted_tuples(
        sketches.approx_monthly_overlap(spark, data_dir)
    ) == sorted(expected)


def test_monthly_overlap_at_high_cardinality(crowd):
    expected_counts = [
        pytest.approx(count, abs=0.03 * 250_000) for count in (250_000, 50_000)
    ]
    assert collect_sorted_tuples(estimates.estimate_monthly_overlap(*crowd)) == [
        ("1970-01", "1970-02", *expected_counts)
    ]


def test_body_length_quantiles(spark, data_dir):
    query = f"SELECT coalesce({MONTH_SQL}, 'undated'), list_sort(list(length(body))) FROM emails GROUP BY 1"
    lengths_by_month = dict(map(dict.values, query_duckdb(data_dir, query)))
    rows = collect_dicts(sketches.approx_body_length_quantiles(spark, data_dir))
    assert sorted(row["month"] for row in rows) == sorted(lengths_by_month)
    for row in rows:
        lengths = lengths_by_month[row["month"]]
        assert (row["n"], row["max_length"]) == (len(lengths), lengths[-1])
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            rank_errors = [
                abs(rank - quantile * row["n"])
                for rank, length in enumerate(lengths, 1)
                if length == row[column]
            ]
            assert min(rank_errors) <= 0.005 * row["n"] + 1


def assert_heavy_hitters(estimated_counts, exact_counts):
    total = exact_counts.total()
    assert {
        email for email, count in exact_counts.items() if count >= 0.005 * total
    } <= estimated_counts.keys()
    assert all(exact_counts[email] >= 0.004 * total for email in estimated_counts)
    assert all(
        abs(estimate - exact_counts[email]) <= 0.001 * total
        for email, estimate in estimated_counts.items()
    )


def test_heavy_hitter_addresses(spark, data_dir):
    exact_counts = Counter(
        filter(
            None,
            (
                canonicalize_address(row["address"])
                for row in read_table(data_dir, "address_mentions")
            ),
        )
    )
    assert_heavy_hitters(
        dict(collect_sorted_tuples(sketches.approx_heavy_addresses(spark, data_dir))),
        exact_counts,
    )


def test_heavy_hitter_addresses_with_long_tail(spark):
    mentions = spark.range(400_000).selectExpr(
        """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 1000 < 8 THEN 'Just.In'
                WHEN id BETWEEN 1000 AND 3350 THEN 'just.out' ELSE STRING(id) END AS address"""
    )
    estimated_counts = dict(
        collect_sorted_tuples(estimates.find_heavy_hitter_addresses(mentions))
    )
    assert estimated_counts.keys() == {"hot", "just.in"}
    assert_heavy_hitters(
        estimated_counts,
        Counter(row["address"].lower() for row in collect_dicts(mentions)),
    )


def test_heavy_hitters_exclude_null_addresses(spark):
    mentions = spark.range(4000, numPartitions=4).selectExpr(
        "IF(id < 2, 'a@x', NULL) AS address"
    )
    assert collect_sorted_tuples(estimates.find_heavy_hitter_addresses(mentions)) == [
        ("a@x", 2)
    ]


@pytest.mark.parametrize(
    "job",
    [
        sketches.approx_domain_reach,
        sketches.approx_monthly_overlap,
        sketches.approx_body_length_quantiles,
        sketches.approx_heavy_addresses,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
