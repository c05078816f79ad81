"""Test that exact deduplication matches grouping by text, regardless of fingerprint collisions and partitioning."""

import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, count_if, spark_partition_id, substring

from mailframe.llm import exact_dedup
from mailframe.sources.scratch import materialize
from tests.llm.corpus import make_docs_df, get_shuffled_columns
from tests.support import assert_rows_equal, settings, collect_sorted_tuples


def expected_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        groups[re.sub("[ \t-\r]+", " ", text or "")].append((doc_id, text))
    return [
        {
            "doc_id": doc_id,
            "text": text,
            "keep_id": group[0][0],
            "group_size": len(group),
            "kept": index == 0,
        }
        for group in groups.values()
        for index, (doc_id, text) in enumerate(group)
    ]


@pytest.mark.parametrize("false_suspect_rate", [0.001, 1])
def test_groups_edge_cases_by_bytes_despite_fingerprint_collisions(
    odd_docs, odd_rows, false_suspect_rate
):
    groups_df = exact_dedup.find_duplicate_groups(odd_docs, false_suspect_rate)
    assert_rows_equal(
        groups_df.drop("text_sha256"), expected_duplicate_groups(odd_rows)
    )


def test_drop_duplicates_keeps_one_unchanged_row_per_text(odd_docs, odd_rows):
    deduped_df = exact_dedup.drop_exact_duplicates(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [row for row in expected_duplicate_groups(odd_rows) if row["kept"]],
    )


def test_normalizes_only_ascii_whitespace_runs(spark):
    texts = ["a b", "a\t\r\n b", "a\nb", "a  b", " a b", "\na b", "a\xa0b", "A b", "ab"]
    groups_df = exact_dedup.find_duplicate_groups(
        make_docs_df(spark, list(enumerate(texts)))
    )
    assert [
        keep_id
        for _, keep_id in collect_sorted_tuples(groups_df.select("doc_id", "keep_id"))
    ] == [0, 0, 0, 0, 4, 4, 6, 7, 8]


@pytest.fixture(scope="module")
def a_third_alike(spark):
    return materialize(
        spark.range(0, 60_000, 1, 6).selectExpr(
            "id AS doc_id", "IF(id % 3 = 0, 'hot', hex(id)) AS text"
        )
    )


def test_candidates_include_all_duplicates_and_few_false_positives(a_third_alike):
    candidates_df = exact_dedup.mark_duplicate_candidates(a_third_alike).filter(
        "suspect"
    )
    n_duplicates, n_false_positives = candidates_df.select(
        count_if(col("evened") == "hot"), count_if(col("evened") != "hot")
    ).first()
    assert n_duplicates == 20_000 and n_false_positives < 80


def test_hot_key_is_spread_across_partitions(spark, a_third_alike, as_if_large):
    with settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        groups_df = exact_dedup.find_duplicate_groups(a_third_alike).withColumn(
            "task", spark_partition_id()
        )
        partition_counts = collect_sorted_tuples(
            groups_df.filter("keep_id = 0 AND group_size = 20000")
            .groupBy("task")
            .count()
        )
    assert (
        sum(n for _, n in partition_counts) == 20_000
        and max(n for _, n in partition_counts) < 7000
    )


def test_no_false_negatives_when_second_scan_is_partitioned_differently(
    spark, a_third_alike
):
    marked_df = exact_dedup.mark_duplicate_candidates(a_third_alike)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        assert marked_df.filter("suspect AND evened = 'hot'").count() == 20_000


def test_hash_collisions_do_not_merge_distinct_texts(odd_docs, odd_rows, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_digest", lambda column: substring(column, 1, 1))
    assert_rows_equal(
        exact_dedup.find_duplicate_groups(odd_docs).drop("text_sha256"),
        expected_duplicate_groups(odd_rows),
    )


def test_candidate_texts_are_shuffled_once(
    a_third_alike, as_if_large, monkeypatch, capsys
):
    captured_dfs = []
    monkeypatch.setattr(
        exact_dedup,
        "materialize",
        lambda df: captured_dfs.append(df) or materialize(df),
    )
    captured_dfs.append(exact_dedup.find_duplicate_groups(a_third_alike))
    assert (
        sum(
            bool({"text", "evened"} & columns)
            for df in captured_dfs
            for columns in get_shuffled_columns(df, capsys)
        )
        == 1
    )


def test_messages_per_partition_equal_sqrt_of_owner_count(a_third_alike, monkeypatch):
    discarded_dfs = []
    monkeypatch.setattr(exact_dedup, "_OWNER_FINGERPRINTS", 60_000 // 100)
    monkeypatch.setattr(exact_dedup, "discard", discarded_dfs.append)
    assert (
        20_000
        <= exact_dedup.mark_duplicate_candidates(a_third_alike)
        .filter("suspect")
        .count()
        < 20_080
    )
    assert {
        count
        for _, count in collect_sorted_tuples(
            discarded_dfs[0].groupBy("sender").count()
        )
    } == {10}
