"""Tests for the inverted word index against a pure-Python reference, using synthetic emails."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import lit, xxhash64

from mailframe.analytics import word_index
from mailframe.analytics.word_index import FIELDS, POSTINGS_TABLE
from mailframe.plans import searches
from mailframe.sources.scratch import materialize
from mailframe.sources.snapshots import Snapshot
from mailframe.streaming import ingest
from mailframe.streaming.replay import replay_batches, split_into_batches
from tests.support import (
    max_task_shuffle_write_rows,
    max_task_shuffle_read_rows,
    count_rows_read,
    collect_task_metrics,
    collect_sorted_tuples,
)

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "the",
    "İz",
    "ΟΔΟΣ",
    "x9",
    "٣",
    "²",
    "_",
    "-",
    "🙂",
    "́",
    "𐐀",
    *" " * 8,
    "\r\n",
]


def reference_tokenize(text):
    return (
        "".join(
            char if char.isalpha() or char.isdecimal() else " " for char in text or ""
        )
        .lower()
        .split()
    )


def expected_postings(emails):
    postings = defaultdict(lambda: ([], []))
    for email in emails:
        for field_idx, field in enumerate(FIELDS):
            for position, word in enumerate(reference_tokenize(email[field]), 1):
                postings[word, email["email_id"]][field_idx].append(position)
    return sorted((*key, *positions) for key, positions in postings.items())


@pytest.fixture(scope="module")
def emails():
    rng = random.Random(2)
    texts = [
        [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(size)))
            for size in (6, 60)
        ]
        for _ in range(400)
    ]
    texts += [
        (None, None),
        ("", "..."),
        ("see the", "a b"),
        ("see the", "a b"),
        ("a a a", "the a " * 100_000 + "end"),
    ]
    return [
        {"email_id": (i - 9) << 33, **dict(zip(FIELDS, field_values))}
        for i, field_values in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def frame(spark, emails):
    return materialize(spark.createDataFrame(pa.Table.from_pylist(emails)))


@pytest.fixture(scope="module")
def index(frame, tmp_path_factory):
    return word_index.add_to_index(frame, str(tmp_path_factory.mktemp("index")))


def test_index_contains_every_word_occurrence(index, emails):
    assert collect_sorted_tuples(POSTINGS_TABLE.current(index)) == expected_postings(
        emails
    )


@pytest.mark.parametrize(
    "phrase", ["THE", "the, a", "a a", "a b a", "İZ", "οδος x9", "a end", "the absent"]
)
def test_find_phrase_matches_within_single_field(index, emails, phrase):
    phrase_tokens = reference_tokenize(phrase)

    def find_start_positions(tokens):
        return [
            i + 1
            for i in range(len(tokens))
            if tokens[i : i + len(phrase_tokens)] == phrase_tokens
        ]

    positions_per_email = (
        (
            email["email_id"],
            *(
                find_start_positions(reference_tokenize(email[field]))
                for field in FIELDS
            ),
        )
        for email in emails
    )
    assert collect_sorted_tuples(word_index.find_phrase(index, phrase)) == [
        row for row in positions_per_email if any(row[1:])
    ]


def test_find_phrase_rejects_phrase_without_words(index):
    with pytest.raises(ValueError):
        word_index.find_phrase(index, "...")


def test_indexing_handles_overlapping_duplicate_and_empty_batches(
    spark, frame, emails, tmp_path, as_if_large
):
    subset_df = frame.filter("email_id % 3 != 0")
    for batch_df in (
        frame.limit(0),
        subset_df.union(subset_df).union(subset_df.withColumn("email_id", lit(None))),
        frame,
        subset_df,
    ):
        index = word_index.add_to_index(batch_df, str(tmp_path))
    assert collect_sorted_tuples(POSTINGS_TABLE.current(index)) == expected_postings(
        emails
    )


def test_streaming_job_updates_index_incrementally(spark, frame, emails):
    output_dir = replay_batches(
        split_into_batches(frame, xxhash64("email_id"), 2), ingest.start_indexing
    )
    assert collect_sorted_tuples(
        POSTINGS_TABLE.current(Snapshot.latest(spark, output_dir))
    ) == expected_postings(emails)


def test_phrase_search_reads_small_fraction_of_index_and_no_emails(spark, tmp_path):
    emails_df = spark.range(60_000).selectExpr(
        "id AS email_id", "'' AS subject", "concat_ws(' ', 'no', id, id + 1) AS body"
    )
    word_index.add_to_index(emails_df, str(tmp_path))
    matches = []
    rows_read = count_rows_read(
        spark,
        lambda: matches.extend(
            collect_sorted_tuples(searches.phrase_search(spark, str(tmp_path), "70 71"))
        ),
    )
    assert matches == [(70, 0, 1)] and rows_read < 3 * 60_000 / 10


def test_indexing_uses_more_sort_tasks_when_input_per_core_is_large(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    body_expr = "CAST(sequence(id, id + 99) AS STRING) AS body"
    emails_df = spark.range(10_000).selectExpr(
        "id AS email_id", "'' AS subject", body_expr
    )
    assert (
        max_task_shuffle_read_rows(
            spark, lambda: word_index.add_to_index(emails_df, str(tmp_path))
        )
        < 800_000
    )
    assert POSTINGS_TABLE.read(spark, str(tmp_path)).count() == 1_000_000


def test_search_of_unindexed_emails_distributes_long_position_lists_across_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(word_index, "_SORT_BYTES", 1 << 17, raising=False)
    text_exprs = "'Price cap' AS subject", "repeat('price cap ', 400) AS body"
    emails_df = spark.range(300, numPartitions=4).selectExpr(
        "id AS email_id", *text_exprs
    )
    emails_df.write.parquet(str(tmp_path / "emails.parquet"))
    matches = []

    def run_search():
        matches.extend(
            collect_sorted_tuples(
                searches.phrase_search(spark, str(tmp_path), "price cap")
            )
        )

    records_written = [
        task["Task Metrics"]["Output Metrics"]["Records Written"]
        for task in collect_task_metrics(spark, run_search)
    ]
    # A single task may write all 300 IDs, but the 600 postings must be split across tasks.
    assert (
        matches == [(email_id, 1, 400) for email_id in range(300)]
        and max(records_written) <= 300
    )


def test_highly_compressed_postings_are_shuffled_by_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    monkeypatch.setattr(word_index, "_SORT_BYTES", 16 << 20)
    text_exprs = "'' AS subject", "CAST(sequence(1, 100) AS STRING) AS body"
    emails_df = spark.range(5_000, numPartitions=1).selectExpr(
        "id AS email_id", *text_exprs
    )
    emails_df.write.parquet(str(tmp_path / "emails.parquet"))
    matches = []
    original_max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")

    def run_search():
        matches.extend(
            collect_sorted_tuples(searches.phrase_search(spark, str(tmp_path), "70 71"))
        )

    # A bucket holds about a fifth of the 500,000 postings; the limit is higher because tasks read whole row groups.
    assert max_task_shuffle_write_rows(spark, run_search) <= 200_000
    assert matches == [(email_id, 0, 1) for email_id in range(5_000)]
    assert (
        spark.conf.get("spark.sql.files.maxPartitionBytes")
        == original_max_partition_bytes
    )
