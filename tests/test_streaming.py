"""Tests that streaming jobs recover from a crash before or after a commit and are independent of batch boundaries."""

import functools
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from mailframe.sources.archive import Archive
from mailframe.sources.keyed_tables import KeyedTable
from mailframe.sources.snapshots import Snapshot
from mailframe.streaming import activity, ingest, monitoring, names
from mailframe.streaming.delivery import OUT_OF_ORDER_TABLE
from mailframe.streaming.replay import replay_batches, split_into_batches
from tests import one_by_one
from tests.support import assert_rows_equal, read_table, collect_sorted_tuples


def make_sent_times_df(spark, *epoch_seconds):
    df = spark.createDataFrame([(second,) for second in epoch_seconds], "second long")
    return df.selectExpr(
        "1L AS from_person_id", "timestamp_seconds(second) AS sent_utc"
    )


def with_injected_crash(start_query, monkeypatch, after_commit):
    """Wrap `start_query` so that the query crashes at its second commit and is then restarted."""
    original_commit, crashes = Snapshot.commit, []

    def fail_second_commit(snapshot):
        if snapshot.version != 2 or crashes:
            return original_commit(snapshot)
        crashes.append(original_commit(snapshot) if after_commit else snapshot)
        raise OSError("a failure made up for the test")

    def run_with_restart(stream_df, output_dir):
        if Snapshot.latest(stream_df.sparkSession, output_dir).version == 1:
            with pytest.raises(StreamingQueryException, match="made up"):
                start_query(stream_df, output_dir).awaitTermination()
        return start_query(stream_df, output_dir)

    monkeypatch.setattr(Snapshot, "commit", fail_second_commit)
    return run_with_restart


@pytest.mark.parametrize("after_commit", [False, True])
def test_daily_volume_counts_replayed_batch_exactly_once(
    spark, monkeypatch, after_commit
):
    batches = [
        make_sent_times_df(spark, 5, 2**31),
        make_sent_times_df(spark, 6, -1),
        make_sent_times_df(spark, 7),
    ]
    output_dir = replay_batches(
        batches,
        with_injected_crash(monitoring.start_daily_volume, monkeypatch, after_commit),
    )
    daily_counts = [
        (str(day), n)
        for day, n in collect_sorted_tuples(
            monitoring.DAILY_VOLUME_TABLE.read(spark, output_dir)
        )
    ]
    assert daily_counts == [("1969-12-31", 1), ("1970-01-01", 3), ("2038-01-19", 1)]


@pytest.mark.parametrize("after_commit", [False, True])
def test_late_emails_merge_and_extend_sessions_exactly_once(
    spark, monkeypatch, after_commit
):
    batches = [
        make_sent_times_df(spark, 0, 3600, 9000, 10_801),
        make_sent_times_df(spark, 1800, 1800),
        make_sent_times_df(spark, -1800),
    ]
    output_dir = replay_batches(
        batches,
        with_injected_crash(activity.start_sender_sessions, monkeypatch, after_commit),
    )
    sessions_df = activity.SESSIONS_TABLE.read(spark, output_dir)
    actual = collect_sorted_tuples(
        sessions_df.selectExpr(
            "unix_seconds(session_start)", "unix_seconds(session_end)", "n_emails"
        )
    )
    assert actual == [(-1800, 3600, 5), (9000, 9000, 1), (10_801, 10_801, 1)]


def test_streaming_load_matches_batch_load_after_crash_and_redelivery(
    spark, awkward_dir, monkeypatch
):
    first_df, second_df, third_df = split_into_batches(
        Archive(spark, awkward_dir).raw_messages, col("ord")
    )
    job = with_injected_crash(ingest.start_load, monkeypatch, after_commit=True)
    output_dir = replay_batches(
        [first_df, second_df, first_df, second_df.union(third_df)], job
    )
    expected = one_by_one.ReferenceWarehouse().load(
        read_table(awkward_dir, "raw_messages")
    )
    expected.assert_stored_as(Archive(spark, output_dir).warehouse)


def test_best_names_matches_reference_with_small_blocks_and_overlapping_batches(
    spark, awkward_dir
):
    first_df, second_df = split_into_batches(
        Archive(spark, awkward_dir).address_mentions, col("seq"), 2
    )
    output_dir = replay_batches(
        [first_df, first_df.union(second_df), second_df],
        functools.partial(names.start_best_names, block_size=4),
    )
    assert_rows_equal(
        names.BEST_NAMES_TABLE.read(spark, output_dir),
        one_by_one.build_name_histories(one_by_one.mentions(awkward_dir)),
    )


def test_running_query_ingests_new_files_from_input_dir(spark, tmp_path):
    input_dir = tmp_path / "watched"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    query = ingest.start_csv_landing(
        spark, str(input_dir), output_dir, header=False, interval="100 milliseconds"
    )
    try:
        for filename, content in [
            ("empty.csv", ""),
            ("b [1] {x} 5%.csv", "1,one\n2,\n3,three"),
            ("a.csv", "1|one"),
        ]:
            (tmp_path / filename).write_text(content)
            (tmp_path / filename).rename(input_dir / filename)
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(ingest.read_landing(spark, output_dir)) == [
        ("a.csv", 1, "one"),
        ("b [1] {x} 5%.csv", 1, "one"),
        ("b [1] {x} 5%.csv", 3, "three"),
    ]


def test_keyed_table_preserves_upserts_and_deletes_across_compaction(spark, tmp_path):
    table, snapshot, expected = (
        KeyedTable("t", ("key",), compact_after=3),
        Snapshot(spark, str(tmp_path)),
        {},
    )
    for step in range(8):
        key, is_delete = step * 3 % 4, step in (4, 5)
        changes_df = spark.sql(
            "SELECT ? AS key, ? AS value, ? AS _removed", [key, step, is_delete]
        )
        snapshot = table.upsert(changes_df, snapshot).commit()
        expected = {
            other_key: value
            for other_key, value in expected.items()
            if other_key != key
        } | ({} if is_delete else {key: step})
        assert dict(collect_sorted_tuples(table.read(spark, str(tmp_path)))) == expected
        assert len(snapshot.loads("t")) <= 3


def test_file_with_old_mtime_added_after_restart_is_ingested_exactly_once(
    spark, tmp_path
):
    input_dir = tmp_path / "watched"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    for filename, file_times in [
        ("a.csv", None),
        ("b.csv", (10**9, 10**9)),
        ("c.csv", None),
    ]:
        (input_dir / filename).write_text("1,text")
        os.utime(input_dir / filename, file_times)
        ingest.start_csv_landing(
            spark, str(input_dir), output_dir, header=False
        ).awaitTermination()
    assert [
        row[0] for row in collect_sorted_tuples(ingest.read_landing(spark, output_dir))
    ] == ["a.csv", "b.csv", "c.csv"]


def test_unseen_rows_below_high_water_mark_are_quarantined_once_and_counted(spark):
    def make_raw_messages_df(*ords):
        return (
            spark.range(9, numPartitions=1)
            .filter(col("id").isin(*ords))
            .selectExpr("id AS ord", "hex(id) message")
        )

    snapshot = Snapshot.latest(
        spark,
        replay_batches(
            [
                make_raw_messages_df(1, 5),
                make_raw_messages_df(1, 3),
                make_raw_messages_df(3, 4),
            ],
            ingest.start_load,
        ),
    )
    assert (
        collect_sorted_tuples(snapshot.read(OUT_OF_ORDER_TABLE)) == [(3, "3"), (4, "4")]
        and snapshot.notes[OUT_OF_ORDER_TABLE] == 2
    )


def test_small_key_set_filters_keyed_table_before_shuffle(spark, tmp_path):
    table = KeyedTable("t", ("id",))
    snapshot = table.upsert(spark.range(10_000), Snapshot(spark, str(tmp_path)))
    filtered_df = table.current(snapshot, among=spark.range(1))
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "Exchange hashpartitioning" not in plan.partition("BroadcastHashJoin")[2]
        and "BroadcastHashJoin" in plan
    )
    assert collect_sorted_tuples(filtered_df) == [(0,)]
