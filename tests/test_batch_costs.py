"""Tests that incremental batches read only the rows they need, regardless of history size. All data is synthetic."""

import dataclasses
import functools
import math
import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, input_file_name

from mailframe import cli, loading
from mailframe.operators.joins import SkewedKeys, find_skewed_keys_by_column
from mailframe.schema import SCHEMAS, Warehouse
from mailframe.sources.archive import Archive, compact, write_warehouse
from mailframe.sources.keyed_tables import KeyedTable
from mailframe.sources.scratch import materialize
from mailframe.sources.snapshots import Snapshot, TableWrite
from mailframe.sources.warehouse_keys import KEY_TABLES, has_current_key_tables
from mailframe.streaming import activity, ingest, monitoring, names
from tests import one_by_one
from tests.support import (
    make_raw_messages_df,
    read_table,
    collect_dicts,
    count_rows_read,
    collect_sorted_tuples,
)

HISTORY_ROWS = 150_000


@pytest.fixture
def small_buckets(monkeypatch):
    """Configure the key tables so that even a small archive has many buckets, pages and compactions."""
    for name, table in KEY_TABLES.items():
        monkeypatch.setitem(
            KEY_TABLES,
            name,
            dataclasses.replace(table, compact_after=2, bucket_rows=20, page_rows=2),
        )


def measure_batch_rows_read(start_query, folder, batch_df) -> int:
    """Run a streaming job on one micro-batch and return the number of rows it read."""
    spark = batch_df.sparkSession
    input_dir = f"{folder}/inbox"
    batch_df.write.mode("append").parquet(input_dir)
    stream = spark.readStream.schema(batch_df.schema).parquet(input_dir)
    return count_rows_read(
        spark, lambda: start_query(stream, str(folder)).awaitTermination()
    )


def make_large_warehouse(spark) -> Warehouse:
    """Build a warehouse where email n has message ID <n@x>, with person n of domain n as sender and recipient."""
    column_exprs = {
        "message_id": "concat('<', id, '@x>')",
        "email": "concat('p@', id, '.example')",
        "domain": "concat(id, '.example')",
        "display_name": "'Pat'",
        "recipient_type": "'to'",
    }

    def build_column(field):
        sql_expr = column_exprs.get(
            field.name, "id" if field.name.endswith("_id") else "NULL"
        )
        return expr(sql_expr).cast(field.dataType).alias(field.name)

    return Warehouse(
        *(
            spark.range(1, HISTORY_ROWS + 1).select(*map(build_column, SCHEMAS[name]))
            for name in Warehouse._fields
        )
    )


def test_small_lookups_prune_pages_and_large_lookups_prune_buckets(spark, tmp_path):
    table = KeyedTable("t", ("id",), bucket_rows=5000, page_rows=100)
    snapshot = table.upsert(spark.range(80_000), Snapshot(spark, str(tmp_path)))
    assert len(list(tmp_path.glob("t/*/_bucket=*"))) == 16

    small_lookup = table.near(snapshot, spark.range(3).selectExpr("INT(id) AS id"))
    assert (
        count_rows_read(spark, small_lookup.collect) <= 3 * 100
        and len(small_lookup.inputFiles()) <= 3 * 3
    )
    assert {0, 1, 2} <= {row.id for row in small_lookup.collect()}

    bucket_keys = materialize(snapshot.read("t").filter("_bucket = 21").select("id"))
    large_lookup = table.near(snapshot, bucket_keys)
    assert count_rows_read(spark, large_lookup.collect) == bucket_keys.count() > 1000
    assert table.near(snapshot, spark.range(0)).isEmpty()


def test_lookup_across_all_buckets_reads_at_most_one_page_per_key(spark, tmp_path):
    table = KeyedTable("t", ("id",), bucket_rows=50_000, page_rows=100)
    snapshot = table.upsert(
        spark.range(400_000).selectExpr("id", "0 AS value"),
        Snapshot(spark, str(tmp_path)),
    )
    snapshot = table.upsert(spark.range(50).selectExpr("id", "1 AS value"), snapshot)
    lookup_keys = spark.range(-100, 500)
    assert (
        count_rows_read(spark, table.near(snapshot, lookup_keys).collect)
        <= 600 * 100 + 50
    )
    assert collect_sorted_tuples(table.current(snapshot, among=lookup_keys)) == [
        (key, int(key < 50)) for key in range(500)
    ]


def test_skewed_key_is_split_across_files(spark, tmp_path):
    table = KeyedTable("t", ("owner", "id"), bucket_rows=2000)
    skewed_df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS owner", "id"
    )
    stored_df = table.upsert(skewed_df, Snapshot(spark, str(tmp_path))).read("t")
    assert (
        max(
            row_count
            for _, row_count in collect_sorted_tuples(
                stored_df.groupBy(input_file_name()).count()
            )
        )
        < 4000
    )


def test_small_upserts_do_not_rewrite_large_load_and_deletes_persist(spark, tmp_path):
    rng = random.Random(3)
    table = KeyedTable("t", ("id",), compact_after=2, bucket_rows=100, page_rows=1)
    snapshot = table.upsert(
        spark.range(300).selectExpr("id", "-1L AS value"),
        Snapshot(spark, str(tmp_path)),
    )
    expected, (initial_load,) = dict.fromkeys(range(300), -1), snapshot.loads("t")
    for step in range(12):
        changes = [
            {"id": key, "value": step, "_removed": rng.random() < 0.4}
            for key in rng.sample(range(12), 3)
        ]
        snapshot = table.upsert(
            spark.createDataFrame(pa.Table.from_pylist(changes)), snapshot
        )
        expected |= {row["id"]: None if row["_removed"] else step for row in changes}
        assert snapshot.loads("t")[0] == initial_load and len(
            snapshot.loads("t")
        ) <= 3 + math.log2(step + 1)
    remaining_rows = [
        (key, value) for key, value in expected.items() if value is not None
    ]
    assert collect_sorted_tuples(table.current(snapshot)) == remaining_rows
    assert collect_sorted_tuples(table.current(snapshot, among=spark.range(20))) == [
        row for row in remaining_rows if row[0] < 20
    ]


def test_single_row_batch_reads_under_one_percent_of_stored_keys(spark, tmp_path):
    write_warehouse(make_large_warehouse(spark), str(tmp_path))
    new_message = "Message-ID: <new@x>\nFrom: Patricia <p@7.example>\nTo: p@90000.example, q@new.example\n\nhello"
    duplicate_message = "Message-ID: <120000@x>\nTo: p@120000.example, p@3.example\n\n"
    assert (
        measure_batch_rows_read(
            ingest.start_load,
            tmp_path,
            make_raw_messages_df(spark, "Message-ID: <1@x>\n\n"),
        )
        > 4 * HISTORY_ROWS
    )
    for position, message in enumerate([new_message, duplicate_message], 2):
        assert (
            measure_batch_rows_read(
                ingest.start_load,
                tmp_path,
                make_raw_messages_df(spark, message, first=position),
            )
            < 4 * HISTORY_ROWS / 100
        )

    archive = Archive(spark, str(tmp_path))
    new_id = HISTORY_ROWS + 1
    assert collect_sorted_tuples(
        archive.persons.filter("display_name IS DISTINCT FROM 'Pat'")
    ) == [
        (7, "Patricia", "p@7.example"),
        (new_id, None, "q@new.example"),
    ]
    assert collect_sorted_tuples(
        archive.email_recipients.filter(f"email_id IN (120000, {new_id})")
    ) == [
        (120_000, 3, 3, "to"),
        (120_000, 120_000, 120_000, "to"),
        (new_id, 90_000, 90_000, "to"),
        (new_id, new_id, new_id, "to"),
    ]
    assert [table.count() for table in archive.warehouse] == [
        new_id,
        new_id,
        new_id,
        HISTORY_ROWS + 3,
    ]


def make_bulk_messages(spark, start: int, end: int):
    """Build raw messages that all have the same sender and the same 40 recipients."""
    to_header = ", ".join(f"p{person}@d{person % 4}.example" for person in range(40))
    message_expr = f"concat('Message-ID: <', id, '@x>\\nFrom: s@d0.example\\nTo: {to_header}\\n\\nhi')"
    return spark.range(start, end, numPartitions=1).selectExpr(
        "id AS ord", f"{message_expr} AS message"
    )


def test_batch_scans_mentions_four_times(spark, tmp_path, as_if_large):
    measure_batch_rows_read(
        ingest.start_load, tmp_path, make_bulk_messages(spark, 0, 1)
    )
    mention_count = 300 * 41
    # Writing the new recipients to their key table takes one extra scan of about the same size.
    assert (
        measure_batch_rows_read(
            ingest.start_load, tmp_path, make_bulk_messages(spark, 1, 301)
        )
        < (4 + 1.5) * mention_count
    )
    assert [table.count() for table in Archive(spark, str(tmp_path)).warehouse] == [
        41,
        4,
        301,
        301 * 40,
    ]


def test_finds_skewed_keys_of_multiple_columns_in_one_scan(spark):
    columns = {
        "busy": "IF(id % 5 = 0, 'a', STRING(id))",
        "missing": "IF(id % 2 = 0, NULL, id)",
        "even": "id",
    }
    df = materialize(
        spark.range(3000).selectExpr(
            *(f"{sql_expr} AS {name}" for name, sql_expr in columns.items())
        )
    )
    skewed_keys = find_skewed_keys_by_column(df, *columns)
    assert (
        count_rows_read(spark, lambda: [keys.hashes for keys in skewed_keys.values()])
        == 3000
    )
    assert [keys.hashes for keys in skewed_keys.values()] == [
        SkewedKeys(df, name).hashes for name in columns
    ]
    assert [len(keys.hashes) for keys in skewed_keys.values()] == [1, 1, 0]
    assert find_skewed_keys_by_column(df.limit(0), *columns)["busy"].hashes == []


def test_batches_with_empty_duplicate_and_missing_id_messages_match_single_load(
    spark, tmp_path, as_if_large
):
    with_id = 'Message-ID: <1@x>\nFrom: local\nTo: Jo <p@a.example>, p@A.example, "Joanna/HOU/ECT@ECT" <p@a.example>\n\n'
    without_id = "From: q@b.example\nCc: Jay <p@a.example>, local\n\nno id"
    raw_df = make_raw_messages_df(
        spark, None, with_id, "", "no header", without_id, with_id, without_id, None
    )
    for batch_filter in ("ord <= 4", "ord > 4"):
        measure_batch_rows_read(
            ingest.start_load, tmp_path, raw_df.filter(batch_filter)
        )
    one_by_one.ReferenceWarehouse().load(
        collect_dicts(raw_df.orderBy("ord"))
    ).assert_stored_as(Archive(spark, str(tmp_path)).warehouse)


def test_doubling_chunk_count_on_unsorted_input_barely_increases_rows_read(
    spark, tmp_path
):
    # One message ID and one sender appear in every chunk. Other keys appear in one or two, regardless of chunk size.
    template = (
        "Message-ID: <%d@x>\\nFrom: Jo%s <p%d@a.example>\\nTo: q@d%d.example\\n\\nhi"
    )
    template_args = "IF(id % 20 = 0, 0, id % 9000), repeat('o', id % 11), IF(id % 3 = 0, 0, id % 6000), id % 7000"
    raw_df = materialize(
        spark.range(12_000)
        .repartition(8)
        .selectExpr("id AS ord", f"printf('{template}', {template_args}) message")
    )
    large_chunk_reads, small_chunk_reads = (
        count_rows_read(
            spark,
            functools.partial(
                loading.load_in_chunks,
                raw_df,
                str(tmp_path / str(chunk_size)),
                chunk_size,
            ),
        )
        for chunk_size in (3000, 1500)
    )
    assert small_chunk_reads < 1.1 * large_chunk_reads
    one_by_one.ReferenceWarehouse().load(
        collect_dicts(raw_df.orderBy("ord"))
    ).assert_stored_as(Archive(spark, f"{tmp_path}/1500").warehouse)


def test_keys_carry_over_across_chunks_without_messages(spark, tmp_path):
    messages = [
        None,
        "Message-ID: <1@x>\nTo: p@a.example\n\n",
        "",
        "Message-ID: <1@x>\nTo: Pat <p@a.example>\n\n",
    ]
    raw_df = make_raw_messages_df(spark, *messages)
    assert loading.load_in_chunks(raw_df, str(tmp_path), 1) == loading.LoadReport(
        4, 2, 1
    )
    one_by_one.ReferenceWarehouse().load(
        collect_dicts(raw_df.orderBy("ord"))
    ).assert_stored_as(Archive(spark, str(tmp_path)).warehouse)


def test_chunked_load_with_many_buckets_and_compactions_matches_single_load(
    spark, awkward_dir, tmp_path, small_buckets
):
    loading.load_in_chunks(Archive(spark, awkward_dir).raw_messages, str(tmp_path), 30)
    expected = one_by_one.ReferenceWarehouse().load(
        read_table(awkward_dir, "raw_messages")
    )
    archive = Archive(spark, str(tmp_path))
    expected.assert_stored_as(archive.warehouse)
    for name, table in KEY_TABLES.items():
        keys = table.read(spark, str(tmp_path))
        assert collect_sorted_tuples(keys) == collect_sorted_tuples(
            archive.read(name).select(keys.columns)
        )


def test_merge_using_key_tables_matches_full_scan_merge(
    spark, awkward_dir, tmp_path, small_buckets, as_if_large
):
    source = Archive(spark, awkward_dir)
    folder = str(tmp_path)
    source.branch(folder)
    cli.main(["add-keys", folder])
    loading.merge_batch(source.raw_messages, folder)
    expected = one_by_one.read_reference_warehouse(awkward_dir).load(
        read_table(awkward_dir, "raw_messages")
    )
    expected.assert_stored_as(Archive(spark, folder).warehouse)
    compact(spark, folder)
    assert has_current_key_tables(Snapshot.latest(spark, folder))


def test_key_tables_are_stale_after_external_write_and_unused_after_overwrite(
    spark, tmp_path
):
    folder = str(tmp_path)
    template = "Message-ID: <1@x>\nFrom: p@a.example\n{}\n"
    loading.load_in_chunks(make_raw_messages_df(spark, template.format("")), folder)
    recipient_df = spark.createDataFrame([(1, 1, 1, "to")], SCHEMAS["email_recipients"])
    assert not has_current_key_tables(
        Snapshot.latest(spark, folder).publish(
            {"email_recipients": TableWrite(recipient_df, append=True)}
        )
    )
    loading.merge_batch(
        make_raw_messages_df(spark, template.format("To: p@a.example\n")), folder
    )
    assert Archive(spark, folder).email_recipients.count() == 1

    write_warehouse(Archive(spark, folder).warehouse, folder)
    assert set(map(str, tmp_path.glob("*_keys/load=*"))) < set(
        Snapshot.latest(spark, folder).unused_folders()
    )


def test_replies_match_originals_in_either_order_without_full_scan(spark, tmp_path):
    def make_emails(start, end, parent_expr):
        return spark.range(start, end).selectExpr(
            "id AS email_id",
            "concat('<', id, '>') AS message_id",
            "timestamp_seconds(0) AS sent_utc",
            f"concat('<', {parent_expr}, '>') AS in_reply_to",
        )

    measure_batch_rows_read(
        activity.start_reply_matches,
        tmp_path,
        make_emails(0, HISTORY_ROWS, f"id + {HISTORY_ROWS}"),
    )
    assert (
        measure_batch_rows_read(
            activity.start_reply_matches,
            tmp_path,
            make_emails(HISTORY_ROWS + 5, HISTORY_ROWS + 6, 77),
        )
        < HISTORY_ROWS / 50
    )
    matches = Snapshot.latest(spark, str(tmp_path)).read(activity.MATCHES_TABLE)
    assert collect_sorted_tuples(matches) == [
        (5, HISTORY_ROWS + 5, 0),
        (HISTORY_ROWS + 5, 77, 0),
    ]


def test_new_email_extends_session_without_full_scan(spark, tmp_path):
    emails = spark.range(HISTORY_ROWS).selectExpr(
        "id AS from_person_id", "timestamp_seconds(id) AS sent_utc"
    )
    measure_batch_rows_read(activity.start_sender_sessions, tmp_path, emails)
    assert (
        measure_batch_rows_read(
            activity.start_sender_sessions,
            tmp_path,
            emails.filter("from_person_id = 9"),
        )
        < HISTORY_ROWS / 50
    )
    assert collect_sorted_tuples(
        activity.SESSIONS_TABLE.read(spark, str(tmp_path))
        .filter("n_emails > 1")
        .select("person_id")
    ) == [(9,)]


def test_new_mention_updates_best_name_without_full_scan(spark, tmp_path):
    initial_mentions = spark.range(HISTORY_ROWS).selectExpr(
        "id AS seq", "concat(id, '@a.example') AS address", "'Jo' AS raw_name"
    )
    measure_batch_rows_read(names.start_best_names, tmp_path, initial_mentions)
    new_mention = spark.sql(
        f"SELECT {HISTORY_ROWS}L AS seq, '9@a.example' AS address, 'Joanna' AS raw_name"
    )
    assert (
        measure_batch_rows_read(names.start_best_names, tmp_path, new_mention)
        < HISTORY_ROWS / 50
    )
    updated_names = names.BEST_NAMES_TABLE.read(spark, str(tmp_path)).filter(
        "n_changes > 1"
    )
    assert collect_sorted_tuples(updated_names) == [("9@a.example", "Joanna", 2, 2)]


def test_new_email_updates_sender_ranking_without_full_scan(spark, tmp_path):
    make_large_warehouse(spark).persons.withColumn(
        "display_name", col("email")
    ).write.option("parquet.page.row.count.limit", 1000).parquet(
        str(tmp_path / "persons")
    )
    start_query = functools.partial(
        monitoring.start_top_senders,
        persons=spark.read.parquet(str(tmp_path / "persons")),
        k=1,
    )
    emails = spark.range(1, HISTORY_ROWS).toDF("from_person_id")
    measure_batch_rows_read(start_query, tmp_path, emails)
    assert (
        measure_batch_rows_read(
            start_query, tmp_path, emails.filter("from_person_id = 9")
        )
        < HISTORY_ROWS / 50
    )
    assert collect_sorted_tuples(
        Snapshot.latest(spark, str(tmp_path)).read(monitoring.RANKING_TABLE)
    ) == [(1, "p@9.example", 2)]


def test_deduplication_keeps_state_in_rocksdb_and_does_not_scan_history(
    spark, tmp_path
):
    raw_df = spark.range(5000).selectExpr(
        "id AS ord", "concat('Message-ID: <', id, '>\\n\\n') AS message"
    )
    measure_batch_rows_read(ingest.start_first_copies, tmp_path, raw_df)
    assert (
        measure_batch_rows_read(
            ingest.start_first_copies, tmp_path, raw_df.filter("ord = 9")
        )
        < 10
    )
    assert (
        "RocksDBStateStoreProvider" in Path(tmp_path, "_progress/offsets/1").read_text()
    )
    assert collect_sorted_tuples(
        ingest.FIRST_COPIES_TABLE.read(spark, str(tmp_path))
        .filter("copies = 2")
        .select("first_ord")
    ) == [(9,)]
