"""Test that long-running loads commit incrementally and compact small files. All data is synthetic."""

import contextlib

import pytest

from mailframe import cli, loading
from mailframe.operators import chunks
from mailframe.sources import archive
from mailframe.sources.archive import Archive
from mailframe.sources.snapshots import Snapshot, TableWrite
from mailframe.sources.warehouse_keys import has_current_key_tables, read_latest_keys
from mailframe.streaming import ingest
from mailframe.streaming.replay import replay_batches
from tests import one_by_one
from tests.support import (
    make_raw_messages_df,
    collect_dicts,
    count_rows_read,
    collect_sorted_tuples,
)


def message(message_number: int, name_length: int) -> str:
    date_header = f"Date: 1 May {2020 + message_number % 2} 09:00:00 +0000"
    from_header = f"From: J{'o' * name_length} <p@a.example>"
    return f"Message-ID: <{message_number}@x>\n{date_header}\n{from_header}\nTo: q@d{name_length}.example\n\nhi"


def test_compaction_bounds_load_count_and_never_rewrites_full_loads(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(archive, "PILED_UP_LOADS", 3)
    monkeypatch.setattr(archive, "FULL_LOAD_ROWS", 10)
    snapshot, full_loads = Snapshot(spark, str(tmp_path)), set()
    for step in range(24):
        table_write = TableWrite(
            spark.range(step, step + 1, 1, 1), append=True, tracked=("id",)
        )
        snapshot = archive.compact_small_loads(
            snapshot.publish({"t": table_write}, step=step)
        )
        full_loads |= {
            load
            for load, summary in snapshot.summaries("t").items()
            if summary["rows"] >= 10
        }
        assert (
            full_loads <= set(snapshot.loads("t"))
            and len(snapshot.loads("t")) <= len(full_loads) + 4
        )
    latest = Snapshot.latest(spark, str(tmp_path))
    assert full_loads and collect_sorted_tuples(latest.read("t")) == [
        (step,) for step in range(24)
    ]
    assert latest.largest("t", "id") == latest.notes["step"] == 23


def test_cli_compacts_recent_loads(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(archive, "PILED_UP_LOADS", 2)
    snapshot = Snapshot(spark, str(tmp_path))
    for row_count in (100, 0, 2):
        snapshot = snapshot.publish(
            {"t": TableWrite(spark.range(row_count), append=True)}
        )
    cli.main(["compact", str(tmp_path), "--recent"])
    assert capsys.readouterr().out.split() == snapshot.locations("t")[1:]
    assert Snapshot.latest(spark, str(tmp_path)).read("t").count() == 102


def test_streaming_compaction_preserves_names_ids_and_keys(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(archive, "PILED_UP_LOADS", 3)
    # The sender's name gets longer with each message, before and after compaction. The last message reuses the first's ID.
    raw_df = make_raw_messages_df(
        spark, *(message(step % 3, step + 1) for step in range(4))
    )
    warehouse_dir = replay_batches(
        [raw_df.filter(f"ord IN ({ords})") for ords in ("1", "2", "3", "2, 4")],
        ingest.start_load,
        str(tmp_path),
    )
    one_by_one.ReferenceWarehouse().load(
        collect_dicts(raw_df.orderBy("ord"))
    ).assert_stored_as(Archive(spark, warehouse_dir).warehouse)
    latest = Snapshot.latest(spark, warehouse_dir)
    assert [
        len(latest.loads(name)) for name in ("persons", "emails", "streamed_ords")
    ] == [2, 2, 2]
    assert has_current_key_tables(latest) and not latest.notes["out_of_order"]
    assert not any("_keys/" in unused_dir for unused_dir in latest.unused_folders())


@pytest.mark.parametrize(
    ("chunk_rows", "stretch_rows", "sizes"),
    [
        (5, 1000, [80]),
        (5, 30, [30, 30, 20]),
        (2, 30, [30, 30, 20]),
        (1, 1, [10] * 8),
        (50, 1, [50, 30]),
    ],
)
def test_chunk_group_count_does_not_grow_with_chunk_count(
    spark, chunk_rows, stretch_rows, sizes
):
    chunk_groups = chunks.plan_chunk_groups(
        spark.range(80).selectExpr("id * id AS ord", "'hi' AS message"),
        chunk_rows,
        stretch_rows,
    )
    assert [sum(chunk.rows_read for chunk in group) for group in chunk_groups] == sizes


def test_interruption_discards_only_current_chunk_group_parsing(
    spark, tmp_path, monkeypatch
):
    raw_df = make_raw_messages_df(
        spark, *(message(step % 3, step + 1) for step in range(8))
    )
    original_parse = chunks.parsed_messages
    parsed_counts = []

    def count_and_parse(df):
        parsed_counts.append(df.count())
        return original_parse(df)

    def interrupt_second_chunk(_, report):
        if report.rows_read > 2:
            raise InterruptedError

    monkeypatch.setattr(chunks, "parsed_messages", count_and_parse)
    with contextlib.suppress(InterruptedError):
        loading.load_in_chunks(
            raw_df, str(tmp_path), 2, interrupt_second_chunk, stretch_rows=4
        )
    assert loading.load_in_chunks(
        raw_df, str(tmp_path), 2, stretch_rows=4
    ) == loading.LoadReport(8, 8, 3)
    assert parsed_counts == [4, 4, 2]
    one_by_one.ReferenceWarehouse().load(
        collect_dicts(raw_df.orderBy("ord"))
    ).assert_stored_as(Archive(spark, str(tmp_path)).warehouse)


def test_key_propagation_reads_only_routes_of_recurring_keys(spark, tmp_path):
    # Each message has a unique sender and domain, except the last, which duplicates the first.
    message_expr = (
        "printf('Message-ID: <%1$d@x>\\nFrom: p@d%1$d.example\\n\\nhi', id % 999)"
    )
    raw_df = spark.range(1000, numPartitions=1).selectExpr(
        "id AS ord", f"{message_expr} AS message"
    )
    loading.build_warehouse(raw_df.filter("ord < 500"), str(tmp_path))
    written_keys = read_latest_keys(Snapshot.latest(spark, str(tmp_path)))
    (chunk_group,) = chunks.plan_chunk_groups(raw_df, 500, 1000)
    export = chunks.ChunkedExport(raw_df, chunk_group, None)
    chunk_iter = iter(export)
    first_chunk = next(chunk_iter)
    assert (
        count_rows_read(spark, lambda: export.hand_on(first_chunk, written_keys))
        < 3 * 500 + 50
    )
    assert [table.count() for table in next(chunk_iter).known] == [1, 1, 1, 0]


def test_restart_recovers_keys_with_empty_duplicate_and_missing_id_rows(
    spark, tmp_path, as_if_large
):
    def interrupt_second_chunk(_, report):
        if report.rows_read > 2:
            raise InterruptedError

    message_without_id = "From: local\nTo: q@d1.example\n\nno id"
    raw_df = make_raw_messages_df(
        spark,
        message(1, 1),
        message_without_id,
        None,
        message(1, 2),
        "",
        message_without_id,
        message(1, 2),
    )
    with pytest.raises(InterruptedError):
        loading.load_in_chunks(raw_df, str(tmp_path), 2, interrupt_second_chunk)
    assert loading.load_in_chunks(raw_df, str(tmp_path), 3) == loading.LoadReport(
        7, 5, 2
    )
    one_by_one.ReferenceWarehouse().load(
        collect_dicts(raw_df.orderBy("ord"))
    ).assert_stored_as(Archive(spark, str(tmp_path)).warehouse)


def test_chunked_load_resumes_after_compacting_small_loads(
    spark, tmp_path, monkeypatch
):
    def interrupt_last_chunk(_, report):
        if report.rows_read == 5:
            raise InterruptedError

    monkeypatch.setattr(archive, "PILED_UP_LOADS", 3)
    raw_df = make_raw_messages_df(
        spark,
        *(
            message(step % 4, name_length)
            for step, name_length in enumerate([1, 2, 3, 5, 4])
        ),
    )
    with pytest.raises(InterruptedError):
        loading.load_in_chunks(raw_df, str(tmp_path), 1, interrupt_last_chunk)
    assert loading.load_in_chunks(raw_df, str(tmp_path), 1) == loading.LoadReport(
        5, 5, 4
    )
    one_by_one.ReferenceWarehouse().load(
        collect_dicts(raw_df.orderBy("ord"))
    ).assert_stored_as(Archive(spark, str(tmp_path)).warehouse)
    latest = Snapshot.latest(spark, str(tmp_path))
    assert has_current_key_tables(latest) and all(
        len(latest.loads(name)) <= 3 for name in archive.ID_COLUMN_BY_TABLE
    )
