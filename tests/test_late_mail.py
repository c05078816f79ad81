"""Tests for late, out-of-order messages in streaming ingestion. All messages are synthetic."""

import functools
import json
import random

import pyarrow as pa
import pytest

from mailframe import cli
from mailframe.loading import LoadReport
from mailframe.sources import archive
from mailframe.sources.archive import Archive
from mailframe.sources.keyed_tables import (
    MAX_FILTER_RANGES,
    compute_covering_ranges,
    build_range_filter,
)
from mailframe.sources.scratch import materialize
from mailframe.sources.snapshots import Snapshot, TableWrite
from mailframe.sources.warehouse_keys import has_current_key_tables
from mailframe.streaming import ingest
from mailframe.streaming.delivery import OUT_OF_ORDER_TABLE, enforce_ordering
from tests import one_by_one
from tests.support import count_rows_read, collect_sorted_tuples


def mail(*ords: int) -> list[dict]:
    """Build one raw message row per ordinal. Ordinals that are equal modulo 3 share a message ID.

    All display names have the same length, so the retained name shows which row was loaded first.
    """
    template = "Message-ID: <{}@x>\nFrom: Jo{} <p@a.example>\nTo: q@d{}.example\n\nhi"
    return [
        {
            "ord": ordinal,
            "message": template.format(ordinal % 3, chr(ord("a") + ordinal), ordinal),
        }
        for ordinal in ords
    ]


def ingest_batch(spark, archive_dir, rows: list[dict], **options) -> None:
    batch_df = spark.createDataFrame(pa.Table.from_pylist(rows))
    batch_df.write.mode("append").parquet(f"{archive_dir}/inbox")
    stream_df = spark.readStream.schema(batch_df.schema).parquet(f"{archive_dir}/inbox")
    ingest.start_load(stream_df, str(archive_dir), **options).awaitTermination()


def test_catch_up_loads_late_rows_exactly_once_after_failed_commit(
    spark, tmp_path, monkeypatch, capsys
):
    def fail_commit(_):
        raise OSError("a failure made up for the test")

    archive_dir = str(tmp_path)
    assert ingest.catch_up(spark, archive_dir) == LoadReport()
    ingest_batch(spark, archive_dir, mail(4))
    ingest_batch(spark, archive_dir, mail(2, 1, 2, 4))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Snapshot, "commit", fail_commit)
        ingest.catch_up(spark, archive_dir)
    cli.main(["catch-up", archive_dir])
    assert LoadReport(**json.loads(capsys.readouterr().out)) == LoadReport(2, 2, 1)

    ingest_batch(spark, archive_dir, mail(1, 6))
    assert ingest.catch_up(spark, archive_dir) == LoadReport()
    snapshot = Snapshot.latest(spark, archive_dir)
    assert (
        has_current_key_tables(snapshot) and snapshot.read(OUT_OF_ORDER_TABLE).isEmpty()
    )
    one_by_one.ReferenceWarehouse().load(mail(4)).load(mail(1, 2)).load(
        mail(6)
    ).assert_stored_as(Archive(spark, archive_dir).warehouse)


def test_late_rows_can_be_loaded_on_arrival(spark, tmp_path):
    ingest_batch(spark, tmp_path, mail(4), take_late=True)
    ingest_batch(spark, tmp_path, mail(6, 2, 1, 2, 4), take_late=True)
    one_by_one.ReferenceWarehouse().load(mail(4)).load(mail(1, 2, 6)).assert_stored_as(
        Archive(spark, str(tmp_path)).warehouse
    )
    metadata = Snapshot.latest(spark, str(tmp_path)).notes
    assert metadata[OUT_OF_ORDER_TABLE] == 0 and metadata["last_load"]["rows_read"] == 3


def test_late_row_lookup_across_long_history_reads_only_matching_pages(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(archive, "PILED_UP_LOADS", 2)
    process_batch, snapshot = enforce_ordering(
        lambda _, previous: previous.stage({}), "ord"
    ), Snapshot(spark, str(tmp_path))
    for start in (0, 400_000):
        even_ords_df = spark.range(start, start + 400_000, 2).toDF("ord").repartition(4)
        snapshot = archive.compact_small_loads(
            process_batch(even_ords_df, snapshot).commit()
        )
    assert len(snapshot.loads("streamed_ords")) == 1

    batch_df = materialize(
        spark.createDataFrame(pa.table({"ord": [2, 3, 400_001, 799_990]}))
    )
    assert (
        count_rows_read(spark, lambda: process_batch(batch_df, snapshot).commit())
        < 400_000 / 50
    )
    assert collect_sorted_tuples(
        Snapshot.latest(spark, str(tmp_path)).read(OUT_OF_ORDER_TABLE)
    ) == [(3,), (400_001,)]


def test_deduplicates_against_ordinals_stored_without_max_statistic(spark, tmp_path):
    make_range = functools.partial(spark.range, numPartitions=1)
    writes = {"streamed_ords": TableWrite(make_range(0, 5, 2).toDF("ord"), append=True)}
    snapshot = Snapshot(spark, str(tmp_path)).publish(writes, last_streamed_ord=4)
    staged = enforce_ordering(lambda _, previous: previous.stage({}), "ord")(
        make_range(6).toDF("ord"), snapshot
    )
    assert collect_sorted_tuples(staged.read(OUT_OF_ORDER_TABLE)) == [(1,), (3,)]


@pytest.mark.parametrize(
    "values",
    [
        [7],
        [-(2**63), -1, 1, 2**63 - 1],
        random.Random(5).sample(range(-(10**12), 10**12), 3000),
    ],
)
def test_bounded_number_of_ranges_covers_all_values(spark, values):
    df = spark.createDataFrame(pa.table({"at": values}))
    ranges = compute_covering_ranges(df, "at", min(values), max(values))
    assert len(ranges) <= MAX_FILTER_RANGES and ranges == sorted(ranges)
    assert df.filter(build_range_filter("at", ranges)).count() == len(values)
