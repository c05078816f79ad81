"""Streaming ingestion jobs: landing CSV exports, deduplicating, loading the warehouse, and indexing."""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mailframe.analytics.quality import first_copies
from mailframe.analytics.word_index import stage_emails
from mailframe.loading import LoadReport, stage_batch
from mailframe.operators.messages import (
    drop_unparseable,
    fingerprint_messages,
    parse_messages,
)
from mailframe.session import overriding
from mailframe.sources.csv_exports import read_messages
from mailframe.sources.keyed_tables import KeyedTable
from mailframe.sources.snapshots import Snapshot, TableWrite
from mailframe.streaming.delivery import (
    OUT_OF_ORDER_TABLE,
    enforce_ordering,
    start_publishing,
)

FIRST_COPIES_TABLE = KeyedTable("first_copies", ("message_id",))

_LANDING_TABLE = "landing"
_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_LANDING_SCHEMA = "file_name string, record_no long, message string"

# State is never evicted, so it would outgrow the executor heap that the default state store uses.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

logger = logging.getLogger(__name__)


def start_csv_landing(
    spark: SparkSession,
    source_folder: str,
    folder: str,
    header: bool | DataFrame = True,
    interval: str | None = None,
    files_per_batch: int = 10_000,
) -> StreamingQuery:
    """Append (file_name, record_no, message) to the landing table for each new CSV export in `source_folder`.

    The stream only discovers new files; `read_messages` then reads them in parallel, regardless of size.
    Files must appear atomically, for example by being moved into the folder.
    """

    def ingest_files(files: DataFrame, snapshot: Snapshot) -> Snapshot:
        paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", row.path) for row in files.collect()
        ]
        if not paths:
            return snapshot.stage({})
        records = drop_unparseable(read_messages(spark, paths, header)).drop("ord")
        return snapshot.stage({_LANDING_TABLE: TableWrite(records, append=True)})

    # Moved files keep their modification time, and by default Spark ignores files over a week older than the newest.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    reader = (
        spark.readStream.format("binaryFile").schema(_FILE_SCHEMA).options(**options)
    )
    return start_publishing(
        reader.load(source_folder).select("path"), folder, ingest_files, interval
    )


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Read the landing table, or return an empty DataFrame if no file has been ingested yet."""
    snapshot = Snapshot.latest(spark, folder)
    return (
        snapshot.read(_LANDING_TABLE)
        if _LANDING_TABLE in snapshot.tables
        else spark.createDataFrame([], _LANDING_SCHEMA)
    )


def start_first_copies(
    raw: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate by message id into FIRST_COPIES_TABLE, keeping the lowest `ord` regardless of arrival order.

    The RocksDB state store holds one row per message id, and each batch accesses only its own ids.
    """
    deduplicated = first_copies(
        fingerprint_messages(parse_messages(raw)), "body_sha256", "subject"
    )
    with overriding(raw.sparkSession, _ROCKSDB_STATE_STORE_CONF):
        return start_publishing(
            deduplicated, folder, FIRST_COPIES_TABLE.upsert, interval, "update"
        )


def start_load(
    raw: DataFrame, folder: str, interval: str | None = None, take_late: bool = False
) -> StreamingQuery:
    """Merge each micro-batch of `raw` (ord, message) into the warehouse in `folder`.

    As long as `ord` increases across batches, the result matches a single load of all rows. Late rows are quarantined
    for `catch_up` or, with `take_late`, loaded on arrival; ids, first copies and names are then determined by batch
    order, and by `ord` within each batch. Redeliveries are ignored either way. Each batch looks up its messages and
    persons in the warehouse's key tables, which the first batch builds if they are missing.
    """

    def merge_batch(batch: DataFrame, snapshot: Snapshot) -> Snapshot:
        if batch.isEmpty() and "emails" in snapshot.tables:
            return snapshot.stage({})
        staged, report = stage_batch(batch, snapshot, keyed=True)
        logger.info("Merging a micro-batch into %s: %s", folder, report)
        return staged

    return start_publishing(
        raw, folder, enforce_ordering(merge_batch, "ord", take_late), interval
    )


def catch_up(spark: SparkSession, folder: str) -> LoadReport:
    """Merge the late rows quarantined by the load stream in `folder` as one extra batch. Stop the stream first.

    A single commit loads the rows and truncates OUT_OF_ORDER_TABLE, so a failed or repeated call never loses or
    duplicates data. The stream can then resume, and treats these rows as redeliveries if they arrive again.
    """
    snapshot = Snapshot.latest(spark, folder)
    if not snapshot.notes.get(OUT_OF_ORDER_TABLE):
        return LoadReport()
    late_rows = snapshot.read(OUT_OF_ORDER_TABLE)
    staged, report = stage_batch(late_rows, snapshot, keyed=True)
    staged.stage_more({OUT_OF_ORDER_TABLE: late_rows.limit(0)}).with_notes(
        **{OUT_OF_ORDER_TABLE: 0}
    ).commit()
    return report


def start_indexing(
    emails: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Update the word index in `folder` as `emails` (email_id, subject, body) arrive, in any order."""
    return start_publishing(emails, folder, stage_emails, interval)
