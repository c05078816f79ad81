"""Load mail into a warehouse folder as a full load, in incremental batches, or in resumable chunks.

All modes produce identical tables for the same rows, including ids and names. Chunked and streaming loads
maintain key tables alongside the warehouse (`sources.warehouse_keys`), so they never scan the warehouse itself.
"""

from __future__ import annotations

import dataclasses
import functools
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mailframe.operators.chunks import (
    Chunk,
    ChunkedExport,
    compute_raw_checksum,
    plan_chunk_groups,
)
from mailframe.operators.joins import join_dimension
from mailframe.operators.warehouse import (
    ParsedBatch,
    WarehouseLookup,
    compute_batch_changes,
    parse_batch,
)
from mailframe.schema import Warehouse
from mailframe.sources.archive import (
    ID_COLUMN_BY_TABLE,
    clear_warehouse_metadata,
    compact_small_loads,
    read_warehouse,
    build_warehouse_writes,
)
from mailframe.sources.csv_exports import read_messages
from mailframe.sources.scratch import scratch_scope
from mailframe.sources.snapshots import Snapshot
from mailframe.sources.warehouse_keys import (
    KEY_TABLES,
    has_current_key_tables,
    read_latest_keys,
    rebuild_key_tables,
    append_latest_keys,
)

DEFAULT_CHUNK_ROWS = 50_000
DEFAULT_CHUNK_GROUP_ROWS = 2_000_000

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Row counts for a load: input rows, rows parsed as messages, and new emails inserted."""

    rows_read: int = 0
    rows_parsed: int = 0
    emails_added: int = 0

    def __add__(self, other: LoadReport) -> LoadReport:
        return LoadReport(
            *map(sum, zip(dataclasses.astuple(self), dataclasses.astuple(other)))
        )


# Called with the staged tables and cumulative counts before each commit. Raising an exception aborts the write.
AuditHook = Callable[[Warehouse, LoadReport], None]


def load_archive(
    spark: SparkSession,
    path: str,
    folder: str,
    header: bool | DataFrame = True,
    sep: str | None = None,
) -> LoadReport:
    """Replace the warehouse in `folder` with the CSV exports at `path`; see `read_messages`."""
    with scratch_scope(spark):
        return build_warehouse(read_messages(spark, path, header, sep), folder)


def build_warehouse(raw: DataFrame, folder: str) -> LoadReport:
    """Replace the warehouse in `folder` with the messages of `raw` (ord, message)."""
    return _audit_and_commit(
        *stage_batch(raw, Snapshot.latest(raw.sparkSession, folder), replace=True)
    )


def merge_batch(
    raw: DataFrame, folder: str, audit: AuditHook | None = None
) -> LoadReport:
    """Upsert `raw` (ord, message) into the warehouse in `folder`, creating it if needed.

    Existing ids are preserved, names may be updated, and existing messages only gain recipients, so replaying a batch
    adds no rows. Only new rows and changed names are written. Existing keys are found by a scan unless the warehouse
    has key tables; see `add_key_tables`.
    """
    return _audit_and_commit(
        *stage_batch(raw, Snapshot.latest(raw.sparkSession, folder)), audit
    )


def add_key_tables(spark: SparkSession, folder: str) -> None:
    """Build key tables for the warehouse in `folder`. Later merges use and maintain them, which helps small batches."""
    snapshot = Snapshot.latest(spark, folder)
    if not has_current_key_tables(snapshot):
        rebuild_key_tables(snapshot.stage({}), read_warehouse(snapshot)).tracking(
            ID_COLUMN_BY_TABLE
        ).commit()


def load_in_chunks(
    raw: DataFrame,
    folder: str,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    audit: AuditHook | None = None,
    stretch_rows: int = DEFAULT_CHUNK_GROUP_ROWS,
) -> LoadReport:
    """Load `raw` (ord, message) like `build_warehouse`, but commit after every `chunk_rows` rows.

    Each commit checkpoints its chunk and a checksum of all rows so far. A rerun with the same export and folder
    resumes after that chunk, with any chunk size; if any committed row has changed, the warehouse is rebuilt.
    Rows are parsed in advance and partitioned by chunk, in groups of `stretch_rows` or an eighth of the rows, whichever
    is larger. Using more chunks does not add scans of the input or the stored keys, and small files are compacted
    as they accumulate. Each chunk still runs several Spark jobs, so use large chunks on a cluster.
    """
    if chunk_rows < 1:
        raise ValueError("chunk_rows must be at least 1")
    snapshot = Snapshot.latest(raw.sparkSession, folder)
    checkpoint = snapshot.notes.get("last_chunk")
    if checkpoint and checkpoint["checksum"] != compute_raw_checksum(
        raw.filter(col("ord") <= checkpoint["ords"][1])
    ):
        logger.warning(
            "%s was loaded from another export, and is being replaced", folder
        )
        checkpoint = None
    total = LoadReport(**checkpoint["counts_so_far"]) if checkpoint else LoadReport()
    remaining = raw.filter(col("ord") > checkpoint["ords"][1]) if checkpoint else raw
    snapshot = (
        snapshot.tracking(ID_COLUMN_BY_TABLE)
        if checkpoint
        else clear_warehouse_metadata(snapshot)
    )
    for chunk_group in plan_chunk_groups(remaining, chunk_rows, stretch_rows):
        with scratch_scope(raw.sparkSession):
            export = ChunkedExport(
                raw, chunk_group, checkpoint and _get_stored_state(snapshot)
            )
            for chunk in export:
                staged, report = _stage_tables(
                    chunk.batch,
                    snapshot,
                    checkpoint and _get_chunk_stored_state(chunk, snapshot),
                    start_keys=not checkpoint,
                )
                total += report
                checksum = chunk.checksum ^ (
                    checkpoint["checksum"] if checkpoint else 0
                )
                checkpoint = {
                    "ords": chunk.ords,
                    "checksum": checksum,
                    "counts_so_far": dataclasses.asdict(total),
                }
                snapshot = staged.with_notes(last_chunk=checkpoint)
                _audit_and_commit(snapshot, total, audit)
                export.hand_on(chunk, read_latest_keys(snapshot))
                snapshot = compact_small_loads(snapshot)
    return total if checkpoint else build_warehouse(raw, folder)


def stage_batch(
    raw: DataFrame, snapshot: Snapshot, replace: bool = False, keyed: bool = False
) -> tuple[Snapshot, LoadReport]:
    """Stage the result of loading `raw` on top of `snapshot`, without committing it.

    Existing key tables are maintained. Missing ones are created if `keyed` is set.
    """
    snapshot = clear_warehouse_metadata(snapshot) if replace else snapshot
    lookup = None
    if not replace and "emails" in snapshot.tables:
        snapshot = snapshot.tracking(ID_COLUMN_BY_TABLE)
        if keyed and not has_current_key_tables(snapshot):
            snapshot = rebuild_key_tables(snapshot, read_warehouse(snapshot))
        lookup = _get_stored_state(snapshot)
    with scratch_scope(snapshot.spark):
        return _stage_tables(
            parse_batch(raw), snapshot, lookup, start_keys=keyed and not lookup
        )


def _stage_tables(
    batch: ParsedBatch,
    snapshot: Snapshot,
    lookup: WarehouseLookup | None,
    start_keys: bool,
) -> tuple[Snapshot, LoadReport]:
    with scratch_scope(snapshot.spark):
        staged = snapshot.stage(
            build_warehouse_writes(
                compute_batch_changes(batch, lookup), onto=lookup and snapshot
            )
        )
    if start_keys or has_current_key_tables(snapshot):
        staged = append_latest_keys(staged)
    report = LoadReport(
        batch.rows_read, batch.rows_parsed, staged.rows_written("emails")
    )
    return staged.with_notes(last_load=dataclasses.asdict(report)), report


def _get_max_ids(snapshot: Snapshot) -> dict[str, int]:
    return {
        name: snapshot.largest(name, column) or 0
        for name, column in ID_COLUMN_BY_TABLE.items()
    }


def _get_chunk_stored_state(chunk: Chunk, snapshot: Snapshot) -> WarehouseLookup:
    existing = chunk.known
    return WarehouseLookup(
        _get_max_ids(snapshot),
        near=lambda table, _: getattr(existing, table),
        persons=lambda _: existing.persons,
    )


def _get_stored_state(snapshot: Snapshot) -> WarehouseLookup:
    max_ids = _get_max_ids(snapshot)
    if has_current_key_tables(snapshot):
        return WarehouseLookup(
            max_ids,
            near=lambda table, keys: KEY_TABLES[table].near(snapshot, keys),
            persons=functools.partial(KEY_TABLES["persons"].current, snapshot),
        )
    tables = read_warehouse(snapshot)
    return WarehouseLookup(
        max_ids,
        near=lambda table, keys: getattr(tables, table),
        persons=lambda addresses: join_dimension(
            tables.persons, addresses, "email", "semi"
        ),
    )


def _audit_and_commit(
    staged: Snapshot, report: LoadReport, audit: AuditHook | None = None
) -> LoadReport:
    if audit:
        audit(read_warehouse(staged), report)
    staged.commit()
    logger.info("Committed version %d of %s: %s", staged.version, staged.folder, report)
    return report
