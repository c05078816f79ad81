"""Read, write and compact the mail tables stored in a folder."""

from __future__ import annotations

import dataclasses
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, max_by, when

from mailframe.operators.sizing import estimate_input_bytes
from mailframe.schema import SCHEMAS, Warehouse, enforce_schema
from mailframe.sources.filesystem import Folder
from mailframe.sources.keyed_tables import find_compaction_start, is_keyed_table
from mailframe.sources.snapshots import Snapshot, TableWrite
from mailframe.sources.warehouse_keys import (
    has_current_key_tables,
    rebuild_key_tables,
    mark_key_tables_current,
    clear_key_tables,
)

# When a merge changes a person's name, it appends another row with the index of its load in this column.
_REVISION_COLUMN = "_revision"

# Tables whose surrogate keys are assigned during a load.
ID_COLUMN_BY_TABLE = {
    "persons": "person_id",
    "domains": "domain_id",
    "emails": "email_id",
}

# Appended loads are compacted once this many have accumulated, until they reach FULL_LOAD_ROWS rows.
PILED_UP_LOADS = 16
FULL_LOAD_ROWS = 1_000_000
_TARGET_FILE_BYTES = 128 << 20


def _cached_table_property(name: str) -> functools.cached_property[DataFrame]:
    return functools.cached_property(lambda archive: archive.read(name))


class Archive:
    """A view of a folder's tables as of the time it was opened.

    The folder either was published by this library or contains plain `<table>.parquet` files or
    directories. Tables are read with their declared schemas; schemas are never inferred.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._snapshot = Snapshot.latest(spark, folder)

    persons = _cached_table_property("persons")
    domains = _cached_table_property("domains")
    emails = _cached_table_property("emails")
    email_recipients = _cached_table_property("email_recipients")
    raw_messages = _cached_table_property("raw_messages")
    csv_exports = _cached_table_property("csv_exports")
    address_mentions = _cached_table_property("address_mentions")
    staged_recipients = _cached_table_property("staged_recipients")
    email_labels = _cached_table_property("email_labels")
    search_terms = _cached_table_property("search_terms")

    @property
    def warehouse(self) -> Warehouse:
        """The four warehouse tables."""
        return Warehouse(self.persons, self.domains, self.emails, self.email_recipients)

    def read(self, name: str) -> DataFrame:
        """Read a table by name."""
        snapshot = self._snapshot
        if name in snapshot.tables:
            return enforce_schema(_read_current_table(snapshot, name), name)
        return snapshot.spark.read.schema(SCHEMAS[name]).parquet(
            self._plain_location(name)
        )

    def branch(self, folder: str) -> Snapshot:
        """Create a shallow clone of this warehouse in `folder` that can be appended to without changing the original.

        No data is copied: the branch references the original's files until it is compacted.
        """
        source = self._snapshot
        if (
            source.version
            and Folder(source.spark, folder).location
            == Folder(source.spark, source.folder).location
        ):
            return source
        tables = {
            name: (
                (
                    source.locations(name),
                    source.read(name).schema,
                    source.tables[name].get("largest", {}),
                )
                if name in source.tables
                else ([self._plain_location(name)], SCHEMAS[name], {})
            )
            for name in Warehouse._fields
        }
        return (
            clear_warehouse_metadata(Snapshot.latest(source.spark, folder))
            .adopt(tables)
            .commit()
        )

    def _plain_location(self, name: str) -> str:
        return f"{self._snapshot.folder}/{name}.parquet"


def read_warehouse(snapshot: Snapshot) -> Warehouse:
    """Read the four warehouse tables from a snapshot."""
    return Warehouse(
        *(_read_current_table(snapshot, name) for name in Warehouse._fields)
    )


def clear_warehouse_metadata(snapshot: Snapshot) -> Snapshot:
    """Return the snapshot without its progress metadata and key tables, ready for its warehouse to be replaced."""
    return clear_key_tables(snapshot).without_notes()


def build_warehouse_writes(
    tables: Warehouse, onto: Snapshot | None = None
) -> dict[str, TableWrite]:
    """Enforce the declared schemas and build a `TableWrite` for each warehouse table.

    With `onto`, rows are appended to that snapshot, and persons flagged `renamed` supersede their stored rows.
    """
    append = onto is not None
    persons = enforce_schema(tables.persons.drop("renamed"), "persons")
    if append:
        revision = when(col("renamed"), len(onto.locations("persons")))
        persons = tables.persons.select(
            *persons.columns, revision.alias(_REVISION_COLUMN)
        )
    return {
        "persons": TableWrite(persons, append, tracked=("person_id",)),
        "domains": TableWrite(
            enforce_schema(tables.domains, "domains"), append, tracked=("domain_id",)
        ),
        "emails": build_emails_write(tables.emails, append),
        "email_recipients": TableWrite(
            enforce_schema(tables.email_recipients, "email_recipients"), append
        ),
    }


def build_emails_write(emails: DataFrame, append: bool = False) -> TableWrite:
    """Build a write that partitions emails by year and sorts each file by time, so filters on either skip data."""
    sorted_emails = enforce_schema(emails, "emails").sortWithinPartitions(
        "year", "sent_utc"
    )
    return TableWrite(
        sorted_emails, append, partition_by=("year",), tracked=("email_id",)
    )


def write_warehouse(tables: Warehouse, folder: str) -> Warehouse:
    """Overwrite the warehouse in `folder`, creating the folder if needed, and return the stored tables."""
    previous_snapshot = Snapshot.latest(tables.emails.sparkSession, folder)
    return read_warehouse(
        clear_warehouse_metadata(previous_snapshot).publish(
            build_warehouse_writes(tables)
        )
    )


def compact(spark: SparkSession, folder: str) -> list[str]:
    """Rewrite the tables that merges or streams have appended to, and return the unreferenced subfolders.

    A stopped stream or chunked load can resume normally afterwards. Branches of this folder keep reading
    the old subfolders until they are compacted themselves. Keyed streaming output tables compact their
    own loads and are skipped.
    """
    snapshot = Snapshot.latest(spark, folder)
    candidates = (
        name
        for name in snapshot.tables
        if len(snapshot.locations(name)) > 1 or not snapshot.loads(name)
    )
    to_compact = {
        name: _read_current_table(snapshot, name)
        for name in candidates
        if not is_keyed_table(snapshot, name)
    }
    writes = {
        name: build_emails_write(df) if name == "emails" else df
        for name, df in to_compact.items()
    }
    if not writes:
        return snapshot.unused_folders()
    staged = snapshot.stage(writes)
    return (
        (
            rebuild_key_tables(staged, read_warehouse(staged))
            if has_current_key_tables(snapshot)
            else staged
        )
        .commit()
        .unused_folders()
    )


def compact_small_loads(snapshot: Snapshot) -> Snapshot:
    """Compact the trailing small loads of each appended table in a committed snapshot, and commit any changes.

    Unlike `compact`, the cost scales with recent batches rather than table size, so streams and chunked loads call
    this after each commit. File count and manifest size then grow with the row count, not the number of batches. Loads
    with at least FULL_LOAD_ROWS rows are never rewritten, and a compaction's output is at least twice the size of its
    oldest input load. Table contents, progress metadata and key tables are preserved.
    """
    small_loads = {
        name: loads
        for name in snapshot.tables
        if (loads := _find_small_loads(snapshot, name))
    }
    if not small_loads:
        return snapshot
    staged = snapshot.stage(
        {
            name: _build_compaction_write(snapshot, name, loads)
            for name, loads in small_loads.items()
        }
    )
    return (
        mark_key_tables_current(staged) if has_current_key_tables(snapshot) else staged
    ).commit()


def _find_small_loads(snapshot: Snapshot, name: str) -> list[str]:
    loads = snapshot.loads(name)
    if len(loads) < PILED_UP_LOADS or is_keyed_table(snapshot, name):
        return []
    sizes = [max(1, summary["rows"]) for summary in snapshot.summaries(name).values()]
    tail_start = max(
        (position for position, size in enumerate(sizes, 1) if size >= FULL_LOAD_ROWS),
        default=0,
    )
    return loads[
        tail_start + find_compaction_start(sizes[tail_start:], PILED_UP_LOADS) :
    ]


def _build_compaction_write(
    snapshot: Snapshot, name: str, loads: list[str]
) -> TableWrite:
    """Build a write that replaces a table's trailing `loads` with a single compacted load."""
    df = snapshot.read(name, loads)
    num_files = estimate_input_bytes(df) // _TARGET_FILE_BYTES + 1
    if _REVISION_COLUMN in df.columns:
        revision = lit(len(snapshot.locations(name)) - len(loads)).alias(
            _REVISION_COLUMN
        )
        latest_name = max_by("display_name", _REVISION_COLUMN).alias("display_name")
        renames = (
            df.dropna(subset=_REVISION_COLUMN)
            .groupBy("person_id", "email")
            .agg(latest_name, revision)
        )
        df = df.filter(isnull(_REVISION_COLUMN)).unionByName(renames)
    df = df.coalesce(num_files)
    table_metadata = snapshot.tables[name]
    tracked = tuple(table_metadata["largest"])
    write = (
        build_emails_write(df)
        if name == "emails"
        else TableWrite(df.sortWithinPartitions(*tracked) if tracked else df)
    )
    return dataclasses.replace(
        write,
        append=True,
        replaces=tuple(loads),
        tracked=tracked,
        options=table_metadata["options"],
    )


def _read_current_table(snapshot: Snapshot, name: str) -> DataFrame:
    """Read a published table. For persons, apply each person's latest display name."""
    df = snapshot.read(name)
    if _REVISION_COLUMN not in df.columns:
        return df
    renames = (
        df.dropna(subset=_REVISION_COLUMN)
        .groupBy("person_id")
        .agg(max_by("display_name", _REVISION_COLUMN).alias("new"))
    )
    joined_df = df.filter(isnull(_REVISION_COLUMN)).join(renames, "person_id", "left")
    return joined_df.withColumn("display_name", coalesce("new", "display_name")).select(
        SCHEMAS[name].names
    )
