"""Key tables that index the warehouse, so a batch reads only the key ranges it needs.

The warehouse is laid out by time and id for analytics, so looking up an address or message id requires a scan.
Each warehouse table therefore has a narrow `KeyedTable`, committed atomically with it. A snapshot note records which
warehouse writes are indexed, so if a writer bypasses the key tables they are detected as stale and not used.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from mailframe.schema import RECIPIENT_KEY, Warehouse
from mailframe.session import run_concurrently
from mailframe.sources.keyed_tables import KeyedTable
from mailframe.sources.snapshots import Snapshot

# Files have no unique constraints, so the ids are included in the keys.
KEY_TABLES = {
    "persons": KeyedTable("person_keys", ("email", "person_id")),
    "domains": KeyedTable("domain_keys", ("domain", "domain_id"), insert_only=True),
    "emails": KeyedTable("message_keys", ("message_id", "email_id"), insert_only=True),
    "email_recipients": KeyedTable(
        "recipient_keys", tuple(RECIPIENT_KEY), insert_only=True
    ),
}

_INDEXED_WRITES_NOTE = "keys_describe"


def select_key_columns(name: str, df: DataFrame) -> DataFrame:
    """Select the columns stored in a warehouse table's key table: the key, plus `display_name` for persons."""
    return df.select(
        *KEY_TABLES[name].key, *(["display_name"] if name == "persons" else [])
    )


def read_latest_keys(staged: Snapshot) -> Warehouse:
    """Read the key table columns from the latest load of each of the four warehouse tables."""
    return Warehouse(
        *(
            select_key_columns(name, staged.read(name, staged.loads(name)[-1:]))
            for name in Warehouse._fields
        )
    )


def has_current_key_tables(snapshot: Snapshot) -> bool:
    """Return whether the snapshot has key tables that are up to date with its warehouse."""
    return _INDEXED_WRITES_NOTE in snapshot.notes and snapshot.notes[
        _INDEXED_WRITES_NOTE
    ] == _get_latest_writes(snapshot)


def rebuild_key_tables(snapshot: Snapshot, tables: Warehouse) -> Snapshot:
    """Rebuild the key tables from the snapshot's full warehouse `tables`, replacing any existing ones."""
    row_counts = run_concurrently(snapshot.spark, *(df.count for df in tables))
    return _stage_key_writes(clear_key_tables(snapshot), tables, row_counts)


def append_latest_keys(staged: Snapshot) -> Snapshot:
    """Append the keys from `read_latest_keys` to the key tables, which must already cover all earlier loads."""
    return _stage_key_writes(
        staged, read_latest_keys(staged), map(staged.rows_written, Warehouse._fields)
    )


def mark_key_tables_current(snapshot: Snapshot) -> Snapshot:
    """Mark the key tables as up to date after a rewrite that changed the warehouse's files but not its rows."""
    return snapshot.with_notes(**{_INDEXED_WRITES_NOTE: _get_latest_writes(snapshot)})


def clear_key_tables(snapshot: Snapshot) -> Snapshot:
    """Return the snapshot with its key tables truncated, for use when overwriting the warehouse."""
    return snapshot.emptied(*(table.name for table in KEY_TABLES.values()))


def _stage_key_writes(
    snapshot: Snapshot, tables: Warehouse, row_counts: Iterable[int]
) -> Snapshot:
    writes = {}
    for name, df, row_count in zip(Warehouse._fields, tables, row_counts):
        key_table = KEY_TABLES[name]
        if row_count or not snapshot.loads(key_table.name):
            writes[key_table.name] = key_table.write(
                select_key_columns(name, df), row_count, snapshot
            )
    return snapshot.stage_more(writes).with_notes(
        **{_INDEXED_WRITES_NOTE: _get_latest_writes(snapshot)}
    )


def _get_latest_writes(snapshot: Snapshot) -> list[str]:
    return [
        (snapshot.loads(name) or snapshot.locations(name))[-1]
        for name in Warehouse._fields
    ]
