"""Split an export into chunks while keeping the total load cost roughly independent of the number of chunks.

The export is parsed once and partitioned by chunk. A chunk of any practical size has keys in every bucket of the key
tables, so per-chunk lookups would scan the full history each time. However, the next chunk to reference each message
id, address and domain is known in advance. Each chunk therefore forwards the rows it looked up or added to only that
chunk, through keyed carryover tables in scratch space, and the warehouse is queried once, for its initial state.

A large export is processed sequentially in a few chunk groups. This lets commits start early, keeps only part of the
export in scratch space, and limits the work lost on an interruption to the parsing of the current group.
"""

from __future__ import annotations

import dataclasses
import functools
import itertools
import json
import math
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_xor,
    col,
    count,
    count_if,
    expr,
    from_json,
    get,
    lag,
    lit,
    when,
    xxhash64,
)

from mailframe.operators.dimensions import ID_COLUMNS
from mailframe.operators.joins import join_dimension
from mailframe.operators.mentions import extract_participants
from mailframe.operators.messages import is_parseable
from mailframe.operators.numbering import assign_ids
from mailframe.operators.sizing import repartition_small_scan
from mailframe.operators.warehouse import ParsedBatch, WarehouseLookup, parsed_messages
from mailframe.schema import Warehouse
from mailframe.session import run_concurrently
from mailframe.sources.scratch import (
    discard,
    materialize,
    read_partition,
    new_scoped_location,
    scratch_scope,
)
from mailframe.sources.snapshots import Snapshot
from mailframe.sources.warehouse_keys import KEY_TABLES, select_key_columns

# Each chunk group scans the key tables once, and also the whole export unless it is stored sorted by `ord`.
MAX_CHUNK_GROUPS = 8

# For routing, the warehouse is treated as a virtual chunk that precedes the first one.
_WAREHOUSE_CHUNK_ID = -1

_CARRYOVER_TABLES = {
    name: dataclasses.replace(table, key=("chunk", *table.key), insert_only=True)
    for name, table in KEY_TABLES.items()
}


class Chunk(NamedTuple):
    """A chunk's first and last `ord`, checksum and rows, plus the key columns of the existing rows it references."""

    number: int
    ords: tuple[int, int]
    checksum: int
    batch: ParsedBatch
    known: Warehouse | None


class ChunkedExport:
    """Iterates over one group of chunks of `raw` (ord, message), from `plan_chunk_groups`, in load order.

    Use it in a `scratch_scope`, and call `hand_on` for each chunk before advancing to the next.
    """

    def __init__(
        self,
        raw: DataFrame,
        chunk_group: tuple[Row, ...],
        lookup: WarehouseLookup | None,
    ) -> None:
        self._spark = raw.sparkSession
        self._summaries = chunk_group
        self._handed = Snapshot(self._spark, new_scoped_location(self._spark, "keys"))
        chunk_index = _find_chunk_index([summary.first_ord for summary in chunk_group])
        group_rows = raw.select("ord", "message").filter(
            col("ord").between(chunk_group[0].first_ord, chunk_group[-1].last_ord)
        )
        parsed = parsed_messages(repartition_small_scan(group_rows, "ord")).withColumn(
            "chunk", chunk_index
        )
        # Rebalancing writes a small chunk as one file, regardless of input order, and splits a large one across tasks.
        self._messages = materialize(
            parsed.hint("rebalance", "chunk"), partition_by="chunk"
        )
        self._mentions = materialize(
            extract_participants(self._messages).withColumn("chunk", chunk_index),
            partition_by="chunk",
        )
        routes = _routes(
            self._messages,
            self._mentions,
            first_sender=_WAREHOUSE_CHUNK_ID if lookup else 0,
        )
        self._routes = materialize(routes, partition_by="leg")
        if lookup:
            initial_routes = self._routes_from(_WAREHOUSE_CHUNK_ID)
            self._send(
                _look_up_stored_rows(lookup, initial_routes),
                initial_routes,
                sum(summary.rows_parsed for summary in self._summaries),
            )

    def __iter__(self) -> Iterator[Chunk]:
        for chunk_index, (first_ord, last_ord, *counts, checksum) in enumerate(
            self._summaries
        ):
            partitions = (
                read_partition(table, "chunk", chunk_index)
                for table in (self._messages, self._mentions)
            )
            yield Chunk(
                chunk_index,
                (first_ord, last_ord),
                checksum,
                ParsedBatch(*partitions, *counts),
                self._handed_to(chunk_index),
            )

    def hand_on(self, chunk: Chunk, written: Warehouse) -> None:
        """Forward the key columns of a chunk's existing and newly `written` rows to the next chunks that need them."""
        if chunk.number == len(self._summaries) - 1:
            return
        if chunk.known:
            unchanged = chunk.known._replace(
                persons=chunk.known.persons.join(written.persons, "person_id", "anti")
            )
            written = Warehouse(*map(DataFrame.unionByName, written, unchanged))
        self._send(written, self._routes_from(chunk.number), chunk.batch.rows_parsed)
        discard(*chunk.known or ())

    def _routes_from(self, sender: int) -> dict[str, DataFrame]:
        """Return the keys that chunk `sender` forwards, by key type, each with its destination `chunk`."""
        return {
            key_type: read_partition(
                self._routes, "leg", f"{key_type}_from_{sender}"
            ).withColumnRenamed("key", key_type)
            for key_type in ID_COLUMNS
        }

    def _send(
        self, rows: Warehouse, routes: Mapping[str, DataFrame], estimated_rows: int
    ) -> None:
        def join_routes(table: DataFrame, join_key: str) -> DataFrame:
            return table.join(routes[join_key], join_key)

        emails = materialize(join_routes(rows.emails, "message_id"))
        recipients = join_dimension(
            rows.email_recipients, emails.select("email_id", "chunk"), "email_id"
        )
        carryover = Warehouse(
            join_routes(rows.persons, "email"),
            join_routes(rows.domains, "domain"),
            emails,
            recipients,
        )
        self._handed = self._handed.stage(
            {
                table.name: table.write(
                    getattr(carryover, name), estimated_rows, self._handed
                )
                for name, table in _CARRYOVER_TABLES.items()
            }
        )
        discard(emails)

    def _handed_to(self, chunk_index: int) -> Warehouse | None:
        def read_carryover(name: str) -> DataFrame:
            candidates = _CARRYOVER_TABLES[name].near(
                self._handed,
                self._spark.range(chunk_index, chunk_index + 1, 1, 1).toDF("chunk"),
            )
            return materialize(
                select_key_columns(name, candidates.filter(col("chunk") == chunk_index))
            )

        if not self._handed.tables:
            return None
        return Warehouse(
            *run_concurrently(
                self._spark,
                *(
                    functools.partial(read_carryover, name)
                    for name in Warehouse._fields
                ),
            )
        )


def plan_chunk_groups(
    raw: DataFrame, chunk_rows: int, stretch_rows: int
) -> list[tuple[Row, ...]]:
    """Group the chunk summaries of `raw` by about `stretch_rows` rows, or more to stay within MAX_CHUNK_GROUPS."""
    summaries = _summaries(raw, chunk_rows)
    return list(
        itertools.batched(
            summaries,
            math.ceil(
                max(1, stretch_rows / chunk_rows, len(summaries) / MAX_CHUNK_GROUPS)
            ),
        )
    )


def compute_raw_checksum(raw: DataFrame) -> int:
    """Compute a checksum of (ord, message). Checksums of disjoint row sets can be combined with XOR."""
    return raw.agg(bit_xor(_hash_raw_row())).first()[0] or 0


def _hash_raw_row() -> Column:
    return xxhash64("ord", "message")


def _summaries(raw: DataFrame, chunk_rows: int) -> list[Row]:
    """Return each chunk's first_ord, last_ord, rows_read, rows_parsed and checksum, in chunk order."""
    with scratch_scope(raw.sparkSession):
        row_metadata = materialize(
            raw.select(
                "ord", is_parseable().alias("usable"), _hash_raw_row().alias("hash")
            )
        )
        by_chunk = assign_ids(row_metadata, "position", ["ord"], start=0).groupBy(
            expr(f"position DIV {chunk_rows} AS chunk")
        )
        summaries = by_chunk.agg(
            F.min("ord").alias("first_ord"),
            F.max("ord").alias("last_ord"),
            count("*").alias("rows_read"),
            count_if("usable").alias("rows_parsed"),
            bit_xor("hash").alias("checksum"),
        )
        return sorted(summaries.drop("chunk").collect())


def _find_chunk_index(first_ords: list[int]) -> Column:
    """Find the index of the last chunk that starts at or before `ord`, using binary search."""
    chunk_starts = from_json(lit(json.dumps(first_ords)), "array<bigint>")
    strides = lit([1 << bit for bit in reversed(range(len(first_ords).bit_length()))])

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(chunk_starts, index + stride) <= col("ord"), index + stride
        ).otherwise(index)

    return aggregate(strides, lit(0), advance)


def _routes(messages: DataFrame, mentions: DataFrame, first_sender: int) -> DataFrame:
    """Return one row per `key` and referencing `chunk`, with `leg` encoding the key type and previous referencing chunk.

    Each chunk reads only its own `leg` partitions when forwarding. Routes from before `first_sender` are excluded.
    """
    key_references = messages.selectExpr(
        "'message_id' AS kind", "message_id AS key", "chunk"
    ).union(mentions.selectExpr("stack(2, 'email', email, 'domain', domain)", "chunk"))
    # After deduplication, even a hot key has at most one row per chunk, which limits skew in this window.
    key_window = Window.partitionBy("kind", "key").orderBy("chunk")
    return (
        key_references.dropna()
        .distinct()
        .withColumn(
            "sender", lag("chunk", default=_WAREHOUSE_CHUNK_ID).over(key_window)
        )
        .filter(col("sender") >= first_sender)
        .selectExpr("key", "chunk", "concat(kind, '_from_', sender) AS leg")
        .hint("rebalance", "leg")
    )


def _look_up_stored_rows(
    lookup: WarehouseLookup, keys_by_type: Mapping[str, DataFrame]
) -> Warehouse:
    """Return the key columns of stored rows matching the distinct keys in `keys_by_type`. May include extra rows."""

    def select_keys(key_type: str) -> DataFrame:
        return keys_by_type[key_type].select(key_type)

    emails = select_key_columns(
        "emails", lookup.near("emails", select_keys("message_id"))
    )
    emails = materialize(emails.join(select_keys("message_id"), "message_id", "semi"))
    return Warehouse(
        select_key_columns("persons", lookup.persons(select_keys("email"))),
        select_key_columns("domains", lookup.near("domains", select_keys("domain"))),
        emails,
        select_key_columns("email_recipients", lookup.near("email_recipients", emails)),
    )
