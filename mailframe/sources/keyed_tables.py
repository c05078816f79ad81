"""Published tables that support upserts and point lookups whose cost is independent of table size.

Rows are partitioned by a hash of their first key column, and sorted by that hash within each file:

    <folder>/person_keys/load=v000007-5c1d22aa/_bucket=13/part-....parquet

Spark can then prune partitions, and Parquet can skip pages, that cannot contain a batch's keys. Each write chooses
its own power-of-two bucket count, so a small batch is one file and bucket size does not grow with the table.

Tables are merge-on-read: a batch appends only its changes, and readers take the latest version of each key. Once
enough small loads accumulate, the next write compacts them, starting from a load no larger than all later ones
combined. The number of loads and the write amplification therefore grow only logarithmically with table size.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from mailframe.operators.joins import join_dimension
from mailframe.sources.filesystem import Folder
from mailframe.sources.scratch import discard, materialize_with_metrics
from mailframe.sources.snapshots import Snapshot, TableWrite

# Maximum number of value ranges worth including in a single filter predicate.
MAX_FILTER_RANGES = 128
# Larger sets of ranges are split across at most this many scans, each with its own buckets and filter.
_MAX_SCANS = 32

_HASH_BITS = 31
# The hash space is divided into at least 2 ** _RANGE_BITS equal bins; a batch is summarized as one range per bin.
_RANGE_BITS = 12
_METADATA_COLUMNS = ("_removed", "_version", "_hash", "_bucket")


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per `key`, supporting lookups by the first key column.

    Looking up a key reads one page of `page_rows` rows per load or, in a batch of many thousands of keys, one
    bucket of about `bucket_rows` rows. Up to `compact_after` loads may accumulate before compaction. The first
    key column may be arbitrarily skewed; a hot key's rows are written and read by many tasks. If the table is
    `insert_only`, the writer must never repeat a key, and deduplication by version is skipped.
    """

    name: str
    key: tuple[str, ...]
    compact_after: int = 8
    bucket_rows: int = 100_000
    page_rows: int = 256
    insert_only: bool = False

    def upsert(self, changes: DataFrame, snapshot: Snapshot) -> Snapshot:
        """Stage `changes`, which must have one row per key. Rows where `_removed` is true delete their key."""
        materialized_df, metrics = materialize_with_metrics(changes, n=count("*"))
        staged = snapshot.stage(
            {self.name: self.write(materialized_df, metrics["n"], snapshot)}
        )
        discard(materialized_df)
        return staged

    def write(
        self, changes: DataFrame, num_rows: int, snapshot: Snapshot
    ) -> TableWrite:
        """Build the write that applies `changes`, with approximately `num_rows` rows, on top of `snapshot`.

        `changes` is evaluated twice if the write needs more than one bucket.
        """
        load_sizes = {
            load: summary["rows"]
            for load, summary in snapshot.summaries(self.name).items()
        }
        version = (load_sizes and snapshot.largest(self.name, "_version") or 0) + 1
        is_removed = col("_removed") if "_removed" in changes.columns else lit(False)
        df = changes.withColumns(
            {
                "_removed": is_removed,
                "_version": lit(version),
                "_hash": _hash(self.key[0]),
            }
        )
        if loads_to_compact := self._due_for_merging(load_sizes, num_rows):
            df = df.unionByName(
                snapshot.read(self.name, loads_to_compact).drop("_bucket")
            )

        num_partitions = max(
            1,
            math.ceil(
                (num_rows + sum(map(load_sizes.get, loads_to_compact)))
                / self.bucket_rows
            ),
        )
        bucket_bits = (num_partitions - 1).bit_length()
        sort_columns = ("_bucket", "_hash", *self.key)
        df = df.withColumn(
            "_bucket",
            (1 << bucket_bits) + shiftright("_hash", _HASH_BITS - bucket_bits),
        )
        df = df.repartitionByRange(num_partitions, *sort_columns)
        if loads_to_compact and not self.insert_only:
            df = _get_latest_versions(df, sort_columns)
        if len(loads_to_compact) == len(load_sizes):
            # Tombstones can only be dropped when no older load may still contain their keys.
            df = df.filter("NOT _removed")
        return TableWrite(
            df.sortWithinPartitions(*sort_columns),
            append=bool(load_sizes),
            replaces=tuple(loads_to_compact),
            partition_by=("_bucket",),
            options={"parquet.page.row.count.limit": str(self.page_rows)},
            tracked=("_bucket", "_version"),
        )

    def near(self, snapshot: Snapshot, keys: DataFrame) -> DataFrame:
        """Return all stored versions of rows whose first key column matches `keys`, possibly with false positives.

        `keys` may contain duplicates. Only one hash range per bin is collected to the driver, never the keys.
        """
        summaries = snapshot.summaries(self.name)
        if sum(summary["rows"] for summary in summaries.values()) <= self.page_rows:
            return snapshot.read(self.name)
        # A load's 2 ** n buckets are numbered from 2 ** n, so n can be derived from any bucket ID.
        bits_by_load = {
            load: summary["_bucket"].bit_length() - 1
            for load, summary in summaries.items()
            if summary["rows"]
        }
        key_hash = _hash(
            col(self.key[0]).try_cast(snapshot.schema(self.name)[self.key[0]].dataType)
        )
        hash_bin = shiftright(
            key_hash, _HASH_BITS - max(_RANGE_BITS, *bits_by_load.values())
        )
        ranges = sorted(
            (low, high)
            for _, low, high in keys.groupBy(hash_bin)
            .agg(F.min(key_hash), F.max(key_hash))
            .collect()
        )
        buckets_by_load = {
            load: _get_bucket_ids(ranges, bits) for load, bits in bits_by_load.items()
        }
        if len(ranges) <= MAX_FILTER_RANGES:
            # Read the few matching partitions by path to avoid listing all the others.
            partition_paths = (
                f"{load}/_bucket={bucket}"
                for load, buckets in buckets_by_load.items()
                for bucket in buckets
            )
            existing_paths = list(
                filter(
                    Folder(snapshot.spark, f"{snapshot.folder}/{self.name}").holds,
                    partition_paths,
                )
            )
            return snapshot.read(self.name, existing_paths).filter(
                build_range_filter("_hash", ranges)
            )

        table_df = snapshot.read(self.name)
        hash_coverage = sum(high - low for low, high in ranges) / 2**_HASH_BITS
        bucket_scan_rows = {
            load: summaries[load]["rows"] * len(buckets_by_load[load]) / 2**bits
            for load, bits in bits_by_load.items()
        }
        page_scan_rows = (
            min(
                num_rows,
                summaries[load]["rows"] * hash_coverage + len(ranges) * self.page_rows,
            )
            for load, num_rows in bucket_scan_rows.items()
        )
        if len(ranges) > _MAX_SCANS * MAX_FILTER_RANGES or 2 * sum(
            page_scan_rows
        ) > sum(bucket_scan_rows.values()):
            return table_df.filter(_build_bucket_filter(ranges, bits_by_load.values()))
        scans = (
            table_df.filter(
                _build_bucket_filter(range_batch, bits_by_load.values())
                & build_range_filter("_hash", range_batch)
            )
            for range_batch in itertools.batched(ranges, MAX_FILTER_RANGES)
        )
        return functools.reduce(DataFrame.union, scans)

    def current(
        self, snapshot: Snapshot, among: DataFrame | None = None, where: str = "true"
    ) -> DataFrame:
        """Return the latest version of each row as of `snapshot`, excluding deleted keys.

        If given, `among` must have one row per value of the leading key columns. Stored versions are joined to it
        and filtered by `where`, which may reference both sides, before the deduplication shuffle. If the predicate
        holds for a version, it must hold for all later versions.
        """
        if among is None:
            versions = snapshot.read(self.name)
        else:
            candidates = self.near(snapshot, among)
            join_keys = [column for column in self.key if column in among.columns]
            versions = (
                join_dimension(candidates, among, join_keys)
                .filter(where)
                .select(candidates.columns)
            )
        if len(snapshot.loads(self.name)) > 1 and not self.insert_only:
            versions = _get_latest_versions(versions, self.key)
        return versions.filter("NOT _removed").drop(*_METADATA_COLUMNS)

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the table from the latest committed snapshot."""
        return self.current(Snapshot.latest(spark, folder))

    def _due_for_merging(self, load_sizes: dict[str, int], num_rows: int) -> list[str]:
        weights = [
            max(size, self.page_rows) for size in (*load_sizes.values(), num_rows)
        ]
        return list(load_sizes)[
            find_compaction_start(weights, self.compact_after + 1) :
        ]


def find_compaction_start(sizes: Sequence[int], min_loads: int) -> int:
    """Return the index of the first load to compact, or `len(sizes)` if no compaction is due.

    Selects the longest suffix of at least `min_loads` loads whose first load is no larger than the rest combined.
    """
    candidate_starts = range(len(sizes) - min_loads + 1)
    return next(
        (
            start
            for start in candidate_starts
            if sizes[start] <= sum(sizes[start + 1 :])
        ),
        len(sizes),
    )


def is_keyed_table(snapshot: Snapshot, name: str) -> bool:
    """Return whether the table was written by a `KeyedTable`."""
    return set(_METADATA_COLUMNS) <= set(snapshot.schema(name).names)


def build_range_filter(column: str, ranges: Iterable[tuple[int, int]]) -> Column:
    """Build an integer range predicate for Parquet page skipping. A long IN list only pushes down its min and max."""
    return expr(
        " OR ".join(f"{column} >= {low} AND {column} <= {high}" for low, high in ranges)
        or "false"
    )


def compute_covering_ranges(
    df: DataFrame, column: str, low: int, high: int
) -> list[tuple[int, int]]:
    """Cover an integer column from `low` to `high` with at most MAX_FILTER_RANGES ranges, skipping the widest gaps."""
    value_bin = expr(f"{column} DIV {(high - low) // 2**_RANGE_BITS + 1}")
    bin_ranges = sorted(
        (first, last)
        for _, first, last in df.groupBy(value_bin)
        .agg(F.min(column), F.max(column))
        .collect()
    )
    gaps = (
        (prev_end, next_start)
        for (_, prev_end), (next_start, _) in itertools.pairwise(bin_ranges)
    )
    widest_gaps = heapq.nlargest(
        MAX_FILTER_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0]
    )
    return list(
        itertools.batched([low, *itertools.chain(*sorted(widest_gaps)), high], 2)
    )


def _get_bucket_ids(ranges: Sequence[tuple[int, int]], bits: int) -> set[int]:
    return {(1 << bits) + (low >> _HASH_BITS - bits) for low, _ in ranges}


def _build_bucket_filter(
    ranges: Sequence[tuple[int, int]], bucket_bits: Iterable[int]
) -> Column:
    buckets = set().union(*(_get_bucket_ids(ranges, bits) for bits in bucket_bits))
    return expr(f"_bucket IN ({','.join(map(str, buckets))})")


def _hash(value: Column | str) -> Column:
    return shiftrightunsigned(xxhash64(value), 64 - _HASH_BITS).cast("int")


def _get_latest_versions(versions: DataFrame, key: tuple[str, ...]) -> DataFrame:
    version_rank = row_number().over(Window.partitionBy(*key).orderBy(desc("_version")))
    return versions.withColumn("_age", version_rank).filter("_age = 1").drop("_age")
