"""Atomic multi-table commits.

Spark commits one table at a time, so a failed job could leave emails without their recipients. Here each
write goes to a new subfolder (a "load"), and a small manifest, written last, lists the committed loads:

    <folder>/emails/load=v000002-1f0c9a7e/year=2023/part-....parquet
    <folder>/_commits/000002.json

Readers never see a partial commit, appends never rewrite existing files, and nothing is ever
deleted. Each folder supports only one writer at a time.
"""

from __future__ import annotations

import dataclasses
import functools
import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from mailframe.session import run_concurrently
from mailframe.sources.filesystem import Folder


@dataclass(frozen=True)
class TableWrite:
    """The rows and write options for one table. Overwrites the table unless `append` is set.

    An append can supersede the earlier loads listed in `replaces`. The manifest records the maximum
    of each `tracked` column, so it can be looked up without a table scan.
    """

    rows: DataFrame
    append: bool = False
    partition_by: tuple[str, ...] = ()
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    tracked: tuple[str, ...] = ()
    replaces: tuple[str, ...] = ()


@dataclass(frozen=True)
class Snapshot:
    """One version of the tables in a folder. Version 0 is the state before the first commit.

    `notes` holds metadata that is committed with the tables; jobs use it to record their progress.
    """

    spark: SparkSession
    folder: str
    version: int = 0
    tables: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def latest(cls, spark: SparkSession, folder: str) -> Snapshot:
        """Return the latest committed snapshot."""
        commits = _get_commits_folder(spark, folder)
        version = _find_latest_version(commits)
        manifest = (
            json.loads(commits.read_text(_manifest_name(version))) if version else {}
        )
        return cls(spark, folder, version, **manifest)

    def read(self, name: str, subfolders: Sequence[str] | None = None) -> DataFrame:
        """Read a table with its stored schema, optionally limited to the loads or partitions in `subfolders`."""
        schema = self.schema(name)
        entry = self.tables[name]
        base_path = f"{self.folder}/{name}"
        adopted_paths, load_paths = (
            (entry["adopted"], entry["loads"])
            if subfolders is None
            else ([], subfolders)
        )
        dfs = [
            self.spark.read.schema(schema).parquet(path).select(schema.names)
            for path in adopted_paths
        ]
        if load_paths or not dfs:
            reader = (
                self.spark.read.format(entry["format"])
                .schema(schema)
                .options(basePath=base_path, **entry["options"])
            )
            dfs.append(
                reader.load(
                    [f"{base_path}/{subfolder}" for subfolder in load_paths]
                ).select(schema.names)
            )
        return functools.reduce(DataFrame.union, dfs)

    def schema(self, name: str) -> StructType:
        """Return a table's schema."""
        if name not in self.tables:
            raise KeyError(f"No table {name} has been published in {self.folder}")
        return StructType.fromJson(self.tables[name]["schema"])

    def loads(self, name: str) -> list[str]:
        """Return the load subfolders that make up a table."""
        return list(self.tables[name]["loads"]) if name in self.tables else []

    def summaries(self, name: str) -> dict[str, dict[str, int | None]]:
        """Return per-load statistics, oldest first: the row count ('rows') and each tracked column's maximum."""
        return {load: self.tables[name]["summaries"][load] for load in self.loads(name)}

    def locations(self, name: str) -> list[str]:
        """Return all of a table's data paths, including adopted ones."""
        return [
            *self.tables[name]["adopted"],
            *(f"{self.folder}/{name}/{load}" for load in self.loads(name)),
        ]

    def rows_written(self, name: str) -> int:
        """Return the row count of a table's most recent write."""
        return self.tables[name]["rows_written"]

    def largest(self, name: str, column: str) -> int | None:
        """Return the maximum of a tracked column, or None if it has no values."""
        return self.tables[name]["largest"][column]

    def tracking(self, columns: Mapping[str, str]) -> Snapshot:
        """Return a copy that tracks the given column of each table, scanning only those with no recorded maximum."""

        def ensure_max_recorded(name: str) -> Mapping[str, Any]:
            entry, column = self.tables[name], columns[name]
            if column in (max_values := entry.get("largest", {})):
                return entry
            return {
                **entry,
                "largest": {
                    **max_values,
                    column: self.read(name).agg(F.max(column)).first()[0],
                },
            }

        entries = run_concurrently(
            self.spark,
            *(functools.partial(ensure_max_recorded, name) for name in columns),
        )
        return dataclasses.replace(
            self, tables={**self.tables, **dict(zip(columns, entries))}
        )

    def with_notes(self, **notes: Any) -> Snapshot:
        """Return a copy with the given notes added or updated."""
        return dataclasses.replace(self, notes={**self.notes, **notes})

    def without_notes(self) -> Snapshot:
        """Return a copy with no notes, for use when overwriting the tables they describe."""
        return dataclasses.replace(self, notes={})

    def emptied(self, *names: str) -> Snapshot:
        """Return a copy with the named tables truncated, ignoring any that don't exist."""
        truncated = {
            name: {**self.tables[name], "adopted": [], "loads": []}
            for name in names
            if name in self.tables
        }
        return dataclasses.replace(self, tables={**self.tables, **truncated})

    def stage(self, writes: Mapping[str, TableWrite | DataFrame]) -> Snapshot:
        """Write the next version's data. Until `commit`, it is visible only through the returned snapshot."""
        load = f"load=v{self.version + 1:06d}-{uuid.uuid4().hex[:8]}"
        actions = [
            functools.partial(self._write, name, write, load)
            for name, write in writes.items()
        ]
        entries = dict(zip(writes, run_concurrently(self.spark, *actions)))
        return dataclasses.replace(
            self, version=self.version + 1, tables={**self.tables, **entries}
        )

    def stage_more(self, writes: Mapping[str, TableWrite | DataFrame]) -> Snapshot:
        """Add writes to a staged snapshot without incrementing its version."""
        return dataclasses.replace(self, version=self.version - 1).stage(writes)

    def adopt(
        self,
        parquet_tables: Mapping[
            str, tuple[list[str], StructType, Mapping[str, int | None]]
        ],
    ) -> Snapshot:
        """Stage existing Parquet tables without copying them. Each is given as (locations, schema, known maximums)."""
        adopted = {
            name: {
                "schema": schema.jsonValue(),
                "adopted": [
                    Folder(self.spark, location).location for location in locations
                ],
                "loads": [],
                "largest": dict(max_values),
            }
            for name, (locations, schema, max_values) in parquet_tables.items()
        }
        return dataclasses.replace(
            self, version=self.version + 1, tables={**self.tables, **adopted}
        )

    def commit(self) -> Snapshot:
        """Commit a staged snapshot. Raises FileExistsError if another writer already committed this version."""
        manifest = json.dumps({"tables": self.tables, "notes": self.notes}, indent=1)
        _get_commits_folder(self.spark, self.folder).add_text(
            _manifest_name(self.version), manifest
        )
        return self

    def publish(
        self, writes: Mapping[str, TableWrite | DataFrame], **notes: Any
    ) -> Snapshot:
        """Stage `writes` and commit them with `notes`."""
        return self.stage(writes).with_notes(**notes).commit()

    def unused_folders(self) -> list[str]:
        """List subfolders from superseded or failed writes, for a retention job to delete once no longer in use."""
        return [
            f"{self.folder}/{name}/{load}"
            for name in sorted(self.tables)
            for load in sorted(
                set(Folder(self.spark, f"{self.folder}/{name}").names())
                - set(self.loads(name))
            )
            if load.startswith("load=v")
        ]

    def _write(
        self, name: str, write: TableWrite | DataFrame, load: str
    ) -> dict[str, Any]:
        write = write if isinstance(write, TableWrite) else TableWrite(write)
        previous_entry = self.tables.get(name, {}) if write.append else {}
        observation = Observation()
        max_exprs = (F.max(column).alias(column) for column in write.tracked)
        writer = write.rows.observe(
            observation, count("*").alias("rows"), *max_exprs
        ).write.options(**write.options)
        writer.save(
            f"{self.folder}/{name}/{load}",
            write.format,
            partitionBy=list(write.partition_by),
        )
        summary = observation.get
        loads = [
            old for old in previous_entry.get("loads", []) if old not in write.replaces
        ]
        summaries = {
            old: stats
            for old, stats in previous_entry.get("summaries", {}).items()
            if old not in write.replaces
        }
        # An append can update a column's maximum only if one was recorded for the existing rows.
        previous_max = (
            previous_entry.get("largest", {})
            if previous_entry
            else dict.fromkeys(write.tracked)
        )
        return {
            "schema": write.rows.schema.jsonValue(),
            "format": write.format,
            "options": dict(write.options),
            "adopted": previous_entry.get("adopted", []),
            "loads": [*loads, load],
            "summaries": {**summaries, load: summary},
            "rows_written": summary["rows"],
            "largest": {
                column: max(
                    {summary[column], previous_max[column]} - {None}, default=None
                )
                for column in write.tracked
                if column in previous_max
            },
        }


def publish(
    spark: SparkSession, folder: str, **tables: TableWrite | DataFrame
) -> Snapshot:
    """Atomically write `tables` to `folder`, by default overwriting existing tables with the same names."""
    return Snapshot.latest(spark, folder).publish(tables)


def _get_commits_folder(spark: SparkSession, folder: str) -> Folder:
    return Folder(spark, f"{folder}/_commits")


def _manifest_name(version: int) -> str:
    return f"{version:06d}.json"


def _find_latest_version(commits: Folder) -> int:
    """Find the latest version by exponential search. Versions are contiguous, so there is no need to list every commit."""
    version, stride = 0, 1
    while stride:
        if commits.holds(_manifest_name(version + stride)):
            version, stride = version + stride, stride * 2
        else:
            stride //= 2
    return version
