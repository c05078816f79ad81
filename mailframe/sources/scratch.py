"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates its lineage, survives executor loss, and gives the optimizer accurate sizes
and column pruning. All data is stored in a per-run folder under `spark.checkpoint.dir`, and that folder
is deleted when the application exits.
"""

from __future__ import annotations

import re
import tempfile
import weakref
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from mailframe.sources.filesystem import Folder, TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_run_folders: dict[tuple[str, str], TemporaryFolder] = {}
_current_scope: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)
_materialized_locations: weakref.WeakKeyDictionary[
    DataFrame, tuple[TemporaryFolder, str]
] = weakref.WeakKeyDictionary()


def new_scratch_location(spark: SparkSession, purpose: str) -> str:
    """Allocate a unique path on shared storage that is deleted when the application exits."""
    return _get_run_folder(spark).new_location(purpose)


def new_scoped_location(spark: SparkSession, purpose: str) -> str:
    """Allocate a unique path on shared storage, deleted when the enclosing `scratch_scope` or the application exits."""
    return (_current_scope.get() or _get_run_folder(spark)).new_location(purpose)


def materialize(
    rows: DataFrame, partition_by: str | None = None, group_rows: int | None = None
) -> DataFrame:
    """Write `rows` to Parquet and read them back. `group_rows` caps the row group size so scans can be split."""
    spark = rows.sparkSession
    folder = _current_scope.get() or _get_run_folder(spark)
    location = folder.new_location("table")
    writer = (
        rows.write.option("parquet.block.row.count.limit", group_rows)
        if group_rows
        else rows.write
    )
    writer.parquet(location, partitionBy=partition_by)
    table = spark.read.schema(rows.schema).parquet(location)
    _materialized_locations[table] = folder, location
    return table


def materialize_with_metrics(
    rows: DataFrame, /, *, group_rows: int | None = None, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute aggregate metrics over them in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    table = materialize(observed_df, group_rows=group_rows)
    return table, observation.get


def read_partition(table: DataFrame, column: str, value: int | str) -> DataFrame:
    """Read one partition of a table from `materialize`, without the partition column.

    The optimizer's size estimate covers only that partition.
    """
    spark = table.sparkSession
    location = _materialized_locations[table][1]
    partition_dir = f"{column}={value}"
    paths = (
        [f"{location}/{partition_dir}"]
        if Folder(spark, location).holds(partition_dir)
        else []
    )
    return spark.read.schema(table.drop(column).schema).parquet(*paths)


def union_materialized(tables: list[DataFrame]) -> DataFrame:
    """Read same-schema tables from `materialize` in a single scan; a union would add a plan branch per table."""
    return (
        tables[0]
        .sparkSession.read.schema(tables[0].schema)
        .parquet(*(_materialized_locations[table][1] for table in tables))
    )


def discard(*tables: DataFrame) -> None:
    """Delete tables from `materialize` that will not be read again. Other DataFrames are ignored."""
    for table in tables:
        if table in _materialized_locations:
            folder, location = _materialized_locations.pop(table)
            folder.release(location)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete every table materialized inside the block on exit, so long-running jobs don't accumulate files."""
    folder = Folder(spark, _shared_root(spark)).make_temporary()
    token = _current_scope.set(folder)
    try:
        yield
    finally:
        _current_scope.reset(token)
        folder.remove()


def _get_run_folder(spark: SparkSession) -> TemporaryFolder:
    root = _shared_root(spark)
    key = (spark.sparkContext.applicationId, root)
    if key not in _run_folders:
        _run_folders[key] = Folder(spark, root).make_temporary()
    return _run_folders[key]


def _shared_root(spark: SparkSession) -> str:
    return spark.conf.get(CHECKPOINT_SETTING, None) or _get_context_checkpoint_dir(
        spark.sparkContext
    )


def _get_context_checkpoint_dir(sc: SparkContext) -> str:
    if sc.getCheckpointDir() is None:
        if not re.match(r"local(\[|$)", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="mailframe-"))
    return sc.getCheckpointDir()
