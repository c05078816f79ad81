"""Map-side lookup joins that deliver results to the partitions holding the texts, without shuffling the texts.

An initial scan records each row's partition id as its `sender`. Lookup rows are written to the shared checkpoint
directory, partitioned by sender group and sorted by sender, so each task in a later scan reads only its own row groups.

Spark's file splits depend on the number of cores, so after an executor is lost a row may move to another partition,
even between two stages of one query. The task then falls back to searching the other senders, and starts later lookups
from the sender that matched. This is slower, but every scan returns the same value for a row, so complementary
filters neither drop nor duplicate it.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    expr,
    spark_partition_id,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from mailframe.llm.tasks import resolve_filesystem
from mailframe.sources.scratch import new_scratch_location

# One sender's lookup keys and their corresponding values.
KeyValueArrays = tuple[pa.Array, pa.Array]

_SENDERS_PER_GROUP = 64
_ROW_GROUP_BYTES = 1 << 20


def write_lookup(lookup_df: DataFrame) -> str:
    """Write a lookup table clustered by `sender` and return its location."""
    location = new_scratch_location(lookup_df.sparkSession, "mailboxes")
    grouped_df = lookup_df.withColumn(
        "group", expr(f"sender DIV {_SENDERS_PER_GROUP}")
    ).hint("rebalance", "group")
    writer = grouped_df.sortWithinPartitions("group", "sender").write.option(
        "parquet.block.size", _ROW_GROUP_BYTES
    )
    writer.parquet(location, partitionBy="group")
    return location


def read_lookup_partition(location: str, sender: int) -> Iterator[pa.Table]:
    """Read the lookup rows for one sender. Runs inside a task."""
    filesystem, directory = resolve_filesystem(
        f"{location}/group={sender // _SENDERS_PER_GROUP}"
    )
    for entry in filesystem.get_file_info(
        fs.FileSelector(directory, allow_not_found=True)
    ):
        if entry.extension == "parquet":
            with pq.ParquetFile(entry.path, filesystem=filesystem) as file:
                yield from _read_sender_rows(sender, file)


def join_lookup(
    df: DataFrame, output_col: str, key: Column, lookup_df: DataFrame
) -> DataFrame:
    """Add `output_col` with the `answer` for each row's `key` in `lookup_df` (sender, key, answer), without shuffling `df`.

    Every key should have an entry, even if its value is null: a missing key yields null only after scanning all senders.
    """
    location = write_lookup(lookup_df.select("sender", "key", "answer"))

    def read_partition(sender: int) -> KeyValueArrays | None:
        if not (tables := list(read_lookup_partition(location, sender))):
            return None
        return tuple(
            pa.concat_tables(tables)[column].combine_chunks()
            for column in ("key", "answer")
        )

    return add_lookup_column(
        df, output_col, key, location, read_partition, dict(lookup_df.dtypes)["answer"]
    )


def add_lookup_column(
    df: DataFrame,
    output_col: str,
    key: Column,
    location: str,
    read_partition: Callable[[int], KeyValueArrays | None],
    value_type: str,
) -> DataFrame:
    """Add the value stored for `key` at `location`. `read_partition` returns a sender's entries, or None if it has none."""
    arrow_type = to_arrow_type(DataType.fromDDL(value_type))

    @arrow_udf(value_type)
    def look_up_values(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        read_cached = functools.lru_cache(1)(read_partition)
        last_matched_sender = {}
        for senders, keys in batches:
            partition_id = senders[0].as_py()
            pending = np.arange(len(keys))
            positions = []
            values = []
            for sender in _iter_candidate_senders(
                location, last_matched_sender.get(partition_id, partition_id)
            ):
                if entries := read_cached(sender):
                    match_indices = pc.index_in(keys.take(pending), entries[0])
                    is_matched = match_indices.is_valid().to_numpy(zero_copy_only=False)
                    values.append(
                        entries[1].take(match_indices.drop_null()).cast(arrow_type)
                    )
                    positions.append(pending[is_matched])
                    if not len(pending := pending[~is_matched]):
                        last_matched_sender[partition_id] = sender
                        break
            input_order = np.argsort(np.concatenate([*positions, pending]))
            yield pa.concat_arrays([*values, pa.nulls(len(pending), arrow_type)]).take(
                input_order
            )

    # Passed directly to the UDF, spark_partition_id() would return the task's id, which differs after a union or coalesce.
    with_partition_id = df.withColumn(output_col, spark_partition_id())
    return with_partition_id.withColumn(
        output_col, look_up_values.asNondeterministic()(output_col, key)
    )


def filter_by_decisions(
    df: DataFrame, decisions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the kept and the undecided rows of `df`, matched to `decisions` (sender, identity, kept) on `identity`.

    `df` is not shuffled. A row is undecided if its decision is null, and the caller must resolve it with a join.
    """
    key = to_json(array("identity"))
    flagged_df = join_lookup(
        df,
        "kept",
        key,
        decisions.select("sender", key.alias("key"), col("kept").alias("answer")),
    )
    return flagged_df.where("kept").drop("kept"), flagged_df.where("kept IS NULL").drop(
        "kept"
    )


def _read_sender_rows(sender: int, file: pq.ParquetFile) -> Iterator[pa.Table]:
    column_index = file.schema.names.index("sender")
    for row_group in range(file.num_row_groups):
        stats = file.metadata.row_group(row_group).column(column_index).statistics
        if stats.min <= sender <= stats.max:
            table = file.read_row_group(row_group, use_threads=False)
            yield table.filter(pc.equal(table["sender"], sender))


def _iter_candidate_senders(location: str, preferred: int) -> Iterator[int]:
    """Yield `preferred`, then all other possible senders, nearest first. The directory is listed only if needed."""
    yield preferred
    filesystem, directory = resolve_filesystem(location)
    names = (
        entry.base_name
        for entry in filesystem.get_file_info(fs.FileSelector(directory))
    )
    group_starts = [
        int(name.removeprefix("group=")) * _SENDERS_PER_GROUP
        for name in names
        if name.startswith("group=")
    ]
    other_senders = {
        start + offset for start in group_starts for offset in range(_SENDERS_PER_GROUP)
    } - {preferred}
    yield from sorted(other_senders, key=lambda sender: abs(sender - preferred))
