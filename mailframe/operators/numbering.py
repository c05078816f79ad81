"""Consecutive ids and running totals without shuffling all rows to a single partition.

Rows are range partitioned and sorted. Spark samples the data for the boundaries, so sparse or clustered sort
keys are fine. Each partition is numbered independently, then offset by the totals of the preceding partitions.
The sorted rows are materialized, so the results are stable across reads.
"""

from __future__ import annotations

import itertools
import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from mailframe.sources.scratch import materialize_with_metrics

# `monotonically_increasing_id` stores the row's index within its partition in the low 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def assign_ids(
    df: DataFrame, id_column: str, order_by: list[Column | str], start: int = 1
) -> DataFrame:
    """Add `id_column` with consecutive ids from `start`, ordered by `order_by`, which must have no ties."""
    partitioned_df, partition_offset = _range_partition_with_offsets(
        df, order_by, lit(1), start
    )
    return partitioned_df.withColumn(id_column, partition_offset + col("_row")).drop(
        "_range", "_row"
    )


def with_running_total(
    df: DataFrame, total_column: str, value_column: str, order_by: list[Column | str]
) -> DataFrame:
    """Add `total_column`, the cumulative sum of the integer `value_column` up to and including each row."""
    partitioned_df, partition_offset = _range_partition_with_offsets(
        df, order_by, col(value_column), 0
    )
    partition_running_total = F.sum(value_column).over(
        Window.partitionBy("_range").orderBy("_row")
    )
    return partitioned_df.withColumn(
        total_column, partition_offset + partition_running_total
    ).drop("_range", "_row")


def _range_partition_with_offsets(
    df: DataFrame, order_by: list[Column | str], value: Column, start: int
) -> tuple[DataFrame, Column]:
    """Return the rows with their partition id (`_range`) and index (`_row`), and a partition offset expression."""
    position_columns = {
        "_range": spark_partition_id(),
        "_row": monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK),
    }
    sorted_df = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(position_columns)
    )
    partitioned_df, metrics = materialize_with_metrics(
        sorted_df, last_range=F.max("_range")
    )
    preceding_partitions = range(metrics["last_range"] or 0)
    partition_totals = (
        dict(partitioned_df.groupBy("_range").agg(F.sum(value)).collect())
        if preceding_partitions
        else {}
    )
    offsets = list(
        itertools.accumulate(
            (partition_totals.get(index, 0) for index in preceding_partitions),
            initial=start,
        )
    )
    return (
        partitioned_df,
        from_json(lit(json.dumps(offsets)), "array<bigint>")[col("_range")],
    )
