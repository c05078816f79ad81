"""DataFrame size estimates for broadcast and partitioning decisions. Only `fits_broadcast` may trigger a job."""

from __future__ import annotations

import math

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampType,
)

_SMALL_PARTITION_BYTES = 8 << 20
_FIELD_BYTES = 8
_FIXED_WIDTH_TYPES = (
    IntegralType | FloatType | DoubleType | BooleanType | DateType | TimestampType
)
# Plan operators that never increase the row count, except that a global aggregate always returns one row.
_NON_EXPANDING_OPERATORS = {
    "Aggregate",
    "Deduplicate",
    "Filter",
    "Project",
    "SubqueryAlias",
    "Union",
    "Window",
}
# Above this many files, running a job is faster than reading Parquet footers sequentially.
_MAX_FOOTER_READS = 16


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total stored size of the sources of `df`. Sources of unknown size count as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def is_small_input(df: DataFrame) -> bool:
    """Return whether the input files are within the broadcast threshold. The decoded rows may be far larger."""
    return (
        estimate_input_bytes(df)
        <= _get_sql_conf(df.sparkSession).autoBroadcastJoinThreshold()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the decoded rows themselves are within `spark.sql.autoBroadcastJoinThreshold`.

    Compression and explodes make file sizes no guide. Columns of fixed width are bounded by the row counts that
    their files state, which spares iterative jobs a pass for every join. Any other frame that reads little is
    measured, and the measuring stops as soon as the number of rows alone rules it out.
    """
    if not is_small_input(df):
        return False
    threshold = _get_sql_conf(df.sparkSession).autoBroadcastJoinThreshold()
    fixed_row_bytes = _FIELD_BYTES * (1 + len(df.columns))
    if all(isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in df.schema):
        if (
            fixed_row_bytes
            * _estimate_max_rows(df.sparkSession, df._jdf.queryExecution().analyzed())
            <= threshold
        ):
            return True
    row_bytes = sum(
        (_variable_width_bytes(df[field.name], field.dataType) for field in df.schema),
        lit(fixed_row_bytes),
    )
    row_sizes_df = (
        df.select(row_bytes.alias("width"))
        .coalesce(1)
        .limit(min(threshold // fixed_row_bytes + 1, 2**31 - 1))
    )
    return (row_sizes_df.agg(F.sum("width")).collect()[0][0] or 0) <= threshold


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return _get_sql_conf(spark).numShufflePartitions()


def compute_scan_split_bytes(scan_df: DataFrame) -> int:
    """Return the file split size that spreads `scan_df` across all cores, within the session's limits."""
    spark = scan_df.sparkSession
    conf = _get_sql_conf(spark)
    bytes_per_core = (
        estimate_input_bytes(scan_df) // spark.sparkContext.defaultParallelism
    )
    return min(
        conf.filesMaxPartitionBytes(), max(conf.filesOpenCostInBytes(), bytes_per_core)
    )


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan that has too few row groups to use all cores, ahead of expensive transformations.

    Larger inputs already have enough splits and are returned unchanged, so bulk text is never shuffled for this.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    too_few_splits = (
        estimate_input_bytes(df) < num_cores * _SMALL_PARTITION_BYTES
        and len(df.inputFiles()) < num_cores
    )
    return df.repartition(num_cores, key) if too_few_splits else df


def _estimate_max_rows(spark: SparkSession, plan: JavaObject) -> float:
    """Return an upper bound on a plan's row count; infinite if it has joins, explodes or non-Parquet sources."""
    node_name = plan.nodeName()
    if node_name == "LogicalRelation" and plan.relation().toString() == "parquet":
        files = plan.relation().inputFiles()
        return (
            _count_parquet_rows(spark, list(files))
            if len(files) <= _MAX_FOOTER_READS
            else math.inf
        )
    if node_name not in _NON_EXPANDING_OPERATORS:
        return math.inf
    children = plan.children()
    return max(
        1,
        sum(
            _estimate_max_rows(spark, children.apply(index))
            for index in range(children.size())
        ),
    )


def _count_parquet_rows(spark: SparkSession, files: list[str]) -> float:
    class_names = (
        "org.apache.parquet.hadoop.ParquetFileReader",
        "org.apache.hadoop.fs.Path",
        "java.net.URI",
    )
    reader_cls, path_cls, uri_cls = (getattr(spark._jvm, name) for name in class_names)
    hadoop_conf = spark._jsc.hadoopConfiguration()
    row_groups = (
        reader_cls.readFooter(hadoop_conf, path_cls(uri_cls(file))).getBlocks()
        for file in files
    )
    try:
        return sum(
            groups.get(index).getRowCount()
            for groups in row_groups
            for index in range(groups.size())
        )
    except Py4JJavaError:
        # Let the scan decide whether a file without a footer is skipped or raises an error.
        return math.inf


def _variable_width_bytes(column: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType | MapType | StructType):
        # Upper bound: each element casts to at least one character and occupies at most one field.
        return _FIELD_BYTES * _variable_width_bytes(column.cast("string"), StringType())
    if isinstance(data_type, StringType | BinaryType):
        return coalesce(octet_length(column), lit(0)).cast("long")
    return lit(0)


def _get_sql_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().conf()
