"""Helpers for building tables and comparing results."""

from __future__ import annotations

import datetime
import json
import math
import tempfile
from collections import Counter
from collections.abc import Callable
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from mailframe.schema import SCHEMAS
from mailframe.sources.scratch import materialize

LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


@contextmanager
def settings(spark, changes: dict[str, str]):
    original_values = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def count_rows_read(spark, action: Callable[[], object]) -> int:
    """Run an action and return the total number of rows its tasks read from files."""
    return sum(
        task["Task Metrics"]["Input Metrics"]["Records Read"]
        for task in collect_task_metrics(spark, action)
    )


def max_task_shuffle_read_rows(spark, action: Callable[[], object]) -> int:
    return max(
        task["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
        for task in collect_task_metrics(spark, action)
    )


def max_task_shuffle_write_rows(spark, action: Callable[[], object]) -> int:
    write_metrics = (
        task["Task Metrics"]["Shuffle Write Metrics"]
        for task in collect_task_metrics(spark, action)
    )
    return max(metrics["Shuffle Records Written"] for metrics in write_metrics)


def max_operator_output_rows(spark, action: Callable[[], object]) -> int:
    """Run an action and return the largest output row count of any plan operator, summed across its tasks."""
    rows_by_operator = Counter()
    for task in collect_task_metrics(spark, action):
        for metric in task["Task Info"]["Accumulables"]:
            if metric["Name"] == "number of output rows":
                rows_by_operator[metric["ID"]] += int(metric["Update"])
    return max(rows_by_operator.values())


def collect_task_metrics(spark, action: Callable[[], object]) -> list[dict]:
    """Run an action with a temporary event log and return the task-end events that include metrics."""
    spark_context, jvm = spark._jsc.sc(), spark._jvm
    log_conf = (
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(f"file:{log_dir}")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            log_uri,
            log_conf,
            spark_context.hadoopConfiguration(),
        )
        listener.start()
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.addSparkListener(listener)
        try:
            action()
        finally:
            spark_context.listenerBus().waitUntilEmpty()
            spark_context.removeSparkListener(listener)
            listener.stop()
        with open(Path(log_dir, "events")) as events:
            tasks = [
                json.loads(line)
                for line in events
                if line.startswith('{"Event":"SparkListenerTaskEnd"')
            ]
    return [task for task in tasks if "Task Metrics" in task]


def make_raw_messages_df(spark, *messages, first=1):
    table = pa.table({"ord": range(first, first + len(messages)), "message": messages})
    return materialize(spark.createDataFrame(table))


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write the given rows as plain Parquet tables; all other tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def query_duckdb(folder: str, query: str) -> list[dict]:
    """Run a DuckDB query over the Parquet tables in `folder` and return the rows as dictionaries."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return _sort_rows(tuple(row.values()) for row in collect_dicts(df))


def assert_rows_equal(df: DataFrame, expected: list[dict]) -> None:
    """Assert that `df` contains exactly the expected rows, in any order. Extra columns in `expected` are ignored."""
    expected_rows = _sort_rows(
        tuple(row[column] for column in df.columns) for row in expected
    )
    actual_rows = collect_sorted_tuples(df)
    for got, want in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, got, want)
        ), f"{df.columns}\n got {got!r:.600}\nwant {want!r:.600}"
    assert len(actual_rows) == len(expected_rows)


def _sort_rows(rows) -> list[tuple]:
    def to_naive_utc(value):
        is_tz_aware = isinstance(value, datetime.datetime) and value.tzinfo
        return (
            value.astimezone(datetime.UTC).replace(tzinfo=None)
            if is_tz_aware
            else value
        )

    def sort_key(row):
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]

    return sorted((tuple(map(to_naive_utc, row)) for row in rows), key=sort_key)


def _values_equal(got, want) -> bool:
    if isinstance(got, float) and want is not None:
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-11)
    return got == want
