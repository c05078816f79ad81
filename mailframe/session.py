"""SparkSession defaults and helpers for running independent Spark jobs concurrently."""

from __future__ import annotations

import contextvars
import os
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from types import ModuleType
from typing import Any

from pyspark import SparkConf, SparkContext, cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

# Tuning only: results do not depend on any of these settings, including the time zone.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the INT96 default, this encoding has statistics, so timestamp filters can skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Sketch and list aggregates otherwise fall back to sort-based aggregation after 128 groups per task.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Recording a Python call site for every expression dominates the time to build large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load generates more classes than the default cache size of 100, and needs them again for each batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Metrics observed during a write arrive as listener events, which a full queue would drop.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "1000000",
}

_OVERRIDE_LOCK = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. `settings` and spark-submit options take precedence."""
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        # Under spark-submit the JVM is already running, and its options become visible once connected.
        SparkContext._ensure_initialized()
    submit_conf = SparkConf()
    defaults = {
        key: value
        for key, value in DEFAULT_SPARK_CONF.items()
        if not submit_conf.contains(key)
    }
    builder = SparkSession.builder.appName("mailframe").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override SQL settings. Holds a lock, so overrides from other threads block until exit."""
    with _OVERRIDE_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, str(value))
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def register_pickle_by_value(module: ModuleType) -> None:
    """Serialize a module's executor-side functions by value, so workers don't need the package installed.

    Those functions may use their own module and third-party libraries, but no other module in this package.
    """
    cloudpickle.register_pickle_by_value(module)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so that one job's straggler tasks don't leave the cluster idle.

    Results are returned in input order. A failure is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
    return [future.result() for future in futures]
