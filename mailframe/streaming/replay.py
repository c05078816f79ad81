"""Helpers for backfilling a streaming job from a stored table."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from mailframe.sources.scratch import new_scratch_location

DEFAULT_NUM_BATCHES = 3


def split_into_batches(
    df: DataFrame, sort_key: Column, num_batches: int = DEFAULT_NUM_BATCHES
) -> list[DataFrame]:
    """Split `df` into at most `num_batches` similarly sized, consecutive ranges of the non-null `sort_key`."""
    quantiles = [index / num_batches for index in range(1, num_batches + 1)]
    boundaries = sorted(
        set(df.agg(percentile_approx(sort_key, quantiles)).first()[0] or [])
    )[:-1]
    return [
        df.filter(
            (lit(True) if low is None else sort_key > low)
            & (lit(True) if high is None else sort_key <= high)
        )
        for low, high in itertools.pairwise([None, *boundaries, None])
    ]


def replay_batches(
    batches: Iterable[DataFrame],
    start_query: Callable[[DataFrame, str], StreamingQuery],
    folder: str | None = None,
) -> str:
    """Feed `batches` one at a time to the job `start_query(stream, folder)` and return its output folder.

    The job processes each batch, stops, and restarts from its checkpoint for the next one. The
    folder must be new, or the rows would be counted on top of the job's existing state.
    """
    for index, batch in enumerate(batches):
        spark = batch.sparkSession
        folder = folder or new_scratch_location(spark, "stream")
        input_path = f"{folder}/inbox"
        batch.write.mode("append" if index else "errorifexists").parquet(input_path)
        start_query(
            spark.readStream.schema(batch.schema).parquet(input_path), folder
        ).awaitTermination()
    return folder
