"""Collect a sample of labelled documents to the driver, subject to row and byte limits.

Documents are sampled by a hash of their id, so the sample is the same on any cluster. Null labels and labels with no
matching document are ignored, multiple labels for one id are averaged, and each id is sampled at most once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, length, xxhash64

from mailframe.sources.scratch import materialize


def get_valid_labels(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Return (doc_id, label) for each document with a non-null label in `label_col`."""
    mean_labels = labels.groupBy("doc_id").agg(
        avg(col(label_col).cast("double")).alias("label")
    )
    return mean_labels.dropna().join(docs.select("doc_id"), "doc_id", "semi")


def draw(valid_labels: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample at most `max_rows` rows from the output of `get_valid_labels`."""
    return valid_labels.orderBy(_sampling_hash(), "doc_id").limit(max_rows)


def materialize_sample_rows(
    sampled_labels: DataFrame, docs: DataFrame, row_expr: Column
) -> DataFrame:
    """Materialize (doc_id, label, row) for the output of `draw`. `row_expr` computes the binary `row` from `text`."""
    encoded = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("row", row_expr)
    )
    return materialize(
        encoded.groupBy("doc_id", "label").agg(F.min("row").alias("row"))
    )


def collect_within_budget(sample: DataFrame, max_bytes: float) -> pa.Table:
    """Collect the output of `materialize_sample_rows` in sampling order up to `max_bytes`, and return it sorted by id.

    Any single row larger than `max_bytes` is skipped.
    """
    sample = sample.filter(length("row") <= max_bytes)
    sizes = (
        sample.select(_sampling_hash().alias("lot"), length("row").alias("size"))
        .toArrow()
        .sort_by("lot")
    )
    overflow_hashes = sizes["lot"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy(), dtype=np.int64) > max_bytes
    ]
    return (
        (
            sample.filter(_sampling_hash() < int(overflow_hashes[0]))
            if len(overflow_hashes)
            else sample
        )
        .toArrow()
        .sort_by("doc_id")
    )


def _sampling_hash() -> Column:
    return xxhash64("doc_id")
