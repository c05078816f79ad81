"""Shared helpers for conversation operators: turn normalisation, ordering and streaming hashing."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    isnotnull,
    lit,
    octet_length,
    sha2,
    substring,
    unhex,
)

from mailframe.llm.tasks import buffers, text_or_empty

# Ties on turn number are broken by role, then text prefix (`opening`), then digest. This allows rows to be
# sorted without shuffling their full text.
TURN_ORDER = ("turn", "role", "opening", "digest")
DIGEST_BYTES = 16
EMPTY_SHA256 = hashlib.sha256().hexdigest()

_PREFIX_CHARACTERS = 24


def normalise_turns(turns: DataFrame, *extra_columns: Column) -> DataFrame:
    """Project (conv_id, turn, role, text) rows to conv_id, text, the TURN_ORDER columns and `extra_columns`.

    A null role or text becomes an empty string, a null turn sorts first, and rows with a null conv_id are dropped.
    Turns are considered equal if they have the same `digest`, the first 128 bits of the SHA-256 of role and text.
    """
    role = text_or_empty("role")
    text = text_or_empty()
    full_hash = sha2(concat_ws(":", octet_length(role), role, text), 256)
    return turns.filter(isnotnull("conv_id")).select(
        col("conv_id").cast("long").alias("conv_id"),
        col("turn").cast("long").alias("turn"),
        role.alias("role"),
        text.alias("text"),
        substring(text, 1, _PREFIX_CHARACTERS).alias("opening"),
        unhex(substring(full_hash, 1, 2 * DIGEST_BYTES)).alias("digest"),
        *extra_columns,
    )


def compute_group_sha256(
    df: DataFrame, keys: list[str], order_by: Column, value: Column, separator: str
) -> DataFrame:
    """Compute the `sha256` of each group's values, sorted by `order_by` and joined with `separator`.

    `keys` must be non-null bigint columns, and `value` must be non-null. SHA-256 does not support partial aggregation,
    so each group is streamed through a single task without being buffered in memory.
    """
    separator_bytes = len(separator.encode())

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def to_record_batch(hashers: dict) -> pa.RecordBatch:
            key_columns = np.array(list(hashers), np.int64).reshape(-1, len(keys)).T
            digests = pa.array(
                [hasher.hexdigest() for hasher in hashers.values()], pa.string()
            )
            return pa.record_batch([*key_columns, digests], [*keys, "sha256"])

        hashers = {}
        for batch in filter(len, batches):
            row_keys, (data, offsets) = np.column_stack(
                [batch[key] for key in keys]
            ), buffers(batch["piece"])
            group_starts = np.flatnonzero(
                np.append(True, (row_keys[1:] != row_keys[:-1]).any(axis=1))
            )
            for group_key, group_data in zip(
                map(tuple, row_keys[group_starts].tolist()),
                np.split(data, offsets[group_starts[1:]]),
            ):
                if group_key in hashers:
                    hashers[group_key].update(group_data)
                else:
                    hashers[group_key] = hashlib.sha256(group_data[separator_bytes:])
            pending_group = hashers.popitem()
            yield to_record_batch(hashers)
            hashers = dict([pending_group])
        yield to_record_batch(hashers)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, order_by)
        .select(*keys, concat(lit(separator), value).cast("binary").alias("piece"))
        .mapInArrow(
            hash_partition,
            ", ".join([*(f"{key} long" for key in keys), "sha256 string"]),
        )
    )
