"""Shared helpers for the operators' Python tasks: size-bounded batching, tokenization, broadcasts and Arrow I/O."""

from __future__ import annotations

import gc
import re
import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

SLICE_BYTES = 4 << 20


class EncodedWords(NamedTuple):
    """Dictionary-encoded words for a batch of texts: text i is `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def map_bytes(
    values: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to a non-null string or binary column, passing it binary arrays of about `slice_bytes` each."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch, slice_bytes):
                yield func(batch[row_slice])
                pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in every filter and column using its result.
    return arrow_udf(apply, return_type).asNondeterministic()(values.cast("binary"))


def broadcast_with_worker_cache[Built](
    spark: SparkSession, data: bytes, build: Callable[[bytes], Built]
) -> Callable[[], Built]:
    """Broadcast a fixed-size file's contents and return a getter that caches `build(data)` in each Python worker."""
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build():
        cache = broadcast.value
        if "built" not in cache:
            gc.collect()
            cache["built"] = build(cache["data"])
        return cache["built"]

    return get_or_build


def slice_by_bytes(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Return slices that divide a binary array evenly into chunks of up to about `max_bytes`, never splitting a value."""
    offsets = buffers(values)[1]
    target_offsets = np.linspace(
        0, offsets[-1], offsets[-1] // max_bytes + 1, endpoint=False
    )
    boundaries = np.union1d(
        np.searchsorted(offsets, target_offsets), [len(values)]
    ).tolist()
    return map(slice, boundaries, boundaries[1:])


def buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary array's bytes and its zero-based value offsets, including the end offset."""
    _, offsets, data = values.buffers()
    offset_dtype = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    offsets = np.frombuffer(offsets, offset_dtype, values.offset + len(values) + 1)[
        values.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and value offsets. This is the inverse of `buffers`."""
    int32_offsets = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, int32_offsets, pa.py_buffer(data)]
    )


def split_words(texts: pa.Array, lower: bool = False) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words, lowercasing A-Z if `lower` is set."""
    trimmed = pc.ascii_trim_whitespace(texts.cast(pa.binary()).view(pa.string()))
    trimmed = pc.ascii_lower(trimmed) if lower else trimmed
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.values.view(pa.binary()).dictionary_encode()
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), word_lists.offsets.to_numpy()
    )


def encode_row_keys(columns: list[np.ndarray] | np.ndarray) -> np.ndarray:
    """Encode each row of non-negative `columns` as one integer key, preserving row equality and sort order."""
    keys = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        radix = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >= 1 << 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * radix + column
    return keys


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each integer segment `values[offsets[i]:offsets[i + 1]]`. Empty segments sum to zero."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[offsets])


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to an Arrow filesystem and path."""
    if local_match := re.fullmatch(r"(?:file:(?://)?)?(/.*)", uri, re.DOTALL):
        return fs.LocalFileSystem(use_mmap=True), local_match[1]
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def write_table(table: pa.Table, uri: str) -> None:
    """Write an Arrow IPC file atomically, so that a task can safely run more than once."""
    filesystem, path = resolve_filesystem(uri)
    temp_path = f"{path}.draft-{uuid.uuid4().hex}"
    with (
        filesystem.open_output_stream(temp_path, compression=None) as file,
        pa.ipc.new_file(file, table.schema) as writer,
    ):
        writer.write_table(table)
    filesystem.move(temp_path, path)


def read_arrow_file(uri: str) -> pa.Table:
    """Read an Arrow IPC file, memory-mapping it on locally mounted storage and downloading it otherwise."""
    filesystem, path = resolve_filesystem(uri)
    return pa.ipc.open_file(filesystem.open_input_file(path)).read_all()
