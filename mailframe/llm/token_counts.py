"""Exact SentencePiece token counts, with large documents distributed across tasks using overlap resynchronisation.

A long text is split into chunks that overlap at each boundary (the `seam` column). Chunks are encoded independently,
with byte offsets, and adjacent chunks are merged at a token that both produced at the same offset. Such a merge point
is provably stable: a token sequence is the BPE encoding of its text if and only if every adjacent pair of tokens also
encodes to itself, and after the merge every adjacent pair was adjacent in one chunk's encoding.

Adjacent chunks may have no token in common, for example inside a long run of one character. Only those documents are
retried with larger overlaps, until their chunks align or they fit in a single chunk.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    array_repeat,
    arrow_udf,
    col,
    count_if,
    every,
    explode,
    greatest,
    inline,
    isnotnull,
    lead,
    least,
    length,
    lit,
    make_valid_utf8,
    map_keys,
    octet_length,
    replace,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from mailframe.llm.tasks import map_bytes, broadcast_with_worker_cache, text_or_empty
from mailframe.sources.scratch import materialize, materialize_with_metrics

CHUNK_BYTES = 32 << 10
OVERLAP_BYTES = 64

_OVERLAP_GROWTH_FACTOR = 16
_SPACE_MARK = "▁"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_DOCUMENT_KEY_COLUMNS = ["doc_id", "n_bytes", "digest"]

# `head` and `tail` map each token in that overlap, keyed by its start and end offsets, to its index in the chunk.
_CHUNK_SUMMARY_DDL = "n_tokens long, head map<long, long>, tail map<long, long>"
_OVERLAP_MAP_TYPE = pa.map_(pa.int64(), pa.int64())


def count_tokens(
    docs: DataFrame,
    model_file: str,
    chunk_bytes: int = CHUNK_BYTES,
    overlap_bytes: int = OVERLAP_BYTES,
) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens) for every row, excluding BOS and EOS tokens. Other columns are ignored.

    The model must be a SentencePiece BPE model with byte fallback and no text normalisation. A null or empty text
    has zero bytes and zero tokens. Duplicate rows and rows with null ids are preserved. The counts do not depend on
    `chunk_bytes` or on `overlap_bytes`, the initial distance by which a chunk extends past each boundary.
    """
    if not 0 < 2 * overlap_bytes <= chunk_bytes:
        raise ValueError("The overlap must be positive and at most half a chunk")
    model = Path(model_file).read_bytes()
    _check_lossless(model)
    counter = broadcast_with_worker_cache(docs.sparkSession, model, ChunkTokenCounter)

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    texts = texts.withColumn("n_bytes", octet_length("text").cast("long"))
    n_tokens = map_bytes(col("text"), lambda batch: counter().count(batch), "long")
    result_dfs = [
        texts.filter(col("n_bytes") <= chunk_bytes).select(
            "doc_id", "n_bytes", n_tokens.alias("n_tokens")
        )
    ]

    pending_df = texts.filter(col("n_bytes") > chunk_bytes).withColumn(
        "digest", sha2("text", 256)
    )
    while True:
        merged_df, metrics = materialize_with_metrics(
            _merge_chunk_counts(
                _encode_chunks(pending_df, counter, chunk_bytes, overlap_bytes)
            ),
            failed=count_if(~col("aligned")),
        )
        exploded_counts = explode(array_repeat("n_tokens", col("copies").cast("int")))
        result_dfs.append(
            merged_df.filter("aligned").select(
                "doc_id", "n_bytes", exploded_counts.alias("n_tokens")
            )
        )
        if not metrics["failed"]:
            return functools.reduce(DataFrame.union, result_dfs)
        pending_df = materialize(
            pending_df.join(merged_df.filter("NOT aligned"), "digest", "semi")
        )
        overlap_bytes *= _OVERLAP_GROWTH_FACTOR
        chunk_bytes = max(chunk_bytes, 2 * overlap_bytes)


class ChunkTokenCounter:
    """Executor-side tokenizer for `count_tokens`."""

    def __init__(self, model: bytes) -> None:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._encode = processor.encode
        self._piece_bytes = np.array(
            [
                (
                    1
                    if processor.is_byte(token)
                    else len(
                        processor.id_to_piece(token).replace(_SPACE_MARK, " ").encode()
                    )
                )
                for token in range(processor.get_piece_size())
            ]
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text, for texts that fit in a single chunk."""
        return pa.array(
            [len(self._encode(text)) for text in texts.to_pylist()], pa.int64()
        )

    def summarize(
        self, chunk: bytes, start: int, head_end: int, tail_start: int
    ) -> dict:
        """Return the token count and the head and tail overlap tokens of a chunk beginning at byte offset `start`.

        Partial UTF-8 characters at either end of the chunk are dropped.
        """
        stripped_chunk = chunk.lstrip(_CONTINUATION_BYTES)
        start += len(chunk) - len(stripped_chunk)
        valid_utf8 = stripped_chunk.decode(errors="ignore").encode()
        lengths = self._piece_bytes[self._encode(valid_utf8)]
        # Compute offsets backward from the end, because the model prepends a dummy space to the text.
        ends = start + len(valid_utf8) - lengths.sum() + np.cumsum(lengths)
        starts = ends - lengths

        def get_overlap_tokens(in_overlap: np.ndarray) -> list[tuple[int, int]]:
            indices = np.flatnonzero(in_overlap & (starts >= start))
            return list(
                zip((starts[indices] << 32 | ends[indices]).tolist(), indices.tolist())
            )

        return {
            "n_tokens": len(lengths),
            "head": get_overlap_tokens(ends <= head_end),
            "tail": get_overlap_tokens(starts >= tail_start),
        }


def _encode_chunks(
    texts: DataFrame, counter: Callable[[], ChunkTokenCounter], size: int, overlap: int
) -> DataFrame:
    """Return one row per chunk of each distinct document, with its summary and the document's row count (`copies`)."""

    @arrow_udf(_CHUNK_SUMMARY_DDL)
    def summarize(chunks: pa.Array, boundaries: pa.Array) -> pa.Array:
        summaries = [
            counter().summarize(
                chunk.as_py(),
                max(0, boundary - overlap),
                boundary + overlap,
                boundary + size - overlap,
            )
            for chunk, boundary in zip(chunks, boundaries.to_pylist())
        ]
        return pa.array(
            summaries,
            pa.struct(
                {
                    "n_tokens": pa.int64(),
                    "head": _OVERLAP_MAP_TYPE,
                    "tail": _OVERLAP_MAP_TYPE,
                }
            ),
        )

    def extract_chunk(boundary):
        start = greatest(boundary - overlap, lit(0))
        end = least(boundary + size + overlap, col("size"))
        return struct(
            boundary.alias("seam"),
            substring("text", start + 1, end - start).alias("chunk"),
        )

    # Apply the two substitutions the model would make anyway, so each token spans as many bytes as its piece.
    normalised_text = replace(make_valid_utf8("text"), lit(_SPACE_MARK), lit(" ")).cast(
        "binary"
    )
    return (
        texts.withColumn("text", normalised_text)
        .withColumn("size", length("text").cast("long"))
        .select(
            *_DOCUMENT_KEY_COLUMNS,
            inline(
                transform(sequence(lit(0), col("size") - 1, lit(size)), extract_chunk)
            ),
        )
        .groupBy(*_DOCUMENT_KEY_COLUMNS, "seam", "chunk")
        .agg(F.count("*").alias("copies"))
        .select(
            *_DOCUMENT_KEY_COLUMNS,
            "seam",
            "copies",
            summarize.asNondeterministic()("chunk", "seam").alias("summary"),
        )
        .select(*_DOCUMENT_KEY_COLUMNS, "seam", "copies", "summary.*")
    )


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Aggregate chunk counts per document. `n_tokens` is valid only if every chunk boundary is `aligned`."""
    next_head = col("following")
    first_common_token = array_min(
        array_intersect(map_keys("tail"), map_keys(next_head))
    )
    net_tokens = try_element_at("tail", "shared") - try_element_at(next_head, "shared")
    return (
        chunks.withColumn(
            "following",
            lead("head").over(
                Window.partitionBy(*_DOCUMENT_KEY_COLUMNS).orderBy("seam")
            ),
        )
        .withColumn("shared", first_common_token)
        .withColumn(
            "gained", when(next_head.isNull(), col("n_tokens")).otherwise(net_tokens)
        )
        .groupBy(*_DOCUMENT_KEY_COLUMNS, "copies")
        .agg(
            F.sum("gained").alias("n_tokens"),
            every(isnotnull("gained")).alias("aligned"),
        )
    )


def _check_lossless(model: bytes) -> None:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    probe = "A  \uff21\te\u0301 \U000f0000\n"
    if processor.decode(processor.encode(probe)) != probe:
        raise ValueError(
            "The model must have byte fallback and leave text unnormalised"
        )
