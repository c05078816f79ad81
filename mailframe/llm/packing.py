"""Bin-pack documents into as few training sequences as possible, splitting only those longer than one sequence.

Pieces of equal length are interchangeable, so the whole corpus is planned at once from its length histogram
(`packing_plan`), which has at most `capacity` rows. A range-partitioned sort then ranks the pieces, and each
piece's position in the plan is computed from its rank. This tolerates any skew in the length distribution.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from mailframe.llm import bpe
from mailframe.llm.mailboxes import join_lookup
from mailframe.llm.packing_plan import PackingPattern, plan_sequences
from mailframe.operators.numbering import assign_ids
from mailframe.session import overriding
from mailframe.sources.scratch import discard, materialize

SEQUENCE_CAPACITY = 4096

_RUN_COLUMNS = (
    "length",
    "first_sequence",
    "first_offset",
    "copies",
    "first_rank",
    "end_rank",
)
_BLOCKS_PER_RUN = 4
# Half the bytes of packed token ids are zeros, which the default codec compresses poorly.
_TOKEN_STORAGE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Tokenize each document, append `end_id` and split the result into pieces of at most `capacity` tokens.

    Returns (doc_id, piece, start, length, ids), where `start` is the piece's token offset in the document and `ids`
    is packed as in `bpe.encode`. A null or empty text yields one piece containing only `end_id`. Duplicate rows and
    null ids are processed like any others, and extra columns are ignored.
    """

    def slice_piece(start: Column) -> Column:
        return substring("ids", start * bpe.ID_BYTES + 1, lit(capacity * bpe.ID_BYTES))

    encoded = bpe.encode(docs.select("doc_id", "text"), tokenizer_path, packed=True)
    length = (F.length("ids") / bpe.ID_BYTES).cast("long")
    pieces = transform(sequence(lit(0), length - 1, lit(capacity)), slice_piece)
    return (
        encoded.withColumn(
            "ids", concat("ids", lit(end_id.to_bytes(bpe.ID_BYTES, "little")))
        )
        .select("doc_id", posexplode(pieces).alias("piece", "ids"))
        .withColumns({"start": col("piece").cast("long") * capacity, "length": length})
        .select("doc_id", "piece", "start", "length", "ids")
    )


def assign_sequence_positions(
    pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Add or replace a zero-based `sequence_id` and a zero-based, gapless `offset` in `pieces` (doc_id, piece, length).

    Other columns pass through. Pieces of equal length are ordered by a hash of (doc_id, piece), which spreads adjacent
    documents across sequences. Each duplicate row gets its own position. Raises ValueError if a length is null or not
    between 1 and `capacity`.
    """
    row = struct(
        *(
            pieces[column]
            for column in pieces.columns
            if column not in ("sequence_id", "offset")
        )
    )
    materialized = materialize(
        pieces.select(
            "length", xxhash64("doc_id", "piece").alias("draw"), row.alias("row")
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(materialized.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length between 1 and {capacity}"
        )
    ranked = assign_ids(materialized, "rank", ["length", "draw"], start=0)
    discard(materialized)

    return (
        _join_runs_by_rank_block(
            ranked,
            _build_run_table(plan_sequences(length_counts, capacity)),
            sum(length_counts.values()),
        )
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
            "first_offset + (rank - first_rank) % copies * length AS offset",
        )
    )


def pack_sequences(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Pack the output of `tokenize_into_pieces` using `assign_sequence_positions` and `assemble_sequences`.

    The layout is computed without the tokens and joined back map-side, so tokens are shuffled only once, by sequence.
    """
    keyed = pieces.select(
        "doc_id", "piece", "length", "ids", monotonically_increasing_id().alias("key")
    )
    with overriding(pieces.sparkSession, _TOKEN_STORAGE_CONF):
        materialized = materialize(keyed)
    layout = assign_sequence_positions(
        materialized.drop("ids").withColumn("sender", spark_partition_id()), capacity
    )
    positioned_pieces = join_lookup(
        materialized,
        "place",
        col("key"),
        layout.withColumn("answer", struct("sequence_id", "offset")),
    )
    return assemble_sequences(
        positioned_pieces.select("doc_id", "piece", "ids", "place.*")
    )


def assemble_sequences(positioned_pieces: DataFrame) -> DataFrame:
    """Concatenate pieces in offset order, returning (sequence_id, n_tokens, ids, doc_ids, pieces, offsets) per sequence."""
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    # A sequence's pieces come from all over the corpus, so partial aggregation before the shuffle would not help.
    return (
        positioned_pieces.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(
            sort_array(collect_list(struct("offset", "doc_id", "piece", "ids"))).alias(
                "parts"
            )
        )
        .withColumn("ids", ids)
        .selectExpr(
            "sequence_id",
            f"length(ids) DIV {bpe.ID_BYTES} AS n_tokens",
            "ids",
            "parts.doc_id AS doc_ids",
            "parts.piece AS pieces",
            "parts.offset AS offsets",
        )
    )


def _join_runs_by_rank_block(
    ranked: DataFrame, runs: pa.Table, n_pieces: int
) -> DataFrame:
    """Join each piece to the runs overlapping its rank block. Blocks outnumber runs, so most pieces match only one."""
    block_size = n_pieces // (_BLOCKS_PER_RUN * max(1, len(runs))) + 1
    blocks = expr(
        f"explode(sequence(first_rank DIV {block_size}, (end_rank - 1) DIV {block_size}))"
    )
    runs_by_block = (
        ranked.sparkSession.createDataFrame(runs)
        .drop("length")
        .withColumn("block", blocks)
    )
    return ranked.withColumn("block", expr(f"rank DIV {block_size}")).join(
        broadcast(runs_by_block), "block"
    )


def _build_run_table(patterns: list[PackingPattern]) -> pa.Table:
    """Build one row per (pattern, length) with the range of piece ranks it covers, ordered by ascending length."""
    slots, sequence_id = [], 0
    for copies_by_length, n_sequences in patterns:
        offset = 0
        for length, copies in sorted(copies_by_length.items(), reverse=True):
            slots.append((length, sequence_id, offset, copies, n_sequences))
            offset += length * copies
        sequence_id += n_sequences
    rows, rank = [], 0
    for *slot_key, copies, n_sequences in sorted(slots):
        rows.append(
            dict(
                zip(
                    _RUN_COLUMNS, (*slot_key, copies, rank, rank + copies * n_sequences)
                )
            )
        )
        rank += copies * n_sequences
    return pa.Table.from_pylist(
        rows, pa.schema(dict.fromkeys(_RUN_COLUMNS, pa.int64()))
    )
