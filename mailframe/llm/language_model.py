"""Train and score with an unpruned, corpus-wide n-gram model that is too large for a single machine.

The model uses interpolated absolute discounting over an add-one unigram distribution. It is stored as a directory of
files that tasks memory-map one at a time: the vocabulary, sharded by word, and Elias-Fano tries (`ngram_trie`), sharded
by the leading bigram of each n-gram, which spreads even the most frequent word across all shards. The few hot bigrams
that would still cause skew are split further by the third word. Both shard counts scale with the corpus.

Nothing is broadcast; lookup requests are shuffled to the shards instead. Texts are processed in blocks of a few
megabytes, and each block sends each shard one compressed message with its deduplicated words or n-grams.
Blocks and responses are materialized and shards are written atomically, so any task can be safely retried.

Texts are tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending one end token.
"""

from __future__ import annotations

import functools
import itertools
import json
import math
import zlib
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftright,
)

from mailframe.llm.bit_codes import pack_columns, unpack_columns
from mailframe.llm.ngram_trie import (
    PROBABILITY_CODEBOOK,
    Trie,
    build_trie,
    quantise_probabilities,
)
from mailframe.llm.tasks import (
    read_arrow_file,
    encode_row_keys,
    slice_by_bytes,
    split_words,
    text_or_empty,
    write_table,
)
from mailframe.session import overriding
from mailframe.sources.filesystem import Folder
from mailframe.sources.scratch import discard, materialize, materialize_with_metrics

ORDER = 3
DISCOUNT = 0.9
BLOCK_BYTES = 8 << 20
SHARD_TOKENS = 1_500_000

# A vocabulary shard covers this many bytes of text for each token that a trie shard covers.
_WORD_SHARD_BYTES = 20
# A bigram is split if it exceeds both these fractions, of a shard and of the corpus, so at most 20,000 are split.
_SPLIT_SHARD_SHARE = 1 / 8
_SPLIT_CORPUS_SHARE = 1 / 20_000

# Block-local id 0 is the empty word, which ends a text and is the context for the next text's first word.
_END_TOKEN_ID = 0
_UNKNOWN_WORD_ID = 0

_MESSAGE_DDL = "block int, shard int, data binary"
_MESSAGE_SCHEMA = pa.schema(
    {"block": pa.int32(), "shard": pa.int32(), "data": pa.binary()}
)
_WORD_LIST_TYPE = pa.list_(
    pa.struct({"shard": pa.int32(), "words": pa.binary(), "counts": pa.binary()})
)
_SCORES_DDL = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)

_STEP_SPARK_CONF = {
    # Each step materializes its output, so its shuffle files can be deleted immediately instead of accumulating.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small because each row holds an entire block.
    "spark.sql.parquet.columnarReaderBatchSize": 4,
    "spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20,
}


class LanguageModel(NamedTuple):
    """Model metadata: storage location, sharding, training token count and vocabulary size.

    Each entry of `split_pairs` holds a hot bigram's two word ids and its count. The follower counts (numbers of
    distinct next words) of these bigrams are stored as one extra vocabulary shard.
    """

    location: str
    order: int
    discount: float
    word_shards: int
    trie_shards: int
    n_tokens: int = 0
    n_words: int = 0
    split_pairs: Sequence[Sequence[int]] = ()

    def file(self, kind: str, shard: int) -> str:
        """Return the path of a shard file, where `kind` is 'words', 'followers' or 'trie'."""
        return f"{self.location}/{kind}-{shard:05d}.arrow"


class _TokenBlocks(NamedTuple):
    """`count` tokenized blocks, one per row and numbered from 0, and the materialized tables that back them."""

    rows: DataFrame
    stored: list[DataFrame]
    count: int
    n_tokens: int

    def followed_by(self, other: _TokenBlocks) -> _TokenBlocks:
        rows = self.rows.union(
            other.rows.withColumn("block", col("block") + self.count)
        )
        return _TokenBlocks(
            rows,
            self.stored + other.stored,
            self.count + other.count,
            self.n_tokens + other.n_tokens,
        )


def train_model(
    docs: DataFrame,
    location: str,
    order: int = ORDER,
    discount: float = DISCOUNT,
    block_bytes: int = BLOCK_BYTES,
    shard_tokens: int = SHARD_TOKENS,
) -> LanguageModel:
    """Count all n-grams in the `text` column and write the model to `location`, a new or empty directory.

    Null texts are treated as empty and duplicate rows are all counted. Empty input yields a model that assigns
    probability 1 to everything. `block_bytes` and `shard_tokens` control task size and do not affect scores.
    """
    model, blocks = _train(docs, location, order, discount, block_bytes, shard_tokens)
    discard(*blocks.stored)
    return model


def load_model(spark: SparkSession, location: str) -> LanguageModel:
    """Load a model written by `train_model`."""
    folder = Folder(spark, location)
    return LanguageModel(**json.loads(folder.read_text("model.json")))._replace(
        location=folder.location
    )


def score_texts(
    docs: DataFrame, model: LanguageModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return (doc_id, n_tokens, n_known, base_score, score) for each input row, ignoring extra columns.

    `score` is the log10 probability of the whole text under the model, and `base_score` under the unigram distribution
    alone. A null or empty text is scored as just the end token, and a very long text gets its own block. Duplicate
    rows and rows with null ids each produce an output row.
    """
    return _score(_build_token_blocks(docs, model.word_shards, block_bytes), model)


def train_and_score(
    train_docs: DataFrame,
    other_docs: DataFrame,
    location: str,
    order: int = ORDER,
    discount: float = DISCOUNT,
) -> tuple[LanguageModel, DataFrame]:
    """Run `train_model` on `train_docs` and `score_texts` on both inputs, tokenizing each text only once."""
    model, blocks = _train(
        train_docs, location, order, discount, BLOCK_BYTES, SHARD_TOKENS
    )
    return model, _score(
        blocks.followed_by(
            _build_token_blocks(other_docs, model.word_shards, BLOCK_BYTES)
        ),
        model,
    )


def _train(
    docs: DataFrame,
    location: str,
    order: int,
    discount: float,
    block_bytes: int,
    shard_tokens: int,
) -> tuple[LanguageModel, _TokenBlocks]:
    if order < 2 or not 0 < discount < 1:
        raise ValueError(
            "The order must be at least 2, and the discount between 0 and 1"
        )
    spark = docs.sparkSession
    folder = Folder(spark, location)
    if folder.names():
        raise FileExistsError(location)
    folder.create()
    n_bytes = _sum_counts(docs.select(octet_length("text").alias("n")))
    word_shards = _choose_num_tasks(spark, n_bytes, _WORD_SHARD_BYTES * shard_tokens)
    blocks = _build_token_blocks(docs, word_shards, block_bytes)
    model = LanguageModel(
        folder.location,
        order,
        discount,
        word_shards,
        _choose_num_tasks(spark, blocks.n_tokens, shard_tokens),
    )
    with overriding(spark, _STEP_SPARK_CONF):
        vocab_sizes = _map_shards(
            _explode_word_lists(blocks),
            model.word_shards,
            _write_vocab_shard,
            model,
            "n long",
        )
        model = model._replace(
            n_tokens=blocks.n_tokens, n_words=_sum_counts(vocab_sizes)
        )

        indexed_blocks = _attach_vocab_entries(blocks, model, with_followers=False)
        if order > 2 and model.trie_shards > 1:
            model = model._replace(split_pairs=_find_hot_bigrams(indexed_blocks, model))
        ngrams = indexed_blocks.mapInArrow(
            functools.partial(_emit_ngram_messages, model=model, counted=True),
            _MESSAGE_DDL,
        )
        followers = _map_shards(ngrams, model.trie_shards, _write_trie, model)
        _sum_counts(
            _map_shards(
                followers,
                model.word_shards + 1,
                _write_follower_counts,
                model,
                "n long",
            )
        )
        discard(indexed_blocks)
    folder.add_text("model.json", json.dumps(model._asdict()))
    return model, blocks


def _score(blocks: _TokenBlocks, model: LanguageModel) -> DataFrame:
    spark = blocks.rows.sparkSession
    with overriding(spark, _STEP_SPARK_CONF):
        indexed_blocks = _attach_vocab_entries(blocks, model, with_followers=True)
        discard(*blocks.stored)
        # Use several tasks per trie shard when the corpus is much larger than the model.
        tasks_per_shard = math.ceil(
            _choose_num_tasks(spark, blocks.n_tokens, 4 * SHARD_TOKENS)
            / model.trie_shards
        )
        responses = materialize(
            indexed_blocks.mapInArrow(
                functools.partial(_emit_ngram_messages, model=model, counted=False),
                _MESSAGE_DDL,
            )
            .repartitionById(
                tasks_per_shard * model.trie_shards,
                col("shard") * tasks_per_shard + pmod(F.hash("block"), tasks_per_shard),
            )
            .mapInArrow(functools.partial(_look_up_ngrams, model=model), _MESSAGE_DDL)
        )
        score_fn = functools.partial(_score_block, model)
        scores = materialize(
            _map_blocks_with_responses(
                indexed_blocks, blocks.count, responses, score_fn, _SCORES_DDL
            )
        )
        discard(indexed_blocks, responses)
    return scores


def _build_token_blocks(
    docs: DataFrame, word_shards: int, block_bytes: int
) -> _TokenBlocks:
    """Materialize one row per block, with tokens dictionary-encoded against a block-local vocabulary."""

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], block_bytes // 8 + 1):
                buffer.append(batch[row_slice])
                if sum(rows.nbytes for rows in buffer) >= block_bytes:
                    yield _encode_block(pa.concat_batches(buffer), word_shards)
                    buffer = []
        if buffer:
            yield _encode_block(pa.concat_batches(buffer), word_shards)

    schema = (
        "doc_ids array<long>, n_tokens long, tokens binary, homes binary,"
        " lists array<struct<shard: int, words: binary, counts: binary>>"
    )
    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    materialized, metrics = materialize_with_metrics(
        texts.mapInArrow(encode_blocks, schema).withColumn(
            "block", monotonically_increasing_id()
        ),
        n=F.sum("n_tokens"),
    )
    # monotonically_increasing_id holds the partition id in the high bits and the row index in the low 33 bits.
    partition_sizes = dict(
        materialized.groupBy(shiftright("block", 33)).count().collect()
    )
    offsets = list(
        itertools.accumulate(
            (
                partition_sizes.get(partition, 0)
                for partition in range(max(partition_sizes, default=0) + 1)
            ),
            initial=0,
        )
    )
    partition_offset = from_json(lit(json.dumps(offsets)), "array<int>")[
        shiftright("block", 33)
    ]
    block_id = partition_offset + col("block") % (1 << 33)
    return _TokenBlocks(
        materialized.withColumn("block", block_id.cast("int")),
        [materialized],
        offsets[-1],
        metrics["n"] or 0,
    )


def _attach_vocab_entries(
    blocks: _TokenBlocks, model: LanguageModel, with_followers: bool
) -> DataFrame:
    """Replace each block's words with their vocabulary `entries`: id, count and follower count."""
    lookup_fn = functools.partial(_look_up_words, with_followers=with_followers)
    responses = _map_shards(
        _explode_word_lists(blocks).drop("counts"), model.word_shards, lookup_fn, model
    )
    schema = "block int, doc_ids array<long>, tokens binary, entries binary"
    return materialize(
        _map_blocks_with_responses(
            blocks.rows.drop("lists"),
            blocks.count,
            responses,
            _append_vocab_entries,
            schema,
        )
    )


def _find_hot_bigrams(
    indexed_blocks: DataFrame, model: LanguageModel
) -> list[tuple[int, int, int]]:
    """Return the bigrams to split, with counts. Only bigrams whose words both exceed the threshold need counting."""
    threshold = (
        max(_SPLIT_SHARD_SHARE / model.trie_shards, _SPLIT_CORPUS_SHARE)
        * model.n_tokens
    )

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, stream, (ids, word_counts, _) in _unpack_blocks(batches):
            is_frequent = (word_counts > threshold).take(stream)
            positions = np.flatnonzero(is_frequent[:-1] & is_frequent[1:])
            keys, counts = np.unique(
                stream[positions] * len(ids) + stream[positions + 1], return_counts=True
            )
            yield pa.record_batch(
                {"one": ids[keys // len(ids)], "two": ids[keys % len(ids)], "n": counts}
            )

    bigrams = (
        indexed_blocks.mapInArrow(count_bigrams, "one long, two long, n long")
        .groupBy("one", "two")
        .agg(F.sum("n").alias("n"))
    )
    return sorted(map(tuple, bigrams.filter(col("n") > threshold).collect()))


def _explode_word_lists(blocks: _TokenBlocks) -> DataFrame:
    return blocks.rows.select("block", inline("lists"))


def _map_shards(
    messages: DataFrame,
    n_shards: int,
    func: Callable,
    model: LanguageModel,
    schema: str = _MESSAGE_DDL,
) -> DataFrame:
    """Run `func(batches, shard, model)` in one task per shard, including shards with no messages."""

    def process_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches)
        message_batches = (
            batch.filter(batch["block"].is_valid())
            for batch in itertools.chain([first_batch], batches)
        )
        return func(
            filter(len, message_batches), first_batch["shard"][0].as_py(), model
        )

    sentinels = messages.sparkSession.range(n_shards, numPartitions=1).select(
        col("id").cast("int").alias("shard")
    )
    with_sentinels = messages.unionByName(sentinels, allowMissingColumns=True)
    return with_sentinels.repartitionById(n_shards, "shard").mapInArrow(
        process_shard, schema
    )


def _map_blocks_with_responses(
    blocks: DataFrame, count: int, answers: DataFrame, func: Callable, schema: str
) -> DataFrame:
    """Run `func(block, columns)` on each block, where `columns` are its responses concatenated in shard order."""

    def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        return func(
            block,
            np.hstack(
                [
                    unpack_columns(data)
                    for data in responses.sort_by("shard")["data"].to_pylist()
                ]
            ),
        )

    grouped_blocks, grouped_responses = (
        df.repartitionById(max(1, count), "block").groupBy("block")
        for df in (blocks, answers)
    )
    return grouped_blocks.cogroup(grouped_responses).applyInArrow(process_block, schema)


def _choose_num_tasks(spark: SparkSession, n_tokens: int, per_task: int) -> int:
    """Return enough tasks to cap each at `per_task` tokens, scaling up to one per core while each gets a tenth of that."""
    return max(
        1,
        math.ceil(n_tokens / per_task),
        min(spark.sparkContext.defaultParallelism, 10 * n_tokens // per_task),
    )


def _sum_counts(counts: DataFrame) -> int:
    return counts.agg(F.sum("n")).collect()[0][0] or 0


def _encode_block(rows: pa.RecordBatch, word_shards: int) -> pa.RecordBatch:
    tokenized = split_words(rows["text"], lower=True)
    tokens = np.insert(tokenized.codes + 1, tokenized.offsets[1:], _END_TOKEN_ID)
    words = pa.concat_arrays([pa.array([b""]), tokenized.distinct]).to_numpy(
        zero_copy_only=False
    )
    counts = np.bincount(tokens)
    shard_ids = np.fromiter(map(zlib.crc32, words), np.int64) % word_shards
    word_lists = [
        {
            "shard": shard,
            "words": zstandard.compress(b"\n".join(words[indices])),
            "counts": pack_columns(counts[indices]),
        }
        for shard, indices in _group_by_shard(shard_ids)
    ]
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays([0, len(rows)], rows["doc_id"]),
            "n_tokens": [len(tokens)],
            "tokens": [pack_columns(tokens)],
            "homes": [pack_columns(shard_ids)],
            "lists": pa.array([word_lists], _WORD_LIST_TYPE),
        }
    )


def _write_vocab_shard(
    batches: Iterator[pa.RecordBatch], shard: int, model: LanguageModel
) -> Iterator[pa.RecordBatch]:
    """Write a shard's words by descending frequency, so that frequent words get small ids and short codes."""
    totals = pa.schema({"word": pa.binary(), "count": pa.int64()}).empty_table()
    for batch in batches:
        counts = np.hstack(
            [unpack_columns(data) for data in batch["counts"].to_pylist()]
        )[0]
        merged = pa.concat_tables(
            [
                totals,
                pa.table({"word": _decode_word_lists(batch).values, "count": counts}),
            ]
        )
        totals = merged.group_by("word", use_threads=False).aggregate(
            [("count", "sum")]
        )
        totals = totals.rename_columns({"count_sum": "count"})
    write_table(
        totals.sort_by([("count", "descending"), ("word", "ascending")]),
        model.file("words", shard),
    )
    yield pa.record_batch({"n": [len(totals)]})


def _look_up_words(
    batches: Iterator[pa.RecordBatch],
    shard: int,
    model: LanguageModel,
    with_followers: bool,
) -> Iterator[pa.RecordBatch]:
    vocab, counts = read_arrow_file(model.file("words", shard)).columns
    ids = np.arange(len(vocab)) * model.word_shards + shard + 1
    followers = (
        read_arrow_file(model.file("followers", shard))["followers"].to_numpy()
        if with_followers
        else 0 * ids
    )
    entries = np.column_stack(
        [np.stack([ids, counts.to_numpy(), followers]), (_UNKNOWN_WORD_ID, 0, 0)]
    )
    for batch in batches:
        requests = _decode_word_lists(batch)
        ranks = np.split(
            pc.index_in(requests.values, vocab).fill_null(-1).to_numpy(),
            requests.offsets.to_numpy()[1:-1],
        )
        yield _build_response_batch(
            batch, [pack_columns(*entries[:, indices]) for indices in ranks]
        )


def _append_vocab_entries(block: pa.Table, answers: np.ndarray) -> pa.Table:
    entries = _restore_request_order(
        answers, unpack_columns(block["homes"][0].as_py())[0]
    )
    return block.select(["block", "doc_ids", "tokens"]).append_column(
        "entries", [[pack_columns(*entries)]]
    )


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each block's id, its tokens prefixed with an end token, and its vocabulary entries."""
    for batch in batches:
        for block, tokens, entries in zip(
            batch["block"], batch["tokens"], batch["entries"]
        ):
            yield block.as_py(), np.append(
                _END_TOKEN_ID, unpack_columns(tokens.as_py())
            ), unpack_columns(entries.as_py())


def _emit_ngram_messages(
    batches: Iterator[pa.RecordBatch], model: LanguageModel, counted: bool
) -> Iterator[pa.RecordBatch]:
    for block, stream, (ids, word_counts, _) in _unpack_blocks(batches):
        ngrams, starts, inverse = _find_distinct_ngrams(stream, ids, model.order)
        columns = (
            [*ngrams, np.bincount(inverse), word_counts[stream[starts]]]
            if counted
            else ngrams
        )
        yield _messages(
            block,
            _assign_trie_shards(
                ngrams, _find_bigram_indices(model.split_pairs, ngrams), model
            ),
            columns,
        )


def _write_trie(
    batches: Iterator[pa.RecordBatch], shard: int, model: LanguageModel
) -> Iterator[pa.RecordBatch]:
    chunks = [np.empty((model.order + 2, 0), np.int64)]
    n_pending = 0
    for data in (data for batch in batches for data in batch["data"].to_pylist()):
        chunks.append(unpack_columns(data))
        # Every block sends the most frequent n-grams, so merge counts periodically to limit memory use.
        if (n_pending := n_pending + chunks[-1].shape[1]) > max(
            SHARD_TOKENS, chunks[0].shape[1]
        ):
            chunks = [_merge_ngram_counts(np.hstack(chunks))]
            n_pending = 0
    records = np.hstack(chunks)
    chunks.clear()
    ngrams = records[:-2]
    split = _find_bigram_indices(model.split_pairs, records)
    bigram_counts = np.array([*(count for *_, count in model.split_pairs), 0])[split]
    trie, (words, followers) = build_trie(
        ngrams, records[-2], records[-1], bigram_counts, model.discount
    )
    write_table(trie, model.file("trie", shard))
    ranks, shard_ids = np.divmod(words - 1, model.word_shards)
    yield _messages(shard, shard_ids, [ranks, followers])
    if len(hot_indices := np.flatnonzero(split >= 0)):
        _, distinct_indices = np.unique(
            encode_row_keys(ngrams[:3, hot_indices]), return_index=True
        )
        bigram_indices, followers = np.unique(
            split[hot_indices[distinct_indices]], return_counts=True
        )
        yield _messages(
            shard,
            np.full(len(bigram_indices), model.word_shards),
            [bigram_indices, followers],
        )


def _merge_ngram_counts(records: np.ndarray) -> np.ndarray:
    """Deduplicate (n-gram, count, first-word count) records, one per column, summing the counts of each n-gram."""
    order = np.argsort(keys := encode_row_keys(records[:-2]))
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    merged = records[:, order[group_starts]]
    merged[-2] = np.add.reduceat(records[-2, order], group_starts)
    return merged


def _write_follower_counts(
    batches: Iterator[pa.RecordBatch], shard: int, model: LanguageModel
) -> Iterator[pa.RecordBatch]:
    size = len(
        model.split_pairs
        if shard == model.word_shards
        else read_arrow_file(model.file("words", shard))
    )
    # No trie reports the second word of a split bigram as a follower of the first, so count those here.
    ranks, shard_ids = np.divmod(
        np.array([first_word - 1 for first_word, *_ in model.split_pairs], np.int64),
        model.word_shards,
    )
    totals = np.bincount(ranks[shard_ids == shard], minlength=size)
    for batch in batches:
        for ranks, followers in map(unpack_columns, batch["data"].to_pylist()):
            totals[ranks] += followers
    write_table(pa.table({"followers": totals}), model.file("followers", shard))
    yield pa.record_batch({"n": [totals.sum()]})


def _look_up_ngrams(
    batches: Iterator[pa.RecordBatch], model: LanguageModel
) -> Iterator[pa.RecordBatch]:
    load_trie = functools.lru_cache(1)(
        lambda shard: Trie(read_arrow_file(model.file("trie", shard)))
    )
    for batch in batches:
        for shard, indices in _group_by_shard(batch["shard"].to_numpy()):
            messages = batch.take(indices)
            requests = list(map(unpack_columns, messages["data"].to_pylist()))
            codes = np.hsplit(
                load_trie(shard).codes(np.hstack(requests)),
                np.cumsum([ngrams.shape[1] for ngrams in requests[:-1]]),
            )
            yield _build_response_batch(
                messages, [pack_columns(*response) for response in codes]
            )


def _score_block(
    model: LanguageModel, block: pa.Table, answers: np.ndarray
) -> pa.Table:
    ids, counts, followers = unpack_columns(block["entries"][0].as_py())
    stream = np.append(_END_TOKEN_ID, unpack_columns(block["tokens"][0].as_py()))
    ngrams, ngram_starts, inverse = _find_distinct_ngrams(stream, ids, model.order)
    split = _find_bigram_indices(model.split_pairs, ngrams)
    codes = _restore_request_order(
        answers.astype(np.uint16), _assign_trie_shards(ngrams, split, model)
    )
    if len(hot_indices := np.flatnonzero(split >= 0)):
        codes[:2, hot_indices] = _quantise_split_bigrams(
            model, split[hot_indices], counts[stream[ngram_starts[hot_indices]]]
        )
    codes = codes.take(inverse, axis=1)

    prev_tokens, tokens = stream[:-1], stream[1:]
    unigram = ((counts + 1) / (model.n_tokens + model.n_words + 1))[tokens]
    word_backoff = np.where(
        counts > 0, model.discount * followers / np.maximum(counts, 1), 1
    )
    probability = PROBABILITY_CODEBOOK[codes[0]] + word_backoff[prev_tokens] * unigram
    for lag in range(1, model.order - 1):
        # A token's higher-order context is the trie path of the n-gram that starts `lag` positions earlier.
        backoff = codes[2 * lag - 1, :-lag]
        share = codes[2 * lag, :-lag]
        matched = np.flatnonzero((backoff > 0) & (prev_tokens[lag:] != _END_TOKEN_ID))
        probability[matched + lag] *= PROBABILITY_CODEBOOK[backoff[matched]]
        probability[matched + lag] += PROBABILITY_CODEBOOK[share[matched]]

    doc_starts = np.flatnonzero(prev_tokens == _END_TOKEN_ID)
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "n_tokens": np.diff(doc_starts, append=len(tokens)),
            "n_known": np.add.reduceat(
                (counts > 0)[tokens], doc_starts, dtype=np.int64
            ),
            "base_score": np.add.reduceat(np.log10(unigram), doc_starts),
            # Clamp because rounding error can push a probability slightly above 1.
            "score": np.add.reduceat(np.log10(np.minimum(probability, 1)), doc_starts),
        }
    )


def _find_distinct_ngrams(
    stream: np.ndarray, ids: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted distinct n-grams, one start position for each, and the n-gram index at each position.

    N-grams that run past the end of their text are padded with the unknown word id.
    """
    unique_ids, dense_ids = np.unique(
        np.append(_UNKNOWN_WORD_ID, ids), return_inverse=True
    )
    words = np.pad(dense_ids[1:].astype(np.int32)[stream], (0, order))
    is_word = np.pad(stream != _END_TOKEN_ID, (0, order))
    size = len(stream) - 1
    columns = [words[:size]]
    within_text = np.ones(size, bool)
    for offset in range(1, order):
        columns.append(words[offset : offset + size] * within_text)
        within_text &= is_word[offset : offset + size]
    sort_order = np.argsort(keys := encode_row_keys(columns))
    is_new = np.diff(keys.take(sort_order), prepend=-1) > 0
    starts = sort_order[is_new]
    inverse = np.empty(size, np.int64)
    inverse[sort_order] = np.cumsum(is_new) - 1
    return (
        np.stack([unique_ids.take(column.take(starts)) for column in columns]),
        starts,
        inverse,
    )


def _quantise_split_bigrams(
    model: LanguageModel, split: np.ndarray, first_word_counts: np.ndarray
) -> np.ndarray:
    """Compute share and backoff codes for split bigrams, for which no single trie has complete statistics."""
    counts = np.array(model.split_pairs)[split, 2]
    followers = read_arrow_file(model.file("followers", model.word_shards))[
        "followers"
    ].to_numpy()[split]
    return quantise_probabilities(
        np.stack(
            [
                (counts - model.discount) / first_word_counts,
                model.discount * followers / counts,
            ]
        )
    )


def _find_bigram_indices(
    bigrams: Sequence[Sequence[int]], ngrams: np.ndarray
) -> np.ndarray:
    """Return the index of each n-gram's leading bigram in the sorted `bigrams`, or -1 if absent."""
    indices = np.full(ngrams.shape[1], -1)
    if bigrams:
        bigram_words = np.array(bigrams).T[:2]
        candidates = np.flatnonzero(
            np.isin(ngrams[0], bigram_words[0]) & np.isin(ngrams[1], bigram_words[1])
        )
        bigram_keys, query_keys = np.split(
            encode_row_keys(np.hstack([bigram_words, ngrams[:2, candidates]])),
            [len(bigrams)],
        )
        indices[candidates] = np.where(
            np.isin(query_keys, bigram_keys),
            np.searchsorted(bigram_keys, query_keys),
            -1,
        )
    return indices


def _assign_trie_shards(
    ngrams: np.ndarray, split: np.ndarray, model: LanguageModel
) -> np.ndarray:
    hashes = np.zeros(ngrams.shape[1], np.uint64)
    for words in (*ngrams[:2], *(ngrams[2:3] * (split >= 0))):
        hashes = ((hashes ^ hashes >> 32) + words.view(np.uint64)) * np.uint64(
            0x9E3779B97F4A7C15
        )
    return ((hashes >> 32) * model.trie_shards) >> 32


def _group_by_shard(shard_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (shard, indices) for each distinct shard id, in ascending order."""
    order = _argsort_by_shard(shard_ids)
    for indices in filter(
        len, np.split(order, np.flatnonzero(np.diff(shard_ids[order])) + 1)
    ):
        yield int(shard_ids[indices[0]]), indices


def _restore_request_order(answers: np.ndarray, shard_ids: np.ndarray) -> np.ndarray:
    """Invert the `_group_by_shard` permutation on the concatenated responses."""
    restored = np.empty_like(answers)
    restored[:, _argsort_by_shard(shard_ids)] = answers
    return restored


def _argsort_by_shard(shard_ids: np.ndarray) -> np.ndarray:
    return np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )


def _decode_word_lists(batch: pa.RecordBatch) -> pa.ListArray:
    return pc.split_pattern(
        pa.array(map(zstandard.decompress, batch["words"].to_pylist()), pa.binary()),
        b"\n",
    )


def _messages(
    sender: int, shard_ids: np.ndarray, columns: list[np.ndarray]
) -> pa.RecordBatch:
    messages = [
        {
            "block": sender,
            "shard": shard,
            "data": pack_columns(*(column.take(indices) for column in columns)),
        }
        for shard, indices in _group_by_shard(shard_ids)
    ]
    return pa.RecordBatch.from_pylist(messages, _MESSAGE_SCHEMA)


def _build_response_batch(
    requests: pa.RecordBatch, data: list[bytes]
) -> pa.RecordBatch:
    return requests.select(["block", "shard"]).append_column(
        "data", pa.array(data, pa.binary())
    )
