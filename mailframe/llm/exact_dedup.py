"""Exact deduplication that shuffles about two bytes per unique document, and full text only for duplicate candidates.

1. Each partition sorts short fingerprints of its texts and sends them, Golomb-coded, to the reducers that own their
   ranges. A partition sends each fingerprint at most twice, however often it occurs. To keep messages large, reducers
   form a square grid: a partition writes to one relay per grid row, and each relay merges its input per reducer in
   that row.
2. Each reducer responds to every message with a bitmap of the fingerprints it received more than once, and the relays
   convert those into bitmaps for the partitions' original messages.
3. The partitions are scanned again, and each reads its own responses from the shared checkpoint directory. Rows whose
   fingerprint occurred only once are unique. The rest are candidates, which are shuffled and compared byte by byte.

Messages and responses are materialized, so any task can be retried. A row that lands in a different partition on the
second scan gets the same result: correctness never depends on the partitioning or on the absence of hash collisions.

Texts are equal if they are identical after collapsing each run of ASCII whitespace to one space. Null is treated as
empty, and long texts are compared in full. The row with the smallest `doc_id` in each group is kept. Null ids sort
last, and only one row is kept in an exact tie.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from mailframe.llm.bit_codes import golomb_decode, golomb_encode
from mailframe.llm.mailboxes import (
    KeyValueArrays,
    read_lookup_partition,
    write_lookup,
    add_lookup_column,
)
from mailframe.llm.tasks import text_or_empty
from mailframe.operators.joins import join_dimension
from mailframe.operators.sizing import get_shuffle_partitions
from mailframe.sources.scratch import discard, materialize

FALSE_POSITIVE_RATE = 0.001

# Target maximum number of fingerprints per reducer, and the minimum that justifies a separate reducer.
_OWNER_FINGERPRINTS = 4_000_000
_MIN_OWNER_FINGERPRINTS = 10_000

_MESSAGE_SCHEMA = "sender int, receiver int, code binary"
_RESPONSE_SCHEMA = f"{_MESSAGE_SCHEMA}, repeated binary"
# Matches any run of whitespace except a single space, which is already normalized.
_IRREGULAR_WHITESPACE = r"[\x09-\x0D\x20](?:[\x09-\x0D\x20]++|(?<!\x20))"


def find_duplicate_groups(
    docs: DataFrame, false_suspect_rate: float = FALSE_POSITIVE_RATE
) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept, text_sha256) for every row. Other input columns are ignored.

    `keep_id` identifies the row retained among the `group_size` rows with the same text, and `text_sha256` is the
    hash of the normalized text. `false_suspect_rate` is the false positive rate, i.e. the fraction of unique texts
    that are shuffled unnecessarily. It does not affect the result.
    """
    flagged_df = materialize(
        mark_duplicate_candidates(
            docs.select("doc_id", "text"), false_suspect_rate
        ).select(
            "row.doc_id",
            monotonically_increasing_id().alias("place"),
            _digest("evened").alias("text_sha256"),
            when(col("suspect"), col("evened")).alias("evened"),
            "suspect",
        )
    )
    unique_df = flagged_df.filter("NOT suspect").selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size", "true AS kept", "text_sha256"
    )
    candidates_df = flagged_df.filter("suspect")
    groups_df = candidates_df.groupBy("text_sha256", "evened").agg(
        F.min(struct(isnull("doc_id"), "doc_id", "place")).alias("keeper"),
        count("*").alias("group_size"),
    )
    # The groupBy already compared the full texts, so the hash alone is a safe join key unless there is a collision.
    groups_by_hash_df = materialize(groups_df.drop("evened"))
    if groups_by_hash_df.groupBy("text_sha256").count().filter("count > 1").isEmpty():
        verified_df = join_dimension(
            candidates_df.drop("evened"), groups_by_hash_df, "text_sha256"
        )
    else:
        verified_df = join_dimension(
            candidates_df, groups_df, ["text_sha256", "evened"]
        )
    return unique_df.union(
        verified_df.selectExpr(
            "doc_id",
            "keeper.doc_id",
            "group_size",
            "place = keeper.place",
            "text_sha256",
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, false_suspect_rate: float = FALSE_POSITIVE_RATE
) -> DataFrame:
    """Return one row per distinct normalized text, with all columns unchanged."""
    flagged_df = mark_duplicate_candidates(docs, false_suspect_rate)
    first_row = min_by(
        "row", struct(isnull("row.doc_id"), "row.doc_id", xxhash64("row.text"))
    )
    # Partial aggregation deduplicates within each task first. The hash key lets the sort skip most text comparisons.
    deduped_df = (
        flagged_df.filter("suspect")
        .groupBy(xxhash64("evened"), "evened")
        .agg(first_row.alias("row"))
    )
    return (
        flagged_df.filter("NOT suspect")
        .select("row.*")
        .union(deduped_df.select("row.*"))
    )


def mark_duplicate_candidates(
    docs: DataFrame, false_suspect_rate: float = FALSE_POSITIVE_RATE
) -> DataFrame:
    """Run the fingerprint exchange and flag duplicate candidates without shuffling the rows.

    Returns the original row as a struct (`row`), its normalized text (`evened`) and the candidate flag (`suspect`).
    """
    if not 0 < false_suspect_rate <= 1:
        raise ValueError("The rate of false suspects must be above 0 and at most 1")
    spark = docs.sparkSession
    n_rows = max(1, docs.count())
    n_reducers = max(
        math.ceil(n_rows / _OWNER_FINGERPRINTS),
        min(get_shuffle_partitions(spark), math.ceil(n_rows / _MIN_OWNER_FINGERPRINTS)),
    )
    grid_size = math.isqrt(n_reducers - 1) + 1
    span = min(
        math.ceil(n_rows / false_suspect_rate / grid_size**2), (1 << 56) // grid_size**2
    )
    normalized_df = docs.select(
        struct("*").alias("row"), normalized_text().alias("evened")
    )
    fingerprint = pmod(xxhash64("evened"), lit(span * grid_size**2))

    fingerprints_df = normalized_df.select(spark_partition_id(), fingerprint)
    messages_df = materialize(
        fingerprints_df.mapInArrow(
            functools.partial(_send, span=span * grid_size), _MESSAGE_SCHEMA
        )
    )
    responses_path = write_lookup(exchange_fingerprints(messages_df, grid_size, span))
    discard(messages_df)
    read_responses = functools.partial(_read_sender_responses, responses_path)
    return add_lookup_column(
        normalized_df, "suspect", fingerprint, responses_path, read_responses, "boolean"
    ).fillna(True, "suspect")


def exchange_fingerprints(sent: DataFrame, grid_size: int, span: int) -> DataFrame:
    """Return the messages in `sent`, each with a bitmap of its duplicate fingerprints.

    Messages are routed through a `grid_size` by `grid_size` grid of reducers, each owning `span` fingerprint values.
    """

    def forward_messages(relay_key: tuple, messages: pa.Table) -> pa.Table:
        return _messages(
            relay_key[0].as_py(), np.concatenate(_decode_fingerprints(messages)), span
        )

    def flag_duplicates(messages: pa.Table) -> pa.Table:
        received = np.sort(np.concatenate(_decode_fingerprints(messages)))
        return _with_duplicate_bitmaps(
            messages, received[1:][received[1:] == received[:-1]]
        )

    def relay_responses(messages: pa.Table, responses: pa.Table) -> pa.Table:
        fingerprints, is_duplicate = _decode_duplicate_flags(responses)
        return _with_duplicate_bitmaps(messages, np.sort(fingerprints[is_duplicate]))

    relay_groups = sent.withColumns(
        {"relay": col("sender") % grid_size, "row": col("receiver")}
    ).groupBy("relay", "row")
    responses_df = (
        relay_groups.applyInArrow(forward_messages, _MESSAGE_SCHEMA)
        .groupBy("receiver")
        .applyInArrow(flag_duplicates, _RESPONSE_SCHEMA)
    )
    keyed_responses_df = responses_df.withColumns(
        {"relay": col("sender"), "row": expr(f"INT(receiver DIV {grid_size})")}
    )
    return relay_groups.cogroup(
        keyed_responses_df.groupBy("relay", "row")
    ).applyInArrow(relay_responses, _RESPONSE_SCHEMA)


def normalized_text() -> Column:
    """Return `text` with whitespace runs collapsed to one space and null replaced by an empty string."""
    return regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE, " ")


def _digest(column: str) -> Column:
    return sha2(column, 256)


def _send(batches: Iterator[pa.RecordBatch], span: int) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        senders, fingerprints = pa.Table.from_batches(partition_batches).columns
        yield from _messages(
            senders[0].as_py(), fingerprints.to_numpy(), span
        ).to_batches()


def _messages(sender: int, fingerprints: np.ndarray, span: int) -> pa.Table:
    """Build one message per non-empty range: the first fingerprint in eight bytes, then the Golomb-coded deltas."""
    distinct, counts = np.unique(fingerprints, return_counts=True)
    values = np.repeat(distinct, np.minimum(counts, 2))
    receivers, starts = np.unique(values // span, return_index=True)
    return pa.table(
        {
            "sender": np.full(len(receivers), sender, np.int32),
            "receiver": receivers.astype(np.int32),
            "code": [
                int(chunk[0]).to_bytes(8) + golomb_encode(chunk - chunk[0])
                for chunk in np.split(values, starts[1:])
            ],
        }
    )


def _decode_fingerprints(messages: pa.Table) -> list[np.ndarray]:
    return [
        int.from_bytes(payload[:8]) + golomb_decode(payload[8:])
        for payload in messages["code"].to_pylist()
    ]


def _with_duplicate_bitmaps(
    messages: pa.Table, sorted_duplicates: np.ndarray
) -> pa.Table:
    """Add a `repeated` bitmap to each message, marking the fingerprints that appear in `sorted_duplicates`."""
    masks = (
        sorted_duplicates.searchsorted(chunk)
        < sorted_duplicates.searchsorted(chunk, "right")
        for chunk in _decode_fingerprints(messages)
    )
    bitmaps = pa.array([np.packbits(mask).tobytes() for mask in masks])
    return messages.select(["sender", "receiver", "code"]).append_column(
        "repeated", bitmaps
    )


def _decode_duplicate_flags(responses: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode responses into an array of fingerprints and a matching array of duplicate flags."""
    chunks = _decode_fingerprints(responses)
    bitmaps = responses["repeated"].to_pylist()
    flags = [
        np.unpackbits(np.frombuffer(bitmap, np.uint8), count=len(chunk))
        for chunk, bitmap in zip(chunks, bitmaps)
    ]
    return np.concatenate(chunks), np.concatenate(flags).view(bool)


def _read_sender_responses(answered: str, sender: int) -> KeyValueArrays | None:
    tables = list(filter(len, read_lookup_partition(answered, sender)))
    return (
        tuple(map(pa.array, _decode_duplicate_flags(pa.concat_tables(tables))))
        if tables
        else None
    )
