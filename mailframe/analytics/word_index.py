"""A persistent positional inverted index for word and phrase search without rescanning the emails.

A word is a lower-cased run of letters and decimal digits. Positions are 1-based and counted separately for subject
and body. The index has one posting per word and email, built within each email's row so that no text is shuffled.
It is a `KeyedTable`: a search reads only the pages for its query words, and the postings of a very common word are
spread over many files.
"""

from __future__ import annotations

import dataclasses
import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    get,
    inline,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from mailframe.functions.text import let
from mailframe.operators.joins import join_dimension
from mailframe.operators.sizing import (
    estimate_input_bytes,
    compute_scan_split_bytes,
    repartition_small_scan,
)
from mailframe.session import overriding
from mailframe.sources.keyed_tables import KeyedTable
from mailframe.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from mailframe.sources.snapshots import Snapshot

# Postings are (word, email_id, subject, body), where subject and body are arrays of ascending positions.
# The second table tracks the IDs of all indexed emails.
POSTINGS_TABLE = KeyedTable(
    "postings", ("word", "email_id"), page_rows=2048, insert_only=True
)
INDEXED_EMAILS_TABLE = KeyedTable("indexed_emails", ("email_id",), insert_only=True)

FIELDS = ("subject", "body")

# Each task sorts one bucket of postings. Buckets are sized to split the rows evenly across cores, subject to this
# minimum row count and approximate byte limit, so larger inputs produce more tasks rather than larger ones.
_MIN_BUCKET_ROWS = 100_000
_SORT_BYTES = 128 << 20
# Sort memory used by a small posting. A posting with a long word or many positions is weighted as several.
_POSTING_BYTES = 160
# A row group is read by a single task, so keep those of the unsorted postings much smaller than a full bucket.
_ROW_GROUP_ROWS = 100_000


def add_to_index(emails: DataFrame, folder: str) -> Snapshot:
    """Add `emails` (email_id, subject, body) to the index in `folder`, creating it if needed; see `stage_emails`."""
    with scratch_scope(emails.sparkSession):
        return stage_emails(
            emails, Snapshot.latest(emails.sparkSession, folder)
        ).commit()


def stage_emails(emails: DataFrame, index: Snapshot) -> Snapshot:
    """Stage `emails` in the index without committing. The text of previously indexed emails is not required.

    Each ID is indexed once, so batches may arrive out of order, overlap or be replayed. Duplicate IDs within a batch
    are deduplicated by keeping the minimum (subject, body). Null text produces no words, and null IDs are dropped.
    """
    documents = emails.select("email_id", *FIELDS).dropna(subset="email_id")
    ids, batch_metrics = materialize_with_metrics(
        documents.groupBy("email_id").count(), ids=count("*"), rows=F.sum("count")
    )
    ids = ids.select("email_id")
    n_new = batch_metrics["ids"]
    if n_new < (batch_metrics["rows"] or 0):
        documents = (
            documents.groupBy("email_id")
            .agg(F.min(struct(*FIELDS)).alias("least"))
            .select("email_id", "least.*")
        )
    if INDEXED_EMAILS_TABLE.name in index.tables:
        indexed_ids, metrics = materialize_with_metrics(
            INDEXED_EMAILS_TABLE.current(index, among=ids), ids=count("*")
        )
        if metrics["ids"]:
            documents = join_dimension(documents, indexed_ids, "email_id", "anti")
            ids = materialize(ids.join(indexed_ids, "email_id", "anti"))
            n_new -= metrics["ids"]

    content_bytes_sql = "octet_length(word) + 4L * (size(subject) + size(body))"
    weight = expr(f"coalesce(sum(1 + ({content_bytes_sql}) DIV {_POSTING_BYTES}), 0)")
    postings = build_postings(repartition_small_scan(documents, "email_id"))
    postings, metrics = materialize_with_metrics(
        postings, group_rows=_ROW_GROUP_ROWS, weight=weight
    )
    rows_by_load = {
        load: summary["rows"]
        for load, summary in index.summaries(POSTINGS_TABLE.name).items()
    }
    total_weight = metrics["weight"] + sum(rows_by_load.values())
    max_bucket_rows = _SORT_BYTES // _POSTING_BYTES + 1
    target_bucket_rows = max(
        total_weight // index.spark.sparkContext.defaultParallelism + 1,
        _MIN_BUCKET_ROWS,
    )
    postings_table = dataclasses.replace(
        POSTINGS_TABLE, bucket_rows=min(target_bucket_rows, max_bucket_rows)
    )
    postings_write = postings_table.write(postings, metrics["weight"], index)

    # A task that shuffles postings into many buckets buffers its whole input in memory, where it takes many times its
    # size on disk. Cap each input split at one bucket's worth of postings.
    shuffle_weight = metrics["weight"] + sum(
        map(rows_by_load.get, postings_write.replaces)
    )
    split_bytes = min(
        compute_scan_split_bytes(postings_write.rows),
        estimate_input_bytes(postings_write.rows)
        * max_bucket_rows
        // max(1, shuffle_weight)
        + 1,
    )
    with overriding(
        postings.sparkSession, {"spark.sql.files.maxPartitionBytes": split_bytes}
    ):
        return index.stage(
            {
                POSTINGS_TABLE.name: postings_write,
                INDEXED_EMAILS_TABLE.name: INDEXED_EMAILS_TABLE.write(
                    ids, n_new, index
                ),
            }
        )


def build_postings(emails: DataFrame) -> DataFrame:
    """Return (word, email_id, subject, body) for each distinct word of each email, with its positions per field."""

    def extract_tokens(field: str) -> Column:
        def build_token(word: Column, index: Column) -> Column:
            return struct(
                word.alias("word"),
                lit(field).alias("field"),
                (index + 1).alias("position"),
            )

        return transform(_words(coalesce(field, lit(""))), build_token)

    def group_into_postings(sorted_tokens: Column) -> Column:
        def build_posting(group: Column) -> Column:
            positions = (
                F.filter(group, lambda token: token.field == field).position.alias(
                    field
                )
                for field in FIELDS
            )
            return struct(group[0].word.alias("word"), *positions)

        def slice_tokens(start: Column, end: Column) -> Column:
            return transform(
                sequence(start, coalesce(end, size(sorted_tokens)) - 1),
                lambda index: sorted_tokens[index],
            )

        def mark_group_start(token: Column, index: Column) -> Column:
            return when(
                ~token.word.eqNullSafe(get(sorted_tokens, index - 1).word), index
            )

        def split_into_groups(starts: Column) -> Column:
            return transform(
                starts, lambda start, index: slice_tokens(start, get(starts, index + 1))
            )

        return transform(
            let(
                array_compact(transform(sorted_tokens, mark_group_start)),
                split_into_groups,
            ),
            build_posting,
        )

    postings = let(
        sort_array(concat(*map(extract_tokens, FIELDS))), group_into_postings
    )
    return emails.select("email_id", inline(postings)).select(
        "word", "email_id", *FIELDS
    )


def compute_word_statistics(index: Snapshot) -> DataFrame:
    """Return n_emails, the occurrence counts n_subject and n_body, position_sum and first_email_id per indexed word."""
    position_sum = aggregate(
        concat(*FIELDS), lit(0).cast("long"), lambda total, position: total + position
    )
    return (
        POSTINGS_TABLE.current(index)
        .groupBy("word")
        .agg(
            count("*").alias("n_emails"),
            *(F.sum(size(field)).alias(f"n_{field}") for field in FIELDS),
            F.sum(position_sum).alias("position_sum"),
            F.min("email_id").alias("first_email_id"),
        )
    )


def find_phrase(index: Snapshot, phrase: str) -> DataFrame:
    """Return (email_id, subject, body) for emails containing a word or phrase, with its start positions per field.

    The phrase is tokenized the same way as the emails, and its words must be consecutive within a single field.
    """
    single_row = index.spark.range(1, numPartitions=1)
    if not (words := single_row.select(_words(lit(phrase))).first()[0]):
        raise ValueError("The phrase has no word")
    distinct_words = sorted(set(words))
    postings = POSTINGS_TABLE.near(
        index, single_row.select(explode(lit(distinct_words)).alias("word"))
    )
    postings = postings.filter(col("word").isin(distinct_words)).select(
        "word", "email_id", *FIELDS
    )
    if len(distinct_words) > 1:
        # Semi-join on the rarest word's emails before aggregating, so common words add little to the shuffle.
        counts = dict(postings.groupBy("word").count().collect())
        rarest_postings = postings.filter(
            col("word") == min(distinct_words, key=lambda word: counts.get(word, 0))
        )
        postings = join_dimension(
            postings, rarest_postings.select("email_id"), "email_id", "semi"
        )

    def find_start_positions(field: str) -> Column:
        def shift_positions(offset: int, word: str) -> Column:
            return transform(
                col("found")[word][field], lambda position: position - offset
            )

        return functools.reduce(
            array_intersect, map(shift_positions, range(len(words)), words)
        ).alias(field)

    positions_by_word = map_from_entries(collect_list(struct("word", struct(*FIELDS))))
    return (
        postings.groupBy("email_id")
        .agg(positions_by_word.alias("found"))
        .filter(size("found") == len(distinct_words))
        .select("email_id", *map(find_start_positions, FIELDS))
        .filter("size(subject) + size(body) > 0")
    )


def _words(text: Column) -> Column:
    # Tokenize before lower-casing, because a capital may lower-case to a letter plus a combining mark.
    return transform(
        regexp_extract_all(text, lit(r"[\p{L}\p{Nd}]+"), 0), lambda word: lower(word)
    )
