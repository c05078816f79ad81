"""Prebuilt corpus jobs. Most take a SparkSession and a directory containing `documents`, `labels` or `pages` as
Parquet; the two conversation reports take a DataFrame of turns.

Jobs that tokenize load their vocabulary from `tokenizer_dir`, falling back to the TOKENIZER_DIR environment variable.
Jobs that write archives or a model use `output_dir`, falling back to scratch space that lasts until the application ends.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from mailframe.llm import (
    bpe,
    conversation_repair,
    exact_dedup,
    language_model,
    packing,
    page_archives,
    pii,
    prefix_trie,
    quality_classifier,
    quality_rules,
    simhash,
    token_counts,
    toxicity,
)
from mailframe.llm.pii_labelers import BASE_KINDS
from mailframe.llm.turns import EMPTY_SHA256, compute_group_sha256
from mailframe.operators.sizing import repartition_small_scan
from mailframe.sources.scratch import materialize, new_scratch_location

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
EOS_TOKEN_ID = 1

# Documents have no URL, so `source` is used as a proxy for the host and `lang` for the path.
HOST, PATH = "source", "lang"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table using its schema from `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer vocabulary file on the submitting machine."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the token ids and decoded text."""
    return bpe.round_trip(
        _read_documents(spark, folder),
        get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
    ).select(
        "doc_id",
        (length("ids") / bpe.ID_BYTES).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Count and hash each document's high-confidence (base) PII spans, and list all spans as kind:start:end."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = _read_documents(spark, folder)
    base_spans = F.filter("spans", lambda span: span.base)
    return pii.find_spans(docs, pii.fit_span_model(docs)).select(
        "doc_id",
        *map(count_base_spans, BASE_KINDS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def warc_round_trip(
    spark: SparkSession,
    folder: str,
    min_revisit_bytes: int = 0,
    output_dir: str | None = None,
) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read them back and return the inventory."""
    output_path = output_dir or new_scratch_location(spark, "archives")
    page_archives.archive_pages(
        read_table(spark, folder, "pages"), output_path, min_revisit_bytes
    )
    return page_archives.read_page_inventory(spark, output_path)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(_read_documents(spark, folder))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and the filter decision from the fixed rules and boosted trees."""
    docs = _read_documents(spark, folder).select("doc_id", "text")
    model = quality_rules.fit_rules(docs, read_table(spark, folder, "labels"))
    return quality_rules.apply_rules(docs, model).select(
        "doc_id", *quality_rules.OUTPUT_COLUMNS
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained among those with the same whitespace-normalized text."""
    return exact_dedup.find_duplicate_groups(_read_documents(spark, folder))


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences and a checksum of its tokens."""
    pieces_df = build_token_pieces(_read_documents(spark, folder), tokenizer_dir)
    return packing.assign_sequence_positions(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def build_token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run `packing.tokenize_into_pieces` on the documents using the `WORD_TOKENIZER` vocabulary."""
    return packing.tokenize_into_pieces(
        docs, get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), EOS_TOKEN_ID
    )


def document_lengths(
    spark: SparkSession,
    folder: str,
    limit: int = packing.SEQUENCE_CAPACITY,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's length in bytes and tokens, and whether it exceeds `limit` tokens."""
    counts_df = token_counts.count_tokens(
        _read_documents(spark, folder),
        get_tokenizer_path(PIECE_TOKENIZER, tokenizer_dir),
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, given its source, and whether it is kept."""
    docs = _read_documents(spark, folder)
    classifier = quality_classifier.fit_classifier(
        docs, read_table(spark, folder, "labels")
    )
    return quality_classifier.classify(docs, classifier, HOST, PATH)


def language_model_scores(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Score all documents with a trigram model trained on six of seven folds; the other fold is marked `held_out`."""
    docs = _read_documents(spark, folder)
    is_held_out = _in_fold(2, of=7)
    model_path = output_dir or new_scratch_location(spark, "model")
    model, scores_df = language_model.train_and_score(
        docs.filter(~is_held_out), docs.filter(is_held_out), model_path
    )
    return scores_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained on the labels that are not `held_out`."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    is_held_out = _in_fold(0, of=5)
    model = toxicity.fit_toxicity(
        docs, read_table(spark, folder, "labels").filter(~is_held_out)
    )
    return toxicity.score_toxicity(
        repartition_small_scan(docs, "doc_id"), model
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def build_prefix_report(
    turns: DataFrame, conv_ids: DataFrame | None = None
) -> DataFrame:
    """Return the prefix trie's nodes, each with a hash of the comma-joined ids of the conversations ending there."""
    trie = prefix_trie.build_prefix_trie(turns, conv_ids)
    node_keys = ["conv_id", "depth"]
    ending_ids = col("ends")
    hashes_df = compute_group_sha256(
        trie.endings,
        node_keys,
        ending_ids[0],
        array_join(ending_ids.cast("array<string>"), ","),
        ",",
    )
    return trie.nodes.join(
        hashes_df.toDF(*node_keys, "ends_sha256"), node_keys, "left"
    ).fillna(EMPTY_SHA256, "ends_sha256")


def build_repair_report(
    turns: DataFrame, conv_ids: DataFrame | None = None
) -> DataFrame:
    """Return each conversation's violations and minimum-cost edits, with a hash of its repaired `role:text` lines.

    Conversations in `conv_ids` that have no turns get zero counts, an empty audit and the hash of the empty string.
    """
    report_df = audits_df = materialize(conversation_repair.audit_conversations(turns))
    repaired_df = conversation_repair.apply_audits(turns, audits_df)
    hashes_df = compute_group_sha256(
        repaired_df, ["conv_id"], col("turn"), concat_ws(":", "role", "text"), "\n"
    )
    if conv_ids is not None:
        empty_convs_df = (
            conv_ids.select("conv_id")
            .dropna()
            .distinct()
            .join(audits_df, "conv_id", "anti")
        )
        report_df = audits_df.union(
            empty_convs_df.selectExpr(
                "conv_id", *("0L" for _ in conversation_repair.COUNT_COLUMNS), "''"
            )
        )
    joined_df = report_df.join(
        hashes_df.toDF("conv_id", "repaired_sha256"), "conv_id", "left"
    )
    return joined_df.fillna(EMPTY_SHA256, "repaired_sha256")


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, folder, "documents"), "doc_id")
