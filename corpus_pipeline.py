"""Pipeline from raw documents to packed training sequences: quality filter, exact and near dedup, PII redaction, packing.

Each stage consumes the full output of the previous one. Outputs are written to Parquet and read back, so losing an
executor only recomputes tasks of the current stage. Every stage processes text without truncation, treats null text as
empty, and returns no rows for empty input. All stages except the last pass through extra columns, regardless of name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from mailframe.llm import exact_dedup, jobs, packing, pii, quality_classifier, simhash
from mailframe.operators.sizing import repartition_small_scan
from mailframe.sources.scratch import discard, materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in `sf_dir`.

    Each row is scored independently on its text, source and language, with nulls treated as empty. Rows with the same
    or a null id can therefore get different results, while duplicate rows cannot. Without labels, all rows are kept.
    """
    docs = repartition_small_scan(docs, "doc_id")
    classifier = quality_classifier.fit_classifier(
        docs, jobs.read_table(spark, sf_dir, "labels")
    )
    return quality_classifier.drop_low_quality(docs, classifier, jobs.HOST, jobs.PATH)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace.

    Keeps the row with the smallest id (nulls last). Null and empty texts are equal, and duplicate rows collapse to one.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of near-duplicate SimHash fingerprints.

    Keeps the row with the smallest id (nulls last), breaking ties by text hash. Texts with no words, including nulls,
    form a single cluster, and duplicate rows collapse to one.
    """
    return simhash.drop_near_duplicates(repartition_small_scan(docs, "doc_id"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type and recompute `n_chars`.

    Keeps all rows, including duplicates and null ids. Null or empty text is unchanged, with a null or zero `n_chars`.
    """
    docs = repartition_small_scan(docs, "doc_id")
    return pii.redact(docs, pii.fit_span_model(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences (sequence_id, n_tokens, ids, doc_ids, pieces, offsets).

    `ids` holds the tokens as little-endian 32-bit integers. All rows are packed, including duplicates and null ids.
    Null or empty text yields only the end token, and very long text is split into pieces. Extra columns are dropped.
    """
    return packing.pack_sequences(
        jobs.build_token_pieces(repartition_small_scan(docs, "doc_id"))
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. If `output_dir` is set, save each output there by stage name."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        stage_output = stage(spark, docs, sf_dir)
        stage_input = docs
        if output_dir:
            stage_output.write.parquet(f"{output_dir}/{stage_name}")
            docs = spark.read.schema(stage_output.schema).parquet(
                f"{output_dir}/{stage_name}"
            )
        else:
            docs = materialize(stage_output)
            discard(stage_input)
    return docs
