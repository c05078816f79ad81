"""Unsupervised topic discovery for the email archive, using spherical k-means on hashed TF-IDF vectors.

All words are used, weighted by IDF, and every iteration covers all emails. After each iteration, similar topics
are merged and the worst-fitting email seeds a new one, so a large topic doesn't take up all the clusters and a
rare topic gets its own. Only the fixed-size topic centroids are collected to the driver.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    arrow_udf,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    log,
    pmod,
    row_number,
    split,
    transform,
    xxhash64,
)

from mailframe.functions.text import words
from mailframe.operators.sizing import repartition_small_scan
from mailframe.session import register_pickle_by_value
from mailframe.sources.scratch import materialize, materialize_with_metrics

register_pickle_by_value(sys.modules[__name__])

NUM_FEATURES = 1 << 17
NUM_TOPIC_WORDS = 10
# Topics are merged when the cosine similarity of their centroids exceeds this value.
TOPIC_MERGE_THRESHOLD = 0.6


def discover_topics(
    emails: DataFrame, k: int = 12, tolerance: float = 0.002
) -> DataFrame:
    """Assign each email to one of at most `k` topics.

    Returns the `topic`, the cosine similarity to its centroid as `weight`, and the top `topic_words`. All three are
    null for an email that contains only English stop words. Fitting stops when an iteration finds no new topic and
    the relative improvement in the objective is below `tolerance`.
    """
    stop_words = split(
        lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " "
    )
    feature_indices = array_distinct(
        transform("words", lambda word: pmod(F.hash(word), NUM_FEATURES))
    )
    features_df, metrics = materialize_with_metrics(
        repartition_small_scan(emails, "email_id")
        .select(
            "email_id",
            array_except(words("subject", "body"), stop_words).alias("words"),
        )
        .withColumn("slots", feature_indices),
        emails=count("*"),
    )
    non_empty_df = features_df.filter("size(slots) > 0")
    idf = _compute_idf(non_empty_df, metrics["emails"])
    centroids = _fit_centroids(non_empty_df.select("slots"), idf, k, tolerance)

    @arrow_udf("topic int, weight double")
    def assign_topic(features: pa.Array) -> pa.Array:
        return _find_nearest_centroids(features, idf, centroids)

    assigned_df = materialize(
        non_empty_df.select(
            "email_id", "words", assign_topic("slots").alias("fit")
        ).select("*", "fit.*")
    )
    topic_words_df = broadcast(_get_top_topic_words(assigned_df, metrics["emails"]))
    labeled_df = assigned_df.join(topic_words_df, "topic").select(
        "email_id", "topic", "weight", "topic_words"
    )
    return labeled_df.unionByName(
        features_df.filter("size(slots) = 0").select("email_id"),
        allowMissingColumns=True,
    )


def summarize_topics(assigned_df: DataFrame) -> DataFrame:
    """Return (topic, topic_words, n_emails) for each topic with at least one assigned email."""
    return (
        assigned_df.dropna()
        .groupBy("topic", "topic_words")
        .agg(count("*").alias("n_emails"))
    )


def _compute_idf(features_df: DataFrame, num_emails: int) -> np.ndarray:
    doc_freqs = (
        features_df.select(explode("slots").alias("slot"))
        .groupBy("slot")
        .count()
        .toArrow()
    )
    idf = np.zeros(NUM_FEATURES, np.float32)
    idf[doc_freqs["slot"].to_numpy()] = np.log(
        (num_emails + 1) / doc_freqs["count"].to_numpy()
    )
    return idf


def _fit_centroids(
    features_df: DataFrame, rarity: np.ndarray, k: int, tolerance: float
) -> np.ndarray:
    def to_dense_vector(feature_indices: list[int]) -> np.ndarray:
        return np.bincount(feature_indices, rarity[feature_indices], NUM_FEATURES)

    topic_vectors = [
        to_dense_vector(row.slots)
        for row in features_df.orderBy(xxhash64("slots")).take(k)
    ]
    best_objective, max_topics_seen = 0.0, 0
    while topic_vectors:
        partial_sums_df = features_df.mapInArrow(
            functools.partial(
                _sum_vectors_by_topic,
                rarity=rarity,
                centres=_l2_normalize(topic_vectors),
            ),
            "cell long, amount double, worst struct<weight: double, slots: array<int>>",
        )
        totals_df = partial_sums_df.groupBy("cell").agg(
            F.sum("amount").alias("amount"), F.min("worst").alias("worst")
        )
        flat_indices, totals, worst_fits = totals_df.toArrow().columns
        topic_sums = np.bincount(
            flat_indices.to_numpy(),
            totals.to_numpy(),
            len(topic_vectors) * NUM_FEATURES,
        )
        topic_vectors = _merge_similar_topics(
            topic_sums.reshape(len(topic_vectors), -1)
        )
        objective = sum(map(np.linalg.norm, topic_vectors))
        if (
            objective <= best_objective * (1 + tolerance)
            and len(topic_vectors) <= max_topics_seen
        ):
            break
        best_objective = max(best_objective, objective)
        max_topics_seen = max(max_topics_seen, len(topic_vectors))
        if len(topic_vectors) < k:
            topic_vectors.append(
                to_dense_vector(worst_fits.drop_null()[0]["slots"].as_py())
            )
    return _l2_normalize(topic_vectors)


def _merge_similar_topics(topic_sums: np.ndarray) -> list[np.ndarray]:
    """Drop empty topics and merge the rest, largest first, folding smaller topics into similar larger ones."""
    merged = []
    for vector in sorted(filter(np.any, topic_sums), key=np.linalg.norm, reverse=True):
        similar_indices = np.flatnonzero(
            _l2_normalize(merged) @ _l2_normalize([vector])[0] > TOPIC_MERGE_THRESHOLD
        )
        if len(similar_indices):
            merged[similar_indices[0]] += vector
        else:
            merged.append(vector)
    return merged


def _l2_normalize(vectors: list[np.ndarray]) -> np.ndarray:
    return np.array(
        [vector / np.linalg.norm(vector) for vector in vectors], np.float32
    ).reshape(-1, NUM_FEATURES)


def _compute_tfidf_entries(
    features: pa.Array, rarity: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the L2-normalized TF-IDF matrix in COO form: (email index, feature index, value).

    `rarity` holds the IDF weight of each feature.
    """
    rows = np.repeat(np.arange(len(features)), features.value_lengths())
    cols = features.flatten().to_numpy()
    return (
        rows,
        cols,
        rarity[cols] / np.sqrt(np.bincount(rows, rarity[cols] ** 2))[rows],
    )


def _find_nearest_centroids(
    features: pa.Array, rarity: np.ndarray, centres: np.ndarray
) -> pa.StructArray:
    rows, cols, values = _compute_tfidf_entries(features, rarity)
    cosines = np.array(
        [np.bincount(rows, values * centroid[cols]) for centroid in centres]
    )
    return pa.record_batch(
        {"topic": cosines.argmax(0).astype(np.int32), "weight": cosines.max(0)}
    ).to_struct_array()


def _sum_vectors_by_topic(
    batches: Iterator[pa.RecordBatch], rarity: np.ndarray, centres: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's vector sums per topic, keyed by `cell`, the flattened (topic, feature) index.

    The worst-fitting email of each batch is also emitted, under cell 0.
    """
    topic_sums = np.zeros(centres.size)
    worst_fits = []
    for batch in batches:
        rows, cols, values = _compute_tfidf_entries(batch["slots"], rarity)
        topics, weights = (
            field.to_numpy()
            for field in _find_nearest_centroids(
                batch["slots"], rarity, centres
            ).flatten()
        )
        topic_sums += np.bincount(
            topics[rows] * NUM_FEATURES + cols,
            values * (weights > 0)[rows],
            centres.size,
        )
        worst_fits.append(
            {"weight": weights.min(), "slots": batch["slots"][weights.argmin()].as_py()}
        )
    flat_indices = np.flatnonzero(topic_sums)
    worst_type = pa.struct({"weight": pa.float64(), "slots": pa.list_(pa.int32())})
    yield pa.record_batch(
        {
            "cell": flat_indices,
            "amount": topic_sums[flat_indices],
            "worst": pa.nulls(len(flat_indices), worst_type),
        }
    )
    zeros = np.zeros(len(worst_fits))
    yield pa.record_batch(
        {
            "cell": zeros.astype(np.int64),
            "amount": zeros,
            "worst": pa.array(worst_fits, worst_type),
        }
    )


def _get_top_topic_words(assigned_df: DataFrame, num_emails: int) -> DataFrame:
    """Return (topic, topic_words) with the top words of each topic by TF-IDF weight."""
    word_counts_df = (
        assigned_df.select("topic", explode("words").alias("word"))
        .groupBy("topic", "word")
        .count()
    )
    weight = col("count") * log(
        (num_emails + 1) / F.sum("count").over(Window.partitionBy("word"))
    )
    return (
        word_counts_df.withColumn("weight", weight)
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy("topic").orderBy(desc("weight"), "word")
            ),
        )
        .filter(col("place") <= NUM_TOPIC_WORDS)
        .groupBy("topic")
        .agg(
            expr(
                "array_join(sort_array(collect_list(struct(place, word))).word, ' ') AS topic_words"
            )
        )
    )
