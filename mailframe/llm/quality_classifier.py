"""A quality filter that combines a per-document classifier with hierarchical host and path priors.

A logistic classifier over words and text statistics gives each document a probability of being good. These
are aggregated by host and path over the whole corpus. Each host's mean is shrunk toward the corpus mean, and
each path's toward its host's, as in a beta-binomial model: smaller groups are shrunk more. The prior strength is
also estimated from the corpus, by comparing between-site and within-site variance, so sites have no effect
when they don't differ. The path's posterior then serves as the prior for the document's own score.

Words are hashed into 2 ** 18 buckets. A bucket's weight is its soft-thresholded log ratio of frequency in good versus
bad documents. Most weights are therefore zero, so noise from hundreds of words cannot mask a few informative ones.

Priors are leave-one-out: each level excludes the path or document being scored, so nothing is evidence for itself.
"""

from __future__ import annotations

import string
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    spark_partition_id,
    struct,
    try_parse_url,
    xxhash64,
)

from mailframe.llm.logistic import fit_logistic, logit
from mailframe.llm.mailboxes import filter_by_decisions
from mailframe.llm.tasks import map_bytes, split_words, text_or_empty
from mailframe.llm.text_statistics import (
    FEATURES,
    MAX_TRAINING_ROWS,
    features,
    compute_text_counts,
    collect_training_sample,
)
from mailframe.operators.joins import join_dimension
from mailframe.sources.scratch import materialize, materialize_with_metrics

MAX_TRAINING_BYTES = 64 << 20

_NUM_HASH_BUCKETS = 1 << 18
# Shrink each word's log ratio toward zero by this many standard errors to suppress sampling noise.
_SHRINKAGE_STD_ERRORS = 2.5
# The word feature's coefficient is fitted out-of-fold: each fold is scored with word weights from the other folds.
_NUM_FOLDS = 5
_L2_PENALTY = 0.3
# Bounds on prior strength, as an equivalent number of documents.
_MIN_STRENGTH, _MAX_STRENGTH = 1.0, 1e9
# Keep site priors away from 0 and 1 so that a document's own evidence can always outweigh them.
_PRIOR_MARGIN = 0.01


class QualityClassifier(NamedTuple):
    """Word bucket weights, logistic regression weights and bias, and the base-rate log odds of the training labels."""

    word_weights: np.ndarray
    weights: np.ndarray
    bias: float
    labelled_log_odds: float


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_training_bytes: int = MAX_TRAINING_BYTES,
) -> QualityClassifier:
    """Fit the classifier on at most `max_training_rows` documents that have `labels` (doc_id, quality).

    Each document takes four bytes per distinct word, and the sample is capped at `max_training_bytes`. With no
    training data, every document scores 0.5 and is therefore kept.
    """
    feature_rows, quality = collect_training_sample(
        docs, labels, _extract_features, max_training_rows, max_training_bytes
    )
    inputs = np.empty((len(feature_rows), len(FEATURES) + 1))
    shuffled_indices = np.random.default_rng(0).permutation(len(feature_rows))
    if not feature_rows:
        return QualityClassifier(
            np.zeros(_NUM_HASH_BUCKETS, np.float32), np.zeros(inputs.shape[1]), 0.0, 0.0
        )
    counts = _count_buckets_by_label(feature_rows, quality)
    for fold in filter(len, np.array_split(shuffled_indices, _NUM_FOLDS)):
        held_out = [feature_rows[index] for index in fold]
        inputs[fold] = _build_model_inputs(
            held_out,
            _compute_word_weights(
                counts - _count_buckets_by_label(held_out, quality[fold])
            ),
        )

    center = inputs.mean(axis=0)
    scale = np.maximum(inputs.std(axis=0), 0.1)
    prior = np.append(
        np.zeros(inputs.shape[1]), logit((quality.sum() + 1) / (len(quality) + 2))
    )
    coefficients = fit_logistic(
        np.column_stack([(inputs - center) / scale, np.ones(len(inputs))]),
        quality,
        prior,
        _L2_PENALTY,
    )
    weights = coefficients[:-1] / scale
    return QualityClassifier(
        _compute_word_weights(counts),
        weights,
        float(coefficients[-1] - weights @ center),
        float(prior[-1]),
    )


def extract_host_and_path(url_col: str) -> tuple[Column, Column]:
    """Extract the `host` (without 'www.') and `path` (the first directory) from a URL column."""
    host = regexp_replace(
        lower(try_parse_url(col(url_col), lit("HOST"))), r"^www\.", ""
    )
    return host, regexp_extract(
        try_parse_url(col(url_col), lit("PATH")), "^/([^/]*)/", 1
    )


def classify(
    docs: DataFrame,
    classifier: QualityClassifier,
    host: Column | str,
    path: Column | str,
    threshold: float = 0.5,
) -> DataFrame:
    """Return (doc_id, kept, score, document_score, host_prior, path_prior) for every row; other columns are ignored.

    `score` is the posterior probability of good quality, and a row is kept if it is at least `threshold`. Null text is
    treated as empty, and a very long text is processed in full by a single task. A null host or path is treated as '',
    duplicate rows are each counted, and empty input returns no rows.
    """
    scored = _compute_posteriors(docs, col("doc_id"), classifier, host, path)
    is_kept = (col("score") >= threshold).alias("kept")
    return scored.select(
        col("identity").alias("doc_id"),
        is_kept,
        "score",
        "document_score",
        "host_prior",
        "path_prior",
    )


def drop_low_quality(
    docs: DataFrame,
    classifier: QualityClassifier,
    host: Column | str,
    path: Column | str,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that `classify` keeps, with all columns. Rows with a duplicate or null id are scored separately."""
    row_key = struct(
        "doc_id",
        xxhash64(
            text_or_empty(), _normalise_site_column(host), _normalise_site_column(path)
        ).alias("content"),
    )
    decisions = _compute_posteriors(docs, row_key, classifier, host, path).withColumn(
        "kept", col("score") >= threshold
    )
    kept_rows, _ = filter_by_decisions(
        docs.select(struct("*").alias("row"), row_key.alias("identity")), decisions
    )
    return kept_rows.select("row.*")


def apply_site_priors(predictions: DataFrame, labelled_log_odds: float) -> DataFrame:
    """Add document_score, host_prior, path_prior and score to materialized rows of non-null (host, path, log_odds)."""
    scored = predictions.withColumn("document_score", _sigmoid(col("log_odds")))
    doc_score = col("document_score")
    n, good, host_n, host_good = map(col, ("n", "good", "host_n", "host_good"))

    by_path = scored.groupBy("host", "path").agg(
        count("*").cast("double").alias("n"),
        F.sum(doc_score).alias("good"),
        F.sum(doc_score * doc_score).alias("squares"),
    )
    path_stats, path_metrics = materialize_with_metrics(
        by_path,
        groups=count("*"),
        squares=F.sum("squares"),
        explained=F.sum(good * good / n),
    )
    by_host = path_stats.groupBy("host").agg(
        F.sum(n).alias("host_n"),
        F.sum(good).alias("host_good"),
        (F.sum(n * n) / F.sum(n)).alias("typical_path"),
    )
    host_stats, host_metrics = materialize_with_metrics(
        by_host,
        groups=count("*"),
        n=F.sum(host_n),
        good=F.sum(host_good),
        explained=F.sum(host_good * host_good / host_n),
        squared_sizes=F.sum(host_n * host_n),
        typical_paths=F.sum("typical_path"),
    )
    corpus_mean, host_strength, path_strength = _estimate_priors(
        path_metrics, host_metrics
    )

    host_prior = (host_strength * corpus_mean + host_good - good) / (
        host_strength + host_n - n
    )
    site_stats = join_dimension(path_stats, host_stats, "host").select(
        "host", "path", "n", "good", host_prior.alias("host_prior")
    )
    path_prior = (path_strength * col("host_prior") + good - doc_score) / (
        path_strength + n - 1
    )
    clipped_prior = least(
        greatest("path_prior", lit(_PRIOR_MARGIN)), lit(1 - _PRIOR_MARGIN)
    )
    baseline = float(
        np.clip(labelled_log_odds, logit(_PRIOR_MARGIN), -logit(_PRIOR_MARGIN))
    )
    return (
        join_dimension(scored, site_stats, ["host", "path"])
        .withColumn("path_prior", path_prior)
        .withColumn(
            "score",
            _sigmoid(
                log(clipped_prior / (1 - clipped_prior)) + col("log_odds") - baseline
            ),
        )
        .drop("n", "good")
    )


def _compute_posteriors(
    docs: DataFrame,
    row_key: Column,
    classifier: QualityClassifier,
    host: Column | str,
    path: Column | str,
) -> DataFrame:
    def predict_log_odds(texts: pa.Array) -> pa.Array:
        return pa.array(
            _build_model_inputs(_extract_features(texts), classifier.word_weights)
            @ classifier.weights
            + classifier.bias
        )

    predictions = docs.select(
        row_key.alias("identity"),
        spark_partition_id().alias("sender"),
        _normalise_site_column(host).alias("host"),
        _normalise_site_column(path).alias("path"),
        map_bytes(text_or_empty(), predict_log_odds, "double").alias("log_odds"),
    )
    return apply_site_priors(materialize(predictions), classifier.labelled_log_odds)


def _estimate_priors(
    path_metrics: dict, host_metrics: dict
) -> tuple[float, float, float]:
    """Estimate the corpus mean and the host and path prior strengths, as equivalent numbers of documents."""
    if not (n := host_metrics["n"]):
        return 0.5, _MAX_STRENGTH, _MAX_STRENGTH

    def estimate_strength(
        metrics: dict,
        n_parents: int,
        explained_by_parents: float,
        weighted_sizes: float,
    ) -> float:
        """Estimate the ratio of within-group to between-group variance for one level by the method of moments."""
        within_variance = (path_metrics["squares"] - metrics["explained"]) / max(
            1, n - metrics["groups"]
        )
        excess_squares = (
            metrics["explained"]
            - explained_by_parents
            - (metrics["groups"] - n_parents) * within_variance
        )
        if metrics["groups"] in (n_parents, n) or excess_squares <= 0:
            return _MAX_STRENGTH
        return float(
            np.clip(
                within_variance * (n - weighted_sizes) / excess_squares,
                _MIN_STRENGTH,
                _MAX_STRENGTH,
            )
        )

    return (
        (host_metrics["good"] + 1) / (n + 2),
        estimate_strength(
            host_metrics,
            1,
            host_metrics["good"] ** 2 / n,
            host_metrics["squared_sizes"] / n,
        ),
        estimate_strength(
            path_metrics,
            host_metrics["groups"],
            host_metrics["explained"],
            host_metrics["typical_paths"],
        ),
    )


def _extract_features(texts: pa.Array) -> list[np.ndarray]:
    """Return one array per text: its statistics, square-rooted to dampen outliers, followed by its word buckets."""
    words = split_words(texts)
    normalised_words = pc.ascii_trim(
        pc.ascii_lower(words.distinct.view(pa.string())), string.punctuation
    ).view(pa.binary())
    buckets = (
        np.fromiter(
            map(zlib.crc32, normalised_words.to_numpy(zero_copy_only=False)), np.int64
        )
        % _NUM_HASH_BUCKETS
    )
    pairs = np.sort(words.owners() * _NUM_HASH_BUCKETS + buckets[words.codes])
    text_indices, distinct_buckets = np.divmod(
        pairs[np.diff(pairs, prepend=-1) > 0], _NUM_HASH_BUCKETS
    )
    buckets_per_text = np.split(
        distinct_buckets.astype(np.float32),
        np.searchsorted(text_indices, np.arange(1, len(texts))),
    )
    return list(
        map(
            np.concatenate,
            zip(np.sqrt(features(compute_text_counts(texts, words))), buckets_per_text),
        )
    )


def _get_word_buckets(feature_row: np.ndarray) -> np.ndarray:
    return feature_row[len(FEATURES) :].astype(np.intp)


def _count_buckets_by_label(
    feature_rows: list[np.ndarray], quality: np.ndarray
) -> np.ndarray:
    """Count the bad and good documents that contain each word bucket."""
    counts = np.zeros((_NUM_HASH_BUCKETS, 2))
    for row, label in zip(feature_rows, quality):
        counts[_get_word_buckets(row)] += (1 - label, label)
    return counts


def _compute_word_weights(counts: np.ndarray) -> np.ndarray:
    """Compute each bucket's good-to-bad log ratio, soft-thresholded to remove sampling noise."""
    totals = counts.sum(axis=0) + 1
    log_ratios = np.diff(np.log(counts / totals + 1 / totals.sum())).ravel()
    shrinkage = _SHRINKAGE_STD_ERRORS * np.sqrt((1 / (counts + 1)).sum(axis=1))
    return (log_ratios - np.clip(log_ratios, -shrinkage, shrinkage)).astype(np.float32)


def _build_model_inputs(
    feature_rows: list[np.ndarray], word_weights: np.ndarray
) -> np.ndarray:
    """Stack the text statistics with the total word weight, which arcsinh dampens because words are correlated."""
    totals = [word_weights[_get_word_buckets(row)].sum() for row in feature_rows]
    return np.column_stack(
        [[row[: len(FEATURES)] for row in feature_rows], np.arcsinh(totals)]
    )


def _normalise_site_column(site: Column | str) -> Column:
    return coalesce(
        (col(site) if isinstance(site, str) else site).cast("string"), lit("")
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
