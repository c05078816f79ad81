"""A quality filter that combines two fixed rules with boosted trees over document statistics.

The trees are trained on labelled documents with monotonic constraints that keep them explainable: more symbols,
capitals or repetition can never raise a score. Scoring takes a single pass over the texts, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from mailframe.llm.boosted_trees import Forest, fit_forest
from mailframe.llm.tasks import map_bytes, split_words, text_or_empty
from mailframe.llm.text_statistics import (
    FEATURES,
    MAX_TRAINING_ROWS,
    features,
    compute_text_counts,
    collect_training_sample,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# The direction in which each feature may move the score. Unlisted features are unconstrained.
MONOTONE_CONSTRAINTS = {
    "symbol_share": -1,
    "capital_share": -1,
    "exclamation_share": -1,
    "repeat_word_share": -1,
    "stutter_share": -1,
    "dup_line_share": -1,
    "distinct_word_share": 1,
}

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
OUTPUT_COLUMNS = (*_COUNT_COLUMNS, "base_failed", "kept", "score")


def fit_rules(
    docs: DataFrame,
    labels: DataFrame,
    monotone_constraints: Mapping[str, int] = MONOTONE_CONSTRAINTS,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> Forest:
    """Fit the trees on at most `max_training_rows` documents that have `labels` (doc_id, quality).

    With no training data, the trees reject nothing.
    """
    if unknown_features := monotone_constraints.keys() - set(FEATURES):
        raise ValueError(f"No such features: {sorted(unknown_features)}")
    feature_rows, quality = collect_training_sample(
        docs, labels, _extract_features, max_training_rows
    )
    return fit_forest(
        np.reshape(feature_rows, (-1, len(FEATURES))),
        quality,
        [monotone_constraints.get(name, 0) for name in FEATURES],
    )


def apply_rules(
    docs: DataFrame,
    forest: Forest,
    threshold: float = 0.5,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """Add or replace the count columns, `base_failed`, `kept` and the model `score`; other columns pass through.

    The counts are n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words. A text fails the base rules if it
    has fewer than `min_words` words (null and empty texts have none), or if more than `max_repeat_percent` of its words
    are in repeated n-grams. It is kept if it passes and scores at least `threshold`. Long texts are not truncated.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        counts = compute_text_counts(texts, split_words(texts))
        columns = {name: counts[name] for name in _COUNT_COLUMNS} | {
            "score": forest.probabilities(features(counts))
        }
        return pa.record_batch(columns).to_struct_array()

    result_schema = ", ".join(
        [*(f"{name} long" for name in _COUNT_COLUMNS), "score double"]
    )
    result = col("score")
    base_failed = (result.n_words < min_words) | (
        100 * result.n_repeat_words > max_repeat_percent * result.n_words
    )
    decision_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & (result.score >= threshold),
        "score": result.score,
    }
    scored = docs.withColumn(
        "score", map_bytes(text_or_empty(), score_batch, result_schema)
    )
    return scored.withColumns(
        {name: result[name] for name in _COUNT_COLUMNS} | decision_columns
    )


def _extract_features(texts: pa.Array) -> np.ndarray:
    return features(compute_text_counts(texts, split_words(texts)))
