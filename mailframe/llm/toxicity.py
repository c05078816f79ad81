"""Toxicity scoring with a string-kernel support vector machine (`kernel_svm`) that is robust to obfuscations such as
i.n.s.u.l.t.s, in sults and insxults.

The SVM is trained on a bounded sample of labelled sentences or documents. Scoring computes a margin for every sentence
of every text, without a shuffle. A logistic calibration curve maps a text's maximum margin, sum of positive margins
and density of suspect sentences to its probability of being toxic. As a result, one clear insult counts regardless of
text length, while a borderline word carries less weight in a long text.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from mailframe.llm import samples
from mailframe.llm.kernel_svm import (
    NUM_LANDMARKS,
    fit_kernel_svm,
    compute_sentence_margins,
)
from mailframe.llm.logistic import fit_logistic, sigmoid
from mailframe.llm.subsequence_kernel import fit_alphabet, encode_sentences
from mailframe.llm.tasks import map_bytes, broadcast_with_worker_cache, text_or_empty
from mailframe.sources.scratch import materialize_with_metrics, scratch_scope

MAX_TRAINING_ROWS = 20_000
MAX_TRAINING_BYTES = 12 << 20
OUTPUT_COLUMNS = ("score", "margin", "n_sentences", "n_toxic_sentences")

# Fractions of the sample budget allocated to clean and toxic texts, respectively.
_SPLIT_FRACTIONS = (2 / 3, 1 / 3)
# Margins are clipped here, as lower values add no information. Also the margin of a text with no sentences.
_MIN_MARGIN = -2.0
# Sentences above this margin are suspect. Their density is smoothed with a pseudo-count of clean sentences per text.
_SUSPECT_MARGIN, _PRIOR_SENTENCES = -0.5, 2
# Prior calibration weights, which classify by the sign of the margin, and the regularisation strength toward them.
_PRIOR_CURVE = np.array([2.0, 0.0, 0.0, 0.0])
_CURVE_PENALTY = 3.0

_PIECE_BYTES, _OVERLAP_BYTES = 1 << 19, 1 << 10
_SENTENCE_END = re.compile(rb"\n|[.!?] ")


class ToxicityModel(NamedTuple):
    """The alphabet, SVM lookup table and bias, and calibration weights. The size is fixed at about 22 MB."""

    alphabet: np.ndarray
    table: np.ndarray
    bias: float
    curve: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize the model to a compressed archive of a few hundred kilobytes, readable by `load_model`."""
        buffer = io.BytesIO()
        np.savez_compressed(buffer, **self._asdict())
        return buffer.getvalue()


def load_model(data: bytes) -> ToxicityModel:
    """Deserialize a model written by `ToxicityModel.to_bytes`."""
    return ToxicityModel(**np.load(io.BytesIO(data)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_training_bytes: int = MAX_TRAINING_BYTES,
    n_landmarks: int = NUM_LANDMARKS,
) -> ToxicityModel:
    """Train a model on sentences or documents (doc_id, text) that have `labels` (doc_id, toxic).

    Whole texts are sampled by a hash of their ids, up to `max_training_rows` and `max_training_bytes`, with a third of
    each budget reserved for toxic texts. Null labels and ids are ignored. Ids are deduplicated, and an id is toxic if
    at least half of its labels are. If either class has no examples, the model gives all texts one score below 0.5.
    """
    texts, is_toxic, weights = _collect_training_sample(
        docs, labels, max_training_rows, max_training_bytes
    )
    alphabet = fit_alphabet(
        decoded := [text.decode(errors="replace") for text in texts]
    )
    model = ToxicityModel(
        alphabet,
        *fit_kernel_svm(encode_sentences(decoded, alphabet), is_toxic, n_landmarks),
        _PRIOR_CURVE,
    )
    if not model.table.any():
        return model
    features, _ = _compute_calibration_features(texts, model)
    return model._replace(
        curve=fit_logistic(
            features, is_toxic, _PRIOR_CURVE, _CURVE_PENALTY, weights / weights.mean()
        )
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace OUTPUT_COLUMNS, computed from `text` only. Other columns pass through.

    `score` is the probability that the text is toxic. `margin` is its maximum sentence margin; a sentence is toxic if
    its margin is positive. A null or empty text, or one without letters, has no sentences and gets the lowest score.
    Very long texts are processed in full, in chunks of half a megabyte. Identical texts get identical scores, so
    duplicate rows and null ids need no special handling.
    """
    get_model = broadcast_with_worker_cache(
        docs.sparkSession, model.to_bytes(), load_model
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        features, counts = _compute_calibration_features(texts.to_pylist(), get_model())
        scores = sigmoid((features * get_model().curve).sum(axis=1))
        return pa.StructArray.from_arrays(
            [scores, features[:, 0], *counts], OUTPUT_COLUMNS
        )

    score_struct = map_bytes(
        text_or_empty(),
        score_batch,
        "score double, margin double, n_sentences long, n_toxic_sentences long",
    )
    return docs.withColumn("score", score_struct).withColumns(
        {name: col("score")[name] for name in OUTPUT_COLUMNS}
    )


def _collect_training_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Collect a stratified sample and return its texts, toxicity labels and inverse sampling rate weights."""
    is_toxic = col("label") >= 0.5
    strata = list(zip((~is_toxic, is_toxic), _SPLIT_FRACTIONS))
    with scratch_scope(docs.sparkSession):
        labelled_df, class_counts = materialize_with_metrics(
            samples.get_valid_labels(docs, labels, "toxic"),
            clean=count_if(~is_toxic),
            toxic=count_if(is_toxic),
        )
        sampled_labels = DataFrame.union(
            *(
                samples.draw(labelled_df.filter(condition), int(max_rows * fraction))
                for condition, fraction in strata
            )
        )
        sample_df = samples.materialize_sample_rows(
            sampled_labels, docs, text_or_empty().cast("binary")
        )
        class_samples = [
            samples.collect_within_budget(
                sample_df.filter(condition), max_bytes * fraction
            )
            for condition, fraction in strata
        ]
    sizes = list(map(len, class_samples))
    weights = np.repeat(
        [class_counts["clean"], class_counts["toxic"]], sizes
    ) / np.repeat(sizes, sizes)
    return (
        [text for sample in class_samples for text in sample["row"].to_pylist()],
        np.repeat([False, True], sizes),
        weights,
    )


def _compute_calibration_features(
    texts: Sequence[bytes], model: ToxicityModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the calibration features of each text, and its total and toxic sentence counts."""
    max_margins, (positive_sums, suspect_sums) = np.full(
        len(texts), _MIN_MARGIN
    ), np.zeros((2, len(texts)))
    counts = np.zeros((2, len(texts)), np.int64)
    for chunk_text_ids, chunks in _iter_chunk_batches(texts):
        sentences = encode_sentences(chunks, model.alphabet)
        text_ids = np.array(chunk_text_ids)[sentences.owners]
        margins = compute_sentence_margins(sentences, model.table, model.bias).astype(
            float
        )
        np.maximum.at(max_margins, text_ids, margins)
        np.add.at(positive_sums, text_ids, np.maximum(margins, 0))
        np.add.at(suspect_sums, text_ids, np.maximum(margins - _SUSPECT_MARGIN, 0))
        np.add.at(counts[0], text_ids, 1)
        np.add.at(counts[1], text_ids[margins > 0], 1)
    # Scale the density to roughly the range of the other features, since they all share one regularisation penalty.
    density = 4 * np.sqrt(suspect_sums / (counts[0] + _PRIOR_SENTENCES))
    return (
        np.column_stack(
            [max_margins, np.log1p(positive_sums), density, np.ones(len(texts))]
        ),
        counts,
    )


def _iter_chunk_batches(
    texts: Sequence[bytes],
) -> Iterator[tuple[list[int], list[str]]]:
    """Yield batches of decoded chunks, along with the index of each chunk's source text."""
    text_ids, chunks, batch_bytes = [], [], 0
    for text_id, text in enumerate(texts):
        for chunk in _split_into_chunks(text):
            text_ids.append(text_id)
            chunks.append(chunk.decode(errors="replace"))
            if (batch_bytes := batch_bytes + len(chunk) + 1) >= _PIECE_BYTES // 2:
                yield text_ids, chunks
                text_ids, chunks, batch_bytes = [], [], 0
    if chunks:
        yield text_ids, chunks


def _split_into_chunks(text: bytes) -> Iterator[bytes]:
    """Split text at sentence boundaries. An oversized sentence is split with overlap and counts as several."""
    start = 0
    while (end := start + _PIECE_BYTES) < len(text):
        boundary = _SENTENCE_END.search(text, end - _PIECE_BYTES // 2, end)
        yield text[start : boundary.end() if boundary else end]
        start = boundary.end() if boundary else end - _OVERLAP_BYTES
    yield text[start:]
