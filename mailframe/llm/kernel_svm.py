"""A sentence-level SVM with a subsequence kernel, linearized with the Nystroem approximation.

A sentence is scored by its highest-margin passage (max pooling), so toxic content is not diluted by the surrounding
words. Each training round uses those passages as examples, picks their most frequent words as landmarks, maps the
examples to whitened kernel features against the landmarks, and fits a linear SVM on those features. The next round
trains on the passages that the current model scores highest (hard negative mining).

Labels may also apply to multi-sentence texts. All sentences of a clean text are treated as clean. Sentences of a toxic
text are pseudo-labeled toxic if they outscore nearly all clean sentences, and are otherwise excluded. Self-training
alone would never learn the toxic terms of a minority language, so every round also includes passages whose n-gram
counts are significantly associated with toxic texts.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

from mailframe.llm import subsequence_kernel as kernel
from mailframe.llm.subsequence_kernel import (
    N_SUBSEQUENCES,
    PASSAGE_SYMBOLS,
    SPACE,
    Landmarks,
    EncodedSentences,
)

NUM_LANDMARKS = 640

_TRAINING_ROUNDS = 4
# Per-round limits on the toxic passages sampled and on the clean passages added to those from earlier rounds.
_TOXIC_PASSAGES, _CLEAN_PASSAGES = 3000, 3000
# A score or n-gram indicates toxicity when it is this many times as frequent in toxic texts as in clean ones.
_MIN_TOXIC_RATIO = 6
# Misclassification costs for clean, toxic and augmented passages. Each text has hundreds of clean passages.
_COSTS = (4.0, 1.0, 0.2)
_MAX_LANDMARK_LENGTH = 24
# N-grams of these lengths are counted in hash buckets, with counts capped at _MOST_REPEATS per text.
_RUN_LENGTHS = (6, 8)
_RUN_BITS = 23
_MOST_REPEATS = 3
# Log-likelihood ratio above which an n-gram's excess in toxic texts is significant, allowing for millions of tests.
_SIGNIFICANCE_THRESHOLD = 25


def fit_kernel_svm(
    sentences: EncodedSentences, is_toxic: np.ndarray, n_landmarks: int = NUM_LANDMARKS
) -> tuple[np.ndarray, float]:
    """Fit the weight table and bias for `compute_sentence_margins` from the per-text `is_toxic` labels.

    If only one class is present, or nothing distinguishes the classes, all margins are -1.
    """
    weights = np.zeros(N_SUBSEQUENCES, np.float32)
    bias = -1.0
    in_toxic_text = is_toxic[sentences.owners]
    if in_toxic_text.all() or not in_toxic_text.any():
        return weights, bias
    rng, clean_starts = np.random.default_rng(0), np.empty(0, np.int64)
    significant_starts = _find_significant_passages(sentences, is_toxic)
    for round_idx in range(_TRAINING_ROUNDS):
        position_scores = (
            kernel.compute_kernel_sums(sentences.symbols, weights)
            if round_idx
            else _compute_initial_scores(sentences, is_toxic)
        )
        scores, best_starts = _find_best_passages(position_scores, sentences)
        if not len(
            toxic_starts := np.union1d(
                best_starts[_select_toxic_sentences(scores, in_toxic_text)],
                significant_starts,
            )
        ):
            break
        toxic_starts = rng.permutation(toxic_starts)[:_TOXIC_PASSAGES]
        ranked_negatives = best_starts[~in_toxic_text][
            np.argsort(-scores[~in_toxic_text], kind="stable")
        ]
        hard_negatives = ranked_negatives[: _CLEAN_PASSAGES * 2 // 3]
        random_negatives = rng.permutation(ranked_negatives)[: _CLEAN_PASSAGES // 3]
        clean_starts = np.unique(
            np.concatenate([clean_starts, hard_negatives, random_negatives])
        )

        words = _find_common_words(sentences.symbols, toxic_starts)[
            : n_landmarks // 2
        ] + _find_common_words(sentences.symbols, clean_starts)
        landmarks = Landmarks(list(dict.fromkeys(words))[:n_landmarks])
        negatives, positives = (
            sentences.symbols[starts[:, None] + np.arange(PASSAGE_SYMBOLS)]
            for starts in (clean_starts, toxic_starts)
        )
        augmented = [
            _insert_random_symbol(passages, rng)
            for passages in (positives, _insert_random_symbol(positives, rng))
        ]
        round_weights, round_bias = _fit_on_landmarks(
            landmarks, negatives, positives, np.vstack(augmented)
        )
        # Each round uses different landmarks and makes different errors, so average it with the previous rounds.
        weights, bias = (
            ((weights + round_weights) / 2, (bias + round_bias) / 2)
            if round_idx
            else (round_weights, round_bias)
        )
    return weights, bias


def compute_sentence_margins(
    sentences: EncodedSentences, weights: np.ndarray, bias: float
) -> np.ndarray:
    """Return each sentence's margin. A positive margin classifies the sentence as toxic."""
    passage_scores = kernel.compute_passage_sums(
        kernel.compute_kernel_sums(sentences.symbols, weights)
    )
    return np.maximum.reduceat(passage_scores, sentences.starts) + bias


def fit_linear_svm(
    features: np.ndarray, signs: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the weights that minimize the L2-regularized, `costs`-weighted squared hinge loss, by Newton's method."""
    targets = np.sqrt(costs).astype(features.dtype)
    features = features * (signs * targets).astype(features.dtype)[:, None]

    def compute_loss(weights: np.ndarray) -> float:
        return float(
            np.sum(np.maximum(targets - features @ weights, 0) ** 2) + weights @ weights
        )

    weights = np.zeros(features.shape[1], features.dtype)
    while True:
        is_support = features @ weights < targets
        current_loss = compute_loss(weights)
        support_vectors = features[is_support]
        newton_weights = np.linalg.solve(
            support_vectors.T @ support_vectors + np.eye(len(weights)),
            targets[is_support] @ support_vectors,
        )
        step = newton_weights.astype(features.dtype) - weights
        while (new_loss := compute_loss(weights + step)) > current_loss:
            step /= 2
        weights = weights + step
        if current_loss - new_loss <= 1e-4 * current_loss:
            return weights


def _fit_on_landmarks(
    landmarks: Landmarks, *examples: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the weight table and bias on clean, toxic and augmented passages, given in that order."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmarks.among_themselves())
    whitening = (
        eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(eigenvalues[eigenvalues > 1e-6])
    ).astype(np.float32)
    features = np.pad(
        landmarks.kernel(np.vstack(examples)) @ whitening,
        ((0, 0), (0, 1)),
        constant_values=1,
    )
    counts = list(map(len, examples))
    weights = fit_linear_svm(
        features, np.repeat([-1, 1, 1], counts), np.repeat(_COSTS, counts)
    )
    return landmarks.table(whitening @ weights[:-1]), float(weights[-1])


def _compute_initial_scores(
    sentences: EncodedSentences, is_toxic: np.ndarray
) -> np.ndarray:
    """Score each position by the evidence that its contiguous subsequence is overrepresented in toxic texts."""
    symbols, starts, text_ids = sentences
    first_sentences = np.flatnonzero(np.diff(text_ids, prepend=-1))
    codes = kernel.encode_contiguous_subsequences(symbols)
    occurrences = np.ones((2, N_SUBSEQUENCES), np.float32)
    toxic_doc_freq = np.zeros(N_SUBSEQUENCES, np.float32)
    class_totals = np.zeros(2)
    for label, text_codes in zip(
        is_toxic[text_ids[first_sentences]].astype(int),
        np.split(codes, starts[first_sentences[1:]]),
    ):
        np.add.at(occurrences[label], text_codes, np.float32(1))
        toxic_doc_freq[text_codes] += label
        class_totals[label] += len(text_codes)
    # Treat subsequences with a low document frequency as noise, however often those texts repeat them.
    frequent_codes = np.flatnonzero(toxic_doc_freq > 2)
    support, (clean_rate, toxic_rate) = (
        np.sqrt(toxic_doc_freq[frequent_codes]),
        occurrences[:, frequent_codes] / class_totals[:, None],
    )
    code_scores = np.zeros(N_SUBSEQUENCES, np.float32)
    code_scores[frequent_codes] = support * np.log(
        np.maximum(toxic_rate / clean_rate * (1 - 1.5 / support) / 2, 1)
    )
    return code_scores[codes]


def _find_significant_passages(
    sentences: EncodedSentences, is_toxic: np.ndarray
) -> np.ndarray:
    """Return the start offsets of passages in toxic texts centered on n-grams significantly more frequent there."""
    symbols, starts, text_ids = sentences
    first_sentences = np.flatnonzero(np.diff(text_ids, prepend=-1))
    labels = is_toxic[text_ids[first_sentences]]
    text_boundaries = starts[first_sentences[1:]]
    centers = []
    for ngram_length in _RUN_LENGTHS:
        buckets = kernel.hash_ngrams(symbols, ngram_length, _RUN_BITS)
        counts = np.zeros((2, 1 << _RUN_BITS), np.int32)
        for label, text_buckets in zip(
            labels.astype(int), np.split(buckets, text_boundaries)
        ):
            distinct_buckets, bucket_counts = np.unique(
                text_buckets, return_counts=True
            )
            counts[label, distinct_buckets] += np.minimum(bucket_counts, _MOST_REPEATS)
        centers.append(
            np.flatnonzero(_is_discriminative(*counts)[buckets]) + ngram_length // 2
        )
    centers = np.unique(np.concatenate(centers))
    centers = centers[labels[np.searchsorted(text_boundaries, centers, "right")]]
    cluster_bounds = np.append(
        np.flatnonzero(
            np.diff(centers, prepend=-kernel.PASSAGE_LENGTH) > kernel.SUBSEQUENCE_LENGTH
        ),
        len(centers),
    )
    return np.maximum(
        centers[(cluster_bounds[:-1] + cluster_bounds[1:]) // 2]
        - kernel.PASSAGE_LENGTH // 2
        - 1,
        0,
    )


def _is_discriminative(
    clean_counts: np.ndarray, toxic_counts: np.ndarray
) -> np.ndarray:
    """Flag buckets that are over _MIN_TOXIC_RATIO times as frequent in toxic texts and pass a likelihood ratio test."""
    totals = np.array([[clean_counts.sum()], [toxic_counts.sum()]]) + 1
    candidates = np.flatnonzero(toxic_counts > 3 * _MOST_REPEATS)
    observed = np.stack([clean_counts[candidates], toxic_counts[candidates]])
    lift = np.maximum(observed, 0.5) / (observed.sum(axis=0) * totals / totals.sum())
    mask = np.zeros(len(toxic_counts), bool)
    mask[candidates] = (lift[1] > _MIN_TOXIC_RATIO * lift[0]) & (
        (observed * np.log(lift)).sum(axis=0) > _SIGNIFICANCE_THRESHOLD
    )
    return mask


def _find_best_passages(
    position_scores: np.ndarray, sentences: EncodedSentences
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sentence's highest passage score and that passage's start offset, using the middle one on ties."""
    passage_scores = kernel.compute_passage_sums(position_scores)
    starts = sentences.starts
    max_scores = np.maximum.reduceat(passage_scores, starts)
    peaks = starts[0] + np.flatnonzero(
        passage_scores[starts[0] :]
        == np.repeat(max_scores, np.diff(starts, append=len(passage_scores)))
    )
    peak_bounds = np.searchsorted(peaks, np.append(starts, len(passage_scores)))
    return max_scores, peaks[(peak_bounds[:-1] + peak_bounds[1:] - 1) // 2]


def _select_toxic_sentences(
    scores: np.ndarray, in_toxic_text: np.ndarray
) -> np.ndarray:
    order = np.lexsort([in_toxic_text, -scores])
    gains = np.cumsum(
        np.where(
            in_toxic_text[order],
            1 / in_toxic_text.sum(),
            -_MIN_TOXIC_RATIO / (~in_toxic_text).sum(),
        )
    )
    top_indices = order[: np.argmax(np.append(0, gains))]
    return top_indices[in_toxic_text[top_indices]]


def _find_common_words(symbols: np.ndarray, passage_starts: np.ndarray) -> list[bytes]:
    """Return the space-padded words that overlap the passages, most frequent first.

    Words longer than _MAX_LANDMARK_LENGTH are replaced by the passage text.
    """
    space, counts = bytes([SPACE]), Counter()
    text = np.maximum(symbols, SPACE).tobytes()
    for start in passage_starts.tolist():
        end = start + kernel.PASSAGE_LENGTH
        prefix = text[max(0, start - _MAX_LANDMARK_LENGTH) : start].rpartition(space)[2]
        suffix = text[end : end + _MAX_LANDMARK_LENGTH].partition(space)[0]
        words = filter(None, (prefix + text[start:end] + suffix).split(space))
        counts.update(
            (
                space + word + space
                if len(word) <= _MAX_LANDMARK_LENGTH
                else text[start:end]
            )
            for word in words
        )
    return [word for word, _ in counts.most_common()]


def _insert_random_symbol(passages: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Insert one random symbol into each passage, as data augmentation for robustness to obfuscated words."""
    columns = np.arange(PASSAGE_SYMBOLS)
    insert_positions = rng.integers(1, kernel.PASSAGE_LENGTH, (len(passages), 1))
    shifted = np.take_along_axis(
        passages, columns - (columns > insert_positions), axis=1
    )
    return np.where(
        columns == insert_positions,
        rng.choice(passages.ravel(), (len(passages), 1)),
        shifted,
    )
