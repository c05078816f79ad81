"""Count and ratio features for text quality, and collection of the labelled training sample for quality models."""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from mailframe.llm import samples
from mailframe.llm.tasks import (
    EncodedWords,
    buffers,
    map_bytes,
    encode_row_keys,
    sum_segments,
    text_or_empty,
)
from mailframe.sources.scratch import scratch_scope

MAX_TRAINING_ROWS = 20_000

# Every feature except log_words is a ratio of two counts, given as (numerator, denominator).
RATIO_FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "exclamation_share": ("n_exclamations", "word_chars"),
    "punctuation_rate": ("n_punctuation", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "line_rate": ("n_lines", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}
FEATURES = ("log_words", *RATIO_FEATURES)

_BYTE_CLASSES = {
    # The leading UTF-8 byte of every character other than ASCII whitespace.
    "word_chars": bytes(
        {*range(0x80), *range(0xC0, 0x100)} - set(string.whitespace.encode())
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_exclamations": b"!",
    "n_punctuation": b".,;:?",
}
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for members in _BYTE_CLASSES.values()] for byte in range(256)],
    np.int64,
)
_SHORT_WORD_BYTES = 3
_WINDOW_BYTES = 1 << 20


def compute_text_counts(texts: pa.Array, words: EncodedWords) -> dict[str, np.ndarray]:
    """Return exact character, line and word counts for each full text, keyed by name.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts words in a trigram
    that occurs more than once in the text. `n_stutters` counts words equal to the previous word.
    """
    return (
        _compute_character_counts(texts)
        | _compute_line_counts(texts)
        | _compute_word_counts(words)
    )


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Build a feature matrix with one row of `FEATURES` per text. Ratios with a zero denominator are 0."""
    ratios = [
        counts[numerator] / np.maximum(counts[denominator], 1)
        for numerator, denominator in RATIO_FEATURES.values()
    ]
    return np.column_stack([np.log1p(counts["n_words"]), *ratios]).astype(np.float32)


def collect_training_sample(
    docs: DataFrame,
    labels: DataFrame,
    featurize: Callable[[pa.Array], Iterable[np.ndarray]],
    max_rows: int,
    max_bytes: float = math.inf,
) -> tuple[list[np.ndarray], np.ndarray]:
    """Sample labelled documents and return their float32 `featurize` arrays and `quality` labels; see `samples`."""
    features_col = map_bytes(
        text_or_empty(),
        lambda texts: pa.array(map(bytes, featurize(texts)), pa.binary()),
        "binary",
    )
    with scratch_scope(docs.sparkSession):
        sampled_labels = samples.draw(
            samples.get_valid_labels(docs, labels, "quality"), max_rows
        )
        sample = samples.collect_within_budget(
            samples.materialize_sample_rows(sampled_labels, docs, features_col),
            max_bytes,
        )
    return [
        np.frombuffer(row.as_buffer(), np.float32) for row in sample["row"]
    ], sample["label"].to_numpy()


def _compute_character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = buffers(texts)
    histograms = np.zeros((len(texts), 256), np.int64)
    for histogram, text in zip(histograms, np.split(data, offsets[1:-1])):
        for start in range(0, len(text), _WINDOW_BYTES):
            histogram += np.bincount(text[start : start + _WINDOW_BYTES], minlength=256)
    return dict(zip(_BYTE_CLASSES, (histograms @ _BYTE_CLASS_MATRIX).T))


def _compute_line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    non_blank_lines = (
        list(filter(bytes.strip, text.split(b"\n"))) for text in texts.to_pylist()
    )
    n_lines, n_distinct = np.array(
        [(len(lines), len(set(lines))) for lines in non_blank_lines], np.int64
    ).T
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


def _compute_word_counts(words: EncodedWords) -> dict[str, np.ndarray]:
    # Assign ids per (text, word) pair so that the comparisons below never match across texts.
    _, first_indices, word_ids = np.unique(
        encode_row_keys([words.owners(), words.codes]),
        return_index=True,
        return_inverse=True,
    )
    _, trigram_ids, trigram_counts = np.unique(
        encode_row_keys([word_ids[:-2], word_ids[1:-1], word_ids[2:]]),
        return_inverse=True,
        return_counts=True,
    )
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[
        np.flatnonzero((trigram_counts > 1)[trigram_ids])[:, None] + np.arange(3)
    ] = True
    is_short = pc.binary_length(words.distinct).to_numpy() <= _SHORT_WORD_BYTES
    is_first = np.zeros(len(word_ids), bool)
    is_first[first_indices] = True
    masks = {
        "n_distinct_words": is_first,
        "n_repeat_words": is_repeated,
        "n_short_words": is_short[words.codes],
        "n_stutters": np.diff(word_ids, prepend=-1) == 0,
    }
    counts = {name: sum_segments(mask, words.offsets) for name, mask in masks.items()}
    return counts | {"n_words": np.diff(words.offsets).astype(np.int64)}
