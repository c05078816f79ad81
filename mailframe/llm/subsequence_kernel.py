"""A gap-weighted string subsequence kernel, which matches words even when extra characters are inserted into them.

Each subsequence of SUBSEQUENCE_LENGTH symbols shared by two strings contributes GAP_DECAY to the power of the number
of symbols skipped in each (Lodhi et al., 2002). As usual, the smallest terms, those that skip more than MAX_GAPS
symbols in one string, are pruned. Some gaps carry no penalty: characters other than letters and whitespace, the spaces
in a word that is s p e l l e d out, and the third and later consecutive repeats of a letter.

The kernel is an inner product of weighted counts, so any linear combination of kernels with fixed landmarks reduces to
one lookup table over subsequences. Evaluating it takes a few lookups per character, regardless of the landmark count.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

SUBSEQUENCE_LENGTH = 4
MAX_GAPS = 3
GAP_DECAY = 0.7

# A passage covers the subsequences that start at this many consecutive positions in a sentence.
PASSAGE_LENGTH = 12

_ALPHABET_SIZE = 48
_PAD, SPACE, _FIRST_LETTER = range(3)
_STOP, _LINE_END, _IGNORED = range(_ALPHABET_SIZE, _ALPHABET_SIZE + 3)
_MAX_LOOKAHEAD = SUBSEQUENCE_LENGTH + MAX_GAPS - 1
_WINDOW_SIZE = 1 << 15
# The standard Fibonacci hashing multiplier: 2 ** 32 divided by the golden ratio.
_FIBONACCI_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

N_SUBSEQUENCES = _ALPHABET_SIZE**SUBSEQUENCE_LENGTH
PASSAGE_SYMBOLS = PASSAGE_LENGTH + _MAX_LOOKAHEAD


class EncodedSentences(NamedTuple):
    """Sentences concatenated into one `symbols` array, each preceded by padding and surrounded by spaces.

    `starts` holds the offset of each sentence's leading padding, and `owners` the index of its source text.
    """

    symbols: np.ndarray
    starts: np.ndarray
    owners: np.ndarray


def fit_alphabet(texts: Sequence[str]) -> np.ndarray:
    """Build a case-insensitive lookup table from code point to symbol.

    The most frequent letters in `texts` get dedicated symbols, and rarer letters share the remaining ones.
    """
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    letters = np.flatnonzero(np.strings.isalpha(characters))
    counts = np.zeros(len(characters), np.int64)
    for text in texts:
        np.add.at(counts, _to_code_points(text), 1)
    _, lowercase_ids = np.unique(
        [ord(chr(letter).lower()[0]) for letter in letters.tolist()],
        return_inverse=True,
    )
    ranks = np.argsort(
        np.argsort(-np.bincount(lowercase_ids, counts[letters]), kind="stable")
    )
    n_dedicated = (_ALPHABET_SIZE - _FIRST_LETTER) * 2 // 3

    alphabet = np.where(np.strings.isspace(characters), SPACE, _IGNORED).astype(
        np.uint8
    )
    shared_buckets = n_dedicated + (ranks - n_dedicated) % (
        _ALPHABET_SIZE - _FIRST_LETTER - n_dedicated
    )
    alphabet[letters] = _FIRST_LETTER + np.minimum(ranks, shared_buckets)[lowercase_ids]
    alphabet[_to_code_points(".!?")], alphabet[_to_code_points("\n。！？")] = (
        _STOP,
        _LINE_END,
    )
    return alphabet


def encode_sentences(texts: Sequence[str], alphabet: np.ndarray) -> EncodedSentences:
    """Split texts into sentences and encode them as symbols.

    Sentences end at a line end, or at . ! or ? followed by a space. Each sentence has at least one letter.
    """
    symbols = np.take(alphabet, _to_code_points("\n" + "\n".join(texts) + "\n"))
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    stops = np.flatnonzero(symbols == _STOP)
    symbols[stops] = np.where(symbols[stops + 1] == SPACE, _LINE_END, _IGNORED)
    text_ids = (
        np.searchsorted(text_starts, np.flatnonzero(symbols == _LINE_END), "right") - 1
    )

    symbols = _normalise_symbols(symbols[symbols != _IGNORED])
    ends = np.flatnonzero(symbols == _LINE_END)
    symbols[ends] = SPACE
    non_empty = np.flatnonzero(np.maximum.reduceat(symbols, ends) > SPACE)
    padding = np.append(SPACE, np.full(PASSAGE_LENGTH, _PAD))
    padded = np.insert(
        symbols, np.repeat(ends, len(padding)), np.tile(padding, len(ends))
    )
    return EncodedSentences(
        np.pad(padded, (0, PASSAGE_SYMBOLS)),
        ends[non_empty] + non_empty * len(padding) + 1,
        text_ids[non_empty],
    )


def encode_contiguous_subsequences(symbols: np.ndarray) -> np.ndarray:
    """Return the integer code of the contiguous subsequence starting at each position."""
    codes = np.zeros(len(symbols) - _MAX_LOOKAHEAD, np.int32)
    for offset in range(SUBSEQUENCE_LENGTH):
        codes *= _ALPHABET_SIZE
        codes += symbols[offset : offset + len(codes)]
    return codes


def hash_ngrams(symbols: np.ndarray, length: int, bits: int) -> np.ndarray:
    """Return a `bits`-bit hash of the n-gram of `length` symbols at each position where a passage can start."""
    hashes = np.zeros(len(symbols) - PASSAGE_SYMBOLS, np.uint32)
    for offset in range(length):
        hashes += symbols[offset : offset + len(hashes)]
        hashes *= _FIBONACCI_HASH_MULTIPLIER
    hashes >>= 32 - bits
    return hashes


def compute_kernel_sums(symbols: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Return the gap-weighted sum of `Landmarks.table` entries for the subsequences starting at each position."""
    sums = np.zeros(len(symbols) - _MAX_LOOKAHEAD, np.float32)
    for start in range(0, len(sums), _WINDOW_SIZE):
        for weight, codes in _iter_gapped_subsequences(
            symbols[start : start + _WINDOW_SIZE + _MAX_LOOKAHEAD]
        ):
            sums[start : start + _WINDOW_SIZE] += weight * table.take(codes)
    return sums


def compute_passage_sums(values: np.ndarray) -> np.ndarray:
    """Return the rolling sum over windows of PASSAGE_LENGTH values."""
    n_windows = len(values) - PASSAGE_LENGTH + 1
    return sum(values[offset : offset + n_windows] for offset in range(PASSAGE_LENGTH))


class Landmarks:
    """Reference symbol strings for kernel evaluation, each normalised so that its kernel with itself is 1."""

    def __init__(self, strings: Sequence[bytes]) -> None:
        width = max(map(len, strings)) + _MAX_LOOKAHEAD
        rows = np.frombuffer(
            b"".join(string.ljust(width, bytes([_PAD])) for string in strings), np.uint8
        )
        landmark_ids, codes, weights = _list_weighted_occurrences(
            rows.reshape(-1, width)
        )
        is_unpadded = np.all(
            [
                codes // _ALPHABET_SIZE**position % _ALPHABET_SIZE != _PAD
                for position in range(SUBSEQUENCE_LENGTH)
            ],
            axis=0,
        )
        pairs, pair_ids = np.unique(
            codes[is_unpadded] * len(strings) + landmark_ids[is_unpadded],
            return_inverse=True,
        )
        weights = np.bincount(pair_ids, weights[is_unpadded])

        self._count = len(strings)
        self._codes, self._owners = np.divmod(pairs, self._count)
        self._weights = (
            weights / np.sqrt(np.bincount(self._owners, weights**2))[self._owners]
        )
        self._firsts = np.append(
            0, np.bincount(self._codes, minlength=N_SUBSEQUENCES)
        ).cumsum(dtype=np.int32)

    def among_themselves(self) -> np.ndarray:
        """Return the Gram matrix of the landmarks."""
        return self._products(self._owners, self._codes, self._weights, self._count)

    def kernel(self, passages: np.ndarray) -> np.ndarray:
        """Return the kernel matrix between `passages` (rows of PASSAGE_SYMBOLS symbols) and the landmarks."""
        batches = np.array_split(passages, len(passages) // 1024 + 1)
        return np.vstack(
            [
                self._products(*_list_weighted_occurrences(batch), len(batch)).astype(
                    np.float32
                )
                for batch in batches
            ]
        )

    def table(self, coefficients: np.ndarray) -> np.ndarray:
        """Build a lookup table of each subsequence's contribution to the `coefficients`-weighted sum of kernels."""
        table = np.zeros(N_SUBSEQUENCES, np.float32)
        np.add.at(
            table,
            self._codes,
            (self._weights * coefficients[self._owners]).astype(np.float32),
        )
        return table

    def _products(
        self, row_ids: np.ndarray, codes: np.ndarray, weights: np.ndarray, n_rows: int
    ) -> np.ndarray:
        match_starts = self._firsts[codes]
        match_counts = self._firsts[codes + 1] - match_starts
        query_entries = np.repeat(np.arange(len(codes)), match_counts)
        landmark_entries = (
            np.arange(len(query_entries))
            + (match_starts + match_counts - np.cumsum(match_counts))[query_entries]
        )
        flat_indices = (
            row_ids[query_entries] * self._count + self._owners[landmark_entries]
        )
        products = np.bincount(
            flat_indices,
            weights[query_entries] * self._weights[landmark_entries],
            n_rows * self._count,
        )
        return products.reshape(n_rows, self._count)


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _normalise_symbols(symbols: np.ndarray) -> np.ndarray:
    """Remove redundant spaces, the spaces in spelled-out words, and a letter's third and later consecutive repeats.

    `symbols` must start and end with a line end.
    """
    is_repeat = (symbols == np.roll(symbols, 1)) & (symbols != _LINE_END)
    symbols = symbols[~(is_repeat & ((symbols == SPACE) | np.roll(is_repeat, 1)))]
    is_line_end = symbols == _LINE_END
    is_space = symbols == SPACE
    is_separator = is_line_end | is_space
    is_single_letter = (
        ~is_separator & np.roll(is_separator, 1) & np.roll(is_separator, -1)
    )
    is_letter_gap = (
        is_space & np.roll(is_single_letter, 1) & np.roll(is_single_letter, -1)
    )
    is_in_word_space = is_letter_gap & (
        np.roll(is_letter_gap, 2) | np.roll(is_letter_gap, -2)
    )
    return symbols[
        ~(
            is_in_word_space
            | is_space & (np.roll(is_line_end, 1) | np.roll(is_line_end, -1))
        )
    ]


def _iter_gapped_subsequences(
    symbols: np.ndarray,
) -> Iterator[tuple[float, np.ndarray]]:
    """Yield (weight, codes) for each gap pattern, starting with the contiguous one.

    `codes` holds the subsequence starting at each position along the last axis.
    """
    int_symbols = symbols.astype(np.intp)
    n_positions = symbols.shape[-1] - _MAX_LOOKAHEAD
    strides = range(1, MAX_GAPS + 2)
    pair_codes = {
        stride: int_symbols[..., :-stride] * _ALPHABET_SIZE + int_symbols[..., stride:]
        for stride in strides
    }
    for first in strides:
        prefix_codes = pair_codes[first][..., :n_positions] * _ALPHABET_SIZE**2
        for middle, last in itertools.product(strides, strides):
            if (gaps := first + middle + last + 1 - SUBSEQUENCE_LENGTH) <= MAX_GAPS:
                yield GAP_DECAY**gaps, prefix_codes + pair_codes[last][
                    ..., first + middle : first + middle + n_positions
                ]


def _list_weighted_occurrences(
    rows: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (row index, code, weight) arrays covering every subsequence occurrence in a symbol matrix."""
    weights, codes = map(np.array, zip(*_iter_gapped_subsequences(rows)))
    row_ids, weights = np.arange(len(rows))[None, :, None], weights[:, None, None]
    return tuple(
        np.broadcast_to(values, codes.shape).ravel()
        for values in (row_ids, codes, weights)
    )
