"""One shard of an n-gram model, stored as an Elias-Fano trie and queried directly from memory-mapped data.

Level k lists the last word of each k-gram, with siblings in ascending order. Each word id is offset by the
last value before its sibling range, which makes the whole level one monotone sequence. The pointers from
each node to its first child are monotone too. Looking up a word in a context is then a successor search for
the word id plus the base offset of that context's range.

Each node has 10-bit quantised values for absolute discounting: `share`, the n-gram's discounted probability given
its context, and `backoff`, the weight it gives, as a context, to the next lower order. Word ids start at 1.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from mailframe.llm.bit_codes import EliasFano, pack_bits, read_bits
from mailframe.llm.tasks import encode_row_keys, sum_segments

# Code 0 means absent. The rest span 14 orders of magnitude, finest near 1, where most of the probability mass is.
_LOG10_RANGE = 14
_CODE_BITS = 10
_QUANTISATION_STEPS = (1 << _CODE_BITS) - 2
PROBABILITY_CODEBOOK = np.append(
    0.0, 10 ** (-_LOG10_RANGE * np.linspace(0, 1, _QUANTISATION_STEPS + 1) ** 2)
)

_LOOKUP_BATCH_SIZE = 1 << 14
_LEVEL_SCHEMA = pa.schema(
    dict.fromkeys(
        ["words", "pointers", "shares", "backoffs"], pa.large_list(pa.uint64())
    )
)


def build_trie(
    ngrams: np.ndarray,
    counts: np.ndarray,
    first_word_counts: np.ndarray,
    bigram_counts: np.ndarray,
    discount: float,
) -> tuple[pa.Table, np.ndarray]:
    """Return the trie levels and (first word, follower count) for `ngrams`, given one per column, duplicates allowed.

    A shard holds all n-grams with the same leading bigram, but not all with the same first word. It therefore takes
    that word's global count as input, and reports how many distinct words follow it in this shard. Bigrams split across
    shards are the exception: `bigram_counts` holds their global count (0 for all others), and they are not reported.
    """
    order = np.argsort(encode_row_keys(ngrams))
    counts, levels = counts[order], []
    is_node = np.arange(len(order)) == 0
    for depth, column in enumerate(ngrams):
        column = column[order]
        is_parent = is_node
        is_node = is_node | (np.diff(column, prepend=-1) != 0)
        nodes = np.flatnonzero(is_node)
        words = column[nodes]
        pointers = np.append(np.flatnonzero(is_parent[nodes]), len(nodes))
        child_counts = np.diff(pointers)
        last_words = words[pointers[1:] - 1]
        monotone_ids = words + np.repeat(
            np.cumsum(last_words) - last_words, child_counts
        )
        level = {"words": EliasFano.encode(np.append(0, monotone_ids))}
        if depth == 0:
            first_words = words
            totals = first_word_counts[order[nodes]]
        else:
            context_totals = totals
            totals = np.add.reduceat(counts, nodes)
            if depth == 1:
                split_totals = bigram_counts[order[nodes]]
                totals = np.maximum(totals, split_totals)
                followers = np.stack(
                    [first_words, sum_segments(split_totals == 0, pointers)]
                )
            else:
                levels[-1]["backoffs"] = _pack_probabilities(
                    discount * child_counts / context_totals
                )
            level["shares"] = _pack_probabilities(
                (totals - discount) / np.repeat(context_totals, child_counts)
            )
            levels[-1]["pointers"] = EliasFano.encode(pointers)
        levels.append(level)
    return pa.Table.from_pylist(levels, _LEVEL_SCHEMA), followers


class Trie:
    """A read-only view of the table returned by `build_trie`."""

    def __init__(self, table: pa.Table) -> None:
        words, pointers, self._shares, self._backoffs = (
            {
                depth: cell.values.to_numpy()
                for depth, cell in enumerate(column)
                if cell.is_valid
            }
            for column in table
        )
        self._words = {depth: EliasFano(encoded) for depth, encoded in words.items()}
        self._pointers = {
            depth: EliasFano(encoded) for depth, encoded in pointers.items()
        }

    def codes(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the codes along each n-gram's path from its second word, as alternating share and backoff rows."""
        # Sort so that adjacent n-grams share path prefixes and each level is read sequentially.
        order = np.argsort(encode_row_keys(ngrams))
        result = np.empty((ngrams.shape[1], 2 * len(ngrams) - 3), np.uint16)
        for indices in np.array_split(order, len(order) // _LOOKUP_BATCH_SIZE + 1):
            result[indices] = self._walk(ngrams.take(indices, axis=1)).T
        return result.T

    def _walk(self, ngrams: np.ndarray) -> np.ndarray:
        result = np.zeros((2 * len(ngrams) - 3, ngrams.shape[1]), np.uint16)
        active = np.arange(ngrams.shape[1])
        base = np.zeros_like(active)
        start = np.zeros_like(active)
        end = np.full_like(active, 1 << 62)
        for depth, column in enumerate(ngrams):
            # The sequence has a leading sentinel, so node i is at position i + 1.
            targets, run_lengths = _run_length_encode(base + column[active])
            positions, is_exact = (
                np.repeat(values, run_lengths)
                for values in self._words[depth].successors(targets)
            )
            hits = np.flatnonzero(is_exact & (positions > start) & (positions <= end))
            active, nodes = active[hits], positions[hits] - 1
            if depth in self._shares:
                result[2 * depth - 2, active] = read_bits(
                    self._shares[depth], nodes, _CODE_BITS
                )
            if depth in self._backoffs:
                result[2 * depth - 1, active] = read_bits(
                    self._backoffs[depth], nodes, _CODE_BITS
                )
            if depth in self._pointers:
                base, start, end = self._children(depth, nodes)
        return result

    def _children(self, depth: int, nodes: np.ndarray) -> np.ndarray:
        """Return the base offset and range of each node's children. Consecutive duplicates are looked up once."""
        nodes, run_lengths = _run_length_encode(nodes)
        start, end = (
            self._pointers[depth].values_at(nodes + offset) for offset in (0, 1)
        )
        return np.repeat(
            np.stack([self._words[depth + 1].values_at(start), start, end]),
            run_lengths,
            axis=1,
        )


def quantise_probabilities(probabilities: np.ndarray) -> np.ndarray:
    """Return the index of the nearest `PROBABILITY_CODEBOOK` entry for each probability."""
    return 1 + np.rint(
        _QUANTISATION_STEPS
        * np.sqrt(np.clip(-np.log10(probabilities) / _LOG10_RANGE, 0, 1))
    ).astype(np.uint16)


def _run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value and length of each run of equal values. Values must be non-negative."""
    starts = np.flatnonzero(np.diff(values, prepend=-1))
    return values[starts], np.diff(starts, append=len(values))


def _pack_probabilities(probabilities: np.ndarray) -> np.ndarray:
    return pack_bits(quantise_probabilities(probabilities), _CODE_BITS)
