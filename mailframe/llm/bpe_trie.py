"""Batch byte-pair encoding of words by depth-first traversal of their trie.

This relies on two properties of BPE. First, dropping the last token of an encoding gives the encoding of the
remaining prefix. Second, a token sequence is a valid encoding if and only if every adjacent pair is compatible,
meaning that encoding the pair's text yields the same two tokens. So the last token of a prefix is the unique token
that ends there and is compatible with the last token of the preceding prefix. Storing that one token per trie node
determines the whole encoding, and is shared by all words below the node.

Words and tokens are strings of symbols, with one character per base (unmerged) token.
"""

from __future__ import annotations

import functools
import math
import weakref
from collections.abc import Iterable, Iterator

_CACHE_SIZE = 1 << 17
_NO_TOKEN = -1


class TrieEncoder:
    """BPE encoder over the base tokens in `symbols`, with `merges` as (left, right, merged token) in rank order."""

    def __init__(
        self, symbols: dict[int, str], merges: list[tuple[int, int, int]]
    ) -> None:
        self._rank = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._origin = dict.fromkeys(symbols, (-1, _NO_TOKEN, _NO_TOKEN))
        token_strings = dict(symbols)
        for rank, (left, right, token) in enumerate(merges):
            if (
                token in self._origin
                or left not in self._origin
                or right not in self._origin
            ):
                raise ValueError(
                    "Every merge must make a new token out of earlier ones"
                )
            self._origin[token] = (rank, left, right)
            # Skip unreachable tokens: a token whose own string encodes differently is never produced.
            if (
                left in token_strings
                and right in token_strings
                and self._stay_apart(left, right, rank)
            ):
                token_strings[token] = token_strings[left] + token_strings[right]
        self._length = {token: len(text) for token, text in token_strings.items()}
        self._token = {
            text: (token, len(text)) for token, text in token_strings.items()
        }
        self._beginnings = {
            text[: end + 1] for text in self._token for end in range(len(text))
        }
        # Caching bound methods would create a reference cycle, keeping a finished job's encoder alive in a reused worker.
        self._known_steps, self._known_pairs = (
            functools.lru_cache(_CACHE_SIZE)(
                functools.partial(method, weakref.proxy(self))
            )
            for method in (TrieEncoder._step, TrieEncoder._stay_apart)
        )

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Yield each distinct word with its token ids. Shared prefixes are encoded only once."""
        step = self._known_steps
        is_compatible = self._known_pairs
        token_lengths = self._length
        last_tokens, suffixes = [_NO_TOKEN], [""]
        for word, common_prefix_len in iter_trie_branches(words):
            del last_tokens[common_prefix_len + 1 :], suffixes[common_prefix_len + 1 :]
            suffix = suffixes[common_prefix_len]
            for symbol in word[common_prefix_len:]:
                suffix, candidates = step(suffix + symbol)
                for token, length in candidates:
                    prev_token = last_tokens[-length]
                    if prev_token == _NO_TOKEN or is_compatible(prev_token, token):
                        break
                last_tokens.append(token)
                suffixes.append(suffix)
            tokens, depth = [], len(word)
            while depth:
                tokens.append(token := last_tokens[depth])
                depth -= token_lengths[token]
            yield word, tokens[::-1]

    def _step(self, suffix: str) -> tuple[str, tuple[tuple[int, int], ...]]:
        """Return the longest suffix that is a token prefix, and the tokens it ends with, longest first."""
        while suffix not in self._beginnings:
            suffix = suffix[1:]
        return suffix, tuple(
            filter(
                None, (self._token.get(suffix[start:]) for start in range(len(suffix)))
            )
        )

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Check that no merge ranked below `rank_limit` crosses the token boundary, by undoing merges one at a time."""
        while self._rank.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_end = self._origin[left]
            right_rank, right_start, _ = self._origin[right]
            if left_rank > right_rank:
                left, rank_limit = left_end, left_rank
            elif right_rank >= 0:
                # When ranks tie, the leftmost merge is applied first.
                right, rank_limit = right_start, right_rank + 1
            else:
                return True
        return False


def iter_trie_branches(words: Iterable[str]) -> Iterator[tuple[str, int]]:
    """Yield each distinct word in depth-first trie order, with the length of its common prefix with the previous word.

    In sorted order, each word branches off the path of the previous word. The trie can therefore stay implicit,
    with no node objects, and even a word of a million symbols only needs memory for its own path.
    """
    prev_word = ""
    for word in sorted(set(words)):
        common_prefix_len = 0
        for symbol, prev_symbol in zip(word, prev_word):
            if symbol != prev_symbol:
                break
            common_prefix_len += 1
        yield word, common_prefix_len
        prev_word = word
