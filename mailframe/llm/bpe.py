"""Corpus-scale BPE encoding and decoding that matches the output of the `tokenizers` library.

No shuffle is needed. Each task splits a batch of texts into chunks at whitespace, deduplicates the chunks, encodes
their words over a single trie (`bpe_trie`), and reassembles the results in the original order.

Tokenizer files are `tokenizers` JSON with a byte-level BPE model, with or without an end-of-word suffix. No special
tokens are added, though those that appear literally in a text are recognised; truncation and padding are not applied.
"""

from __future__ import annotations

import array
import json
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.types import BinaryType

from mailframe.llm.bpe_trie import TrieEncoder
from mailframe.llm.tasks import (
    binary_array_from_buffers,
    buffers,
    map_bytes,
    broadcast_with_worker_cache,
    text_or_empty,
)

ID_BYTES = 4

# A byte-level vocabulary represents each of the 256 bytes as a character; printable bytes map to themselves.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
_CODEPOINT_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256)
)

# The supported pre-tokenizer patterns. Neither extends a word into trailing whitespace, so texts can be split there.
_GPT2_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_CLIP_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Latin text only has code points below the first combining mark, so that mark is safe as a chunk delimiter.
# Three uppercase letters lowercase to code points outside this range and are treated as non-Latin.
_RUN_END = "\u0300"
_NON_LATIN_PATTERN = r"[\xCC-\xFF]|İ|Ⱥ|Ⱦ"
# This byte never occurs in valid UTF-8, so it distinguishes special tokens from words.
_SPECIAL_TOKEN_MARKER = b"\xff"

# Matches the second-to-last byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_MASK = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])

_MAX_CACHE_BYTES = 16 << 20


def encode(docs: DataFrame, tokenizer_path: str, packed: bool = False) -> DataFrame:
    """Tokenize `text` into a new or replaced `ids` column. Other columns pass through.

    `ids` is an array, or with `packed` a binary of little-endian unsigned 32-bit integers. Null or empty text yields
    no tokens. A very long text is encoded whole, in one task, and never truncated.
    """
    get_encoder = _make_codec_loader(docs, tokenizer_path, Encoder)

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = get_encoder().encode(texts)
        if packed:
            return ids
        data, offsets = buffers(ids)
        return pa.ListArray.from_arrays(offsets // ID_BYTES, data.view("<i4"))

    return docs.withColumn(
        "ids",
        map_bytes(text_or_empty(), encode_batch, "binary" if packed else "array<int>"),
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode `ids` (array or packed) into a new or replaced `decoded` column. Null and unknown ids are skipped."""
    get_decoder = _make_codec_loader(encoded_df, tokenizer_path, Decoder)

    def decode_id_lists(ids: pa.Array) -> pa.Array:
        offsets = np.cumsum([0, *ids.value_lengths().fill_null(0).to_numpy()])
        return get_decoder().decode(ids.flatten().fill_null(-1).to_numpy(), offsets)

    if encoded_df.schema["ids"].dataType == BinaryType():
        decoded = map_bytes(
            coalesce("ids", lit(b"")),
            lambda ids: get_decoder().decode_packed(ids),
            "string",
        )
        return encoded_df.withColumn("decoded", decoded)
    return encoded_df.withColumn("decoded", arrow_udf(decode_id_lists, "string")("ids"))


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode to packed ids and decode them again, using one Python worker per task instead of two."""
    get_codecs = _make_codec_loader(
        docs, tokenizer_path, lambda config: (Encoder(config), Decoder(config))
    )

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        encoder, decoder = get_codecs()
        ids = encoder.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, decoder.decode_packed(ids)], ["ids", "decoded"]
        )

    result_df = docs.withColumn(
        "ids",
        map_bytes(text_or_empty(), round_trip_batch, "ids binary, decoded string"),
    )
    return result_df.withColumns({"ids": col("ids.ids"), "decoded": col("ids.decoded")})


class Encoder:
    """Executor-side implementation of `encode`."""

    def __init__(self, config: dict) -> None:
        model = config["model"]
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        # A byte's symbol is its own value, plus 256 at the end of a word if the model has an end-of-word suffix.
        self._end_shift = 256 if word_suffix else 0
        symbols = {
            vocab[chr(codepoint)]: chr(byte)
            for codepoint, byte in _CODEPOINT_TO_BYTE.items()
        }
        symbols |= {
            vocab[chr(codepoint) + word_suffix]: chr(byte + self._end_shift)
            for codepoint, byte in _CODEPOINT_TO_BYTE.items()
        }
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._trie = TrieEncoder(
            symbols, [(vocab[a], vocab[b], vocab[a + b]) for a, b in merge_pairs]
        )

        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_patterns = list(
            map(re.escape, sorted(self._special, key=len, reverse=True))
        )
        self._split_special = re.compile(
            f"({'|'.join(special_patterns) or '(?!)'})"
        ).split
        self._unusual = "|".join([_NON_LATIN_PATTERN, *special_patterns])
        self._find_words = re.compile(
            f"({_to_latin_pattern(_get_split_pattern(config))})|{_RUN_END}"
        ).findall
        self._lower = {"type": "Lowercase"} in _get_pipeline_steps(
            config["normalizer"], "normalizers"
        )
        empty_model_config = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._library = tokenizers.Tokenizer.from_str(
            json.dumps(config | empty_model_config)
        )
        # The word cache uses Arrow arrays, which take a fifth of the memory of an equivalent dict.
        self._known_words = pa.array(
            [b"", *(_SPECIAL_TOKEN_MARKER + token.encode() for token in self._special)]
        )
        self._known_ids = pa.array(
            [b"", *(_pack_ids([token_id]) for token_id in self._special.values())]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        data, offsets = buffers(texts)
        is_space = (data == 32) | (data - 9 < 5)
        boundaries = np.flatnonzero(is_space[1:] > is_space[:-1]) + 1
        boundaries = np.sort(
            np.concatenate(
                [boundaries[~_MULTIBYTE_SPACE_MASK[data[boundaries - 2]]], offsets]
            ),
            kind="stable",
        )
        chunks = binary_array_from_buffers(data, boundaries).dictionary_encode()
        chunk_words = self._words(chunks.dictionary)
        words = chunk_words.values.dictionary_encode()
        chunk_token_ids = _concat_parts(
            self._encode_words(words.dictionary),
            words.indices,
            chunk_words.offsets.to_numpy(),
        )
        return _concat_parts(
            chunk_token_ids, chunks.indices, np.searchsorted(boundaries, offsets)
        )

    def _encode_words(self, distinct_words: pa.Array) -> pa.Array:
        """Return each word's packed ids, encoding cache misses and caching them while under the size limit."""
        match_indices = (
            pc.index_in(self._known_words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        uncached_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(uncached_words)
        )

        words = uncached_words.to_numpy(zero_copy_only=False)
        encoded = dict.fromkeys(
            word[:-1].decode("latin-1") + chr(word[-1] + self._end_shift)
            for word in words
        )
        for symbols, token_ids in self._trie.encode(encoded):
            encoded[symbols] = _pack_ids(token_ids)
        ids = pa.concat_arrays(
            [self._known_ids, pa.array(encoded.values(), pa.binary())]
        )
        if ids.nbytes <= _MAX_CACHE_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, uncached_words]),
                ids,
            )
        return ids.take(cache_indices)

    def _words(self, chunks: pa.Array) -> pa.ListArray:
        """Pre-tokenize each chunk into normalised words and special tokens. Empty words produce no tokens.

        Latin text is already in NFC, and its case mappings and character classes are the same in every Unicode
        version. Those chunks are therefore split in bulk, and only the rest go through the library's normaliser.
        """
        needs_fallback = pc.match_substring_regex(chunks, self._unusual).to_numpy(
            zero_copy_only=False
        )
        values = chunks.to_numpy(zero_copy_only=False)
        latin_text = (
            _RUN_END.encode()
            .join([*values[~needs_fallback], b""])
            .decode(errors="replace")
        )
        latin_words = pa.array(
            self._find_words(latin_text.lower() if self._lower else latin_text),
            pa.binary(),
        )
        chunk_ends = np.flatnonzero(pc.binary_length(latin_words).to_numpy() == 0) + 1
        fallback_words = pa.array(
            map(self._library_words, values[needs_fallback]), pa.list_(pa.binary())
        )
        word_lists = pa.concat_arrays(
            [
                pa.ListArray.from_arrays(np.append(0, chunk_ends), latin_words),
                fallback_words,
            ]
        )
        return word_lists.take(np.argsort(np.argsort(needs_fallback, kind="stable")))

    def _library_words(self, chunk: bytes) -> list[bytes]:
        words, normalizer = [], self._library.normalizer
        for part in self._split_special(chunk.decode(errors="replace")):
            if part in self._special:
                words.append(_SPECIAL_TOKEN_MARKER + part.encode())
                continue
            pre_tokens = self._library.pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(part) if normalizer else part
            )
            words += (
                word.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
                for word, _ in pre_tokens
            )
        return words


class Decoder:
    """Executor-side implementation of `decode`. If no decoder is configured, raw tokens are joined with spaces."""

    def __init__(self, config: dict) -> None:
        self._byte_level = config["decoder"] is not None
        id_to_bytes = {
            token_id: (
                token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
                if self._byte_level
                else token.encode()
            )
            for token, token_id in config["model"]["vocab"].items()
        }
        id_to_bytes |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self._spellings = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.binary(),
        )

    def decode_packed(self, ids: pa.Array) -> pa.Array:
        """Decode each binary value of packed token ids to text."""
        data, offsets = buffers(ids)
        return self.decode(data.view("<i4"), offsets // ID_BYTES)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of token ids, delimited by `offsets`, to text."""
        unknown_indices = np.flatnonzero((ids < 0) | (ids >= len(self._spellings)))
        token_bytes = self._spellings.take(np.delete(ids, unknown_indices))
        tokens = pa.ListArray.from_arrays(
            offsets - np.searchsorted(unknown_indices, offsets), token_bytes
        )
        if not self._byte_level:
            return pc.binary_join(tokens, b" ").view(pa.string())
        return pa.array(
            [
                text.decode(errors="replace")
                for text in pc.binary_join(tokens, b"").to_pylist()
            ],
            "string",
        )


def _make_codec_loader[Codec](
    df: DataFrame, tokenizer_path: str, codec_factory: Callable[[dict], Codec]
) -> Callable[[], Codec]:
    content = Path(tokenizer_path).read_bytes()
    _check_supported(json.loads(content))
    return broadcast_with_worker_cache(
        df.sparkSession, content, lambda data: codec_factory(json.loads(data))
    )


def _check_supported(config: dict) -> None:
    model = config["model"]
    pattern = _get_split_pattern(config)
    supported_normalizers = [{"type": "NFC"}, {"type": "Lowercase"}]
    if pattern == _CLIP_SPLIT_PATTERN:
        supported_normalizers.append(
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
        )
    unsupported_token_options = [
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if config["normalizer"] else []),
    ]
    unsupported_model_options = [
        "dropout",
        "continuing_subword_prefix",
        "ignore_merges",
    ]
    checks = {
        "model": model["type"] != "BPE"
        or any(map(model.get, unsupported_model_options)),
        "normalizer": any(
            step not in supported_normalizers
            for step in _get_pipeline_steps(config["normalizer"], "normalizers")
        ),
        "pre-tokenizer": pattern not in (_CLIP_SPLIT_PATTERN, _GPT2_SPLIT_PATTERN),
        "decoder": config["decoder"] is not None
        and config["decoder"]["type"] != "ByteLevel",
        "added tokens": any(
            any(map(token.get, unsupported_token_options))
            or re.search(r"\s", token["content"])
            for token in config["added_tokens"]
        ),
    }
    if unsupported := [
        component for component, is_unsupported in checks.items() if is_unsupported
    ]:
        raise ValueError(f"Not supported in this tokenizer: {', '.join(unsupported)}")


def _get_split_pattern(config: dict) -> str | None:
    match _get_pipeline_steps(config["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _GPT2_SPLIT_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    return None


def _to_latin_pattern(pattern: str) -> str:
    """Rewrite the pattern with each character class expanded to the Latin characters it matches."""
    latin_chars = "".join(map(chr, range(ord(_RUN_END))))

    def expand_class(character_class: re.Match) -> str:
        return f"[{re.escape(''.join(regex.findall(character_class[0], latin_chars)))}]"

    return re.sub(r"\[.*?\]|\\p\{\w\}|\\[sS]", expand_class, pattern)


def _concat_parts(parts: pa.Array, indices: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Take the `parts` at `indices` and concatenate them into groups delimited by `offsets`."""
    data, part_offsets = buffers(parts.take(indices))
    return binary_array_from_buffers(data, part_offsets[offsets])


def _get_pipeline_steps(component: dict | None, sequence_key: str) -> list[dict]:
    return component.get(sequence_key, [component]) if component else []


def _pack_ids(ids: list[int]) -> bytes:
    return array.array("I", ids).tobytes()
