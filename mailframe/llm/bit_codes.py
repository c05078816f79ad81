"""Compact encodings for arrays of non-negative integers, with vectorized encoding and decoding."""

from __future__ import annotations

import struct

import numpy as np
import zstandard

# Byte encodings start with a header: the value count and a one-byte parameter (bit width or column count).
_HEADER_FORMAT = "<IB"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)

# Lookup table: entry [byte, n] is the position of that byte's n-th set bit.
_SET_BIT_POSITIONS = np.argsort(
    1
    - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"),
    axis=1,
    kind="stable",
)


def golomb_encode(sorted_values: np.ndarray) -> bytes:
    """Golomb-encode the deltas of sorted values, using a power-of-two divisor chosen from the mean delta."""
    deltas = np.diff(sorted_values, prepend=0)
    width = max(0, (int(deltas.sum()) // max(1, len(deltas))).bit_length() - 1)
    stop_bits = np.cumsum((deltas >> width) + 1) - 1
    quotients = _build_bitmap(stop_bits, int(stop_bits.max(initial=-1)) + 1)
    return (
        struct.pack(_HEADER_FORMAT, len(deltas), width)
        + _pack_low_bits(deltas, width).tobytes()
        + quotients.tobytes()
    )


def golomb_decode(code: bytes) -> np.ndarray:
    """Decode the output of `golomb_encode` back into the sorted values."""
    size, width = struct.unpack_from(_HEADER_FORMAT, code)
    payload = np.frombuffer(code, np.uint8, offset=_HEADER_BYTES)
    stop_bits = np.flatnonzero(
        np.unpackbits(payload[(size * width + 7) // 8 :], bitorder="little")
    )
    indices = np.arange(size)
    return ((stop_bits - indices) << width) + np.cumsum(
        read_bits(_to_uint64_words(payload), indices, width)
    )


def pack_columns(*columns: np.ndarray) -> bytes:
    """Compress equal-length columns. Each byte plane is compressed separately, so small values take little space."""
    widths = bytes(
        (int(column.max(initial=0)).bit_length() + 7) // 8 for column in columns
    )
    size = len(columns[0])
    compressor = zstandard.ZstdCompressor(level=1).compressobj(size * sum(widths))
    parts = [struct.pack(_HEADER_FORMAT, size, len(widths)), widths]
    for column, width in zip(columns, widths):
        for byte_index in range(width):
            plane = (column >> 8 * byte_index).astype(np.uint8)
            parts += compressor.compress(plane), compressor.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
    return b"".join([*parts, compressor.flush()])


def unpack_columns(packed: bytes) -> np.ndarray:
    """Decompress the output of `pack_columns` into a matrix with one row per original column."""
    size, num_columns = struct.unpack_from(_HEADER_FORMAT, packed)
    payload_offset = _HEADER_BYTES + num_columns
    widths = packed[_HEADER_BYTES:payload_offset]
    planes = iter(
        np.frombuffer(zstandard.decompress(packed[payload_offset:]), np.uint8).reshape(
            sum(widths), size
        )
    )
    columns = np.zeros((num_columns, size), "<i8")
    for column, width in zip(columns.view(np.uint8), widths):
        for byte_index in range(width):
            column[byte_index::8] = next(planes)
    return columns


def pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack the low `width` bits of each value into 64-bit words."""
    return _to_uint64_words(_pack_low_bits(values, width))


def read_bits(packed: np.ndarray, indices: np.ndarray, width: int) -> np.ndarray:
    """Read the values at `indices` from the output of `pack_bits`."""
    bit_positions = indices * width
    word_indices = bit_positions >> 6
    bit_offsets = (bit_positions & 63).view(np.uint64)
    fields = packed.take(word_indices) >> bit_offsets | packed.take(
        word_indices + 1, mode="clip"
    ) << 1 << (63 - bit_offsets)
    return fields.view(np.int64) & ((1 << width) - 1)


class EliasFano:
    """A non-decreasing sequence stored in about 2 + log2(mean gap) bits per value, searchable without decoding.

    The low bits of the values are bit-packed. The high bits identify a bucket, and a bitmap lists the buckets in
    order, each as a zero followed by a one per value. Select queries use cumulative bit counts per word; after
    enough queries, all bit positions are computed and cached, which makes later queries cheaper.
    """

    def __init__(self, code: np.ndarray) -> None:
        self._width, self._buckets, num_low_words = code[:3].tolist()
        self._low = code[3 : 3 + num_low_words]
        self._high = code[3 + num_low_words :]
        popcounts = np.bitwise_count(self._high)
        self._ones_before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self._zeros_before = 64 * np.arange(len(popcounts)) - self._ones_before
        self._asked, self._places = [0, 0], [None, None]

    @staticmethod
    def encode(sorted_values: np.ndarray) -> np.ndarray:
        """Encode sorted values as the 64-bit words expected by the constructor."""
        size = len(sorted_values)
        max_value = int(sorted_values.max(initial=0))
        width = max(0, (max_value // max(1, size)).bit_length() - 1)
        num_buckets = (max_value >> width) + 1
        low_bits = pack_bits(sorted_values, width)
        high_bits = _to_uint64_words(
            _build_bitmap(
                (sorted_values >> width) + np.arange(1, size + 1), size + num_buckets
            )
        )
        return np.concatenate(
            [
                np.array([width, num_buckets, len(low_bits)], np.uint64),
                low_bits,
                high_bits,
            ]
        )

    def values_at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        high_bits = self._select(indices, ones=True) - indices - 1
        return high_bits << self._width | read_bits(self._low, indices, self._width)

    def successors(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each target, return the index of the first value >= the target and whether it is an exact match."""
        bucket = np.minimum(targets >> self._width, self._buckets)
        target_low_bits = targets & ((1 << self._width) - 1)
        lower_bound = self._select(bucket, ones=False) - bucket
        bucket_end = self._select(bucket + 1, ones=False) - bucket - 1
        active = np.flatnonzero(lower_bound < bucket_end)
        low = lower_bound[active]
        high = bucket_end[active]
        while len(active):
            mid = (low + high) >> 1
            is_smaller = (
                read_bits(self._low, mid, self._width) < target_low_bits[active]
            )
            low = np.where(is_smaller, mid + 1, low)
            high = np.where(is_smaller, high, mid)
            lower_bound[active] = low
            unresolved = np.flatnonzero(low < high)
            active = active[unresolved]
            low = low[unresolved]
            high = high[unresolved]
        return lower_bound, (lower_bound < bucket_end) & (
            read_bits(self._low, lower_bound, self._width) == target_low_bits
        )

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the bitmap positions of the set bits (or unset bits, if `ones` is false) with the given ranks."""
        self._asked[ones] += len(ranks)
        if self._places[ones] is None and self._asked[ones] > len(self._high):
            bits = np.unpackbits(self._high.view(np.uint8), bitorder="little")
            self._places[ones] = np.flatnonzero(bits == ones).astype(
                np.min_scalar_type(len(bits))
            )
        if self._places[ones] is not None:
            return self._places[ones].take(ranks).astype(np.int64)
        prefix_counts = self._ones_before if ones else self._zeros_before
        word_indices = np.searchsorted(prefix_counts, ranks, "right") - 1
        word = self._high[word_indices] if ones else ~self._high[word_indices]
        remaining_ranks = (ranks - prefix_counts[word_indices]).astype(np.uint8)
        bit_offsets = np.zeros(len(ranks), np.uint8)
        for half_dtype in (np.uint32, np.uint16, np.uint8):
            lower_popcount = np.bitwise_count(word.astype(half_dtype))
            in_upper_half = lower_popcount <= remaining_ranks
            shift = in_upper_half * np.uint8(np.iinfo(half_dtype).bits)
            word = (word >> shift).astype(half_dtype)
            remaining_ranks -= lower_popcount * in_upper_half
            bit_offsets += shift
        return (
            64 * word_indices + bit_offsets + _SET_BIT_POSITIONS[word, remaining_ranks]
        )


def _build_bitmap(positions: np.ndarray, size: int) -> np.ndarray:
    bits = np.zeros(size, np.uint8)
    bits[positions] = 1
    return np.packbits(bits, bitorder="little")


def _pack_low_bits(values: np.ndarray, width: int) -> np.ndarray:
    value_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
    return np.packbits(
        np.unpackbits(value_bytes, axis=1, count=width, bitorder="little"),
        bitorder="little",
    )


def _to_uint64_words(data: np.ndarray) -> np.ndarray:
    """Convert bytes to 64-bit words, padding so that the last word is zero."""
    return np.pad(data, (0, 8 + -len(data) % 8)).view(np.uint64)
