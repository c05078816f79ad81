"""Test that the integer encodings round-trip and stay close to their theoretical size."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from mailframe.llm.bit_codes import (
    EliasFano,
    golomb_decode,
    golomb_encode,
    pack_columns,
    unpack_columns,
)
from mailframe.llm.tasks import encode_row_keys

integer_lists = st.sampled_from([3, 300, 2**20, 2**55]).flatmap(
    lambda max_value: st.lists(st.integers(0, max_value), max_size=300)
)
hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(integer_lists)
def test_golomb_codes_and_packed_columns_round_trip(values):
    sorted_values = np.array(sorted(values), np.int64)
    assert golomb_decode(golomb_encode(sorted_values)).tolist() == sorted(values)
    columns = [np.array(values, np.int64), 0 * sorted_values, sorted_values]
    assert unpack_columns(pack_columns(*columns)).tolist() == [
        column.tolist() for column in columns
    ]


@hypothesis_settings
@given(integer_lists, integer_lists)
def test_elias_fano_lookups_match_sorted_array(values, extra_targets):
    sorted_values = np.array(sorted(values), np.int64)
    targets = np.array(values + extra_targets, np.int64)
    sequence = EliasFano(EliasFano.encode(sorted_values))
    assert sequence.values_at(np.arange(len(values))).tolist() == sorted(values)
    indices, is_match = sequence.successors(targets)
    assert indices.tolist() == np.searchsorted(sorted_values, targets).tolist()
    assert is_match.tolist() == np.isin(targets, sorted_values).tolist()


def test_bits_per_value_is_about_log2_mean_gap_plus_two():
    sorted_values = np.sort(
        np.random.default_rng(1).integers(0, 100_000 << 10, 100_000)
    )
    assert 8 * len(golomb_encode(sorted_values)) / 100_000 < 11.8
    assert 8 * EliasFano.encode(sorted_values).nbytes / 100_000 < 12.1


def test_row_keys_preserve_sort_order_for_rows_wider_than_64_bits():
    columns = np.random.default_rng(1).integers(0, 4, (5, 2000)) << 38
    assert np.array_equal(
        np.argsort(encode_row_keys(columns), kind="stable"), np.lexsort(columns[::-1])
    )


def test_elias_fano_handles_sparse_and_dense_lookups():
    sorted_values = np.sort(np.random.default_rng(2).integers(0, 10**7, 50_000))
    sequence = EliasFano(EliasFano.encode(sorted_values))
    for step in (499, 1):
        assert np.array_equal(
            sequence.values_at(np.arange(0, 50_000, step)), sorted_values[::step]
        )
        targets = sorted_values[::step] + 1
        assert np.array_equal(
            sequence.successors(targets)[0], np.searchsorted(sorted_values, targets)
        )
