"""Check that packing preserves all tokens, respects capacity and uses a near-minimal number of sequences."""

import itertools
import math
import random
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from mailframe.llm import jobs, packing
from mailframe.llm.packing_plan import (
    PieceInventory,
    pack_best_fit_decreasing,
    plan_sequences,
)
from tests.support import assert_rows_equal, collect_dicts, collect_sorted_tuples


def reference_token_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(jobs.get_tokenizer_path(jobs.WORD_TOKENIZER))
    for doc_id, text in rows:
        tokens = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, chunk in enumerate(itertools.batched(tokens, capacity)):
            ids = struct.pack(f"<{len(chunk)}I", *chunk)
            metadata = {
                "doc_id": doc_id,
                "piece": piece_index,
                "start": piece_index * capacity,
                "length": len(chunk),
            }
            yield metadata | {"ids": ids, "ids_crc32": zlib.crc32(ids)}


def get_contiguous_lengths(layout_df):
    sequence_lengths = Counter()
    for sequence_id, offset, length in collect_sorted_tuples(
        layout_df.select("sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


def reference_best_fit(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        if best_fit < capacity:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(best_fit - length)
    return sorted(remaining_capacities)


def get_remaining_capacities(patterns, counts, capacity):
    packed_counts = Counter()
    for pieces, repeats in patterns:
        packed_counts.update(
            {length: copies * repeats for length, copies in pieces.items()}
        )
    remaining_capacities = sorted(
        capacity - sum(pieces.elements())
        for pieces, repeats in patterns
        for _ in range(repeats)
    )
    assert packed_counts == counts and min(remaining_capacities) >= 0
    return remaining_capacities


def test_job_packs_all_tokens_into_near_minimal_sequence_count(
    spark, sample_dir, sample_docs
):
    layout_df = jobs.packed_sequences(spark, sample_dir)
    expected = reference_token_chunks(
        [(doc["doc_id"], doc["text"]) for doc in sample_docs], 4096
    )
    assert_rows_equal(layout_df.drop("sequence_id", "offset"), list(expected))
    lengths = get_contiguous_lengths(layout_df)
    assert max(lengths) == 4096 and len(lengths) <= math.ceil(sum(lengths) / 4096) + 1


def test_edge_case_rows_round_trip_through_sequences(odd_docs, odd_rows, as_if_large):
    pieces_df = packing.tokenize_into_pieces(
        odd_docs, jobs.get_tokenizer_path(jobs.WORD_TOKENIZER), end_id=1, capacity=300
    )
    layout_df = packing.assign_sequence_positions(
        pieces_df.selectExpr("*", "'extra' AS rank", "'extra' AS offset"), capacity=300
    )
    assert_rows_equal(
        layout_df.select(pieces_df.columns), list(reference_token_chunks(odd_rows, 300))
    )
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_dicts(packing.assemble_sequences(layout_df))
    }
    assert sorted(len(ids) // 4 for ids in sequences.values()) == sorted(
        get_contiguous_lengths(layout_df)
    )
    assert max(map(len, sequences.values())) == 4 * 300
    for row in collect_dicts(layout_df):
        assert (
            sequences[row["sequence_id"]].startswith(row["ids"], 4 * row["offset"])
            and row["rank"] == "extra"
        )


def test_packed_sequences_match_layout_checksums(odd_docs, as_if_large):
    pieces_df = jobs.build_token_pieces(odd_docs)
    unpacked_rows = []
    for row in collect_dicts(packing.pack_sequences(pieces_df)):
        ends = [*row["offsets"][1:], row["n_tokens"]]
        assert (
            row["offsets"][0] == 0
            and len(row["ids"]) == 4 * row["n_tokens"] <= 4 * packing.SEQUENCE_CAPACITY
        )
        for doc_id, piece_index, offset, end in zip(
            row["doc_ids"], row["pieces"], row["offsets"], ends
        ):
            crc = zlib.crc32(row["ids"][4 * offset : 4 * end])
            unpacked_rows.append(
                row
                | {"doc_id": doc_id, "piece": piece_index, "offset": offset, "crc": crc}
            )
    layout_df = packing.assign_sequence_positions(pieces_df).selectExpr(
        "doc_id", "piece", "sequence_id", "offset", "crc32(ids) AS crc"
    )
    assert_rows_equal(layout_df, unpacked_rows)


def test_run_join_has_low_fan_out_for_skewed_length(spark):
    counts = Counter([*random.Random(4).choices(range(1, 400), k=6000), *[50] * 3000])
    run_table = packing._build_run_table(plan_sequences(counts, 400))
    joined_df = packing._join_runs_by_rank_block(
        spark.range(9000).toDF("rank"), run_table, 9000
    )
    assert (
        run_table["length"].to_pylist().count(50) > 5
        and joined_df.count() <= 1.25 * 9000
    )
    assert collect_sorted_tuples(
        joined_df.filter("rank >= first_rank AND rank < end_rank").select("rank")
    ) == [(n,) for n in range(9000)]


def test_oversized_or_null_piece_length_raises(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        packing.assign_sequence_positions(
            spark.sql(
                "SELECT 1 AS doc_id, 0 AS piece, explode(array(5, 11, NULL)) AS length"
            ),
            10,
        )


def test_exact_complements_beat_best_fit():
    counts = Counter({51: 6, 27: 6, 26: 6, 23: 12})
    assert get_remaining_capacities(plan_sequences(counts, 100), counts, 100) == [0] * 9
    assert len(reference_best_fit(counts.elements(), 100)) == 11


@pytest.mark.parametrize("seed", range(30))
def test_plans_include_every_piece_and_best_fit_matches_reference(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 50, 400])
    counts = Counter(
        rng.choices(rng.choices(range(1, capacity + 1), k=seed + 1), k=300)
    )
    expected = reference_best_fit(counts.elements(), capacity)
    assert (
        get_remaining_capacities(
            pack_best_fit_decreasing(counts, capacity), counts, capacity
        )
        == expected
    )
    assert (
        len(
            get_remaining_capacities(plan_sequences(counts, capacity), counts, capacity)
        )
        <= 1.02 * len(expected) + 1
    )


def test_inventory_finds_complement_whenever_one_exists():
    rng = random.Random(2)
    counts = Counter(rng.choices(range(1, 60), k=25))
    inventory = PieceInventory(counts, 100)
    for length in rng.sample(list(counts.elements()), 25):
        subset_sums = {
            sum(subset)
            for size in range(4)
            for subset in itertools.combinations(counts.elements(), size)
        }
        for gap in range(101):
            complement = inventory.complement(gap)
            assert (complement is not None) == (gap in subset_sums)
            assert complement is None or (
                sum(complement) == gap and Counter(complement) <= counts
            )
        inventory.consume(length, 1)
        counts[length] -= 1


def test_plan_stays_small_for_billions_of_pieces_with_skewed_length():
    lengths = np.random.default_rng(3).lognormal(6.5, 1, 500_000).astype(int) % 4096 + 1
    counts = {
        length: n * 10_000
        for length, n in Counter([*lengths.tolist(), *[1500] * 250_000]).items()
    }
    patterns = plan_sequences(counts, 4096)
    total_tokens = sum(length * n for length, n in counts.items())
    assert (
        len(patterns) < 3 * 4096
        and sum(repeats for _, repeats in patterns) < 1.001 * total_tokens / 4096
    )
