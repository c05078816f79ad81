"""Check SimHash fingerprints against a reference, and the pivot search against brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from mailframe.llm import jobs, simhash
from mailframe.llm.mailboxes import filter_by_decisions
from mailframe.sources.scratch import materialize
from tests.llm.corpus import random_prose, write_corpus
from tests.support import assert_rows_equal, settings, collect_sorted_tuples


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            smaller, larger = sorted((components[left], components[right]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def brute_force_links(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]


def expected_simhash_groups(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    distinct_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = find_connected_components(
        distinct_fingerprints, brute_force_links(distinct_fingerprints, 2)
    )
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = (
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if other_fingerprint in components[fingerprint] and other_id is not None
        )
        yield {
            "doc_id": doc_id,
            "fingerprint": fingerprint,
            "component_id": min(member_ids, default=None),
            "group": id(components[fingerprint]),
        }


def test_job_matches_brute_force_comparison(spark, sample_docs, tmp_path):
    long_text = random_prose(random.Random(1), 3000)
    docs = [
        *sample_docs,
        *(
            {"doc_id": -n_trimmed, "text": long_text[:-n_trimmed]}
            for n_trimmed in range(20, 2000, 20)
        ),
    ]
    expected = list(
        expected_simhash_groups([(doc["doc_id"], doc["text"]) for doc in docs])
    )
    assert len({row["fingerprint"] for row in expected}) > len(
        {row["component_id"] for row in expected}
    )
    expected_hex = [
        row | {"fingerprint": f"{row['fingerprint']:016x}"} for row in expected
    ]
    assert_rows_equal(
        jobs.near_duplicates(spark, write_corpus(spark, tmp_path, documents=docs)),
        expected_hex,
    )


def test_edge_case_rows_are_grouped_and_deduplicated(odd_docs, odd_rows, as_if_large):
    expected = list(expected_simhash_groups(odd_rows))
    expected_signed = [
        row | {"fingerprint": (row["fingerprint"] + 2**63) % 2**64 - 2**63}
        for row in expected
    ]
    assert_rows_equal(simhash.find_near_duplicate_groups(odd_docs), expected_signed)
    deduped_df = simhash.drop_near_duplicates(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes
    assert_rows_equal(
        deduped_df.select("doc_id"),
        list(
            {row["group"]: {"doc_id": row["component_id"]} for row in expected}.values()
        ),
    )


@pytest.mark.parametrize(
    ("max_distance", "crowded_cell", "planned_for"),
    [
        (0, 2048, 0),
        (1, 16, 0),
        (2, 2048, 0),
        (2, 16, 0),
        (3, 2048, 0),
        (2, 16, 10**12),
        (3, 2048, 10**11),
    ],
)
def test_spanning_edges_match_brute_force_components_for_chains_and_dense_clusters(
    spark, max_distance, crowded_cell, planned_for
):
    rng = random.Random(max_distance)
    fingerprints = {0, 2**64 - 1}
    for _ in range(150):
        fingerprint = rng.getrandbits(64)
        for _ in range(5):
            fingerprints.add(
                fingerprint := fingerprint
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            )
    fingerprints |= {
        fingerprint
        ^ sum(1 << bit for bit in rng.sample(range(0, 64, 4), rng.randrange(6)))
        for _ in range(900)
    }

    table = pa.table(
        {"fingerprint": np.array(list(fingerprints), np.uint64).view(np.int64)}
    )
    edges_df = simhash.find_spanning_edges(
        materialize(spark.createDataFrame(table)),
        max_distance,
        crowded_cell,
        planned_for,
    )
    components = find_connected_components(
        fingerprints,
        [
            (left % 2**64, right % 2**64)
            for left, right in collect_sorted_tuples(edges_df)
        ],
    )
    assert components == find_connected_components(
        fingerprints, brute_force_links(fingerprints, max_distance)
    )


@pytest.mark.parametrize("n_fingerprints", [10**6, 10**9, 10**10, 10**11, 10**12])
def test_random_cell_collisions_stay_low_at_any_scale(n_fingerprints):
    masks = simhash._refine_free_mask(
        -1, 2, simhash._choose_num_fixed_groups(n_fingerprints, 2)
    )
    expected_collisions = [
        n_fingerprints * (3 / 8) ** (32 - (mask % 2**64).bit_count() // 2)
        for mask in masks
    ]
    assert len(masks) <= 45 and np.mean(expected_collisions) < 50


def test_shingles_span_window_boundaries(monkeypatch):
    monkeypatch.setattr(simhash, "_WINDOW_BYTES", 3)
    for text in (
        "",
        "     ",
        "one      two",
        "a b       c",
        "a b c d        e ffffffff g h i j  ",
    ):
        assert simhash._compute_simhash(
            text.encode(), 3
        ) % 2**64 == reference_simhash(text)


def test_texts_are_not_shuffled_when_second_scan_is_split_differently(spark):
    docs_df = materialize(
        spark.range(0, 600, 1, 6).selectExpr("id AS doc_id", "hex(id % 400) AS text")
    )
    decisions_df = docs_df.selectExpr(
        "doc_id AS identity", "spark_partition_id() AS sender", "doc_id < 400 AS kept"
    )
    filtered_df, unresolved_df = filter_by_decisions(
        decisions_df.select("identity"), decisions_df
    )
    assert (filtered_df.count(), unresolved_df.count()) == (400, 0)
    deduped_df = simhash.drop_near_duplicates(docs_df)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert (filtered_df.count(), unresolved_df.count()) == (400, 0)
        assert collect_sorted_tuples(deduped_df.select("doc_id")) == [
            (doc_id,) for doc_id in range(400)
        ]
