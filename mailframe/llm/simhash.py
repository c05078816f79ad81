"""Near-duplicate detection with SimHash, using a table of pivot distances to find similar fingerprints.

The table holds the Hamming distance from each distinct fingerprint to 64 reference fingerprints, the pivots. By the
triangle inequality, two fingerprints within r bits differ by at most r in every column of the table, so pairs with a
larger difference in any column are pruned, and only the remaining candidates are compared bit by bit.

The table also provides the bucket keys for candidate generation. Pivot 0 is zero and each of the next 32 has one pair
of bits set, so flipping a bit changes just one of those 32 columns relative to column 0. Similar fingerprints therefore
agree on all but at most r of these offsets. The offsets are partitioned into groups, and a fingerprint is assigned to
one bucket (the `cell` column) for each way of leaving r groups free, so a similar pair shares at least one bucket.
Larger inputs fix more groups per bucket to keep random collisions rare. Hot buckets are split recursively on their free
offsets, so no edge is lost and no single task receives a whole large cluster of near-duplicates.
"""

from __future__ import annotations

import functools
import itertools
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from mailframe.graph.components import connected_components, compute_local_components
from mailframe.llm.mailboxes import filter_by_decisions
from mailframe.llm.tasks import map_bytes, text_or_empty
from mailframe.operators.joins import SkewedKeys, join_dimension
from mailframe.sources.scratch import materialize, materialize_with_metrics

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HOT_BUCKET_THRESHOLD = 2048

_SEED = 42
_NUM_OFFSETS = 32
_PIVOTS = np.array(
    [
        0,
        *(3 << 2 * pair for pair in range(_NUM_OFFSETS)),
        *(xxhash.xxh64_intdigest(b"", seed) for seed in range(31)),
    ],
    np.uint64,
)
# Minimum number of offset groups fixed per bucket. At distance 2, this gives 15 buckets per fingerprint and keys with
# about 30 effective bits.
_FIXED_GROUPS = 4
# The probability that two random fingerprints agree on an offset, and the number of random bucket collisions that cost
# as much as one extra row.
_AGREE_BY_CHANCE, _STRANGERS_PER_ROW = 3 / 8, 32
_ALL_FREE_MASK = -1
# Hot buckets are detected by sampling; a bucket at the threshold contributes about this many sampled fingerprints.
_HOT_BUCKET_SAMPLE_SIZE = 32

_WINDOW_BYTES = 1 << 20
_BLOCK_ROWS = 1 << 16


def add_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add or replace `fingerprint`, a 64-bit SimHash stored as a signed bigint. Other columns pass through.

    Text is split on ASCII whitespace and A-Z is lower-cased. A bit is set if it is set in the XXH64 of more than half
    of the shingles, including duplicates. A text with fewer than `shingle_words` words forms a single shingle, and a
    null text or one with no words has fingerprint zero. Long texts are processed in full, one megabyte at a time.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text, shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    return docs.withColumn(
        "fingerprint", map_bytes(text_or_empty(), fingerprint_batch, "long")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row; other columns are ignored.

    Fingerprints are connected if they differ in at most `max_distance` bits. `component_id` is the smallest `doc_id`
    in the connected component, and is null only if all of its ids are null. Duplicate rows are preserved.
    """
    fingerprints = materialize(
        add_fingerprints(docs.select("doc_id", "text"), shingle_words).drop("text")
    )
    component_ids = _get_component_min(
        fingerprints, "doc_id", max_distance
    ).withColumnRenamed("doc_id", "component_id")
    return join_dimension(fingerprints, component_ids, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all columns: the one with the smallest `doc_id`, nulls last."""
    row_key = struct(
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        xxhash64(text_or_empty()).alias("text"),
    )
    keyed_docs = docs.select(
        row_key.alias("identity"), "text", spark_partition_id().alias("sender")
    )
    fingerprints = materialize(add_fingerprints(keyed_docs, shingle_words).drop("text"))
    representatives = _get_component_min(fingerprints, "identity", max_distance)
    key_counts, metrics = materialize_with_metrics(
        fingerprints.groupBy("fingerprint", "identity").agg(
            F.min("sender").alias("sender"), count("*").alias("n")
        ),
        repeated=count_if(col("n") > 1),
    )
    unique_keys = join_dimension(
        key_counts.filter("n = 1"),
        representatives.withColumnRenamed("identity", "keeper"),
        "fingerprint",
    )
    decisions = unique_keys.selectExpr(
        "sender", "identity", "identity = keeper AS kept"
    )
    if metrics["repeated"]:
        # Rows with the same key cannot be distinguished in place. Give them a null decision and deduplicate by shuffle.
        duplicate_keys = fingerprints.distinct().join(
            key_counts.filter("n > 1"), "identity", "semi"
        )
        decisions = decisions.union(
            duplicate_keys.selectExpr("sender", "identity", "NULL")
        )
    kept_rows, undecided_rows = filter_by_decisions(
        docs.select(struct("*").alias("row"), row_key.alias("identity")), decisions
    )
    deduplicated_rows = undecided_rows.dropDuplicates(["identity"]).join(
        representatives.select("identity").distinct(), "identity", "semi"
    )
    return kept_rows.unionByName(deduplicated_rows).select("row.*")


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
    n_fingerprints: int = 0,
) -> DataFrame:
    """Return edges (src, dst) with the same connected components as the full graph of near-duplicate pairs.

    The values of `fingerprint` must be distinct. Each task reduces the pairs it finds to one edge per fingerprint.
    Buckets with more than about `hot_bucket_threshold` fingerprints are split, and a larger `n_fingerprints` gives
    finer initial buckets; neither affects the components.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError("The distance must be between 0 and 6 bits")
    bucketed = fingerprints.select(
        "fingerprint",
        arrow_udf(_encode_pivot_offsets, "long")("fingerprint").alias("offsets"),
        lit(_ALL_FREE_MASK).cast("long").alias("free"),
    )
    sample_modulus = max(1, hot_bucket_threshold // _HOT_BUCKET_SAMPLE_SIZE)
    finalised = []
    masks_to_split = [_ALL_FREE_MASK]
    n_fixed = _choose_num_fixed_groups(n_fingerprints, max_distance)
    while masks_to_split:
        bucketed = _split_buckets(bucketed, masks_to_split, max_distance, n_fixed)
        n_fixed = _FIXED_GROUPS
        sample = bucketed.filter(
            (xxhash64("fingerprint") % sample_modulus == 0)
            & (bit_count("free") > 2 * max_distance)
        )
        hot_buckets, metrics = materialize_with_metrics(
            sample.groupBy("cell", "free")
            .count()
            .filter(col("count") * sample_modulus > hot_bucket_threshold),
            free=collect_set("free"),
        )
        if masks_to_split := metrics["free"]:
            hot_buckets = hot_buckets.select("cell").distinct()
            skewed_keys = SkewedKeys(bucketed, "cell")
            finalised.append(
                join_dimension(bucketed, hot_buckets, "cell", "anti", skewed_keys)
            )
            bucketed = materialize(
                join_dimension(
                    bucketed, hot_buckets, "cell", "semi", skewed_keys
                ).distinct()
            )
    buckets = functools.reduce(DataFrame.unionByName, finalised, bucketed).select(
        "cell", "fingerprint"
    )
    return (
        buckets.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(
            lambda batches: (
                _find_bucket_edges(*block, max_distance)
                for block in _rebatch_by_bucket(batches)
            ),
            "src long, dst long",
        )
    )


def compute_pivot_distances(values: np.ndarray) -> np.ndarray:
    """Compute the Hamming distance from each unsigned fingerprint to each pivot."""
    return np.bitwise_count(values[:, None] ^ _PIVOTS).view(np.int8)


def _get_component_min(
    fingerprints: DataFrame, column: str, max_distance: int
) -> DataFrame:
    """Return, for each distinct fingerprint, the minimum of `column` over its connected component."""
    fingerprint_mins = fingerprints.groupBy("fingerprint").agg(
        F.min(column).alias(column)
    )
    distinct, metrics = materialize_with_metrics(fingerprint_mins, rows=count("*"))
    components = connected_components(
        materialize(
            find_spanning_edges(distinct, max_distance, n_fingerprints=metrics["rows"])
        )
    )
    members = materialize(
        distinct.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        ).select("fingerprint", column, "component_id")
    )
    connected = members.filter("component_id IS NOT NULL")
    component_mins = connected.groupBy("component_id").agg(F.min(column).alias(column))
    singletons = members.filter("component_id IS NULL")
    return singletons.unionByName(
        join_dimension(connected.drop(column), component_mins, "component_id")
    ).drop("component_id")


def _choose_num_fixed_groups(n_fingerprints: int, max_distance: int) -> int:
    """Choose the number of fixed groups that best balances buckets per fingerprint against collisions per bucket."""

    def estimate_cost(n_fixed: int) -> float:
        expected_collisions = n_fingerprints * _AGREE_BY_CHANCE ** (
            _NUM_OFFSETS * n_fixed / (n_fixed + max_distance)
        )
        return math.comb(n_fixed + max_distance, n_fixed) * (
            1 + expected_collisions / _STRANGERS_PER_ROW
        )

    return min(range(_FIXED_GROUPS, _NUM_OFFSETS - max_distance + 1), key=estimate_cost)


def _split_buckets(
    bucketed: DataFrame, masks: list[int], max_distance: int, n_fixed: int
) -> DataFrame:
    """Explode each row into one per refined `free` mask, and hash the fixed offsets into the bucket key `cell`."""
    map_entries = ", ".join(
        f"{mask}L, array({', '.join(f'{submask}L' for submask in _refine_free_mask(mask, max_distance, n_fixed))})"
        for mask in masks
    )
    exploded = bucketed.withColumn("free", explode(expr(f"map({map_entries})[free]")))
    return exploded.withColumn("cell", expr("xxhash64(free, offsets & ~free)"))


def _refine_free_mask(free: int, max_distance: int, n_fixed: int) -> list[int]:
    """Return signed submasks of `free` such that any `max_distance` of its offsets are covered by at least one."""
    offsets = [3 << 2 * pair for pair in range(_NUM_OFFSETS) if free >> 2 * pair & 1]
    n_groups = min(len(offsets), max_distance + n_fixed)
    groups = [sum(offsets[start::n_groups]) for start in range(n_groups)]
    masks = [
        sum(free_groups) for free_groups in itertools.combinations(groups, max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _encode_pivot_offsets(values: pa.Array) -> pa.Array:
    """Pack the offsets of pivot table columns 1 to 32 relative to column 0 into a long, using two bits each."""
    distances = compute_pivot_distances(values.to_numpy().view(np.uint64))
    offsets = ((distances[:, :1] + 2 - distances[:, 1 : _NUM_OFFSETS + 1]) // 2).astype(
        np.uint64
    )
    return pa.array(
        (offsets << np.arange(0, 64, 2, np.uint64)).sum(axis=1).view(np.int64)
    )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch rows sorted by bucket into blocks of (buckets, fingerprints) so that no bucket spans two blocks."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        pending = np.hstack(
            [pending, [batch["cell"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        if (
            last_bucket_start := np.searchsorted(pending[0], pending[0, -1])
        ) >= _BLOCK_ROWS:
            yield pending[:, :last_bucket_start]
            pending = pending[:, last_bucket_start:]
    yield pending


def _find_bucket_edges(
    buckets: np.ndarray, values: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Sweep each bucket by distance to the last pivot, prune candidate pairs using all pivots, and verify the rest."""
    _, buckets, sizes = np.unique(buckets, return_inverse=True, return_counts=True)
    in_shared_bucket = sizes[buckets] > 1
    distinct, nodes = np.unique(
        values[in_shared_bucket].view(np.uint64), return_inverse=True
    )
    distances = compute_pivot_distances(distinct)
    sort_keys = buckets[in_shared_bucket] * 128 + distances[nodes, -1]
    order = np.argsort(sort_keys)
    sort_keys, nodes = sort_keys[order], nodes[order]
    window_ends = np.searchsorted(sort_keys, sort_keys + max_distance, "right")

    rows = np.arange(len(nodes))
    step = 1
    edges = [np.empty((2, 0), np.int64)]
    while len(rows := rows[rows + step < window_ends[rows]]):
        pairs = np.stack([nodes[rows], nodes[rows + step]])
        pairs = pairs[
            :,
            np.abs(distances[pairs[0]] - distances[pairs[1]]).max(axis=1)
            <= max_distance,
        ]
        edges.append(
            pairs[
                :,
                np.bitwise_count(distinct[pairs[0]] ^ distinct[pairs[1]])
                <= max_distance,
            ]
        )
        step += 1
    members = distinct.view(np.int64)
    roots = members[compute_local_components(*np.hstack(edges), len(members))]
    return pa.record_batch(
        {"src": roots[roots != members], "dst": members[roots != members]}
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingle_batches(text.lower(), shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


def _iter_shingle_batches(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield all shingles of a text in batches, each covering about one megabyte of input."""
    words, start, find_next_space = [], 0, re.compile(rb"\s|\Z").search
    while start < len(text):
        end = find_next_space(text, start + _WINDOW_BYTES).end()
        # The overlap is a shingle that was already emitted, unless the text has had fewer than `size` words so far.
        overlap = words[-size:]
        words, start = overlap + text[start:end].split(), end
        skip_first = len(overlap) == size
        yield map(
            b" ".join, zip(*(words[skip_first + offset :] for offset in range(size)))
        )
    if 0 < len(words) < size:
        yield iter([b" ".join(words)])
