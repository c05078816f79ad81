"""Skew-resistant many-to-one joins.

Skewed keys are common in email data: the company's own domain, a ticket system's address, a message sent to
every mailbox. Adaptive query execution splits skewed joins only in simple plans, so keys are salted explicitly.
"""

from __future__ import annotations

import functools
import weakref
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from mailframe.operators.sizing import (
    fits_broadcast,
    estimate_input_bytes,
    is_small_input,
    get_shuffle_partitions,
)

# At most this many keys are salted, so any key beyond the limit has under 0.1% of the rows.
MAX_SKEWED_KEYS = 1000
MAX_SALT_BUCKETS = 4096

# Key frequencies are estimated from this fraction of the rows or this many input bytes, whichever is larger.
_SAMPLE_FRACTION = 0.01
_SAMPLE_BYTES = 1 << 20


class SkewedKeys:
    """Lazily detected join keys that would each fill a large part of a shuffle partition.

    They only affect how rows are distributed across tasks, never the join result.
    Create an instance explicitly to sample key frequencies from a cheaper DataFrame than the one being joined.
    """

    def __init__(self, rows: DataFrame, *keys: str) -> None:
        self._rows, self._keys = rows, keys

    @functools.cached_property
    def hashes(self) -> list[int]:
        """The 64-bit hashes of the skewed keys."""
        fraction = min(
            1.0,
            max(
                _SAMPLE_FRACTION,
                _SAMPLE_BYTES / max(1, estimate_input_bytes(self._rows)),
            ),
        )
        sample_df = self._rows.select(xxhash64(*self._keys).alias("key")).sample(
            fraction, seed=1
        )
        # The rollup's grand total is the largest count, so it sorts first.
        top_counts = (
            sample_df.rollup("key")
            .agg(count("*").alias("n"))
            .orderBy(desc("n"))
            .take(MAX_SKEWED_KEYS + 1)
        )
        rows_per_partition = (
            top_counts[0].n / get_shuffle_partitions(self._rows.sparkSession)
            if top_counts
            else 0
        )
        return [
            row.key
            for row in top_counts
            if row.key is not None and row.n > max(1, rows_per_partition / 4)
        ]

    def deal(self, fact_df: DataFrame) -> DataFrame:
        """Add a `_salt` column to spread skewed keys. It is a row hash, so task retries are deterministic."""
        return fact_df.withColumn("_salt", pmod(F.hash(*fact_df.columns), self._ways))

    def repeat(self, dimension_df: DataFrame) -> DataFrame:
        """Replicate each dimension row for every `_salt` value that `deal` can assign to its key."""
        return dimension_df.withColumn(
            "_salt", explode(sequence(lit(0), self._ways - 1))
        )

    @functools.cached_property
    def _ways(self) -> Column:
        num_buckets = min(
            4 * get_shuffle_partitions(self._rows.sparkSession), MAX_SALT_BUCKETS
        )
        # Cast so that equal keys hash the same on both sides, even if one is an int and the other a bigint.
        cast_keys = (
            col(key).try_cast(self._rows.schema[key].dataType) for key in self._keys
        )
        return when(xxhash64(*cast_keys).isin(self.hashes), num_buckets).otherwise(1)


class _ColumnSkewedKeys(SkewedKeys):
    """The skewed keys of one column, read from the shared result of `find_skewed_keys_by_column`."""

    def __init__(
        self,
        rows: DataFrame,
        column: str,
        find_hashes: Callable[[], dict[str, list[int]]],
    ) -> None:
        super().__init__(rows, column)
        self._column, self._find = column, find_hashes

    @property
    def hashes(self) -> list[int]:
        return self._find()[self._column]


def find_skewed_keys_by_column(rows: DataFrame, *columns: str) -> dict[str, SkewedKeys]:
    """Return a separate `SkewedKeys` for each column. All are computed in a single pass on first use."""

    @functools.cache
    def find_hashes() -> dict[str, list[int]]:
        fraction = min(
            1.0,
            max(_SAMPLE_FRACTION, _SAMPLE_BYTES / max(1, estimate_input_bytes(rows))),
        )
        key_hashes = posexplode(array(*map(xxhash64, columns))).alias("place", "key")
        sample_df = rows.select(*columns).sample(fraction, seed=1).select(key_hashes)
        counts_df = sample_df.groupingSets([["place", "key"], []], "place", "key").agg(
            count("*").alias("n")
        )
        # The grand total is the largest count, so it sorts first.
        top_counts = counts_df.orderBy(desc("n")).take(
            len(columns) * MAX_SKEWED_KEYS + 1
        )
        rows_per_partition = (
            top_counts[0].n / len(columns) / get_shuffle_partitions(rows.sparkSession)
            if top_counts
            else 0
        )
        skewed_counts = [
            row for row in top_counts if row.n > max(1, rows_per_partition / 4)
        ]
        return {
            column: [row.key for row in skewed_counts if row.place == column_index][
                :MAX_SKEWED_KEYS
            ]
            for column_index, column in enumerate(columns)
        }

    return {column: _ColumnSkewedKeys(rows, column, find_hashes) for column in columns}


def join_dimension(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    on: str | list[str],
    how: str = "inner",
    hot: SkewedKeys | None = None,
) -> DataFrame:
    """Join `fact_df` to `dimension_df`, which must have one row per key; `how` is inner, left, semi or anti.

    The dimension is broadcast if it fits. If only the facts fit, their keys are broadcast to filter the
    dimension before any shuffle. Otherwise fact rows with skewed keys are salted across all partitions, and
    only those keys' dimension rows are replicated. Identical fact rows get the same salt, so aggregate exact
    duplicates before joining.
    """
    join_keys = [on] if isinstance(on, str) else on
    if fits_broadcast(dimension_df):
        return fact_df.join(broadcast(dimension_df), join_keys, how)
    if fits_broadcast(fact_df):
        filtered_dimension_df = dimension_df.join(
            broadcast(fact_df.select(join_keys).distinct()), join_keys, "semi"
        )
        return fact_df.join(_disable_broadcast(filtered_dimension_df), join_keys, how)
    hot = hot or SkewedKeys(fact_df, *join_keys)
    dimension_df = _disable_broadcast(dimension_df)
    if not hot.hashes:
        return fact_df.join(dimension_df, join_keys, how)
    return (
        hot.deal(fact_df)
        .join(hot.repeat(dimension_df), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


class CachedDimensionJoin:
    """An inner `join_dimension` of the same materialized facts to a series of dimensions.

    From the second shuffle join on, the facts are cached salted, partitioned and sorted, so only the dimension
    is shuffled. Cached blocks lost with an executor are recomputed from the materialized facts.
    """

    def __init__(self, fact_df: DataFrame, key: str) -> None:
        self._facts = fact_df
        self._key = key
        self._hot = SkewedKeys(fact_df, key)
        self._shuffled_joins = 0

    def join(
        self, dimension_df: DataFrame, can_broadcast: bool | None = None
    ) -> DataFrame:
        """Inner join the facts to `dimension_df`. `can_broadcast` is its `fits_broadcast` result, if known."""
        if fits_broadcast(dimension_df) if can_broadcast is None else can_broadcast:
            return self._facts.join(broadcast(dimension_df), self._key)
        self._shuffled_joins += 1
        salted_df = (
            self._placed if self._shuffled_joins > 1 else self._hot.deal(self._facts)
        )
        return salted_df.join(
            self._hot.repeat(_disable_broadcast(dimension_df)), [self._key, "_salt"]
        ).drop("_salt")

    @functools.cached_property
    def _placed(self) -> DataFrame:
        num_partitions = get_shuffle_partitions(self._facts.sparkSession)
        salted_df = self._hot.deal(self._facts).repartition(
            num_partitions, self._key, "_salt"
        )
        cached_df = salted_df.sortWithinPartitions(self._key, "_salt").persist()
        weakref.finalize(self, cached_df.unpersist).atexit = False
        # Spark only uses a cache's partitioning once the cache has been materialized.
        cached_df.count()
        return cached_df


def _disable_broadcast(df: DataFrame) -> DataFrame:
    """Prevent Spark from auto-broadcasting a DataFrame whose files are small but whose data is too large."""
    return df.hint("merge") if is_small_input(df) else df
