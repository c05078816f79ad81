"""Exactly-once delivery of micro-batches into published tables."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from mailframe.sources.archive import compact_small_loads
from mailframe.sources.keyed_tables import compute_covering_ranges, build_range_filter
from mailframe.sources.scratch import materialize, scratch_scope
from mailframe.sources.snapshots import Snapshot, TableWrite

# Applies a micro-batch to a snapshot and returns the next snapshot, staged but not committed.
BatchStep = Callable[[DataFrame, Snapshot], Snapshot]

OUT_OF_ORDER_TABLE = "out_of_order"

# Keep Parquet pages small, since each position lookup reads a whole page.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}

logger = logging.getLogger(__name__)


def build_stream_writer(
    df: DataFrame, folder: str, interval: str | None
) -> DataStreamWriter:
    """Build a stream writer that checkpoints to `folder`.

    With an `interval` such as '1 minute' the query keeps running; otherwise it processes the available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return df.writeStream.option("checkpointLocation", f"{folder}/_progress").trigger(
        **trigger
    )


def start_publishing(
    df: DataFrame,
    folder: str,
    step: BatchStep,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Apply `step` to each micro-batch. The batch id is committed with the tables, so replays are idempotent.

    Small appended loads are compacted as they accumulate, so the stream can run indefinitely.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last_batch_note = f"last_batch_of_{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        snapshot = Snapshot.latest(spark, folder)
        if batch_id <= snapshot.notes.get(last_batch_note, -1):
            # Consume the replayed batch anyway: stateful operators commit their state only when their output is read.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(spark):
            committed = (
                step(batch, snapshot).with_notes(**{last_batch_note: batch_id}).commit()
            )
        compact_small_loads(committed)

    return (
        build_stream_writer(df, folder, interval)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
        .start()
    )


def enforce_ordering(
    step: BatchStep, position_col: str, include_late: bool = False
) -> BatchStep:
    """Wrap `step` so it receives only rows whose integer `position_col` exceeds the high-water mark of earlier batches.

    Other rows are dropped as redeliveries if their position has already been seen. The rest are late: they are written
    once to OUT_OF_ORDER_TABLE and counted in the snapshot note of the same name. With `include_late`, they are instead
    passed to `step` in the batch they arrive in. The redelivery check reads only the relevant ranges of stored positions.
    """
    high_water_note = f"last_streamed_{position_col}"
    positions_table = f"streamed_{position_col}s"

    def ordered_step(batch: DataFrame, snapshot: Snapshot) -> Snapshot:
        high_water = snapshot.notes.get(high_water_note)
        position = col(position_col)
        old_position = when(position <= lit(high_water), position)
        *overlap, new_high_water = batch.agg(
            F.min(old_position),
            F.max(old_position),
            greatest(F.max(position), lit(high_water)),
        ).first()
        accepted_rows = unseen_rows = (
            batch if high_water is None else batch.filter(position > high_water)
        )
        writes = {}
        if None not in overlap:
            old_rows = batch.filter(position <= high_water)
            seen_positions = _read_positions_in_ranges(
                snapshot,
                positions_table,
                position_col,
                compute_covering_ranges(old_rows, position_col, *overlap),
            )
            late_rows = materialize(
                old_rows.join(seen_positions, position_col, "anti").distinct()
            )
            unseen_rows = unseen_rows.unionByName(late_rows)
            if include_late:
                accepted_rows = unseen_rows
            else:
                writes[OUT_OF_ORDER_TABLE] = TableWrite(late_rows, append=True)
        new_positions = unseen_rows.select(position).sortWithinPartitions(position)
        writes[positions_table] = TableWrite(
            new_positions,
            append=True,
            options=_SMALL_PAGE_OPTIONS,
            tracked=(position_col,),
        )
        staged = step(accepted_rows, snapshot).stage_more(writes)
        if late_count := (
            staged.rows_written(OUT_OF_ORDER_TABLE)
            if OUT_OF_ORDER_TABLE in writes
            else 0
        ):
            logger.warning(
                "%d rows came out of order, and were set aside in %s",
                late_count,
                snapshot.folder,
            )
        return staged.with_notes(
            **{
                high_water_note: new_high_water,
                OUT_OF_ORDER_TABLE: snapshot.notes.get(OUT_OF_ORDER_TABLE, 0)
                + late_count,
            }
        )

    return ordered_step


def _read_positions_in_ranges(
    snapshot: Snapshot, table: str, position_col: str, ranges: list[tuple[int, int]]
) -> DataFrame:
    """Read the stored positions within the ascending `ranges`, skipping loads whose maximum is below the first range."""
    lower_bound = ranges[0][0]
    summaries = snapshot.summaries(table).items()
    loads = [
        load
        for load, summary in summaries
        if summary["rows"] and summary.get(position_col, lower_bound) >= lower_bound
    ]
    return snapshot.read(table, loads).filter(build_range_filter(position_col, ranges))
