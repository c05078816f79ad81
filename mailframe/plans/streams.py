"""Jobs that backfill a streaming job from stored tables and return its final result.

Rows are replayed in batches; the job stops after each batch and restarts from its checkpoint. To consume a
live source instead, call the `start_*` functions of `mailframe.streaming` with a trigger interval.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from mailframe.operators.sizing import repartition_small_scan
from mailframe.sources import csv_exports
from mailframe.sources.archive import Archive
from mailframe.sources.scratch import new_scratch_location
from mailframe.sources.snapshots import Snapshot
from mailframe.streaming import activity, ingest, monitoring, names
from mailframe.streaming.replay import replay_batches, split_into_batches


def stream_csv_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest CSV exports as they arrive in a directory, in any order, and return the ingested messages."""
    exports = Archive(spark, data_dir).csv_exports
    stream_dir = output_dir or new_scratch_location(spark, "stream")
    inbox_dir = f"{stream_dir}/inbox"
    for batch in split_into_batches(exports, F.hash("file_name")):
        csv_exports.unpack_exports(batch, inbox_dir)
        ingest.start_csv_landing(
            spark, inbox_dir, stream_dir, csv_exports.build_export_listing(exports)
        ).awaitTermination()
    return ingest.read_landing(spark, stream_dir).selectExpr(
        "file_name",
        "record_no",
        "sha2(message, 256) AS message_sha256",
        "BIGINT(length(message)) AS n_chars",
    )


def stream_first_copies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate raw messages that arrive in any order."""
    batches = split_into_batches(
        repartition_small_scan(
            Archive(spark, data_dir).raw_messages.select("ord", "message"), "ord"
        ),
        xxhash64("ord"),
    )
    return ingest.FIRST_COPIES_TABLE.read(
        spark, replay_batches(batches, ingest.start_first_copies, output_dir)
    )


def stream_best_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the best display name for each address as header entries arrive."""
    entries = Archive(spark, data_dir).address_mentions.select(
        "seq", "address", "raw_name"
    )
    batches = split_into_batches(repartition_small_scan(entries, "seq"), col("seq"))
    return names.BEST_NAMES_TABLE.read(
        spark, replay_batches(batches, names.start_best_names, output_dir)
    )


def stream_daily_volume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update daily email counts, correcting past days for late-arriving emails."""
    batches = _split_email_batches(Archive(spark, data_dir), "sent_utc")
    return monitoring.DAILY_VOLUME_TABLE.read(
        spark, replay_batches(batches, monitoring.start_daily_volume, output_dir)
    )


def stream_top_senders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the ranking of top senders."""
    archive = Archive(spark, data_dir)
    start_query = partial(monitoring.start_top_senders, persons=archive.persons)
    return Snapshot.latest(
        spark,
        replay_batches(
            _split_email_batches(archive, "from_person_id"), start_query, output_dir
        ),
    ).read(monitoring.RANKING_TABLE)


def stream_keyword_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert per incoming email and matching watchlist term."""
    archive = Archive(spark, data_dir)
    start_query = partial(monitoring.start_keyword_alerts, terms=archive.search_terms)
    emails = repartition_small_scan(
        archive.emails.select("email_id", "sent_utc", "subject", "body"), "email_id"
    )
    return monitoring.read_alerts(
        spark,
        replay_batches(
            split_into_batches(emails, col("email_id")), start_query, output_dir
        ),
    )


def stream_reply_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match replies sent within a day to their parent emails, regardless of arrival order."""
    batches = _split_email_batches(
        Archive(spark, data_dir), "message_id", "sent_utc", "in_reply_to"
    )
    return Snapshot.latest(
        spark, replay_batches(batches, activity.start_reply_matches, output_dir)
    ).read(activity.MATCHES_TABLE)


def stream_sender_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each sender's incoming emails with a maximum inactivity gap of 30 minutes."""
    batches = _split_email_batches(
        Archive(spark, data_dir), "from_person_id", "sent_utc"
    )
    return activity.SESSIONS_TABLE.read(
        spark, replay_batches(batches, activity.start_sender_sessions, output_dir)
    )


def _split_email_batches(archive: Archive, *columns: str) -> list[DataFrame]:
    return split_into_batches(
        archive.emails.select("email_id", *columns), col("email_id")
    )
