"""Write web pages to deduplicated WARC archives and read them back."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    create_map,
    isnotnull,
    length,
    lit,
    lpad,
    md5,
    regexp_extract_all,
    regexp_replace,
    sha1,
    sha2,
    spark_partition_id,
    transform,
    translate,
    unhex,
    when,
)

from mailframe.llm.mailboxes import join_lookup
from mailframe.llm.tasks import text_or_empty
from mailframe.llm.warc_source import read_warc, write_warc
from mailframe.operators.joins import join_dimension
from mailframe.sources.filesystem import Folder
from mailframe.sources.scratch import materialize, scratch_scope

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def archive_pages(
    pages: DataFrame,
    location: str,
    min_revisit_bytes: int = 0,
    captured: datetime.datetime | None = None,
) -> None:
    """Write one WARC record per (page_id, url, html) row, dated `captured` or now. Other columns are ignored.

    The payload is the UTF-8 encoded html, or empty if it is null. Identical payloads of at least `min_revisit_bytes`
    are deduplicated: the smallest `page_id` is written as a response and the others as revisits of it. A page with a
    null id is always a response, a null URL becomes `about:blank`, and duplicate rows produce duplicate records.
    Long pages are not split. Only hashes are shuffled; each page is written from its input partition. The output
    directory must be new or empty.
    """
    if Folder(pages.sparkSession, location).names():
        raise FileExistsError(location)
    payloads_df = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    # Deduplicate on SHA-256 because SHA-1 is vulnerable to collision attacks.
    hashed_df = payloads_df.withColumn("content", unhex(sha2("payload", 256)))
    capture_time = (captured or datetime.datetime.now(datetime.UTC)).astimezone(
        datetime.UTC
    )
    is_revisit = isnotnull("original_id")
    first_id = col("first_id")
    lookup_key = concat(
        "content", coalesce(col("page_id").cast("string"), lit("")).cast("binary")
    )
    with scratch_scope(pages.sparkSession):
        is_eligible = (length("payload") >= min_revisit_bytes).alias("eligible")
        metadata_df = materialize(
            hashed_df.select(
                "page_id", "content", is_eligible, spark_partition_id().alias("sender")
            )
        )
        originals_df = (
            metadata_df.filter("eligible")
            .groupBy("content")
            .agg(F.min("page_id").alias("first_id"))
        )
        lookup_df = join_dimension(
            metadata_df, originals_df, "content", "left"
        ).withColumns(
            {"key": lookup_key, "answer": when(col("page_id") > first_id, first_id)}
        )
        records_df = join_lookup(
            hashed_df, "original_id", lookup_key, lookup_df
        ).select(
            when(is_revisit, "revisit").otherwise("response").alias("record_type"),
            _make_record_id("page_id").alias("record_id"),
            lit(f"{capture_time:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
            coalesce("url", lit("about:blank")).alias("target_uri"),
            col("page_id").cast("string").alias("x_page_id"),
            concat(lit("sha1:"), _hex_to_base32(sha1("payload"))).alias(
                "payload_digest"
            ),
            when(is_revisit, _make_record_id("original_id")).alias("refers_to"),
            when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE).alias("profile"),
            lit("application/http; msgtype=response").alias("content_type"),
            lit(200).alias("http_status"),
            create_map(lit("Content-Type"), lit("text/html; charset=utf-8")).alias(
                "http_headers"
            ),
            when(~is_revisit, col("payload")).alias("payload"),
        )
        write_warc(records_df, location)


def restore_pages(spark: SparkSession, location: str) -> DataFrame:
    """Return (page_id, url, html) for each response and revisit. `html` is null if a revisit's response is missing."""
    return _resolve_revisits(
        spark, location, html=col("payload").cast("string")
    ).select("page_id", "url", "html")


def read_page_inventory(spark: SparkSession, location: str) -> DataFrame:
    """Return (page_id, payload_bytes, payload_digest, record_type, refers_to) for each response and revisit.

    The size and base32 SHA-1 are computed from the stored payload; a revisit uses that of the referenced response.
    """
    payload_stats = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": _hex_to_base32(sha1("payload")),
    }
    return _resolve_revisits(spark, location, **payload_stats).select(
        "page_id", *payload_stats, "record_type", "refers_to"
    )


def _resolve_revisits(
    spark: SparkSession, location: str, **from_payload: Column
) -> DataFrame:
    """Return every page with columns derived from its payload. Only the headers of revisit records are read."""
    header_cols = ("x_page_id", "target_uri", "record_type")
    page_cols = (
        col("x_page_id").try_cast("long").alias("page_id"),
        col("target_uri").alias("url"),
        "record_type",
    )
    responses_df = materialize(
        read_warc(
            spark,
            location,
            *header_cols,
            "record_id",
            "payload",
            where="record_type = 'response'",
        ).select(
            *page_cols,
            "record_id",
            *(value.alias(name) for name, value in from_payload.items()),
        )
    )
    revisits_df = materialize(
        read_warc(
            spark, location, *header_cols, "refers_to", where="record_type = 'revisit'"
        ).select(*page_cols, col("refers_to").alias("record_id"))
    )
    originals_df = responses_df.select(
        "record_id", col("page_id").alias("refers_to"), *from_payload
    )
    resolved_df = join_dimension(
        revisits_df, originals_df.distinct(), "record_id", "left"
    )
    return resolved_df.unionByName(responses_df, allowMissingColumns=True)


def _make_record_id(page_id: str) -> Column:
    """Build a name-based UUID, so that revisits can derive their response's ID and task retries write the same IDs."""
    digest = md5(concat_ws(":", page_id, F.hex("content")))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _hex_to_base32(hex_string: Column) -> Column:
    """Convert hex to base32, encoding each chunk of ten hex digits as eight base32 characters."""
    hex_chunks = regexp_extract_all(hex_string, lit(".{10}"), 0)
    base32_chunks = transform(
        hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0")
    )
    return translate(
        array_join(base32_chunks, ""),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )
