"""Inventory of the attachments that are skipped during a load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, posexplode

from mailframe.functions import headers
from mailframe.operators.joins import join_dimension
from mailframe.sources.scratch import materialize


def build_attachment_inventory(fingerprinted: DataFrame) -> DataFrame:
    """Return (ord, pos, file_name, content_type, n_bytes, content_sha256, n_messages) per attachment per message copy.

    `n_messages` counts the distinct message ids with the same content, regardless of file name. Size, hash and
    `n_messages` are null for containers and undecodable content. Hashes are shuffled, never the content itself.
    """
    attachment_array = headers.attachments(col("message"), col("header_block"))
    exploded = fingerprinted.select(
        "ord", "message_id", posexplode(attachment_array).alias("pos", "part")
    )
    attachments = materialize(
        exploded.selectExpr("ord", "pos + 1 AS pos", "part.*", "message_id")
    )
    message_counts = attachments.groupBy("content_sha256").agg(
        count_distinct("message_id").alias("n_messages")
    )
    return join_dimension(attachments, message_counts, "content_sha256", "left").select(
        *attachments.drop("message_id").columns, "n_messages"
    )
