"""Split email bodies into the sender's own text, quoted text and signature.

Lines end at LF. A line is quoted if it starts with '>' after optional spaces and tabs. A line that starts with
'-----Original Message-----' (case-insensitive, also optionally indented) is quoted, as is everything after it. The first
unquoted line that is exactly '-- ' starts the signature. Each step is a single linear regex pass within one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    substr,
    when,
)

from mailframe.functions import patterns

BODY_PARTS = ("own_text", "quoted_text", "signature")

# With the m (MULTILINE) and d (UNIX_LINES) flags, LF is the only line terminator.
_ORIGINAL_MESSAGE = r"(?mdis)^[ \t]*+-----Original Message-----.*"
_QUOTED_LINE = r"(?md)^[ \t]*+>.*+\n?"
_UNQUOTED_LINE = r"(?md)^(?![ \t]*+>).*+\n?"
_SIGNATURE = r"(?mds)^-- (?:\r?\n.*|\z)"


def split_bodies(emails: DataFrame) -> DataFrame:
    """Add the BODY_PARTS columns. Each line of `body` goes to exactly one of them, unchanged and in order.

    A part with no lines is an empty string, as are all three for a null body. Supports streaming.
    """
    body = coalesce("body", lit(""))
    before_original_message = col("_above")
    unquoted_text = col("_unquoted")
    part_columns = {
        "own_text": regexp_replace(unquoted_text, _SIGNATURE, ""),
        "quoted_text": concat(
            regexp_replace(before_original_message, _UNQUOTED_LINE, ""),
            substr(body, length(before_original_message) + 1),
        ),
        "signature": regexp_extract(unquoted_text, _SIGNATURE, 0),
    }
    return (
        emails.withColumn("_above", regexp_replace(body, _ORIGINAL_MESSAGE, ""))
        .withColumn(
            "_unquoted", regexp_replace(before_original_message, _QUOTED_LINE, "")
        )
        .withColumns(part_columns)
        .drop("_above", "_unquoted")
    )


def classify_keyword_senders(emails: DataFrame, pattern: str) -> DataFrame:
    """Count each sender's bodies that match `pattern`, by whether the match is in own text, quoted text or signature.

    Each email is counted once, under the first of BODY_PARTS that matches: n_written, n_quoted or n_signed. Matches that
    only span multiple parts are not counted. `first_written` is the earliest non-null timestamp of the n_written emails.
    """
    sent = emails.selectExpr("from_person_id AS person_id", "sent_utc", "body").dropna(
        subset="person_id"
    )
    first_matching_part = coalesce(
        *(when(patterns.text_matches(part, pattern), part) for part in BODY_PARTS)
    )
    return (
        split_bodies(sent.filter(patterns.text_matches("body", pattern)))
        .withColumn("part", first_matching_part)
        .groupBy("person_id")
        .agg(
            expr("count_if(part = 'own_text') AS n_written"),
            expr("count_if(part = 'quoted_text') AS n_quoted"),
            expr("count_if(part = 'signature') AS n_signed"),
            expr("min(sent_utc) FILTER (WHERE part = 'own_text') AS first_written"),
        )
    )
