"""Test email body splitting against a line-by-line reference implementation. All data is synthetic."""

import io
import random

import pyarrow as pa

from mailframe.analytics.reply_text import (
    BODY_PARTS,
    classify_keyword_senders,
    split_bodies,
)
from mailframe.plans import replies
from mailframe.sources.archive import Archive
from mailframe.sources.snapshots import Snapshot
from tests.support import assert_rows_equal, read_table, collect_sorted_tuples


def reference_split_reply(body):
    parts = dict.fromkeys(BODY_PARTS, "")
    in_original_message = False
    for line in io.StringIO(body, newline="\n"):
        in_original_message |= (
            line.lstrip(" \t")
            .encode()
            .lower()
            .startswith(b"-----original message-----")
        )
        if in_original_message or line.lstrip(" \t").startswith(">"):
            parts["quoted_text"] += line
        else:
            parts[
                (
                    "signature"
                    if parts["signature"] or line in ("-- ", "-- \n", "-- \r\n")
                    else "own_text"
                )
            ] += line
    return tuple(parts.values())


def split(spark, bodies):
    split_df = split_bodies(
        spark.createDataFrame(pa.table({"body": pa.array(bodies, pa.string())}))
    )
    return {body: tuple(parts) for body, *parts in collect_sorted_tuples(split_df)}


def test_splits_body_into_own_text_quoted_text_and_signature(spark):
    cases = {
        None: ("", "", ""),
        "Hi\n> old\n\nbye\n-- \nJo\n >more\nAcme": (
            "Hi\n\nbye\n",
            "> old\n >more\n",
            "-- \nJo\nAcme",
        ),
        "\t-----ORIGINAL message----- x\n-- \nJo": (
            "",
            "\t-----ORIGINAL message----- x\n-- \nJo",
            "",
        ),
        "--\n-- x\n -- \n-- \r": ("--\n-- x\n -- \n-- \r", "", ""),
        "a\r> b > c\n-- ": ("a\r> b > c\n", "", "-- "),
        "a\n> b\n" * 200_000: ("a\n" * 200_000, "> b\n" * 200_000, ""),
    }
    assert split(spark, list(cases)) == cases


def test_random_body_splitting_matches_reference_and_is_idempotent(spark):
    rng = random.Random(6)
    tokens = [
        ">",
        " ",
        "\t",
        "-- ",
        "--",
        "a",
        "🙂",
        "\r",
        "\x85",
        "\r\n",
        *"\n" * 5,
        "-----Original Message-----",
    ]
    bodies = {"".join(rng.choices(tokens, k=rng.randrange(16))) for _ in range(20_000)}
    actual = split(spark, list(bodies))
    assert actual == {body: reference_split_reply(body) for body in bodies}
    own_texts = {parts[0] for parts in actual.values()}
    assert split(spark, list(own_texts)) == {text: (text, "", "") for text in own_texts}


def test_writes_reply_texts_without_modifying_emails(spark, awkward_dir, tmp_path):
    replies.split_reply_text(spark, awkward_dir, str(tmp_path))
    emails = read_table(awkward_dir, "emails")
    reply_texts_df = Snapshot.latest(spark, str(tmp_path)).read("reply_texts")
    assert collect_sorted_tuples(reply_texts_df) == sorted(
        (email["email_id"], *reference_split_reply(email["body"])) for email in emails
    )
    assert_rows_equal(Archive(spark, str(tmp_path)).emails, emails)


def test_keyword_is_attributed_to_its_author(spark):
    rows = [(1, 9, "Deal?\n> deal"), (1, 5, "> deal\n-- \ndeal"), (2, 1, "-- \nDeals")]
    rows += [(3, 1, "no"), (None, 1, "deal")]
    emails_df = spark.createDataFrame(
        rows, "from_person_id long, sent_utc long, body string"
    )
    assert collect_sorted_tuples(classify_keyword_senders(emails_df, "%deal%")) == [
        (1, 1, 1, 0, 9),
        (2, 0, 0, 1, None),
    ]
