"""Test the read cost and ID edge cases of streaming reply matching. All data is synthetic."""

from mailframe.sources.snapshots import Snapshot
from mailframe.streaming import activity
from mailframe.streaming.replay import replay_batches
from tests.support import collect_sorted_tuples
from tests.test_batch_costs import HISTORY_ROWS, measure_batch_rows_read


def test_large_batch_reads_only_referenced_originals(spark, tmp_path):
    def make_emails_df(start, end):
        return spark.range(start, end).selectExpr(
            "id AS email_id",
            "concat('<', id, '>') AS message_id",
            "timestamp_seconds(0) AS sent_utc",
            f"IF(id = {HISTORY_ROWS}, '<77>', '') AS in_reply_to",
        )

    measure_batch_rows_read(
        activity.start_reply_matches, tmp_path, make_emails_df(0, HISTORY_ROWS)
    )
    assert (
        measure_batch_rows_read(
            activity.start_reply_matches,
            tmp_path,
            make_emails_df(HISTORY_ROWS, HISTORY_ROWS + 5000),
        )
        < HISTORY_ROWS / 3
    )
    assert collect_sorted_tuples(
        Snapshot.latest(spark, str(tmp_path)).read(activity.MATCHES_TABLE)
    ) == [(HISTORY_ROWS, 77, 0)]


def test_reply_is_resolved_against_first_originals_with_referenced_id(
    spark, as_if_large
):
    def make_emails_df(*rows):
        input_df = spark.createDataFrame(
            rows, "email_id long, message_id string, second long, in_reply_to string"
        )
        return input_df.selectExpr(
            "email_id",
            "message_id",
            "timestamp_seconds(second) AS sent_utc",
            "in_reply_to",
        )

    batches = [
        make_emails_df(
            (1, None, 50, "<late>"),
            (2, "<old>", -100_000, None),
            (3, "<undated>", None, ""),
            (4, "<self>", 0, "<self>"),
            (None, "<unnumbered>", 0, ""),
            (5, None, 50, "<unnumbered>"),
        ),
        make_emails_df(
            (6, "<late>", 10, "<>"),
            (7, "<7>", 60, "<old>"),
            (8, "<8>", 60, "<undated>"),
            *[(9, "<9>", 5, "<self>")] * 2,
        ),
        make_emails_df((None, None, None, None)),
        make_emails_df(
            (10, "<late>", 20, ""),
            (11, "<old>", 30, ""),
            (12, "<undated>", 40, ""),
            (13, "<unnumbered>", 40, ""),
            (14, "<14>", 70, "<late>"),
        ),
    ]
    matches_df = Snapshot.latest(
        spark, replay_batches(batches, activity.start_reply_matches)
    ).read(activity.MATCHES_TABLE)
    assert collect_sorted_tuples(matches_df) == [
        (1, 6, 40),
        (8, 12, 20),
        (9, 4, 5),
        (9, 4, 5),
        (14, 6, 60),
    ]
