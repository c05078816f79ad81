"""Email volume over time. All date parts are in UTC, and emails without a timestamp are excluded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    weekday,
    when,
)

from mailframe.functions import utc


def filter_dated_emails(emails: DataFrame) -> DataFrame:
    """Return the emails with a non-null `sent_utc`."""
    return emails.filter(col("sent_utc").isNotNull())


def count_emails_by_day(emails: DataFrame) -> DataFrame:
    """Return (day, n) for each date with emails, unsorted. Also supports streaming DataFrames."""
    return (
        filter_dated_emails(emails)
        .groupBy(utc.date("sent_utc").alias("day"))
        .agg(count("*").alias("n"))
    )


def daily_volume(emails: DataFrame) -> DataFrame:
    """Return (day, n) for each date with emails, oldest first."""
    return count_emails_by_day(emails).orderBy("day")


def compute_daily_volume_trend(emails: DataFrame) -> DataFrame:
    """Return day, n, mean_7d, senders_7d (exact) and n_to_date for every date from the first email to the last.

    The rolling 7-day distinct sender count is a cumulative sum of deltas, which avoids exploding each row
    into a full week. A sender contributes +1 on the first day they send after a week of inactivity, and -1
    seven days after their last email before the next inactive week.
    """
    day = col("day")
    has_sender = col("from_person_id").isNotNull()
    sender_window = Window.partitionBy("from_person_id").orderBy("day")

    def flag_activity_gap(other_day: Column) -> Column:
        return (has_sender & coalesce(F.abs(day - other_day) > 7, lit(True))).cast(
            "int"
        )

    transitions = _count_by_sender_and_day(emails).withColumns(
        {
            "enters": flag_activity_gap(lag("day").over(sender_window)),
            "leaves": flag_activity_gap(lead("day").over(sender_window)),
        }
    )
    daily_deltas = (
        transitions.selectExpr(
            "stack(2, day, n, enters, day + 7, 0L, -leaves) AS (day, n, step)"
        )
        .groupBy(day.alias("step_day"))
        .agg(F.sum("n").alias("n"), F.sum("step").alias("step"))
    )
    # Unpartitioned windows are safe from here on: there is at most one row per day, regardless of input size.
    day_window = Window.orderBy("step_day")
    last_day = F.max(when(col("n") > 0, col("step_day"))).over(Window.partitionBy())
    intervals = daily_deltas.withColumns(
        {
            "senders_7d": F.sum("step").over(day_window),
            "n_to_date": F.sum("n").over(day_window),
            "until": least(lead("step_day").over(day_window) - 1, last_day),
        }
    ).filter("step_day <= until")
    daily_series = intervals.withColumn(
        "day", explode(sequence("step_day", "until"))
    ).withColumn("n", when(day == col("step_day"), col("n")).otherwise(0))
    week_window = Window.orderBy("day").rowsBetween(-6, 0)
    return daily_series.select(
        date_from_unix_date(day).alias("day"),
        "n",
        (F.sum("n").over(week_window) / 7).alias("mean_7d"),
        "senders_7d",
        "n_to_date",
    )


def compute_weekday_hour_volume(emails: DataFrame) -> DataFrame:
    """Return weekday (1 is Monday), hour, n, n_senders and share of dated emails for all 168 hours of the week."""
    hour_of_week = (weekday(utc.date("sent_utc")) * 24 + utc.hour("sent_utc")).alias(
        "slot"
    )
    email_slots = filter_dated_emails(emails).select(
        hour_of_week, "from_person_id", lit(1).alias("n")
    )
    all_slots = emails.sparkSession.range(168, numPartitions=1).selectExpr(
        "INT(id) AS slot", "0 AS n"
    )
    counts = (
        email_slots.unionByName(all_slots, allowMissingColumns=True)
        .groupBy("slot")
        .agg(F.sum("n").alias("n"), count_distinct("from_person_id").alias("n_senders"))
    )
    return counts.selectExpr(
        "INT(slot DIV 24) + 1 AS weekday",
        "slot % 24 AS hour",
        "n",
        "n_senders",
        "try_divide(n, sum(n) OVER ()) AS share",
    )


def detect_sender_volume_spikes(
    emails: DataFrame, baseline_days: int = 28, factor: float = 3, min_emails: int = 5
) -> DataFrame:
    """Return (person_id, day, n, baseline) where a sender's count exceeds `factor` times their trailing daily mean."""
    baseline_window = (
        Window.partitionBy("from_person_id")
        .orderBy("day")
        .rangeBetween(-baseline_days, -1)
    )
    daily_count = col("n")
    baseline_total = col("before")
    return (
        _count_by_sender_and_day(emails.filter(col("from_person_id").isNotNull()))
        .withColumn("before", coalesce(F.sum("n").over(baseline_window), lit(0)))
        .filter(
            (daily_count >= min_emails)
            & (daily_count * baseline_days > baseline_total * factor)
        )
        .select(
            col("from_person_id").alias("person_id"),
            date_from_unix_date("day").alias("day"),
            "n",
            (baseline_total / baseline_days).alias("baseline"),
        )
    )


def _count_by_sender_and_day(emails: DataFrame) -> DataFrame:
    """Count emails per sender and epoch day. Pre-aggregating keeps window partitions small even for busy senders."""
    return (
        filter_dated_emails(emails)
        .groupBy("from_person_id", utc.to_epoch_day("sent_utc").alias("day"))
        .agg(count("*").alias("n"))
    )
