"""Forecast daily email volume.

Volume has weekly seasonality, with rare spikes many times the usual level. The median for the same weekday over
recent weeks captures the seasonality and is robust to spikes. Timestamps from misconfigured clocks fall outside
the history window.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, expr, lit

from mailframe.analytics.volume import count_emails_by_day

BASELINE_DAYS = 28


def forecast_daily_volume(
    emails: DataFrame, start: datetime.date, days: int = 28, history_weeks: int = 12
) -> DataFrame:
    """Return (day, actual, baseline, forecast) for `days` days from `start`, training only on earlier emails.

    The baseline is the daily mean over the four weeks before `start`.
    """
    history_days = max(7 * history_weeks, BASELINE_DAYS)
    start_utc = datetime.datetime.combine(start, datetime.time(), datetime.UTC)
    sent_utc = col("sent_utc")
    in_window = (sent_utc >= start_utc - datetime.timedelta(history_days)) & (
        sent_utc < start_utc + datetime.timedelta(days)
    )
    counts = count_emails_by_day(emails.filter(in_window)).select(
        datediff("day", lit(start)).alias("offset"), "n"
    )
    calendar = emails.sparkSession.range(
        -history_days, days, numPartitions=1
    ).selectExpr("INT(id)", "0")
    series = counts.union(calendar).groupBy("offset").agg(F.sum("n").alias("n"))
    # Exclude days before the window's first email from training, since the archive may not have started yet.
    series = series.withColumn("began", expr("min(IF(n > 0, offset, NULL)) OVER ()"))
    is_training_day = f"offset BETWEEN greatest(began, {-7 * history_weeks}) AND -1"
    return series.select(
        date_add(lit(start), "offset").alias("day"),
        col("n").alias("actual"),
        expr(
            f"avg(IF(offset BETWEEN {-BASELINE_DAYS} AND -1, n, NULL)) OVER () AS baseline"
        ),
        expr(
            f"coalesce(median(IF({is_training_day}, n, NULL)) OVER (PARTITION BY pmod(offset, 7)), 0) AS forecast"
        ),
    ).filter(col("day") >= start)


def compute_forecast_errors(forecast: DataFrame) -> DataFrame:
    """Return a single row with the mean absolute error of the forecast and of the baseline."""
    return forecast.selectExpr(
        "avg(abs(forecast - actual)) AS forecast_error",
        "avg(abs(baseline - actual)) AS baseline_error",
    )
