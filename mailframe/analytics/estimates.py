"""Approximate aggregations using mergeable sketches, computed in a single pass with fixed memory per group."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    length,
    lit,
    percentile_approx,
    row_number,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from mailframe.analytics.traffic import join_email_columns
from mailframe.analytics.volume import filter_dated_emails
from mailframe.functions import utc
from mailframe.functions.addresses import normalize_address
from mailframe.sources.scratch import materialize

# Sketches hold 2^14 entries, for a relative standard error of about 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

_MERGE_GROUPS = 256


def estimate_domain_reach(emails: DataFrame, recipients: DataFrame) -> DataFrame:
    """Return exact n_rows and approximate distinct recipients (reach) per sender domain, by month and for 'all' months."""
    sent = filter_dated_emails(emails).dropna(subset="from_domain_id")
    received = join_email_columns(
        recipients.drop("domain_id"),
        sent,
        "from_domain_id",
        utc.month("sent_utc").alias("month"),
    )
    monthly_sketches = received.groupBy("from_domain_id", "month").agg(
        count("*").alias("n_rows"),
        hll_sketch_agg("person_id", SKETCH_BITS).alias("people"),
    )
    period = explode(array(utc.month_label(col("month")), lit("all")))
    return (
        monthly_sketches.withColumn("period", period)
        .groupBy("from_domain_id", "period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("people")).alias("reach"),
        )
    )


def estimate_body_length_quantiles(emails: DataFrame) -> DataFrame:
    """Return exact n and max_length and approximate p50, p90 and p99 body lengths per month, including 'undated'."""
    body_length = length("body").cast("long")
    quantiles = percentile_approx(body_length, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    monthly_stats = emails.groupBy(utc.month("sent_utc").alias("month")).agg(
        count("*").alias("n"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(["p50", "p90", "p99"])
        ),
        F.max(body_length).alias("max_length"),
    )
    return monthly_stats.withColumn("month", utc.month_label(col("month")))


def find_heavy_hitter_addresses(
    mentions: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Return (email, n_estimate) for every address that accounts for at least `min_share` of all mentions.

    Count error is at most `max_error` of all mentions, and no address below `min_share - max_error` is returned.
    Each task builds a frequent-items sketch and the sketches are merged, so the addresses are never shuffled.
    """
    # The sketch overcounts by at most 2.7 / max_items_tracked of all rows, and never undercounts.
    max_items_tracked = math.ceil(4 / max_error)
    max_results = math.ceil(1 / (min_share - max_error))
    addresses = mentions.select(normalize_address("address").alias("email"))
    # Merge in two levels so that no single task has to read every partition's sketch.
    partial_sketches = addresses.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        count("email").alias("n"),
        expr(f"approx_top_k_accumulate(email, {max_items_tracked}) AS sketch"),
    )
    # Group by a constant so that empty partitions emit nothing; Spark cannot serialize their untyped sketch.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        F.sum("n").alias("total"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
    )
    top_items = merged_sketch.selectExpr(
        "total", f"approx_top_k_estimate(sketch, {max_results + 1}) AS top"
    )
    estimates = top_items.select(
        "total", inline("top").alias("email", "n_estimate")
    ).dropna()
    return estimates.filter(
        col("n_estimate") >= col("total") * (min_share - max_error / 4)
    ).drop("total")


def estimate_monthly_overlap(emails: DataFrame, recipients: DataFrame) -> DataFrame:
    """Estimate the size of the union and intersection of active people for each pair of months.

    Emails are aggregated to one theta sketch per month before the self-join, so the join size depends on
    the number of months rather than on data volume.
    """
    sent = filter_dated_emails(emails).withColumn("month", utc.month("sent_utc"))
    received = join_email_columns(
        recipients.select("email_id", "person_id"), sent, "month"
    )
    active_persons = received.select("month", "person_id").union(
        sent.select("month", "from_person_id").dropna()
    )
    sketches = active_persons.groupBy("month").agg(
        theta_sketch_agg("person_id", SKETCH_BITS).alias("people")
    )
    indexed_months = materialize(
        sketches.select(
            utc.month_label(col("month")).alias("month"),
            "people",
            row_number().over(Window.orderBy("month")).alias("index"),
        )
    )
    later_months = indexed_months.filter("index > 1").selectExpr(
        "month AS month_b",
        "people AS people_b",
        "explode(sequence(1, index - 1)) AS index",
    )
    union_size = theta_sketch_estimate(theta_union("people", "people_b", SKETCH_BITS))
    intersection_size = theta_sketch_estimate(theta_intersection("people", "people_b"))
    return later_months.join(indexed_months, "index").select(
        col("month").alias("month_a"),
        "month_b",
        union_size.alias("n_either"),
        least(intersection_size, union_size).alias("n_both"),
    )
