"""Grouping senders by the hours at which they write, with k-means."""

from __future__ import annotations

import functools
import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    desc,
    expr,
    lit,
    when,
)

from mailframe.functions import utc
from mailframe.operators.joins import join_dimension
from mailframe.session import run_concurrently
from mailframe.sources.scratch import materialize_with_metrics

_HOURS = range(24)
_PROFILES_PER_TASK = 50_000
_SEEDS = (1, 2, 3)


def cluster_sender_habits(
    emails: DataFrame, k: int = 6, min_emails: int = 10
) -> tuple[DataFrame, DataFrame]:
    """Senders (person_id, n_emails, cluster, distance) and clusters (cluster, n_senders, mean_profile).

    A profile holds the shares of a sender's mail by UTC hour. There are `k` clusters, or one for each
    distinct profile if those are fewer.
    """
    profiles, found = materialize_with_metrics(
        _build_hourly_profiles(emails, min_emails), senders=count("*")
    )
    members = _assign_k_means_clusters(profiles, k, found["senders"])
    squares = " + ".join(
        f"pow(profile[{hour}] - mean_profile[{hour}], 2)" for hour in _HOURS
    )
    while True:
        clusters, found = materialize_with_metrics(
            _summaries(members),
            used=collect_set("cluster"),
            splittable=count_if("mixed"),
        )
        measured = join_dimension(members, clusters, "cluster").withColumn(
            "distance", expr(f"sqrt({squares})")
        )
        unused = set(range(k)) - set(found["used"])
        if not unused or not found["splittable"]:
            return measured.select(
                "person_id", "n_emails", "cluster", "distance"
            ), clusters.drop("mixed")
        # k-means can leave a cluster empty. It goes to the profile that fits its own cluster worst.
        outlier = (
            measured.filter("mixed")
            .orderBy(desc("distance"), "person_id")
            .first()
            .profile
        )
        moved = when(col("profile") == lit(outlier), min(unused)).otherwise(
            col("cluster")
        )
        members = members.withColumn("cluster", moved)


def _summaries(members: DataFrame) -> DataFrame:
    """Each cluster's size and mean, and whether it is `mixed` from different profiles."""
    means = ", ".join(f"avg(profile[{hour}])" for hour in _HOURS)
    return members.groupBy("cluster").agg(
        count("*").alias("n_senders"),
        expr(f"array({means}) AS mean_profile"),
        (F.min("profile") != F.max("profile")).alias("mixed"),
    )


def _build_hourly_profiles(emails: DataFrame, min_emails: int) -> DataFrame:
    sent = emails.select(
        col("from_person_id").alias("person_id"), utc.hour("sent_utc").alias("hour")
    ).dropna()
    shares = ", ".join(f"count_if(hour = {hour}) / count(*)" for hour in _HOURS)
    profiles = sent.groupBy("person_id").agg(
        count("*").alias("n_emails"), expr(f"array({shares}) AS profile")
    )
    return profiles.filter(col("n_emails") >= min_emails)


def _assign_k_means_clusters(profiles: DataFrame, k: int, senders: int) -> DataFrame:
    """Add the `cluster` from the best of several starts, since one can end in a poor local optimum."""
    if min(k, senders) < 2:
        return profiles.withColumn("cluster", lit(0))
    points = profiles.withColumn("features", array_to_vector(col("profile")))
    # Seeding draws from each partition in order, so the layout is fixed by the data and not by the cluster.
    tasks = 1 + math.ceil(senders / _PROFILES_PER_TASK)
    arranged = points.repartition(tasks, "person_id").sortWithinPartitions("person_id")
    starts = (
        KMeans(
            k=k, seed=seed, maxIter=100, tol=1e-3, solver="row", predictionCol="cluster"
        )
        for seed in _SEEDS
    )
    models = run_concurrently(
        profiles.sparkSession,
        *(functools.partial(start.fit, arranged) for start in starts),
    )
    return (
        min(models, key=lambda model: round(model.summary.trainingCost, 6))
        .transform(points)
        .drop("features")
    )
