"""Link prediction: recommend recipients that each sender has not emailed before.

Senders tend to start emailing people who emailed them, and people their team (detected community) already emails.
A candidate's score is the maximum of three signals: their share of the sender's total edge weight, their
popularity within the sender's team, and their global popularity.

The top k is exact. For a sender with d existing recipients, the best k candidates in a ranking are among its first
d + k + 1 entries, so reading only those loses nothing and is linear in the number of edges.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, desc, expr, lit, row_number

from mailframe.graph.communities import detect_communities
from mailframe.graph.network import symmetrize_edges, get_deliveries
from mailframe.operators.joins import join_dimension
from mailframe.operators.numbering import assign_ids
from mailframe.session import run_concurrently
from mailframe.sources.scratch import materialize

NUM_SUGGESTIONS = 5
# Edge weights are scaled to integers so that their sums don't depend on the order of addition.
_EMAIL_WEIGHT_SCALE = 1_000_000
# Smoothing term added to the team size when computing popularity, so that tiny teams don't dominate.
_TEAM_PRIOR = 8
# A hub needs a long prefix of a ranking, so it is split across tasks in blocks of this many positions.
_BLOCK_SIZE = 1000


class Recommender:
    """Recommends new recipients. To avoid leakage, pass only emails sent before the prediction period."""

    def __init__(
        self, emails: DataFrame, recipients: DataFrame, k: int = NUM_SUGGESTIONS
    ) -> None:
        self._k = k
        deliveries = materialize(get_deliveries(emails, recipients))
        # Weight by inverse recipient count, since a mass email is a weak signal for each recipient.
        email_weights = deliveries.groupBy("email_id").agg(
            ceil(_EMAIL_WEIGHT_SCALE / count("*")).alias("weight")
        )
        weighted = join_dimension(deliveries, email_weights, "email_id")
        self._edges = materialize(
            weighted.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
        )
        self._senders = self._edges.groupBy("src").agg(count("*").alias("written_to"))

    def suggest(self) -> DataFrame:
        """Return the top k (person_id, place, suggested_person_id) for each sender, where place 1 is the best."""
        undirected_edges = materialize(symmetrize_edges(self._edges))
        team_candidates, global_candidates = run_concurrently(
            undirected_edges.sparkSession,
            lambda: self._popular_in_team(undirected_edges),
            lambda: self._popular,
        )
        total_weights = (
            undirected_edges.groupBy("src")
            .agg(F.sum("weight").alias("total"))
            .join(self._senders, "src", "left_semi")
        )
        reciprocal_candidates = join_dimension(
            undirected_edges, total_weights, "src"
        ).selectExpr("src", "dst", "weight / total AS score")
        return self._best_unwritten(
            reciprocal_candidates.union(team_candidates).union(global_candidates)
        )

    def baseline(self) -> DataFrame:
        """Return popularity-only suggestions: the people with the most distinct senders."""
        return self._best_unwritten(self._popular)

    def hit_rates(
        self, later_emails: DataFrame, recipients: DataFrame, suggestions: DataFrame
    ) -> DataFrame:
        """Return a single row of model and baseline hit rates over known senders who later emailed someone new."""
        new_edges = (
            get_deliveries(later_emails, recipients)
            .select("src", "dst")
            .distinct()
            .join(self._edges, ["src", "dst"], "left_anti")
        )
        for hit_col, predictions in (
            ("hit", suggestions),
            ("baseline_hit", self.baseline()),
        ):
            predicted_edges = predictions.selectExpr(
                "person_id AS src", "suggested_person_id AS dst", f"true AS {hit_col}"
            )
            new_edges = new_edges.join(predicted_edges, ["src", "dst"], "left")
        sender_hits = new_edges.groupBy("src").agg(
            F.max("hit").alias("hit"), F.max("baseline_hit").alias("baseline_hit")
        )
        return sender_hits.join(self._senders, "src", "left_semi").selectExpr(
            "count(*) AS judged",
            "count(hit) AS hits",
            "count(baseline_hit) AS baseline_hits",
            "try_divide(count(hit), count(*)) AS hit_rate",
            "try_divide(count(baseline_hit), count(*)) AS baseline_hit_rate",
        )

    @functools.cached_property
    def _popular(self) -> DataFrame:
        """Candidates from a global ranking of all nodes, scored by the smoothed share of senders who emailed them."""
        endpoints = self._edges.selectExpr("stack(2, dst, 1, src, 0) AS (dst, writers)")
        score = F.sum("writers") / (self._senders.count() + _TEAM_PRIOR)
        global_team = lit(0).alias("team")
        return self._offers(
            self._senders.select("*", global_team),
            endpoints.groupBy("dst").agg(score.alias("score"), global_team),
        )

    def _popular_in_team(self, undirected_edges: DataFrame) -> DataFrame:
        teams = detect_communities(undirected_edges).toDF("src", "team", "team_size")
        score = count("*") / (col("team_size") + _TEAM_PRIOR)
        rankings = (
            join_dimension(self._edges, teams, "src")
            .groupBy("team", "team_size", "dst")
            .agg(score.alias("score"))
        )
        return self._offers(self._senders.join(teams, "src"), rankings)

    def _offers(self, senders: DataFrame, rankings: DataFrame) -> DataFrame:
        """Return (src, dst, score) candidates from the first d + k + 1 entries of each sender's team ranking."""
        ranked = assign_ids(rankings, "position", ["team", desc("score"), "dst"])
        team_bounds = ranked.groupBy("team").agg(
            F.min("position").alias("first"), F.max("position").alias("last")
        )
        candidate_positions = (
            join_dimension(senders, team_bounds, "team")
            .withColumn("last", expr(f"least(last, first + written_to + {self._k})"))
            .selectExpr(
                "src", "last", f"explode(sequence(first, last, {_BLOCK_SIZE})) AS block"
            )
            .repartition("src", "block")
            .selectExpr(
                "src",
                f"explode(sequence(block, least(last, block + {_BLOCK_SIZE - 1}))) AS position",
            )
        )
        return join_dimension(
            candidate_positions, ranked.select("position", "dst", "score"), "position"
        ).drop("position")

    def _best_unwritten(self, candidates: DataFrame) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy("src").orderBy(desc("score"), "dst")
        )
        return (
            candidates.filter("src != dst")
            .groupBy("src", "dst")
            .agg(F.max("score").alias("score"))
            .join(self._edges, ["src", "dst"], "left_anti")
            .select(
                col("src").alias("person_id"),
                rank.alias("place"),
                col("dst").alias("suggested_person_id"),
            )
            .filter(col("place") <= self._k)
        )
