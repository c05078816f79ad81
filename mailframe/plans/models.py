"""Machine learning jobs that train on the archive and write their results alongside evaluation metrics."""

from __future__ import annotations

import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mailframe.graph.network import build_contact_links
from mailframe.learning import aliases, forecast, habits, text_classifier, topics
from mailframe.learning.suggestions import Recommender
from mailframe.sources.archive import Archive, build_emails_write
from mailframe.sources.scratch import materialize, new_scratch_location
from mailframe.sources.snapshots import Snapshot, publish


def classify_automatic_mail(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier for automated emails. Writes the model, `quality` metrics and `emails` with is_auto set."""
    archive = Archive(spark, data_dir)
    target_dir = output_dir or new_scratch_location(spark, "automatic")
    scored, model, model_path = _train_and_score(archive, "automatic", target_dir)
    predictions = scored.withColumn(
        "is_auto", col("score") >= text_classifier.THRESHOLD
    )
    output_tables = {
        "emails": build_emails_write(
            text_classifier.with_prediction(model, archive.emails, "is_auto")
        ),
        "quality": text_classifier.evaluate_holdout(scored),
    }
    Snapshot.latest(spark, target_dir).publish(output_tables, model=model_path)
    return predictions


def rank_relevant_mail(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank emails by relevance to an inquiry. Writes a `review_queue` of unlabelled emails and `quality` metrics."""
    archive = Archive(spark, data_dir)
    target_dir = output_dir or new_scratch_location(spark, "relevant")
    scored, _, model_path = _train_and_score(archive, "relevant", target_dir)
    output_tables = {
        "review_queue": text_classifier.review_queue(scored),
        "quality": text_classifier.evaluate_holdout(scored),
    }
    snapshot = Snapshot.latest(spark, target_dir).publish(
        output_tables, model=model_path
    )
    return snapshot.read("review_queue").unionByName(
        scored.dropna(subset="label"), allowMissingColumns=True
    )


def suggest_recipients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = "2023-07-01",
) -> DataFrame:
    """Suggest five new recipients per sender from emails before `cutoff`. Writes `suggestions` and `hit_rates`."""
    archive = Archive(spark, data_dir)
    before_cutoff = col("sent_utc") < datetime.datetime.fromisoformat(cutoff).replace(
        tzinfo=datetime.UTC
    )
    recommender = Recommender(
        archive.emails.filter(before_cutoff), archive.email_recipients
    )
    suggestions = materialize(recommender.suggest())
    hit_rates = recommender.hit_rates(
        archive.emails.filter(~before_cutoff), archive.email_recipients, suggestions
    )
    publish(
        spark,
        output_dir or new_scratch_location(spark, "suggestions"),
        suggestions=suggestions,
        hit_rates=hit_rates,
    )
    return suggestions


def forecast_daily_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: str = "2023-11-01",
) -> DataFrame:
    """Forecast four weeks of daily volume from `start`, alongside actuals. Writes `forecast` and `errors`."""
    daily_forecast = materialize(
        forecast.forecast_daily_volume(
            Archive(spark, data_dir).emails, datetime.date.fromisoformat(start)
        )
    )
    publish(
        spark,
        output_dir or new_scratch_location(spark, "forecast"),
        forecast=daily_forecast,
        errors=forecast.compute_forecast_errors(daily_forecast),
    )
    return daily_forecast


def cluster_sender_habits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 6
) -> DataFrame:
    """Cluster senders by hourly sending profile. Writes `senders` and the mean profiles as `clusters`."""
    senders, clusters = habits.cluster_sender_habits(Archive(spark, data_dir).emails, k)
    return publish(
        spark,
        output_dir or new_scratch_location(spark, "habits"),
        senders=senders,
        clusters=clusters,
    ).read("senders")


def discover_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 12
) -> DataFrame:
    """Assign each email its dominant topic. Writes `topics` with their top words as candidate search terms."""
    topic_assignments = materialize(
        topics.discover_topics(Archive(spark, data_dir).emails, k)
    )
    publish(
        spark,
        output_dir or new_scratch_location(spark, "topics"),
        topics=topics.summarize_topics(topic_assignments),
    )
    return topic_assignments


def link_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve addresses that belong to the same person to one identity, with the evidence for each match."""
    archive = Archive(spark, data_dir)
    return aliases.link_aliases(
        archive.persons, build_contact_links(archive.emails, archive.email_recipients)
    )


def _train_and_score(
    archive: Archive, label_col: str, target_dir: str
) -> tuple[DataFrame, PipelineModel, str]:
    """Train, save and reload a model, then return all emails scored by it, the reloaded model and its path."""
    labels = text_classifier.compute_majority_labels(archive.email_labels, label_col)
    model_path = text_classifier.save(
        text_classifier.train(archive.emails, labels), target_dir
    )
    model = PipelineModel.load(model_path)
    return text_classifier.score(model, archive.emails, labels), model, model_path
