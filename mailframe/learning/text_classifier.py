"""Train a binary text classifier on labelled emails, e.g. to detect machine-generated or relevant messages."""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, floor

from mailframe.functions.text import words
from mailframe.operators.numbering import assign_ids
from mailframe.operators.sizing import repartition_small_scan
from mailframe.sources.scratch import materialize, materialize_with_metrics

# Hold out a quarter of the emails by body hash, so duplicate bodies never leak across the train/test split.
HOLDOUT_HEX_DIGITS = "0123"
THRESHOLD = 0.5
# Number of feature hashing buckets. Hashing keeps every word regardless of vocabulary size.
NUM_FEATURES = 1 << 18
# L2 regularization strength, divided by the number of training examples before fitting.
REG_PARAM = 0.3


def compute_majority_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return (email_id, label) by majority vote over each email's non-null labels. Tied emails are dropped."""
    vote_margins = labels.groupBy("email_id").agg(
        F.sum(col(label_col).cast("int") * 2 - 1).alias("balance")
    )
    return vote_margins.filter("balance != 0").selectExpr(
        "email_id", "balance > 0 AS label"
    )


def train(emails: DataFrame, labels: DataFrame, iterations: int = 25) -> PipelineModel:
    """Fit a bag-of-words logistic regression on the labelled emails outside the holdout set."""
    training_emails = (
        repartition_small_scan(emails, "email_id")
        .filter(~_is_holdout())
        .join(labels, "email_id")
    )
    examples = training_emails.select(
        col("label").cast("double").alias("target"), _words()
    )
    # One blank example per class keeps the model well defined when there are no labels or only one class.
    dummy_examples = emails.sparkSession.range(2, numPartitions=1).selectExpr(
        "DOUBLE(id)", "array('')"
    )
    examples, metrics = materialize_with_metrics(
        examples.union(dummy_examples), rows=count("*")
    )
    reg_param = REG_PARAM / metrics["rows"]
    stages = [
        HashingTF(
            inputCol="words", outputCol="present", numFeatures=NUM_FEATURES, binary=True
        ),
        Normalizer(inputCol="present", outputCol="features"),
        LogisticRegression(
            labelCol="target",
            regParam=reg_param,
            standardization=False,
            maxIter=iterations,
        ),
    ]
    return Pipeline(stages=stages).fit(examples)


def save(model: PipelineModel, base_dir: str) -> str:
    """Save the model to a unique path under `base_dir`, keeping earlier models, and return that path."""
    model_path = f"{base_dir}/models/{uuid.uuid4().hex[:16]}"
    model.save(model_path)
    return model_path


def score(model: PipelineModel, emails: DataFrame, labels: DataFrame) -> DataFrame:
    """Return materialized (email_id, label, held_out, score) per email; score is the positive-class probability."""
    tokenized = repartition_small_scan(emails, "email_id").select(
        "email_id", _is_holdout().alias("held_out"), _words()
    )
    scores = model.transform(tokenized).withColumn("score", _positive_probability())
    return materialize(
        scores.join(labels, "email_id", "left").select(
            "email_id", "label", "held_out", "score"
        )
    )


def with_prediction(
    model: PipelineModel, emails: DataFrame, prediction_col: str
) -> DataFrame:
    """Overwrite the existing `prediction_col` of `emails` with the model's prediction, without shuffling bodies."""
    scored = model.transform(emails.select("*", _words()))
    return scored.withColumn(
        prediction_col, _positive_probability() >= THRESHOLD
    ).select(emails.columns)


def evaluate_holdout(scored: DataFrame) -> DataFrame:
    """Return a single row of holdout metrics: positives, negatives, area_under_roc and f1.

    Scores are binned to four decimal places, so the number of ROC curve points is bounded at any data size.
    """
    score_bins = (
        scored.filter("held_out AND label IS NOT NULL")
        .groupBy(floor(col("score") * 10_000).alias("level"))
        .agg(
            expr("count_if(label) AS yes"),
            expr("count_if(NOT label) AS no"),
            expr(f"count_if(score >= {THRESHOLD}) AS flagged"),
            expr(f"count_if(score >= {THRESHOLD} AND label) AS found"),
        )
    )
    return score_bins.selectExpr(
        "*", "sum(no) OVER (ORDER BY level) - no / 2 AS outranked"
    ).selectExpr(
        "coalesce(sum(yes), 0) AS positives",
        "coalesce(sum(no), 0) AS negatives",
        "try_divide(sum(yes * outranked), DOUBLE(sum(yes)) * sum(no)) AS area_under_roc",
        "try_divide(2 * sum(found), sum(yes) + sum(flagged)) AS f1",
    )


def review_queue(scored: DataFrame) -> DataFrame:
    """Return the unlabelled emails with a `queue_place` that ranks them by descending score."""
    return assign_ids(
        scored.filter("label IS NULL"), "queue_place", [desc("score"), "email_id"]
    )


def _positive_probability() -> Column:
    return vector_to_array(col("probability"))[1]


def _is_holdout() -> Column:
    return col("body_sha256").rlike(f"^[{HOLDOUT_HEX_DIGITS}]")


def _words() -> Column:
    return words("subject", "body").alias("words")
