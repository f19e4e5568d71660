"""Classify feedback type from the message alone, using naive Bayes on a binary bag of words.

Training takes one pass, and feature hashing keeps the model size fixed regardless of vocabulary size.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
)

from revlake.domain import FEEDBACK_TYPES
from revlake.functions.numbers import percent
from revlake.functions.text import words
from revlake.operators.grouping import pad_groups

_TERM_BUCKETS = 2**15


def is_training_item(cutoff: date) -> Column:
    """Return a predicate for feedback that has a valid type label and was created before `cutoff`."""
    return coalesce(
        col("type").isin(*FEEDBACK_TYPES) & (col("created_at") < lit(cutoff)),
        lit(False),
    )


def _with_terms(feedbacks: DataFrame) -> DataFrame:
    return feedbacks.withColumn("terms", words("message"))


def train(feedbacks: DataFrame) -> PipelineModel:
    """Fit on labelled feedback. One empty message is added per type so that the model covers all five classes."""
    label = array_position(lit(list(FEEDBACK_TYPES)), col("type")) - 1
    labelled = pad_groups(
        feedbacks.select("type", "message"), "type", FEEDBACK_TYPES
    ).withColumn("label", label)
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_TERM_BUCKETS, binary=True
    )
    return Pipeline(stages=[hashing_tf, NaiveBayes()]).fit(_with_terms(labelled))


def score(model: PipelineModel, feedbacks: DataFrame) -> DataFrame:
    """Return each feedback item's `predicted_type`, with its predicted probability as `confidence`."""
    return model.transform(_with_terms(feedbacks)).select(
        "feedback_id",
        "type",
        get(lit(list(FEEDBACK_TYPES)), col("prediction").cast("int")).alias(
            "predicted_type"
        ),
        array_max(vector_to_array("probability")).alias("confidence"),
    )


def quality(scores: DataFrame) -> DataFrame:
    """Return the item count and classification accuracy for each valid feedback type."""
    accuracy = percent(count_if(col("predicted_type") == col("type")), count("*"))
    by_type = scores.filter(col("type").isin(*FEEDBACK_TYPES)).groupBy("type")
    return by_type.agg(count("*").alias("items"), accuracy.alias("accuracy_pct"))
