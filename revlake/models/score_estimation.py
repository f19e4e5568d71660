"""Estimate the NPS score of a feedback item with ridge regression on its categorical features.

Rows with identical features get the same estimate, so the model is fitted on each combination's mean score, weighted
by row count. The message text is excluded because it adds no signal beyond type and sentiment.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    greatest,
    least,
    lit,
    sqrt,
    var_pop,
    when,
)

from revlake.functions.business import MAX_SCORE, MIN_SCORE, is_valid_nps_score
from revlake.operators.grouping import pad_groups
from revlake.operators.joins import salted_join
from revlake.session import materialize

_CATEGORICAL_COLUMNS = ("type", "channel", "sentiment", "resolved", "plan", "segment")

# Feature hashing keeps the model size fixed regardless of cardinality.
_FEATURE_BUCKETS = 2**16


def assign_splits(
    feedbacks: DataFrame, customers: DataFrame, cutoff: date
) -> DataFrame:
    """Enrich feedback with the customer's plan and segment, and assign each row a split in `role`.

    Rows with a valid NPS score are 'train' if created before `cutoff` and 'test' otherwise. The rest are 'unscored'.
    """
    is_before_cutoff = col("created_at") < lit(cutoff)
    split = (
        when(is_valid_nps_score() & is_before_cutoff, "train")
        .when(is_valid_nps_score(), "test")
        .otherwise("unscored")
    )
    customer_attrs = customers.select("customer_id", "plan", "segment")
    enriched = salted_join(
        feedbacks, customer_attrs, ["customer_id"], spread_by="feedback_id"
    )
    return enriched.select(
        "feedback_id", split.alias("role"), "nps_score", *_CATEGORICAL_COLUMNS
    )


def _categorical_feature(column: str) -> Column:
    """Encode a column as 'name=value', such as 'type=bug', or as just its name if the value is null."""
    return concat_ws("=", lit(column), col(column).cast("string"))


def _with_categorical_features(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "facts", array(*map(_categorical_feature, _CATEGORICAL_COLUMNS))
    )


def train(dataset: DataFrame) -> PipelineModel:
    """Fit on the 'train' split. If it is empty, the model predicts the midpoint of the score range."""
    training = dataset.filter(col("role") == "train")
    if training.isEmpty():
        training = pad_groups(training, "nps_score", [MIN_SCORE, MAX_SCORE])
    combinations = training.groupBy(*_CATEGORICAL_COLUMNS).agg(
        avg("nps_score").alias("label"), count("*").alias("items")
    )
    hashing_tf = HashingTF(
        inputCol="facts", outputCol="features", numFeatures=_FEATURE_BUCKETS
    )
    regression = LinearRegression(
        weightCol="items", solver="l-bfgs", regParam=0.02, maxIter=40, tol=1e-5
    )
    return Pipeline(stages=[hashing_tf, regression]).fit(
        materialize(_with_categorical_features(combinations).orderBy("facts"))
    )


def score(model: PipelineModel, dataset: DataFrame) -> DataFrame:
    """Predict each row's `estimated_score`, clipped to the score range. Values unseen in training contribute nothing."""
    estimate = greatest(least("prediction", lit(MAX_SCORE)), lit(MIN_SCORE)).alias(
        "estimated_score"
    )
    return model.transform(_with_categorical_features(dataset)).select(
        "feedback_id", "role", "nps_score", estimate
    )


def quality(scores: DataFrame) -> DataFrame:
    """Return one row with the test RMSE of the model and of a baseline that always predicts the training mean."""
    test_score = when(col("role") == "test", col("nps_score"))
    training_mean = avg(when(col("role") == "train", col("nps_score")))
    return scores.agg(
        count(test_score).alias("test_items"),
        sqrt(avg((test_score - col("estimated_score")) ** 2)).alias("error"),
        sqrt(var_pop(test_score) + (avg(test_score) - training_mean) ** 2).alias(
            "baseline_error"
        ),
    )
