"""Named query entry points for the models.

`data_dir` is a refreshed warehouse or a directory of raw extracts. Models, scores and quality reports are written to
the warehouse at `destination`, by default a new one in the session's shared directory. The months before the reporting
date are held out, so predictions can be compared with actuals.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from revlake.functions.dates import closed_months, shift_months
from revlake.layers.tables import open_layers
from revlake.models import (
    churn,
    clusters,
    feedback_type,
    forecast,
    score_estimation,
    topics,
)
from revlake.models.publishing import publish, save_quality_report
from revlake.session import materialize, run_concurrently
from revlake.sources.warehouse import Warehouse


def _holdout_start_date(as_of: date) -> date:
    """Return the start of the feedback models' holdout period: the last three full months plus the current one."""
    return shift_months(as_of.replace(day=1), -3)


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    destination: str | None = None,
) -> DataFrame:
    """Return the point-in-time churn probability and actual outcome for customers who were paying six months ago."""
    layers = open_layers(spark, data_dir, as_of)
    warehouse = Warehouse.at(spark, destination)
    cutoff = shift_months(layers.as_of, -churn.HORIZON_MONTHS)
    inputs = churn.select_model_inputs(
        layers.customers, layers.subscriptions, layers.feedbacks
    )
    history = run_concurrently(spark, layers.rereadable, inputs)
    snapshot = churn.examples(*history, [cutoff])
    model = churn.train(*history, cutoff)
    scores = publish(
        warehouse,
        "churn_prediction",
        model,
        lambda saved_model: churn.score(saved_model, snapshot),
    )
    save_quality_report(warehouse, "churn_prediction", churn.quality(scores))
    return scores


def feedback_type_classifier(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    destination: str | None = None,
) -> DataFrame:
    """Predict the type from the message for feedback that is in the holdout period, undated or lacks a valid type."""
    layers = open_layers(spark, data_dir, as_of)
    warehouse = Warehouse.at(spark, destination)
    feedbacks = layers.rereadable(
        layers.feedbacks.select("feedback_id", "type", "message", "created_at")
    )
    is_training = feedback_type.is_training_item(_holdout_start_date(layers.as_of))
    model = feedback_type.train(feedbacks.filter(is_training))
    holdout = feedbacks.filter(~is_training)
    scores = publish(
        warehouse,
        "feedback_types",
        model,
        lambda saved_model: feedback_type.score(saved_model, holdout),
    )
    save_quality_report(warehouse, "feedback_types", feedback_type.quality(scores))
    return scores


def nps_score_estimation(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    destination: str | None = None,
) -> DataFrame:
    """Return an estimated NPS score for every feedback item, alongside the actual score where available."""
    layers = open_layers(spark, data_dir, as_of)
    warehouse = Warehouse.at(spark, destination)
    cutoff = _holdout_start_date(layers.as_of)
    dataset = materialize(
        score_estimation.assign_splits(layers.feedbacks, layers.customers, cutoff)
    )
    model = score_estimation.train(dataset)
    scores = publish(
        warehouse,
        "estimated_scores",
        model,
        lambda saved_model: score_estimation.score(saved_model, dataset),
    )
    save_quality_report(warehouse, "estimated_scores", score_estimation.quality(scores))
    return scores


def customer_clusters(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    destination: str | None = None,
) -> DataFrame:
    """Assign each customer to one of five clusters by revenue, feedback volume and share of negative feedback."""
    layers = open_layers(spark, data_dir, as_of)
    warehouse = Warehouse.at(spark, destination)
    features = materialize(
        clusters.build_customer_features(
            layers.customers, layers.subscriptions, layers.feedbacks
        )
    )
    model = clusters.train(features)
    if model is None:
        return features.withColumn("cluster_id", lit(0))
    return publish(
        warehouse,
        "customer_clusters",
        model,
        lambda saved_model: clusters.score(saved_model, features),
    )


def mrr_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    destination: str | None = None,
) -> DataFrame:
    """Backtest the last six full months, returning forecast and actual MRR for each plan."""
    layers = open_layers(spark, data_dir, as_of)
    warehouse = Warehouse.at(spark, destination)
    warehouse.replace(
        "mrr_forecast",
        forecast.backtest(layers.subscriptions, closed_months(layers.as_of, 6)),
    )
    forecasts = warehouse.read("mrr_forecast")
    save_quality_report(warehouse, "mrr_forecast", forecast.quality(forecasts))
    return forecasts


def complaint_topics(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Extract themes from bugs and complaints, and report the top themes per plan and among churned customers."""
    layers = open_layers(spark, data_dir)
    warehouse = Warehouse.at(spark, destination)
    clauses = materialize(topics.split_into_clauses(layers.feedbacks, layers.customers))
    warehouse.replace("theme_cues", topics.theme_cues(clauses))
    return topics.compute_theme_shares(clauses, warehouse.read("theme_cues"))
