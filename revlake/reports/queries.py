"""Named report queries. `data_dir` is a refreshed warehouse or a directory of raw extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from revlake.layers.tables import open_layers
from revlake.reports import charts


def customers_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by status, with each status's percentage of the total."""
    return charts.customers_by_status(open_layers(spark, data_dir))


def customers_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by plan, ranked by descending count."""
    return charts.customers_by_plan(open_layers(spark, data_dir))


def customers_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by segment, ranked by descending count."""
    return charts.customers_by_segment(open_layers(spark, data_dir))


def mrr_ranking(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return active and total MRR for plans, segments and billing cycles, ranked by active MRR."""
    return charts.mrr_ranking(open_layers(spark, data_dir, as_of))


def churn_rate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank plans and segments by churn rate, descending."""
    return charts.churn_rate_ranking(open_layers(spark, data_dir))


def mrr_lost_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank plans and segments by average MRR lost per cancellation."""
    return charts.mrr_lost_ranking(open_layers(spark, data_dir))


def feedback_by_type_and_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feedback from known customers by type and current customer status."""
    return charts.feedback_by_type_and_status(open_layers(spark, data_dir))


def feedback_status_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feedback by type, pivoted to one column per customer status."""
    return charts.feedback_status_pivot(feedback_by_type_and_status(spark, data_dir))


def feedback_status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feedback type's percentage breakdown by customer status."""
    return charts.feedback_status_share(feedback_by_type_and_status(spark, data_dir))


def churned_feedback_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feedback from churned customers by plan and type, with each plan's most frequent type first."""
    return charts.churned_feedback_by_plan(open_layers(spark, data_dir))


def churned_feedback_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feedback from churned customers by type, pivoted to one column per plan."""
    return charts.churned_feedback_pivot(churned_feedback_by_plan(spark, data_dir))


def sentiment_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positive and negative sentiment percentages by channel."""
    return charts.sentiment_by_channel(open_layers(spark, data_dir))


def resolution_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank feedback types by resolution rate, ascending."""
    return charts.resolution_by_type(open_layers(spark, data_dir))


def nps_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average NPS score by channel, excluding channels with no scores."""
    return charts.nps_by_channel(open_layers(spark, data_dir))
