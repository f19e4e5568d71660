"""Reports built from the silver and gold tables. Each has one row per category or pair of categories."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, desc_nulls_last

from revlake.domain import CUSTOMER_STATUSES, PLANS
from revlake.functions.numbers import percent
from revlake.layers.gold import aggregate_by_sender
from revlake.layers.tables import CHURN_TABLE, FEEDBACK_METRICS_TABLE, MRR_TABLE, Layers
from revlake.operators.grouping import (
    sum_by_keys,
    pivot_counts,
    row_percentages,
    value_counts,
)
from revlake.operators.ranking import ranked


def _count_customers_by(layers: Layers, column: str) -> DataFrame:
    return ranked(
        value_counts(layers.customers, column, "customers"), desc("customers")
    )


def _rank_dimension_values(metrics_df: DataFrame, *metric_cols: str) -> DataFrame:
    """Rank the values within each dimension by the last column in `metric_cols`, descending."""
    selected_df = metrics_df.select("dimension", "dimension_value", *metric_cols)
    return ranked(selected_df, desc_nulls_last(metric_cols[-1]), within=["dimension"])


def _count_feedback_by_type(
    feedbacks: DataFrame, customers: DataFrame, *customer_cols: str
) -> DataFrame:
    """Count feedback from `customers`, grouped by feedback type and `customer_cols`."""
    customers = customers.select("customer_id", *customer_cols)
    counts_df = aggregate_by_sender(
        feedbacks, customers, ["type"], count("*").alias("total"), how="inner"
    )
    return sum_by_keys(counts_df.drop("customer_id"), ["type", *customer_cols])


def _select_feedback_metrics(
    layers: Layers, dimension: str, *metric_cols: str
) -> DataFrame:
    return (
        layers[FEEDBACK_METRICS_TABLE]
        .filter(col("dimension") == dimension)
        .select("dimension_value", *metric_cols)
    )


def customers_by_status(layers: Layers) -> DataFrame:
    """Count customers by status, with each status's percentage of the total."""
    counts_df = value_counts(layers.customers, "status", "customers")
    pct_of_total = percent("customers", F.sum("customers").over(Window.partitionBy()))
    return ranked(counts_df.withColumn("pct", pct_of_total), desc("customers"))


def customers_by_plan(layers: Layers) -> DataFrame:
    """Count customers by plan, ranked by descending count."""
    return _count_customers_by(layers, "plan")


def customers_by_segment(layers: Layers) -> DataFrame:
    """Count customers by segment, ranked by descending count."""
    return _count_customers_by(layers, "segment")


def mrr_ranking(layers: Layers) -> DataFrame:
    """Rank plans, segments and billing cycles by active MRR. Country is excluded as it has too many values to chart."""
    mrr_df = layers[MRR_TABLE].filter(
        col("dimension").isin("plan", "segment", "billing_cycle")
    )
    return _rank_dimension_values(mrr_df, "total_mrr", "active_mrr")


def churn_rate_ranking(layers: Layers) -> DataFrame:
    """Rank plans and segments by churn rate, descending."""
    return _rank_dimension_values(layers[CHURN_TABLE], "churn_rate_pct")


def mrr_lost_ranking(layers: Layers) -> DataFrame:
    """Rank plans and segments by average MRR lost per cancellation; those with no cancellations rank last."""
    return _rank_dimension_values(layers[CHURN_TABLE], "avg_mrr_lost")


def feedback_by_type_and_status(layers: Layers) -> DataFrame:
    """Count feedback by type and customer status, excluding feedback with no matching customer."""
    return ranked(
        _count_feedback_by_type(layers.feedbacks, layers.customers, "status"),
        asc("type"),
        asc("status"),
    )


def feedback_status_pivot(by_type_and_status: DataFrame) -> DataFrame:
    """`feedback_by_type_and_status` with a column per status."""
    return pivot_counts(
        by_type_and_status, "type", "status", CUSTOMER_STATUSES, "total"
    )


def feedback_status_share(by_type_and_status: DataFrame) -> DataFrame:
    """Return `feedback_status_pivot` as percentages of each feedback type's total."""
    return row_percentages(feedback_status_pivot(by_type_and_status), "type")


def churned_feedback_by_plan(layers: Layers) -> DataFrame:
    """Count feedback from churned customers by type and plan."""
    churned_df = layers.customers.filter(col("status") == "churned")
    return ranked(
        _count_feedback_by_type(layers.feedbacks, churned_df, "plan", "status"),
        asc("plan"),
        desc("total"),
    )


def churned_feedback_pivot(churned_by_plan: DataFrame) -> DataFrame:
    """Pivot `churned_feedback_by_plan` to one column per plan."""
    return pivot_counts(churned_by_plan, "type", "plan", sorted(PLANS), "total")


def sentiment_by_channel(layers: Layers) -> DataFrame:
    """Return positive and negative sentiment percentages by channel; the remainder is neutral or unknown."""
    return _select_feedback_metrics(layers, "channel", "positive_pct", "negative_pct")


def resolution_by_type(layers: Layers) -> DataFrame:
    """Rank feedback types by resolution rate, ascending."""
    return ranked(
        _select_feedback_metrics(layers, "type", "resolution_rate_pct"),
        asc("resolution_rate_pct"),
    )


def nps_by_channel(layers: Layers) -> DataFrame:
    """Return the average NPS score by channel, excluding channels with no scores."""
    return _select_feedback_metrics(layers, "channel", "avg_nps_score").filter(
        col("avg_nps_score").isNotNull()
    )


# Reports that read directly from the silver and gold layers.
REPORTS: dict[str, Callable[[Layers], DataFrame]] = {
    "customers_by_status": customers_by_status,
    "customers_by_plan": customers_by_plan,
    "customers_by_segment": customers_by_segment,
    "mrr_ranking": mrr_ranking,
    "churn_rate_ranking": churn_rate_ranking,
    "mrr_lost_ranking": mrr_lost_ranking,
    "feedback_by_type_and_status": feedback_by_type_and_status,
    "churned_feedback_by_plan": churned_feedback_by_plan,
    "sentiment_by_channel": sentiment_by_channel,
    "resolution_by_type": resolution_by_type,
    "nps_by_channel": nps_by_channel,
}

# Reports that only reshape another report, as (transform, upstream report name).
RESHAPED_REPORTS: dict[str, tuple[Callable[[DataFrame], DataFrame], str]] = {
    "feedback_status_pivot": (feedback_status_pivot, "feedback_by_type_and_status"),
    "feedback_status_share": (feedback_status_share, "feedback_by_type_and_status"),
    "churned_feedback_pivot": (churned_feedback_pivot, "churned_feedback_by_plan"),
}
