"""Gold layer: the wide subscription table, plus revenue, churn and feedback metrics by dimension."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from revlake.functions.business import net_promoter_score, score_aggregates
from revlake.functions.numbers import (
    split_amount,
    combine_amount_parts,
    ratio,
    round2,
    rounded_percent,
    total,
)
from revlake.operators.grouping import (
    metrics_by_dimension,
    get_available_dimensions,
    sums_except,
    totals_by_dimension,
)
from revlake.operators.joins import salted_join

CUSTOMER_ATTRIBUTES = (
    "name",
    "email",
    "segment",
    "status",
    "country",
    "customer_age_days",
    "created_at",
)

MRR_DIMENSIONS = ("plan", "segment", "billing_cycle", "country")
CHURN_DIMENSIONS = ("plan", "segment")
ITEM_DIMENSIONS = ("channel", "type")
SENDER_DIMENSIONS = ("plan", "segment")


def select_customer_attributes(customers: DataFrame) -> DataFrame:
    """Select the customer columns used in the wide table."""
    return customers.select("customer_id", *CUSTOMER_ATTRIBUTES).withColumnRenamed(
        "status", "customer_status"
    )


def build_customer_subscription(
    subscriptions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Left join subscriptions to customer attributes, which are null for unknown customers.

    `plan` comes from the subscription. Subscription columns that collide with a customer attribute are prefixed with
    'subscription_'; the two status columns become `subscription_status` and `customer_status`.
    """
    prefixed_df = subscriptions.withColumnsRenamed(
        {name: f"subscription_{name}" for name in CUSTOMER_ATTRIBUTES}
    )
    return salted_join(
        prefixed_df,
        select_customer_attributes(customers),
        ["customer_id"],
        spread_by="subscription_id",
    )


def build_mrr_by_dimension(
    wide_df: DataFrame, dimensions: Sequence[str] = MRR_DIMENSIONS
) -> DataFrame:
    """Compute total, active and average monthly recurring revenue (MRR) per dimension value."""
    parts = split_amount("total_mrr", "mrr") | split_amount(
        "active_mrr", when(col("is_active"), col("mrr"))
    )
    totals = totals_by_dimension(
        wide_df,
        dimensions,
        *(F.sum(part).alias(name) for name, part in parts.items()),
        count("*").alias("subscription_count"),
        count_if("is_active").alias("active_subscription_count"),
    )
    return totals.select("dimension", "dimension_value", *mrr_metrics())


def mrr_metrics() -> list[Column]:
    """Return MRR metrics from summed amount parts and counts, rounded to cents. The average uses the unrounded total."""
    return [
        round2(combine_amount_parts("total_mrr")).alias("total_mrr"),
        round2(combine_amount_parts("active_mrr")).alias("active_mrr"),
        col("subscription_count"),
        col("active_subscription_count"),
        round2(ratio(combine_amount_parts("total_mrr"), "subscription_count")).alias(
            "avg_mrr"
        ),
    ]


def build_churn_analysis(
    wide_df: DataFrame,
    dimensions: Sequence[str] = CHURN_DIMENSIONS,
    distinct_churned: bool = False,
) -> DataFrame:
    """Compute churn rate, cancellations and average lost MRR per dimension value.

    By default `churned_customers` counts the subscriptions of churned customers, so a customer with two counts twice
    and the rate can exceed 100%. Set `distinct_churned` to count each customer once.
    """
    is_churned = col("customer_status") == "churned"
    is_cancelled = col("subscription_status") == "cancelled"
    churned_count = (
        count_distinct(when(is_churned, col("customer_id")))
        if distinct_churned
        else count_if(is_churned)
    )
    customer_count = count_distinct("customer_id")
    return metrics_by_dimension(
        wide_df,
        dimensions,
        customer_count.alias("total_customers"),
        churned_count.alias("churned_customers"),
        rounded_percent(churned_count, customer_count).alias("churn_rate_pct"),
        count_if(is_cancelled).alias("cancelled_subscriptions"),
        round2(ratio(total("mrr", where=is_cancelled), count_if(is_cancelled))).alias(
            "avg_mrr_lost"
        ),
    )


def aggregate_by_sender(
    feedbacks: DataFrame,
    customers: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    how: str = "left",
) -> DataFrame:
    """Aggregate feedback by customer and `keys`, then join the result to `customers`.

    Pre-aggregating avoids join skew: even a customer with a third of all feedback is reduced to a few rows.
    """
    return (
        feedbacks.groupBy("customer_id", *keys)
        .agg(*aggregates)
        .join(customers, "customer_id", how)
    )


def feedback_aggregates() -> list[Column]:
    """Return the additive aggregates required by `score_metrics` and `share_metrics`."""
    return [
        count("*").alias("feedback_count"),
        *score_aggregates(),
        count_if(col("sentiment") == "positive").alias("positive"),
        count_if(col("sentiment") == "negative").alias("negative"),
        count_if("resolved").alias("resolved_count"),
    ]


def score_metrics() -> list[Column]:
    """Return the average score, promoter and detractor percentages and NPS. All are null for groups without scores."""
    return [
        round2(ratio("score_sum", "scores")).alias("avg_nps_score"),
        rounded_percent("promoters", "scores").alias("promoters_pct"),
        rounded_percent("detractors", "scores").alias("detractors_pct"),
        round2(net_promoter_score()).alias("nps_calc"),
    ]


def share_metrics() -> list[Column]:
    """Return positive, negative and resolved feedback as percentages of all feedback in the group."""
    return [
        rounded_percent("positive", "feedback_count").alias("positive_pct"),
        rounded_percent("negative", "feedback_count").alias("negative_pct"),
        rounded_percent("resolved_count", "feedback_count").alias(
            "resolution_rate_pct"
        ),
    ]


def build_feedback_metrics(
    feedbacks: DataFrame,
    customers: DataFrame,
    item_dimensions: Sequence[str] = ITEM_DIMENSIONS,
    sender_dimensions: Sequence[str] = SENDER_DIMENSIONS,
) -> DataFrame:
    """Compute score, sentiment and resolution metrics by feedback and customer dimensions.

    Scores from all channels are included. Feedback from unknown customers is grouped under null in customer dimensions.
    """
    item_dims = get_available_dimensions(feedbacks, item_dimensions)
    sender_dims = get_available_dimensions(customers, sender_dimensions)
    agg_df = aggregate_by_sender(
        feedbacks,
        customers.select("customer_id", *sender_dims),
        item_dims,
        *feedback_aggregates(),
    )
    totals = totals_by_dimension(
        agg_df,
        item_dims + sender_dims,
        *sums_except(agg_df, ["customer_id", *item_dims, *sender_dims]),
    )
    return totals.select(
        "dimension",
        "dimension_value",
        "feedback_count",
        *score_metrics(),
        *share_metrics(),
    )
