"""Named query entry points for the analytics modules.

`data_dir` is either a refreshed warehouse, in which case its reporting date is used, or a directory of raw extracts.
Historical queries cover the `HISTORY_MONTHS` full months before the reporting date.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from revlake.analytics import accounts, estimates, feedback, lifecycle, revenue
from revlake.domain import FEEDBACKS
from revlake.functions.dates import closed_months, shift_months
from revlake.layers import gold
from revlake.layers.tables import WIDE_TABLE, open_layers
from revlake.session import run_concurrently
from revlake.sources.extracts import read_raw
from revlake.sources.warehouse import Warehouse

HISTORY_MONTHS = 36


def churn_by_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn by plan and segment, counting distinct churned customers so the rate never exceeds 100%."""
    churn = gold.build_churn_analysis(
        open_layers(spark, data_dir)[WIDE_TABLE], distinct_churned=True
    )
    return churn.drop("cancelled_subscriptions", "avg_mrr_lost")


def mrr_cube(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Aggregate MRR and customer counts at every drill-down level of plan, segment, billing cycle and country."""
    return revenue.mrr_cube(open_layers(spark, data_dir, as_of)[WIDE_TABLE])


def monthly_mrr(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Reconstruct historical month-end MRR per plan from subscription start and end dates."""
    layers = open_layers(spark, data_dir, as_of)
    return revenue.monthly_mrr(
        layers.subscriptions, closed_months(layers.as_of, HISTORY_MONTHS)
    )


def mrr_movements(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Break down monthly MRR changes into new, reactivation, expansion, contraction and churn."""
    layers = open_layers(spark, data_dir, as_of)
    return revenue.mrr_movements(
        layers.subscriptions, closed_months(layers.as_of, HISTORY_MONTHS)
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compute customer and revenue retention by month for each monthly acquisition cohort."""
    layers = open_layers(spark, data_dir, as_of)
    return revenue.cohort_retention(
        layers.subscriptions, closed_months(layers.as_of, HISTORY_MONTHS)
    )


def revenue_retention(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compute twelve-month net and gross revenue retention at each past month end."""
    layers = open_layers(spark, data_dir, as_of)
    return revenue.revenue_retention(
        layers.subscriptions, closed_months(layers.as_of, HISTORY_MONTHS - 12)
    )


def revenue_concentration(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Rank all paying customers by descending revenue, with the cumulative revenue share."""
    return revenue.revenue_concentration(
        open_layers(spark, data_dir, as_of).subscriptions
    )


def customer_service_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's continuous service periods. A one-day gap ends a period; a plan change does not."""
    return lifecycle.build_service_periods(open_layers(spark, data_dir).subscriptions)


def plan_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plan transitions between consecutive subscriptions: upgrades, downgrades and renewals."""
    return lifecycle.plan_transitions(open_layers(spark, data_dir).subscriptions)


def subscription_survival(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Estimate subscription survival probability by plan and duration in days."""
    layers = open_layers(spark, data_dir, as_of)
    return lifecycle.survival(layers.subscriptions, layers.as_of)


def lifetime_value(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Estimate subscription lifetime and lifetime value by plan and billing cycle."""
    layers = open_layers(spark, data_dir, as_of)
    return lifecycle.lifetime_value(layers.subscriptions, layers.as_of)


def trial_conversion(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compare trial-to-paid conversion rates for trials with and without a bug report or complaint."""
    layers = open_layers(spark, data_dir, as_of)
    return lifecycle.trial_conversion(
        layers.subscriptions, layers.feedbacks, layers.as_of
    )


def plan_mix_projection(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Project the plan mix of existing customers for each of the next twelve months, based on the last twelve."""
    layers = open_layers(spark, data_dir, as_of)
    return lifecycle.project_plan_mix(
        layers.subscriptions, closed_months(layers.as_of, 13)
    )


def customer_overview(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return one row per customer with account details, revenue and feedback metrics."""
    layers = open_layers(spark, data_dir, as_of)
    return accounts.build_customer_overview(
        layers.customers, layers.subscriptions, layers.feedbacks
    )


def customer_health_score(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Score each customer from 0 to 100 on recent problems, sentiment, latest NPS and positive feedback recency."""
    layers = open_layers(spark, data_dir, as_of)
    return accounts.compute_health_scores(
        layers.customers, layers.feedbacks, layers.as_of
    )


def upcoming_renewals(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return annual subscriptions that renew in the next 90 days, with customer health scores."""
    layers = open_layers(spark, data_dir, as_of)
    health_scores = accounts.compute_health_scores(
        layers.customers, layers.feedbacks, layers.as_of
    )
    return accounts.find_upcoming_renewals(
        layers.subscriptions, health_scores, layers.as_of
    )


def mrr_at_risk(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compute active MRR from customers with a recent unresolved problem."""
    layers = open_layers(spark, data_dir, as_of)
    return accounts.mrr_at_risk(
        layers.customers, layers.subscriptions, layers.feedbacks, layers.as_of
    )


def trials_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """List trial customers with a bug report or complaint, for onboarding outreach."""
    layers = open_layers(spark, data_dir)
    return accounts.trials_at_risk(layers.customers, layers.feedbacks)


def bug_priority_queue(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Prioritize bug fixes by listing each segment's twenty highest-MRR customers with an unresolved bug."""
    layers = open_layers(spark, data_dir, as_of)
    return accounts.build_bug_queue(
        layers.customers, layers.subscriptions, layers.feedbacks
    )


def duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each account to its company. A company is churned only if all of its accounts are."""
    return accounts.companies(open_layers(spark, data_dir).customers)


def feedback_churn_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between each feedback type and churn, as lift and a chi-square statistic per plan."""
    layers = open_layers(spark, data_dir)
    return feedback.compute_churn_lift(layers.customers, layers.feedbacks)


def feedback_before_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer feedback in the 90 days up to each cancelled subscription's end date."""
    layers = open_layers(spark, data_dir)
    return feedback.summarize_feedback_before_cancellation(
        layers.subscriptions, layers.feedbacks
    )


def feedback_plan_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each feedback record to the customer's plan at submission time, which may differ from their current plan."""
    layers = open_layers(spark, data_dir)
    subscriptions = layers.subscriptions.select(
        "customer_id", "subscription_id", "plan", "mrr", "start_date", "end_date"
    )
    feedbacks = layers.feedbacks.select("feedback_id", "customer_id", "created_at")
    return feedback.join_subscription_as_of(
        *run_concurrently(spark, layers.rereadable, [subscriptions, feedbacks])
    )


def resolution_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute resolution rates by segment and feedback type, flagging those below the overall rate."""
    layers = open_layers(spark, data_dir)
    return feedback.resolution_gap(layers.customers, layers.feedbacks)


def nps_coverage(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compute response coverage and Net Promoter Score per segment, using each customer's latest score."""
    layers = open_layers(spark, data_dir, as_of)
    return feedback.nps_coverage(layers.customers, layers.feedbacks, layers.as_of)


def nps_rolling_trend(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compute each plan's trailing 90-day Net Promoter Score for every day up to the reporting date."""
    layers = open_layers(spark, data_dir, as_of)
    start_date = shift_months(layers.as_of.replace(day=1), -HISTORY_MONTHS)
    return feedback.compute_nps_trend(
        layers.customers, layers.feedbacks, start_date, layers.as_of
    )


def recurring_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten complaint messages per plan by distinct customer count."""
    layers = open_layers(spark, data_dir)
    return feedback.recurring_complaints(layers.customers, layers.feedbacks)


def approx_churn_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate churn by plan and segment from sketches, for dashboards where exact distinct counts are too slow."""
    return estimates.estimate_churn(open_layers(spark, data_dir)[WIDE_TABLE])


def approx_mrr_quantiles(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Estimate quartiles and the 95th percentile of active MRR by plan, segment, billing cycle and country."""
    return estimates.estimate_mrr_quantiles(
        open_layers(spark, data_dir, as_of)[WIDE_TABLE]
    )


def approx_feedback_reach(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write monthly sender sketches per channel and use them to estimate reach by month, quarter and year."""
    warehouse = Warehouse.at(spark, destination)
    warehouse.replace(
        "monthly_reach",
        estimates.build_monthly_reach_sketches(open_layers(spark, data_dir).feedbacks),
    )
    return estimates.estimate_reach_by_period(warehouse.read("monthly_reach"))


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which customers account for at least 0.5% of raw feedback records."""
    return estimates.find_frequent_senders(read_raw(spark, data_dir, FEEDBACKS))
