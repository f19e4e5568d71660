"""Customer account analytics: overviews, health scores, at-risk accounts and entity resolution.

Subscriptions and feedback are pre-aggregated to a few rows per customer before joining. This spreads skewed customer
keys across many tasks and avoids many-to-many fan-out between the two tables.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bool_and,
    coalesce,
    count,
    count_if,
    datediff,
    desc,
    lit,
    struct,
    when,
    year,
)

from revlake.analytics.revenue import compute_active_mrr
from revlake.functions.business import (
    MAX_SCORE,
    has_not_ended,
    is_open_problem,
    is_problem,
    latest_score,
    is_in_service_on,
)
from revlake.functions.dates import RECENT_DAYS, age_in_days, is_recent
from revlake.functions.numbers import coalesce_zero, percent, total
from revlake.functions.text import normalize_text
from revlake.operators.components import connected_components
from revlake.operators.joins import salted_join
from revlake.operators.ranking import top_per_group
from revlake.session import materialize

# Default score for customers with no NPS response: neither a promoter nor a detractor.
MIN_PASSIVE_SCORE = 7


def build_customer_overview(
    customers: DataFrame, subscriptions: DataFrame, feedbacks: DataFrame
) -> DataFrame:
    """Return one row of revenue and feedback metrics per customer, including customers who have neither."""
    subscription_metrics = subscriptions.groupBy("customer_id").agg(
        count("*").alias("subscription_count"),
        total("mrr", where="is_active").alias("active_mrr"),
        F.min("start_date").alias("first_start_date"),
    )
    feedback_metrics = feedbacks.groupBy("customer_id").agg(
        count("*").alias("feedback_count"),
        count_if(is_open_problem()).alias("open_problems"),
        avg("nps_score").alias("avg_nps_score"),
        F.max("created_at").alias("last_feedback_date"),
    )
    return (
        customers.select("customer_id", "plan", "segment", "status")
        .join(subscription_metrics, "customer_id", "left")
        .join(feedback_metrics, "customer_id", "left")
        .fillna(
            0, ["subscription_count", "active_mrr", "feedback_count", "open_problems"]
        )
    )


def health_score_expr() -> Column:
    """Return a 0-100 score: the weighted sum of four signals, each scaled monotonically from 0 (worst) to 1 (best).

    Two recent problems halve the problem signal, and 90 days without positive feedback halve the recency signal.
    """
    sentiment = F.col("recent_net_sentiment")
    problem_signal = 2 / (2 + F.col("recent_problems"))
    sentiment_signal = (1 + sentiment / (2 + F.abs(sentiment))) / 2
    nps_signal = coalesce("latest_nps", lit(MIN_PASSIVE_SCORE)) / MAX_SCORE
    recency_signal = coalesce_zero(
        RECENT_DAYS / (RECENT_DAYS + F.col("days_since_positive"))
    )
    return (
        30 * problem_signal
        + 25 * sentiment_signal
        + 30 * nps_signal
        + 15 * recency_signal
    )


def compute_health_scores(
    customers: DataFrame, feedbacks: DataFrame, as_of: date
) -> DataFrame:
    """Compute each customer's `health_score` on `as_of`, along with its four input signals."""
    in_recent_window = is_recent("created_at", as_of)
    is_positive = F.col("sentiment") == "positive"
    is_negative = F.col("sentiment") == "negative"
    signals = (
        feedbacks.filter(F.col("created_at") <= lit(as_of))
        .groupBy("customer_id")
        .agg(
            count_if(in_recent_window & is_problem()).alias("recent_problems"),
            (
                count_if(in_recent_window & is_positive)
                - count_if(in_recent_window & is_negative)
            ).alias("recent_net_sentiment"),
            latest_score().alias("latest_nps"),
            age_in_days(F.max(when(is_positive, F.col("created_at"))), as_of).alias(
                "days_since_positive"
            ),
        )
    )
    return (
        customers.select("customer_id")
        .join(signals, "customer_id", "left")
        .fillna(0, ["recent_problems", "recent_net_sentiment"])
        .withColumn("health_score", health_score_expr())
    )


def find_upcoming_renewals(
    subscriptions: DataFrame,
    health_scores: DataFrame,
    as_of: date,
    days: int = RECENT_DAYS,
) -> DataFrame:
    """Return annual subscriptions that renew within `days` days, with the `health_score` of known customers."""
    month_offset = (as_of.year - year("start_date")) * 12
    anniversary = add_months("start_date", month_offset)
    as_of_date = lit(as_of)
    renewal_date = when(anniversary > as_of_date, anniversary).otherwise(
        add_months("start_date", month_offset + 12)
    )
    is_due = (datediff(renewal_date, as_of_date) <= days) & has_not_ended(renewal_date)
    annual_due = subscriptions.filter(
        F.col("is_active")
        & (F.col("billing_cycle") == "annual")
        & is_in_service_on(as_of)
        & is_due
    )
    renewals = annual_due.select(
        "subscription_id",
        "customer_id",
        "plan",
        "mrr",
        renewal_date.alias("renewal_date"),
    )
    return salted_join(
        renewals,
        health_scores.select("customer_id", "health_score"),
        ["customer_id"],
        spread_by="subscription_id",
    )


def mrr_at_risk(
    customers: DataFrame, subscriptions: DataFrame, feedbacks: DataFrame, as_of: date
) -> DataFrame:
    """Compute the share of active MRR from customers with a recent unresolved problem, by plan and segment."""
    at_risk_ids = (
        feedbacks.filter(is_open_problem() & is_recent("created_at", as_of))
        .select("customer_id")
        .distinct()
    )
    return (
        compute_active_mrr(subscriptions, "plan")
        .join(customers.select("customer_id", "segment"), "customer_id", "left")
        .join(at_risk_ids.withColumn("at_risk", lit(True)), "customer_id", "left")
        .groupBy("plan", "segment")
        .agg(
            total("active_mrr").alias("active_mrr"),
            total("active_mrr", where="at_risk").alias("at_risk_mrr"),
            count_if("at_risk").alias("at_risk_customers"),
        )
        .withColumn("at_risk_pct", percent("at_risk_mrr", "active_mrr"))
    )


def trials_at_risk(customers: DataFrame, feedbacks: DataFrame) -> DataFrame:
    """Return trial customers who reported a problem, with their latest problem message."""
    problem_summary = (
        feedbacks.filter(is_problem())
        .groupBy("customer_id")
        .agg(
            count("*").alias("problems"),
            count_if(is_open_problem()).alias("open_problems"),
            F.max(struct("created_at", "feedback_id", "message")).alias("last"),
        )
    )
    return (
        customers.filter(F.col("status") == "trial")
        .select("customer_id", "name", "email", "plan")
        .join(problem_summary, "customer_id")
        .withColumns(
            {
                "last_problem_date": F.col("last.created_at"),
                "last_message": F.col("last.message"),
            }
        )
        .drop("last")
    )


def build_bug_queue(
    customers: DataFrame,
    subscriptions: DataFrame,
    feedbacks: DataFrame,
    top_n: int = 20,
) -> DataFrame:
    """Return the `top_n` paying customers with unresolved bugs in each segment, ranked by active MRR."""
    open_bugs = (
        feedbacks.filter((F.col("type") == "bug") & ~F.col("resolved"))
        .groupBy("customer_id")
        .agg(
            count("*").alias("open_bugs"), F.min("created_at").alias("oldest_bug_date")
        )
    )
    paying_customers = compute_active_mrr(subscriptions).filter(F.col("active_mrr") > 0)
    candidates = open_bugs.join(paying_customers, "customer_id").join(
        customers, "customer_id"
    )
    queue = top_per_group(
        candidates,
        ["segment"],
        [desc("active_mrr"), desc("open_bugs"), "customer_id"],
        top_n,
    )
    return queue.select(
        "segment",
        "position",
        "customer_id",
        "active_mrr",
        "open_bugs",
        "oldest_bug_date",
    )


def companies(customers: DataFrame) -> DataFrame:
    """Group accounts into companies by transitively matching on name or email.

    Each account is linked only to the minimum customer ID with the same value, so an email shared by n accounts
    produces n edges rather than n squared. Only accounts with a match enter the connected components computation.
    """
    match_cols = ("name", "email")
    accounts = materialize(
        customers.select(
            "customer_id",
            "status",
            *(normalize_text(col).alias(col) for col in match_cols)
        )
    )
    match_keys = accounts.unpivot(
        "customer_id", list(match_cols), "trait", "value"
    ).filter(F.col("value") != "")
    key_stats = match_keys.groupBy("trait", "value").agg(
        F.min("customer_id").alias("lowest"), count("*").alias("holders")
    )
    edges = salted_join(
        match_keys,
        key_stats.filter(F.col("holders") > 1),
        ["trait", "value"],
        "inner",
        spread_by="customer_id",
    )
    components = connected_components(
        edges.select("customer_id", "lowest")
    ).withColumnRenamed("node", "customer_id")

    members = accounts.join(components, "customer_id", "left").select(
        "customer_id", coalesce("root", "customer_id").alias("company_id"), "status"
    )
    company_stats = members.groupBy("company_id").agg(
        count("*").alias("accounts"),
        bool_and(F.col("status") == "churned").alias("company_churned"),
    )
    return salted_join(
        members.drop("status"), company_stats, ["company_id"], spread_by="customer_id"
    )
