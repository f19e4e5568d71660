"""Subscription lifecycle analytics: trials, service periods, plan transitions and churn."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    get,
    isnull,
    lag,
    least,
    lit,
    posexplode,
    product,
    struct,
    when,
)

from revlake.functions.business import has_paid_service, is_paid, is_problem
from revlake.functions.dates import month_of
from revlake.functions.numbers import sum_counts, coalesce_zero, percent, ratio, total
from revlake.operators.grouping import sum_by_keys
from revlake.operators.sequences import consecutive_pairs, label_islands
from revlake.session import materialize

LAPSED = "LAPSED"

_DAYS_PER_MONTH = 365.25 / 12


def build_service_periods(subscriptions: DataFrame) -> DataFrame:
    """Merge each customer's subscriptions into continuous service periods, with the gap in days before each."""
    end = col("end_date")
    latest_end = when(~bool_or(end.isNull()), F.max(end))
    intervals = (
        subscriptions.filter(has_paid_service())
        .groupBy("customer_id", "start_date")
        .agg(latest_end.alias("end_date"), count("*").alias("subscriptions"))
    )
    periods = (
        label_islands(
            intervals, "customer_id", "start_date", "end_date", max_gap_days=0
        )
        .groupBy("customer_id", col("island_start").alias("spell_start"))
        .agg(
            latest_end.alias("spell_end"), F.sum("subscriptions").alias("subscriptions")
        )
    )
    previous_end = lag("spell_end").over(
        Window.partitionBy("customer_id").orderBy("spell_start")
    )
    return periods.withColumn(
        "gap_days", datediff("spell_start", previous_end).cast("long")
    )


def plan_transitions(subscriptions: DataFrame) -> DataFrame:
    """Count plan transitions between each customer's consecutive paid subscriptions, with MRR before and after."""
    paid_subscriptions = subscriptions.filter(is_paid() & col("start_date").isNotNull())
    pairs = consecutive_pairs(
        paid_subscriptions.select(
            "customer_id", "start_date", "subscription_id", "plan", "mrr"
        ),
        "customer_id",
        ["start_date", asc_nulls_last("subscription_id")],
        struct("plan", "mrr"),
    )
    return pairs.groupBy(
        col("earlier.plan").alias("from_plan"), col("later.plan").alias("to_plan")
    ).agg(
        count("*").alias("transitions"),
        count_distinct("customer_id").alias("customers"),
        total("earlier.mrr").alias("mrr_before"),
        total("later.mrr").alias("mrr_after"),
    )


def survival(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Compute the Kaplan-Meier survival curve per plan. Subscriptions still in service on `as_of` are right-censored."""
    as_of_date = lit(as_of)
    duration = datediff(least("end_date", as_of_date), "start_date").cast("long")
    duration_counts = (
        subscriptions.filter(has_paid_service() & (col("start_date") <= as_of_date))
        .groupBy("plan", duration.alias("duration_days"))
        .agg(
            count("*").alias("subscriptions"),
            count_if(col("end_date") <= as_of_date).alias("ended"),
        )
    )
    plan_window = Window.partitionBy("plan")
    at_risk = F.sum("subscriptions").over(plan_window.orderBy(desc("duration_days")))
    event_table = duration_counts.select(
        "plan", "duration_days", at_risk.alias("at_risk"), "ended"
    ).filter(col("ended") > 0)
    survival_prob = product(1 - ratio("ended", "at_risk")).over(
        plan_window.orderBy("duration_days")
    )
    return event_table.withColumn("survival", survival_prob)


def lifetime_value(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Estimate subscription lifetime value by plan and billing cycle, assuming a constant churn rate.

    Expected lifetime is total service time to date divided by the number of ended subscriptions, so ongoing
    subscriptions also contribute.
    """
    as_of_date = lit(as_of)
    service_days = datediff(least("end_date", as_of_date), "start_date")
    service_months = F.sum(service_days) / _DAYS_PER_MONTH
    ended_count = count_if(col("end_date") <= as_of_date)
    earned_revenue = total(col("mrr") * service_days) / _DAYS_PER_MONTH
    return (
        subscriptions.filter(has_paid_service() & (col("start_date") <= as_of_date))
        .groupBy("plan", "billing_cycle")
        .agg(
            count("*").alias("subscriptions"),
            ended_count.alias("ended"),
            earned_revenue.alias("earned_revenue"),
            ratio(service_months, ended_count).alias("expected_months"),
            ratio(earned_revenue, ended_count).alias("lifetime_value"),
        )
    )


def trial_conversion(
    subscriptions: DataFrame, feedbacks: DataFrame, as_of: date
) -> DataFrame:
    """Compute conversion rates for customers' first completed trials.

    Results are grouped by plan and by whether the customer reported a problem during the trial.
    """
    start = col("start_date")
    end = col("end_date")
    as_of_date = lit(as_of)
    is_finished_trial = (col("status") == "trial") & (start < end) & (end <= as_of_date)
    trial = struct(start, isnull("subscription_id"), "subscription_id", end, "plan")
    customer_summary = subscriptions.groupBy("customer_id").agg(
        F.min(when(is_finished_trial, trial)).alias("trial"),
        F.max(when(is_paid() & (start <= as_of_date), start)).alias("last_paid_start"),
    )
    first_trials = customer_summary.filter(col("trial").isNotNull()).select(
        "customer_id",
        "trial.plan",
        "trial.start_date",
        "trial.end_date",
        (col("last_paid_start") >= col("trial.start_date")).alias("converted"),
    )

    problem_dates = (
        feedbacks.filter(is_problem()).select("customer_id", "created_at").distinct()
    )
    in_trial = (col("created_at") >= start) & (col("created_at") < end)
    return (
        first_trials.join(problem_dates, "customer_id", "left")
        .groupBy("customer_id", "plan", "converted")
        .agg((count_if(in_trial) > 0).alias("had_problem"))
        .groupBy("plan", "had_problem")
        .agg(count("*").alias("trials"), count_if("converted").alias("converted"))
        .withColumn("conversion_pct", percent("converted", "trials"))
    )


def count_plan_transitions(subscriptions: DataFrame, months: range) -> DataFrame:
    """Count `customers` by `month`, month-end `state` and `next_state`, which is null for the last month.

    A customer's state is the plan of their highest-MRR subscription in service, or 'LAPSED' if none remains. All
    month-end states are computed in a single aggregation, with one column per month.
    """
    periods = subscriptions.filter(has_paid_service()).select(
        "customer_id",
        month_of("start_date").alias("first"),
        coalesce(month_of("end_date"), lit(months.stop)).alias("stop"),
        struct(-col("mrr"), "plan").alias("claim"),
    )
    highest_mrr_plans = [
        F.min(when((col("first") <= month) & (col("stop") > month), col("claim")))[
            "plan"
        ]
        for month in months
    ]
    states = [coalesce(plan, lit(LAPSED)) for plan in highest_mrr_plans]
    state_histories = periods.groupBy("customer_id").agg(
        F.min("first").alias("first"), array(*states).alias("path")
    )
    transitions = state_histories.select(
        "first", "path", posexplode("path").alias("place", "state")
    ).select(
        "first",
        (col("place") + months.start).alias("month"),
        "state",
        get("path", col("place") + 1).alias("next_state"),
    )
    valid_transitions = transitions.filter(col("month") >= col("first"))
    return valid_transitions.groupBy("month", "state", "next_state").agg(
        count("*").alias("customers")
    )


def project_plan_mix(
    subscriptions: DataFrame, months: range, horizon: int = 12
) -> DataFrame:
    """Project customer counts per state over `horizon` months, using a Markov chain fitted on `months`."""
    transition_counts = materialize(
        sum_by_keys(
            count_plan_transitions(subscriptions, months).drop("month"),
            ["state", "next_state"],
        )
    )
    is_last_month = col("next_state").isNull()
    current_mix = transition_counts.groupBy(lit(0).alias("months_ahead"), "state").agg(
        sum_counts("customers", where=is_last_month)
        .cast("double")
        .alias("expected_customers")
    )

    outgoing_count = F.sum(when(~is_last_month, col("customers"))).over(
        Window.partitionBy("state")
    )
    fallback_self_loop_prob = outgoing_count.isNull().cast("double")
    transition_probs = transition_counts.select(
        "state",
        coalesce("next_state", "state").alias("next_state"),
        when(is_last_month, fallback_self_loop_prob)
        .otherwise(coalesce_zero(ratio("customers", outgoing_count)))
        .alias("chance"),
    )
    # Add zero-probability self-loops so that states with no incoming transitions still get a row.
    self_loops = current_mix.select(
        "state", col("state").alias("next_state"), lit(0.0).alias("chance")
    )
    current_mix = materialize(current_mix)
    transition_probs = materialize(transition_probs.unionByName(self_loops))

    projection = current_mix
    for _ in range(horizon):
        future_mix = (
            projection.join(transition_probs, "state")
            .groupBy(
                (col("months_ahead") + 1).alias("months_ahead"),
                col("next_state").alias("state"),
            )
            .agg(
                F.sum(col("expected_customers") * col("chance")).alias(
                    "expected_customers"
                )
            )
        )
        projection = current_mix.unionByName(future_mix)
    return projection
