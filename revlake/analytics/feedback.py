"""Analytics on customer feedback and its relationship to subscriptions and churn."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    desc,
    explode,
    isnull,
    lit,
    sequence,
    unix_date,
    when,
)

from revlake.functions.business import (
    is_open_problem,
    is_problem,
    latest_score,
    net_promoter_score,
    score_aggregates,
)
from revlake.functions.dates import RECENT_DAYS
from revlake.functions.numbers import percent, ratio
from revlake.functions.text import is_blank, phrase
from revlake.layers.gold import aggregate_by_sender
from revlake.operators.grouping import sum_by_keys
from revlake.operators.joins import as_of_join, salted_join
from revlake.operators.ranking import top_per_group


def compute_churn_lift(customers: DataFrame, feedbacks: DataFrame) -> DataFrame:
    """Compare the churn rates of senders and non-senders for each plan and feedback type."""
    is_churned = F.col("status") == "churned"
    eligible_customers = customers.filter(
        F.col("status").isin("active", "churned")
    ).select("customer_id", "plan", "status")
    plan_totals = eligible_customers.groupBy("plan").agg(
        count("*").alias("customers"), count_if(is_churned).alias("churned")
    )
    sender_counts = (
        feedbacks.select("customer_id", "type")
        .distinct()
        .join(eligible_customers, "customer_id")
        .groupBy("plan", "type")
        .agg(count("*").alias("senders"), count_if(is_churned).alias("churned_senders"))
    )
    contingency_table = sender_counts.join(plan_totals, "plan").select(
        *sender_counts.columns,
        (F.col("customers") - F.col("senders")).alias("non_senders"),
        (F.col("churned") - F.col("churned_senders")).alias("churned_non_senders"),
    )

    # The four cells of the contingency table, as doubles because their products can overflow 64-bit integers.
    a = F.col("churned_senders").cast("double")
    c = F.col("churned_non_senders").cast("double")
    b = F.col("senders") - a
    d = F.col("non_senders") - c
    lift = ratio(ratio(a, a + b), ratio(c, c + d))
    chi_square = ratio(
        (a + b + c + d) * (a * d - b * c) ** 2, (a + b) * (c + d) * (a + c) * (b + d)
    )
    return contingency_table.withColumns({"lift": lift, "chi_square": chi_square})


def summarize_feedback_before_cancellation(
    subscriptions: DataFrame, feedbacks: DataFrame, days: int = RECENT_DAYS
) -> DataFrame:
    """For each cancelled subscription, summarize the customer's feedback in the `days` days up to its end date.

    Feedback and cancellations are unioned and aggregated to one row per customer and day, so a sliding window can
    replace a range join. This avoids many-to-many fan-out between a customer's subscriptions and feedback.
    """
    cancelled = subscriptions.filter(
        (F.col("status") == "cancelled") & F.col("end_date").isNotNull()
    )
    cancelled = cancelled.select("subscription_id", "customer_id", "end_date")
    feedback_events = feedbacks.filter(F.col("created_at").isNotNull()).select(
        "customer_id",
        F.col("created_at").alias("end_date"),
        "type",
        "resolved",
        "nps_score",
    )
    cancellation_events = cancelled.select(
        "customer_id", "end_date", lit(True).alias("is_ending")
    )
    daily_metrics = (
        feedback_events.unionByName(cancellation_events, allowMissingColumns=True)
        .groupBy("customer_id", "end_date")
        .agg(
            bool_or("is_ending").alias("is_ending"),
            count_if(isnull("is_ending")).alias("feedback_count"),
            count_if(is_problem()).alias("problems"),
            count_if(is_open_problem()).alias("open_problems"),
            *score_aggregates(),
        )
    )
    lookback_window = (
        Window.partitionBy("customer_id")
        .orderBy(unix_date("end_date"))
        .rangeBetween(1 - days, 0)
    )
    rolling_metrics = daily_metrics.select(
        "customer_id",
        "end_date",
        "is_ending",
        *(
            F.sum(col).over(lookback_window).alias(col)
            for col in ("feedback_count", "problems", "open_problems")
        ),
        ratio(
            F.sum("score_sum").over(lookback_window),
            F.sum("scores").over(lookback_window),
        ).alias("avg_nps_score"),
    )
    cancellation_metrics = rolling_metrics.filter("is_ending").drop("is_ending")
    return salted_join(
        cancelled,
        cancellation_metrics,
        ["customer_id", "end_date"],
        spread_by="subscription_id",
    )


def join_subscription_as_of(
    subscriptions: DataFrame, feedbacks: DataFrame
) -> DataFrame:
    """Join each feedback record to the customer's most recently started subscription as of `created_at`."""
    attributed = as_of_join(
        feedbacks.select("feedback_id", "customer_id", "created_at"),
        subscriptions.select(
            "customer_id", "subscription_id", "plan", "mrr", "start_date", "end_date"
        ),
        key="customer_id",
        event_id="feedback_id",
        event_day="created_at",
        state_day="start_date",
        tie_break="subscription_id",
    )
    had_ended = coalesce(
        F.col("end_date") <= F.col("created_at"),
        when(F.col("start_date").isNotNull(), False),
    )
    return attributed.withColumn("had_ended", had_ended).drop(
        "created_at", "start_date", "end_date"
    )


def resolution_gap(customers: DataFrame, feedbacks: DataFrame) -> DataFrame:
    """Compute the resolution rate by segment and feedback type, along with the segment-level and overall rates."""
    count_aggs = count("*").alias("feedback_count"), count_if("resolved").alias(
        "resolved_count"
    )
    by_sender = aggregate_by_sender(
        feedbacks, customers.select("customer_id", "segment"), ["type"], *count_aggs
    )
    group_counts = sum_by_keys(by_sender.drop("customer_id"), ["segment", "type"])

    feedback_count = F.col("feedback_count")
    resolved_count = F.col("resolved_count")
    segment_window = Window.partitionBy("segment")
    global_window = Window.partitionBy()
    total_feedback = F.sum(feedback_count).over(global_window)
    total_resolved = F.sum(resolved_count).over(global_window)
    return group_counts.withColumns(
        {
            "resolution_pct": percent(resolved_count, feedback_count),
            "segment_pct": percent(
                F.sum(resolved_count).over(segment_window),
                F.sum(feedback_count).over(segment_window),
            ),
            "overall_pct": percent(total_resolved, total_feedback),
            "below_average": resolved_count.cast("decimal(19,0)") * total_feedback
            < feedback_count.cast("decimal(19,0)") * total_resolved,
        }
    )


def nps_coverage(customers: DataFrame, feedbacks: DataFrame, as_of: date) -> DataFrame:
    """Compute each segment's share of customers who ever gave a score, and the NPS from their latest scores."""
    responses = feedbacks.filter(
        F.col("nps_score").isNotNull() & (F.col("created_at") <= lit(as_of))
    )
    latest_scores = responses.groupBy("customer_id").agg(
        latest_score().alias("nps_score")
    )
    segment_totals = (
        customers.join(latest_scores, "customer_id", "left")
        .groupBy("segment")
        .agg(count("*").alias("customers"), *score_aggregates())
    )
    return segment_totals.select(
        "segment",
        "customers",
        F.col("scores").alias("respondents"),
        percent("scores", "customers").alias("coverage_pct"),
        "promoters",
        "detractors",
        net_promoter_score().alias("nps"),
    )


def compute_nps_trend(
    customers: DataFrame,
    feedbacks: DataFrame,
    start_date: date,
    end_date: date,
    days: int = RECENT_DAYS,
) -> DataFrame:
    """Compute the mean score and Net Promoter Score over the trailing `days` days, per plan and calendar day."""
    in_date_range = F.col("created_at").between(
        date_sub(lit(start_date), days - 1), lit(end_date)
    )
    responses = feedbacks.filter(F.col("nps_score").isNotNull() & in_date_range)
    customer_plans = customers.select("customer_id", "plan")
    by_sender = aggregate_by_sender(
        responses, customer_plans, ["created_at"], *score_aggregates(), how="inner"
    )
    daily_metrics = sum_by_keys(by_sender.drop("customer_id"), ["plan", "created_at"])

    exploded = daily_metrics.withColumn(
        "calendar_day",
        explode(sequence("created_at", date_add("created_at", days - 1))),
    )
    report_rows = exploded.filter(
        F.col("calendar_day").between(lit(start_date), lit(end_date))
    ).drop("created_at")
    return sum_by_keys(report_rows, ["plan", "calendar_day"]).select(
        "plan",
        "calendar_day",
        "scores",
        ratio("score_sum", "scores").alias("avg_nps_score"),
        net_promoter_score().alias("nps"),
    )


def recurring_complaints(
    customers: DataFrame, feedbacks: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` complaint messages per plan by distinct customer count, ignoring case and spacing."""
    complaints = feedbacks.filter((F.col("type") == "complaint") & ~is_blank("message"))
    customer_plans = customers.select("customer_id", "plan")
    complaints_with_plan = salted_join(
        complaints, customer_plans, ["customer_id"], "inner", spread_by="feedback_id"
    )
    phrase_counts = complaints_with_plan.groupBy(
        "plan", phrase("message").alias("phrase")
    ).agg(
        count_distinct("customer_id").alias("customers"), count("*").alias("mentions")
    )
    top_phrases = top_per_group(
        phrase_counts, ["plan"], [desc("customers"), desc("mentions"), "phrase"], top_n
    )
    return top_phrases.select("plan", "position", "phrase", "customers", "mentions")
