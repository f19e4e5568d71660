"""Predict six-month churn for paying customers with logistic regression on their billing and feedback history."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_repeat,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    lit,
    log1p,
    when,
)

from revlake.functions.business import (
    DETRACTOR_UP_TO,
    PROMOTER_FROM,
    has_paid_service,
    is_open_problem,
    is_valid_nps_score,
    is_in_service_on,
)
from revlake.functions.dates import age_in_days, is_recent, shift_months
from revlake.functions.numbers import coalesce_zero, ratio, total
from revlake.operators.grouping import pad_groups
from revlake.session import materialize

HORIZON_MONTHS = 6

# Training examples are customer snapshots taken this many months before the cutoff.
_SNAPSHOT_MONTHS = (6, 12)


def select_model_inputs(
    customers: DataFrame, subscriptions: DataFrame, feedbacks: DataFrame
) -> list[DataFrame]:
    """Select the silver columns the model may use. A customer's current status and plan would leak the label."""
    return [
        customers.select("customer_id"),
        subscriptions.select(
            "customer_id",
            "plan",
            "status",
            "mrr",
            "start_date",
            "end_date",
            "billing_cycle",
        ),
        feedbacks.select(
            "customer_id", "type", "sentiment", "created_at", "nps_score", "resolved"
        ),
    ]


def get_subscriptions_as_of(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Return a point-in-time view of paid subscriptions: drop those starting after `as_of` and null later end dates."""
    started = subscriptions.filter(
        has_paid_service() & (col("start_date") <= lit(as_of))
    )
    return started.withColumns(
        {
            "status": lit("active"),
            "end_date": when(col("end_date") <= lit(as_of), col("end_date")),
        }
    )


def _billing_features(as_of: Column) -> dict[str, Column]:
    is_active = is_in_service_on(as_of)
    has_started = col("start_date") <= as_of
    age_days = when(has_started, age_in_days("start_date", as_of))
    return {
        "mrr": log1p(total("mrr", where=is_active)),
        "tenure": log1p(F.max(age_days) / 30),
        "since_last_start": log1p(F.min(age_days) / 30),
        "has_several": count_if(is_active) > 1,
        "has_ended_one": bool_or(col("end_date") <= as_of),
        "is_annual": bool_or(is_active & (col("billing_cycle") == "annual")),
        "is_starter": bool_or(is_active & (col("plan") == "starter")),
        "is_enterprise": bool_or(is_active & (col("plan") == "enterprise")),
    }


def _feedback_features(as_of: Column) -> dict[str, Column]:
    """Build feedback aggregates. Rates are smoothed with two neutral pseudo-counts to limit one message's influence."""
    signals = {
        "complaints": col("type") == "complaint",
        "open_problems": is_open_problem(),
        "negative": col("sentiment") == "negative",
        "positive": col("sentiment") == "positive",
        "detracting": is_valid_nps_score() & (col("nps_score") <= DETRACTOR_UP_TO),
        "promoting": is_valid_nps_score() & (col("nps_score") >= PROMOTER_FROM),
    }
    recent = is_recent("created_at", as_of)
    return {
        name: count_if(signal) / (count("*") + 2) for name, signal in signals.items()
    } | {
        "items": log1p(count("*")),
        "recent_items": log1p(count_if(recent)),
        "recent_negative": log1p(count_if(recent & signals["negative"])),
    }


def examples(
    customers: DataFrame,
    subscriptions: DataFrame,
    feedbacks: DataFrame,
    snapshot_dates: Sequence[date],
) -> DataFrame:
    """Return point-in-time `features` and a `churned` label for each known customer paying on each snapshot date."""
    snapshot_date = col("day")
    exploded_dates = explode(lit(list(snapshot_dates)))
    billing_aggs = _billing_features(snapshot_date)
    feedback_aggs = _feedback_features(snapshot_date)

    def is_paying_on(as_of: Column) -> Column:
        return bool_or(is_in_service_on(as_of) & (col("mrr") > 0))

    def aggregate_snapshots(df: DataFrame, aggs: dict[str, Column]) -> DataFrame:
        return df.groupBy("customer_id", snapshot_date).agg(
            *(expr.alias(name) for name, expr in aggs.items())
        )

    label_aggs = {
        "pays": is_paying_on(snapshot_date),
        "churned": ~is_paying_on(add_months(snapshot_date, HORIZON_MONTHS)),
    }
    billing_stats = aggregate_snapshots(
        subscriptions.filter(has_paid_service()).withColumn("day", exploded_dates),
        label_aggs | billing_aggs,
    )
    feedback_stats = aggregate_snapshots(
        feedbacks.withColumn("day", exploded_dates).filter(
            col("created_at") <= snapshot_date
        ),
        feedback_aggs,
    )
    features = array(
        *(
            coalesce_zero(col(name).cast("double"))
            for name in billing_aggs | feedback_aggs
        )
    )
    return (
        billing_stats.filter("pays")
        .join(feedback_stats, ["customer_id", "day"], "left")
        .join(customers, "customer_id", "left_semi")
        .select("customer_id", "churned", features.alias("features"))
    )


def train(
    customers: DataFrame, subscriptions: DataFrame, feedbacks: DataFrame, cutoff: date
) -> PipelineModel:
    """Fit on historical snapshots whose labels were known by `cutoff`. No later data is used.

    One all-zero example is added per class so that fitting succeeds even if the history contains no churn.
    """
    snapshot_dates = [shift_months(cutoff, -months) for months in _SNAPSHOT_MONTHS]
    history = examples(
        customers,
        get_subscriptions_as_of(subscriptions, cutoff),
        feedbacks,
        snapshot_dates,
    )
    num_features = len(_billing_features(col("day")) | _feedback_features(col("day")))
    labelled = pad_groups(history, "churned", [False, True]).select(
        col("churned").cast("double").alias("label"),
        array_to_vector(
            coalesce("features", array_repeat(lit(0.0), num_features))
        ).alias("features"),
    )
    return Pipeline(
        stages=[LogisticRegression(regParam=0.1, maxIter=30, tol=1e-4)]
    ).fit(materialize(labelled))


def score(model: PipelineModel, snapshot: DataFrame) -> DataFrame:
    """Predict `churn_probability` for each example in `snapshot`."""
    (lr_model,) = model.stages
    terms = (
        col("features")[i] * float(coef) for i, coef in enumerate(lr_model.coefficients)
    )
    probability = 1 / (1 + exp(-sum(terms, lit(lr_model.intercept))))
    return snapshot.select(
        "customer_id", "churned", probability.alias("churn_probability")
    )


def quality(scores: DataFrame) -> DataFrame:
    """Return one row with calibration metrics and ROC AUC. The AUC uses probabilities rounded to four decimals."""
    buckets = scores.groupBy(F.round("churn_probability", 4).alias("level")).agg(
        count_if("churned").cast("double").alias("left"),
        count_if(~col("churned")).cast("double").alias("stayed"),
        F.sum("churn_probability").alias("expected"),
    )
    negatives_below = F.sum("stayed").over(Window.orderBy("level")) - col("stayed") / 2
    customer_count = F.sum("left") + F.sum("stayed")
    return buckets.withColumn("outranked", negatives_below).agg(
        coalesce_zero(customer_count).cast("long").alias("customers"),
        ratio(F.sum("left"), customer_count).alias("churned_share"),
        ratio(F.sum("expected"), customer_count).alias("mean_probability"),
        ratio(
            F.sum(col("left") * col("outranked")), F.sum("left") * F.sum("stayed")
        ).alias("area_under_roc"),
    )
