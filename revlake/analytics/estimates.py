"""Approximate aggregations using fixed-size sketches, which shuffle a few kilobytes per group instead of every ID."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    trunc,
    when,
    xxhash64,
)

from revlake.functions.numbers import percent
from revlake.layers.gold import CHURN_DIMENSIONS, MRR_DIMENSIONS
from revlake.operators.grouping import metrics_by_dimension

# 2^14 HyperLogLog buckets take 8 KB and give a standard error of 0.8%.
_LOG2_BUCKETS = 14

# The relative rank error of each quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

PERIODS = ("month", "quarter", "year")

# Per-partition frequent-items sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def _customer_sketch_agg(where: Column | None = None) -> Column:
    """Aggregate customer IDs into an HLL sketch. IDs are hashed first because the sketch ignores empty strings."""
    customer_hash = xxhash64("customer_id")
    return hll_sketch_agg(
        customer_hash if where is None else when(where, customer_hash), _LOG2_BUCKETS
    )


def _estimate_distinct_count(sketch_col: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_col))


def estimate_churn(
    wide_df: DataFrame, dimensions: Sequence[str] = CHURN_DIMENSIONS
) -> DataFrame:
    """Estimate distinct and churned customer counts for each value of each dimension."""
    sketches = wide_df.groupBy(*dimensions).agg(
        count("*").alias("subscription_count"),
        _customer_sketch_agg().alias("everyone"),
        _customer_sketch_agg(col("customer_status") == "churned").alias("churned"),
    )
    estimates = metrics_by_dimension(
        sketches,
        dimensions,
        F.sum("subscription_count").alias("subscription_count"),
        _estimate_distinct_count("everyone").alias("total_customers"),
        _estimate_distinct_count("churned").alias("churned_customers"),
    )
    return estimates.withColumn(
        "churn_rate_pct", percent("churned_customers", "total_customers")
    )


def estimate_mrr_quantiles(
    wide_df: DataFrame, dimensions: Sequence[str] = MRR_DIMENSIONS
) -> DataFrame:
    """Estimate MRR quantiles of active subscriptions for each value of each dimension. Min and max are exact."""
    quantiles = percentile_approx("mrr", list(QUANTILES.values()), _QUANTILE_ACCURACY)
    return metrics_by_dimension(
        wide_df.filter("is_active"),
        dimensions,
        count("*").alias("subscription_count"),
        F.min("mrr").alias("min_mrr"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        F.max("mrr").alias("max_mrr"),
    )


def build_monthly_reach_sketches(feedbacks: DataFrame) -> DataFrame:
    """Build one mergeable HLL sketch of feedback senders per channel and month."""
    dated_feedback = feedbacks.filter(col("created_at").isNotNull())
    return dated_feedback.groupBy(
        "channel", trunc("created_at", "month").alias("month")
    ).agg(count("*").alias("feedback_count"), _customer_sketch_agg().alias("senders"))


def estimate_reach_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct senders per channel by month, quarter and year, using only the monthly sketches."""
    periods = [
        struct(
            lit(period).alias("period"), trunc("month", period).alias("period_start")
        )
        for period in PERIODS
    ]
    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("channel", "period", "period_start")
        .agg(
            F.sum("feedback_count").alias("feedback_count"),
            _estimate_distinct_count("senders").alias("customers"),
        )
    )


def find_frequent_senders(df: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Find customer IDs whose share of rows is at least `min_support`, in one pass with a frequent-items sketch.

    The sketch is sized to keep its error below `0.25 * min_support`, and the cutoff is `0.75 * min_support`. As a
    result, no ID at or above `min_support` is missed, and none below half of it is reported.
    """
    max_items_tracked = math.ceil(14 / min_support)
    top_k = math.ceil(2 / min_support)
    sketches = (
        df.filter(col("customer_id").isNotNull())
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            call_function(
                "approx_top_k_accumulate", col("customer_id"), lit(max_items_tracked)
            ).alias("sketch"),
            count("*").alias("rows"),
        )
    )
    # Group by a constant so empty input yields no rows. A global aggregate would fail with no sketches to combine.
    merged = sketches.groupBy(lit(True)).agg(
        call_function(
            "approx_top_k_combine", col("sketch"), lit(max_items_tracked)
        ).alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_items = call_function("approx_top_k_estimate", col("sketch"), lit(top_k))
    estimates = merged.select(
        inline(top_items).alias("customer_id", "estimated_rows"), "total_rows"
    )
    return estimates.filter(
        col("estimated_rows") >= 0.75 * min_support * col("total_rows")
    )
