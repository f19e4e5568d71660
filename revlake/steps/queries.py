"""One named query per pipeline step, each calling the same function as the corresponding layer.

Cleaning steps return the raw and cleaned values side by side, keyed by `row_order`.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_if, desc, desc_nulls_last, lit

from revlake.domain import (
    BILLING_CYCLES,
    CUSTOMERS,
    DEFAULT_AS_OF,
    FEEDBACKS,
    SUBSCRIPTIONS,
    Source,
)
from revlake.functions import business, dates, numbers, parsing, text
from revlake.layers import bronze, gold
from revlake.layers.silver import CLEANING, is_bad_amount
from revlake.layers.store import PROCESSED_AT
from revlake.layers.tables import WIDE_TABLE, open_layers
from revlake.operators import grouping
from revlake.operators.joins import salted_join
from revlake.operators.ranking import keep_last, ranked, rank_by_count
from revlake.run import Run
from revlake.sources.extracts import ROW_ORDER, read_raw, read_updates


def _select_inputs_and_outputs(
    spark: SparkSession, data_dir: str, source: Source, *inputs: str, **outputs: Column
) -> DataFrame:
    return (
        read_raw(spark, data_dir, source)
        .select(ROW_ORDER, *inputs)
        .withColumns(outputs)
    )


# Ingestion and lineage


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the subscription export with its stored schema."""
    return read_raw(spark, data_dir, SUBSCRIPTIONS, as_stored=True)


def ingest_lineage(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Add the bronze lineage columns (load time, source name and run ID) to customer rows."""
    return bronze.with_lineage(
        read_raw(spark, data_dir, CUSTOMERS), CUSTOMERS.export_name, Run.daily(as_of)
    )


def drop_columns(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Drop the run ID from customer rows, leaving the lineage columns retained in silver."""
    return ingest_lineage(spark, data_dir, as_of).drop(bronze.RUN_ID)


def add_constant_columns(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Add the silver processing timestamp to customer rows as a constant column."""
    return drop_columns(spark, data_dir, as_of).withColumn(
        PROCESSED_AT, lit(Run.daily(as_of).started_at)
    )


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the subscription export and its updates by column name, keeping every record version."""
    return grouping.union_all(
        [
            read_raw(spark, data_dir, SUBSCRIPTIONS),
            read_updates(spark, data_dir, SUBSCRIPTIONS),
        ]
    )


# Filtering and deduplication


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop customer rows with a missing ID."""
    return CLEANING[CUSTOMERS].versions(read_raw(spark, data_dir, CUSTOMERS))


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw customers, keeping the latest row per ID. Null IDs are treated as a single key."""
    return keep_last(read_raw(spark, data_dir, CUSTOMERS), ["customer_id"], ROW_ORDER)


def filter_valid_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep subscription rows whose MRR is a non-negative number."""
    return read_raw(spark, data_dir, SUBSCRIPTIONS).filter(
        ~is_bad_amount(parsing.parse_number("mrr"))
    )


# Cleaning values


def normalize_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize customer plans, segments and statuses."""
    cleaned = {
        f"clean_{column}": text.normalize_category(column)
        for column in CUSTOMERS.domains
    }
    return _select_inputs_and_outputs(
        spark, data_dir, CUSTOMERS, *CUSTOMERS.domains, **cleaned
    )


def fill_and_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize customer countries."""
    return _select_inputs_and_outputs(
        spark,
        data_dir,
        CUSTOMERS,
        "country",
        clean_country=text.normalize_country("country"),
    )


def normalize_subscription_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize subscription IDs from both billing systems."""
    cleaned = text.normalize_subscription_id("subscription_id")
    return _select_inputs_and_outputs(
        spark, data_dir, SUBSCRIPTIONS, "subscription_id", clean_subscription_id=cleaned
    )


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse subscription start and end dates."""
    cleaned = {
        f"clean_{column}": parsing.parse_date(column)
        for column in ("start_date", "end_date")
    }
    return _select_inputs_and_outputs(
        spark, data_dir, SUBSCRIPTIONS, "start_date", "end_date", **cleaned
    )


def parse_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse subscription MRR as a number."""
    return _select_inputs_and_outputs(
        spark, data_dir, SUBSCRIPTIONS, "mrr", clean_mrr=parsing.parse_number("mrr")
    )


def parse_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feedback `resolved` flag as a boolean."""
    return _select_inputs_and_outputs(
        spark,
        data_dir,
        FEEDBACKS,
        "resolved",
        clean_resolved=parsing.parse_boolean("resolved"),
    )


def null_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse NPS scores and set those that are invalid for their feedback channel to null."""
    cleaned = business.nullify_invalid_nps_score(
        parsing.parse_number("nps_score"), text.normalize_category("channel")
    )
    return _select_inputs_and_outputs(
        spark, data_dir, FEEDBACKS, "channel", "nps_score", clean_nps_score=cleaned
    )


def age_in_days(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the number of days since sign-up for each customer row."""
    age = dates.age_in_days(parsing.parse_date("created_at"), as_of)
    return _select_inputs_and_outputs(
        spark, data_dir, CUSTOMERS, "created_at", customer_age_days=age
    )


def active_flag(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Flag active subscription rows based on their cleaned status and end date."""
    typed_df = CLEANING[SUBSCRIPTIONS].typed(read_raw(spark, data_dir, SUBSCRIPTIONS))
    return typed_df.select(
        ROW_ORDER, "status", "end_date", business.is_active(as_of).alias("is_active")
    )


# Joins


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the customer attributes included in the wide table."""
    return open_layers(spark, data_dir).customers.select(
        "customer_id", *gold.CUSTOMER_ATTRIBUTES
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the customer attributes to their wide table column names."""
    return gold.select_customer_attributes(open_layers(spark, data_dir).customers)


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to churned customers, whose feedback is used in two reports."""
    return open_layers(spark, data_dir).customers.filter(col("status") == "churned")


def left_join_disambiguate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscription's status and its customer's status, which is null if no customer matches."""
    wide_df = open_layers(spark, data_dir)[WIDE_TABLE]
    return wide_df.select(
        "subscription_id", "customer_id", "subscription_status", "customer_status"
    )


def _feedback_with_sender(
    spark: SparkSession, data_dir: str, *attributes: str, how: str
) -> DataFrame:
    layers = open_layers(spark, data_dir)
    feedback_df = layers.feedbacks.select("feedback_id", "customer_id", "type")
    customers_df = layers.customers.select("customer_id", *attributes)
    return salted_join(
        feedback_df, customers_df, ["customer_id"], how, spread_by="feedback_id"
    )


def left_join_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join feedback to customers to add the plan and segment used to group feedback metrics."""
    return _feedback_with_sender(spark, data_dir, *gold.SENDER_DIMENSIONS, how="left")


def inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join feedback to customers to add the customer status used in reports."""
    return _feedback_with_sender(spark, data_dir, "status", how="inner")


# Aggregations


def group_sum_count_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total MRR, subscription count and unrounded average MRR by segment (null for unmatched customers)."""
    by_segment = open_layers(spark, data_dir)[WIDE_TABLE].groupBy("segment")
    totals_df = by_segment.agg(
        numbers.total("mrr").alias("total_mrr"), count("*").alias("subscription_count")
    )
    return totals_df.withColumn(
        "avg_mrr", numbers.ratio("total_mrr", "subscription_count")
    )


def conditional_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active MRR, active subscription count and unrounded average MRR of cancelled subscriptions by plan."""
    is_cancelled = col("status") == "cancelled"
    by_plan = open_layers(spark, data_dir).subscriptions.groupBy("plan")
    return by_plan.agg(
        numbers.total("mrr", where="is_active").alias("active_mrr"),
        count_if("is_active").alias("active_subscription_count"),
        numbers.ratio(
            numbers.total("mrr", where=is_cancelled), count_if(is_cancelled)
        ).alias("avg_mrr_lost"),
    )


def count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers with a subscription on each plan, the denominator of the plan's churn rate."""
    by_plan = open_layers(spark, data_dir).subscriptions.groupBy("plan")
    return by_plan.agg(F.count_distinct("customer_id").alias("total_customers"))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw billing cycle values in the export."""
    return read_raw(spark, data_dir, SUBSCRIPTIONS).select("billing_cycle").distinct()


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw country value in the export, most frequent first."""
    return rank_by_count(
        grouping.value_counts(read_raw(spark, data_dir, CUSTOMERS), "country"),
        "row_count",
    )


def metrics_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and churned customers by customer plan, segment and country, with or without a subscription."""
    return grouping.metrics_by_dimension(
        open_layers(spark, data_dir).customers,
        ("plan", "segment", "country"),
        count("*").alias("customers"),
        count_if(col("status") == "churned").alias("churned"),
    )


def rounded_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the churn percentage to the customer counts, using the gold layer's rounding."""
    counts_df = metrics_by_dimension(spark, data_dir)
    return counts_df.withColumn(
        "churned_pct", numbers.rounded_percent("churned", "customers")
    )


def _aggregate_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        open_layers(spark, data_dir)
        .feedbacks.groupBy(*gold.ITEM_DIMENSIONS)
        .agg(*gold.feedback_aggregates())
    )


def net_promoter_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute NPS metrics by feedback channel and type."""
    return _aggregate_feedback(spark, data_dir).select(
        *gold.ITEM_DIMENSIONS, "scores", *gold.score_metrics()
    )


def share_of_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment and resolution rates by feedback channel and type."""
    return _aggregate_feedback(spark, data_dir).select(
        *gold.ITEM_DIMENSIONS, "feedback_count", *gold.share_metrics()
    )


# Pivoting and sorting for reports


def group_count_multi_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscriptions by plan and billing cycle."""
    by_plan_and_cycle = open_layers(spark, data_dir).subscriptions.groupBy(
        "plan", "billing_cycle"
    )
    return by_plan_and_cycle.agg(count("*").alias("total"))


def pivot_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each plan's subscription counts into one column per billing cycle."""
    counts_df = group_count_multi_key(spark, data_dir)
    return grouping.pivot_counts(
        counts_df, "plan", "billing_cycle", BILLING_CYCLES, "total"
    )


def row_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each plan's subscriptions in each billing cycle."""
    return grouping.row_percentages(pivot_zero_fill(spark, data_dir), "plan")


def sort_multi_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the plan and billing cycle counts by plan, then by descending count."""
    return ranked(group_count_multi_key(spark, data_dir), asc("plan"), desc("total"))


def sort_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort plans by descending average MRR of cancelled subscriptions. Plans with no cancellations sort last."""
    plans_df = conditional_aggregate(spark, data_dir).select("plan", "avg_mrr_lost")
    return ranked(plans_df, desc_nulls_last("avg_mrr_lost"))
