"""Referential integrity and consistency audits across the three sources."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    least,
    lit,
    max_by,
    when,
)

from revlake.domain import SUBSCRIPTIONS
from revlake.functions.business import has_paid_service
from revlake.functions.numbers import sum_counts, total
from revlake.functions.text import repair_customer_id
from revlake.layers.silver import CLEANING
from revlake.operators.grouping import sum_by_keys, union_all
from revlake.operators.joins import salted_join
from revlake.sources.extracts import ROW_ORDER


def relink_feedback(feedbacks: DataFrame, customers: DataFrame) -> DataFrame:
    """Repair each feedback record's customer ID and join to customers on the repaired ID."""
    repaired_id = repair_customer_id("customer_id")
    repaired_df = feedbacks.select(
        "feedback_id",
        repaired_id.alias("customer_id"),
        (repaired_id != feedbacks.customer_id).alias("was_repaired"),
    )
    lookup_df = customers.select(
        "customer_id", lit(True).alias("has_customer"), "plan", "segment"
    )
    return salted_join(
        repaired_df, lookup_df, ["customer_id"], spread_by="feedback_id"
    ).fillna({"has_customer": False})


def find_orphan_customer_ids(
    customers: DataFrame, subscriptions: DataFrame, feedbacks: DataFrame
) -> DataFrame:
    """Return orphan customer IDs with their reference counts, active MRR and whether the repaired ID would match."""
    references_df = union_all(
        [
            subscriptions.select(
                "customer_id", lit(True).alias("is_subscription"), "mrr", "is_active"
            ),
            feedbacks.select("customer_id", lit(False).alias("is_subscription")),
        ]
    )
    usage_df = references_df.groupBy("customer_id").agg(
        count_if("is_subscription").alias("subscription_count"),
        count_if(~col("is_subscription")).alias("feedback_count"),
        total("mrr", where="is_active").alias("active_mrr"),
    )
    known_ids_df = customers.select(col("customer_id").alias("known_id"))
    orphans_df = usage_df.join(
        known_ids_df, col("customer_id") == col("known_id"), "left_anti"
    )
    rejoined_df = orphans_df.join(
        known_ids_df, repair_customer_id("customer_id") == col("known_id"), "left"
    )
    return rejoined_df.withColumn("repairable", col("known_id").isNotNull()).drop(
        "known_id"
    )


def find_id_conflicts(bronze: DataFrame, order_col: str = ROW_ORDER) -> DataFrame:
    """Return normalized subscription IDs that map to multiple raw IDs or multiple customers."""
    with_raw_id_df = bronze.filter(col("subscription_id").isNotNull()).withColumn(
        "spelling", col("subscription_id")
    )
    id_stats_df = (
        CLEANING[SUBSCRIPTIONS]
        .versions(with_raw_id_df)
        .groupBy("subscription_id")
        .agg(
            count("*").alias("versions"),
            count_distinct("spelling").alias("spellings"),
            count_distinct("customer_id").alias("customers"),
            F.max(order_col).alias("kept_row_order"),
            max_by("customer_id", order_col).alias("kept_customer_id"),
        )
    )
    return id_stats_df.filter((col("spellings") > 1) | (col("customers") > 1))


def find_double_billing(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Return customers with overlapping paid subscriptions to the same plan on any day through `as_of`.

    A sweep line over the net daily starts and ends avoids comparing subscriptions pairwise.
    """
    next_day = date_add(lit(as_of), 1)
    paid_df = subscriptions.filter(
        has_paid_service() & (col("mrr") > 0) & (col("start_date") < next_day)
    )
    date_by_delta = create_map(
        lit(1), "start_date", lit(-1), least("end_date", next_day)
    )
    events_df = paid_df.select(
        "customer_id", "plan", explode(date_by_delta).alias("opened", "day")
    )
    daily_deltas_df = sum_by_keys(events_df, ["customer_id", "plan", "day"])
    window = Window.partitionBy("customer_id", "plan").orderBy("day")
    return (
        daily_deltas_df.withColumns(
            {"running": F.sum("opened").over(window), "until": lead("day").over(window)}
        )
        .filter(col("running") > 1)
        .groupBy("customer_id", "plan")
        .agg(
            F.min("day").alias("first_day"),
            date_sub(F.max("until"), 1).alias("last_day"),
            F.sum(datediff("until", "day")).alias("overlap_days"),
            F.max("running").alias("most_at_once"),
        )
    )


def find_status_conflicts(customers: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return customers whose status or plan is inconsistent with their active subscriptions."""
    billing_df = (
        subscriptions.filter("is_active")
        .groupBy("customer_id", col("plan").alias("billed_plan"))
        .agg(count("*").alias("subscriptions"), total("mrr").alias("mrr"))
    )
    accounts_df = (
        customers.join(billing_df, "customer_id", "left")
        .groupBy("customer_id", "status", "plan")
        .agg(
            sum_counts("subscriptions").alias("active_subscriptions"),
            total("mrr").alias("active_mrr"),
            bool_or(col("plan") == col("billed_plan")).alias("has_own_plan"),
        )
    )
    is_billed = col("active_subscriptions") > 0
    conflict = (
        when((col("status") == "active") & ~is_billed, "active_without_subscription")
        .when(col("status").isin("churned", "trial") & is_billed, "inactive_but_billed")
        .when(is_billed & ~col("has_own_plan"), "plan_mismatch")
    )
    return accounts_df.filter(conflict.isNotNull()).select(
        "customer_id",
        "status",
        "plan",
        conflict.alias("conflict"),
        "active_subscriptions",
        "active_mrr",
    )
