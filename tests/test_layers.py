"""Tests for the silver and gold transformation rules, each using minimal input rows."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from revlake.domain import FEEDBACKS, SUBSCRIPTIONS
from revlake.layers import gold, silver
from revlake.layers.bronze import with_lineage
from revlake.layers.store import write_silver
from revlake.run import Run
from tests.silver_rows import (
    AS_OF,
    customers,
    feedbacks,
    raw_feedbacks,
    raw_subscriptions,
    subscriptions,
)
from tests.support import collect_sorted_rows


def test_customer_deduplication_takes_all_values_from_latest_row(spark):
    cleaned_df = customers(
        spark,
        {"name": "Old", "plan": "growth"},
        {"created_at": "2024-01-25"},
        {"customer_id": None},
    )
    assert collect_sorted_rows(cleaned_df) == [
        ("C", None, None, "none", "none", "none", date(2024, 1, 25), "UNKNOWN", -5)
    ]


@pytest.mark.parametrize(
    "last_version, amounts",
    [
        ({"mrr": "0"}, [(0.0,)]),
        ({"mrr": "-1"}, []),
        ({"mrr": "NaN"}, []),
        ({"customer_id": None}, [(5.0,)]),
    ],
)
def test_latest_subscription_version_updates_deletes_or_is_ignored(
    spark, last_version, amounts
):
    versions = {"subscription_id": "sub_1", "mrr": "5"}, {
        "subscription_id": "SUB1"
    } | last_version
    assert collect_sorted_rows(subscriptions(spark, *versions), "mrr") == amounts


def test_subscriptions_with_null_id_deduplicate_to_one_row(spark):
    cleaned_df = subscriptions(
        spark, {"subscription_id": None}, {"subscription_id": None, "mrr": "20"}
    )
    assert collect_sorted_rows(cleaned_df, "subscription_id", "mrr") == [(None, 20.0)]


def test_subscription_end_date_is_exclusive(spark):
    rows = [
        {"end_date": end}
        for end in ("2024-01-19", "2024-01-20", "2024-01-21", None, "2023-02-30")
    ]
    flags = collect_sorted_rows(
        subscriptions(spark, *rows, {"status": "trial"}), "subscription_id", "is_active"
    )
    assert [flag for _, flag in flags] == [False, False, True, True, True, False]


def test_drops_feedback_when_latest_version_has_null_customer_id(spark):
    assert feedbacks(
        spark, {"feedback_id": "F"}, {"feedback_id": "F", "customer_id": None}
    ).isEmpty()


def test_out_of_range_scores_are_nulled_only_for_nps_channel(spark):
    scores = [
        (" NPS", "11"),
        ("email", "11"),
        (None, "-1"),
        ("nps", "0"),
        ("nps", "10"),
    ]
    cleaned_df = feedbacks(
        spark, *({"channel": channel, "nps_score": score} for channel, score in scores)
    )
    assert [
        score
        for _, score in collect_sorted_rows(cleaned_df, "feedback_id", "nps_score")
    ] == [None, 11, -1, 0, 10]


def test_customer_ids_are_repaired_only_when_enabled(spark):
    raw_df = raw_feedbacks(spark, {"customer_id": "CUST_1"})
    assert silver.feedbacks(raw_df).first().customer_id == "CUST_1"
    assert (
        silver.feedbacks(raw_df, repair_customer_ids=True).first().customer_id
        == "CUST-1"
    )


def test_write_silver_preserves_lineage_and_extra_columns_and_returns_counts(
    spark, warehouse
):
    run = Run.daily(AS_OF)
    raw_df = raw_subscriptions(
        spark, {}, {"status": "trial"}, {"mrr": "-1"}
    ).withColumn("sales.rep", lit("Ana"))
    counts = write_silver(
        warehouse, SUBSCRIPTIONS, with_lineage(raw_df, "subscriptions.csv", run), run
    )
    assert counts == {"rows_read": 3, "rows_written": 2, "active_rows": 1}
    silver_df = warehouse.read("silver_subscriptions")
    extra_columns = [
        "sales.rep",
        "_ingested_at",
        "_source_file",
        "is_active",
        "subscription_age_days",
        "_processed_at",
    ]
    assert silver_df.columns == [*SUBSCRIPTIONS.columns, *extra_columns]
    assert silver_df.filter(col("_processed_at") == run.started_at).count() == 2


def test_write_silver_counts_feedback_with_null_customer_id(spark, warehouse):
    raw_df = raw_feedbacks(
        spark, {"feedback_id": "1", "customer_id": None}, {}, {"customer_id": None}
    )
    counts = write_silver(warehouse, FEEDBACKS, raw_df, Run.daily(AS_OF))
    assert counts == {
        "rows_read": 3,
        "rows_written": 1,
        "no_customer": 1,
        "scores_out_of_range": 0,
    }


def test_write_silver_counts_rows_read_when_all_are_filtered_out(spark, warehouse):
    counts = write_silver(
        warehouse,
        FEEDBACKS,
        raw_feedbacks(spark, {"feedback_id": None}),
        Run.daily(AS_OF),
    )
    assert counts == {
        "rows_read": 1,
        "rows_written": 0,
        "no_customer": 0,
        "scores_out_of_range": 0,
    }


def test_wide_table_disambiguates_conflicting_column_names(spark):
    subs_df = subscriptions(spark, {"plan": "growth"}).withColumn(
        "country", lit("billed in PT")
    )
    wide_df = gold.build_customer_subscription(
        subs_df,
        customers(spark, {"plan": "starter", "status": "churned", "country": "br"}),
    )
    assert collect_sorted_rows(
        wide_df,
        "plan",
        "subscription_status",
        "customer_status",
        "subscription_country",
        "country",
    ) == [("growth", "active", "churned", "billed in PT", "BR")]


def test_mrr_distinguishes_unmatched_customers_from_missing_values(spark):
    subs_df = subscriptions(
        spark, {"mrr": "6.125"}, {"customer_id": "c", "status": "cancelled"}
    )
    wide_df = gold.build_customer_subscription(subs_df, customers(spark, {})).drop(
        "plan", "billing_cycle", "country"
    )
    assert collect_sorted_rows(gold.build_mrr_by_dimension(wide_df)) == [
        ("segment", None, 10.0, 0.0, 1, 0, 10.0),
        ("segment", "none", 6.12, 6.12, 1, 1, 6.12),
    ]


def test_extreme_mrr_does_not_fail_gold_aggregations_or_affect_other_groups(spark):
    amounts = [("typo", "1e300"), ("growth", "0.1"), ("growth", "0.2")]
    subs_df = subscriptions(
        spark,
        *({"plan": plan, "mrr": mrr, "status": "cancelled"} for plan, mrr in amounts)
    )
    wide_df = gold.build_customer_subscription(subs_df, customers(spark, {}))
    assert collect_sorted_rows(
        gold.build_mrr_by_dimension(wide_df, ["plan"]), "total_mrr"
    ) == [(0.3,), (pytest.approx(1e300),)]
    assert collect_sorted_rows(
        gold.build_churn_analysis(wide_df, ["plan"]), "avg_mrr_lost"
    ) == [(0.15,), (pytest.approx(1e300),)]


@pytest.mark.parametrize(
    "distinct, churned, rate", [(False, 2, 200.0), (True, 1, 100.0)]
)
def test_churn_for_customer_with_two_subscriptions(spark, distinct, churned, rate):
    subs_df = subscriptions(spark, {}, {"status": "canceled"})
    wide_df = gold.build_customer_subscription(
        subs_df, customers(spark, {"status": "churned"})
    ).drop("segment")
    churn_df = gold.build_churn_analysis(wide_df, distinct_churned=distinct)
    assert collect_sorted_rows(churn_df) == [
        ("plan", "none", 1, churned, rate, 0, None)
    ]


def test_feedback_metrics_for_scored_and_unscored_groups(spark):
    scored = [
        {"nps_score": score, "sentiment": "positive"} for score in ("10", "9", "7", "6")
    ]
    feedback_df = feedbacks(
        spark,
        *scored,
        {"resolved": "yes"},
        {"customer_id": "unknown", "sentiment": "negative"}
    )
    metrics_df = gold.build_feedback_metrics(
        feedback_df.drop("channel", "type"),
        customers(spark, {"plan": "growth"}).drop("segment"),
    )
    assert collect_sorted_rows(metrics_df) == [
        ("plan", None, 1, None, None, None, None, 0.0, 100.0, 0.0),
        ("plan", "growth", 5, 8.0, 50.0, 25.0, 25.0, 80.0, 0.0, 20.0),
    ]
