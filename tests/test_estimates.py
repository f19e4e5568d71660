"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, floor, lit, when

from revlake.analytics import estimates, queries
from revlake.definitions import Definitions
from tests.support import run_sql, sample_dir

DEFINITIONS = Definitions()


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request, odd_dir, empty_dir):
    return {"sample": sample_dir("sf0.01"), "odd": odd_dir, "empty": empty_dir}[
        request.param
    ]


def run_reference_sql(name, data_dir):
    return run_sql(DEFINITIONS[name], data_dir).to_pylist()


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2) if count else 0


def test_churn_estimates_are_within_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in run_reference_sql("gold_customer_subscription", data_dir):
        for dimension in ("plan", "segment"):
            groups[dimension, row[dimension]].append(
                (row["customer_id"], row["customer_status"] == "churned")
            )
    expected = {
        group: (
            len(rows),
            approx_count(len(set(rows))),
            approx_count(sum(churned for _, churned in set(rows))),
        )
        for group, rows in groups.items()
    }
    assert {
        row[:2]: row[2:5]
        for row in queries.approx_churn_analysis(spark, data_dir).collect()
    } == expected


def test_distinct_counts_are_within_tolerance_beyond_sketch_capacity(spark):
    customer_id = floor(col("id") / 2)
    status = when(customer_id < 100_000, "churned")
    wide_df = spark.range(1_000_000).select(
        lit("x"), customer_id.cast("string"), status
    )
    (row,) = estimates.estimate_churn(
        wide_df.toDF("plan", "customer_id", "customer_status"), ["plan"]
    ).collect()
    assert (row.total_customers, row.churned_customers) == (
        approx_count(500_000),
        approx_count(100_000),
    )


def test_mrr_quantiles_are_within_rank_tolerance(spark, data_dir):
    mrr_by_group = defaultdict(list)
    for row in run_reference_sql("subscriptions_by_dimension", data_dir):
        if row["is_active"]:
            mrr_by_group[row["dimension"], row["dimension_value"]].append(row["mrr"])
    actual = queries.approx_mrr_quantiles(spark, data_dir).collect()
    assert Counter(row[:2] for row in actual) == Counter(mrr_by_group.keys())
    for row in actual:
        values = sorted(mrr_by_group[row[:2]])
        assert (row.subscription_count, row.min_mrr, row.max_mrr) == (
            len(values),
            values[0],
            values[-1],
        )
        assert row.p25 <= row.p50 <= row.p75 <= row.p95
        for name, quantile in estimates.QUANTILES.items():
            assert row[name] in values
            assert bisect_left(values, row[name]) <= (quantile + 0.01) * len(values) + 1
            assert (
                bisect_right(values, row[name]) >= (quantile - 0.01) * len(values) - 1
            )


def test_feedback_reach_is_within_tolerance(spark, data_dir):
    senders = defaultdict(list)
    for row in run_reference_sql("silver_feedbacks", data_dir):
        if day := row["created_at"]:
            for period, month in {
                "month": day.month,
                "quarter": day.month - (day.month - 1) % 3,
                "year": 1,
            }.items():
                senders[row["channel"], period, day.replace(month=month, day=1)].append(
                    row["customer_id"]
                )
    expected = {
        group: (len(customers), approx_count(len(set(customers))))
        for group, customers in senders.items()
    }
    assert {
        row[:3]: row[3:]
        for row in queries.approx_feedback_reach(spark, data_dir).collect()
    } == expected


def assert_heavy_hitters(actual, exact_counts):
    total = exact_counts.total()
    assert {
        customer for customer, count in exact_counts.items() if count >= total / 200
    } <= {row[0] for row in actual}
    for customer, estimate, total_rows in actual:
        assert total_rows == total
        assert (
            exact_counts[customer]
            >= total / 400
            >= abs(estimate - exact_counts[customer])
        )


def test_heavy_hitters_are_within_tolerance(spark, data_dir):
    senders = run_sql(
        "SELECT customer_id FROM raw_feedbacks WHERE customer_id IS NOT NULL", data_dir
    )
    assert_heavy_hitters(
        queries.approx_heavy_senders(spark, data_dir).collect(),
        Counter(senders.column(0).to_pylist()),
    )


@pytest.mark.parametrize(
    "sender", ["id % 200", "id DIV 2000"], ids=["spread out", "bunched"]
)
def test_detects_heavy_hitters_at_threshold_with_high_cardinality(spark, sender):
    df = spark.range(0, 400_000, 1, 300).selectExpr(
        f"string(if({sender} < 5, {sender}, id + 5)) AS customer_id"
    )
    actual = estimates.find_frequent_senders(df).collect()
    assert len(actual) == 5
    assert_heavy_hitters(actual, Counter(df.toArrow().column(0).to_pylist()))
