"""Check that amounts that overflow or underflow a decimal do not fail jobs or affect other customers' metrics."""

from datetime import date

import pytest

from revlake.analytics import revenue
from revlake.catalog import get_named_queries
from revlake.domain import DEFAULT_AS_OF_CHANGES
from revlake.functions.dates import closed_months
from revlake.layers.tables import open_layers
from revlake.session import run_concurrently
from revlake.streaming.active_mrr import ActiveMrr, union_change_streams
from tests.silver_rows import subscriptions
from tests.support import make_dataframe, collect_sorted_rows, write_extracts

AMOUNTS = [
    ("huge", "enterprise", "1e30"),
    ("tiny", "starter", "1e-11"),
    ("C", "growth", "0.1"),
    ("C", "growth", "0.2"),
]
VOIDING_UPDATE = {
    "subscription_id": "0",
    "customer_id": "huge",
    "mrr": "-1",
    "delivered_on": DEFAULT_AS_OF_CHANGES,
}

# Revenue column for each query. It must contain the exact sum 0.3 as well as both extreme values.
REVENUE_COLUMNS = {
    "monthly_mrr": "mrr",
    "revenue_concentration": "active_mrr",
    "mrr_cube": "total_mrr",
    "mrr_at_risk": "at_risk_mrr",
    "bug_priority_queue": "active_mrr",
    "customer_status_conflicts": "active_mrr",
    "customer_clusters": "active_mrr",
    "mrr_forecast": "actual_mrr",
    "mrr_movements": "new_mrr",
    "cohort_retention": "mrr",
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    subscription_rows = [
        dict(
            subscription_id=str(n),
            customer_id=customer_id,
            plan=plan,
            mrr=mrr,
            status="active",
        )
        | {
            "start_date": {
                "huge": "2022-05-01",
                "tiny": "2022-03-01",
                "C": "2022-01-01",
            }[customer_id]
        }
        for n, (customer_id, plan, mrr) in enumerate(AMOUNTS)
    ]
    id_rows = [
        {"customer_id": customer_id, "feedback_id": customer_id}
        for customer_id in ("huge", "tiny", "C")
    ]
    return write_extracts(
        tmp_path_factory.mktemp("amounts"),
        raw_subscriptions=subscription_rows,
        raw_customers=[row | {"status": "churned"} for row in id_rows],
        raw_feedbacks=[
            row | {"type": "bug", "created_at": "2024-01-01"} for row in id_rows
        ],
        subscription_updates=[VOIDING_UPDATE],
    )


def test_queries_report_amounts_without_precision_loss(spark, data_dir):
    def collect_amounts(query_name):
        return {
            amount
            for (amount,) in collect_sorted_rows(
                get_named_queries()[query_name](spark, data_dir),
                REVENUE_COLUMNS[query_name],
            )
        }

    for query_name, amounts in zip(
        REVENUE_COLUMNS, run_concurrently(spark, collect_amounts, REVENUE_COLUMNS)
    ):
        assert amounts >= {1e30, 1e-11, 0.3}, query_name
    retention_df = get_named_queries()["revenue_retention"](spark, data_dir)
    assert set(
        collect_sorted_rows(retention_df, "former_mrr", "net_retention_pct")
    ) == {(0.3, 100), (0.3 + 1e-11, 100), (1e30, 100)}


def test_incremental_totals_are_exact_after_voiding_huge_amount(
    spark, data_dir, warehouse
):
    daily_df = get_named_queries()["gold_mrr_incremental"](spark, data_dir).filter(
        "dimension = 'country'"
    )
    assert collect_sorted_rows(
        daily_df, "total_mrr", "active_mrr", "subscription_count"
    ) == [(0.3, 0.3, 3)]

    layers = open_layers(spark, data_dir)
    job = ActiveMrr(warehouse, DEFAULT_AS_OF_CHANGES)
    job.seed(layers.customers, layers.subscriptions)
    assert collect_sorted_rows(job.read(), "active_mrr") == [(1e-11,), (0.3,), (1e30,)]
    job.apply_batch(
        union_change_streams(
            make_dataframe(spark, "customer_updates", []),
            make_dataframe(spark, "subscription_updates", [VOIDING_UPDATE]),
        ),
        0,
    )
    assert collect_sorted_rows(job.read(), "active_mrr") == [(1e-11,), (0.3,)]


def test_mrr_balance_is_exact_after_huge_subscriptions_end(spark):
    periods = [("79", None), ("1e30", "2023-02-10"), ("3.3e29", "2023-03-10")]
    subscriptions_df = subscriptions(
        spark,
        *(
            {"mrr": mrr, "start_date": "2023-01-05", "end_date": end}
            for mrr, end in periods
        )
    )
    months = closed_months(date(2023, 5, 1), 4)
    assert [
        row[1]
        for row in collect_sorted_rows(
            revenue.monthly_mrr(subscriptions_df, months), "month_end", "mrr"
        )
    ][2:] == [79, 79]
    closing_rows = collect_sorted_rows(
        revenue.mrr_movements(subscriptions_df, months),
        "month_end",
        "closing_mrr",
        "lost_customers",
    )
    assert [row[1:] for row in closing_rows][2:] == [(79, 0), (79, 0)]
