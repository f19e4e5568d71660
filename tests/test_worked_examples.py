"""Test named queries against hand-computed results. Each example covers a tie, a null or a date boundary."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date, timedelta

import pytest

from revlake.catalog import get_named_queries
from tests.support import collect_sorted_rows, write_extracts

# The reporting date is 2024-01-20.
DAY_89, DAY_90 = "2023-10-23", "2023-10-22"


def table(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


@dataclass
class Example:
    """Raw input rows and expected query results. Rows default to customer 'A' and a unique subscription or feedback ID."""

    expected: dict[str, list[tuple]]
    customers: list[dict] = field(default_factory=list)
    subscriptions: list[dict] = field(default_factory=list)
    feedbacks: list[dict] = field(default_factory=list)
    where: str = "true"

    def write(self, data_dir):
        defaults = {"customer_id": "A", "status": "active", "mrr": "10"}
        return write_extracts(
            data_dir,
            raw_customers=[{"customer_id": "A"} | row for row in self.customers],
            raw_subscriptions=[
                defaults | {"subscription_id": f"S{n}"} | row
                for n, row in enumerate(self.subscriptions)
            ],
            raw_feedbacks=[
                {"customer_id": "A", "feedback_id": f"F{n}"} | row
                for n, row in enumerate(self.feedbacks)
            ],
        )


REPORTS_EXAMPLE = Example(
    customers=table(
        "customer_id plan segment status",
        ("A", "growth", "SMB", "churned"),
        ("B", " Growth", "smb", "active"),
        ("C", "legacy", None, "churned"),
        ("D", "starter", " ", None),
    ),
    subscriptions=table(
        "customer_id plan status mrr",
        ("A", "growth", "cancelled", "10"),
        ("A", "growth", "cancelled", "20.01"),
        ("B", "starter", "active", "5"),
        ("X", "pro", "active", "5"),
    ),
    feedbacks=table(
        "customer_id type channel sentiment nps_score resolved",
        ("A", "bug", "nps", "negative", "11", "yes"),
        ("A", "praise", "email", "positive", "11", "t"),
        ("B", "bug", "email", "neutral", "4", None),
        ("C", "bug", "email", None, None, "1"),
        ("D", "bug", "nps", "negative", None, "0"),
        ("X", "support", "email", "positive", None, None),
    ),
    expected={
        "customers_by_status": [
            ("active", 1, 25, 2),
            ("churned", 2, 50, 1),
            ("none", 1, 25, 2),
        ],
        "customers_by_plan": [("growth", 2, 1), ("legacy", 1, 2), ("starter", 1, 2)],
        "customers_by_segment": [("", 1, 2), ("none", 1, 2), ("smb", 2, 1)],
        "mrr_ranking": [
            ("billing_cycle", "none", 40.01, 10, 1),
            ("plan", "growth", 30.01, 0, 3),
            ("plan", "pro", 5, 5, 1),
            ("plan", "starter", 5, 5, 1),
            ("segment", None, 5, 5, 1),
            ("segment", "smb", 35.01, 5, 1),
        ],
        "churn_rate_ranking": [
            ("plan", "growth", 200, 1),
            ("plan", "pro", 0, 2),
            ("plan", "starter", 0, 2),
            ("segment", None, 0, 2),
            ("segment", "smb", 100, 1),
        ],
        "mrr_lost_ranking": [
            ("plan", "growth", 15, 1),
            ("plan", "pro", None, 2),
            ("plan", "starter", None, 2),
            ("segment", None, None, 2),
            ("segment", "smb", 15, 1),
        ],
        "feedback_by_type_and_status": [
            ("bug", "active", 1, 1),
            ("bug", "churned", 2, 2),
            ("bug", "none", 1, 3),
            ("praise", "churned", 1, 4),
        ],
        "feedback_status_pivot": [("bug", 1, 2, 0, 1), ("praise", 0, 1, 0, 0)],
        "feedback_status_share": [("bug", 25, 50, 0, 25), ("praise", 0, 100, 0, 0)],
        "churned_feedback_by_plan": [
            ("bug", "growth", "churned", 1, 1),
            ("bug", "legacy", "churned", 1, 3),
            ("praise", "growth", "churned", 1, 1),
        ],
        "churned_feedback_pivot": [("bug", 0, 1, 0, 1), ("praise", 0, 1, 0, 0)],
        "sentiment_by_channel": [("email", 50, 0), ("nps", 0, 100)],
        "resolution_by_type": [("bug", 50, 3), ("praise", 0, 1), ("support", 0, 1)],
        "nps_by_channel": [("email", 7.5)],
        "resolution_gap": [
            (None, "support", 1, 0, 0, 0, 100 / 3, True),
            ("", "bug", 1, 0, 0, 0, 100 / 3, True),
            ("none", "bug", 1, 1, 100, 100, 100 / 3, False),
            ("smb", "bug", 2, 1, 50, 100 / 3, 100 / 3, False),
            ("smb", "praise", 1, 0, 0, 100 / 3, 100 / 3, True),
        ],
    },
)

EXAMPLES = [
    REPORTS_EXAMPLE,
    Example(
        subscriptions=table(
            "status mrr start_date end_date",
            ("cancelled", "7", "2023-10-31", "2023-11-30"),
            ("active", "0", "2023-10-01", None),
            ("cancelled", "9", "2023-10-01", None),
            ("trial", "9", "2023-10-01", None),
        ),
        expected={
            "monthly_mrr": [
                (date(2023, 10, 31), "none", 7, 2, 1),
                (date(2023, 11, 30), "none", 0, 1, 1),
                (date(2023, 12, 31), "none", 0, 1, 1),
            ]
        },
    ),
    Example(
        customers=[{"segment": None}],
        subscriptions=table(
            "customer_id status", ("A", "active"), ("A", "active"), ("X", "cancelled")
        ),
        where="grouped_by IN ('all', 'segment')",
        expected={
            "mrr_cube": [
                ("all", None, None, None, None, 3, 2, 30, 20),
                ("segment", None, None, None, None, 1, 1, 10, 0),
                ("segment", None, "none", None, None, 2, 1, 20, 20),
            ]
        },
    ),
    Example(
        customers=table("customer_id", *"ABCD"),
        subscriptions=table(
            "customer_id mrr",
            ("A", "0.1"),
            ("A", "0.2"),
            ("B", "0.3"),
            ("C", "0.2"),
            ("D", "0"),
        ),
        feedbacks=table(
            "customer_id type created_at",
            *((customer_id, "bug") for customer_id in "ABD"),
            ("B", "bug", "2023-01-01"),
        ),
        expected={
            "revenue_concentration": [
                ("A", 0.3, 1, 75),
                ("B", 0.3, 1, 75),
                ("C", 0.2, 3, 100),
            ],
            "bug_priority_queue": [
                ("none", 1, "B", 0.3, 2, date(2023, 1, 1)),
                ("none", 2, "A", 0.3, 1, None),
            ],
            "customer_overview": [
                ("A", "none", "none", "none", 2, 0.3, None, 1, 1, None, None),
                (
                    "B",
                    "none",
                    "none",
                    "none",
                    1,
                    0.3,
                    None,
                    2,
                    2,
                    None,
                    date(2023, 1, 1),
                ),
                ("C", "none", "none", "none", 1, 0.2, None, 0, 0, None, None),
                ("D", "none", "none", "none", 1, 0, None, 1, 1, None, None),
            ],
        },
    ),
    Example(
        subscriptions=table(
            "subscription_id plan mrr start_date",
            (None, "c", "3", "2023-01-01"),
            ("9", "b", "2", "2023-01-01"),
            ("10", "a", "1", "2023-01-01"),
            ("1", "undated", "9", None),
        ),
        expected={"plan_transitions": [("a", "b", 1, 1, 1, 2), ("b", "c", 1, 1, 2, 3)]},
    ),
    Example(
        subscriptions=table(
            "customer_id status start_date end_date",
            *(
                (customer_id, "trial", "2024-01-06", "2024-01-20")
                for customer_id in "ABC"
            ),
            ("D", "trial", "2024-01-07", "2024-01-21"),
            ("A", "active", "2024-01-20"),
            ("B", "active", "2024-01-21"),
            ("C", "cancelled", "2024-01-06"),
        ),
        feedbacks=table(
            "customer_id type created_at",
            ("A", "bug", "2024-01-06"),
            ("B", "bug", "2024-01-20"),
        ),
        expected={
            "trial_conversion": [("none", False, 2, 1, 50), ("none", True, 1, 1, 100)]
        },
    ),
    Example(
        subscriptions=table(
            "plan status start_date end_date",
            ("a", "cancelled", "2020-01-20", "2024-01-20"),
            ("a", "active", "2020-01-20", None),
            ("b", "active", "2020-01-20", "2024-01-21"),
        ),
        expected={
            "lifetime_value": [
                ("a", "none", 2, 1, 960, 96, 960),
                ("b", "none", 1, 0, 480, None, None),
            ]
        },
    ),
    Example(
        subscriptions=table(
            "customer_id plan mrr", ("A", "a", "1"), ("B", "a", "3"), ("C", "free", "0")
        ),
        feedbacks=table(
            "customer_id type created_at",
            *[("A", "bug", DAY_89)] * 2,
            ("B", "complaint", DAY_90),
            ("C", "bug", "2024-01-21"),
        ),
        expected={
            "mrr_at_risk": [("a", None, 4, 1, 1, 25), ("free", None, 0, 0, 0, None)]
        },
    ),
    Example(
        customers=table(
            "customer_id status segment",
            ("A", "trial", "a"),
            ("B", "trial", "b"),
            ("C", "trial", "a"),
        ),
        feedbacks=table(
            "feedback_id customer_id type created_at message nps_score resolved",
            ("F9", "A", "bug", "2024-01-20", "last", "9", "true"),
            ("F10", "A", "complaint", "2024-01-20", "tied", "0", None),
            ("F99", "A", "bug", None, "undated", "0", None),
            ("F1", "B", "praise", "2024-01-21", "future", "10", None),
        ),
        expected={
            "trials_at_risk": [
                ("A", None, None, "none", 3, 2, date(2024, 1, 20), "last")
            ],
            "nps_coverage": [("a", 2, 1, 50, 1, 0, 100), ("b", 1, 0, 0, 0, 0, None)],
        },
    ),
    Example(
        customers=table(
            "customer_id plan status",
            *((customer_id, "a", "churned") for customer_id in "AB"),
            *((customer_id, "a", "active") for customer_id in "CD"),
            ("E", "a", "trial"),
            ("F", "b", "active"),
        ),
        feedbacks=table(
            "customer_id type", *((customer_id, "bug") for customer_id in "AAEF")
        ),
        expected={
            "feedback_churn_lift": [
                ("a", "bug", 1, 1, 3, 1, 3, 4 / 3),
                ("b", "bug", 1, 0, 0, 0, None, None),
            ]
        },
    ),
    Example(
        customers=[{"plan": "a"}],
        feedbacks=table("created_at nps_score", (DAY_90, "10"), ("2024-01-20", "6")),
        expected={
            "nps_rolling_trend": [
                *(
                    ("a", date(2023, 10, 22) + timedelta(days), 1, 10, 100)
                    for days in range(90)
                ),
                ("a", date(2024, 1, 20), 1, 6, -100),
            ]
        },
    ),
    Example(
        customers=table("customer_id", *"AB"),
        feedbacks=table(
            "type customer_id message",
            *[("complaint", "A", "lento")] * 3,
            *(
                ("complaint", "A", message)
                for message in (" Muito\xa0 CARO", "é", "z", " ", None)
            ),
            ("complaint", "B", "muito caro"),
        ),
        expected={
            "recurring_complaints": [
                ("none", 1, "muito caro", 2, 2),
                ("none", 2, "lento", 1, 3),
                ("none", 3, "z", 1, 1),
                ("none", 4, "é", 1, 1),
            ]
        },
    ),
    Example(
        customers=table(
            "customer_id status plan",
            ("A-1", "active", "a"),
            ("B", "trial", "a"),
            ("C", "odd", "a"),
            ("D", "active"),
        ),
        subscriptions=table(
            "customer_id end_date", ("A-1", "2024-01-20"), ("A_1",), *"BCD"
        ),
        feedbacks=[{"customer_id": "a_1"}],
        expected={
            "orphan_references": [("A_1", 1, 0, 10, True), ("a_1", 0, 1, 0, False)],
            "customer_status_conflicts": [
                ("A-1", "active", "a", "active_without_subscription", 0, 0),
                ("B", "trial", "a", "inactive_but_billed", 1, 10),
                ("C", "odd", "a", "plan_mismatch", 1, 10),
            ],
        },
    ),
    Example(
        customers=table(
            "customer_id created_at",
            ("A", "2024-01-20"),
            ("A", "2099-13-01"),
            (None, None),
        ),
        subscriptions=table(
            "subscription_id customer_id mrr",
            ("sub_1", "A", "5"),
            ("SUB1", "B", "-5"),
            ("SUB-1", None, "5"),
            *[("sub_2", "A", "5")] * 2,
            (None, "A", "5"),
            (None, "B", "5"),
        ),
        feedbacks=table(
            "feedback_id customer_id created_at",
            ("F", "A", "2024-01-21"),
            ("F", None),
            (None, None),
        ),
        expected={
            "subscription_id_conflicts": [("SUB-1", 2, 2, 2, 2, "B")],
            "row_accounting": [
                ("silver_customers", 3, 1, 1, 0, 0, 1, None),
                ("silver_feedbacks", 3, 1, 1, 1, 0, 0, None),
                ("silver_subscriptions", 7, 0, 3, 1, 1, 2, 2),
            ],
            "check_future_dates": [
                ("raw_customers", 0, 1, date(2024, 1, 20), True),
                ("raw_feedbacks", 1, 0, date(2024, 1, 21), False),
            ],
        },
    ),
    Example(
        customers=[
            {"segment": segment}
            for segment in ("SMB", "smb", "smb", "\xa0", "🙂🙂🙂🙂", None)
        ],
        where="column_name IN ('segment', 'mrr')",
        expected={
            "check_domain": [
                ("raw_customers", "segment", None, 1),
                ("raw_customers", "segment", "smb", 2),
                ("raw_customers", "segment", "\xa0", 1),
                ("raw_customers", "segment", "🙂🙂🙂🙂", 1),
            ],
            "column_profile": [
                ("raw_customers", "segment", 6, 1, 1, 4, 4),
                ("raw_subscriptions", "mrr", 0, 0, 0, 0, None),
            ],
        },
    ),
]
EXPECTED = {
    name: rows for example in EXAMPLES for name, rows in example.expected.items()
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Yield futures keyed by query name. Queries run concurrently because each spends most of its time waiting."""

    def run_query(name, data_dir, predicate):
        return collect_sorted_rows(
            get_named_queries()[name](spark, data_dir).filter(predicate)
        )

    pool, futures = ThreadPoolExecutor(4), {}
    for example in EXAMPLES:
        data_dir = example.write(tmp_path_factory.mktemp("example"))
        futures |= {
            name: pool.submit(run_query, name, data_dir, example.where)
            for name in example.expected
        }
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_worked_example(results, name):
    assert results[name].result() == [pytest.approx(row) for row in EXPECTED[name]]
