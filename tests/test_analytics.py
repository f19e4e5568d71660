"""Tests for the analytics functions, using datasets small enough to verify by hand."""

from datetime import date
from itertools import product

import numpy as np
import pytest

from revlake.analytics import accounts, feedback, lifecycle, revenue
from revlake.functions.dates import closed_months
from revlake.quality.integrity import find_double_billing
from tests.silver_rows import AS_OF, customers, feedbacks, subscriptions
from tests.support import collect_sorted_rows

FIRST_HALF_OF_2023 = closed_months(date(2023, 7, 1), 6)


def period(start, end=None, **overrides):
    return {
        "start_date": start,
        "end_date": end,
        "status": "cancelled" if end else "active",
    } | overrides


@pytest.fixture
def eventful_year(spark):
    """One customer's monthly changes: signup, upgrade, same-price switch, downgrade, churn and reactivation."""
    return subscriptions(
        spark,
        period("2023-01-31", "2023-02-10", mrr="0.1"),
        period("2023-02-10", "2023-03-05", mrr="0.3"),
        period("2023-03-05", "2023-04-30", mrr="0.1"),
        period("2023-03-05", "2023-05-01", mrr="0.2"),
        period("2023-06-30", mrr="0.5"),
        period("2023-01-01", status="trial"),
        period("2023-01-01", status="cancelled"),
    )


def test_mrr_movements_classifies_all_movement_types(eventful_year):
    assert [
        row[1:]
        for row in collect_sorted_rows(
            revenue.mrr_movements(eventful_year, FIRST_HALF_OF_2023)
        )
    ] == [
        (0, 0.1, 0, 0, 0, 0, 0.1, 0, 0),
        (0.1, 0, 0, 0.2, 0, 0, 0.3, 1, 0),
        (0.3, 0, 0, 0, 0, 0, 0.3, 1, 0),
        (0.3, 0, 0, 0, 0.1, 0, 0.2, 1, 0),
        (0.2, 0, 0, 0, 0, 0.2, 0, 1, 1),
        (0, 0, 0.5, 0, 0, 0, 0.5, 0, 0),
    ]


def test_cohort_retention_recovers_from_zero_on_reactivation(eventful_year):
    cohort_df = revenue.cohort_retention(eventful_year, FIRST_HALF_OF_2023)
    retention_rates = collect_sorted_rows(
        cohort_df, "months_since", "retention_pct", "revenue_retention_pct"
    )
    assert np.allclose(
        retention_rates,
        [
            (0, 100, 100),
            (1, 100, 300),
            (2, 100, 300),
            (3, 100, 200),
            (4, 0, 0),
            (5, 100, 500),
        ],
    )


def test_expansion_increases_net_but_not_gross_retention(spark):
    subscriptions_df = subscriptions(
        spark,
        period("2022-01-01", customer_id="grows"),
        period("2023-01-01", customer_id="grows", mrr="20"),
        period("2022-01-01", "2023-01-01", customer_id="leaves"),
        period("2023-01-01", customer_id="new"),
    )
    assert collect_sorted_rows(
        revenue.revenue_retention(subscriptions_df, FIRST_HALF_OF_2023[-1:])
    ) == [(date(2023, 6, 30), 2, 20, 30, 150, 50)]


def test_plan_changes_do_not_split_service_period(eventful_year):
    assert collect_sorted_rows(lifecycle.build_service_periods(eventful_year)) == [
        ("C", date(2023, 1, 31), date(2023, 5, 1), 4, None),
        ("C", date(2023, 6, 30), None, 1, 60),
    ]


def test_adjacent_subscriptions_are_not_double_billing(eventful_year):
    assert collect_sorted_rows(find_double_billing(eventful_year, AS_OF)) == [
        ("C", "none", date(2023, 3, 5), date(2023, 4, 29), 56, 2)
    ]


def test_survival_right_censors_ongoing_subscriptions(spark):
    ended = period("2023-01-01", "2023-01-11"), period("2023-01-01", "2023-01-31")
    ongoing = period("2024-01-10"), period("2024-01-01", "2024-01-21")
    assert collect_sorted_rows(
        lifecycle.survival(subscriptions(spark, *ended, *ongoing), AS_OF)
    ) == [
        ("none", 10, 4, 1, 0.75),
        ("none", 30, 1, 1, 0),
    ]


def test_projection_preserves_total_and_treats_new_plan_as_absorbing_state(spark):
    subscriptions_df = subscriptions(
        spark,
        period("2023-01-01", customer_id="stays", plan="growth"),
        period("2023-01-01", "2023-06-15", customer_id="lapses", plan="growth"),
        period("2023-06-01", customer_id="newcomer", plan="pro"),
    )
    projection_df = lifecycle.project_plan_mix(
        subscriptions_df, FIRST_HALF_OF_2023[-2:], horizon=2
    ).filter("months_ahead = 2")
    assert collect_sorted_rows(projection_df) == [
        (2, "LAPSED", 1.75),
        (2, "growth", 0.25),
        (2, "pro", 1),
    ]


def test_projection_includes_state_with_no_incoming_transitions(spark):
    subscriptions_df = subscriptions(
        spark,
        period("2022-01-01", "2023-01-15", plan="legacy"),
        period("2022-01-01", customer_id="D", plan="growth"),
    )
    states = [("LAPSED", 1), ("growth", 1), ("legacy", 0)]
    projection_df = lifecycle.project_plan_mix(
        subscriptions_df, closed_months(AS_OF, 13)
    )
    assert collect_sorted_rows(projection_df) == [
        (months_ahead, *state) for months_ahead in range(13) for state in states
    ]


def test_renewals_handle_leap_day_and_exclude_scheduled_cancellations(spark):
    annual = {"billing_cycle": "annual", "status": "active"}
    subscriptions_df = subscriptions(
        spark,
        period("2020-02-29", **annual),
        period("2023-02-01", "2024-02-01", **annual),
    )
    health_df = accounts.compute_health_scores(
        customers(spark), feedbacks(spark), AS_OF
    )
    renewals_df = accounts.find_upcoming_renewals(subscriptions_df, health_df, AS_OF)
    assert collect_sorted_rows(renewals_df, "renewal_date", "health_score") == [
        (date(2024, 2, 29), None)
    ]


def test_health_score_is_monotonic_in_each_signal(spark):
    worst_to_best = {
        "recent_problems": [10**6, 5, 1, 0],
        "recent_net_sentiment": [-(10**6), -1, 0, 10**6],
        "latest_nps": [0.0, 6.5, None, 10.0],
        "days_since_positive": [None, 20_000, 1, 0],
    }
    signals_df = spark.createDataFrame(
        list(product(*worst_to_best.values())), list(worst_to_best)
    )
    scores = np.array(
        signals_df.select(accounts.health_score_expr()).collect()
    ).reshape(4, 4, 4, 4)
    assert 0 <= scores.min() and scores.max() <= 100
    assert all((np.diff(scores, axis=axis) > 0).all() for axis in range(4))


def test_feedback_summary_covers_90_days_before_cancellation(spark):
    dates = ["2023-10-22", "2023-10-23", "2024-01-20", "2024-01-21", None]
    feedbacks_df = feedbacks(
        spark,
        *(
            {"created_at": day, "type": "bug", "nps_score": str(n)}
            for n, day in enumerate(dates)
        ),
    )
    summary_df = feedback.summarize_feedback_before_cancellation(
        subscriptions(spark, period("2024-01-01", "2024-01-20")), feedbacks_df
    )
    assert collect_sorted_rows(summary_df) == [("0", "C", AS_OF, 2, 2, 2, 1.5)]


def test_accounts_link_transitively_by_name_or_email_ignoring_blanks(spark):
    # Fictional companies.
    attributes_by_id = {
        "D": ("Firma", "a@firma.example", "churned"),
        "C": (" FIRMA\xa0", "b@firma.example", "churned"),
        "B": ("Filial", "B@firma.example", "active"),
        "E": (" ", "firma", "churned"),
        "F": (" ", None, "active"),
    }
    rows = [
        dict(zip(["customer_id", "name", "email", "status"], [key, *values]))
        for key, values in attributes_by_id.items()
    ]
    assert collect_sorted_rows(accounts.companies(customers(spark, *rows))) == [
        ("B", "B", 3, False),
        ("C", "B", 3, False),
        ("D", "B", 3, False),
        ("E", "E", 1, True),
        ("F", "F", 1, False),
    ]
