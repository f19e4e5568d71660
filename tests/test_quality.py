import pytest

from revlake.domain import CUSTOMERS, SOURCES, SUBSCRIPTIONS
from revlake.layers.silver import CLEANING
from revlake.quality import checks, queries, removals, suites
from revlake.quality.checks import OnError, QualityError, enforce_checks
from revlake.sources.extracts import read_raw
from tests.support import assert_tables_equal, make_dataframe, collect_sorted_rows

VALID_SUBSCRIPTION = dict(
    zip(
        SUBSCRIPTIONS.columns,
        ["sub_1", "C", "growth", "active", "0", "2024-01-01", None, "annual"],
    )
)


def report(spark, *overrides):
    return suites.validate(
        make_dataframe(
            spark,
            "raw_subscriptions",
            [VALID_SUBSCRIPTION | override for override in overrides],
        ),
        SUBSCRIPTIONS,
    )


def test_enforce_checks_logs_warnings_without_raising(spark, caplog):
    enforce_checks(
        report(
            spark,
            {},
            {"billing_cycle": "weekly", "mrr": "unpriced", "subscription_id": "SUB-2"},
        )
    )
    assert caplog.messages == ["bronze_subscriptions.billing_cycle fails domain (1)"]


def test_enforce_checks_lists_every_failed_error_check(spark):
    failing_report = report(spark, {"plan": None}, {"plan": None, "mrr": "-1"})
    with pytest.raises(
        QualityError, match=r"plan fails not_null \(2\); .*mrr fails non_negative \(1\)"
    ):
        enforce_checks(failing_report)
    enforce_checks(failing_report, OnError.REPORT)


def test_suite_with_extra_checks_passes_on_empty_table(spark):
    report_df = suites.validate(
        make_dataframe(spark, "raw_customers", []),
        CUSTOMERS,
        [checks.in_domain("country", ["BR"])],
    )
    assert collect_sorted_rows(report_df, "observed", "passed") == [(0.0, True)] * 12


def test_detects_missing_required_column(spark, odd_dir, tmp_path):
    for source in SOURCES:
        read_raw(spark, odd_dir, source).drop("email").write.parquet(
            f"{tmp_path}/{source.raw_table}.parquet"
        )
    report_df = queries.check_required_columns(spark, str(tmp_path))
    assert report_df.count() == 28
    assert collect_sorted_rows(
        report_df.filter("NOT passed"), "table_name", "column_name"
    ) == [("bronze_customers", "email")]


@pytest.mark.parametrize("source", SOURCES, ids=lambda source: source.name)
def test_quarantine_and_silver_reconcile_with_export(spark, odd_dir, warehouse, source):
    raw_df = read_raw(spark, odd_dir, source)
    valid_df = (
        CLEANING[source]
        .clean(raw_df.withColumn("place", raw_df.row_order), "place")
        .select("row_order")
    )
    quarantined_df = removals.quarantine_rejected_rows(warehouse, raw_df, source).drop(
        "reason", "superseded_by"
    )
    assert_tables_equal(
        quarantined_df.unionByName(raw_df.join(valid_df, "row_order")), raw_df
    )
