"""Compare each streaming job with a batch computation, using shuffled input and a failure before every commit."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from revlake import DataError
from revlake.definitions import Definitions
from revlake.domain import (
    CUSTOMERS,
    DEFAULT_AS_OF,
    DEFAULT_AS_OF_CHANGES,
    FEEDBACKS,
    SUBSCRIPTIONS,
)
from revlake.landing import deliveries
from revlake.layers.tables import open_layers
from revlake.sources.extracts import (
    LANDING_SCHEMA,
    raw_schema,
    read_landing_files,
    updates_schema,
)
from revlake.streaming.active_mrr import ActiveMrr, union_change_streams
from revlake.streaming.complaint_alerts import ComplaintAlerts
from revlake.streaming.complaint_episodes import ComplaintEpisodes
from revlake.streaming.feedbacks import CurrentFeedbacks
from revlake.streaming.job import read_inbox
from revlake.streaming.landing import LandingIngest
from revlake.streaming.quality_monitor import QualityMonitor
from tests.odd_extracts import make_edge_case_tables
from tests.support import (
    FlakyWarehouse,
    make_arrow_table,
    assert_tables_equal,
    make_dataframe,
    collect_sorted_rows,
    run_sql,
    retry_until_done,
    write_extracts,
)

DEFINITIONS = Definitions()
NUM_BATCHES = 3
SCHEMAS = {
    "landing_files": LANDING_SCHEMA,
    "raw_feedbacks": raw_schema(FEEDBACKS),
    "customer_updates": updates_schema(CUSTOMERS),
    "subscription_updates": updates_schema(SUBSCRIPTIONS),
}


@pytest.fixture
def warehouse(spark, tmp_path):
    return FlakyWarehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def arrivals(spark, tmp_path):
    def make_stream(table_name):
        rows = make_edge_case_tables()[table_name]
        inbox = tmp_path / table_name
        Random(7).shuffle(rows)
        inbox.mkdir()
        for batch in range(NUM_BATCHES):
            pq.write_table(
                make_arrow_table(table_name, rows[batch::NUM_BATCHES]),
                inbox / f"{batch}.parquet",
            )
        return read_inbox(spark, str(inbox), SCHEMAS[table_name], files_per_batch=1)

    return make_stream


@pytest.fixture
def defined(odd_dir):
    return lambda name: run_sql(DEFINITIONS[name], odd_dir).to_pylist()


def feed(job, batch_df, batch_id):
    job.apply_batch(job.prepare(batch_df), batch_id)


def run_with_restarts(job, stream_df):
    """Run the job with injected failures, then replay the last batch as Spark does if its checkpoint commit is missing."""
    job.warehouse.is_flaky = True
    assert retry_until_done(lambda: job.catch_up(stream_df)) >= NUM_BATCHES
    for commit_file in Path(
        job.warehouse.root, "_checkpoints", job.name, "commits"
    ).glob(f"*{NUM_BATCHES - 1}*"):
        commit_file.unlink()
    assert retry_until_done(lambda: job.catch_up(stream_df)) == 0
    return job.read()


def test_landing_ingest(spark, odd_dir, warehouse, arrivals):
    job = LandingIngest(warehouse, SUBSCRIPTIONS)
    loaded_df = run_with_restarts(job, arrivals("landing_files"))
    files_df = read_landing_files(spark, odd_dir).filter(
        "source_name = 'subscriptions'"
    )
    expected_df = deliveries.read(files_df, SUBSCRIPTIONS).withColumnRenamed(
        "file_name", "_source_file"
    )
    assert_tables_equal(loaded_df.drop("_ingested_at", "_dag_run_id"), expected_df)
    assert_tables_equal(
        warehouse.read(job.refused_table),
        deliveries.find_rejected_files(files_df, [expected_df]),
    )
    assert (
        loaded_df.select("_ingested_at", "_dag_run_id").dropna().distinct().count()
        == NUM_BATCHES
    )


def test_current_feedbacks(spark, odd_dir, warehouse, arrivals):
    job = CurrentFeedbacks(warehouse)
    job.table.max_parts = 2
    assert_tables_equal(
        run_with_restarts(job, arrivals("raw_feedbacks")),
        open_layers(spark, odd_dir).feedbacks,
    )


def test_complaint_alerts(spark, odd_dir, warehouse, arrivals, defined):
    customers_by_id = {row["customer_id"]: row for row in defined("silver_customers")}
    feedback_counts = Counter()
    complaint_counts = Counter()
    for feedback in defined("silver_feedbacks"):
        day = feedback["created_at"]
        customer = customers_by_id.get(feedback["customer_id"])
        if day and customer:
            key = day - timedelta(day.weekday()), customer["plan"], customer["segment"]
            feedback_counts[key] += 1
            complaint_counts[key] += feedback["type"] == "complaint"

    job = ComplaintAlerts(warehouse, open_layers(spark, odd_dir).customers)
    job.ledger.max_parts = 2
    weekly_df = run_with_restarts(job, arrivals("raw_feedbacks")).drop("alert")
    expected = [
        (*key, total, complaint_counts[key], complaint_counts[key] / total * 100)
        for key, total in feedback_counts.items()
    ]
    assert collect_sorted_rows(weekly_df) == sorted(expected)


def test_alert_requires_min_feedback_count_and_complaint_rate_above_plan_threshold(
    spark, warehouse
):
    counts_by_plan = {
        "at": (200, 57),
        "above": (200, 58),
        "few": (9, 9),
        "other at": (10, 3),
        "other above": (10, 4),
    }
    feedbacks = [
        {
            "feedback_id": f"{plan}{n}",
            "customer_id": plan,
            "type": "complaint" if n < complaint_count else "bug",
        }
        for plan, (total, complaint_count) in counts_by_plan.items()
        for n in range(total)
    ]
    customers_df = spark.createDataFrame(
        [(plan, plan, "smb") for plan in counts_by_plan],
        ["customer_id", "plan", "segment"],
    )
    job = ComplaintAlerts(
        warehouse, customers_df, thresholds_pct={"at": 28.5, "above": 28.5}
    )
    feed(
        job,
        make_dataframe(
            spark,
            "raw_feedbacks",
            [row | {"created_at": "2024-01-07"} for row in feedbacks],
        ),
        0,
    )
    alerts = collect_sorted_rows(job.read().filter("alert"), "week_start", "plan")
    assert alerts == [(date(2024, 1, 1), "above"), (date(2024, 1, 1), "other above")]


def test_active_mrr(spark, odd_dir, warehouse, arrivals, defined):
    segment_by_customer = {
        row["customer_id"]: row["segment"]
        for row in defined("customer_history")
        if row["is_current"]
    }
    mrr_by_group = defaultdict(list)
    for row in defined("silver_subscriptions_upsert"):
        if row["is_active"]:
            mrr_by_group[
                row["plan"], segment_by_customer.get(row["customer_id"])
            ].append(row["mrr"])

    layers = open_layers(spark, odd_dir)
    job = ActiveMrr(warehouse, DEFAULT_AS_OF_CHANGES)
    job.seed(layers.customers, layers.subscriptions)
    mrr_df = run_with_restarts(
        job,
        union_change_streams(
            arrivals("customer_updates"), arrivals("subscription_updates")
        ),
    )
    expected = [
        (*key, len(values), sum(values)) for key, values in mrr_by_group.items()
    ]
    assert_tables_equal(mrr_df, spark.createDataFrame(expected, mrr_df.schema))


def test_active_mrr_drops_expired_subscription_without_change_event(
    spark, warehouse, tmp_path
):
    expiring_row = {
        "customer_id": "C",
        "plan": "growth",
        "status": "active",
        "mrr": "79",
        "end_date": "2024-02-01",
    }
    layers = open_layers(
        spark, write_extracts(tmp_path, raw_subscriptions=[expiring_row])
    )
    job = ActiveMrr(warehouse, date(2024, 1, 31))
    job.seed(layers.customers, layers.subscriptions)
    assert collect_sorted_rows(job.read()) == [("growth", None, 1, 79)]

    empty_changes_df = union_change_streams(
        make_dataframe(spark, "customer_updates", []),
        make_dataframe(spark, "subscription_updates", []),
    )
    feed(ActiveMrr(warehouse, date(2024, 2, 1)), empty_changes_df, 0)
    assert job.read().isEmpty()


def test_complaint_episodes(warehouse, arrivals, defined):
    issue_rows = [
        row
        for row in defined("feedback_versions")
        if row["type"] in ("bug", "complaint")
    ]
    reports = [
        (row["customer_id"], row["created_at"], row["feedback_id"])
        for row in issue_rows
    ]
    episodes = []
    for customer_id, day, feedback_id in sorted(
        report for report in reports if None not in report
    ):
        if (
            not episodes
            or episodes[-1][0] != customer_id
            or (day - episodes[-1][1][-1]).days > 7
        ):
            episodes.append((customer_id, [], set()))
        episodes[-1][1].append(day)
        episodes[-1][2].add(feedback_id)

    actual_df = run_with_restarts(
        ComplaintEpisodes(warehouse), arrivals("raw_feedbacks")
    )
    assert collect_sorted_rows(actual_df) == [
        (customer_id, days[0], days[-1], len(feedback_ids))
        for customer_id, days, feedback_ids in episodes
    ]


def test_late_report_merges_episodes_and_deduplicates_feedback_ids(spark, warehouse):
    def make_bug_reports(*reports):
        defaults = {"customer_id": "C", "type": "bug"}
        return make_dataframe(
            spark,
            "raw_feedbacks",
            [
                defaults | {"feedback_id": feedback_id, "created_at": day}
                for feedback_id, day in reports
            ],
        )

    job = ComplaintEpisodes(warehouse)
    feed(job, make_bug_reports(("A", "2024-01-01"), ("A", "2024-01-09")), 0)
    assert collect_sorted_rows(job.read(), "first_date", "reports") == [
        (date(2024, 1, 1), 1),
        (date(2024, 1, 9), 1),
    ]
    feed(job, make_bug_reports(("B", "2024-01-08")), 1)
    assert collect_sorted_rows(job.read()) == [
        ("C", date(2024, 1, 1), date(2024, 1, 9), 2)
    ]


def test_quality_monitor(warehouse, arrivals):
    expected = []
    updates = make_edge_case_tables()["subscription_updates"]
    for day in sorted({row["delivered_on"] for row in updates}):
        rows = [row for row in updates if row["delivered_on"] == day]
        changes = {row["change_no"]: row for row in rows}.values()
        missing_count = sum(
            any(change[column] is None for column in SUBSCRIPTIONS.required)
            for change in changes
        )
        negative_mrr_count = sum(
            (change["mrr"] or "").startswith("-") for change in changes
        )
        invalid_cycle_count = sum(
            change["billing_cycle"] not in ("monthly", "annual") for change in changes
        )
        expected.append(
            (
                day,
                len(rows),
                len(changes),
                missing_count,
                negative_mrr_count,
                invalid_cycle_count,
                missing_count + negative_mrr_count == 0,
            )
        )
    assert (
        collect_sorted_rows(
            run_with_restarts(
                QualityMonitor(warehouse), arrivals("subscription_updates")
            )
        )
        == expected
    )


def test_invalid_billing_cycle_alone_does_not_fail_daily_check(spark, warehouse):
    job = QualityMonitor(warehouse)
    change = dict.fromkeys(SUBSCRIPTIONS.required, "x")
    feed(
        job,
        make_dataframe(
            spark, "subscription_updates", [change | {"delivered_on": DEFAULT_AS_OF}]
        ),
        0,
    )
    assert collect_sorted_rows(job.read()) == [(DEFAULT_AS_OF, 1, 1, 0, 0, 1, True)]


def test_lost_checkpoint_raises_instead_of_skipping_batches(spark, warehouse):
    job = CurrentFeedbacks(warehouse)
    batch_df = make_dataframe(spark, "raw_feedbacks", [{"feedback_id": "F"}])
    feed(job, batch_df, 5)
    with pytest.raises(DataError, match="checkpoint is lost"):
        feed(job, batch_df, 0)


def test_job_started_on_empty_inbox_processes_new_files(spark, warehouse, tmp_path):
    (inbox := tmp_path / "inbox").mkdir()
    job = CurrentFeedbacks(warehouse)
    stream_df = read_inbox(spark, str(inbox), raw_schema(FEEDBACKS))
    job.catch_up(stream_df)
    assert job.read().isEmpty()

    pq.write_table(
        make_arrow_table("raw_feedbacks", [{"feedback_id": "F", "customer_id": "C"}]),
        inbox / "first.parquet",
    )
    query = job.start(stream_df, every="100 milliseconds")
    query.processAllAvailable()
    query.stop()
    assert collect_sorted_rows(job.read(), "feedback_id") == [("F",)]
