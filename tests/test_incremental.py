from itertools import groupby
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from revlake import DataError
from revlake.definitions import Definitions
from revlake.domain import (
    CUSTOMERS,
    DEFAULT_AS_OF,
    DEFAULT_AS_OF_CHANGES,
    SUBSCRIPTIONS,
)
from revlake.incremental.customer_history import CustomerHistory, versions
from revlake.incremental.daily_mrr import DailyMrr
from revlake.incremental.subscriptions import CurrentSubscriptions
from revlake.layers import silver
from revlake.layers.tables import open_layers
from revlake.sources.extracts import read_updates
from tests.odd_extracts import DELIVERY_DAYS
from tests.support import (
    FlakyWarehouse,
    assert_tables_equal,
    make_dataframe,
    collect_sorted_rows,
    run_sql,
    retry_until_done,
)

DEFINITIONS = Definitions()


def test_deleted_subscription_is_restored_only_by_newer_change(spark, warehouse):
    base_row = {"subscription_id": "sub_1", "customer_id": "C", "mrr": "10"}
    changes = [
        (5, {"mrr": "-1"}),
        (4, {"mrr": "40"}),
        (6, {"mrr": "60"}),
        (7, {"customer_id": None}),
    ]
    updates = make_dataframe(
        spark,
        "subscription_updates",
        [
            base_row | row | {"change_no": seq, "delivered_on": day}
            for (seq, row), day in zip(changes, DELIVERY_DAYS)
        ],
    )
    table = CurrentSubscriptions(warehouse)
    table.seed(
        silver.subscriptions(
            make_dataframe(spark, "raw_subscriptions", [base_row]), DEFAULT_AS_OF
        )
    )
    mrr_snapshots = []
    for day in [*DELIVERY_DAYS, DELIVERY_DAYS[0]]:
        table.apply(updates, day)
        mrr_snapshots.append(collect_sorted_rows(table.read(day), "mrr"))
    assert mrr_snapshots == [[], [], [(60,)], [(60,)], [(60,)]]


def test_subscriptions_resume_after_failure_at_every_write(spark, odd_dir, tmp_path):
    warehouse = FlakyWarehouse(spark, str(tmp_path))
    updates = read_updates(spark, odd_dir, SUBSCRIPTIONS)
    CurrentSubscriptions(warehouse).seed(open_layers(spark, odd_dir).subscriptions)
    warehouse.is_flaky = True
    assert retry_until_done(
        lambda: CurrentSubscriptions(warehouse).catch_up(updates)
    ) == len(DELIVERY_DAYS)

    table = CurrentSubscriptions(warehouse)
    assert (table.applied(), table.catch_up(updates)) == (DELIVERY_DAYS, [])
    assert_tables_equal(
        table.read(DEFAULT_AS_OF_CHANGES),
        run_sql(DEFINITIONS["silver_subscriptions_upsert"], odd_dir),
    )


def test_history_resumes_after_failures_and_ignores_replayed_delivery(
    spark, odd_dir, tmp_path
):
    warehouse = FlakyWarehouse(spark, str(tmp_path))
    updates = read_updates(spark, odd_dir, CUSTOMERS)
    CustomerHistory(warehouse).seed(open_layers(spark, odd_dir).customers)
    warehouse.is_flaky = True
    assert retry_until_done(
        lambda: CustomerHistory(warehouse).catch_up(updates)
    ) >= 2 * len(DELIVERY_DAYS)

    warehouse.is_flaky = False
    CustomerHistory(warehouse).apply(updates, DELIVERY_DAYS[0])
    assert_tables_equal(
        CustomerHistory(warehouse).read(),
        run_sql(DEFINITIONS["customer_history"], odd_dir),
    )


@pytest.mark.parametrize("block_bits", [0, 3, 20])
def test_versions_are_independent_of_block_size(spark, block_bits):
    rng = Random(6)
    changes = [
        (rng.choice("aaab"), change_no, rng.choice("xxxy"))
        for change_no in range(-40, 260)
    ]
    states = [("a", None, "x"), ("c", None, "y"), *changes]
    expected = []
    for customer_id in "abc":
        runs = groupby(
            (state for state in states if state[0] == customer_id),
            key=lambda state: state[2],
        )
        start_rows = [next(run) for _, run in runs]
        end_change_nos = [*(row[1] for row in start_rows[1:]), None]
        for version_no, ((_, valid_from, plan), valid_to) in enumerate(
            zip(start_rows, end_change_nos), 1
        ):
            expected.append(
                (
                    customer_id,
                    version_no,
                    plan,
                    "smb",
                    "active",
                    valid_from,
                    valid_to,
                    valid_to is None,
                )
            )

    df = spark.createDataFrame(
        states + changes[::7], "customer_id string, change_no long, plan string"
    )
    df = df.withColumns({"segment": lit("smb"), "status": lit("active")})
    assert collect_sorted_rows(versions(df, block_bits)) == expected


def test_daily_mrr_publishes_incrementally_and_republishes_single_day(
    spark, odd_dir, warehouse
):
    layers = open_layers(spark, odd_dir)
    daily_mrr = DailyMrr(warehouse)
    updates = [
        read_updates(spark, odd_dir, source) for source in (CUSTOMERS, SUBSCRIPTIONS)
    ]
    daily_mrr.seed(layers.customers, layers.subscriptions)
    for day in [*DELIVERY_DAYS, DELIVERY_DAYS[-1]]:
        daily_mrr.publish(
            *(changes.filter(col("delivered_on") <= day) for changes in updates)
        )
    published = daily_mrr.read()
    assert_tables_equal(
        published, run_sql(DEFINITIONS["gold_mrr_incremental"], odd_dir)
    )

    daily_mrr.publish(
        *(changes.limit(0) for changes in updates), days=DELIVERY_DAYS[1:2]
    )
    differences = published.exceptAll(daily_mrr.read()).union(
        daily_mrr.read().exceptAll(published)
    )
    assert collect_sorted_rows(differences.select("delivered_on").distinct()) == [
        (DELIVERY_DAYS[1],)
    ]


def test_late_arriving_rows_for_applied_day_are_merged(spark, odd_dir, warehouse):
    layers = open_layers(spark, odd_dir)
    subscriptions = CurrentSubscriptions(warehouse)
    history = CustomerHistory(warehouse)
    daily_mrr = DailyMrr(warehouse)
    subscriptions.seed(layers.subscriptions)
    history.seed(layers.customers)
    daily_mrr.seed(layers.customers, layers.subscriptions)

    is_late = (col("delivered_on") == DELIVERY_DAYS[1]) & (col("change_no") % 2 == 0)
    for has_arrived, expected_days in (
        (~is_late, DELIVERY_DAYS),
        (lit(True), DELIVERY_DAYS[1:2]),
    ):
        updates = [
            read_updates(spark, odd_dir, source).filter(has_arrived)
            for source in (CUSTOMERS, SUBSCRIPTIONS)
        ]
        assert (
            history.catch_up(updates[0])
            == subscriptions.catch_up(updates[1])
            == expected_days
        )
        daily_mrr.publish(*updates)
    assert_tables_equal(
        subscriptions.read(DEFAULT_AS_OF_CHANGES),
        run_sql(DEFINITIONS["silver_subscriptions_upsert"], odd_dir),
    )
    assert_tables_equal(
        history.read(), run_sql(DEFINITIONS["customer_history"], odd_dir)
    )
    assert_tables_equal(
        daily_mrr.read(), run_sql(DEFINITIONS["gold_mrr_incremental"], odd_dir)
    )


def test_daily_mrr_requires_only_new_deliveries_and_resumes_after_failure(
    spark, odd_dir, warehouse, monkeypatch
):
    layers = open_layers(spark, odd_dir)
    daily_mrr = DailyMrr(warehouse)
    daily_mrr.seed(layers.customers, layers.subscriptions)

    def publish(*days, also="true"):
        updates = (
            read_updates(spark, odd_dir, source).filter(also)
            for source in (CUSTOMERS, SUBSCRIPTIONS)
        )
        daily_mrr.publish(
            *(changes.filter(col("delivered_on").isin(*days)) for changes in updates)
        )

    publish(*DELIVERY_DAYS[:2])
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr("revlake.incremental.daily_mrr._figures", None)
        publish(*DELIVERY_DAYS[2:])
    publish(*DELIVERY_DAYS[2:])
    assert_tables_equal(
        daily_mrr.read(), run_sql(DEFINITIONS["gold_mrr_incremental"], odd_dir)
    )
    with pytest.raises(DataError, match="needed again"):
        publish(DELIVERY_DAYS[0], also="change_no % 2 = 0")


def test_late_change_rewrites_only_versions_from_insertion_point_onward(
    spark, warehouse
):
    base_row = {"customer_id": "C", "delivered_on": DEFAULT_AS_OF}
    changes = [base_row | {"change_no": 2 * i, "plan": str(i)} for i in range(50)]
    changes.append(
        base_row | {"change_no": 95, "plan": "late", "delivered_on": DELIVERY_DAYS[0]}
    )
    history = CustomerHistory(warehouse)
    history.seed(
        silver.customers(make_dataframe(spark, "raw_customers", []), DEFAULT_AS_OF)
    )
    history.catch_up(make_dataframe(spark, "customer_updates", changes))
    rewritten = collect_sorted_rows(
        history.table.last_merge(), "version_no", "plan", "to_change_no"
    )
    assert rewritten == [
        (48, "47", 95),
        (49, "late", 96),
        (50, "48", 98),
        (51, "49", None),
    ]
