"""End-to-end tests of the daily refresh, from CSV exports to warehouse tables."""

import shutil
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import assert_true, col, lit

from revlake import DataError
from revlake.analytics.queries import monthly_mrr
from revlake.catalog import get_named_queries
from revlake.domain import DEFAULT_AS_OF, FEEDBACKS, NULL_MARKERS, SOURCES
from revlake.layers.store import SILVER_WARNINGS, write_silver
from revlake.layers.tables import (
    GOLD_TABLES,
    WIDE_TABLE,
    MixedRefreshError,
    StoredLayers,
    open_layers,
)
from revlake.plans.analysis import save_reports
from revlake.plans.control_totals import (
    CONTROL_COLUMNS,
    compute_control_totals,
    summarize_refresh,
)
from revlake.plans.refresh import full_refresh, read_warnings
from revlake.quality.checks import QualityError
from revlake.quality.queries import row_accounting
from revlake.reports.charts import REPORTS
from revlake.run import Run
from revlake.sources.csv_export import ExportError
from revlake.sources.extracts import read_raw
from revlake.sources.warehouse import Warehouse
from tests.odd_extracts import make_edge_case_tables
from tests.silver_rows import raw_feedbacks
from tests.support import assert_tables_equal, collect_sorted_rows, write_extracts


class GoldFailureWarehouse(Warehouse):
    def write(self, name, df, keep, notes):
        if name == WIDE_TABLE:
            df = df.filter(
                assert_true(col("customer_id") != "CUST-0", "executor lost").isNull()
            )
        return super().write(name, df, keep, notes)


@pytest.fixture(scope="module")
def as_loaded_dir(tmp_path_factory):
    """Write the edge-case extracts with null markers replaced by nulls, matching the CSV reader."""
    tables = {
        name: [
            {
                column: None if value in NULL_MARKERS else value
                for column, value in row.items()
            }
            for row in rows
        ]
        for name, rows in make_edge_case_tables().items()
    }
    return write_extracts(tmp_path_factory.mktemp("as_loaded"), **tables)


@pytest.fixture(scope="module")
def refreshed(spark, odd_exports, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("refreshed")))
    full_refresh(odd_exports, warehouse, DEFAULT_AS_OF, "first", "report")
    return warehouse


def versions(warehouse):
    return {name: warehouse.version(name).number for name in CONTROL_COLUMNS}


@pytest.mark.parametrize(
    "name", [*(source.silver_table for source in SOURCES), *GOLD_TABLES]
)
def test_stored_tables_match_derived_tables_and_have_one_audit_timestamp(
    spark, refreshed, as_loaded_dir, name
):
    stored_df = refreshed.read(name)
    derived_df = open_layers(spark, as_loaded_dir)[name]
    assert_tables_equal(stored_df.select(derived_df.columns), derived_df)
    assert (
        stored_df.select(
            "_gold_generated_at" if name in GOLD_TABLES else "_processed_at"
        )
        .distinct()
        .count()
        == 1
    )


def test_bronze_keeps_every_record_and_its_quality_report(refreshed):
    summary = {row.table_name: row for row in summarize_refresh(refreshed).collect()}
    assert sorted(summary) == sorted(CONTROL_COLUMNS)
    assert (
        summary["bronze_feedbacks"].row_count,
        summary["bronze_feedbacks"].failed_errors,
    ) == (1200, 6)
    line_breaks = sum(
        "\n" in (row["message"] or "")
        for row in make_edge_case_tables()["raw_feedbacks"]
    )
    assert refreshed.notes("bronze_feedbacks")["source_lines"] == 1200 + line_breaks


def test_named_queries_and_reports_read_from_warehouse(spark, refreshed, as_loaded_dir):
    versions_before = versions(refreshed)
    assert_tables_equal(
        monthly_mrr(spark, refreshed.root), monthly_mrr(spark, as_loaded_dir)
    )
    assert_tables_equal(
        row_accounting(spark, refreshed.root), row_accounting(spark, as_loaded_dir)
    )
    assert save_reports(refreshed).count() == 14
    assert_tables_equal(
        refreshed.read("mrr_ranking"),
        REPORTS["mrr_ranking"](open_layers(spark, as_loaded_dir)),
    )
    assert versions(refreshed) == versions_before
    with pytest.raises(DataError, match="was refreshed as of 2024-01-20"):
        monthly_mrr(spark, refreshed.root, as_of=date(2024, 6, 1))


def test_retry_skips_completed_tables_and_new_run_rebuilds_all(
    spark, odd_exports, warehouse, refreshed
):
    def refresh(target, run_id):
        return full_refresh(odd_exports, target, DEFAULT_AS_OF, run_id, "report")

    with pytest.raises(Exception, match="executor lost"):
        refresh(GoldFailureWarehouse(spark, warehouse.root), "daily/2024-01-20T06:00")
    assert not any(warehouse.exists(name) for name in GOLD_TABLES)

    assert refresh(warehouse, "daily/2024-01-20T06:00").attempt == 2
    assert refresh(warehouse, "daily/2024-01-20T06:00").attempt == 3
    assert set(versions(warehouse).values()) == {1}
    totals_df = compute_control_totals(warehouse)
    assert_tables_equal(
        totals_df.drop("finished_in_attempt"),
        compute_control_totals(refreshed).drop("finished_in_attempt"),
    )
    attempts = dict(collect_sorted_rows(totals_df, "table_name", "finished_in_attempt"))
    assert attempts == {
        name: 2 if name in GOLD_TABLES else 1 for name in CONTROL_COLUMNS
    }

    with pytest.raises(Exception, match="executor lost"):
        refresh(GoldFailureWarehouse(spark, warehouse.root), "next")
    with pytest.raises(MixedRefreshError):
        save_reports(warehouse)
    refresh(warehouse, "next")
    assert set(versions(warehouse).values()) == {2}
    assert_tables_equal(compute_control_totals(warehouse), totals_df)


def test_failed_error_check_stops_run_before_silver_even_on_retry(
    odd_exports, warehouse
):
    for _ in range(2):
        with pytest.raises(QualityError):
            full_refresh(odd_exports, warehouse, run_id="strict")
    assert {name.split("_")[0] for name in warehouse.tables()} == {
        "bronze",
        "quality",
        "warnings",
    }


def test_valid_exports_load_with_default_parameters(sound_exports, warehouse):
    start_date = datetime.now(UTC).date()
    run = full_refresh(sound_exports, warehouse)
    assert (
        start_date
        <= run.as_of
        == StoredLayers(warehouse).as_of
        <= datetime.now(UTC).date()
    )
    assert collect_sorted_rows(
        warehouse.read(WIDE_TABLE), "subscription_id", "mrr", "country", "coupon"
    ) == [("SUB-1", 349, "BR", "X5")]


def test_missing_export_fails_without_writing_tables(tmp_path, warehouse):
    with pytest.raises(ExportError, match="customers.csv does not exist"):
        full_refresh(str(tmp_path), warehouse)
    assert warehouse.tables() == []


def copy_exports_with_lines(exports_dir, target_dir, **lines_by_export):
    shutil.copytree(exports_dir, target_dir, dirs_exist_ok=True)
    for name, extra_lines in lines_by_export.items():
        with open(target_dir / f"{name}.csv", "a", encoding="utf-8") as export_file:
            export_file.write("\n".join([*extra_lines, ""]))
    return str(target_dir)


def test_corrected_export_is_reloaded_under_same_run_id(
    sound_exports, tmp_path, warehouse
):
    with pytest.raises(QualityError):
        full_refresh(
            copy_exports_with_lines(
                sound_exports, tmp_path / "in", customers=["CUST-2,#N/A"]
            ),
            warehouse,
            run_id="same",
        )
    full_refresh(
        copy_exports_with_lines(sound_exports, tmp_path / "in"),
        warehouse,
        run_id="same",
    )
    assert collect_sorted_rows(warehouse.read("silver_customers"), "customer_id") == [
        ("CUST-1",)
    ]
    assert {name for name, version in versions(warehouse).items() if version > 1} == {
        "bronze_customers"
    }


def test_warnings_list_invalid_values_and_are_overwritten_each_run(
    sound_exports, tmp_path, warehouse
):
    exports_dir = copy_exports_with_lines(
        sound_exports,
        tmp_path / "in",
        customers=[
            "C2,a,b,Growth,SMB,odd,ontem,br",
            "C2,a,b,Growth,-,odd,31/05/2023,br",
        ],
        subscriptions=[
            ",S2,C2,x,x,5,-,2023-02-29,yearly",
            ",S3,C2,x,x,-5,ontem,,annual",
        ],
        feedbacks=[
            "F2,C2,bug,NPS,neutral,x,-,11,",
            "F3,C2,bug,email,neutral,x,-,11,",
            "F4,C2,bug,nps,neutral,x,,NaN,",
        ],
    )
    full_refresh(exports_dir, warehouse, on_error="report", null_markers=["-"])
    assert collect_sorted_rows(read_warnings(warehouse)) == [
        ("bronze_customers", "plan", "domain", "Growth", 2),
        ("bronze_customers", "segment", "domain", None, 1),
        ("bronze_feedbacks", "channel", "domain", "NPS", 1),
        ("bronze_subscriptions", "billing_cycle", "domain", "yearly", 1),
        ("silver_customers", "created_at", "unreadable_date", "31/05/2023", 1),
        ("silver_feedbacks", "nps_score", "score_out_of_range", "11", 1),
        ("silver_feedbacks", "nps_score", "unreadable_score", "NaN", 1),
        ("silver_subscriptions", "end_date", "unreadable_date", "2023-02-29", 1),
    ]
    full_refresh(sound_exports, warehouse)
    assert read_warnings(warehouse).isEmpty()


def test_counts_out_of_range_scores(spark, warehouse):
    scores = [
        ("nps", "11"),
        ("nps", "-1"),
        ("nps", "10"),
        ("nps", "dez"),
        ("email", "11"),
    ]
    raw_df = raw_feedbacks(
        spark, *({"channel": channel, "nps_score": score} for channel, score in scores)
    )
    assert (
        write_silver(warehouse, FEEDBACKS, raw_df, Run.start())["scores_out_of_range"]
        == 2
    )


def test_mixed_date_formats_derive_age_and_active_flag_at_second_precision(
    spark, tmp_path, warehouse
):
    raw_dates = [
        "2024-01-20 14:05:00",
        "2024-01-20 00:00:00",
        "19/01/2024",
        "20240121",
        "2024-01-18 23:59:59",
    ]
    raw_dates += [
        "2024-01-18 24:00:00",
        "29/02/2023",
        "00000101",
        "2024-1-5",
        " 20240121",
        "２０２４0121",
    ]
    defaults = {"customer_id": "C", "status": "active", "mrr": "1"}
    rows = [
        defaults | {"subscription_id": f"{i:02}", "start_date": day, "end_date": day}
        for i, day in enumerate(raw_dates)
    ]
    data_dir = write_extracts(tmp_path, raw_subscriptions=rows)
    parsed_df = get_named_queries()["mixed_date_formats"](
        spark, data_dir, destination=warehouse.root
    )
    assert [
        (day and day.day, age, is_active)
        for _, _, day, _, age, is_active in collect_sorted_rows(parsed_df)
    ] == [
        (20, -1, True),
        (20, 0, False),
        (19, 1, False),
        (21, -1, True),
        (18, 1, False),
        *[(None, None, True)] * 6,
    ]
    parse_failures_df = (
        warehouse.read(SILVER_WARNINGS).groupBy("column_name").sum("row_count")
    )
    assert collect_sorted_rows(parse_failures_df) == [
        ("end_date", 6),
        ("start_date", 6),
    ]


@pytest.mark.parametrize(
    "name",
    [
        *(source.silver_table for source in SOURCES),
        "silver_gold_transform",
        "table_scan",
    ],
)
def test_named_jobs_store_lineage_and_extra_columns(
    spark, odd_dir, tmp_path, warehouse, name
):
    extra_columns = {
        "coupon": lit("X5"),
        "_source_file": lit("x.csv"),
        "_dag_run_id": lit("first"),
    }
    for source in SOURCES:
        read_raw(spark, odd_dir, source).withColumns(extra_columns).write.parquet(
            f"{tmp_path}/{source.raw_table}.parquet"
        )
    query = get_named_queries()[name]
    if name == "table_scan":
        assert query(spark, str(tmp_path)).columns[-3:] == list(extra_columns)
        return
    assert_tables_equal(
        query(spark, str(tmp_path), destination=warehouse.root), query(spark, odd_dir)
    )
    silver_dfs = [
        warehouse.read(table)
        for table in warehouse.tables()
        if table.startswith("silver_")
    ]
    assert silver_dfs and all(
        extra_columns.keys() & df.columns == {"coupon", "_source_file"}
        for df in silver_dfs
    )
