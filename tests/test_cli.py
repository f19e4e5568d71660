import shutil
from datetime import date

import pytest

from revlake.catalog import get_named_queries
from revlake.cli import main
from revlake.sources.warehouse import Warehouse
from tests.odd_extracts import DELIVERY_DAYS
from tests.support import SCHEMAS, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture(scope="module")
def refreshed(spark, odd_exports, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    assert (
        main(
            [
                "refresh",
                odd_exports,
                root,
                "--as-of",
                "2024-01-20",
                "--on-error",
                "report",
            ]
        )
        == 0
    )
    return Warehouse(spark, root)


@pytest.fixture(scope="module")
def inbox(odd_dir, tmp_path_factory):
    inbox_dir = tmp_path_factory.mktemp("inbox")
    for table in SCHEMAS:
        (inbox_dir / table).mkdir()
        shutil.copy(f"{odd_dir}/{table}.parquet", inbox_dir / table)
    return str(inbox_dir)


def test_list_shows_every_query(capsys):
    assert main(["list"]) == 0
    assert set(get_named_queries()) <= set(capsys.readouterr().out.split())


def test_daily_pipeline_runs_as_separate_commands(sound_exports, warehouse, capsys):
    for source in ("customers", "subscriptions", "feedbacks"):
        assert main(["ingest", sound_exports, warehouse.root, source]) == 0
    assert main(["transform", warehouse.root, "--repair-customer-ids"]) == 0
    assert main(["reports", warehouse.root]) == 0
    capsys.readouterr()
    assert (
        main(
            [
                "sql",
                warehouse.root,
                "SELECT type, status FROM feedback_by_type_and_status",
            ]
        )
        == 0
    )
    assert "|praise|active|" in capsys.readouterr().out


def test_invalid_data_logs_error_and_exits_nonzero(odd_exports, warehouse, caplog):
    assert main(["ingest", odd_exports, warehouse.root, "customers"]) == 1
    assert "Stopped: bronze_customers.customer_id fails not_null" in caplog.text
    assert main(["reports", warehouse.root]) == 1


def test_query_writes_full_result(spark, refreshed, tmp_path):
    assert (
        main(
            ["query", "mrr_movements", refreshed.root, "--output", f"{tmp_path}/result"]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 36


def test_query_rejects_unsupported_option(odd_dir, capsys):
    with pytest.raises(SystemExit):
        main(["query", "column_profile", odd_dir, "--as-of", "2024-01-01"])
    assert "column_profile takes no --as-of" in capsys.readouterr().err


def test_land_fails_on_invalid_files_unless_on_error_is_report(odd_dir, warehouse):
    assert main(["land", odd_dir, warehouse.root]) == 1
    assert warehouse.tables() == ["unfit_files"]
    invalid_df = get_named_queries()["check_source"](warehouse.spark, odd_dir).filter(
        "status != 'ok'"
    )
    assert (
        collect_sorted_rows(warehouse.read("unfit_files"), *invalid_df.columns)
        == collect_sorted_rows(invalid_df)
        and invalid_df.count() > 20
    )
    assert main(["land", odd_dir, warehouse.root, "--on-error", "report"]) == 0
    assert {"bronze_delivered_feedbacks", "refused_files"} < set(warehouse.tables())


def test_merge_updates_all_three_incremental_tables(odd_dir, refreshed):
    assert main(["merge", odd_dir, refreshed.root]) == 0
    days = collect_sorted_rows(
        refreshed.sql("SELECT DISTINCT delivered_on FROM gold_mrr_by_day")
    )
    assert days == [(day,) for day in DELIVERY_DAYS]
    current_df = refreshed.sql(
        "SELECT customer_id FROM customer_history WHERE is_current"
    )
    assert current_df.count() == current_df.distinct().count()
    assert refreshed.sql(
        "SELECT * FROM silver_subscriptions_current WHERE mrr < 0 OR mrr IS NULL"
    ).isEmpty()


@pytest.mark.parametrize(
    "job", ["landing", "feedbacks", "alerts", "episodes", "quality", "active-mrr"]
)
def test_stream_processes_available_input(spark, inbox, refreshed, tmp_path, job):
    assert (
        main(["stream", inbox, refreshed.root, job, "--output", f"{tmp_path}/result"])
        == 0
    )
    assert not spark.read.parquet(f"{tmp_path}/result").isEmpty()


def test_refresh_applies_null_markers_and_date_formats(
    sound_exports, refreshed, warehouse, capsys
):
    options = ["--null-markers", "br", "--date-formats", "yyyy-dd-MM"]
    for _ in range(2):
        assert main(["refresh", sound_exports, warehouse.root, *options]) == 0
    assert collect_sorted_rows(
        warehouse.read("silver_customers"), "country", "created_at"
    ) == [("UNKNOWN", date(2023, 5, 1))]

    capsys.readouterr()
    assert main(["unused", warehouse.root]) == 0
    assert "silver_customers" in capsys.readouterr().out
    assert main(["diff", refreshed.root, warehouse.root]) == 0
    assert "deleted" in capsys.readouterr().out
