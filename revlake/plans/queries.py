"""Entry points that load raw extracts into the warehouse at `destination`, by default a new one in the shared folder."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from revlake.domain import (
    CUSTOMERS,
    DEFAULT_AS_OF,
    DEFAULT_AS_OF_CHANGES,
    FEEDBACKS,
    SOURCES,
    SUBSCRIPTIONS,
    Source,
)
from revlake.layers.store import write_silver, write_warnings
from revlake.layers.tables import StoredLayers
from revlake.operators.grouping import union_all
from revlake.plans.analysis import save_reports
from revlake.plans.control_totals import compute_control_totals
from revlake.plans.differences import DIFFERENCES_TABLE, diff_snapshots
from revlake.plans.refresh import transform
from revlake.run import Run
from revlake.session import run_concurrently
from revlake.sources.extracts import ROW_ORDER, read_exports, read_raw, read_updates
from revlake.sources.warehouse import Warehouse

# Joins three layer tables. Feedback is pre-aggregated per customer to avoid join skew from high-volume customers.
COUNTRY_OVERVIEW_SQL = """
    WITH sent AS (
        SELECT customer_id, count(*) AS items FROM silver_feedbacks GROUP BY customer_id
    ), countries AS (
        SELECT country, count(*) AS customers, coalesce(sum(items), 0) AS feedback_count
        FROM silver_customers LEFT JOIN sent USING (customer_id)
        GROUP BY country
    )
    SELECT country, customers, coalesce(active_mrr, 0) AS active_mrr, feedback_count
    FROM countries LEFT JOIN gold_mrr_by_dimension ON dimension = 'country' AND dimension_value = country
"""

# Date formats observed in the source systems.
OBSERVED_DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy", "yyyyMMdd")


def _build_warehouse(
    spark: SparkSession, data_dir: str, as_of: date, destination: str | None
) -> Warehouse:
    warehouse = Warehouse.at(spark, destination)
    transform(
        read_exports(spark, data_dir),
        warehouse,
        Run.start(as_of),
        ROW_ORDER,
        warn=False,
    )
    return warehouse


def silver_gold_transform(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    destination: str | None = None,
) -> DataFrame:
    """Write the three silver and four gold tables, and return their row counts and control totals."""
    return compute_control_totals(
        _build_warehouse(spark, data_dir, as_of, destination)
    ).drop("finished_in_attempt")


def sql_over_layers(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    destination: str | None = None,
    sql: str = COUNTRY_OVERVIEW_SQL,
) -> DataFrame:
    """Write the layers and run `sql` on them. The default query returns customers, active MRR and feedback by country."""
    return _build_warehouse(spark, data_dir, as_of, destination).sql(sql)


def analysis_reports(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    destination: str | None = None,
) -> DataFrame:
    """Write the layers, save all fourteen reports from them, and return each report's row count."""
    return save_reports(_build_warehouse(spark, data_dir, as_of, destination))


def table_overwrite(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Stage the export, then overwrite its data and schema with the changes. Repeating the overwrite is idempotent."""
    warehouse = Warehouse.at(spark, destination)
    export = read_raw(spark, data_dir, SUBSCRIPTIONS)
    changes = read_updates(spark, data_dir, SUBSCRIPTIONS)
    for batch in (export, changes, changes):
        warehouse.replace("staged_subscriptions", batch)
    return warehouse.read("staged_subscriptions")


def mixed_date_formats(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    destination: str | None = None,
    date_formats: Sequence[str] = OBSERVED_DATE_FORMATS,
) -> DataFrame:
    """Write silver tables from mixed date formats, warn about unparseable dates, and return each record's dates and age."""
    warehouse = Warehouse.at(spark, destination)
    exports = read_exports(spark, data_dir)
    run = Run.start(as_of)

    def build_silver(source: Source) -> None:
        write_silver(warehouse, source, exports[source], run, date_formats=date_formats)

    run_concurrently(spark, build_silver, SOURCES)
    write_warnings(warehouse, exports, run, date_formats=date_formats)
    columns_by_source = {
        SUBSCRIPTIONS: [
            "start_date AS first_date",
            "end_date",
            "subscription_age_days AS age_days",
            "is_active",
        ],
        CUSTOMERS: ["created_at AS first_date", "customer_age_days AS age_days"],
        FEEDBACKS: ["created_at AS first_date"],
    }
    return union_all(
        warehouse.read(source.silver_table).selectExpr(
            f"'{source.silver_table}' AS table_name",
            f"{source.key} AS record_id",
            *columns,
        )
        for source, columns in columns_by_source.items()
    )


def refresh_diff(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF_CHANGES,
    destination: str | None = None,
    since: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Diff customers and subscriptions between a refresh of the exports and one with all later changes applied."""
    current = Warehouse.at(spark, destination)
    baseline = Warehouse(spark, f"{current.root}/_as_of_{since}")
    baseline_run = Run.start(since)
    current_run = Run.start(as_of)

    def write_snapshots(source: Source) -> None:
        export = read_raw(spark, data_dir, source)
        versions = union_all([export, read_updates(spark, data_dir, source)])
        versions = versions.select(
            *source.columns, struct("change_no", ROW_ORDER).alias("version")
        )
        write_silver(baseline, source, export, baseline_run)
        write_silver(current, source, versions, current_run, "version")

    run_concurrently(spark, write_snapshots, [CUSTOMERS, SUBSCRIPTIONS])
    current.replace(
        DIFFERENCES_TABLE,
        diff_snapshots(StoredLayers(baseline), StoredLayers(current)),
        since=since.isoformat(),
    )
    return current.read(DIFFERENCES_TABLE)
