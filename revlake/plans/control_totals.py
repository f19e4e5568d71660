"""Row counts and control totals of stored tables, used for reconciliation between refreshes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, lit

from revlake.domain import CUSTOMERS, FEEDBACKS, SOURCES, SUBSCRIPTIONS
from revlake.functions.numbers import total
from revlake.layers.bronze import quality_table_name
from revlake.layers.tables import (
    CHURN_TABLE,
    FEEDBACK_METRICS_TABLE,
    MRR_TABLE,
    WIDE_TABLE,
)
from revlake.operators.grouping import union_all
from revlake.quality.checks import is_failed_error
from revlake.sources.warehouse import Warehouse

# The column summed for each table's control total. Bronze tables contain only strings, so they have none.
CONTROL_COLUMNS = {
    CUSTOMERS.bronze_table: None,
    SUBSCRIPTIONS.bronze_table: None,
    FEEDBACKS.bronze_table: None,
    CUSTOMERS.silver_table: "customer_age_days",
    SUBSCRIPTIONS.silver_table: "mrr",
    FEEDBACKS.silver_table: "nps_score",
    WIDE_TABLE: "mrr",
    MRR_TABLE: "active_mrr",
    CHURN_TABLE: "churned_customers",
    FEEDBACK_METRICS_TABLE: "feedback_count",
}


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return each stored layer table's row count, control total and the attempt that wrote it."""
    return union_all(
        warehouse.read(name).agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            (total(column) if column else lit(None).cast("double")).alias(
                "control_total"
            ),
            lit(warehouse.notes(name)["attempt"]).alias("finished_in_attempt"),
        )
        for name, column in CONTROL_COLUMNS.items()
        if warehouse.exists(name)
    )


def summarize_refresh(warehouse: Warehouse) -> DataFrame:
    """Return control totals after a full refresh, with the `failed_errors` count from each bronze quality report."""
    reports = union_all(
        warehouse.read(quality_table_name(source)) for source in SOURCES
    )
    failures = reports.groupBy("table_name").agg(
        count_if(is_failed_error()).alias("failed_errors")
    )
    return compute_control_totals(warehouse).join(failures, "table_name", "left")
