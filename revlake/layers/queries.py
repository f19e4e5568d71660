"""Named jobs that each rebuild one silver or gold table from raw extracts.

Each job writes its table to the warehouse at `destination` (by default a new one in the session's shared directory)
and returns its business columns. Audit timestamps, lineage and extra columns appear only in the stored table.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from revlake.domain import CUSTOMERS, DEFAULT_AS_OF, FEEDBACKS, SUBSCRIPTIONS, Source
from revlake.layers.store import GENERATED_AT, write_gold, write_silver
from revlake.layers.tables import (
    CHURN_TABLE,
    FEEDBACK_METRICS_TABLE,
    GOLD_TABLES,
    MRR_TABLE,
    WIDE_TABLE,
    DerivedLayers,
)
from revlake.run import Run
from revlake.sources.extracts import read_raw
from revlake.sources.warehouse import Warehouse

# Derived columns added to each source during cleaning.
_DERIVED_COLUMNS = {
    CUSTOMERS: ("customer_age_days",),
    SUBSCRIPTIONS: ("is_active", "subscription_age_days"),
    FEEDBACKS: (),
}


def _build_silver_table(
    spark: SparkSession,
    data_dir: str,
    source: Source,
    as_of: date,
    destination: str | None,
) -> DataFrame:
    warehouse = Warehouse.at(spark, destination)
    write_silver(
        warehouse,
        source,
        read_raw(spark, data_dir, source, as_stored=True),
        Run.daily(as_of),
    )
    return warehouse.read(source.silver_table).select(
        *source.columns, *_DERIVED_COLUMNS[source]
    )


def _build_gold_table(
    spark: SparkSession, data_dir: str, name: str, as_of: date, destination: str | None
) -> DataFrame:
    warehouse = Warehouse.at(spark, destination)
    write_gold(
        warehouse,
        name,
        GOLD_TABLES[name](DerivedLayers(spark, data_dir, as_of)),
        Run.daily(as_of),
    )
    return warehouse.read(name).drop(GENERATED_AT)


def silver_customers(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    destination: str | None = None,
) -> DataFrame:
    """Build the silver customers table: the latest typed row per customer, with account age."""
    return _build_silver_table(spark, data_dir, CUSTOMERS, as_of, destination)


def silver_subscriptions(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    destination: str | None = None,
) -> DataFrame:
    """Build the silver subscriptions table: the latest row per normalized id, if its MRR is valid, with `is_active`."""
    return _build_silver_table(spark, data_dir, SUBSCRIPTIONS, as_of, destination)


def silver_feedbacks(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    destination: str | None = None,
) -> DataFrame:
    """Build the silver feedback table: the latest typed row per feedback item, if it has a customer id."""
    return _build_silver_table(spark, data_dir, FEEDBACKS, as_of, destination)


def gold_customer_subscription(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    destination: str | None = None,
) -> DataFrame:
    """Build the wide table of subscriptions and customer attributes that feeds the revenue and churn metrics."""
    return _build_gold_table(spark, data_dir, WIDE_TABLE, as_of, destination)


def gold_mrr_by_dimension(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    destination: str | None = None,
) -> DataFrame:
    """Build monthly recurring revenue metrics by plan, segment, billing cycle and country."""
    return _build_gold_table(spark, data_dir, MRR_TABLE, as_of, destination)


def gold_churn_analysis(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    destination: str | None = None,
) -> DataFrame:
    """Build churn, cancellation and lost revenue metrics by plan and segment."""
    return _build_gold_table(spark, data_dir, CHURN_TABLE, as_of, destination)


def gold_feedback_metrics(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    destination: str | None = None,
) -> DataFrame:
    """Build Net Promoter Score, sentiment and resolution metrics by channel, type, plan and segment."""
    return _build_gold_table(
        spark, data_dir, FEEDBACK_METRICS_TABLE, as_of, destination
    )
