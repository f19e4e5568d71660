"""Named jobs that seed a table from the raw exports and then apply every change delivery.

Tables are stored in the warehouse at `destination`, which defaults to a new one in the session's shared folder. If a
table already exists, the job skips seeding and resumes where it left off.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from revlake.domain import CUSTOMERS, DEFAULT_AS_OF_CHANGES, SUBSCRIPTIONS
from revlake.incremental.customer_history import CustomerHistory
from revlake.incremental.daily_mrr import DailyMrr
from revlake.incremental.subscriptions import CurrentSubscriptions
from revlake.layers.tables import open_layers
from revlake.sources.extracts import read_updates
from revlake.sources.warehouse import Warehouse


def silver_subscriptions_upsert(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF_CHANGES,
    destination: str | None = None,
) -> DataFrame:
    """Upsert each delivery into the silver subscriptions in order and return the result."""
    subscriptions = CurrentSubscriptions(Warehouse.at(spark, destination))
    if not subscriptions.is_seeded():
        subscriptions.seed(open_layers(spark, data_dir).subscriptions)
    subscriptions.catch_up(read_updates(spark, data_dir, SUBSCRIPTIONS))
    return subscriptions.read(as_of)


def customer_history(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Update and return the SCD2 history of each customer's plan, segment and status."""
    history = CustomerHistory(Warehouse.at(spark, destination))
    if not history.is_seeded():
        history.seed(open_layers(spark, data_dir).customers)
    history.catch_up(read_updates(spark, data_dir, CUSTOMERS))
    return history.read()


def gold_mrr_incremental(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Update and return MRR by plan, segment, billing cycle and country, as known on each delivery day."""
    daily_mrr = DailyMrr(Warehouse.at(spark, destination))
    if not daily_mrr.is_seeded():
        layers = open_layers(spark, data_dir)
        daily_mrr.seed(layers.customers, layers.subscriptions)
    daily_mrr.publish(
        read_updates(spark, data_dir, CUSTOMERS),
        read_updates(spark, data_dir, SUBSCRIPTIONS),
    )
    return daily_mrr.read()
