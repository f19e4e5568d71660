"""Incremental upserts of daily changes into the silver subscriptions table."""

from datetime import date

from pyspark.sql import DataFrame

from revlake.domain import SUBSCRIPTIONS
from revlake.incremental.deliveries import DeliveryJob, with_initial_change_no
from revlake.layers.silver import CLEANING, time_dependent_columns
from revlake.sources.keyed_table import KeyedTable
from revlake.sources.warehouse import Warehouse

_CLEANING = CLEANING[SUBSCRIPTIONS]


class CurrentSubscriptions(DeliveryJob):
    """Upserts subscription changes, treating a change with an invalid amount as a delete."""

    def __init__(
        self, warehouse: Warehouse, name: str = "silver_subscriptions_current"
    ):
        self.table = KeyedTable(
            warehouse, name, ["subscription_id"], "change_no", _CLEANING.is_deletion()
        )

    def seed(self, subscriptions: DataFrame) -> None:
        """Initialize from the silver subscriptions of a full export. The export is not needed afterward."""
        self.table.seed(
            with_initial_change_no(subscriptions.select(*SUBSCRIPTIONS.columns))
        )

    def read(self, as_of: date) -> DataFrame:
        """Return the current subscriptions. Activity and age are time-dependent, so they are derived for `as_of`."""
        return (
            self.table.read()
            .drop("change_no")
            .withColumns(time_dependent_columns(SUBSCRIPTIONS, as_of))
        )

    def _merge(self, delivery: DataFrame, applied_counts: dict[str, int]) -> None:
        self.table.merge(_CLEANING.changes(delivery), applied=applied_counts)
