"""Streaming upserts of raw rows into the silver feedback table."""

from pyspark.sql import DataFrame

from revlake.domain import FEEDBACKS
from revlake.layers.silver import CLEANING
from revlake.sources.extracts import ROW_ORDER
from revlake.sources.keyed_table import KeyedTable
from revlake.sources.warehouse import Warehouse
from revlake.streaming.job import StreamJob


class CurrentFeedbacks(StreamJob):
    """Upserts the latest version of each feedback item by `row_order`. A version with no customer deletes the item."""

    name = "silver_feedbacks_current"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.table = KeyedTable(
            warehouse,
            self.name,
            ["feedback_id"],
            ROW_ORDER,
            CLEANING[FEEDBACKS].is_deletion(),
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return CLEANING[FEEDBACKS].changes(df)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self._lacks(self.name, batch_id):
            self.table.merge(batch, batch_id=batch_id)

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then compact so large merges are not resolved again on every read."""
        super().catch_up(stream)
        self.table.settle()

    def read(self) -> DataFrame:
        return self.table.read().drop(ROW_ORDER)
