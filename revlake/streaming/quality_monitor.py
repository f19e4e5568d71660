"""Streaming data quality checks on subscription changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, greatest, isnull

from revlake.domain import BILLING_CYCLES, SUBSCRIPTIONS
from revlake.functions.parsing import parse_number
from revlake.operators.grouping import union_all
from revlake.operators.joins import KeyFilter
from revlake.quality.checks import is_outside
from revlake.sources.keyed_table import KeyedTable
from revlake.sources.warehouse import Warehouse
from revlake.streaming.job import StreamJob

_RULES = ("missing_required", "negative_mrr", "bad_billing_cycle")


class QualityMonitor(StreamJob):
    """Maintains a pass/fail result per delivery date for subscription changes. A failure does not stop the stream.

    Duplicates of a change count toward `rows_received`, but each violation is counted only once, even across batches.
    Duplicates share a delivery date, so a batch is deduplicated only against stored changes with the same dates.
    """

    name = "subscription_quality_by_day"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        keys = ["delivered_on", "change_no"]
        self.seen = KeyedTable(
            warehouse, f"{self.name}_changes", keys, "change_no", sorted_by_key=True
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.select(
            "change_no",
            "delivered_on",
            greatest(*map(isnull, SUBSCRIPTIONS.required)).alias("missing_required"),
            (parse_number("mrr") < 0).alias("negative_mrr"),
            is_outside("billing_cycle", BILLING_CYCLES).alias("bad_billing_cycle"),
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self._lacks(self.seen.name, batch_id):
            self.seen.merge_unique(
                batch.groupBy(batch.columns).agg(count("*").alias("copies")),
                batch_id=batch_id,
            )
        if self._lacks(self.name, batch_id):
            received = self.seen.last_merge().select(
                "delivered_on", col("copies").alias("rows_received")
            )
            date_filter = KeyFilter(
                received.select("delivered_on").distinct(), "delivered_on"
            )
            change_no_filter = self.seen.touched("change_no")
            new_changes_by_day = self.seen.last_changes(
                lambda df: change_no_filter(date_filter(df))
            ).groupBy("delivered_on")
            violation_counts = new_changes_by_day.agg(
                count("*").alias("changes"),
                *(count_if(rule).alias(rule) for rule in _RULES),
            )
            daily_totals = self._added_to(
                self.name, union_all([received, violation_counts]), ["delivered_on"]
            )
            passed = (col("missing_required") == 0) & (col("negative_mrr") == 0)
            self.warehouse.replace(
                self.name, daily_totals.withColumn("passed", passed), batch_id=batch_id
            )
